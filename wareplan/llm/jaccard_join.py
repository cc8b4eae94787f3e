"""Near-duplicate documents by an exact grouped prefix join on word shingles.

Equal shingle sets are one set from the start. Two sets that are alike enough
differ in at most ``d`` shingles, a bound that follows from their sizes. So if
the range of shingle hashes is cut into more than ``d`` parts, the two agree
on some part as a whole. With the hashes sorted so that this part comes first,
it is their prefix: documents are grouped by identical prefixes and size
class, once for every part. A prefix of several shingles is shared by few
documents that are not alike, however common a single shingle or a quoted
passage may be. There are some parts to spare, so alike documents agree on
several, and each leaves out the most frequent ones.

Of the pairs in a group, those go on whose sketches differ in few enough
places: first short ones, while documents meet, then ones that grow with the
text. They form families. The families are then expanded: their texts
are fetched and members compared by exact shares.
"""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import work_path
from ..sources.tables import passing_tables, write_and_reload
from .components import connected_components
from .hashes import bit_filter, in_filter, likely_among, mixed

#: Size classes: from each bound up to the next.
CLASSES = [1]
while CLASSES[-1] < 2 ** 40:
    CLASSES.append(max(CLASSES[-1] + 1, CLASSES[-1] * 3 // 2))
#: Shingles that one task compares with as many others.
BLOCK_SHINGLES = 3_000_000
#: Words whose hashes a task remembers, and texts that it describes at once; both bound its memory.
KEPT_WORDS, TEXTS_AT_ONCE = 250_000, 1_000
#: Places of the short sketch; it tells documents of up to twice as many shingles apart.
SHORT_PLACES = 512


class Shingles:
    """Sorted distinct shingle hashes of texts; remembers the hashes of a bounded number of words."""

    def __init__(self, size: int):
        self._size, self._words = size, {}

    def _word(self, word: bytes) -> int:
        if len(self._words) > KEPT_WORDS:
            self._words.clear()
        return self._words.setdefault(word, xxhash.xxh64_intdigest(word))

    def of(self, text: str | None) -> np.ndarray:
        words = (text or "").encode().lower().split()  # bytes: only A-Z change, only ASCII white space splits
        known = self._words.get
        hashes = np.fromiter((known(w) or self._word(w) for w in words), "u8", len(words))
        runs = max(1, len(words) - self._size + 1) if len(words) else 0
        out = np.full(runs, min(len(words), self._size), "u8")
        for i in range(min(self._size, len(words))):
            out = mixed(out + hashes[i:i + runs])
        return np.unique(out)


def differences(size: int, percent: int) -> int:
    """The most shingles in which two sets of at most ``size`` can differ and still be alike."""
    return 2 * size * (100 - percent) // (100 + percent)


def prefix_keys(shingles: np.ndarray, percent: int) -> tuple[np.ndarray, int]:
    """A key for each part of the shingles, for every size class that an equal or larger partner may be in,
    and how many keys the document shares at least if it has such a partner."""
    n, keys, least = len(shingles), [], []
    if not n:
        return np.array([], "i8"), 1
    sums = np.concatenate([np.zeros(1, "u8"), np.cumsum(mixed(shingles))])
    for c in range(bisect_right(CLASSES, n), bisect_right(CLASSES, n * 100 // percent) + 1):
        d = differences(CLASSES[c] - 1, percent)
        if not d:
            continue  # only equal sets are alike
        spare = 2 + d // 8
        parts = d + 1 + spare
        bounds = np.searchsorted(shingles, np.arange(1, parts, dtype="u8") * np.uint64(2 ** 64 // parts))
        bounds = np.concatenate([[0], bounds, [n]])
        filled = np.diff(bounds) > 0
        empty = int((~filled).sum())
        if empty > spare:  # it could agree with a partner on empty parts alone
            filled[:] = True
        least.append(max(1, spare + 1 - empty))  # a partner with fewer empty parts has no keys for them
        names = np.arange(parts, dtype="u8") + np.uint64(c << 40)
        keys.append(mixed(mixed(names) + np.diff(sums[bounds]))[filled])
    return (np.concatenate(keys).view("i8"), min(least)) if keys else (np.array([], "i8"), 1)


def parity_sketch(shingles: np.ndarray, places: int | None = None) -> bytes:
    """For each place, whether an odd number of shingles falls there.

    Unless ``places`` (a power of two) is given, there are four to eight times as many as shingles.
    """
    places = places or 8 << (len(shingles) // 2).bit_length()
    return np.packbits(np.bincount((shingles & np.uint64(places - 1)).astype("i8"), minlength=places) & 1 > 0, bitorder="little").tobytes()


def may_be_alike(a: bytes, b: bytes, size: int, percent: int) -> bool:
    """False only if the two sets of ``size`` shingles together differ in too many to be alike.

    Every place where their sketches disagree holds a shingle that only one of
    them has. The larger sketch is folded to the size of the smaller one.
    """
    short, long = sorted((np.frombuffer(a, "u1"), np.frombuffer(b, "u1")), key=len)
    differing = np.bitwise_count(np.bitwise_xor.reduce(long.reshape(-1, len(short))) ^ short).sum(dtype="i8")
    return (100 + percent) * differing <= (100 - percent) * size


def short_sketches_alike(a: str, b: str, percent: int) -> Column:
    """The same test on the short sketches ``short_a`` and ``short_b`` and the sizes, as a condition of a join."""
    differing = sum(F.bit_count(F.col(f"short_{a}")[i].bitwiseXOR(F.col(f"short_{b}")[i])) for i in range(SHORT_PLACES // 64))
    return (100 + percent) * differing <= (100 - percent) * (F.col(f"size_{a}") + F.col(f"size_{b}"))


def linked(ids: np.ndarray, sets: list[np.ndarray], percent: int) -> np.ndarray:
    """For each set the smallest id that links lead to, comparing as few pairs as settle it.

    One set at a time is compared with all others at once. Once every set
    outside the largest component has had its turn, no link can be missing.
    """
    sizes = np.array([len(s) for s in sets])
    flat, starts = np.concatenate(sets), np.concatenate([[0], np.cumsum(sizes)[:-1]])
    values, places, counts = np.unique(flat, return_inverse=True, return_counts=True)
    label, done = np.arange(len(sets)), np.zeros(len(sets), bool)
    central = np.add.reduceat(counts[places], starts) / sizes  # who shares most with the others goes first
    while True:
        largest = np.bincount(label).argmax()
        waiting = ~done & (label != largest if done.any() else True)
        if not waiting.any():
            break
        hub = np.flatnonzero(waiting)[central[waiting].argmax()]
        mark = np.zeros(len(values), bool)
        mark[places[starts[hub]:starts[hub] + sizes[hub]]] = True
        common = np.add.reduceat(mark[places], starts, dtype="i8")
        near = 100 * common >= percent * (sizes + sizes[hub] - common)
        label[np.isin(label, label[near])] = label[hub]
        done[hub] = True
    least = pd.Series(ids).groupby(label).transform("min")
    return least.to_numpy()


def different_groups(rare: DataFrame) -> DataFrame:
    """The ``doc_id, prefix`` of one prefix for each set of two documents or more that have a prefix in common.

    Near-copies agree on most of their prefixes, and each would bring the same
    documents together again. Rows must be distinct. Sets are told apart by
    their size and 128 bits of hashes.
    """
    sets = rare.groupBy("prefix").agg(F.count("*").alias("n"), *(
        F.bit_xor(F.xxhash64("doc_id", F.lit(i))).alias(f"hash_{i}") for i in range(2))).where("n > 1")
    one_each = sets.groupBy("n", "hash_0", "hash_1").agg(F.min("prefix").alias("prefix"))
    return rare.join(one_each, "prefix", "left_semi").select("doc_id", "prefix")


def candidate_families(described: DataFrame, rare: DataFrame, percent: int,
                       store: Callable[[DataFrame, str], DataFrame]) -> DataFrame:
    """``node, component``: documents tied together by pairs that their sketches can't tell apart.

    ``rare`` has the ``doc_id, prefix`` that bring pairs together. In each
    group of one prefix the first document meets all others; pairs that pass
    tie most of a group of copies together at once.
    Only groups that still hold several families go on, where more documents
    than before meet the others, until each has met all outside its family.
    ``store`` keeps a result under a name and reads it again.
    """
    ids = store(rare.select("doc_id").distinct(), "grouped-documents")
    own = store(likely_among(described, "doc_id", ids, "doc_id").join(ids, "doc_id", "left_semi").groupBy("doc_id").agg(
        F.first(F.struct("n_shingles", "short", "sketch")).alias("own")).select("doc_id", "own.*"), "sketches")
    a, b = own.toDF("a", "size_a", "short_a", "sketch_a"), own.toDF("b", "size_b", "short_b", "sketch_b")

    def alike(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            passed = [may_be_alike(x, y, n, percent) for x, y, n in zip(batch["sketch_a"], batch["sketch_b"], batch["size_a"] + batch["size_b"])]
            yield batch.loc[passed, ["a", "b"]]

    groups, kept, heads = rare.withColumn("family", F.col("doc_id")), None, 1
    while True:
        place = F.row_number().over(Window.partitionBy("prefix").orderBy("doc_id"))
        first = store(groups.withColumn("place", place).where(F.col("place") <= heads)
                      .select("prefix", F.col("doc_id").alias("b"), F.col("family").alias("other")), "first-documents")
        pairs = (groups.withColumnRenamed("doc_id", "a").join(a.drop("sketch_a"), "a")
                 .join(first.join(b.drop("sketch_b"), "b"), "prefix")
                 .where((F.col("family") != F.col("other")) & short_sketches_alike("a", "b", percent))
                 .select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
        passed = pairs.join(a.drop("short_a"), "a").join(b.drop("short_b"), "b").mapInPandas(alike, "a long, b long")
        kept = store(passed if kept is None else kept.union(passed), "candidate-pairs")
        families = connected_components(kept)
        groups = (groups.drop("family").join(first.select("prefix", F.col("b").alias("doc_id")), ["prefix", "doc_id"], "left_anti")
                  if heads > 1 else groups.drop("family"))
        groups = (groups.join(families.withColumnRenamed("node", "doc_id"), "doc_id", "left")
                  .select("doc_id", "prefix", F.coalesce("component", "doc_id").alias("family")))
        several = groups.groupBy("prefix").agg(F.min("family").alias("x"), F.max("family").alias("y")).where("x < y")
        groups = store(groups.join(several.select("prefix"), "prefix", "left_semi"), "open-prefixes")
        if groups.isEmpty():
            return families
        heads *= 64


def similar_components(docs: DataFrame, shingle_words: int = 5, percent: int = 80,
                       block_shingles: int = BLOCK_SHINGLES) -> DataFrame:
    """``doc_id, n_shingles, component_id`` for every document.

    Words are runs without ASCII white space, with A-Z lower-cased; a document
    is the set of its runs of ``shingle_words`` words, or its whole text as one
    if it has fewer. Two documents are linked when their common shingles are
    ``percent`` % of all their shingles or more. ``component_id`` is the smallest id
    reached by links. A null text or one without words has 0 shingles and is
    linked with nothing. Rows that share an id are one document; a null id
    has a null component. The result is stored; the sketches and
    prefixes behind it, which take more room than the texts, are then removed.
    """
    spark = docs.sparkSession
    with passing_tables(spark) as store:
        found = _components(docs, shingle_words, percent, block_shingles, store)
        return write_and_reload(spark, found, work_path(spark, "near-duplicates", unique=True))


def _components(docs: DataFrame, shingle_words: int, percent: int, block_shingles: int,
                store: Callable[[DataFrame, str], DataFrame]) -> DataFrame:
    """The result of ``similar_components``, which reads what ``store`` keeps."""
    spark = docs.sparkSession

    def describe(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        shingles = Shingles(shingle_words)
        for part in (batch.iloc[i:i + TEXTS_AT_ONCE] for batch in batches for i in range(0, len(batch), TEXTS_AT_ONCE)):
            sets = [shingles.of(t) for t in part["text"]]
            prefixes, least = zip(*(prefix_keys(s, percent) for s in sets))
            yield pd.DataFrame({"doc_id": part["doc_id"], "n_shingles": [len(s) for s in sets],
                                "set_key": [xxhash.xxh3_128_digest(s.tobytes()) for s in sets],
                                "short": [np.frombuffer(parity_sketch(s, SHORT_PLACES), "i8") for s in sets],
                                "sketch": [parity_sketch(s) for s in sets], "prefixes": prefixes, "least": least})

    described = store(docs.select("doc_id", "text").mapInPandas(
        describe, "doc_id long, n_shingles long, set_key binary, short array<long>, sketch binary, prefixes array<long>, least int"), "shingle-sets")
    sets = described.where("n_shingles > 0").groupBy("set_key").agg(F.min("doc_id").alias("first"))
    several = (described.select(F.explode("prefixes").alias("prefix")).groupBy("prefix").count()
               .where("count > 1").select("prefix"))
    several = store(several, "shared-prefixes")
    shared = spark.sparkContext.broadcast(bit_filter(several, "prefix", several.count()))

    def keep_shared(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            batch["prefixes"] = [p[in_filter(shared.value, p)] for p in batch["prefixes"]]
            yield batch

    # Of equal sets only the first document goes on.
    keys = store(described.select("doc_id", "least", "prefixes").mapInPandas(
        keep_shared, "doc_id long, least int, prefixes array<long>").where(F.size("prefixes") >= F.col("least"))
        .join(sets.select(F.col("first").alias("doc_id")), "doc_id", "left_semi")
        .select("doc_id", "least", F.explode("prefixes").alias("prefix")), "prefixes")
    together = keys.groupBy("prefix").agg(F.count("*").alias("n")).where("n > 1")
    # Of the shared prefixes in order of frequency, a partner has ``least``. So the two still share one when each
    # leaves out its ``least - 1`` most frequent ones, which are those that documents have in common by chance.
    by_count = Window.partitionBy("doc_id").orderBy(F.desc("n"), "prefix")
    rare = store(keys.join(together, "prefix").withColumn("place", F.row_number().over(by_count))
                 .where("place >= least").select("doc_id", "prefix").distinct(), "rare-prefixes")
    families = store(candidate_families(described, store(different_groups(rare), "different-groups"), percent, store), "families")
    members = families.join(described.select(F.col("doc_id").alias("node"), "n_shingles"), "node")
    blocks = members.groupBy("component").agg(F.ceil(F.sum("n_shingles") / block_shingles).alias("blocks"))
    # A family too large for one task is cut into blocks, and every two blocks meet in a task of their own.
    block = F.pmod(F.xxhash64("doc_id"), F.col("blocks"))
    tasks = (families.join(blocks, "component").withColumnRenamed("node", "doc_id")
             .join(likely_among(docs.select("doc_id", "text"), "doc_id", families, "node"), "doc_id")
             .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
             .select("component", F.least(block, "other").alias("i"), F.greatest(block, "other").alias("j"), "doc_id", "text"))

    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        shingles = Shingles(shingle_words)
        sets = [shingles.of(t) for t in rows["text"]]
        ids = rows["doc_id"].to_numpy()[[len(s) > 0 for s in sets]]
        return pd.DataFrame({"a": ids, "b": linked(ids, [s for s in sets if len(s)], percent)})

    links = tasks.groupBy("component", "i", "j").applyInPandas(compare, "a long, b long").where("a != b")
    components = connected_components(links)
    of_set = (sets.join(components, sets["first"] == components["node"], "left")
              .select("set_key", F.coalesce("component", "first").alias("component")))
    return described.drop("prefixes", "least", "short", "sketch").join(of_set, "set_key", "left").select(
        "doc_id", "n_shingles", F.when(F.col("n_shingles") > 0, F.col("component")).otherwise(F.col("doc_id"))
        .alias("component_id"))
