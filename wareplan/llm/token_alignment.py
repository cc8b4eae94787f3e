"""Alignment of two tokenizers: which token of one covers the same bytes as which token of the other.

Both tokenizers cut the same bytes. A batch of documents is aligned in
lockstep: one vector holds a pointer into the tokens of each side for every
document still at work, and each step links the two tokens under all pointers
at once, then advances whichever token ends first, or both where they end
together, which also cuts a group. Finished documents leave the vector.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import sentencepiece
from pyspark import SparkFiles
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import work_path
from ..sources.tables import write_table
from .chunks import ship_file
from .tokenizer_files import byte_level_encoder

BATCH_CHARS = 4_000_000
TRACK = 512  # tokens after which a long document goes on as a further track
TABLE_PAIRS = 2_000_000  # id pairs whose counts travel to every task; those of rarer pairs are joined


class Vocabularies:
    """Encodes texts with both tokenizers: A byte-level BPE, B sentencepiece with byte fallback."""

    def __init__(self, a_path: str, b_path: str):
        self._encode_a, self.a_bytes = byte_level_encoder(a_path)
        self._b = sentencepiece.SentencePieceProcessor(model_file=b_path)
        pieces = [self._b.id_to_piece(i) for i in range(self._b.vocab_size())]
        self.b_bytes = [bytes([int(p[3:5], 16)]) if self._b.is_byte(i) else p.replace("▁", " ").encode()
                        for i, p in enumerate(pieces)]
        self.a_sizes, self.b_sizes = (np.array([len(t) for t in side]) for side in (self.a_bytes, self.b_bytes))
        #: A link is its A id times the number of B ids, plus its B id.
        self.link_type = "<u4" if len(self.a_bytes) * len(pieces) <= 2 ** 32 else "<i8"
        # How a token is written in a document's groups: what follows it says whether its group goes on.
        self.names = np.array([f"{i}{end}" for side, ends in ((self.a_bytes, ",|"), (pieces, ",;")) for end in ends
                               for i in range(len(side))], dtype=object)

    def encode(self, texts: list[str]) -> tuple[list[list[int]], list[list[int]]]:
        """The ids of both sides; none where the tokens of a side don't spell a space and the text."""
        a, b = [self._encode_a(" " + t) if t else [] for t in texts], self._b.encode(texts, num_threads=1)
        for i, text in enumerate(texts):
            data = b" " + text.encode()
            if not text or any(b"".join(map(side.__getitem__, ids[i])) != data for side, ids in ((self.a_bytes, a), (self.b_bytes, b))):
                a[i], b[i] = [], []
        return a, b


def lockstep(a_ends: np.ndarray, b_ends: np.ndarray, last: np.ndarray, track: int = TRACK
             ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Links of two rows of tokens, given by where each token ends: places of both tokens, and whether both end there.

    ``last`` has the place of each document's last A token. A long document is
    several tracks, begun about every ``track`` tokens where both sides end,
    so that it takes no more steps than the others.
    """
    stops = np.arange(track, len(a_ends), track)
    while True:  # move each stop on to the next A token that ends together with a B token
        apart = b_ends[np.searchsorted(b_ends, a_ends[stops])] != a_ends[stops]
        if not apart.any():
            break
        stops[apart] += 1
    stops = np.union1d(stops, last)
    a = np.concatenate([[0], stops[:-1] + 1])
    b = np.concatenate([[0], np.searchsorted(b_ends, a_ends[stops[:-1]]) + 1])
    # A link is kept at the sum of its two places, which no other link has.
    of_a, cut = np.full(len(a_ends) + len(b_ends), -1, "i4"), np.zeros(len(a_ends) + len(b_ends), bool)
    while len(a):
        a_end, b_end = a_ends[a], b_ends[b]
        together = a_end == b_end
        of_a[a + b] = a
        cut[a + b] = together
        finished = a == stops
        done = finished & together
        a, b = a + (a_end <= b_end), b + (b_end <= a_end)
        if done.any():
            a, b, stops = a[~done], b[~done], stops[~done]
    found = np.flatnonzero(of_a >= 0)
    return of_a[found].astype("i8"), found - of_a[found], cut[found]


def group_digests(vocabularies: Vocabularies, a: np.ndarray, b: np.ndarray, a_cut: np.ndarray, b_cut: np.ndarray,
                  starts: np.ndarray) -> list[str]:
    """SHA-256 of each document's groups, written like ``a1,a2|b1;a3|b2,b3``; ``starts``: places of documents in A plus B."""
    names, size_a, size_b = vocabularies.names, len(vocabularies.a_bytes), len(vocabularies.b_bytes)
    a_group, b_group = np.cumsum(a_cut) - a_cut, np.cumsum(b_cut) - b_cut
    b_before = np.concatenate([[0], np.flatnonzero(b_cut) + 1])
    a_before = np.flatnonzero(a_cut) + 1
    written = np.empty(len(a) + len(b), dtype=object)
    written[np.arange(len(a)) + b_before[a_group]] = names[a + a_cut * size_a]
    written[np.arange(len(b)) + a_before[b_group]] = names[2 * size_a + b + b_cut * size_b]
    return [hashlib.sha256("".join(written[i:j].tolist())[:-1].encode()).hexdigest() if i < j else ""
            for i, j in zip(starts[:-1], starts[1:])]


def aligned(texts: list[str], vocabularies: Vocabularies) -> pd.DataFrame:
    """``n_a, n_b, n_groups, n_links, groups_sha256`` and the linked ids (``links``, packed) of each text."""
    a_lists, b_lists = vocabularies.encode(texts)
    n_a, n_b = (np.array([len(ids) for ids in lists], "i8") for lists in (a_lists, b_lists))
    a, b = (np.concatenate([np.array(ids, "i8") for ids in lists]) for lists in (a_lists, b_lists))
    out = pd.DataFrame({"n_a": n_a, "n_b": n_b, "n_groups": 0, "n_links": 0, "groups_sha256": "", "links": b""})
    if not len(a):
        return out
    to_a, to_b = np.cumsum(n_a), np.cumsum(n_b)
    a_place, b_place, cut = lockstep(np.cumsum(vocabularies.a_sizes[a]), np.cumsum(vocabularies.b_sizes[b]), to_a[n_a > 0] - 1)
    a_cut, b_cut = np.zeros(len(a), bool), np.zeros(len(b), bool)
    a_cut[a_place[cut]] = b_cut[b_place[cut]] = True
    ends = np.searchsorted(a_place, to_a)
    starts = np.concatenate([[0], ends[:-1]])
    links = (a[a_place] * len(vocabularies.b_bytes) + b[b_place]).astype(vocabularies.link_type)
    out["n_groups"] = np.diff(np.concatenate([[0], np.cumsum(a_cut)])[np.concatenate([[0], to_a])])
    out["n_links"] = ends - starts
    out["groups_sha256"] = group_digests(vocabularies, a, b, a_cut, b_cut, np.concatenate([[0], to_a + to_b]))
    out["links"] = [links[i:j].tobytes() for i, j in zip(starts, ends)]
    return out


@lru_cache(maxsize=1)
def _vocabularies(a_name: str, b_name: str) -> Vocabularies:
    return Vocabularies(SparkFiles.get(a_name), SparkFiles.get(b_name))


def batches_of(rows: pd.DataFrame, sizes: pd.Series, most: int) -> Iterator[pd.DataFrame]:
    """The rows in parts of about ``most`` by their summed sizes."""
    for _, part in rows.groupby(sizes.cumsum() // most):
        yield part


def pair_counts(documents: DataFrame, link_type: str, b_size: int) -> DataFrame:
    """``link, n, best``: how often each id pair is linked, and whether no pair of its B id is linked more often."""
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for part in batches_of(batch, batch["n_links"], BATCH_CHARS):
                links, n = np.unique(np.frombuffer(b"".join(part["links"]), link_type), return_counts=True)
                yield pd.DataFrame({"link": links.astype("i8"), "n": n})

    spark = documents.sparkSession
    counted = documents.select("n_links", "links").mapInPandas(count, "link long, n long").groupBy("link").agg(F.sum("n").alias("n"))
    counted = counted.withColumn("b", F.col("link") % b_size)
    path = work_path(spark, "id-pairs", unique=True)
    write_table(counted, path)
    counted = spark.read.parquet(path)
    highest = counted.groupBy("b").agg(F.max("n").alias("highest"))
    return counted.join(highest, "b").select("link", "n", (F.col("n") == F.col("highest")).alias("best"))


def frequent(pairs: DataFrame, most: int) -> pd.DataFrame:
    """The most frequent pairs, as many as ``most`` at the most, sorted by link."""
    by_power = dict(pairs.groupBy(F.floor(F.log2("n")).cast("int").alias("power")).count().collect())
    power, kept = max(by_power, default=0) + 1, 0
    while power > 0 and kept + by_power.get(power - 1, 0) <= most:
        power -= 1
        kept += by_power.get(power, 0)
    return pairs.where(F.floor(F.log2("n")) >= power).toPandas().sort_values("link", ignore_index=True)


def align_documents(docs: DataFrame, a_path: str, b_path: str, table_pairs: int = TABLE_PAIRS) -> DataFrame:
    """``doc_id, n_a, n_b, n_groups, n_links, n_best, count_sum, groups_sha256`` for every row of ``docs`` (``doc_id, text``).

    A space and the text are encoded by tokenizer A (a byte-level BPE file),
    the text by B (a sentencepiece model that adds the space itself), both
    without special tokens. Tokens that share a byte are linked, and groups
    are cut where both sides end. An id pair's count is its number of links in
    all documents: ``count_sum`` adds it up over a document's links, and
    ``n_best`` counts links whose B id has no pair with a higher count.

    A text that is null or empty, or that one of the tokenizers does not
    reproduce, has no tokens: zeros and an empty digest. Repeated rows count
    each time; other columns are ignored; an empty table gives no rows. Counts
    of the ``table_pairs`` most frequent pairs are sent to all tasks, and links
    of rarer pairs are joined with theirs.
    """
    spark = docs.sparkSession
    a_name, b_name = ship_file(docs, a_path), ship_file(docs, b_path)
    vocabularies = Vocabularies(a_path, b_path)
    link_type, b_size = vocabularies.link_type, len(vocabularies.b_bytes)

    def align(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        known = _vocabularies(a_name, b_name)
        for batch in batches:
            texts = batch["text"].fillna("")
            for part in batches_of(batch.assign(text=texts), texts.str.len(), BATCH_CHARS):
                yield aligned(part["text"].tolist(), known).assign(doc_id=part["doc_id"].to_numpy())

    counts = "n_a long, n_b long, n_groups long, n_links long"
    path = work_path(spark, "aligned", unique=True)
    ids = docs.select(F.col("doc_id").cast("string"), "text")  # as text, so that a null leaves long ids exact
    write_table(ids.mapInPandas(align, f"{counts}, groups_sha256 string, links binary, doc_id string")
                .withColumn("row", F.monotonically_increasing_id()), path, options={"compression": "zstd"})
    documents = spark.read.parquet(path)
    pairs = pair_counts(documents, link_type, b_size)
    top = frequent(pairs, table_pairs)
    table = spark.sparkContext.broadcast((top["link"].to_numpy("i8").astype(link_type), top["n"].to_numpy("i8"), top["best"].to_numpy(bool)))

    def look_up(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        known, n, best = table.value
        for batch in batches:
            for part in batches_of(batch, batch["n_links"], BATCH_CHARS):
                links = np.frombuffer(b"".join(part["links"]), link_type)
                places = np.minimum(np.searchsorted(known, links), len(known) - 1) if len(known) else np.zeros(len(links), "i8")
                found = known[places] == links if len(known) else np.zeros(len(links), bool)
                ends = np.concatenate([[0], part["n_links"].cumsum()])
                total = lambda values: np.diff(np.concatenate([[0], np.cumsum(values)])[ends])
                rare = total(~found)
                left = np.split(links[~found].astype("i8"), np.cumsum(rare)[:-1])
                yield part.drop(columns="links").assign(
                    n_best=total(found & best[places] if len(known) else found),
                    count_sum=total(np.where(found, n[places], 0) if len(known) else found), rare=left)

    looked = documents.mapInPandas(look_up, f"{counts}, groups_sha256 string, doc_id string, row long, "
                                            "n_best long, count_sum long, rare array<long>")
    if len(top) < pairs.count():
        looked_path = work_path(spark, "looked-up", unique=True)
        write_table(looked, looked_path)
        looked = spark.read.parquet(looked_path)
        rest = (looked.select("row", F.explode("rare").alias("link")).groupBy("row", "link").agg(F.count("*").alias("times"))
                .join(pairs, "link").groupBy("row").agg(F.sum(F.col("times") * F.col("n")).alias("more"),
                                                        F.sum(F.when(F.col("best"), F.col("times")).otherwise(0)).alias("more_best")))
        looked = looked.join(rest, "row", "left").withColumns({
            "count_sum": F.col("count_sum") + F.coalesce("more", F.lit(0)), "n_best": F.col("n_best") + F.coalesce("more_best", F.lit(0))})
    return looked.select(F.col("doc_id").cast("long").alias("doc_id"), "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum",
                         "groups_sha256")
