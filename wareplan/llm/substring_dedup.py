"""Removing passages that occur more than once anywhere in a corpus, by suffix arrays.

Every string of ``length`` bytes has an anchor: the smallest hash among the
short byte runs inside it. Equal strings have equal anchors, so only text
around anchors that occur at least twice can repeat, and it can only repeat
around the same anchor. One pass counts the anchors; a second one cuts out, for each
anchor that is not unique, the stretch of text whose strings it anchors, and
deals these stretches into shards by anchor. A shard builds one suffix array over
its different stretches and finds the strings that start more than once. A text
whose words go round in circles has the same stretch at many places; it is cut
out once, with all its places.

Anchors so common that their stretches would not fit a shard are merged across
shards by Spark instead, string by string, by their 128-bit digests.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import work_path
from ..sources.tables import write_and_reload
from .hashes import bit_filter, in_filter, mixed

RUN = 32  # bytes of the runs that serve as anchors
BLOCK = 1 << 22  # strings looked at together; bounds the memory that a very long text takes
BASE = 0x9E3779B97F4A7C15 | 1
SHARD_ROWS = 8_000
STRETCHES_AT_ONCE = 4_000


def _powers(base: int) -> np.ndarray:
    factors = np.full(BLOCK + 1024, base, "u8")
    factors[0] = 1
    return np.cumprod(factors, dtype="u8")


class Anchors:
    """Finds the anchors of the strings of a text."""

    def __init__(self, length: int):
        self._length, self._up, self._down = length, _powers(BASE), _powers(pow(BASE, -1, 2 ** 64))

    def of(self, data: bytes) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
        """Anchor, first and last start of the strings it anchors, and a hash of their stretch of text, in blocks."""
        for begin in range(0, len(data) - self._length + 1, BLOCK):
            part = np.frombuffer(data, "u1", min(BLOCK + self._length - 1, len(data) - begin), begin)
            n, width = len(part) - RUN + 1, self._length - RUN + 1
            sums = np.concatenate([np.zeros(1, "u8"), np.cumsum((part + np.uint64(1)) * self._up[:len(part)], dtype="u8")])
            hashes = mixed((sums[RUN:] - sums[:-RUN]) * self._down[:n])
            places = np.arange(n, dtype="u8")
            ordered = hashes & np.uint64(2 ** 64 - 2 ** 24) | places  # of equal hashes the first counts
            padded = np.full(-(-n // width) * width, 2 ** 64 - 1, "u8")
            padded[:n] = ordered
            rows = padded.reshape(-1, width)
            ahead = np.minimum.accumulate(rows, axis=1).ravel()
            behind = np.minimum.accumulate(rows[:, ::-1], axis=1)[:, ::-1].ravel()
            least = np.minimum(behind[:n - width + 1], ahead[width - 1:n]) & np.uint64(2 ** 24 - 1)
            first = np.concatenate([[0], np.flatnonzero(np.diff(least)) + 1])
            last = np.concatenate([first[1:] - 1, [len(least) - 1]])
            content = (sums[last + self._length] - sums[first]) * self._down[first]
            yield hashes[least[first].astype("i8")].view("i8"), first + begin, last + begin, content


def prefix_ranks(text: np.ndarray, group: np.ndarray, depth: int) -> np.ndarray:
    """Ranks of all suffixes by group and their first ``depth`` bytes (8 times a power of two).

    Larsson-Sadakane refinement: suffixes sorted by some bytes are sorted by
    twice as many by the ranks of what follows, and only those that still
    share a rank are sorted again.
    """
    n = len(text)
    padded = np.concatenate([text, np.zeros(8, "u1")]).astype("u8")
    first = np.zeros(n, "u8")
    for i in range(8):
        first = first << np.uint64(8) | padded[i:i + n]
    order = np.lexsort((first, group))
    new = np.concatenate([[True], (np.diff(first[order]) != 0) | (np.diff(group[order]) != 0)])
    rank = np.zeros(n + depth, "i8")
    rank[order] = np.flatnonzero(new)[np.cumsum(new) - 1] + 1
    known = 8
    while known < depth:
        ranks = rank[order]
        tied = np.flatnonzero(np.concatenate([[False], ranks[1:] == ranks[:-1]]) | np.concatenate(
            [ranks[1:] == ranks[:-1], [False]]))
        if not len(tied):
            break
        own, following = ranks[tied], rank[order[tied] + known]
        again = np.lexsort((following, own))
        order[tied] = order[tied][again]
        own, following = own[again], following[again]
        new = np.concatenate([[True], (np.diff(own) != 0) | (np.diff(following) != 0)])
        rank[order[tied]] = tied[np.flatnonzero(new)[np.cumsum(new) - 1]] + 1
        known *= 2
    return rank


def repeated_starts(anchors: list[int], stretches: list[bytes], length: int) -> list[np.ndarray]:
    """For different stretches of text, whether each of their strings starts anywhere else in them."""
    text = np.frombuffer(b"".join(stretches), "u1")
    sizes = np.array([len(s) for s in stretches])
    begins = np.concatenate([[0], np.cumsum(sizes)[:-1]])
    depth = 8
    while depth * 2 <= length:
        depth *= 2
    rank = prefix_ranks(text, np.repeat(pd.factorize(np.array(anchors))[0], sizes), depth)
    owned = np.concatenate([np.arange(b, b + s - length + 1) for b, s in zip(begins, sizes)])
    # Strings are equal if their first and their last ``depth`` bytes are, and so if these two ranks are.
    key = rank[owned] * (len(text) + 1) + rank[owned + length - depth]
    _, inverse, counts = np.unique(key, return_inverse=True, return_counts=True)
    return np.split(counts[inverse] > 1, np.cumsum(sizes - length + 1)[:-1])


def _ranges(flags: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First and last places of the runs of true flags."""
    edges = np.flatnonzero(np.diff(np.concatenate([[False], flags, [False]]).astype("i1")))
    return edges[::2], edges[1::2] - 1


def _placed(places: np.ndarray, firsts: list[int], lasts: list[int]) -> list[tuple[int, int]]:
    """Ranges within a stretch as ranges of its text, for each place of the stretch; those that touch become one."""
    if len(places) == 1:
        return [(places[0] + a, places[0] + z) for a, z in zip(firsts, lasts)]
    begins, ends = (np.add.outer(places, np.array(r, "i8")).ravel() for r in (firsts, lasts))
    return [(a, z - 1) for a, z in merged(begins, ends + 1)] if len(begins) else []


def repeated_ranges(docs: DataFrame, length: int, shard_rows: int) -> DataFrame:
    """``text_key, first, last``: the starts of strings that occur more than once, as ranges (``docs``: ``text_key, text``)."""
    spark = docs.sparkSession

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        anchors = Anchors(length)
        for batch in batches:
            found = [(a, a[np.unique(content, return_index=True)[1]])
                     for t in batch["text"] if t for a, _, _, content in anchors.of(t.encode())]
            if found:
                every, different = (np.concatenate(a) for a in zip(*found))
                anchor, n = np.unique(every, return_counts=True)
                yield pd.DataFrame({"anchor": anchor, "n": n, "stretches": np.unique(different, return_counts=True)[1]})

    shared = write_and_reload(spark, docs.select("text").mapInPandas(count, "anchor long, n long, stretches long")
                              .groupBy("anchor").agg(F.sum("n").alias("n"), F.sum("stretches").alias("stretches"))
                              .where("n > 1"), work_path(spark, "anchors", unique=True))
    number, stretches = shared.agg(F.count("*"), F.coalesce(F.sum("stretches"), F.lit(0))).first()
    common = np.array(sorted(r["anchor"] for r in shared.where(F.col("stretches") > shard_rows).select("anchor").collect()), "i8")
    shards = max(1, -(-stretches // shard_rows))
    filters = spark.sparkContext.broadcast((bit_filter(shared, "anchor", number), common))

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        anchors, (bitmap, common) = Anchors(length), filters.value
        for batch in batches:
            rows = []
            table = lambda: pd.DataFrame(rows, columns=["text_key", "anchor", "places", "stretch", "common"], dtype=object)
            for key, text in zip(batch["text_key"], batch["text"]):
                data = (text or "").encode()
                for anchor, first, last, _ in anchors.of(data):
                    kept = np.flatnonzero(in_filter(bitmap, anchor))
                    is_common, different = np.isin(anchor[kept], common), {}
                    for a, f, z, c in zip(anchor[kept].tolist(), first[kept].tolist(), last[kept].tolist(), is_common.tolist()):
                        different.setdefault(data[f:z + length], (a, c, []))[2].append(f)
                    rows += [(key, a, places, stretch, c) for stretch, (a, c, places) in different.items()]
                    if len(rows) >= STRETCHES_AT_ONCE:
                        yield table()
                        rows = []
            yield table()

    cuts = docs.mapInPandas(cut, "text_key binary, anchor long, places array<long>, stretch binary, common boolean")

    def search(rows: pd.DataFrame) -> pd.DataFrame:
        numbers, which = {}, np.empty(len(rows), "i8")
        for i, pair in enumerate(zip(rows["anchor"], rows["stretch"])):
            which[i] = numbers.setdefault(pair, len(numbers))
        pairs, times = list(numbers), np.bincount(which, [len(p) for p in rows["places"]])
        flags = [np.full(len(s) - length + 1, n > 1) for (_, s), n in zip(pairs, times)]
        mixed_anchors = pd.Series([a for a, _ in pairs]).duplicated(keep=False)
        among = np.flatnonzero(mixed_anchors)
        if len(among):
            for i, more in zip(among, repeated_starts([pairs[i][0] for i in among], [pairs[i][1] for i in among], length)):
                flags[i] = flags[i] | more
        ranges = [_ranges(f) for f in flags]
        out = [(key, a, z) for key, places, w in zip(rows["text_key"], rows["places"], which)
               for a, z in _placed(places, *ranges[w])]
        return pd.DataFrame(out, columns=["text_key", "first", "last"], dtype=object)

    in_shards = (cuts.where("not common").groupBy(F.pmod(F.xxhash64("anchor"), F.lit(shards)))
                 .applyInPandas(search, "text_key binary, first long, last long"))
    if not len(common):
        return in_shards

    # A common anchor's stretches are mostly copies, so each different one is looked into once.
    common = write_and_reload(spark, cuts.where("common").select("text_key", "places", "stretch", F.unhex(F.md5("stretch")).alias("key")),
                              work_path(spark, "common", unique=True))
    different = common.groupBy("key").agg(F.first("stretch").alias("stretch"), F.sum(F.size("places")).alias("n"))

    def strings(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            yield rows[["key", "n"]].assign(strings=[
                [xxhash.xxh3_128_digest(s[i:i + length]) for i in range(len(s) - length + 1)] for s in rows["stretch"]])

    def as_ranges(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            ranges = [_ranges(np.bincount(starts) > 0) for starts in rows["starts"]]
            yield pd.DataFrame({"key": rows["key"], "firsts": [a for a, _ in ranges], "lasts": [z for _, z in ranges]})

    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            out = [(key, a, z) for key, *stretch in zip(*(rows[c] for c in ("text_key", "places", "firsts", "lasts")))
                   for a, z in _placed(*stretch)]
            yield pd.DataFrame(out, columns=["text_key", "first", "last"], dtype=object)

    each = (different.mapInPandas(strings, "key binary, n long, strings array<binary>")
            .select("key", "n", F.posexplode("strings").alias("pos", "string")))
    again = each.groupBy("string").agg(F.sum("n").alias("times")).where("times > 1").select("string")
    ranges = (each.join(again, "string").groupBy("key").agg(F.collect_set("pos").alias("starts"))
              .mapInPandas(as_ranges, "key binary, firsts array<long>, lasts array<long>"))
    return in_shards.union(common.drop("stretch").join(ranges, "key").mapInPandas(place, "text_key binary, first long, last long"))


def remove_repeats(docs: DataFrame, length: int = 200, keep_text: bool = False, shard_rows: int = SHARD_ROWS
                   ) -> DataFrame:
    """Remove every byte covered by a string of ``length`` bytes that also starts anywhere else.

    Texts are taken as UTF-8; strings do not cross documents, may overlap, and
    are judged on the input. Adds ``n_bytes, n_removed, n_spans`` (removed runs)
    and ``kept_sha256`` to the columns of ``docs``, except ``text``; with
    ``keep_text``, ``text`` holds what is left, without characters of which
    only some bytes were left. A null text has 0 bytes and stays null. Repeated
    rows of ``length`` bytes or more are removed in full. Columns with any other
    name stay as they are.
    """
    added = ["n_bytes", "n_removed", "n_spans", "kept_sha256"]
    columns = [c for c in docs.columns if c not in added]
    text_key, first_starts, last_starts = free_names(docs, "text_key", "first_starts", "last_starts")
    keyed = docs.select(*columns, F.unhex(F.md5(F.coalesce("text", F.lit("")).cast("binary"))).alias(text_key))
    found = repeated_ranges(keyed.select(F.col(text_key).alias("text_key"), "text"), length, shard_rows)
    ranges = found.groupBy(F.col("text_key").alias(text_key)).agg(F.collect_set(F.struct("first", "last")).alias(first_starts))
    joined = keyed.join(ranges, text_key, "left").select(*columns, F.col(f"{first_starts}.first").alias(first_starts),
                                                         F.col(f"{first_starts}.last").alias(last_starts))
    kept = [c for c in columns if c != "text" or keep_text]

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text, first, last in zip(*(batch.column(c).to_pylist() for c in ("text", first_starts, last_starts))):
                data = (text or "").encode()
                spans = merged(np.array(first), np.array(last) + length) if first else []
                ends = [0] + [e for span in spans for e in span] + [len(data)]
                left = b"".join(data[a:b] for a, b in zip(ends[::2], ends[1::2]))
                rows.append((left.decode(errors="ignore") if text is not None else None,
                             len(data), len(data) - len(left), len(spans), hashlib.sha256(left).hexdigest()))
            new = dict(zip(["text", *added], zip(*rows))) if rows else dict.fromkeys(["text", *added], [])
            types = {"text": pa.string(), "kept_sha256": pa.string()}
            yield pa.RecordBatch.from_arrays(
                [pa.array(new[c], types.get(c, pa.int64())) if c in new else batch.column(c) for c in kept + added], kept + added)

    schema = ", ".join(f"`{c}` {docs.schema[c].dataType.simpleString()}" for c in kept)
    return joined.mapInArrow(remove, f"{schema}, n_bytes long, n_removed long, n_spans long, kept_sha256 string")


def free_names(df: DataFrame, *names: str) -> list[str]:
    """Names for columns of our own, lengthened until ``df`` has none of them."""
    taken = {c.lower() for c in df.columns}
    return [name + "_" * next(n for n in range(len(taken) + 1) if name + "_" * n not in taken) for name in names]


def merged(begins: np.ndarray, ends: np.ndarray) -> list[tuple[int, int]]:
    """Overlapping or touching ranges as one."""
    order = np.argsort(begins, kind="stable")
    begins, ends = begins[order], np.maximum.accumulate(ends[order])
    first = np.concatenate([[True], begins[1:] > ends[:-1]])
    return list(zip(begins[first].tolist(), ends[np.concatenate([first[1:], [True]])].tolist()))
