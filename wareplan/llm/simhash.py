"""Near-duplicate documents by SimHash fingerprints, joined exactly through vantage-point trees.

A tree deals fingerprints into shards by their Hamming distance to vantage
points. Two fingerprints within reach of each other lie on the same side of
a split, or both lie on its rim: by the triangle inequality their distances to
the vantage point differ by no more than the distance between them. So every
split has three branches (near, far and rim), every close pair meets in some
shard, and a shard prunes its own pairs with a tree of its own.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import work_path
from ..sources.tables import write_and_reload
from .components import connected_components

SEED = 42
#: Fingerprints in a shard; at most so many shards' worth of splits are made for very large corpora.
SHARD_POINTS, MOST_SHARDS = 50_000, 4_000
#: The tree is fitted on a sample of this share of the fingerprints, of this size at most.
SAMPLE_SHARE, SAMPLE_POINTS = 1 / 16, 1_000_000
SHINGLES_AT_ONCE = 1 << 18


def fingerprint(text: str | None, shingle_words: int = 3) -> int:
    """The SimHash of a text's word shingles, repeats included: a bit is set if over half the hashes have it."""
    words = (text or "").encode().lower().split()  # bytes: only A-Z change, only ASCII white space splits
    if not words:
        return 0
    joined, size = b" ".join(words), min(shingle_words, len(words))
    ends = np.cumsum(np.fromiter(map(len, words), "i8", len(words)) + 1) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])[:len(words) - size + 1]
    spans, digest = list(zip(starts.tolist(), ends[size - 1:].tolist())), xxhash.xxh64_intdigest
    counts = np.zeros(64, "i8")
    for i in range(0, len(spans), SHINGLES_AT_ONCE):
        part = spans[i:i + SHINGLES_AT_ONCE]
        hashes = np.fromiter((digest(joined[a:z], SEED) for a, z in part), "<u8", len(part))
        counts += np.unpackbits(hashes.view("u1").reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype="i8")
    return int.from_bytes(np.packbits(2 * counts > len(spans), bitorder="little").tobytes(), "little")


class Split(NamedTuple):
    vantage: np.uint64
    radius: int
    near: Split | Leaf
    far: Split | Leaf
    rim: Split | Leaf


class Leaf(NamedTuple):
    first: int  # number of its first shard
    blocks: int  # more than 1 if it is too large and can't be split: then every two blocks share a shard


class VantageTree:
    """Deals fingerprints into numbered shards so that any two within ``reach`` bits meet in one."""

    def __init__(self, codes: np.ndarray, reach: int, capacity: int, weight: float = 1.0):
        """``codes`` are those to deal, or a sample of which each stands for ``weight`` fingerprints."""
        self.reach, self.shards = reach, 0
        self._capacity, self._weight = capacity, weight
        self.root = self._grow(codes)

    def _grow(self, codes: np.ndarray) -> Split | Leaf:
        expected = len(codes) * self._weight
        best = self._best_split(codes) if expected > self._capacity and len(codes) > 16 else None
        if best is None:
            blocks = max(1, int(-(-expected // self._capacity)))
            leaf = Leaf(self.shards, blocks)
            self.shards += blocks * (blocks + 1) // 2
            return leaf
        vantage, radius = best
        distances = np.bitwise_count(codes ^ vantage).astype("i4")
        return Split(vantage, radius, *(self._grow(codes[side]) for side in self._sides(distances, radius)))

    def _sides(self, distances: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        near = distances <= radius
        return near, ~near, (distances > radius - self.reach) & (distances <= radius + self.reach)

    def _best_split(self, codes: np.ndarray) -> tuple[np.uint64, int] | None:
        """The vantage point and radius, of a few tried, that leave the least work; none if a branch stays too large."""
        some, best = codes[::-(-len(codes) // 2048)], (0.98, None)
        for vantage in some[::-(-len(some) // 12)]:
            below = np.concatenate([np.zeros(self.reach, "i8"), np.cumsum(np.bincount(
                np.bitwise_count(some ^ vantage), minlength=65)), np.full(self.reach, len(some))]) / len(some)
            near = below[self.reach:-self.reach]
            rim = below[2 * self.reach:] - below[:-2 * self.reach]
            work = near ** 1.4 + (1 - near) ** 1.4 + rim ** 1.4
            work[np.maximum(np.maximum(near, 1 - near), rim) > 0.9] = 9
            radius = int(work.argmin())
            if work[radius] < best[0] or best[1] is None and work[radius] < 9:
                best = (work[radius], (vantage, radius))
        return best[1]

    def deal(self, codes: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
        """``shard, places`` of all codes: a code near a boundary is in several shards."""
        waiting = [(self.root, np.arange(len(codes)))]
        while waiting:
            node, places = waiting.pop()
            if not len(places):
                continue
            if isinstance(node, Split):
                distances = np.bitwise_count(codes[places] ^ node.vantage).astype("i4")
                waiting += [(branch, places[side]) for branch, side in zip(node[2:], self._sides(distances, node.radius))]
            elif node.blocks == 1:
                yield node.first, places
            else:
                own = (codes[places] * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(32)).astype("i8") % node.blocks
                other = np.arange(node.blocks)[:, None]
                low, high = np.minimum(own, other), np.maximum(own, other)
                shards = (node.first + high * (high + 1) // 2 + low).ravel()
                order = np.argsort(shards, kind="stable")
                numbers, starts = np.unique(shards[order], return_index=True)
                yield from zip(numbers.tolist(), np.split(np.tile(places, node.blocks)[order], starts[1:]))


def representatives(codes: np.ndarray, reach: int) -> np.ndarray:
    """For each of the distinct ``codes``, the place of one that links of at most ``reach`` bits lead to, the same for all so linked."""
    root = np.arange(len(codes))
    for _, places in VantageTree(codes, reach, 256).deal(codes):
        for i in range(0, len(places), 512):
            near = np.bitwise_count(codes[places[i:i + 512], None] ^ codes[places[None, i:]]) <= reach
            a, b = (places[i + side] for side in np.nonzero(near))
            while True:
                low, high = np.minimum(root[a], root[b]), np.maximum(root[a], root[b])
                apart = low != high
                if not apart.any():
                    break
                a, b = a[apart], b[apart]
                np.minimum.at(root, high[apart], low[apart])
                while (root[root] != root).any():
                    root = root[root]
    return root


def links(points: DataFrame, reach: int, shard_points: int) -> DataFrame:
    """``a, b``: links between distinct fingerprints (``code``) that tie together all within ``reach`` bits of each other."""
    number = points.count()
    capacity, weight, sample = max(shard_points, number // MOST_SHARDS), 1.0, np.array([], "u8")
    if number > capacity:
        share = min(SAMPLE_SHARE, SAMPLE_POINTS / number)
        chosen = points.where(F.pmod(F.xxhash64("code"), F.lit(1 << 40)) < int(share * (1 << 40))).select("code")
        sample, weight = chosen.toPandas()["code"].to_numpy("i8").view("u8"), 1 / share
    tree = points.sparkSession.sparkContext.broadcast(VantageTree(np.sort(sample), reach, capacity, weight))

    def deal(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            codes = batch["code"].to_numpy("i8")
            for shard, places in tree.value.deal(codes.view("u8")):
                yield pd.DataFrame({"shard": shard, "code": codes[places]})

    def link(rows: pd.DataFrame) -> pd.DataFrame:
        codes = rows["code"].to_numpy("i8")
        return pd.DataFrame({"a": codes, "b": codes[representatives(codes.view("u8"), reach)]})

    return (points.select("code").mapInPandas(deal, "shard long, code long").groupBy("shard")
            .applyInPandas(link, "a long, b long").where("a != b"))


def simhash_components(docs: DataFrame, shingle_words: int = 3, reach: int = 2, shard_points: int = SHARD_POINTS) -> DataFrame:
    """``doc_id, fingerprint, component_id`` for every row of ``docs`` (``doc_id, text``; other columns are ignored).

    Words are runs without ASCII white space, with A-Z lower-cased. A text of
    fewer words than a shingle is one shingle; a null text or one without
    words has the fingerprint 0. Fingerprints (16 hex digits) are linked when
    at most ``reach`` bits differ. ``component_id`` is the smallest id among
    the rows whose fingerprints are reached by links, the row's own included;
    it is null only if all of them have a null id. Repeated rows and ids stay
    rows of their own. An empty table gives no rows.
    """
    spark = docs.sparkSession
    store = lambda df, name: write_and_reload(spark, df, work_path(spark, name, unique=True))

    def describe(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            codes = np.array([fingerprint(t, shingle_words) for t in batch["text"]], "u8")
            yield pd.DataFrame({"doc_id": batch["doc_id"], "code": codes.view("i8")})

    ids = docs.select(F.col("doc_id").cast("string"), "text")  # as text, so that a null leaves long ids exact
    described = store(ids.mapInPandas(describe, "doc_id string, code long").withColumn("doc_id", F.col("doc_id").cast("long")),
                      "fingerprints")
    points = store(described.groupBy("code").agg(F.min("doc_id").alias("first")), "distinct-fingerprints")
    tied = connected_components(links(points, reach, shard_points)).join(points.withColumnRenamed("code", "node"), "node")
    least = tied.groupBy("component").agg(F.min("first").alias("least"))
    tied = tied.join(least, "component").select(F.col("node").alias("code"), "least")
    of_code = points.join(tied, "code", "left").select("code", F.coalesce("least", "first").alias("component_id"))
    return described.join(of_code, "code", "left").select(
        "doc_id", F.lower(F.lpad(F.hex("code"), 16, "0")).alias("fingerprint"), "component_id")
