"""Best-fit packing of tokenised documents into sequences of fixed capacity.

Bulk-synchronous best fit, longest first. Documents are range-sorted by
length, and so are the gaps left at the end of the sequences. In each round
the documents of one length are matched with their successor gaps, the
smallest ones that hold them; where several documents want one gap, they are
served by rank; the gaps shrink, and the next shorter length follows.

A length is a whole number up to the capacity, so the sorted ranges are runs
of equal lengths, and a round moves whole runs: "documents 500 to 899 of
length 700 go two by two into sequences 40 to 239". The rounds therefore work
on at most ``capacity`` counts, however many documents there are, while Spark
counts the lengths, ranks the documents within them, and looks every
document's place up in the list of moves.
"""

from __future__ import annotations

import struct
import zlib
from collections import defaultdict
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark import SparkFiles, TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..session import work_path
from ..sources.tables import write_and_reload
from .chunks import ship_file
from .tokenizer_files import byte_level_encoder

PIECES = ("doc_id string, piece int, start long, length long, ids_crc32 long, "
          "task int, rank_in_task long")
MOVES = "length long, first_rank long, last_rank long, first_sequence long, per_sequence long, first_offset long"


@lru_cache(maxsize=2)
def _encoder(name: str) -> Callable[[str], list[int]]:
    return byte_level_encoder(SparkFiles.get(name))[0]


def cut(length: int, capacity: int) -> list[tuple[int, int]]:
    """``(start, length)`` of the pieces of a document: full ones, after a first one that may be shorter."""
    first = length % capacity or min(length, capacity)
    return [(0, first)] + [(start, capacity) for start in range(first, length, capacity)]


def tokenize_pieces(docs: DataFrame, tokenizer_path: str, capacity: int, separator: int) -> DataFrame:
    """The pieces of every document's ids, each document ended by ``separator``.

    Besides the piece itself, a row holds its task and its rank among the
    task's pieces of the same length, from which global ranks follow without
    sorting all pieces of a popular length in one place.
    """
    name = ship_file(docs, tokenizer_path)
    end = struct.pack("<I", separator)

    def pieces(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encode, task, seen = _encoder(name), TaskContext.get().partitionId(), defaultdict(int)
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"], batch["text"]):
                packed = np.array(encode(text or ""), "<u4").tobytes() + end
                for i, (start, length) in enumerate(cut(len(packed) // 4, capacity)):
                    part = packed[4 * start:4 * (start + length)]
                    rows.append((doc_id, i, start, length, zlib.crc32(part), task, seen[length]))
                    seen[length] += 1
            yield pd.DataFrame(rows, columns=["doc_id", "piece", "start", "length", "ids_crc32", "task", "rank_in_task"])

    ids = docs.select(F.col("doc_id").cast("string"), "text")  # as text, so that a null leaves long ids exact
    return ids.mapInPandas(pieces, PIECES).withColumn("doc_id", F.col("doc_id").cast("long"))


def best_fit_moves(counts: dict[int, int], capacity: int) -> list[tuple[int, int, int, int, int, int]]:
    """Where the pieces of each length go, as runs (the columns of ``MOVES``).

    ``counts`` has the number of pieces by length. A move puts pieces
    ``first_rank`` to ``last_rank`` of a length into consecutive sequences from
    ``first_sequence`` on, ``per_sequence`` in each, from ``first_offset`` on.
    """
    gaps: dict[int, list[tuple[int, int]]] = defaultdict(list)  # gap -> runs (first sequence, number)
    moves, sequences = [], 0
    for length in sorted(counts, reverse=True):
        rank, waiting = 0, counts[length]
        successors = iter(sorted(g for g, runs in gaps.items() if g >= length and runs))
        gap = next(successors, None)
        while waiting:
            if gap is None:  # nothing open holds this length: open as many sequences as it fills
                each = capacity // length
                gaps[capacity].append((sequences, -(-waiting // each)))
                sequences += -(-waiting // each)
                gap = capacity
            each = gap // length
            while waiting and gaps[gap]:
                first, number = gaps[gap].pop()
                whole = min(number, waiting // each)
                if whole:
                    moves.append((length, rank, rank + whole * each - 1, first, each, capacity - gap))
                    gaps[gap - each * length].append((first, whole))
                    rank, waiting = rank + whole * each, waiting - whole * each
                if whole < number and waiting:  # the last sequence takes fewer than it could
                    moves.append((length, rank, rank + waiting - 1, first + whole, waiting, capacity - gap))
                    gaps[gap - waiting * length].append((first + whole, 1))
                    rank, waiting, whole = rank + waiting, 0, whole + 1
                if whole < number:
                    gaps[gap].append((first + whole, number - whole))
            gap = next(successors, None)
    return moves


def assign_sequences(pieces: DataFrame, capacity: int) -> DataFrame:
    """Adds ``sequence_id`` and ``offset`` to stored pieces that carry ``length, task, rank_in_task``.

    Only the counts by length (at most ``capacity`` rows) reach the driver,
    and the moves sent back are about as few; all else is joined on length.
    """
    spark = pieces.sparkSession
    by_task = pieces.groupBy("length", "task").agg(F.count("*").alias("n"))
    counts = {r["length"]: r["n"] for r in by_task.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    moves = spark.createDataFrame(best_fit_moves(counts, capacity), MOVES)
    before = Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    ranks = by_task.select("length", "task", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("before"))
    ranked = pieces.join(ranks, ["length", "task"]).withColumn("rank", F.col("before") + F.col("rank_in_task"))
    placed = ranked.join(F.broadcast(moves), (ranked["length"] == moves["length"])
                         & ranked["rank"].between(moves["first_rank"], moves["last_rank"])).drop(moves["length"])
    place = F.col("rank") - F.col("first_rank")
    return placed.select(
        *[c for c in pieces.columns if c not in ("task", "rank_in_task")],
        (F.col("first_sequence") + F.floor(place / F.col("per_sequence"))).alias("sequence_id"),
        (F.col("first_offset") + place % F.col("per_sequence") * F.col("length")).alias("offset"))


def pack_documents(docs: DataFrame, tokenizer_path: str, capacity: int = 2048, separator: int = 0) -> DataFrame:
    """Pack every document into sequences of at most ``capacity`` tokens.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. Each
    document is its ids followed by ``separator``; a null text is empty, so
    it is the separator alone. Only documents longer than ``capacity`` are
    cut. Repeated rows and null ids are packed like any others; an empty table
    gives no rows. Returns ``doc_id, piece, start, length, ids_crc32,
    sequence_id, offset``. The pieces are stored under ``spark.checkpoint.dir``
    once, since their ranks must not change between the steps.
    """
    spark = docs.sparkSession
    pieces = write_and_reload(spark, tokenize_pieces(docs, tokenizer_path, capacity, separator),
                              work_path(spark, "packing", unique=True))
    return assign_sequences(pieces, capacity)
