"""Counting the tokens of each document in flat token files that have no index.

A token file is nothing but ids, one after another, each document closed by a
separator id. Files are cut into blocks of fixed size; a task reads its block
and finds all separators at once with numpy. A document may begin many blocks
before the one that holds its separator, so a prefix scan over each file's
blocks (how many separators came before, and where the last one was) gives
every document its number and length. The scan sees two numbers for each
block; the separators themselves are stored and stay where they are.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..session import work_path
from ..sources.tables import write_and_reload

BLOCKS = "path string, start long, seps array<long>"


def open_location(path: str) -> tuple[fs.FileSystem, str]:
    """The file system and the path within it for a path as Spark writes it (``file:/x``, ``hdfs://host/x``, ``/x``)."""
    if path.startswith("file:"):
        return fs.LocalFileSystem(), "/" + path[5:].lstrip("/")
    return (fs.LocalFileSystem(), path) if path.startswith("/") else fs.FileSystem.from_uri(path)


def token_files(spark: SparkSession, folder: str) -> DataFrame:
    """``path, length`` of every file under ``folder``; contents are not read."""
    return spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(folder).select("path", "length")


def count_tokens(files: DataFrame, separator: int, id_bytes: int = 4, block_ids: int = 1 << 20) -> DataFrame:
    """``path, document long, n_tokens long``: each document's place in its file (from 0) and its length.

    ``files`` has ``path`` and ``length`` (bytes); ids are unsigned and
    little-endian, ``id_bytes`` wide. Separators are not counted. Two
    separators in a row hold an empty document (0 tokens). Ids after the last
    separator are a document too, one that was not closed. An empty file has no
    documents. A length that is no multiple of ``id_bytes`` is an error.
    """
    step = block_ids * id_bytes

    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for path, length, start in zip(batch["path"], batch["length"], batch["start"]):
                if length % id_bytes:
                    raise ValueError(f"{path}: {length} bytes are no whole number of ids")
                system, where = open_location(path)
                with system.open_input_file(where) as f:
                    ids = np.frombuffer(f.read_at(min(step, length - start), start), f"<u{id_bytes}")
                seps = np.flatnonzero(ids == separator) + start // id_bytes
                if start + step >= length and ids[-1] != separator:
                    seps = np.append(seps, length // id_bytes)  # closes the last document
                yield pd.DataFrame({"path": [path], "start": [start], "seps": [seps]}, dtype=object)

    blocks = (files.where("length > 0")
              .select("path", "length", F.explode(F.sequence(F.lit(0), F.col("length") - 1, F.lit(step))).alias("start")))
    tasks = files.sparkSession.sparkContext.defaultParallelism * 4
    found = blocks.repartition(tasks, "path", "start").mapInPandas(scan, BLOCKS)
    found = write_and_reload(files.sparkSession, found, work_path(files.sparkSession, "separators", unique=True))
    before = Window.partitionBy("path").orderBy("start").rowsBetween(Window.unboundedPreceding, -1)
    scanned = found.select("path", "start", F.size("seps").alias("n"), F.array_max("seps").alias("last")).select(
        "path", "start", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("documents_before"),
        F.coalesce(F.max("last").over(before), F.lit(-1)).alias("last_before"))
    ends = found.where(F.size("seps") > 0).join(scanned, ["path", "start"]).select(
        "path", "documents_before", F.posexplode(F.arrays_zip(
            F.col("seps").alias("end"),
            F.concat(F.array("last_before"), F.slice("seps", 1, F.size("seps") - 1)).alias("before"))))
    return ends.select("path", (F.col("documents_before") + F.col("pos")).alias("document"),
                       (F.col("col.end") - F.col("col.before") - 1).alias("n_tokens"))
