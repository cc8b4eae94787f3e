"""Streams of files of which each is taken once, whatever checkpoint a stream starts from."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

SOURCE_FILE = "source_file"


def file_stream(spark: SparkSession, landing: str, schema: T.StructType, max_bytes_per_trigger: int) -> DataFrame:
    """Parquet files as they arrive in ``landing``, each row with the file it came from."""
    return (spark.readStream.schema(schema).option("maxBytesPerTrigger", max_bytes_per_trigger).parquet(landing)
            .select("*", F.col("_metadata.file_path").alias(SOURCE_FILE)))


def unseen(batch: DataFrame, log: DataFrame, total: Column | None = None) -> tuple[DataFrame, dict[str, object]]:
    """The rows of files that no entry of ``log`` (column ``files``) lists, and these files, each with ``total`` over its rows.

    One pass sums the batch up by file, so only one row for each file meets
    the log. A trigger's size bounds the files.
    """
    listed = log.select(F.explode("files").alias(SOURCE_FILE), F.lit(True).alias("listed")).distinct()
    files = (batch.groupBy(SOURCE_FILE).agg((F.count("*") if total is None else total).alias("total"))
             .join(listed, SOURCE_FILE, "left").collect())
    if old := [(f[SOURCE_FILE],) for f in files if f["listed"]]:
        batch = batch.join(F.broadcast(batch.sparkSession.createDataFrame(old, f"{SOURCE_FILE} string")), SOURCE_FILE, "left_anti")
    return batch.drop(SOURCE_FILE), {f[SOURCE_FILE]: f["total"] for f in files if not f["listed"]}
