"""Reading the raw inputs and writing fact tables.

``read_table`` loads one raw input from a folder of Parquet tables with its
declared schema. ``read_source`` is the general loader for a table held in a
database (JDBC, partitioned reads, optional timeout) or in files.
``write_table`` / ``write_and_reload`` persist a result and hand back a
DataFrame that reads the written files, which cuts the plan's lineage.
``passing_tables`` does so for results that are needed for a while only.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from ..session import work_path
from .schemas import RAW_SCHEMAS


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read raw input ``name`` from folder ``base`` with its declared schema."""
    schema = RAW_SCHEMAS.get(name)
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(base, name))


def read_source(spark: SparkSession, source: str, fmt: str = "parquet", options: dict | None = None,
                query: str | None = None, timeout_seconds: int | None = None,
                partition_column: str | None = None, lower_bound=None, upper_bound=None,
                num_partitions: int | None = None) -> DataFrame:
    """Load a table or a query result from a database or from files.

    For ``fmt="jdbc"``, ``source`` is the connection URL, and either
    ``options["dbtable"]`` or ``query`` names what to read. A numeric
    ``partition_column`` with bounds splits the read over ``num_partitions``
    parallel connections; ``timeout_seconds`` limits each statement.
    """
    opts = dict(options or {})
    reader = spark.read.format(fmt)
    if fmt == "jdbc":
        opts["url"] = source
        if query is not None:  # a partitioned read takes a table, so the query is given as one
            opts["dbtable"] = f"({query}) source_rows"
        if timeout_seconds is not None:
            opts["queryTimeout"] = str(int(timeout_seconds))
        if partition_column is not None:
            opts.update(partitionColumn=partition_column, lowerBound=str(lower_bound),
                        upperBound=str(upper_bound), numPartitions=str(num_partitions or 8))
        return reader.options(**opts).load()
    return reader.options(**opts).load(source)


def write_table(df: DataFrame, path: str, fmt: str = "parquet", partition_by: list[str] | None = None,
                mode: str = "errorifexists", options: dict | None = None) -> str:
    writer = df.write.mode(mode).format(fmt).options(**(options or {}))
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(path)
    return path


def write_and_reload(spark: SparkSession, df: DataFrame, path: str, partition_by: list[str] | None = None
                     ) -> DataFrame:
    """Write ``df`` as Parquet and return a DataFrame over the written files, columns in the same order."""
    write_table(df, path, partition_by=partition_by)
    return spark.read.schema(df.schema).parquet(path).select(*df.columns)


#: Spark then removes what a query shuffled once the query ends, not when the driver happens to collect its garbage.
SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


@contextmanager
def passing_tables(spark: SparkSession) -> Iterator[Callable[[DataFrame, str], DataFrame]]:
    """Gives a function that stores a result under a name and reloads it; all these files go when the block ends.

    DataFrames that read them are of no use afterwards, so the block stores its own result elsewhere.
    Within the block, shuffle files go as soon as the query that wrote them ends.
    """
    folder, before = work_path(spark, "passing", unique=True), spark.conf.get(SHUFFLE_CLEANUP, None)
    spark.conf.set(SHUFFLE_CLEANUP, "true")
    try:
        yield lambda df, name: write_and_reload(spark, df, f"{folder}/{name}-{uuid.uuid4().hex}")
    finally:
        spark.conf.unset(SHUFFLE_CLEANUP) if before is None else spark.conf.set(SHUFFLE_CLEANUP, before)
        path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
        path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)
