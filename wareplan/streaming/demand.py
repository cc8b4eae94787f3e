"""Keeping the demand fact current while supply-plan loads stream in.

The plan arrives as files in a landing folder and is read with Structured
Streaming. Each micro-batch is reduced, inside ``foreachBatch``, to partial
sums per (snapshot, site, week, division) of the rows that can still matter
(snapshots at or after the largest one committed so far). The sums go to a
fresh folder for this attempt, and then one row — batch id, attempt, the
batch's largest snapshot — is appended to a commit table. Only committed
attempts are ever read, and a batch already in the commit table is skipped
when the stream replays it after a restart, so nothing is counted twice;
the stream's checkpoint makes sure nothing is lost. Nothing is overwritten
or deleted: an attempt cut short by a stop stays behind, unread.

Partials are stored one folder per load, and the fact reads only the folders
of the largest snapshot committed (taken from the small commit table), so
older loads cost nothing however many have streamed in.

The fact is the sum of the stored partials of the largest snapshot seen, so
rows of older loads that arrive late never enter it, and a newer load
replaces the previous one as soon as its first rows arrive.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from ..functions.columns import to_whole
from ..functions.constants import AS_OF, DEMAND_EXCLUDED_SITES, PLANNED_SITES
from ..plans.facts import item_lookup_fits, plan_scope, priced_totals
from ..sources.schemas import SUPPLY_PLAN
from .files import file_stream, unseen


PARTIAL_SCHEMA = T.StructType([
    T.StructField("snapshot", T.TimestampNTZType()), T.StructField("site", T.StringType()),
    T.StructField("week", T.DateType()), T.StructField("division", T.StringType()),
    T.StructField("qty", T.DecimalType(38, 6)), T.StructField("value", T.DecimalType(38, 12)),
    T.StructField("batch_id", T.LongType()), T.StructField("attempt", T.StringType()),
    T.StructField("load", T.StringType()),
])
# Partials are stored per load (snapshot) so reading the latest load skips
# the folders of every older one.
LOAD_PATTERN = "yyyyMMdd'T'HHmmssSSSSSS"
LOAD_FORMAT = "%Y%m%dT%H%M%S%f"
COMMIT_SCHEMA = T.StructType([T.StructField("batch_id", T.LongType()), T.StructField("attempt", T.StringType()),
                              T.StructField("max_snapshot", T.TimestampNTZType()),
                             T.StructField("files", T.ArrayType(T.StringType()))])


def _paths(state: str) -> tuple[str, str]:
    return f"{state.rstrip('/')}/partials", f"{state.rstrip('/')}/commits"


def commits(spark: SparkSession, state: str) -> DataFrame:
    """Committed micro-batches: batch id, the attempt that holds its sums, its largest snapshot."""
    _, path = _paths(state)
    try:
        return spark.read.schema(COMMIT_SCHEMA).parquet(path)
    except Exception as err:
        if "PATH_NOT_FOUND" in str(err):
            return spark.createDataFrame([], COMMIT_SCHEMA)
        raise


def batch_partials(batch: DataFrame, items: DataFrame, prices: DataFrame, floor_snapshot=None,
                   as_of: dt.date = AS_OF, sites=PLANNED_SITES, excluded=DEMAND_EXCLUDED_SITES,
                   horizon_months: int = 6, broadcast: bool | None = None) -> DataFrame:
    """Partial quantity and value sums per snapshot, site, week and division for one batch of plan rows."""
    rows = batch.where(F.col("snapshot").isNotNull())
    if floor_snapshot is not None:
        rows = rows.where(F.col("snapshot") >= F.lit(floor_snapshot))
    totals = priced_totals(plan_scope(rows, as_of, sites, excluded, horizon_months), items, prices,
                           ["snapshot", "site", "week"], broadcast=broadcast)
    return totals.select("snapshot", "site", "week", "division",
                         F.col("qty").cast(PARTIAL_SCHEMA["qty"].dataType),
                         F.col("value").cast(PARTIAL_SCHEMA["value"].dataType))


def write_partials(partials: DataFrame, state: str, batch_id: int, attempt: str) -> None:
    """Write one attempt's partial sums, one folder per load, under ``state``; never overwrites."""
    partials_path, _ = _paths(state)
    (partials.withColumn("load", F.date_format("snapshot", LOAD_PATTERN))
     .write.mode("errorifexists").partitionBy("load")
     .parquet(f"{partials_path}/batch_id={batch_id}/attempt={attempt}"))


def apply_batch(spark: SparkSession, batch: DataFrame, batch_id: int, items: DataFrame, prices: DataFrame,
                state: str, broadcast: bool | None = None, files: dict[str, dt.datetime | None] | None = None) -> None:
    """Record one micro-batch: its partial sums in a fresh attempt folder, then a commit row.

    ``files`` names the files of its rows, each with its largest snapshot; without it the batch is searched for the largest.
    """
    _, commits_path = _paths(state)
    done = commits(spark, state)
    if not done.where(F.col("batch_id") == batch_id).isEmpty():
        return
    floor = done.agg(F.max("max_snapshot")).first()[0]
    attempt = "a" + uuid.uuid4().hex
    if files is None:
        batch_max = batch.agg(F.max("snapshot")).first()[0]
    else:
        batch_max = max((s for s in files.values() if s is not None), default=None)
    write_partials(batch_partials(batch, items, prices, floor, broadcast=broadcast), state, batch_id, attempt)
    (spark.createDataFrame([(int(batch_id), attempt, batch_max, list(files or []))], COMMIT_SCHEMA)
     .coalesce(1).write.mode("append").parquet(commits_path))


def current_fact(spark: SparkSession, state: str) -> DataFrame:
    """The demand fact from the committed partials: the largest snapshot seen, summed and rounded."""
    partials_path, _ = _paths(state)
    done = commits(spark, state)
    # One value from the commit table (one row per micro-batch).
    latest = done.agg(F.max("max_snapshot")).first()[0]
    if latest is None:
        partials = spark.createDataFrame([], PARTIAL_SCHEMA)
    else:
        partials = (spark.read.schema(PARTIAL_SCHEMA).parquet(partials_path)
                    .where((F.col("load") == latest.strftime(LOAD_FORMAT)) & (F.col("snapshot") == F.lit(latest)))
                    .join(done.select("batch_id", "attempt"), ["batch_id", "attempt"], "left_semi"))
    return partials.groupBy("site", "week", "division").agg(
        to_whole(F.sum("qty"), "half_even").cast("long").alias("qty"),
        to_whole(F.sum("value"), "half_even").cast("long").alias("value"))


def apply_files(spark: SparkSession, batch: DataFrame, items: DataFrame, prices: DataFrame, state: str,
                broadcast: bool | None = None) -> None:
    """Record the rows of those files that no earlier batch recorded, whatever checkpoint they come from."""
    done = commits(spark, state)
    rows, files = unseen(batch, done, F.max("snapshot"))
    if files:
        last = done.agg(F.max("batch_id")).first()[0]
        apply_batch(spark, rows, 0 if last is None else last + 1, items, prices, state, broadcast, files)


def start_demand_stream(spark: SparkSession, landing: str, items: DataFrame, prices: DataFrame, state: str,
                        checkpoint: str, max_bytes_per_trigger: int = 16 << 30, available_now: bool = True
                        ) -> StreamingQuery:
    """Start the stream from ``landing`` (Parquet plan files); progress is checkpointed at ``checkpoint``."""
    stream = file_stream(spark, landing, SUPPLY_PLAN, max_bytes_per_trigger)
    # The item tables are static, so the join path is chosen once for the whole stream.
    broadcast = item_lookup_fits(items, prices)
    writer = (stream.writeStream.option("checkpointLocation", checkpoint)
              .foreachBatch(lambda df, _: apply_files(spark, df, items, prices, state, broadcast)))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def write_fact(spark: SparkSession, state: str, out: str) -> DataFrame:
    """Write the current demand fact to ``out`` and return a DataFrame over it."""
    fact = current_fact(spark, state)
    fact.write.mode("errorifexists").parquet(out)
    return spark.read.parquet(out).select("site", "week", "division", "qty", "value")
