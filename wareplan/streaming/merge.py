"""Merging batches of invoice lines into the stored invoicing fact.

The store is a folder of fact versions and a commit log. The fact is stored
partitioned by invoice month, and a version holds only the months its batch
touched. Merging a batch:

1. skips the batch when the log already lists it (a re-run changes nothing);
2. sums the batch to the fact's key (invoice day, fiscal week, site) and
   finds the months it touches (a calendar-bounded list);
3. for those months only, full-outer joins the sums with the latest
   committed rows, adding measures with null-aware addition (a key's row is
   replaced, never appended twice), and writes the result as a new version
   in a fresh folder for this attempt;
4. appends the batch, its version folder and its months to the commit log,
   which is the commit point.

The current fact is, for every month, that month's folder in the latest
committed version that holds it, so a batch costs work in proportion to the
months it touches, not to the whole history. A stop anywhere before step 4
leaves the previous versions current, and re-running the batch redoes steps
2-4 in a new attempt folder; the stopped attempt stays behind unread.
Nothing is overwritten or deleted, and every read goes to files, so plans
never grow with the number of merged batches.

``merge_stream`` runs the same merge for each micro-batch of a Structured
Streaming source.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..plans.facts import INVOICE_MEASURES, invoicing_fact
from ..sources.schemas import INVOICE_LINES
from .files import file_stream, unseen

KEYS = ["invoice_date", "week", "site"]
FACT_SCHEMA = T.StructType([
    T.StructField("invoice_date", T.DateType()), T.StructField("week", T.DateType()),
    T.StructField("site", T.StringType()),
    *[T.StructField(c, T.DoubleType()) for c in INVOICE_MEASURES],
])
LOG_SCHEMA = T.StructType([T.StructField("batch_id", T.StringType()), T.StructField("version", T.StringType()),
                           T.StructField("seq", T.LongType()),
                           T.StructField("months", T.ArrayType(T.StringType())),
                           T.StructField("files", T.ArrayType(T.StringType()))])
MONTH = "month"


def _log_path(store: str) -> str:
    return f"{store.rstrip('/')}/_log"


def _version_path(store: str, batch_id: str, attempt: str) -> str:
    return f"{store.rstrip('/')}/versions/batch_id={batch_id}/attempt={attempt}"


def commit_log(spark: SparkSession, store: str) -> DataFrame:
    """Committed batches in merge order (empty when nothing was merged yet)."""
    try:
        return spark.read.schema(LOG_SCHEMA).parquet(_log_path(store))
    except Exception as err:
        if "PATH_NOT_FOUND" in str(err):
            return spark.createDataFrame([], LOG_SCHEMA)
        raise


def _committed(spark: SparkSession, store: str) -> list:
    """The commit log's rows, oldest first; one small row per merged batch."""
    return sorted(commit_log(spark, store).collect(), key=lambda r: r["seq"])


def _month_of(date_col: str = "invoice_date"):
    return F.coalesce(F.date_format(F.col(date_col), "yyyy-MM"), F.lit("none"))


def _month_paths(committed: list, months=None) -> list[str]:
    """Folders of the latest committed rows of each month (of ``months``, or of all)."""
    latest = {}
    for entry in committed:
        for month in entry["months"] or []:
            latest[month] = entry["version"]
    wanted = latest if months is None else {m: v for m, v in latest.items() if m in set(months)}
    return [f"{version}/{MONTH}={month}" for month, version in sorted(wanted.items())]


def _read_months(spark: SparkSession, committed: list, months=None) -> DataFrame:
    paths = _month_paths(committed, months)
    if not paths:
        return spark.createDataFrame([], FACT_SCHEMA)
    return spark.read.schema(FACT_SCHEMA).parquet(*paths)


def current_version(spark: SparkSession, store: str) -> DataFrame:
    """The fact as of the last committed merge (empty before the first merge)."""
    return _read_months(spark, _committed(spark, store))


def _null_aware_add(a, b):
    return F.when(a.isNull() & b.isNull(), F.lit(None).cast("double")).otherwise(
        F.coalesce(a, F.lit(0.0)) + F.coalesce(b, F.lit(0.0)))


def merge_batch(spark: SparkSession, store: str, lines: DataFrame, batch_id: str, files: list[str] | None = None
                ) -> bool:
    """Merge one batch of invoice lines into the store; False when the batch was merged before.

    ``files`` names the files that the lines came from, for the log.
    """
    committed = _committed(spark, store)
    if any(r["batch_id"] == batch_id for r in committed):
        return False
    seq = (committed[-1]["seq"] if committed else 0) + 1
    incoming = invoicing_fact(lines)
    # The months a batch touches are bounded by the calendar, not by its size.
    months = sorted(r[0] for r in incoming.select(_month_of().alias(MONTH)).distinct().collect())
    current = _read_months(spark, committed, months)
    old = current.select(*KEYS, *[F.col(c).alias(f"old_{c}") for c in INVOICE_MEASURES])
    new = incoming.select(*KEYS, *[F.col(c).alias(f"new_{c}") for c in INVOICE_MEASURES])
    merged = old.join(new, KEYS, "full_outer").select(
        *KEYS, *[_null_aware_add(F.col(f"old_{c}"), F.col(f"new_{c}")).alias(c) for c in INVOICE_MEASURES])
    version = _version_path(store, batch_id, "a" + uuid.uuid4().hex)
    merged.withColumn(MONTH, _month_of()).write.mode("errorifexists").partitionBy(MONTH).parquet(version)
    entry = spark.createDataFrame([(batch_id, version, seq, months, files or [])], LOG_SCHEMA)
    entry.coalesce(1).write.mode("append").parquet(_log_path(store))
    return True


def read_fact(spark: SparkSession, store: str) -> DataFrame:
    """The stored invoicing fact as of the last committed merge."""
    return current_version(spark, store).select(*KEYS, *INVOICE_MEASURES)


def merge_files(spark: SparkSession, store: str, batch: DataFrame) -> None:
    """Merge the rows of those files that the store has not merged yet."""
    lines, files = unseen(batch, commit_log(spark, store))
    if files:
        merge_batch(spark, store, lines, f"stream-{uuid.uuid4().hex}", list(files))


def merge_stream(spark: SparkSession, landing: str, store: str, checkpoint: str, max_bytes_per_trigger: int = 16 << 30):
    """Merge invoice-line files arriving in ``landing`` as a stream; each micro-batch is one merge.

    The log lists the merged files, so a stream that starts again with a new
    checkpoint neither repeats nor skips any.
    """
    stream = file_stream(spark, landing, INVOICE_LINES, max_bytes_per_trigger)
    return (stream.writeStream.option("checkpointLocation", checkpoint)
            .foreachBatch(lambda df, _: merge_files(spark, store, df))
            .trigger(availableNow=True).start())
