"""Joins of the planning model.

Facts are always aggregated to the grain they share before they meet (drill
across), so no join ever multiplies raw fact rows. Dimension tables are
joined without a forced broadcast: adaptive execution broadcasts them when
their measured size is under ``spark.sql.autoBroadcastJoinThreshold`` and
falls back to a sort-merge join otherwise. Explicit broadcasts are the list
of hot keys, which holds at most ``1 / share`` keys by construction, and
item lookups after a row count shows they fit (``broadcastable``).
Row-level joins against item tables salt those hot keys (``salted_join``), so
a key holding a third of all rows is spread over many tasks, more as it grows.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.constants import ACTIVITY_FLOWS


# Item lookups (one row per item, or per item and price) up to this many rows
# are broadcast to raw plan rows; about 100 MB at a few dozen bytes a row.
ITEM_BROADCAST_ROWS = 2_000_000


def broadcastable(lookup: DataFrame, max_rows: int = ITEM_BROADCAST_ROWS) -> bool:
    """Whether ``lookup`` has at most ``max_rows`` rows, so broadcasting it is safe.

    Runs one counting job over the lookup (a dimension table, not a fact).
    """
    return lookup.count() <= max_rows


def latest_snapshot(df: DataFrame, stamp: str = "snapshot") -> DataFrame:
    """Rows at the table-wide largest non-null ``stamp``, taken before any other filter.

    The maximum is a scalar subquery (one partial max per task, one final
    row), so the filter runs as a plain predicate on the scan.
    """
    latest = df.select(F.max(stamp)).scalar()
    return df.where(F.col(stamp) == latest)


# Salting targets about this many rows of a hot key per task, with at most
# MAX_SALT tasks per key.
ROWS_PER_SALT = 2_000_000
MAX_SALT = 1024


def hot_keys(df: DataFrame, key: str, share: float = 0.001, rows_per_bucket: int = ROWS_PER_SALT,
             max_buckets: int = MAX_SALT) -> DataFrame:
    """Keys holding more than ``share`` of ``df``'s rows, each with its number of salt buckets.

    There can be at most ``1 / share`` such keys, so the result is bounded
    (1,000 keys at the default) whatever the data size, and is safe to
    broadcast. A key gets ``ceil(rows / rows_per_bucket)`` buckets, at least
    2 and at most ``max_buckets``, so the work per task stays near
    ``rows_per_bucket`` rows however large the key grows. Counting is one
    partial aggregate per task.
    """
    total = df.select(F.count(F.lit(1))).scalar()
    buckets = F.least(F.lit(max_buckets), F.greatest(F.lit(2), F.ceil(F.col("_rows") / F.lit(rows_per_bucket))))
    return (df.groupBy(key).agg(F.count(F.lit(1)).alias("_rows"))
            .where(F.col("_rows") > total * F.lit(share))
            .select(key, buckets.cast("int").alias("_buckets")))


def salt_big(big: DataFrame, key: str, hot: DataFrame) -> DataFrame:
    """Add ``_salt``: a row hash modulo the key's bucket count for hot keys, 0 for the rest.

    The hash covers the whole row, so a retried task gives every row the
    same salt again.
    """
    flagged = big.join(F.broadcast(hot.select(key, "_buckets")), key, "left")
    salt = F.when(F.col("_buckets").isNotNull(), F.pmod(F.xxhash64(*big.columns), F.col("_buckets")))
    return flagged.withColumn("_salt", F.coalesce(salt, F.lit(0)).cast("int")).drop("_buckets")


def salt_small(small: DataFrame, key: str, hot: DataFrame) -> DataFrame:
    """Copy rows of hot keys once per salt value (0 .. buckets-1); other rows once with salt 0."""
    flagged = small.join(F.broadcast(hot.select(key, "_buckets")), key, "left")
    copies = F.when(F.col("_buckets").isNotNull(), F.sequence(F.lit(0), F.col("_buckets") - 1)).otherwise(
        F.array(F.lit(0)))
    return flagged.withColumn("_salt", F.explode(copies)).drop("_buckets")


def salted_join(big: DataFrame, small: DataFrame, key: str, how: str = "inner", buckets: int = MAX_SALT,
                share: float = 0.001, hot: DataFrame | None = None, rows_per_bucket: int = ROWS_PER_SALT
                ) -> DataFrame:
    """Equi-join on ``key`` that spreads hot keys of ``big`` over several tasks each.

    Rows of ``big`` whose key is hot (see ``hot_keys``; at most ``buckets``
    salt values per key) get a salt from a hash of the whole row; the
    matching rows of ``small`` are copied once per salt. Cold keys keep salt
    0 and are copied once, so ``small`` grows by at most ``buckets`` rows per
    hot key. ``how`` is ``inner`` or ``left``.
    """
    hot = hot if hot is not None else hot_keys(big, key, share, rows_per_bucket, buckets)
    return (salt_big(big, key, hot)
            .join(salt_small(small, key, hot), [key, "_salt"], how).drop("_salt"))


def enrich_items(plan: DataFrame, items: DataFrame, prices: DataFrame, buckets: int = MAX_SALT,
                 broadcast_rows: int = ITEM_BROADCAST_ROWS, rows_per_bucket: int = ROWS_PER_SALT) -> DataFrame:
    """Attach division and ``value = qty * price`` to plan rows of sellable items.

    Items must be in the master with ``sellable = 'Y'``; every price row of
    an item yields its own output row, and an item without prices keeps one
    row with null price and value.

    When the item lookup has at most ``broadcast_rows`` rows it is broadcast,
    so plan rows are enriched where they are read and no key can be hot.
    Otherwise plan rows meet the item tables in a shuffle, and very popular
    items are spread over up to ``buckets`` tasks each, about
    ``rows_per_bucket`` rows per task: the plan is salted once, both item
    tables are copied per salt for hot items only, and both joins run on
    (item, salt), so the second join reuses the first one's partitioning.
    """
    lookup = (items.where(F.col("sellable") == "Y").select("item", "division")
              .join(prices.select("item", "price"), "item", "left"))
    if broadcastable(lookup, broadcast_rows):
        return (plan.join(F.broadcast(lookup), "item", "inner")
                .withColumn("value", F.col("qty") * F.col("price")))
    hot = hot_keys(plan, "item", rows_per_bucket=rows_per_bucket, max_buckets=buckets)
    sellable = salt_small(items.where(F.col("sellable") == "Y").select("item", "division"), "item", hot)
    priced = salt_small(prices.select("item", "price"), "item", hot)
    salted = salt_big(plan, "item", hot)
    return (salted.join(sellable, ["item", "_salt"], "inner")
            .join(priced, ["item", "_salt"], "left")
            .drop("_salt")
            .withColumn("value", F.col("qty") * F.col("price")))


def activity_dimension(spark: SparkSession) -> DataFrame:
    """The seven planned activities and their flows (a literal table)."""
    return spark.createDataFrame(ACTIVITY_FLOWS, "activity string, flow string")


def flow_of(activity) -> Column:
    """Flow of an activity as a column expression (null for unplanned activities)."""
    a = F.col(activity) if isinstance(activity, str) else activity
    expr = None
    for name, flow in ACTIVITY_FLOWS:
        expr = (F.when(a == name, flow) if expr is None else expr.when(a == name, flow))
    return expr


def drill_across(parts: list[DataFrame], keys: list[str]) -> DataFrame:
    """Full-outer join already-aggregated facts on shared ``keys`` (null keys match each other).

    Each part must hold one row per key combination.
    """
    def join(left: DataFrame, right: DataFrame) -> DataFrame:
        cond = [left[k].eqNullSafe(right[k]) for k in keys]
        merged = left.join(right, cond, "full_outer")
        key_cols = [F.coalesce(left[k], right[k]).alias(k) for k in keys]
        rest = [left[c] for c in left.columns if c not in keys] + [right[c] for c in right.columns if c not in keys]
        return merged.select(*key_cols, *rest)
    return reduce(join, parts)


def slice_facts(facts: dict[str, DataFrame], filters: dict[str, Column], relates: dict[str, list[str]],
                ignore: tuple[str, ...] = ()) -> dict[str, DataFrame]:
    """Apply a report selection to the facts each dimension relates to.

    ``filters`` maps a dimension to its condition, ``relates`` maps a
    dimension to the facts it reaches; ``ignore`` lifts a dimension's filter.
    """
    out = {}
    for name, df in facts.items():
        for dim, cond in filters.items():
            if dim in ignore or name not in relates.get(dim, []):
                continue
            df = df.where(cond)
        out[name] = df
    return out
