"""Window operators over weekly series.

Every window is partitioned by the series keys and ordered by week, so a
series' weeks travel to one task together and different series spread over
all tasks. Series are laid on a gap-free week spine first, so row frames and
``lag`` / ``lead`` never step across a missing week.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def series_window(keys: list[str], order: str = "week") -> Window:
    return Window.partitionBy(*keys).orderBy(order)


def forward_average(df: DataFrame, keys: list[str], col: str, weeks: int = 4, out: str = "fwd_avg") -> DataFrame:
    """Mean of this week and the next ``weeks - 1`` (nulls ignored); the frame shrinks at the end."""
    w = series_window(keys).rowsBetween(0, weeks - 1)
    return df.withColumn(out, F.avg(col).over(w))


def week_over_week(df: DataFrame, keys: list[str], col: str, out: str = "wow") -> DataFrame:
    """``x / previous - 1``; null in the first week, on a null side or a zero previous value."""
    prev = F.lag(col).over(series_window(keys))
    return df.withColumn(out, F.try_divide(F.col(col), prev) - 1)


def trailing_average(df: DataFrame, keys: list[str], col: str, weeks: int, out: str) -> DataFrame:
    """Mean of this and the previous ``weeks - 1`` rows; early rows average what exists."""
    w = series_window(keys).rowsBetween(1 - weeks, 0)
    return df.withColumn(out, F.avg(col).over(w))


def cumulative_average(df: DataFrame, keys: list[str], col: str, opening: float | Column = 0.0,
                       out: str = "cum_avg") -> DataFrame:
    """(opening + running sum) / number of weeks so far."""
    w = series_window(keys).rowsBetween(Window.unboundedPreceding, 0)
    op = opening if isinstance(opening, Column) else F.lit(float(opening))
    return df.withColumn(out, (op + F.sum(col).over(w)) / F.count(F.lit(1)).over(w))


def segmented_roll(df: DataFrame, keys: list[str], restart: str, delta: Column, out: str) -> DataFrame:
    """Roll a level forward: ``level(t) = restart(t)`` when set, else ``level(t-1) + delta(t-1)``.

    Linear recurrences like this are a running sum inside segments that
    start at each restart, so no row-by-row loop is needed: the segment id is
    a running count of restarts, and the level is the segment's restart
    value plus the sum of earlier deltas in the segment. Before the first
    restart the level is null.
    """
    ordered = series_window(keys)
    seg = F.sum(F.when(F.col(restart).isNotNull(), 1).otherwise(0)).over(
        ordered.rowsBetween(Window.unboundedPreceding, 0))
    tmp = df.withColumn("_seg", seg).withColumn("_delta", delta)
    in_seg = Window.partitionBy(*keys, "_seg").orderBy("week")
    whole_segment = in_seg.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    start = F.first(restart, ignorenulls=True).over(whole_segment)
    moved = F.coalesce(F.sum("_delta").over(in_seg.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    return tmp.withColumn(out, start + moved).drop("_seg", "_delta")
