"""Generated tables: day calendar, date hierarchy, week spine, fiscal months, what-if grid.

Day and week rows are generated with ``sequence`` + ``explode`` on the rows
that need them (a generator, not a join), so a spine costs one narrow
operator per series and never a shuffle of its own.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.columns import week_ending, week_number
from ..functions.constants import SCENARIO_ADJ_PCT, SCENARIO_HOURS, WEEKS_AHEAD, WEEKS_BACK


def calendar(spark: SparkSession, start: dt.date, end: dt.date) -> DataFrame:
    """One row per day from ``start`` to ``end`` with the planning calendar's attributes."""
    days = (end - start).days + 1
    return _calendar_columns(spark.range(days).select(
        F.date_add(F.lit(start), F.col("id").cast("int")).alias("date")))


def _calendar_columns(days: DataFrame) -> DataFrame:
    d = F.col("date")
    return days.select(
        d,
        week_ending(d).alias("week"),
        F.date_format(d, "EEEE").alias("weekday"),
        F.year(d).cast("long").alias("year"),
        F.date_format(d, "MMM.yyyy").alias("month_year"),
        F.date_format(d, "MMM").alias("month_short"),
        (F.year(d) * 100 + F.month(d)).cast("long").alias("year_month"),
        week_number(d).alias("week_number"),
        (F.year(d) * 100 + week_number(d)).cast("long").alias("year_week"),
        (F.dayofweek(d) - 1).cast("long").alias("day_index"),
    )


def calendar_for(df: DataFrame, date_col: str) -> DataFrame:
    """The planning calendar for every day of the whole calendar years that ``date_col`` touches."""
    return _calendar_columns(_whole_years(df, date_col))


def _whole_years(df: DataFrame, date_col: str) -> DataFrame:
    bounds = df.select(F.to_date(F.col(date_col)).alias("d")).agg(F.min("d").alias("lo"), F.max("d").alias("hi"))
    return bounds.where(F.col("lo").isNotNull()).select(F.explode(F.sequence(
        F.make_date(F.year("lo"), F.lit(1), F.lit(1)),
        F.make_date(F.year("hi"), F.lit(12), F.lit(31)),
        F.expr("interval 1 day"))).alias("date"))


def date_hierarchy(df: DataFrame, date_col: str) -> DataFrame:
    """Every day of the whole calendar years that ``date_col`` touches, with year, quarter, month, day.

    The bounds come from one global min/max (a partial aggregate per task);
    the days are generated from that single row.
    """
    days = _whole_years(df, date_col)
    d = F.col("date")
    return days.select(
        d,
        F.year(d).cast("long").alias("year"),
        F.concat(F.lit("Qtr "), F.quarter(d).cast("string")).alias("quarter"),
        F.month(d).cast("long").alias("month_number"),
        F.date_format(d, "MMMM").alias("month_name"),
        F.dayofmonth(d).cast("long").alias("day_of_month"),
    )


def spine_weeks(as_of: dt.date, back: int = WEEKS_BACK, ahead: int = WEEKS_AHEAD) -> Column:
    """Array of Saturday weeks from ``as_of - (back-1)`` weeks through ``as_of + ahead`` weeks."""
    first = as_of - dt.timedelta(days=7 * (back - 1))
    last = as_of + dt.timedelta(days=7 * ahead)
    return F.sequence(F.lit(first), F.lit(last), F.expr("interval 7 days"))


def week_spine(series: DataFrame, keys: list[str], as_of: dt.date, back: int = WEEKS_BACK,
               ahead: int = WEEKS_AHEAD, values: DataFrame | None = None) -> DataFrame:
    """One row per series (distinct ``keys``) and planning week, including weeks without data.

    When ``values`` (rows keyed by ``keys`` + ``week``) is given, its columns
    are left-joined on and ``has_row`` tells which weeks had a row.
    """
    spine = series.select(*keys).distinct().select(*keys, F.explode(spine_weeks(as_of, back, ahead)).alias("week"))
    if values is None:
        return spine
    marked = values.withColumn("has_row", F.lit(True))
    return (spine.join(marked, keys + ["week"], "left")
            .withColumn("has_row", F.coalesce(F.col("has_row"), F.lit(False))))


def fiscal_month(d, start: dt.date = dt.date(2024, 12, 29)) -> Column:
    """Fiscal month (upper-case short name) of a day in a 4-4-5 calendar of 364-day years from ``start``.

    Each quarter is 4, 4 and 5 weeks; the year begins with JAN.
    """
    d = F.col(d) if isinstance(d, str) else d
    day_of_year = F.pmod(F.datediff(d, F.lit(start)), F.lit(364))
    week_of_year = F.floor(day_of_year / 7)
    quarter = F.floor(week_of_year / 13)
    week_in_quarter = week_of_year - quarter * 13
    month_in_quarter = F.when(week_in_quarter < 4, 0).when(week_in_quarter < 8, 1).otherwise(2)
    month_index = (quarter * 3 + month_in_quarter).cast("int")
    names = F.array(*[F.lit(m) for m in
                      ["JAN", "FEB", "MAR", "APR", "MAY", "JUN", "JUL", "AUG", "SEP", "OCT", "NOV", "DEC"]])
    return F.element_at(names, month_index + 1)


def fiscal_calendar(spark: SparkSession, start: dt.date = dt.date(2024, 12, 29), years: int = 2) -> DataFrame:
    """Day to fiscal month for ``years`` fiscal years of 364 days from ``start``."""
    days = spark.range(364 * years).select(F.date_add(F.lit(start), F.col("id").cast("int")).alias("date"))
    return _fiscal_columns(days, start)


def _fiscal_columns(days: DataFrame, start: dt.date) -> DataFrame:
    return days.select("date",
                       F.floor(F.datediff("date", F.lit(start)) / 364).cast("long").alias("fiscal_year_index"),
                       fiscal_month("date", start).alias("fiscal_month"),
                       F.upper(F.date_format("date", "MMM")).alias("calendar_month"))


def fiscal_calendar_until(df: DataFrame, date_col: str, start: dt.date = dt.date(2024, 12, 29)) -> DataFrame:
    """Fiscal month of every day from the fiscal start through the last date in ``date_col``."""
    last = df.agg(F.max(date_col).alias("hi")).where(F.col("hi") >= F.lit(start))
    days = last.select(F.explode(F.sequence(F.lit(start), F.col("hi"), F.expr("interval 1 day"))).alias("date"))
    return _fiscal_columns(days, start)


def scenario_pairs(hours=SCENARIO_HOURS, adj_pct=SCENARIO_ADJ_PCT) -> Column:
    """The what-if grid as an array of (hours, adj_pct) structs, 36 pairs by default.

    Attached to rows with ``explode`` (a bounded generator), never a cross join.
    """
    return F.array(*[F.struct(F.lit(int(h)).cast("long").alias("hours"), F.lit(int(a)).cast("long").alias("adj_pct"))
                     for h in hours for a in adj_pct])


def scenario_grid(spark: SparkSession, hours=SCENARIO_HOURS, adj_pct=SCENARIO_ADJ_PCT) -> DataFrame:
    """The what-if grid as a small DataFrame: ``hours``, ``adj_pct`` (whole percent), ``adj``."""
    return (spark.range(1).select(F.explode(scenario_pairs(hours, adj_pct)).alias("p"))
            .select("p.hours", "p.adj_pct", (F.col("p.adj_pct") / 100.0).alias("adj")))
