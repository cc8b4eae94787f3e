"""Overtime dashboard: alerts, status against goals, year to date, trend, week comparison, heat map.

Network totals that site rows are compared with are scalar subqueries
(evaluated once, then used as a constant), so no cross join and no
single-partition window is needed to put a total beside each site.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.columns import format_percent, safe_divide
from ..functions.constants import ACTIVITIES, AS_OF, OT_LIMIT, SITE_OT_GOAL
from .measures import ot_rate

HIGH_LABEL = "🚨 High OT Risk ("
NORMAL_LABEL = "✅ OT Normal ("


def _rate(ot, total):
    return safe_divide(ot, total, fallback=0.0)


def ytd_rows(rows: DataFrame, as_of: dt.date = AS_OF) -> DataFrame:
    return rows.where((F.col("week") >= F.lit(dt.date(as_of.year, 1, 1))) & (F.col("week") <= F.lit(as_of)))


def ot_alert(rows: DataFrame, limit: float = OT_LIMIT, by: list[str] = ("site", "week")) -> DataFrame:
    """Flag ``by`` groups (site weeks by default) whose OT share is strictly above ``limit``, with a label."""
    by = list(by)
    rates = ot_rate(rows, by)
    high = F.coalesce(F.col("ot_rate") > F.lit(limit), F.lit(False))
    pct = F.coalesce(format_percent("ot_rate", 1), F.lit(""))
    label = F.concat(F.when(high, F.lit(HIGH_LABEL)).otherwise(F.lit(NORMAL_LABEL)), pct, F.lit(")"))
    return rates.select(*by, "ot_rate", high.alias("high"), label.alias("label"))


def ot_status(rows: DataFrame, targets: DataFrame, as_of: dt.date = AS_OF, limit: float = OT_LIMIT,
              site_goal: float = SITE_OT_GOAL) -> DataFrame:
    """Year-to-date OT per site, per activity and in total, with NORMAL / HIGH / MEDIUM against goals."""
    ytd = ytd_rows(rows, as_of)
    grouped = ytd.groupingSets([["site"], ["activity"], []], "site", "activity").agg(
        F.grouping_id().alias("gid"),
        F.sum("hours_regular").alias("regular_hours"), F.sum("hours_ot").alias("ot_hours"),
        F.sum("hours_total").alias("total_hours"))
    dimension = F.when(F.col("gid") == 1, "site").when(F.col("gid") == 2, "activity").otherwise("total")
    shaped = grouped.select(dimension.alias("dimension"),
                            F.when(F.col("gid") == 1, F.col("site")).when(F.col("gid") == 2, F.col("activity"))
                            .alias("name"),
                            "regular_hours", "ot_hours", "total_hours",
                            _rate(F.col("ot_hours"), F.col("total_hours")).alias("ot_rate"))
    activity_goals = (targets.where(F.col("site").isNull())
                      .groupBy(F.trim("activity").alias("name")).agg(F.avg("ot_goal").alias("activity_goal"))
                      .withColumn("dimension", F.lit("activity")))
    out = (shaped.join(activity_goals, ["dimension", "name"], "left")
           .withColumn("goal", F.when(F.col("dimension") == "activity", F.col("activity_goal"))
                       .otherwise(F.lit(site_goal))))
    status = (F.when(F.col("ot_rate") <= limit, "NORMAL").when(F.col("ot_rate") > F.col("goal"), "HIGH")
              .otherwise("MEDIUM"))
    return out.select("dimension", "name", "regular_hours", "ot_hours", "total_hours", "ot_rate", "goal",
                      status.alias("status"))


def ot_year_to_date(rows: DataFrame, as_of: dt.date = AS_OF, limit: float = OT_LIMIT) -> DataFrame:
    """Year-to-date OT hours and cost per site, share of network OT, and how many sites exceed ``limit``."""
    ytd = ytd_rows(rows, as_of)
    sites = (ytd.groupBy("site").agg(F.sum("hours_ot").alias("ot_hours"), F.sum("pay_ot").alias("ot_cost"),
                                     F.sum("hours_total").alias("total_hours"))
             .withColumn("ot_rate", _rate(F.col("ot_hours"), F.col("total_hours")))
             .withColumn("above", F.col("ot_rate") > F.lit(limit)))
    # Network figures are sums of the per-site sums, so the raw rows are scanned once.
    network_ot = sites.select(F.sum("ot_hours")).scalar()
    site_rows = sites.select("site", "ot_hours", "ot_cost",
                             F.try_divide(F.col("ot_hours"), network_ot).alias("share"), "ot_rate", "above",
                             F.lit(None).cast("long").alias("sites_above"))
    total = sites.agg(F.sum("ot_hours").alias("ot_hours"), F.sum("ot_cost").alias("ot_cost"),
                      F.sum("total_hours").alias("total_hours"), F.count_if("above").alias("sites_above"))
    total_row = total.select(F.lit(None).cast("string").alias("site"), "ot_hours", "ot_cost",
                             F.lit(1.0).alias("share"), _rate(F.col("ot_hours"), F.col("total_hours")).alias("ot_rate"),
                             F.lit(None).cast("boolean").alias("above"), F.col("sites_above").cast("long"))
    return site_rows.unionByName(total_row)


def ot_cost_by_department(rows: DataFrame, as_of: dt.date = AS_OF) -> DataFrame:
    """Year-to-date OT hours and cost per site and department, the OT share of pay and of the site's OT cost.

    The raw rows are reduced to one row per site and department first; the
    site total beside each department is a window over those few rows, so a
    site holding most of the payroll still adds only its department count
    to one task.
    """
    ytd = ytd_rows(rows, as_of)
    depts = ytd.groupBy("site", "department").agg(
        F.max("department_name").alias("department_name"),
        F.sum("hours_ot").alias("ot_hours"), F.sum("hours_total").alias("total_hours"),
        F.sum("pay_ot").alias("ot_cost"), F.sum("pay_total").alias("total_pay"))
    site_cost = F.sum("ot_cost").over(Window.partitionBy("site"))
    return depts.select("site", "department", "department_name", "ot_hours", "total_hours",
                        _rate(F.col("ot_hours"), F.col("total_hours")).alias("ot_rate"), "ot_cost", "total_pay",
                        F.try_divide(F.col("ot_cost"), F.col("total_pay")).alias("ot_pay_share"),
                        F.try_divide(F.col("ot_cost"), site_cost).alias("site_cost_share"))


def ot_trend(rows: DataFrame, as_of: dt.date = AS_OF, weeks: int = 5) -> DataFrame:
    """Weekly OT rates of the last ``weeks`` weeks per site (oldest first), their mean and the last change."""
    week_list = [as_of - dt.timedelta(days=7 * (weeks - 1 - i)) for i in range(weeks)]
    recent = rows.where((F.col("week") >= F.lit(week_list[0])) & (F.col("week") <= F.lit(as_of)))
    rates = ot_rate(recent)
    wide = rates.groupBy("site").agg(*[F.max(F.when(F.col("week") == F.lit(w), F.col("ot_rate"))).alias(f"rate_{i + 1}")
                                       for i, w in enumerate(week_list)],
                                     F.avg("ot_rate").alias("avg_rate"))
    change = F.col(f"rate_{weeks}") - F.col(f"rate_{weeks - 1}")
    direction = F.when(change > 0, "↑").when(change < 0, "↓").when(change == 0, "→")
    return wide.select("site", *[f"rate_{i + 1}" for i in range(weeks)], "avg_rate", change.alias("change"),
                       direction.alias("direction"))


def ot_week_comparison(rows: DataFrame, as_of: dt.date = AS_OF) -> DataFrame:
    """Network OT this week against last week: hours, rate, cost, people with OT and OT per person."""
    prior = as_of - dt.timedelta(days=7)
    two = rows.where(F.col("week").isin(F.lit(as_of), F.lit(prior)))
    cur = F.col("week") == F.lit(as_of)
    pre = F.col("week") == F.lit(prior)

    def metrics(is_week):
        ot = F.sum(F.when(is_week, F.col("hours_ot")))
        total = F.sum(F.when(is_week, F.col("hours_total")))
        hc_ot = F.sum(F.when(is_week & (F.col("hours_ot") > 0), F.col("headcount"))).cast("double")
        return [ot, _rate(ot, total), F.sum(F.when(is_week, F.col("pay_ot"))), hc_ot, F.try_divide(ot, hc_ot)]

    names = ["ot_hours", "ot_rate", "ot_cost", "hc_with_ot", "ot_per_person"]
    agg = two.agg(*[c.alias(f"cur_{n}") for c, n in zip(metrics(cur), names)],
                  *[c.alias(f"pre_{n}") for c, n in zip(metrics(pre), names)])
    pairs = F.array(*[F.struct(F.lit(n).alias("metric"), F.col(f"cur_{n}").cast("double").alias("current_week"),
                               F.col(f"pre_{n}").cast("double").alias("prior_week")) for n in names])
    return (agg.select(F.explode(pairs).alias("m"))
            .select("m.metric", "m.current_week", "m.prior_week",
                    (F.col("m.current_week") - F.col("m.prior_week")).alias("variance")))


def ot_matrix(rows: DataFrame, as_of: dt.date = AS_OF, activities: list[str] = ACTIVITIES) -> DataFrame:
    """Year-to-date OT rate heat map, sites down and activities across, margins as ratios of sums."""
    ytd = ytd_rows(rows, as_of)
    cube = ytd.cube("site", "activity").agg(F.grouping_id().alias("gid"), F.sum("hours_ot").alias("ot"),
                                            F.sum("hours_total").alias("total"))
    cube = cube.withColumn("rate", _rate(F.col("ot"), F.col("total")))
    # gid 0: site x activity, 1: site, 2: activity margin, 3: network.
    is_margin = F.col("gid") >= 2
    cells = cube.withColumn("row_site", F.when(~is_margin, F.col("site")))
    wide = cells.groupBy("row_site", is_margin.alias("margin")).agg(
        *[F.coalesce(F.max(F.when((F.col("gid").isin(0, 2)) & (F.col("activity") == a), F.col("rate"))),
                     F.lit(0.0)).alias(a) for a in activities],
        F.coalesce(F.max(F.when(F.col("gid").isin(1, 3), F.col("rate"))), F.lit(0.0)).alias("site_avg"))
    return wide.select(F.col("row_site").alias("site"), *activities, "site_avg")
