"""Weekly capacity plan per site and activity.

One calculation serves every site's outbound, inbound, line-clearing and
transfer sheets: planner inputs are laid on a gap-free week spine, headcount
is rolled forward as a segmented running sum, and the capacity ladder is an
``explode`` over the four hour levels. Windows are partitioned by series
(site, activity), so each series' 30 weeks stay in one task and series
spread over the cluster.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.columns import add_nullable, safe_divide, to_whole
from ..functions.constants import AS_OF, CAPACITY_HOURS, SCENARIO_ADJ_PCT, SCENARIO_HOURS, WEEKS_AHEAD, WEEKS_BACK
from ..operators.calendar import week_spine
from ..operators.joins import flow_of
from ..operators.series import forward_average, segmented_roll, week_over_week

SERIES = ["site", "activity"]
SERIES_WEEK = ["site", "activity", "week"]
PLAN_VALUES = ["forecast", "hc_override", "terminations", "hires", "leave", "labor_share", "absenteeism", "pph"]
FLOORED_HOURS = (40, 45)


def plan_spine(plan: DataFrame, as_of: dt.date = AS_OF, back: int = WEEKS_BACK, ahead: int = WEEKS_AHEAD
               ) -> DataFrame:
    """Planner inputs on a gap-free spine: one row per series and week, ``has_row`` marks real rows."""
    values = plan.select(*SERIES_WEEK, *PLAN_VALUES)
    return week_spine(plan, SERIES, as_of, back, ahead, values)


def roll_headcount(spine: DataFrame) -> DataFrame:
    """Headcount rolled forward: override when set, else last week's HC - terminations + hires."""
    delta = F.coalesce("hires", F.lit(0.0)) - F.coalesce("terminations", F.lit(0.0))
    return segmented_roll(spine, SERIES, "hc_override", delta, "hc")


def working_headcount(rolled: DataFrame) -> DataFrame:
    """HC x (1 - absenteeism) - leave + signed labor share; null without HC or absenteeism."""
    return rolled.withColumn(
        "working_hc",
        F.col("hc") * (1 - F.col("absenteeism")) - F.coalesce("leave", F.lit(0.0))
        + F.coalesce("labor_share", F.lit(0.0)))


def capacity_ladder(working: DataFrame, hours=CAPACITY_HOURS) -> DataFrame:
    """Capacity at each weekly-hours level: working HC x hours x PPH, floored at 40 and 45 hours only."""
    exploded = working.withColumn("hours", F.explode(F.array(*[F.lit(int(h)).cast("long") for h in hours])))
    raw = F.col("labor_hours") * F.col("pph")
    return (exploded
            .withColumn("labor_hours", F.col("working_hc") * F.col("hours"))
            .withColumn("capacity", F.when(F.col("hours").isin(list(FLOORED_HOURS)), to_whole(raw, "floor"))
                        .otherwise(raw).cast("double")))


def capacity_gap(ladder: DataFrame) -> DataFrame:
    """Capacity minus forecast, in pieces and in people at that level's hours. Positive means spare."""
    gap = F.col("capacity") - F.col("forecast")
    return (ladder.withColumn("gap_pcs", gap)
            .withColumn("gap_people", F.when(F.col("pph") != 0, gap / (F.col("pph") * F.col("hours")))))


def capacity_frame(plan: DataFrame, as_of: dt.date = AS_OF) -> DataFrame:
    """Spine + rolled HC + working HC + ladder + gaps, long by hours level."""
    return capacity_gap(capacity_ladder(working_headcount(roll_headcount(plan_spine(plan, as_of)))))


def capacity_plan(plan: DataFrame, as_of: dt.date = AS_OF) -> DataFrame:
    """Wide plan: HC, working HC, forecast, capacity at each level and the 40-hour gap per series and week.

    Built from the side-by-side ladder, so it needs no shuffle beyond the
    series windows of the roll-forward.
    """
    wide = _ladder_wide(plan, as_of)
    gap = F.col("cap_40") - F.col("forecast")
    return wide.select(*SERIES_WEEK, "hc", "working_hc", "forecast", *[f"cap_{h}" for h in CAPACITY_HOURS],
                       gap.alias("gap_pcs_40"),
                       F.when(F.col("pph") != 0, gap / (F.col("pph") * F.lit(40.0))).alias("gap_people_40"))


def _ladder_wide(plan: DataFrame, as_of: dt.date) -> DataFrame:
    """Per series and week: forecast and capacity at each level, side by side, computed without a shuffle."""
    working = working_headcount(roll_headcount(plan_spine(plan, as_of)))
    lh = {h: F.col("working_hc") * F.lit(float(h)) * F.col("pph") for h in CAPACITY_HOURS}
    caps = [(to_whole(lh[h], "floor") if h in FLOORED_HOURS else lh[h]).cast("double").alias(f"cap_{h}")
            for h in CAPACITY_HOURS]
    return working.select(*SERIES_WEEK, "hc", "working_hc", "forecast", "pph", "absenteeism", "hires",
                          "terminations", "leave", "has_row", *caps)


def capacity_scenarios(plan: DataFrame, as_of: dt.date = AS_OF, hours=SCENARIO_HOURS,
                       adj_pct=SCENARIO_ADJ_PCT) -> DataFrame:
    """Flow capacity against adjusted forecast for every what-if pair of weekly hours and forecast change.

    Activities are summed to their flow once per site, week and hours level
    (a partial aggregation, so the exchange carries at most one row per
    group and task); the forecast adjustments are then attached with a
    bounded ``explode``, so each group fans out to ``len(adj_pct)`` rows
    and no cross join is planned. Positive gaps mean spare capacity.
    """
    ladder = capacity_ladder(working_headcount(roll_headcount(plan_spine(plan, as_of))), hours)
    flows = (ladder.withColumn("flow", flow_of("activity"))
             .where(F.col("flow").isNotNull())
             .groupBy("site", "flow", "week", "hours").agg(
                 F.sum("forecast").alias("forecast"), F.sum("capacity").alias("capacity"),
                 F.try_divide(F.sum(F.col("labor_hours") * F.col("pph")), F.sum("labor_hours")).alias("pph")))
    adjusted = flows.withColumn("adj_pct", F.explode(F.array(*[F.lit(int(a)).cast("long") for a in adj_pct])))
    adj_forecast = F.col("forecast") * (F.lit(1.0) + F.col("adj_pct") / F.lit(100.0))
    gap = F.col("capacity") - F.col("adj_forecast")
    return (adjusted.withColumn("adj_forecast", adj_forecast)
            .select("site", "flow", "week", "hours", "adj_pct", "forecast", "adj_forecast", "capacity",
                    gap.alias("gap_pcs"),
                    F.when(F.col("pph") != 0, gap / (F.col("pph") * F.col("hours"))).alias("gap_people")))


def actual_fte(rows: DataFrame, as_of: dt.date = AS_OF, hours_per_fte: float = 40.0) -> DataFrame:
    """Past weeks' full-time equivalents per site, activity and week from payroll hours."""
    agg = (rows.where(F.col("week") <= F.lit(as_of))
           .groupBy("site", "activity", "week")
           .agg(F.sum("hours_total").alias("hours"), F.sum("hours_ot").alias("ot_hours"),
                F.sum("units_gross").alias("pieces")))
    return (agg.withColumn("working_hc", F.col("hours") / hours_per_fte)
            .withColumn("ot_rate", safe_divide("ot_hours", "hours", fallback=0.0))
            .withColumn("labor_share", F.col("working_hc") * F.col("ot_rate"))
            .withColumn("dept_hc", F.col("working_hc") - F.col("labor_share"))
            .withColumn("pph", F.when(F.col("hours") != 0, F.col("pieces") / F.col("hours")))
            .select("site", "activity", "week", "hours", "working_hc", "ot_rate", "labor_share", "dept_hc",
                    "pieces", "pph"))


def invoice_potential(plan: DataFrame, invoicing: DataFrame, as_of: dt.date = AS_OF, offset_weeks: int = -2
                      ) -> DataFrame:
    """Outbound capacity priced at the average selling price of ``offset_weeks`` earlier."""
    ladder = capacity_ladder(working_headcount(roll_headcount(plan_spine(plan, as_of))))
    outbound = (ladder.where(F.col("activity").isin("shipping", "ecomm"))
                .groupBy("site", "week", "hours").agg(F.sum("capacity").alias("capacity")))
    asp = (invoicing.groupBy("site", "week").agg(
        F.try_divide(F.sum(add_nullable("billable_amount", "ecomm_amount", all_null="zero")),
                     F.sum(add_nullable("billable_units", "ecomm_units", all_null="zero"))).alias("asp"))
           .select("site", F.date_sub("week", 7 * offset_weeks).alias("week"), "asp"))
    return (outbound.join(asp, ["site", "week"], "left")
            .withColumn("invoice_potential", F.col("capacity") * F.col("asp"))
            .select("site", "week", "hours", "capacity", "asp", "invoice_potential"))


def flow_totals(plan: DataFrame, as_of: dt.date = AS_OF, hours: int = 40) -> DataFrame:
    """Activities summed to their flow per site and week at ``hours`` weekly hours."""
    wide = _ladder_wide(plan, as_of)
    lh = F.col("working_hc") * F.lit(float(hours))
    both = F.col("hc").isNotNull() & F.col("absenteeism").isNotNull()
    return (wide.withColumn("flow", flow_of("activity"))
            .where(F.col("flow").isNotNull())
            .groupBy("site", "flow", "week").agg(
                F.sum("hc").alias("hc"), F.sum("working_hc").alias("working_hc"),
                F.sum(lh).alias("labor_hours"), F.sum("forecast").alias("forecast"),
                F.sum(f"cap_{hours}").alias("capacity"),
                F.try_divide(F.sum(lh * F.col("pph")), F.sum(lh)).alias("pph"),
                F.try_divide(F.sum(F.when(both, F.col("hc") * F.col("absenteeism"))),
                             F.sum(F.when(both, F.col("hc")))).alias("absenteeism")))


def flow_capacity(plan: DataFrame, as_of: dt.date = AS_OF) -> DataFrame:
    """Working headcount and capacity at every hours level, activities summed to their flow per site and week."""
    totals = ["working_hc", *[f"cap_{h}" for h in CAPACITY_HOURS]]
    return (_ladder_wide(plan, as_of).withColumn("flow", flow_of("activity")).where(F.col("flow").isNotNull())
            .groupBy("site", "flow", "week").agg(*[F.sum(c).alias(c) for c in totals]))


def plan_timeline(rows: DataFrame, plan: DataFrame, as_of: dt.date = AS_OF) -> DataFrame:
    """Measured weeks up to ``as_of`` (from payroll) and planned weeks after it, one series per activity."""
    actual = actual_fte(rows, as_of).select(
        "site", "activity", "week", F.lit("actual").alias("source"), F.col("dept_hc").alias("hc"),
        "working_hc", "pph")
    planned = (working_headcount(roll_headcount(plan_spine(plan, as_of)))
               .where(F.col("week") > F.lit(as_of))
               .select("site", "activity", "week", F.lit("plan").alias("source"), "hc", "working_hc", "pph"))
    return actual.unionByName(planned)


ACTIVITY_COLUMNS = ["shipping", "ecomm", "cg_receiving", "uph_receiving", "dom_line_clearing",
                    "uph_line_clearing", "transfer_out"]


def site_summary(plan: DataFrame, as_of: dt.date = AS_OF, basis: str | int = "forecast") -> DataFrame:
    """One row per site and week: pieces per activity, shipping and receiving totals, HC, hires, terms.

    ``basis`` is ``"forecast"`` (planned pieces) or a weekly-hours level such
    as 40, in which case the activity columns hold capacity at those hours.
    """
    if basis == "forecast":
        frame = roll_headcount(plan_spine(plan, as_of)).withColumn("pieces", F.col("forecast"))
    else:
        frame = (_ladder_wide(plan, as_of).withColumnRenamed(f"cap_{int(basis)}", "pieces")
                 .select("site", "activity", "week", "hc", "hires", "terminations", "pieces"))
    wide = frame.groupBy("site", "week").agg(
        *[F.max(F.when(F.col("activity") == a, F.col("pieces"))).alias(a) for a in ACTIVITY_COLUMNS],
        F.sum("hc").alias("hc"), F.sum("hires").alias("hires"), F.sum("terminations").alias("terminations"))
    return (wide.withColumn("shipping_total", add_nullable("shipping", "ecomm"))
            .withColumn("receiving_total", add_nullable("cg_receiving", "uph_receiving"))
            .select("site", "week", *ACTIVITY_COLUMNS, "shipping_total", "receiving_total", "hc", "hires",
                    "terminations"))


def capacity_review(plan: DataFrame, as_of: dt.date = AS_OF) -> DataFrame:
    """Forecast, 4-week forward average, week-over-week change and capacity at each level per series and week."""
    wide = _ladder_wide(plan, as_of)
    wide = week_over_week(forward_average(wide, SERIES, "forecast"), SERIES, "forecast")
    return wide.select(*SERIES_WEEK, "forecast", "fwd_avg", "wow", *[f"cap_{h}" for h in CAPACITY_HOURS])


def bucket_of(week, as_of: dt.date, size: int, labels: list[str]):
    """Bucket label of a plan week: weeks 1..size after ``as_of`` get the first label, and so on."""
    n = F.floor((F.datediff(week, F.lit(as_of)) / 7 - 1) / size)
    expr = None
    for i, label in enumerate(labels):
        cond = n == i
        expr = F.when(cond, label) if expr is None else expr.when(cond, label)
    return expr


def staffing_outlook(plan: DataFrame, as_of: dt.date = AS_OF, hours: int = 40) -> DataFrame:
    """People short and staffed share for weeks 1-4, 5-8 and 9-12 after ``as_of``, per series and per site."""
    frame = capacity_frame(plan, as_of).where(F.col("hours") == hours)
    week1 = as_of + dt.timedelta(days=7)
    frame = frame.withColumn("bucket", bucket_of(F.col("week"), as_of, 4, ["1-4", "5-8", "9-12"]))
    series = (frame.where(F.col("bucket").isNotNull())
              .groupBy("site", "activity", "bucket")
              .agg((-F.avg("gap_people")).alias("shortage"),
                   F.max(F.when(F.col("week") == F.lit(week1), F.col("hc"))).alias("opening_hc")))
    sites = (series.groupBy("site", "bucket")
             .agg(F.sum("shortage").alias("shortage"), F.sum("opening_hc").alias("opening_hc"))
             .withColumn("activity", F.lit(None).cast("string")))
    both = series.unionByName(sites)
    return both.select("site", "activity", "bucket", "shortage", "opening_hc",
                       F.try_divide(F.col("opening_hc"), F.col("opening_hc") + F.col("shortage"))
                       .alias("staffed_share"))


def haircut_outlook(plan: DataFrame, as_of: dt.date = AS_OF, cut: float = 0.10, weeks: int = 8) -> DataFrame:
    """Mean planned volume, with and without a haircut, against capacity at 40, 45 and their midpoint."""
    wide = _ladder_wide(plan, as_of).withColumn("period", bucket_of(F.col("week"), as_of, weeks,
                                                                    ["next", "following"]))
    per = (wide.where(F.col("period").isNotNull())
           .groupBy("site", "activity", "period")
           .agg(F.avg("forecast").alias("forecast_avg"), F.avg("cap_40").alias("c40"),
                F.avg("cap_45").alias("c45")))
    levels = F.array(F.struct(F.lit("40").alias("level"), F.col("c40").alias("capacity")),
                     F.struct(F.lit("45").alias("level"), F.col("c45").alias("capacity")),
                     F.struct(F.lit("mid").alias("level"), ((F.col("c40") + F.col("c45")) / 2).alias("capacity")))
    return (per.select("site", "activity", "period", "forecast_avg", F.explode(levels).alias("l"))
            .select("site", "activity", "period", F.col("l.level").alias("level"), "forecast_avg",
                    F.col("l.capacity").alias("capacity"))
            .withColumn("gap", F.col("capacity") - F.col("forecast_avg"))
            .withColumn("gap_cut", F.col("capacity") - F.col("forecast_avg") * (1 - cut)))
