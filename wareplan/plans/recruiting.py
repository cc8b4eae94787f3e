"""Headcount reviews, hiring and turnover.

HR events are de-duplicated on (employee, event_date, kind) with a
distributed ``dropDuplicates`` and then counted per site and week with a
partial aggregate; windows run only on these weekly counts (one series per
site), never on raw events.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.columns import parse_rate, ratio_or_null, week_ending
from ..functions.constants import AS_OF
from ..operators.joins import flow_of
from ..operators.series import trailing_average
from .capacity import plan_spine, roll_headcount

HISTORY_START = dt.date(2023, 1, 7)


def distinct_events(events: DataFrame) -> DataFrame:
    """Each (employee, event_date, kind) once, with its event week (the Saturday on or after the date)."""
    return (events.dropDuplicates(["employee", "event_date", "kind"])
            .withColumn("event_week", week_ending("event_date")))


def weekly_moves(events: DataFrame) -> DataFrame:
    """Hires and terminations per site and event week."""
    return (distinct_events(events).groupBy("site", F.col("event_week").alias("week"))
            .agg(F.count_if(F.col("kind") == "hire").alias("hires"),
                 F.count_if(F.col("kind") == "term").alias("terms")))


def trailing_terminations(events: DataFrame, start: dt.date = HISTORY_START, as_of: dt.date = AS_OF
                          ) -> DataFrame:
    """Weekly hires and terminations per site on a gap-free spine, with 13- and 12-week trailing means."""
    moves = weekly_moves(events)
    weeks = F.sequence(F.lit(start), F.lit(as_of), F.expr("interval 7 days"))
    spine = events.select("site").distinct().select("site", F.explode(weeks).alias("week"))
    m = moves.withColumnRenamed("site", "m_site").withColumnRenamed("week", "m_week")
    joined = spine.join(m, spine["site"].eqNullSafe(m["m_site"]) & (spine["week"] == m["m_week"]), "left")
    filled = (joined.drop("m_site", "m_week")
              .withColumn("terms", F.coalesce("terms", F.lit(0)).cast("long"))
              .withColumn("hires", F.coalesce("hires", F.lit(0)).cast("long")))
    filled = trailing_average(filled, ["site"], "terms", 13, "terms_13")
    filled = trailing_average(filled, ["site"], "terms", 12, "terms_12")
    filled = trailing_average(filled, ["site"], "hires", 12, "hires_12")
    return filled.select("site", "week", "terms", "hires", "terms_13", "terms_12", "hires_12")


def planned_terminations(trailing: DataFrame, adjustments: DataFrame | None = None, as_of: dt.date = AS_OF
                         ) -> DataFrame:
    """13-week trailing terminations at ``as_of`` plus a manual adjustment per site (default 0)."""
    at = trailing.where(F.col("week") == F.lit(as_of)).select("site", "terms_13")
    if adjustments is not None:
        at = at.join(adjustments.select("site", "adjustment"), "site", "left")
    else:
        at = at.withColumn("adjustment", F.lit(None).cast("double"))
    return (at.withColumn("adjustment", F.coalesce(F.col("adjustment").cast("double"), F.lit(0.0)))
            .withColumn("planned", F.col("terms_13") + F.col("adjustment")))


def site_plan_review(plan: DataFrame, as_of: dt.date = AS_OF) -> DataFrame:
    """Per site and plan week after ``as_of``: summed rolled HC and summed moves (nulls as 0)."""
    rolled = roll_headcount(plan_spine(plan, as_of)).where(F.col("week") > F.lit(as_of))
    return rolled.groupBy("site", "week").agg(
        F.sum("hc").alias("hc"),
        F.sum(F.coalesce("terminations", F.lit(0.0))).alias("terminations"),
        F.sum(F.coalesce("leave", F.lit(0.0))).alias("leave"),
        F.sum(F.coalesce("hires", F.lit(0.0))).alias("hires"))


def _with_need(review: DataFrame, keys: list[str], lead: int) -> DataFrame:
    """Final HC and need(t) = final(first week) - final(t + lead weeks), null past the last week.

    First-week and lead values come from joins on the weekly rows (one row
    per key and week), so no window spans the whole review. Without keys
    (one network series) the first week's final HC is a scalar subquery.
    """
    review = review.withColumn("final_hc", F.col("hc") - F.col("terminations") - F.col("leave") + F.col("hires"))
    ahead = review.select(*keys, F.date_sub("week", 7 * lead).alias("week"), F.col("final_hc").alias("ahead_final"))
    if keys:
        first = review.groupBy(*keys).agg(F.min_by("final_hc", "week").alias("first_final"))
        joined = review.join(first, keys, "left")
    else:
        joined = review.withColumn("first_final", review.select(F.min_by("final_hc", "week")).scalar())
    joined = joined.join(ahead, keys + ["week"], "left")
    return joined.withColumn("need", F.col("first_final") - F.col("ahead_final")).drop("first_final", "ahead_final")


def site_headcount_review(plan: DataFrame, as_of: dt.date = AS_OF, lead: int = 1) -> DataFrame:
    """Weekly site review: HC, terminations, leave, hires, final HC and need against the first plan week."""
    return _with_need(site_plan_review(plan, as_of), ["site"], lead).select(
        "site", "week", "hc", "terminations", "leave", "hires", "final_hc", "need")


def network_headcount_review(plan: DataFrame, as_of: dt.date = AS_OF, exclude: tuple[str, ...] = ("335",),
                             lead: int = 1) -> DataFrame:
    """Site reviews summed by week over the main sites; final HC and need recomputed on the sums."""
    sums = (site_plan_review(plan, as_of).where(~F.col("site").isin(list(exclude)))
            .groupBy("week").agg(*[F.sum(c).alias(c) for c in ["hc", "terminations", "leave", "hires"]]))
    return _with_need(sums, [], lead).select(
        "week", "hc", "terminations", "leave", "hires", "final_hc", "need")


def hiring_horizon(plan: DataFrame, events: DataFrame, as_of: dt.date = AS_OF, horizons=(8, 16)) -> DataFrame:
    """Hires needed per site over each horizon: HC growth plus backfill of expected terminations."""
    rolled = roll_headcount(plan_spine(plan, as_of))
    hc = rolled.groupBy("site", "week").agg(F.sum("hc").alias("hc"))
    now = hc.where(F.col("week") == F.lit(as_of)).select("site", F.col("hc").alias("hc_now"))
    ahead = (hc.select("site", "week", "hc",
                       F.explode(F.array(*[F.lit(int(w)).cast("long") for w in horizons])).alias("weeks"))
             .where(F.col("week") == F.date_add(F.lit(as_of), F.col("weeks").cast("int") * 7))
             .select("site", "weeks", F.col("hc").alias("hc_ahead")))
    window_start = as_of - dt.timedelta(days=7 * 12)
    terms = (distinct_events(events)
             .where((F.col("kind") == "term") & (F.col("event_week") >= F.lit(window_start))
                    & (F.col("event_week") <= F.lit(as_of)))
             .groupBy("site").agg(F.count(F.lit(1)).alias("terms_13")))
    sites = plan.select("site").distinct()
    grid = sites.select("site", F.explode(F.array(*[F.lit(int(w)).cast("long") for w in horizons])).alias("weeks"))
    out = (grid.join(now, "site", "left").join(ahead, ["site", "weeks"], "left").join(terms, "site", "left")
           .withColumn("terms_13", F.coalesce("terms_13", F.lit(0)).cast("long"))
           .withColumn("net", F.col("hc_ahead") - F.col("hc_now"))
           .withColumn("backfill", F.col("weeks") * F.col("terms_13") / 13.0)
           .withColumn("total", F.col("net") + F.col("backfill"))
           .withColumn("pace", F.col("total") / F.col("weeks")))
    return out.select("site", "weeks", "hc_now", "hc_ahead", "terms_13", "net", "backfill", "total", "pace")


def department_activities(raw_labor: DataFrame) -> DataFrame:
    """Activity of each department: the smallest trimmed activity on its labor rows."""
    return raw_labor.groupBy("department").agg(F.min(F.trim("activity")).alias("activity"))


def department_flows(raw_labor: DataFrame) -> DataFrame:
    """Flow of each department's activity."""
    return department_activities(raw_labor).select("department", flow_of("activity").alias("flow"))


def hiring_schedule(plan: DataFrame, events: DataFrame, raw_labor: DataFrame, as_of: dt.date = AS_OF
                    ) -> DataFrame:
    """Numbered weekly hiring targets per site and flow against actual hires, with cumulative progress."""
    spine = plan_spine(plan, as_of).withColumn("flow", flow_of("activity")).where(F.col("flow").isNotNull())
    targets = spine.groupBy("site", "flow", "week").agg(
        F.sum(F.coalesce("hires", F.lit(0.0))).alias("target_hires"))
    hires = (distinct_events(events).where(F.col("kind") == "hire")
             .join(department_flows(raw_labor), "department", "inner")
             .groupBy("site", "flow", F.col("event_week").alias("week"))
             .agg(F.count(F.lit(1)).alias("actual_hires")))
    w = Window.partitionBy("site", "flow").orderBy("week")
    cum = w.rowsBetween(Window.unboundedPreceding, 0)
    out = (targets.join(hires, ["site", "flow", "week"], "left")
           .withColumn("actual_hires", F.when(F.col("week") <= F.lit(as_of),
                                              F.coalesce("actual_hires", F.lit(0)).cast("long")))
           .withColumn("n", F.row_number().over(w))
           .withColumn("progress", ratio_or_null(F.sum("actual_hires").over(cum), F.sum("target_hires").over(cum)))
           .withColumn("progress", F.when(F.col("actual_hires").isNotNull(), F.col("progress"))))
    return out.select("site", "flow", "week", "n", "target_hires", "actual_hires", "progress")


def hires_vs_terms(events: DataFrame, as_of: dt.date = AS_OF) -> DataFrame:
    """Year-to-date hires and terminations per site and department, with a site total (level 1)."""
    ytd = distinct_events(events).where((F.col("event_date") >= F.lit(dt.date(as_of.year, 1, 1)))
                                        & (F.col("event_date") <= F.lit(as_of)))
    grouped = ytd.groupingSets([["site", "department"], ["site"]], "site", "department").agg(
        F.grouping_id().alias("gid"),
        F.count_if(F.col("kind") == "hire").alias("hires"),
        F.count_if(F.col("kind") == "term").alias("terms"))
    return grouped.select("site", "department", F.col("gid").cast("int").alias("level"), "hires", "terms",
                          (F.col("hires") - F.col("terms")).alias("net"))


def turnover_outline(events: DataFrame, as_of: dt.date = AS_OF) -> DataFrame:
    """Year-to-date terminations by site, job and department with subtotals (levels 1, 2) and a total (3)."""
    terms = distinct_events(events).where((F.col("kind") == "term")
                                          & (F.col("event_date") >= F.lit(dt.date(as_of.year, 1, 1)))
                                          & (F.col("event_date") <= F.lit(as_of)))
    grouped = terms.rollup("site", "job", "department").agg(
        F.grouping_id().alias("gid"), F.count(F.lit(1)).alias("terminations"))
    level = (F.when(F.col("gid") == 0, 0).when(F.col("gid") == 1, 1).when(F.col("gid") == 3, 2).otherwise(3))
    return grouped.select("site", "job", "department", level.cast("int").alias("level"), "terminations")


def hr_roster(events: DataFrame, weeks: list[dt.date]) -> DataFrame:
    """``week, site, department`` of each employee whose latest event on or before the week's Saturday is a hire there.

    Each event is current from its date until the employee's next event, so a
    per-employee ``lead`` (a window over one person's few events) and a
    bounded explode over ``weeks`` find the current event of every week.
    Same-day events order hire before term, so a same-day termination wins.
    """
    ev = distinct_events(events)
    per_person = Window.partitionBy("employee").orderBy("event_date", "kind")
    ev = ev.withColumn("next_date", F.lead("event_date").over(per_person))
    week_arr = F.array(*[F.lit(w) for w in weeks])
    current = F.filter(week_arr, lambda w: (F.col("event_date") <= w)
                       & (F.col("next_date").isNull() | (F.col("next_date") > w)))
    return ev.where(F.col("kind") == "hire").select("site", "department", F.explode(current).alias("week"))


def hr_roster_headcount(events: DataFrame, weeks: list[dt.date]) -> DataFrame:
    """Employees on the HR roster per site and week."""
    return hr_roster(events, weeks).groupBy("site", "week").agg(F.count(F.lit(1)).alias("hr_hc"))


def reconcile_headcount(rows: DataFrame, events: DataFrame, plan: DataFrame, as_of: dt.date = AS_OF,
                        first_week: dt.date = dt.date(2026, 2, 14)) -> DataFrame:
    """Payroll, HR-roster and plan headcount per site and past week, with the prior week and differences."""
    weeks = [first_week + dt.timedelta(days=7 * i) for i in range((as_of - first_week).days // 7 + 1)]
    rolled = roll_headcount(plan_spine(plan, as_of)).where(F.col("week") <= F.lit(as_of))
    plan_hc = rolled.groupBy("site", "week").agg(F.sum("hc").alias("plan_hc"))
    payroll = (rows.where((F.col("week") >= F.lit(first_week)) & (F.col("week") <= F.lit(as_of)))
               .groupBy("site", "week").agg(F.sum("headcount").alias("payroll_hc")))
    hr = hr_roster_headcount(events, weeks)
    w = Window.partitionBy("site").orderBy("week")
    out = (plan_hc.join(payroll, ["site", "week"], "left").join(hr, ["site", "week"], "left")
           .fillna(0, "hr_hc")
           .withColumn("prior_payroll_hc", F.lag("payroll_hc").over(w))
           .withColumn("payroll_vs_hr", ratio_or_null("payroll_hc", "hr_hc") - 1)
           .withColumn("payroll_vs_plan", ratio_or_null("payroll_hc", "plan_hc") - 1))
    return out.select("site", "week", "payroll_hc", "hr_hc", "plan_hc", "prior_payroll_hc", "payroll_vs_hr",
                      "payroll_vs_plan")


def audit_assumptions(rows: DataFrame, events: DataFrame, plan: DataFrame, as_of: dt.date = AS_OF) -> DataFrame:
    """Plan minus observed per site, past week and metric (hc, terminations, hires, pph)."""
    rolled = roll_headcount(plan_spine(plan, as_of)).where(F.col("week") <= F.lit(as_of))
    planned = rolled.groupBy("site", "week").agg(
        F.sum("hc").alias("hc"), F.sum("terminations").alias("terminations"), F.sum("hires").alias("hires"),
        F.avg("pph").alias("pph"))
    labor = (rows.where(F.col("week") <= F.lit(as_of)).groupBy("site", "week")
             .agg(F.sum("headcount").cast("double").alias("hc"),
                  F.when(F.sum("hours_total") != 0, F.sum("units_gross") / F.sum("hours_total"))
                  .otherwise(F.lit(0.0)).alias("pph")))
    moves = weekly_moves(events).select("site", "week", F.col("terms").cast("double").alias("terminations"),
                                        F.col("hires").cast("double").alias("hires"))
    observed = (planned.select("site", "week")
                .join(labor, ["site", "week"], "left").join(moves, ["site", "week"], "left")
                .fillna(0.0, ["terminations", "hires"]))
    metrics = ["hc", "terminations", "hires", "pph"]
    plan_long = planned.unpivot(["site", "week"], metrics, "metric", "plan")
    obs_long = observed.unpivot(["site", "week"], metrics, "metric", "observed")
    return (plan_long.join(obs_long, ["site", "week", "metric"], "left")
            .withColumn("diff", F.coalesce("plan", F.lit(0.0)) - F.coalesce("observed", F.lit(0.0)))
            .select("site", "week", "metric", "plan", "observed", "diff"))


def top_department_needs(gaps: DataFrame, k: int = 3) -> DataFrame:
    """Per site, the ``k`` activities most short of people and the ``k`` with most spare people."""
    kinds = (gaps.where(F.col("hc_gap") != 0)
             .withColumn("kind", F.when(F.col("hc_gap") > 0, "shortage").otherwise("surplus"))
             .withColumn("score", F.abs("hc_gap")))
    w = Window.partitionBy("site", "kind").orderBy(F.desc("score"), F.asc("activity"))
    return (kinds.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
            .select("site", "kind", F.col("rank").cast("int").alias("rank"), "activity", "hc_gap"))


def site_scorecard(rows: DataFrame, targets: DataFrame, as_of: dt.date = AS_OF,
                   default_absenteeism: float = 0.10) -> DataFrame:
    """Per site: last two weeks' OT against goal, PPH against goal, absenteeism, attendance, turnover target.

    Goals are the plain means of the site's targets, falling back to the
    network-wide (null-site) targets; a network row holds plain means of the
    site rows.
    """
    prior = as_of - dt.timedelta(days=7)
    is_last, is_prev = F.col("week") == F.lit(as_of), F.col("week") == F.lit(prior)

    def rate(num, den, cond):
        n, d = F.sum(F.when(cond, F.col(num))), F.sum(F.when(cond, F.col(den)))
        has_rows = F.count_if(cond) > 0
        return F.when(has_rows, F.when(d.isNull() | (d == 0), F.lit(0.0)).otherwise(F.try_divide(n, d)))

    labor = rows.groupBy("site").agg(rate("hours_ot", "hours_total", is_last).alias("ot_last"),
                                     rate("hours_ot", "hours_total", is_prev).alias("ot_prev"),
                                     rate("units_gross", "hours_total", is_last).alias("pph_last"))
    tg = targets.withColumn("site", F.trim("site"))
    per_site = tg.where(F.col("site").isNotNull()).groupBy("site").agg(
        F.avg("ot_goal").alias("site_ot_goal"), F.avg("pph_goal").alias("site_pph_goal"),
        F.avg(parse_rate("target_absenteeism")).alias("absenteeism"),
        F.avg(parse_rate("target_turnover")).alias("turnover_target"))
    network = tg.where(F.col("site").isNull())
    net_ot, net_pph = network.select(F.avg("ot_goal")).scalar(), network.select(F.avg("pph_goal")).scalar()
    sites = (labor.join(per_site, "site", "left")
             .select("site", "ot_last", "ot_prev",
                     F.coalesce("site_ot_goal", net_ot).alias("ot_goal"), "pph_last",
                     F.coalesce("site_pph_goal", net_pph).alias("pph_goal"),
                     F.coalesce("absenteeism", F.lit(default_absenteeism)).alias("absenteeism"),
                     "turnover_target")
             .withColumn("attendance", 1 - F.col("absenteeism")))
    cols = ["ot_last", "ot_prev", "ot_goal", "pph_last", "pph_goal", "absenteeism", "attendance", "turnover_target"]
    total = sites.agg(*[F.avg(c).alias(c) for c in cols]).select(F.lit(None).cast("string").alias("site"), *cols)
    return sites.select("site", *cols).unionByName(total)
