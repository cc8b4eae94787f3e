"""Reviews that hold plans against what happened, and plan totals by category."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.columns import ratio_or_null, week_ending
from ..functions.constants import ACTIVITIES, AS_OF, PLANNED_SITES
from ..operators.filters import member_condition
from .capacity import flow_capacity
from .staffing import flow_requirement

CATEGORIES = {"cg": ["DOM_CG", "IMP_CG", "DOM_BED", "IMP_BED"], "uph": ["UPH", "IMP_UPH"]}


def absenteeism_trailing(attendance: DataFrame, plan: DataFrame, as_of: dt.date = AS_OF) -> DataFrame:
    """Observed absenteeism per site and week, its 4- and 5-week rates, and the planned rate.

    A rate is absent over scheduled hours summed over its weeks, so a short
    week weighs little; it is null where nothing was scheduled.
    """
    rows = attendance.distinct().where(
        member_condition("activity", ACTIVITIES) & (F.col("work_date") <= F.lit(as_of))
        & F.col("absent_hours").isNotNull() & F.col("scheduled_hours").isNotNull())
    weekly = (rows.groupBy(F.trim("site").alias("site"), week_ending("work_date").alias("week"))
              .agg(F.sum("absent_hours").alias("absent"), F.sum("scheduled_hours").alias("scheduled")))
    spine = weekly.groupBy("site").agg(F.min("week").alias("first")).select("site", F.explode(
        F.sequence("first", F.lit(as_of), F.expr("interval 7 days"))).alias("week"))
    planned = plan.groupBy("site", "week").agg(F.avg("absenteeism").alias("planned"))
    last = lambda n: Window.partitionBy("site").orderBy("week").rowsBetween(1 - n, 0)
    rate = lambda n: ratio_or_null(F.sum("absent").over(last(n)), F.sum("scheduled").over(last(n)))
    return (spine.join(weekly, ["site", "week"], "left")
            .select("site", "week", ratio_or_null("absent", "scheduled").alias("absenteeism"),
                    rate(4).alias("absenteeism_4"), rate(5).alias("absenteeism_5"))
            .join(planned, ["site", "week"], "left")
            .select("site", "week", "absenteeism", "absenteeism_4", "absenteeism_5",
                    (1 - F.col("absenteeism_4")).alias("attendance_4"), "planned",
                    (F.col("planned") - F.col("absenteeism_5")).alias("diff")))


def demand_by_category(demand: DataFrame, as_of: dt.date = AS_OF) -> DataFrame:
    """Planned pieces and value of casegoods and upholstery per site and week (level 0), per week (1) and in
    total (2), with the mean weekly value since ``as_of``."""
    sums = [F.coalesce(F.sum(F.when(F.col("division").isin(divisions), F.col(value))), F.lit(0)).alias(f"{name}_{value}")
            for value in ("qty", "value") for name, divisions in CATEGORIES.items()]
    totals = (demand.where(F.col("division").isin(sum(CATEGORIES.values(), [])))
              .groupingSets([["site", "week"], ["week"], []], "site", "week")
              .agg((F.grouping("site") + F.grouping("week")).cast("int").alias("level"), *sums))
    so_far = Window.partitionBy("level", "site").orderBy("week")
    weeks = F.datediff("week", F.lit(as_of)) / 7 + 1
    mean = lambda c: F.when((F.col("level") < 2) & (F.col("week") >= F.lit(as_of)), F.sum(
        F.when(F.col("week") >= F.lit(as_of), F.col(c))).over(so_far) / weeks).alias(f"{c}_avg")
    return totals.select("level", "site", "week", "cg_qty", "uph_qty",
                         ratio_or_null("uph_qty", F.col("cg_qty") + F.col("uph_qty")).alias("uph_share"),
                         "cg_value", "uph_value", mean("cg_value"), mean("uph_value"))


def plan_factors(plan: DataFrame, items: DataFrame, invoicing: DataFrame, as_of: dt.date = AS_OF) -> DataFrame:
    """Planned pieces, invoiced units and their ratio (``factor``) per site, plan load and ship week."""
    rows = (plan.where(F.col("snapshot").isNotNull() & (F.col("week") <= F.lit(as_of)) & member_condition("site", PLANNED_SITES))
            .withColumn("site", F.trim("site"))
            .withColumn("lead", (F.datediff("week", week_ending(F.to_date("snapshot"))) / 7).cast("int")).where("lead >= 0")
            .join(items.where("sellable = 'Y'").select("item"), "item", "left_semi"))
    planned = rows.groupBy("site", "snapshot", "week", "lead").agg(F.coalesce(F.sum("qty"), F.lit(0.0)).alias("planned"))
    units = F.coalesce("billable_units", F.lit(0.0)) + F.coalesce("ecomm_units", F.lit(0.0))
    invoiced = invoicing.groupBy("site", "week").agg(F.sum(units).alias("invoiced"))
    return (planned.join(invoiced, ["site", "week"], "left").fillna(0.0, "invoiced")
            .withColumn("factor", ratio_or_null("invoiced", "planned")))


def plan_accuracy_by_lead(plan: DataFrame, items: DataFrame, invoicing: DataFrame, as_of: dt.date = AS_OF) -> DataFrame:
    """Invoiced units over planned pieces per site, plan load and ship week (level 0), and the mean of these
    factors per site and lead (1) and per lead (2)."""
    each = plan_factors(plan, items, invoicing, as_of)
    columns = ["level", "site", "snapshot", "week", "lead", "planned", "invoiced", "factor"]
    by_lead = each.groupingSets([["site", "lead"], ["lead"]], "site", "lead").agg(
        (F.grouping("site") + 1).cast("int").alias("level"), F.sum("planned").alias("planned"),
        F.sum("invoiced").alias("invoiced"), F.avg("factor").alias("factor"))
    return each.withColumn("level", F.lit(0)).select(*columns).unionByName(
        by_lead.withColumns({"snapshot": F.lit(None).cast("timestamp_ntz"), "week": F.lit(None).cast("date")}).select(*columns))


def capacity_requirement_review(plan: DataFrame, rows: DataFrame, demand: DataFrame, receipts: DataFrame,
                                invoicing: DataFrame, as_of: dt.date = AS_OF, hours: float = 40) -> DataFrame:
    """Planned people and capacity beside the people that the expected volume needs, per site, flow and week to come.

    ``hc_diff`` is positive where the plan has people to spare. Line clearing
    and transfers have no volume of their own, so nothing is required of them.
    """
    planned = flow_capacity(plan, as_of).where(F.col("week") > F.lit(as_of))
    required = flow_requirement(rows, demand, receipts, invoicing, hours)
    return (planned.join(required, ["site", "flow", "week"], "left")
            .select("site", "flow", "week", "working_hc", "cap_40", "cap_45", "cap_50", "cap_55", "volume", "required_hc",
                    (F.col("working_hc") - F.col("required_hc")).alias("hc_diff")))
