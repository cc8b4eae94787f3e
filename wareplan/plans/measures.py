"""Base measures over the weekly facts.

Every measure is a ratio of sums or a sum at the requested grain, computed
in one hash aggregate; ratios are never averaged across finer groups.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.columns import add_nullable, parse_rate, ratio_or_null, safe_divide
from ..functions.constants import DEFAULT_ABSENTEEISM
from ..operators.joins import drill_across

SITE_WEEK = ["site", "week"]
SITE_WEEK_ACTIVITY = ["site", "week", "activity"]


def labor_totals(rows: DataFrame, by: list[str] = SITE_WEEK_ACTIVITY) -> DataFrame:
    """Total actual hours, OT hours, gross units and headcount (person-weeks: headcount adds across rows)."""
    return rows.groupBy(*by).agg(
        F.sum("hours_total").alias("total_actual_hours"),
        F.sum("hours_ot").alias("total_ot_hours"),
        F.sum("units_gross").alias("gross_units"),
        F.sum("headcount").alias("current_working_hc"))


def ot_rate(rows: DataFrame, by: list[str] = SITE_WEEK) -> DataFrame:
    """OT share of all hours as a ratio of sums; 0 on a zero or null denominator."""
    return rows.groupBy(*by).agg(
        safe_divide(F.sum("hours_ot"), F.sum("hours_total"), fallback=0.0).alias("ot_rate"))


def blended_pph(rows: DataFrame, by: list[str] = SITE_WEEK_ACTIVITY) -> DataFrame:
    """Pieces per labor hour: summed gross units over summed hours, 0 without hours."""
    return rows.groupBy(*by).agg(
        safe_divide(F.sum("units_gross"), F.sum("hours_total"), fallback=0.0).alias("pph"))


def baseline_pph(rows: DataFrame, by: list[str] = ("site", "activity")) -> DataFrame:
    """Historical productivity: plain mean of row PPH over all dates, every row weighted equally."""
    return rows.groupBy(*by).agg(F.avg("pph").alias("baseline_pph"))


def latest_headcount(rows: DataFrame, by: list[str] = ("site", "activity")) -> DataFrame:
    """Headcount in each group's last reported week.

    Headcount is summed per group and week first (a partial aggregate), then
    the last week's sum is picked with ``max_by``; no window over raw rows.
    """
    by = list(by)
    weekly = rows.groupBy(*by, "week").agg(F.sum("headcount").alias("current_hc"))
    return weekly.groupBy(*by).agg(F.max("week").alias("week"),
                                   F.max_by("current_hc", "week").alias("current_hc"))


def outbound_volume(demand: DataFrame, invoicing: DataFrame, by: list[str] = SITE_WEEK) -> DataFrame:
    """Planned outbound pieces beside invoiced units shipped, per ``by`` group (keys both facts share)."""
    by = list(by)
    planned = demand.groupBy(*by).agg(F.sum("qty").cast("double").alias("ob_volume"))
    invoiced = invoicing.groupBy(*by).agg(
        add_nullable(F.sum("billable_units"), F.sum("ecomm_units")).alias("invoiced_volume"))
    return drill_across([planned, invoiced], by)


def inbound_volume(receipts: DataFrame, by: list[str] = SITE_WEEK) -> DataFrame:
    """Purchase + production + transfer-in pieces per ``by`` group, and the variant without production."""
    return receipts.groupBy(*by).agg(
        add_nullable(F.sum("po_pcs"), F.sum("production_pcs"), F.sum("transfer_in_pcs")).alias("ib_volume"),
        add_nullable(F.sum("po_pcs"), F.sum("transfer_in_pcs")).alias("ib_volume_no_production"))


def inbound_rowwise(receipts: DataFrame, by: list[str] = SITE_WEEK) -> DataFrame:
    """Inbound pieces with nulls as 0 inside each row, summed per group."""
    return receipts.groupBy(*by).agg(
        F.sum(add_nullable("po_pcs", "production_pcs", "transfer_in_pcs", all_null="zero")).alias("ib_volume"))


def ecomm_mix(invoicing: DataFrame, by: list[str] = SITE_WEEK) -> DataFrame:
    """E-commerce share of invoiced units; 0 on a zero denominator."""
    return invoicing.groupBy(*by).agg(
        safe_divide(F.sum("ecomm_units"),
                    add_nullable(F.sum("billable_units"), F.sum("ecomm_units"), all_null="zero"),
                    fallback=0.0).alias("ecomm_mix"))


def uph_mix(rows: DataFrame, by: list[str] = SITE_WEEK_ACTIVITY) -> DataFrame:
    """Upholstery share of gross units; 0 on a zero or null gross sum."""
    return rows.groupBy(*by).agg(
        safe_divide(F.sum("units_uph"), F.sum("units_gross"), fallback=0.0).alias("uph_mix"))


def flow_ratio(demand: DataFrame, receipts: DataFrame, offset_weeks: int = 0, by: list[str] = SITE_WEEK
               ) -> DataFrame:
    """Outbound over inbound volume per ``by`` group (which holds ``week``); inbound taken ``offset_weeks`` later."""
    by = list(by)
    if "week" not in by:
        raise ValueError("flow_ratio groups by week, so 'week' must be in by")
    ob = demand.groupBy(*by).agg(F.sum("qty").cast("double").alias("ob"))
    others = [c for c in by if c != "week"]
    ib = (inbound_volume(receipts, by)
          .select(*others, F.date_sub("week", 7 * offset_weeks).alias("week"), F.col("ib_volume").alias("ib")))
    return drill_across([ob, ib], by).withColumn("ratio", ratio_or_null("ob", "ib"))


def cost_per_piece(rows: DataFrame, by: list[str] = SITE_WEEK) -> DataFrame:
    """Labor dollars per gross unit, as a ratio of sums."""
    return (rows.groupBy(*by).agg(F.sum("pay_total").alias("labor_dollars"),
                                  F.sum("units_gross").alias("gross_units"))
            .withColumn("cost_per_piece", ratio_or_null("labor_dollars", "gross_units")))


def parameter_template(rows: DataFrame) -> DataFrame:
    """Site and department pairs found in labor data, with the names of their latest week.

    Ties within the latest week go to the smallest name; null names are skipped.
    """
    order_key = -F.unix_date("week")

    def latest_name(c: str):
        return F.min(F.when(F.col(c).isNotNull(), F.struct(order_key.alias("k"), F.col(c).alias("v"))))["v"]

    return rows.groupBy("site", "department").agg(latest_name("site_name").alias("site_name"),
                                                  latest_name("department_name").alias("department_name"))


def site_absenteeism(targets: DataFrame, default: float = DEFAULT_ABSENTEEISM) -> DataFrame:
    """One absenteeism target per site: plain mean of its parsed activity targets, else ``default``."""
    return (targets.where(F.col("site").isNotNull())
            .groupBy("site")
            .agg(F.coalesce(F.avg(parse_rate("target_absenteeism")), F.lit(default)).alias("absenteeism")))


def pph_trend(rows: DataFrame, weeks: int = 5) -> DataFrame:
    """Blended PPH per site, activity and week on a gap-free spine from each series' first to last week,
    and over the last ``weeks`` weeks: their units over their hours, so weeks count by the hours worked."""
    sums = rows.groupBy("site", "activity", "week").agg(F.sum("units_gross").alias("units"), F.sum("hours_total").alias("hours"))
    weekly = blended_pph(rows).join(sums, ["site", "activity", "week"])
    bounds = weekly.groupBy("site", "activity").agg(F.min("week").alias("lo"), F.max("week").alias("hi"))
    spine = bounds.select("site", "activity",
                          F.explode(F.sequence("lo", "hi", F.expr("interval 7 days"))).alias("week"))
    w = Window.partitionBy("site", "activity").orderBy("week").rowsBetween(1 - weeks, 0)
    return (spine.join(weekly, ["site", "week", "activity"], "left")
            .select("site", "activity", "week", "pph", F.try_divide(F.sum("units").over(w), F.sum("hours").over(w)).alias(f"pph_{weeks}wk")))
