"""What the raw loads hold: which rows reach the facts, how the plan changed, and how far past fulfillment corrects it."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.columns import ratio_or_null
from ..functions.constants import (ACTIVITIES, AS_OF, DEMAND_EXCLUDED_SITES, INVOICE_MIN_YEAR, LABOR_END, LABOR_SITES,
                                   LABOR_START, PLANNED_SITES)
from ..operators.filters import item_class_condition, member_condition
from .facts import UNIT
from .reviews import plan_factors


def plan_change_history(plan: DataFrame) -> DataFrame:
    """One row for each stretch of consecutive loads in which an item's plan for a site and week stayed the same.

    ``valid_from`` is the stretch's first load and ``valid_to`` the load after
    its last, null if that is the newest. A load without the entry ends the
    stretch. ``plan_as_of`` reads a load's entries back.
    """
    plan = plan.where("snapshot IS NOT NULL")
    by_time = Window.orderBy("snapshot")  # one row for each load, so one task is enough
    loads = plan.select("snapshot").distinct().select("snapshot", F.lead("snapshot").over(by_time).alias("next"))
    # Every step below looks along the same series, so plan rows are shuffled and sorted once and no task keeps them in a table.
    series = Window.partitionBy("item", "site", "week").orderBy("snapshot")
    within_load = series.rangeBetween(Window.currentRow, Window.currentRow)
    entries = (plan.select("item", F.trim("site").alias("site"), "week", "snapshot",
                           F.coalesce(F.col("qty").cast(UNIT), F.lit(0).cast(UNIT)).alias("qty"))
               .select("item", "site", "week", "snapshot", F.lag("snapshot").over(series).alias("before"),
                       F.round(F.sum("qty").over(within_load), 3).cast("double").alias("qty"))
               .where("before IS NULL OR before < snapshot"))  # the first row of each load stands for all of them
    unchanged = (F.lag("next").over(series) == F.col("snapshot")) & (F.lag("qty").over(series) == F.col("qty"))
    stays = (F.lead("snapshot").over(series) == F.col("next")) & (F.lead("qty").over(series) == F.col("qty"))
    ends = (entries.join(F.broadcast(loads), "snapshot")
            .withColumns({"first": ~F.coalesce(unchanged, F.lit(False)), "last": ~F.coalesce(stays, F.lit(False))})
            .where("first OR last"))  # so the row after a first one that is not the last ends the same stretch
    return (ends.select("item", "site", "week", "qty", F.col("snapshot").alias("valid_from"),
                        F.when(F.col("last"), F.col("next")).otherwise(F.lead("next").over(series)).alias("valid_to"), "first")
            .where("first").drop("first"))


def plan_as_of(history: DataFrame, load: dt.datetime) -> DataFrame:
    """The plan as the load at ``load`` had it: ``item, site, week, qty``."""
    load = F.lit(load).cast("timestamp_ntz")
    return history.where((F.col("valid_from") <= load) & (F.col("valid_to").isNull() | (F.col("valid_to") > load))).select(
        "item", "site", "week", "qty")


def forecast_backtest(plan: DataFrame, items: DataFrame, invoicing: DataFrame, as_of: dt.date = AS_OF) -> DataFrame:
    """Error of the demand plan against invoices, as planned and corrected by the fulfillment known at each load.

    The known factor of a site and lead is the mean over ship weeks before the
    day of the load. Per site and lead (level 0), per lead (1) and overall (2).
    """
    # Each row takes part twice: with its factor at its ship week, and with its plan on the day of its load.
    outcome = F.struct(F.unix_date("week").alias("day"), "factor", *[F.lit(None).cast("double").alias(c) for c in ("planned", "invoiced")])
    forecast = F.struct(F.unix_date(F.to_date("snapshot")).alias("day"), F.lit(None).cast("double").alias("factor"), "planned", "invoiced")
    before = Window.partitionBy("site", "lead").orderBy("day").rangeBetween(Window.unboundedPreceding, -1)
    scored = (plan_factors(plan, items, invoicing, as_of)
              .select("site", "lead", F.inline(F.array(outcome, forecast)))
              .withColumn("known", F.avg("factor").over(before))
              .where("planned IS NOT NULL AND known IS NOT NULL")
              .withColumn("corrected", F.col("planned") * F.col("known")))
    error = lambda c: ratio_or_null(F.sum(F.abs(F.col(c) - F.col("invoiced"))), F.sum("invoiced"))
    return (scored.groupingSets([["site", "lead"], ["lead"], []], "site", "lead")
            .agg((F.grouping("site") + F.grouping("lead")).cast("int").alias("level"), F.count("*").alias("scored"),
                 *[F.sum(c).alias(c) for c in ("planned", "corrected", "invoiced")],
                 error("planned").alias("error_plan"), error("corrected").alias("error_corrected"))
            .where("scored > 0")
            .select("level", "site", "lead", "scored", "planned", "corrected", "invoiced", "error_plan", "error_corrected"))


def accounted(rows: DataFrame, rules: dict[str, Column], quantities: list[str], keys: list[str] = ()) -> DataFrame:
    """Rows, repeated rows and quantity per outcome: the first of ``rules`` that a row fails, or ``kept``.

    Kept rows are counted per ``keys``, all others under null keys. Equal rows
    meet by sorting: most rows are unique, and a hash table of them takes more
    memory than the sorted rows.
    """
    failed = [F.when(~F.coalesce(rule, F.lit(False)), name) for name, rule in rules.items()]
    quantity = sum((F.coalesce(F.col(c).cast("double"), F.lit(0.0)) for c in quantities), F.lit(0.0))
    equal = Window.partitionBy(*rows.columns).orderBy(F.lit(0))
    return (rows.withColumn("repeat", F.row_number().over(equal) > 1)
            .select(F.coalesce(*failed, F.lit("kept")).alias("outcome"), quantity.alias("quantity"), "repeat", *keys)
            .groupBy("outcome", *[F.when(F.col("outcome") == "kept", F.col(k)).alias(k) for k in keys])
            .agg(F.count("*").alias("raw_rows"), F.count_if("repeat").alias("repeats"), F.sum("quantity").alias("quantity")))


def fact_load_audit(plan: DataFrame, items: DataFrame, prices: DataFrame, receipts: DataFrame, invoices: DataFrame,
                    labor: DataFrame, as_of: dt.date = AS_OF, horizon_months: int = 6) -> DataFrame:
    """Every raw row behind the four facts: kept, or the first rule of the fact's build that it fails.

    ``counted`` says how often the rows enter the fact: a plan row once for
    each price of its item, every other kept row once.
    """
    sellable = items.groupBy("item").agg(F.coalesce(F.max(F.col("sellable") == "Y"), F.lit(False)).alias("sellable"))
    lookup = sellable.join(prices.groupBy("item").agg(F.count("*").alias("prices")), "item", "left")
    demand = accounted(plan, {
        "snapshot": F.col("snapshot") == plan.select(F.max("snapshot")).scalar(),
        "period": F.col("week") <= F.add_months(F.lit(as_of), horizon_months),
        "site": member_condition("site", PLANNED_SITES, DEMAND_EXCLUDED_SITES)}, ["qty"], ["item"])
    # Summed per item, so a popular item reaches the lookup as a few rows.
    demand = demand.join(lookup, "item", "left").withColumn("outcome", F.when(F.col("outcome") != "kept", F.col("outcome"))
        .when(F.col("sellable").isNull(), "unknown_item").when(~F.col("sellable"), "not_sellable").otherwise("kept"))
    sources = {
        "supply_plan": demand.withColumn("times", F.coalesce("prices", F.lit(1))),
        "receipt_lines": accounted(receipts, {
            "site": member_condition("site", PLANNED_SITES), "item_class": item_class_condition("item_class")},
            ["po_pcs", "production_pcs", "transfer_in_pcs", "transfer_out_pcs"]),
        "invoice_lines": accounted(invoices, {
            "period": F.col("fiscal_week") >= F.lit(dt.date(INVOICE_MIN_YEAR, 1, 1)),
            "site": member_condition("warehouse", PLANNED_SITES)}, ["other_qty_shipped", "express_qty_shipped"]),
        "labor_rollups": accounted(labor, {
            "period": (F.col("week") >= F.lit(LABOR_START)) & (F.col("week") < F.lit(LABOR_END)),
            "site": member_condition("site", LABOR_SITES), "activity": member_condition("activity", ACTIVITIES)},
            ["hours_regular", "hours_ot", "hours_temp"])}
    total = None
    for name, rows in sources.items():
        times = F.col("times") if "times" in rows.columns else F.lit(1)
        part = rows.groupBy(F.lit(name).alias("source"), "outcome").agg(
            F.sum("raw_rows").alias("raw_rows"), F.sum("repeats").alias("repeats"),
            F.sum(F.when(F.col("outcome") == "kept", F.col("raw_rows") * times).otherwise(0)).alias("counted"),
            F.sum("quantity").alias("quantity"))
        total = part if total is None else total.unionByName(part)
    return total
