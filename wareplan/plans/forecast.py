"""Channel history, plan revisions, forecast accuracy and adjustment, storage projection."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.columns import add_nullable, ratio_or_null, week_ending
from ..functions.constants import AS_OF, CATEGORY_WEIGHTS, DIVISION_CATEGORIES, PLANNED_SITES
from ..operators.filters import member_condition
from ..operators.joins import ITEM_BROADCAST_ROWS, broadcastable
from ..operators.series import cumulative_average, segmented_roll


def category_of(division) -> Column:
    """Product category (CG or UPH) of a division; null for other divisions."""
    d = F.col(division) if isinstance(division, str) else division
    expr = None
    for div, cat in DIVISION_CATEGORIES:
        expr = F.when(d == div, cat) if expr is None else expr.when(d == div, cat)
    return expr


def _channel_sums(grouped) -> DataFrame:
    def z(c):
        return F.coalesce(F.sum(c), F.lit(0.0))
    return grouped.agg(F.grouping_id().cast("int").alias("level"),
                       z("billable_units").alias("billable_units"), z("ecomm_units").alias("ecomm_units"),
                       z("billable_amount").alias("billable_amount"), z("ecomm_amount").alias("ecomm_amount"))


def channel_history(invoicing: DataFrame, as_of: dt.date = AS_OF, weeks: int = 18) -> DataFrame:
    """Invoiced units, dollars and selling price per channel and in total over the last ``weeks`` weeks."""
    first = as_of - dt.timedelta(days=7 * (weeks - 1))
    recent = invoicing.where((F.col("week") >= F.lit(first)) & (F.col("week") <= F.lit(as_of)))
    s = _channel_sums(recent.groupingSets([["site", "week"], ["site"]], "site", "week"))
    s = (s.withColumn("total_units", F.col("billable_units") + F.col("ecomm_units"))
         .withColumn("total_amount", F.col("billable_amount") + F.col("ecomm_amount")))
    return s.select("site", "week", "level", "billable_units", "ecomm_units", "total_units", "billable_amount",
                    "ecomm_amount", "total_amount",
                    ratio_or_null("billable_amount", "billable_units").alias("billable_asp"),
                    ratio_or_null("ecomm_amount", "ecomm_units").alias("ecomm_asp"),
                    ratio_or_null("total_amount", "total_units").alias("total_asp"),
                    ratio_or_null("billable_units", "total_units").alias("billable_share"),
                    ratio_or_null("ecomm_units", "total_units").alias("ecomm_share"))


def channel_split(invoicing: DataFrame) -> DataFrame:
    """Billable and e-commerce shares of shipped units per site and week, and per site over all weeks."""
    s = _channel_sums(invoicing.groupingSets([["site", "week"], ["site"]], "site", "week"))
    total = F.col("billable_units") + F.col("ecomm_units")
    return s.select("site", "week", "level", "billable_units", "ecomm_units",
                    ratio_or_null(F.col("billable_units"), total).alias("billable_share"),
                    ratio_or_null(F.col("ecomm_units"), total).alias("ecomm_share"))


def cumulative_invoice_average(invoicing: DataFrame, first_week: dt.date = dt.date(2026, 1, 3),
                               last_week: dt.date = AS_OF, opening: float = 0.0) -> DataFrame:
    """Running weekly average of invoiced units and dollars per site since ``first_week``."""
    weekly = (invoicing.where((F.col("week") >= F.lit(first_week)) & (F.col("week") <= F.lit(last_week)))
              .groupBy("site", "week").agg(
                  F.sum(add_nullable("billable_units", "ecomm_units", all_null="zero")).alias("units"),
                  F.sum(add_nullable("billable_amount", "ecomm_amount", all_null="zero")).alias("dollars")))
    weeks = F.sequence(F.lit(first_week), F.lit(last_week), F.expr("interval 7 days"))
    spine = invoicing.select("site").distinct().select("site", F.explode(weeks).alias("week"))
    filled = (spine.join(weekly, ["site", "week"], "left")
              .withColumn("units", F.coalesce("units", F.lit(0.0)))
              .withColumn("dollars", F.coalesce("dollars", F.lit(0.0))))
    filled = cumulative_average(filled, ["site"], "units", opening, "avg_units")
    filled = cumulative_average(filled, ["site"], "dollars", opening, "avg_dollars")
    return filled.select("site", "week", "units", "dollars", "avg_units", "avg_dollars")


def accuracy_by_lead(factors: DataFrame) -> DataFrame:
    """Mean fulfillment factor by site, lead and category with subtotals (levels 1-3)."""
    grouped = factors.rollup("site", "lead", "category").agg(
        F.grouping_id().alias("gid"), F.avg("factor").alias("factor_mean"), F.count("factor").alias("observations"))
    level = F.when(F.col("gid") == 0, 0).when(F.col("gid") == 1, 1).when(F.col("gid") == 3, 2).otherwise(3)
    return grouped.select("site", "lead", "category", level.cast("int").alias("level"), "factor_mean",
                          "observations")


def factor_means(factors: DataFrame) -> DataFrame:
    """Level-0 factor means: one per site, lead and category."""
    return factors.groupBy("site", "lead", "category").agg(F.avg("factor").alias("factor_mean"))


def blend_accuracy(factors: DataFrame, weights: dict[str, float] = CATEGORY_WEIGHTS) -> DataFrame:
    """Weighted blend of the CG and UPH factors per site and lead."""
    means = factor_means(factors)
    wide = means.groupBy("site", "lead").agg(
        F.max(F.when(F.col("category") == "CG", F.col("factor_mean"))).alias("cg"),
        F.max(F.when(F.col("category") == "UPH", F.col("factor_mean"))).alias("uph"))
    return wide.withColumn("blended", F.lit(weights["CG"]) * F.col("cg") + F.lit(weights["UPH"]) * F.col("uph"))


def adjust_forecast(demand: DataFrame, factors: DataFrame, as_of: dt.date = AS_OF) -> DataFrame:
    """Demand times the fulfillment factor of its site, category and lead week, totalled per site and week."""
    by_cat = (demand.withColumn("category", category_of("division")).where(F.col("category").isNotNull())
              .groupBy("site", "week", "category").agg(F.sum("qty").cast("double").alias("qty"))
              .withColumn("lead", (F.datediff("week", F.lit(as_of)) / 7).cast("int")))
    adjusted = by_cat.join(factor_means(factors), ["site", "lead", "category"], "left")
    return adjusted.groupBy("site", "week").agg(
        F.sum("qty").alias("qty"),
        F.sum(F.col("qty") * F.coalesce(F.col("factor_mean"), F.lit(1.0))).alias("adjusted"))


def project_inventory(space: DataFrame) -> DataFrame:
    """Projected start and end stock per site, category and week, restarted by each counted stock."""
    net = add_nullable(-F.col("billable"), -F.col("ecomm"), F.col("inbound"), F.col("cg_lc"), F.col("uph_lc"),
                       -F.col("transfer_out"), all_null="zero")
    rolled = segmented_roll(space.withColumn("_net", net), ["site", "category"], "measured_start",
                            F.col("_net"), "start_stock")
    return rolled.select("site", "category", "week", "start_stock",
                         (F.col("start_stock") + F.col("_net")).alias("end_stock"))


def space_utilization(space: DataFrame) -> DataFrame:
    """End stock over capacity and over maximum capacity per site, category and week, with a site total."""
    inv = project_inventory(space).join(
        space.select("site", "category", "week", "capacity", "max_capacity"), ["site", "category", "week"], "inner")
    grouped = inv.groupingSets([["site", "category", "week"], ["site", "week"]], "site", "category", "week").agg(
        F.sum("end_stock").alias("end_stock"), F.sum("capacity").alias("capacity"),
        F.sum("max_capacity").alias("max_capacity"))
    return grouped.select("site", "category", "week", "end_stock", "capacity", "max_capacity",
                          ratio_or_null("end_stock", "capacity").alias("utilization"),
                          ratio_or_null("end_stock", "max_capacity").alias("max_utilization"))


def fulfillment_factor_history(plan: DataFrame, items: DataFrame, raw_labor: DataFrame,
                               broadcast_rows: int = ITEM_BROADCAST_ROWS) -> DataFrame:
    """Fulfillment factors derived from past plan loads and what the shipping floor later moved.

    Planned pieces come from every load, summed per load week, site, ship
    week and category: when the item categories fit ``broadcast_rows`` they
    are broadcast to the raw rows and the sums are taken map-side; above it
    rows are first summed per (load week, item, site, week) and joined. Shipped pieces are the category units on the
    shipping and e-commerce payroll roll-ups of that site and week. The
    factor is shipped over planned at each lead (weeks from load to ship
    week).
    """
    # Weeks that payroll has not reached yet have no shipped pieces; they are
    # dropped before the first shuffle.
    rows = (plan.where(F.col("week") <= raw_labor.agg(F.max("week")).scalar())
            .where(F.col("snapshot").isNotNull() & F.col("site").isNotNull())
            .withColumn("forecast_week", week_ending(F.to_date("snapshot")))
            .withColumn("lead", (F.datediff("week", "forecast_week") / 7).cast("int"))
            .where(F.col("lead") >= 0)
            .withColumn("site", F.trim("site")))
    categories = items.select("item", category_of("division").alias("category")).where(F.col("category").isNotNull())
    grain = ["site", "category", "lead", "forecast_week", "week"]
    if broadcastable(categories, broadcast_rows):
        # Raw rows meet the broadcast lookup and are summed map-side to the grain.
        matched = rows.join(F.broadcast(categories), "item", "inner")
    else:
        matched = (rows.groupBy("forecast_week", "lead", "item", "site", "week").agg(F.sum("qty").alias("qty"))
                   .join(categories, "item", "inner"))
    planned = matched.groupBy(*grain).agg(F.sum("qty").alias("planned"))
    labor = raw_labor.where(F.trim("activity").isin("shipping", "ecomm")).withColumn("site", F.trim("site"))
    uph = add_nullable("units_uph", "units_impup", all_null="zero")
    cg = add_nullable("units_bed", "units_dom", "units_imp", "units_rta", all_null="zero")
    shipped = (labor.groupBy("site", "week").agg(F.sum(cg).alias("CG"), F.sum(uph).alias("UPH"))
               .unpivot(["site", "week"], ["CG", "UPH"], "category", "shipped"))
    return (planned.join(shipped, ["site", "week", "category"], "inner")
            .select("site", "category", "lead", "forecast_week", F.col("week").alias("ship_week"), "planned",
                    F.col("shipped").cast("double").alias("shipped"),
                    ratio_or_null("shipped", "planned").alias("factor")))


def plan_revisions(plan: DataFrame, items: DataFrame, sites: list[str] | None = None,
                   broadcast_rows: int = ITEM_BROADCAST_ROWS) -> DataFrame:
    """How each load revises the planned pieces of a site and ship week.

    Per load (snapshot), trimmed site and ship week: planned pieces of
    sellable items, the figure of the load just before it for the same site
    and week (null where that load had none), and the change. A sellable-item list within ``broadcast_rows`` is
    broadcast to the raw rows, which are then summed map-side per (load,
    site, week); a longer list is met after summing per (load, item, site,
    week). Loads are weekly, so
    their list is short.
    """
    rows = (plan.where(F.col("snapshot").isNotNull())
            .where(member_condition("site", sites or PLANNED_SITES))
            .withColumn("site", F.trim("site")))
    sellable = items.where(F.col("sellable") == "Y").select("item")
    if broadcastable(sellable, broadcast_rows):
        kept = rows.join(F.broadcast(sellable), "item", "left_semi")
    else:
        kept = (rows.groupBy("snapshot", "item", "site", "week").agg(F.sum("qty").alias("qty"))
                .join(sellable, "item", "left_semi"))
    per_load = kept.groupBy("snapshot", "site", "week").agg(F.sum("qty").alias("qty"))
    loads = plan.where(F.col("snapshot").isNotNull()).select("snapshot").distinct()
    loads = loads.withColumn("next_snapshot", F.lead("snapshot").over(Window.orderBy("snapshot")))
    previous = (per_load.join(F.broadcast(loads), "snapshot").where(F.col("next_snapshot").isNotNull())
                .select(F.col("next_snapshot").alias("snapshot"), "site", "week", F.col("qty").alias("prev_qty")))
    load_week = week_ending(F.to_date("snapshot"))
    return (per_load.join(previous, ["snapshot", "site", "week"], "left")
            .select("site", "week", "snapshot", load_week.alias("load_week"),
                    (F.datediff("week", load_week) / 7).cast("int").alias("lead"),
                    "qty", "prev_qty", (F.col("qty") - F.col("prev_qty")).alias("change"),
                    ratio_or_null(F.col("qty") - F.col("prev_qty"), "prev_qty").alias("change_pct")))
