"""Weekly facts built from the raw loads: labor, demand, receipts and invoicing.

Each builder is one lazy plan: filters are written on bare columns where the
file scan can use them, rows are pre-aggregated before any join that could
multiply them, and every aggregate is a hash aggregate whose partial step
runs before the shuffle (so a hot site or item is combined map-side).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.columns import add_nullable, safe_divide, to_whole
from ..functions.constants import (ACTIVITIES, AS_OF, CUBES_PER_CONTAINER, CUBES_PER_TRUCK_IN,
                                   CUBES_PER_TRUCK_OUT, DEMAND_EXCLUDED_SITES, INVOICE_MIN_YEAR, LABOR_END,
                                   LABOR_SITES, LABOR_START, PLANNED_SITES)
from ..operators.filters import item_class_condition, member_condition
from ..operators.joins import ITEM_BROADCAST_ROWS, broadcastable, latest_snapshot

# Quantities and money are summed as decimals so that the order of summation
# can never move a total across a rounding boundary.
MONEY = "decimal(28,6)"
# Plan quantities and prices as exact decimals: six-place operands give an
# exact twelve-place product; per-item sums stay within 19 digits.
UNIT = "decimal(18,6)"
ITEM_SUM = "decimal(19,6)"
VALUE = "decimal(38,12)"

LABOR_FACT_COLUMNS = [
    "week", "site", "site_name", "department", "department_name", "activity", "hours_regular", "hours_ot",
    "hours_total", "ot_share", "headcount", "units_bed", "units_dom", "units_imp", "units_impup", "units_uph",
    "units_rta", "units_gross", "pph", "uph_share", "pay_regular", "pay_ot", "pay_total", "amount_no_freight",
    "amount_with_freight", "asp_with_freight", "asp_no_freight", "pieces_per_head", "cost_per_piece",
    "sales_per_employee", "sales_per_hour", "sales_per_unit", "yard_cost_per_move", "yard_moves_from",
    "yard_moves_to", "yard_moves_per_head", "yard_moves_per_hour", "yard_sales_per_move", "yard_moves_total",
    "yard_moves_undirected", "yard_units_per_move",
]


def with_hours_total(labor: DataFrame) -> DataFrame:
    """``hours_total`` = regular + OT + temp hours, each null taken as 0."""
    return labor.withColumn("hours_total", add_nullable("hours_regular", "hours_ot", "hours_temp", all_null="zero"))


def labor_rows(raw: DataFrame, activities: list[str] = ACTIVITIES) -> DataFrame:
    """Labor roll-up rows of the planned activities, site and activity trimmed, with ``hours_total``.

    All sites and weeks are kept; repeats and restatements stay. This is the
    input of every labor measure.
    """
    return with_hours_total(
        raw.where(member_condition("activity", activities))
        .withColumn("site", F.trim("site"))
        .withColumn("activity", F.trim("activity")))


def labor_fact(raw: DataFrame, start: dt.date = LABOR_START, end: dt.date = LABOR_END,
               sites: list[str] = LABOR_SITES, activities: list[str] = ACTIVITIES) -> DataFrame:
    """The labor fact: planning window, sites and activities, with total hours and ratio columns.

    One row per kept input row. Ratios are 0 on a null or zero denominator and
    null on a null numerator; ``asp_with_freight`` copies ``sales_per_unit``.
    """
    kept = (raw.where((F.col("week") >= F.lit(start)) & (F.col("week") < F.lit(end)))
            .where(member_condition("site", sites) & member_condition("activity", activities))
            .withColumn("site", F.trim("site"))
            .withColumn("activity", F.trim("activity")))
    kept = with_hours_total(kept)
    return (kept
            .withColumn("ot_share", safe_divide("hours_ot", "hours_total", fallback=0.0))
            .withColumn("uph_share", safe_divide("units_uph", "units_gross", fallback=0.0))
            .withColumn("asp_no_freight", safe_divide("amount_no_freight", "units_gross", fallback=0.0))
            .withColumn("asp_with_freight", F.col("sales_per_unit"))
            .select(*LABOR_FACT_COLUMNS))


def plan_scope(plan: DataFrame, as_of: dt.date = AS_OF, sites: list[str] = PLANNED_SITES,
               excluded: list[str] = DEMAND_EXCLUDED_SITES, horizon_months: int = 6) -> DataFrame:
    """Plan rows inside the demand horizon at planned, not excluded sites, with the site trimmed."""
    return (plan.where(F.col("week") <= F.add_months(F.lit(as_of), horizon_months))
            .where(member_condition("site", sites, excluded))
            .withColumn("site", F.trim("site")))


def priced_totals(rows: DataFrame, items: DataFrame, prices: DataFrame, keys: list[str],
                  broadcast_rows: int = ITEM_BROADCAST_ROWS, broadcast: bool | None = None) -> DataFrame:
    """Planned quantity and cost value of sellable items per ``keys`` and division.

    Every price row of an item counts, so two prices count the quantity
    twice; an item without a price adds its quantity and no value. Products
    are exact (six-decimal operands, twelve-decimal product), as are sums.

    When the item lookup (sellable items with their prices) has at most
    ``broadcast_rows`` rows it is broadcast to the raw plan rows, which are
    then summed map-side straight to ``keys`` and division: the shuffle
    carries one row per group and task, however many items there are. Above
    the bound, rows are first summed per item and ``keys`` (a popular item
    then reaches the join as one row per group) and sort-merge joined.
    ``broadcast`` fixes the choice when the caller has already made it
    (a stream decides once, not in every micro-batch).
    """
    keys = list(keys)
    lookup = (items.where(F.col("sellable") == "Y").select("item", "division")
              .join(prices.select("item", F.col("price").cast(UNIT)), "item", "left"))
    if broadcast is None:
        broadcast = broadcastable(lookup, broadcast_rows)
    if broadcast:
        lines = (rows.select("item", *keys, F.col("qty").cast(UNIT).alias("qty"))
                 .join(F.broadcast(lookup), "item", "inner"))
    else:
        per_item = (rows.groupBy("item", *keys).agg(F.sum(F.col("qty").cast(UNIT)).alias("qty"))
                    .withColumn("qty", F.col("qty").cast(ITEM_SUM)))
        lines = per_item.join(lookup, "item", "inner")
    return lines.groupBy(*keys, "division").agg(
        F.sum("qty").cast(MONEY).alias("qty"),
        F.sum(F.col("qty") * F.col("price")).cast(VALUE).alias("value"))


def item_lookup_fits(items: DataFrame, prices: DataFrame, max_rows: int = ITEM_BROADCAST_ROWS) -> bool:
    """Whether the sellable-item and price lookup of ``priced_totals`` is small enough to broadcast."""
    lookup = items.where(F.col("sellable") == "Y").select("item").join(prices.select("item"), "item", "left")
    return broadcastable(lookup, max_rows)


def demand_totals(plan: DataFrame, items: DataFrame, prices: DataFrame, as_of: dt.date = AS_OF,
                  sites: list[str] = PLANNED_SITES, excluded: list[str] = DEMAND_EXCLUDED_SITES,
                  horizon_months: int = 6) -> DataFrame:
    """Latest-load planned quantity and cost value per trimmed site, week and division (unrounded)."""
    kept = plan_scope(latest_snapshot(plan), as_of, sites, excluded, horizon_months)
    return priced_totals(kept, items, prices, ["site", "week"])


def demand_fact(plan: DataFrame, items: DataFrame, prices: DataFrame, as_of: dt.date = AS_OF,
                sites: list[str] = PLANNED_SITES, excluded: list[str] = DEMAND_EXCLUDED_SITES,
                horizon_months: int = 6) -> DataFrame:
    """Weekly demand by site, week and division from the latest plan load, rounded half to even."""
    totals = demand_totals(plan, items, prices, as_of, sites, excluded, horizon_months)
    return totals.select("site", "week", "division",
                         to_whole(F.col("qty"), "half_even").cast("long").alias("qty"),
                         to_whole(F.col("value"), "half_even").cast("long").alias("value"))


def receipts_fact(raw: DataFrame, sites: list[str] = PLANNED_SITES) -> DataFrame:
    """Weekly receipts by site, week and division for finished-goods item classes.

    Pieces and cubes are summed, then containers and trucks are derived from
    the summed cubes and rounded half away from zero after dividing.
    """
    kept = (raw.where(member_condition("site", sites) & item_class_condition("item_class"))
            .withColumn("site", F.trim("site")))
    def total(c: str):
        return F.sum(F.col(c).cast(MONEY)).cast("double")

    return (kept.groupBy("site", "week", "division").agg(
        total("po_pcs").alias("po_pcs"),
        to_whole(total("po_cubes") / CUBES_PER_CONTAINER).alias("containers"),
        to_whole(total("production_pcs")).alias("production_pcs"),
        to_whole(total("transfer_in_pcs")).alias("transfer_in_pcs"),
        to_whole(total("transfer_in_cubes")).alias("transfer_in_cubes"),
        to_whole(total("transfer_in_cubes") / CUBES_PER_TRUCK_IN).alias("trucks_in"),
        total("transfer_out_pcs").alias("transfer_out_pcs"),
        to_whole(total("transfer_out_cubes")).alias("transfer_out_cubes"),
        to_whole(total("transfer_out_cubes") / CUBES_PER_TRUCK_OUT).alias("trucks_out"),
    ))


def invoicing_rows(raw: DataFrame, min_year: int = INVOICE_MIN_YEAR, sites: list[str] = PLANNED_SITES
                   ) -> DataFrame:
    """Invoice lines from ``min_year`` on at planned sites, keyed by invoice day, fiscal week and site."""
    return (raw.where(F.col("fiscal_week") >= F.lit(dt.date(min_year, 1, 1)))
            .where(member_condition("warehouse", sites))
            .select(F.to_date("invoice_date").alias("invoice_date"),
                    F.col("fiscal_week").alias("week"),
                    F.trim("warehouse").alias("site"),
                    F.col("other_total_invoice").alias("billable_amount"),
                    F.col("express_total_invoice").alias("ecomm_amount"),
                    F.col("other_qty_shipped").alias("billable_units"),
                    F.col("express_qty_shipped").alias("ecomm_units")))


INVOICE_MEASURES = ["billable_amount", "ecomm_amount", "billable_units", "ecomm_units"]


def invoicing_fact(raw: DataFrame, min_year: int = INVOICE_MIN_YEAR, sites: list[str] = PLANNED_SITES
                   ) -> DataFrame:
    """Daily invoicing by invoice day, fiscal week and site; billable ("other") and e-commerce ("express")."""
    rows = invoicing_rows(raw, min_year, sites)
    return rows.groupBy("invoice_date", "week", "site").agg(*[F.sum(c).alias(c) for c in INVOICE_MEASURES])
