"""Pivot and outline reports over the facts, drill-through, previews and display labels.

Subtotals come from ``rollup`` / ``cube`` / grouping sets in one aggregate,
with ``grouping_id`` turned into a ``level`` so a subtotal row is never
confused with a real null key. Pivots name their values explicitly.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.columns import add_nullable, format_percent, format_thousands, ratio_or_null
from ..functions.constants import AS_OF, PLANNED_SITES
from ..operators.filters import item_class_condition, member_condition
from .measures import labor_totals, ot_rate


def volume_matrix(df: DataFrame, row: str, col: str, values: list[str], value: str,
                  names: list[str] | None = None) -> DataFrame:
    """Cross-tab of ``value`` with ``row`` down and the listed ``values`` of ``col`` across.

    Each cell is a conditional sum (null when the cell has no rows), ``total``
    sums the whole row, and a grand-total row (``row`` null, ``is_total``
    true) sums every column over all rows. One aggregate with grouping sets;
    the column values are named, never discovered from the data.
    """
    names = names or [f"{col}_{v}".lower() for v in values]
    grouped = df.groupingSets([[row], []], row).agg(
        F.grouping_id().alias("gid"),
        *[F.sum(F.when(F.col(col) == v, F.col(value))).alias(n) for v, n in zip(values, names)],
        F.sum(value).alias("total"))
    return grouped.select(row, (F.col("gid") == 1).alias("is_total"), *names, "total")


def demand_volume_matrix(demand: DataFrame, sites: list[str] = PLANNED_SITES) -> DataFrame:
    """Planned pieces with weeks down and sites across, a row total and a grand-total row."""
    return volume_matrix(demand, "week", "site", sites, "qty")


INBOUND_DIVISIONS = ["DOM_CG", "IMP_CG", "DOM_BED", "IMP_BED", "UPH", "IMP_UPH"]


def inbound_volume_matrix(receipts: DataFrame, divisions: list[str] = INBOUND_DIVISIONS) -> DataFrame:
    """Received pieces (purchase + production + transfer-in) with weeks down and divisions across."""
    pieces = receipts.withColumn(
        "pieces", add_nullable("po_pcs", "production_pcs", "transfer_in_pcs", all_null="zero"))
    return volume_matrix(pieces, "week", "division", divisions, "pieces")


def receipts_outline(receipts: DataFrame) -> DataFrame:
    """Purchase-order pieces by site then week, with site subtotals (level 1) and a grand total (2)."""
    grouped = receipts.rollup("site", "week").agg(F.grouping_id().alias("gid"), F.sum("po_pcs").alias("po_pcs"))
    level = F.when(F.col("gid") == 0, 0).when(F.col("gid") == 1, 1).otherwise(2)
    return grouped.select("site", "week", level.cast("int").alias("level"), "po_pcs")


def invoicing_by_week(invoicing: DataFrame) -> DataFrame:
    """Units and amounts per channel by week and site, with week totals (level 1) and a grand total (2)."""
    grouped = invoicing.rollup("week", "site").agg(
        F.grouping_id().alias("gid"),
        *[F.sum(c).alias(c) for c in ["billable_units", "ecomm_units", "billable_amount", "ecomm_amount"]])
    level = F.when(F.col("gid") == 0, 0).when(F.col("gid") == 1, 1).otherwise(2)
    return grouped.select("week", "site", level.cast("int").alias("level"), "billable_units", "ecomm_units",
                          "billable_amount", "ecomm_amount")


DEFAULT_CATEGORY_UNITS = {
    "cg_units": ["units_bed", "units_dom", "units_imp", "units_rta"],
    "uph_units": ["units_uph", "units_impup"],
}


def units_by_category(rows: DataFrame, mapping: dict[str, list[str]] = DEFAULT_CATEGORY_UNITS) -> DataFrame:
    """Category units by week, site and activity (level 0), plus a network total per week (level 1)."""
    with_cats = rows.select("week", "site", "activity",
                            *[add_nullable(*cols, all_null="zero").alias(name) for name, cols in mapping.items()])
    grouped = with_cats.groupingSets([["week", "site", "activity"], ["week"]], "week", "site", "activity").agg(
        F.grouping_id().alias("gid"), *[F.sum(name).cast("long").alias(name) for name in mapping])
    return grouped.select("week", "site", "activity", F.when(F.col("gid") == 0, 0).otherwise(1).cast("int")
                          .alias("level"), *mapping)


def demand_asp(demand: DataFrame) -> DataFrame:
    """Value per planned piece for every grouping of site and week, recomputed from each group's sums."""
    grouped = demand.cube("site", "week").agg(F.grouping_id().cast("int").alias("level"),
                                              F.sum("qty").alias("qty"), F.sum("value").alias("value"))
    return grouped.select("site", "week", "level", "qty", "value", ratio_or_null("value", "qty").alias("asp"))


RECEIPT_LINE_COLUMNS = ["site", "week", "item", "item_class", "division", "po_pcs", "po_cubes", "production_pcs",
                        "transfer_in_pcs", "transfer_in_cubes", "transfer_out_pcs", "transfer_out_cubes"]


def drill_through(raw_receipts: DataFrame, site: str = "17", week: dt.date = AS_OF,
                  sites: list[str] = PLANNED_SITES) -> DataFrame:
    """The receipt lines behind one receipts-fact cell, each with the cell's purchase-order total.

    The cell total is a scalar subquery (partial sums per task), so a large
    cell never has to sit in one window partition.
    """
    lines = (raw_receipts.where(member_condition("site", sites) & item_class_condition("item_class"))
             .where((F.trim("site") == site) & (F.col("week") == F.lit(week)))
             .withColumn("site", F.trim("site")))
    total = lines.select(F.sum("po_pcs")).scalar()
    return lines.select(*RECEIPT_LINE_COLUMNS, total.alias("cell_po_pcs"))


def preview(df: DataFrame, order: list, n: int = 10, where=None) -> DataFrame:
    """The first ``n`` rows in a total order, numbered from 1 as ``rank``.

    ``orderBy().limit()`` plans as a per-task top-n and one merge, so only
    ``n`` rows per task ever move.
    """
    if where is not None:
        df = df.where(where)
    top = df.orderBy(*order).limit(n)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))


RECEIPTS_FACT_COLUMNS = ["site", "week", "division", "po_pcs", "containers", "production_pcs", "transfer_in_pcs",
                         "transfer_in_cubes", "trucks_in", "transfer_out_pcs", "transfer_out_cubes", "trucks_out"]


def preview_receipts(receipts: DataFrame, site: str = "17", n: int = 10) -> DataFrame:
    """The ``n`` most recent receipts-fact rows of one site (week descending, division ascending, nulls last)."""
    order = [F.col("week").desc(), F.col("division").asc_nulls_last()]
    return preview(receipts, order, n, F.col("site") == site).select("rank", *RECEIPTS_FACT_COLUMNS)


def metric_labels(rows: DataFrame) -> DataFrame:
    """Display text for weekly site labor metrics: hours, units and OT rate."""
    totals = labor_totals(rows, ["site", "week"])
    rates = ot_rate(rows)
    return (totals.join(rates, ["site", "week"], "inner")
            .select("site", "week",
                    format_thousands("total_actual_hours", 2).alias("hours_text"),
                    format_thousands("gross_units", 0).alias("units_text"),
                    format_percent("ot_rate", 2).alias("ot_text")))
