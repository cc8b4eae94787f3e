"""The star model: describing facts with dimensions, slicing them, and drilling across."""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.columns import add_nullable, week_number
from ..functions.constants import DIVISION_CATEGORIES
from ..operators.calendar import calendar
from ..operators.joins import activity_dimension, drill_across, flow_of, slice_facts

#: Dimension -> its key, and the fact column that holds it.
DIMENSION_KEYS = {"site": ("site", "site"), "calendar": ("date", "week"), "activity": ("activity", "activity"),
                  "product": ("division", "division")}
#: The dimensions that each fact relates to.
RELATIONS = {"labor": ["site", "calendar", "activity"], "demand": ["site", "calendar", "product"],
             "receipts": ["site", "calendar", "product"], "invoicing": ["site", "calendar"]}


def site_dimension(targets: DataFrame) -> DataFrame:
    """Site code and name per site id, from the HR targets (one row per site)."""
    return (targets.where(F.col("site").isNotNull())
            .groupBy(F.trim("site").alias("site"))
            .agg(F.max("site_code").alias("site_code"), F.max("site_name").alias("site_name")))


def dimensions(spark: SparkSession, targets: DataFrame, first: dt.date = dt.date(2024, 1, 1),
               last: dt.date = dt.date(2026, 12, 31)) -> dict[str, DataFrame]:
    """The model's four dimensions by name."""
    return {"site": site_dimension(targets), "calendar": calendar(spark, first, last), "activity": activity_dimension(spark),
            "product": spark.createDataFrame(DIVISION_CATEGORIES, "division string, category string")}


def key_coverage(fact: DataFrame, column: str, dimension: DataFrame, key: str) -> DataFrame:
    """One row: the fact's rows, those whose ``column`` is not a ``key`` of the dimension (or null), and the missing keys.

    The fact is counted by key first, so a popular key meets the dimension
    as one row. An empty fact has zeros.
    """
    counts = fact.groupBy(F.col(column).alias("used")).agg(F.count("*").alias("n"))
    known = dimension.select(F.col(key).alias("known")).distinct()
    missing = F.col("known").isNull()
    total = lambda condition: F.coalesce(F.sum(F.when(condition, F.col("n"))), F.lit(0))
    return counts.join(known, F.col("used") == F.col("known"), "left").agg(
        total(F.lit(True)).alias("fact_rows"), total(missing).alias("unmatched_rows"),
        F.count_if(missing & F.col("used").isNotNull()).alias("missing_keys"))


def relation_coverage(facts: dict[str, DataFrame], dims: dict[str, DataFrame]) -> DataFrame:
    """``key_coverage`` of every fact and each dimension it relates to."""
    parts = [key_coverage(facts[fact], DIMENSION_KEYS[name][1], dims[name], DIMENSION_KEYS[name][0])
             .select(F.lit(fact).alias("fact"), F.lit(name).alias("dimension"), "*")
             for fact, names in RELATIONS.items() for name in names]
    return reduce(DataFrame.unionByName, parts)


def star_join(raw_labor: DataFrame, targets: DataFrame) -> DataFrame:
    """Each labor row with site code and name, calendar year and week number, and activity flow.

    Rows without a matching site keep null attributes (a left join).
    """
    labor = (raw_labor.withColumn("site", F.trim("site")).withColumn("activity", F.trim("activity"))
             .select("week", "site", "department", "activity", "headcount", "hours_regular", "units_gross"))
    return (labor.join(site_dimension(targets), "site", "left")
            .select("week", "site", "department", "activity", "headcount", "hours_regular", "units_gross",
                    "site_code", "site_name", F.year("week").cast("long").alias("year"),
                    week_number("week").alias("week_number"), flow_of("activity").alias("flow")))


def report_slice(labor: DataFrame, demand: DataFrame, receipts: DataFrame, invoicing: DataFrame,
                 site: str = "17", year: int = 2026, month: int = 2, flow: str = "outbound") -> DataFrame:
    """Apply a (site, month, flow) selection to the facts each filter relates to; total what survives.

    Site and week reach all four facts; the activity flow reaches labor only.
    """
    first = dt.date(year, month, 1)
    nxt = dt.date(year + (month == 12), month % 12 + 1, 1)
    facts = {"labor": labor, "demand": demand, "receipts": receipts, "invoicing": invoicing}
    filters = {
        "site": F.col("site") == site,
        "calendar": (F.col("week") >= F.lit(first)) & (F.col("week") < F.lit(nxt)),
        "activity": flow_of("activity") == flow,
    }
    relates = {"site": list(facts), "calendar": list(facts), "activity": ["labor"]}
    sliced = slice_facts(facts, filters, relates)
    measure = {"labor": "headcount", "demand": "qty", "receipts": "po_pcs", "invoicing": "billable_units"}
    parts = [sliced[name].agg(F.lit(name).alias("fact"), F.count(F.lit(1)).alias("fact_rows"),
                              F.sum(measure[name]).cast("double").alias("total"))
             for name in facts]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def volume_across(labor: DataFrame, demand: DataFrame, receipts: DataFrame, invoicing: DataFrame) -> DataFrame:
    """Each fact summed by site and week first, then joined side by side (full outer)."""
    keys = ["site", "week"]
    ob = demand.groupBy(*keys).agg(F.sum("qty").cast("double").alias("ob_volume"))
    ib = receipts.groupBy(*keys).agg(
        F.sum(add_nullable("po_pcs", "production_pcs", "transfer_in_pcs", all_null="zero")).alias("ib_volume"))
    inv = invoicing.groupBy(*keys).agg(F.sum("billable_units").alias("billable_units"),
                                       F.sum("ecomm_units").alias("ecomm_units"))
    lab = labor.groupBy(*keys).agg(F.sum("hours_total").alias("labor_hours"), F.sum("headcount").alias("headcount"))
    return drill_across([ob, ib, inv, lab], keys).select("site", "week", "ob_volume", "ib_volume",
                                                           "billable_units", "ecomm_units", "labor_hours",
                                                           "headcount")
