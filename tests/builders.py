"""Small input tables built inside tests, shaped like the raw loads."""

from __future__ import annotations

import datetime as dt

from wareplan.sources.schemas import (HR_EVENTS, INVOICE_LINES, ITEM_MASTER, ITEM_PRICES, LABOR_ROLLUPS,
                                      RECEIPT_LINES, SHEET_ROWS, SITE_PLAN, SITE_TARGETS, SPACE_PLAN, SUPPLY_PLAN)

AS_OF = dt.date(2026, 3, 21)


def week(n: int) -> dt.date:
    """The Saturday ``n`` weeks after the planning as-of week."""
    return AS_OF + dt.timedelta(days=7 * n)


def _rows(schema, rows: list[dict]):
    names = schema.fieldNames()
    return [tuple(r.get(n) for n in names) for r in rows]


def df(spark, schema, rows: list[dict]):
    return spark.createDataFrame(_rows(schema, rows), schema)


def plan(spark, rows):
    return df(spark, SITE_PLAN, rows)


def labor(spark, rows):
    return df(spark, LABOR_ROLLUPS, rows)


def supply(spark, rows):
    return df(spark, SUPPLY_PLAN, rows)


def items(spark, rows):
    return df(spark, ITEM_MASTER, rows)


def prices(spark, rows):
    return df(spark, ITEM_PRICES, rows)


def receipts(spark, rows):
    return df(spark, RECEIPT_LINES, rows)


def invoices(spark, rows):
    return df(spark, INVOICE_LINES, rows)


def events(spark, rows):
    return df(spark, HR_EVENTS, rows)


def targets(spark, rows):
    return df(spark, SITE_TARGETS, rows)


def space(spark, rows):
    return df(spark, SPACE_PLAN, rows)


def sheets(spark, rows):
    return df(spark, SHEET_ROWS, rows)
