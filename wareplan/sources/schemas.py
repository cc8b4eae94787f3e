"""Declared schemas of the raw inputs.

Every load reads with one of these schemas, so a column that drifts in type
fails at the scan instead of deep inside a measure.
"""

from __future__ import annotations

from pyspark.sql import types as T

S, D, DT, L, I = T.StringType(), T.DoubleType(), T.DateType(), T.LongType(), T.IntegerType()
TS = T.TimestampNTZType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, kind, True) for name, kind in fields])


LABOR_DOUBLES = ["hours_regular", "hours_ot", "hours_temp", "pph", "pay_regular", "pay_ot", "pay_total",
                 "amount_no_freight", "amount_with_freight", "pieces_per_head", "cost_per_piece",
                 "sales_per_employee", "sales_per_hour", "sales_per_unit", "yard_cost_per_move",
                 "yard_moves_per_head", "yard_moves_per_hour", "yard_sales_per_move", "yard_units_per_move"]
LABOR_LONGS = ["headcount", "units_bed", "units_dom", "units_imp", "units_impup", "units_uph", "units_rta",
               "units_gross", "yard_moves_from", "yard_moves_to", "yard_moves_total", "yard_moves_undirected"]

LABOR_ROLLUPS = _schema(
    ("week", DT), ("site", S), ("site_name", S), ("department", S), ("department_name", S), ("activity", S),
    *[(c, D) for c in LABOR_DOUBLES], *[(c, L) for c in LABOR_LONGS])

SUPPLY_PLAN = _schema(("snapshot", TS), ("item", S), ("site", S), ("week", DT), ("qty", D))
ITEM_MASTER = _schema(("item", S), ("description", S), ("division", S), ("sellable", S), ("cube", D))
ITEM_PRICES = _schema(("item", S), ("price", D), ("currency", S))

RECEIPT_MEASURES = ["po_pcs", "po_cubes", "production_pcs", "transfer_in_pcs", "transfer_in_cubes",
                    "transfer_out_pcs", "transfer_out_cubes"]
RECEIPT_LINES = _schema(("site", S), ("week", DT), ("item", S), ("item_class", S), ("division", S),
                        *[(c, D) for c in RECEIPT_MEASURES])

INVOICE_LINES = _schema(("invoice_no", L), ("invoice_date", TS), ("fiscal_week", DT), ("warehouse", S),
                        ("other_total_invoice", D), ("express_total_invoice", D),
                        ("other_qty_shipped", D), ("express_qty_shipped", D))

HR_EVENTS = _schema(("employee", L), ("event_date", DT), ("site", S), ("department", S), ("job", S),
                    ("kind", S), ("reason", S))

SHEET_ROWS = _schema(("file", S), ("sheet", S), ("row_no", L), ("cells", T.ArrayType(S, True)))

SITE_PLAN = _schema(("site", S), ("activity", S), ("week", DT), ("forecast", D), ("hc_override", D),
                    ("terminations", D), ("hires", D), ("leave", D), ("labor_share", D), ("absenteeism", D),
                    ("pph", D))

SPACE_PLAN = _schema(("site", S), ("category", S), ("week", DT), ("measured_start", D), ("billable", D),
                     ("ecomm", D), ("inbound", D), ("cg_lc", D), ("uph_lc", D), ("transfer_out", D),
                     ("capacity", D), ("max_capacity", D))

SITE_TARGETS = _schema(("site", S), ("site_code", S), ("site_name", S), ("activity", S), ("department_name", S),
                       ("target_absenteeism", S), ("target_turnover", S), ("ot_goal", D), ("pph_goal", D))

FULFILLMENT_FACTORS = _schema(("site", S), ("category", S), ("lead", I), ("forecast_week", DT), ("factor", D))

RAW_SCHEMAS: dict[str, T.StructType] = {
    "labor_rollups": LABOR_ROLLUPS,
    "supply_plan": SUPPLY_PLAN,
    "item_master": ITEM_MASTER,
    "item_prices": ITEM_PRICES,
    "receipt_lines": RECEIPT_LINES,
    "invoice_lines": INVOICE_LINES,
    "hr_events": HR_EVENTS,
    "sheet_rows": SHEET_ROWS,
    "site_plan": SITE_PLAN,
    "space_plan": SPACE_PLAN,
    "site_targets": SITE_TARGETS,
    "fulfillment_factors": FULFILLMENT_FACTORS,
}
