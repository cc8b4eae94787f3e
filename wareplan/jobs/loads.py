"""Jobs that load files as other systems export them: invoice extracts and planning workbooks.

Both take the folder that holds the files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import work_path
from ..sources.layouts import Layout, load_layouts
from ..sources.schemas import INVOICE_LINES
from ..sources.sheets import export_sheets, read_workbook_folder
from ..sources.tables import write_and_reload

INVOICE_LAYOUTS = [
    Layout("new", {name: name for name in INVOICE_LINES.names}),
    Layout("old", {"Whse": "warehouse", "Inv Date": "invoice_date", "Week": "fiscal_week", "Inv No": "invoice_no",
                   "Other Amt": "other_total_invoice", "Express Amt": "express_total_invoice", "Other Qty": "other_qty_shipped"},
           "MM/dd/yyyy"),
]


def load_invoice_history(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """All invoice extracts as one table of invoice lines, and per layout and column what could not be read."""
    return load_layouts(spark, folder, INVOICE_LINES, INVOICE_LAYOUTS, out or work_path(spark, "invoice-history", unique=True))


def extract_workbooks(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Write every worksheet of every workbook as a text file of its own, and return its rows that have a filled cell."""
    out = (out or work_path(spark, "workbooks", unique=True)).rstrip("/")
    rows = write_and_reload(spark, read_workbook_folder(spark, folder), f"{out}/rows")
    export_sheets(rows, f"{out}/sheets")
    return rows.where(F.size("cells") > 0)
