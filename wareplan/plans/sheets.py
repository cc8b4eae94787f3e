"""Consolidating exported planning sheets into master tables.

Sheets arrive as rows of text cells (file, sheet, row_no, cells). Headers
are found per file (or per block) with small aggregates, columns are mapped
by header text through a per-file ``map<name, position>``, and data cells
are picked with ``element_at`` — all built-in expressions, no Python per
row. A file without a header row stops the job through ``raise_error``
inside the plan.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.columns import parse_sheet_date, parse_sheet_number

HC_FIELDS = [
    ("dept_hc", ["Dept HC"]),
    ("terminations", ["Terminations", "Terms"]),
    ("hires", ["Hires"]),
    ("leave", ["WC/LOA"]),
    ("labor_share", ["Labor Share"]),
    ("final_hc", ["Final HC"]),
    ("hc_need", ["HC Need"]),
]

OUTBOUND_FIELDS = [
    ("pcs_fcst", ["PCS FCST"]),
    ("cg", ["CG"]),
    ("uph", ["UPH"]),
    ("uph_pct", ["UPH %"]),
    ("dept_hc", ["Dept HC"]),
    ("terminations", ["Terminations"]),
    ("hires", ["Hires"]),
    ("leave", ["WC/LOA"]),
    ("labor_share", ["Labor Share"]),
    ("absenteeism", ["Absenteeism"]),
    ("working_hc", ["Working HC"]),
    ("pph", ["PPH"]),
    ("capacity_40", ["Capacity (40)"]),
]

# Header spellings that name the same column.
HEADER_ALIASES = {"Terms": "Terminations"}


def first_cell() -> Column:
    return F.trim(F.try_element_at("cells", F.lit(1)))


def file_site(suffix: str) -> Column:
    """Site code: the file name's text before ``suffix``."""
    name = F.regexp_extract("file", r"([^/]*)$", 1)
    return F.substring_index(name, suffix, 1)


def header_maps(headers: DataFrame, keys: list[str]) -> DataFrame:
    """Per key, a map from trimmed header text to its 1-based cell position (first position wins)."""
    cells = headers.select(*keys, F.posexplode("cells").alias("pos", "name"))
    named = (cells.withColumn("name", F.trim("name"))
             .where(F.col("name").isNotNull() & (F.col("name") != ""))
             .groupBy(*keys, "name").agg((F.min("pos") + 1).alias("pos")))
    return named.groupBy(*keys).agg(F.map_from_entries(F.collect_list(F.struct("name", "pos"))).alias("header"))


def pick(field_names: list[str]) -> Column:
    """The data cell under the first of ``field_names`` present in the row's header, or null."""
    expr = None
    for name in field_names:
        pos = F.try_element_at(F.col("header"), F.lit(name))
        cell = F.when(pos.isNotNull(), F.try_element_at("cells", pos.cast("int")))
        expr = cell if expr is None else F.coalesce(expr, cell)
    return expr


def _require(col: Column, message: str) -> Column:
    return F.when(col.isNull(), F.raise_error(F.lit(message))).otherwise(col)


def hc_review_rows(rows: DataFrame) -> DataFrame:
    """Data rows of headcount-review sheets with their file's header map.

    The header is the first row whose first cell is ``Week``; data run until
    the first row with an empty first cell.
    """
    sheets = rows.where(F.col("sheet").endswith("HC Review"))
    header_at = (sheets.groupBy("file").agg(
        F.min(F.when(first_cell() == "Week", F.col("row_no"))).alias("header_row")))
    header_at = header_at.withColumn("header_row", _require(
        F.col("header_row"), "headcount review sheet without a 'Week' header row"))
    with_header = sheets.join(header_at, "file", "inner")
    ends = (with_header.where((F.col("row_no") > F.col("header_row"))
                              & (F.try_element_at("cells", F.lit(1)).isNull() | (first_cell() == "")))
            .groupBy("file").agg(F.min("row_no").alias("end_row")))
    headers = with_header.where(F.col("row_no") == F.col("header_row")).select("file", "cells")
    data = (with_header.join(ends, "file", "left")
            .where((F.col("row_no") > F.col("header_row"))
                   & (F.col("end_row").isNull() | (F.col("row_no") < F.col("end_row")))))
    return data.join(header_maps(headers, ["file"]), "file", "inner")


def consolidate_headcount(rows: DataFrame) -> DataFrame:
    """Stack every headcount-review sheet into one table, mapping columns by header text."""
    data = hc_review_rows(rows)
    return data.select(
        "file", "row_no", file_site(" HC Review").alias("site"),
        parse_sheet_date(pick(["Week"])).alias("week"),
        pick(["Period"]).alias("period"),
        *[parse_sheet_number(pick(names)).alias(field) for field, names in HC_FIELDS])


def extract_blocks(rows: DataFrame, header_marker: str = "Week") -> DataFrame:
    """Split stacked sheets into titled blocks.

    A block starts at a row whose only filled cell is the first (its title);
    its header is its first row whose first cell is ``header_marker``. Each
    row after its block's header comes back with ``block`` (the title),
    ``block_row`` (the title's row) and ``header_row``. The block of a row is
    a running maximum over the file's rows (one window partition per file),
    and a block without a header stops the job.
    """
    filled = F.size(F.filter("cells", lambda c: c.isNotNull() & (F.trim(c) != "")))
    is_title = (F.try_element_at("cells", F.lit(1)).isNotNull() & (first_cell() != "") & (filled == 1))
    by_file = Window.partitionBy("file").orderBy("row_no").rowsBetween(Window.unboundedPreceding, 0)
    tagged = (rows.withColumn("block_row", F.max(F.when(is_title, F.col("row_no"))).over(by_file))
              .where(F.col("block_row").isNotNull()))
    blocks = tagged.groupBy("file", "block_row").agg(
        F.max(F.when(F.col("row_no") == F.col("block_row"), F.try_element_at("cells", F.lit(1)))).alias("block"),
        F.min(F.when(first_cell() == header_marker, F.col("row_no"))).alias("header_row"))
    blocks = blocks.withColumn("header_row", _require(
        F.col("header_row"), f"sheet block without a '{header_marker}' header"))
    return (tagged.join(blocks, ["file", "block_row"], "inner")
            .where(F.col("row_no") >= F.col("header_row")))


def consolidate_outbound(rows: DataFrame) -> DataFrame:
    """Split stacked outbound sheets into titled blocks and stack their weekly rows.

    Blocks come from ``extract_blocks``; a block's data are the rows after
    its header that start with a date, and columns are mapped by the block's
    own header text.
    """
    with_block = extract_blocks(rows.where(F.col("sheet").endswith("Outbound")))
    headers = with_block.where(F.col("row_no") == F.col("header_row")).select("file", "block_row", "cells")
    data = with_block.where((F.col("row_no") > F.col("header_row"))
                            & first_cell().rlike(r"^\d{4}-\d{2}-\d{2}"))
    data = data.join(header_maps(headers, ["file", "block_row"]), ["file", "block_row"], "inner")
    return data.select(
        "file", "row_no", file_site(" Outbound").alias("site"), "block",
        parse_sheet_date(pick(["Week"])).alias("week"), pick(["Period"]).alias("period"),
        *[parse_sheet_number(pick(names)).alias(field) for field, names in OUTBOUND_FIELDS])


def infer_column_types(df: DataFrame) -> DataFrame:
    """Profile every column of a text table: filled cells, cells that fail to parse as a decimal, and the
    inferred type (``double`` when none fails, else ``string``). One aggregate pass, then ``unpivot``."""
    aggs = []
    for c in df.columns:
        v = F.trim(F.col(f"`{c}`").cast("string"))
        filled = v.isNotNull() & (v != "")
        aggs += [F.count_if(filled).alias(f"{c}__filled"),
                 F.count_if(filled & v.try_cast("decimal(38,10)").isNull()).alias(f"{c}__failed")]
    wide = df.agg(*aggs)
    stats = F.explode(F.array(*[F.struct(F.lit(c).alias("header"), F.col(f"`{c}__filled`").alias("filled"),
                                         F.col(f"`{c}__failed`").alias("failed")) for c in df.columns]))
    return (wide.select(stats.alias("s")).select("s.header", "s.filled", "s.failed")
            .withColumn("inferred_type", F.when(F.col("failed") == 0, "double").otherwise("string")))


def sheet_column_types(rows: DataFrame) -> DataFrame:
    """Profile consolidated headcount-review columns: filled and unparsable cells, inferred type.

    Every column counts under its trimmed header text, so a header repeated in
    one file adds the cells of all its columns.
    """
    data = hc_review_rows(rows).select("file", "row_no", "cells")
    header_rows = rows.where(F.col("sheet").endswith("HC Review")).join(
        rows.where(F.col("sheet").endswith("HC Review")).groupBy("file").agg(
            F.min(F.when(first_cell() == "Week", F.col("row_no"))).alias("header_row")), "file")
    headers = (header_rows.where(F.col("row_no") == F.col("header_row"))
               .select("file", F.posexplode("cells").alias("pos", "header"))
               .withColumn("header", F.trim("header"))
               .where(F.col("header").isNotNull() & (F.col("header") != "")))
    header = F.coalesce(*[F.when(F.col("header") == k, F.lit(v)) for k, v in HEADER_ALIASES.items()],
                        F.col("header"))
    cells = data.select("file", "row_no", F.posexplode("cells").alias("pos", "value"))
    cell = F.trim(F.col("value"))
    is_filled = cell.isNotNull() & (cell != "")
    failed = is_filled & cell.try_cast("decimal(38,10)").isNull()
    return (headers.join(cells, ["file", "pos"], "left")
            .select(header.alias("header"), is_filled.alias("filled"), failed.alias("failed"))
            .groupBy("header").agg(F.count_if("filled").alias("filled"), F.count_if("failed").alias("failed"))
            .withColumn("inferred_type", F.when(F.col("failed") == 0, "double").otherwise("string")))
