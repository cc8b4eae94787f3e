"""Jobs over exported planning sheets, the metric graph, and caller-defined measures."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import lineage as lin
from ..operators.measures import custom_measures as evaluate_measures
from ..plans import lineage as graph
from ..plans import sheets as sh
from ..session import work_path
from ..sources.sheets import export_sheets
from .facts import LABOR_ROWS_CTE
from .inputs import Inputs


def _write_text_table(spark: SparkSession, df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as one UTF-8 CSV table with a header and read it back with the same schema."""
    as_given = {"header": True, "encoding": "UTF-8", "escape": '"', "ignoreLeadingWhiteSpace": False,
                "ignoreTrailingWhiteSpace": False}
    df.write.mode("errorifexists").options(**as_given).csv(path)
    return spark.read.schema(df.schema).options(multiLine=True, **as_given).csv(path)


def hc_sheet_consolidation(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Stack every headcount-review sheet into one master table, written as UTF-8 CSV with a header."""
    df = sh.consolidate_headcount(Inputs(spark, base).raw("sheet_rows"))
    return _write_text_table(spark, df, out or work_path(spark, "sheets", "hc_master", unique=True))


def outbound_sheet_consolidation(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Split stacked outbound sheets into blocks and stack them into one master table (UTF-8 CSV)."""
    df = sh.consolidate_outbound(Inputs(spark, base).raw("sheet_rows"))
    return _write_text_table(spark, df, out or work_path(spark, "sheets", "outbound_master", unique=True))


def sheet_column_types(spark: SparkSession, base: str) -> DataFrame:
    """Numeric-or-text profile of the consolidated headcount-review columns."""
    return sh.sheet_column_types(Inputs(spark, base).raw("sheet_rows"))


def sheet_export(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Write every sheet as its own UTF-8 CSV and report what was written."""
    rows = Inputs(spark, base).raw("sheet_rows")
    return export_sheets(rows, out or work_path(spark, "sheets", "export", unique=True))


def _graph(spark: SparkSession, base: str) -> tuple[DataFrame, DataFrame]:
    return graph.workbook_graph(Inputs(spark, base).raw("sheet_rows"))


# Keywords looked up by the standing metric reports.
REPORT_KEYWORDS = ["headcount", "capacity", "hires", "terminations", "pph"]


def find_metric(spark: SparkSession, base: str) -> DataFrame:
    """Per site, the first metric matching each report keyword."""
    nodes, _ = _graph(spark, base)
    return graph.find_metrics(nodes, REPORT_KEYWORDS)


def _named(nodes: DataFrame, *metrics: str) -> DataFrame:
    return nodes.where(F.col("metric").isin(*metrics)).select(F.col("name").alias("target"))


def direct_inputs(spark: SparkSession, base: str) -> DataFrame:
    """What every site's working headcount and capacity gap are computed from."""
    nodes, edges = _graph(spark, base)
    return lin.direct_inputs(edges, _named(nodes, "working headcount", "capacity gap"))


def upstream_metrics(spark: SparkSession, base: str) -> DataFrame:
    """Everything that feeds each site's capacity gap, down to the workbooks' columns."""
    nodes, edges = _graph(spark, base)
    return lin.upstream(nodes, edges, _named(nodes, "capacity gap"))


def downstream_metrics(spark: SparkSession, base: str) -> DataFrame:
    """Everything that depends on the headcount column of each workbook."""
    nodes, edges = _graph(spark, base)
    return lin.downstream(nodes, edges, _named(nodes, "Dept HC"))


def metric_lineage_trace(spark: SparkSession, base: str, keyword: str = "working headcount") -> DataFrame:
    """Direct inputs, upstream sources and downstream metrics of the metric matching ``keyword``."""
    nodes, edges = _graph(spark, base)
    return graph.metric_lineage_trace(nodes, edges, keyword)


def custom_measures(spark: SparkSession, base: str) -> DataFrame:
    """Labor measures defined as data per site and week: sums, ratios and capacity at 40 to 55 hours."""
    rows = Inputs(spark, base).labor_rows
    aggregates = {
        "hours": F.sum("hours_total"),
        "ot_hours": F.sum("hours_ot"),
        "units": F.sum("units_gross"),
        "headcount": F.sum("headcount"),
        "pph_avg": F.avg("pph"),
    }
    derived = {
        "ot_rate": F.when(F.col("hours") != 0, F.col("ot_hours") / F.col("hours")).otherwise(F.lit(0.0)),
        "blended_pph": F.when(F.col("hours") != 0, F.col("units") / F.col("hours")).otherwise(F.lit(0.0)),
    }
    families = {"capacity": ([40, 45, 50, 55], lambda h: F.col("headcount") * F.col("pph_avg") * F.lit(h))}
    return evaluate_measures(rows, ["site", "week"], aggregates, derived, families)


# --- SQL statements of the same results -------------------------------------------------------------

def _pos(name: str) -> str:
    return f"list_position(list_transform(hcells, lambda x: trim(x)), '{name}')"


def _cell(*names: str) -> str:
    return "coalesce(" + ", ".join(f"cells[{_pos(n)}]" for n in names) + ")" if len(names) > 1 \
        else f"cells[{_pos(names[0])}]"


def _num(*names: str) -> str:
    return f"TRY_CAST(trim({_cell(*names)}) AS DOUBLE)"


def _week() -> str:
    return (f"TRY_CAST(try_strptime(nullif(regexp_extract(trim({_cell('Week')}), '^(\\d{{4}}-\\d{{2}}-\\d{{2}})', 1), ''),"
            " '%Y-%m-%d') AS DATE)")


HC_ROWS_CTE = """s AS (SELECT * FROM sheet_rows WHERE sheet LIKE '%HC Review'),
h AS (SELECT file, min(row_no) FILTER (WHERE trim(cells[1]) = 'Week') AS header_row FROM s GROUP BY file),
e AS (SELECT s.file, min(s.row_no) AS end_row FROM s JOIN h USING (file)
      WHERE s.row_no > h.header_row AND (cells[1] IS NULL OR trim(cells[1]) = '') GROUP BY s.file),
hdr AS (SELECT s.file, s.cells AS hcells FROM s JOIN h ON s.file = h.file AND s.row_no = h.header_row),
d AS (SELECT s.*, hdr.hcells FROM s JOIN h USING (file) LEFT JOIN e USING (file) JOIN hdr USING (file)
      WHERE s.row_no > h.header_row AND (e.end_row IS NULL OR s.row_no < e.end_row))"""

HC_SHEET_CONSOLIDATION_SQL = f"""WITH {HC_ROWS_CTE}
SELECT file, row_no, split_part(regexp_extract(file, '([^/]*)$', 1), ' HC Review', 1) AS site,
       {_week()} AS week, {_cell('Period')} AS period, {_num('Dept HC')} AS dept_hc,
       {_num('Terminations', 'Terms')} AS terminations, {_num('Hires')} AS hires, {_num('WC/LOA')} AS leave,
       {_num('Labor Share')} AS labor_share, {_num('Final HC')} AS final_hc, {_num('HC Need')} AS hc_need
FROM d"""

OUTBOUND_SHEET_CONSOLIDATION_SQL = f"""WITH s AS (
  SELECT *, cells[1] IS NOT NULL AND trim(cells[1]) <> ''
            AND len(list_filter(cells, lambda c: c IS NOT NULL AND trim(c) <> '')) = 1 AS is_title
  FROM sheet_rows WHERE sheet LIKE '%Outbound'),
t AS (SELECT *, max(CASE WHEN is_title THEN row_no END) OVER (PARTITION BY file ORDER BY row_no
                                                              ROWS UNBOUNDED PRECEDING) AS block_row FROM s),
b AS (SELECT file, block_row, max(cells[1]) FILTER (WHERE row_no = block_row) AS block,
             min(row_no) FILTER (WHERE trim(cells[1]) = 'Week') AS header_row
      FROM t WHERE block_row IS NOT NULL GROUP BY file, block_row),
hdr AS (SELECT t.file, t.block_row, t.cells AS hcells FROM t JOIN b ON b.file = t.file AND b.block_row = t.block_row
        AND t.row_no = b.header_row),
d AS (SELECT t.*, b.block, hdr.hcells FROM t JOIN b ON b.file = t.file AND b.block_row = t.block_row
      JOIN hdr ON hdr.file = t.file AND hdr.block_row = t.block_row
      WHERE t.row_no > b.header_row AND regexp_matches(trim(t.cells[1]), '^\\d{{4}}-\\d{{2}}-\\d{{2}}'))
SELECT file, row_no, split_part(regexp_extract(file, '([^/]*)$', 1), ' Outbound', 1) AS site, block,
       {_week()} AS week, {_cell('Period')} AS period, {_num('PCS FCST')} AS pcs_fcst, {_num('CG')} AS cg,
       {_num('UPH')} AS uph, {_num('UPH %')} AS uph_pct, {_num('Dept HC')} AS dept_hc,
       {_num('Terminations')} AS terminations, {_num('Hires')} AS hires, {_num('WC/LOA')} AS leave,
       {_num('Labor Share')} AS labor_share, {_num('Absenteeism')} AS absenteeism,
       {_num('Working HC')} AS working_hc, {_num('PPH')} AS pph, {_num('Capacity (40)')} AS capacity_40
FROM d"""

SHEET_COLUMN_TYPES_SQL = f"""WITH {HC_ROWS_CTE},
hp AS (SELECT file, trim(name) AS name, pos
       FROM (SELECT file, unnest(hcells) AS name, generate_subscripts(hcells, 1) AS pos FROM hdr)
       WHERE name IS NOT NULL AND trim(name) <> ''),
c AS (SELECT CASE WHEN hp.name = 'Terms' THEN 'Terminations' ELSE hp.name END AS header,
             trim(d.cells[hp.pos]) AS v FROM hp LEFT JOIN d ON hp.file = d.file AND hp.pos <= len(d.cells))
SELECT header, count(*) FILTER (WHERE v IS NOT NULL AND v <> '') AS filled,
       count(*) FILTER (WHERE v IS NOT NULL AND v <> '' AND TRY_CAST(v AS DECIMAL(38,10)) IS NULL) AS failed,
       CASE WHEN count(*) FILTER (WHERE v IS NOT NULL AND v <> '' AND TRY_CAST(v AS DECIMAL(38,10)) IS NULL) = 0
            THEN 'double' ELSE 'string' END AS inferred_type
FROM c GROUP BY header"""

SHEET_EXPORT_SQL = r"""SELECT file, sheet, rtrim(regexp_replace(any_value(sheet), '[^\p{L}\p{Nd} ]', '', 'g')) AS name,
       count(*) AS lines, max(len(cells))::BIGINT AS width
FROM sheet_rows GROUP BY file, sheet"""

CUSTOM_MEASURES_SQL = f"""WITH {LABOR_ROWS_CTE},
a AS (SELECT site, week, sum(hours_total) AS hours, sum(hours_ot) AS ot_hours, sum(units_gross) AS units,
             sum(headcount) AS headcount, avg(pph) AS pph_avg FROM labor_rows GROUP BY ALL)
SELECT *, CASE WHEN hours <> 0 THEN ot_hours / hours ELSE 0.0 END AS ot_rate,
       CASE WHEN hours <> 0 THEN units / hours ELSE 0.0 END AS blended_pph,
       headcount * pph_avg * 40 AS capacity_40, headcount * pph_avg * 45 AS capacity_45,
       headcount * pph_avg * 50 AS capacity_50, headcount * pph_avg * 55 AS capacity_55
FROM a"""
