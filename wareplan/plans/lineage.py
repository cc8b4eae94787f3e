"""Where planning figures come from: a graph read off the exported workbooks.

Every headcount review and outbound plan names its columns in a header. Each
such column feeds a column of the site's master table, through the header texts
that the consolidation recognises, and the master columns feed the measures
that this package computes from them. Nodes and edges follow the sheets: a
column that no workbook of a site has is missing from its graph too.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..operators import lineage as lin
from .sheets import HC_FIELDS, OUTBOUND_FIELDS, file_site, first_cell

#: Measures by what they are computed from: master columns, or measures above them.
MEASURES = {
    "rolled headcount": ("headcount of the week before, less terminations, plus hires", ["dept_hc", "terminations", "hires"]),
    "working headcount": ("rolled headcount without leave and absence, plus borrowed labor",
                          ["rolled headcount", "leave", "labor_share", "absenteeism"]),
    "weekly capacity": ("working headcount x pieces per hour x weekly hours", ["working headcount", "pph"]),
    "capacity gap": ("weekly capacity - forecast pieces", ["weekly capacity", "pcs_fcst"]),
    "network capacity gap": ("capacity gaps of all sites added up", ["capacity gap"]),
}
NETWORK = ["network capacity gap"]


def _name(metric: Column) -> Column:
    return F.when(metric.isin(NETWORK), metric).otherwise(F.concat("site", F.lit(" | "), metric))


def sheet_columns(rows: DataFrame) -> DataFrame:
    """``site, file, header, field``: every header text of a workbook and the master column that it feeds."""
    fields = {}
    for field, headers in HC_FIELDS + OUTBOUND_FIELDS:
        fields.update(dict.fromkeys(headers, field))
    known = F.create_map(*[F.lit(x) for pair in fields.items() for x in pair])
    site = F.substring_index(file_site(" HC Review"), " Outbound", 1)
    return (rows.where(first_cell() == "Week").select(site.alias("site"), "file", F.explode("cells").alias("header"))
            .withColumn("header", F.trim("header")).withColumn("field", F.try_element_at(known, F.col("header")))
            .where(F.col("field").isNotNull()).distinct())


def workbook_graph(rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Nodes (``ordinal, site, metric, name, definition``) and edges (``src, dst``) of all sites with workbooks."""
    columns = sheet_columns(rows)
    header = F.concat("file", F.lit(": "), "header")
    fields = columns.select("site", F.col("field").alias("metric")).distinct()
    inputs = F.array(*[F.struct(F.lit(i).alias("ordinal"), F.lit(m).alias("metric"), F.lit(d).alias("definition"), F.lit(x).alias("input"))
                       for i, (m, (d, sources)) in enumerate(MEASURES.items(), 3) for x in sources])
    measured = columns.select("site").distinct().select("site", F.explode(inputs).alias("m")).select("site", "m.*")
    present = measured.join(fields.withColumnRenamed("metric", "input"), ["site", "input"], "left_semi").union(
        measured.where(F.col("input").isin(list(MEASURES))).select("site", "input", "ordinal", "metric", "definition"))
    site = F.when(~F.col("metric").isin(NETWORK), F.col("site"))
    nodes = (columns.select(F.lit(1).alias("ordinal"), "site", F.col("header").alias("metric"), header.alias("name"),
                            F.lit("column of a planning workbook").alias("definition"))
             .union(fields.select(F.lit(2), "site", "metric", _name(F.col("metric")), F.lit("column of the site's master table")))
             .union(present.select("ordinal", site, "metric", _name(F.col("metric")), "definition").distinct()))
    edges = (columns.select(header.alias("src"), _name(F.col("field")).alias("dst"))
             .union(present.select(_name(F.col("input")), _name(F.col("metric")))))
    return nodes, edges.distinct()


def find_metrics(nodes: DataFrame, keywords: list[str]) -> DataFrame:
    """Per site, the first metric whose name contains each keyword (ignoring case)."""
    return lin.find_metric(nodes, keywords, ["site"], match_col="metric").select(
        "keyword", "site", "ordinal", "name", "definition")


def metric_lineage_trace(nodes: DataFrame, edges: DataFrame, keyword: str) -> DataFrame:
    """For a keyword: the matching metric of each site, its direct inputs, all upstream sources and all
    downstream metrics, as one long table (``relation`` tells which)."""
    found = find_metrics(nodes, [keyword]).select(F.col("name").alias("target"), "site")
    direct = (lin.direct_inputs(edges, found).join(nodes.select("name", "definition"), "name", "left")
              .select("target", F.lit("direct_input").alias("relation"), "name", "definition",
                      F.lit(1).alias("depth")))
    up = lin.upstream(nodes, edges, found).select("target", F.lit("upstream").alias("relation"), "name",
                                                  "definition", "depth")
    down = lin.downstream(nodes, edges, found).select("target", F.lit("downstream").alias("relation"), "name",
                                                      "definition", "depth")
    return direct.unionByName(up).unionByName(down)
