"""Lineage over node and edge tables: find a metric, its inputs, its ancestors and descendants.

Traversals run for many targets at once and double their reach in every round:
a table of hops holds the shortest ways of up to 1, 2, 4, ... steps, and what
was reached last goes on by one hop. A graph that is a thousand steps deep
takes ten rounds. Each round is cut from the plan's lineage by a reliable
``checkpoint`` into ``spark.checkpoint.dir``. The hops grow towards all pairs
of connected nodes, which suits graphs of metrics and columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import checkpoint_dir


def find_metric(nodes: DataFrame, keywords: list[str], scope: list[str] = (), match_col: str = "name"
                ) -> DataFrame:
    """For each keyword (and scope group), the first node by ordinal whose name contains it, ignoring case.

    ``keywords`` is a list of search texts. Each node row keeps the keywords
    its name contains (an array ``filter`` over the literal list, then
    ``explode``), so matching needs no join; the first match per keyword is
    a ``min_by`` aggregate. A keyword that matches no node yields no row.
    """
    scope = list(scope)
    name = F.lower(F.col(match_col))
    hits = F.filter(F.array(*[F.lit(k) for k in keywords]), lambda k: name.contains(F.lower(k)))
    matches = nodes.select("*", F.explode(hits).alias("keyword"))
    best = matches.groupBy("keyword", *scope).agg(F.min_by(F.struct("ordinal", "name", "definition"), "ordinal")
                                                  .alias("m"))
    return best.select("keyword", *scope, "m.ordinal", "m.name", "m.definition")


def direct_inputs(edges: DataFrame, targets: DataFrame) -> DataFrame:
    """Immediate parents of each target (``targets`` has a ``target`` column of node names)."""
    return (targets.select("target").distinct()
            .join(edges, F.col("target") == F.col("dst"), "inner")
            .select("target", F.col("src").alias("name")))


def _walk(edges: DataFrame, targets: DataFrame, forward: bool) -> DataFrame:
    """``target, node, depth``: every other node on a way from (``forward``) or to a target, and the fewest steps to it."""
    checkpoint_dir(edges.sparkSession)
    start, end = ("src", "dst") if forward else ("dst", "src")
    hops = (edges.select(F.col(start).alias("from_node"), F.col(end).alias("to_node")).distinct()
            .where("from_node != to_node").withColumn("steps", F.lit(1)).checkpoint())
    reached = (targets.select("target").distinct()
               .select("target", F.col("target").alias("node"), F.lit(0).alias("depth")).checkpoint())
    reach = 1  # steps that the longest hops take
    while True:
        # Whatever is further away than the last round came lies behind a node where it just arrived.
        last = reached.where(F.col("depth") == reach - 1)
        further = (last.join(hops, last["node"] == hops["from_node"])
                   .groupBy("target", F.col("to_node").alias("node")).agg(F.min(F.col("depth") + F.col("steps")).alias("depth"))
                   .join(reached.select("target", "node"), ["target", "node"], "left_anti").checkpoint())
        if further.isEmpty():
            return reached.where("depth > 0")
        reached = reached.unionByName(further)
        onward = hops.select(F.col("from_node").alias("to_node"), F.col("to_node").alias("end"), F.col("steps").alias("more"))
        longer = hops.join(onward, "to_node").select("from_node", F.col("end").alias("to_node"), F.col("steps") + F.col("more"))
        hops = (hops.union(longer).where("from_node != to_node").groupBy("from_node", "to_node")
                .agg(F.min("steps").alias("steps")).checkpoint())
        reach *= 2


def upstream(nodes: DataFrame, edges: DataFrame, targets: DataFrame) -> DataFrame:
    """All ancestors of each target with their definitions and the number of steps up."""
    found = _walk(edges, targets, forward=False)
    return (found.join(nodes.select(F.col("name").alias("node"), "definition"), "node", "left")
            .select("target", F.col("node").alias("name"), "definition", "depth"))


def downstream(nodes: DataFrame, edges: DataFrame, targets: DataFrame) -> DataFrame:
    """All descendants of each target with the number of steps down."""
    found = _walk(edges, targets, forward=True)
    return (found.join(nodes.select(F.col("name").alias("node"), "definition"), "node", "left")
            .select("target", F.col("node").alias("name"), "definition", "depth"))


def roots_and_leaves(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Each node marked as a root source (no inputs) and/or a terminal metric (no outputs)."""
    has_in = edges.select(F.col("dst").alias("name")).distinct().withColumn("has_in", F.lit(True))
    has_out = edges.select(F.col("src").alias("name")).distinct().withColumn("has_out", F.lit(True))
    return (nodes.join(has_in, "name", "left").join(has_out, "name", "left")
            .select("ordinal", "name", F.col("has_in").isNull().alias("is_root"),
                    F.col("has_out").isNull().alias("is_terminal")))

