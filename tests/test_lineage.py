"""Lineage traversals against a brute-force walk, on graphs with a diamond, a cycle and an isolated node."""

import random
from collections import deque

from pyspark.sql import functions as F

from wareplan.operators import lineage as lin
from tests.builders import sheets
from wareplan.plans.lineage import find_metrics, metric_lineage_trace, workbook_graph

EDGES = [("a", "b"), ("a", "c"), ("b", "d"), ("c", "d"), ("d", "e"), ("e", "f"), ("f", "d"), ("x", "y")]
NODES = ["a", "b", "c", "d", "e", "f", "x", "y", "lonely"]


def brute(edges, start, forward):
    nxt = {}
    for s, d in edges:
        a, z = (s, d) if forward else (d, s)
        nxt.setdefault(a, set()).add(z)
    seen, queue = set(), deque([start])
    while queue:
        for n in nxt.get(queue.popleft(), ()):
            if n not in seen and n != start:
                seen.add(n)
                queue.append(n)
    return seen


def graph(spark):
    nodes = spark.createDataFrame([(i, n, f"def {n}") for i, n in enumerate(NODES)],
                                  "ordinal int, name string, definition string")
    edges = spark.createDataFrame(EDGES, "src string, dst string")
    return nodes, edges


def test_upstream_and_downstream_match_brute_force(spark):
    nodes, edges = graph(spark)
    targets = spark.createDataFrame([(n,) for n in NODES], "target string")
    up = lin.upstream(nodes, edges, targets).collect()
    down = lin.downstream(nodes, edges, targets).collect()
    for n in NODES:
        assert {r["name"] for r in up if r["target"] == n} == brute(EDGES, n, forward=False)
        assert {r["name"] for r in down if r["target"] == n} == brute(EDGES, n, forward=True)
    assert {r["depth"] for r in up if r["target"] == "d" and r["name"] == "a"} == {2}


def distances(edges, start):
    found, queue = {start: 0}, deque([start])
    while queue:
        node = queue.popleft()
        for a, b in edges:
            if a == node and b not in found:
                found[b] = found[node] + 1
                queue.append(b)
    return {node: steps for node, steps in found.items() if steps}


def test_random_graphs_with_cycles_and_a_long_chain(spark):
    rng = random.Random(5)
    edges = [(f"{g}-{rng.randrange(14)}", f"{g}-{rng.randrange(14)}") for g in range(6) for _ in range(18)]
    edges += [(f"chain-{i}", f"chain-{i + 1}") for i in range(70)] + [(None, "0-1"), ("0-1", None)]
    starts = [f"{g}-{n}" for g in range(6) for n in range(3)] + ["chain-0", "chain-33"]
    nodes = spark.createDataFrame([(n, "") for n in {x for e in edges for x in e if x}], "name string, definition string")
    got = lin.downstream(nodes, spark.createDataFrame(edges, "src string, dst string"),
                         spark.createDataFrame([(s,) for s in starts], "target string")).collect()
    for start in starts:
        want = distances([e for e in edges if None not in e], start)
        assert {r["name"]: r["depth"] for r in got if r["target"] == start} == want


def test_direct_inputs_and_roots(spark):
    nodes, edges = graph(spark)
    targets = spark.createDataFrame([("d",), ("lonely",)], "target string")
    got = {(r["target"], r["name"]) for r in lin.direct_inputs(edges, targets).collect()}
    assert got == {("d", "b"), ("d", "c"), ("d", "f")}
    flags = {r["name"]: (r["is_root"], r["is_terminal"]) for r in lin.roots_and_leaves(nodes, edges).collect()}
    assert flags["a"] == (True, False) and flags["lonely"] == (True, True) and flags["y"] == (False, True)


def test_find_metric_first_match_ignoring_case(spark):
    nodes = spark.createDataFrame([(1, "L2: PPH"), (2, "Blended pph"), (3, "Other")], "ordinal int, name string") \
        .withColumn("definition", F.lit(None).cast("string"))
    rows = lin.find_metric(nodes, ["PpH", "none"]).collect()
    assert [(r["keyword"], r["name"]) for r in rows] == [("PpH", "L2: PPH")]


def test_workbook_graph_follows_the_sheets(spark):
    # Made-up sheets: site AAA has both workbooks, BBB only a headcount review.
    rows = sheets(spark, [
        dict(file="x/AAA HC Review.csv", sheet="HC Review", row_no=2, cells=["Week", "Dept HC", "Terms", "Notes"]),
        dict(file="x/AAA Outbound.csv", sheet="Outbound", row_no=4, cells=["Week", "PCS FCST", "PPH"]),
        dict(file="x/BBB HC Review.csv", sheet="HC Review", row_no=1, cells=["Week", " Dept HC "]),
        dict(file="x/BBB HC Review.csv", sheet="HC Review", row_no=2, cells=["2026-01-03", "5"])])
    nodes, edges = workbook_graph(rows)
    trace = metric_lineage_trace(nodes, edges, "rolled headcount").collect()
    of = lambda relation, site: {r["name"] for r in trace if r["relation"] == relation and r["target"].startswith(site)}
    assert of("direct_input", "AAA") == {"AAA | dept_hc", "AAA | terminations"}
    assert of("upstream", "BBB") == {"BBB | dept_hc", "x/BBB HC Review.csv: Dept HC"}
    assert of("downstream", "BBB") == {"BBB | working headcount", "BBB | weekly capacity", "BBB | capacity gap",
                                       "network capacity gap"}
    found = {(r["site"], r["name"]) for r in find_metrics(nodes, ["PPH"]).collect()}
    assert found == {("AAA", "x/AAA Outbound.csv: PPH")}
    assert nodes.count() == nodes.select("name").distinct().count()
