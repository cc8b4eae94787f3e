"""Comparing a Spark result with a DuckDB statement over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math

import duckdb

TABLES = ["supply_plan", "item_master", "item_prices", "receipt_lines", "invoice_lines", "labor_rollups",
          "hr_events", "sheet_rows", "site_plan", "space_plan", "site_targets", "fulfillment_factors", "attendance"]


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else v
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _same(a, b) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, bool) or isinstance(b, bool):
        return a == b
    if isinstance(a, (int, float)) and isinstance(b, (int, float)):
        return math.isclose(float(a), float(b), rel_tol=1e-6, abs_tol=1e-6)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_same(x, y) for x, y in zip(a, b))
    return a == b


def _key(row):
    out = []
    for x in row:
        if x is None:
            out.append((0, ""))
        elif isinstance(x, float):
            out.append((1, round(x, 4)))
        elif isinstance(x, (dt.date, dt.datetime)):
            out.append((2, x.isoformat()))
        else:
            out.append((3, str(x)))
    return tuple(out)


def assert_same_rows(spark_df, con, sql: str) -> int:
    rows = [tuple(_norm(v) for v in r) for r in spark_df.collect()]
    res = con.execute(sql)
    cols = [c[0] for c in res.description]
    assert cols == spark_df.columns, f"columns differ: {spark_df.columns} vs {cols}"
    expected = [tuple(_norm(v) for v in r) for r in res.fetchall()]
    assert len(rows) == len(expected), f"row count {len(rows)} vs {len(expected)}"
    rows.sort(key=_key)
    expected.sort(key=_key)
    bad = [(a, b) for a, b in zip(rows, expected) if not all(_same(x, y) for x, y in zip(a, b))]
    assert not bad, f"{len(bad)} rows differ, first: {bad[0]}"
    return len(rows)
