"""Caller-defined measures evaluated per grouping.

A measure set is plain data: named aggregate ``Column``s, measures derived
from them, and families of measures over a parameter (such as capacity at
40, 45, 50 and 55 hours). Everything runs in one hash aggregate followed by
column arithmetic; no expression language is parsed.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable

from pyspark.sql import Column, DataFrame


def custom_measures(facts: DataFrame, by: list[str], aggregates: dict[str, Column],
                    derived: dict[str, Column] | None = None,
                    families: dict[str, tuple[Iterable, Callable[[object], Column]]] | None = None) -> DataFrame:
    """Aggregate ``facts`` by ``by``, then add derived measures and parameter families.

    ``derived`` expressions may refer to aggregate names; a family
    ``{"capacity": ([40, 45], fn)}`` adds ``capacity_40`` and ``capacity_45``
    from ``fn(40)`` and ``fn(45)``.
    """
    out = facts.groupBy(*by).agg(*[expr.alias(name) for name, expr in aggregates.items()])
    for name, expr in (derived or {}).items():
        out = out.withColumn(name, expr)
    for prefix, (values, make) in (families or {}).items():
        for value in values:
            out = out.withColumn(f"{prefix}_{value}", make(value))
    return out
