"""Projections and filters applied while loading facts."""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def try_cast(value: Column, kind: T.DataType) -> Column:
    return value.try_cast(kind)


def conform(df: DataFrame, schema: T.StructType, aliases: dict[str, str] | None = None,
            cast: Callable[[Column, T.DataType], Column] = try_cast, keep: bool = False) -> DataFrame:
    """Keep the schema's columns that exist (after renaming ``aliases``), cast them, add missing ones as null.

    An unparsable value becomes null instead of failing the job. With ``keep``
    the given columns stay beside the new ones.
    """
    aliases = aliases or {}
    present = {aliases.get(c, c): c for c in df.columns}
    cols = []
    for field in schema.fields:
        if field.name in present:
            cols.append(cast(F.col(f"`{present[field.name]}`"), field.dataType).alias(field.name))
        else:
            cols.append(F.lit(None).cast(field.dataType).alias(field.name))
    return df.select(*(["*"] if keep else []), *cols)


def member_condition(col: str | Column, keep: list[str] | None = None, drop: list[str] | None = None) -> Column:
    """Trimmed key in ``keep`` and not in ``drop``; a null key fails both tests."""
    key = F.trim(F.col(col) if isinstance(col, str) else col)
    cond = key.isNotNull()
    if keep is not None:
        cond = cond & key.isin(list(keep))
    if drop is not None:
        cond = cond & ~key.isin(list(drop))
    return cond


def filter_members(df: DataFrame, col: str, keep: list[str] | None = None,
                   drop: list[str] | None = None) -> DataFrame:
    return df.where(member_condition(col, keep, drop))


def item_class_condition(col: str = "item_class", like: str = "z%", not_like: str = "%k") -> Column:
    """Finished-goods classes: starts with ``z`` and does not end with ``k``, ignoring case, untrimmed."""
    c = F.col(col)
    return c.isNotNull() & c.ilike(like) & ~c.ilike(not_like)


def filter_period(df: DataFrame, col: str, start: dt.date | None = None, end: dt.date | None = None,
                  min_year: int | None = None) -> DataFrame:
    """Half-open range ``start <= col < end`` on the bare column, or ``col`` from 1 January of ``min_year``.

    Comparing the bare column (not ``year(col)``) keeps the filter pushable to the file scan.
    """
    c = F.col(col)
    if start is not None:
        df = df.where(c >= F.lit(start))
    if end is not None:
        df = df.where(c < F.lit(end))
    if min_year is not None:
        df = df.where(c >= F.lit(dt.date(min_year, 1, 1)))
    return df


def filter_relative(df: DataFrame, col: str, as_of: dt.date, months_ahead: int | None = None,
                    days_back: int | None = None) -> DataFrame:
    """Dates relative to ``as_of``: up to ``months_ahead`` calendar months after it (inclusive), and
    no earlier than ``days_back`` days before it when given."""
    c = F.col(col)
    if months_ahead is not None:
        df = df.where(c <= F.add_months(F.lit(as_of), months_ahead))
    if days_back is not None:
        df = df.where(c >= F.date_sub(F.lit(as_of), days_back))
    return df


def drop_blank_rows(df: DataFrame, keys: list[str]) -> DataFrame:
    """Drop a row only when every one of ``keys`` is null."""
    return df.dropna(how="all", subset=keys)
