"""Loading text files whose layout changed over the years into one typed table.

A layout says which header names which column. Each file is recognised by its
header line, read with the names of its layout, and cast column by column. A
value that a column can't hold becomes null; how many were lost is counted
while the table is written, so the files are read once.
"""

from __future__ import annotations

import csv
import io
from collections.abc import Iterator
from functools import reduce
from typing import NamedTuple

import pandas as pd
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..operators.filters import conform, drop_blank_rows
from .files import open_location
from .tables import write_table


class Layout(NamedTuple):
    name: str
    columns: dict[str, str]  # header -> column of the table, in the order of the file
    date_format: str | None = None  # if dates aren't written as 2026-03-21


def text_reader(date_format: str | None = None):
    """A cast from text that also reads dates in ``date_format`` and numbers with commas between thousands."""
    def read(text: Column, kind: T.DataType) -> Column:
        if isinstance(kind, T.NumericType):
            grouped = text.rlike(r"^-?\d{1,3}(,\d{3})+(\.\d+)?$")
            return F.when(grouped, F.replace(text, F.lit(","), F.lit(""))).otherwise(text).try_cast(kind)
        if date_format and isinstance(kind, (T.DateType, T.TimestampType, T.TimestampNTZType)):
            return F.try_to_timestamp(text, F.lit(date_format)).cast(kind)
        return text.try_cast(kind)
    return read


def file_headers(spark: SparkSession, folder: str, encoding: str = "utf-8-sig") -> dict[str, tuple[str, ...]]:
    """The fields of the first line of every file under ``folder``; no more than that line is read."""
    def first_line(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for path in batch["path"]:
                system, where = open_location(path)
                with io.TextIOWrapper(system.open_input_stream(where, buffer_size=4096), encoding, newline="") as f:
                    yield pd.DataFrame({"path": [path], "header": [next(csv.reader(f), [])]})

    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(folder).select("path")
    return {path: tuple(header) for path, header in files.mapInPandas(first_line, "path string, header array<string>").collect()}


def load_layouts(spark: SparkSession, folder: str, schema: T.StructType, layouts: list[Layout], out: str) -> DataFrame:
    """Load every file under ``folder`` into a table of ``schema`` at ``out``, and report on each layout and column.

    The report has ``layout, field, loaded_rows, filled, lost, total``: the
    layout's rows, non-empty fields, those of them that could not be read, and
    the sum of what was loaded into a column of doubles. A column that a layout
    lacks is null. Lines of empty fields are skipped. A file with an unknown
    header stops the load before anything is written.
    """
    paths: dict[str, list[str]] = {layout.name: [] for layout in layouts}
    known = {tuple(layout.columns): layout.name for layout in layouts}
    for path, header in file_headers(spark, folder).items():
        if header not in known:
            raise ValueError(f"{path}: no layout has the columns {', '.join(header)}")
        paths[known[header]].append(path)

    tables, counts = [spark.createDataFrame([], schema)], {}
    for layout in layouts:
        if not paths[layout.name]:
            continue
        names = T.StructType([T.StructField(f"text_{field}", T.StringType()) for field in layout.columns.values()])
        raw = spark.read.schema(names).options(header=True, escape='"', enforceSchema=True).csv(paths[layout.name])
        raw = drop_blank_rows(raw, raw.columns)
        typed = conform(raw, schema, {f"text_{field}": field for field in layout.columns.values()}, text_reader(layout.date_format), keep=True)
        counts[layout.name] = Observation()
        figures = [F.count(F.lit(1)).alias("rows")]
        for field in schema.fields:
            if field.name in layout.columns.values():
                text = F.col(f"text_{field.name}")
                figures += [F.count(text).alias(f"filled_{field.name}"),
                            F.count_if(text.isNotNull() & F.col(field.name).isNull()).alias(f"lost_{field.name}")]
            if field.dataType == T.DoubleType():
                figures.append(F.sum(field.name).alias(f"total_{field.name}"))
        tables.append(typed.observe(counts[layout.name], *figures).select(schema.names))
    write_table(reduce(DataFrame.unionByName, tables), out)

    report = []
    for layout in layouts:
        found = counts[layout.name].get if layout.name in counts else {}
        report += [(layout.name, field, found.get("rows", 0), found.get(f"filled_{field}", 0), found.get(f"lost_{field}", 0),
                    found.get(f"total_{field}")) for field in schema.names]
    return spark.createDataFrame(report, "layout string, field string, loaded_rows long, filled long, lost long, total double")
