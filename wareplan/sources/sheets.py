"""Exported planning workbooks: reading a folder of sheet files and writing sheets out.

A sheet arrives as a CSV text file whose cells may hold commas, quotes and
line breaks. Spark's CSV reader cannot number the records of a file, so the
folder is listed and loaded with the ``binaryFile`` source (one row per
file, read in parallel) and each file is split into numbered records inside
its own task with ``mapInPandas``. The per-file parser is the standard
library's CSV reader; nothing leaves the task but the parsed rows.

Writing renders every sheet's lines as CSV text with column expressions; each
sheet then streams through one task in row order, first row first (the sheet's
own header row), into a file that bears the sheet's name.
"""

from __future__ import annotations

import csv
import io
import re
from collections.abc import Iterator
from datetime import datetime, timedelta
from decimal import Decimal
from itertools import chain, groupby, islice

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.columns import clean_name
from .files import named_file
from .tables import write_and_reload

SHEET_ROW_SCHEMA = T.StructType([
    T.StructField("file", T.StringType()),
    T.StructField("sheet", T.StringType()),
    T.StructField("row_no", T.LongType()),
    T.StructField("cells", T.ArrayType(T.StringType())),
])


def _parse_files(root: str, encoding: str):
    prefix = root.rstrip("/") + "/"

    def parse(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for path, content in zip(batch["path"], batch["content"]):
                rel = path.split(prefix, 1)[1] if prefix in path else path.rsplit("/", 1)[-1]
                name = rel.rsplit("/", 1)[-1]
                sheet = name[:-4] if name.lower().endswith(".csv") else name
                text = bytes(content).decode(encoding)
                if text.startswith("\ufeff"):
                    text = text[1:]
                records = enumerate(csv.reader(io.StringIO(text, newline="")), start=1)
                yield pd.DataFrame([(rel, sheet, n, [c if c != "" else None for c in record]) for n, record in records],
                                   columns=["file", "sheet", "row_no", "cells"])
    return parse


def read_sheet_folder(spark: SparkSession, folder: str, glob: str = "*.csv", exclude: str | None = None,
                      encoding: str = "utf-8") -> DataFrame:
    """Rows of every sheet file under ``folder``: file (relative path), sheet, row_no from 1, cells.

    Empty fields become null. ``exclude`` names a file (such as the network
    roll-up) to leave out.
    """
    files = (spark.read.format("binaryFile").option("pathGlobFilter", glob)
             .option("recursiveFileLookup", "true").load(folder).select("path", "content"))
    if exclude:
        files = files.where(~F.col("path").endswith("/" + exclude))
    root = _qualified_root(spark, folder)
    return files.mapInPandas(_parse_files(root, encoding), SHEET_ROW_SCHEMA)


def _qualified_root(spark: SparkSession, folder: str) -> str:
    """The folder as the file source reports paths (with a scheme), so relative names can be cut."""
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(folder)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.makeQualified(path).toString()


def csv_field(c):
    """One cell rendered as a CSV field: quoted when it holds a comma, quote or line break; null is empty."""
    needs_quote = c.rlike('[,"\\r\\n]')
    quoted = F.concat(F.lit('"'), F.replace(c, F.lit('"'), F.lit('""')), F.lit('"'))
    return F.coalesce(F.when(needs_quote, quoted).otherwise(c), F.lit(""))


def _write_sheets(out: str):
    """Write lines, sorted by sheet, to one file a sheet; returns a row for each file."""
    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        parts = (part for batch in batches for _, part in batch.groupby(["file", "sheet"], sort=False))
        for (file, sheet), same in groupby(parts, lambda part: (part["file"].iloc[0], part["sheet"].iloc[0])):
            lines, width = 0, 0
            first = next(same)
            with named_file(out, f"{file}/{first['target'].iloc[0]}") as f:
                for part in chain([first], same):
                    f.write("".join(line + "\n" for line in part["line"]).encode())
                    lines, width = lines + len(part), max(width, int(part["width"].max()))
            yield pd.DataFrame({"file": [file], "sheet": [sheet], "name": [first["name"].iloc[0]], "lines": [lines], "width": [width]})
    return write


def export_sheets(rows: DataFrame, out: str) -> DataFrame:
    """Write every (file, sheet) as its own UTF-8 CSV and report name, line count and width.

    A sheet becomes ``out/<file>/<name>.csv``, where the sheet's name is
    cleaned (letters, digits and spaces, right-trimmed). Sheets of one file
    whose cleaned names are equal are told apart by a number. All rows of a
    sheet pass through one task in ``row_no`` order, a batch at a time. The
    report is kept at ``out/_report``.
    """
    named = rows.withColumn("name", clean_name("sheet"))
    number = F.dense_rank().over(Window.partitionBy("file", "name").orderBy("sheet"))
    lines = named.select(
        "file", "sheet", "name", F.concat("name", F.when(number > 1, F.concat(F.lit(" "), number)).otherwise(""), F.lit(".csv")).alias("target"),
        "row_no", F.coalesce(F.size("cells"), F.lit(0)).alias("width"),
        F.coalesce(F.array_join(F.transform("cells", csv_field), ","), F.lit("")).alias("line"))
    report = (lines.repartition("file", "sheet").sortWithinPartitions("file", "sheet", "row_no")
              .mapInPandas(_write_sheets(out.rstrip("/")), "file string, sheet string, name string, lines long, width long"))
    return write_and_reload(rows.sparkSession, report, f"{out.rstrip('/')}/_report")


# --- Excel workbooks ----------------------------------------------------------------------------------

_NS = {"m": "http://schemas.openxmlformats.org/spreadsheetml/2006/main",
       "r": "http://schemas.openxmlformats.org/officeDocument/2006/relationships"}
#: Built-in number formats that show a date.
_DATE_FORMATS = {*range(14, 18), 22, *range(27, 37), *range(50, 59)}
_REL_NS = "http://schemas.openxmlformats.org/package/2006/relationships"


def _column_index(ref: str) -> int:
    """0-based column of a cell reference such as ``AB12``."""
    n = 0
    for ch in ref:
        if not ch.isalpha():
            break
        n = n * 26 + (ord(ch.upper()) - 64)
    return n - 1


def _date_styles(styles: bytes) -> set[int]:
    """Numbers of the cell styles that show a date."""
    import xml.etree.ElementTree as ET

    root = ET.fromstring(styles)
    formats = {int(f.get("numFmtId")): f.get("formatCode") for f in root.findall("m:numFmts/m:numFmt", _NS)}

    def is_date(number: int) -> bool:
        if number not in formats:
            return number in _DATE_FORMATS
        # Quoted, bracketed and escaped parts are shown as they are.
        code = re.sub(r'"[^"]*"|\[[^\]]*\]|[\\_*].', "", formats[number].split(";")[0].lower()).replace("general", "")
        return bool(re.search("[yd]", code) or "m" in code and not re.search("[hs]", code))

    return {i for i, xf in enumerate(root.findall("m:cellXfs/m:xf", _NS)) if is_date(int(xf.get("numFmtId", 0)))}


def _date_text(serial: str, from_1904: bool) -> str:
    """A stored day number as ``2026-03-28 00:00:00``; what no calendar holds stays as it is."""
    days = float(serial)
    if from_1904:
        first = datetime(1904, 1, 1)
    else:  # this calendar has a 29 February 1900
        first = datetime(1899, 12, 30) if days >= 60 else datetime(1899, 12, 31)
    try:
        return str(first + timedelta(seconds=round(days * 86400)))
    except OverflowError:
        return serial


def _number_text(stored: str) -> str:
    """A stored number as a plain decimal of at most 15 digits, which is what a cell can hold."""
    return format(Decimal(f"{float(stored):.15g}"), "f")


def _string(parts) -> str:
    """The text of a cell; characters that XML can't hold are stored as ``_x0007_``."""
    text = "".join(t.text or "" for t in parts.iter(f"{{{_NS['m']}}}t"))
    return re.sub("_x([0-9A-Fa-f]{4})_", lambda m: chr(int(m.group(1), 16)), text)


def _elements(workbook, path: str, name: str):
    """All elements of a part with this name, one at a time; each is emptied after use."""
    import xml.etree.ElementTree as ET

    with workbook.open(path) as f:
        for _, element in ET.iterparse(f):
            if element.tag == f"{{{_NS['m']}}}{name}":
                yield element
                element.clear()


def _workbook_rows(content: bytes, only_sheet: str | None):
    """Yield (sheet name, row number, cell texts) for every row of every sheet of one .xlsx file, those left out of it too."""
    import xml.etree.ElementTree as ET
    import zipfile

    with zipfile.ZipFile(io.BytesIO(content)) as z:
        names = set(z.namelist())
        shared = [_string(si) for si in _elements(z, "xl/sharedStrings.xml", "si")] if "xl/sharedStrings.xml" in names else []
        dates = _date_styles(z.read("xl/styles.xml")) if "xl/styles.xml" in names else set()
        workbook = ET.fromstring(z.read("xl/workbook.xml"))
        properties = workbook.find("m:workbookPr", _NS)
        from_1904 = properties is not None and properties.get("date1904") in ("1", "true")
        rels = {}
        if "xl/_rels/workbook.xml.rels" in names:
            for rel in ET.fromstring(z.read("xl/_rels/workbook.xml.rels")).findall(f"{{{_REL_NS}}}Relationship"):
                target = rel.get("Target").lstrip("/")
                rels[rel.get("Id")] = target if target.startswith("xl/") else "xl/" + target
        for sheet in workbook.find("m:sheets", _NS):
            title = sheet.get("name")
            if only_sheet is not None and title != only_sheet:
                continue
            path = rels.get(sheet.get(f"{{{_NS['r']}}}id"))
            if path not in names:
                continue
            last = 0
            for row in _elements(z, path, "row"):
                cells = {}
                for c in row.findall("m:c", _NS):
                    kind, v = c.get("t"), c.find("m:v", _NS)
                    if kind == "inlineStr":
                        text = _string(c)
                    elif v is None or not v.text:
                        continue
                    elif kind == "s":
                        text = shared[int(v.text)]
                    elif kind == "d":
                        text = v.text.replace("T", " ")
                    elif kind in (None, "n"):
                        text = _date_text(v.text, from_1904) if int(c.get("s", 0)) in dates else _number_text(v.text)
                    else:
                        text = v.text
                    if text:
                        cells[_column_index(c.get("r", "A"))] = text
                number = int(row.get("r", last + 1))
                yield from ((title, empty, []) for empty in range(last + 1, number))
                yield title, number, [cells.get(i) for i in range(max(cells, default=-1) + 1)]
                last = number


def read_workbook_folder(spark: SparkSession, folder: str, glob: str = "*.xlsx", sheet: str | None = None
                         ) -> DataFrame:
    """Rows of every sheet (or only ``sheet``) of every workbook under ``folder``.

    Workbooks are loaded in parallel with the ``binaryFile`` source; each is
    unzipped and its sheets read row by row inside its own task. Cell values
    come as text (numbers as plain decimals, dates like ``2026-03-28 00:00:00``,
    times without a date as fractions of a day); empty cells are null. Rows end
    with their last filled cell and keep their sheet row numbers; empty rows
    have no cells, so an exported sheet has every line in its place.
    """
    root = _qualified_root(spark, folder)
    prefix = root.rstrip("/") + "/"

    def parse(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for path, content in zip(batch["path"], batch["content"]):
                rel = path.split(prefix, 1)[1] if prefix in path else path.rsplit("/", 1)[-1]
                rows = ((rel, *row) for row in _workbook_rows(bytes(content), sheet))
                while some := list(islice(rows, 10_000)):
                    yield pd.DataFrame(some, columns=["file", "sheet", "row_no", "cells"])

    files = (spark.read.format("binaryFile").option("pathGlobFilter", glob)
             .option("recursiveFileLookup", "true").load(folder).select("path", "content"))
    return files.mapInPandas(parse, SHEET_ROW_SCHEMA)


def promote_headers(rows: DataFrame, header_marker: str = "Week") -> DataFrame:
    """Name each file's cells from its header row (the first row whose first cell is ``header_marker``).

    Returns one row per data cell below the header: file, row_no, header
    text, value. Headers and cells meet on (file, position), so files with
    different column orders line up by name.
    """
    first = F.trim(F.try_element_at("cells", F.lit(1)))
    header_at = rows.groupBy("file").agg(F.min(F.when(first == header_marker, F.col("row_no"))).alias("_hdr"))
    with_hdr = rows.join(header_at, "file", "inner")
    headers = (with_hdr.where(F.col("row_no") == F.col("_hdr"))
               .select("file", F.posexplode("cells").alias("pos", "header"))
               .where(F.col("header").isNotNull() & (F.trim("header") != ""))
               .withColumn("header", F.trim("header")))
    cells = (with_hdr.where(F.col("row_no") > F.col("_hdr"))
             .select("file", "row_no", F.posexplode("cells").alias("pos", "value")))
    return cells.join(headers, ["file", "pos"], "inner").select("file", "row_no", "header", "value")
