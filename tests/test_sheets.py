"""Exported planning sheets: consolidation, type profile, folder reading and export."""

import csv
import glob
import io
import os
import tempfile
from datetime import date

import pandas as pd
import pytest
from pyspark.sql import functions as F

from wareplan.plans import sheets as sh
from wareplan.sources.sheets import _write_sheets, export_sheets, read_sheet_folder

from . import builders as b

# Made-up sheets for the tests, in the layouts the planning workbooks use.
HC_FILE = "plans/a/ABC HC Review.csv"
HC_ROWS = [
    ["ABC HC Review", None, None, None, None, None, None, None, None],
    ["Week", "Period", "Dept HC", "Terms", "Hires", "WC/LOA", "Final HC", "HC Need", "Definitions"],
    ["2026-03-28 00:00:00", "MAR", "100", "2", "5", "1", "102", "-3", "Dept HC: direct labor\nall flows"],
    ["2026-04-04 00:00:00", "APR", "102", "-", "", "1", "101", "x1", None],
    ["", None, None, None, None, None, None, None, None],
    ["Notes", "stray", "12", None, None, None, None, None, None],
]
OB_FILE = "plans/b/XYZ Outbound.csv"
OB_ROWS = [
    ["Shipping", None, None, None, None, None],
    ["Invoice Potential", None, None, "HC Review", None, None],
    ["Week", "Period", "PCS FCST", None, "Working HC", "PPH"],
    ["2026-03-28 00:00:00", "MAR", "1,000", "junk", "10.5", "12"],
    ["Total", None, "5", None, None, None],
    ["Ecomm", None, None, None, None, None],
    ["Week", "Period", "PPH", "PCS FCST", None, None],
    ["2026-04-04 00:00:00", "APR", "9", "700", None, None],
]


def sheet_df(spark, files):
    rows = []
    for file, cells_list in files.items():
        sheet = file.rsplit("/", 1)[-1][:-4]
        rows += [{"file": file, "sheet": sheet, "row_no": i + 1, "cells": cells} for i, cells in enumerate(cells_list)]
    return b.sheets(spark, rows)


def test_headcount_consolidation_maps_columns_by_header(spark):
    out = sh.consolidate_headcount(sheet_df(spark, {HC_FILE: HC_ROWS})).orderBy("row_no").collect()
    assert [r["row_no"] for r in out] == [3, 4]
    first, second = out
    assert (first["site"], str(first["week"]), first["period"]) == ("ABC", "2026-03-28", "MAR")
    assert (first["dept_hc"], first["terminations"], first["hires"], first["leave"]) == (100, 2, 5, 1)
    assert first["labor_share"] is None and first["hc_need"] == -3
    assert second["terminations"] is None and second["hires"] is None and second["hc_need"] is None


def test_missing_header_stops_the_job(spark):
    rows = sheet_df(spark, {"x/QQQ HC Review.csv": [["QQQ HC Review", None], ["2026-03-28", "MAR"]]})
    with pytest.raises(Exception, match="Week"):
        sh.consolidate_headcount(rows).collect()


def test_outbound_blocks(spark):
    out = sh.consolidate_outbound(sheet_df(spark, {OB_FILE: OB_ROWS})).orderBy("row_no").collect()
    assert [(r["block"], r["row_no"]) for r in out] == [("Shipping", 4), ("Ecomm", 8)]
    ship, ecomm = out
    assert ship["site"] == "XYZ" and ship["pcs_fcst"] is None and ship["working_hc"] == 10.5 and ship["pph"] == 12
    assert ecomm["pph"] == 9 and ecomm["pcs_fcst"] == 700 and ecomm["working_hc"] is None


def test_outbound_block_without_header_stops(spark):
    rows = sheet_df(spark, {"y/QQQ Outbound.csv": [["Shipping", None], ["2026-03-28", "1"]]})
    with pytest.raises(Exception, match="Week"):
        sh.consolidate_outbound(rows).collect()


def test_column_types(spark):
    # A second made-up file repeats the Hires header in two columns.
    second = [["Week", "Hires", "Hires"], ["2026-03-28 00:00:00", "4", "n/a"], [None, None, None]]
    out = {r["header"]: (r["filled"], r["failed"], r["inferred_type"])
           for r in sh.sheet_column_types(sheet_df(spark, {HC_FILE: HC_ROWS, "z/QQ HC Review.csv": second})).collect()}
    assert out["Terminations"] == (2, 1, "string")
    assert out["Hires"] == (3, 1, "string")
    assert out["HC Need"] == (2, 1, "string")
    assert out["Week"][2] == "string"


def _write_csv(path, rows):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    buf = io.StringIO()
    csv.writer(buf, lineterminator="\n").writerows([["" if c is None else c for c in r] for r in rows])
    with open(path, "w", encoding="utf-8", newline="") as fh:
        fh.write(buf.getvalue())


def test_read_folder_round_trip(spark):
    folder = tempfile.mkdtemp(prefix="sheets-")
    _write_csv(os.path.join(folder, HC_FILE), HC_ROWS)
    _write_csv(os.path.join(folder, OB_FILE), OB_ROWS)
    _write_csv(os.path.join(folder, "plans/Network Total.csv"), [["x"]])
    got = read_sheet_folder(spark, folder, exclude="Network Total.csv")
    rows = {(r["file"], r["row_no"]): (r["sheet"], r["cells"]) for r in got.collect()}
    assert len(rows) == len(HC_ROWS) + len(OB_ROWS)
    assert rows[(HC_FILE, 3)] == ("ABC HC Review", HC_ROWS[2])
    assert rows[(HC_FILE, 5)][1] == [None] * 9
    assert rows[(OB_FILE, 4)][1][2] == "1,000"


def test_export_writes_each_sheet_in_order(spark):
    out = tempfile.mkdtemp(prefix="export-")
    report = export_sheets(sheet_df(spark, {HC_FILE: HC_ROWS, OB_FILE: OB_ROWS}), out + "/sheets")
    got = {r["file"]: (r["name"], r["lines"], r["width"]) for r in report.collect()}
    assert got[HC_FILE] == ("ABC HC Review", 6, 9)
    files = [p for p in glob.glob(out + "/sheets/**", recursive=True) if os.path.isfile(p) and "/_" not in p]
    assert sorted(files) == [f"{out}/sheets/{HC_FILE}/ABC HC Review.csv", f"{out}/sheets/{OB_FILE}/XYZ Outbound.csv"]
    with open(min(files), encoding="utf-8", newline="") as f:
        parsed = list(csv.reader(io.StringIO(f.read(), newline="")))
    assert parsed == [["" if c is None else c for c in r] for r in HC_ROWS]


def test_a_sheet_written_again_leaves_one_file(tmp_path):
    # Two attempts of one task, whose sheets span batches.
    batch = lambda *lines: pd.DataFrame(lines, columns=["file", "sheet", "name", "target", "line", "width"])
    one, two = ("f", "a!", "a", "a.csv"), ("f", "a?", "a", "a 2.csv")
    batches = [batch((*one, "x", 1)), batch((*one, "y,z", 2), (*two, "ü", 1))]
    for _ in range(2):
        report = pd.concat(_write_sheets(str(tmp_path))(iter(batches)))
    assert report.values.tolist() == [["f", "a!", "a", 2, 2], ["f", "a?", "a", 1, 1]]
    assert {p.name: p.read_text("utf-8") for p in (tmp_path / "f").iterdir()} == {"a.csv": "x\ny,z\n", "a 2.csv": "ü\n"}
    assert not any((tmp_path / "_attempts").iterdir())


def _xlsx(path, sheets):
    """Write a minimal workbook: ``sheets`` maps a sheet name to rows of cell values (text, numbers or dates)."""
    import zipfile
    strings, sheet_xml = [], {}
    for name, rows in sheets.items():
        out = []
        for r, row in enumerate(rows, start=1):
            cells = []
            for c, v in enumerate(row):
                ref = chr(65 + c) + str(r)
                if v is None:
                    continue
                if isinstance(v, str):
                    strings.append(v)
                    cells.append(f'<c r="{ref}" t="s"><v>{len(strings) - 1}</v></c>')
                elif isinstance(v, date):
                    cells.append(f'<c r="{ref}" s="{1 + c % 2}"><v>{(v - date(1899, 12, 30)).days}</v></c>')
                else:
                    cells.append(f'<c r="{ref}" s="3"><v>{v}</v></c>')
            out.append(f'<row r="{r}">{"".join(cells)}</row>')
        sheet_xml[name] = ('<worksheet xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main">'
                           f'<sheetData>{"".join(out)}</sheetData></worksheet>')
    main = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
    rel = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
    with zipfile.ZipFile(path, "w") as z:
        z.writestr("xl/workbook.xml", f'<workbook xmlns="{main}" xmlns:r="{rel}"><sheets>' + "".join(
            f'<sheet name="{n}" sheetId="{i + 1}" r:id="rId{i + 1}"/>' for i, n in enumerate(sheet_xml))
            + "</sheets></workbook>")
        z.writestr("xl/_rels/workbook.xml.rels",
                   '<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">' + "".join(
                       f'<Relationship Id="rId{i + 1}" Target="worksheets/sheet{i + 1}.xml"/>'
                       for i in range(len(sheet_xml))) + "</Relationships>")
        # Styles: plain, a built-in date, a date format of its own, and a number whose format quotes a "d".
        z.writestr("xl/styles.xml", f'<styleSheet xmlns="{main}"><numFmts>'
                   '<numFmt numFmtId="164" formatCode="m/d/yyyy;@"/><numFmt numFmtId="165" formatCode="[Red]0.0&quot; days&quot;"/>'
                   '</numFmts><cellXfs><xf numFmtId="0"/><xf numFmtId="14"/><xf numFmtId="164"/><xf numFmtId="165"/>'
                   '</cellXfs></styleSheet>')
        z.writestr("xl/sharedStrings.xml", f'<sst xmlns="{main}">' + "".join(
            f"<si><t>{s}</t></si>" for s in strings) + "</sst>")
        for i, xml in enumerate(sheet_xml.values()):
            z.writestr(f"xl/worksheets/sheet{i + 1}.xml", xml)


def test_read_workbooks(spark):
    from wareplan.sources.sheets import read_workbook_folder
    folder = tempfile.mkdtemp(prefix="books-")
    os.makedirs(os.path.join(folder, "site"))
    _xlsx(os.path.join(folder, "site", "ABC Plan.xlsx"),
          {"ABC HC Review": [["ABC HC Review"], ["Week", "Dept HC", None, "Hires"], ["2026-03-28", 100, None, 5]],
           "Notes": [[None, "free text"]]})
    rows = {(r["sheet"], r["row_no"]): r["cells"] for r in read_workbook_folder(spark, folder).collect()}
    assert rows[("ABC HC Review", 2)] == ["Week", "Dept HC", None, "Hires"]
    assert rows[("ABC HC Review", 3)] == ["2026-03-28", "100", None, "5"]
    assert rows[("Notes", 1)] == [None, "free text"]
    only = read_workbook_folder(spark, folder, sheet="Notes").collect()
    assert [r["file"] for r in only] == ["site/ABC Plan.xlsx"]


def test_workbook_dates_reach_the_consolidated_tables(spark):
    from wareplan.sources.sheets import read_workbook_folder
    folder = tempfile.mkdtemp(prefix="books-")
    as_dates = lambda rows: [[date.fromisoformat(c[:10]) if c and c.startswith("2026-") else c for c in r] for r in rows]
    _xlsx(os.path.join(folder, "ABC HC Review.xlsx"), {"ABC HC Review": as_dates(HC_ROWS)})
    _xlsx(os.path.join(folder, "XYZ Outbound.xlsx"), {"XYZ Outbound": as_dates(OB_ROWS)})
    _xlsx(os.path.join(folder, "other.xlsx"), {"other": [[12.5, date(2026, 3, 28), date(1900, 3, 1)]]})
    rows = read_workbook_folder(spark, folder)
    assert rows.where("sheet = 'other'").first()["cells"] == ["12.5", "2026-03-28 00:00:00", "1900-03-01 00:00:00"]
    # The jobs know a sheet by the name of its exported file.
    rows = rows.withColumn("file", F.regexp_replace("file", "xlsx$", "csv"))
    weeks = ["2026-03-28", "2026-04-04"]
    headcount = sh.consolidate_headcount(rows.where("file like '%HC Review%'"))
    assert sorted(str(r["week"]) for r in headcount.collect()) == weeks
    outbound = sh.consolidate_outbound(rows.where("file like '%Outbound%'"))
    assert sorted(str(r["week"]) for r in outbound.collect()) == weeks


def test_promote_headers_lines_up_by_name(spark):
    from wareplan.sources.sheets import promote_headers
    rows = sheet_df(spark, {HC_FILE: HC_ROWS})
    cells = {(r["row_no"], r["header"]): r["value"] for r in promote_headers(rows).collect()}
    assert cells[(3, "Terms")] == "2" and cells[(4, "Final HC")] == "101"
    assert (3, None) not in cells


def test_infer_column_types_of_a_text_table(spark):
    d = spark.createDataFrame([("1", " 2.5 ", "a"), ("-", "", None), (None, "3", "4")], "x string, y string, z string")
    got = {r["header"]: (r["filled"], r["failed"], r["inferred_type"])
           for r in sh.infer_column_types(d).collect()}
    assert got == {"x": (2, 1, "string"), "y": (2, 0, "double"), "z": (2, 1, "string")}
