"""Loading files of two layouts into one table, on made-up extracts."""

import pytest
from pyspark.sql import types as T

from wareplan.sources.layouts import Layout, load_layouts

SCHEMA = T.StructType([T.StructField("id", T.LongType()), T.StructField("day", T.DateType()), T.StructField("amount", T.DoubleType()),
                       T.StructField("note", T.StringType())])
LAYOUTS = [Layout("now", {"id": "id", "day": "day", "amount": "amount", "note": "note"}),
           Layout("then", {"No": "id", "Amt, total": "amount", "Day": "day"}, "MM/dd/yyyy"), Layout("never", {"x": "id"})]


def test_layouts_become_one_table_and_losses_are_counted(spark, tmp_path):
    folder, out = tmp_path / "in", str(tmp_path / "out")
    folder.mkdir()
    (folder / "a.csv").write_text('id,day,amount,note\n1,2026-03-21,1.5,"a, ""b"""\n2,21.3.2026,x,\n,,,\n')
    (folder / "b.csv").write_text('﻿No,"Amt, total",Day\n3,"-1,234.5",12/31/2020\n4,"1,2",2020-12-31\n5,########,\n,,\n', "utf-8")
    report = {(r["layout"], r["field"]): tuple(r)[2:] for r in load_layouts(spark, str(folder), SCHEMA, LAYOUTS, out).collect()}
    table = spark.read.parquet(out)
    assert [(f.name, f.dataType) for f in table.schema] == [(f.name, f.dataType) for f in SCHEMA]
    assert sorted((r["id"], str(r["day"]), r["amount"], r["note"]) for r in table.collect()) == [
        (1, "2026-03-21", 1.5, 'a, "b"'), (2, "None", None, None), (3, "2020-12-31", -1234.5, None), (4, "None", None, None), (5, "None", None, None)]
    assert len(report) == 12 and report["never", "amount"] == (0, 0, 0, None)
    assert report["now", "id"] == (2, 2, 0, None) and report["now", "day"] == (2, 2, 1, None) and report["now", "amount"] == (2, 2, 1, 1.5)
    assert report["then", "amount"] == (3, 3, 2, -1234.5) and report["then", "day"] == (3, 2, 1, None) and report["then", "note"] == (3, 0, 0, None)


def test_an_unknown_header_stops_the_load(spark, tmp_path):
    (tmp_path / "a.csv").write_text("id,other\n1,2\n")
    with pytest.raises(ValueError, match="no layout has the columns id, other"):
        load_layouts(spark, str(tmp_path), SCHEMA, LAYOUTS, str(tmp_path / "out"))
