"""Hand-worked cases for figures that must not be cut, rounded or lost."""

from datetime import date, datetime

from pyspark.sql import functions as F

from tests.builders import df, items, labor, sheets, supply
from wareplan.functions.columns import clean_name, parse_number, parse_rate, parse_sheet_number
from wareplan.jobs.workbooks import _write_text_table
from wareplan.plans.forecast import fulfillment_factor_history, plan_revisions
from wareplan.plans.measures import pph_trend
from wareplan.plans.sheets import consolidate_outbound, sheet_column_types
from wareplan.sources.sheets import export_sheets


def test_numbers_keep_all_digits(spark):
    texts = ["0.14957264957264957", "0.00000000001234", "NaN", "-", "1e3"]
    rows = spark.createDataFrame([(t,) for t in texts], "s string")
    expected = [0.14957264957264957, 0.00000000001234, None, None, 1000.0]
    for parse in (parse_number, parse_sheet_number, parse_rate):
        assert [r[0] for r in rows.select(parse("s")).collect()] == expected


def test_long_leads_have_factors(spark):
    plan = supply(spark, [dict(snapshot=datetime(2025, 1, 4), item="a", site="1", week=date(2025, 7, 12), qty=10.0)])
    paid = labor(spark, [dict(week=date(2025, 7, 12), site="1", activity="shipping", units_dom=8)])
    row = fulfillment_factor_history(plan, items(spark, [dict(item="a", division="DOM_CG")]), paid).first()
    assert (row["lead"], row["factor"]) == (27, 0.8)


def test_revisions_compare_with_the_load_just_before(spark):
    loads = [(datetime(2026, 1, d), w, q) for d, w, q in [(3, 7, 10.0), (10, 14, 1.0), (17, 7, 15.0), (17, 14, 4.0)]]
    plan = supply(spark, [dict(snapshot=s, item="a", site="1", week=date(2026, 2, w), qty=q) for s, w, q in loads])
    got = plan_revisions(plan, items(spark, [dict(item="a", sellable="Y")])).where("day(snapshot) = 17").collect()
    assert {r["week"].day: r["prev_qty"] for r in got} == {7: None, 14: 1.0}


def test_trailing_pph_weighs_weeks_by_hours(spark):
    rows = df(spark, labor(spark, []).schema, [
        dict(week=date(2026, 1, 3), site="1", activity="shipping", units_gross=100, hours_regular=10.0),
        dict(week=date(2026, 1, 10), site="1", activity="shipping", units_gross=0, hours_regular=0.0)])
    trend = pph_trend(rows.withColumn("hours_total", F.col("hours_regular")))
    assert [r["pph_5wk"] for r in trend.orderBy("week").collect()] == [10.0, 10.0]


def test_master_tables_survive_their_text_form(spark, tmp_path):
    given = spark.createDataFrame([(1, " MAR "), (2, 'a\nb "c", d'), (3, None)], "n int, period string")
    back = _write_text_table(spark, given, str(tmp_path / "t"))
    assert sorted(back.collect()) == sorted(given.collect()) or {tuple(r) for r in back.collect()} == {
        tuple(r) for r in given.collect()}


def test_sheets_of_like_names_stay_apart(spark, tmp_path):
    rows = sheets(spark, [dict(file=f, sheet=s, row_no=1, cells=[f, s]) for f, s in [
        ("a/b/T.xlsx", "Łódź"), ("a_b/T.xlsx", "Łódź"), ("a_b/T.xlsx", "dź"), ("a_b/T.xlsx", "dź!")]])
    export_sheets(rows, str(tmp_path / "out"))
    files = {str(f.relative_to(tmp_path / "out")): f for f in (tmp_path / "out").rglob("*.csv")}
    assert set(files) == {"a/b/T.xlsx/Łódź.csv", "a_b/T.xlsx/Łódź.csv", "a_b/T.xlsx/dź.csv", "a_b/T.xlsx/dź 2.csv"}
    assert all(len(f.read_text(encoding="utf-8").splitlines()) == 1 for f in files.values())
    assert rows.limit(1).select(clean_name(F.lit("Łódź, 1"))).first()[0] == "Łódź 1"


def test_empty_columns_and_titles_are_kept(spark):
    review = sheets(spark, [dict(file="AAA HC Review", sheet="HC Review", row_no=1, cells=["Week", "Hires", "Extra"]),
                            dict(file="AAA HC Review", sheet="HC Review", row_no=2, cells=["2026-01-03", "4"])])
    assert {r["header"]: r["inferred_type"] for r in sheet_column_types(review).collect()} == {
        "Week": "string", "Hires": "double", "Extra": "double"}
    outbound = sheets(spark, [dict(file="AAA Outbound", sheet="Outbound", row_no=i, cells=c) for i, c in enumerate(
        [[" Ship ", None], ["Week", "Terms"], ["2026-01-03", "4"]], 1)])
    row = consolidate_outbound(outbound).first()
    assert (row["block"], row["terminations"]) == (" Ship ", None)
