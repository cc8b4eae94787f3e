"""What the raw loads hold: changes of the plan, rows left out of the facts, and the corrected forecast."""

from datetime import datetime

import pytest
from pyspark.sql import functions as F

from tests.builders import invoices, items, labor, prices, receipts, supply, week
from wareplan.plans.loads import accounted, fact_load_audit, forecast_backtest, plan_as_of, plan_change_history

LOADS = [datetime(2026, 3, day) for day in (3, 10, 17)]


def test_every_load_can_be_read_back_from_the_history(spark):
    rows = [dict(snapshot=LOADS[i], item=item, site=site, week=week(1), qty=qty) for i, item, site, qty in [
        (0, "a", " 1", 5.0), (1, "a", "1", 2.0), (1, "a", "1", 3.0), (2, "a", "1", 6.0),  # the same sum, then a change
        (0, "b", None, 1.0), (2, "b", None, 1.0),  # gone for one load
        (1, "c", "1", None)]]
    history = plan_change_history(supply(spark, rows + [dict(item="a", site="1", week=week(1), qty=9.0)]))
    assert {(r["item"], r["qty"], r["valid_from"], r["valid_to"]) for r in history.collect()} == {
        ("a", 5.0, LOADS[0], LOADS[2]), ("a", 6.0, LOADS[2], None), ("b", 1.0, LOADS[0], LOADS[1]),
        ("b", 1.0, LOADS[2], None), ("c", 0.0, LOADS[1], LOADS[2])}
    assert {(r["item"], r["qty"]) for r in plan_as_of(history, LOADS[1]).collect()} == {("a", 5.0), ("c", 0.0)}


def test_history_skips_the_middle_of_long_stretches(spark):
    days = [datetime(2026, 1, day) for day in range(1, 8)]
    quantities = [4.0, 4.0, 4.0, 4.0, 5.0, None, 4.0]  # for item a; its last load but one has 0
    rows = [dict(snapshot=day, item="a", site=None, week=week(0), qty=qty) for day, qty in zip(days, quantities)]
    rows += [dict(snapshot=day, item="b", site=site, week=week(0), qty=1.0) for day in days[1:5] for site in ("1", "1 ", "1")]
    got = plan_change_history(supply(spark, rows)).collect()
    assert sorted((r["item"], r["site"], r["qty"], r["valid_from"], r["valid_to"]) for r in got) == [
        ("a", None, 0.0, days[5], days[6]), ("a", None, 4.0, days[0], days[4]), ("a", None, 4.0, days[6], None),
        ("a", None, 5.0, days[4], days[5]), ("b", "1", 3.0, days[1], days[5])]


def test_history_moves_and_sorts_plan_rows_once(spark):
    plan = plan_change_history(supply(spark, [dict(snapshot=LOADS[0], item="a", site="1", week=week(1), qty=5.0)]))
    text = plan._jdf.queryExecution().executedPlan().toString()
    assert text.count("Exchange hashpartitioning(item") == text.count("Sort [item") == 1
    assert "Aggregate(keys=[item" not in text  # would hold nearly every plan row in memory


def test_backtest_uses_only_what_was_invoiced_before_the_load(spark):
    loads = supply(spark, [dict(snapshot=LOADS[i], item="a", site="1", week=week(i - 2), qty=10.0) for i in range(3)])
    invoiced = spark.createDataFrame([("1", week(-2), 5.0, None), ("1", week(-1), 8.0, None), ("1", week(0), 6.0, None)],
                                     "site string, week date, billable_units double, ecomm_units double")
    rows = {r["level"]: r for r in forecast_backtest(loads, items(spark, [dict(item="a", sellable="Y")]), invoiced).collect()}
    # Known factors: none, 0.5, then the mean of 0.5 and 0.8.
    assert rows[0]["scored"] == 2 and rows[2]["corrected"] == pytest.approx(5.0 + 6.5)
    assert rows[1]["error_plan"] == pytest.approx(6 / 14) and rows[1]["error_corrected"] == pytest.approx(3.5 / 14)


def test_audit_counts_repeats_and_rows_with_two_prices(spark):
    line = dict(snapshot=LOADS[2], item="a", site="1", week=week(1), qty=2.0)
    plan = supply(spark, [line, line, line | {"item": "b"}, line | {"item": "x"}, line | {"site": None}, line | {"snapshot": None}])
    got = fact_load_audit(plan, items(spark, [dict(item="a", sellable="Y"), dict(item="b")]),
                          prices(spark, [dict(item="a", price=1.0), dict(item="a", price=2.0)]),
                          receipts(spark, []), invoices(spark, []), labor(spark, [dict(site="1", week=week(0), hours_ot=3.0)]))
    assert {r["outcome"]: (r["raw_rows"], r["repeats"], r["counted"], r["quantity"]) for r in got.collect()} == {
        "kept": (2, 1, 4, 4.0), "not_sellable": (1, 0, 0, 2.0), "unknown_item": (1, 0, 0, 2.0), "site": (1, 0, 0, 2.0),
        "snapshot": (1, 0, 0, 2.0), "activity": (1, 0, 0, 3.0)}


def test_audit_takes_equal_rows_together_whatever_is_null(spark):
    none = dict(snapshot=LOADS[0], item="a", week=week(1))
    plan = supply(spark, [none, none, none | {"site": "1"}, none | {"qty": 0.0}, none | {"qty": -0.0}, none | {"qty": float("nan")},
                          none | {"qty": float("nan")}, none | {"snapshot": None}])
    got = fact_load_audit(plan, items(spark, []), prices(spark, []), receipts(spark, []), invoices(spark, []), labor(spark, []))
    assert {tuple(r) for r in got.drop("source", "quantity").collect()} == {
        ("site", 6, 3, 0), ("unknown_item", 1, 0, 0), ("snapshot", 1, 0, 0)}


def test_audit_keeps_no_table_of_whole_rows(spark):
    counted = accounted(supply(spark, []), {"site": F.col("site").isNotNull()}, ["qty"], ["item"])
    text = counted._jdf.queryExecution().executedPlan().toString()
    assert "Aggregate(keys=[outcome" in text and "Aggregate(keys=[snapshot" not in text
