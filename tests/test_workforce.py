"""Hand-worked cases of new-hire turnover, headcount by activity, the plan audit and key coverage."""

from datetime import date, timedelta

import pytest

from tests.builders import events, labor, plan, week
from wareplan.plans.facts import labor_rows
from wareplan.plans.model import key_coverage
from wareplan.plans.workforce import activity_plan_audit, department_reconciliation, new_hire_turnover


def event(employee, day, kind, site="1", department="d1"):
    return dict(employee=employee, event_date=day, kind=kind, site=site, department=department)


def test_new_hires_end_with_their_next_termination(spark):
    first = date(2025, 10, 1)
    rows = [event(1, first, "hire"), event(1, first, "hire"), event(1, first, "term"),  # a copy; left on the first day
            event(2, first, "hire"), event(2, first + timedelta(30), "term", site="5"),  # left from another site
            event(3, first, "hire"), event(3, first + timedelta(31), "term"), event(3, first + timedelta(32), "hire"),  # rehired
            event(4, first - timedelta(9), "term"), event(4, first, "hire"),  # the earlier termination doesn't count
            event(5, date(2026, 1, 31), "hire", site=None), event(5, date(2026, 3, 22), "term", site=None),  # left after the as-of day
            event(6, date(2026, 3, 1), "hire")]
    got = {(r["site"], r["month"]): r[2:] for r in new_hire_turnover(events(spark, rows)).collect()}
    assert got == {("1", first): (4, 2, 3, 0.5, 0.75), ("1", date(2025, 11, 1)): (1, 0, 0, 0.0, 0.0),
                   (None, date(2026, 1, 1)): (1, 0, None, 0.0, None), ("1", date(2026, 3, 1)): (1, None, None, None, None)}


@pytest.fixture(scope="module")
def tables(spark):
    raw = labor(spark, [dict(site=" 1", activity="ecomm ", department="d1", week=week(0), headcount=7, hours_regular=10.0, units_gross=50),
                        dict(site="1", activity="ecomm", department="d1", week=week(-1), headcount=None, hours_regular=0.0),
                        dict(site="1", activity="transfer_out", department="d2", week=week(0), headcount=2, hours_regular=30.0, units_gross=30)])
    moves = events(spark, [event(1, week(-3), "hire"), event(2, week(-1), "hire"), event(2, week(0), "term"), event(3, week(-2), "hire", department="d2"),
                           event(4, week(0), "hire"), event(4, week(0), "term"), event(5, week(-13), "term"), event(6, week(-12), "term")])
    planned = plan(spark, [dict(site="1", activity="ecomm", week=week(-5), hc_override=10.0),
                           dict(site="1", activity="ecomm", week=week(0), hires=6.0, pph=4.0), dict(site="1", activity="shipping", week=week(-5))])
    return raw, moves, planned


def test_site_rows_add_up_the_planned_activities(spark, tables):
    raw, moves, planned = tables
    got = {r["activity"]: r[2:] for r in department_reconciliation(labor_rows(raw), raw, moves, planned).collect()}
    ecomm = (7, 0, 1, 2, 10.0, 16.0, 16.0, 6.0, 6.0, 3)
    assert got == {"ecomm": ecomm, "shipping": (0, 0, 0, 0, None, None, None, None, None, 0), None: ecomm}


def test_plan_audit_takes_rates_from_sums(spark, tables):
    raw, moves, planned = tables
    days = spark.createDataFrame([(week(0), " 1", "ecomm", 10.0, 1.0), (week(-4), "1", "transfer_out", 10.0, 5.0), (week(-5), "1", "ecomm", 9.0, 9.0),
                                  (week(0), "1", "ecomm", None, 1.0)],
                                 "work_date date, site string, activity string, scheduled_hours double, absent_hours double")
    got = {(r["activity"], r["metric"]): (r["plan"], r["observed"], r["diff"])
           for r in activity_plan_audit(labor_rows(raw), raw, moves, days, planned).collect()}
    assert len(got) == 12
    assert got["ecomm", "hires"] == (1.0, 0.25, 0.75) and got[None, "hires"] == (1.0, pytest.approx(4 / 12), pytest.approx(8 / 12))
    assert got["ecomm", "pph"] == (4.0, 5.0, -1.0) and got[None, "pph"] == (4.0, 2.0, 2.0)
    assert got["ecomm", "absenteeism"] == (None, 0.1, -0.1) and got[None, "absenteeism"] == (None, 0.3, -0.3)
    assert got["shipping", "terminations"] == (0.0, 0.0, 0.0) and got["shipping", "pph"] == (None, None, 0.0)


def test_keys_without_a_dimension_row_are_counted(spark):
    fact = spark.createDataFrame([("a",), ("a",), ("b",), ("b",), ("c",), (None,)], "site string")
    sites = spark.createDataFrame([("a",), ("a",), (None,)], "id string")
    assert tuple(key_coverage(fact, "site", sites, "id").first()) == (6, 4, 2)
    assert tuple(key_coverage(fact.where("false"), "site", sites, "id").first()) == (0, 0, 0)
