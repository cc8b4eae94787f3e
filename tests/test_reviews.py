"""Hand-worked cases of the reviews that hold plans against what happened."""

from datetime import date, datetime

import pytest

from tests.builders import items, plan, supply, week
from wareplan.plans.reviews import (absenteeism_trailing, capacity_requirement_review, demand_by_category,
                                    plan_accuracy_by_lead)


def test_absenteeism_sums_hours_over_weeks(spark):
    days = [(week(-5), " 1 ", 10.0, 1.0), (week(-5), " 1 ", 10.0, 1.0), (week(-1), "1", 30.0, 9.0), (week(0), "1", 0.0, 0.0)]
    attendance = spark.createDataFrame([(d, s, "9", "shipping ", a, b) for d, s, a, b in days],
                                       "work_date date, site string, department string, activity string, "
                                       "scheduled_hours double, absent_hours double")
    got = absenteeism_trailing(attendance, plan(spark, [dict(site="1", activity="ecomm", week=week(-1), absenteeism=0.5)]))
    rows = {r["week"]: r for r in got.collect()}
    assert len(rows) == 6
    assert rows[week(-5)]["absenteeism"] == 0.1 and rows[week(0)]["absenteeism"] is None
    assert rows[week(-1)]["absenteeism_5"] == 0.25 and rows[week(-1)]["diff"] == 0.25
    assert rows[week(0)]["absenteeism_4"] == 0.3 and rows[week(0)]["attendance_4"] == 0.7


def test_demand_by_category_averages_from_the_planning_week(spark):
    demand = spark.createDataFrame([("1", week(-1), "UPH", 5, 50), ("1", week(0), "UPH", 1, 10), ("1", week(2), "DOM_CG", 3, 60),
                                    ("5", week(2), "IMP_UPH", 1, 20), ("5", week(2), "MISC", 9, 90)],
                                   "site string, week date, division string, qty long, value long")
    rows = {(r["level"], r["site"], r["week"]): r for r in demand_by_category(demand).collect()}
    assert rows[0, "1", week(-1)]["uph_value_avg"] is None
    assert rows[0, "1", week(2)]["cg_value_avg"] == 20.0
    assert rows[1, None, week(2)]["uph_value_avg"] == 10.0 and rows[1, None, week(2)]["uph_share"] == 0.25
    assert (rows[2, None, None]["cg_qty"], rows[2, None, None]["uph_qty"], rows[2, None, None]["cg_value_avg"]) == (3, 7, None)


def test_plan_accuracy_by_lead_means_factors(spark):
    load = datetime(2026, 3, 3)
    loads = supply(spark, [dict(snapshot=load, item="a", site=" 1", week=week(-2), qty=10.0),
                           dict(snapshot=load, item="a", site="5", week=week(-2), qty=20.0),
                           dict(snapshot=load, item="a", site="5", week=week(1), qty=20.0)])
    invoiced = spark.createDataFrame([("1", week(-2), 4.0, None), ("5", week(-2), 10.0, 6.0)],
                                     "site string, week date, billable_units double, ecomm_units double")
    rows = plan_accuracy_by_lead(loads, items(spark, [dict(item="a", sellable="Y")]), invoiced).collect()
    assert {(r["level"], r["site"], r["lead"]): r["factor"] for r in rows} == {
        (0, "1", 0): 0.4, (0, "5", 0): 0.8, (1, "1", 0): 0.4, (1, "5", 0): 0.8, (2, None, 0): pytest.approx(0.6)}
    assert {r["week"] for r in rows if r["level"] == 0} == {date(2026, 3, 7)}


def test_capacity_requirement_uses_rates_of_all_history(spark):
    ahead = week(2)
    planned = plan(spark, [dict(site="1", activity=a, week=ahead, hc_override=10.0, absenteeism=0.0, pph=10.0)
                           for a in ("shipping", "ecomm", "cg_receiving", "transfer_out")])
    rows = spark.createDataFrame([("1", "shipping", 10.0, None, None), ("1", "shipping", 30.0, None, None),
                                  ("1", "uph_receiving", None, 25.0, 100.0)],
                                 "site string, activity string, pph double, units_uph double, units_gross double")
    demand = spark.createDataFrame([("1", ahead, 4000)], "site string, week date, qty long")
    receipts = spark.createDataFrame([("1", ahead, 600.0, None, 0.0)],
                                     "site string, week date, po_pcs double, production_pcs double, transfer_in_pcs double")
    invoicing = spark.createDataFrame([("1", 75.0, None), ("1", None, 25.0)],
                                      "site string, billable_units double, ecomm_units double")
    got = {r["flow"]: r for r in capacity_requirement_review(planned, rows, demand, receipts, invoicing).collect()
           if r["week"] == ahead}
    assert set(got) == {"outbound", "inbound", "transfer"}
    assert (got["outbound"]["working_hc"], got["outbound"]["cap_40"], got["outbound"]["volume"]) == (20.0, 8000.0, 4000.0)
    assert got["outbound"]["required_hc"] == pytest.approx(3000 / 800 + 1000 / 600)
    assert got["inbound"]["volume"] == 750.0 and got["inbound"]["hc_diff"] == pytest.approx(10 - 750 / 600)
    assert got["transfer"]["required_hc"] is None and got["transfer"]["hc_diff"] is None
