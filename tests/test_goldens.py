"""Worked examples from the planning sheets and measure definitions."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from wareplan.functions.columns import period_label, week_number
from wareplan.operators.calendar import fiscal_month
from wareplan.operators.series import cumulative_average, forward_average, week_over_week
from wareplan.plans import capacity as cap
from wareplan.plans import facts
from wareplan.plans import forecast as fc
from wareplan.plans import overtime as ot
from wareplan.plans import recruiting as rec
from wareplan.plans import staffing as st

from . import builders as b
from .builders import AS_OF, week

approx = pytest.approx


def by_week(rows, col):
    return [r[col] for r in sorted(rows, key=lambda r: r["week"])]


def test_trucks_and_containers_round_after_dividing(spark):
    raw = b.receipts(spark, [
        {"site": "17", "week": week(0), "item": "i", "item_class": "Z1", "division": "d1", "transfer_in_cubes": 3178.0},
        {"site": "17", "week": week(1), "item": "i", "item_class": "Z1", "division": "d1", "transfer_in_cubes": 79.0},
        {"site": "17", "week": week(2), "item": "i", "item_class": "Z1", "division": "d1", "transfer_in_cubes": 50586.0},
        {"site": "17", "week": week(3), "item": "i", "item_class": "Z1", "division": "d1", "transfer_out_cubes": 1706.0},
        {"site": "17", "week": week(4), "item": "i", "item_class": "Z1", "division": "d1", "po_cubes": 1200.0},
    ])
    rows = facts.receipts_fact(raw).collect()
    assert by_week(rows, "trucks_in")[:3] == [1, 0, 16]
    assert by_week(rows, "trucks_out")[3] == 1
    assert by_week(rows, "containers")[4] == 1  # exactly half a container rounds away from zero


def series(site="ADV", activity="shipping", weeks=4, **per_week):
    """Plan rows for one series over ``weeks`` weeks from the as-of week; values are lists per week."""
    rows = []
    for i in range(weeks):
        row = {"site": site, "activity": activity, "week": week(i)}
        for k, v in per_week.items():
            row[k] = v[i] if isinstance(v, list) else v
        rows.append(row)
    return rows


def test_roll_forward(spark):
    p = b.plan(spark, series(hc_override=[60.0, None, None, None], terminations=[2.0, 2.0, 2.0, 0.0],
                             hires=[0.0, 4.0, 4.0, 0.0]))
    rolled = cap.roll_headcount(cap.plan_spine(p, AS_OF, back=1, ahead=3)).collect()
    assert by_week(rolled, "hc") == [60, 58, 60, 62]


def test_working_headcount_and_ladder(spark):
    p = b.plan(spark, series(weeks=1, hc_override=127.0, absenteeism=0.1496, leave=2.0, labor_share=2.0, pph=1.0)
               + series(activity="ecomm", weeks=1, hc_override=103.4496, absenteeism=0.0, pph=12.0))
    working = cap.working_headcount(cap.roll_headcount(cap.plan_spine(p, AS_OF, back=1, ahead=0)))
    got = {r["activity"]: r["working_hc"] for r in working.collect()}
    assert got["shipping"] == approx(108.0008)
    ladder = cap.capacity_ladder(working).where(F.col("activity") == "ecomm").orderBy("hours").collect()
    assert [r["capacity"] for r in ladder] == [49655, 55862, approx(62069.76), approx(68276.736)]


def test_capacity_gap_in_pieces_and_people(spark):
    p = b.plan(spark, series(weeks=1, hc_override=51.2, absenteeism=0.0, pph=20.5, forecast=36964.0))
    gap = cap.capacity_frame(p, AS_OF).where((F.col("hours") == 40) & (F.col("week") == AS_OF)).first()
    assert gap["capacity"] == 41984
    assert gap["gap_pcs"] == approx(5020)
    assert gap["gap_people"] == approx(6.1220, abs=1e-4)


def test_invoice_potential_uses_price_two_weeks_earlier(spark):
    p = b.plan(spark, series(weeks=1, hc_override=1499.15, absenteeism=0.0, pph=1.0))
    inv = facts.invoicing_fact(b.invoices(spark, [
        {"invoice_no": 1, "invoice_date": dt.datetime(2026, 3, 5, 10), "fiscal_week": week(-2), "warehouse": "ADV",
         "other_total_invoice": 24057.0, "other_qty_shipped": 100.0}]), sites=["ADV"])
    row = cap.invoice_potential(p, inv, AS_OF).where((F.col("hours") == 40) & (F.col("week") == AS_OF)).first()
    assert row["capacity"] == 59966
    assert row["asp"] == approx(240.57)
    assert row["invoice_potential"] == approx(14426020.62)


def test_flow_totals_weight_pph_by_hours(spark):
    p = b.plan(spark, series(activity="cg_receiving", weeks=1, hc_override=2048 / 40, absenteeism=0.0, pph=20.5)
               + series(activity="uph_receiving", weeks=1, hc_override=802.424 / 40, absenteeism=0.0, pph=13.59))
    row = cap.flow_totals(p, AS_OF).where((F.col("flow") == "inbound") & (F.col("week") == AS_OF)).first()
    assert row["pph"] == approx(18.5548, abs=1e-4)
    assert row["capacity"] == 52888


def test_staffing_outlook(spark):
    gaps = [5020, -7923, 9432, -21639]
    forecasts = [0.0] + [41984.0 - g for g in gaps]
    p = b.plan(spark, series(weeks=5, hc_override=[60.0, None, None, None, None], leave=8.8, absenteeism=0.0,
                             pph=20.5, terminations=0.0, hires=0.0, forecast=forecasts))
    out = cap.staffing_outlook(p, AS_OF).where((F.col("bucket") == "1-4") & F.col("activity").isNotNull()).first()
    assert out["shortage"] == approx(4.6067, abs=1e-4)
    assert out["opening_hc"] == 60
    assert out["staffed_share"] == approx(0.9287, abs=1e-4)


def test_haircut_outlook(spark):
    working = [1509.775] * 7 + [1509.8]
    p = b.plan(spark, series(weeks=9, hc_override=[0.0] + working, absenteeism=0.0, pph=1.0,
                             forecast=[0.0] + [64210.0] * 8))
    row = (cap.haircut_outlook(p, AS_OF).where((F.col("period") == "next") & (F.col("level") == "40")).first())
    assert row["capacity"] == approx(60391.125)
    assert row["gap"] == approx(-3818.875)
    assert row["gap_cut"] == approx(2602.125)


def test_forward_average_and_week_over_week(spark):
    values = [51987.0, 59278.0, 59510.0, 61354.0, 64178.0]
    d = spark.createDataFrame([("s", "a", week(i), v) for i, v in enumerate(values)],
                              "site string, activity string, week date, forecast double")
    out = sorted(week_over_week(forward_average(d, ["site", "activity"], "forecast"), ["site", "activity"],
                                "forecast").collect(), key=lambda r: r["week"])
    assert [r["fwd_avg"] for r in out[-3:]] == [approx(61680.667, abs=1e-3), approx(62766), approx(64178)]
    assert out[0]["wow"] is None
    assert out[1]["wow"] == approx(0.1402, abs=1e-4)


def test_cumulative_average_with_opening(spark):
    d = spark.createDataFrame([("s", week(i), 0.0) for i in range(3)], "site string, week date, units double")
    got = by_week(cumulative_average(d, ["site"], "units", 2183.0, "avg").collect(), "avg")
    assert got == [approx(2183), approx(1091.5), approx(727.667, abs=1e-3)]


def test_site_headcount_review_need(spark):
    rows = [(248.0, 4.0, 6.0, 5.0), (249.0, 8.0, 12.0, 3.0), (253.0, 7.0, 14.0, 0.0)]
    p = b.plan(spark, [{"site": "ADV", "activity": "shipping", "week": week(i + 1), "hc_override": hc,
                        "terminations": t, "hires": h, "leave": lv} for i, (hc, t, h, lv) in enumerate(rows)]
               + [{"site": "ADV", "activity": "shipping", "week": week(0), "hc_override": 1.0}])
    review = rec.site_headcount_review(p, AS_OF).collect()
    weekly = sorted(review, key=lambda r: r["week"])[:3]
    assert [r["final_hc"] for r in weekly] == [245, 250, 260]
    assert [r["need"] for r in weekly[:2]] == [-5, -15]


def test_hiring_horizon(spark):
    p = b.plan(spark, [{"site": "ADV", "activity": "shipping", "week": week(0), "hc_override": 248.0},
                       {"site": "ADV", "activity": "shipping", "week": week(8), "hc_override": 261.0}])
    ev = b.events(spark, [{"employee": 1000 + i, "event_date": AS_OF - dt.timedelta(days=i % 80), "site": "ADV",
                           "kind": "term"} for i in range(124)])
    row = rec.hiring_horizon(p, ev, AS_OF).where(F.col("weeks") == 8).first()
    assert (row["net"], row["terms_13"]) == (13, 124)
    assert row["backfill"] == approx(76.308, abs=1e-3)
    assert row["total"] == approx(89.308, abs=1e-3)
    assert row["pace"] == approx(11.163, abs=1e-3)


def test_reconcile_ratios(spark):
    rows = b.labor(spark, [{"week": AS_OF, "site": "ADV", "department": "d", "activity": "shipping",
                            "headcount": 291}])
    ev = b.events(spark, [{"employee": i, "event_date": dt.date(2025, 1, 1), "site": "ADV", "kind": "hire"}
                          for i in range(297)])
    p = b.plan(spark, [{"site": "ADV", "activity": "shipping", "week": dt.date(2026, 2, 14), "hc_override": 293.0}])
    out = rec.reconcile_headcount(facts.labor_rows(rows), ev, p, AS_OF).where(F.col("week") == AS_OF).first()
    assert (out["payroll_hc"], out["hr_hc"], out["plan_hc"]) == (291, 297, 293)
    assert out["payroll_vs_hr"] == approx(-0.0202, abs=1e-4)
    assert out["payroll_vs_plan"] == approx(-0.0068, abs=1e-4)


def test_ot_status_order_of_rules(spark):
    cases = {"shipping": (0.0871, 0.0815), "ecomm": (0.0960, 0.1042), "transfer_out": (0.0229, 0.01)}
    rows = b.labor(spark, [{"week": AS_OF, "site": "ADV", "department": "d", "activity": a,
                            "hours_regular": 10000 * (1 - r), "hours_ot": 10000 * r} for a, (r, _) in cases.items()])
    goals = b.targets(spark, [{"activity": a, "ot_goal": g} for a, (_, g) in cases.items()])
    out = {r["name"]: r["status"] for r in ot.ot_status(facts.labor_rows(rows), goals, AS_OF).collect()
           if r["dimension"] == "activity"}
    assert out == {"shipping": "HIGH", "ecomm": "MEDIUM", "transfer_out": "NORMAL"}


def test_blend_accuracy(spark):
    f = spark.createDataFrame([("1", "CG", 3, AS_OF, 1.0), ("1", "UPH", 3, AS_OF, 0.8551)],
                              "site string, category string, lead int, forecast_week date, factor double")
    assert fc.blend_accuracy(f).first()["blended"] == approx(0.9435, abs=1e-4)


def test_inventory_projection_and_utilization(spark):
    s = b.space(spark, [{"site": "ADV", "category": "CG", "week": AS_OF, "measured_start": 281353.0,
                         "billable": 38929.0, "ecomm": 8292.0, "transfer_out": 2783.0, "inbound": 62518.0,
                         "capacity": 460072.0, "max_capacity": 500000.0}])
    assert fc.project_inventory(s).first()["end_stock"] == 293867
    util = fc.space_utilization(s).where(F.col("category") == "CG").first()
    assert util["utilization"] == approx(0.6387, abs=1e-4)


def test_calendar_labels(spark):
    d = spark.createDataFrame([(dt.date(2026, 2, 28), dt.date(2026, 4, 4))], "a date, b date")
    row = d.select(fiscal_month("a").alias("fiscal"), period_label("a").alias("label"),
                   week_number("b").alias("wk")).first()
    assert (row["fiscal"], row["label"], row["wk"]) == ("MAR", "FEB", 14)


def _drivers(spark, rows):
    return spark.createDataFrame(rows, "site string, week date, activity string, ob double, ib double, "
                                       "ecomm_mix double, uph_mix double, pph double, current_hc long")


def test_allocation_and_required_headcount(spark):
    d = _drivers(spark, [("1", AS_OF, "shipping", 60000.0, None, 0.2, 0.0, 12.0, 50),
                         ("1", AS_OF, "ecomm", 60000.0, None, 0.2, 0.0, 0.0, 50)])
    vols = {r["activity"]: r["volume"] for r in st.allocate_volume(d, 0.05).collect()}
    assert vols == {"shipping": approx(50400), "ecomm": approx(12600)}
    need = st.required_headcount(d, 40, 0.05).first()["required_hc"]
    assert need == approx(105 + 21)


def test_gap_terminations_and_recruiting_need(spark):
    d = _drivers(spark, [("1", AS_OF, "shipping", 40000.0, None, 0.0, 0.0, 10.0, 100)])
    gap = st.headcount_gap(d)
    assert gap.first()["hc_gap"] == approx(0.0)
    d = _drivers(spark, [("1", AS_OF, "shipping", 42000.0, None, 0.0, 0.0, 10.0, 100)])
    labor_rows = facts.labor_rows(b.labor(spark, [{"week": AS_OF, "site": "1", "department": "d",
                                                   "activity": "shipping", "headcount": 100}]))
    need = st.recruiting_need(st.headcount_gap(d), st.forecast_terminations(labor_rows)).first()
    assert (need["hc_gap"], need["forecast_terms"], need["recruiting_need"]) == (approx(5), 3, approx(8))


def test_transfer_has_no_requirement(spark):
    d = _drivers(spark, [("1", AS_OF, "transfer_out", 1000.0, 1000.0, 0.0, 0.0, 10.0, 10)])
    row = st.headcount_gap(d).first()
    assert row["required_hc"] is None and row["hc_gap"] == -10


def test_site_summary_on_capacity_basis(spark):
    p = b.plan(spark, series(weeks=1, hc_override=51.2, absenteeism=0.0, pph=20.5, forecast=36964.0)
               + series(activity="ecomm", weeks=1, hc_override=10.0, absenteeism=0.0, pph=10.0, forecast=100.0))
    row = cap.site_summary(p, AS_OF, basis=40).where(F.col("week") == AS_OF).first()
    assert (row["shipping"], row["ecomm"], row["shipping_total"]) == (41984, 4000, 45984)
    row = cap.site_summary(p, AS_OF).where(F.col("week") == AS_OF).first()
    assert (row["shipping"], row["shipping_total"], row["hc"]) == (36964, 37064, approx(61.2))


def test_capacity_scenarios_sum_flows_then_adjust_forecast(spark):
    p = b.plan(spark, series(activity="shipping", weeks=1, hc_override=50.0, absenteeism=0.0, pph=20.0,
                             forecast=30000.0)
               + series(activity="ecomm", weeks=1, hc_override=10.0, absenteeism=0.0, pph=10.0, forecast=5000.0)
               + series(activity="transfer_out", weeks=1, hc_override=5.0, absenteeism=0.0, pph=0.0,
                        forecast=100.0))
    rows = cap.capacity_scenarios(p, AS_OF).where(F.col("week") == AS_OF).collect()
    outbound = {(r["hours"], r["adj_pct"]): r for r in rows if r["flow"] == "outbound"}
    assert len(outbound) == 36
    up = outbound[(40, 20)]
    assert up["capacity"] == 44000 and up["forecast"] == 35000
    assert up["adj_forecast"] == approx(42000)
    assert up["gap_pcs"] == approx(2000)
    assert up["gap_people"] == approx(2000 / (44000 / 2400 * 40))
    assert outbound[(40, -20)]["gap_pcs"] == approx(16000)
    transfer = [r for r in rows if r["flow"] == "transfer"]
    assert len(transfer) == 36 and all(r["gap_people"] is None for r in transfer)


def test_ot_cost_by_department_shares(spark):
    base = {"site": "A", "department": "d1", "activity": "shipping", "hours_regular": 0.0, "hours_ot": 0.0}
    raw = b.labor(spark, [
        {**base, "week": week(0), "hours_regular": 90.0, "hours_ot": 10.0, "pay_ot": 300.0, "pay_total": 2000.0},
        {**base, "week": week(-1), "hours_regular": 40.0, "pay_ot": None, "pay_total": 800.0},
        {**base, "week": week(-20), "hours_ot": 999.0, "pay_ot": 999.0, "pay_total": 999.0},
        {**base, "department": "d2", "week": week(0), "hours_regular": 100.0, "hours_ot": 20.0, "pay_ot": 600.0,
         "pay_total": 3000.0},
        {**base, "site": "B", "week": week(0), "hours_regular": 50.0, "pay_ot": 0.0, "pay_total": 1000.0},
    ])
    rows = {(r["site"], r["department"]): r for r in ot.ot_cost_by_department(facts.labor_rows(raw), AS_OF).collect()}
    a1 = rows[("A", "d1")]
    assert a1["ot_hours"] == 10 and a1["total_hours"] == 140 and a1["ot_cost"] == 300 and a1["total_pay"] == 2800
    assert a1["ot_rate"] == approx(10 / 140) and a1["ot_pay_share"] == approx(300 / 2800)
    assert a1["site_cost_share"] == approx(1 / 3)
    assert rows[("A", "d2")]["site_cost_share"] == approx(2 / 3)
    assert rows[("B", "d1")]["ot_rate"] == 0.0 and rows[("B", "d1")]["site_cost_share"] is None


def _volume_facts(spark, ob_rows, ib_rows, inv_rows):
    demand = spark.createDataFrame(ob_rows, "site string, week date, qty double")
    receipts = spark.createDataFrame(ib_rows, "site string, week date, po_pcs double, production_pcs double, "
                                              "transfer_in_pcs double")
    invoicing = spark.createDataFrame(inv_rows, "site string, week date, billable_units double, ecomm_units double")
    return demand, receipts, invoicing


def test_shared_inbound_mix_allocates_the_whole_inbound_volume(spark):
    base = {"site": "1", "week": week(0), "department": "d", "hours_regular": 10.0}
    rows = facts.labor_rows(b.labor(spark, [
        {**base, "activity": "cg_receiving", "units_gross": 100, "units_uph": 10, "headcount": 2},
        {**base, "activity": "uph_receiving", "units_gross": 50, "units_uph": 40, "headcount": 1}]))
    demand, receipts, invoicing = _volume_facts(spark, [], [("1", week(0), 1000.0, None, None)], [])
    own = {r["activity"]: r["volume"] for r in st.allocate_volume(
        st.activity_drivers(rows, demand, receipts, invoicing)).collect()}
    assert own == {"cg_receiving": approx(900.0), "uph_receiving": approx(800.0)}
    shared = {r["activity"]: r["volume"] for r in st.allocate_volume(
        st.activity_drivers(rows, demand, receipts, invoicing, mix_scope="shared")).collect()}
    assert shared == {"cg_receiving": approx(2000 / 3), "uph_receiving": approx(1000 / 3)}


def test_history_rates_cover_planned_weeks(spark):
    base = {"site": "1", "activity": "shipping", "department": "d", "hours_regular": 10.0, "units_gross": 100}
    rows = facts.labor_rows(b.labor(spark, [
        {**base, "week": week(-1), "pph": 10.0, "headcount": 5},
        {**base, "week": week(0), "pph": 20.0, "headcount": 6}]))
    demand, receipts, invoicing = _volume_facts(spark, [("1", week(2), 800.0)], [],
                                                [("1", week(-1), 75.0, 25.0)])
    weekly = st.activity_drivers(rows, demand, receipts, invoicing)
    assert weekly.where(F.col("week") == week(2)).count() == 0
    history = st.activity_drivers(rows, demand, receipts, invoicing, rates="history")
    ahead = history.where(F.col("week") == week(2)).collect()
    assert len(ahead) == 1
    assert ahead[0]["pph"] == approx(15.0) and ahead[0]["current_hc"] == 6 and ahead[0]["ecomm_mix"] == approx(0.25)
    need = st.required_headcount(history).where(F.col("week") == week(2)).first()
    assert need["required_hc"] == approx(600 / (15 * 40))
    assert sorted(r["week"] for r in history.collect()) == [week(-1), week(0), week(2)]
