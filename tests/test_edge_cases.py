"""Odd rows: padded and null keys, late and repeated rows, missing prices, boundary rates."""

import datetime as dt
import os

import pytest
from hypothesis import given, settings
from hypothesis import strategies as hs
from pyspark.sql import functions as F

from wareplan.functions.columns import (format_metric, parse_rate, safe_divide, week_ending, week_number)
from wareplan.operators.joins import enrich_items, latest_snapshot
from wareplan.plans import facts
from wareplan.plans import overtime as ot
from wareplan.plans import staffing as st
from wareplan.plans.forecast import channel_split

from . import builders as b
from .builders import AS_OF, week

T0, T1 = dt.datetime(2026, 3, 9, 2, 15), dt.datetime(2026, 3, 16, 2, 15)


def test_latest_snapshot_is_table_wide_and_ignores_null_stamps(spark):
    plan = b.supply(spark, [
        {"snapshot": T1, "item": "a", "site": "1", "week": week(1), "qty": 5.0},
        {"snapshot": T1, "item": "a", "site": "1", "week": week(1), "qty": 5.0},  # exact repeat stays
        {"snapshot": T0, "item": "b", "site": "1", "week": week(1), "qty": 7.0},  # only in an older load
        {"snapshot": None, "item": "c", "site": "1", "week": week(1), "qty": 9.0},
    ])
    rows = latest_snapshot(plan).collect()
    assert sorted(r["item"] for r in rows) == ["a", "a"]


def test_enrich_items_prices_and_sellable(spark):
    plan = b.supply(spark, [{"snapshot": T1, "item": i, "site": "1", "week": week(1), "qty": 2.0}
                            for i in ["two_prices", "no_price", "unknown", "not_sellable", "lower_y"]])
    master = b.items(spark, [{"item": "two_prices", "sellable": "Y", "division": "UPH"},
                             {"item": "no_price", "sellable": "Y", "division": "DOM_CG"},
                             {"item": "not_sellable", "sellable": "N", "division": "UPH"},
                             {"item": "lower_y", "sellable": "y", "division": "UPH"}])
    price = b.prices(spark, [{"item": "two_prices", "price": 10.0, "currency": "USD"},
                             {"item": "two_prices", "price": 12.0, "currency": "USD"}])
    for broadcast_rows in (100, 0):  # a broadcast lookup, then the salted shuffle join
        rows = enrich_items(plan, master, price, broadcast_rows=broadcast_rows).collect()
        got = sorted((r["item"], r["price"], r["value"]) for r in rows if r["price"] is not None)
        assert got == [("two_prices", 10.0, 20.0), ("two_prices", 12.0, 24.0)]
        assert [(r["item"], r["value"]) for r in rows if r["price"] is None] == [("no_price", None)]
        assert sorted(rows[0].asDict()) == sorted(["item", "snapshot", "site", "week", "qty", "division", "price",
                                                   "value"])


def test_demand_fact_equals_row_level_join(spark):
    rows = []
    for i in range(60):
        rows.append({"snapshot": T1 if i % 5 else T0, "item": f"i{i % 7}", "site": [" 17", "1", "C", None, "42 "][i % 5],
                     "week": week(i % 30), "qty": None if i % 11 == 0 else float(i - 20)})
    plan = b.supply(spark, rows)
    master = b.items(spark, [{"item": f"i{k}", "sellable": "Y" if k != 3 else "N",
                              "division": ["UPH", "DOM_CG"][k % 2]} for k in range(6)])
    price = b.prices(spark, [{"item": "i1", "price": 1.25, "currency": "USD"},
                             {"item": "i1", "price": 2.5, "currency": "USD"},
                             {"item": "i2", "price": None, "currency": "USD"},
                             {"item": "i4", "price": 3.3, "currency": "USD"}])
    got = {(r["site"], r["week"], r["division"]): (r["qty"], r["value"])
           for r in facts.demand_fact(plan, master, price).collect()}
    # Brute force over plain Python rows.
    latest = max(r["snapshot"] for r in rows if r["snapshot"])
    horizon = dt.date(2026, 9, 21)
    sums = {}
    for r in rows:
        site = r["site"].strip() if r["site"] else None
        if r["snapshot"] != latest or site not in {"1", "15", "17", "28", "5", "ECR", "42", "335"} \
                or r["week"] > horizon:
            continue
        k = int(r["item"][1:])
        if k > 5 or k == 3:
            continue
        plist = [p for p in [("i1", 1.25), ("i1", 2.5), ("i2", None), ("i4", 3.3)] if p[0] == r["item"]] or [(None, None)]
        for _, p in plist:
            key = (site, r["week"], ["UPH", "DOM_CG"][k % 2])
            q, v = sums.get(key, (None, None))
            if r["qty"] is not None:
                q = (q or 0) + r["qty"]
                if p is not None:
                    v = (v or 0) + r["qty"] * p
            sums[key] = (q, v)
    expected = {k: (None if q is None else round(q), None if v is None else int(round(v)))
                for k, (q, v) in sums.items()}
    assert got == expected


def test_labor_fact_trims_keys_and_guards_ratios(spark):
    raw = b.labor(spark, [
        {"week": week(-1), "site": "17 ", "department": "d", "activity": "shipping ", "hours_regular": 40.0,
         "hours_ot": None, "units_gross": 0, "units_uph": 5},
        {"week": week(-1), "site": None, "department": "d", "activity": "shipping", "hours_regular": 1.0},
        {"week": week(-1), "site": "17", "department": "d", "activity": "yard", "hours_regular": 1.0},
        {"week": week(1), "site": "17", "department": "d", "activity": "ecomm", "hours_regular": 1.0},
    ])
    rows = facts.labor_fact(raw).collect()
    assert len(rows) == 1
    r = rows[0]
    assert (r["site"], r["activity"], r["hours_total"]) == ("17", "shipping", 40.0)
    assert r["ot_share"] is None and r["uph_share"] == 0.0 and r["asp_no_freight"] == 0.0


def test_invoicing_fact_sums_credit_notes_and_drops_time_of_day(spark):
    raw = b.invoices(spark, [
        {"invoice_no": 1, "invoice_date": dt.datetime(2026, 3, 20, 9), "fiscal_week": AS_OF, "warehouse": "17 ",
         "other_total_invoice": 100.0, "other_qty_shipped": 2.0},
        {"invoice_no": 2, "invoice_date": dt.datetime(2026, 3, 20, 17), "fiscal_week": AS_OF, "warehouse": " 17",
         "other_total_invoice": -40.0, "other_qty_shipped": -1.0},
        {"invoice_no": 3, "invoice_date": dt.datetime(2019, 12, 30, 8), "fiscal_week": dt.date(2020, 1, 4),
         "warehouse": "17", "express_total_invoice": 5.0},
        {"invoice_no": 4, "invoice_date": dt.datetime(2019, 12, 20, 8), "fiscal_week": dt.date(2019, 12, 21),
         "warehouse": "17", "express_total_invoice": 5.0},
    ])
    rows = {r["invoice_date"]: r for r in facts.invoicing_fact(raw).collect()}
    assert len(rows) == 2
    today = rows[dt.date(2026, 3, 20)]
    assert (today["billable_amount"], today["billable_units"], today["ecomm_units"]) == (60.0, 1.0, None)


def test_week_number_differs_from_iso_at_new_year(spark):
    d = spark.createDataFrame([(dt.date(2027, 1, 2),), (dt.date(2026, 12, 31),), (dt.date(2026, 3, 22),)], "d date")
    rows = d.select(week_number("d").alias("w"), F.weekofyear("d").alias("iso"),
                    week_ending("d").alias("sat")).collect()
    assert (rows[0]["w"], rows[0]["iso"]) == (1, 53)
    assert rows[1]["w"] == 53
    assert rows[2]["sat"] == dt.date(2026, 3, 28)


def test_ot_alert_boundary_and_null_rate(spark):
    raw = b.labor(spark, [
        {"week": AS_OF, "site": "1", "department": "d", "activity": "shipping", "hours_regular": 95.0,
         "hours_ot": 5.0},
        {"week": AS_OF, "site": "2", "department": "d", "activity": "shipping", "hours_regular": 95.0},
        {"week": AS_OF, "site": "3", "department": "d", "activity": "shipping", "hours_regular": 90.0,
         "hours_ot": 10.0},
    ])
    out = {r["site"]: (r["high"], r["label"]) for r in ot.ot_alert(facts.labor_rows(raw)).collect()}
    assert out["1"] == (False, "✅ OT Normal (5.0%)")
    assert out["2"] == (False, "✅ OT Normal ()")
    assert out["3"] == (True, "🚨 High OT Risk (10.0%)")


def test_text_helpers(spark):
    d = spark.createDataFrame([(" 9.5% ", 1234.565, -1234.5), ("0.095", 0.125, None), ("", None, 0.0),
                               ("abc", 1e6, 2.0)], "rate string, x double, y double")
    rows = d.select(parse_rate("rate").alias("r"), format_metric("x", "thousands", 2).alias("t"),
                    format_metric("y", "thousands", 2).alias("n")).collect()
    assert [r["r"] for r in rows] == [pytest.approx(0.095), pytest.approx(0.095), None, None]
    assert [r["t"] for r in rows] == ["1,234.57", "0.13", None, "1,000,000.00"]
    assert rows[0]["n"] == "-1,234.50"


def test_safe_divide(spark):
    d = spark.createDataFrame([(1.0, 0.0), (None, 2.0), (3.0, None), (3.0, 2.0)], "a double, b double")
    got = [r[0] for r in d.select(safe_divide("a", "b", fallback=0.0)).collect()]
    assert got == [0.0, None, 0.0, 1.5]


@settings(max_examples=15, deadline=None)
@given(hs.lists(hs.tuples(hs.integers(0, 3), hs.floats(0, 1000, allow_nan=False),
                          hs.floats(0, 1000, allow_nan=False)), min_size=1, max_size=12))
def test_channel_shares_add_to_one(spark, rows):
    inv = spark.createDataFrame([("1", week(w), bu, eu, bu * 2, eu * 3) for w, bu, eu in rows],
                                "site string, week date, billable_units double, ecomm_units double, "
                                "billable_amount double, ecomm_amount double")
    for r in channel_split(inv).collect():
        if r["billable_share"] is not None:
            assert r["billable_share"] + r["ecomm_share"] == pytest.approx(1.0)


def test_required_headcount_falls_as_hours_rise(spark):
    d = spark.createDataFrame([("1", AS_OF, a, 5000.0, 3000.0, 0.3, 0.4, p, 10)
                               for a, p in [("shipping", 12.0), ("ecomm", 0.0), ("cg_receiving", 8.0)]],
                              "site string, week date, activity string, ob double, ib double, "
                              "ecomm_mix double, uph_mix double, pph double, current_hc long")
    got = {(r["hours"], r["adj_pct"]): r["required_hc"] for r in st.headcount_scenarios(d).collect()}
    assert len(got) == 36
    for adj in range(-20, 25, 5):
        series = [got[(h, adj)] for h in (40, 45, 50, 55)]
        assert series == sorted(series, reverse=True)
    assert got[(40, 10)] == pytest.approx(got[(40, 0)] * 1.1)


def test_repartitioning_changes_nothing(spark, data_dir):
    from wareplan.jobs.inputs import Inputs
    i = Inputs(spark, f"{data_dir}/sf0.001")
    base = sorted(st.headcount_gap(i.drivers).collect())
    shuffled = st.activity_drivers(i.labor_rows.repartition(7, "week"), i.demand_fact, i.receipts_fact,
                                   i.invoicing_fact.repartition(3))
    assert sorted(st.headcount_gap(shuffled).collect()) == base


def test_conform_and_blank_rows(spark):
    from pyspark.sql import types as T

    from wareplan.operators.filters import conform, drop_blank_rows, filter_period, filter_relative
    raw = spark.createDataFrame([("17", "12.5", "x"), (None, "bad", "y"), (None, None, None)],
                                "Warehouse string, Qty string, extra string")
    schema = T.StructType([T.StructField("site", T.StringType()), T.StructField("qty", T.DoubleType()),
                           T.StructField("week", T.DateType())])
    out = conform(raw, schema, {"Warehouse": "site", "Qty": "qty"})
    assert out.columns == ["site", "qty", "week"]
    assert [tuple(r) for r in out.collect()] == [("17", 12.5, None), (None, None, None), (None, None, None)]
    assert drop_blank_rows(out, ["site", "qty"]).count() == 1
    d = spark.createDataFrame([(week(i),) for i in range(-3, 30)], "week date")
    assert filter_period(d, "week", start=week(0), end=week(2)).count() == 2
    assert filter_relative(d, "week", AS_OF, months_ahead=6).count() == 3 + 27


def test_fiscal_months_follow_four_four_five(spark):
    from wareplan.operators.calendar import fiscal_calendar
    rows = fiscal_calendar(spark, years=1).groupBy("fiscal_month").count().collect()
    days = {r["fiscal_month"]: r["count"] for r in rows}
    assert [days[m] for m in ["JAN", "FEB", "MAR", "APR", "MAY", "JUN"]] == [28, 28, 35, 28, 28, 35]
    assert sum(days.values()) == 364


def test_sources_round_trip(spark):
    import tempfile

    from wareplan.sources.tables import read_source, write_and_reload, write_table
    folder = tempfile.mkdtemp(prefix="tables-")
    d = spark.createDataFrame([("17", week(0), 1.5), ("1", week(1), None)], "site string, week date, qty double")
    back = write_and_reload(spark, d, f"{folder}/facts", partition_by=["site"])
    assert back.columns == d.columns and sorted(back.collect()) == sorted(d.collect())
    write_table(d, f"{folder}/csv", fmt="csv", options={"header": "true"})
    got = read_source(spark, f"{folder}/csv", fmt="csv", options={"header": "true"})
    assert sorted(r["site"] for r in got.collect()) == ["1", "17"]


def test_fulfillment_factor_history_brute_force(spark):
    from collections import defaultdict

    from wareplan.plans.forecast import fulfillment_factor_history
    loads = [dt.datetime(2026, 3, 2, 2), dt.datetime(2026, 3, 9, 2), None]
    plan_rows = []
    for k in range(40):
        plan_rows.append({"snapshot": loads[k % 3], "item": f"i{k % 5}", "site": [" 17", "1"][k % 2],
                          "week": week(-(k % 4)), "qty": float(k % 7) if k % 9 else None})
    items = b.items(spark, [{"item": f"i{k}", "division": ["UPH", "DOM_CG", "IMP_BED", "MISC", "IMP_UPH"][k]}
                            for k in range(5)])
    labor_rows = [{"week": week(-w), "site": s, "department": "d", "activity": a, "units_uph": 10 * w + 1,
                   "units_impup": 2, "units_dom": 5 * w, "units_bed": None}
                  for w in range(4) for s in ["17", "1 "] for a in ["shipping", "ecomm ", "cg_receiving"]]
    got = {(r["site"], r["category"], r["lead"], r["forecast_week"], r["ship_week"]): (r["planned"], r["shipped"])
           for r in fulfillment_factor_history(b.supply(spark, plan_rows), items, b.labor(spark, labor_rows)).collect()}
    cat = {"UPH": "UPH", "IMP_UPH": "UPH", "DOM_CG": "CG", "IMP_BED": "CG"}
    planned = defaultdict(float)
    seen = set()
    for r in plan_rows:
        division = ["UPH", "DOM_CG", "IMP_BED", "MISC", "IMP_UPH"][int(r["item"][1:])]
        if r["snapshot"] is None or division not in cat:
            continue
        load_week = r["snapshot"].date() + dt.timedelta(days=(5 - r["snapshot"].weekday()) % 7)
        lead = (r["week"] - load_week).days // 7
        if 0 <= lead <= 26:
            key = (r["site"].strip(), cat[division], lead, load_week, r["week"])
            seen.add(key)
            planned[key] += r["qty"] or 0
    shipped = defaultdict(float)
    for r in labor_rows:
        if r["activity"].strip() in ("shipping", "ecomm"):
            shipped[(r["site"].strip(), "UPH", r["week"])] += r["units_uph"] + r["units_impup"]
            shipped[(r["site"].strip(), "CG", r["week"])] += r["units_dom"]
    expected = {k: (planned[k], shipped[(k[0], k[1], k[4])]) for k in seen if (k[0], k[1], k[4]) in shipped}
    assert set(got) == set(expected)
    for k, (p, s) in expected.items():
        assert got[k][1] == pytest.approx(s)
        assert (got[k][0] or 0) == pytest.approx(p)


def test_small_operators(spark):
    from wareplan.functions.columns import parse_number
    from wareplan.operators.calendar import scenario_grid
    from wareplan.operators.filters import filter_members
    from wareplan.operators.joins import activity_dimension
    grid = scenario_grid(spark).collect()
    assert len(grid) == 36 and {r["adj_pct"] for r in grid} == set(range(-20, 25, 5))
    assert sorted(r["adj"] for r in grid if r["hours"] == 40)[0] == pytest.approx(-0.2)
    flows = {r["activity"]: r["flow"] for r in activity_dimension(spark).collect()}
    assert len(flows) == 7 and flows["uph_line_clearing"] == "line_clearing"
    d = spark.createDataFrame([(" 17",), ("C",), (None,), ("1 ",)], "site string")
    assert sorted(r["site"] for r in filter_members(d, "site", keep=["17", "1", "C"], drop=["C"]).collect()) \
        == [" 17", "1 "]
    t = spark.createDataFrame([("12,345.60",), (" -7 ",), ("n/a",)], "s string")
    assert [r[0] for r in t.select(parse_number("s")).collect()] == [12345.6, -7.0, None]


def test_salted_join_equals_plain_join(spark):
    from wareplan.operators.joins import hot_keys, salted_join
    big = spark.createDataFrame([(("hot" if i % 2 else f"k{i % 13}"), i, i % 3) for i in range(400)] + [(None, 1, 1)],
                                "key string, v int, w int")
    small = spark.createDataFrame([("hot", "x"), ("hot", "y"), ("k1", "z"), ("k4", None), ("other", "q")],
                                  "key string, label string")
    for how in ("inner", "left"):
        plain = sorted((tuple(r) for r in big.join(small, "key", how).collect()), key=str)
        for rows_per_bucket in (1_000_000, 30, 1):  # 2 buckets, 7 buckets, capped at 8
            joined = salted_join(big, small, "key", how, buckets=8, share=0.1, rows_per_bucket=rows_per_bucket)
            assert sorted((tuple(r) for r in joined.collect()), key=str) == plain
    counts = {r["key"]: r["_buckets"] for r in hot_keys(big, "key", 0.1, rows_per_bucket=30, max_buckets=8).collect()}
    assert counts == {"hot": 7}


def test_command_line_lists_every_job():
    from wareplan.__main__ import jobs
    registry = jobs()
    assert len(registry) >= 95
    assert {"staffing_gap_slice", "capacity_plan_build", "hc_sheet_consolidation"} <= set(registry)


def test_jobs_read_stored_facts_when_configured(spark, data_dir):
    import tempfile

    from wareplan.jobs import measures as jm
    from wareplan.jobs.facts import store_facts
    base = f"{data_dir}/sf0.001"
    derived = sorted(jm.staffing_gap_slice(spark, base).collect())
    folder = store_facts(spark, base, tempfile.mkdtemp(prefix="facts-") + "/facts")
    spark.conf.set("wareplan.facts.dir", folder)
    try:
        plan = jm.headcount_gap(spark, base)._jdf.queryExecution().executedPlan().toString()
        assert "facts/demand" in plan and "supply_plan.parquet" not in plan
        assert sorted(jm.staffing_gap_slice(spark, base).collect()) == derived
    finally:
        spark.conf.unset("wareplan.facts.dir")


def test_capacity_scenarios_agree_with_flow_totals(spark, data_dir):
    from wareplan.jobs.inputs import Inputs
    from wareplan.plans import capacity as cap
    folder = f"{data_dir}/odd" if os.path.isdir(f"{data_dir}/odd") else f"{data_dir}/sf0.001"
    plan = Inputs(spark, folder).site_plan
    scen = cap.capacity_scenarios(plan, AS_OF)
    base = {(r["site"], r["flow"], r["week"]): (r["capacity"], r["forecast"])
            for r in scen.where((F.col("hours") == 40) & (F.col("adj_pct") == 0)).collect()}
    flows = {(r["site"], r["flow"], r["week"]): (r["capacity"], r["forecast"])
             for r in cap.flow_totals(plan, AS_OF).collect()}
    assert base.keys() == flows.keys()
    for key, (capacity, forecast) in flows.items():
        assert base[key] == (pytest.approx(capacity) if capacity is not None else None,
                             pytest.approx(forecast) if forecast is not None else None)
    # For a fixed series and hours level, a larger forecast adjustment never leaves more spare capacity.
    rows = scen.where(F.col("gap_pcs").isNotNull() & (F.col("forecast") >= 0)).collect()
    by_series = {}
    for r in rows:
        by_series.setdefault((r["site"], r["flow"], r["week"], r["hours"]), []).append((r["adj_pct"], r["gap_pcs"]))
    for gaps in by_series.values():
        ordered = [g for _, g in sorted(gaps)]
        assert all(a >= b - 1e-6 for a, b in zip(ordered, ordered[1:]))


def test_staffing_measures_group_by_any_keys(spark, data_dir):
    from wareplan.jobs.inputs import Inputs
    d = Inputs(spark, f"{data_dir}/sf0.001").drivers
    weekly = st.required_headcount(d).groupBy("site").agg(F.sum("required_hc").alias("required_hc"))
    per_site = {r["site"]: r["required_hc"] for r in st.required_headcount(d, by=["site"]).collect()}
    assert per_site == {r["site"]: pytest.approx(r["required_hc"]) for r in weekly.collect()}
    gap = st.headcount_gap(d, by=["site", "activity"])
    assert set(gap.columns) == {"site", "activity", "required_hc", "current_hc", "hc_gap"}
    scen = st.headcount_scenarios(d, by=["site", "week", "activity"])
    assert scen.count() == 36 * d.select("site", "week", "activity").distinct().count()
    need = st.recruiting_need(st.headcount_gap(d, by=["site"]), st.forecast_terminations(
        Inputs(spark, f"{data_dir}/sf0.001").labor_rows, by=["site"]), by=["site"])
    assert need.count() == len(per_site)


def test_volume_measures_group_by_division(spark, data_dir):
    from wareplan.jobs.inputs import Inputs
    from wareplan.plans import measures as ms
    i = Inputs(spark, f"{data_dir}/sf0.001")
    by_div = (ms.inbound_volume(i.receipts_fact, ["site", "division", "week"])
              .groupBy("site", "week").agg(F.sum("ib_volume_no_production").alias("v")))
    default = {(r["site"], r["week"]): r["ib_volume_no_production"]
               for r in ms.inbound_volume(i.receipts_fact).collect()}
    assert {(r["site"], r["week"]): r["v"] for r in by_div.collect()} == \
        {k: (pytest.approx(v) if v is not None else None) for k, v in default.items()}
    ratio = ms.flow_ratio(i.demand_fact, i.receipts_fact, by=["site", "division", "week"])
    assert set(ratio.columns) == {"site", "division", "week", "ob", "ib", "ratio"}
    with pytest.raises(ValueError):
        ms.flow_ratio(i.demand_fact, i.receipts_fact, by=["site"])
    alerts = ot.ot_alert(i.labor_rows, by=["site"])
    assert alerts.count() == i.labor_rows.select("site").distinct().count()


def test_all_load_jobs_agree_across_lookup_sizes(spark, data_dir):
    from wareplan.jobs.inputs import Inputs
    from wareplan.plans.forecast import fulfillment_factor_history, plan_revisions
    folder = f"{data_dir}/odd" if os.path.isdir(f"{data_dir}/odd") else f"{data_dir}/sf0.001"
    i = Inputs(spark, folder)
    plan, items, labor = i.raw("supply_plan"), i.raw("item_master"), i.raw("labor_rollups")

    for job in (lambda n: plan_revisions(plan, items, broadcast_rows=n),
                lambda n: fulfillment_factor_history(plan, items, labor, broadcast_rows=n)):
        small, large = job(10 ** 9).collect(), job(0).collect()
        key = lambda r: tuple(str(v) for v in r[:5])
        assert len(small) == len(large)
        for a, b in zip(sorted(small, key=key), sorted(large, key=key)):
            assert tuple(a[:5]) == tuple(b[:5])
            assert all(x == pytest.approx(y) for x, y in zip(a[5:], b[5:]) if x is not None or y is not None)


def test_session_keeps_a_chosen_shuffle_partition_count(spark):
    from wareplan.session import build_session
    before = spark.conf.get("spark.sql.shuffle.partitions")
    assert build_session("local[4]") is spark
    assert spark.conf.get("spark.sql.shuffle.partitions") == before
