"""Recurrences against a plain loop, on random series with restarts, gaps and nulls."""

import pytest
from hypothesis import given, settings
from hypothesis import strategies as hs

from wareplan.plans import capacity as cap
from wareplan.plans import forecast as fc
from wareplan.plans import measures as m

from . import builders as b
from .builders import AS_OF, week


def optional(strategy):
    return hs.one_of(hs.none(), strategy)


WEEK = hs.tuples(hs.booleans(), optional(hs.floats(0, 500)), optional(hs.floats(0, 20)), optional(hs.floats(0, 20)))


@settings(max_examples=8, deadline=None)
@given(hs.lists(WEEK, min_size=1, max_size=10))
def test_roll_forward_matches_a_loop(spark, weeks):
    rows = [{"site": "S", "activity": "shipping", "week": week(i), "hc_override": o, "terminations": t, "hires": h}
            for i, (present, o, t, h) in enumerate(weeks) if present or i == 0]
    present = {r["week"]: r for r in rows}
    got = {r["week"]: r["hc"] for r in
           cap.roll_headcount(cap.plan_spine(b.plan(spark, rows), AS_OF, back=1, ahead=len(weeks) - 1)).collect()}
    hc = None
    for i in range(len(weeks)):
        r = present.get(week(i), {})
        if r.get("hc_override") is not None:
            hc = r["hc_override"]
        assert got[week(i)] == (pytest.approx(hc) if hc is not None else None)
        if hc is not None:
            hc = hc - (r.get("terminations") or 0) + (r.get("hires") or 0)


FLOW = hs.tuples(optional(hs.floats(0, 1e5)), *[optional(hs.floats(0, 1e4)) for _ in range(6)])


@settings(max_examples=8, deadline=None)
@given(hs.lists(FLOW, min_size=1, max_size=8))
def test_stock_projection_balances(spark, flows):
    names = ["billable", "ecomm", "inbound", "cg_lc", "uph_lc", "transfer_out"]
    rows = [{"site": "S", "category": "CG", "week": week(i), "measured_start": f[0],
             **dict(zip(names, f[1:]))} for i, f in enumerate(flows)]
    got = {r["week"]: (r["start_stock"], r["end_stock"]) for r in fc.project_inventory(b.space(spark, rows)).collect()}
    end = None
    for i, f in enumerate(flows):
        start = f[0] if f[0] is not None else end
        bill, ecomm, inbound, cg, uph, out = [v or 0 for v in f[1:]]
        end = None if start is None else start - bill - ecomm + inbound + cg + uph - out
        s, e = got[week(i)]
        assert (s is None, e is None) == (start is None, end is None)
        if start is not None:
            assert s == pytest.approx(start) and e == pytest.approx(end)


def test_inbound_offset_shifts_weeks(spark):
    from wareplan.plans.facts import receipts_fact
    rec = receipts_fact(b.receipts(spark, [
        {"site": "1", "week": week(1), "item": "i", "item_class": "Z1", "division": "d", "po_pcs": 50.0}]))
    demand = spark.createDataFrame([("1", week(0), "UPH", 100, 0)],
                                   "site string, week date, division string, qty long, value long")
    same = {r["week"]: r["ratio"] for r in m.flow_ratio(demand, rec, 0).collect()}
    shifted = {r["week"]: r["ratio"] for r in m.flow_ratio(demand, rec, 1).collect()}
    assert same[week(0)] is None and shifted[week(0)] == pytest.approx(2.0)


PLAN_ROW = hs.tuples(hs.sampled_from(["a", "b", "c", "d"]), hs.sampled_from(["1", " 1", "15"]),
                     hs.integers(0, 2), optional(hs.decimals(-500, 5000, places=2, allow_nan=False)))
PRICE_ROW = hs.tuples(hs.sampled_from(["a", "b", "c"]), optional(hs.decimals(0, 300, places=3, allow_nan=False)))


@settings(max_examples=8, deadline=None)
@given(hs.lists(PLAN_ROW, min_size=1, max_size=25), hs.lists(PRICE_ROW, max_size=5))
def test_priced_totals_match_exact_arithmetic_on_both_join_paths(spark, plan_rows, price_rows):
    from decimal import Decimal

    from wareplan.plans.facts import plan_scope, priced_totals
    sellable = {"a": "UPH", "b": "DOM_CG", "d": "UPH"}  # item c is not sellable
    items = b.items(spark, [{"item": i, "sellable": "Y" if i in sellable else "N",
                             "division": sellable.get(i, "UPH")} for i in "abcd"])
    prices = b.prices(spark, [{"item": i, "price": float(p) if p is not None else None, "currency": "USD"}
                              for i, p in price_rows])
    plan = b.supply(spark, [{"snapshot": None, "item": i, "site": s, "week": week(w),
                             "qty": float(q) if q is not None else None} for i, s, w, q in plan_rows])
    rows = plan_scope(plan, AS_OF)
    expected = {}
    for i, s, w, q in plan_rows:
        if i not in sellable:
            continue
        key = (s.strip(), week(w), sellable[i])
        qty, value = expected.get(key, (None, None))
        matches = [Decimal(str(float(p))) if p is not None else None for pi, p in price_rows if pi == i] or [None]
        for p in matches:
            if q is not None:
                qty = (qty or 0) + Decimal(str(float(q)))
                if p is not None:
                    value = (value or 0) + Decimal(str(float(q))) * p
        expected[key] = (qty, value)
    for broadcast in (True, False):
        got = {(r["site"], r["week"], r["division"]): (r["qty"], r["value"])
               for r in priced_totals(rows, items, prices, ["site", "week"], broadcast=broadcast).collect()}
        assert got == expected
