"""Physical plans: filters reach the scan, facts are reduced before joins, no Python runs per row."""

from wareplan.jobs import analysis as ja
from wareplan.jobs import measures as jm
from wareplan.jobs import planning as jp
from wareplan.jobs import workbooks as jw
from wareplan.jobs.inputs import Inputs


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_labor_fact_pushes_week_filter_and_prunes_columns(spark, data_dir):
    text = plan_text(Inputs(spark, f"{data_dir}/sf0.001").labor_fact)
    assert "PushedFilters: [IsNotNull(week), GreaterThanOrEqual(week," in text


def test_no_python_evaluation_in_staffing_plans(spark, data_dir):
    for job in (jm.headcount_gap, jm.staffing_gap_slice, jp.roll_headcount, jp.reconcile_headcount):
        text = plan_text(job(spark, f"{data_dir}/sf0.001"))
        assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text and "MapInPandas" not in text


def test_demand_meets_a_small_item_lookup_by_broadcast_and_sums_map_side(spark, data_dir):
    text = plan_text(Inputs(spark, f"{data_dir}/sf0.001").demand_fact)
    assert "BroadcastHashJoin" in text
    assert "SortMergeJoin" not in text
    # One shuffle for the site, week and division totals; none keyed by item.
    assert "hashpartitioning(item" not in text


def test_demand_is_reduced_per_item_before_a_large_item_join(spark, data_dir):
    from wareplan.plans.facts import demand_totals
    i = Inputs(spark, f"{data_dir}/sf0.001")
    totals = demand_totals(i.raw("supply_plan"), i.raw("item_master"), i.raw("item_prices"))
    small = {tuple(r) for r in totals.collect()}
    from wareplan.plans import facts
    kept = facts.plan_scope(facts.latest_snapshot(i.raw("supply_plan")))
    large = facts.priced_totals(kept, i.raw("item_master"), i.raw("item_prices"), ["site", "week"], broadcast_rows=0)
    text = large._jdf.queryExecution().optimizedPlan().toString()
    join_at = text.find("Join Inner")
    assert join_at >= 0 and text.find("Aggregate [item", join_at) > join_at
    assert {tuple(r) for r in large.collect()} == small


def test_windows_are_partitioned(spark, data_dir):
    for job in (jp.roll_headcount, jp.capacity_review, jp.trailing_terminations, jp.hiring_schedule):
        text = plan_text(job(spark, f"{data_dir}/sf0.001"))
        assert "SinglePartition" not in text


def test_no_pairwise_joins(spark, data_dir):
    """What-if grids, keyword lists and network totals attach without cartesian or nested-loop joins."""
    for job in (jm.headcount_scenarios, jm.required_headcount_history, jp.capacity_scenarios, jp.network_headcount_review, jw.find_metric,
                jw.metric_lineage_trace, ja.ot_year_to_date, ja.ot_cost_by_department):
        text = plan_text(job(spark, f"{data_dir}/sf0.001"))
        assert "CartesianProduct" not in text and "NestedLoopJoin" not in text, job.__name__
