"""The check of the planners' headcount sheets against themselves, payroll and the plan."""

from tests.builders import labor, plan, targets, week
from wareplan.plans.facts import labor_rows
from wareplan.plans.workforce import headcount_sheet_check


def test_differences_of_a_sheet(spark):
    sheets = spark.createDataFrame(
        [("f", 2, "abc", week(-1), 10.0, 1.0, 2.0, None, 11.0), ("f", 3, "abc", week(0), 12.0, None, None, 1.0, None),
         ("g", 2, "zzz", week(0), 5.0, None, None, None, 5.0)],
        "file string, row_no long, site string, week date, dept_hc double, terminations double, hires double, leave double, "
        "final_hc double")
    sites = targets(spark, [dict(site="5", site_code=" ABC"), dict(site="1 ", site_code="Abc"), dict(site="9")])
    payroll = labor_rows(labor(spark, [dict(site=" 1", activity="ecomm", week=week(0), headcount=h) for h in (4, 5)]))
    planned = plan(spark, [dict(site="1", activity=a, week=week(0), hc_override=7.0) for a in ("ecomm", "shipping")])
    rows = {(r["file"], r["row_no"]): r[3:4] + r[6:] for r in headcount_sheet_check(sheets, sites, payroll, planned).collect()}
    assert rows == {("f", 2): ("1", 0.0, None, None, None), ("f", 3): ("1", None, 1.0, 3.0, -2.0),
                    ("g", 2): (None, 0.0, None, None, None)}
