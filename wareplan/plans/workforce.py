"""How long new hires stay, and plans against payroll and the HR roster for every activity.

Departments stand for activities (``department_activities``). Results per
site and activity come with a row per site, whose activity is null; both are
grouping sets of one aggregate.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.columns import ratio_or_null, week_ending
from ..functions.constants import ACTIVITIES, AS_OF
from ..operators.filters import member_condition
from .capacity import SERIES, plan_spine, roll_headcount
from .recruiting import department_activities, distinct_events, hr_roster


def new_hire_turnover(events: DataFrame, as_of: dt.date = AS_OF, days: tuple[int, ...] = (30, 90)) -> DataFrame:
    """Hires per site and month, and how many left within so many days, in number and as a share.

    A hire ends with the employee's next termination, on the day of the hire
    at the earliest. A figure is null while some of the month's hires can
    still leave in time.
    """
    later = Window.partitionBy("employee").orderBy("event_date", "kind").rowsBetween(0, Window.unboundedFollowing)
    hires = (distinct_events(events.where(F.col("event_date") <= F.lit(as_of)))
             .withColumn("stayed", F.datediff(F.min(F.when(F.col("kind") == "term", F.col("event_date"))).over(later), "event_date"))
             .where("kind = 'hire'"))
    months = hires.groupBy("site", F.trunc("event_date", "month").alias("month")).agg(
        F.count("*").alias("hires"), *[F.count_if(F.col("stayed") <= n).alias(f"left_{n}") for n in days])
    complete = lambda n: F.date_add(F.last_day("month"), n) <= F.lit(as_of)
    counted = months.withColumns({f"left_{n}": F.when(complete(n), F.col(f"left_{n}")) for n in days})
    return counted.select("*", *[(F.col(f"left_{n}") / F.col("hires")).alias(f"turnover_{n}") for n in days])


def by_activity_and_site(df: DataFrame, *figures: Column) -> DataFrame:
    """``figures`` per site and activity, and per site with the activity null."""
    return df.groupingSets([SERIES, ["site"]], *SERIES).agg(*figures)


def beside(left: DataFrame, right: DataFrame) -> DataFrame:
    """Left join on site and activity, where the null activity of site rows equals itself."""
    right = right.withColumnsRenamed({"site": "_site", "activity": "_activity"})
    return left.join(right, (F.col("site") == F.col("_site")) & F.col("activity").eqNullSafe(F.col("_activity")), "left").drop(
        "_site", "_activity")


def department_reconciliation(rows: DataFrame, raw_labor: DataFrame, events: DataFrame, plan: DataFrame,
                              as_of: dt.date = AS_OF, ahead: tuple[int, ...] = (8, 16)) -> DataFrame:
    """Payroll, HR roster and plan headcount of every plan series now and a week ago, planned growth, and recent terminations.

    ``rows`` are the labor rows of the planned activities. The row of a site
    sums its series, so people of activities it doesn't plan are left out.
    """
    week = lambda n: as_of + dt.timedelta(days=7 * n)
    at = lambda value, n, column="week": F.sum(F.when(F.col(column) == F.lit(week(n)), F.col(value)))
    planned = (roll_headcount(plan_spine(plan, as_of, ahead=max(ahead))).groupBy(*SERIES)
               .agg(at("hc", 0).alias("plan_hc"), *[at("hc", n).alias(f"plan_hc_{n}") for n in ahead]))
    payroll = rows.where(F.col("week").between(F.lit(week(-1)), F.lit(as_of))).groupBy(*SERIES).agg(
        at("headcount", 0).alias("payroll_hc"), at("headcount", -1).alias("payroll_prev"))
    activities = department_activities(raw_labor)
    roster = hr_roster(events, [week(-1), as_of]).join(activities, "department").groupBy(*SERIES).agg(
        F.count_if(F.col("week") == F.lit(as_of)).alias("hr_hc"), F.count_if(F.col("week") < F.lit(as_of)).alias("hr_prev"))
    terms = (distinct_events(events).where((F.col("kind") == "term") & F.col("event_week").between(F.lit(week(-12)), F.lit(as_of)))
             .join(activities, "department").groupBy(*SERIES).agg(F.count("*").alias("terms_13")))
    counts = ["payroll_hc", "payroll_prev", "hr_hc", "hr_prev"]
    series = (planned.join(payroll, SERIES, "left").join(roster, SERIES, "left").join(terms, SERIES, "left")
              .fillna(0, [*counts, "terms_13"])
              .withColumns({f"growth_{n}": F.col(f"plan_hc_{n}") - F.col("plan_hc") for n in ahead}))
    columns = [*counts, "plan_hc", *[f"plan_hc_{n}" for n in ahead], *[f"growth_{n}" for n in ahead], "terms_13"]
    return by_activity_and_site(series, *[F.sum(c).alias(c) for c in columns])


def activity_plan_audit(rows: DataFrame, raw_labor: DataFrame, events: DataFrame, attendance: DataFrame, plan: DataFrame,
                        as_of: dt.date = AS_OF, move_weeks: int = 12, rate_weeks: int = 5) -> DataFrame:
    """Plan and observation of weekly terminations and hires, productivity and absenteeism, per site, activity and metric.

    Terminations and hires are weekly means over the last ``move_weeks``
    weeks, the other two are ratios of sums over the last ``rate_weeks``. The
    observation of a site covers all its planned activities together.
    """
    since = lambda weeks: F.lit(as_of - dt.timedelta(days=7 * (weeks - 1)))
    recent = F.col("week") >= since(rate_weeks)
    moves, rates = ["terminations", "hires"], ["pph", "absenteeism"]
    series = (plan_spine(plan, as_of).where(F.col("week").between(since(move_weeks), F.lit(as_of))).groupBy(*SERIES)
              .agg(*[F.avg(F.coalesce(m, F.lit(0.0))).alias(m) for m in moves], *[F.avg(F.when(recent, F.col(r))).alias(r) for r in rates]))
    planned = by_activity_and_site(series, *[F.sum(m).alias(m) for m in moves], *[F.avg(r).alias(r) for r in rates])

    moved = (distinct_events(events).where(F.col("event_week").between(since(move_weeks), F.lit(as_of)))
             .join(department_activities(raw_labor).where(F.col("activity").isin(ACTIVITIES)), "department"))
    moved = by_activity_and_site(moved, *[(F.count_if(F.col("kind") == kind) / move_weeks).alias(m) for m, kind in zip(moves, ["term", "hire"])])
    worked = by_activity_and_site(rows.where(F.col("week").between(since(rate_weeks), F.lit(as_of))),
                                  ratio_or_null(F.sum("units_gross"), F.sum("hours_total")).alias("pph"))
    days = attendance.distinct().where(
        member_condition("activity", ACTIVITIES) & week_ending("work_date").between(since(rate_weeks), F.lit(as_of))
        & (F.col("work_date") <= F.lit(as_of)) & F.col("absent_hours").isNotNull() & F.col("scheduled_hours").isNotNull())
    absent = by_activity_and_site(days.withColumns({c: F.trim(c) for c in SERIES}),
                                  ratio_or_null(F.sum("absent_hours"), F.sum("scheduled_hours")).alias("absenteeism"))
    observed = planned.select(*SERIES)
    for figures in (moved, worked, absent):
        observed = beside(observed, figures)
    metrics = moves + rates
    both = beside(planned, observed.fillna(0.0, moves).withColumnsRenamed({m: f"seen_{m}" for m in metrics}))
    return (both.select(*SERIES, F.explode(F.array(*[F.struct(F.lit(m).alias("metric"), F.col(m).alias("plan"), F.col(f"seen_{m}").alias(
        "observed")) for m in metrics])).alias("one")).select(*SERIES, "one.*")
        .withColumn("diff", F.coalesce("plan", F.lit(0.0)) - F.coalesce("observed", F.lit(0.0))))


def headcount_sheet_check(sheets: DataFrame, targets: DataFrame, labor: DataFrame, plan: DataFrame) -> DataFrame:
    """Each week of the planners' headcount sheets: whether it adds up, follows from the week before, and agrees with
    payroll (``labor``) and with the plan. A difference is null when either side is missing.

    Sheets name a site by its code; a code of several sites stands for the smallest.
    """
    code = lambda c: F.lower(F.trim(c))
    sites = targets.groupBy(code("site_code").alias("code")).agg(F.min(F.trim("site")).alias("site"))
    payroll = labor.groupBy("site", "week").agg(F.sum("headcount").alias("payroll_hc"))
    planned = roll_headcount(plan_spine(plan)).groupBy("site", "week").agg(F.sum("hc").alias("plan_hc"))
    change = sum(sign * F.coalesce(c, F.lit(0.0)) for c, sign in (("hires", 1), ("terminations", -1), ("leave", -1)))
    before = F.lag("final_hc").over(Window.partitionBy("file").orderBy("row_no"))
    return (sheets.withColumnRenamed("site", "site_code").withColumn("before", before)
            .join(sites, code("site_code") == F.col("code"), "left")
            .join(payroll, ["site", "week"], "left").join(planned, ["site", "week"], "left")
            .select("file", "row_no", "site_code", "site", "week", "dept_hc",
                    (F.col("final_hc") - (F.col("dept_hc") + change)).alias("final_diff"),
                    *[(F.col("dept_hc") - F.col(other)).alias(name) for name, other in (
                        ("carry_diff", "before"), ("payroll_diff", "payroll_hc"), ("plan_diff", "plan_hc"))]))
