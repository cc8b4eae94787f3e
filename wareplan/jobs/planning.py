"""Jobs for the weekly capacity plan, headcount reviews, hiring and turnover.

Each job takes ``(spark, base)`` and returns a lazy DataFrame; planner inputs
come from ``site_plan``, payroll from ``labor_rollups`` and people moves
from ``hr_events``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..functions.constants import AS_OF
from ..plans import capacity as c
from ..plans import recruiting as r
from ..plans.staffing import activity_drivers, staffing_gap_slice as gap_slice
from ..session import work_path
from ..sources.tables import write_and_reload
from .facts import INVOICING_FACT_CTE, LABOR_ROWS_CTE
from .inputs import Inputs
from .measures import STAFFING_SLICE_CTE


def week_spine(spark: SparkSession, base: str) -> DataFrame:
    """Every plan series on every planning week, with the forecast and whether the planners sent a row."""
    spine = c.plan_spine(Inputs(spark, base).site_plan)
    return spine.select("site", "activity", "week", "forecast", "has_row")


def roll_headcount(spark: SparkSession, base: str) -> DataFrame:
    """Planned headcount rolled forward week by week, restarting at manual overrides."""
    return c.roll_headcount(c.plan_spine(Inputs(spark, base).site_plan)).select("site", "activity", "week", "hc")


def working_headcount(spark: SparkSession, base: str) -> DataFrame:
    """Planned working headcount per series and week."""
    rolled = c.roll_headcount(c.plan_spine(Inputs(spark, base).site_plan))
    return c.working_headcount(rolled).select("site", "activity", "week", "hc", "working_hc")


def capacity_ladder(spark: SparkSession, base: str) -> DataFrame:
    """Planned capacity per series and week at 40, 45, 50 and 55 weekly hours."""
    frame = c.capacity_ladder(c.working_headcount(c.roll_headcount(c.plan_spine(Inputs(spark, base).site_plan))))
    return frame.select("site", "activity", "week", "hours", "labor_hours", "pph", "capacity")


def capacity_gap(spark: SparkSession, base: str) -> DataFrame:
    """Spare or missing capacity per series, week and hours level, in pieces and in people."""
    return c.capacity_frame(Inputs(spark, base).site_plan).select(
        "site", "activity", "week", "hours", "forecast", "gap_pcs", "gap_people")


def capacity_plan_build(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Build the weekly capacity plan for every series and store it partitioned by site."""
    plan = c.capacity_plan(Inputs(spark, base).site_plan).select(
        "site", "activity", "week", "hc", "working_hc", "forecast", "cap_40", "cap_45", "cap_50", "cap_55",
        "gap_pcs_40", "gap_people_40")
    path = out or work_path(spark, "plans", "capacity", unique=True)
    return write_and_reload(spark, plan, path, partition_by=["site"])


def capacity_scenarios(spark: SparkSession, base: str) -> DataFrame:
    """Flow capacity gap per site and week under the 36 what-if pairs of weekly hours and forecast change."""
    return c.capacity_scenarios(Inputs(spark, base).site_plan)

def invoice_potential(spark: SparkSession, base: str) -> DataFrame:
    """Dollar value outbound capacity could invoice at the selling price of two weeks earlier."""
    i = Inputs(spark, base)
    return c.invoice_potential(i.site_plan, i.invoicing_fact)


def flow_totals(spark: SparkSession, base: str) -> DataFrame:
    """Planned activities summed to their flow per site and week."""
    return c.flow_totals(Inputs(spark, base).site_plan)


def actual_fte(spark: SparkSession, base: str) -> DataFrame:
    """Past weeks' full-time equivalents per site, activity and week."""
    return c.actual_fte(Inputs(spark, base).labor_rows)


def plan_timeline(spark: SparkSession, base: str) -> DataFrame:
    """Measured weeks then planned weeks, one timeline per site and activity."""
    i = Inputs(spark, base)
    return c.plan_timeline(i.labor_rows, i.site_plan)


def site_summary(spark: SparkSession, base: str) -> DataFrame:
    """One planning row per site and week."""
    return c.site_summary(Inputs(spark, base).site_plan)


def capacity_review(spark: SparkSession, base: str) -> DataFrame:
    """Forecast, forward average, week-over-week change and capacities per series and week."""
    return c.capacity_review(Inputs(spark, base).site_plan)


def forward_average(spark: SparkSession, base: str) -> DataFrame:
    """Four-week forward average of planned volume per series."""
    return c.capacity_review(Inputs(spark, base).site_plan).select("site", "activity", "week", "forecast",
                                                                    "fwd_avg")


def week_over_week(spark: SparkSession, base: str) -> DataFrame:
    """Week-over-week change of planned volume per series."""
    return c.capacity_review(Inputs(spark, base).site_plan).select("site", "activity", "week", "forecast", "wow")


def staffing_outlook(spark: SparkSession, base: str) -> DataFrame:
    """People short and staffed share for the next three 4-week buckets."""
    return c.staffing_outlook(Inputs(spark, base).site_plan)


def haircut_outlook(spark: SparkSession, base: str) -> DataFrame:
    """Planned volume with and without a haircut against capacity for the next two 8-week periods."""
    return c.haircut_outlook(Inputs(spark, base).site_plan)


def site_headcount_review(spark: SparkSession, base: str) -> DataFrame:
    """Weekly site headcount review with final headcount and need."""
    return r.site_headcount_review(Inputs(spark, base).site_plan)


def network_headcount_review(spark: SparkSession, base: str) -> DataFrame:
    """Network headcount review over the main sites."""
    return r.network_headcount_review(Inputs(spark, base).site_plan)


def trailing_terminations(spark: SparkSession, base: str) -> DataFrame:
    """Weekly hires and terminations per site with trailing averages."""
    return r.trailing_terminations(Inputs(spark, base).raw("hr_events"))


def planned_terminations(spark: SparkSession, base: str) -> DataFrame:
    """Planned weekly terminations per site from the 13-week trailing average."""
    return r.planned_terminations(r.trailing_terminations(Inputs(spark, base).raw("hr_events")))


def hiring_horizon(spark: SparkSession, base: str) -> DataFrame:
    """Hires needed per site over the next 8 and 16 weeks."""
    i = Inputs(spark, base)
    return r.hiring_horizon(i.site_plan, i.raw("hr_events"))


def hiring_schedule(spark: SparkSession, base: str) -> DataFrame:
    """Weekly hiring targets per site and flow against actual hires."""
    i = Inputs(spark, base)
    return r.hiring_schedule(i.site_plan, i.raw("hr_events"), i.raw("labor_rollups"))


def hires_vs_terms(spark: SparkSession, base: str) -> DataFrame:
    """Year-to-date hires and terminations per site and department."""
    return r.hires_vs_terms(Inputs(spark, base).raw("hr_events"))


def turnover_outline(spark: SparkSession, base: str) -> DataFrame:
    """Year-to-date terminations by site, job and department with subtotals."""
    return r.turnover_outline(Inputs(spark, base).raw("hr_events"))


def reconcile_headcount(spark: SparkSession, base: str) -> DataFrame:
    """Payroll, HR-roster and plan headcount per site and past week."""
    i = Inputs(spark, base)
    return r.reconcile_headcount(i.labor_rows, i.raw("hr_events"), i.site_plan)


def audit_assumptions(spark: SparkSession, base: str) -> DataFrame:
    """Plan assumptions against observed values per site, past week and metric."""
    i = Inputs(spark, base)
    return r.audit_assumptions(i.labor_rows, i.raw("hr_events"), i.site_plan)


def top_department_needs(spark: SparkSession, base: str) -> DataFrame:
    """Per site, the three activities most short and the three with most spare people."""
    i = Inputs(spark, base)
    drivers = activity_drivers(i.labor_fact, i.demand_fact, i.receipts_fact, i.invoicing_fact)
    return r.top_department_needs(gap_slice(drivers, AS_OF))



def site_scorecard(spark: SparkSession, base: str) -> DataFrame:
    """Per site: overtime and productivity against goals, absenteeism, attendance and turnover target."""
    i = Inputs(spark, base)
    return r.site_scorecard(i.labor_rows, i.raw("site_targets"))


# --- SQL statements of the same results -------------------------------------------------------------
# The roll-forward is stated as a recursive query (week by week), independent of
# the segmented running sum the Spark plan uses.

PLAN_CTE = """series AS (SELECT DISTINCT site, activity FROM site_plan),
plan_weeks AS (SELECT CAST(unnest(generate_series(TIMESTAMP '2026-02-14', TIMESTAMP '2026-09-05',
                                                   INTERVAL 7 DAY)) AS DATE) AS week),
spine AS (
  SELECT s.site, s.activity, w.week, p.forecast, p.hc_override, p.terminations, p.hires, p.leave,
         p.labor_share, p.absenteeism, p.pph, p.site IS NOT NULL AS has_row
  FROM series s CROSS JOIN plan_weeks w
  LEFT JOIN site_plan p ON p.site = s.site AND p.activity = s.activity AND p.week = w.week),
roll AS (
  SELECT site, activity, week, hc_override AS hc, terminations AS t, hires AS h
  FROM spine WHERE week = DATE '2026-02-14'
  UNION ALL
  SELECT s.site, s.activity, s.week, coalesce(s.hc_override, r.hc - coalesce(r.t, 0) + coalesce(r.h, 0)),
         s.terminations, s.hires
  FROM roll r JOIN spine s ON s.site = r.site AND s.activity = r.activity AND s.week = r.week + 7),
plan AS (
  SELECT spine.*, roll.hc,
         roll.hc * (1 - spine.absenteeism) - coalesce(spine.leave, 0) + coalesce(spine.labor_share, 0) AS working_hc
  FROM spine JOIN roll USING (site, activity, week)),
ladder AS (
  SELECT plan.*, h::BIGINT AS hours, working_hc * h AS labor_hours,
         CASE WHEN h IN (40, 45) THEN floor(working_hc * h * pph + 1e-9) ELSE working_hc * h * pph END AS capacity
  FROM plan, (SELECT unnest([40, 45, 50, 55]) AS h)),
gaps AS (
  SELECT ladder.*, capacity - forecast AS gap_pcs,
         (capacity - forecast) / nullif(pph * hours, 0) AS gap_people
  FROM ladder)"""

WEEK_SPINE_SQL = f"WITH RECURSIVE {PLAN_CTE} SELECT site, activity, week, forecast, has_row FROM spine"
ROLL_HEADCOUNT_SQL = f"WITH RECURSIVE {PLAN_CTE} SELECT site, activity, week, hc FROM plan"
WORKING_HEADCOUNT_SQL = f"WITH RECURSIVE {PLAN_CTE} SELECT site, activity, week, hc, working_hc FROM plan"
CAPACITY_LADDER_SQL = f"""WITH RECURSIVE {PLAN_CTE}
SELECT site, activity, week, hours, labor_hours, pph, capacity FROM ladder"""
CAPACITY_GAP_SQL = f"""WITH RECURSIVE {PLAN_CTE}
SELECT site, activity, week, hours, forecast, gap_pcs, gap_people FROM gaps"""

CAPACITY_PLAN_BUILD_SQL = f"""WITH RECURSIVE {PLAN_CTE}
SELECT site, activity, week, any_value(hc) AS hc, any_value(working_hc) AS working_hc,
       any_value(forecast) AS forecast,
       max(capacity) FILTER (WHERE hours = 40) AS cap_40, max(capacity) FILTER (WHERE hours = 45) AS cap_45,
       max(capacity) FILTER (WHERE hours = 50) AS cap_50, max(capacity) FILTER (WHERE hours = 55) AS cap_55,
       max(gap_pcs) FILTER (WHERE hours = 40) AS gap_pcs_40, max(gap_people) FILTER (WHERE hours = 40) AS gap_people_40
FROM gaps GROUP BY ALL"""

INVOICE_POTENTIAL_SQL = f"""WITH RECURSIVE {PLAN_CTE}, {INVOICING_FACT_CTE},
cap AS (SELECT site, week, hours, sum(capacity) AS capacity FROM ladder
        WHERE activity IN ('shipping', 'ecomm') GROUP BY ALL),
asp AS (SELECT site, week + 14 AS week,
               sum(coalesce(billable_amount, 0) + coalesce(ecomm_amount, 0))
                 / nullif(sum(coalesce(billable_units, 0) + coalesce(ecomm_units, 0)), 0) AS asp
        FROM invoicing_fact GROUP BY ALL)
SELECT cap.site, cap.week, cap.hours, cap.capacity, asp.asp, cap.capacity * asp.asp AS invoice_potential
FROM cap LEFT JOIN asp ON asp.site = cap.site AND asp.week = cap.week"""

FLOW_CASE = """CASE WHEN activity IN ('shipping', 'ecomm') THEN 'outbound'
     WHEN activity IN ('cg_receiving', 'uph_receiving') THEN 'inbound'
     WHEN activity IN ('dom_line_clearing', 'uph_line_clearing') THEN 'line_clearing'
     WHEN activity = 'transfer_out' THEN 'transfer' END"""

FLOW_TOTALS_SQL = f"""WITH RECURSIVE {PLAN_CTE}
SELECT site, {FLOW_CASE} AS flow, week, sum(hc) AS hc, sum(working_hc) AS working_hc,
       sum(labor_hours) AS labor_hours, sum(forecast) AS forecast, sum(capacity) AS capacity,
       sum(labor_hours * pph) / nullif(sum(labor_hours), 0) AS pph,
       sum(hc * absenteeism) FILTER (WHERE hc IS NOT NULL AND absenteeism IS NOT NULL)
         / nullif(sum(hc) FILTER (WHERE hc IS NOT NULL AND absenteeism IS NOT NULL), 0) AS absenteeism
FROM ladder WHERE hours = 40 AND {FLOW_CASE} IS NOT NULL GROUP BY ALL"""

CAPACITY_SCENARIOS_SQL = f"""WITH RECURSIVE {PLAN_CTE},
f AS (SELECT site, {FLOW_CASE} AS flow, week, hours, sum(forecast) AS forecast, sum(capacity) AS capacity,
             sum(labor_hours * pph) / nullif(sum(labor_hours), 0) AS pph
      FROM ladder WHERE {FLOW_CASE} IS NOT NULL GROUP BY ALL),
a AS (SELECT unnest([-20, -15, -10, -5, 0, 5, 10, 15, 20])::BIGINT AS adj_pct),
s AS (SELECT f.*, a.adj_pct, f.forecast * (1.0 + a.adj_pct / 100.0) AS adj_forecast FROM f, a)
SELECT site, flow, week, hours, adj_pct, forecast, adj_forecast, capacity, capacity - adj_forecast AS gap_pcs,
       (capacity - adj_forecast) / nullif(pph * hours, 0) AS gap_people
FROM s"""

ACTUAL_FTE_CTE = f"""{LABOR_ROWS_CTE},
fte AS (
  SELECT site, activity, week, sum(hours_total) AS hours, sum(hours_total) / 40 AS working_hc,
         CASE WHEN sum(hours_total) = 0 THEN 0.0 ELSE sum(hours_ot) / sum(hours_total) END AS ot_rate,
         sum(units_gross) AS pieces
  FROM labor_rows WHERE week <= DATE '2026-03-21' GROUP BY ALL)"""

ACTUAL_FTE_SQL = f"""WITH {ACTUAL_FTE_CTE}
SELECT site, activity, week, hours, working_hc, ot_rate, working_hc * ot_rate AS labor_share,
       working_hc - working_hc * ot_rate AS dept_hc, pieces, pieces / nullif(hours, 0) AS pph
FROM fte"""

PLAN_TIMELINE_SQL = f"""WITH RECURSIVE {PLAN_CTE}, {ACTUAL_FTE_CTE}
SELECT site, activity, week, 'actual' AS source, working_hc - working_hc * ot_rate AS hc, working_hc,
       pieces / nullif(hours, 0) AS pph FROM fte
UNION ALL
SELECT site, activity, week, 'plan', hc, working_hc, pph FROM plan WHERE week > DATE '2026-03-21'"""

SITE_SUMMARY_SQL = f"""WITH RECURSIVE {PLAN_CTE},
wide AS (
  SELECT site, week,
    max(forecast) FILTER (WHERE activity = 'shipping') AS shipping,
    max(forecast) FILTER (WHERE activity = 'ecomm') AS ecomm,
    max(forecast) FILTER (WHERE activity = 'cg_receiving') AS cg_receiving,
    max(forecast) FILTER (WHERE activity = 'uph_receiving') AS uph_receiving,
    max(forecast) FILTER (WHERE activity = 'dom_line_clearing') AS dom_line_clearing,
    max(forecast) FILTER (WHERE activity = 'uph_line_clearing') AS uph_line_clearing,
    max(forecast) FILTER (WHERE activity = 'transfer_out') AS transfer_out,
    sum(hc) AS hc, sum(hires) AS hires, sum(terminations) AS terminations
  FROM plan GROUP BY ALL)
SELECT site, week, shipping, ecomm, cg_receiving, uph_receiving, dom_line_clearing, uph_line_clearing,
       transfer_out,
       CASE WHEN shipping IS NULL AND ecomm IS NULL THEN NULL ELSE coalesce(shipping, 0) + coalesce(ecomm, 0) END
         AS shipping_total,
       CASE WHEN cg_receiving IS NULL AND uph_receiving IS NULL THEN NULL
            ELSE coalesce(cg_receiving, 0) + coalesce(uph_receiving, 0) END AS receiving_total,
       hc, hires, terminations
FROM wide"""

REVIEW_CTE = f"""{PLAN_CTE},
review AS (
  SELECT p.site, p.activity, p.week, p.forecast,
         avg(p.forecast) OVER (PARTITION BY p.site, p.activity ORDER BY p.week
                               ROWS BETWEEN CURRENT ROW AND 3 FOLLOWING) AS fwd_avg,
         p.forecast / nullif(lag(p.forecast) OVER (PARTITION BY p.site, p.activity ORDER BY p.week), 0) - 1 AS wow,
         floor(p.working_hc * 40 * p.pph + 1e-9) AS cap_40, floor(p.working_hc * 45 * p.pph + 1e-9) AS cap_45,
         p.working_hc * 50 * p.pph AS cap_50, p.working_hc * 55 * p.pph AS cap_55
  FROM plan p)"""

CAPACITY_REVIEW_SQL = f"""WITH RECURSIVE {REVIEW_CTE}
SELECT site, activity, week, forecast, fwd_avg, wow, cap_40, cap_45, cap_50, cap_55 FROM review"""
FORWARD_AVERAGE_SQL = f"WITH RECURSIVE {REVIEW_CTE} SELECT site, activity, week, forecast, fwd_avg FROM review"
WEEK_OVER_WEEK_SQL = f"WITH RECURSIVE {REVIEW_CTE} SELECT site, activity, week, forecast, wow FROM review"

STAFFING_OUTLOOK_SQL = f"""WITH RECURSIVE {PLAN_CTE},
b AS (SELECT gaps.*, CASE WHEN week BETWEEN DATE '2026-03-28' AND DATE '2026-04-18' THEN '1-4'
                          WHEN week BETWEEN DATE '2026-04-25' AND DATE '2026-05-16' THEN '5-8'
                          WHEN week BETWEEN DATE '2026-05-23' AND DATE '2026-06-13' THEN '9-12' END AS bucket
      FROM gaps WHERE hours = 40),
s AS (SELECT site, activity, bucket, -avg(gap_people) AS shortage,
             max(hc) FILTER (WHERE week = DATE '2026-03-28') AS opening_hc
      FROM b WHERE bucket IS NOT NULL GROUP BY ALL),
t AS (SELECT site, NULL::VARCHAR AS activity, bucket, sum(shortage) AS shortage, sum(opening_hc) AS opening_hc
      FROM s GROUP BY site, bucket),
u AS (SELECT * FROM s UNION ALL SELECT * FROM t)
SELECT site, activity, bucket, shortage, opening_hc, opening_hc / nullif(opening_hc + shortage, 0) AS staffed_share
FROM u"""

HAIRCUT_OUTLOOK_SQL = f"""WITH RECURSIVE {REVIEW_CTE},
per AS (SELECT site, activity,
               CASE WHEN week BETWEEN DATE '2026-03-28' AND DATE '2026-05-16' THEN 'next'
                    WHEN week BETWEEN DATE '2026-05-23' AND DATE '2026-07-11' THEN 'following' END AS period,
               forecast, cap_40, cap_45 FROM review),
agg AS (SELECT site, activity, period, avg(forecast) AS forecast_avg, avg(cap_40) AS c40, avg(cap_45) AS c45
        FROM per WHERE period IS NOT NULL GROUP BY ALL),
lv AS (SELECT site, activity, period, '40' AS level, forecast_avg, c40 AS capacity FROM agg
       UNION ALL SELECT site, activity, period, '45', forecast_avg, c45 FROM agg
       UNION ALL SELECT site, activity, period, 'mid', forecast_avg, (c40 + c45) / 2 FROM agg)
SELECT site, activity, period, level, forecast_avg, capacity, capacity - forecast_avg AS gap,
       capacity - forecast_avg * (1 - 0.10) AS gap_cut
FROM lv"""

SITE_REVIEW_CTE = f"""{PLAN_CTE},
sr AS (SELECT site, week, sum(hc) AS hc, sum(coalesce(terminations, 0)) AS terminations,
              sum(coalesce(leave, 0)) AS leave, sum(coalesce(hires, 0)) AS hires
       FROM plan WHERE week > DATE '2026-03-21' GROUP BY ALL),
srf AS (SELECT *, hc - terminations - leave + hires AS final_hc FROM sr)"""

SITE_HEADCOUNT_REVIEW_SQL = f"""WITH RECURSIVE {SITE_REVIEW_CTE}
SELECT a.site, a.week, a.hc, a.terminations, a.leave, a.hires, a.final_hc,
       f.final_hc - n.final_hc AS need
FROM srf a
LEFT JOIN srf f ON f.site = a.site AND f.week = (SELECT min(week) FROM srf x WHERE x.site = a.site)
LEFT JOIN srf n ON n.site = a.site AND n.week = a.week + 7"""

NETWORK_HEADCOUNT_REVIEW_SQL = f"""WITH RECURSIVE {SITE_REVIEW_CTE},
nw AS (SELECT week, sum(hc) AS hc, sum(terminations) AS terminations, sum(leave) AS leave, sum(hires) AS hires
       FROM srf WHERE site <> '335' GROUP BY week),
nf AS (SELECT *, hc - terminations - leave + hires AS final_hc FROM nw)
SELECT a.week, a.hc, a.terminations, a.leave, a.hires, a.final_hc,
       (SELECT final_hc FROM nf ORDER BY week LIMIT 1) - n.final_hc AS need
FROM nf a LEFT JOIN nf n ON n.week = a.week + 7"""

EVENTS_CTE = """ev AS (SELECT DISTINCT ON (employee, event_date, kind) *,
                  event_date + CAST((7 - dayofweek(event_date) + 6) % 7 AS INTEGER) AS event_week
       FROM hr_events)"""

TRAILING_TERMINATIONS_CTE = f"""{EVENTS_CTE},
hist AS (SELECT CAST(unnest(generate_series(TIMESTAMP '2023-01-07', TIMESTAMP '2026-03-21', INTERVAL 7 DAY))
                     AS DATE) AS week),
moves AS (SELECT site, event_week AS week, count(*) FILTER (WHERE kind = 'term') AS terms,
                 count(*) FILTER (WHERE kind = 'hire') AS hires FROM ev GROUP BY ALL),
tt AS (
  SELECT s.site, h.week, coalesce(m.terms, 0) AS terms, coalesce(m.hires, 0) AS hires
  FROM (SELECT DISTINCT site FROM hr_events) s CROSS JOIN hist h
  LEFT JOIN moves m ON m.site IS NOT DISTINCT FROM s.site AND m.week = h.week),
trail AS (
  SELECT site, week, terms, hires,
         avg(terms) OVER (PARTITION BY site ORDER BY week ROWS BETWEEN 12 PRECEDING AND CURRENT ROW) AS terms_13,
         avg(terms) OVER (PARTITION BY site ORDER BY week ROWS BETWEEN 11 PRECEDING AND CURRENT ROW) AS terms_12,
         avg(hires) OVER (PARTITION BY site ORDER BY week ROWS BETWEEN 11 PRECEDING AND CURRENT ROW) AS hires_12
  FROM tt)"""

TRAILING_TERMINATIONS_SQL = f"WITH {TRAILING_TERMINATIONS_CTE} SELECT * FROM trail"

PLANNED_TERMINATIONS_SQL = f"""WITH {TRAILING_TERMINATIONS_CTE}
SELECT site, terms_13, 0.0 AS adjustment, terms_13 + 0.0 AS planned FROM trail WHERE week = DATE '2026-03-21'"""

HIRING_HORIZON_SQL = f"""WITH RECURSIVE {PLAN_CTE}, {EVENTS_CTE},
hc AS (SELECT site, week, sum(hc) AS hc FROM plan GROUP BY ALL),
terms AS (SELECT site, count(*) AS terms_13 FROM ev
          WHERE kind = 'term' AND event_week BETWEEN DATE '2026-03-21' - 84 AND DATE '2026-03-21' GROUP BY ALL),
g AS (SELECT DISTINCT site, w::BIGINT AS weeks FROM site_plan, (SELECT unnest([8, 16]) AS w)),
j AS (SELECT g.site, g.weeks, n.hc AS hc_now, a.hc AS hc_ahead, coalesce(t.terms_13, 0) AS terms_13
      FROM g LEFT JOIN hc n ON n.site = g.site AND n.week = DATE '2026-03-21'
      LEFT JOIN hc a ON a.site = g.site AND a.week = DATE '2026-03-21' + CAST(7 * g.weeks AS INTEGER)
      LEFT JOIN terms t ON t.site = g.site)
SELECT site, weeks, hc_now, hc_ahead, terms_13, hc_ahead - hc_now AS net, weeks * terms_13 / 13.0 AS backfill,
       hc_ahead - hc_now + weeks * terms_13 / 13.0 AS total, (hc_ahead - hc_now + weeks * terms_13 / 13.0) / weeks AS pace
FROM j"""

HIRING_SCHEDULE_SQL = f"""WITH RECURSIVE {PLAN_CTE}, {EVENTS_CTE},
dept AS (SELECT department, min(trim(activity)) AS activity FROM labor_rollups GROUP BY ALL),
dflow AS (SELECT department, {FLOW_CASE} AS flow FROM dept),
tgt AS (SELECT site, {FLOW_CASE} AS flow, week, sum(coalesce(hires, 0)) AS target_hires
        FROM spine WHERE {FLOW_CASE} IS NOT NULL GROUP BY ALL),
act AS (SELECT ev.site, d.flow, ev.event_week AS week, count(*) AS actual_hires
        FROM ev JOIN dflow d ON d.department = ev.department WHERE ev.kind = 'hire' GROUP BY ALL),
j AS (SELECT t.site, t.flow, t.week, t.target_hires,
             CASE WHEN t.week <= DATE '2026-03-21' THEN coalesce(a.actual_hires, 0) END AS actual_hires
      FROM tgt t LEFT JOIN act a ON a.site = t.site AND a.flow = t.flow AND a.week = t.week)
SELECT site, flow, week, CAST(row_number() OVER (PARTITION BY site, flow ORDER BY week) AS INTEGER) AS n,
       target_hires, actual_hires,
       CASE WHEN actual_hires IS NOT NULL THEN
         sum(actual_hires) OVER (PARTITION BY site, flow ORDER BY week)
         / nullif(sum(target_hires) OVER (PARTITION BY site, flow ORDER BY week), 0) END AS progress
FROM j"""

HIRES_VS_TERMS_SQL = f"""WITH {EVENTS_CTE},
ytd AS (SELECT * FROM ev WHERE event_date BETWEEN DATE '2026-01-01' AND DATE '2026-03-21')
SELECT site, department, 0 AS level, count(*) FILTER (WHERE kind = 'hire') AS hires,
       count(*) FILTER (WHERE kind = 'term') AS terms,
       count(*) FILTER (WHERE kind = 'hire') - count(*) FILTER (WHERE kind = 'term') AS net
FROM ytd GROUP BY site, department
UNION ALL
SELECT site, NULL, 1, count(*) FILTER (WHERE kind = 'hire'), count(*) FILTER (WHERE kind = 'term'),
       count(*) FILTER (WHERE kind = 'hire') - count(*) FILTER (WHERE kind = 'term')
FROM ytd GROUP BY site"""

TURNOVER_OUTLINE_SQL = f"""WITH {EVENTS_CTE},
t AS (SELECT * FROM ev WHERE kind = 'term' AND event_date BETWEEN DATE '2026-01-01' AND DATE '2026-03-21')
SELECT site, job, department, 0 AS level, count(*) AS terminations FROM t GROUP BY site, job, department
UNION ALL SELECT site, job, NULL, 1, count(*) FROM t GROUP BY site, job
UNION ALL SELECT site, NULL, NULL, 2, count(*) FROM t GROUP BY site
UNION ALL SELECT NULL, NULL, NULL, 3, count(*) FROM t"""

RECONCILE_CTE = f"""{PLAN_CTE}, {LABOR_ROWS_CTE}, {EVENTS_CTE},
rweeks AS (SELECT week FROM plan_weeks WHERE week BETWEEN DATE '2026-02-14' AND DATE '2026-03-21'),
plan_hc AS (SELECT site, week, sum(hc) AS plan_hc FROM plan WHERE week <= DATE '2026-03-21' GROUP BY ALL),
payroll AS (SELECT site, week, sum(headcount) AS payroll_hc FROM labor_rows
            WHERE week BETWEEN DATE '2026-02-14' AND DATE '2026-03-21' GROUP BY ALL),
latest AS (SELECT w.week, arg_max(e.site, (e.event_date, e.kind)) AS site,
                  arg_max(e.kind, (e.event_date, e.kind)) AS kind
           FROM rweeks w JOIN ev e ON e.event_date <= w.week GROUP BY w.week, e.employee),
hr AS (SELECT site, week, count(*) AS hr_hc FROM latest WHERE kind = 'hire' GROUP BY ALL),
rec AS (SELECT p.site, p.week, y.payroll_hc, h.hr_hc, p.plan_hc
        FROM plan_hc p LEFT JOIN payroll y ON y.site = p.site AND y.week = p.week
        LEFT JOIN hr h ON h.site = p.site AND h.week = p.week)"""

RECONCILE_HEADCOUNT_SQL = f"""WITH RECURSIVE {RECONCILE_CTE}
SELECT site, week, payroll_hc, coalesce(hr_hc, 0) AS hr_hc, plan_hc,
       lag(payroll_hc) OVER (PARTITION BY site ORDER BY week) AS prior_payroll_hc,
       payroll_hc / nullif(hr_hc, 0) - 1 AS payroll_vs_hr, payroll_hc / nullif(plan_hc, 0) - 1 AS payroll_vs_plan
FROM rec"""

AUDIT_ASSUMPTIONS_SQL = f"""WITH RECURSIVE {PLAN_CTE}, {LABOR_ROWS_CTE}, {EVENTS_CTE},
p AS (SELECT site, week, sum(hc) AS hc, sum(terminations) AS terminations, sum(hires) AS hires, avg(pph) AS pph
      FROM plan WHERE week <= DATE '2026-03-21' GROUP BY ALL),
lab AS (SELECT site, week, sum(headcount)::DOUBLE AS hc,
               CASE WHEN sum(hours_total) = 0 THEN 0.0 ELSE sum(units_gross) / sum(hours_total) END AS pph
        FROM labor_rows GROUP BY ALL),
mv AS (SELECT site, event_week AS week, count(*) FILTER (WHERE kind = 'term')::DOUBLE AS terminations,
              count(*) FILTER (WHERE kind = 'hire')::DOUBLE AS hires FROM ev GROUP BY ALL),
o AS (SELECT p.site, p.week, lab.hc, coalesce(mv.terminations, 0) AS terminations, coalesce(mv.hires, 0) AS hires,
             lab.pph
      FROM p LEFT JOIN lab ON lab.site = p.site AND lab.week = p.week
      LEFT JOIN mv ON mv.site = p.site AND mv.week = p.week),
pl AS (UNPIVOT p ON hc, terminations, hires, pph INTO NAME metric VALUE plan),
ol AS (UNPIVOT o ON hc, terminations, hires, pph INTO NAME metric VALUE observed)
SELECT k.site, k.week, k.metric, pl.plan, ol.observed, coalesce(pl.plan, 0) - coalesce(ol.observed, 0) AS diff
FROM (SELECT site, week, m AS metric FROM p, (SELECT unnest(['hc', 'terminations', 'hires', 'pph']) AS m)) k
LEFT JOIN pl ON pl.site = k.site AND pl.week = k.week AND pl.metric = k.metric
LEFT JOIN ol ON ol.site = k.site AND ol.week = k.week AND ol.metric = k.metric"""

TOP_DEPARTMENT_NEEDS_SQL = f"""WITH {STAFFING_SLICE_CTE},
sl AS (SELECT site, activity, coalesce(volume / (pph_used * 40), 0) - current_hc AS hc_gap
       FROM drivers WHERE week = DATE '2026-03-21'),
k AS (SELECT site, CASE WHEN hc_gap > 0 THEN 'shortage' ELSE 'surplus' END AS kind, activity, hc_gap
      FROM sl WHERE hc_gap <> 0),
r AS (SELECT *, row_number() OVER (PARTITION BY site, kind ORDER BY abs(hc_gap) DESC, activity) AS rank FROM k)
SELECT site, kind, CAST(rank AS INTEGER) AS rank, activity, hc_gap FROM r WHERE rank <= 3"""

SITE_SCORECARD_SQL = f"""WITH {LABOR_ROWS_CTE},
lab AS (SELECT site,
          CASE WHEN count(*) FILTER (WHERE week = DATE '2026-03-21') = 0 THEN NULL
               WHEN coalesce(sum(hours_total) FILTER (WHERE week = DATE '2026-03-21'), 0) = 0 THEN 0.0
               ELSE sum(hours_ot) FILTER (WHERE week = DATE '2026-03-21')
                    / sum(hours_total) FILTER (WHERE week = DATE '2026-03-21') END AS ot_last,
          CASE WHEN count(*) FILTER (WHERE week = DATE '2026-03-14') = 0 THEN NULL
               WHEN coalesce(sum(hours_total) FILTER (WHERE week = DATE '2026-03-14'), 0) = 0 THEN 0.0
               ELSE sum(hours_ot) FILTER (WHERE week = DATE '2026-03-14')
                    / sum(hours_total) FILTER (WHERE week = DATE '2026-03-14') END AS ot_prev,
          CASE WHEN count(*) FILTER (WHERE week = DATE '2026-03-21') = 0 THEN NULL
               WHEN coalesce(sum(hours_total) FILTER (WHERE week = DATE '2026-03-21'), 0) = 0 THEN 0.0
               ELSE sum(units_gross) FILTER (WHERE week = DATE '2026-03-21')
                    / sum(hours_total) FILTER (WHERE week = DATE '2026-03-21') END AS pph_last
        FROM labor_rows GROUP BY site),
pr AS (SELECT trim(site) AS site, ot_goal, pph_goal,
         CASE WHEN trim(target_absenteeism) LIKE '%\\%' ESCAPE '\\'
              THEN TRY_CAST(trim(rtrim(trim(target_absenteeism), '%')) AS DECIMAL(38,10))::DOUBLE / 100
              ELSE TRY_CAST(trim(target_absenteeism) AS DECIMAL(38,10))::DOUBLE END AS ab,
         CASE WHEN trim(target_turnover) LIKE '%\\%' ESCAPE '\\'
              THEN TRY_CAST(trim(rtrim(trim(target_turnover), '%')) AS DECIMAL(38,10))::DOUBLE / 100
              ELSE TRY_CAST(trim(target_turnover) AS DECIMAL(38,10))::DOUBLE END AS tt
       FROM site_targets),
ps AS (SELECT site, avg(ot_goal) AS og, avg(pph_goal) AS pg, avg(ab) AS ab, avg(tt) AS tt FROM pr
       WHERE site IS NOT NULL GROUP BY site),
nt AS (SELECT avg(ot_goal) AS og, avg(pph_goal) AS pg FROM pr WHERE site IS NULL),
sr AS (SELECT lab.site, ot_last, ot_prev, coalesce(ps.og, (SELECT og FROM nt)) AS ot_goal, pph_last,
              coalesce(ps.pg, (SELECT pg FROM nt)) AS pph_goal, coalesce(ps.ab, 0.10) AS absenteeism,
              1 - coalesce(ps.ab, 0.10) AS attendance, ps.tt AS turnover_target
       FROM lab LEFT JOIN ps ON ps.site = lab.site)
SELECT * FROM sr
UNION ALL
SELECT NULL, avg(ot_last), avg(ot_prev), avg(ot_goal), avg(pph_last), avg(pph_goal), avg(absenteeism),
       avg(attendance), avg(turnover_target) FROM sr"""
