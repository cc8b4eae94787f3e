"""Jobs that review plans against payroll, the HR roster, attendance and invoices, and demand by category."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..plans import loads, reviews, workforce
from ..plans.sheets import consolidate_headcount
from ..session import work_path
from ..sources.tables import write_and_reload
from .facts import (ACTIVITIES_SQL, DEMAND_FACT_CTE, INVOICING_FACT_CTE, LABOR_ROWS_CTE, PLANNED_SITES_SQL,
                    RECEIPTS_FACT_CTE)
from .inputs import Inputs
from .planning import EVENTS_CTE, FLOW_CASE, PLAN_CTE
from .workbooks import HC_SHEET_CONSOLIDATION_SQL as HEADCOUNT_SHEETS


def absenteeism_trailing(spark: SparkSession, base: str) -> DataFrame:
    """Observed and trailing absenteeism per site and week beside the planned one."""
    inputs = Inputs(spark, base)
    return reviews.absenteeism_trailing(inputs.raw("attendance"), inputs.site_plan)


def demand_by_category(spark: SparkSession, base: str) -> DataFrame:
    """Planned casegoods and upholstery per site and week, with totals and running weekly means."""
    return reviews.demand_by_category(Inputs(spark, base).demand_fact)


def plan_accuracy_by_lead(spark: SparkSession, base: str) -> DataFrame:
    """How much of each plan load was invoiced later, by weeks of lead."""
    inputs = Inputs(spark, base)
    return reviews.plan_accuracy_by_lead(inputs.raw("supply_plan"), inputs.raw("item_master"), inputs.invoicing_fact)


def new_hire_turnover(spark: SparkSession, base: str) -> DataFrame:
    """Share of new hires who leave within 30 and 90 days, per site and month of hire."""
    return workforce.new_hire_turnover(Inputs(spark, base).raw("hr_events"))


def department_reconciliation(spark: SparkSession, base: str) -> DataFrame:
    """Payroll, HR-roster and plan headcount per site and activity, planned growth and recent terminations."""
    inputs = Inputs(spark, base)
    return workforce.department_reconciliation(inputs.labor_rows, inputs.raw("labor_rollups"), inputs.raw("hr_events"),
                                               inputs.site_plan)


def activity_plan_audit(spark: SparkSession, base: str) -> DataFrame:
    """Planned terminations, hires, productivity and absenteeism of each activity against what was observed."""
    inputs = Inputs(spark, base)
    return workforce.activity_plan_audit(inputs.labor_rows, inputs.raw("labor_rollups"), inputs.raw("hr_events"),
                                         inputs.raw("attendance"), inputs.site_plan)


def capacity_requirement_review(spark: SparkSession, base: str) -> DataFrame:
    """Planned capacity beside the headcount that demand requires, per site, flow and planned week."""
    i = Inputs(spark, base)
    return reviews.capacity_requirement_review(i.site_plan, i.labor_rows, i.demand_fact, i.receipts_fact, i.invoicing_fact)


def plan_change_history(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """The weekly full loads of the demand plan as a stored history of changes."""
    history = loads.plan_change_history(Inputs(spark, base).raw("supply_plan"))
    return write_and_reload(spark, history, out or work_path(spark, "plans", "changes", unique=True))


def forecast_backtest(spark: SparkSession, base: str) -> DataFrame:
    """Whether correcting the demand plan by past fulfillment would have brought it closer to what was invoiced."""
    inputs = Inputs(spark, base)
    return loads.forecast_backtest(inputs.raw("supply_plan"), inputs.raw("item_master"), inputs.invoicing_fact)


def fact_load_audit(spark: SparkSession, base: str) -> DataFrame:
    """Every raw row behind the four facts: kept, or left out and why."""
    return loads.fact_load_audit(*map(Inputs(spark, base).raw, (
        "supply_plan", "item_master", "item_prices", "receipt_lines", "invoice_lines", "labor_rollups")))


def workbook_plan_check(spark: SparkSession, base: str) -> DataFrame:
    """Whether the planners' headcount sheets add up, week by week, and agree with payroll and the plan."""
    inputs = Inputs(spark, base)
    return workforce.headcount_sheet_check(consolidate_headcount(inputs.raw("sheet_rows")), inputs.raw("site_targets"),
                                           inputs.labor_rows, inputs.site_plan)


# --- SQL statements of the same results -------------------------------------------------------------

NEW_HIRE_TURNOVER_SQL = """WITH e AS (
  SELECT DISTINCT employee, event_date, kind, site FROM hr_events WHERE event_date <= DATE '2026-03-21'),
h AS (
  SELECT h.site, date_trunc('month', h.event_date)::DATE AS month, min(t.event_date) - h.event_date AS stayed
  FROM e h LEFT JOIN e t ON t.employee = h.employee AND t.kind = 'term' AND t.event_date >= h.event_date
  WHERE h.kind = 'hire' GROUP BY h.employee, h.event_date, h.site),
m AS (
  SELECT site, month, count(*) AS hires,
         CASE WHEN last_day(month) + 30 <= DATE '2026-03-21' THEN count(*) FILTER (WHERE stayed <= 30) END AS left_30,
         CASE WHEN last_day(month) + 90 <= DATE '2026-03-21' THEN count(*) FILTER (WHERE stayed <= 90) END AS left_90
  FROM h GROUP BY site, month)
SELECT *, left_30 / hires AS turnover_30, left_90 / hires AS turnover_90 FROM m"""

DEPARTMENT_CTE = "dept AS (SELECT department, min(trim(activity)) AS activity FROM labor_rollups GROUP BY department)"

DEPARTMENT_RECONCILIATION_SQL = f"""WITH RECURSIVE {PLAN_CTE}, {LABOR_ROWS_CTE}, {EVENTS_CTE}, {DEPARTMENT_CTE},
latest AS (SELECT w.week, arg_max(e, (e.event_date, e.kind)) AS e
           FROM (VALUES (DATE '2026-03-14'), (DATE '2026-03-21')) w(week) JOIN ev e ON e.event_date <= w.week
           GROUP BY w.week, e.employee),
hr AS (SELECT e.site AS site, activity, count(*) FILTER (WHERE week = DATE '2026-03-21') AS hr_hc,
              count(*) FILTER (WHERE week = DATE '2026-03-14') AS hr_prev
       FROM latest JOIN dept ON dept.department = e.department WHERE e.kind = 'hire' GROUP BY ALL),
pay AS (SELECT site, activity, sum(headcount) FILTER (WHERE week = DATE '2026-03-21') AS payroll_hc,
               sum(headcount) FILTER (WHERE week = DATE '2026-03-14') AS payroll_prev FROM labor_rows GROUP BY ALL),
gone AS (SELECT site, activity, count(*) AS terms_13 FROM ev JOIN dept USING (department)
         WHERE kind = 'term' AND event_week BETWEEN DATE '2025-12-27' AND DATE '2026-03-21' GROUP BY ALL),
p AS (SELECT site, activity, max(hc) FILTER (WHERE week = DATE '2026-03-21') AS plan_hc,
             max(hc) FILTER (WHERE week = DATE '2026-05-16') AS plan_hc_8,
             max(hc) FILTER (WHERE week = DATE '2026-07-11') AS plan_hc_16 FROM plan GROUP BY ALL),
s AS (SELECT site, activity, coalesce(payroll_hc, 0) AS payroll_hc, coalesce(payroll_prev, 0) AS payroll_prev,
             coalesce(hr_hc, 0) AS hr_hc, coalesce(hr_prev, 0) AS hr_prev, plan_hc, plan_hc_8, plan_hc_16,
             plan_hc_8 - plan_hc AS growth_8, plan_hc_16 - plan_hc AS growth_16, coalesce(terms_13, 0) AS terms_13
      FROM p LEFT JOIN pay USING (site, activity) LEFT JOIN hr USING (site, activity) LEFT JOIN gone USING (site, activity))
SELECT * FROM s
UNION ALL SELECT site, NULL, sum(payroll_hc), sum(payroll_prev), sum(hr_hc), sum(hr_prev), sum(plan_hc), sum(plan_hc_8),
                 sum(plan_hc_16), sum(growth_8), sum(growth_16), sum(terms_13) FROM s GROUP BY site"""

ACTIVITY_PLAN_AUDIT_SQL = f"""WITH RECURSIVE {PLAN_CTE}, {LABOR_ROWS_CTE}, {EVENTS_CTE}, {DEPARTMENT_CTE},
s AS (SELECT site, activity, avg(coalesce(terminations, 0)) AS terminations, avg(coalesce(hires, 0)) AS hires,
             avg(pph) FILTER (WHERE week >= DATE '2026-02-21') AS pph,
             avg(absenteeism) FILTER (WHERE week >= DATE '2026-02-21') AS absenteeism
      FROM plan WHERE week <= DATE '2026-03-21' GROUP BY ALL),
p AS (SELECT * FROM s UNION ALL
      SELECT site, NULL, sum(terminations), sum(hires), avg(pph), avg(absenteeism) FROM s GROUP BY site),
moves AS (SELECT site, activity, kind FROM ev JOIN dept USING (department)
          WHERE activity IN {ACTIVITIES_SQL} AND event_week BETWEEN DATE '2026-01-03' AND DATE '2026-03-21'),
mv AS (SELECT site, activity, count(*) FILTER (WHERE kind = 'term') / 12 AS terminations,
              count(*) FILTER (WHERE kind = 'hire') / 12 AS hires FROM moves GROUP BY GROUPING SETS ((site, activity), (site))),
lab AS (SELECT site, activity, sum(units_gross) / nullif(sum(hours_total), 0) AS pph FROM labor_rows
        WHERE week BETWEEN DATE '2026-02-21' AND DATE '2026-03-21' GROUP BY GROUPING SETS ((site, activity), (site))),
att AS (SELECT DISTINCT * FROM attendance WHERE work_date BETWEEN DATE '2026-02-15' AND DATE '2026-03-21'
        AND trim(activity) IN {ACTIVITIES_SQL} AND absent_hours IS NOT NULL AND scheduled_hours IS NOT NULL),
ab AS (SELECT site, activity, sum(absent_hours) / nullif(sum(scheduled_hours), 0) AS absenteeism
       FROM (SELECT * REPLACE (trim(site) AS site, trim(activity) AS activity) FROM att)
       GROUP BY GROUPING SETS ((site, activity), (site))),
o AS (SELECT p.site, p.activity, unnest(['terminations', 'hires', 'pph', 'absenteeism']) AS metric,
             unnest([p.terminations, p.hires, p.pph, p.absenteeism]) AS plan,
             unnest([coalesce(mv.terminations, 0), coalesce(mv.hires, 0), lab.pph, ab.absenteeism]) AS observed
      FROM p LEFT JOIN mv ON mv.site = p.site AND mv.activity IS NOT DISTINCT FROM p.activity
      LEFT JOIN lab ON lab.site = p.site AND lab.activity IS NOT DISTINCT FROM p.activity
      LEFT JOIN ab ON ab.site = p.site AND ab.activity IS NOT DISTINCT FROM p.activity)
SELECT *, coalesce(plan, 0) - coalesce(observed, 0) AS diff FROM o"""

PLAN_CHANGE_HISTORY_SQL = """WITH loads AS (
  SELECT snapshot, row_number() OVER (ORDER BY snapshot) AS n, lead(snapshot) OVER (ORDER BY snapshot) AS next
  FROM (SELECT DISTINCT snapshot FROM supply_plan WHERE snapshot IS NOT NULL)),
e AS (SELECT item, trim(site) AS site, week, n, snapshot, next,
             round(sum(coalesce(qty, 0)::DECIMAL(18, 6)), 3)::DOUBLE AS qty
      FROM supply_plan JOIN loads USING (snapshot) GROUP BY ALL),
c AS (SELECT *, n - 1 IS DISTINCT FROM lag(n) OVER w OR qty <> lag(qty) OVER w AS starts FROM e
      WINDOW w AS (PARTITION BY item, site, week ORDER BY n)),
r AS (SELECT *, count(*) FILTER (WHERE starts) OVER (PARTITION BY item, site, week ORDER BY n) AS run FROM c)
SELECT item, site, week, any_value(qty) AS qty, min(snapshot) AS valid_from,
       CASE WHEN count(next) = count(*) THEN max(next) END AS valid_to
FROM r GROUP BY item, site, week, run"""

FORECAST_BACKTEST_SQL = f"""WITH {INVOICING_FACT_CTE},
inv AS (SELECT site, week, sum(coalesce(billable_units, 0) + coalesce(ecomm_units, 0)) AS invoiced
        FROM invoicing_fact GROUP BY ALL),
p AS (SELECT trim(site) AS site, snapshot::DATE AS loaded, snapshot, week, coalesce(sum(qty), 0) AS planned,
             (week - (snapshot::DATE + (6 - dayofweek(snapshot))::INTEGER)) // 7 AS lead
      FROM supply_plan WHERE week <= DATE '2026-03-21' AND trim(site) IN {PLANNED_SITES_SQL}
        AND item IN (SELECT item FROM item_master WHERE sellable = 'Y') GROUP BY ALL),
e AS (SELECT p.*, coalesce(invoiced, 0) AS invoiced, coalesce(invoiced, 0) / nullif(planned, 0) AS factor
      FROM p LEFT JOIN inv USING (site, week) WHERE lead >= 0),
k AS (SELECT e.site, e.lead, e.planned, e.invoiced, e.planned * avg(x.factor) AS corrected
      FROM e JOIN e x ON x.site = e.site AND x.lead = e.lead AND x.week < e.loaded
      GROUP BY e.site, e.lead, e.snapshot, e.week, e.planned, e.invoiced HAVING count(x.factor) > 0)
SELECT (grouping(site) + grouping(lead))::INTEGER AS level, site, lead, count(*) AS scored, sum(planned) AS planned,
       sum(corrected) AS corrected, sum(invoiced) AS invoiced,
       sum(abs(planned - invoiced)) / nullif(sum(invoiced), 0) AS error_plan,
       sum(abs(corrected - invoiced)) / nullif(sum(invoiced), 0) AS error_corrected
FROM k GROUP BY GROUPING SETS ((site, lead), (lead), ()) HAVING count(*) > 0"""

FACT_LOAD_AUDIT_SQL = f"""WITH s AS (
  SELECT 'supply_plan' AS source, CASE
      WHEN snapshot IS DISTINCT FROM (SELECT max(snapshot) FROM supply_plan) THEN 'snapshot'
      WHEN week IS NULL OR week > DATE '2026-09-21' THEN 'period'
      WHEN site IS NULL OR trim(site) NOT IN {PLANNED_SITES_SQL} THEN 'site'
      WHEN NOT EXISTS (FROM item_master i WHERE i.item = t.item) THEN 'unknown_item'
      WHEN NOT EXISTS (FROM item_master i WHERE i.item = t.item AND sellable = 'Y') THEN 'not_sellable'
      ELSE 'kept' END AS outcome, t::VARCHAR AS line, qty AS quantity,
    greatest(1, (SELECT count(*) FROM item_prices p WHERE p.item = t.item)) AS times
  FROM supply_plan t
  UNION ALL SELECT 'receipt_lines', CASE
      WHEN site IS NULL OR trim(site) NOT IN {PLANNED_SITES_SQL} THEN 'site'
      WHEN item_class IS NULL OR NOT item_class ILIKE 'z%' OR item_class ILIKE '%k' THEN 'item_class'
      ELSE 'kept' END, t::VARCHAR, coalesce(po_pcs, 0) + coalesce(production_pcs, 0) + coalesce(transfer_in_pcs, 0)
    + coalesce(transfer_out_pcs, 0), 1 FROM receipt_lines t
  UNION ALL SELECT 'invoice_lines', CASE
      WHEN fiscal_week IS NULL OR fiscal_week < DATE '2020-01-01' THEN 'period'
      WHEN warehouse IS NULL OR trim(warehouse) NOT IN {PLANNED_SITES_SQL} THEN 'site'
      ELSE 'kept' END, t::VARCHAR, coalesce(other_qty_shipped, 0) + coalesce(express_qty_shipped, 0), 1 FROM invoice_lines t
  UNION ALL SELECT 'labor_rollups', CASE
      WHEN week IS NULL OR week < DATE '2026-01-24' OR week >= DATE '2026-03-22' THEN 'period'
      WHEN site IS NULL OR trim(site) NOT IN ('1','15','17','28','5','ECR') THEN 'site'
      WHEN activity IS NULL OR trim(activity) NOT IN {ACTIVITIES_SQL} THEN 'activity'
      ELSE 'kept' END, t::VARCHAR, coalesce(hours_regular, 0) + coalesce(hours_ot, 0) + coalesce(hours_temp, 0), 1
    FROM labor_rollups t)
SELECT source, outcome, count(*) AS raw_rows, count(*) - count(DISTINCT line) AS repeats,
       sum(CASE WHEN outcome = 'kept' THEN times ELSE 0 END) AS counted, sum(coalesce(quantity, 0)) AS quantity
FROM s GROUP BY source, outcome"""

WORKBOOK_PLAN_CHECK_SQL = f"""WITH RECURSIVE {PLAN_CTE}, {LABOR_ROWS_CTE},
h AS (SELECT *, lag(final_hc) OVER (PARTITION BY file ORDER BY row_no) AS before FROM ({HEADCOUNT_SHEETS})),
c AS (SELECT h.* EXCLUDE (site), site AS site_code,
             (SELECT min(trim(t.site)) FROM site_targets t WHERE lower(trim(t.site_code)) = lower(trim(h.site))) AS site FROM h),
pay AS (SELECT site, week, sum(headcount) AS hc FROM labor_rows GROUP BY ALL),
p AS (SELECT site, week, sum(hc) AS hc FROM plan GROUP BY ALL)
SELECT file, row_no, site_code, c.site, c.week, dept_hc,
       final_hc - (dept_hc - coalesce(terminations, 0) - coalesce(leave, 0) + coalesce(hires, 0)) AS final_diff,
       dept_hc - before AS carry_diff, dept_hc - pay.hc AS payroll_diff, dept_hc - p.hc AS plan_diff
FROM c LEFT JOIN pay ON pay.site = c.site AND pay.week = c.week LEFT JOIN p ON p.site = c.site AND p.week = c.week"""

CAPACITY_REQUIREMENT_REVIEW_SQL = f"""WITH RECURSIVE {PLAN_CTE}, {LABOR_ROWS_CTE}, {DEMAND_FACT_CTE}, {RECEIPTS_FACT_CTE},
{INVOICING_FACT_CTE},
planned AS (
  SELECT site, {FLOW_CASE} AS flow, week, sum(working_hc) FILTER (WHERE hours = 40) AS working_hc,
         sum(capacity) FILTER (WHERE hours = 40) AS cap_40, sum(capacity) FILTER (WHERE hours = 45) AS cap_45,
         sum(capacity) FILTER (WHERE hours = 50) AS cap_50, sum(capacity) FILTER (WHERE hours = 55) AS cap_55
  FROM ladder WHERE week > DATE '2026-03-21' AND {FLOW_CASE} IS NOT NULL GROUP BY ALL),
volumes AS (
  SELECT site, week, 'outbound' AS flow, sum(qty)::DOUBLE AS v FROM demand_fact GROUP BY ALL
  UNION ALL
  SELECT site, week, 'inbound', sum(coalesce(po_pcs, 0) + coalesce(production_pcs, 0) + coalesce(transfer_in_pcs, 0))
  FROM receipts_fact GROUP BY ALL),
online AS (
  SELECT site, coalesce(sum(ecomm_units), 0)
               / nullif(coalesce(sum(billable_units), 0) + coalesce(sum(ecomm_units), 0), 0) AS mix
  FROM invoicing_fact GROUP BY ALL),
rates AS (
  SELECT site, activity, avg(pph) AS pph, coalesce(sum(units_uph), 0) / nullif(sum(units_gross), 0) AS uph
  FROM labor_rows GROUP BY ALL),
needs AS (
  SELECT v.site, v.week, v.flow, coalesce(nullif(r.pph, 0), 15) AS pph,
         v.v * CASE a.activity WHEN 'shipping' THEN 1 - coalesce(o.mix, 0) WHEN 'ecomm' THEN coalesce(o.mix, 0)
                    WHEN 'uph_receiving' THEN coalesce(r.uph, 0) ELSE 1 - coalesce(r.uph, 0) END AS volume
  FROM volumes v
  JOIN (VALUES ('outbound', 'shipping'), ('outbound', 'ecomm'), ('inbound', 'uph_receiving'), ('inbound', 'cg_receiving'))
       a(flow, activity) ON a.flow = v.flow
  LEFT JOIN online o ON o.site = v.site
  LEFT JOIN rates r ON r.site = v.site AND r.activity = a.activity),
required AS (SELECT site, week, flow, sum(volume) AS volume, sum(volume / (pph * 40)) AS required_hc FROM needs GROUP BY ALL)
SELECT p.*, r.volume, r.required_hc, p.working_hc - r.required_hc AS hc_diff
FROM planned p LEFT JOIN required r ON r.site = p.site AND r.week = p.week AND r.flow = p.flow"""
