"""Jobs for overtime, channel and forecast analysis, storage space and reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators import calendar as cal
from ..operators.joins import latest_snapshot as latest_rows
from ..operators.joins import enrich_items as enrich
from ..plans import forecast as fc
from ..plans import overtime as ot
from ..plans import reports as rp
from ..plans.measures import pph_trend
from ..plans.model import report_slice, star_join, volume_across
from .facts import (DEMAND_FACT_CTE, INVOICING_FACT_CTE, LABOR_FACT_CTE, LABOR_ROWS_CTE, PLANNED_SITES_SQL,
                    RECEIPTS_FACT_CTE)
from .inputs import Inputs


def ot_alert(spark: SparkSession, base: str) -> DataFrame:
    """Site weeks whose overtime share exceeds 5%, with a label."""
    return ot.ot_alert(Inputs(spark, base).labor_rows)


def ot_status(spark: SparkSession, base: str) -> DataFrame:
    """Year-to-date overtime status per site, per activity and in total."""
    i = Inputs(spark, base)
    return ot.ot_status(i.labor_rows, i.raw("site_targets"))


def ot_year_to_date(spark: SparkSession, base: str) -> DataFrame:
    """Year-to-date overtime hours, cost and share per site."""
    return ot.ot_year_to_date(Inputs(spark, base).labor_rows)


def ot_cost_by_department(spark: SparkSession, base: str) -> DataFrame:
    """Year-to-date overtime hours and cost per site and department, with shares of pay and of site OT cost."""
    return ot.ot_cost_by_department(Inputs(spark, base).labor_rows)

def ot_trend(spark: SparkSession, base: str) -> DataFrame:
    """Five-week overtime trend per site."""
    return ot.ot_trend(Inputs(spark, base).labor_rows)


def ot_week_comparison(spark: SparkSession, base: str) -> DataFrame:
    """Network overtime this week against last week."""
    return ot.ot_week_comparison(Inputs(spark, base).labor_rows)


def ot_matrix(spark: SparkSession, base: str) -> DataFrame:
    """Year-to-date overtime rate by site and activity with margins."""
    return ot.ot_matrix(Inputs(spark, base).labor_rows)


def channel_history(spark: SparkSession, base: str) -> DataFrame:
    """Last 18 weeks of invoiced units, dollars and selling price per channel."""
    return fc.channel_history(Inputs(spark, base).invoicing_fact)


def channel_split(spark: SparkSession, base: str) -> DataFrame:
    """Billable and e-commerce shares per site and week."""
    return fc.channel_split(Inputs(spark, base).invoicing_fact)


def cumulative_invoice_average(spark: SparkSession, base: str) -> DataFrame:
    """Running weekly average of invoiced units and dollars per site since the start of the year."""
    return fc.cumulative_invoice_average(Inputs(spark, base).invoicing_fact)


def accuracy_by_lead(spark: SparkSession, base: str) -> DataFrame:
    """Mean fulfillment factor by site, lead and category with subtotals."""
    return fc.accuracy_by_lead(Inputs(spark, base).raw("fulfillment_factors"))


def blend_accuracy(spark: SparkSession, base: str) -> DataFrame:
    """CG and UPH fulfillment factors blended per site and lead."""
    return fc.blend_accuracy(Inputs(spark, base).raw("fulfillment_factors"))


def adjust_forecast(spark: SparkSession, base: str) -> DataFrame:
    """Planned demand adjusted by fulfillment factors per site and week."""
    i = Inputs(spark, base)
    return fc.adjust_forecast(i.demand_fact, i.raw("fulfillment_factors"))


def fulfillment_factor_history(spark: SparkSession, base: str) -> DataFrame:
    """Fulfillment factors derived from past plan loads and later shipped units."""
    i = Inputs(spark, base)
    return fc.fulfillment_factor_history(i.raw("supply_plan"), i.raw("item_master"), i.raw("labor_rollups"))


def plan_revisions(spark: SparkSession, base: str) -> DataFrame:
    """Planned pieces per site and ship week in every plan load, with the change from the previous load."""
    i = Inputs(spark, base)
    return fc.plan_revisions(i.raw("supply_plan"), i.raw("item_master"))


def project_inventory(spark: SparkSession, base: str) -> DataFrame:
    """Projected storage stock per site, category and week."""
    return fc.project_inventory(Inputs(spark, base).raw("space_plan"))


def space_utilization(spark: SparkSession, base: str) -> DataFrame:
    """Storage utilization per site, category and week with a site total."""
    return fc.space_utilization(Inputs(spark, base).raw("space_plan"))


def demand_volume_matrix(spark: SparkSession, base: str) -> DataFrame:
    """Planned outbound pieces, weeks down and sites across."""
    return rp.demand_volume_matrix(Inputs(spark, base).demand_fact)


def inbound_volume_matrix(spark: SparkSession, base: str) -> DataFrame:
    """Received pieces, weeks down and divisions across."""
    return rp.inbound_volume_matrix(Inputs(spark, base).receipts_fact)


def receipts_outline(spark: SparkSession, base: str) -> DataFrame:
    """Purchase-order pieces by site then week with subtotals."""
    return rp.receipts_outline(Inputs(spark, base).receipts_fact)


def invoicing_by_week(spark: SparkSession, base: str) -> DataFrame:
    """Invoiced units and amounts by week and site with totals."""
    return rp.invoicing_by_week(Inputs(spark, base).invoicing_fact)


def units_by_category(spark: SparkSession, base: str) -> DataFrame:
    """Casegoods and upholstery units by week, site and activity with a network total."""
    return rp.units_by_category(Inputs(spark, base).labor_rows)


def demand_asp(spark: SparkSession, base: str) -> DataFrame:
    """Average value per planned piece for every grouping of site and week."""
    return rp.demand_asp(Inputs(spark, base).demand_fact)


def drill_through(spark: SparkSession, base: str) -> DataFrame:
    """Raw receipt lines behind the site 17, week 2026-03-21 receipts cell."""
    return rp.drill_through(Inputs(spark, base).raw("receipt_lines"))


def preview_receipts(spark: SparkSession, base: str) -> DataFrame:
    """The ten most recent receipts-fact rows of site 17."""
    return rp.preview_receipts(Inputs(spark, base).receipts_fact)


def metric_labels(spark: SparkSession, base: str) -> DataFrame:
    """Display text for weekly site labor metrics."""
    return rp.metric_labels(Inputs(spark, base).labor_rows)


def latest_snapshot(spark: SparkSession, base: str) -> DataFrame:
    """Supply-plan rows of the most recent load."""
    return latest_rows(Inputs(spark, base).raw("supply_plan"))


def enrich_items(spark: SparkSession, base: str) -> DataFrame:
    """Supply-plan rows of sellable items with division, price and value."""
    i = Inputs(spark, base)
    return enrich(i.raw("supply_plan"), i.raw("item_master"), i.raw("item_prices")).select(
        "snapshot", "item", "site", "week", "qty", "division", "price", "value")


def date_hierarchy(spark: SparkSession, base: str) -> DataFrame:
    """Day table for the invoice dates: whole calendar years with quarter, month and day."""
    return cal.date_hierarchy(Inputs(spark, base).raw("invoice_lines"), "invoice_date")


def star_join_labor(spark: SparkSession, base: str) -> DataFrame:
    """Every labor row described by its site, calendar and activity attributes."""
    i = Inputs(spark, base)
    return star_join(i.raw("labor_rollups"), i.raw("site_targets"))


def slice_facts(spark: SparkSession, base: str) -> DataFrame:
    """Site 17, February 2026, outbound flow applied to each fact it relates to, totalled per fact."""
    i = Inputs(spark, base)
    return report_slice(i.labor_fact, i.demand_fact, i.receipts_fact, i.invoicing_fact)


def drill_across_volume(spark: SparkSession, base: str) -> DataFrame:
    """Outbound, inbound, invoiced and labor figures side by side per site and week."""
    i = Inputs(spark, base)
    return volume_across(i.labor_fact, i.demand_fact, i.receipts_fact, i.invoicing_fact)


def planning_calendar(spark: SparkSession, base: str) -> DataFrame:
    """Planning day calendar for the whole years the payroll roll-up spans."""
    return cal.calendar_for(Inputs(spark, base).raw("labor_rollups"), "week")


def fiscal_calendar(spark: SparkSession, base: str) -> DataFrame:
    """Fiscal (4-4-5) month of every day from the fiscal start through the last planned week."""
    return cal.fiscal_calendar_until(Inputs(spark, base).site_plan, "week")


def pph_trailing(spark: SparkSession, base: str) -> DataFrame:
    """Five-week trailing productivity per site and activity on a gap-free week spine."""
    return pph_trend(Inputs(spark, base).labor_rows)


# --- SQL statements of the same results -------------------------------------------------------------

YTD_CTE = f"""{LABOR_ROWS_CTE},
y AS (SELECT * FROM labor_rows WHERE week BETWEEN DATE '2026-01-01' AND DATE '2026-03-21')"""


def _rate_sql(ot: str, total: str) -> str:
    return f"CASE WHEN {total} IS NULL OR {total} = 0 THEN 0.0 ELSE {ot} / {total} END"


OT_ALERT_SQL = f"""WITH {LABOR_ROWS_CTE},
r AS (SELECT site, week, {_rate_sql('sum(hours_ot)', 'sum(hours_total)')} AS ot_rate FROM labor_rows GROUP BY ALL)
SELECT site, week, ot_rate, coalesce(ot_rate > 0.05, false) AS high,
       CASE WHEN coalesce(ot_rate > 0.05, false) THEN '🚨 High OT Risk (' ELSE '✅ OT Normal (' END
       || coalesce(format('{{:.1f}}%', round((ot_rate * 100)::DECIMAL(38,10), 1)::DOUBLE), '') || ')' AS label
FROM r"""

OT_STATUS_SQL = f"""WITH {YTD_CTE},
g AS (SELECT 'site' AS dimension, site AS name, sum(hours_regular) AS rh, sum(hours_ot) AS oh,
             sum(hours_total) AS th FROM y GROUP BY site
      UNION ALL SELECT 'activity', activity, sum(hours_regular), sum(hours_ot), sum(hours_total) FROM y GROUP BY activity
      UNION ALL SELECT 'total', NULL, sum(hours_regular), sum(hours_ot), sum(hours_total) FROM y),
goals AS (SELECT trim(activity) AS name, avg(ot_goal) AS goal FROM site_targets WHERE site IS NULL GROUP BY ALL),
r AS (SELECT g.dimension, g.name, rh, oh, th, {_rate_sql('oh', 'th')} AS ot_rate,
             CASE WHEN g.dimension = 'activity' THEN goals.goal ELSE 0.0833 END AS goal
      FROM g LEFT JOIN goals ON g.dimension = 'activity' AND goals.name = g.name)
SELECT dimension, name, rh AS regular_hours, oh AS ot_hours, th AS total_hours, ot_rate, goal,
       CASE WHEN ot_rate <= 0.05 THEN 'NORMAL' WHEN ot_rate > goal THEN 'HIGH' ELSE 'MEDIUM' END AS status
FROM r"""

OT_YEAR_TO_DATE_SQL = f"""WITH {YTD_CTE},
s AS (SELECT site, sum(hours_ot) AS ot_hours, sum(pay_ot) AS ot_cost,
             {_rate_sql('sum(hours_ot)', 'sum(hours_total)')} AS ot_rate FROM y GROUP BY site),
n AS (SELECT sum(hours_ot) AS ot_hours, sum(pay_ot) AS ot_cost,
             {_rate_sql('sum(hours_ot)', 'sum(hours_total)')} AS ot_rate FROM y)
SELECT site, ot_hours, ot_cost, ot_hours / nullif((SELECT ot_hours FROM n), 0) AS share, ot_rate,
       ot_rate > 0.05 AS above, NULL::BIGINT AS sites_above FROM s
UNION ALL
SELECT NULL, ot_hours, ot_cost, 1.0, ot_rate, NULL, (SELECT count(*) FILTER (WHERE ot_rate > 0.05) FROM s) FROM n"""

OT_COST_BY_DEPARTMENT_SQL = f"""WITH {YTD_CTE},
d AS (SELECT site, department, max(department_name) AS department_name, sum(hours_ot) AS ot_hours,
             sum(hours_total) AS total_hours, sum(pay_ot) AS ot_cost, sum(pay_total) AS total_pay
      FROM y GROUP BY ALL)
SELECT site, department, department_name, ot_hours, total_hours, {_rate_sql('ot_hours', 'total_hours')} AS ot_rate,
       ot_cost, total_pay, ot_cost / nullif(total_pay, 0) AS ot_pay_share,
       ot_cost / nullif(sum(ot_cost) OVER (PARTITION BY site), 0) AS site_cost_share
FROM d"""

OT_TREND_SQL = f"""WITH {LABOR_ROWS_CTE},
r AS (SELECT site, week, {_rate_sql('sum(hours_ot)', 'sum(hours_total)')} AS ot_rate FROM labor_rows
      WHERE week BETWEEN DATE '2026-02-21' AND DATE '2026-03-21' GROUP BY ALL),
w AS (SELECT site,
             max(ot_rate) FILTER (WHERE week = DATE '2026-02-21') AS rate_1,
             max(ot_rate) FILTER (WHERE week = DATE '2026-02-28') AS rate_2,
             max(ot_rate) FILTER (WHERE week = DATE '2026-03-07') AS rate_3,
             max(ot_rate) FILTER (WHERE week = DATE '2026-03-14') AS rate_4,
             max(ot_rate) FILTER (WHERE week = DATE '2026-03-21') AS rate_5,
             avg(ot_rate) AS avg_rate FROM r GROUP BY site)
SELECT site, rate_1, rate_2, rate_3, rate_4, rate_5, avg_rate, rate_5 - rate_4 AS change,
       CASE WHEN rate_5 - rate_4 > 0 THEN '↑' WHEN rate_5 - rate_4 < 0 THEN '↓'
            WHEN rate_5 - rate_4 = 0 THEN '→' END AS direction
FROM w"""

OT_WEEK_COMPARISON_SQL = f"""WITH {LABOR_ROWS_CTE},
m AS (SELECT week, sum(hours_ot) AS ot_hours, {_rate_sql('sum(hours_ot)', 'sum(hours_total)')} AS ot_rate,
             sum(pay_ot) AS ot_cost, (sum(headcount) FILTER (WHERE hours_ot > 0))::DOUBLE AS hc_with_ot
      FROM labor_rows WHERE week IN (DATE '2026-03-21', DATE '2026-03-14') GROUP BY week),
c AS (SELECT * FROM m WHERE week = DATE '2026-03-21'), p AS (SELECT * FROM m WHERE week = DATE '2026-03-14'),
u AS (SELECT 'ot_hours' AS metric, (SELECT ot_hours FROM c) AS cw, (SELECT ot_hours FROM p) AS pw
      UNION ALL SELECT 'ot_rate', (SELECT ot_rate FROM c), (SELECT ot_rate FROM p)
      UNION ALL SELECT 'ot_cost', (SELECT ot_cost FROM c), (SELECT ot_cost FROM p)
      UNION ALL SELECT 'hc_with_ot', (SELECT hc_with_ot FROM c), (SELECT hc_with_ot FROM p)
      UNION ALL SELECT 'ot_per_person', (SELECT ot_hours / nullif(hc_with_ot, 0) FROM c),
                                        (SELECT ot_hours / nullif(hc_with_ot, 0) FROM p))
SELECT metric, cw AS current_week, pw AS prior_week, cw - pw AS variance FROM u"""

_ACTIVITY_COLS = ["shipping", "ecomm", "cg_receiving", "uph_receiving", "dom_line_clearing", "uph_line_clearing",
                  "transfer_out"]

OT_MATRIX_SQL = f"""WITH {YTD_CTE},
cell AS (SELECT site, activity, {_rate_sql('sum(hours_ot)', 'sum(hours_total)')} AS rate FROM y GROUP BY ALL),
srate AS (SELECT site, {_rate_sql('sum(hours_ot)', 'sum(hours_total)')} AS rate FROM y GROUP BY ALL),
arate AS (SELECT activity, {_rate_sql('sum(hours_ot)', 'sum(hours_total)')} AS rate FROM y GROUP BY ALL),
nrate AS (SELECT {_rate_sql('sum(hours_ot)', 'sum(hours_total)')} AS rate FROM y)
SELECT s.site, {", ".join(f"coalesce((SELECT rate FROM cell c WHERE c.site = s.site AND c.activity = '{a}'), 0.0) "
                          f"AS {a}" for a in _ACTIVITY_COLS)},
       coalesce(s.rate, 0.0) AS site_avg FROM srate s
UNION ALL
SELECT NULL, {", ".join(f"coalesce((SELECT rate FROM arate WHERE activity = '{a}'), 0.0)" for a in _ACTIVITY_COLS)},
       coalesce((SELECT rate FROM nrate), 0.0)"""


def _channel_sql(where: str) -> str:
    return f"""WITH {INVOICING_FACT_CTE},
r AS (SELECT * FROM invoicing_fact WHERE {where}),
g AS (SELECT site, week, 0 AS level, coalesce(sum(billable_units), 0) AS bu, coalesce(sum(ecomm_units), 0) AS eu,
             coalesce(sum(billable_amount), 0) AS ba, coalesce(sum(ecomm_amount), 0) AS ea FROM r GROUP BY site, week
      UNION ALL
      SELECT site, NULL, 1, coalesce(sum(billable_units), 0), coalesce(sum(ecomm_units), 0),
             coalesce(sum(billable_amount), 0), coalesce(sum(ecomm_amount), 0) FROM r GROUP BY site)"""


CHANNEL_HISTORY_SQL = _channel_sql("week BETWEEN DATE '2025-11-22' AND DATE '2026-03-21'") + """
SELECT site, week, level, bu AS billable_units, eu AS ecomm_units, bu + eu AS total_units, ba AS billable_amount,
       ea AS ecomm_amount, ba + ea AS total_amount, ba / nullif(bu, 0) AS billable_asp, ea / nullif(eu, 0) AS ecomm_asp,
       (ba + ea) / nullif(bu + eu, 0) AS total_asp, bu / nullif(bu + eu, 0) AS billable_share,
       eu / nullif(bu + eu, 0) AS ecomm_share
FROM g"""

CHANNEL_SPLIT_SQL = _channel_sql("true") + """
SELECT site, week, level, bu AS billable_units, eu AS ecomm_units, bu / nullif(bu + eu, 0) AS billable_share,
       eu / nullif(bu + eu, 0) AS ecomm_share
FROM g"""

CUMULATIVE_INVOICE_AVERAGE_SQL = f"""WITH {INVOICING_FACT_CTE},
w AS (SELECT CAST(unnest(generate_series(TIMESTAMP '2026-01-03', TIMESTAMP '2026-03-21', INTERVAL 7 DAY)) AS DATE)
        AS week),
wk AS (SELECT site, week, sum(coalesce(billable_units, 0) + coalesce(ecomm_units, 0)) AS units,
              sum(coalesce(billable_amount, 0) + coalesce(ecomm_amount, 0)) AS dollars
       FROM invoicing_fact WHERE week BETWEEN DATE '2026-01-03' AND DATE '2026-03-21' GROUP BY ALL),
f AS (SELECT s.site, w.week, coalesce(wk.units, 0.0) AS units, coalesce(wk.dollars, 0.0) AS dollars
      FROM (SELECT DISTINCT site FROM invoicing_fact) s CROSS JOIN w
      LEFT JOIN wk ON wk.site = s.site AND wk.week = w.week)
SELECT site, week, units, dollars,
       sum(units) OVER (PARTITION BY site ORDER BY week) / row_number() OVER (PARTITION BY site ORDER BY week)
         AS avg_units,
       sum(dollars) OVER (PARTITION BY site ORDER BY week) / row_number() OVER (PARTITION BY site ORDER BY week)
         AS avg_dollars
FROM f"""

ACCURACY_BY_LEAD_SQL = """
SELECT site, lead, category, 0 AS level, avg(factor) AS factor_mean, count(factor) AS observations
FROM fulfillment_factors GROUP BY site, lead, category
UNION ALL SELECT site, lead, NULL, 1, avg(factor), count(factor) FROM fulfillment_factors GROUP BY site, lead
UNION ALL SELECT site, NULL, NULL, 2, avg(factor), count(factor) FROM fulfillment_factors GROUP BY site
UNION ALL SELECT NULL, NULL, NULL, 3, avg(factor), count(factor) FROM fulfillment_factors"""

BLEND_ACCURACY_SQL = """WITH m AS (SELECT site, lead, category, avg(factor) AS fm FROM fulfillment_factors GROUP BY ALL),
w AS (SELECT site, lead, max(fm) FILTER (WHERE category = 'CG') AS cg, max(fm) FILTER (WHERE category = 'UPH') AS uph
      FROM m GROUP BY site, lead)
SELECT site, lead, cg, uph, 0.61 * cg + 0.39 * uph AS blended FROM w"""

ADJUST_FORECAST_SQL = f"""WITH {DEMAND_FACT_CTE},
c AS (SELECT site, week, qty,
             CASE WHEN division IN ('DOM_CG', 'IMP_CG', 'DOM_BED', 'IMP_BED') THEN 'CG'
                  WHEN division IN ('UPH', 'IMP_UPH') THEN 'UPH' END AS category FROM demand_fact),
bc AS (SELECT site, week, category, sum(qty)::DOUBLE AS qty, CAST((week - DATE '2026-03-21') / 7 AS INTEGER) AS lead
       FROM c WHERE category IS NOT NULL GROUP BY site, week, category),
m AS (SELECT site, lead, category, avg(factor) AS fm FROM fulfillment_factors GROUP BY ALL)
SELECT bc.site, bc.week, sum(bc.qty) AS qty, sum(bc.qty * coalesce(m.fm, 1.0)) AS adjusted
FROM bc LEFT JOIN m ON m.site = bc.site AND m.lead = bc.lead AND m.category = bc.category
GROUP BY bc.site, bc.week"""

INVENTORY_CTE = """sp AS (
  SELECT *, row_number() OVER (PARTITION BY site, category ORDER BY week) AS rn,
         -coalesce(billable, 0) - coalesce(ecomm, 0) + coalesce(inbound, 0) + coalesce(cg_lc, 0)
         + coalesce(uph_lc, 0) - coalesce(transfer_out, 0) AS net
  FROM space_plan),
inv AS (
  SELECT site, category, week, rn, measured_start AS start_stock, net FROM sp WHERE rn = 1
  UNION ALL
  SELECT s.site, s.category, s.week, s.rn, coalesce(s.measured_start, i.start_stock + i.net), s.net
  FROM inv i JOIN sp s ON s.site = i.site AND s.category = i.category AND s.rn = i.rn + 1)"""

PROJECT_INVENTORY_SQL = f"""WITH RECURSIVE {INVENTORY_CTE}
SELECT site, category, week, start_stock, start_stock + net AS end_stock FROM inv"""

SPACE_UTILIZATION_SQL = f"""WITH RECURSIVE {INVENTORY_CTE},
j AS (SELECT i.site, i.category, i.week, i.start_stock + i.net AS end_stock, s.capacity, s.max_capacity
      FROM inv i JOIN space_plan s ON s.site = i.site AND s.category = i.category AND s.week = i.week),
g AS (SELECT site, category, week, end_stock, capacity, max_capacity FROM j
      UNION ALL SELECT site, NULL, week, sum(end_stock), sum(capacity), sum(max_capacity) FROM j GROUP BY site, week)
SELECT site, category, week, end_stock, capacity, max_capacity, end_stock / nullif(capacity, 0) AS utilization,
       end_stock / nullif(max_capacity, 0) AS max_utilization
FROM g"""

_SITE_COLS = ", ".join(f"CAST(sum(qty) FILTER (WHERE site = '{s}') AS BIGINT) AS site_{s.lower()}"
                       for s in ["1", "15", "17", "28", "5", "ECR", "42", "335"])

DEMAND_VOLUME_MATRIX_SQL = f"""WITH {DEMAND_FACT_CTE}
SELECT week, false AS is_total, {_SITE_COLS}, CAST(sum(qty) AS BIGINT) AS total FROM demand_fact GROUP BY week
UNION ALL
SELECT NULL, true, {_SITE_COLS}, CAST(sum(qty) AS BIGINT) FROM demand_fact"""

RECEIPTS_OUTLINE_SQL = f"""WITH {RECEIPTS_FACT_CTE}
SELECT site, week, 0 AS level, sum(po_pcs) AS po_pcs FROM receipts_fact GROUP BY site, week
UNION ALL SELECT site, NULL, 1, sum(po_pcs) FROM receipts_fact GROUP BY site
UNION ALL SELECT NULL, NULL, 2, sum(po_pcs) FROM receipts_fact"""

INVOICING_BY_WEEK_SQL = f"""WITH {INVOICING_FACT_CTE}
SELECT week, site, 0 AS level, sum(billable_units) AS billable_units, sum(ecomm_units) AS ecomm_units,
       sum(billable_amount) AS billable_amount, sum(ecomm_amount) AS ecomm_amount
FROM invoicing_fact GROUP BY week, site
UNION ALL SELECT week, NULL, 1, sum(billable_units), sum(ecomm_units), sum(billable_amount), sum(ecomm_amount)
FROM invoicing_fact GROUP BY week
UNION ALL SELECT NULL, NULL, 2, sum(billable_units), sum(ecomm_units), sum(billable_amount), sum(ecomm_amount)
FROM invoicing_fact"""

UNITS_BY_CATEGORY_SQL = f"""WITH {LABOR_ROWS_CTE},
u AS (SELECT week, site, activity,
             coalesce(units_bed, 0) + coalesce(units_dom, 0) + coalesce(units_imp, 0) + coalesce(units_rta, 0) AS cg,
             coalesce(units_uph, 0) + coalesce(units_impup, 0) AS uph FROM labor_rows)
SELECT week, site, activity, 0 AS level, CAST(sum(cg) AS BIGINT) AS cg_units, CAST(sum(uph) AS BIGINT) AS uph_units
FROM u GROUP BY week, site, activity
UNION ALL SELECT week, NULL, NULL, 1, CAST(sum(cg) AS BIGINT), CAST(sum(uph) AS BIGINT) FROM u GROUP BY week"""

DEMAND_ASP_SQL = f"""WITH {DEMAND_FACT_CTE},
g AS (SELECT site, week, 0 AS level, sum(qty) AS q, sum(value) AS v FROM demand_fact GROUP BY site, week
      UNION ALL SELECT site, NULL, 1, sum(qty), sum(value) FROM demand_fact GROUP BY site
      UNION ALL SELECT NULL, week, 2, sum(qty), sum(value) FROM demand_fact GROUP BY week
      UNION ALL SELECT NULL, NULL, 3, sum(qty), sum(value) FROM demand_fact)
SELECT site, week, level, CAST(q AS BIGINT) AS qty, CAST(v AS BIGINT) AS value, v::DOUBLE / nullif(q, 0) AS asp
FROM g"""

DRILL_THROUGH_SQL = f"""WITH l AS (
  SELECT trim(site) AS site, week, item, item_class, division, po_pcs, po_cubes, production_pcs, transfer_in_pcs,
         transfer_in_cubes, transfer_out_pcs, transfer_out_cubes
  FROM receipt_lines
  WHERE trim(site) IN {PLANNED_SITES_SQL} AND item_class ILIKE 'z%' AND NOT item_class ILIKE '%k'
    AND trim(site) = '17' AND week = DATE '2026-03-21')
SELECT *, (SELECT sum(po_pcs) FROM l) AS cell_po_pcs FROM l"""

PREVIEW_RECEIPTS_SQL = f"""WITH {RECEIPTS_FACT_CTE}
SELECT CAST(row_number() OVER (ORDER BY week DESC, division ASC NULLS LAST) AS INTEGER) AS rank, *
FROM receipts_fact WHERE site = '17' ORDER BY week DESC, division ASC NULLS LAST LIMIT 10"""

METRIC_LABELS_SQL = f"""WITH {LABOR_ROWS_CTE},
t AS (SELECT site, week, sum(hours_total) AS h, CAST(sum(units_gross) AS BIGINT) AS u,
             {_rate_sql('sum(hours_ot)', 'sum(hours_total)')} AS r FROM labor_rows GROUP BY ALL)
SELECT site, week, format('{{:,.2f}}', round(h::DECIMAL(38,10), 2)::DOUBLE) AS hours_text,
       format('{{:,d}}', u) AS units_text,
       format('{{:.2f}}%', round((r * 100)::DECIMAL(38,10), 2)::DOUBLE) AS ot_text
FROM t"""

LATEST_SNAPSHOT_SQL = "SELECT * FROM supply_plan WHERE snapshot = (SELECT max(snapshot) FROM supply_plan)"

ENRICH_ITEMS_SQL = """SELECT p.snapshot, p.item, p.site, p.week, p.qty, m.division, pr.price, p.qty * pr.price AS value
FROM supply_plan p JOIN item_master m ON m.item = p.item AND m.sellable = 'Y'
LEFT JOIN item_prices pr ON pr.item = p.item"""

DATE_HIERARCHY_SQL = """WITH b AS (SELECT year(min(invoice_date)) AS y1, year(max(invoice_date)) AS y2 FROM invoice_lines),
d AS (SELECT CAST(unnest(generate_series(make_date(y1, 1, 1)::TIMESTAMP, make_date(y2, 12, 31)::TIMESTAMP,
                                          INTERVAL 1 DAY)) AS DATE) AS date FROM b)
SELECT date, year(date)::BIGINT AS year, 'Qtr ' || quarter(date) AS quarter, month(date)::BIGINT AS month_number,
       monthname(date) AS month_name, day(date)::BIGINT AS day_of_month
FROM d"""

STAR_JOIN_LABOR_SQL = """WITH sd AS (SELECT trim(site) AS site, max(site_code) AS site_code, max(site_name) AS site_name
            FROM site_targets WHERE site IS NOT NULL GROUP BY 1)
SELECT l.week, trim(l.site) AS site, l.department, trim(l.activity) AS activity, l.headcount, l.hours_regular,
       l.units_gross, sd.site_code, sd.site_name, year(l.week)::BIGINT AS year,
       CAST((dayofyear(l.week) - 1 + dayofweek(date_trunc('year', l.week))) // 7 + 1 AS BIGINT) AS week_number,
       CASE WHEN trim(l.activity) IN ('shipping', 'ecomm') THEN 'outbound'
            WHEN trim(l.activity) IN ('cg_receiving', 'uph_receiving') THEN 'inbound'
            WHEN trim(l.activity) IN ('dom_line_clearing', 'uph_line_clearing') THEN 'line_clearing'
            WHEN trim(l.activity) = 'transfer_out' THEN 'transfer' END AS flow
FROM labor_rollups l LEFT JOIN sd ON sd.site = trim(l.site)"""

SLICE_FACTS_SQL = f"""WITH {LABOR_FACT_CTE}, {DEMAND_FACT_CTE}, {RECEIPTS_FACT_CTE}, {INVOICING_FACT_CTE}
SELECT 'labor' AS fact, count(*) AS fact_rows, sum(headcount)::DOUBLE AS total FROM labor_fact
WHERE site = '17' AND week BETWEEN DATE '2026-02-01' AND DATE '2026-02-28' AND activity IN ('shipping', 'ecomm')
UNION ALL SELECT 'demand', count(*), sum(qty)::DOUBLE FROM demand_fact
WHERE site = '17' AND week BETWEEN DATE '2026-02-01' AND DATE '2026-02-28'
UNION ALL SELECT 'receipts', count(*), sum(po_pcs) FROM receipts_fact
WHERE site = '17' AND week BETWEEN DATE '2026-02-01' AND DATE '2026-02-28'
UNION ALL SELECT 'invoicing', count(*), sum(billable_units) FROM invoicing_fact
WHERE site = '17' AND week BETWEEN DATE '2026-02-01' AND DATE '2026-02-28'"""

DRILL_ACROSS_VOLUME_SQL = f"""WITH {LABOR_FACT_CTE}, {DEMAND_FACT_CTE}, {RECEIPTS_FACT_CTE}, {INVOICING_FACT_CTE},
ob AS (SELECT site, week, sum(qty)::DOUBLE AS ob_volume FROM demand_fact GROUP BY ALL),
ib AS (SELECT site, week, sum(coalesce(po_pcs, 0) + coalesce(production_pcs, 0) + coalesce(transfer_in_pcs, 0))
         AS ib_volume FROM receipts_fact GROUP BY ALL),
inv AS (SELECT site, week, sum(billable_units) AS billable_units, sum(ecomm_units) AS ecomm_units
        FROM invoicing_fact GROUP BY ALL),
lab AS (SELECT site, week, sum(hours_total) AS labor_hours, sum(headcount) AS headcount FROM labor_fact GROUP BY ALL),
k AS (SELECT site, week FROM ob UNION SELECT site, week FROM ib UNION SELECT site, week FROM inv
      UNION SELECT site, week FROM lab)
SELECT k.site, k.week, ob_volume, ib_volume, billable_units, ecomm_units, labor_hours, headcount
FROM k LEFT JOIN ob USING (site, week) LEFT JOIN ib USING (site, week) LEFT JOIN inv USING (site, week)
LEFT JOIN lab USING (site, week)"""

PLANNING_CALENDAR_SQL = """WITH b AS (SELECT year(min(week)) AS y1, year(max(week)) AS y2 FROM labor_rollups),
d AS (SELECT CAST(unnest(generate_series(make_date(y1, 1, 1)::TIMESTAMP, make_date(y2, 12, 31)::TIMESTAMP,
                                          INTERVAL 1 DAY)) AS DATE) AS date FROM b)
SELECT date, date + CAST((6 - dayofweek(date) + 7) % 7 AS INTEGER) AS week, dayname(date) AS weekday,
       year(date)::BIGINT AS year, strftime(date, '%b.%Y') AS month_year, strftime(date, '%b') AS month_short,
       (year(date) * 100 + month(date))::BIGINT AS year_month,
       CAST((dayofyear(date) - 1 + dayofweek(date_trunc('year', date))) // 7 + 1 AS BIGINT) AS week_number,
       (year(date) * 100 + (dayofyear(date) - 1 + dayofweek(date_trunc('year', date))) // 7 + 1)::BIGINT AS year_week,
       dayofweek(date)::BIGINT AS day_index
FROM d"""

FISCAL_CALENDAR_SQL = """WITH d AS (
  SELECT CAST(unnest(generate_series(TIMESTAMP '2024-12-29', (SELECT max(week) FROM site_plan)::TIMESTAMP,
                                     INTERVAL 1 DAY)) AS DATE) AS date),
f AS (SELECT date, (date - DATE '2024-12-29') AS n FROM d)
SELECT date, CAST(floor(n / 364) AS BIGINT) AS fiscal_year_index,
       ['JAN','FEB','MAR','APR','MAY','JUN','JUL','AUG','SEP','OCT','NOV','DEC'][
         CAST(floor(((n % 364) // 7) / 13) * 3
              + CASE WHEN ((n % 364) // 7) % 13 < 4 THEN 0 WHEN ((n % 364) // 7) % 13 < 8 THEN 1 ELSE 2 END
              AS INTEGER) + 1] AS fiscal_month,
       upper(strftime(date, '%b')) AS calendar_month
FROM f"""

PPH_TRAILING_SQL = f"""WITH {LABOR_ROWS_CTE},
s AS (SELECT site, activity, min(week) AS lo, max(week) AS hi FROM labor_rows GROUP BY ALL),
sp AS (SELECT site, activity, CAST(unnest(generate_series(lo::TIMESTAMP, hi::TIMESTAMP, INTERVAL 7 DAY)) AS DATE)
         AS week FROM s),
w AS (SELECT site, activity, week, sum(units_gross) AS units, sum(hours_total) AS hours,
             CASE WHEN sum(hours_total) IS NULL OR sum(hours_total) = 0 THEN 0.0
                  ELSE sum(units_gross) / sum(hours_total) END AS pph FROM labor_rows GROUP BY ALL)
SELECT sp.site, sp.activity, sp.week, w.pph,
       sum(w.units) OVER five / nullif(sum(w.hours) OVER five, 0) AS pph_5wk
FROM sp LEFT JOIN w ON w.site = sp.site AND w.activity = sp.activity AND w.week = sp.week
WINDOW five AS (PARTITION BY sp.site, sp.activity ORDER BY sp.week ROWS BETWEEN 4 PRECEDING AND CURRENT ROW)"""

_DIVISION_COLS = ", ".join(f"sum(p) FILTER (WHERE division = '{d}') AS division_{d.lower()}"
                           for d in ["DOM_CG", "IMP_CG", "DOM_BED", "IMP_BED", "UPH", "IMP_UPH"])

INBOUND_VOLUME_MATRIX_SQL = f"""WITH {RECEIPTS_FACT_CTE},
r AS (SELECT week, division, coalesce(po_pcs, 0) + coalesce(production_pcs, 0) + coalesce(transfer_in_pcs, 0) AS p
      FROM receipts_fact)
SELECT week, false AS is_total, {_DIVISION_COLS}, sum(p) AS total FROM r GROUP BY week
UNION ALL
SELECT NULL, true, {_DIVISION_COLS}, sum(p) FROM r"""

PLAN_REVISIONS_SQL = f"""WITH l AS (
  SELECT p.snapshot, trim(p.site) AS site, p.week, sum(p.qty) AS qty
  FROM supply_plan p
  WHERE p.snapshot IS NOT NULL AND trim(p.site) IN {PLANNED_SITES_SQL}
    AND p.item IN (SELECT item FROM item_master WHERE sellable = 'Y')
  GROUP BY ALL),
ld AS (SELECT snapshot, lag(snapshot) OVER (ORDER BY snapshot) AS prev
       FROM (SELECT DISTINCT snapshot FROM supply_plan WHERE snapshot IS NOT NULL)),
r AS (SELECT l.*, b.qty AS prev_qty,
             CAST(l.snapshot AS DATE) + CAST((6 - dayofweek(CAST(l.snapshot AS DATE)) + 7) % 7 AS INTEGER) AS load_week
      FROM l JOIN ld ON ld.snapshot = l.snapshot
      LEFT JOIN l b ON b.snapshot = ld.prev AND b.site = l.site AND b.week = l.week)
SELECT site, week, snapshot, load_week, CAST((week - load_week) / 7 AS INTEGER) AS lead, qty, prev_qty,
       qty - prev_qty AS change, (qty - prev_qty) / nullif(prev_qty, 0) AS change_pct
FROM r"""
