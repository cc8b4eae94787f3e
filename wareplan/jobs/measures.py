"""Jobs for the base measures and the staffing measures.

Each job takes ``(spark, base)``, where ``base`` is the folder of raw
Parquet tables, and returns a lazy DataFrame. The ``*_SQL`` constants state
the same results in SQL over the raw tables for the test suite.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..plans import measures as m
from ..plans import staffing as s
from .facts import (DEMAND_FACT_CTE, INVOICING_FACT_CTE, LABOR_FACT_CTE, LABOR_ROWS_CTE, RECEIPTS_FACT_CTE)
from .inputs import Inputs


def labor_totals(spark: SparkSession, base: str) -> DataFrame:
    """Hours, OT hours, gross units and headcount per site, week and activity."""
    return m.labor_totals(Inputs(spark, base).labor_rows)


def ot_rate(spark: SparkSession, base: str) -> DataFrame:
    """Overtime share of all hours per site and week."""
    return m.ot_rate(Inputs(spark, base).labor_rows)


def blended_pph(spark: SparkSession, base: str) -> DataFrame:
    """Pieces per labor hour per site, week and activity."""
    return m.blended_pph(Inputs(spark, base).labor_rows)


def baseline_pph(spark: SparkSession, base: str) -> DataFrame:
    """Historical PPH baseline per site and activity."""
    return m.baseline_pph(Inputs(spark, base).labor_rows)


def latest_headcount(spark: SparkSession, base: str) -> DataFrame:
    """Headcount in the last reported week per site and activity."""
    return m.latest_headcount(Inputs(spark, base).labor_rows).select("site", "activity", "week", "current_hc")


def outbound_volume(spark: SparkSession, base: str) -> DataFrame:
    """Planned outbound pieces beside invoiced units per site and week."""
    i = Inputs(spark, base)
    return m.outbound_volume(i.demand_fact, i.invoicing_fact)


def inbound_volume(spark: SparkSession, base: str) -> DataFrame:
    """Inbound pieces per site and week, with and without production."""
    return m.inbound_volume(Inputs(spark, base).receipts_fact)


def ecomm_mix(spark: SparkSession, base: str) -> DataFrame:
    """E-commerce share of invoiced units per site and week."""
    return m.ecomm_mix(Inputs(spark, base).invoicing_fact)


def uph_mix(spark: SparkSession, base: str) -> DataFrame:
    """Upholstery share of gross units per site, week and activity."""
    return m.uph_mix(Inputs(spark, base).labor_rows)


def flow_ratio(spark: SparkSession, base: str, offset_weeks: int = 0) -> DataFrame:
    """Outbound over inbound volume per site and week."""
    i = Inputs(spark, base)
    return m.flow_ratio(i.demand_fact, i.receipts_fact, offset_weeks)


def cost_per_piece(spark: SparkSession, base: str) -> DataFrame:
    """Labor dollars per gross unit per site and week."""
    return m.cost_per_piece(Inputs(spark, base).labor_rows)


def parameter_template(spark: SparkSession, base: str) -> DataFrame:
    """Site and department pairs found in labor data, as an HR parameter template."""
    return m.parameter_template(Inputs(spark, base).labor_rows)


def site_absenteeism(spark: SparkSession, base: str) -> DataFrame:
    """One absenteeism target per site from its activity targets."""
    return m.site_absenteeism(Inputs(spark, base).raw("site_targets"))


def allocate_volume(spark: SparkSession, base: str, adj: float = 0.0, mix_scope: str = "activity",
                    rates: str = "week") -> DataFrame:
    """Outbound and inbound volume allocated to the activities that handle it."""
    return s.allocate_volume(Inputs(spark, base).drivers_with(mix_scope, rates), adj)


def required_headcount(spark: SparkSession, base: str, hours: float = 40, adj: float = 0.0,
                       mix_scope: str = "activity", rates: str = "week") -> DataFrame:
    """Required headcount per site and week at ``hours`` weekly hours.

    ``rates="history"`` also covers planned weeks that have no labor rows yet.
    """
    return s.required_headcount(Inputs(spark, base).drivers_with(mix_scope, rates), hours, adj)


def required_headcount_history(spark: SparkSession, base: str, hours: float = 40) -> DataFrame:
    """Required headcount per site and week, planned weeks included, from all-history rates.

    Productivity is each activity's mean row PPH over all dates and the
    mixes are all-history shares, so weeks that have volume but no labor
    rows yet (the planning horizon) get a requirement.
    """
    return s.required_headcount(Inputs(spark, base).drivers_with(rates="history"), hours)

def headcount_scenarios(spark: SparkSession, base: str, mix_scope: str = "activity", rates: str = "week"
                        ) -> DataFrame:
    """Required headcount under each of the 36 what-if pairs."""
    return s.headcount_scenarios(Inputs(spark, base).drivers_with(mix_scope, rates))


def headcount_gap(spark: SparkSession, base: str, mix_scope: str = "activity", rates: str = "week"
                  ) -> DataFrame:
    """Required minus current headcount per site and week."""
    return s.headcount_gap(Inputs(spark, base).drivers_with(mix_scope, rates))


def forecast_terminations(spark: SparkSession, base: str) -> DataFrame:
    """Expected terminations in the next 60 days per site and week."""
    return s.forecast_terminations(Inputs(spark, base).labor_rows)


def recruiting_need(spark: SparkSession, base: str, mix_scope: str = "activity", rates: str = "week"
                    ) -> DataFrame:
    """Sixty-day recruiting need per site and week."""
    i = Inputs(spark, base)
    return s.recruiting_need(s.headcount_gap(i.drivers_with(mix_scope, rates)), s.forecast_terminations(i.labor_rows))


def staffing_gap_slice(spark: SparkSession, base: str) -> DataFrame:
    """Volume, PPH, required and current headcount and the gap per site and activity in the latest week."""
    i = Inputs(spark, base)
    drivers = s.activity_drivers(i.labor_fact, i.demand_fact, i.receipts_fact, i.invoicing_fact)
    return s.staffing_gap_slice(drivers)


def required_headcount_weekly(spark: SparkSession, base: str) -> DataFrame:
    """Required headcount from mean weekly volume over the PPH baseline, per site and activity."""
    i = Inputs(spark, base)
    return s.required_headcount_weekly(i.labor_rows, i.demand_fact, i.receipts_fact)


def net_headcount_gap(spark: SparkSession, base: str) -> DataFrame:
    """Required headcount minus latest headcount net of absenteeism, per site."""
    i = Inputs(spark, base)
    return s.net_headcount_gap(i.labor_rows, i.demand_fact, i.receipts_fact,
                               m.site_absenteeism(i.raw("site_targets")))


def current_capacity(spark: SparkSession, base: str) -> DataFrame:
    """Capacity from latest headcount and PPH baseline at 40 to 55 weekly hours."""
    return s.current_capacity(Inputs(spark, base).labor_rows)


# --- SQL statements of the same results -------------------------------------------------------------

LABOR_TOTALS_SQL = f"""WITH {LABOR_ROWS_CTE}
SELECT site, week, activity, sum(hours_total) AS total_actual_hours, sum(hours_ot) AS total_ot_hours,
       sum(units_gross) AS gross_units, sum(headcount) AS current_working_hc
FROM labor_rows GROUP BY ALL"""

OT_RATE_SQL = f"""WITH {LABOR_ROWS_CTE}
SELECT site, week,
       CASE WHEN sum(hours_total) IS NULL OR sum(hours_total) = 0 THEN 0.0
            ELSE sum(hours_ot) / sum(hours_total) END AS ot_rate
FROM labor_rows GROUP BY ALL"""

BLENDED_PPH_SQL = f"""WITH {LABOR_ROWS_CTE}
SELECT site, week, activity,
       CASE WHEN sum(hours_total) IS NULL OR sum(hours_total) = 0 THEN 0.0
            ELSE sum(units_gross) / sum(hours_total) END AS pph
FROM labor_rows GROUP BY ALL"""

BASELINE_PPH_SQL = f"""WITH {LABOR_ROWS_CTE}
SELECT site, activity, avg(pph) AS baseline_pph FROM labor_rows GROUP BY ALL"""

LATEST_HEADCOUNT_SQL = f"""WITH {LABOR_ROWS_CTE},
last AS (SELECT site, activity, max(week) AS week FROM labor_rows GROUP BY ALL)
SELECT l.site, l.activity, l.week, sum(r.headcount) AS current_hc
FROM last l JOIN labor_rows r ON r.site = l.site AND r.activity = l.activity AND r.week = l.week
GROUP BY ALL"""

OUTBOUND_VOLUME_SQL = f"""WITH {DEMAND_FACT_CTE}, {INVOICING_FACT_CTE},
ob AS (SELECT site, week, sum(qty)::DOUBLE AS ob_volume FROM demand_fact GROUP BY ALL),
inv AS (SELECT site, week,
               CASE WHEN sum(billable_units) IS NULL AND sum(ecomm_units) IS NULL THEN NULL
                    ELSE coalesce(sum(billable_units), 0) + coalesce(sum(ecomm_units), 0) END AS invoiced_volume
        FROM invoicing_fact GROUP BY ALL)
SELECT coalesce(ob.site, inv.site) AS site, coalesce(ob.week, inv.week) AS week, ob_volume, invoiced_volume
FROM ob FULL JOIN inv ON ob.site = inv.site AND ob.week = inv.week"""

INBOUND_VOLUME_SQL = f"""WITH {RECEIPTS_FACT_CTE}
SELECT site, week,
  CASE WHEN sum(po_pcs) IS NULL AND sum(production_pcs) IS NULL AND sum(transfer_in_pcs) IS NULL THEN NULL
       ELSE coalesce(sum(po_pcs), 0) + coalesce(sum(production_pcs), 0) + coalesce(sum(transfer_in_pcs), 0)
  END AS ib_volume,
  CASE WHEN sum(po_pcs) IS NULL AND sum(transfer_in_pcs) IS NULL THEN NULL
       ELSE coalesce(sum(po_pcs), 0) + coalesce(sum(transfer_in_pcs), 0) END AS ib_volume_no_production
FROM receipts_fact GROUP BY ALL"""

ECOMM_MIX_SQL = f"""WITH {INVOICING_FACT_CTE}
SELECT site, week,
  CASE WHEN coalesce(sum(billable_units), 0) + coalesce(sum(ecomm_units), 0) = 0 THEN 0.0
       ELSE sum(ecomm_units) / (coalesce(sum(billable_units), 0) + coalesce(sum(ecomm_units), 0)) END AS ecomm_mix
FROM invoicing_fact GROUP BY ALL"""

UPH_MIX_SQL = f"""WITH {LABOR_ROWS_CTE}
SELECT site, week, activity,
  CASE WHEN sum(units_gross) IS NULL OR sum(units_gross) = 0 THEN 0.0
       ELSE sum(units_uph) / sum(units_gross) END AS uph_mix
FROM labor_rows GROUP BY ALL"""

FLOW_RATIO_SQL = f"""WITH {DEMAND_FACT_CTE}, {RECEIPTS_FACT_CTE},
ob AS (SELECT site, week, sum(qty)::DOUBLE AS ob FROM demand_fact GROUP BY ALL),
ib AS (SELECT site, week,
  CASE WHEN sum(po_pcs) IS NULL AND sum(production_pcs) IS NULL AND sum(transfer_in_pcs) IS NULL THEN NULL
       ELSE coalesce(sum(po_pcs), 0) + coalesce(sum(production_pcs), 0) + coalesce(sum(transfer_in_pcs), 0)
  END AS ib FROM receipts_fact GROUP BY ALL)
SELECT coalesce(ob.site, ib.site) AS site, coalesce(ob.week, ib.week) AS week, ob.ob, ib.ib,
       ob.ob / nullif(ib.ib, 0) AS ratio
FROM ob FULL JOIN ib ON ob.site = ib.site AND ob.week = ib.week"""

COST_PER_PIECE_SQL = f"""WITH {LABOR_ROWS_CTE}
SELECT site, week, sum(pay_total) AS labor_dollars, sum(units_gross) AS gross_units,
       sum(pay_total) / nullif(sum(units_gross), 0) AS cost_per_piece
FROM labor_rows GROUP BY ALL"""

PARAMETER_TEMPLATE_SQL = f"""WITH {LABOR_ROWS_CTE}
SELECT site, department,
  first(site_name ORDER BY week DESC, site_name ASC) FILTER (WHERE site_name IS NOT NULL) AS site_name,
  first(department_name ORDER BY week DESC, department_name ASC) FILTER (WHERE department_name IS NOT NULL)
    AS department_name
FROM labor_rows GROUP BY ALL"""

SITE_ABSENTEEISM_CTE = """site_absenteeism AS (
  SELECT site, coalesce(avg(
      CASE WHEN trim(target_absenteeism) LIKE '%\\%' ESCAPE '\\'
           THEN TRY_CAST(trim(rtrim(trim(target_absenteeism), '%')) AS DOUBLE) / 100
           ELSE TRY_CAST(trim(target_absenteeism) AS DOUBLE) END), 0.10) AS absenteeism
  FROM site_targets WHERE site IS NOT NULL GROUP BY ALL)"""

SITE_ABSENTEEISM_SQL = f"WITH {SITE_ABSENTEEISM_CTE} SELECT * FROM site_absenteeism"

DRIVERS_CTE = f"""{LABOR_ROWS_CTE}, {DEMAND_FACT_CTE}, {RECEIPTS_FACT_CTE}, {INVOICING_FACT_CTE},
per_activity AS (
  SELECT site, week, activity, sum(headcount) AS current_hc,
         CASE WHEN sum(hours_total) IS NULL OR sum(hours_total) = 0 THEN 0.0
              ELSE sum(units_gross) / sum(hours_total) END AS pph,
         coalesce(CASE WHEN sum(units_gross) IS NULL OR sum(units_gross) = 0 THEN 0.0
              ELSE sum(units_uph) / sum(units_gross) END, 0.0) AS uph_mix
  FROM labor_rows GROUP BY ALL),
ob AS (SELECT site, week, sum(qty)::DOUBLE AS ob FROM demand_fact GROUP BY ALL),
ib AS (SELECT site, week, sum(coalesce(po_pcs, 0) + coalesce(production_pcs, 0) + coalesce(transfer_in_pcs, 0))
         AS ib FROM receipts_fact GROUP BY ALL),
mix AS (SELECT site, week,
  CASE WHEN coalesce(sum(billable_units), 0) + coalesce(sum(ecomm_units), 0) = 0 THEN 0.0
       ELSE sum(ecomm_units) / (coalesce(sum(billable_units), 0) + coalesce(sum(ecomm_units), 0)) END AS ecomm_mix
  FROM invoicing_fact GROUP BY ALL),
drivers AS (
  SELECT a.*, ob.ob, ib.ib, coalesce(mix.ecomm_mix, 0.0) AS ecomm_mix,
    CASE a.activity WHEN 'shipping' THEN ob.ob * (1 - coalesce(mix.ecomm_mix, 0.0))
                    WHEN 'ecomm' THEN ob.ob * coalesce(mix.ecomm_mix, 0.0)
                    WHEN 'uph_receiving' THEN ib.ib * a.uph_mix
                    WHEN 'cg_receiving' THEN ib.ib * (1 - a.uph_mix) END AS volume,
    CASE WHEN a.pph IS NULL OR a.pph = 0 THEN 15.0 ELSE a.pph END AS pph_used
  FROM per_activity a
  LEFT JOIN ob ON ob.site = a.site AND ob.week = a.week
  LEFT JOIN ib ON ib.site = a.site AND ib.week = a.week
  LEFT JOIN mix ON mix.site = a.site AND mix.week = a.week)"""

ALLOCATE_VOLUME_SQL = f"WITH {DRIVERS_CTE} SELECT site, week, activity, volume FROM drivers"

REQUIRED_HEADCOUNT_SQL = f"""WITH {DRIVERS_CTE}
SELECT site, week, sum(volume / (pph_used * 40)) AS required_hc FROM drivers GROUP BY ALL"""

HISTORY_DRIVERS_CTE = f"""{LABOR_ROWS_CTE}, {DEMAND_FACT_CTE}, {RECEIPTS_FACT_CTE}, {INVOICING_FACT_CTE},
weekly AS (SELECT site, activity, week, sum(headcount) AS hc FROM labor_rows GROUP BY ALL),
rates AS (
  SELECT site, activity, avg(pph) AS pph, max(week) AS last_week,
         coalesce(CASE WHEN sum(units_gross) IS NULL OR sum(units_gross) = 0 THEN 0.0
              ELSE sum(units_uph) / sum(units_gross) END, 0.0) AS uph_mix
  FROM labor_rows GROUP BY ALL),
profile AS (
  SELECT r.site, r.activity, r.pph, r.uph_mix, w.hc AS current_hc
  FROM rates r JOIN weekly w ON w.site = r.site AND w.activity = r.activity AND w.week = r.last_week),
ob AS (SELECT site, week, sum(qty)::DOUBLE AS ob FROM demand_fact GROUP BY ALL),
ib AS (SELECT site, week, sum(coalesce(po_pcs, 0) + coalesce(production_pcs, 0) + coalesce(transfer_in_pcs, 0))
         AS ib FROM receipts_fact GROUP BY ALL),
site_weeks AS (SELECT site, week FROM ob UNION SELECT site, week FROM ib
               UNION SELECT DISTINCT site, week FROM labor_rows),
mix AS (SELECT site,
  CASE WHEN coalesce(sum(billable_units), 0) + coalesce(sum(ecomm_units), 0) = 0 THEN 0.0
       ELSE sum(ecomm_units) / (coalesce(sum(billable_units), 0) + coalesce(sum(ecomm_units), 0)) END AS ecomm_mix
  FROM invoicing_fact GROUP BY ALL),
drivers AS (
  SELECT sw.site, sw.week, p.activity, p.current_hc,
    CASE p.activity WHEN 'shipping' THEN ob.ob * (1 - coalesce(mix.ecomm_mix, 0.0))
                    WHEN 'ecomm' THEN ob.ob * coalesce(mix.ecomm_mix, 0.0)
                    WHEN 'uph_receiving' THEN ib.ib * p.uph_mix
                    WHEN 'cg_receiving' THEN ib.ib * (1 - p.uph_mix) END AS volume,
    CASE WHEN p.pph IS NULL OR p.pph = 0 THEN 15.0 ELSE p.pph END AS pph_used
  FROM site_weeks sw JOIN profile p ON p.site = sw.site
  LEFT JOIN ob ON ob.site = sw.site AND ob.week = sw.week
  LEFT JOIN ib ON ib.site = sw.site AND ib.week = sw.week
  LEFT JOIN mix ON mix.site = sw.site)"""

REQUIRED_HEADCOUNT_HISTORY_SQL = f"""WITH {HISTORY_DRIVERS_CTE}
SELECT site, week, sum(volume / (pph_used * 40)) AS required_hc FROM drivers GROUP BY ALL"""

HEADCOUNT_SCENARIOS_SQL = f"""WITH {DRIVERS_CTE},
grid AS (SELECT h::BIGINT AS hours, a::BIGINT AS adj_pct
         FROM (SELECT unnest([40, 45, 50, 55]) AS h), (SELECT unnest(range(-20, 25, 5)) AS a))
SELECT site, week, hours, adj_pct, sum(volume * (1 + adj_pct / 100.0) / (pph_used * hours)) AS required_hc
FROM drivers, grid GROUP BY ALL"""

HEADCOUNT_GAP_SQL = f"""WITH {DRIVERS_CTE}
SELECT site, week, sum(volume / (pph_used * 40)) AS required_hc, sum(current_hc) AS current_hc,
       coalesce(sum(volume / (pph_used * 40)), 0) - sum(current_hc) AS hc_gap
FROM drivers GROUP BY ALL"""

FORECAST_TERMINATIONS_SQL = f"""WITH {LABOR_ROWS_CTE}
SELECT site, week, sum(headcount) AS current_hc,
       CAST(floor(sum(headcount) * 0.05 * 8.57 / 13 + 1e-9) AS BIGINT) AS forecast_terms
FROM labor_rows GROUP BY ALL"""

RECRUITING_NEED_SQL = f"""WITH {DRIVERS_CTE},
gap AS (SELECT site, week, coalesce(sum(volume / (pph_used * 40)), 0) - sum(current_hc) AS hc_gap
        FROM drivers GROUP BY ALL),
terms AS (SELECT site, week, CAST(floor(sum(headcount) * 0.05 * 8.57 / 13 + 1e-9) AS BIGINT) AS forecast_terms
          FROM labor_rows GROUP BY ALL)
SELECT gap.site, gap.week, hc_gap, forecast_terms, hc_gap + coalesce(forecast_terms, 0) AS recruiting_need
FROM gap LEFT JOIN terms ON gap.site = terms.site AND gap.week = terms.week"""

STAFFING_SLICE_CTE = f"""{LABOR_FACT_CTE},
{DRIVERS_CTE.replace('FROM labor_rows GROUP BY ALL),', 'FROM labor_fact GROUP BY ALL),', 1)}"""

STAFFING_GAP_SLICE_SQL = f"""WITH {STAFFING_SLICE_CTE}
SELECT site, week, activity, volume, pph, volume / (pph_used * 40) AS required_hc, current_hc,
       coalesce(volume / (pph_used * 40), 0) - current_hc AS hc_gap
FROM drivers WHERE week = DATE '2026-03-21'"""

SITE_MEANS_CTE = """ob_avg AS (SELECT site, avg(v) AS ob_avg FROM
    (SELECT site, week, sum(qty)::DOUBLE AS v FROM demand_fact GROUP BY ALL) GROUP BY ALL),
ib_avg AS (SELECT site, avg(v) AS ib_avg FROM
    (SELECT site, week, CASE WHEN sum(po_pcs) IS NULL AND sum(transfer_in_pcs) IS NULL THEN NULL
                             ELSE coalesce(sum(po_pcs), 0) + coalesce(sum(transfer_in_pcs), 0) END AS v
     FROM receipts_fact GROUP BY ALL) GROUP BY ALL)"""

REQUIRED_HEADCOUNT_WEEKLY_CTE = f"""{LABOR_ROWS_CTE}, {DEMAND_FACT_CTE}, {RECEIPTS_FACT_CTE}, {SITE_MEANS_CTE},
baseline AS (SELECT site, activity, avg(pph) AS baseline_pph FROM labor_rows GROUP BY ALL),
rhw AS (
  SELECT b.site, b.activity,
         CASE WHEN b.activity IN ('shipping', 'ecomm') THEN ob_avg.ob_avg
              WHEN b.activity IN ('cg_receiving', 'uph_receiving') THEN ib_avg.ib_avg END AS avg_volume,
         b.baseline_pph
  FROM baseline b LEFT JOIN ob_avg ON ob_avg.site = b.site LEFT JOIN ib_avg ON ib_avg.site = b.site)"""

REQUIRED_HEADCOUNT_WEEKLY_SQL = f"""WITH {REQUIRED_HEADCOUNT_WEEKLY_CTE}
SELECT site, activity, avg_volume, baseline_pph, avg_volume / nullif(baseline_pph * 40, 0) AS required_hc_target
FROM rhw"""

NET_HEADCOUNT_GAP_SQL = f"""WITH {REQUIRED_HEADCOUNT_WEEKLY_CTE}, {SITE_ABSENTEEISM_CTE},
req AS (SELECT site, sum(avg_volume / nullif(baseline_pph * 40, 0)) AS required FROM rhw GROUP BY ALL),
last AS (SELECT site, max(week) AS week FROM labor_rows GROUP BY ALL),
hc AS (SELECT l.site, sum(r.headcount) AS current_hc FROM last l
       JOIN labor_rows r ON r.site = l.site AND r.week = l.week GROUP BY ALL)
SELECT hc.site, req.required, hc.current_hc, coalesce(a.absenteeism, 0.10) AS absenteeism,
       coalesce(req.required, 0) - hc.current_hc * (1 - coalesce(a.absenteeism, 0.10)) AS net_gap
FROM hc LEFT JOIN req ON req.site = hc.site LEFT JOIN site_absenteeism a ON a.site = hc.site"""

CURRENT_CAPACITY_SQL = f"""WITH {LABOR_ROWS_CTE},
last AS (SELECT site, activity, max(week) AS week FROM labor_rows GROUP BY ALL),
hc AS (SELECT l.site, l.activity, sum(r.headcount) AS current_hc FROM last l
       JOIN labor_rows r ON r.site = l.site AND r.activity = l.activity AND r.week = l.week GROUP BY ALL),
b AS (SELECT site, activity, avg(pph) AS baseline_pph FROM labor_rows GROUP BY ALL)
SELECT hc.site, hc.activity, h::BIGINT AS hours, hc.current_hc * b.baseline_pph * h AS capacity
FROM hc LEFT JOIN b ON b.site = hc.site AND b.activity = hc.activity, (SELECT unnest([40, 45, 50, 55]) AS h)"""
