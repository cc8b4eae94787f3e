"""Jobs that build and store the four weekly facts.

Each job reads the raw loads from ``base`` with declared schemas, builds the
fact as one plan, writes it as Parquet under the session's shared work
folder (``spark.checkpoint.dir``) or to ``out`` and returns a DataFrame over
the written files.

The ``*_SQL`` constants state each fact in SQL over the raw tables; the
test suite runs them in DuckDB and compares with the Spark result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..plans.model import dimensions, relation_coverage
from ..session import work_path
from ..sources.tables import write_and_reload
from .inputs import Inputs

PLANNED_SITES_SQL = "('1','15','17','28','5','ECR','42','335')"
ACTIVITIES_SQL = ("('shipping','ecomm','cg_receiving','uph_receiving','dom_line_clearing',"
                  "'uph_line_clearing','transfer_out')")

LABOR_ROWS_CTE = f"""labor_rows AS (
  SELECT * REPLACE (trim(site) AS site, trim(activity) AS activity),
         coalesce(hours_regular, 0) + coalesce(hours_ot, 0) + coalesce(hours_temp, 0) AS hours_total
  FROM labor_rollups
  WHERE trim(activity) IN {ACTIVITIES_SQL})"""

DEMAND_FACT_CTE = f"""demand_latest AS (
  SELECT * FROM supply_plan WHERE snapshot = (SELECT max(snapshot) FROM supply_plan)),
demand_fact AS (
  SELECT trim(p.site) AS site, p.week, m.division,
         CAST(round_even(sum(p.qty::DECIMAL(18,6)), 0) AS BIGINT) AS qty,
         CAST(round_even(sum(p.qty::DECIMAL(18,6) * pr.price::DECIMAL(18,6)), 0) AS BIGINT) AS value
  FROM demand_latest p
  JOIN item_master m ON p.item = m.item
  LEFT JOIN item_prices pr ON p.item = pr.item
  WHERE m.sellable = 'Y'
    AND trim(p.site) NOT IN ('C','60','215','242')
    AND p.week <= DATE '2026-03-21' + INTERVAL 6 MONTH
    AND trim(p.site) IN {PLANNED_SITES_SQL}
  GROUP BY ALL)"""

RECEIPTS_FACT_CTE = f"""receipts_fact AS (
  SELECT trim(site) AS site, week, division,
         sum(po_pcs::DECIMAL(28,6))::DOUBLE AS po_pcs,
         round(sum(po_cubes::DECIMAL(28,6))::DOUBLE / 2400) AS containers,
         round(sum(production_pcs::DECIMAL(28,6))::DOUBLE) AS production_pcs,
         round(sum(transfer_in_pcs::DECIMAL(28,6))::DOUBLE) AS transfer_in_pcs,
         round(sum(transfer_in_cubes::DECIMAL(28,6))::DOUBLE) AS transfer_in_cubes,
         round(sum(transfer_in_cubes::DECIMAL(28,6))::DOUBLE / 3200) AS trucks_in,
         sum(transfer_out_pcs::DECIMAL(28,6))::DOUBLE AS transfer_out_pcs,
         round(sum(transfer_out_cubes::DECIMAL(28,6))::DOUBLE) AS transfer_out_cubes,
         round(sum(transfer_out_cubes::DECIMAL(28,6))::DOUBLE / 3300) AS trucks_out
  FROM receipt_lines
  WHERE trim(site) IN {PLANNED_SITES_SQL}
    AND item_class ILIKE 'z%' AND NOT item_class ILIKE '%k'
  GROUP BY ALL)"""

INVOICING_FACT_CTE = f"""invoicing_fact AS (
  SELECT CAST(invoice_date AS DATE) AS invoice_date, fiscal_week AS week, trim(warehouse) AS site,
         sum(other_total_invoice) AS billable_amount, sum(express_total_invoice) AS ecomm_amount,
         sum(other_qty_shipped) AS billable_units, sum(express_qty_shipped) AS ecomm_units
  FROM invoice_lines
  WHERE fiscal_week >= DATE '2020-01-01' AND trim(warehouse) IN {PLANNED_SITES_SQL}
  GROUP BY ALL)"""

LABOR_FACT_CTE = f"""labor_fact AS (
  SELECT week, trim(site) AS site, site_name, department, department_name, trim(activity) AS activity,
         hours_regular, hours_ot, ht AS hours_total,
         CASE WHEN ht = 0 THEN 0.0 ELSE hours_ot / ht END AS ot_share,
         headcount, units_bed, units_dom, units_imp, units_impup, units_uph, units_rta, units_gross, pph,
         CASE WHEN units_gross IS NULL OR units_gross = 0 THEN 0.0 ELSE units_uph / units_gross END AS uph_share,
         pay_regular, pay_ot, pay_total, amount_no_freight, amount_with_freight,
         sales_per_unit AS asp_with_freight,
         CASE WHEN units_gross IS NULL OR units_gross = 0 THEN 0.0 ELSE amount_no_freight / units_gross END
           AS asp_no_freight,
         pieces_per_head, cost_per_piece, sales_per_employee, sales_per_hour, sales_per_unit,
         yard_cost_per_move, yard_moves_from, yard_moves_to, yard_moves_per_head, yard_moves_per_hour,
         yard_sales_per_move, yard_moves_total, yard_moves_undirected, yard_units_per_move
  FROM (SELECT *, coalesce(hours_regular, 0) + coalesce(hours_ot, 0) + coalesce(hours_temp, 0) AS ht
        FROM labor_rollups)
  WHERE week >= DATE '2026-01-24' AND week < DATE '2026-03-22'
    AND trim(site) IN ('1','15','17','28','5','ECR')
    AND trim(activity) IN {ACTIVITIES_SQL})"""

LABOR_FACT_SQL = f"WITH {LABOR_FACT_CTE} SELECT * FROM labor_fact"
DEMAND_FACT_SQL = f"WITH {DEMAND_FACT_CTE} SELECT * FROM demand_fact"
RECEIPTS_FACT_SQL = f"WITH {RECEIPTS_FACT_CTE} SELECT * FROM receipts_fact"
INVOICING_FACT_SQL = f"WITH {INVOICING_FACT_CTE} SELECT * FROM invoicing_fact"


def _store(spark: SparkSession, df: DataFrame, name: str, out: str | None,
           partition_by: list[str] | None = None) -> DataFrame:
    path = out or work_path(spark, "facts", name, unique=True)
    return write_and_reload(spark, df, path, partition_by=partition_by)


def labor_fact_build(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Labor fact for the planning window, planned sites and activities, stored as Parquet."""
    return _store(spark, Inputs(spark, base).labor_fact, "labor", out)


def demand_fact_build(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Demand fact from the latest plan load: sellable items, six-month horizon, planned sites."""
    return _store(spark, Inputs(spark, base).demand_fact, "demand", out)


def receipts_fact_build(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Receipts fact: finished-goods classes at planned sites, with containers and trucks."""
    return _store(spark, Inputs(spark, base).receipts_fact, "receipts", out)


def invoicing_fact_build(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Daily invoicing fact from 2020 on at planned sites."""
    return _store(spark, Inputs(spark, base).invoicing_fact, "invoicing", out)


def store_facts(spark: SparkSession, base: str, out: str) -> str:
    """Build all four facts from the raw loads in ``base`` and write them under ``out``.

    Setting ``spark.conf.set("wareplan.facts.dir", out)`` afterwards makes every
    job read these stored facts instead of deriving them again.
    """
    inputs = Inputs(spark, base)
    for name, df in [("labor", inputs.labor_fact), ("demand", inputs.demand_fact),
                     ("receipts", inputs.receipts_fact), ("invoicing", inputs.invoicing_fact)]:
        write_and_reload(spark, df, f"{out.rstrip('/')}/{name}")
    return out


def model_refresh(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Write the four facts and the four dimensions under ``out``, and report fact rows that no dimension covers.

    Facts are built from the raw loads even if the session names stored ones.
    Each table is computed once: the report reads what was written.
    """
    out = (out or work_path(spark, "model", unique=True)).rstrip("/")
    inputs = Inputs(spark, base, stored=False)
    facts = {name: getattr(inputs, f"{name}_fact") for name in ("labor", "demand", "receipts", "invoicing")}
    write = lambda tables: {name: write_and_reload(spark, df, f"{out}/{name}") for name, df in tables.items()}
    return relation_coverage(write(facts), write(dimensions(spark, inputs.raw("site_targets"))))


MODEL_REFRESH_SQL = f"""WITH {LABOR_FACT_CTE}, {DEMAND_FACT_CTE}, {RECEIPTS_FACT_CTE}, {INVOICING_FACT_CTE},
keys AS (
  SELECT 'labor' AS fact, site, week, activity, NULL AS division FROM labor_fact
  UNION ALL SELECT 'demand', site, week, NULL, division FROM demand_fact
  UNION ALL SELECT 'receipts', site, week, NULL, division FROM receipts_fact
  UNION ALL SELECT 'invoicing', site, week, NULL, NULL FROM invoicing_fact),
relations(fact, dimension) AS (VALUES
  ('labor', 'site'), ('labor', 'calendar'), ('labor', 'activity'), ('demand', 'site'), ('demand', 'calendar'),
  ('demand', 'product'), ('receipts', 'site'), ('receipts', 'calendar'), ('receipts', 'product'),
  ('invoicing', 'site'), ('invoicing', 'calendar')),
used AS (
  SELECT r.fact, r.dimension, k.fact IS NOT NULL AS is_row,
         CASE r.dimension WHEN 'site' THEN k.site WHEN 'calendar' THEN k.week::VARCHAR
                          WHEN 'activity' THEN k.activity ELSE k.division END AS key
  FROM relations r LEFT JOIN keys k ON k.fact = r.fact),
checked AS (
  SELECT *, coalesce(CASE dimension
    WHEN 'site' THEN key IN (SELECT trim(site) FROM site_targets WHERE site IS NOT NULL)
    WHEN 'calendar' THEN key BETWEEN '2024-01-01' AND '2026-12-31'
    WHEN 'activity' THEN key IN {ACTIVITIES_SQL}
    ELSE key IN ('DOM_CG', 'IMP_CG', 'DOM_BED', 'IMP_BED', 'UPH', 'IMP_UPH') END, false) AS covered FROM used)
SELECT fact, dimension, count(*) FILTER (WHERE is_row) AS fact_rows,
       count(*) FILTER (WHERE is_row AND NOT covered) AS unmatched_rows,
       count(DISTINCT key) FILTER (WHERE NOT covered) AS missing_keys
FROM checked GROUP BY fact, dimension"""
