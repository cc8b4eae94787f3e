"""Lazily built inputs shared by the jobs of one run.

``Inputs(spark, base)`` reads raw tables from the folder ``base`` and derives
the weekly facts from them on first use. Everything stays a lazy plan; a
job that needs only the labor measures never touches the demand tables.

When the session setting ``wareplan.facts.dir`` names a folder written by
``store_facts`` (``labor``, ``demand``, ``receipts``, ``invoicing``), the
facts are read from there instead, so a daily run builds them once and every
measure reads the stored, already reduced tables.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from ..plans import facts
from ..plans.staffing import activity_drivers
from ..sources.tables import read_table

FACTS_SETTING = "wareplan.facts.dir"


def stored_facts_dir(spark: SparkSession) -> str | None:
    try:
        return spark.conf.get(FACTS_SETTING) or None
    except Exception:
        return None


class Inputs:
    def __init__(self, spark: SparkSession, base: str, stored: bool = True):
        """``stored``: read facts from the folder that the session names, if it names one."""
        self.spark = spark
        self.base = base
        self.facts_dir = stored_facts_dir(spark) if stored else None

    def _stored(self, name: str) -> DataFrame | None:
        if not self.facts_dir:
            return None
        return self.spark.read.parquet(f"{self.facts_dir.rstrip('/')}/{name}")

    def raw(self, name: str) -> DataFrame:
        return read_table(self.spark, self.base, name)

    @cached_property
    def labor_rows(self) -> DataFrame:
        return facts.labor_rows(self.raw("labor_rollups"))

    @cached_property
    def labor_fact(self) -> DataFrame:
        stored = self._stored("labor")
        return stored if stored is not None else facts.labor_fact(self.raw("labor_rollups"))

    @cached_property
    def demand_fact(self) -> DataFrame:
        stored = self._stored("demand")
        if stored is not None:
            return stored
        return facts.demand_fact(self.raw("supply_plan"), self.raw("item_master"), self.raw("item_prices"))

    @cached_property
    def receipts_fact(self) -> DataFrame:
        stored = self._stored("receipts")
        return stored if stored is not None else facts.receipts_fact(self.raw("receipt_lines"))

    @cached_property
    def invoicing_fact(self) -> DataFrame:
        stored = self._stored("invoicing")
        return stored if stored is not None else facts.invoicing_fact(self.raw("invoice_lines"))

    @cached_property
    def drivers(self) -> DataFrame:
        """Staffing drivers for every site, week and activity with labor rows."""
        return activity_drivers(self.labor_rows, self.demand_fact, self.receipts_fact, self.invoicing_fact)

    def drivers_with(self, mix_scope: str = "activity", rates: str = "week") -> DataFrame:
        """Staffing drivers with a chosen upholstery-mix scope and rate basis (see ``activity_drivers``)."""
        if (mix_scope, rates) == ("activity", "week"):
            return self.drivers
        return activity_drivers(self.labor_rows, self.demand_fact, self.receipts_fact, self.invoicing_fact,
                                mix_scope=mix_scope, rates=rates)

    @cached_property
    def site_plan(self) -> DataFrame:
        return self.raw("site_plan")
