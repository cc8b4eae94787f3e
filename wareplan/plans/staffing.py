"""Staffing measures: allocated volume, required headcount, gaps, what-if scenarios.

Each fact is first reduced to the (site, week) or (site, week, activity)
grain, then the reduced facts are joined; raw fact rows never meet. The
what-if grid is attached with ``explode`` over a 36-element literal, so the
scenario fan-out is a bounded generator and not a join.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.columns import add_nullable, safe_divide, to_whole
from ..functions.constants import (AS_OF, CAPACITY_HOURS, DEFAULT_ABSENTEEISM, DEFAULT_PPH, SCENARIO_ADJ_PCT,
                                   SCENARIO_HOURS, TERMINATION_WEEKS_60_DAYS, TURNOVER_RATE)
from ..operators.calendar import scenario_pairs
from .measures import SITE_WEEK, SITE_WEEK_ACTIVITY, baseline_pph, ecomm_mix, inbound_rowwise, latest_headcount

OUTBOUND_ACTIVITIES = ["shipping", "ecomm"]
INBOUND_ACTIVITIES = ["cg_receiving", "uph_receiving"]


def _pph_or_default(pph: Column, default: float = DEFAULT_PPH) -> Column:
    return F.when(pph.isNull() | (pph == 0), F.lit(default)).otherwise(pph)


def activity_drivers(rows: DataFrame, demand: DataFrame, receipts: DataFrame, invoicing: DataFrame,
                     mix_scope: str = "activity", rates: str = "week") -> DataFrame:
    """Per site, week and activity: hours, units, headcount, productivity and the volume drivers.

    ``ob`` and ``ib`` are the site-week outbound and inbound volumes (null
    when the fact has no rows), ``ecomm_mix`` the e-commerce share and
    ``uph_mix`` the upholstery share, both 0 when undefined.

    With ``rates="week"`` (the default) only site-weeks with labor rows get
    drivers, and every rate is that week's. ``rates="history"`` takes the
    rates from all history instead: productivity is the plain mean of row
    PPH, the mixes are shares of all units, headcount is the last reported
    week's; every site-week with volume or labor rows then gets drivers for
    each activity the site has ever reported, planned weeks included.

    ``mix_scope="activity"`` (the default) gives each receiving activity its
    own upholstery share; ``"shared"`` gives both the share of their summed
    units, so the two inbound allocations add up to the inbound volume.
    """
    if rates not in ("week", "history"):
        raise ValueError(f"rates must be 'week' or 'history', not {rates!r}")
    if mix_scope not in ("activity", "shared"):
        raise ValueError(f"mix_scope must be 'activity' or 'shared', not {mix_scope!r}")
    ob = demand.groupBy(*SITE_WEEK).agg(F.sum("qty").cast("double").alias("ob"))
    ib = inbound_rowwise(receipts).withColumnRenamed("ib_volume", "ib")
    if rates == "week":
        per_activity = rows.groupBy(*SITE_WEEK_ACTIVITY).agg(
            F.sum("headcount").alias("current_hc"),
            F.sum("hours_total").alias("hours"),
            F.sum("units_gross").alias("units"),
            F.sum("units_uph").alias("units_uph"),
            safe_divide(F.sum("units_gross"), F.sum("hours_total"), fallback=0.0).alias("pph"),
            safe_divide(F.sum("units_uph"), F.sum("units_gross"), fallback=0.0).alias("uph_mix"))
        drivers = (per_activity.join(ob, SITE_WEEK, "left")
                   .join(ib, SITE_WEEK, "left")
                   .join(ecomm_mix(invoicing), SITE_WEEK, "left"))
    else:
        drivers = _history_drivers(rows, ob, ib, invoicing)
    drivers = (drivers.withColumn("ecomm_mix", F.coalesce("ecomm_mix", F.lit(0.0)))
               .withColumn("uph_mix", F.coalesce("uph_mix", F.lit(0.0))))
    return _shared_inbound_mix(drivers) if mix_scope == "shared" else drivers


def _history_drivers(rows: DataFrame, ob: DataFrame, ib: DataFrame, invoicing: DataFrame) -> DataFrame:
    """Drivers with all-history rates per site and activity, on every site-week with volume or labor.

    Labor rows are summed per site, activity and week first, then per site
    and activity (two partial aggregates, no window over raw rows). The
    profile holds at most one row per planned activity of a site, so joining
    it to the site-week volumes on site adds a bounded number of rows.
    """
    weekly = rows.groupBy(*SITE_WEEK_ACTIVITY).agg(
        F.sum("headcount").alias("hc"), F.sum("pph").alias("pph_sum"), F.count("pph").alias("pph_n"),
        F.sum("hours_total").alias("hours"), F.sum("units_gross").alias("units"),
        F.sum("units_uph").alias("units_uph"))
    profile = weekly.groupBy("site", "activity").agg(
        F.max_by("hc", "week").alias("current_hc"),
        F.sum("hours").alias("hours"), F.sum("units").alias("units"), F.sum("units_uph").alias("units_uph"),
        F.try_divide(F.sum("pph_sum"), F.sum("pph_n")).alias("pph"),
        safe_divide(F.sum("units_uph"), F.sum("units"), fallback=0.0).alias("uph_mix"))
    labor_weeks = weekly.select(*SITE_WEEK).distinct()
    site_weeks = ob.join(ib, SITE_WEEK, "full_outer").join(labor_weeks, SITE_WEEK, "full_outer")
    return (site_weeks.join(profile, "site", "inner")
            .join(ecomm_mix(invoicing, ["site"]), "site", "left")
            .select(*SITE_WEEK_ACTIVITY, "current_hc", "hours", "units", "units_uph", "pph", "uph_mix",
                    "ob", "ib", "ecomm_mix"))


def _shared_inbound_mix(drivers: DataFrame) -> DataFrame:
    """One upholstery share for both receiving activities of a site-week: that of their summed units.

    The window spans the few activity rows of one site-week.
    """
    inbound = F.col("activity").isin(INBOUND_ACTIVITIES)
    w = Window.partitionBy(*SITE_WEEK)
    shared = safe_divide(F.sum(F.when(inbound, F.col("units_uph"))).over(w),
                         F.sum(F.when(inbound, F.col("units"))).over(w), fallback=0.0)
    return drivers.withColumn("uph_mix", F.when(inbound, F.coalesce(shared, F.lit(0.0)))
                              .otherwise(F.col("uph_mix")))


def allocated_volume(drivers: DataFrame, adj: float | Column = 0.0) -> Column:
    """Volume an activity handles: outbound split by channel, inbound split by product mix, times 1 + adj."""
    a = F.col("activity")
    base = (F.when(a == "shipping", F.col("ob") * (1 - F.col("ecomm_mix")))
            .when(a == "ecomm", F.col("ob") * F.col("ecomm_mix"))
            .when(a == "uph_receiving", F.col("ib") * F.col("uph_mix"))
            .when(a == "cg_receiving", F.col("ib") * (1 - F.col("uph_mix"))))
    adj_col = adj if isinstance(adj, Column) else F.lit(float(adj))
    return base * (1 + adj_col)


def allocate_volume(drivers: DataFrame, adj: float = 0.0) -> DataFrame:
    return drivers.select(*SITE_WEEK_ACTIVITY, allocated_volume(drivers, adj).alias("volume"))


def required_headcount(drivers: DataFrame, hours: float = 40, adj: float = 0.0, by: list[str] = SITE_WEEK
                       ) -> DataFrame:
    """Required headcount per ``by`` group: allocated volume over (PPH x hours), summed over activities.

    PPH of 0 or null counts as the default 15. Not rounded. Grouping without
    ``week`` adds weeks up, so the result is in person-weeks.
    """
    need = allocated_volume(drivers, adj) / (_pph_or_default(F.col("pph")) * F.lit(float(hours)))
    return drivers.groupBy(*by).agg(F.sum(need).alias("required_hc"))


def headcount_scenarios(drivers: DataFrame, hours=SCENARIO_HOURS, adj_pct=SCENARIO_ADJ_PCT,
                        by: list[str] = SITE_WEEK) -> DataFrame:
    """Required headcount per ``by`` group for each what-if pair of weekly hours and forecast adjustment."""
    keys = list(dict.fromkeys([*SITE_WEEK_ACTIVITY, *by]))
    scenarios = drivers.select(*keys, "ob", "ib", "ecomm_mix", "uph_mix", "pph",
                               F.explode(scenario_pairs(hours, adj_pct)).alias("p"))
    need = (allocated_volume(scenarios, F.col("p.adj_pct") / 100.0)
            / (_pph_or_default(F.col("pph")) * F.col("p.hours").cast("double")))
    return (scenarios.groupBy(*by, F.col("p.hours").alias("hours"), F.col("p.adj_pct").alias("adj_pct"))
            .agg(F.sum(need).alias("required_hc")))


def headcount_gap(drivers: DataFrame, hours: float = 40, adj: float = 0.0, by: list[str] = SITE_WEEK
                  ) -> DataFrame:
    """Required minus current headcount per ``by`` group; a null requirement counts as 0."""
    need = allocated_volume(drivers, adj) / (_pph_or_default(F.col("pph")) * F.lit(float(hours)))
    return (drivers.groupBy(*by).agg(F.sum(need).alias("required_hc"),
                                           F.sum("current_hc").alias("current_hc"))
            .withColumn("hc_gap", F.coalesce("required_hc", F.lit(0.0)) - F.col("current_hc")))


def flow_requirement(rows: DataFrame, demand: DataFrame, receipts: DataFrame, invoicing: DataFrame, hours: float = 40
                     ) -> DataFrame:
    """Volume and required headcount per site, week and flow (outbound, inbound), wherever the flow has a volume.

    Rates are those of all history, so planned weeks have a requirement too. A
    site without invoices sells nothing online, one without labor rows of an
    activity works at the default PPH, and undefined upholstery shares are 0.
    """
    of = lambda column, activity: F.when(F.col("activity") == activity, F.col(column))
    share = lambda part, whole: F.coalesce(F.try_divide(F.coalesce(F.sum(part), F.lit(0.0)), F.sum(whole)), F.lit(0.0))
    rates = rows.groupBy("site").agg(
        *[F.avg(of("pph", a)).alias(f"pph_{a}") for a in OUTBOUND_ACTIVITIES + INBOUND_ACTIVITIES],
        *[share(of("units_uph", a), of("units_gross", a)).alias(f"uph_{a}") for a in INBOUND_ACTIVITIES])
    online = F.coalesce("ecomm_mix", F.lit(0.0))
    upholstery = lambda activity: F.coalesce(f"uph_{activity}", F.lit(0.0))
    shares = {"shipping": 1 - online, "ecomm": online,
              "uph_receiving": upholstery("uph_receiving"), "cg_receiving": 1 - upholstery("cg_receiving")}

    def flow(volumes: DataFrame, name: str, activities: list[str]) -> DataFrame:
        parts = {a: F.col("v") * shares[a] for a in activities}
        needs = [v / (_pph_or_default(F.col(f"pph_{a}")) * F.lit(float(hours))) for a, v in parts.items()]
        return (volumes.join(rates, "site", "left").join(ecomm_mix(invoicing, ["site"]), "site", "left")
                .select(*SITE_WEEK, F.lit(name).alias("flow"), sum(parts.values()).alias("volume"),
                        sum(needs).alias("required_hc")))

    outbound = demand.groupBy(*SITE_WEEK).agg(F.sum("qty").cast("double").alias("v"))
    inbound = inbound_rowwise(receipts).withColumnRenamed("ib_volume", "v")
    return flow(outbound, "outbound", OUTBOUND_ACTIVITIES).union(flow(inbound, "inbound", INBOUND_ACTIVITIES))


def forecast_terminations(rows: DataFrame, rate: float = TURNOVER_RATE, by: list[str] = SITE_WEEK) -> DataFrame:
    """Expected terminations in the next 60 days per ``by`` group: floor(HC x rate x 8.57 / 13)."""
    return (rows.groupBy(*by).agg(F.sum("headcount").alias("current_hc"))
            .withColumn("forecast_terms",
                        to_whole(F.col("current_hc") * F.lit(rate) * F.lit(TERMINATION_WEEKS_60_DAYS) / F.lit(13.0),
                                 "floor").cast("long")))


def recruiting_need(gap: DataFrame, terms: DataFrame, by: list[str] = SITE_WEEK) -> DataFrame:
    """Sixty-day recruiting need per ``by`` group: headcount gap plus expected terminations.

    Open requisitions are taken as 0. ``gap`` and ``terms`` must share the grouping.
    """
    by = list(by)
    return (gap.select(*by, "hc_gap")
            .join(terms.select(*by, "forecast_terms"), by, "left")
            .withColumn("recruiting_need", F.col("hc_gap") + F.coalesce(F.col("forecast_terms"), F.lit(0))))


def staffing_gap_slice(drivers: DataFrame, week: dt.date = AS_OF, hours: float = 40) -> DataFrame:
    """For each site and activity with labor in ``week``: volume, PPH, required and current headcount, gap."""
    d = drivers.where(F.col("week") == F.lit(week))
    volume = allocated_volume(d)
    required = volume / (_pph_or_default(F.col("pph")) * F.lit(float(hours)))
    return d.select("site", "week", "activity", volume.alias("volume"), "pph", required.alias("required_hc"),
                    "current_hc",
                    (F.coalesce(required, F.lit(0.0)) - F.col("current_hc")).alias("hc_gap"))


def site_volume_means(demand: DataFrame, receipts: DataFrame) -> DataFrame:
    """Mean weekly outbound and inbound (no production) volume per site over weeks where it is defined."""
    ob = (demand.groupBy(*SITE_WEEK).agg(F.sum("qty").cast("double").alias("v"))
          .groupBy("site").agg(F.avg("v").alias("ob_avg")))
    ib = (receipts.groupBy(*SITE_WEEK).agg(add_nullable(F.sum("po_pcs"), F.sum("transfer_in_pcs")).alias("v"))
          .groupBy("site").agg(F.avg("v").alias("ib_avg")))
    return ob.join(ib, "site", "full_outer")


def required_headcount_weekly(rows: DataFrame, demand: DataFrame, receipts: DataFrame,
                              hours: float = 40) -> DataFrame:
    """Required headcount from mean weekly volume over the historical PPH baseline.

    Shipping and e-commerce each take all outbound volume; both receiving
    activities each take all inbound volume; other activities get null.
    """
    base = baseline_pph(rows)
    means = site_volume_means(demand, receipts)
    a = F.col("activity")
    avg_volume = (F.when(a.isin(OUTBOUND_ACTIVITIES), F.col("ob_avg"))
                  .when(a.isin(INBOUND_ACTIVITIES), F.col("ib_avg")))
    return (base.join(means, "site", "left")
            .select("site", "activity", avg_volume.alias("avg_volume"), "baseline_pph")
            .withColumn("required_hc_target",
                        F.when(F.col("baseline_pph") != 0,
                               F.try_divide(F.col("avg_volume"), F.col("baseline_pph") * F.lit(float(hours))))))


def site_latest_headcount(rows: DataFrame) -> DataFrame:
    """Headcount of each site summed over its rows in the site's largest week."""
    return latest_headcount(rows, by=["site"]).select("site", "current_hc")


def net_headcount_gap(rows: DataFrame, demand: DataFrame, receipts: DataFrame, absenteeism: DataFrame,
                      default_absenteeism: float = DEFAULT_ABSENTEEISM) -> DataFrame:
    """Required headcount (script style) minus latest headcount net of the site's absenteeism target."""
    required = (required_headcount_weekly(rows, demand, receipts)
                .groupBy("site").agg(F.sum("required_hc_target").alias("required")))
    return (site_latest_headcount(rows)
            .join(required, "site", "left")
            .join(absenteeism, "site", "left")
            .withColumn("absenteeism", F.coalesce("absenteeism", F.lit(default_absenteeism)))
            .select("site", "required", "current_hc", "absenteeism",
                    (F.coalesce("required", F.lit(0.0)) - F.col("current_hc") * (1 - F.col("absenteeism")))
                    .alias("net_gap")))


def current_capacity(rows: DataFrame, hours=CAPACITY_HOURS) -> DataFrame:
    """Latest headcount x PPH baseline x weekly hours, for each hours level."""
    hc = latest_headcount(rows)
    base = baseline_pph(rows)
    return (hc.join(base, ["site", "activity"], "left")
            .select("site", "activity", "current_hc", "baseline_pph",
                    F.explode(F.array(*[F.lit(int(h)).cast("long") for h in hours])).alias("hours"))
            .select("site", "activity", "hours",
                    (F.col("current_hc") * F.col("baseline_pph") * F.col("hours")).alias("capacity")))
