"""Dashboard panels: time series over a window, in watts.

Every panel takes inclusive ``start`` and ``end`` instants (``None`` leaves a
side open) and returns rows ordered by time.  On stored, typed tables the
window reaches the Parquet scan as a pushed filter.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattlake.functions.bands import net_demand_zone
from wattlake.functions.units import to_watts
from wattlake.operators.columns import time_range_filter
from wattlake.plans.balance import build_energy_balance, build_pairs
from wattlake.plans.weather import WIND_SOURCES
from wattlake.session import use_utc


def build_consumption_series(consumption: DataFrame, start=None, end=None) -> DataFrame:
    c = time_range_filter(consumption, "tijd", start, end)
    return c.select(F.col("tijd").alias("time"), to_watts("elia_total_load_mw").alias("load_w")).orderBy("time")


def build_production_series(production: DataFrame, start=None, end=None) -> DataFrame:
    p = time_range_filter(production, "tijd", start, end)
    return p.select(
        F.col("tijd").alias("time"),
        to_watts("elia_zon_mw").alias("elia_solar_w"),
        to_watts("vlaanderen_zon_mw").alias("flemish_solar_w"),
        to_watts("elia_wind_mw").alias("elia_wind_w"),
        to_watts("vlaanderen_wind_mw").alias("flemish_wind_w"),
    ).orderBy("time")


def build_radiation_series(radiation: DataFrame, start=None, end=None, location_id=None) -> DataFrame:
    r = time_range_filter(radiation, "tijdstip", start, end)
    if location_id is not None:
        r = r.where(F.col("location_id") == F.lit(location_id))
    return r.select(
        "location_id",
        F.col("tijdstip").alias("time"),
        F.col("ecmwf_radiation_wm2").alias("global_wm2"),
        F.col("ecmwf_direct_wm2").alias("direct_wm2"),
        F.col("ecmwf_diffuse_wm2").alias("diffuse_wm2"),
    ).orderBy("location_id", "time")


def build_wind_series(wind: DataFrame, start=None, end=None) -> DataFrame:
    w = time_range_filter(wind, "tijdstip", start, end)
    return w.select(
        F.col("tijdstip").alias("time"), *[F.col(src).alias(dst) for src, dst in WIND_SOURCES.items()]
    ).orderBy("time")


def _bounded_production(production: DataFrame, start, end) -> DataFrame:
    """Production rows that can pair with consumption hours in the window:
    the window widened to whole hours, so the bound also reaches this side."""
    p = production
    if start is not None:
        p = p.where(F.col("tijd") >= F.date_trunc("hour", F.lit(start).cast("timestamp")))
    if end is not None:
        p = p.where(F.col("tijd") < F.date_trunc("hour", F.lit(end).cast("timestamp")) + F.expr("INTERVAL 1 HOUR"))
    return p


def build_supply_vs_demand(consumption: DataFrame, production: DataFrame, start=None, end=None) -> DataFrame:
    c = time_range_filter(consumption, "tijd", start, end)
    pairs = build_pairs(c, _bounded_production(production, start, end))
    return pairs.select(
        F.col("hour").alias("time"), to_watts("load_mw").alias("load_w"), to_watts("total_mw").alias("total_production_w")
    ).orderBy("time")


def build_net_demand_series(consumption: DataFrame, production: DataFrame, start=None, end=None) -> DataFrame:
    c = time_range_filter(consumption, "tijd", start, end)
    bal = build_energy_balance(c, _bounded_production(production, start, end))
    return bal.select(
        F.col("hour").alias("time"), to_watts("net_demand_mw").alias("net_demand_w"), net_demand_zone("net_demand_mw").alias("zone")
    ).orderBy("time")


def consumption_series(spark: SparkSession, data_dir: str, start=None, end=None) -> DataFrame:
    """Load in watts per hour over a window."""
    from wattlake.plans.grid import hourly_consumption

    use_utc(spark)
    return build_consumption_series(hourly_consumption(spark, data_dir), start, end)


def production_series(spark: SparkSession, data_dir: str, start=None, end=None) -> DataFrame:
    """The four production sources in watts over a window."""
    from wattlake.plans.weather import production_normalized

    use_utc(spark)
    return build_production_series(production_normalized(spark, data_dir), start, end)


def radiation_series(spark: SparkSession, data_dir: str, start=None, end=None, location_id=None) -> DataFrame:
    """Global, direct and diffuse radiation over a window."""
    from wattlake.plans.radiation import solar_radiation

    use_utc(spark)
    return build_radiation_series(solar_radiation(spark, data_dir), start, end, location_id)


def wind_series(spark: SparkSession, data_dir: str, start=None, end=None) -> DataFrame:
    """Wind speed from the four sources over a window."""
    from wattlake.plans.weather import wind_normalized

    use_utc(spark)
    return build_wind_series(wind_normalized(spark, data_dir), start, end)


def supply_vs_demand(spark: SparkSession, data_dir: str, start=None, end=None) -> DataFrame:
    """Load against total production in watts, keeping unknown totals."""
    from wattlake.plans.balance import _inputs

    return build_supply_vs_demand(*_inputs(spark, data_dir), start, end)


def net_demand_series(spark: SparkSession, data_dir: str, start=None, end=None) -> DataFrame:
    """Net demand in watts with its buy zone."""
    from wattlake.plans.balance import _inputs

    return build_net_demand_series(*_inputs(spark, data_dir), start, end)
