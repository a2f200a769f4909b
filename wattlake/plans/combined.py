"""Tables that bring several sources together by the hour."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattlake.functions.numbers import safe_divide
from wattlake.functions.text import strip_blanks
from wattlake.functions.time import hour_start, utc_date
from wattlake.operators.columns import q
from wattlake.plans.catalog import input_store, replicate_table
from wattlake.plans.grid import hourly_consumption, regional_hourly_renewables
from wattlake.plans.radiation import solar_radiation
from wattlake.plans.weather import PRODUCTION_TIME, WIND_TIME, production_normalized, wind_normalized
from wattlake.session import use_utc
from wattlake.sources.store import TableStore
from wattlake.sources.tables import read_input

MASTER_TABLE = "master_energy_table"


def build_master_energy_table(consumption: DataFrame, production: DataFrame, radiation: DataFrame, wind: DataFrame) -> DataFrame:
    """One row per UTC hour that any source knows: the mean of each measure's values.

    The sources are put under each other and grouped once, so an hour that only
    one of them has stays, and hours that a source repeats don't multiply.
    """
    parts = []
    for rows, time in ((consumption, "tijd"), (production, PRODUCTION_TIME), (radiation, "tijdstip"), (wind, WIND_TIME)):
        measures = [c for c in rows.columns if c not in (time, "location_id")]
        parts.append(rows.select(hour_start(q(time)).alias("tijd"), *map(q, measures)))
    rows = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)
    measures = rows.columns[1:]
    known = F.coalesce(*map(q, measures)).isNotNull() & F.col("tijd").isNotNull()
    return rows.where(known).groupBy("tijd").agg(*(F.avg(q(c)).alias(c) for c in measures))


def publish_master_table(store: TableStore, replica: TableStore | dict, rows: DataFrame) -> DataFrame:
    """Replace the master table and its copy in a second database, which an
    empty result leaves as it is.  Returns the stored table."""
    store.replace(MASTER_TABLE, rows, sort_within=["tijd"])
    replicate_table(store.read(MASTER_TABLE), replica, MASTER_TABLE)
    return store.read(MASTER_TABLE)


def master_energy_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The hourly table of load, production, radiation and wind that is shared
    with a second database."""
    use_utc(spark)
    rows = build_master_energy_table(
        hourly_consumption(spark, data_dir), production_normalized(spark, data_dir),
        solar_radiation(spark, data_dir), wind_normalized(spark, data_dir),
    )
    return publish_master_table(input_store(spark, data_dir, "master"), input_store(spark, data_dir, "shared"), rows)


def build_regional_solar_performance(radiation: DataFrame, locations: DataFrame, output: DataFrame) -> DataFrame:
    """Daily solar output per region against the radiation it received.

    ``locations`` names the region of each radiation location, and ``output``
    has the hourly solar output and capacity per region.  Names match without
    regard to case and surrounding white space.  Only hours whose radiation,
    output and capacity are all known count, so the ratio compares like with
    like.
    """
    name = lambda c: F.lower(strip_blanks(c))
    measure = F.col("ecmwf_radiation_wm2")
    placed = locations.select("location_id", name("region").alias("place")).dropna().distinct()
    received = radiation.where(measure.isNotNull()).select("location_id", hour_start("tijdstip").alias("hour"), measure.alias("wm2"))
    received = received.join(placed, "location_id")
    solar = output.where("mean_mw IS NOT NULL AND capacity_mw IS NOT NULL")
    solar = solar.select("region", name("region").alias("place"), "hour", "mean_mw", "capacity_mw")
    hours = received.groupBy("place", "hour").agg(F.avg("wm2").alias("wm2")).join(solar, ["place", "hour"])
    key = ["region", "day"]
    days = hours.groupBy("region", utc_date("hour").alias("day")).agg(
        F.count("*").cast("int").alias("hours"),
        (F.sum("wm2") / 1000).alias("irradiation_kwh_m2"),
        F.sum("mean_mw").alias("energy_mwh"),
        F.sum(F.col("capacity_mw") * F.col("wm2") / 1000).alias("expected"),
    )
    counted = received.join(solar, ["place", "hour"]).groupBy("region", utc_date("hour").alias("day")).agg(
        F.count_distinct("location_id").alias("locations")
    )
    return days.join(counted, key).select(
        *key, "hours", "locations", "irradiation_kwh_m2", "energy_mwh", safe_divide("energy_mwh", "expected").alias("performance_ratio")
    )


def regional_solar_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """How well each grid region's solar capacity performs, per day."""
    use_utc(spark)
    output = regional_hourly_renewables(spark, data_dir).where("dataset = 'solar_pv'")
    return build_regional_solar_performance(
        solar_radiation(spark, data_dir), read_input(spark, data_dir, "radiation_locations"), output
    )
