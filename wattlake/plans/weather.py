"""Hourly production file and wind observations, normalised.

Both inputs arrive with text times and unit-labelled columns.  Normalising
types the time as a UTC instant and converts units in one projection, before
the table is written; running it on its own output changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattlake.functions.time import hour_start, month_start
from wattlake.functions.units import KMH_PER_MS, KW_PER_MW
from wattlake.operators.columns import (
    clean_csv_names,
    convert_suffixed_columns,
    convert_unsuffixed_columns,
    ensure_timestamp,
    q,
)
from wattlake.sources.tables import read_input
from wattlake.session import use_utc

PRODUCTION_TIME = "tijd"
WIND_TIME = "tijdstip"
# Wind sources and the short names the panels use for them.
WIND_SOURCES = {
    "wind_ecmwf_2026_kmh": "ecmwf_kmh",
    "wind_kmi_2002_kmh": "kmi_kmh",
    "wind_ukkel_2024_kmh": "ukkel_kmh",
    "wind_antwerpen_archive_kmh": "antwerpen_archive_kmh",
}


def normalize_production(raw: DataFrame) -> DataFrame:
    """Typed UTC ``tijd``; each ``*_kwh`` column divided by 1000 as ``*_mw``."""
    df = clean_csv_names(raw)
    df = ensure_timestamp(df, PRODUCTION_TIME)
    return convert_suffixed_columns(df, "_kwh", "_mw", KW_PER_MW)


def normalize_wind(raw: DataFrame) -> DataFrame:
    """Typed UTC ``tijdstip``; every other column from m/s to km/h (``_kmh``)."""
    df = clean_csv_names(raw)
    df = ensure_timestamp(df, WIND_TIME)
    return convert_unsuffixed_columns(df, [WIND_TIME], "_kmh", KMH_PER_MS)


def production_normalized(spark: SparkSession, data_dir: str) -> DataFrame:
    """The production table in MW."""
    use_utc(spark)
    return normalize_production(read_input(spark, data_dir, "production_raw"))


def wind_normalized(spark: SparkSession, data_dir: str) -> DataFrame:
    """The wind table in km/h."""
    use_utc(spark)
    return normalize_wind(read_input(spark, data_dir, "wind_raw"))


def build_wind_station_hourly(wind: DataFrame) -> DataFrame:
    """One hourly mean per source over the mixed-cadence observations."""
    sources = [c for c in wind.columns if c in WIND_SOURCES]
    agg = wind.groupBy(hour_start(WIND_TIME).alias("hour")).agg(
        *[F.avg(q(c)).alias(WIND_SOURCES[c]) for c in sources]
    )
    any_value = F.lit(False)
    for c in sources:
        any_value = any_value | F.col(WIND_SOURCES[c]).isNotNull()
    return agg.where(any_value)


def build_wind_station_coverage(wind: DataFrame) -> DataFrame:
    """Readings, hours covered and first/last reading per source and month."""
    sources = [c for c in wind.columns if c != WIND_TIME]
    stacked = wind.select(
        WIND_TIME,
        F.explode(
            F.array(*[F.struct(F.lit(c).alias("source"), F.col(q(c)).alias("v")) for c in sources])
        ).alias("_s"),
    ).select(WIND_TIME, "_s.source", "_s.v")
    r = stacked.where(F.col("v").isNotNull())
    return r.groupBy("source", month_start(WIND_TIME).alias("month")).agg(
        F.count(F.lit(1)).alias("readings"),
        F.count_distinct(hour_start(WIND_TIME)).alias("hours"),
        F.min(WIND_TIME).alias("first_reading"),
        F.max(WIND_TIME).alias("last_reading"),
    )


def build_production_duplicate_hours(production: DataFrame) -> DataFrame:
    """Hours holding more than one production row."""
    per_hour = production.groupBy(hour_start(PRODUCTION_TIME).alias("hour")).agg(
        F.count(F.lit(1)).alias("rows"),
        # distinct over all columns, nulls equal to nulls: count distinct structs
        F.count_distinct(F.struct(*[F.col(q(c)) for c in production.columns])).alias("distinct_rows"),
    )
    return per_hour.where(F.col("rows") > 1)


def wind_station_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    use_utc(spark)
    return build_wind_station_hourly(wind_normalized(spark, data_dir))


def wind_station_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    use_utc(spark)
    return build_wind_station_coverage(wind_normalized(spark, data_dir))


def production_duplicate_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    use_utc(spark)
    return build_production_duplicate_hours(production_normalized(spark, data_dir))
