"""Hourly radiation from weather-service responses.

Each response holds parallel hourly lists for one location and date window.
A response is usable when its lists have equal length; its elements become
one row per location and UTC hour, the latest request winning where windows
overlap.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattlake.functions.stats import pearson_r
from wattlake.functions.time import month_start, parse_instant, utc_date
from wattlake.operators.reshape import zip_arrays_to_rows
from wattlake.operators.timeseries import hour_aligned_join, latest_per_key
from wattlake.sources.tables import read_input
from wattlake.session import use_utc

HOURLY_LISTS = ["time", "shortwave_radiation", "direct_radiation", "diffuse_radiation"]
RADIATION_COLUMNS = {
    "shortwave_radiation": "ecmwf_radiation_wm2",
    "direct_radiation": "ecmwf_direct_wm2",
    "diffuse_radiation": "ecmwf_diffuse_wm2",
}


def _lists():
    return [F.col("hourly")[c] for c in HOURLY_LISTS]


def response_status(responses: DataFrame) -> DataFrame:
    """Classify each response: failed, empty, unequal or ok."""
    sizes = [F.coalesce(F.size(c), F.lit(-1)) for c in _lists()]
    all_empty = F.lit(True)
    same = F.lit(True)
    for n in sizes:
        all_empty = all_empty & (n == 0)
        same = same & (n == sizes[0])
    status = (
        F.when(F.col("hourly").isNull(), F.lit("failed"))
        .when(all_empty, F.lit("empty"))
        .when(~same, F.lit("unequal"))
        .otherwise(F.lit("ok"))
    )
    return responses.withColumn("status", status)


def build_solar_radiation(responses: DataFrame) -> DataFrame:
    """One row per location and hour: global, direct and diffuse W/m²."""
    ok = response_status(responses).where(F.col("status") == "ok")
    rows = zip_arrays_to_rows(
        ok,
        {"t": "hourly.time", **{v: f"hourly.{k}" for k, v in RADIATION_COLUMNS.items()}},
        keep=["request_id", "location_id"],
    )
    rows = rows.withColumn("tijdstip", parse_instant("t")).drop("t")
    latest = latest_per_key(rows, ["location_id", "tijdstip"], ["request_id"])
    return latest.select("location_id", "tijdstip", *RADIATION_COLUMNS.values())


def quarantined_responses(responses: DataFrame) -> DataFrame:
    """Responses whose lists differ in length, by request_id."""
    return response_status(responses).where(F.col("status") == "unequal").select(
        "request_id", "location_id", "start_date", "end_date"
    )


def build_radiation_response_audit(responses: DataFrame) -> DataFrame:
    """Usable or not per response, with hour count and missing values."""
    s = response_status(responses)
    nulls = F.lit(0)
    for c in ["shortwave_radiation", "direct_radiation", "diffuse_radiation"]:
        nulls = nulls + F.coalesce(F.size(F.filter(F.col("hourly")[c], lambda x: x.isNull())), F.lit(0))
    failed = F.col("status") == "failed"
    return s.select(
        "request_id",
        "location_id",
        "status",
        F.when(~failed, F.size(F.col("hourly.time"))).cast("int").alias("hours"),
        F.when(~failed, nulls).cast("int").alias("null_values"),
    )


def build_radiation_daily_totals(radiation: DataFrame) -> DataFrame:
    """Daily irradiation, peak and sunshine hours per location."""
    r = radiation.where(F.col("ecmwf_radiation_wm2").isNotNull())
    return r.groupBy("location_id", utc_date("tijdstip").alias("day")).agg(
        (F.sum("ecmwf_radiation_wm2") / F.lit(1000.0)).alias("irradiation_kwh_m2"),
        F.max("ecmwf_radiation_wm2").alias("peak_wm2"),
        F.count(F.lit(1)).alias("hours"),
        F.count_if(F.col("ecmwf_radiation_wm2") > 0).alias("sunny_hours"),
    )


def build_radiation_vs_solar_output(radiation: DataFrame, production: DataFrame, location_id=None) -> DataFrame:
    """Monthly Pearson r of radiation at one location and national solar output.

    Without ``location_id`` the location with the smallest id is used; it is
    chosen inside the plan, not on the driver.
    """
    if location_id is None:
        first = radiation.agg(F.min("location_id").alias("_loc"))
        rad = radiation.join(F.broadcast(first), F.col("location_id") == F.col("_loc")).drop("_loc")
    else:
        rad = radiation.where(F.col("location_id") == F.lit(location_id))
    rad = rad.select("tijdstip", "ecmwf_radiation_wm2")
    pairs = hour_aligned_join(rad, production.select("tijd", "elia_zon_mw"), "tijdstip", "tijd")
    pairs = pairs.where(F.col("ecmwf_radiation_wm2").isNotNull() & F.col("elia_zon_mw").isNotNull())
    return pairs.groupBy(month_start("tijdstip").alias("month")).agg(
        F.count(F.lit(1)).alias("pairs"), pearson_r("ecmwf_radiation_wm2", "elia_zon_mw").alias("r")
    )


def solar_radiation(spark: SparkSession, data_dir: str) -> DataFrame:
    """The radiation table."""
    use_utc(spark)
    return build_solar_radiation(read_input(spark, data_dir, "radiation_responses"))


def radiation_response_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    use_utc(spark)
    return build_radiation_response_audit(read_input(spark, data_dir, "radiation_responses"))


def radiation_daily_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    use_utc(spark)
    return build_radiation_daily_totals(solar_radiation(spark, data_dir))


def radiation_vs_solar_output(spark: SparkSession, data_dir: str, location_id=None) -> DataFrame:
    use_utc(spark)
    from wattlake.plans.weather import production_normalized

    return build_radiation_vs_solar_output(
        solar_radiation(spark, data_dir), production_normalized(spark, data_dir), location_id
    )


def needs_rebuild(spark: SparkSession, store, table: str = "zon", required=("tijdstip", "ecmwf_radiation_wm2")) -> bool:
    """The radiation table must be rebuilt when missing or lacking columns."""
    if not store.exists(table):
        return True
    cols = store.read(table).columns
    return any(c not in cols for c in required)


def publish_solar_radiation(spark: SparkSession, store, responses: DataFrame, table: str = "zon", force: bool = True) -> str:
    """Rebuild the radiation table when needed; a failed rebuild keeps the old one.

    The new table is written to a staging table first and only then replaces
    the live one.  Responses with unequal lists go to a quarantine table.  An
    old daily table that is kept gets a typed ``datum`` and loses ``id``.
    """
    if not force and not needs_rebuild(spark, store, table):
        return "kept"
    aux = store.aux()
    try:
        staged = f"{table}_staging"
        aux.replace(staged, build_solar_radiation(responses), sort_within=["location_id", "tijdstip"])
        store.replace(table, aux.read(staged))
        aux.replace(f"{table}_quarantine", quarantined_responses(responses))
        return "rebuilt"
    except Exception as exc:  # the old table stays in place
        if store.exists(table):
            old = store.read(table)
            if "id" in old.columns or ("datum" in old.columns and dict(old.dtypes)["datum"] == "string"):
                aux.replace(f"{table}_upgraded", upgrade_legacy_radiation(old))
                store.replace(table, aux.read(f"{table}_upgraded"))
        return f"failed: {type(exc).__name__}"


def upgrade_legacy_radiation(df: DataFrame) -> DataFrame:
    """An old daily radiation table: typed ``datum`` and no ``id`` column."""
    from wattlake.operators.columns import upgrade_legacy_schema

    return upgrade_legacy_schema(df, "datum", ("id",))
