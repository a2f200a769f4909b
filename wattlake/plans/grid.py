"""Grid-operator feeds: load, wind and solar records every 15 minutes.

Records are landed as raw JSON bodies, possibly several times (late, repeated
or revised deliveries).  ``grid_feeds`` flattens them and keeps the latest
delivery of each record; ``hourly_consumption`` builds the hourly national
load table from it.  The remaining jobs report on the feeds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wattlake.functions.numbers import nan_to_null, safe_divide
from wattlake.functions.time import hour_start, utc_date
from wattlake.operators.columns import clean_json_names, q
from wattlake.operators.reshape import flatten
from wattlake.operators.timeseries import latest_per_key, resample_mean
from wattlake.sources.tables import read_input
from wattlake.session import use_utc

DATASETS = ("total_load", "wind_power", "solar_pv")
LOAD_DATASET = "total_load"

# The load has one of these names; the grid operator changes it between deliveries.
LOAD_COLUMN_CANDIDATES = ("eliagridload", "totalload", "total_load", "load")

# Body of a grid record as delivered; keys absent from a record read as null.
BODY_SCHEMA = T.StructType(
    [
        T.StructField("datetime", T.StringType()),
        T.StructField("resolutioncode", T.StringType()),
        T.StructField("region", T.StringType()),
        T.StructField("eliagridload", T.DoubleType()),
        T.StructField("totalload", T.DoubleType()),
        T.StructField("total_load", T.DoubleType()),
        T.StructField("load", T.DoubleType()),
        T.StructField("measured", T.DoubleType()),
        T.StructField("mostrecentforecast", T.DoubleType()),
        T.StructField("dayaheadforecast", T.DoubleType()),
        T.StructField("monitoredcapacity", T.DoubleType()),
        T.StructField("loadfactor", T.DoubleType()),
        T.StructField("offshore onshore", T.StringType()),
        T.StructField("grid.connectiontype", T.StringType()),
        T.StructField(
            "meta",
            T.StructType(
                [
                    T.StructField("status", T.StringType()),
                    T.StructField(
                        "origin",
                        T.StructType(
                            [T.StructField("system", T.StringType()), T.StructField("version", T.LongType())]
                        ),
                    ),
                    T.StructField("note", T.StringType()),
                ]
            ),
        ),
    ]
)

FEED_COLUMNS = [
    "dataset",
    "region",
    "ts",
    "datetime",
    "resolutioncode",
    "load_mw",
    "measured",
    "mostrecentforecast",
    "dayaheadforecast",
    "monitoredcapacity",
    "loadfactor",
    "offshore_onshore",
    "grid_connectiontype",
    "meta_status",
    "meta_origin_system",
    "meta_origin_version",
    "meta_note",
    "landed_at",
]
RECORD_KEY = ["dataset", "region", "ts"]
DELIVERY_ORDER = ["landed_at", "body"]


def _load_value(cols) -> F.Column:
    """The load under whichever candidate name a record carries."""
    present = [nan_to_null(F.col(q(c))) for c in LOAD_COLUMN_CANDIDATES if c in cols]
    return F.coalesce(*present) if present else F.lit(None).cast("double")


def parse_records(records: DataFrame, schema: T.StructType = BODY_SCHEMA) -> DataFrame:
    """Parse and flatten every delivery; adds the record key.

    Output: the flattened, cleaned body fields plus ``dataset``, ``region``
    (null for the load feed), ``ts`` (UTC instant of ``datetime``),
    ``load_mw``, ``landed_at`` and the raw ``body``.
    """
    parsed = records.select(
        "dataset", "landed_at", "body", F.from_json("body", schema, {"allowNonNumericNumbers": "true"}).alias("_j")
    )
    flat = clean_json_names(flatten(parsed.select("dataset", "landed_at", "body", "_j.*")))
    cols = flat.columns
    doubles = [f.name for f in flat.schema.fields if isinstance(f.dataType, T.DoubleType)]
    flat = flat.select([nan_to_null(F.col(q(c))).alias(c) if c in doubles else F.col(q(c)) for c in cols])
    is_load = F.col("dataset") == LOAD_DATASET
    region = F.when(is_load, F.lit(None).cast("string")).otherwise(F.col("region")) if "region" in cols else F.lit(None).cast("string")
    return flat.withColumns(
        {
            "region": region,
            "ts": F.col("datetime").try_cast("timestamp"),
            "load_mw": F.when(is_load, _load_value(cols)),
        }
    )


def build_grid_feeds(records: DataFrame) -> DataFrame:
    """One row per record key (dataset, region, ts): its latest delivery.

    The latest delivery has the greatest ``landed_at``; ties go to the
    greatest body text.
    """
    parsed = parse_records(records)
    for c in FEED_COLUMNS:
        if c not in parsed.columns:
            parsed = parsed.withColumn(c, F.lit(None))
    latest = latest_per_key(parsed.select(*FEED_COLUMNS, "body"), RECORD_KEY, DELIVERY_ORDER)
    return latest.select(*FEED_COLUMNS)


# Only the fields the hourly load needs; the JSON reader skips the rest.
LOAD_SCHEMA = T.StructType(
    [T.StructField("datetime", T.StringType())] + [T.StructField(c, T.DoubleType()) for c in LOAD_COLUMN_CANDIDATES]
)


def latest_load_records(records: DataFrame) -> DataFrame:
    """Latest delivery per load instant: ``ts``, ``load_mw``, ``landed_at``, ``body``."""
    loads = records.where(F.col("dataset") == LOAD_DATASET)
    # The parsed body comes out of a one-element generator: filters that
    # Catalyst derives on ``ts`` (null checks from the joins and the hourly
    # grouping) then stop above it instead of re-parsing the JSON for each.
    parsed = loads.select(
        "landed_at", "body", F.inline(F.array(F.from_json("body", LOAD_SCHEMA, {"allowNonNumericNumbers": "true"})))
    ).select(
        F.col("datetime").try_cast("timestamp").alias("ts"),
        F.coalesce(*[nan_to_null(F.col(c)) for c in LOAD_COLUMN_CANDIDATES]).alias("load_mw"),
        "landed_at",
        "body",
    )
    return latest_per_key(parsed, ["ts"], DELIVERY_ORDER)


def build_hourly_consumption(records: DataFrame) -> DataFrame:
    """Hourly mean national load: ``tijd``, ``elia_total_load_mw``.

    From the latest delivery of each 15-minute load record; records without a
    load are dropped, and an hour with no load has no row.
    """
    latest = latest_load_records(records).where(F.col("ts").isNotNull())
    return resample_mean(latest, "ts", "load_mw", "tijd", "elia_total_load_mw")


def grid_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flattened grid records, the latest delivery of each record."""
    use_utc(spark)
    return build_grid_feeds(read_input(spark, data_dir, "grid_records"))


def hourly_consumption(spark: SparkSession, data_dir: str) -> DataFrame:
    """The hourly consumption table."""
    use_utc(spark)
    return build_hourly_consumption(read_input(spark, data_dir, "grid_records"))


def publish_grid_feeds(spark: SparkSession, records: DataFrame, store, landing_root: str, force_reload: bool = True,
                       datasets: tuple[str, ...] = DATASETS) -> dict:
    """Land each dataset's raw records, then write its flattened table.

    A dataset whose table exists is skipped unless ``force_reload``; a
    failing dataset is reported and does not stop the others.  Returns
    ``{dataset: status}``.
    """
    from wattlake.sources.landing import land_raw_json, read_landed_json

    status = {}
    for ds in datasets:
        try:
            if not force_reload and store.exists(ds):
                status[ds] = "skipped"
                continue
            landing = f"{landing_root.rstrip('/')}/{ds}"
            land_raw_json(records.where(F.col("dataset") == ds).select("landed_at", "dataset", "body"), landing)
            landed = read_landed_json(spark, landing, "landed_at timestamp, dataset string, body string")
            store.replace(ds, build_grid_feeds(landed).drop("dataset"), sort_within=["ts"])
            status[ds] = "loaded"
        except Exception as exc:  # reported per dataset
            status[ds] = f"failed: {type(exc).__name__}: {exc}"[:500]
    return status


def publish_hourly_consumption(store, records: DataFrame, table: str = "consumptie") -> int | None:
    """Replace the consumption table, ordered by hour; returns its row count,
    or None (and leaves any old table) when no load record exists.

    The count is read from the written table: the ordered write samples its
    input first, so a count observed during the write would see rows twice.
    """
    if records.where(F.col("dataset") == LOAD_DATASET).limit(1).count() == 0:
        return None
    store.replace(table, build_hourly_consumption(records), order_by=["tijd"])
    return store.read(table).count()


# ---------------------------------------------------------------- reports


def build_late_grid_records(records: DataFrame) -> DataFrame:
    """Deliveries per dataset and record day, and how many landed late.

    A delivery is late when ``landed_at``'s UTC date is after the record's
    day plus one.
    """
    body = records.select(
        "dataset",
        "landed_at",
        F.from_json("body", "datetime string", {"allowNonNumericNumbers": "true"})["datetime"]
        .try_cast("timestamp")
        .alias("ts"),
    )
    d = body.withColumn("day", utc_date("ts")).withColumn("delay", F.datediff(utc_date("landed_at"), F.col("day")))
    return d.groupBy("dataset", "day").agg(
        F.count(F.lit(1)).alias("deliveries"),
        F.count_if(F.col("delay") > 1).alias("late"),
        F.max("delay").cast("int").alias("max_delay_days"),
    )


def build_grid_record_revisions(records: DataFrame) -> DataFrame:
    """Records delivered more than once, and whether the value changed."""
    p = parse_records(records)
    value = F.when(F.col("dataset") == LOAD_DATASET, F.col("load_mw")).otherwise(F.col("measured"))
    p = p.select(*RECORD_KEY, "landed_at", "body", value.alias("value"))
    order = F.struct("landed_at", "body")
    earliest = F.struct(-F.unix_micros("landed_at"), "body")  # ties go to the greatest body here too
    agg = p.groupBy(*RECORD_KEY).agg(
        F.count(F.lit(1)).alias("deliveries"),
        F.count_distinct("body").alias("distinct_bodies"),
        F.max_by("value", earliest).alias("first_value"),
        F.max_by("value", order).alias("latest_value"),
    )
    return agg.where(F.col("deliveries") > 1).withColumn(
        "changed", ~F.col("first_value").eqNullSafe(F.col("latest_value"))
    )


def build_regional_hourly_renewables(feeds: DataFrame) -> DataFrame:
    """Hourly mean measured wind and solar output per region."""
    f = feeds.where(F.col("dataset").isin("wind_power", "solar_pv"))
    hours = f.groupBy("dataset", "region", hour_start("ts").alias("hour")).agg(
        F.avg("measured").alias("mean_mw"),
        F.count("measured").alias("quarters"),
        F.max("monitoredcapacity").alias("capacity_mw"),
    )
    return hours.where("quarters > 0")


def build_load_forecast_error(feeds: DataFrame) -> DataFrame:
    """Daily accuracy of the two load forecasts against the measured load."""
    f = feeds.where((F.col("dataset") == LOAD_DATASET) & F.col("load_mw").isNotNull())
    return f.groupBy(utc_date("ts").alias("day")).agg(
        F.count(F.lit(1)).alias("n"),
        F.avg(F.abs(F.col("mostrecentforecast") - F.col("load_mw"))).alias("mae_most_recent_mw"),
        F.avg(F.abs(F.col("dayaheadforecast") - F.col("load_mw"))).alias("mae_day_ahead_mw"),
        F.avg(F.col("dayaheadforecast") - F.col("load_mw")).alias("bias_day_ahead_mw"),
    )


def build_renewable_forecast_error(feeds: DataFrame) -> DataFrame:
    """Daily forecast error of wind and solar output per region."""
    f = feeds.where(
        F.col("dataset").isin("wind_power", "solar_pv")
        & F.col("measured").isNotNull()
        & F.col("mostrecentforecast").isNotNull()
    )
    err = F.abs(F.col("mostrecentforecast") - F.col("measured"))
    agg = f.groupBy("dataset", "region", utc_date("ts").alias("day")).agg(
        F.count(F.lit(1)).alias("n"),
        F.avg(err).alias("mae_mw"),
        F.sum(err).alias("_abs"),
        F.sum("monitoredcapacity").alias("_cap"),
    )
    return agg.select("dataset", "region", "day", "n", "mae_mw", safe_divide("_abs", "_cap").alias("nmae"))


def build_solar_daily_peak(feeds: DataFrame) -> DataFrame:
    """Daily solar peak per region and when it first occurred."""
    f = feeds.where((F.col("dataset") == "solar_pv") & F.col("measured").isNotNull())
    agg = f.groupBy("region", utc_date("ts").alias("day")).agg(
        F.max("measured").alias("peak_mw"),
        F.min_by("ts", F.struct(-F.col("measured"), F.col("ts"))).alias("peak_ts"),
        F.sum(F.col("measured") * F.lit(0.25)).alias("energy_mwh"),
    )
    return agg


def late_grid_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Late deliveries per dataset and day."""
    use_utc(spark)
    return build_late_grid_records(read_input(spark, data_dir, "grid_records"))


def grid_record_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records delivered more than once."""
    use_utc(spark)
    return build_grid_record_revisions(read_input(spark, data_dir, "grid_records"))


def regional_hourly_renewables(spark: SparkSession, data_dir: str) -> DataFrame:
    use_utc(spark)
    return build_regional_hourly_renewables(grid_feeds(spark, data_dir))


def load_forecast_error(spark: SparkSession, data_dir: str) -> DataFrame:
    use_utc(spark)
    return build_load_forecast_error(grid_feeds(spark, data_dir))


def renewable_forecast_error(spark: SparkSession, data_dir: str) -> DataFrame:
    use_utc(spark)
    return build_renewable_forecast_error(grid_feeds(spark, data_dir))


def solar_daily_peak(spark: SparkSession, data_dir: str) -> DataFrame:
    use_utc(spark)
    return build_solar_daily_peak(grid_feeds(spark, data_dir))


def build_consumption_gaps(consumption: DataFrame) -> DataFrame:
    """Runs of missing hours strictly between the first and last hour."""
    from wattlake.operators.timeseries import consecutive_runs, gaps_between_runs

    runs = consecutive_runs(consumption, "tijd", "hour")
    gaps = gaps_between_runs(runs, "hour")
    return gaps.select("gap_start", "gap_end", F.col("steps").alias("hours"))


def build_consumption_daily_peak(consumption: DataFrame) -> DataFrame:
    """Daily peak and minimum of the hourly load, with the earliest hours."""
    load = F.col("elia_total_load_mw")
    return consumption.groupBy(utc_date("tijd").alias("day")).agg(
        F.count(F.lit(1)).cast("int").alias("hours"),
        F.max(load).alias("peak_mw"),
        F.min_by("tijd", F.struct(-load, F.col("tijd"))).alias("peak_hour"),
        F.min(load).alias("min_mw"),
        F.min_by("tijd", F.struct(load, F.col("tijd"))).alias("min_hour"),
    )


# Relative accuracy of the approximate percentiles: 1 / 10,000 of the rank.
PERCENTILE_ACCURACY = 10_000


def build_load_quantiles_by_hour(consumption: DataFrame) -> DataFrame:
    """Approximate median and 90th percentile of the hourly load per hour of day."""
    q = F.percentile_approx("elia_total_load_mw", [0.5, 0.9], PERCENTILE_ACCURACY)
    agg = consumption.groupBy(F.hour("tijd").cast("int").alias("hour")).agg(
        F.count(F.lit(1)).alias("n"), q.alias("_q")
    )
    return agg.select("hour", "n", F.col("_q")[0].alias("p50_mw"), F.col("_q")[1].alias("p90_mw"))


def consumption_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    return build_consumption_gaps(hourly_consumption(spark, data_dir))


def consumption_daily_peak(spark: SparkSession, data_dir: str) -> DataFrame:
    return build_consumption_daily_peak(hourly_consumption(spark, data_dir))


def load_quantiles_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    return build_load_quantiles_by_hour(hourly_consumption(spark, data_dir))
