"""Advice and production ahead of time."""

from __future__ import annotations

from functools import reduce
from operator import add

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattlake.functions.bands import buy_flag
from wattlake.functions.numbers import nan_to_null, safe_divide
from wattlake.functions.time import hour_start, utc_date
from wattlake.plans.grid import LOAD_DATASET, grid_feeds
from wattlake.plans.radiation import solar_radiation
from wattlake.plans.weather import WIND_SOURCES, WIND_TIME, production_normalized, wind_normalized
from wattlake.session import checkpoint_root, use_utc

RENEWABLE_DATASETS = ("wind_power", "solar_pv")
TEST_DAYS = 7
# Keeps the regression solvable where weather values hardly differ.
RIDGE = 1e-6


# ------------------------------------------------------------------- advice


def _daily_ratio(hourly: DataFrame, known: str, load: str, production: str) -> DataFrame:
    """Per day, over hours with a load and a value of every region that the day
    has: their number, mean net demand and mean production over mean load."""
    whole = hourly.where((F.col(known) == F.col("regions")) & F.col(load).isNotNull())
    means = whole.groupBy("day").agg(F.count("*").cast("int").alias("hours"), F.avg(load).alias("l"), F.avg(production).alias("p"))
    return means.select("day", "hours", (F.col("l") - F.col("p")).alias("net_demand_mw"), safe_divide("p", "l").alias("ratio"))


def build_forecast_buy_advice(feeds: DataFrame) -> DataFrame:
    """Advice per day from forecasts alone, beside what was measured later.

    An hour counts when it has a load and a value for every wind and solar
    region with rows that day, so a missing region never looks like low
    production; both datasets must be there.
    """
    is_load = F.col("dataset") == LOAD_DATASET
    rows = feeds.where(F.col("ts").isNotNull() & F.col("dataset").isin(LOAD_DATASET, *RENEWABLE_DATASETS)).select(
        "dataset", "region", utc_date("ts").alias("day"), hour_start("ts").alias("hour"),
        F.when(is_load, F.col("dayaheadforecast")).otherwise(F.col("mostrecentforecast")).alias("forecast"),
        F.when(is_load, F.col("load_mw")).otherwise(F.col("measured")).alias("measured"),
    )
    means = rows.groupBy("dataset", "region", "day", "hour").agg(F.avg("forecast").alias("forecast"), F.avg("measured").alias("measured"))
    regions = means.where(~is_load).groupBy("day").agg(
        F.count_distinct(F.struct("dataset", "region")).alias("regions"), F.count_distinct("dataset").alias("datasets")
    )
    per_kind = [
        column for kind in ("forecast", "measured") for column in (
            F.max(F.when(is_load, F.col(kind))).alias(f"{kind}_load"),
            F.count(F.when(~is_load, F.col(kind))).alias(f"{kind}_regions"),
            F.sum(F.when(~is_load, F.col(kind))).alias(f"{kind}_production"),
        )
    ]
    whole_days = regions.where(F.col("datasets") == len(RENEWABLE_DATASETS)).select("day", "regions")
    hourly = means.groupBy("day", "hour").agg(*per_kind).join(whole_days, "day")
    ahead = _daily_ratio(hourly, "forecast_regions", "forecast_load", "forecast_production").withColumn("buy", buy_flag("ratio"))
    after = _daily_ratio(hourly, "measured_regions", "measured_load", "measured_production").select(
        "day", F.col("hours").alias("measured_hours"), F.col("ratio").alias("measured_ratio"), buy_flag("ratio").alias("measured_buy")
    )
    return ahead.join(after, "day", "left").withColumn("measured_hours", F.coalesce("measured_hours", F.lit(0)))


def forecast_buy_advice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Next-day buy advice for every day, judged by the measured values."""
    use_utc(spark)
    return build_forecast_buy_advice(grid_feeds(spark, data_dir))


# --------------------------------------------------------------- production


def _weather(radiation: DataFrame, wind: DataFrame) -> DataFrame:
    """Radiation and wind speed per hour; stations stand in where the model has no wind."""
    model, *stations = WIND_SOURCES
    sun = radiation.groupBy(hour_start("tijdstip").alias("hour")).agg(F.avg("ecmwf_radiation_wm2").alias("sun"))
    speeds = wind.groupBy(hour_start(WIND_TIME).alias("hour")).agg(*(F.avg(c).alias(c) for c in WIND_SOURCES))
    known = [F.when(F.col(c).isNotNull(), 1).otherwise(0) for c in stations]
    station = safe_divide(reduce(add, (F.coalesce(c, F.lit(0.0)) for c in stations)), reduce(add, known))
    return sun.join(speeds.select("hour", F.coalesce(model, station).alias("wind")), "hour", "full")


def build_production_forecast(production: DataFrame, radiation: DataFrame, wind: DataFrame, test_days: int = TEST_DAYS) -> DataFrame:
    """Solar and wind production of the latest ``test_days`` dates as a regression
    on the weather gives it: ``hour``, ``actual_mw`` and ``forecast_mw``.

    The regression learns from all earlier hours.  Wind turbines yield with the
    cube of the wind speed, so its powers are inputs too.  A missing weather
    value counts as the mean of its hour of day, and as missing.
    """
    spark = production.sparkSession
    total = production.select(hour_start("tijd").alias("hour"), nan_to_null(F.col("elia_zon_mw") + F.col("elia_wind_mw")).alias("mw"))
    hours = total.dropna().groupBy("hour").agg(F.avg("mw").alias("actual_mw")).join(_weather(radiation, wind), "hour", "left")
    checkpoint_root(spark)
    hours = hours.checkpoint()  # read by every step below
    dates = [r.day for r in hours.select(utc_date("hour").alias("day")).distinct().orderBy(F.desc("day")).limit(test_days).collect()]
    if not dates:
        return hours.select("hour", "actual_mw", F.col("actual_mw").alias("forecast_mw"))
    first = F.lit(min(dates))
    hours = hours.withColumn("hour_of_day", F.hour("hour"))
    history = hours.where(utc_date("hour") < first)
    # one row for each hour of the day
    usual = history.groupBy("hour_of_day").agg(*(F.avg(c).alias(f"usual_{c}") for c in ("actual_mw", "sun", "wind")))
    means = history.agg(F.avg("actual_mw").alias("mean_mw"), F.avg("sun").alias("mean_sun"), F.avg("wind").alias("mean_wind"))
    filled = hours.join(F.broadcast(usual), "hour_of_day", "left").crossJoin(F.broadcast(means))
    value = lambda c: F.coalesce(c, f"usual_{c}", f"mean_{c}", F.lit(0.0))
    inputs = {
        "sun_1": value("sun"), "sun_2": value("sun") ** 2, "no_sun": F.col("sun").isNull().cast("double"),
        **{f"wind_{n}": value("wind") ** n for n in (1, 2, 3)}, "no_wind": F.col("wind").isNull().cast("double"),
    }
    table = VectorAssembler(inputCols=list(inputs), outputCol="inputs").transform(filled.withColumns(inputs))
    learned = table.where(utc_date("hour") < first)
    if learned.isEmpty():
        return hours.limit(0).select("hour", "actual_mw", F.col("actual_mw").alias("forecast_mw"))
    model = LinearRegression(featuresCol="inputs", labelCol="actual_mw", predictionCol="mw", regParam=RIDGE).fit(learned)
    forecast = F.greatest(F.coalesce(nan_to_null("mw"), "usual_actual_mw", "mean_mw"), F.lit(0.0))
    return model.transform(table.where(utc_date("hour") >= first)).select("hour", "actual_mw", forecast.alias("forecast_mw"))


def renewable_production_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """The latest week's hourly production, forecast from the weather."""
    use_utc(spark)
    return build_production_forecast(
        production_normalized(spark, data_dir), solar_radiation(spark, data_dir), wind_normalized(spark, data_dir)
    )
