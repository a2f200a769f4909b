"""Energy balance and buy advice.

Consumption hours pair with every production row in the same UTC hour (an
equi-join on the hour; neither side is deduplicated).  From those pairs come
the hourly balance, the daily buy-or-wait advice and the hour-of-day scores.

Three null rules apply to the total production: the balance keeps only pairs
with both grid-operator terms; the advice and the supply panel keep every
pair, with a null total when a grid-operator term is null.  The Flemish terms
count as 0 when null.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wattlake.functions.bands import buy_flag, net_demand_zone, score_band, buy_label
from wattlake.functions.numbers import round_half_away, round_half_even, safe_divide
from wattlake.functions.stats import pearson_r
from wattlake.functions.time import day_type, month_start, utc_date
from wattlake.functions.units import WATTS_PER_MEGAWATT
from wattlake.operators.ranking import latest_n
from wattlake.operators.timeseries import calendar_expand, consecutive_runs, hour_aligned_join
from wattlake.session import use_utc

ADVICE_DAYS = 30


# Total production of an hour: grid-operator terms as they are (null makes the
# total null), Flemish terms with null as 0.
TOTAL_MW = "(elia_solar_mw + elia_wind_mw + ifnull(flemish_solar_mw, 0D) + ifnull(flemish_wind_mw, 0D))"

# The balance of an hour, as the query and the stored view give it.
BALANCE_COLUMNS = (
    "hour",
    "load_mw",
    "elia_solar_mw",
    "elia_wind_mw",
    "ifnull(flemish_solar_mw, 0D) AS flemish_solar_mw",
    "ifnull(flemish_wind_mw, 0D) AS flemish_wind_mw",
    f"{TOTAL_MW} AS total_production_mw",
    f"load_mw - {TOTAL_MW} AS net_demand_mw",
)


def build_pairs(consumption: DataFrame, production: DataFrame) -> DataFrame:
    """Each consumption hour with every production row of that UTC hour.

    Columns: ``hour``, ``load_mw``, ``elia_solar_mw``, ``elia_wind_mw``,
    ``flemish_solar_mw`` and ``flemish_wind_mw`` as stored (nulls kept), and
    ``total_mw`` (null when a grid-operator term is null).
    """
    c = consumption.select(F.col("tijd").alias("hour"), F.col("elia_total_load_mw").alias("load_mw"))
    p = production.select(
        F.col("tijd").alias("p_tijd"),
        F.col("elia_zon_mw").alias("elia_solar_mw"),
        F.col("elia_wind_mw"),
        F.col("vlaanderen_zon_mw").alias("flemish_solar_mw"),
        F.col("vlaanderen_wind_mw").alias("flemish_wind_mw"),
    )
    pairs = hour_aligned_join(c, p, "hour", "p_tijd").drop("p_tijd")
    return pairs.withColumn("total_mw", F.expr(TOTAL_MW))


def build_energy_balance(consumption: DataFrame, production: DataFrame) -> DataFrame:
    """Hourly balance for pairs with both grid-operator production terms."""
    return build_pairs(consumption, production).where("total_mw IS NOT NULL").selectExpr(*BALANCE_COLUMNS)


def build_daily_ratios(consumption: DataFrame, production: DataFrame) -> DataFrame:
    """Unrounded daily means over all pairs: ``day``, ``mean_load_mw``,
    ``mean_production_mw``, ``ratio`` and ``buy``."""
    pairs = build_pairs(consumption, production)
    daily = pairs.groupBy(utc_date("hour").alias("day")).agg(
        F.avg("load_mw").alias("mean_load_mw"), F.avg("total_mw").alias("mean_production_mw")
    )
    ratio = safe_divide("mean_production_mw", "mean_load_mw")
    return daily.withColumn("ratio", ratio).withColumn("buy", buy_flag("ratio"))


def build_daily_buy_advice(consumption: DataFrame, production: DataFrame, days: int = ADVICE_DAYS) -> DataFrame:
    """The latest ``days`` days with pairs, newest first, rounded for display.

    The flag uses the unrounded ratio, so a day can show 0.300 and still wait.
    """
    daily = latest_n(build_daily_ratios(consumption, production), F.col("day").desc(), days)
    return daily.select(
        "day",
        round_half_away("mean_load_mw", 0).alias("mean_load_mw"),
        round_half_away("mean_production_mw", 0).alias("mean_production_mw"),
        round_half_away("ratio", 3).alias("ratio"),
        F.col("buy").cast("int").alias("buy"),
    )


def _score() -> F.Column:
    return F.avg(safe_divide("total_production_mw", "load_mw"))


def build_hourly_buy_score(balance: DataFrame) -> DataFrame:
    """Per UTC hour of day: means in W, r, score and flag; best score first."""
    agg = balance.groupBy(F.hour("hour").cast("int").alias("hour")).agg(
        F.avg("load_mw").alias("_l"),
        F.avg("total_production_mw").alias("_p"),
        F.avg("net_demand_mw").alias("_n"),
        pearson_r("load_mw", "total_production_mw").alias("_r"),
        _score().alias("score"),
    )
    out = agg.select(
        "hour",
        round_half_even(F.col("_l") * WATTS_PER_MEGAWATT).alias("mean_load_w"),
        round_half_even(F.col("_p") * WATTS_PER_MEGAWATT).alias("mean_production_w"),
        round_half_even(F.col("_n") * WATTS_PER_MEGAWATT).alias("mean_net_demand_w"),
        round_half_away("_r", 3).alias("r"),
        "score",
        buy_flag("score").alias("buy"),
    )
    return out.orderBy(F.col("score").desc_nulls_first(), F.col("hour").asc())


def build_intraday_score_curve(balance: DataFrame) -> DataFrame:
    """Unrounded r and score per hour of day, on the dummy day 2024-01-01."""
    agg = balance.groupBy(F.hour("hour").cast("int").alias("_h")).agg(
        pearson_r("load_mw", "total_production_mw").alias("r"), _score().alias("score")
    )
    t = F.make_timestamp(F.lit(2024), F.lit(1), F.lit(1), F.col("_h"), F.lit(0), F.lit(0))
    return agg.select(t.alias("time"), "r", "score").orderBy("time")


def build_buy_score_bands(score: DataFrame) -> DataFrame:
    """The hourly score and flag labelled with the dashboard's bands."""
    return score.select("hour", "score", "buy", score_band("score").alias("score_band"), buy_label("buy").alias("buy_label"))


def build_weekday_weekend_profile(balance: DataFrame) -> DataFrame:
    """Hour-of-day balance separately for weekdays and weekends."""
    return balance.groupBy(day_type("hour").alias("day_type"), F.hour("hour").cast("int").alias("hour")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.avg("load_mw").alias("mean_load_mw"),
        F.avg("total_production_mw").alias("mean_production_mw"),
        F.avg("net_demand_mw").alias("mean_net_demand_mw"),
        _score().alias("score"),
    )


def build_best_buy_days(balance: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` days with the lowest mean net demand."""
    daily = balance.groupBy(utc_date("hour").alias("day")).agg(
        F.count(F.lit(1)).alias("rows"), F.avg("net_demand_mw").alias("mean_net_demand_mw")
    )
    order = [F.col("mean_net_demand_mw").asc_nulls_last(), F.col("day").asc()]
    top = daily.orderBy(*order).limit(n)
    # numbering the at most n kept rows
    ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))
    return ranked.select("rank", "day", "rows", "mean_net_demand_mw")


def build_monthly_energy_balance(balance: DataFrame) -> DataFrame:
    """Monthly load and production energy (each row one hour) and coverage."""
    agg = balance.groupBy(month_start("hour").alias("month")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum("load_mw").alias("load_mwh"),
        F.sum("total_production_mw").alias("production_mwh"),
    )
    return agg.withColumn("coverage", safe_divide("production_mwh", "load_mwh"))


def build_rolling_weekly_coverage(daily: DataFrame, window_days: int = 7) -> DataFrame:
    """Trailing ``window_days`` calendar-day mean of the daily ratio.

    Each day's ratio is copied to the days whose window contains it and
    grouped there, so the rolling mean is an ordinary partial aggregation.
    """
    spread = calendar_expand(daily.select("day", "ratio"), "day", window_days)
    windowed = spread.groupBy("target_day").agg(
        F.count("ratio").cast("int").alias("days"), F.avg("ratio").alias("rolling_ratio")
    )
    return daily.select("day", "ratio").join(windowed, F.col("day") == F.col("target_day"), "inner").select(
        "day", "ratio", "days", "rolling_ratio"
    )


def build_buy_day_streaks(daily: DataFrame) -> DataFrame:
    """Maximal runs of consecutive calendar days that are all buy days."""
    runs = consecutive_runs(daily.where(F.col("buy") == 1), "day", "day")
    return runs.select(
        F.col("run_start").alias("start_day"), F.col("run_end").alias("end_day"), F.col("steps").cast("int").alias("days")
    )


def build_net_demand_zone_hours(balance: DataFrame) -> DataFrame:
    """Hours per month in each net-demand zone, and their share of the month."""
    counts = balance.groupBy(month_start("hour").alias("month"), net_demand_zone("net_demand_mw").alias("zone")).agg(
        F.count(F.lit(1)).alias("rows")
    )
    month_total = F.sum("rows").over(Window.partitionBy("month"))
    return counts.withColumn("share", F.col("rows") / month_total)


def build_wind_vs_wind_output(wind_hourly: DataFrame, production: DataFrame) -> DataFrame:
    """Monthly Pearson r of modelled wind speed and national wind output."""
    w = wind_hourly.where(F.col("ecmwf_kmh").isNotNull()).select("hour", "ecmwf_kmh")
    p = production.where(F.col("elia_wind_mw").isNotNull()).select("tijd", "elia_wind_mw")
    pairs = hour_aligned_join(w, p, "hour", "tijd")
    return pairs.groupBy(month_start("hour").alias("month")).agg(
        F.count(F.lit(1)).alias("pairs"), pearson_r("ecmwf_kmh", "elia_wind_mw").alias("r")
    )


# ------------------------------------------------------------ job functions


def _inputs(spark: SparkSession, data_dir: str):
    from wattlake.plans.grid import hourly_consumption
    from wattlake.plans.weather import production_normalized

    use_utc(spark)
    return hourly_consumption(spark, data_dir), production_normalized(spark, data_dir)


def energy_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly energy balance."""
    return build_energy_balance(*_inputs(spark, data_dir))


def daily_buy_advice(spark: SparkSession, data_dir: str, days: int = ADVICE_DAYS) -> DataFrame:
    """Daily buy-or-wait advice for the latest days with data."""
    return build_daily_buy_advice(*_inputs(spark, data_dir), days=days)


def hourly_buy_score(spark: SparkSession, data_dir: str) -> DataFrame:
    return build_hourly_buy_score(energy_balance(spark, data_dir))


def intraday_score_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    return build_intraday_score_curve(energy_balance(spark, data_dir))


def buy_score_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    return build_buy_score_bands(hourly_buy_score(spark, data_dir))


def weekday_weekend_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return build_weekday_weekend_profile(energy_balance(spark, data_dir))


def best_buy_days(spark: SparkSession, data_dir: str) -> DataFrame:
    return build_best_buy_days(energy_balance(spark, data_dir))


def monthly_energy_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    return build_monthly_energy_balance(energy_balance(spark, data_dir))


def rolling_weekly_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    return build_rolling_weekly_coverage(build_daily_ratios(*_inputs(spark, data_dir)))


def buy_day_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    return build_buy_day_streaks(build_daily_ratios(*_inputs(spark, data_dir)))


def net_demand_zone_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    return build_net_demand_zone_hours(energy_balance(spark, data_dir))


def wind_vs_wind_output(spark: SparkSession, data_dir: str) -> DataFrame:
    from wattlake.plans.weather import production_normalized, wind_station_hourly

    use_utc(spark)
    return build_wind_vs_wind_output(wind_station_hourly(spark, data_dir), production_normalized(spark, data_dir))


# ------------------------------------------------------------ publishing

# Stored column names of each side and the names they have in a balance.
_DEMAND = "SELECT tijd AS hour, elia_total_load_mw AS load_mw FROM {consumption}"
_SUPPLY = (
    "SELECT date_trunc('HOUR', tijd) AS hour, elia_zon_mw AS elia_solar_mw, elia_wind_mw, "
    "vlaanderen_zon_mw AS flemish_solar_mw, vlaanderen_wind_mw AS flemish_wind_mw FROM {production}"
)


def register_energy_balance_view(spark: SparkSession, store, view: str = "v_energy_balance",
                                 consumption: str = "consumptie", production: str = "productie") -> str:
    """Create or replace a view of the balance over the stored hourly tables.

    The view keeps no data; it reads the current tables each time.
    """
    name = store.qualified(view)
    demand = _DEMAND.format(consumption=store.qualified(consumption))
    supply = _SUPPLY.format(production=store.qualified(production))
    pairs = f"({demand}) AS demand JOIN ({supply}) AS supply USING (hour)"
    spark.sql(f"CREATE OR REPLACE VIEW {name} AS SELECT {', '.join(BALANCE_COLUMNS)} FROM {pairs} WHERE {TOTAL_MW} IS NOT NULL")
    return name


def publish_daily_buy_advice(spark: SparkSession, store, advice: DataFrame, csv_path: str,
                             table: str = "daily_buy_advice") -> DataFrame:
    """Replace the advice table, then export the same rows as CSV from it,
    so the query runs once."""
    store.replace(table, advice.coalesce(1).sortWithinPartitions(F.col("day").desc()))
    stored = store.read(table)
    from wattlake.sources.sinks import write_csv

    write_csv(stored.orderBy(F.col("day").desc()), csv_path, single_file=True)
    return stored


# ------------------------------------------------------------ added reports


def build_monthly_hour_score(balance: DataFrame) -> DataFrame:
    """Buy score per UTC calendar month and hour of day, to show how the best
    buying hour moves with the season; ``rank`` orders the hours of a month
    by score (best first, null scores last, ties by hour)."""
    agg = balance.groupBy(month_start("hour").alias("month"), F.hour("hour").cast("int").alias("hour")).agg(
        F.count(F.lit(1)).alias("rows"), _score().alias("score")
    )
    w = Window.partitionBy("month").orderBy(F.col("score").desc_nulls_last(), F.col("hour").asc())
    return agg.withColumn("buy", buy_flag("score")).withColumn("rank", F.row_number().over(w).cast("int"))


def build_forecast_net_demand(feeds: DataFrame) -> DataFrame:
    """Hourly net demand as forecast and as measured, from the grid feeds.

    Per UTC hour: the mean of the load's day-ahead forecast and of the
    measured load over its quarters; renewable output as the hourly mean per
    region of the most recent forecast and of the measured value, summed over
    the wind and solar regions.  Forecast net demand = forecast load minus
    forecast renewables; measured likewise; error = forecast - measured.
    Hours need both a load and at least one renewable region.
    """
    hour = F.date_trunc("hour", F.col("ts"))
    load = feeds.where(F.col("dataset") == "total_load").groupBy(hour.alias("hour")).agg(
        F.avg("dayaheadforecast").alias("load_forecast_mw"), F.avg("load_mw").alias("load_mw")
    )
    regional = feeds.where(F.col("dataset").isin("wind_power", "solar_pv")).groupBy(
        hour.alias("hour"), "dataset", "region"
    ).agg(F.avg("mostrecentforecast").alias("f"), F.avg("measured").alias("m"))
    renew = regional.groupBy("hour").agg(
        F.sum("f").alias("renewable_forecast_mw"), F.sum("m").alias("renewable_mw")
    )
    joined = load.join(renew, "hour")
    return joined.select(
        "hour",
        "load_forecast_mw",
        "renewable_forecast_mw",
        (F.col("load_forecast_mw") - F.col("renewable_forecast_mw")).alias("forecast_net_demand_mw"),
        (F.col("load_mw") - F.col("renewable_mw")).alias("net_demand_mw"),
        ((F.col("load_forecast_mw") - F.col("renewable_forecast_mw")) - (F.col("load_mw") - F.col("renewable_mw"))).alias(
            "error_mw"
        ),
    )


def monthly_hour_score(spark: SparkSession, data_dir: str) -> DataFrame:
    return build_monthly_hour_score(energy_balance(spark, data_dir))


def forecast_net_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    from wattlake.plans.grid import grid_feeds

    return build_forecast_net_demand(grid_feeds(spark, data_dir))
