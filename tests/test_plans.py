"""Physical plans: filters and columns reach the scan, dimensions broadcast,
top-k limits run before the shuffle, and analytic jobs stay in the JVM."""

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from conftest import data_dir
from wattlake.operators.lookup import lookup_with_fallback
from wattlake.operators.ranking import top_n_per_group
from wattlake.plans import balance, grid, meters, municipal, radiation, weather


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def _final_plan(df):
    df.write.format("noop").mode("overwrite").save()
    return df._jdf.queryExecution().executedPlan().toString()


def test_dimension_lookup_broadcasts(spark):
    facts = spark.range(1000).select((F.col("id") % 7).alias("code"))
    path = tempfile.mkdtemp(prefix="dim-", dir="/tmp") + "/dim"
    spark.createDataFrame([(i, f"n{i}") for i in range(5)], "code bigint, name string").write.parquet(path)
    joined = lookup_with_fallback(facts, spark.read.parquet(path), "code", "name", "label")
    assert "BroadcastHashJoin" in _plan(joined)
    assert sorted(r.label for r in joined.where("code >= 5").distinct().collect()) == ["5", "6"]


def test_unknown_size_is_not_forced_to_broadcast(spark):
    from wattlake.operators.lookup import checked_broadcast, estimated_bytes

    big = spark.range(10_000_000)
    small_estimate = estimated_bytes(big) <= 64 * 1024 * 1024
    hinted = "ResolvedHint" in checked_broadcast(big)._jdf.queryExecution().analyzed().toString()
    assert hinted == small_estimate


def test_top_k_limits_each_group_before_the_shuffle(spark):
    df = spark.range(10000).select((F.col("id") % 10).alias("g"), F.col("id").alias("v"))
    ranked = top_n_per_group(df, ["g"], [F.col("v").desc()], 3)
    assert "WindowGroupLimit" in _plan(ranked)
    assert ranked.count() == 30


PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas", "PythonUDF")


@pytest.mark.parametrize(
    "job",
    [
        balance.daily_buy_advice,
        balance.hourly_buy_score,
        grid.grid_feeds,
        grid.hourly_consumption,
        municipal.municipal_production,
        meters.apartment_power,
        meters.district_power,
        radiation.solar_radiation,
        weather.wind_station_hourly,
    ],
    ids=lambda f: f.__name__,
)
def test_no_python_in_analytic_plans(spark, job):
    # without adaptive execution the planned codegen stages show up front
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        plan = _plan(job(spark, data_dir("sf0.001")))
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert not any(node in plan for node in PYTHON_NODES)
    assert "*(" in plan


def test_latest_delivery_is_a_partial_aggregate(spark):
    plan = _plan(grid.grid_feeds(spark, data_dir("sf0.001")))
    assert "partial_max_by" in plan
