"""Column functions and schema-driven steps."""

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from wattlake.functions.bands import net_demand_zone, score_band
from wattlake.functions.numbers import round_half_away, whole_number
from wattlake.functions.stats import pearson_r
from wattlake.operators.columns import drop_duplicate_columns, row_total, scale_from_cutoff
from wattlake.plans.conversion import build_unit_conversion
from wattlake.plans.weather import normalize_production, normalize_wind


def test_unit_conversion(spark):
    rows = [
        (1, 96.8256, "kw", "MW"),
        (2, 88.0, "M/S", "km/h"),
        (3, 2.0, " Mw", "kW"),
        (4, 2.0, "MW", "w"),
        (5, 5.0, "km/h", "m/s"),
        (6, 5.0, "kw", "kw"),
        (7, None, "mw", "kw"),
        (8, 5.0, None, "kw"),
        (9, 5.0, "mw", "kw"),
    ]
    df = spark.createDataFrame(rows, "request_id bigint, value double, from_unit string, to_unit string")
    got = {r.request_id: r.result for r in build_unit_conversion(df).collect()}
    assert got[1] == pytest.approx(0.0968256)
    assert got[2] == pytest.approx(316.8)
    assert got[4] == 2_000_000.0 and got[9] == 5000.0
    assert all(got[i] is None for i in (3, 5, 6, 7, 8))


def test_bands(spark):
    df = spark.createDataFrame([(5999.0,), (6000.0,), (7000.0,), (None,)], "x double")
    assert [r[0] for r in df.select(net_demand_zone("x")).collect()] == ["green", "yellow", "red", None]
    df = spark.createDataFrame([(0.19,), (0.2,), (0.3,), (None,)], "x double")
    assert [r[0] for r in df.select(score_band("x")).collect()] == ["red", "yellow", "green", None]


def test_rounding_and_whole_numbers(spark):
    df = spark.createDataFrame([(0.29996,), (0.5005,), (2.5,)], "x double")
    assert [r[0] for r in df.select(round_half_away("x", 3)).collect()] == [0.3, 0.501, 2.5]
    df = spark.createDataFrame([("011003",), ("11003.0",), (" 7 ",), ("1.5",), ("x",), ("",), (None,)], "s string")
    assert [r[0] for r in df.select(whole_number("s")).collect()] == [11003, 11003, 7, None, None, None, None]


def test_pearson_edge_cases(spark):
    df = spark.createDataFrame([(1, 1.0, 5.0), (1, 2.0, 5.0), (2, 1.0, 1.0), (3, 1.0, 2.0), (3, 2.0, 4.0)], "g int, x double, y double")
    got = {r.g: r.r for r in df.groupBy("g").agg(pearson_r("x", "y").alias("r")).collect()}
    assert got[1] is None and got[2] is None and got[3] == pytest.approx(1.0)


def test_row_total_and_cutoff(spark):
    df = spark.createDataFrame([(1.0, None, 2.0, 0.0, 0.0, 0.0), (None,) * 6], "a double, b double, c double, d double, e double, f double")
    assert [r[0] for r in df.select(row_total(list("abcdef"))).collect()] == [3.0, 0.0]
    t = spark.createDataFrame([("2021-06-05 23:45:00", 5.0), ("2021-06-06 00:00:00", 5000.0)], "t string, v double")
    t = t.withColumn("t", F.col("t").cast("timestamp"))
    out = scale_from_cutoff(t, "t", F.make_timestamp(F.lit(2021), F.lit(6), F.lit(6), F.lit(0), F.lit(0), F.lit(0)), 1000.0, ["v"])
    assert [r.v for r in out.collect()] == [5.0, 5.0]


def test_drop_duplicate_columns(spark):
    df = spark.createDataFrame([(1, 2, 3)], "a int, b int, c int").toDF("Time", "1.1", "1.1")
    out = drop_duplicate_columns(df)
    assert out.columns == ["Time", "1.1"] and out.first()[1] == 2


def test_wind_normalization_is_idempotent(spark):
    df = spark.createDataFrame([("2025-01-01 00:00:00", 10.0, 10.0)], "tijdstip string, wind_a double, wind_b_kmh double")
    once = normalize_wind(df)
    twice = normalize_wind(once)
    assert once.columns == ["tijdstip", "wind_a_kmh", "wind_b_kmh"]
    assert once.collect() == twice.collect()
    assert once.first().wind_a_kmh == pytest.approx(36.0) and once.first().wind_b_kmh == 10.0


@settings(max_examples=15, deadline=None)
@given(
    st.lists(
        st.tuples(
            st.sampled_from(["2025-03-01 10:00:00+00", "2025-03-01T11:00:00+01:00", "2025-03-01 12:00:00", "bad"]),
            st.one_of(st.none(), st.just(float("nan")), st.floats(min_value=0, max_value=1e7)),
        ),
        max_size=6,
    )
)
def test_production_normalization_is_idempotent(spark, rows):
    data = [(t, v, v, v, v) for t, v in rows]
    df = spark.createDataFrame(data, "tijd string, vlaanderen_zon_kwh double, vlaanderen_wind_kwh double, elia_zon_kwh double, elia_wind_kwh double")
    once = normalize_production(df)
    assert once.columns == ["tijd", "vlaanderen_zon_mw", "vlaanderen_wind_mw", "elia_zon_mw", "elia_wind_mw"]
    assert sorted(map(tuple, once.collect()), key=repr) == sorted(map(tuple, normalize_production(once).collect()), key=repr)
    assert all(v is None or v == v for r in once.collect() for v in r[1:])  # NaN became null


@settings(max_examples=20, deadline=None)
@given(st.sets(st.integers(min_value=0, max_value=60), max_size=40), st.sampled_from([1, 3, 8, 4096]))
def test_runs_and_gaps_match_brute_force(spark, present, chunk):
    import datetime as dt

    from wattlake.operators.timeseries import consecutive_runs, gaps_between_runs

    base = dt.date(2025, 1, 1)
    days = sorted(present)
    df = spark.createDataFrame([(base + dt.timedelta(days=d),) for d in days] or [(None,)], "day date")
    runs, gaps, cur = [], [], None
    for d in days:
        if cur and d == cur[1] + 1:
            cur[1] = d
        else:
            if cur:
                runs.append(tuple(cur))
            cur = [d, d]
    if cur:
        runs.append(tuple(cur))
    for (a, b), (c, _) in zip(runs, runs[1:]):
        gaps.append((b + 1, c - 1))
    got = consecutive_runs(df, "day", "day", chunk=chunk)
    want = [(base + dt.timedelta(days=a), base + dt.timedelta(days=b), b - a + 1) for a, b in runs]
    assert sorted(map(tuple, got.collect())) == want
    got_gaps = gaps_between_runs(got, "day", chunk=chunk).collect()
    assert sorted((g.gap_start, g.gap_end) for g in got_gaps) == [
        (base + dt.timedelta(days=a), base + dt.timedelta(days=b)) for a, b in gaps
    ]
