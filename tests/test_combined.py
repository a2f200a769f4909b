"""Combined tables, buy advice and the production forecast, with values worked
out by hand.  All rows are made up."""

import datetime as dt
import json
import math
import os
import tempfile

import pytest

from helpers import LANDED, grid_rows
from wattlake.plans.combined import build_master_energy_table, build_regional_solar_performance
from wattlake.plans.forecast import build_forecast_buy_advice, build_production_forecast
from wattlake.plans.grid import build_grid_feeds

H = dt.datetime(2025, 3, 1, 9)
LATER = H + dt.timedelta(hours=1)
RADIATION = "location_id bigint, tijdstip timestamp, ecmwf_radiation_wm2 double, ecmwf_direct_wm2 double, ecmwf_diffuse_wm2 double"
PRODUCTION = "tijd timestamp, vlaanderen_zon_mw double, vlaanderen_wind_mw double, elia_zon_mw double, elia_wind_mw double"
WIND = ("tijdstip timestamp, wind_ecmwf_2026_kmh double, wind_kmi_2002_kmh double, wind_ukkel_2024_kmh double, "
        "wind_antwerpen_archive_kmh double")


def test_master_table_keeps_every_hour_once(spark):
    load = spark.createDataFrame([(H, 9000.0)], "tijd timestamp, elia_total_load_mw double")
    half = H + dt.timedelta(minutes=30)
    production = spark.createDataFrame(
        [(H, None, 1.0, 10.0, None), (half, None, None, 20.0, None), (half, None, None, 20.0, None), (None, 1.0, 1.0, 1.0, 1.0)], PRODUCTION
    )
    radiation = spark.createDataFrame([(1, LATER, 100.0, 60.0, None), (2, LATER, 300.0, None, None)], RADIATION)
    night = H + dt.timedelta(hours=9)
    wind = spark.createDataFrame([(H, 5.0, None, None, None), (night, None, None, None, None)], WIND)
    rows = {r.tijd: r for r in build_master_energy_table(load, production, radiation, wind).collect()}
    assert rows.keys() == {H, LATER}  # the last hour holds no value
    first, second = rows[H], rows[LATER]
    assert (first.elia_total_load_mw, first.elia_zon_mw, first.vlaanderen_wind_mw, first.wind_ecmwf_2026_kmh) == (9000, 50 / 3, 1, 5)
    assert first.elia_wind_mw is None and first.ecmwf_radiation_wm2 is None
    assert (second.ecmwf_radiation_wm2, second.ecmwf_direct_wm2, second.ecmwf_diffuse_wm2) == (200, 60, None)


def test_regional_performance_uses_complete_hours(spark):
    day = lambda hour: dt.datetime(2025, 3, 1, hour)
    radiation = spark.createDataFrame(
        [(1, day(10), 400.0, 0.0, 0.0), (2, day(10), 600.0, 0.0, 0.0), (3, day(10), 900.0, 0.0, 0.0), (4, day(10), 900.0, 0.0, 0.0),
         (1, day(11), 1000.0, 0.0, 0.0), (2, day(11), None, 0.0, 0.0), (1, day(12), 500.0, 0.0, 0.0), (1, day(13), 500.0, 0.0, 0.0)], RADIATION
    )
    locations = spark.createDataFrame([(1, " NORTH\t"), (2, "north"), (3, None), (5, "north"), (4, "nowhere")], "location_id bigint, region string")
    output = spark.createDataFrame(
        # hour 12 has no capacity and hour 13 no output
        [("North", day(10), 30.0, 100.0), ("North", day(11), 60.0, 100.0), ("North", day(12), 9.0, None), ("South", day(10), 9.0, 9.0)],
        "region string, hour timestamp, mean_mw double, capacity_mw double",
    )
    found = build_regional_solar_performance(radiation, locations, output).collect()
    # radiation 500 then 1000 W/m2; 90 MWh of an expected 100 * 0.5 + 100 * 1
    assert [tuple(r) for r in found] == [("North", dt.date(2025, 3, 1), 2, 2, 1.5, 90.0, pytest.approx(0.6))]


def _records(spark, rows):
    """rows: (dataset, region, UTC time, forecast, measured)"""
    def body(dataset, region, time, forecast, measured):
        names = ("dayaheadforecast", "totalload") if dataset == "total_load" else ("mostrecentforecast", "measured")
        return json.dumps({"datetime": time + ":00Z", "region": region, names[0]: forecast, names[1]: measured})

    return build_grid_feeds(grid_rows(spark, [(LANDED, r[0], body(*r)) for r in rows]))


def test_advice_counts_hours_that_every_region_reports(spark):
    feeds = _records(spark, [
        ("total_load", None, "2025-03-01T09:00", 100.0, 200.0), ("total_load", None, "2025-03-01T09:15", 140.0, None),
        ("wind_power", "a", "2025-03-01T09:00", 10.0, 5.0), ("wind_power", "b", "2025-03-01T09:30", 20.0, None),
        ("solar_pv", "a", "2025-03-01T09:00", 6.0, 5.0),
        # region b says nothing in this hour, which would look like a poor one
        ("total_load", None, "2025-03-01T10:00", 100.0, 100.0), ("wind_power", "a", "2025-03-01T10:00", 1.0, 1.0),
        ("solar_pv", "a", "2025-03-01T10:00", 1.0, 1.0),
        # a day without solar records
        ("total_load", None, "2025-03-02T10:00", 100.0, 100.0), ("wind_power", "a", "2025-03-02T10:00", 90.0, 90.0),
        # a day that is only forecast to be without load
        ("total_load", None, "2025-03-03T10:00", 0.0, 10.0), ("wind_power", "a", "2025-03-03T10:00", 1.0, 2.0),
        ("solar_pv", "a", "2025-03-03T10:00", 1.0, 1.0),
    ])
    found = sorted(tuple(r) for r in build_forecast_buy_advice(feeds).collect())
    assert found == [
        (dt.date(2025, 3, 1), 1, 120.0 - 36.0, pytest.approx(0.3), 1, 0, None, None),
        (dt.date(2025, 3, 3), 1, -2.0, None, 0, 1, pytest.approx(0.3), 1),
    ]


def _weather_days(spark, days, changed=()):
    """Production that follows sun and wind exactly; some weather is missing."""
    production, radiation, wind = [], [], []
    for k in range(24 * days):
        time = dt.datetime(2025, 3, 1) + dt.timedelta(hours=k)
        sun, speed = max(0.0, 800 * math.sin(math.pi * (k % 24 - 6) / 12)) * (1 + k % 5) / 5, 10.0 + 17 * k % 40
        output = (2 * sun, speed**3 / 100)
        production.append((time, None, None, *(output if time.date() not in changed else (9e5, 1.0))))
        radiation.append((1, time, sun if k % 50 else None, 0.0, 0.0))
        wind.append((time, speed if k % 60 else None, None, speed if k % 120 else None, None))
    return (spark.createDataFrame(production, PRODUCTION), spark.createDataFrame(radiation, RADIATION), spark.createDataFrame(wind, WIND))


def test_production_forecast_follows_the_weather(spark):
    rows = build_production_forecast(*_weather_days(spark, 30)).collect()
    assert len(rows) == 7 * 24 and min(r.hour for r in rows) == dt.datetime(2025, 3, 24)
    assert all(r.forecast_mw >= 0 for r in rows)
    errors = sorted(abs(r.actual_mw - r.forecast_mw) for r in rows)
    assert errors[len(errors) * 9 // 10] < 20  # of up to 2,800; hours with missing weather are further off


def test_production_on_the_test_dates_does_not_change_the_forecast(spark):
    last = [dt.date(2025, 3, 9) + dt.timedelta(days=k) for k in range(7)]
    forecasts = [
        {r.hour: round(r.forecast_mw, 6) for r in build_production_forecast(*_weather_days(spark, 15, changed)).collect()} for changed in ((), last)
    ]
    assert forecasts[0] == forecasts[1] and len(forecasts[0]) == 168


def test_no_forecast_without_history(spark):
    tables = _weather_days(spark, 7)
    assert build_production_forecast(*tables).collect() == []
    assert build_production_forecast(*(t.limit(0) for t in tables)).collect() == []
