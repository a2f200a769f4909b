"""A daily run over sources that fail, stop or bring new data.  All rows are made up."""

import datetime as dt
import os
import tempfile

import pytest

from helpers import (
    METER_SCHEMA,
    MUNICIPAL_SCHEMA,
    PRODUCTION_SCHEMA,
    RADIATION_SCHEMA,
    UNITS_SCHEMA,
    grid_rows,
    load_records,
    meter_file,
    municipal_file,
)
from wattlake.plans.fetch import fetch_grid_dataset


@pytest.fixture
def sources(spark):
    landed = dt.datetime(2025, 3, 2, 5)
    regional = lambda dataset: grid_rows(spark, [(landed, dataset, '{"datetime":"2025-03-01T09:00:00Z","region":"north","measured":4.0}')])
    meters = meter_file(1, 1, "units", 2021, "Time,7", ["2021-06-01 00:00:00,100"]) + meter_file(
        2, 1, "district", 2021, "Time,Warmtenet,Warmtepomp,Waterzuivering,Vacuum,Laadpalen,Overig", ["2021-06-01 00:00:00,1,2,3,4,5,6"]
    )
    hours = (["2025-03-01T09:00"], [100.0], [60.0], [40.0])
    tables = {
        "total_load": load_records(spark, [("2025-03-01 09:00", 100.0), ("2025-03-01 10:00", 90.0)]),
        "wind_power": regional("wind_power"),
        "solar_pv": regional("solar_pv"),
        "municipal_lines": spark.createDataFrame(
            municipal_file(1, "solar", dt.date(2025, 3, 1), "Datum,1000", ["2025-03-01T01:00:00+01:00,1"]), MUNICIPAL_SCHEMA
        ),
        "municipalities": spark.createDataFrame([(1, "1000", "A", "municipality", None)], UNITS_SCHEMA),
        "radiation_responses": spark.createDataFrame([(1, 1, 50.0, 4.0, "2025-03-01", "2025-03-01", "UTC", hours)], RADIATION_SCHEMA),
        "meter_lines": spark.createDataFrame(meters, METER_SCHEMA),
        "production_raw": spark.createDataFrame([("2025-03-01 09:00:00", 1.0, 1.0, 5000.0, 20000.0)], PRODUCTION_SCHEMA),
        "wind_raw": spark.createDataFrame([("2025-03-01 09:00:00", 2.0)], "tijdstip string, wind_ecmwf_2026 double"),
    }
    return {name: lambda rows=rows: rows for name, rows in tables.items()}


COUNTS = {
    "total_load": 2, "wind_power": 1, "solar_pv": 1, "municipal_solar": 1, "consumptie": 2, "district_power": 1,
    "apartment_power": 1, "productie": 1, "wind": 1, "zon": 1, "daily_buy_advice": 1,
}


def _fails():
    raise ConnectionError("made to fail")


def test_a_service_may_keep_deliveries_with_their_times(spark):
    body = '{"datetime": "2025-03-01T09:00:00Z",  "totalload": 1.50}'

    def service(url):  # one record with its landing time, one without
        return 200, b'[{"landed_at": "2025-03-05 04:00:00.000123", "record": "%s"}, {"totalload": 2}]' % body.replace('"', '\\"').encode()

    rows = fetch_grid_dataset(spark, "ods001", "2025-03-01", "2025-03-01", service).collect()
    assert (dt.datetime(2025, 3, 5, 4, 0, 0, 123), "total_load", body) in [tuple(r) for r in rows]
    assert len(rows) == 2 and all(r.landed_at for r in rows)
