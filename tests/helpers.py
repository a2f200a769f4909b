"""Builders of small input tables for tests.  All values are made up."""

import datetime as dt
import json

from pyspark.sql import types as T

GRID_SCHEMA = "landed_at timestamp, dataset string, body string"
PRODUCTION_SCHEMA = (
    "tijd string, vlaanderen_zon_kwh double, vlaanderen_wind_kwh double, elia_zon_kwh double, elia_wind_kwh double"
)
METER_SCHEMA = "file_id bigint, site_id bigint, file_name string, layout string, year int, line_no int, line string"
MUNICIPAL_SCHEMA = (
    "file_id bigint, publisher_id bigint, feed_type string, file_date date, fetched_at timestamp, line_no int, line string"
)
UNITS_SCHEMA = "line_no bigint, code_nis string, unit_name string, unit_level string, parent_code string"
RADIATION_SCHEMA = T.StructType(
    [
        T.StructField("request_id", T.LongType()),
        T.StructField("location_id", T.LongType()),
        T.StructField("latitude", T.DoubleType()),
        T.StructField("longitude", T.DoubleType()),
        T.StructField("start_date", T.StringType()),
        T.StructField("end_date", T.StringType()),
        T.StructField("timezone", T.StringType()),
        T.StructField(
            "hourly",
            T.StructType(
                [
                    T.StructField("time", T.ArrayType(T.StringType())),
                    T.StructField("shortwave_radiation", T.ArrayType(T.DoubleType())),
                    T.StructField("direct_radiation", T.ArrayType(T.DoubleType())),
                    T.StructField("diffuse_radiation", T.ArrayType(T.DoubleType())),
                ]
            ),
        ),
    ]
)

LANDED = dt.datetime(2025, 3, 10, 3, 0, 0)


def load_body(datetime_text, load, name="totalload", **extra):
    body = {"datetime": datetime_text, "resolutioncode": "PT15M", name: load}
    body.update(extra)
    return json.dumps(body)


def grid_rows(spark, rows):
    """rows: (landed_at, dataset, body)."""
    return spark.createDataFrame(rows, GRID_SCHEMA)


def load_records(spark, points, landed=LANDED):
    """points: (UTC text 'YYYY-MM-DD HH:MM', load) -> total_load deliveries."""
    rows = []
    for when, load in points:
        text = when.replace(" ", "T") + ":00Z"
        rows.append((landed, "total_load", load_body(text, load)))
    return grid_rows(spark, rows)


def production_rows(spark, rows):
    return spark.createDataFrame(rows, PRODUCTION_SCHEMA)


def meter_file(file_id, site_id, layout, year, header, lines, file_name="f.csv"):
    out = [(file_id, site_id, file_name, layout, year, 0, header)]
    out += [(file_id, site_id, file_name, layout, year, i + 1, line) for i, line in enumerate(lines)]
    return out


def municipal_file(file_id, feed_type, day, header, lines, publisher_id=1, fetched_at=None):
    fetched = fetched_at or dt.datetime.combine(day + dt.timedelta(days=1), dt.time(5, 0))
    out = [(file_id, publisher_id, feed_type, day, fetched, 0, header)]
    out += [(file_id, publisher_id, feed_type, day, fetched, i + 1, line) for i, line in enumerate(lines)]
    return out
