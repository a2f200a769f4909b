"""The raw input tables, one Parquet file or folder per table."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from wattlake.session import use_utc

# Raw inputs of the energy and weather jobs.
INPUT_TABLES = (
    "grid_records",
    "production_raw",
    "wind_raw",
    "radiation_responses",
    "municipalities",
    "municipal_lines",
    "meter_lines",
    "unit_requests",
)


# Column layout of each raw input table.  Reading with a known schema skips
# schema inference from the file footers; other tables are inferred.
INPUT_SCHEMAS = {
    "grid_records": "landed_at timestamp, dataset string, body string",
    "production_raw": "tijd string, vlaanderen_zon_kwh double, vlaanderen_wind_kwh double, "
                      "elia_zon_kwh double, elia_wind_kwh double",
    "wind_raw": "tijdstip string, wind_ecmwf_2026 double, wind_kmi_2002 double, wind_ukkel_2024 double, "
                "wind_antwerpen_archive double",
    "radiation_responses": "request_id bigint, location_id bigint, latitude double, longitude double, "
                           "start_date string, end_date string, timezone string, "
                           "hourly struct<time: array<string>, shortwave_radiation: array<double>, "
                           "direct_radiation: array<double>, diffuse_radiation: array<double>>",
    "municipalities": "line_no bigint, code_nis string, unit_name string, unit_level string, parent_code string",
    "municipal_lines": "file_id bigint, publisher_id bigint, feed_type string, file_date date, "
                       "fetched_at timestamp, line_no int, line string",
    "meter_lines": "file_id bigint, site_id bigint, file_name string, layout string, year int, line_no int, line string",
    "unit_requests": "request_id bigint, value double, from_unit string, to_unit string",
}


def table_path(data_dir: str, name: str) -> str:
    """``<data_dir>/<name>.parquet`` when present, else ``<data_dir>/<name>``."""
    candidate = os.path.join(data_dir, f"{name}.parquet")
    if "://" in data_dir or os.path.exists(candidate):
        return candidate
    return os.path.join(data_dir, name)


def read_input(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one input table; column pruning and filters reach the scan."""
    use_utc(spark)
    reader = spark.read
    if name in INPUT_SCHEMAS:
        reader = reader.schema(INPUT_SCHEMAS[name])
    return reader.parquet(table_path(data_dir, name))
