"""Plain-SQL statements of the catalog and conversion jobs (DuckDB dialect)."""

from wattlake.plans.sql_common import (
    CONSUMPTION,
    GRID_FEEDS,
    GRID_PARSED,
    PRODUCTION,
    RADIATION,
    WIND,
    with_ctes,
)

# Top-level columns of the raw input tables, with Spark's short type names.
INPUT_COLUMNS = {
    "grid_records": [("landed_at", "timestamp"), ("dataset", "string"), ("body", "string")],
    "production_raw": [("tijd", "string"), ("vlaanderen_zon_kwh", "double"), ("vlaanderen_wind_kwh", "double"),
                       ("elia_zon_kwh", "double"), ("elia_wind_kwh", "double")],
    "wind_raw": [("tijdstip", "string"), ("wind_ecmwf_2026", "double"), ("wind_kmi_2002", "double"),
                 ("wind_ukkel_2024", "double"), ("wind_antwerpen_archive", "double")],
    "radiation_responses": [("request_id", "bigint"), ("location_id", "bigint"), ("latitude", "double"),
                            ("longitude", "double"), ("start_date", "string"), ("end_date", "string"),
                            ("timezone", "string"),
                            ("hourly", "struct<time:array<string>,shortwave_radiation:array<double>,"
                                       "direct_radiation:array<double>,diffuse_radiation:array<double>>")],
    "municipalities": [("line_no", "bigint"), ("code_nis", "string"), ("unit_name", "string"),
                       ("unit_level", "string"), ("parent_code", "string")],
    "municipal_lines": [("file_id", "bigint"), ("publisher_id", "bigint"), ("feed_type", "string"),
                        ("file_date", "date"), ("fetched_at", "timestamp"), ("line_no", "int"), ("line", "string")],
    "meter_lines": [("file_id", "bigint"), ("site_id", "bigint"), ("file_name", "string"), ("layout", "string"),
                    ("year", "int"), ("line_no", "int"), ("line", "string")],
    "unit_requests": [("request_id", "bigint"), ("value", "double"), ("from_unit", "string"), ("to_unit", "string")],
}

UNIT_CONVERSION_SQL = """
SELECT request_id, value, from_unit, to_unit,
  CASE WHEN lower(from_unit) = 'kw' AND lower(to_unit) = 'mw' THEN value / 1000
       WHEN lower(from_unit) = 'mw' AND lower(to_unit) = 'kw' THEN value * 1000
       WHEN lower(from_unit) = 'm/s' AND lower(to_unit) = 'km/h' THEN value * 3.6
       WHEN lower(from_unit) = 'mw' AND lower(to_unit) = 'w' THEN value * 1000000 END AS result
FROM unit_requests
"""

TABLE_COUNTS_SQL = with_ctes(GRID_PARSED, GRID_FEEDS, CONSUMPTION, PRODUCTION, WIND, RADIATION) + """
SELECT 'consumptie' AS t, count(*) AS n FROM consumption
UNION ALL SELECT 'productie', count(*) FROM production
UNION ALL SELECT 'wind', count(*) FROM wind
UNION ALL SELECT 'zon', count(*) FROM radiation
"""


def _null_test(col: str, typ: str) -> str:
    if typ == "double":
        return f"({col} IS NULL OR isnan({col}))"
    return f"{col} IS NULL"


COLUMN_NULL_PROFILE_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, count(*) AS rows, count(*) FILTER (WHERE {_null_test(c, ty)}) AS nulls FROM {t}"
    for t, cols in INPUT_COLUMNS.items()
    for c, ty in cols
)

CATALOG_REPORT_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, count(*) AS row_count, CAST({len(cols)} AS INTEGER) AS column_count, "
    f"'{', '.join(f'{c} ({ty})' for c, ty in cols)}' AS columns FROM {t}"
    for t, cols in sorted(INPUT_COLUMNS.items())
)

EXPORT_CATALOG_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, count(*) AS rows_written, 'exported' AS status FROM {t}" for t in sorted(INPUT_COLUMNS)
)
