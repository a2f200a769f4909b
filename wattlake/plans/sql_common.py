"""Shared pieces of the plain-SQL (DuckDB dialect) statements of the jobs.

The ``*_sql`` modules restate each job's result as one SQL query over the raw
input tables, registered as views under their names.  They are a second,
independent statement of what each job returns, used to cross-check the
Spark plans; the jobs themselves never run them.
"""

# Text -> UTC timestamp: text ending in an offset (+00, +01:00, Z) is read as
# an instant and converted to UTC; text without one is already UTC.
OFFSET_PATTERN = r"([+-][0-9]{2}(:?[0-9]{2})?|Z)$"


def ts(expr: str) -> str:
    return (
        f"(CASE WHEN regexp_matches({expr}, '{OFFSET_PATTERN}') "
        f"THEN timezone('UTC', try_cast({expr} AS TIMESTAMPTZ)) "
        f"ELSE try_cast({expr} AS TIMESTAMP) END)"
    )


def nn(expr: str) -> str:
    """NaN as NULL."""
    return f"(CASE WHEN isnan({expr}) THEN NULL ELSE {expr} END)"


def num(expr: str) -> str:
    """Lenient text -> double: blank or non-numeric text gives NULL."""
    return nn(f"try_cast(trim({expr}, ' ' || chr(9) || chr(10) || chr(13)) AS DOUBLE)")


def whole(expr: str, zero_fraction: bool = True) -> str:
    """Whole number in text -> BIGINT, else NULL."""
    t = f"regexp_replace({expr}, '^\\s+|\\s+$', '', 'g')"
    pat = "^[0-9]+(\\.0*)?$" if zero_fraction else "^[0-9]+$"
    return f"(CASE WHEN regexp_matches({t}, '{pat}') THEN try_cast(regexp_extract({t}, '^([0-9]+)', 1) AS BIGINT) END)"


def pearson(x: str, y: str) -> str:
    return f"(regr_sxy({y}, {x}) / NULLIF(sqrt(regr_sxx({y}, {x}) * regr_syy({y}, {x})), 0))"


def round_away(expr: str, places: int) -> str:
    return f"CAST(round(CAST({expr} AS DECIMAL(38,10)), {places}) AS DOUBLE)"


def with_ctes(*ctes: str) -> str:
    return "WITH " + ",\n".join(ctes) + "\n"


_JSON = "regexp_replace(body, ':\\s*-?(NaN|Infinity)\\s*([,}])', ':null\\2', 'g')"


def jnum(path: str) -> str:
    return nn(f"try_cast(json_extract_string(j, '{path}') AS DOUBLE)")


GRID_PARSED = f"""grid_parsed AS (
  SELECT dataset, landed_at, body,
    CASE WHEN dataset = 'total_load' THEN NULL ELSE json_extract_string(j, '$.region') END AS region,
    {ts("json_extract_string(j, '$.datetime')")} AS ts,
    json_extract_string(j, '$.datetime') AS datetime,
    json_extract_string(j, '$.resolutioncode') AS resolutioncode,
    CASE WHEN dataset = 'total_load' THEN coalesce({jnum('$.eliagridload')}, {jnum('$.totalload')},
      {jnum('$.total_load')}, {jnum('$.load')}) END AS load_mw,
    {jnum('$.measured')} AS measured,
    {jnum('$.mostrecentforecast')} AS mostrecentforecast,
    {jnum('$.dayaheadforecast')} AS dayaheadforecast,
    {jnum('$.monitoredcapacity')} AS monitoredcapacity,
    {jnum('$.loadfactor')} AS loadfactor,
    json_extract_string(j, '$."offshore onshore"') AS offshore_onshore,
    json_extract_string(j, '$."grid.connectiontype"') AS grid_connectiontype,
    json_extract_string(j, '$.meta.status') AS meta_status,
    json_extract_string(j, '$.meta.origin.system') AS meta_origin_system,
    try_cast(json_extract_string(j, '$.meta.origin.version') AS BIGINT) AS meta_origin_version,
    json_extract_string(j, '$.meta.note') AS meta_note
  FROM (SELECT *, {_JSON} AS j FROM grid_records) r
)"""

GRID_FEEDS = """grid_feeds AS (
  SELECT dataset, region, ts, datetime, resolutioncode, load_mw, measured, mostrecentforecast, dayaheadforecast,
         monitoredcapacity, loadfactor, offshore_onshore, grid_connectiontype, meta_status, meta_origin_system,
         meta_origin_version, meta_note, timezone('UTC', landed_at) AS landed_at
  FROM (SELECT *, row_number() OVER (PARTITION BY dataset, region, ts ORDER BY landed_at DESC, body DESC) AS rn
        FROM grid_parsed) x
  WHERE rn = 1
)"""

CONSUMPTION = """consumption AS (
  SELECT date_trunc('hour', ts) AS tijd, avg(load_mw) AS elia_total_load_mw
  FROM grid_feeds
  WHERE dataset = 'total_load' AND load_mw IS NOT NULL AND ts IS NOT NULL
  GROUP BY 1
)"""

PRODUCTION = f"""production AS (
  SELECT {ts('tijd')} AS tijd,
         {nn('vlaanderen_zon_kwh')} / 1000 AS vlaanderen_zon_mw,
         {nn('vlaanderen_wind_kwh')} / 1000 AS vlaanderen_wind_mw,
         {nn('elia_zon_kwh')} / 1000 AS elia_zon_mw,
         {nn('elia_wind_kwh')} / 1000 AS elia_wind_mw
  FROM production_raw
)"""

WIND = f"""wind AS (
  SELECT {ts('tijdstip')} AS tijdstip,
         {nn('wind_ecmwf_2026')} * 3.6 AS wind_ecmwf_2026_kmh,
         {nn('wind_kmi_2002')} * 3.6 AS wind_kmi_2002_kmh,
         {nn('wind_ukkel_2024')} * 3.6 AS wind_ukkel_2024_kmh,
         {nn('wind_antwerpen_archive')} * 3.6 AS wind_antwerpen_archive_kmh
  FROM wind_raw
)"""

PAIRS = """pairs AS (
  SELECT c.tijd AS hour, c.elia_total_load_mw AS load_mw,
         p.elia_zon_mw AS elia_solar_mw, p.elia_wind_mw AS elia_wind_mw,
         p.vlaanderen_zon_mw AS flemish_solar_mw, p.vlaanderen_wind_mw AS flemish_wind_mw,
         p.elia_zon_mw + p.elia_wind_mw + coalesce(p.vlaanderen_zon_mw, 0) + coalesce(p.vlaanderen_wind_mw, 0) AS total_mw
  FROM consumption c JOIN production p ON c.tijd = date_trunc('hour', p.tijd)
)"""

BALANCE = """balance AS (
  SELECT hour, load_mw, elia_solar_mw, elia_wind_mw,
         coalesce(flemish_solar_mw, 0) AS flemish_solar_mw, coalesce(flemish_wind_mw, 0) AS flemish_wind_mw,
         total_mw AS total_production_mw, load_mw - total_mw AS net_demand_mw
  FROM pairs WHERE elia_solar_mw IS NOT NULL AND elia_wind_mw IS NOT NULL
)"""

DAILY = """daily AS (
  SELECT CAST(hour AS DATE) AS day, avg(load_mw) AS mean_load_mw, avg(total_mw) AS mean_production_mw,
         avg(total_mw) / NULLIF(avg(load_mw), 0) AS ratio,
         CASE WHEN avg(total_mw) / NULLIF(avg(load_mw), 0) >= 0.30 THEN 1 ELSE 0 END AS buy
  FROM pairs GROUP BY 1
)"""

RADIATION = f"""rad_ok AS (
  SELECT * FROM radiation_responses
  WHERE hourly IS NOT NULL
    AND coalesce(len(hourly.time), -1) = coalesce(len(hourly.shortwave_radiation), -1)
    AND coalesce(len(hourly.time), -1) = coalesce(len(hourly.direct_radiation), -1)
    AND coalesce(len(hourly.time), -1) = coalesce(len(hourly.diffuse_radiation), -1)
    AND coalesce(len(hourly.time), -1) > 0
),
rad_rows AS (
  SELECT request_id, location_id, {ts('hourly.time[i]')} AS tijdstip,
         hourly.shortwave_radiation[i] AS ecmwf_radiation_wm2,
         hourly.direct_radiation[i] AS ecmwf_direct_wm2,
         hourly.diffuse_radiation[i] AS ecmwf_diffuse_wm2
  FROM rad_ok, range(1, len(hourly.time) + 1) AS t(i)
),
radiation AS (
  SELECT location_id, tijdstip, ecmwf_radiation_wm2, ecmwf_direct_wm2, ecmwf_diffuse_wm2
  FROM (SELECT *, row_number() OVER (PARTITION BY location_id, tijdstip ORDER BY request_id DESC) AS rn FROM rad_rows) x
  WHERE rn = 1
)"""
