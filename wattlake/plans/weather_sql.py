"""Plain-SQL statements of the production, wind and radiation jobs (DuckDB dialect)."""

from wattlake.plans.sql_common import PRODUCTION, RADIATION, WIND, pearson, with_ctes

PRODUCTION_NORMALIZED_SQL = with_ctes(PRODUCTION) + "SELECT * FROM production"

WIND_NORMALIZED_SQL = with_ctes(WIND) + "SELECT * FROM wind"

SOLAR_RADIATION_SQL = with_ctes(RADIATION) + "SELECT * FROM radiation"

WIND_STATION_HOURLY_SQL = with_ctes(WIND) + """
SELECT date_trunc('hour', tijdstip) AS hour,
       avg(wind_ecmwf_2026_kmh) AS ecmwf_kmh, avg(wind_kmi_2002_kmh) AS kmi_kmh,
       avg(wind_ukkel_2024_kmh) AS ukkel_kmh, avg(wind_antwerpen_archive_kmh) AS antwerpen_archive_kmh
FROM wind GROUP BY 1
HAVING count(wind_ecmwf_2026_kmh) + count(wind_kmi_2002_kmh) + count(wind_ukkel_2024_kmh)
       + count(wind_antwerpen_archive_kmh) > 0
"""

WIND_STATION_COVERAGE_SQL = with_ctes(WIND) + """
, long AS (
  SELECT tijdstip, 'wind_ecmwf_2026_kmh' AS source, wind_ecmwf_2026_kmh AS v FROM wind
  UNION ALL SELECT tijdstip, 'wind_kmi_2002_kmh', wind_kmi_2002_kmh FROM wind
  UNION ALL SELECT tijdstip, 'wind_ukkel_2024_kmh', wind_ukkel_2024_kmh FROM wind
  UNION ALL SELECT tijdstip, 'wind_antwerpen_archive_kmh', wind_antwerpen_archive_kmh FROM wind
)
SELECT source, CAST(date_trunc('month', tijdstip) AS DATE) AS month, count(*) AS readings,
       count(DISTINCT date_trunc('hour', tijdstip)) AS hours, min(tijdstip) AS first_reading, max(tijdstip) AS last_reading
FROM long WHERE v IS NOT NULL GROUP BY 1, 2
"""

PRODUCTION_DUPLICATE_HOURS_SQL = with_ctes(PRODUCTION) + """
SELECT date_trunc('hour', tijd) AS hour, count(*) AS rows,
       count(DISTINCT (tijd, vlaanderen_zon_mw, vlaanderen_wind_mw, elia_zon_mw, elia_wind_mw)) AS distinct_rows
FROM production GROUP BY 1 HAVING count(*) > 1
"""

RADIATION_RESPONSE_AUDIT_SQL = """
SELECT request_id, location_id,
  CASE WHEN hourly IS NULL THEN 'failed'
       WHEN coalesce(len(hourly.time), -1) = 0 AND coalesce(len(hourly.shortwave_radiation), -1) = 0
        AND coalesce(len(hourly.direct_radiation), -1) = 0 AND coalesce(len(hourly.diffuse_radiation), -1) = 0 THEN 'empty'
       WHEN coalesce(len(hourly.time), -1) <> coalesce(len(hourly.shortwave_radiation), -1)
         OR coalesce(len(hourly.time), -1) <> coalesce(len(hourly.direct_radiation), -1)
         OR coalesce(len(hourly.time), -1) <> coalesce(len(hourly.diffuse_radiation), -1) THEN 'unequal'
       ELSE 'ok' END AS status,
  CASE WHEN hourly IS NOT NULL THEN CAST(len(hourly.time) AS INTEGER) END AS hours,
  CASE WHEN hourly IS NOT NULL THEN CAST(
      coalesce(len(list_filter(hourly.shortwave_radiation, lambda x: x IS NULL)), 0)
    + coalesce(len(list_filter(hourly.direct_radiation, lambda x: x IS NULL)), 0)
    + coalesce(len(list_filter(hourly.diffuse_radiation, lambda x: x IS NULL)), 0) AS INTEGER) END AS null_values
FROM radiation_responses
"""

RADIATION_DAILY_TOTALS_SQL = with_ctes(RADIATION) + """
SELECT location_id, CAST(tijdstip AS DATE) AS day, sum(ecmwf_radiation_wm2) / 1000 AS irradiation_kwh_m2,
       max(ecmwf_radiation_wm2) AS peak_wm2, count(*) AS hours,
       count(*) FILTER (WHERE ecmwf_radiation_wm2 > 0) AS sunny_hours
FROM radiation WHERE ecmwf_radiation_wm2 IS NOT NULL GROUP BY 1, 2
"""

RADIATION_VS_SOLAR_OUTPUT_SQL = with_ctes(RADIATION, PRODUCTION) + f"""
, pairs AS (
  SELECT r.tijdstip, r.ecmwf_radiation_wm2 AS g, p.elia_zon_mw AS s
  FROM radiation r JOIN production p ON r.tijdstip = date_trunc('hour', p.tijd)
  WHERE r.location_id = (SELECT min(location_id) FROM radiation)
    AND r.ecmwf_radiation_wm2 IS NOT NULL AND p.elia_zon_mw IS NOT NULL
)
SELECT CAST(date_trunc('month', tijdstip) AS DATE) AS month, count(*) AS pairs, {pearson('g', 's')} AS r
FROM pairs GROUP BY 1
"""

RADIATION_SERIES_SQL = with_ctes(RADIATION) + """
SELECT location_id, tijdstip AS time, ecmwf_radiation_wm2 AS global_wm2, ecmwf_direct_wm2 AS direct_wm2,
       ecmwf_diffuse_wm2 AS diffuse_wm2
FROM radiation ORDER BY location_id, time
"""
