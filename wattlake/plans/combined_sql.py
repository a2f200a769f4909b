"""Plain-SQL statements of the combined tables and the buy advice (DuckDB dialect)."""

from wattlake.plans.sql_common import CONSUMPTION, GRID_FEEDS, GRID_PARSED, PRODUCTION, RADIATION, WIND, with_ctes

MASTER_ENERGY_TABLE_SQL = with_ctes(GRID_PARSED, GRID_FEEDS, CONSUMPTION, PRODUCTION, RADIATION, WIND) + """
, p AS (
  SELECT date_trunc('hour', tijd) AS tijd, avg(vlaanderen_zon_mw) AS vlaanderen_zon_mw, avg(vlaanderen_wind_mw) AS vlaanderen_wind_mw,
         avg(elia_zon_mw) AS elia_zon_mw, avg(elia_wind_mw) AS elia_wind_mw
  FROM production GROUP BY 1
), r AS (
  SELECT date_trunc('hour', tijdstip) AS tijd, avg(ecmwf_radiation_wm2) AS ecmwf_radiation_wm2,
         avg(ecmwf_direct_wm2) AS ecmwf_direct_wm2, avg(ecmwf_diffuse_wm2) AS ecmwf_diffuse_wm2
  FROM radiation GROUP BY 1
), w AS (
  SELECT date_trunc('hour', tijdstip) AS tijd, avg(wind_ecmwf_2026_kmh) AS wind_ecmwf_2026_kmh,
         avg(wind_kmi_2002_kmh) AS wind_kmi_2002_kmh, avg(wind_ukkel_2024_kmh) AS wind_ukkel_2024_kmh,
         avg(wind_antwerpen_archive_kmh) AS wind_antwerpen_archive_kmh
  FROM wind GROUP BY 1
)
SELECT * FROM consumption FULL JOIN p USING (tijd) FULL JOIN r USING (tijd) FULL JOIN w USING (tijd)
WHERE tijd IS NOT NULL AND coalesce(elia_total_load_mw, vlaanderen_zon_mw, vlaanderen_wind_mw, elia_zon_mw, elia_wind_mw,
  ecmwf_radiation_wm2, ecmwf_direct_wm2, ecmwf_diffuse_wm2, wind_ecmwf_2026_kmh, wind_kmi_2002_kmh, wind_ukkel_2024_kmh,
  wind_antwerpen_archive_kmh) IS NOT NULL
"""

REGIONAL_SOLAR_PERFORMANCE_SQL = with_ctes(GRID_PARSED, GRID_FEEDS, RADIATION) + """
, output AS (
  SELECT region, date_trunc('hour', ts) AS hour, avg(measured) AS mean_mw, max(monitoredcapacity) AS capacity_mw
  FROM grid_feeds WHERE dataset = 'solar_pv' GROUP BY 1, 2 HAVING count(measured) > 0
), readings AS (
  SELECT o.region, o.hour, o.mean_mw, o.capacity_mw, r.location_id, r.ecmwf_radiation_wm2 AS wm2
  FROM radiation r
  JOIN (SELECT DISTINCT location_id, lower(regexp_replace(region, '^\\s+|\\s+$', '', 'g')) AS place FROM radiation_locations) l
    USING (location_id)
  JOIN output o ON lower(regexp_replace(o.region, '^\\s+|\\s+$', '', 'g')) = l.place AND o.hour = date_trunc('hour', r.tijdstip)
  WHERE r.ecmwf_radiation_wm2 IS NOT NULL AND o.capacity_mw IS NOT NULL
), hours AS (
  SELECT region, hour, any_value(mean_mw) AS mw, any_value(capacity_mw) AS capacity, avg(wm2) AS wm2 FROM readings GROUP BY 1, 2
), places AS (
  SELECT region, CAST(hour AS DATE) AS day, count(DISTINCT location_id) AS locations FROM readings GROUP BY 1, 2
)
SELECT region, day, CAST(count(*) AS INTEGER) AS hours, any_value(locations) AS locations, sum(wm2) / 1000 AS irradiation_kwh_m2,
       sum(mw) AS energy_mwh, sum(mw) / NULLIF(sum(capacity * wm2 / 1000), 0) AS performance_ratio
FROM hours JOIN places USING (region) WHERE CAST(hour AS DATE) = day GROUP BY 1, 2
"""


def _ratio(name: str, load: str, production: str) -> str:
    """Mean load and production per day over the hours in which every region has a value."""
    return f"""{name} AS (
  SELECT l.day, CAST(count(*) AS INTEGER) AS hours, avg(l.mw) AS load, avg(s.mw) AS production
  FROM (SELECT CAST(ts AS DATE) AS day, date_trunc('hour', ts) AS hour, avg({load}) AS mw
        FROM grid_feeds WHERE dataset = 'total_load' GROUP BY 1, 2) l
  JOIN (SELECT hour, sum(mw) AS mw, count(mw) AS regions
        FROM (SELECT date_trunc('hour', ts) AS hour, dataset, region, avg({production}) AS mw
              FROM grid_feeds WHERE dataset <> 'total_load' GROUP BY 1, 2, 3) x GROUP BY 1) s USING (hour)
  JOIN (SELECT CAST(ts AS DATE) AS day, count(DISTINCT (dataset, region)) AS regions FROM grid_feeds
        WHERE dataset <> 'total_load' GROUP BY 1 HAVING count(DISTINCT dataset) = 2) n ON n.day = l.day AND n.regions = s.regions
  WHERE l.mw IS NOT NULL GROUP BY 1
)"""


FORECAST_BUY_ADVICE_SQL = with_ctes(
    GRID_PARSED, GRID_FEEDS, _ratio("ahead", "dayaheadforecast", "mostrecentforecast"), _ratio("after", "load_mw", "measured")
) + """
SELECT a.day, a.hours, a.load - a.production AS net_demand_mw, a.production / NULLIF(a.load, 0) AS ratio,
       CAST(coalesce(a.production / NULLIF(a.load, 0) >= 0.30, false) AS INTEGER) AS buy,
       coalesce(m.hours, 0) AS measured_hours, m.production / NULLIF(m.load, 0) AS measured_ratio,
       CASE WHEN m.day IS NOT NULL THEN CAST(coalesce(m.production / NULLIF(m.load, 0) >= 0.30, false) AS INTEGER) END AS measured_buy
FROM ahead a LEFT JOIN after m ON a.day = m.day
"""
