"""Plain-SQL statements of the grid-feed jobs (DuckDB dialect)."""

from wattlake.plans.sql_common import CONSUMPTION, GRID_FEEDS, GRID_PARSED, with_ctes

GRID_FEEDS_SQL = with_ctes(GRID_PARSED, GRID_FEEDS) + "SELECT * FROM grid_feeds"

HOURLY_CONSUMPTION_SQL = with_ctes(GRID_PARSED, GRID_FEEDS, CONSUMPTION) + "SELECT * FROM consumption"

LATE_GRID_RECORDS_SQL = with_ctes(GRID_PARSED) + """
SELECT dataset, CAST(ts AS DATE) AS day, count(*) AS deliveries,
       count(*) FILTER (WHERE CAST(timezone('UTC', landed_at) AS DATE) > CAST(ts AS DATE) + 1) AS late,
       CAST(max(date_diff('day', CAST(ts AS DATE), CAST(timezone('UTC', landed_at) AS DATE))) AS INTEGER) AS max_delay_days
FROM grid_parsed GROUP BY 1, 2
"""

GRID_RECORD_REVISIONS_SQL = with_ctes(GRID_PARSED) + """
, valued AS (
  SELECT dataset, region, ts, landed_at, body,
         CASE WHEN dataset = 'total_load' THEN load_mw ELSE measured END AS value
  FROM grid_parsed
)
SELECT dataset, region, ts, count(*) AS deliveries, count(DISTINCT body) AS distinct_bodies,
       arg_min_null(value, (landed_at, body)) AS first_value,
       arg_max_null(value, (landed_at, body)) AS latest_value,
       arg_min_null(value, (landed_at, body)) IS DISTINCT FROM arg_max_null(value, (landed_at, body)) AS changed
FROM valued GROUP BY 1, 2, 3 HAVING count(*) > 1
"""

REGIONAL_HOURLY_RENEWABLES_SQL = with_ctes(GRID_PARSED, GRID_FEEDS) + """
SELECT dataset, region, date_trunc('hour', ts) AS hour, avg(measured) AS mean_mw, count(*) AS quarters,
       max(monitoredcapacity) AS capacity_mw
FROM grid_feeds WHERE dataset IN ('wind_power', 'solar_pv') AND measured IS NOT NULL
GROUP BY 1, 2, 3
"""

LOAD_FORECAST_ERROR_SQL = with_ctes(GRID_PARSED, GRID_FEEDS) + """
SELECT CAST(ts AS DATE) AS day, count(*) AS n,
       avg(abs(mostrecentforecast - load_mw)) AS mae_most_recent_mw,
       avg(abs(dayaheadforecast - load_mw)) AS mae_day_ahead_mw,
       avg(dayaheadforecast - load_mw) AS bias_day_ahead_mw
FROM grid_feeds WHERE dataset = 'total_load' AND load_mw IS NOT NULL
GROUP BY 1
"""

RENEWABLE_FORECAST_ERROR_SQL = with_ctes(GRID_PARSED, GRID_FEEDS) + """
SELECT dataset, region, CAST(ts AS DATE) AS day, count(*) AS n,
       avg(abs(mostrecentforecast - measured)) AS mae_mw,
       sum(abs(mostrecentforecast - measured)) / NULLIF(sum(monitoredcapacity), 0) AS nmae
FROM grid_feeds
WHERE dataset IN ('wind_power', 'solar_pv') AND measured IS NOT NULL AND mostrecentforecast IS NOT NULL
GROUP BY 1, 2, 3
"""

SOLAR_DAILY_PEAK_SQL = with_ctes(GRID_PARSED, GRID_FEEDS) + """
SELECT region, CAST(ts AS DATE) AS day, max(measured) AS peak_mw,
       arg_min(ts, (-measured, ts)) AS peak_ts, sum(measured * 0.25) AS energy_mwh
FROM grid_feeds WHERE dataset = 'solar_pv' AND measured IS NOT NULL
GROUP BY 1, 2
"""

CONSUMPTION_GAPS_SQL = with_ctes(GRID_PARSED, GRID_FEEDS, CONSUMPTION) + """
, ordered AS (SELECT tijd, lead(tijd) OVER (ORDER BY tijd) AS next_tijd FROM consumption)
SELECT tijd + INTERVAL 1 HOUR AS gap_start, next_tijd - INTERVAL 1 HOUR AS gap_end,
       CAST(date_diff('hour', tijd, next_tijd) - 1 AS BIGINT) AS hours
FROM ordered WHERE next_tijd > tijd + INTERVAL 1 HOUR
"""

CONSUMPTION_DAILY_PEAK_SQL = with_ctes(GRID_PARSED, GRID_FEEDS, CONSUMPTION) + """
SELECT CAST(tijd AS DATE) AS day, CAST(count(*) AS INTEGER) AS hours,
       max(elia_total_load_mw) AS peak_mw, arg_min(tijd, (-elia_total_load_mw, tijd)) AS peak_hour,
       min(elia_total_load_mw) AS min_mw, arg_min(tijd, (elia_total_load_mw, tijd)) AS min_hour
FROM consumption GROUP BY 1
"""
