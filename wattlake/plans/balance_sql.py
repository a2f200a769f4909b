"""Plain-SQL statements of the balance, advice and panel jobs (DuckDB dialect)."""

from wattlake.plans.sql_common import (
    BALANCE,
    CONSUMPTION,
    DAILY,
    GRID_FEEDS,
    GRID_PARSED,
    PAIRS,
    PRODUCTION,
    WIND,
    pearson,
    round_away,
    with_ctes,
)

_BASE = (GRID_PARSED, GRID_FEEDS, CONSUMPTION, PRODUCTION, PAIRS)

ENERGY_BALANCE_SQL = with_ctes(*_BASE, BALANCE) + "SELECT * FROM balance"

DAILY_BUY_ADVICE_SQL = with_ctes(*_BASE, DAILY) + f"""
SELECT day, {round_away('mean_load_mw', 0)} AS mean_load_mw, {round_away('mean_production_mw', 0)} AS mean_production_mw,
       {round_away('ratio', 3)} AS ratio, CAST(buy AS INTEGER) AS buy
FROM daily ORDER BY day DESC LIMIT 30
"""

HOURLY_BUY_SCORE_SQL = with_ctes(*_BASE, BALANCE) + f"""
SELECT CAST(hour(hour) AS INTEGER) AS hour,
       round_even(avg(load_mw) * 1000000, 0) AS mean_load_w,
       round_even(avg(total_production_mw) * 1000000, 0) AS mean_production_w,
       round_even(avg(net_demand_mw) * 1000000, 0) AS mean_net_demand_w,
       {round_away(pearson('load_mw', 'total_production_mw'), 3)} AS r,
       avg(total_production_mw / NULLIF(load_mw, 0)) AS score,
       CAST(CASE WHEN avg(total_production_mw / NULLIF(load_mw, 0)) >= 0.3 THEN 1 ELSE 0 END AS INTEGER) AS buy
FROM balance GROUP BY 1 ORDER BY score DESC NULLS FIRST, hour
"""

INTRADAY_SCORE_CURVE_SQL = with_ctes(*_BASE, BALANCE) + f"""
SELECT make_timestamp(2024, 1, 1, CAST(hour(hour) AS BIGINT), 0, 0) AS time,
       {pearson('load_mw', 'total_production_mw')} AS r,
       avg(total_production_mw / NULLIF(load_mw, 0)) AS score
FROM balance GROUP BY hour(hour) ORDER BY time
"""

BUY_SCORE_BANDS_SQL = with_ctes(*_BASE, BALANCE) + """
, s AS (
  SELECT CAST(hour(hour) AS INTEGER) AS hour, avg(total_production_mw / NULLIF(load_mw, 0)) AS score
  FROM balance GROUP BY 1
)
SELECT hour, score, CAST(CASE WHEN score >= 0.3 THEN 1 ELSE 0 END AS INTEGER) AS buy,
       CASE WHEN score < 0.2 THEN 'red' WHEN score < 0.3 THEN 'yellow' WHEN score >= 0.3 THEN 'green' END AS score_band,
       CASE WHEN score >= 0.3 THEN 'yes' ELSE 'no' END AS buy_label
FROM s
"""

WEEKDAY_WEEKEND_PROFILE_SQL = with_ctes(*_BASE, BALANCE) + """
SELECT CASE WHEN dayofweek(hour) IN (0, 6) THEN 'weekend' ELSE 'weekday' END AS day_type,
       CAST(hour(hour) AS INTEGER) AS hour, count(*) AS rows,
       avg(load_mw) AS mean_load_mw, avg(total_production_mw) AS mean_production_mw,
       avg(net_demand_mw) AS mean_net_demand_mw, avg(total_production_mw / NULLIF(load_mw, 0)) AS score
FROM balance GROUP BY 1, 2
"""

BEST_BUY_DAYS_SQL = with_ctes(*_BASE, BALANCE) + """
, d AS (SELECT CAST(hour AS DATE) AS day, count(*) AS rows, avg(net_demand_mw) AS mean_net_demand_mw FROM balance GROUP BY 1)
SELECT CAST(row_number() OVER (ORDER BY mean_net_demand_mw, day) AS INTEGER) AS rank, day, rows, mean_net_demand_mw
FROM d ORDER BY mean_net_demand_mw, day LIMIT 10
"""

MONTHLY_ENERGY_BALANCE_SQL = with_ctes(*_BASE, BALANCE) + """
SELECT CAST(date_trunc('month', hour) AS DATE) AS month, count(*) AS rows, sum(load_mw) AS load_mwh,
       sum(total_production_mw) AS production_mwh, sum(total_production_mw) / NULLIF(sum(load_mw), 0) AS coverage
FROM balance GROUP BY 1
"""

ROLLING_WEEKLY_COVERAGE_SQL = with_ctes(*_BASE, DAILY) + """
SELECT a.day, a.ratio, CAST(count(b.ratio) AS INTEGER) AS days, avg(b.ratio) AS rolling_ratio
FROM daily a JOIN daily b ON b.day BETWEEN a.day - 6 AND a.day
GROUP BY a.day, a.ratio
"""

BUY_DAY_STREAKS_SQL = with_ctes(*_BASE, DAILY) + """
, b AS (SELECT day, day - CAST(row_number() OVER (ORDER BY day) AS INTEGER) AS grp FROM daily WHERE buy = 1)
SELECT min(day) AS start_day, max(day) AS end_day, CAST(count(*) AS INTEGER) AS days FROM b GROUP BY grp
"""

NET_DEMAND_ZONE_HOURS_SQL = with_ctes(*_BASE, BALANCE) + """
, z AS (
  SELECT CAST(date_trunc('month', hour) AS DATE) AS month,
         CASE WHEN net_demand_mw < 6000 THEN 'green' WHEN net_demand_mw < 7000 THEN 'yellow'
              WHEN net_demand_mw >= 7000 THEN 'red' END AS zone
  FROM balance
)
SELECT month, zone, count(*) AS rows, count(*) / sum(count(*)) OVER (PARTITION BY month) AS share
FROM z GROUP BY 1, 2
"""

WIND_VS_WIND_OUTPUT_SQL = with_ctes(PRODUCTION, WIND) + f"""
, wh AS (SELECT date_trunc('hour', tijdstip) AS hour, avg(wind_ecmwf_2026_kmh) AS ecmwf_kmh FROM wind GROUP BY 1),
pairs AS (
  SELECT wh.hour, wh.ecmwf_kmh, p.elia_wind_mw FROM wh JOIN production p ON wh.hour = date_trunc('hour', p.tijd)
  WHERE wh.ecmwf_kmh IS NOT NULL AND p.elia_wind_mw IS NOT NULL
)
SELECT CAST(date_trunc('month', hour) AS DATE) AS month, count(*) AS pairs, {pearson('ecmwf_kmh', 'elia_wind_mw')} AS r
FROM pairs GROUP BY 1
"""

CONSUMPTION_SERIES_SQL = with_ctes(GRID_PARSED, GRID_FEEDS, CONSUMPTION) + """
SELECT tijd AS time, elia_total_load_mw * 1000000 AS load_w FROM consumption ORDER BY time
"""

PRODUCTION_SERIES_SQL = with_ctes(PRODUCTION) + """
SELECT tijd AS time, elia_zon_mw * 1000000 AS elia_solar_w, vlaanderen_zon_mw * 1000000 AS flemish_solar_w,
       elia_wind_mw * 1000000 AS elia_wind_w, vlaanderen_wind_mw * 1000000 AS flemish_wind_w
FROM production ORDER BY time
"""

WIND_SERIES_SQL = with_ctes(WIND) + """
SELECT tijdstip AS time, wind_ecmwf_2026_kmh AS ecmwf_kmh, wind_kmi_2002_kmh AS kmi_kmh,
       wind_ukkel_2024_kmh AS ukkel_kmh, wind_antwerpen_archive_kmh AS antwerpen_archive_kmh
FROM wind ORDER BY time
"""

SUPPLY_VS_DEMAND_SQL = with_ctes(*_BASE) + """
SELECT hour AS time, load_mw * 1000000 AS load_w, total_mw * 1000000 AS total_production_w FROM pairs ORDER BY time
"""

NET_DEMAND_SERIES_SQL = with_ctes(*_BASE, BALANCE) + """
SELECT hour AS time, net_demand_mw * 1000000 AS net_demand_w,
       CASE WHEN net_demand_mw < 6000 THEN 'green' WHEN net_demand_mw < 7000 THEN 'yellow'
            WHEN net_demand_mw >= 7000 THEN 'red' END AS zone
FROM balance ORDER BY time
"""


MONTHLY_HOUR_SCORE_SQL = with_ctes(*_BASE, BALANCE) + """
, s AS (
  SELECT CAST(date_trunc('month', hour) AS DATE) AS month, CAST(hour(hour) AS INTEGER) AS hour, count(*) AS rows,
         avg(total_production_mw / NULLIF(load_mw, 0)) AS score
  FROM balance GROUP BY 1, 2
)
SELECT month, hour, rows, score, CAST(CASE WHEN score >= 0.3 THEN 1 ELSE 0 END AS INTEGER) AS buy,
       CAST(row_number() OVER (PARTITION BY month ORDER BY score DESC NULLS LAST, hour) AS INTEGER) AS rank
FROM s
"""

FORECAST_NET_DEMAND_SQL = with_ctes(GRID_PARSED, GRID_FEEDS) + """
, l AS (
  SELECT date_trunc('hour', ts) AS hour, avg(dayaheadforecast) AS lf, avg(load_mw) AS lm
  FROM grid_feeds WHERE dataset = 'total_load' GROUP BY 1
),
rg AS (
  SELECT date_trunc('hour', ts) AS hour, dataset, region, avg(mostrecentforecast) AS f, avg(measured) AS m
  FROM grid_feeds WHERE dataset IN ('wind_power', 'solar_pv') GROUP BY 1, 2, 3
),
r AS (SELECT hour, sum(f) AS rf, sum(m) AS rm FROM rg GROUP BY 1)
SELECT l.hour, lf AS load_forecast_mw, rf AS renewable_forecast_mw, lf - rf AS forecast_net_demand_mw,
       lm - rm AS net_demand_mw, (lf - rf) - (lm - rm) AS error_mw
FROM l JOIN r ON l.hour = r.hour
"""
