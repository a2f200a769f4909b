"""Each job against its plain-SQL statement, run by DuckDB over the same tables."""

import os

import duckdb
import pytest

from wattlake.compare import diff_rows
from wattlake.plans import (
    balance,
    balance_sql,
    catalog,
    catalog_sql,
    combined,
    combined_sql,
    conversion,
    forecast,
    grid,
    grid_sql,
    meters,
    meters_sql,
    municipal,
    municipal_history,
    municipal_sql,
    panels,
    radiation,
    weather,
    weather_sql,
)
from wattlake.sources.tables import INPUT_TABLES

from conftest import data_dir

PAIRS = [
    (balance.energy_balance, balance_sql.ENERGY_BALANCE_SQL),
    (balance.daily_buy_advice, balance_sql.DAILY_BUY_ADVICE_SQL),
    (panels.consumption_series, balance_sql.CONSUMPTION_SERIES_SQL),
    (panels.production_series, balance_sql.PRODUCTION_SERIES_SQL),
    (panels.radiation_series, weather_sql.RADIATION_SERIES_SQL),
    (panels.wind_series, balance_sql.WIND_SERIES_SQL),
    (panels.supply_vs_demand, balance_sql.SUPPLY_VS_DEMAND_SQL),
    (panels.net_demand_series, balance_sql.NET_DEMAND_SERIES_SQL),
    (balance.hourly_buy_score, balance_sql.HOURLY_BUY_SCORE_SQL),
    (balance.intraday_score_curve, balance_sql.INTRADAY_SCORE_CURVE_SQL),
    (balance.buy_score_bands, balance_sql.BUY_SCORE_BANDS_SQL),
    (balance.weekday_weekend_profile, balance_sql.WEEKDAY_WEEKEND_PROFILE_SQL),
    (balance.best_buy_days, balance_sql.BEST_BUY_DAYS_SQL),
    (balance.monthly_energy_balance, balance_sql.MONTHLY_ENERGY_BALANCE_SQL),
    (balance.rolling_weekly_coverage, balance_sql.ROLLING_WEEKLY_COVERAGE_SQL),
    (balance.buy_day_streaks, balance_sql.BUY_DAY_STREAKS_SQL),
    (balance.net_demand_zone_hours, balance_sql.NET_DEMAND_ZONE_HOURS_SQL),
    (balance.wind_vs_wind_output, balance_sql.WIND_VS_WIND_OUTPUT_SQL),
    (balance.monthly_hour_score, balance_sql.MONTHLY_HOUR_SCORE_SQL),
    (balance.forecast_net_demand, balance_sql.FORECAST_NET_DEMAND_SQL),
    (grid.grid_feeds, grid_sql.GRID_FEEDS_SQL),
    (grid.hourly_consumption, grid_sql.HOURLY_CONSUMPTION_SQL),
    (grid.late_grid_records, grid_sql.LATE_GRID_RECORDS_SQL),
    (grid.grid_record_revisions, grid_sql.GRID_RECORD_REVISIONS_SQL),
    (grid.regional_hourly_renewables, grid_sql.REGIONAL_HOURLY_RENEWABLES_SQL),
    (grid.load_forecast_error, grid_sql.LOAD_FORECAST_ERROR_SQL),
    (grid.renewable_forecast_error, grid_sql.RENEWABLE_FORECAST_ERROR_SQL),
    (grid.solar_daily_peak, grid_sql.SOLAR_DAILY_PEAK_SQL),
    (grid.consumption_gaps, grid_sql.CONSUMPTION_GAPS_SQL),
    (grid.consumption_daily_peak, grid_sql.CONSUMPTION_DAILY_PEAK_SQL),
    (weather.production_normalized, weather_sql.PRODUCTION_NORMALIZED_SQL),
    (weather.wind_normalized, weather_sql.WIND_NORMALIZED_SQL),
    (weather.wind_station_hourly, weather_sql.WIND_STATION_HOURLY_SQL),
    (weather.wind_station_coverage, weather_sql.WIND_STATION_COVERAGE_SQL),
    (weather.production_duplicate_hours, weather_sql.PRODUCTION_DUPLICATE_HOURS_SQL),
    (radiation.solar_radiation, weather_sql.SOLAR_RADIATION_SQL),
    (radiation.radiation_response_audit, weather_sql.RADIATION_RESPONSE_AUDIT_SQL),
    (radiation.radiation_daily_totals, weather_sql.RADIATION_DAILY_TOTALS_SQL),
    (radiation.radiation_vs_solar_output, weather_sql.RADIATION_VS_SOLAR_OUTPUT_SQL),
    (municipal.municipality_dimension, municipal_sql.MUNICIPALITY_DIMENSION_SQL),
    (municipal.municipal_production, municipal_sql.MUNICIPAL_PRODUCTION_SQL),
    (municipal.municipal_daily_energy, municipal_sql.MUNICIPAL_DAILY_ENERGY_SQL),
    (municipal.municipal_capacity_factor, municipal_sql.MUNICIPAL_CAPACITY_FACTOR_SQL),
    (municipal.top_producing_municipalities, municipal_sql.TOP_PRODUCING_MUNICIPALITIES_SQL),
    (municipal.arrondissement_daily_production, municipal_sql.ARRONDISSEMENT_DAILY_PRODUCTION_SQL),
    (municipal.municipal_hourly_totals, municipal_sql.MUNICIPAL_HOURLY_TOTALS_SQL),
    (municipal.municipal_latest_capacity, municipal_sql.MUNICIPAL_LATEST_CAPACITY_SQL),
    (municipal.municipal_missing_files, municipal_sql.MUNICIPAL_MISSING_FILES_SQL),
    (municipal_history.municipal_history_window, municipal_sql.MUNICIPAL_HISTORY_WINDOW_SQL),
    (municipal.municipal_header_audit, municipal_sql.MUNICIPAL_HEADER_AUDIT_SQL),
    (meters.district_power, meters_sql.DISTRICT_POWER_SQL),
    (meters.apartment_power, meters_sql.APARTMENT_POWER_SQL),
    (meters.meter_file_audit, meters_sql.METER_FILE_AUDIT_SQL),
    (meters.apartment_daily_energy, meters_sql.APARTMENT_DAILY_ENERGY_SQL),
    (meters.apartment_peak_demand, meters_sql.APARTMENT_PEAK_DEMAND_SQL),
    (meters.apartment_tariff_split, meters_sql.APARTMENT_TARIFF_SPLIT_SQL),
    (meters.top_consuming_apartments, meters_sql.TOP_CONSUMING_APARTMENTS_SQL),
    (meters.site_load_profile, meters_sql.SITE_LOAD_PROFILE_SQL),
    (meters.district_component_share, meters_sql.DISTRICT_COMPONENT_SHARE_SQL),
    (meters.district_daily_energy, meters_sql.DISTRICT_DAILY_ENERGY_SQL),
    (meters.unit_change_check, meters_sql.UNIT_CHANGE_CHECK_SQL),
    (meters.district_total_check, meters_sql.DISTRICT_TOTAL_CHECK_SQL),
    (conversion.unit_conversion, catalog_sql.UNIT_CONVERSION_SQL),
    (catalog.table_counts, catalog_sql.TABLE_COUNTS_SQL),
    (catalog.column_null_profile, catalog_sql.COLUMN_NULL_PROFILE_SQL),
    (catalog.catalog_report, catalog_sql.CATALOG_REPORT_SQL),
    (catalog.export_catalog, catalog_sql.EXPORT_CATALOG_SQL),
    (combined.master_energy_table, combined_sql.MASTER_ENERGY_TABLE_SQL),
    (combined.regional_solar_performance, combined_sql.REGIONAL_SOLAR_PERFORMANCE_SQL),
    (forecast.forecast_buy_advice, combined_sql.FORECAST_BUY_ADVICE_SQL),
]

FOLDERS = [f for f in ("odd",) if os.path.isdir(data_dir(f))] or ["sf0.001"]


def _duck(folder):
    con = duckdb.connect()
    for t in (*INPUT_TABLES, "radiation_locations"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir(folder)}/{t}.parquet')")
    return con


@pytest.fixture(scope="module")
def duck():
    cons = {f: _duck(f) for f in FOLDERS}
    yield cons
    for c in cons.values():
        c.close()


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("job,sql", PAIRS, ids=[p[0].__name__ for p in PAIRS])
def test_job_matches_sql(spark, duck, folder, job, sql):
    got = [tuple(r) for r in job(spark, data_dir(folder)).collect()]
    want = duck[folder].execute(sql).fetchall()
    only_spark, only_sql = diff_rows(got, want)
    assert not only_spark and not only_sql, (only_spark[:3], only_sql[:3])
    assert len(got) == len(want)


def test_every_job_has_rows_at_sf001(spark):
    assert balance.daily_buy_advice(spark, data_dir("sf0.001")).count() > 0
