"""Results do not depend on how the inputs are partitioned."""

import pytest

from conftest import data_dir
from wattlake.compare import diff_rows
from wattlake.plans.balance import build_daily_buy_advice, build_energy_balance
from wattlake.plans.grid import build_grid_feeds, build_hourly_consumption
from wattlake.plans.meters import build_apartment_daily_energy, build_apartment_power, build_district_power
from wattlake.plans.municipal import build_municipal_production
from wattlake.plans.weather import normalize_production
from wattlake.sources.tables import read_input


def _rows(df):
    return [tuple(r) for r in df.collect()]


@pytest.mark.parametrize("parts", [1, 3, 17])
def test_grid_jobs(spark, parts):
    records = read_input(spark, data_dir("odd"), "grid_records")
    shuffled = records.repartition(parts)
    assert diff_rows(_rows(build_grid_feeds(shuffled)), _rows(build_grid_feeds(records))) == ([], [])
    production = normalize_production(read_input(spark, data_dir("odd"), "production_raw"))
    a = build_daily_buy_advice(build_hourly_consumption(shuffled), production.repartition(parts))
    b = build_daily_buy_advice(build_hourly_consumption(records), production)
    assert _rows(a) == _rows(b)
    assert len(_rows(build_energy_balance(build_hourly_consumption(shuffled), production))) == len(
        _rows(build_energy_balance(build_hourly_consumption(records), production))
    )


@pytest.mark.parametrize("parts", [1, 5])
def test_file_jobs(spark, parts):
    meters = read_input(spark, data_dir("sf0.001"), "meter_lines")
    lines = read_input(spark, data_dir("sf0.001"), "municipal_lines")
    units = read_input(spark, data_dir("sf0.001"), "municipalities")
    for build in (build_district_power, build_apartment_power):
        assert diff_rows(_rows(build(meters.repartition(parts))), _rows(build(meters))) == ([], [])
    assert diff_rows(
        _rows(build_apartment_daily_energy(build_apartment_power(meters.repartition(parts)))),
        _rows(build_apartment_daily_energy(build_apartment_power(meters))),
    ) == ([], [])
    assert diff_rows(
        _rows(build_municipal_production(lines.repartition(parts), units)), _rows(build_municipal_production(lines, units))
    ) == ([], [])
