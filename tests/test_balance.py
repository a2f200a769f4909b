"""Balance and advice on a hand-worked example (made-up values, March 2025, UTC)."""

import datetime as dt

import pytest

from helpers import load_records, production_rows
from wattlake.plans.balance import (
    build_daily_buy_advice,
    build_energy_balance,
    build_hourly_buy_score,
    build_buy_day_streaks,
    build_daily_ratios,
    build_rolling_weekly_coverage,
    build_best_buy_days,
)
from wattlake.plans.grid import build_hourly_consumption
from wattlake.plans.panels import build_net_demand_series, build_supply_vs_demand, build_consumption_series
from wattlake.plans.weather import normalize_production


@pytest.fixture(scope="module")
def example(spark):
    records = load_records(
        spark,
        [
            ("2025-03-01 10:00", 9000.0),
            ("2025-03-01 10:15", 11000.0),
            ("2025-03-01 10:30", None),
            ("2025-03-01 11:00", 8000.0),
            ("2025-03-01 12:00", None),
            ("2025-03-02 10:00", 10000.0),
            ("2025-03-03 10:00", 0.0),
            ("2025-03-04 10:00", 10000.0),
            ("2025-03-05 10:00", 7000.0),
        ],
    )
    raw = production_rows(
        spark,
        [
            ("2025-03-01 10:00:00+00", 500000.0, None, 2000000.0, 500000.0),
            ("2025-03-01 11:00:00+00", 100000.0, 100000.0, None, 400000.0),
            ("2025-03-02 10:00:00+00", None, None, 2000000.0, 999600.0),
            ("2025-03-03 10:00:00+00", 0.0, 0.0, 100000.0, 0.0),
            ("2025-03-04 10:00:00+00", 0.0, 0.0, 2000000.0, 1000000.0),
        ],
    )
    return build_hourly_consumption(records), normalize_production(raw)


def test_hourly_consumption_rows(example):
    consumption, _ = example
    rows = {r.tijd: r.elia_total_load_mw for r in consumption.collect()}
    assert len(rows) == 6
    assert rows[dt.datetime(2025, 3, 1, 10)] == 10000.0
    assert dt.datetime(2025, 3, 1, 12) not in rows


def test_energy_balance_keeps_only_complete_grid_terms(example):
    bal = build_energy_balance(*example).collect()
    assert len(bal) == 4
    first = [r for r in bal if r.hour == dt.datetime(2025, 3, 1, 10)][0]
    assert first.flemish_wind_mw == 0.0
    assert first.total_production_mw == pytest.approx(3000.0)
    assert first.net_demand_mw == pytest.approx(7000.0)


def test_daily_buy_advice(example):
    rows = build_daily_buy_advice(*example).collect()
    assert [r.day for r in rows] == [dt.date(2025, 3, d) for d in (4, 3, 2, 1)]
    by_day = {r.day.day: r for r in rows}
    assert (by_day[4].mean_load_mw, by_day[4].mean_production_mw, by_day[4].ratio, by_day[4].buy) == (10000.0, 3000.0, 0.3, 1)
    assert by_day[3].ratio is None and by_day[3].buy == 0 and by_day[3].mean_production_mw == 100.0
    # the unrounded 0.29996 shows as 0.300 but does not reach the threshold
    assert by_day[2].ratio == 0.3 and by_day[2].buy == 0
    # 11:00 counts for the load mean but its production total is null
    assert (by_day[1].mean_load_mw, by_day[1].mean_production_mw, by_day[1].ratio, by_day[1].buy) == (9000.0, 3000.0, 0.333, 1)


def test_daily_buy_advice_limit(example):
    assert [r.day.day for r in build_daily_buy_advice(*example, days=2).collect()] == [4, 3]


def test_hourly_buy_score(example):
    rows = build_hourly_buy_score(build_energy_balance(*example)).collect()
    assert len(rows) == 1
    r = rows[0]
    assert r.hour == 10
    assert r.mean_load_w == 7_500_000_000.0
    assert r.mean_production_w == 2_274_900_000.0
    assert r.mean_net_demand_w == 5_225_100_000.0
    assert r.r == 1.0
    assert r.score == pytest.approx(0.2999867, abs=1e-7)
    assert r.buy == 0


def test_supply_vs_demand_keeps_unknown_totals(example):
    rows = build_supply_vs_demand(*example).collect()
    assert len(rows) == 5
    assert any(r.total_production_w is None for r in rows)
    assert [r.time for r in rows] == sorted(r.time for r in rows)


def test_window_is_inclusive(example):
    consumption, production = example
    rows = build_consumption_series(consumption, "2025-03-01 11:00:00", "2025-03-03 10:00:00").collect()
    assert [r.time for r in rows] == [
        dt.datetime(2025, 3, 1, 11), dt.datetime(2025, 3, 2, 10), dt.datetime(2025, 3, 3, 10)
    ]
    assert rows[0].load_w == 8000.0 * 1_000_000
    net = build_net_demand_series(consumption, production, "2025-03-02 00:00:00", "2025-03-04 10:00:00").collect()
    assert [r.time.day for r in net] == [2, 3, 4]


def test_streaks_and_rolling(example):
    daily = build_daily_ratios(*example)
    streaks = build_buy_day_streaks(daily).collect()
    assert sorted((s.start_day.day, s.end_day.day, s.days) for s in streaks) == [(1, 1, 1), (4, 4, 1)]
    rolling = {r.day.day: r for r in build_rolling_weekly_coverage(daily).collect()}
    assert rolling[3].days == 2  # day 3 has no ratio (zero load)
    assert rolling[4].days == 3
    assert rolling[4].rolling_ratio == pytest.approx((1 / 3 + 2999.6 / 10000 + 0.3) / 3)


def test_best_buy_days(example):
    rows = build_best_buy_days(build_energy_balance(*example), n=2).collect()
    assert [(r.rank, r.day.day) for r in rows] == [(1, 3), (2, 1)]


def test_offset_is_applied_before_truncating(spark):
    from helpers import grid_rows, load_body, LANDED

    recs = grid_rows(spark, [(LANDED, "total_load", load_body("2025-03-01T10:15:00+01:00", 5.0))])
    rows = build_hourly_consumption(recs).collect()
    assert rows[0].tijd == dt.datetime(2025, 3, 1, 9)
