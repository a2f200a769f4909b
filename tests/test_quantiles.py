"""Approximate percentiles against exact ranks computed by brute force."""

import bisect
from collections import defaultdict

from conftest import data_dir
from wattlake.plans import grid, meters


def _rank_ok(values, got, p, n):
    """``got`` is a value whose ascending rank lies within 0.01 * n (at least
    1) of the exact rank p * n."""
    tol = max(1.0, 0.01 * n)
    target = p * n
    lo = bisect.bisect_left(values, got)
    hi = bisect.bisect_right(values, got)
    # any rank the value occupies (ties) within tolerance of the target
    return got in values and (lo - tol <= target <= hi + tol)


def test_load_quantiles_by_hour(spark):
    folder = data_dir("sf0.01")
    hourly = grid.hourly_consumption(spark, folder).collect()
    groups = defaultdict(list)
    for r in hourly:
        groups[r.tijd.hour].append(r.elia_total_load_mw)
    got = {r.hour: r for r in grid.load_quantiles_by_hour(spark, folder).collect()}
    assert set(got) == set(groups)
    for h, vals in groups.items():
        vals.sort()
        assert got[h].n == len(vals)
        assert _rank_ok(vals, got[h].p50_mw, 0.5, len(vals))
        assert _rank_ok(vals, got[h].p90_mw, 0.9, len(vals))


def test_apartment_power_quantiles(spark):
    folder = data_dir("sf0.001")
    rows = meters.apartment_power(spark, folder).where("power_kw IS NOT NULL").select("site_id", "year", "power_kw").collect()
    groups = defaultdict(list)
    for r in rows:
        groups[(r.site_id, r.year)].append(r.power_kw)
    got = {(r.site_id, r.year): r for r in meters.apartment_power_quantiles(spark, folder).collect()}
    assert set(got) == set(groups)
    for k, vals in groups.items():
        vals.sort()
        assert got[k].n == len(vals)
        assert _rank_ok(vals, got[k].p50_kw, 0.5, len(vals))
        assert _rank_ok(vals, got[k].p95_kw, 0.95, len(vals))
