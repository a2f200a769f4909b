"""Parsing of the raw feeds on small made-up inputs, including dirty rows."""

import datetime as dt
import glob
import json

import pytest
from pyspark.sql import functions as F

from helpers import (
    LANDED,
    METER_SCHEMA,
    MUNICIPAL_SCHEMA,
    RADIATION_SCHEMA,
    UNITS_SCHEMA,
    grid_rows,
    load_body,
    meter_file,
    municipal_file,
)
from wattlake.compare import diff_rows
from wattlake.plans.grid import build_grid_feeds, build_grid_record_revisions, build_hourly_consumption
from wattlake.plans.meters import build_apartment_power, build_district_power, build_meter_file_audit
from wattlake.plans.municipal import (
    build_municipal_header_audit,
    build_municipal_production,
    build_municipality_dimension,
)
from wattlake.plans.radiation import build_radiation_response_audit, build_solar_radiation, quarantined_responses

LATER = LANDED + dt.timedelta(days=2)


def test_grid_feeds_latest_delivery_and_flattening(spark):
    wind = {
        "datetime": "2025-03-01T10:00:00+01:00",
        "resolutioncode": "PT15M",
        "offshore onshore": "Offshore",
        "region": "zone_offshore",
        "grid.connectiontype": "Transmission",
        "measured": 10.0,
        "monitoredcapacity": 2000.0,
    }
    revised = dict(wind, measured=12.0)
    rows = [
        (LANDED, "wind_power", json.dumps(wind)),
        (LATER, "wind_power", json.dumps(revised)),
        (LANDED, "total_load", load_body("2025-03-01T09:00:00Z", float("nan"), name="eliagridload").replace("NaN", "NaN")),
        (LANDED, "total_load", '{"datetime":"2025-03-01T09:15:00Z","total_load":NaN,"meta":{"status":"validated","origin":{"system":"scada","version":2}}}'),
    ]
    feeds = build_grid_feeds(grid_rows(spark, rows)).collect()
    w = [r for r in feeds if r.dataset == "wind_power"]
    assert len(w) == 1 and w[0].measured == 12.0 and w[0].landed_at == LATER
    assert w[0].offshore_onshore == "Offshore" and w[0].grid_connectiontype == "Transmission"
    assert w[0].ts == dt.datetime(2025, 3, 1, 9) and w[0].region == "zone_offshore"
    loads = sorted([r for r in feeds if r.dataset == "total_load"], key=lambda r: r.ts)
    assert all(r.load_mw is None for r in loads)
    assert loads[1].meta_status == "validated" and loads[1].meta_origin_version == 2
    assert all(r.region is None for r in loads)


def test_tie_on_landed_at_goes_to_greatest_body(spark):
    a = load_body("2025-03-01T09:00:00Z", 100.0)
    b = load_body("2025-03-01T09:00:00Z", 200.0)
    rows = [(LANDED, "total_load", a), (LANDED, "total_load", b)]
    feeds = build_grid_feeds(grid_rows(spark, rows)).collect()
    assert [r.load_mw for r in feeds] == [100.0 if a > b else 200.0]
    rev = build_grid_record_revisions(grid_rows(spark, rows)).collect()
    assert rev[0].deliveries == 2 and rev[0].distinct_bodies == 2


def test_load_column_names_and_missing_load(spark):
    rows = [
        (LANDED, "total_load", load_body("2025-03-01T09:00:00Z", 100.0, name="eliagridload")),
        (LANDED, "total_load", load_body("2025-03-01T09:15:00Z", 300.0, name="total_load")),
        (LANDED, "total_load", load_body("2025-03-01T09:30:00Z", 500.0, name="load")),
        (LANDED, "total_load", json.dumps({"datetime": "2025-03-01T09:45:00Z", "mostrecentforecast": 1.0})),
        (LANDED, "total_load", load_body("2025-03-01T10:00:00Z", None)),
    ]
    hourly = build_hourly_consumption(grid_rows(spark, rows)).collect()
    assert [(r.tijd, r.elia_total_load_mw) for r in hourly] == [(dt.datetime(2025, 3, 1, 9), 300.0)]


def test_district_unit_change_and_totals(spark):
    header = "﻿Time; Warmtenet ;Warmtepomp;Waterzuivering;Vacuum;Laadpalen;Overig;Total;Verlichting"
    lines = [
        "2021-06-05 23:45:00;5.0;1;2;0;0;0;8;1",
        "2021-06-06 00:00:00;5000;;;;;;5000;1000",
        "2021-06-06 00:15:00;;;;;;;;",
        "2021-06-06 00:15:00;;;;;;;;",
    ]
    rows = spark.createDataFrame(meter_file(1, 10, "district", 2021, header, lines), METER_SCHEMA)
    out = sorted(build_district_power(rows).collect(), key=lambda r: r.line_no)
    assert [r.warmtenet for r in out] == [5.0, 5.0, None, None]
    assert out[0].total_calc == 8.0 and out[1].total_calc == 5.0 and out[2].total_calc == 0.0
    assert out[1].total == 5.0 and out[1].extras == {"verlichting": 1.0}
    assert len(out) == 4  # a line written twice gives two rows


def test_district_missing_component_is_rejected(spark):
    header = "Time,Warmtenet,Waterzuivering,Overig,Warmtepomp,Laadpalen,Total"
    rows = spark.createDataFrame(meter_file(2, 10, "district", 2022, header, ["2022-01-01 00:00:00,1,2,3,4,5,15"]), METER_SCHEMA)
    assert build_district_power(rows).count() == 0
    audit = build_meter_file_audit(rows).collect()[0]
    assert audit.status == "rejected" and audit.reason == "missing: Vacuum"
    assert audit.delimiter == "," and audit.has_bom is False and audit.header_fields == 7 and audit.data_lines == 1


def test_apartments_2022_headers(spark):
    header = "Time|1.1|1.2|1.10|1.1|2.1.1|Total"
    rows = spark.createDataFrame(meter_file(3, 20, "units", 2022, header, ["2022-06-10 00:00:00|500||9|7|3|519"]), METER_SCHEMA)
    out = sorted((r.apartment, r.tariff, r.power_kw) for r in build_apartment_power(rows).collect())
    assert out == [(1, 1, 0.5), (1, 2, None), (1, 10, 0.009)]


def test_apartments_2021_bad_header_rejects_file(spark):
    good = meter_file(4, 20, "units", 2021, "Time\t1\t2", ["2021-01-01 00:00:00\t1000\t"])
    bad = meter_file(5, 20, "units", 2021, "Time\t1\t6b", ["2021-01-01 00:00:00\t1000\t2000"])
    rows = spark.createDataFrame(good + bad, METER_SCHEMA)
    out = sorted((r.file_id, r.apartment, r.tariff, r.power_kw) for r in build_apartment_power(rows).collect())
    assert out == [(4, 1, 0, 1.0), (4, 2, 0, None)]
    audit = {r.file_id: (r.status, r.reason, r.delimiter) for r in build_meter_file_audit(rows).collect()}
    assert audit == {4: ("ok", None, "\t"), 5: ("rejected", "bad header", "\t")}


def test_delimiter_ties_follow_candidate_order(spark):
    rows = spark.createDataFrame(meter_file(6, 1, "units", 2021, "Time,1;2", []), METER_SCHEMA)
    assert build_meter_file_audit(rows).collect()[0].delimiter == ","


UNITS = [
    (1, "01000", " A ", "province", None),
    (2, "1000", "B", "municipality", None),
    (3, "x", "C", "municipality", None),
    (4, " ", "D", "municipality", None),
    (5, "2000.0", "\tProvincie Antwerpen\t", "province", None),
    (6, "3000", "ANTWERPEN", "municipality", "2000"),
]


def test_municipality_dimension(spark):
    dim = build_municipality_dimension(spark.createDataFrame(UNITS, UNITS_SCHEMA)).collect()
    assert sorted((r.nis_code, r.gemeente) for r in dim) == [(1000, "A"), (2000, "Provincie Antwerpen"), (3000, "ANTWERPEN")]


def test_municipal_production_pairs_by_position_and_excludes(spark):
    day = dt.date(2025, 3, 1)
    f1 = municipal_file(11, "solar", day, "Datum,1000,3000,2000,4000,totaal", ["2025-03-01T01:00:00+01:00,1.5,2,,x,9"])
    f2 = municipal_file(12, "solar", day + dt.timedelta(days=1), "tijd,2000,1000", ["2025-03-02T01:00:00+01:00,7,8"])
    lines = spark.createDataFrame(f1 + f2, MUNICIPAL_SCHEMA)
    units = spark.createDataFrame(UNITS, UNITS_SCHEMA)
    out = sorted(
        (r.file_id, r.column_no, r.nis_code, r.gemeente, r.vermogen_mw) for r in build_municipal_production(lines, units).collect()
    )
    assert out == [
        (11, 1, 1000, "A", 1.5),
        (11, 3, 2000, "Provincie Antwerpen", None),
        (11, 4, 4000, "4000", None),
        (11, 5, None, None, 9.0),
        (12, 1, 2000, "Provincie Antwerpen", 7.0),
        (12, 2, 1000, "A", 8.0),
    ]
    ts = build_municipal_production(lines, units).where("file_id = 12").first().ts
    assert ts == dt.datetime(2025, 3, 2, 0, 0)
    audit = {r.file_id: r for r in build_municipal_header_audit(lines, units).collect()}
    assert audit[11].codes == 4 and audit[11].non_numeric == 1 and audit[11].unknown_codes == [4000]
    assert audit[11].time_column == "Datum" and audit[12].unknown_codes == [] and audit[11].data_lines == 1


def _response(request_id, location_id, times, sw, direct, diffuse):
    return (request_id, location_id, 51.0, 4.0, "2025-01-01", "2025-01-01", "GMT",
            None if times is None else {"time": times, "shortwave_radiation": sw, "direct_radiation": direct, "diffuse_radiation": diffuse})


def test_solar_radiation_responses(spark):
    rows = [
        _response(1, 7, ["2025-01-01T10:00", "2025-01-01T11:00"], [100.0, None], [50.0, 1.0], [50.0, 2.0]),
        _response(2, 7, ["2025-01-01T11:00"], [300.0], [200.0], [100.0]),
        _response(3, 7, ["2025-01-01T12:00", "2025-01-01T13:00"], [1.0], [1.0, 1.0], [1.0, 1.0]),
        _response(4, 8, None, None, None, None),
        _response(5, 8, [], [], [], []),
    ]
    df = spark.createDataFrame(rows, RADIATION_SCHEMA)
    out = sorted((r.location_id, r.tijdstip.hour, r.ecmwf_radiation_wm2) for r in build_solar_radiation(df).collect())
    assert out == [(7, 10, 100.0), (7, 11, 300.0)]
    assert [r.request_id for r in quarantined_responses(df).collect()] == [3]
    audit = {r.request_id: (r.status, r.hours, r.null_values) for r in build_radiation_response_audit(df).collect()}
    assert audit == {1: ("ok", 2, 1), 2: ("ok", 1, 0), 3: ("unequal", 2, 0), 4: ("failed", None, None), 5: ("empty", 0, 0)}


def test_a_header_without_apartments_is_bad(spark):
    rows = meter_file(1, 1, "units", 2021, "Time", ["2021-06-01 00:00:00"])
    rows += meter_file(2, 1, "units", 2022, "Time,Total", ["2022-06-01 00:00:00,5"])
    rows += meter_file(3, 1, "units", 2022, "Time,7.1,Total", ["2022-06-01 00:00:00,5,5"])
    rows += meter_file(4, 1, "units", 2021, "Time,7", [])
    lines = spark.createDataFrame(rows, METER_SCHEMA)
    found = {r.file_id: (r.status, r.reason) for r in build_meter_file_audit(lines).collect()}
    assert found == {1: ("rejected", "bad header"), 2: ("rejected", "bad header"), 3: ("ok", None), 4: ("rejected", "no data lines")}
    assert {r.file_id for r in build_apartment_power(lines).collect()} == {3}


def test_a_time_in_the_files_of_two_years_counts_once(spark):
    from wattlake.plans.meters import build_apartment_tariff_split, build_top_consuming_apartments

    rows = meter_file(1, 1, "units", 2021, "Time,7", ["2021-12-31 23:45:00,4000", "2022-01-01 00:00:00,8000"])
    rows += meter_file(2, 1, "units", 2022, "Time,7.0", ["2022-01-01 00:00:00,8000", "2022-01-01 00:15:00,4000"])
    apartments = build_apartment_power(spark.createDataFrame(rows, METER_SCHEMA))
    assert sorted(map(tuple, build_apartment_tariff_split(apartments).collect())) == [(1, 7, 2021, 0, 1.0, 1.0), (1, 7, 2022, 0, 3.0, 1.0)]
    assert sorted(map(tuple, build_top_consuming_apartments(apartments).collect())) == [(1, 2021, 1, 7, 1.0), (1, 2022, 1, 7, 3.0)]


def _made_up_unit_lines(spark):
    """Two made-up files of one site over the same 200 quarter hours."""
    start = dt.datetime(2021, 3, 1)
    line = lambda k: f"{start + dt.timedelta(minutes=15 * (k * 37 % 200))},{k},{2 * k}"
    rows = [(f, 1, "u.csv", "units", 2021, k, "Time,7,8" if k == 0 else line(k)) for f in (1, 2) for k in range(201)]
    return spark.createDataFrame(rows, METER_SCHEMA)


def test_apartment_readings_are_dealt_by_text_size(spark, monkeypatch):
    from wattlake.plans import meters

    monkeypatch.setattr(meters, "TASK_TEXT_BYTES", 200)
    lines = _made_up_unit_lines(spark)
    dealt = meters.apartment_power_together(lines)
    places = dealt.select("time", F.spark_partition_id().alias("task")).distinct().collect()
    assert len(places) == len({r.time for r in places}) == 200  # one task for each time
    assert len({r.task for r in places}) > 30
    assert dealt.exceptAll(build_apartment_power(lines)).isEmpty() and dealt.count() == 800
    energy = [[tuple(r) for r in meters.build_apartment_daily_energy(a).collect()] for a in (dealt, build_apartment_power(lines))]
    assert diff_rows(*energy) == ([], [])
