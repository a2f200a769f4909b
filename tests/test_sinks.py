"""Round trips of the sinks, the catalog jobs and the fetch stage.

Every input row here is made up for the test.
"""

import datetime as dt
import glob
import json
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from helpers import LANDED, grid_rows, load_body
from wattlake.plans.fetch import (
    decode_files,
    fetch_grid_records,
    fetch_municipal_files,
    fetch_radiation,
    grid_requests,
    municipal_requests,
    radiation_requests,
)
from wattlake.sources.landing import land_raw_json, read_landed_json
from wattlake.sources.sinks import read_csv_back, write_csv


def test_csv_round_trip(spark):
    rows = [(1, "  padded  ", 'a "quoted", text', None, dt.datetime(2025, 3, 1, 10, 15)), (2, "", "line", 1.5, None)]
    schema = "id int, s string, t string, x double, ts timestamp"
    df = spark.createDataFrame(rows, schema)
    path = tempfile.mkdtemp(prefix="csv-", dir="/tmp") + "/out"
    write_csv(df, path)
    back = read_csv_back(spark, path, schema)
    assert sorted(map(tuple, back.collect()), key=lambda r: r[0]) == rows
    with open([os.path.join(path, f) for f in os.listdir(path) if f.endswith(".csv")][0]) as fh:
        assert fh.readline().strip() == "id,s,t,x,ts"


def test_json_landing_round_trip(spark):
    recs = grid_rows(spark, [(LANDED, "total_load", load_body("2025-03-01T10:00:00Z", 1.5))])
    path = tempfile.mkdtemp(prefix="land-", dir="/tmp") + "/total_load"
    land_raw_json(recs, path)
    land_raw_json(recs, path)  # replaces, not appends
    back = read_landed_json(spark, path, "landed_at timestamp, dataset string, body string")
    assert back.collect() == recs.collect()


def DictFetcher(answers):
    """A fetcher answering made-up responses from URL fragments; a local
    function, so it is shipped to the Python workers by value."""

    def fetch_one(url):
        for frag, answer in answers.items():
            if frag in url:
                return answer
        return 404, b""

    return fetch_one


def test_landed_json_takes_less_space_than_its_records(spark):
    path = tempfile.mkdtemp(prefix="land-", dir="/tmp") + "/total_load"
    body = '{"datetime":"2025-03-01T09:00:00Z","measured":4.0}'
    land_raw_json(spark.range(2000).select(F.lit(body).alias("body")), path)
    assert sum(os.path.getsize(f"{path}/{name}") for name in os.listdir(path)) < 2000 * len(body) / 4
    assert read_landed_json(spark, path, "body string").where(F.col("body") == body).count() == 2000


def test_grid_fetch_lands_each_dataset(spark):
    load = [json.loads(load_body("2025-03-01T10:00:00Z", 1.0))]
    fetcher = DictFetcher({
        "/ods001/": (200, json.dumps(load).encode()),
        "/ods031/": (200, json.dumps({"results": [{"datetime": "2025-03-01T10:00:00Z", "measured": 2.0}]}).encode()),
        "/ods032/": (500, b""),
    })
    root = tempfile.mkdtemp(prefix="gridfetch-", dir="/tmp")
    landed, status = fetch_grid_records(spark, "2025-03-01", "2025-03-01", root, fetcher, base="test://api")
    assert status == {"total_load": "landed", "wind_power": "landed", "solar_pv": "failed"}
    assert sorted(r.dataset for r in landed.collect()) == ["total_load", "wind_power"]
    urls = [r.url for r in grid_requests(spark, "2025-03-01", "2025-03-02", base="test://api").collect()]
    assert len(urls) == 6 and all("limit=-1" in u for u in urls)
    assert grid_requests(spark, "2025-03-02", "2025-03-01").count() == 0  # reversed window


def test_municipal_fetch_skips_missing_and_fails_on_errors(spark):
    templates = {"solar": "test://m/solar_{date}.csv", "wind": "test://m/wind_{date}.csv"}
    reqs = municipal_requests(spark, "2025-03-01", "2025-03-02", templates)
    ok = DictFetcher({"solar_20250301": (200, b"Datum,1000\r\nx,1\r\n"), "wind_20250302": (200, "tijd,1000\nx,€".encode("cp1252"))})
    lines = fetch_municipal_files(spark, reqs, ok).collect()
    assert sorted((r.feed_type, r.line_no, r.line) for r in lines) == [
        ("solar", 0, "Datum,1000"), ("solar", 1, "x,1"), ("wind", 0, "tijd,1000"), ("wind", 1, "x,€")
    ]
    with pytest.raises(Exception):
        fetch_municipal_files(spark, reqs, DictFetcher({"solar_20250301": (500, b"")}))


def test_radiation_fetch(spark):
    locations = spark.createDataFrame([(7, 51.0, 4.0)], "location_id bigint, latitude double, longitude double")
    reqs = radiation_requests(locations, "2025-01-01", "2025-01-15", window_days=10)
    assert sorted((r.start_date, r.end_date) for r in reqs.collect()) == [("2025-01-01", "2025-01-10"), ("2025-01-11", "2025-01-15")]
    body = {"hourly": {"time": ["2025-01-01T00:00"], "shortwave_radiation": [1.0], "direct_radiation": [None], "diffuse_radiation": [1.0]}}
    got = fetch_radiation(reqs, DictFetcher({"start_date=2025-01-01": (200, json.dumps(body).encode())})).collect()
    by_start = {r.start_date: r for r in got}
    assert by_start["2025-01-01"].hourly.direct_radiation == [None]
    assert by_start["2025-01-11"].hourly is None


def test_decode_three_encodings(spark):
    files = spark.createDataFrame(
        [(1, "Liège €\nx".encode("utf-8")), (2, "Liège €".encode("cp1252")), (3, b"Li\xe8ge \x81")],
        "file_id bigint, content binary",
    )
    got = {(r.file_id, r.line_no): (r.encoding, r.line) for r in decode_files(files).collect()}
    assert got[(1, 0)] == ("utf-8", "Liège €") and got[(1, 1)] == ("utf-8", "x")
    assert got[(2, 0)] == ("cp1252", "Liège €")
    assert got[(3, 0)] == ("latin-1", "Liège \x81")


def test_fetched_files_stay_on_the_executors(spark):
    fetcher = lambda url: (200, b"t,1\n2025-03-01T10:00:00Z,0.5\n")
    files = fetch_municipal_files(spark, municipal_requests(spark, "2025-03-01", "2025-03-02", {"solar": "made-up://{date}"}), fetcher)
    place = spark.createDataFrame([(1, 50.5, 4.5)], "location_id bigint, latitude double, longitude double")
    weather = fetch_radiation(radiation_requests(place, "2025-03-01", "2025-03-02"), fetcher)
    assert (files.count(), weather.count()) == (4, 1)
    for fetched in (files, weather):
        assert "BroadcastHashJoin" not in fetched._jdf.queryExecution().executedPlan().toString()
