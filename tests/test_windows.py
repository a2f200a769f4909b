"""Windows on the grid service and on stored histories read no more than they need.  All rows are made up."""

import datetime as dt
import json
import os
import tempfile

import pytest

from wattlake.plans.grid_service import grid_service_table, land_datasets

UTC = dt.timezone.utc


def _service(failing="none"):
    """Answers with one record at noon of the day asked for, and notes each request in a folder."""
    folder = tempfile.mkdtemp(prefix="requests-", dir="/tmp")

    def answer(url):
        with tempfile.NamedTemporaryFile("w", dir=folder, delete=False) as note:
            note.write(url)
        if failing in url:
            return 500, b""
        day = url.split("%27")[1]
        body = json.dumps({"datetime": f"{day}T14:00:00+02:00", "measured": 1})
        unreadable = {"landed_at": "2025-01-09 05:00:00", "record": '{"datetime": "soon"}'}
        return 200, json.dumps([{"landed_at": "2025-01-09 05:00:00", "record": body}, unreadable]).encode()

    def requests():
        urls = [open(os.path.join(folder, name)).read() for name in os.listdir(folder)]
        return sorted((url.split("/")[3], url.split("%27")[1]) for url in urls)

    return answer, requests


def _table(spark, service, first=1, last=5):
    return grid_service_table(spark, dt.datetime(2025, 1, first, tzinfo=UTC), dt.datetime(2025, 1, last, 23, 59, tzinfo=UTC), service, "http://grid")


def test_all_datasets_and_days_are_requested_without_a_filter(spark):
    service, requests = _service()
    rows = _table(spark, service).collect()
    assert len(rows) == 15 and len(requests()) == 15
    one = min(rows)
    assert (one.dataset, one.body) == ("solar_pv", '{"datetime": "2025-01-01T14:00:00+02:00", "measured": 1}')
    assert one.ts.astimezone(UTC) == dt.datetime(2025, 1, 1, 12, tzinfo=UTC)


def test_filters_limit_the_requests(spark):
    service, requests = _service()
    table = _table(spark, service)
    found = table.where("dataset = 'wind_power' and ts > '2025-01-02 12:00:00' and ts <= '2025-01-04 12:00:00'")
    assert sorted(r.ts.astimezone(UTC).day for r in found.collect()) == [3, 4]
    assert requests() == [("ods031", f"2025-01-0{day}") for day in (2, 3, 4)]


def test_several_datasets_may_be_named(spark):
    service, requests = _service()
    assert _table(spark, service, 1, 1).where("dataset in ('wind_power', 'solar_pv')").count() == 2
    assert len(requests()) == 2


def test_reversed_window_sends_no_request(spark):
    service, requests = _service()
    assert _table(spark, service, 5, 1).collect() == []
    assert requests() == []


def test_failing_dataset_is_reported_and_the_others_land(spark):
    service, _ = _service(failing="ods031")
    rows, failed = land_datasets(_table(spark, service), tempfile.mkdtemp(prefix="landed-", dir="/tmp"))
    assert {r.dataset: r["count"] for r in rows.groupBy("dataset").count().collect()} == {"total_load": 5, "solar_pv": 5}
    assert list(failed) == ["wind_power"]
