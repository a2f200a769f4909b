"""Fetching the remote feeds: grid-operator records, daily municipal files
and weather-service radiation.

Each job builds its request list as a DataFrame (datasets or templates times
a day spine, or locations times date windows), runs the distributed fetch
stage, and turns the responses into the raw input shapes the other jobs read.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wattlake.sources.decode import decode_text, detected_encoding
from wattlake.sources.http import Fetcher, fetch, http_get
from wattlake.sources.landing import land_raw_json, read_landed_json
from wattlake.plans.radiation import HOURLY_LISTS

# The grid operator's open-data API and its three datasets: id -> label.
GRID_API_BASE = "https://opendata.elia.be/api/explore/v2.1/catalog/datasets"
GRID_DATASETS = {"ods001": "total_load", "ods031": "wind_power", "ods032": "solar_pv"}
# Daily municipal files come from one URL template per feed type, with
# ``{date}`` standing for the day as yyyyMMdd; the publisher's templates are
# passed in.
MUNICIPAL_FEED_TYPES = ("solar", "wind", "capacity_solar", "capacity_wind")
# The weather service's archive endpoint and the hourly variables requested.
RADIATION_API = "https://archive-api.open-meteo.com/v1/archive"
RADIATION_VARIABLES = "shortwave_radiation,direct_radiation,diffuse_radiation"

NOT_FOUND = 404


def day_spine(start: str, end: str) -> Column:
    """Every day from ``start`` to ``end`` inclusive; empty when reversed."""
    a, b = F.lit(start).cast("date"), F.lit(end).cast("date")
    return F.explode(F.when(a <= b, F.sequence(a, b, F.expr("INTERVAL 1 DAY"))).otherwise(F.array().cast("array<date>")))


def _request_ids(df: DataFrame) -> DataFrame:
    return df.withColumn("request_id", F.xxhash64("url"))


def _fetch_with_requests(requests: DataFrame, fetcher: Fetcher, concurrency: int) -> DataFrame:
    """Responses beside the other columns of their requests.

    How long responses are isn't known before they are there, so the optimizer
    may take them for small and broadcast them all; the hint keeps them on the
    executors.
    """
    return fetch(requests, fetcher, concurrency).join(requests.drop("url").hint("shuffle_hash"), "request_id")


# ------------------------------------------------------------------ grid API


def grid_requests(spark: SparkSession, start: str, end: str, base: str = GRID_API_BASE,
                  datasets: dict = GRID_DATASETS) -> DataFrame:
    """One request per dataset and day of the window, the day sent as a
    server-side filter (all rows of the day, no paging)."""
    ds = spark.createDataFrame(list(datasets.items()), "dataset_id string, dataset string")
    days = ds.select("dataset_id", "dataset", day_spine(start, end).alias("day"))
    where = F.format_string("datetime >= '%s' AND datetime < '%s'", F.col("day").cast("string"),
                            F.date_add("day", 1).cast("string"))
    url = F.concat(F.lit(base + "/"), F.col("dataset_id"), F.lit("/exports/json?limit=-1&where="), F.url_encode(where))
    return _request_ids(days.select("dataset_id", "dataset", "day", url.alias("url")))


def response_records(content: Column) -> Column:
    """The records of a JSON response: a bare list or a ``results`` envelope;
    each record is returned as its JSON text."""
    text = F.decode(content, "UTF-8")
    listed = F.when(F.ltrim(text).startswith("["), text).otherwise(F.get_json_object(text, "$.results"))
    return F.from_json(listed, "array<string>", {"allowNonNumericNumbers": "true"})


def fetch_grid_dataset(spark: SparkSession, dataset_id: str, start: str, end: str, fetcher: Fetcher = http_get,
                       base: str = GRID_API_BASE, concurrency: int = 16) -> DataFrame:
    """One dataset's records of a window as ``(landed_at, dataset, body)``.

    A record counts as landed now.  A service that keeps deliveries wraps each
    record, as text, beside the time it landed: ``{"landed_at": ..., "record":
    ...}``; then that time stays.  A request that fails fails the job.
    """
    label = GRID_DATASETS[dataset_id]
    now = F.lit(dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)).cast("timestamp")
    got = fetch(grid_requests(spark, start, end, base, {dataset_id: label}), fetcher, concurrency)
    failed = F.raise_error(F.concat_ws(" ", F.lit("grid request failed:"), "status", "error", "url")).cast("binary")
    content = F.when(F.col("status") == 200, F.col("content")).otherwise(failed)
    items = got.select(F.explode(response_records(content)).alias("item"))
    delivery = F.from_json("item", "landed_at string, record string")
    return items.select("item", delivery.alias("d")).select(
        F.coalesce(F.col("d.landed_at").try_cast("timestamp"), now).alias("landed_at"),
        F.lit(label).alias("dataset"),
        F.coalesce("d.record", "item").alias("body"),
    )


def fetch_grid_records(spark: SparkSession, start: str, end: str, landing_root: str, fetcher: Fetcher = http_get,
                       base: str = GRID_API_BASE, concurrency: int = 16) -> tuple[DataFrame, dict]:
    """Fetch the three datasets for a window and land them as raw records.

    Returns the landed records ``(landed_at, dataset, body)`` and a status per
    dataset; a dataset with a failed request is not landed, the others are.
    """
    status, landed = {}, []
    for dataset_id, label in GRID_DATASETS.items():
        path = f"{landing_root.rstrip('/')}/{label}"
        try:
            land_raw_json(fetch_grid_dataset(spark, dataset_id, start, end, fetcher, base, concurrency), path)
            landed.append(path)
            status[label] = "landed"
        except Exception:  # reported per dataset
            status[label] = "failed"
    schema = "landed_at timestamp, dataset string, body string"
    return read_landed_json(spark, landed, schema) if landed else spark.createDataFrame([], schema), status


# ------------------------------------------------------------ municipal files


def municipal_requests(spark: SparkSession, start: str, end: str, templates: dict,
                       publisher_id: int = 0) -> DataFrame:
    """One request per template and day of the window (``{date}`` as yyyyMMdd)."""
    t = spark.createDataFrame([(publisher_id, k, v) for k, v in templates.items()],
                              "publisher_id bigint, feed_type string, template string")
    days = t.select("publisher_id", "feed_type", "template", day_spine(start, end).alias("file_date"))
    url = F.replace(F.col("template"), F.lit("{date}"), F.date_format("file_date", "yyyyMMdd"))
    return _request_ids(days.select("publisher_id", "feed_type", "file_date", url.alias("url")))


def fetch_municipal_files(spark: SparkSession, requests: DataFrame, fetcher: Fetcher = http_get,
                          concurrency: int = 16) -> DataFrame:
    """Fetch daily files and return their lines in the ``municipal_lines`` shape.

    A missing file (404) or an unreachable one means no data for that day;
    any other HTTP status fails the job.  Bytes are decoded as UTF-8, else
    cp1252, else Latin-1.  Responses are persisted so the status check and
    the line split share one fetch.  Requests made from a service's listing may
    carry each file's ``file_id`` and ``fetched_at``, which then stay.
    """
    now = F.lit(dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)).cast("timestamp")
    got = _fetch_with_requests(requests, fetcher, concurrency).persist()
    failed = F.col("status").isNotNull() & (F.col("status") != 200) & (F.col("status") != NOT_FOUND)
    bad = got.where(failed).select("status", "url").limit(5).collect()
    if bad:
        got.unpersist()
        raise RuntimeError("municipal fetch failed: " + "; ".join(f"{r.status} {r.url}" for r in bad))
    ok = got.where(F.col("status") == 200)
    text = decode_text(F.col("content"))
    lines = ok.select(
        F.col("file_id" if "file_id" in ok.columns else "request_id").alias("file_id"),
        "publisher_id",
        "feed_type",
        "file_date",
        (F.col("fetched_at") if "fetched_at" in ok.columns else now).alias("fetched_at"),
        F.posexplode(F.split(F.regexp_replace(text, "\r?\n$", ""), "\r?\n")).alias("line_no", "line"),
    )
    return lines.withColumn("line_no", F.col("line_no").cast("int"))


# ------------------------------------------------------------ weather service


def radiation_requests(locations: DataFrame, start: str, end: str, window_days: int = 10,
                       api: str = RADIATION_API) -> DataFrame:
    """One request per location and ``window_days`` window, in UTC.

    ``locations`` has ``location_id``, ``latitude`` and ``longitude``.
    """
    starts = locations.select(
        "location_id", "latitude", "longitude",
        F.explode(F.sequence(F.lit(start).cast("date"), F.lit(end).cast("date"), F.expr(f"INTERVAL {window_days} DAYS"))).alias("s"),
    )
    w = starts.select(
        "location_id", "latitude", "longitude",
        F.col("s").cast("string").alias("start_date"),
        F.least(F.date_add("s", window_days - 1), F.lit(end).cast("date")).cast("string").alias("end_date"),
    )
    return radiation_window_requests(w, api)


def radiation_window_requests(windows: DataFrame, api: str = RADIATION_API) -> DataFrame:
    """One request per row of ``windows``: a location with its ``start_date``
    and ``end_date``, in UTC."""
    url = F.format_string(
        f"{api}?latitude=%s&longitude=%s&start_date=%s&end_date=%s&hourly={RADIATION_VARIABLES}&timezone=UTC",
        F.col("latitude").cast("string"), F.col("longitude").cast("string"), F.col("start_date"), F.col("end_date"),
    )
    return _request_ids(windows.withColumn("url", url))


HOURLY_SCHEMA = "struct<" + ",".join(
    ["time:array<string>"] + [f"{c}:array<double>" for c in HOURLY_LISTS[1:]]
) + ">"


def fetch_radiation(requests: DataFrame, fetcher: Fetcher = http_get, concurrency: int = 16) -> DataFrame:
    """Responses in the ``radiation_responses`` shape; a failed request keeps
    its row with a null ``hourly``."""
    got = _fetch_with_requests(requests, fetcher, concurrency)
    hourly = F.when(F.col("status") == 200, F.from_json(F.get_json_object(F.decode("content", "UTF-8"), "$.hourly"), HOURLY_SCHEMA))
    return got.select(
        "request_id", "location_id", "latitude", "longitude", "start_date", "end_date",
        F.lit("UTC").alias("timezone"), hourly.alias("hourly"),
    )


# ------------------------------------------------------------ decoding


def decode_files(files: DataFrame) -> DataFrame:
    """Raw file bytes (``file_id``, ``content``) to one row per text line:
    ``file_id``, ``encoding``, ``line_no`` (from 0) and ``line``."""
    text = decode_text(F.col("content"))
    return files.select(
        "file_id",
        detected_encoding(F.col("content")).alias("encoding"),
        F.posexplode(F.split(F.regexp_replace(text, "\r?\n$", ""), "\r?\n")).alias("line_no", "line"),
    ).withColumn("line_no", F.col("line_no").cast("int"))
