"""The grid operator's service as a table.

Every dataset and UTC day is a partition of its own, read by one request.  A
filter on ``dataset`` or ``ts`` decides which of them are requested at all.
"""

from __future__ import annotations

import datetime as dt
import json
from collections.abc import Iterator, Sequence
from urllib.parse import quote_plus

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import (
    DataSource,
    DataSourceReader,
    EqualTo,
    Filter,
    GreaterThan,
    GreaterThanOrEqual,
    In,
    InputPartition,
    LessThan,
    LessThanOrEqual,
)

from wattlake.operators.columns import time_range_filter
from wattlake.plans.fetch import GRID_API_BASE, GRID_DATASETS
from wattlake.session import use_utc
from wattlake.sources.http import Fetcher, http_get

SCHEMA = "dataset string, ts timestamp, landed_at timestamp, body string"
_PUSHDOWN = "spark.sql.python.filterPushdown.enabled"


class DatasetDay(InputPartition):
    """The records of one dataset on one UTC day."""

    def __init__(self, dataset_id: str, dataset: str, day: dt.date):
        self.dataset_id, self.dataset, self.day = dataset_id, dataset, day

    def url(self, base: str) -> str:
        where = f"datetime >= '{self.day}' AND datetime < '{self.day + dt.timedelta(days=1)}'"
        return f"{base}/{self.dataset_id}/exports/json?limit=-1&where={quote_plus(where)}"


def utc_day(instant: dt.datetime) -> dt.date:
    return instant.astimezone(dt.timezone.utc).date()


def _instant(text: str | None) -> dt.datetime | None:
    """A time with its offset applied, without one in UTC; None if it can't be read."""
    try:
        found = dt.datetime.fromisoformat(text)
    except (TypeError, ValueError):
        return None
    return found.replace(tzinfo=dt.timezone.utc) if found.tzinfo is None else found.astimezone(dt.timezone.utc)


def deliveries(content: bytes, dataset: str, now: dt.datetime) -> Iterator[tuple]:
    """The rows of a response: a list of records, or one under ``results``.

    A service that keeps deliveries wraps each record, as text, beside the time
    it landed; other records count as landed now.  A record without a readable
    time has no row.
    """
    found = json.loads(content)
    for item in found if isinstance(found, list) else found["results"]:
        wrapped = isinstance(item.get("record"), str)
        body = item["record"] if wrapped else json.dumps(item, ensure_ascii=False)
        landed = _instant(item.get("landed_at")) if wrapped else now
        try:
            record = json.loads(body)
        except ValueError:
            continue
        ts = _instant(record.get("datetime")) if isinstance(record, dict) else None
        if ts:
            yield dataset, ts, landed, body


class GridServiceReader(DataSourceReader):
    """Requests the datasets and days that the filters leave."""

    def __init__(self, fetcher: Fetcher, base: str, first: dt.date, last: dt.date):
        self.fetcher, self.base, self.first, self.last = fetcher, base, first, last
        self.datasets = set(GRID_DATASETS.values())

    def pushFilters(self, filters: list[Filter]) -> Iterator[Filter]:
        for one in filters:
            match one:
                case EqualTo(("dataset",), value):
                    self.datasets &= {value}
                case In(("dataset",), values):
                    self.datasets &= set(values)
                case EqualTo(("ts",), value):
                    self.first, self.last = max(self.first, utc_day(value)), min(self.last, utc_day(value))
                case GreaterThan(("ts",), value) | GreaterThanOrEqual(("ts",), value):
                    self.first = max(self.first, utc_day(value))
                case LessThan(("ts",), value) | LessThanOrEqual(("ts",), value):
                    self.last = min(self.last, utc_day(value))
            # a day holds more than the wanted instants, so Spark applies every filter to the rows as well
            yield one

    def partitions(self) -> Sequence[InputPartition]:
        days = [self.first + dt.timedelta(days=k) for k in range((self.last - self.first).days + 1)]
        return [DatasetDay(i, name, day) for i, name in GRID_DATASETS.items() if name in self.datasets for day in days]

    def read(self, partition: DatasetDay | None) -> Iterator[tuple]:
        if partition is None:  # Spark's only partition where there is nothing to request
            return
        url = partition.url(self.base)
        status, content = self.fetcher(url)
        if status != 200:
            raise OSError(f"grid request failed: {status} {url}")
        yield from deliveries(content, partition.dataset, dt.datetime.now(dt.timezone.utc))


def grid_service_source(fetcher: Fetcher = http_get, base: str = GRID_API_BASE) -> type[DataSource]:
    """The data source ``grid_service``, whose requests ``fetcher`` answers.

    Options ``first_day`` and ``last_day`` (both inclusive) bound what a read
    without a filter on time requests.
    """

    class GridService(DataSource):
        @classmethod
        def name(cls) -> str:
            return "grid_service"

        def schema(self) -> str:
            return SCHEMA

        def reader(self, schema) -> DataSourceReader:
            first, last = (dt.date.fromisoformat(self.options[name]) for name in ("first_day", "last_day"))
            return GridServiceReader(fetcher, base, first, last)

    return GridService


def grid_service_table(spark: SparkSession, start: dt.datetime, end: dt.datetime, fetcher: Fetcher = http_get,
                       base: str = GRID_API_BASE) -> DataFrame:
    """Every delivery with ``start <= ts <= end``, requested when the table is read.

    Filters on ``ts`` and ``dataset`` narrow the requests further.  A request
    that fails fails the read; see ``land_datasets``.
    """
    use_utc(spark).conf.set(_PUSHDOWN, "true")
    spark.dataSource.register(grid_service_source(fetcher, base))
    days = {name: str(utc_day(bound)) for name, bound in (("first_day", start), ("last_day", end))}
    return time_range_filter(spark.read.format("grid_service").options(**days).load(), "ts", start, end)


def land_datasets(table: DataFrame, root: str) -> tuple[DataFrame, dict[str, str]]:
    """Write each dataset of the service under ``root``, apart from the others.

    Returns the rows that landed and, for each dataset that could not be read
    whole, the reason.  Such a dataset has no rows; the others keep theirs.
    """
    spark, landed, failed = table.sparkSession, [], {}
    for dataset in GRID_DATASETS.values():
        path = f"{root.rstrip('/')}/{dataset}"
        try:
            table.where(F.col("dataset") == dataset).write.parquet(path)
            landed.append(path)
        except Exception as failure:  # kept to this dataset
            failed[dataset] = f"{type(failure).__name__}: {failure}"[:500]
    return (spark.read.schema(SCHEMA).parquet(*landed) if landed else spark.createDataFrame([], SCHEMA)), failed
