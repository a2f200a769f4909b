"""Windows of the stored history of municipal production."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from wattlake.plans.catalog import input_store
from wattlake.plans.municipal import municipal_production
from wattlake.session import use_utc
from wattlake.sources.history import latest_time, read_window, store_history
from wattlake.sources.store import TableStore

TABLE = "municipal_history"
# What a dashboard shows where no window is asked for.
WINDOW = dt.timedelta(days=90)


def read_municipal_window(store: TableStore, start: dt.datetime | None = None, end: dt.datetime | None = None) -> DataFrame:
    """The stored readings with ``start <= ts <= end``.

    ``end`` is by default the latest time in the history and ``start`` 90 days
    before ``end``.
    """
    end = end or latest_time(store, TABLE, "ts")
    if end is None:  # no reading has a time
        return read_window(store, TABLE, "ts")
    return read_window(store, TABLE, "ts", start or end - WINDOW, end)


def municipal_history_window(
    spark: SparkSession, data_dir: str, start: dt.datetime | None = None, end: dt.datetime | None = None
) -> DataFrame:
    """Stores the whole municipal production by month and reads a window of it."""
    use_utc(spark)
    store = input_store(spark, data_dir, "history")
    store_history(store, TABLE, municipal_production(spark, data_dir), "ts")
    return read_municipal_window(store, start, end)
