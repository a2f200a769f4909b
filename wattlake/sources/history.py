"""Long tables stored by the month of their time, so that a window opens only its months."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattlake.operators.columns import qcol, time_range_filter
from wattlake.sources.store import TableStore

# The folder level of each stored month; readers don't see it as a column.
MONTH = "stored_month"


def store_history(store: TableStore, name: str, rows: DataFrame, time_column: str) -> None:
    """Replace a table by these rows, laid out by month.

    Rows without a time have a folder of their own.  Months are dealt out by
    size: small ones share a task and a large one is split over several.
    """
    if MONTH in rows.columns:
        raise ValueError(f"column {MONTH} is taken by the layout")
    dated = rows.withColumn(MONTH, F.trunc(qcol(time_column), "month"))
    store.replace(name, dated.hint("rebalance", F.col(MONTH)), partition_by=[MONTH])


def stored_months(store: TableStore, name: str) -> list[dt.date]:
    """The months that a table holds, from its catalog entry alone."""
    parts = store.spark.sql(f"SHOW PARTITIONS {store.qualified(name)}").collect()
    texts = [row.partition.partition("=")[2] for row in parts]
    return sorted(dt.date.fromisoformat(text) for text in texts if text[:1].isdigit())


def latest_time(store: TableStore, name: str, time_column: str) -> dt.datetime | None:
    """The greatest time in the table; reads its last month only."""
    months = stored_months(store, name)
    if not months:
        return None
    return store.read(name).where(F.col(MONTH) == F.lit(months[-1])).agg(F.max(qcol(time_column))).first()[0]


def read_window(store: TableStore, name: str, time_column: str, start=None, end=None) -> DataFrame:
    """Rows with ``start <= time <= end``, in their own columns; an open side has no bound.

    Rows without a time lie in no window.
    """
    rows = store.read(name).where(F.col(MONTH).isNotNull())
    month = lambda bound: F.trunc(F.lit(bound).cast("timestamp"), "month")
    if start is not None:
        rows = rows.where(F.col(MONTH) >= month(start))
    if end is not None:
        rows = rows.where(F.col(MONTH) <= month(end))
    return time_range_filter(rows, time_column, start, end).drop(MONTH)
