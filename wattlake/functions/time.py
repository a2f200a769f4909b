"""Time parsing and calendar parts, all in UTC."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from wattlake.functions._col import as_col


def parse_instant(c: Column | str) -> Column:
    """Text to an instant: an offset (``+00``, ``+01:00``, ``Z``) is applied,
    text without one is read as UTC; unreadable text gives null.

    Relies on a UTC session (see ``wattlake.session.use_utc``).  Columns that
    are already timestamps pass through unchanged.
    """
    return as_col(c).try_cast("timestamp")


def hour_start(c: Column | str) -> Column:
    """The instant truncated to its UTC hour."""
    return F.date_trunc("hour", as_col(c))


def utc_date(c: Column | str) -> Column:
    """The UTC calendar date of an instant."""
    return F.to_date(as_col(c))


def month_start(c: Column | str) -> Column:
    """The first day of the UTC calendar month of an instant or date."""
    return F.trunc(as_col(c), "month")


def is_weekend(c: Column | str) -> Column:
    """Saturday or Sunday of the UTC date (``dayofweek``: 1 is Sunday)."""
    return F.dayofweek(as_col(c)).isin(1, 7)


def day_type(c: Column | str) -> Column:
    """``weekend`` for Saturday and Sunday, else ``weekday``."""
    return F.when(is_weekend(c), F.lit("weekend")).otherwise(F.lit("weekday"))
