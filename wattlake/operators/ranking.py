"""Sorting and top-k."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wattlake.operators.columns import q


def top_n_per_group(df: DataFrame, groups: Sequence[str], order: Sequence[Column], n: int, rank_col: str = "rank") -> DataFrame:
    """The first ``n`` rows of each group by ``order``, numbered from 1.

    ``row_number() <= n`` lets Spark insert a group limit before the shuffle,
    so each map task forwards at most ``n`` rows per group.
    """
    w = Window.partitionBy(*[q(g) for g in groups]).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w)).where(F.col(rank_col) <= n)


def latest_n(df: DataFrame, order: Column, n: int) -> DataFrame:
    """The ``n`` greatest rows by ``order``, planned as a top-k."""
    return df.orderBy(order).limit(n)
