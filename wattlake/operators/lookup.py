"""Dimension lookups with a checked broadcast."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattlake.operators.columns import q

# A dimension is broadcast only when the optimizer's size estimate for it is
# at most this many bytes.
BROADCAST_BYTE_LIMIT = 64 * 1024 * 1024


def estimated_bytes(df: DataFrame) -> int:
    """Catalyst's size estimate of ``df``, from file sizes and the plan.

    For scans, projections, filters and aggregates of a file the estimate is
    an upper bound on the data, and computing it runs no job.
    """
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def checked_broadcast(df: DataFrame, max_bytes: int = BROADCAST_BYTE_LIMIT) -> DataFrame:
    """Mark ``df`` for broadcast only when its size estimate is small.

    A larger (or unknown) estimate leaves it unmarked, so the join falls back
    to a shuffle join, which AQE may still turn into a broadcast once it has
    measured the shuffled size.
    """
    if estimated_bytes(df) <= max_bytes:
        return F.broadcast(df)
    return df


def lookup_with_fallback(
    df: DataFrame, dim: DataFrame, key: str, name_col: str, out_col: str, max_bytes: int = BROADCAST_BYTE_LIMIT
) -> DataFrame:
    """Left join to a code -> name dimension; an unmatched code is labelled with
    the code as text, a null code keeps a null label."""
    d = dim.select(F.col(q(key)).alias("_dim_key"), F.col(q(name_col)).alias("_dim_name"))
    joined = df.join(checked_broadcast(d, max_bytes), F.col(q(key)) == F.col("_dim_key"), "left")
    return joined.withColumn(out_col, F.coalesce(F.col("_dim_name"), F.col(q(key)).cast("string"))).drop(
        "_dim_key", "_dim_name"
    )
