"""Resampling, hour-aligned joins, deduplication and calendar steps."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattlake.functions.time import hour_start
from wattlake.operators.columns import q


def latest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """One row per key: the row with the greatest ``order`` tuple.

    A hash aggregate with ``max_by``: partial aggregation runs before the
    shuffle, so a key holding a large share of the rows costs one row per
    map task, not one sorted group.
    """
    payload = [c for c in df.columns if c not in keys]
    agg = df.groupBy(*[q(k) for k in keys]).agg(
        F.max_by(F.struct(*[F.col(q(c)) for c in payload]), F.struct(*[F.col(q(c)) for c in order])).alias("_best")
    )
    return agg.select(*[F.col(q(k)) for k in keys], *[F.col("_best")[c].alias(c) for c in payload])


def first_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """One row per key: the row with the smallest ``order`` tuple (file order)."""
    payload = [c for c in df.columns if c not in keys]
    agg = df.groupBy(*[q(k) for k in keys]).agg(
        F.min_by(F.struct(*[F.col(q(c)) for c in payload]), F.struct(*[F.col(q(c)) for c in order])).alias("_first")
    )
    return agg.select(*[F.col(q(k)) for k in keys], *[F.col("_first")[c].alias(c) for c in payload])


def resample_mean(df: DataFrame, time_col: str, value_col: str, out_time: str, out_value: str, unit: str = "hour") -> DataFrame:
    """Mean of the non-null readings per truncated interval; an interval with
    no reading has no row."""
    return (
        df.where(F.col(q(value_col)).isNotNull())
        .groupBy(F.date_trunc(unit, F.col(q(time_col))).alias(out_time))
        .agg(F.avg(q(value_col)).alias(out_value))
    )


def hour_aligned_join(left: DataFrame, right: DataFrame, left_hour: str, right_time: str, how: str = "inner") -> DataFrame:
    """Equi-join of an hourly table with rows whose time truncates to that hour.

    Neither side is deduplicated, so repeated hours multiply.  The join key is
    a plain hour value; AQE picks a broadcast or sort-merge strategy from the
    measured sizes.
    """
    r = right.withColumn("_join_hour", hour_start(F.col(q(right_time))))
    return left.join(r, F.col(q(left_hour)) == F.col("_join_hour"), how).drop("_join_hour")


def calendar_expand(df: DataFrame, day_col: str, offsets: int, out_col: str = "target_day") -> DataFrame:
    """Repeat each dated row for the ``offsets`` following days (0 included).

    Turns a trailing calendar window into an equi-grouping: grouping on the
    target day then gives each day the rows of its window, with partial
    aggregation and no global ordering.
    """
    return df.withColumn("_offset", F.explode(F.sequence(F.lit(0), F.lit(offsets - 1)))).withColumn(
        out_col, F.date_add(F.col(q(day_col)), F.col("_offset"))
    ).drop("_offset")


def _index(col: Column, unit: str) -> Column:
    """An integer position for dates (days) or instants (hours)."""
    if unit == "day":
        return F.datediff(col, F.lit("1970-01-01").cast("date")).cast("long")
    if unit == "hour":
        return F.floor(F.unix_seconds(col) / 3600).cast("long")
    raise ValueError(unit)


def _from_index(idx: Column, unit: str) -> Column:
    if unit == "day":
        return F.date_add(F.lit("1970-01-01").cast("date"), idx.cast("int"))
    return F.timestamp_seconds(idx * 3600)


def consecutive_runs(
    df: DataFrame, time_col: str, unit: str = "day", keys: Sequence[str] = (), chunk: int = 4096
) -> DataFrame:
    """Maximal runs of consecutive dates or hours present in ``df``.

    Returns ``keys``, ``run_start``, ``run_end`` and ``steps``.  The series is
    cut into chunks of ``chunk`` steps and runs are found inside each chunk in
    parallel.  A run touching neither border of its chunk is final; only the
    runs touching a border (at most two per chunk) are stitched across
    chunks, so no task orders more than those endpoints.
    """
    from pyspark.sql import Window

    k = [q(c) for c in keys]
    idx = df.select(*[F.col(c) for c in k], _index(F.col(q(time_col)), unit).alias("_i")).where(F.col("_i").isNotNull()).distinct()
    idx = idx.withColumn("_chunk", F.floor(F.col("_i") / chunk))
    w = Window.partitionBy(*k, "_chunk").orderBy("_i")
    local = (
        idx.withColumn("_grp", F.col("_i") - F.row_number().over(w))
        .groupBy(*k, "_chunk", "_grp")
        .agg(F.min("_i").alias("_s"), F.max("_i").alias("_e"))
    )
    first, last = F.col("_chunk") * chunk, F.col("_chunk") * chunk + (chunk - 1)
    border = (F.col("_s") == first) | (F.col("_e") == last)
    inner = local.where(~border).select(*k, "_s", "_e")
    w2 = Window.partitionBy(*k).orderBy("_s")
    edge = local.where(border).withColumn(
        "_new", F.when(F.lag("_e").over(w2) == F.col("_s") - 1, F.lit(0)).otherwise(F.lit(1))
    ).withColumn("_run", F.sum("_new").over(w2.rowsBetween(Window.unboundedPreceding, 0)))
    stitched = edge.groupBy(*k, "_run").agg(F.min("_s").alias("_s"), F.max("_e").alias("_e")).select(*k, "_s", "_e")
    runs = inner.unionByName(stitched)
    return runs.select(
        *[F.col(c) for c in k],
        _from_index(F.col("_s"), unit).alias("run_start"),
        _from_index(F.col("_e"), unit).alias("run_end"),
        (F.col("_e") - F.col("_s") + 1).alias("steps"),
    )


def gaps_between_runs(runs: DataFrame, unit: str = "hour", keys: Sequence[str] = (), chunk: int = 4096) -> DataFrame:
    """The missing stretches between consecutive runs of the same key.

    Returns ``keys``, ``gap_start``, ``gap_end`` and ``steps``.  The next run
    of each run is found inside chunks of ``chunk`` steps in parallel; for
    the last run of a chunk it is the first run of the next chunk holding
    runs, taken from one summary row per chunk.
    """
    from pyspark.sql import Window

    k = [q(c) for c in keys]
    r = runs.select(*[F.col(c) for c in k], _index(F.col("run_start"), unit).alias("_s"), _index(F.col("run_end"), unit).alias("_e"))
    r = r.withColumn("_chunk", F.floor(F.col("_s") / chunk))
    local = r.withColumn("_next", F.lead("_s").over(Window.partitionBy(*k, "_chunk").orderBy("_s")))
    summary = r.groupBy(*k, "_chunk").agg(F.min("_s").alias("_first"))
    summary = summary.withColumn("_following", F.lead("_first").over(Window.partitionBy(*k).orderBy("_chunk")))
    joined = local.join(summary.select(*k, "_chunk", "_following"), [*keys, "_chunk"], "left")
    g = joined.withColumn("_next", F.coalesce("_next", "_following")).where(F.col("_next").isNotNull())
    return g.select(
        *[F.col(c) for c in k],
        _from_index(F.col("_e") + 1, unit).alias("gap_start"),
        _from_index(F.col("_next") - 1, unit).alias("gap_end"),
        (F.col("_next") - F.col("_e") - 1).alias("steps"),
    )
