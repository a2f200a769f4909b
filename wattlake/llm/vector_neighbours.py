"""Near-duplicate vectors found through a pivot-permutation index.

A vector is described by its nearest reference points (pivots), in order of
nearness.  Each pivot has a list of the vectors that name it.  Vectors that
share enough pivots are compared exactly, in blocks of bounded size, so a long
list is spread over many tasks.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattlake.llm.components import connected_components
from wattlake.llm.tasks import saved, slices

LEAST_COSINE = 0.93
# How many nearest pivots describe a vector, and how many of them two vectors
# must share to be compared.
NEAREST = 6
SHARED = 2
# Vectors of one pivot list that a task compares with each other at once.
BLOCK_ROWS = 1024
LEAST_PIVOTS = 64
# No two pivots are closer than this, or the members of a large group of near
# copies would each name other pivots out of many that lie equally near.
PIVOT_COSINE = 0.8
# Vectors looked at for each pivot wanted.
CANDIDATES = 4


def _unit(values: list | None) -> np.ndarray | None:
    """The vector at length 1; None where it has no direction."""
    if not values or any(v is None for v in values):
        return None
    vector = np.array(values, np.float64)
    if not np.isfinite(vector).all() or not (top := np.abs(vector).max()):
        return None
    vector /= top
    return vector / np.linalg.norm(vector)


def spread_out(units: np.ndarray, count: int, closest: float = PIVOT_COSINE) -> np.ndarray:
    """The first ``count`` rows that are not close to a row taken before."""
    taken, size = np.empty((min(count, len(units)), units.shape[1])), 0
    for start in range(0, len(units), 1024):
        part = units[start:start + 1024]
        free = (part @ taken[:size].T < closest).all(axis=1)
        for k in range(len(part)):
            if free[k] and size < len(taken):
                taken[size], size = part[k], size + 1
                free &= part @ part[k] < closest
    return taken[:size]


def _described(pivots: dict[int, np.ndarray], nearest: int):
    """Rows ``(id, label, unit, near)``; ``near`` names the nearest pivots in order."""

    def run(batches):
        for batch in slices(batches, 4096):
            units = [_unit(v) for v in batch.column("vector").to_pylist()]
            near: list = [None] * len(units)
            for width in {len(u) for u in units if u is not None}:
                rows = [k for k, u in enumerate(units) if u is not None and len(u) == width]
                closeness = np.stack([units[k] for k in rows]) @ pivots[width].T
                best = np.argsort(-closeness, axis=1, kind="stable")[:, :nearest]
                for k, names in zip(rows, best.tolist()):
                    near[k] = names
            kept = [k for k, names in enumerate(near) if names]
            yield pa.RecordBatch.from_arrays(
                [batch.column("id").take(pa.array(kept, pa.int64())), batch.column("label").take(pa.array(kept, pa.int64())),
                 pa.array([units[k].tobytes() for k in kept], pa.binary()), pa.array([near[k] for k in kept], pa.list_(pa.int32()))],
                ["id", "label", "unit", "near"],
            )

    return run


def _linked(least: float, shared: int):
    """Links within one block pair, as counts per vector and a spanning set of edges."""

    def compare(key, frame):
        pivot, left, right = key[1], key[3], key[4]
        frame = frame.sort_values(["block", "row"])
        names = frame["row"].to_numpy()
        units = np.frombuffer(b"".join(frame["unit"]), np.float64).reshape(len(frame), -1)
        near = np.stack(frame["near"].to_list())
        own = frame["block"].to_numpy()
        first, second = np.flatnonzero(own == left), np.flatnonzero(own == right)
        pairs = []
        for start in range(0, len(first), 256):
            part = first[start:start + 256]
            close = units[part] @ units[second].T >= least
            a, b = np.nonzero(close)
            a, b = part[a], second[b]
            if left == right:
                a, b = a[a < b], b[a < b]
            both = near[a][:, :, None] == near[b][:, None, :]
            common = both.any(axis=2)
            # a pair that shares several pivots is counted in the list of the smallest
            lowest = np.where(common, near[a], np.iinfo(np.int32).max).min(axis=1, initial=np.iinfo(np.int32).max)
            kept = (common.sum(axis=1) >= min(shared, near.shape[1])) & (lowest == pivot)
            pairs.append(np.column_stack((a[kept], b[kept])))
        pairs = np.vstack(pairs) if pairs else np.empty((0, 2), int)
        links = np.bincount(pairs.ravel(), minlength=len(names))
        root = np.arange(len(names))
        while True:  # the smallest member that links within the block reach
            low = np.minimum(root[pairs[:, 0]], root[pairs[:, 1]])
            after = root.copy()
            np.minimum.at(after, pairs[:, 0], low)
            np.minimum.at(after, pairs[:, 1], low)
            after = after[after]
            if (after == root).all():
                break
            root = after
        touched = np.flatnonzero(links)
        return pd.DataFrame({"a": names[touched], "b": names[root[touched]], "links": links[touched]})

    return compare


def similar_vectors(
    vectors: DataFrame,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    label_column: str = "label",
    least: float = LEAST_COSINE,
    nearest: int = NEAREST,
    shared: int = SHARED,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """One row per vector: how many others it links to and its linked group.

    Vectors link when their labels are equal and their cosine, in double
    precision, is at least ``least``.  ``component_id`` is the smallest id
    that links reach; ``kept`` marks the vector of that id.  Vectors that are
    null, empty, zero or hold null or non-finite values, and those with a null
    label, link with nothing.  Repeated rows with one id count as one vector
    when they are equal; otherwise each stands in the result with the links of
    its id.  A null id links with nothing.
    """
    source = vectors.select(
        F.col(id_column).alias("id"), F.col(label_column).alias("label"), F.col(vector_column).alias("vector")
    )
    usable = source.dropna().dropDuplicates(["id"])
    # the number of pivots grows with the root of the number of vectors, so lists grow no faster
    count = max(LEAST_PIVOTS, math.isqrt(source.count()))
    pivots: dict[int, np.ndarray] = {}
    for (width,) in usable.select(F.size("vector")).distinct().collect():
        chosen = usable.where(F.size("vector") == width).orderBy(F.xxhash64("id"), "id").select("vector").limit(CANDIDATES * count)
        units = [u for row in chosen.collect() if (u := _unit(row.vector)) is not None]
        pivots[width] = spread_out(np.stack(units), count) if units else np.eye(1, max(width, 1))
    described = saved(usable.mapInArrow(
        _described(pivots, nearest), "id bigint, label int, unit binary, near array<int>"
    ))
    entries = described.select(
        "label", F.explode("near").alias("pivot"), F.length("unit").alias("width"), F.col("id").alias("row"), "unit", "near"
    )
    lists = entries.groupBy("label", "pivot", "width").agg(F.ceil(F.count("*") / block_rows).cast("int").alias("blocks"))
    placed = entries.join(lists, ["label", "pivot", "width"]).withColumn(
        "block", F.pmod(F.xxhash64("row"), F.col("blocks")).cast("int")
    )
    # each block meets every block of its list once, itself included
    placed = placed.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    placed = placed.withColumns({"left": F.least("block", "other"), "right": F.greatest("block", "other")})
    found = saved(
        placed.groupBy("label", "pivot", "width", "left", "right")
        .applyInPandas(_linked(least, shared), "a bigint, b bigint, links bigint")
    )
    links = found.groupBy(F.col("a").alias("id")).agg(F.sum("links").alias("n_links"))
    groups = connected_components(found.select("a", "b")).toDF("id", "component_id")
    result = source.select("id").join(links, "id", "left").join(groups, "id", "left")
    component = F.coalesce("component_id", "id")
    return result.select(
        F.col("id").alias(id_column), F.coalesce("n_links", F.lit(0)).cast("bigint").alias("n_links"),
        component.alias("component_id"), F.coalesce(component == F.col("id"), F.lit(True)).alias("kept"),
    )
