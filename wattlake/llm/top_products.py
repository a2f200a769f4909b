"""Exact search for the vectors of the greatest inner product with a query.

Fagin's threshold algorithm: the candidates of a block are sorted once per
dimension.  A query reads these lists from the end that adds most to its
score, and scores every candidate when it first appears.  A candidate not yet
seen can score no more than the values last read would give together; once
that bound is below the k-th best score, the search is over.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wattlake.llm.tasks import saved

# Candidates whose lists one task sorts, and queries that it answers from them.
BLOCK_ROWS = 8192
BLOCK_QUERIES = 8192
# Entries read from every list at first; each further step reads as many as all before.
FIRST_READ = 64
# Sums of whole numbers below this are exact in floating point, which multiplies faster.
_EXACT = 2**53


def _matrix(column: pa.ChunkedArray) -> np.ndarray:
    return column.combine_chunks().flatten().to_numpy().reshape(len(column), -1)


class _Lists:
    """The candidates of a block, with one sorted list per dimension."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        order = np.argsort(ids, kind="stable")  # so that a smaller place means a smaller id
        self.ids, self.vectors = ids[order], vectors[order]
        self.rows = np.argsort(self.vectors, axis=0, kind="stable").T.astype(np.int32)
        self.values = np.take_along_axis(self.vectors.T, self.rows, axis=1)

    def best(self, own: int, query: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Places and scores of the k best candidates but ``own``; ties go to the smaller id."""
        size = len(self.ids)
        rising = query < 0
        seen = np.zeros(size, bool)
        seen[np.searchsorted(self.ids, own, "left"):np.searchsorted(self.ids, own, "right")] = True
        places, scores = np.empty(0, int), np.empty(0, self.vectors.dtype)
        begin, end = 0, min(FIRST_READ, size)
        while True:
            fresh = np.zeros(size, bool)
            fresh[self.rows[rising, begin:end]] = True
            fresh[self.rows[~rising, size - end:size - begin]] = True
            fresh = np.flatnonzero(fresh & ~seen)
            seen[fresh] = True
            places = np.concatenate((places, fresh))
            scores = np.concatenate((scores, self.vectors[fresh] @ query))
            order = np.lexsort((places, -scores))[:k]
            places, scores = places[order], scores[order]
            bound = query @ np.where(rising, self.values[:, end - 1], self.values[:, size - end])
            if end == size or (len(scores) == k and bound < scores[-1]):
                return places, scores
            begin, end = end, min(2 * end, size)


def _answers(k: int):
    def search(candidates: pa.Table, queries: pa.Table) -> pa.Table:
        found = [np.empty((0, 3), np.int64)]
        if len(candidates) and len(queries):
            vectors, wanted = _matrix(candidates.column("vector")), _matrix(queries.column("vector"))
            if float(np.abs(vectors).max(initial=0)) * float(np.abs(wanted).max(initial=0)) * vectors.shape[1] < _EXACT:
                vectors, wanted = vectors.astype(np.float64), wanted.astype(np.float64)
            lists = _Lists(candidates.column("id").to_numpy(), vectors)
            for own, query in zip(queries.column("id").to_pylist(), wanted):
                places, scores = lists.best(own, query, k)
                found.append(np.column_stack((np.full(len(places), own), lists.ids[places], scores.astype(np.int64))))
        return pa.table(dict(zip(("query_id", "vec_id", "score"), np.vstack(found).T)))

    return search


def _whole(vectors: DataFrame, id_column: str, vector_column: str, scale: int) -> DataFrame:
    """``(id, vector)`` in whole numbers, without the vectors that take no part."""
    lost = F.exists("vector", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    source = vectors.select(F.col(id_column).cast("bigint").alias("id"), F.col(vector_column).cast("array<double>").alias("vector"))
    whole = source.where(F.col("id").isNotNull() & (F.size("vector") > 0) & ~lost)
    return whole.select("id", F.transform("vector", lambda x: F.floor(x * scale)).alias("vector")).groupBy("id").agg(F.min("vector").alias("vector"))


def top_products(vectors: DataFrame, queries: DataFrame, k: int = 5, scale: int = 256, id_column: str = "vec_id",
                 vector_column: str = "embedding", block_rows: int = BLOCK_ROWS) -> DataFrame:
    """The ``k`` rows of ``vectors`` that score highest for each row of ``queries``.

    Each component x counts as the whole number floor(scale * x), and the score
    is the inner product.  Returns ``query_id``, ``rank`` from 1, ``vec_id`` and
    ``score``; equal scores rank by the smaller id, and a row never answers a
    query of its own id.  Vectors that are null, empty or hold null or
    non-finite components take no part, nor do rows with a null id.  Rows that
    share an id count as one, the smallest of their vectors.  Only vectors of
    equal length are compared.  Scores must fit a bigint.
    """
    candidates = saved(_whole(vectors, id_column, vector_column, scale))
    wanted = saved(_whole(queries, id_column, vector_column, scale))
    shares, parts = 1 + candidates.count() // block_rows, 1 + wanted.count() // BLOCK_QUERIES
    place = lambda count: F.pmod(F.xxhash64("id"), F.lit(count)).cast("int")
    every = lambda count: F.explode(F.sequence(F.lit(0), F.lit(count - 1)))
    # every block of candidates meets every block of queries once
    left = candidates.select("id", "vector", F.size("vector").alias("width"), place(shares).alias("block"), every(parts).alias("part"))
    right = wanted.select("id", "vector", F.size("vector").alias("width"), every(shares).alias("block"), place(parts).alias("part"))
    keys = ["width", "block", "part"]
    found = left.groupBy(*keys).cogroup(right.groupBy(*keys)).applyInArrow(_answers(k), "query_id bigint, vec_id bigint, score bigint")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score")
