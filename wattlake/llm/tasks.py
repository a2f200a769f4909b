"""Small helpers for operations that process Arrow batches inside tasks."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from wattlake.session import checkpoint_root

BATCH_ROWS = 512
# A list of keys up to this many rows is broadcast to the tasks that look it up.
BROADCAST_KEYS = 1_000_000
# The most bits of a key filter (32 MB), and how many Spark's bitmap functions put in one bitmap.
FILTER_BITS = 1 << 28
_BITMAP_BITS = 1 << 15
_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def saved(df: DataFrame) -> DataFrame:
    """``df`` written to the shared checkpoint folder, so that neither a lost
    executor nor a later action repeats the work before it.

    Nothing reads the shuffle files of that work again, so Spark is told to
    remove them at once instead of when the driver next collects garbage.
    """
    spark = df.sparkSession
    checkpoint_root(spark)
    before = spark.conf.get(_SHUFFLE_CLEANUP)
    spark.conf.set(_SHUFFLE_CLEANUP, "true")
    try:
        # the setting holds for frames made while it is on
        return df.select("*").checkpoint()
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP, before)


def lookup_keys(keys: DataFrame) -> DataFrame:
    """A list of bigint keys, counted and then marked for broadcast if it is
    short; a longer one is left to a shuffle join."""
    keys = saved(keys)
    return F.broadcast(keys) if keys.count() <= BROADCAST_KEYS else keys


class KeyFilter:
    """Tells in any task which bigint keys cannot be in a list, however long it is.

    Each key of the list sets one bit.  Most keys outside the list find theirs
    unset and need not be shuffled; the few others are left to an exact join.
    The keys must be hashes, as their lowest bits choose the bit.
    """

    def __init__(self, keys: DataFrame):
        (name,) = keys.columns
        self.bits = min(FILTER_BITS, max(_BITMAP_BITS, 1 << (16 * keys.count()).bit_length()))
        bit = F.col(name).bitwiseAND(self.bits - 1)
        # bucket numbers count from 1, and bit 0 belongs to bucket 0 unless moved
        bit = bit + 1
        maps = keys.groupBy(F.bitmap_bucket_number(bit).alias("bucket")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(bit)).alias("bitmap"))
        whole = np.zeros((self.bits // _BITMAP_BITS, _BITMAP_BITS // 8), np.uint8)
        for row in maps.collect():
            whole[row.bucket - 1] = np.frombuffer(row.bitmap, np.uint8)
        self.bitmap = keys.sparkSession.sparkContext.broadcast(whole.ravel())

    def may_hold(self, keys: np.ndarray) -> np.ndarray:
        """Whether each key may be in the list; never false for one that is."""
        bit = keys & (self.bits - 1)
        return (self.bitmap.value[bit >> 3] >> (bit & 7).astype(np.uint8)) & 1 > 0


def slices(batches: Iterable[pa.RecordBatch], rows: int = BATCH_ROWS) -> Iterator[pa.RecordBatch]:
    """The batches in pieces of few rows, so long texts are not all held twice."""
    for batch in batches:
        for start in range(0, batch.num_rows, rows):
            yield batch.slice(start, rows)


def per_text(compute: Callable[[str | None], tuple], fields: list[tuple[str, pa.DataType]], text: str = "text"):
    """A batch function that replaces column ``text`` by the columns computed from it."""

    def run(batches):
        for batch in slices(batches):
            at = batch.schema.get_field_index(text)
            found = [compute(value.as_py()) for value in batch.column(at)]
            kept = [i for i in range(batch.num_columns) if i != at]
            columns = [batch.column(i) for i in kept]
            columns += [pa.array([row[k] for row in found], kind) for k, (_, kind) in enumerate(fields)]
            yield pa.RecordBatch.from_arrays(columns, [batch.schema.names[i] for i in kept] + [n for n, _ in fields])

    return run


def extended(df: DataFrame, fields: str) -> StructType:
    """The schema of ``df`` with more fields, given as DDL, at its end."""
    return StructType(df.schema.fields + StructType.fromDDL(fields).fields)


def signed(values: np.ndarray) -> np.ndarray:
    """Unsigned 64-bit hashes as the signed values that Spark's bigint holds."""
    return values.view(np.int64)
