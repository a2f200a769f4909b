"""Wide-to-long reshaping, flattening and array zipping."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wattlake.operators.columns import q


def flatten_struct_fields(schema: T.StructType, prefix: str = "", path: str = "") -> list[tuple[str, str]]:
    """(column path, flattened name) for every leaf of nested structs.

    Names join parents and children with ``_``; lists are left whole.
    """
    out: list[tuple[str, str]] = []
    for f in schema.fields:
        name = f"{prefix}_{f.name}" if prefix else f.name
        ref = f"{path}.{q(f.name)}" if path else q(f.name)
        if isinstance(f.dataType, T.StructType):
            out.extend(flatten_struct_fields(f.dataType, name, ref))
        else:
            out.append((ref, name))
    return out


def flatten(df: DataFrame) -> DataFrame:
    """Flatten nested struct columns at any depth into ``parent_child`` columns."""
    return df.select([F.col(ref).alias(name) for ref, name in flatten_struct_fields(df.schema)])


def union_by_name(frames: Sequence[DataFrame]) -> DataFrame:
    """Append frames aligning columns by name; missing columns become null."""
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), frames)


def zip_arrays_to_rows(
    df: DataFrame, arrays: Mapping[str, str], keep: Sequence[str], position: str | None = None
) -> DataFrame:
    """One row per index of parallel arrays.

    ``arrays`` maps output names to array columns.  Rows whose arrays differ in
    length must be removed beforehand (``arrays_zip`` pads them with nulls).
    """
    names = list(arrays)
    zipped = F.arrays_zip(*[F.col(c).alias(n) for n, c in arrays.items()])
    exploded = df.select(*[F.col(q(k)) for k in keep], F.posexplode(zipped).alias("_pos", "_z"))
    cols = [F.col(q(k)) for k in keep]
    if position:
        cols.append(F.col("_pos").alias(position))
    cols += [F.col("_z")[n].alias(n) for n in names]
    return exploded.select(cols)


def equal_lengths(cols: Sequence[Column]) -> Column:
    """True when every array has the same length."""
    first = F.size(cols[0])
    cond = F.lit(True)
    for c in cols[1:]:
        cond = cond & (F.size(c) == first)
    return cond


def unpivot(df: DataFrame, ids: Sequence[str], values: Sequence[str], name_col: str, value_col: str) -> DataFrame:
    """Wide to long, keeping null readings."""
    return df.unpivot([q(i) for i in ids], [q(v) for v in values], name_col, value_col)
