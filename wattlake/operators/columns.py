"""Projections, renames, unit scaling and schema-driven column steps.

Each step reads ``df.schema`` while the plan is built and emits a single
projection, so Catalyst fuses it with its neighbours and prunes unused
columns down to the scan.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wattlake.functions.numbers import nan_to_null
from wattlake.functions.text import clean_csv_name, clean_json_name
from wattlake.functions.time import parse_instant


def q(name: str) -> str:
    """Back-quote a column name so dots and spaces are taken literally."""
    return "`" + name.replace("`", "``") + "`"


def qcol(name: str) -> Column:
    return F.col(q(name))


def rename_columns(df: DataFrame, rule: Callable[[str], str]) -> DataFrame:
    """Apply a naming rule to every top-level column, keeping order."""
    return df.toDF(*[rule(c) for c in df.columns])


def clean_json_names(df: DataFrame) -> DataFrame:
    return rename_columns(df, clean_json_name)


def clean_csv_names(df: DataFrame) -> DataFrame:
    return rename_columns(df, clean_csv_name)


def select_rename(df: DataFrame, mapping: Mapping[str, str]) -> DataFrame:
    """Keep the mapped columns, in mapping order, under their new names."""
    return df.select([qcol(src).alias(dst) for src, dst in mapping.items()])


def drop_nulls(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Drop rows where any listed column is null."""
    cond = None
    for c in cols:
        part = qcol(c).isNotNull()
        cond = part if cond is None else cond & part
    return df if cond is None else df.where(cond)


def tag_rows(df: DataFrame, constants: Mapping[str, object]) -> DataFrame:
    """Add constant columns (feed type, year, default tariff)."""
    return df.withColumns({k: F.lit(v) for k, v in constants.items()})


def require_columns(df: DataFrame, cols: Iterable[str]) -> DataFrame:
    """Fail before any job starts when required columns are missing."""
    missing = [c for c in cols if c not in df.columns]
    if missing:
        raise ValueError("missing required columns: " + ", ".join(missing))
    return df


def drop_duplicate_columns(df: DataFrame) -> DataFrame:
    """Keep the first column of each repeated name."""
    seen: set[str] = set()
    keep = []
    positional = [f"_c{i}" for i in range(len(df.columns))]
    for i, name in enumerate(df.columns):
        if name not in seen:
            seen.add(name)
            keep.append(F.col(positional[i]).alias(name))
    return df.toDF(*positional).select(keep)


def select_by_pattern(df: DataFrame, keep: Sequence[str], pattern: str) -> DataFrame:
    """Keep the listed columns and those whose name matches a regex."""
    import re

    rx = re.compile(pattern)
    names = [c for c in df.columns if c in keep or rx.fullmatch(c)]
    return df.select([qcol(c) for c in names])


def numeric_columns(df: DataFrame, exclude: Iterable[str] = ()) -> list[str]:
    skip = set(exclude)
    return [f.name for f in df.schema.fields if isinstance(f.dataType, T.NumericType) and f.name not in skip]


def scale_numeric(df: DataFrame, divisor: float, exclude: Iterable[str] = ()) -> DataFrame:
    """Divide every numeric column by a constant (for example W to kW)."""
    cols = set(numeric_columns(df, exclude))
    return df.select([(qcol(c) / F.lit(divisor)).alias(c) if c in cols else qcol(c) for c in df.columns])


def scale_from_cutoff(
    df: DataFrame, time_col: str, cutoff: Column, divisor: float, cols: Sequence[str]
) -> DataFrame:
    """From the cutoff instant on (inclusive), divide the listed columns.

    Corrects a unit change in mid-series, such as meters switching from kW to W.
    """
    after = qcol(time_col) >= cutoff
    wanted = set(cols)
    return df.select(
        [F.when(after, qcol(c) / F.lit(divisor)).otherwise(qcol(c)).alias(c) if c in wanted else qcol(c) for c in df.columns]
    )


def row_total(cols: Sequence[Column | str]) -> Column:
    """Sum of the parts with nulls skipped; all null gives 0."""
    total = F.lit(0.0)
    for c in cols:
        total = total + F.coalesce(qcol(c) if isinstance(c, str) else c, F.lit(0.0))
    return total


def ensure_timestamp(df: DataFrame, col: str) -> DataFrame:
    """Parse a time column only while it is still text."""
    if col in df.columns and isinstance(df.schema[col].dataType, T.StringType):
        return df.withColumn(col, parse_instant(qcol(col)))
    return df


def convert_suffixed_columns(
    df: DataFrame, from_suffix: str, to_suffix: str, divisor: float
) -> DataFrame:
    """Divide every ``*from_suffix`` column and rename it to ``*to_suffix``.

    Columns keep their position; NaN becomes null.  Once renamed a column no
    longer matches, so running the step again changes nothing.
    """
    out = []
    for c in df.columns:
        if c.endswith(from_suffix):
            new = c[: -len(from_suffix)] + to_suffix
            out.append(nan_to_null(qcol(c).cast("double") / F.lit(divisor)).alias(new))
        else:
            out.append(qcol(c))
    return df.select(out)


def convert_unsuffixed_columns(
    df: DataFrame, keep: Sequence[str], suffix: str, factor: float
) -> DataFrame:
    """Multiply every column not in ``keep`` and not yet ending in ``suffix``,
    then append the suffix.  A second run changes nothing."""
    out = []
    for c in df.columns:
        if c in keep or c.endswith(suffix):
            out.append(qcol(c))
        else:
            out.append(nan_to_null(qcol(c).cast("double") * F.lit(factor)).alias(c + suffix))
    return df.select(out)


def upgrade_legacy_schema(df: DataFrame, time_col: str = "datum", drop: Sequence[str] = ("id",)) -> DataFrame:
    """Type a text time column and drop obsolete columns, each only if present."""
    df = ensure_timestamp(df, time_col)
    gone = [c for c in drop if c in df.columns]
    return df.drop(*gone) if gone else df


def exclude_label(df: DataFrame, col: str, name: str, observation: Observation | None = None):
    """Drop rows whose label, lower-cased, equals ``name`` (whole-name match).

    Returns the filtered frame and an ``Observation`` holding ``removed``, the
    number of dropped rows, once an action has run on the returned frame.
    """
    obs = observation or Observation(f"exclude_{name}")
    hit = F.lower(qcol(col)) == F.lit(name.lower())
    counted = df.observe(obs, F.count_if(F.coalesce(hit, F.lit(False))).alias("removed"))
    return counted.where(~F.coalesce(hit, F.lit(False))), obs


def time_range_filter(df: DataFrame, col: str, start=None, end=None) -> DataFrame:
    """Rows with ``start <= col <= end``; a missing bound leaves that side open."""
    c = qcol(col)
    if start is not None:
        df = df.where(c >= F.lit(start).cast("timestamp"))
    if end is not None:
        df = df.where(c <= F.lit(end).cast("timestamp"))
    return df
