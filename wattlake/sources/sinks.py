"""CSV export and table replication."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import types as T

# CSV written so that reading it back gives the same rows: header line, nulls
# as empty fields, quotes escaped by doubling, surrounding spaces kept and ISO
# timestamps with zone.
CSV_OPTIONS = {
    "header": "true",
    "nullValue": "",
    "emptyValue": '""',
    "quote": '"',
    "escape": '"',
    "quoteAll": "false",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "dateFormat": "yyyy-MM-dd",
    "encoding": "UTF-8",
}


def csv_ready(df: DataFrame) -> DataFrame:
    """Nested, array and map columns written as JSON text; CSV has no nesting."""
    from pyspark.sql import functions as F

    from wattlake.operators.columns import q

    cols = []
    for f in df.schema.fields:
        if isinstance(f.dataType, (T.StructType, T.ArrayType, T.MapType)):
            cols.append(F.to_json(F.col(q(f.name))).alias(f.name))
        elif isinstance(f.dataType, T.BinaryType):
            cols.append(F.base64(F.col(q(f.name))).alias(f.name))
        else:
            cols.append(F.col(q(f.name)))
    return df.select(cols)


def write_csv(df: DataFrame, path: str, single_file: bool = False, mode: str = "overwrite", compression: str = "none") -> None:
    """Write CSV with a header and no index column.

    Written in parallel as one file per partition; ``single_file`` asks for
    one file, for small results such as the daily advice.  Large tables take a
    fraction of the space with ``compression`` ``gzip``, which readers of CSV
    undo by the files' ending.
    """
    out = csv_ready(df)
    if single_file:
        out = out.coalesce(1)
    out.write.mode(mode).options(**CSV_OPTIONS, compression=compression).csv(path)


# Marks a quoted empty field while reading, so it comes back as "" not null.
_EMPTY_MARK = "\u0001"


def read_csv_back(spark, path: str, schema) -> DataFrame:
    """Read an export written by ``write_csv`` with the given schema: an
    unquoted empty field is null, a quoted one (``""``) an empty string."""
    from pyspark.sql import functions as F

    from wattlake.operators.columns import q

    options = dict(CSV_OPTIONS, emptyValue=_EMPTY_MARK)
    df = spark.read.options(**options).schema(schema).csv(path)
    return df.select(
        [
            F.when(F.col(q(f.name)) == _EMPTY_MARK, F.lit("")).otherwise(F.col(q(f.name))).alias(f.name)
            if isinstance(f.dataType, T.StringType)
            else F.col(q(f.name))
            for f in df.schema.fields
        ]
    )
