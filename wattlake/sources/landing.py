"""Raw landings: records kept as delivered, before parsing."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


# A compressed file is read by one task, so none holds more records than this.
FILE_RECORDS = 200_000


def land_raw_json(df: DataFrame, path: str) -> None:
    """Write records as UTF-8 JSON Lines under ``path``, gzipped, replacing an
    earlier landing of the same label."""
    df.write.mode("overwrite").options(encoding="UTF-8", compression="gzip", maxRecordsPerFile=FILE_RECORDS).json(path)


def read_landed_json(spark: SparkSession, path: str, schema: T.StructType | str | None = None) -> DataFrame:
    """Read a landing back.  A missing landing is an error.

    ``multiLine`` handles a single JSON array per file as delivered by an API;
    our own landings are JSON Lines and read without it.
    """
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.json(path)


def read_json_array_files(spark: SparkSession, path: str, schema: T.StructType | str | None = None) -> DataFrame:
    """Read files that each hold one JSON array of records."""
    reader = spark.read.option("multiLine", True)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.json(path)
