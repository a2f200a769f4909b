"""Reading raw files: whole files into numbered lines, decoded bytes,
delimited text, CSV with schemas, and partitioned JDBC tables.

The meter and municipal jobs take lines (``file_id``, ``line_no``, ``line``)
rather than parsed CSV, because each file carries its own header, delimiter
and encoding; a multi-file CSV read would apply one header to every file.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattlake.sources.decode import CP1252_FROM, CP1252_TO, decode_text, detected_encoding

LINE_BREAK = "\\r?\\n"


def _numbered_lines(files: DataFrame, text) -> DataFrame:
    """One row per line of each file, numbered from 0 (the header)."""
    body = F.regexp_replace(text, LINE_BREAK + "$", "")
    return files.select(
        F.xxhash64("path").alias("file_id"),
        F.regexp_extract("path", r"([^/]*)$", 1).alias("file_name"),
        "path",
        F.posexplode(F.split(body, LINE_BREAK)).alias("line_no", "line"),
    ).withColumn("line_no", F.col("line_no").cast("int"))


def read_file_lines(spark: SparkSession, path: str, pattern: str | None = None) -> DataFrame:
    """Text files under ``path`` as numbered lines, decoded as UTF-8, else
    cp1252, else Latin-1.  Each file is read whole by one task (files are
    small; many files spread over many tasks)."""
    reader = spark.read.format("binaryFile")
    if pattern:
        reader = reader.option("pathGlobFilter", pattern)
    files = reader.option("recursiveFileLookup", "true").load(path)
    lines = _numbered_lines(files.withColumn("encoding", detected_encoding("content")), decode_text("content"))
    return lines


def read_decoded_files(spark: SparkSession, path: str, pattern: str | None = None) -> DataFrame:
    """Whole files with their detected encoding and decoded text."""
    reader = spark.read.format("binaryFile")
    if pattern:
        reader = reader.option("pathGlobFilter", pattern)
    files = reader.option("recursiveFileLookup", "true").load(path)
    return files.select(
        "path", F.xxhash64("path").alias("file_id"), detected_encoding("content").alias("encoding"),
        decode_text("content").alias("text"),
    )


def read_delimited_text(spark: SparkSession, path: str, sep: str = "|", quoted_breaks: bool = False,
                        encoding: str = "UTF-8") -> DataFrame:
    """Delimited files with a header, every column as text exactly as written.

    Fields may be quoted, with quotes inside doubled.  ``quoted_breaks`` lets
    quoted fields hold line breaks; each file is then read by one task.
    """
    options = {"header": True, "sep": sep, "inferSchema": False, "encoding": encoding, "escape": '"', "multiLine": quoted_breaks}
    return spark.read.options(**options).csv(path)


def read_delimited_file(spark: SparkSession, path: str, sep: str = "|") -> DataFrame:
    """One delimited file, or a folder holding one, in an unknown encoding.

    Bytes that are valid UTF-8 are read as that, others as cp1252 or, where
    they are not that either, as Latin-1.  ``line_no`` numbers the records in
    the order of the file.
    """
    found = spark.read.format("binaryFile").load(path).select(detected_encoding("content")).first()
    if found is None:
        raise FileNotFoundError(f"no file in {path}")
    encoding = found[0]
    records = read_delimited_text(spark, path, sep, quoted_breaks=True, encoding="UTF-8" if encoding == "utf-8" else "ISO-8859-1")
    if encoding == "cp1252":  # one byte a character, like Latin-1, with other characters for some
        names = [c.translate(str.maketrans(CP1252_FROM, CP1252_TO)) for c in records.columns]
        records = records.toDF(*names)
        records = records.select(*(F.translate("`" + c.replace("`", "``") + "`", CP1252_FROM, CP1252_TO).alias(c) for c in names))
    return records.withColumn("line_no", F.monotonically_increasing_id())


def read_jdbc(spark: SparkSession, url: str, table: str, properties: Mapping[str, str] | None = None,
              partition_column: str | None = None, lower: int | None = None, upper: int | None = None,
              partitions: int = 16) -> DataFrame:
    """A database table or query read in parallel ranges of a numeric column."""
    props = dict(properties or {})
    if partition_column is None:
        return spark.read.jdbc(url, table, properties=props)
    return spark.read.jdbc(url, table, column=partition_column, lowerBound=lower, upperBound=upper,
                           numPartitions=partitions, properties=props)
