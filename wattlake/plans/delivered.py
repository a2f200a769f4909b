"""Files that arrive by hand: the production and wind tables and the list of
administrative units."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce
from operator import add

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattlake.functions.numbers import lenient_double
from wattlake.operators.columns import clean_csv_names, q, require_columns
from wattlake.plans.catalog import describe_columns
from wattlake.plans.municipal import build_municipality_dimension
from wattlake.sources.files import read_delimited_file, read_delimited_text
from wattlake.sources.store import TableStore, path_exists

# The delivered tables and the column of each that holds the time.
TIME_COLUMNS = {"productie": "tijd", "wind": "tijdstip"}
LOAD_SCHEMA = "table_name string, status string, row_count bigint, value_count bigint, columns string"
# Columns of the unit list, by their cleaned names.
UNIT_COLUMNS = {"code_nis": "code_nis", "administratieve_eenheden": "unit_name"}


def read_measurements(spark: SparkSession, path: str, time_column: str) -> DataFrame:
    """A CSV file of measurements under clean column names: the time as text, as
    written, all else as numbers.  Empty fields and NaN become null."""
    rows = require_columns(clean_csv_names(read_delimited_text(spark, path, ",")), [time_column])
    return rows.select(*(F.col(q(c)) if c == time_column else lenient_double(q(c)).alias(c) for c in rows.columns))


def load_csv_tables(spark: SparkSession, store: TableStore, files: Mapping[str, str], force: bool = True) -> DataFrame:
    """Replace tables ``productie`` and ``wind`` by the rows of their CSV files.

    ``files`` gives the path of each table's file.  One row per file says what
    happened: ``missing`` without a file, which keeps an older table;
    ``exists`` when the table is there and ``force`` is off; else ``loaded``,
    with the number of rows, of values outside the time column, and the
    columns.  A file that cannot be read raises only after the others are
    loaded, and keeps its older table too.
    """
    report, failures = [], []
    for table, path in files.items():
        if not path_exists(spark, path):
            report.append((table, "missing", None, None, None))
        elif not force and store.exists(table):
            report.append((table, "exists", None, None, None))
        else:
            try:
                store.replace(table, read_measurements(spark, path, TIME_COLUMNS[table]))
            except Exception as failure:  # raised below
                failures.append(failure)
                continue
            stored = store.read(table)
            values = [F.count(q(c)) for c in stored.columns if c != TIME_COLUMNS[table]]
            rows, count = stored.agg(F.count("*"), reduce(add, values, F.lit(0))).first()
            report.append((table, "loaded", rows, count, describe_columns(stored.schema)))
    if failures:
        raise failures[0]
    return spark.createDataFrame(report, LOAD_SCHEMA)


def read_unit_list(spark: SparkSession, path: str) -> DataFrame:
    """The published list of administrative units: pipe-separated, in an unknown
    encoding.  Returns ``line_no``, ``code_nis`` and ``unit_name`` as text."""
    listed = clean_csv_names(read_delimited_file(spark, path, "|"))
    require_columns(listed, UNIT_COLUMNS)
    return listed.select("line_no", *(F.col(c).alias(name) for c, name in UNIT_COLUMNS.items()))


def load_municipality_list(spark: SparkSession, path: str) -> DataFrame:
    """The municipality dimension, ``nis_code`` and ``gemeente``, from the unit list."""
    return build_municipality_dimension(read_unit_list(spark, path))
