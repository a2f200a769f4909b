"""Catalog jobs: table profile, CSV export, replication and counts.

The catalog is a Spark database.  Table names and schemas are metadata read
while the plan is built; row counts and null counts are aggregations that
run on the executors, one scan per table, unioned into a single job.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wattlake.operators.columns import q
from wattlake.session import input_key, use_utc, warehouse_root
from wattlake.sources.store import TableStore
from wattlake.sources.tables import INPUT_TABLES, read_input, table_path

METADATA_TABLE = "table_metadata"
BASE_TABLE_TYPES = ("MANAGED", "EXTERNAL")
# Table-name prefixes of a workflow scheduler's own tables, skipped by the
# export when they share the database.
SCHEDULER_PREFIXES = (
    "ab_", "dag_", "task_", "log", "job", "slot", "variable", "dataset", "trigger", "xcom", "session", "alembic",
)
PROFILE_SCHEMA = "table_name string, row_count bigint, column_count int, columns string"
EXPORT_SCHEMA = "table_name string, rows_written bigint, status string"


def like_to_regex(pattern: str) -> re.Pattern:
    """A SQL LIKE pattern (``%`` any run, ``_`` one character) as a regex."""
    out = []
    for ch in pattern:
        out.append(".*" if ch == "%" else "." if ch == "_" else re.escape(ch))
    return re.compile("".join(out), re.DOTALL)


def base_tables(spark: SparkSession, database: str, exclude_like: Sequence[str] = (), exclude_prefixes: Sequence[str] = ()) -> list[str]:
    """Names of the base tables (not views) of a database, filtered."""
    pats = [like_to_regex(p) for p in exclude_like]
    names = []
    for t in spark.catalog.listTables(database):
        if t.tableType not in BASE_TABLE_TYPES or t.isTemporary:
            continue
        if any(p.fullmatch(t.name) for p in pats) or t.name.startswith(tuple(exclude_prefixes)):
            continue
        names.append(t.name)
    return sorted(names)


def describe_columns(schema: T.StructType) -> str:
    """Each top-level column as ``name (type)`` with Spark's short type names."""
    return ", ".join(f"{f.name} ({f.dataType.simpleString()})" for f in schema.fields)


def build_catalog_profile(spark: SparkSession, database: str, exclude_like: Sequence[str] = ()) -> DataFrame:
    """One row per base table: name, exact row count, column count, columns."""
    names = [n for n in base_tables(spark, database, exclude_like) if n != METADATA_TABLE]
    if not names:
        return spark.createDataFrame([], PROFILE_SCHEMA)
    parts = []
    for n in names:
        df = spark.table(f"{q(database)}.{q(n)}")
        parts.append(
            df.agg(F.count(F.lit(1)).alias("row_count")).select(
                F.lit(n).alias("table_name"),
                F.col("row_count"),
                F.lit(len(df.schema.fields)).cast("int").alias("column_count"),
                F.lit(describe_columns(df.schema)).alias("columns"),
            )
        )
    return reduce(DataFrame.unionByName, parts).orderBy("table_name")


def publish_catalog_profile(spark: SparkSession, store: TableStore, exclude_like: Sequence[str] = ()) -> DataFrame:
    """Replace ``table_metadata`` with the profile; nothing is written when no
    table is left.  Returns the profile, ordered by name."""
    names = [n for n in base_tables(spark, store.database, exclude_like) if n != METADATA_TABLE]
    if not names:
        return spark.createDataFrame([], PROFILE_SCHEMA)
    store.replace(METADATA_TABLE, build_catalog_profile(spark, store.database, exclude_like).coalesce(1))
    return store.read(METADATA_TABLE).orderBy("table_name")


def export_tables(spark: SparkSession, database: str, export_root: str,
                  exclude_prefixes: Sequence[str] = SCHEDULER_PREFIXES) -> DataFrame:
    """Export every base table as gzipped CSV, one folder per table, replacing an
    earlier export.  A failure is reported for that table only."""
    from pyspark.sql import Observation

    from wattlake.sources.sinks import write_csv

    results = []
    for n in base_tables(spark, database, exclude_prefixes=exclude_prefixes):
        obs = Observation(f"export_{n}")
        try:
            df = spark.table(f"{q(database)}.{q(n)}").observe(obs, F.count(F.lit(1)).alias("rows"))
            write_csv(df, f"{export_root.rstrip('/')}/{n}", compression="gzip")
            results.append((n, int(obs.get["rows"]), "exported"))
        except Exception:
            results.append((n, None, "failed"))
    return spark.createDataFrame(results, EXPORT_SCHEMA)


def register_inputs(spark: SparkSession, data_dir: str, store: TableStore) -> TableStore:
    """Register the raw input tables in the store's database, where they lie."""
    for name in INPUT_TABLES:
        store.register(name, table_path(data_dir, name))
    return store


def input_store(spark: SparkSession, data_dir: str, purpose: str) -> TableStore:
    """A store under the warehouse for jobs run over one folder of inputs."""
    key = input_key(data_dir)
    return TableStore(spark, f"{warehouse_root(spark)}/wattlake/{purpose}_{key}", f"wattlake_{purpose}_{key}")


def replicate_table(source: DataFrame, target: TableStore | dict, table: str) -> str:
    """Copy a table to a second database, replacing the copy there.

    ``target`` is another ``TableStore`` or JDBC settings
    (``{"url": ..., "properties": {...}}``).  An empty source leaves the
    target untouched.
    """
    if source.isEmpty():
        return "skipped: empty source"
    if isinstance(target, TableStore):
        target.replace(table, source)
    else:
        source.write.mode("overwrite").jdbc(target["url"], table, properties=target.get("properties", {}))
    return "replicated"


def build_column_null_profile(frames: dict[str, DataFrame]) -> DataFrame:
    """Per table and top-level column: row count and null count (NaN counts
    as null; empty strings, empty lists and structs of nulls do not)."""
    parts = []
    for name, df in frames.items():
        aggs = [F.count(F.lit(1)).alias("_rows")]
        for i, f in enumerate(df.schema.fields):
            c = F.col(q(f.name))
            miss = c.isNull()
            if isinstance(f.dataType, (T.DoubleType, T.FloatType)):
                miss = miss | F.isnan(c)
            aggs.append(F.count_if(miss).alias(f"_n{i}"))
        counted = df.agg(*aggs)
        stacked = counted.select(
            F.col("_rows"),
            F.explode(
                F.array(*[F.struct(F.lit(f.name).alias("column_name"), F.col(f"_n{i}").alias("nulls")) for i, f in enumerate(df.schema.fields)])
            ).alias("_c"),
        )
        parts.append(
            stacked.select(F.lit(name).alias("table_name"), "_c.column_name", F.col("_rows").alias("rows"), "_c.nulls")
        )
    return reduce(DataFrame.unionByName, parts)


def build_table_counts(consumption: DataFrame, production: DataFrame, wind: DataFrame, radiation: DataFrame) -> DataFrame:
    """Labelled row counts of the four final hourly tables."""
    labelled = {"consumptie": consumption, "productie": production, "wind": wind, "zon": radiation}
    parts = [df.agg(F.count(F.lit(1)).alias("n")).select(F.lit(t).alias("t"), "n") for t, df in labelled.items()]
    return reduce(DataFrame.unionByName, parts)


# ------------------------------------------------------------ job functions


def catalog_report(spark: SparkSession, data_dir: str, exclude_like: Sequence[str] = ()) -> DataFrame:
    """Profile of the catalog holding the input tables; written as ``table_metadata``."""
    use_utc(spark)
    store = register_inputs(spark, data_dir, input_store(spark, data_dir, "catalog"))
    return publish_catalog_profile(spark, store, exclude_like)


def export_catalog(spark: SparkSession, data_dir: str, exclude_prefixes: Sequence[str] = SCHEDULER_PREFIXES) -> DataFrame:
    """CSV export of every table of the catalog holding the input tables."""
    use_utc(spark)
    store = register_inputs(spark, data_dir, input_store(spark, data_dir, "export"))
    return export_tables(spark, store.database, f"{store.root}/exports", exclude_prefixes)


def replicate_consumption(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replicate the hourly consumption table into a second database and
    return the copy."""
    from wattlake.plans.grid import hourly_consumption

    use_utc(spark)
    key = input_key(data_dir)
    replica = TableStore(spark, f"{warehouse_root(spark)}/wattlake/replica_{key}", f"wattlake_replica_{key}")
    replicate_table(hourly_consumption(spark, data_dir), replica, "consumptie")
    return replica.read("consumptie")


def column_null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing values per column of every input table."""
    use_utc(spark)
    return build_column_null_profile({n: read_input(spark, data_dir, n) for n in INPUT_TABLES})


def table_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row counts of the four final hourly tables."""
    from wattlake.plans.grid import hourly_consumption
    from wattlake.plans.radiation import solar_radiation
    from wattlake.plans.weather import production_normalized, wind_normalized

    use_utc(spark)
    return build_table_counts(
        hourly_consumption(spark, data_dir),
        production_normalized(spark, data_dir),
        wind_normalized(spark, data_dir),
        solar_radiation(spark, data_dir),
    )
