"""Daily per-municipality production and capacity files.

Every file is a comma-separated table: a time column under a changing name,
then one column per municipality code.  Headers differ between days, so each
data line is paired with its own file's header by position (a join on
``file_id``), never with a header shared across files.  Codes are labelled
from the administrative-unit dimension.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattlake.functions.numbers import lenient_double, safe_divide, whole_number
from wattlake.functions.time import month_start, parse_instant, utc_date
from wattlake.operators.columns import exclude_label
from wattlake.operators.lookup import checked_broadcast, lookup_with_fallback
from wattlake.operators.ranking import top_n_per_group
from wattlake.operators.timeseries import first_per_key, latest_per_key
from wattlake.sources.tables import read_input
from wattlake.session import use_utc

FEED_TYPES = ("solar", "wind", "capacity_solar", "capacity_wind")
PRODUCTION_TYPES = ("solar", "wind")
CAPACITY_OF = {"solar": "capacity_solar", "wind": "capacity_wind"}
# The municipality left out of the long tables (whole-name match, any case).
EXCLUDED_MUNICIPALITY = "antwerpen"
PRODUCTION_COLUMNS = ["file_id", "line_no", "column_no", "type", "datumtijd", "ts", "nis_code", "gemeente", "vermogen_mw"]
FIELD_SEPARATOR = ","


def _trim_spaces_tabs(c) -> F.Column:
    return F.regexp_replace(c, r"^[ \t]+|[ \t]+$", "")


def build_municipality_dimension(units: DataFrame, with_parent: bool = False) -> DataFrame:
    """One row per numeric code: ``nis_code``, ``gemeente`` (trimmed name).

    Codes are trimmed and read as whole numbers (leading zeros and a ``.0``
    suffix allowed); other lines drop.  The line with the smallest
    ``line_no`` wins.
    """
    parent = [whole_number("parent_code").alias("parent_code")] if with_parent else []
    d = units.select(
        whole_number("code_nis").alias("nis_code"),
        F.col("line_no"),
        _trim_spaces_tabs(F.col("unit_name")).alias("gemeente"),
        *parent,
    ).where(F.col("nis_code").isNotNull())
    return first_per_key(d, ["nis_code"], ["line_no"]).drop("line_no")


def file_headers(lines: DataFrame) -> DataFrame:
    """One row per file: its header fields and file attributes."""
    h = lines.where(F.col("line_no") == 0).groupBy("file_id").agg(
        F.min("line").alias("header"),
        F.first("publisher_id").alias("publisher_id"),
        F.first("feed_type").alias("feed_type"),
        F.first("file_date").alias("file_date"),
        F.first("fetched_at").alias("fetched_at"),
    )
    return h.withColumn("fields", F.split("header", FIELD_SEPARATOR, -1))


def data_lines(lines: DataFrame) -> DataFrame:
    """Lines after the header; copies of one (file_id, line_no) count once."""
    return lines.where(F.col("line_no") > 0).select("file_id", "line_no", "line").dropDuplicates(["file_id", "line_no"])


def unpivot_files(lines: DataFrame) -> DataFrame:
    """Each data line x each header field after the first, paired by position.

    Columns: ``file_id``, ``line_no``, ``column_no`` (from 1), ``type``,
    ``datumtijd``, ``ts``, ``nis_code`` (null for a non-numeric header),
    ``vermogen_mw`` (empty or non-numeric gives null), plus ``publisher_id``,
    ``file_date`` and ``fetched_at`` of the file.  The header's codes are
    parsed once per file; each line is split once, inside the generator.
    """
    headers = file_headers(lines).select(
        "file_id",
        "feed_type",
        "publisher_id",
        "file_date",
        "fetched_at",
        F.transform(F.slice("fields", 2, 1 << 30), lambda x, i: F.struct((i + 1).alias("column_no"), whole_number(x).alias("nis_code"))).alias("codes"),
    )
    body = data_lines(lines).join(headers, "file_id")
    values = F.slice(F.split("line", FIELD_SEPARATOR, -1), 2, 1 << 30)
    exploded = body.select(
        "file_id",
        "line_no",
        F.col("feed_type").alias("type"),
        "publisher_id",
        "file_date",
        "fetched_at",
        F.substring_index("line", FIELD_SEPARATOR, 1).alias("datumtijd"),
        F.inline(F.arrays_zip(F.col("codes").alias("c"), values.alias("v"))),
    )
    return exploded.where(F.col("c").isNotNull()).select(
        "file_id",
        "line_no",
        F.col("c.column_no").cast("int").alias("column_no"),
        "type",
        "datumtijd",
        parse_instant("datumtijd").alias("ts"),
        F.col("c.nis_code").alias("nis_code"),
        lenient_double("v").alias("vermogen_mw"),
        "publisher_id",
        "file_date",
        "fetched_at",
    )


def build_municipal_production_rows(lines: DataFrame, units: DataFrame, observation=None):
    """The long table with file attributes kept, and the exclusion count."""
    dim = build_municipality_dimension(units)
    long = unpivot_files(lines)
    labelled = lookup_with_fallback(long, dim, "nis_code", "gemeente", "gemeente")
    return exclude_label(labelled, "gemeente", EXCLUDED_MUNICIPALITY, observation)


def build_municipal_production(lines: DataFrame, units: DataFrame) -> DataFrame:
    """Long table of output and capacity by municipality, without the excluded one."""
    rows, _ = build_municipal_production_rows(lines, units)
    return rows.select(*PRODUCTION_COLUMNS)


def unique_readings(production: DataFrame, types=PRODUCTION_TYPES) -> DataFrame:
    """One reading per (type, nis_code, ts): the mean of non-null values
    (publishers overlap); readings without a value drop."""
    p = production.where(F.col("type").isin(*types) & F.col("nis_code").isNotNull())
    u = p.groupBy("type", "nis_code", "ts").agg(F.avg("vermogen_mw").alias("mw"), F.max("gemeente").alias("gemeente"))
    return u.where(F.col("mw").isNotNull())


def build_municipal_daily_energy(production: DataFrame) -> DataFrame:
    """Daily solar and wind energy per municipality."""
    u = unique_readings(production)
    return u.groupBy("type", "nis_code", utc_date("ts").alias("day")).agg(
        F.max("gemeente").alias("gemeente"),
        F.count(F.lit(1)).alias("hours"),
        F.sum("mw").alias("energy_mwh"),
    ).select("type", "nis_code", "gemeente", "day", "hours", "energy_mwh")


def build_municipal_capacity_factor(production_rows: DataFrame) -> DataFrame:
    """Daily mean output over the capacity reported for that day."""
    daily = build_municipal_daily_energy(production_rows)
    cap = production_rows.where(F.col("type").isin(*CAPACITY_OF.values()) & F.col("nis_code").isNotNull())
    mapping = F.create_map(*[x for k, v in CAPACITY_OF.items() for x in (F.lit(v), F.lit(k))])
    cap = cap.groupBy(mapping[F.col("type")].alias("type"), "nis_code", F.col("file_date").alias("day")).agg(
        F.avg("vermogen_mw").alias("capacity_mw")
    )
    joined = daily.join(cap, ["type", "nis_code", "day"], "left")
    mean_mw = F.col("energy_mwh") / F.col("hours")
    return joined.select(
        "type",
        "nis_code",
        "day",
        mean_mw.alias("mean_mw"),
        "capacity_mw",
        safe_divide(mean_mw, F.col("capacity_mw")).alias("capacity_factor"),
    )


def build_top_producing_municipalities(daily: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` municipalities with the most energy per type and month."""
    monthly = daily.groupBy("type", month_start("day").alias("month"), "nis_code").agg(
        F.max("gemeente").alias("gemeente"), F.sum("energy_mwh").alias("energy_mwh")
    )
    ranked = top_n_per_group(monthly, ["type", "month"], [F.col("energy_mwh").desc(), F.col("nis_code").asc()], n)
    return ranked.select("type", "month", F.col("rank").cast("int"), "nis_code", "gemeente", "energy_mwh")


def build_arrondissement_daily_production(daily: DataFrame, units: DataFrame) -> DataFrame:
    """Municipal daily energy rolled up to the parent unit."""
    dim = build_municipality_dimension(units, with_parent=True)
    parents = checked_broadcast(dim.where(F.col("parent_code").isNotNull()).select("nis_code", "parent_code"))
    names = checked_broadcast(dim.select(F.col("nis_code").alias("parent_code"), F.col("gemeente").alias("parent_name")))
    rolled = daily.join(parents, "nis_code").groupBy("parent_code", "type", "day").agg(
        F.count_distinct("nis_code").alias("municipalities"), F.sum("energy_mwh").alias("energy_mwh")
    )
    return rolled.join(names, "parent_code", "left").select(
        "parent_code", "parent_name", "type", "day", "municipalities", "energy_mwh"
    )


def build_municipal_hourly_totals(production: DataFrame) -> DataFrame:
    """Total municipal output per type and hour, and how many contributed."""
    u = unique_readings(production)
    return u.groupBy("type", "ts").agg(F.sum("mw").alias("total_mw"), F.count(F.lit(1)).alias("municipalities"))


def build_municipal_latest_capacity(production_rows: DataFrame) -> DataFrame:
    """The latest reported capacity per capacity type and municipality."""
    cap = production_rows.where(
        F.col("type").isin(*CAPACITY_OF.values()) & F.col("nis_code").isNotNull() & F.col("vermogen_mw").isNotNull()
    )
    per_day = cap.groupBy("type", "nis_code", "file_date").agg(
        F.avg("vermogen_mw").alias("capacity_mw"), F.max("gemeente").alias("gemeente")
    )
    latest = latest_per_key(per_day, ["type", "nis_code"], ["file_date"])
    return latest.select("type", "nis_code", "gemeente", F.col("file_date").alias("as_of"), "capacity_mw")


def build_municipal_missing_files(lines: DataFrame) -> DataFrame:
    """Days between a publisher's first and last file of a feed type without a file."""
    files = lines.groupBy("publisher_id", "feed_type", "file_date").agg(F.count(F.lit(1)).alias("_n")).drop("_n")
    span = files.groupBy("publisher_id", "feed_type").agg(F.min("file_date").alias("_a"), F.max("file_date").alias("_b"))
    spine = span.select(
        "publisher_id", "feed_type", F.explode(F.sequence("_a", "_b", F.expr("INTERVAL 1 DAY"))).alias("missing_date")
    )
    present = files.select("publisher_id", "feed_type", F.col("file_date").alias("missing_date"))
    return spine.join(present, ["publisher_id", "feed_type", "missing_date"], "left_anti")


def build_municipal_header_audit(lines: DataFrame, units: DataFrame) -> DataFrame:
    """Per file: header codes, unknown codes, non-numeric columns and line count."""
    headers = file_headers(lines)
    counts = lines.where(F.col("line_no") > 0).groupBy("file_id").agg(F.count_distinct("line_no").alias("data_lines"))
    later = F.slice("fields", 2, 1 << 30)
    codes = F.transform(later, lambda x: whole_number(x))
    h = headers.select(
        "file_id",
        "publisher_id",
        "feed_type",
        "file_date",
        F.col("fields")[0].alias("time_column"),
        codes.alias("_codes"),
    )
    dim = checked_broadcast(build_municipality_dimension(units).select("nis_code"))
    exploded = h.select("file_id", F.explode(F.filter("_codes", lambda x: x.isNotNull())).alias("nis_code"))
    unknown = exploded.join(dim, "nis_code", "left_anti").groupBy("file_id").agg(
        F.array_sort(F.collect_set("nis_code")).alias("unknown_codes")
    )
    out = h.join(unknown, "file_id", "left").join(counts, "file_id", "left")
    return out.select(
        "file_id",
        "publisher_id",
        "feed_type",
        "file_date",
        "time_column",
        F.size(F.filter("_codes", lambda x: x.isNotNull())).cast("int").alias("codes"),
        F.coalesce("unknown_codes", F.array().cast("array<bigint>")).alias("unknown_codes"),
        F.size(F.filter("_codes", lambda x: x.isNull())).cast("int").alias("non_numeric"),
        F.coalesce("data_lines", F.lit(0)).cast("int").alias("data_lines"),
    )


# ------------------------------------------------------------ job functions


def municipality_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Code-to-name dimension of administrative units."""
    use_utc(spark)
    return build_municipality_dimension(read_input(spark, data_dir, "municipalities"))


def _production_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    rows, _ = build_municipal_production_rows(
        read_input(spark, data_dir, "municipal_lines"), read_input(spark, data_dir, "municipalities")
    )
    return rows


def municipal_production(spark: SparkSession, data_dir: str) -> DataFrame:
    """Long table of municipal output and capacity."""
    use_utc(spark)
    return _production_rows(spark, data_dir).select(*PRODUCTION_COLUMNS)


def municipal_daily_energy(spark: SparkSession, data_dir: str) -> DataFrame:
    use_utc(spark)
    return build_municipal_daily_energy(_production_rows(spark, data_dir))


def municipal_capacity_factor(spark: SparkSession, data_dir: str) -> DataFrame:
    use_utc(spark)
    return build_municipal_capacity_factor(_production_rows(spark, data_dir))


def top_producing_municipalities(spark: SparkSession, data_dir: str) -> DataFrame:
    use_utc(spark)
    return build_top_producing_municipalities(build_municipal_daily_energy(_production_rows(spark, data_dir)))


def arrondissement_daily_production(spark: SparkSession, data_dir: str) -> DataFrame:
    use_utc(spark)
    daily = build_municipal_daily_energy(_production_rows(spark, data_dir))
    return build_arrondissement_daily_production(daily, read_input(spark, data_dir, "municipalities"))


def municipal_hourly_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    use_utc(spark)
    return build_municipal_hourly_totals(_production_rows(spark, data_dir))


def municipal_latest_capacity(spark: SparkSession, data_dir: str) -> DataFrame:
    use_utc(spark)
    return build_municipal_latest_capacity(_production_rows(spark, data_dir))


def municipal_missing_files(spark: SparkSession, data_dir: str) -> DataFrame:
    use_utc(spark)
    return build_municipal_missing_files(read_input(spark, data_dir, "municipal_lines"))


def municipal_header_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    use_utc(spark)
    return build_municipal_header_audit(
        read_input(spark, data_dir, "municipal_lines"), read_input(spark, data_dir, "municipalities")
    )


# ------------------------------------------------------------ publishing

TABLE_OF_TYPE = {t: f"municipal_{t}" for t in FEED_TYPES}


def publish_municipal_production(spark: SparkSession, store, lines: DataFrame, units: DataFrame,
                                 force_reload: bool = True) -> dict:
    """Write one table per feed type and report the exclusion count.

    The long table is computed once and written to a staging table
    partitioned by feed type (the exclusion count is collected during that
    write); each type present is then copied to its own table.  A type
    without rows has no partition, so its older table stays in place.  When
    all four tables exist the load is skipped unless forced.
    """
    if not force_reload and all(store.exists(t) for t in TABLE_OF_TYPE.values()):
        return {"status": "skipped"}
    from pyspark.sql import Observation

    from wattlake.sources.store import path_exists

    obs = Observation("municipal_exclusion")
    rows, obs = build_municipal_production_rows(lines, units, obs)
    aux = store.aux()
    staged = "municipal_production_staging"
    aux.replace(staged, rows.select(*PRODUCTION_COLUMNS).withColumn("feed", F.col("type")), partition_by=["feed"])
    removed = int(obs.get.get("removed", 0))
    written = {}
    for t, table in TABLE_OF_TYPE.items():
        part = f"{aux.path(staged)}/feed={t}"
        if path_exists(spark, part):
            store.replace(table, spark.read.parquet(part).select(*PRODUCTION_COLUMNS), sort_within=["ts", "nis_code"])
            written[table] = "written"
    return {"status": "loaded", "removed": removed, "tables": written}
