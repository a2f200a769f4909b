"""Building meter files: shared installations and apartments, every 15 minutes.

Each file arrives as raw lines with its own delimiter, an optional
byte-order mark and padded header names.  Headers are parsed once per file;
data lines join their file's header on ``file_id`` and are split by that
file's delimiter.  District files report six components (kW before 6 June,
W from then on); apartment files report W per apartment, and in 2022 per
apartment and tariff.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wattlake.functions.numbers import lenient_double, safe_divide, whole_number
from wattlake.functions.text import BYTE_ORDER_MARK, strip_blanks
from wattlake.functions.time import day_type, month_start, parse_instant, utc_date
from wattlake.operators.columns import row_total
from wattlake.operators.ranking import top_n_per_group
from wattlake.sources.tables import read_input
from wattlake.session import use_utc

# The six shared-installation components, in reporting order.
COMPONENTS = ["Warmtenet", "Warmtepomp", "Waterzuivering", "Vacuum", "Laadpalen", "Overig"]
TIME_HEADER = "Time"
TOTAL_HEADER = "Total"
# Candidate delimiters, in tie-breaking order.
DELIMITERS = [",", ";", "\t", "|"]
# Hours per quarter-hour reading, to turn kW into kWh.
QUARTER_HOURS = 0.25
# Meters switch from kW to W on 6 June 00:00 of the file's year.
UNIT_CHANGE_MONTH, UNIT_CHANGE_DAY = 6, 6
W_PER_KW = 1000.0
# Text of apartment lines that one task turns into readings, about 2 million.
TASK_TEXT_BYTES = 8 * 1024 * 1024

DISTRICT_COLUMNS = [
    "file_id", "site_id", "line_no", "time", *[c.lower() for c in COMPONENTS], "total", "extras", "year", "total_calc",
]
APARTMENT_COLUMNS = ["file_id", "site_id", "line_no", "time", "apartment", "tariff", "power_kw", "year"]


def unit_change_cutoff(year: Column) -> Column:
    return F.make_timestamp(year, F.lit(UNIT_CHANGE_MONTH), F.lit(UNIT_CHANGE_DAY), F.lit(0), F.lit(0), F.lit(0))


def _detect_delimiter(header: Column) -> Column:
    """The candidate occurring most in the header; ties in candidate order."""
    ranked = [
        F.struct(
            (F.length(header) - F.length(F.replace(header, F.lit(d), F.lit("")))).alias("n"),
            F.lit(len(DELIMITERS) - i).alias("priority"),
            F.lit(d).alias("d"),
        )
        for i, d in enumerate(DELIMITERS)
    ]
    return F.greatest(*ranked)["d"]


def _split(line: Column, delimiter: Column) -> Column:
    """Split on the file's one-character delimiter, keeping empty fields.

    One branch per candidate keeps every pattern a literal, compiled once per
    task instead of once per row.
    """
    out = None
    for d in DELIMITERS:
        part = F.split(line, "[" + d + "]", -1)
        out = F.when(delimiter == d, part) if out is None else out.when(delimiter == d, part)
    return out


def file_headers(lines: DataFrame, with_line_counts: bool = False) -> DataFrame:
    """One row per file: attributes, delimiter, BOM flag and trimmed names.

    Only header lines (line 0) are aggregated.  ``with_line_counts`` adds
    ``data_lines`` (lines after line 0, repeats counted) and keeps files that
    have no header line, at the cost of aggregating every line.
    """
    per_file = lines.where(F.col("line_no") == 0).groupBy("file_id").agg(
        F.first("site_id").alias("site_id"),
        F.first("layout").alias("layout"),
        F.first("year").alias("year"),
        F.min("line").alias("raw_header"),
    )
    if with_line_counts:
        counts = lines.groupBy("file_id").agg(
            F.first("site_id").alias("_site"),
            F.first("layout").alias("_layout"),
            F.first("year").alias("_year"),
            F.count_if(F.col("line_no") > 0).alias("data_lines"),
        )
        per_file = counts.join(per_file, "file_id", "left").select(
            "file_id",
            F.coalesce("site_id", "_site").alias("site_id"),
            F.coalesce("layout", "_layout").alias("layout"),
            F.coalesce("year", "_year").alias("year"),
            "raw_header",
            "data_lines",
        )
    else:
        per_file = per_file.withColumn("data_lines", F.lit(None).cast("long"))
    header = F.regexp_replace("raw_header", "^" + BYTE_ORDER_MARK, "")
    delim = _detect_delimiter(header)
    return (
        per_file.withColumn("has_bom", F.coalesce(F.col("raw_header").startswith(BYTE_ORDER_MARK), F.lit(False)))
        .withColumn("delimiter", delim)
        .withColumn("names", F.transform(_split(header, delim), lambda x: strip_blanks(x)))
    )


def _position(names: Column, name: str) -> Column:
    return F.array_position(names, F.lit(name)).cast("int")


def district_headers(headers: DataFrame) -> DataFrame:
    """District file headers with the position of each known column and the
    list of missing components."""
    h = headers.where(F.col("layout") == "district")
    missing = F.filter(F.array(*[F.lit(c) for c in COMPONENTS]), lambda c: F.array_position(F.col("names"), c) == 0)
    known = F.array(*[F.lit(c) for c in [TIME_HEADER, TOTAL_HEADER, *COMPONENTS]])
    # extra columns: (lower-cased name, position), first occurrence of a name only
    indexed = F.transform("names", lambda x, i: F.struct(F.lower(x).alias("name"), (i + 1).alias("pos")))
    extras = F.filter(
        indexed,
        lambda e: ~F.array_contains(F.transform(known, lambda k: F.lower(k)), e["name"])
        & (F.array_position(F.transform("names", lambda x: F.lower(x)), e["name"]) == e["pos"]),
    )
    time_pos = F.when(_position(F.col("names"), TIME_HEADER) > 0, _position(F.col("names"), TIME_HEADER)).otherwise(1)
    return h.select(
        "file_id",
        "site_id",
        "year",
        "delimiter",
        "has_bom",
        "names",
        "data_lines",
        missing.alias("missing"),
        time_pos.alias("time_pos"),
        _position(F.col("names"), TOTAL_HEADER).alias("total_pos"),
        *[_position(F.col("names"), c).alias(f"pos_{c.lower()}") for c in COMPONENTS],
        extras.alias("extra_cols"),
    )


def data_lines(lines: DataFrame, layout: str) -> DataFrame:
    """Data lines of one layout; copies of one (file_id, line_no) count once.

    The lines of a file stay together, so that they meet their file's header
    without moving again.
    """
    return (
        lines.where((F.col("line_no") > 0) & (F.col("layout") == layout))
        .select("file_id", "line_no", "line")
        .repartition("file_id")
        .dropDuplicates(["file_id", "line_no"])
    )


def _field(values: Column, pos: Column) -> Column:
    """Field at a 1-based position as a number; position 0 (absent) gives null."""
    return F.when(pos > 0, lenient_double(F.try_element_at(values, pos)))


def build_district_power(lines: DataFrame) -> DataFrame:
    """Shared-installation power in kW with a recomputed total."""
    headers = district_headers(file_headers(lines)).where(F.size("missing") == 0)
    body = data_lines(lines, "district").join(headers, "file_id")
    # split each line once: the fields come out of a one-element generator,
    # so the many field lookups below (and the extras lambda) reuse it
    body = body.select("*", F.inline(F.array(F.struct(_split(F.col("line"), F.col("delimiter")).alias("_values")))))
    values = F.col("_values")
    parsed = body.select(
        "file_id",
        "site_id",
        "line_no",
        "year",
        parse_instant(F.try_element_at(values, F.col("time_pos"))).alias("time"),
        *[_field(values, F.col(f"pos_{c.lower()}")).alias(c.lower()) for c in COMPONENTS],
        _field(values, F.col("total_pos")).alias("total"),
        F.map_from_entries(
            F.transform("extra_cols", lambda e: F.struct(e["name"], _field(values, e["pos"])))
        ).alias("extras"),
    )
    after = F.col("time") >= unit_change_cutoff(F.col("year"))

    def scaled(c: Column) -> Column:
        return F.when(after, c / F.lit(W_PER_KW)).otherwise(c)

    comps = [c.lower() for c in COMPONENTS]
    out = parsed.select(
        "file_id",
        "site_id",
        "line_no",
        "time",
        *[scaled(F.col(c)).alias(c) for c in comps],
        scaled(F.col("total")).alias("total"),
        F.transform_values("extras", lambda k, v: scaled(v)).alias("extras"),
        F.col("year").cast("int").alias("year"),
    )
    return out.withColumn("total_calc", row_total(comps))


def unit_headers(headers: DataFrame) -> DataFrame:
    """Apartment file headers: the kept columns as (position, apartment,
    tariff), and whether the header is valid."""
    h = headers.where(F.col("layout") == "units")
    indexed = F.transform("names", lambda x, i: F.struct(x.alias("name"), (i + 1).alias("pos")))
    first_of_name = F.filter(indexed, lambda e: F.array_position(F.col("names"), e["name"]) == e["pos"])
    not_time = F.filter(first_of_name, lambda e: e["name"] != F.lit(TIME_HEADER))
    # 2021: every column but Time is an apartment number, tariff 0
    cols_2021 = F.transform(
        not_time,
        lambda e: F.struct(
            e["pos"].alias("pos"), whole_number(e["name"], False).alias("apartment"), F.lit(0).alias("tariff")
        ),
    )
    # 2022: names with exactly one dot split into apartment and tariff
    one_dot = F.filter(not_time, lambda e: F.size(F.split(e["name"], "[.]", -1)) == 2)
    cols_2022 = F.transform(
        one_dot,
        lambda e: F.struct(
            e["pos"].alias("pos"),
            whole_number(F.split(e["name"], "[.]", -1)[0], False).alias("apartment"),
            whole_number(F.split(e["name"], "[.]", -1)[1], False).cast("int").alias("tariff"),
        ),
    )
    cols = F.when(F.col("year") == 2021, cols_2021).otherwise(cols_2022)
    time_pos = F.when(_position(F.col("names"), TIME_HEADER) > 0, _position(F.col("names"), TIME_HEADER)).otherwise(1)
    with_cols = h.select(
        "file_id", "site_id", "year", "delimiter", "has_bom", "names", "data_lines", time_pos.alias("time_pos"),
        cols.alias("cols"),
    )
    valid = (F.size("cols") > 0) & F.forall("cols", lambda c: c["apartment"].isNotNull() & c["tariff"].isNotNull())
    return with_cols.withColumn("valid", valid)


def _time_text(line: Column, delimiter: Column, time_pos: Column) -> Column:
    """The Time field: the text before the first delimiter when Time is the
    first column (no split needed), else the field at its position."""
    first = F.expr("substring_index(line, delimiter, 1)")
    return F.when(time_pos == 1, first).otherwise(F.try_element_at(_split(line, delimiter), time_pos))


def apartment_lines(lines: DataFrame) -> DataFrame:
    """Data lines of the valid apartment files, with their time and slots.

    Each header position gets a slot (apartment and tariff, or null for Time
    and dropped columns).
    """
    headers = unit_headers(file_headers(lines)).where(F.col("valid"))
    slots = F.transform(
        "names", lambda x, i: F.try_element_at(F.filter("cols", lambda c: c["pos"] == i + 1), F.lit(1))
    )
    headers = headers.select("file_id", "site_id", "year", "delimiter", "time_pos", slots.alias("slots"))
    time = parse_instant(_time_text(F.col("line"), F.col("delimiter"), F.col("time_pos")))
    return data_lines(lines, "units").join(headers, "file_id").select(
        "file_id", "site_id", "line_no", "year", time.alias("time"), "line", "delimiter", "slots"
    )


def apartment_readings(body: DataFrame) -> DataFrame:
    """Readings in kW of ``apartment_lines``, one row per line and kept column.

    The split line is zipped with the slots inside the generator, so every line
    is split once however many columns it has.
    """
    values = _split(F.col("line"), F.col("delimiter"))
    exploded = body.select(
        "file_id", "site_id", "line_no", "year", "time", F.inline(F.arrays_zip(values.alias("v"), F.col("slots").alias("s")))
    )
    return exploded.where(F.col("s").isNotNull()).select(
        "file_id",
        "site_id",
        "line_no",
        "time",
        F.col("s.apartment").alias("apartment"),
        F.col("s.tariff").cast("int").alias("tariff"),
        (lenient_double(F.col("v")) / F.lit(W_PER_KW)).alias("power_kw"),
        F.col("year").cast("int").alias("year"),
    )


def build_apartment_power(lines: DataFrame) -> DataFrame:
    """Apartment readings in kW, one row per line and kept column."""
    return apartment_readings(apartment_lines(lines))


def reading_tasks(lines: DataFrame) -> int:
    """Into how many tasks to deal apartment lines: one line becomes a reading
    per column, so a task gets ``TASK_TEXT_BYTES`` of them, however many there are."""
    size = lines.where((F.col("layout") == "units") & (F.col("line_no") > 0)).agg(F.sum(F.octet_length("line"))).first()[0]
    return max(lines.sparkSession.sparkContext.defaultParallelism, -(-(size or 0) // TASK_TEXT_BYTES))


def apartment_power_together(lines: DataFrame, by: Column | None = None) -> DataFrame:
    """``build_apartment_power`` with all readings of a site and time in one
    task, or of a site and ``by``, which is made from the time.  Grouping by
    them then moves no readings: the much smaller lines move instead.

    Grouping holds more in memory than sorting does, so the tasks are smaller.
    """
    by = F.col("time") if by is None else by
    return apartment_readings(apartment_lines(lines).repartition(2 * reading_tasks(lines), "site_id", by))


def apartment_power_in_order(lines: DataFrame) -> DataFrame:
    """``build_apartment_power`` with each task's times after those of the task
    before it; sorted within its tasks, the whole is in order of time."""
    return apartment_readings(apartment_lines(lines).repartitionByRange(reading_tasks(lines), "time"))


def build_meter_file_audit(lines: DataFrame) -> DataFrame:
    """Per file: delimiter, BOM, header width, data lines and status."""
    headers = file_headers(lines, with_line_counts=True)
    d = district_headers(headers).select("file_id", "missing")
    u = unit_headers(headers).select("file_id", "valid")
    a = headers.join(d, "file_id", "left").join(u, "file_id", "left")
    district_bad = (F.col("layout") == "district") & (F.size(F.coalesce("missing", F.array())) > 0)
    units_bad = (F.col("layout") == "units") & ~F.coalesce(F.col("valid"), F.lit(False))
    reason = F.when(district_bad, F.concat(F.lit("missing: "), F.array_join("missing", ", "))).when(
        units_bad, F.lit("bad header")
    ).when(F.coalesce("data_lines", F.lit(0)) == 0, F.lit("no data lines"))
    return a.select(
        "file_id",
        "site_id",
        "layout",
        F.col("year").cast("int").alias("year"),
        "delimiter",
        "has_bom",
        F.size("names").cast("int").alias("header_fields"),
        F.col("data_lines").cast("long").alias("data_lines"),
        F.when(reason.isNull(), F.lit("ok")).otherwise(F.lit("rejected")).alias("status"),
        reason.alias("reason"),
    )


# ------------------------------------------------------------ analytics


def unique_apartment_readings(apartments: DataFrame) -> DataFrame:
    """One reading per (site, apartment, tariff, time, year): the mean of the
    non-null values (lines written twice repeat a reading).

    A hash aggregate with map-side combine: however many copies one key has,
    each map task forwards one partial row for it.
    """
    a = apartments.groupBy("site_id", "apartment", "tariff", "time", "year").agg(F.avg("power_kw").alias("kw"))
    return a.where(F.col("kw").isNotNull())


def build_apartment_daily_energy(apartments: DataFrame) -> DataFrame:
    per_time = apartments.groupBy("site_id", "apartment", "tariff", utc_date("time").alias("day"), "time").agg(
        F.avg("power_kw").alias("kw")
    )
    per_time = per_time.where(F.col("kw").isNotNull())
    return per_time.groupBy("site_id", "apartment", "tariff", "day").agg(
        F.count(F.lit(1)).alias("readings"), F.sum(F.col("kw") * F.lit(QUARTER_HOURS)).alias("energy_kwh")
    )


def build_apartment_peak_demand(apartments: DataFrame) -> DataFrame:
    u = unique_apartment_readings(apartments)
    demand = u.groupBy("site_id", "apartment", "year", "time").agg(F.sum("kw").alias("kw"))
    return demand.groupBy("site_id", "apartment", "year").agg(
        F.max("kw").alias("peak_kw"),
        F.min_by("time", F.struct(-F.col("kw"), F.col("time"))).alias("peak_time"),
        F.avg("kw").alias("mean_kw"),
    )


def apartment_year_energy(apartments: DataFrame) -> DataFrame:
    """Daily energy summed per site, apartment, tariff and the year of the day;
    a time that the files of two years cover counts once."""
    daily = build_apartment_daily_energy(apartments)
    return daily.groupBy("site_id", "apartment", F.year("day").alias("year"), "tariff").agg(F.sum("energy_kwh").alias("energy_kwh"))


def build_apartment_tariff_split(apartments: DataFrame) -> DataFrame:
    e = apartment_year_energy(apartments)
    total = F.sum("energy_kwh").over(Window.partitionBy("site_id", "apartment", "year"))
    return e.withColumn("share", safe_divide(F.col("energy_kwh"), total))


def build_top_consuming_apartments(apartments: DataFrame, n: int = 10) -> DataFrame:
    e = apartment_year_energy(apartments).groupBy("site_id", "year", "apartment").agg(
        F.sum("energy_kwh").alias("energy_kwh")
    )
    ranked = top_n_per_group(e, ["site_id", "year"], [F.col("energy_kwh").desc(), F.col("apartment").asc()], n)
    return ranked.select("site_id", "year", F.col("rank").cast("int"), "apartment", "energy_kwh")


# Relative accuracy of the approximate percentiles: 1 / 10,000 of the rank.
PERCENTILE_ACCURACY = 10_000


def build_apartment_power_quantiles(apartments: DataFrame) -> DataFrame:
    r = apartments.where(F.col("power_kw").isNotNull())
    q = F.percentile_approx("power_kw", [0.5, 0.95], PERCENTILE_ACCURACY)
    agg = r.groupBy("site_id", "year").agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
    return agg.select("site_id", "year", "n", F.col("_q")[0].alias("p50_kw"), F.col("_q")[1].alias("p95_kw"))


def build_site_load_profile(apartments: DataFrame) -> DataFrame:
    # a time that files of two years cover counts once
    u = apartments.groupBy("site_id", "apartment", "tariff", "time").agg(F.avg("power_kw").alias("kw")).where("kw IS NOT NULL")
    site = u.groupBy("site_id", "time").agg(F.sum("kw").alias("kw"))
    return site.groupBy("site_id", day_type("time").alias("day_type"), F.hour("time").cast("int").alias("hour")).agg(
        F.avg("kw").alias("mean_kw"), F.count(F.lit(1)).alias("times")
    )


def unique_district_rows(district: DataFrame) -> DataFrame:
    """One row per (file_id, time): lines written twice count once."""
    comps = [c.lower() for c in COMPONENTS]
    return district.groupBy("site_id", "file_id", "time").agg(
        *[F.avg(c).alias(c) for c in comps], F.avg("total_calc").alias("total_calc")
    )


def build_district_component_share(district: DataFrame) -> DataFrame:
    comps = [c.lower() for c in COMPONENTS]
    u = unique_district_rows(district)
    long = u.select(
        "site_id",
        month_start("time").alias("month"),
        F.explode(F.array(*[F.struct(F.lit(c).alias("component"), F.col(c).alias("kw")) for c in comps])).alias("_c"),
    ).select("site_id", "month", "_c.component", "_c.kw")
    e = long.groupBy("site_id", "month", "component").agg(F.sum(F.col("kw") * F.lit(QUARTER_HOURS)).alias("energy_kwh"))
    total = F.sum("energy_kwh").over(Window.partitionBy("site_id", "month"))
    return e.withColumn("share", safe_divide(F.col("energy_kwh"), total))


def build_district_daily_energy(district: DataFrame) -> DataFrame:
    u = unique_district_rows(district)
    per_time = u.groupBy("site_id", utc_date("time").alias("day"), "time").agg(
        F.count(F.lit(1)).alias("_rows"), F.sum("total_calc").alias("_kw")
    )
    return per_time.groupBy("site_id", "day").agg(
        F.sum("_rows").alias("rows"),
        F.sum(F.col("_kw") * F.lit(QUARTER_HOURS)).alias("energy_kwh"),
        F.max("_kw").alias("peak_kw"),
    )


def build_unit_change_check(district: DataFrame) -> DataFrame:
    comps = [c.lower() for c in COMPONENTS]
    cutoff = unit_change_cutoff(F.col("year"))
    before = (F.col("time") >= cutoff - F.expr("INTERVAL 24 HOURS")) & (F.col("time") < cutoff)
    after = (F.col("time") >= cutoff) & (F.col("time") < cutoff + F.expr("INTERVAL 24 HOURS"))
    near = district.where(before | after)
    long = near.select(
        "file_id",
        "site_id",
        "year",
        before.alias("_before"),
        F.explode(F.array(*[F.struct(F.lit(c).alias("component"), F.col(c).alias("kw")) for c in comps])).alias("_c"),
    ).select("file_id", "site_id", "year", "_before", "_c.component", "_c.kw")
    agg = long.groupBy("file_id", "component").agg(
        F.first("site_id").alias("site_id"),
        F.first("year").alias("year"),
        F.avg(F.when(F.col("_before"), F.col("kw"))).alias("before_kw"),
        F.avg(F.when(~F.col("_before"), F.col("kw"))).alias("after_kw"),
    )
    both = agg.where(F.col("before_kw").isNotNull() & F.col("after_kw").isNotNull())
    return both.withColumn("ratio", safe_divide("after_kw", "before_kw"))


def build_district_total_check(district: DataFrame, tolerance: float = 0.01) -> DataFrame:
    d = district.where(F.col("total").isNotNull())
    extras_sum = F.aggregate(F.map_values("extras"), F.lit(0.0), lambda acc, x: acc + F.coalesce(x, F.lit(0.0)))
    parts = F.col("total_calc") + F.coalesce(extras_sum, F.lit(0.0))
    out = d.select("file_id", "line_no", "time", "total", parts.alias("parts"))
    out = out.withColumn("difference", F.col("total") - F.col("parts"))
    return out.where(F.abs("difference") > F.lit(tolerance))


# ------------------------------------------------------------ job functions


def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    use_utc(spark)
    return read_input(spark, data_dir, "meter_lines")


def district_power(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shared-installation meters in kW."""
    return build_district_power(_lines(spark, data_dir))


def apartment_power(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apartment meters in kW."""
    return build_apartment_power(_lines(spark, data_dir))


def meter_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    return build_meter_file_audit(_lines(spark, data_dir))


def apartment_daily_energy(spark: SparkSession, data_dir: str) -> DataFrame:
    return build_apartment_daily_energy(apartment_power_together(_lines(spark, data_dir), utc_date("time")))


def apartment_peak_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    return build_apartment_peak_demand(apartment_power_together(_lines(spark, data_dir)))


def apartment_tariff_split(spark: SparkSession, data_dir: str) -> DataFrame:
    return build_apartment_tariff_split(apartment_power_together(_lines(spark, data_dir), utc_date("time")))


def top_consuming_apartments(spark: SparkSession, data_dir: str) -> DataFrame:
    return build_top_consuming_apartments(apartment_power_together(_lines(spark, data_dir), utc_date("time")))


def apartment_power_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return build_apartment_power_quantiles(apartment_power(spark, data_dir))


def site_load_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return build_site_load_profile(apartment_power_together(_lines(spark, data_dir)))


def district_component_share(spark: SparkSession, data_dir: str) -> DataFrame:
    return build_district_component_share(district_power(spark, data_dir))


def district_daily_energy(spark: SparkSession, data_dir: str) -> DataFrame:
    return build_district_daily_energy(district_power(spark, data_dir))


def unit_change_check(spark: SparkSession, data_dir: str) -> DataFrame:
    return build_unit_change_check(district_power(spark, data_dir))


def district_total_check(spark: SparkSession, data_dir: str) -> DataFrame:
    return build_district_total_check(district_power(spark, data_dir))


# ------------------------------------------------------------ publishing


def publish_meters(spark: SparkSession, store, lines: DataFrame, force_reload: bool = True) -> dict:
    """Write the district and apartment tables and quarantine rejected files.

    Both tables are skipped unless forced when both exist.  Rejected files,
    with the reason, go to the ``meter_quarantine`` table.
    """
    if not force_reload and store.exists("district_power") and store.exists("apartment_power"):
        return {"status": "skipped"}
    audit = build_meter_file_audit(lines)
    store.aux().replace("meter_quarantine", audit.where(F.col("status") == "rejected"))
    store.replace("district_power", build_district_power(lines), order_by=["time"])
    store.replace("apartment_power", apartment_power_in_order(lines), sort_within=["time", "apartment"])
    return {"status": "loaded"}
