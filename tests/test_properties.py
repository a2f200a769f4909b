"""Structural properties of the reshaping and lookup steps, and a hot key.

All rows here are made up for the tests.
"""

import datetime as dt

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from helpers import LANDED, MUNICIPAL_SCHEMA, grid_rows, load_body, municipal_file
from wattlake.operators.lookup import lookup_with_fallback
from wattlake.plans.grid import build_grid_feeds
from wattlake.plans.municipal import unpivot_files


@settings(max_examples=10, deadline=None)
@given(st.integers(min_value=1, max_value=6), st.integers(min_value=0, max_value=5), st.integers(min_value=0, max_value=3))
def test_unpivot_gives_lines_times_columns(spark, columns, lines, short):
    header = "tijd," + ",".join(str(1000 + i) for i in range(columns))
    body = []
    for n in range(lines):
        fields = [f"2025-03-01T{n:02d}:00:00Z"] + [str(n * i) for i in range(max(columns - short, 0))]
        body.append(",".join(fields))
    rows = spark.createDataFrame(municipal_file(1, "solar", dt.date(2025, 3, 1), header, body), MUNICIPAL_SCHEMA)
    out = unpivot_files(rows)
    assert out.count() == lines * columns
    # short lines keep their missing readings as nulls
    assert out.where(F.col("vermogen_mw").isNull()).count() == lines * min(short, columns)


def test_lookup_keeps_every_row(spark):
    facts = spark.createDataFrame([(i % 4 if i % 5 else None,) for i in range(50)], "code bigint")
    dim = spark.createDataFrame([(0, "a"), (1, "b")], "code bigint, name string")
    out = lookup_with_fallback(facts, dim, "code", "name", "label")
    assert out.count() == 50
    labels = {(r.code, r.label) for r in out.collect()}
    assert labels == {(0, "a"), (1, "b"), (2, "2"), (3, "3"), (None, None)}


def test_hot_record_key(spark):
    # one record delivered 20,000 times holds a third of all deliveries
    hot = [(LANDED + dt.timedelta(seconds=i), "total_load", load_body("2025-03-01T10:00:00Z", float(i))) for i in range(20000)]
    start = dt.datetime(2025, 3, 2)
    cold = [(LANDED, "total_load", load_body((start + dt.timedelta(minutes=15 * i)).strftime("%Y-%m-%dT%H:%M:%SZ"), 1.0))
            for i in range(40000)]
    feeds = build_grid_feeds(grid_rows(spark, hot + cold).repartition(8))
    hot_row = feeds.where(F.col("ts") == F.lit("2025-03-01 10:00:00").cast("timestamp")).collect()
    assert len(hot_row) == 1 and hot_row[0].load_mw == 19999.0
    assert feeds.where(F.col("ts").isNull()).count() == 0
    assert feeds.count() == 40001
