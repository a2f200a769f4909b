"""Session settings shared by every job."""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import SparkSession

UTC = "UTC"


def use_utc(spark: SparkSession) -> SparkSession:
    """Pin the session time zone to UTC.

    Every time column in the energy tables is an instant; date, hour-of-day
    and month boundaries are defined in UTC, so the session zone must be UTC.
    """
    if spark.conf.get("spark.sql.session.timeZone") != UTC:
        spark.conf.set("spark.sql.session.timeZone", UTC)
    return spark


def warehouse_root(spark: SparkSession) -> str:
    """The shared folder under which jobs keep their tables."""
    root = spark.conf.get("spark.sql.warehouse.dir")
    if root.startswith("file:"):
        root = root[len("file:"):]
    return root.rstrip("/")


def checkpoint_root(spark: SparkSession) -> str:
    """The cluster's checkpoint folder (``spark.checkpoint.dir``).

    When the session names none, one is set under the warehouse folder, which
    is shared storage on a cluster.
    """
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = spark.conf.get("spark.checkpoint.dir", None)
    target = configured or f"{warehouse_root(spark)}/_checkpoints"
    spark.sparkContext.setCheckpointDir(target)
    return (spark.sparkContext.getCheckpointDir() or target).rstrip("/")


def input_key(data_dir: str) -> str:
    """A short stable name for a folder of input tables."""
    return hashlib.sha1(os.path.abspath(data_dir).encode()).hexdigest()[:12]
