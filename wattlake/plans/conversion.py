"""Unit conversion of requested values, as a column operator."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wattlake.functions.units import convert_units
from wattlake.sources.tables import read_input
from wattlake.session import use_utc


def build_unit_conversion(requests: DataFrame) -> DataFrame:
    """Each request with its converted value; null for unsupported pairs."""
    return requests.select(
        "request_id", "value", "from_unit", "to_unit", convert_units("value", "from_unit", "to_unit").alias("result")
    )


def unit_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    use_utc(spark)
    return build_unit_conversion(read_input(spark, data_dir, "unit_requests"))
