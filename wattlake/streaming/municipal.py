"""Stream of fetched municipal files into the long production tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wattlake.plans.incremental import append_municipal_files, read_municipal_tables
from wattlake.sources.store import TableStore

MUNICIPAL_LINE_SCHEMA = (
    "file_id bigint, publisher_id bigint, feed_type string, file_date date, fetched_at timestamp, line_no int, line string"
)


def stream_municipal_production(spark: SparkSession, landing: str, store: TableStore, checkpoint: str,
                                units: DataFrame, files_per_batch: int = 1) -> DataFrame:
    """Unpivot municipal files as they land, each file arriving whole in one
    landed file; every micro-batch appends its own partition, so a replayed
    batch replaces rather than repeats its rows, and a file id loaded by an
    earlier batch is skipped."""

    def handle(df, epoch):
        append_municipal_files(spark, store, df, units, int(epoch) + 1)

    stream = spark.readStream.schema(MUNICIPAL_LINE_SCHEMA).option("maxFilesPerTrigger", files_per_batch).parquet(landing)
    query = (
        stream.writeStream.foreachBatch(handle)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return read_municipal_tables(spark, store)
