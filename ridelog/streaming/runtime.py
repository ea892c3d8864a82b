"""Shared utilities for streaming jobs: file sources, triggers, state store settings and table setup."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from ridelog.session import get_scan_settings, settings, filter_unset_settings
from ridelog.sinks.catalog import recover_partitions
from ridelog.sinks.tables import prepare_for_write
from ridelog.sources.tables import read_table
from ridelog.table import Table

MAX_BYTES_PER_BATCH = 256 * 1024**3

# Without a watermark, state is never evicted, so store it on disk rather than on the heap.
_STATE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

_BATCH_SETTINGS = {
    # Spark disables AQE for stateful queries, but it is safe when processing their output.
    "spark.sql.adaptive.enabled": "true",
    # A cached micro-batch is read only two or three times, so compression is not worth the cost.
    "spark.sql.inMemoryColumnarStorage.compressed": "false",
}


@dataclass(frozen=True)
class StreamOptions:
    """Checkpoint and trigger options for a streaming job.

    Attributes:
        checkpoint: The job's dedicated directory on shared storage. Keep or reset it together with the job's tables.
        interval: The trigger interval, such as ``'1 minute'``. If omitted, the job processes all available data and
            stops.
    """

    checkpoint: str
    interval: str | None = None


def parquet_stream(
    spark: SparkSession,
    location: str,
    schema: StructType,
    max_bytes: int = MAX_BYTES_PER_BATCH,
) -> DataFrame:
    """Stream existing and newly arriving Parquet files from the location, which may also be a single file."""
    # The file source requires a directory unless the path is a glob, so wrap the name in a single-alternative glob.
    parent, slash, name = location.rstrip("/").rpartition("/")
    return (
        spark.readStream.schema(schema)
        .option("maxBytesPerTrigger", max_bytes)
        .parquet(f"{parent}{slash}{{{name}}}")
    )


def start_foreach_batch(
    stream: DataFrame,
    process_batch: Callable[[DataFrame, int], None],
    options: StreamOptions,
    output_mode: str = "append",
) -> StreamingQuery:
    """Start the stream and call ``process_batch`` with each micro-batch, cached to avoid recomputation, and its ID."""
    spark = stream.sparkSession

    def process_cached_batch(batch_df: DataFrame, batch_id: int) -> None:
        with settings(batch_df.sparkSession, _BATCH_SETTINGS):
            try:
                process_batch(batch_df.persist(), batch_id)
            finally:
                batch_df.unpersist()

    trigger = (
        {"processingTime": options.interval}
        if options.interval
        else {"availableNow": True}
    )
    with settings(
        spark, filter_unset_settings(spark, _STATE_DEFAULTS) | get_scan_settings(spark)
    ):
        return (
            stream.writeStream.foreachBatch(process_cached_batch)
            .outputMode(output_mode)
            .option("checkpointLocation", f"{options.checkpoint}/progress")
            .trigger(**trigger)
            .start()
        )


def prepare_table(
    spark: SparkSession, table: Table, schema: StructType, *partition_by: str
) -> None:
    """Validate a job's table and register all its partitions in the catalog, even after an interrupted run."""
    table.require_partitioning(*partition_by)
    if prepare_for_write(spark, table, schema):
        recover_partitions(spark, table)


def deduplicate_stream(stream: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Emit each distinct combination of the columns once, in its first micro-batch. Requires ``update`` mode.

    ``dropDuplicates`` would send every duplicate of a hot key to one task. An aggregation combines duplicates before
    the shuffle; a row is new if its first-seen and last-seen batch are the same.
    """
    timestamped = stream.withColumn("_batch_time", F.current_timestamp())
    flagged = timestamped.groupBy(*columns).agg(
        (F.min("_batch_time") == F.max("_batch_time")).alias("_is_new")
    )
    return flagged.filter("_is_new").drop("_is_new")


def refresh_and_read_table(spark: SparkSession, table: Table) -> DataFrame:
    """Refresh and read a table. Streaming jobs write in a separate session, so cached file listings go stale."""
    if spark.catalog.tableExists(table.name):
        spark.catalog.refreshTable(table.name)
    return read_table(spark, table)
