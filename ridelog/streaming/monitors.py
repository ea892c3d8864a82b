"""Streaming count metrics for the ride feed.

The state store only tracks which rows have been counted. Each micro-batch writes its increments to its own partition,
which a replay overwrites, and ``read_counts`` sums them. Every ``FOLD_EVERY`` batches are compacted into one partition,
as are every ``FOLD_EVERY`` of those and so on. This tiered compaction limits the partition count without full rewrites.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ridelog.functions.dates import truncate_to_hour, parse_ride_time
from ridelog.functions.numbers import parse_distance
from ridelog.operators.cleaning import is_complete
from ridelog.operators.parsing import with_start_time
from ridelog.plans.layout import Layout
from ridelog.sinks.tables import rewrite_partitions, write_table
from ridelog.sources.tables import collect_partition_keys, read_table
from ridelog.streaming.runtime import (
    StreamOptions,
    refresh_and_read_table,
    deduplicate_stream,
    prepare_table,
    start_foreach_batch,
)
from ridelog.table import Table

BATCH_ID = "batch_id"
FOLD_EVERY = 16

DEMAND_KEYS = ("window_start", "local_inicio")
QUALITY_KEYS = ("sent_hour",)


def count_table(layout: Layout, role: str) -> Table:
    """Return a monitor's count table, partitioned by batch ID."""
    return layout.table(role, [BATCH_ID])


def read_counts(spark: SparkSession, table: Table, keys: Sequence[str]) -> DataFrame:
    """Return a monitor's cumulative counts, grouped by its ``DEMAND_KEYS`` or ``QUALITY_KEYS``."""
    return _sum_by(refresh_and_read_table(spark, table), keys)


def start_place_demand(
    messages: DataFrame,
    table: Table,
    options: StreamOptions,
    length: str = "60 minutes",
    slide: str = "30 minutes",
) -> StreamingQuery:
    """Count distinct rides per start location in sliding windows over ride start time.

    A ride whose start was corrected is counted in every window and location that any of its messages maps to.
    """
    ride_starts = (
        with_start_time(messages)
        .filter(is_complete(["ride_id", "local_inicio", "started_at"]))
        .select(F.window("started_at", length, slide), "local_inicio", "ride_id")
        .withColumn("window_start", F.col("window.start"))
    )
    deduplicated = deduplicate_stream(
        ride_starts, ["window_start", "local_inicio", "ride_id"]
    )
    counts = deduplicated.select(
        "window_start", "local_inicio", F.lit(1).alias("rides")
    )
    return _start_count_stream(counts, DEMAND_KEYS, table, options)


def start_quality_monitor(
    messages: DataFrame, table: Table, options: StreamOptions
) -> StreamingQuery:
    """Count deliveries, distinct messages and messages failing each data quality check, per hour sent."""
    failure_flags = {
        "incomplete": ~is_complete(),
        "bad_start": F.col("data_inicio").isNotNull()
        & parse_ride_time("data_inicio").isNull(),
        "bad_distance": F.col("distancia").isNotNull()
        & parse_distance("distancia").isNull(),
    }
    flagged = messages.withColumns(
        {"sent_hour": truncate_to_hour("sent_at")} | failure_flags
    )
    deliveries = flagged.select("sent_hour", F.lit(1).alias("deliveries"))
    deduplicated = deduplicate_stream(
        flagged, ["message_id", "sent_hour", *failure_flags]
    )
    distinct_messages = deduplicated.select(
        "sent_hour", F.lit(1).alias("messages"), *failure_flags
    )
    return _start_count_stream(
        deliveries.unionByName(distinct_messages, allowMissingColumns=True),
        QUALITY_KEYS,
        table,
        options,
    )


def _start_count_stream(
    increments: DataFrame, keys: Sequence[str], table: Table, options: StreamOptions
) -> StreamingQuery:
    """Start a query that maintains per-key sums of all non-key columns."""

    def aggregate_batch(rows: DataFrame, batch_id: int) -> DataFrame:
        return _sum_by(rows, keys).withColumn(BATCH_ID, F.lit(batch_id).cast("long"))

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Compact only earlier batches. They are committed, so a replay cannot rewrite their partitions.
        span = 1
        while batch_id and batch_id % (span * FOLD_EVERY) == 0:
            span *= FOLD_EVERY
        if span > 1:
            committed_df = read_table(batch_df.sparkSession, table).filter(
                F.col(BATCH_ID).between(batch_id - span, batch_id - 1)
            )
            rewrite_partitions(
                aggregate_batch(committed_df, batch_id - span),
                table,
                collect_partition_keys(committed_df, [BATCH_ID]),
            )
        write_table(aggregate_batch(batch_df, batch_id), table, rebalance=False)

    prepare_table(
        increments.sparkSession, table, aggregate_batch(increments, 0).schema, BATCH_ID
    )
    return start_foreach_batch(increments, write_batch, options, "update")


def _sum_by(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    count_columns = [name for name in rows.columns if name not in (*keys, BATCH_ID)]
    sums = [
        F.coalesce(F.sum(F.col(name).cast("long")), F.lit(0)).alias(name)
        for name in count_columns
    ]
    return rows.groupBy(*keys).agg(*sums)
