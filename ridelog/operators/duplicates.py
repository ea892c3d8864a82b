"""Deduplication of rides that were exported or reported more than once."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridelog.functions.text import quote_name
from ridelog.operators.ranking import top_n_per_group
from ridelog.scratch import materialize_as_parquet
from ridelog.session import (
    MAX_SPLIT_BYTES,
    estimate_input_bytes,
    settings,
    get_shuffle_partitions,
    get_small_split_settings,
)

# Sort key that orders a ride's messages from earliest to latest.
MESSAGE_ORDER = ("sent_at", "message_id")

# Cap the partition estimate, as Spark treats an input of unknown size as unbounded. Only the session config can exceed it.
_MAX_ESTIMATED_SPLITS = 2000


def count_copies(rows: DataFrame) -> DataFrame:
    """Deduplicate rows, adding each row's count as ``copies``. Duplicates are partially aggregated before the shuffle.

    Each task holds all its distinct rows, so a large input is processed in small partitions. Those settings apply only
    during this call, so the result is then materialized to shared storage.
    """
    spark = rows.sparkSession
    row_counts = rows.groupBy(*map(quote_name, rows.columns)).agg(
        F.count("*").alias("copies")
    )
    if (
        rows.isStreaming
        or (num_splits := estimate_input_bytes(rows) // MAX_SPLIT_BYTES) <= 1
    ):
        return row_counts
    # Duplicates are rare, so the reduce side of the shuffle needs as many tasks as the map side.
    num_partitions = max(
        get_shuffle_partitions(spark), min(num_splits, _MAX_ESTIMATED_SPLITS)
    )
    with settings(
        spark,
        get_small_split_settings(spark)
        | {"spark.sql.shuffle.partitions": str(num_partitions)},
    ):
        return materialize_as_parquet(row_counts).rows


def get_latest_messages(messages: DataFrame) -> DataFrame:
    """Return the latest message for each ride. Messages with a null ``ride_id`` are ignored."""
    ride_messages = messages.filter(F.col("ride_id").isNotNull())
    return top_n_per_group(
        ride_messages, ["ride_id"], [F.desc(name) for name in MESSAGE_ORDER], 1
    )
