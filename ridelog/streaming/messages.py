"""Exactly-once ingestion of feed messages.

Messages are deduplicated against the target table. Duplicates share the same ``sent_at``, so the table is partitioned
by ``sent_day`` and each micro-batch is checked only against the IDs in the partitions it touches. This catches
arbitrarily late duplicates without unbounded streaming state, and makes batch replays idempotent.
"""

from collections.abc import Collection, Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ridelog.functions.dates import day_key, parse_ride_time, seconds_between
from ridelog.plans.layout import Layout
from ridelog.schema import DAY
from ridelog.sinks.changes import append_missing
from ridelog.sources.tables import PartitionKey, collect_partition_keys
from ridelog.streaming.runtime import StreamOptions, prepare_table, start_foreach_batch
from ridelog.table import Table

SENT_DAY = "sent_day"
ARRIVAL_STATUSES = ("timely", "late", "invalid")
LATENESS_THRESHOLD_SECONDS = 24 * 60 * 60


def message_table(layout: Layout, role: str = "feed_bronze") -> Table:
    """Define a table for complete messages, partitioned by ``sent_day``."""
    return layout.table(role, [SENT_DAY])


def arrival_status_tables(layout: Layout) -> dict[str, Table]:
    """Define one message table per arrival status."""
    return {
        status: message_table(layout, f"feed_{status}") for status in ARRIVAL_STATUSES
    }


def start_message_landing(
    messages: DataFrame, table: Table, options: StreamOptions
) -> StreamingQuery:
    """Append each message to the table exactly once, even if it is redelivered or arrives late."""
    stream_df = _with_sent_day(messages)
    prepare_table(messages.sparkSession, table, stream_df.schema, SENT_DAY)

    def append_batch(batch_df: DataFrame, _batch_id: int) -> None:
        _append_new_messages(
            batch_df, table, collect_partition_keys(batch_df, [SENT_DAY])
        )

    return start_foreach_batch(stream_df, append_batch, options)


def with_arrival_status(
    messages: DataFrame, late_after_seconds: int = LATENESS_THRESHOLD_SECONDS
) -> DataFrame:
    """Add the arrival status (``lane``), the ride day, and ``delay_seconds`` from ride start to ``sent_at``.

    Messages without a valid start time are marked ``invalid`` and have a null day and delay.
    """
    delay = F.col("delay_seconds")
    status = (
        F.when(delay.isNull(), "invalid")
        .when(delay > late_after_seconds, "late")
        .otherwise("timely")
    )
    return messages.withColumn(
        "delay_seconds", seconds_between(parse_ride_time("data_inicio"), "sent_at")
    ).withColumns(
        {"lane": status, DAY: F.when(delay.isNotNull(), day_key("data_inicio"))}
    )


def start_lane_routing(
    messages: DataFrame,
    tables: Mapping[str, Table],
    options: StreamOptions,
    late_after_seconds: int = LATENESS_THRESHOLD_SECONDS,
) -> StreamingQuery:
    """Append each message exactly once to the table for its arrival status.

    The ``late`` table shows which published days need a refresh.
    """
    classified_df = _with_sent_day(with_arrival_status(messages, late_after_seconds))
    for status in ARRIVAL_STATUSES:
        prepare_table(
            messages.sparkSession, tables[status], classified_df.schema, SENT_DAY
        )

    def route_batch(batch_df: DataFrame, _batch_id: int) -> None:
        status_day_pairs = collect_partition_keys(batch_df, ["lane", SENT_DAY])
        for status in {status for status, _ in status_day_pairs}:
            days = [
                (day,) for day_status, day in status_day_pairs if day_status == status
            ]
            _append_new_messages(
                batch_df.filter(F.col("lane") == status), tables[status], days
            )

    return start_foreach_batch(classified_df, route_batch, options)


def _append_new_messages(
    messages: DataFrame, table: Table, sent_days: Collection[PartitionKey]
) -> None:
    append_missing(
        messages.dropDuplicates(["message_id"]), table, "message_id", within=sent_days
    )


def _with_sent_day(messages: DataFrame) -> DataFrame:
    return messages.withColumn(SENT_DAY, F.to_date("sent_at").cast("string"))
