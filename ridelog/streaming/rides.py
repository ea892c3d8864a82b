"""Streaming upserts that keep silver and gold in sync with the latest version of each ride.

Silver is partitioned into *slices* by day and start hour, so a micro-batch's cost scales with its changes: duplicate
and stale messages cause no writes, new rides are appended, and a correction rewrites only the slice that held the ride.
Gold is aggregated from stored per-slice totals, which are recomputed only for the affected slices.
"""

from collections.abc import Collection
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ridelog.functions.dates import day_key
from ridelog.operators.cleaning import clean_rides
from ridelog.operators.duplicates import MESSAGE_ORDER
from ridelog.operators.summary import aggregate_ride_totals, summarize_totals
from ridelog.plans.layout import Layout
from ridelog.schema import DAY, GOLD_SCHEMA
from ridelog.scratch import materialize
from ridelog.sinks.changes import upsert_versions
from ridelog.sinks.tables import replace_partitions, rewrite_partitions
from ridelog.sources.tables import (
    PartitionKey,
    build_partition_filter,
    collect_partition_keys,
    read_partitions,
)
from ridelog.streaming.runtime import StreamOptions, prepare_table, start_foreach_batch
from ridelog.table import Table

START_HOUR = "start_hour"
SLICE_COLUMNS = (DAY, START_HOUR)


@dataclass(frozen=True)
class FeedTables:
    """The output tables of the ride stream.

    Attributes:
        slice_hours: Hours of ride start time per slice. Must not change for the lifetime of the tables. Narrow slices
            make corrections cheap; wide ones suit a low-volume feed, where file count dominates the cost.
    """

    silver: Table
    totals: Table
    gold: Table
    slice_hours: int = 1

    @classmethod
    def of(cls, layout: Layout, slice_hours: int = 1) -> "FeedTables":
        """Return the stream's tables in the layout, located alongside the batch job's tables."""
        daily_tables = [
            layout.table(role, [DAY]) for role in ("feed_totals", "feed_gold")
        ]
        return cls(
            layout.table("feed_silver", SLICE_COLUMNS), *daily_tables, slice_hours
        )


def start_ride_upsert(
    messages: DataFrame,
    tables: FeedTables,
    options: StreamOptions,
    with_gold: bool = True,
) -> StreamingQuery:
    """Upsert and delete rides in silver as messages arrive, and refresh gold if ``with_gold`` is set.

    The latest message determines a ride's state. The ride is excluded while that message is incomplete.
    """
    spark = messages.sparkSession
    changes = _get_changed_rides(
        messages.withColumn(START_HOUR, _slice_start_hour(tables.slice_hours))
    )
    prepare_table(
        spark, tables.silver, clean_rides(changes.drop("slices")).schema, *SLICE_COLUMNS
    )
    if with_gold:
        prepare_table(
            spark,
            tables.totals,
            aggregate_ride_totals(
                spark.table(tables.silver.name), SLICE_COLUMNS
            ).schema,
            DAY,
        )
        prepare_table(spark, tables.gold, GOLD_SCHEMA, DAY)

    def upsert_batch(batch_df: DataFrame, _batch_id: int) -> None:
        if slices := collect_partition_keys(
            batch_df.select(F.inline("slices")), SLICE_COLUMNS
        ):
            versions = batch_df.select("ride_id", "message_id")
            upsert_versions(
                clean_rides(batch_df.drop("slices")), versions, tables.silver, slices
            )
            if with_gold:
                _refresh_gold(batch_df.sparkSession, tables, slices)

    return start_foreach_batch(changes, upsert_batch, options, "update")


def _slice_start_hour(slice_hours: int) -> Column:
    """Return the first hour of the ride's slice, as a string like all partition keys. Unparseable hours become 0."""
    hour = F.coalesce(F.substring("data_inicio", 12, 2).try_cast("int"), F.lit(0))
    return (F.floor(F.pmod(hour, F.lit(24)) / slice_hours) * slice_hours).cast("string")


def _get_changed_rides(messages: DataFrame) -> DataFrame:
    """Return rides whose latest message is new in this micro-batch, with that message and all ``slices`` seen so far."""
    payload_columns = [
        name for name in messages.columns if name not in ("ride_id", *MESSAGE_ORDER)
    ]
    # _age decreases with each batch, so the state keeps the first delivery of a duplicated message.
    with_age = messages.filter(F.col("ride_id").isNotNull()).withColumn(
        "_age", -F.unix_micros(F.current_timestamp())
    )
    rides = with_age.groupBy("ride_id").agg(
        F.max(F.struct(*MESSAGE_ORDER, "_age", *payload_columns)).alias("message"),
        F.min("_age").alias("batch_age"),
        F.collect_set(F.struct(day_key("data_inicio").alias(DAY), START_HOUR)).alias(
            "slices"
        ),
    )
    return (
        rides.filter("message._age = batch_age")
        .select("ride_id", "message.*", "slices")
        .drop("_age")
    )


def _refresh_gold(
    spark: SparkSession, tables: FeedTables, slices: Collection[PartitionKey]
) -> None:
    days = {key[:1] for key in slices}
    is_unchanged = ~build_partition_filter(SLICE_COLUMNS, slices)
    updated_totals = aggregate_ride_totals(
        read_partitions(spark, tables.silver, slices), SLICE_COLUMNS
    )
    totals = materialize(
        read_partitions(spark, tables.totals, days)
        .filter(is_unchanged)
        .unionByName(updated_totals),
        kept=F.count_if(is_unchanged),
    )
    write_partitions = (
        rewrite_partitions if totals.metrics["kept"] else replace_partitions
    )
    write_partitions(totals.rows, tables.totals, days)
    replace_partitions(summarize_totals(totals.rows), tables.gold, days)
