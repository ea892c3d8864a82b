"""Incremental refresh of silver and gold. Only the affected days are rewritten, regardless of table size.

``summarize`` must be the same function that was used to build gold.
"""

from collections.abc import Callable, Collection
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ridelog import filesystem
from ridelog.functions.dates import day_key
from ridelog.operators.cleaning import Transform, clean_rides
from ridelog.operators.deliveries import (
    classify_summary_changes,
    find_summary_mismatches,
)
from ridelog.operators.duplicates import MESSAGE_ORDER, get_latest_messages
from ridelog.operators.skew import join_lookup
from ridelog.operators.summary import daily_summary
from ridelog.plans.layout import Layout
from ridelog.schema import DAY
from ridelog.scratch import materialize
from ridelog.sinks.changes import upsert_versions, replace_where, upsert_summary
from ridelog.sinks.tables import prepare_for_write, replace_partitions, write_table
from ridelog.sources.tables import (
    PartitionKey,
    build_partition_filter,
    collect_partition_keys,
    read_partitions,
    read_table,
)


@dataclass(frozen=True)
class ShrinkGuard:
    """Prevents a batch from overwriting a day partition with far fewer rows.

    A sharp drop in row count is more likely a truncated export or a few late-arriving rides than a correction.

    Attributes:
        batch_no: Batch number under which held rides are stored.
        least_share: Minimum ratio of incoming to existing rows. Days below this threshold are held back.
    """

    batch_no: int
    least_share: float = 0.5


def replace_days(rides: DataFrame, layout: Layout) -> int:
    """Overwrite the silver partitions for the days in ``rides`` and return the number of rows written."""
    return write_table(rides, layout.silver)


def refresh_days(
    rides: DataFrame, layout: Layout, summarize: Transform = daily_summary
) -> DataFrame:
    """Overwrite the silver partitions for the days in ``rides`` and upsert their summaries into gold.

    Returns:
        Summary rows for the affected days, with an ``outcome`` of ``inserted``, ``updated`` or ``unchanged``.
    """
    spark = rides.sparkSession
    days = collect_partition_keys(rides, [DAY])
    replace_days(rides, layout)
    summary_df = summarize(read_partitions(spark, layout.silver, days))
    prepare_for_write(spark, layout.gold, summary_df.schema)
    existing_df = read_table(spark, layout.gold).filter(
        build_partition_filter([DAY], days)
    )
    changes_df = materialize(classify_summary_changes(existing_df, summary_df)).rows
    upsert_summary(
        changes_df.filter(F.col("outcome") != "unchanged").drop("outcome"),
        layout.gold,
        [DAY],
    )
    return changes_df


def refresh_with_shrink_guard(
    rides: DataFrame,
    layout: Layout,
    guard: ShrinkGuard,
    write_fn: Callable[[DataFrame, Layout], int] = replace_days,
) -> DataFrame:
    """Overwrite the silver partitions for the days in ``rides``, routing days that fail the guard to ``held_rides``.

    Args:
        write_fn: Function that writes the accepted days to silver.

    Returns:
        Each incoming day's ``stored_rows``, ``new_rows`` and ``outcome``: ``added``, ``replaced`` or ``held``.
    """
    spark = rides.sparkSession
    prepare_for_write(spark, layout.silver, rides.schema)
    existing_df = read_partitions(
        spark, layout.silver, collect_partition_keys(rides, [DAY])
    )
    combined_df = existing_df.select(DAY, F.lit(False).alias("is_new")).union(
        rides.select(DAY, F.lit(True))
    )
    outcome = (
        F.when(F.col("stored_rows") == 0, "added")
        .when(F.col("new_rows") < F.col("stored_rows") * guard.least_share, "held")
        .otherwise("replaced")
    )
    day_outcomes = materialize(
        combined_df.groupBy(DAY)
        .agg(
            F.count_if(~F.col("is_new")).alias("stored_rows"),
            F.count_if("is_new").alias("new_rows"),
        )
        .withColumn("outcome", outcome)
    )
    held_flags = day_outcomes.narrow(
        lambda df: df.select(DAY, (F.col("outcome") == "held").alias("_held"))
    )
    flagged_df = join_lookup(rides, held_flags, [DAY])
    batch_no = F.lit(guard.batch_no)
    write_table(
        flagged_df.filter("_held").drop("_held").withColumn("batch_no", batch_no),
        layout.held_rides,
    )
    write_fn(flagged_df.filter("NOT _held").drop("_held"), layout)
    return day_outcomes.rows.select(batch_no.alias("batch_no"), "*")


def merge_late_rides(
    messages: DataFrame, layout: Layout, summarize: Transform = daily_summary
) -> int:
    """Upsert late-arriving rides into silver, rebuild the affected gold days and return the number of rows added.

    Rides are deduplicated to their latest feed message across this and all earlier merges. A correction replaces the
    ride, moves it to another day or, if incomplete, deletes it. ``merged_rides`` tracks which day partitions may contain
    each ride, so no other silver partitions are scanned. It is written first so a retry can finish an interrupted merge.
    """
    spark = messages.sparkSession
    order_key = F.struct(*MESSAGE_ORDER)
    latest_df = get_latest_messages(messages).withColumn(DAY, day_key("data_inicio"))
    log_cols = ["ride_id", *MESSAGE_ORDER, DAY]
    prepare_for_write(spark, layout.merged_rides, latest_df.select(log_cols).schema)
    log_by_ride = read_table(spark, layout.merged_rides).groupBy("ride_id")
    merge_state_df = log_by_ride.agg(
        F.max(order_key).alias("_merged"), F.collect_set(DAY).alias("_days")
    )
    joined_df = latest_df.join(merge_state_df, "ride_id", "left")
    updates_df = materialize(
        joined_df.filter(F.col("_merged").isNull() | (order_key >= F.col("_merged")))
    ).rows
    write_table(
        updates_df.filter(~order_key.eqNullSafe(F.col("_merged"))).select(log_cols),
        layout.merged_rides,
        "append",
    )

    days = collect_partition_keys(
        updates_df.select(DAY).union(updates_df.select(F.explode("_days"))), [DAY]
    )
    rides = clean_rides(updates_df.drop(DAY, "_merged", "_days"))
    added_count = upsert_versions(
        rides, updates_df.select("ride_id", "message_id"), layout.silver, days
    )
    rebuild_gold_days(spark, layout, days, summarize)
    return added_count


def correct_rides(
    rides: DataFrame,
    layout: Layout,
    condition: Column | str,
    summarize: Transform = daily_summary,
) -> None:
    """Replace the silver rows matching ``condition`` with ``rides`` and rebuild the affected gold days.

    Days left with no rides are also deleted from gold. Input rides that do not match the condition are rejected.
    """
    rebuild_gold_days(
        rides.sparkSession,
        layout,
        replace_where(rides, layout.silver, condition),
        summarize,
    )


def find_stale_days(
    spark: SparkSession, layout: Layout, summarize: Transform = daily_summary
) -> DataFrame:
    """Return the days where gold is out of sync with silver, e.g. after a run failed between the two stages.

    Requires a full scan of silver. Archived days are expected to remain in gold and are not reported as orphaned.
    """
    mismatches_df = find_summary_mismatches(
        read_table(spark, layout.gold), summarize(read_table(spark, layout.silver))
    )
    if not filesystem.exists(spark, layout.archive.location):
        return mismatches_df
    archived_df = (
        read_table(spark, layout.archive)
        .select(DAY, F.lit("orphaned").alias("fault"))
        .distinct()
    )
    return mismatches_df.join(archived_df, [DAY, "fault"], "left_anti")


def repair_stale_days(
    spark: SparkSession, layout: Layout, summarize: Transform = daily_summary
) -> DataFrame:
    """Rebuild only the gold days reported by ``find_stale_days`` and return them."""
    stale_df = materialize(find_stale_days(spark, layout, summarize)).rows
    rebuild_gold_days(spark, layout, collect_partition_keys(stale_df, [DAY]), summarize)
    return stale_df


def rebuild_gold_days(
    spark: SparkSession,
    layout: Layout,
    days: Collection[PartitionKey],
    summarize: Transform,
) -> None:
    """Recompute the given gold days from silver, deleting any that no longer exist in silver."""
    if not days:
        return
    summary_df = summarize(read_partitions(spark, layout.silver, days))
    if layout.gold.partition_by:
        replace_partitions(summary_df, layout.gold, days)
    else:
        replace_where(
            materialize(summary_df).rows,
            layout.gold,
            build_partition_filter([DAY], days),
        )
