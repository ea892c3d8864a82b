"""Rollback of a batch, even after later batches have been loaded.

Each numbered batch records its days in ``delivered_days``, after backing up the rides it will overwrite to
``replaced_rides`` under their source batch number. Only redelivered days are therefore stored twice.
Rows that were in silver before the first numbered batch have a null batch number. From then on, every batch must be
numbered, in increasing order.

Each file in silver or ``replaced_rides`` contains a single day, so rides are copied between the two without a shuffle.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ridelog.errors import ValidationError
from ridelog.operators.cleaning import Transform
from ridelog.operators.skew import join_lookup
from ridelog.operators.summary import daily_summary
from ridelog.plans.layout import Layout
from ridelog.plans.refresh import rebuild_gold_days
from ridelog.schema import BATCH_SCHEMA, DAY, SILVER_SCHEMA
from ridelog.scratch import materialize
from ridelog.sinks.tables import prepare_for_write, replace_partitions, write_table
from ridelog.sources.literals import create_literal_df
from ridelog.sources.tables import (
    build_partition_filter,
    collect_partition_keys,
    read_partitions,
    read_table,
)

_DELIVERED_DAYS_SCHEMA = StructType([SILVER_SCHEMA[DAY], BATCH_SCHEMA["batch_no"]])
_REPLACED_RIDES_SCHEMA = StructType([*SILVER_SCHEMA, BATCH_SCHEMA["batch_no"]])


def deliver_days(rides: DataFrame, layout: Layout, batch_no: int) -> int:
    """Overwrite the batch's silver partitions, backing them up for ``withdraw``. Return the number of rows written."""
    spark = rides.sparkSession
    prepare_for_write(spark, layout.silver, rides.schema)
    days = collect_partition_keys(rides, [DAY])
    source_batches = materialize(
        get_source_batch_by_day(spark, layout).filter(
            build_partition_filter([DAY], days)
        ),
        newest=F.max("batch_no"),
    )
    if source_batches.count and source_batches.metrics["newest"] > batch_no:
        raise ValidationError(
            f"delivery {batch_no} would replace days of the later {source_batches.metrics['newest']}"
        )
    existing_df = join_lookup(
        read_partitions(spark, layout.silver, days), source_batches, [DAY], "left"
    )
    # Days already tagged with this batch number were backed up by a previous attempt.
    write_table(
        existing_df.filter(~F.col("batch_no").eqNullSafe(batch_no)),
        layout.replaced_rides,
        rebalance=False,
    )
    delivered_days_df = create_literal_df(
        spark, [(*day, batch_no) for day in days], _DELIVERED_DAYS_SCHEMA
    )
    write_table(delivered_days_df, layout.delivered_days, "append", rebalance=False)
    return write_table(rides, layout.silver)


def withdraw(
    spark: SparkSession,
    layout: Layout,
    batch_no: int,
    summarize: Transform = daily_summary,
) -> int:
    """Roll back a batch in silver and gold and return the number of days changed.

    Each of its day partitions is restored from backup, or dropped if this batch created it. Partitions overwritten by a
    later batch are left unchanged. An unknown or already rolled-back batch number is a no-op. The batch's
    ``delivered_days`` entries are deleted last, so an interrupted rollback is safe to retry.
    """
    days = collect_partition_keys(
        get_source_batch_by_day(spark, layout).filter(F.col("batch_no") == batch_no),
        [DAY],
    )
    if days:
        other_batch_no = F.when(F.col("batch_no") != batch_no, F.col("batch_no"))
        batches_by_day = (
            read_table(spark, layout.delivered_days)
            .filter(build_partition_filter([DAY], days))
            .groupBy(DAY)
        )
        backup_keys = collect_partition_keys(
            batches_by_day.agg(F.max(other_batch_no).alias("batch_no")),
            layout.replaced_rides.partition_by,
        )
        prepare_for_write(spark, layout.replaced_rides, _REPLACED_RIDES_SCHEMA)
        restored_df = read_partitions(spark, layout.replaced_rides, backup_keys).drop(
            "batch_no"
        )
        replace_partitions(restored_df, layout.silver, days, rebalance=False)
        rebuild_gold_days(spark, layout, days, summarize)
    replace_partitions(
        create_literal_df(spark, [], _DELIVERED_DAYS_SCHEMA),
        layout.delivered_days,
        [(batch_no,)],
    )
    return len(days)


def get_source_batch_by_day(spark: SparkSession, layout: Layout) -> DataFrame:
    """Return the latest ``batch_no`` for each day written by a numbered batch."""
    prepare_for_write(spark, layout.delivered_days, _DELIVERED_DAYS_SCHEMA)
    return (
        read_table(spark, layout.delivered_days)
        .groupBy(DAY)
        .agg(F.max("batch_no").alias("batch_no"))
    )
