"""Archival of expired silver partitions. Gold keeps those days, as its stage only overwrites days present in silver."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridelog.functions.dates import parse_day_key
from ridelog.functions.text import column_named
from ridelog.plans.layout import Layout
from ridelog.schema import DAY
from ridelog.sinks.tables import prepare_for_write, rewrite_partitions, write_table
from ridelog.sources.tables import collect_partition_keys, read_partitions, read_table


def archive_days(spark: SparkSession, layout: Layout, cutoff: date) -> int:
    """Move day partitions before ``cutoff`` from silver to the archive and return the number of rows appended.

    Partition keys that are not valid dates never expire, and retained partitions are not rewritten. An interrupted run
    is safe to retry: partitions are dropped from silver only after they are archived, and archive writes are
    append-only and skip rows that are already archived.
    """
    schema = read_table(spark, layout.silver).schema
    for table in (layout.silver, layout.archive):
        prepare_for_write(spark, table, schema)
    silver_df = read_table(spark, layout.silver)
    expired_days = collect_partition_keys(
        silver_df.filter(
            parse_day_key(DAY).isNotNull() & (F.col(DAY) < cutoff.isoformat())
        ),
        [DAY],
    )
    if not expired_days:
        return 0
    days_in_archive = collect_partition_keys(
        read_partitions(spark, layout.archive, expired_days), [DAY]
    )
    to_archive_df = read_partitions(
        spark, layout.silver, expired_days - days_in_archive
    )
    if days_in_archive:
        unarchived_df = _find_unarchived_rides(
            read_partitions(spark, layout.silver, days_in_archive),
            read_partitions(spark, layout.archive, days_in_archive),
        )
        to_archive_df = to_archive_df.unionByName(unarchived_df)
    archived_count = write_table(to_archive_df, layout.archive, "append")
    rewrite_partitions(silver_df.limit(0), layout.silver, expired_days)
    return archived_count


def count_retained_rides(spark: SparkSession, layout: Layout) -> DataFrame:
    """Return daily ride counts for reconciliation: ``silver_rides`` + ``archived_rides`` should equal ``gold_rides``."""
    counts = {
        "silver_rides": read_table(spark, layout.silver).groupBy(DAY).count(),
        "archived_rides": read_table(spark, layout.archive).groupBy(DAY).count(),
        "gold_rides": read_table(spark, layout.gold).select(
            DAY, F.col("qt_corr").alias("count")
        ),
    }
    silver_df, archived_df, gold_df = (
        df.withColumn("place", F.lit(name)) for name, df in counts.items()
    )
    return (
        silver_df.union(archived_df)
        .union(gold_df)
        .groupBy(DAY)
        .pivot("place", list(counts))
        .sum("count")
        .fillna(0)
    )


def _find_unarchived_rides(rides: DataFrame, archived_df: DataFrame) -> DataFrame:
    """Return rides not yet archived, preserving duplicates. Handles columns added to silver since archiving."""
    aligned_df = archived_df.unionByName(rides.limit(0), allowMissingColumns=True)
    return rides.exceptAll(aligned_df.select(*map(column_named, rides.columns)))
