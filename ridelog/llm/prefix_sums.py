"""Distributed prefix sums over a global sort order, without moving all rows to a single partition."""

import math
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ridelog.scratch import materialize_as_parquet
from ridelog.session import get_shuffle_partitions
from ridelog.sources.literals import create_literal_df

_MIN_PARTITION_ROWS = 10_000


class PrefixSums(NamedTuple):
    """The input rows with their prefix sum columns, and the grand total of each summed value."""

    rows: DataFrame
    totals: dict[str, int | float]


def compute_prefix_sums(
    df: DataFrame, order_by: Sequence[Column | str], **values: Column
) -> PrefixSums:
    """Add an exclusive prefix sum column for each named expression in ``values``, which must be non-null.

    Rows are range-partitioned and summed within each partition. Only the partition totals (at most
    ``spark.sql.shuffle.partitions``) are collected and joined back as offsets. Ties keep their input order and may
    span partitions. The input is materialized twice, so pass only the columns you need.
    """
    spark = df.sparkSession
    materialized = materialize_as_parquet(
        df.withColumn("_tie", F.monotonically_increasing_id())
    )
    num_partitions = max(
        1,
        min(
            get_shuffle_partitions(spark),
            math.ceil(materialized.count / _MIN_PARTITION_ROWS),
        ),
    )
    partitioned_df = materialized.rows.repartitionByRange(
        num_partitions, *order_by, "_tie"
    ).withColumn("_range", F.spark_partition_id())
    preceding_window = (
        Window.partitionBy("_range")
        .orderBy(*order_by, "_tie")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    local_sum_cols = {
        name: F.coalesce(F.sum(value).over(preceding_window), F.lit(0))
        for name, value in values.items()
    }
    # Spark resamples range boundaries for every job, so materialize before relying on the partition ids.
    local_sums_df = materialize_as_parquet(
        partitioned_df.withColumns(local_sum_cols).drop("_tie")
    ).rows

    partition_totals_df = local_sums_df.groupBy("_range").agg(
        *[F.sum(value).alias(f"_{name}") for name, value in values.items()]
    )
    offsets, totals = [], [0] * len(values)
    for partition_id, *subtotals in sorted(partition_totals_df.collect()):
        offsets.append([partition_id, *totals])
        totals = [total + subtotal for total, subtotal in zip(totals, subtotals)]
    joined_df = local_sums_df.join(
        F.broadcast(create_literal_df(spark, offsets, partition_totals_df.schema)),
        "_range",
    )
    global_sums_df = joined_df.withColumns(
        {name: F.col(name) + F.col(f"_{name}") for name in values}
    )
    return PrefixSums(
        global_sums_df.drop(*partition_totals_df.columns), dict(zip(values, totals))
    )
