"""Per-group ranking and percentiles that avoid sorting a whole group in a single task."""

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ridelog.functions.numbers import ceil_divide

# Buckets per unit of asinh(value), a signed log scale. Distances span fewer than 2,300 buckets, each 3% wide.
_LOG_BUCKETS = 32


def top_n_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column],
    n: int,
    rank: str | None = None,
    with_ties: bool = False,
) -> DataFrame:
    """Return the top ``n`` rows of each group, with their 1-based rank in the column named by ``rank``, if given.

    Spark applies the limit in every task before the shuffle, so a skewed group shuffles only ``n`` rows per task.

    Args:
        with_ties: Also keep rows that tie with the last selected row.
    """
    rank_expr = F.rank() if with_ties else F.row_number()
    ranked = df.withColumn(
        "_rank", rank_expr.over(Window.partitionBy(*keys).orderBy(*order_by))
    )
    top_rows = ranked.filter(F.col("_rank") <= n)
    return top_rows.withColumnRenamed("_rank", rank) if rank else top_rows.drop("_rank")


def with_positions(
    counts: DataFrame,
    keys: Sequence[str],
    bucket: Column,
    order_by: Sequence[Column | str],
) -> DataFrame:
    """Add the running count ``rows_before`` and group total ``group_rows`` to distinct rows weighted by ``copies``.

    Each group is sorted by ``bucket``, then by ``order_by``. Only a group's bucket totals go through a single task and
    each bucket is sorted separately, so parallelism scales with the number of buckets. The keys must not be null.
    """
    bucketed = counts.withColumn("_bucket", bucket)
    return _apply_bucket_offsets(
        bucketed, _compute_bucket_offsets(bucketed, keys), keys, order_by
    )


def exact_percentiles(
    counts: DataFrame, keys: Sequence[str], value_col: str, percents: Mapping[str, int]
) -> DataFrame:
    """Compute exact nearest-rank percentiles per group, with the number of non-null values as ``group_rows``.

    Percentile ``p`` of ``n`` values is the one at position ``ceil(p * n / 100)`` in ascending order, without
    interpolation. Values are split into narrow buckets, and only buckets that contain a target position are sorted.

    Args:
        counts: Pre-aggregated values with their frequency in ``copies``, so that few duplicates remain.
        keys: Non-null grouping columns. A group that has only null values gets null percentiles.
        percents: Maps each output column name to a percentile from 1 to 100.
    """
    numeric_value = F.col(value_col).cast("double")
    bucket = F.coalesce(F.floor(F.asinh(numeric_value) * _LOG_BUCKETS), F.lit(0))
    non_null_count = F.when(F.col(value_col).isNotNull(), F.col("copies")).otherwise(0)
    bucketed = counts.withColumns({"copies": non_null_count, "_bucket": bucket})

    def contains_percentile(offset_col: str, size_col: str, percent: int) -> Column:
        position = ceil_divide(F.col("group_rows") * percent, 100)
        return (F.col(offset_col) < position) & (
            position <= F.col(offset_col) + F.col(size_col)
        )

    is_target = reduce(
        or_,
        [
            contains_percentile("_offset", "_bucket_rows", percent)
            for percent in percents.values()
        ],
    )
    offsets = _compute_bucket_offsets(bucketed, keys).filter(
        is_target | (F.col("group_rows") == 0)
    )
    agg_exprs = [
        F.max(
            F.when(
                contains_percentile("rows_before", "copies", percent), F.col(value_col)
            )
        ).alias(name)
        for name, percent in percents.items()
    ]
    return (
        _apply_bucket_offsets(bucketed, offsets, keys, [value_col])
        .groupBy(*keys, "group_rows")
        .agg(*agg_exprs)
    )


def _compute_bucket_offsets(bucketed: DataFrame, keys: Sequence[str]) -> DataFrame:
    group_window = Window.partitionBy(*keys)
    bucket_size = F.col("_bucket_rows")
    return (
        bucketed.groupBy(*keys, "_bucket")
        .agg(F.sum("copies").alias("_bucket_rows"))
        .withColumn(
            "_offset",
            F.sum(bucket_size).over(group_window.orderBy("_bucket")) - bucket_size,
        )
        .withColumn("group_rows", F.sum(bucket_size).over(group_window))
    )


def _apply_bucket_offsets(
    bucketed: DataFrame,
    offsets: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
) -> DataFrame:
    running_window = (
        Window.partitionBy(*keys, "_bucket")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        bucketed.join(offsets, [*keys, "_bucket"])
        .withColumn(
            "rows_before",
            F.col("_offset") + F.sum("copies").over(running_window) - F.col("copies"),
        )
        .drop("_bucket", "_bucket_rows", "_offset")
    )
