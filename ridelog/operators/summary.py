"""The daily summary and its variants.

==================  ============================================================
qt_corr             rides
qt_corr_neg         business rides
qt_corr_pess        personal rides
vl_max_dist         maximum distance
vl_min_dist         minimum distance
vl_avg_dist         mean distance
qt_corr_reuni       rides to a meeting
qt_corr_nao_reuni   rides with any other non-null purpose
==================  ============================================================

A ride with an unparseable distance is included in the counts but excluded from the distance statistics.

Summaries are built in three steps. The five *counts* are pre-aggregated by raw distance string. *Totals* add the min,
max and sum of the parsed distances, and roll up exactly to coarser grains. *Measures* are the published form of totals.
Distance strings repeat heavily within a day, so pre-aggregating avoids most of the decimal arithmetic.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridelog.functions.dates import periods_of
from ridelog.functions.numbers import parse_distance, rounded_mean
from ridelog.functions.text import column_named
from ridelog.operators.cleaning import repair_rides
from ridelog.schema import (
    BUSINESS,
    DAY,
    MEASURES,
    MEETING,
    PERSONAL,
    PUBLISHED_DISTANCE_TYPE,
)


@dataclass(frozen=True)
class Labels:
    """The category and purpose values to count. They must match exactly."""

    business: str = BUSINESS
    personal: str = PERSONAL
    meeting: str = MEETING


@dataclass(frozen=True)
class SummaryColumns:
    """Input and output column names for the summary.

    Attributes:
        measure: Column of numbers or numeric strings to compute the max, min and mean of.
        outputs: Aliases for output columns, such as ``{"vl_avg_dist": "mean_fare"}``.
    """

    day: str = DAY
    category: str = "categoria"
    purpose: str = "proposito"
    measure: str = "distancia"
    outputs: Mapping[str, str] = field(default_factory=dict)


STANDARD_COLUMNS = SummaryColumns()
STANDARD_LABELS = Labels()
UNACCENTED_LABELS = Labels(meeting="reuniao")

_COUNT_COLUMNS = tuple(name for name in MEASURES if name.startswith("qt_"))
_MIN_MAX_COLUMNS = ("longest", "shortest")


def daily_summary(
    rides: DataFrame,
    also_by: Sequence[str] = (),
    labels: Labels = STANDARD_LABELS,
    count_type: str = "int",
    columns: SummaryColumns = STANDARD_COLUMNS,
) -> DataFrame:
    """Aggregate rides to one row per day with the eight measures. Supports streaming DataFrames.

    Args:
        also_by: Additional columns to group by.
        count_type: Use ``bigint`` if a group can exceed 2,147,483,647 rides; ``int`` raises an error on overflow.
        columns: Input columns to summarise and aliases for the output columns.
    """
    keys = [column_named(name) for name in (columns.day, *also_by)]
    # Skip pre-aggregation for streaming queries, which allow only one aggregation.
    counts = (
        _with_count_indicators(rides, labels, columns)
        if rides.isStreaming
        else _aggregate_counts(rides, keys, labels, columns)
    )
    summary = _merge_totals(
        _with_distance_totals(counts, columns.measure), keys
    ).select(*keys, *_measure_exprs(count_type))
    return (
        summary.toDF(*[columns.outputs.get(name, name) for name in summary.columns])
        if columns.outputs
        else summary
    )


def aggregate_ride_totals(rides: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute mergeable totals per group. Store partial-day totals to summarise days without rereading the rides."""
    return _merge_totals(_with_distance_totals(_with_count_indicators(rides)), keys)


def summarize_totals(totals: DataFrame, count_type: str = "int") -> DataFrame:
    """Build the daily summary from ``aggregate_ride_totals`` output whose grouping keys include the day."""
    return _merge_totals(totals, [DAY]).select(DAY, *_measure_exprs(count_type))


def place_summary(rides: DataFrame) -> DataFrame:
    """Build the daily summary per start place.

    Distances rarely repeat at this grain, so this skips pre-aggregation and uses a single shuffle.
    """
    keys = [DAY, "local_inicio"]
    return _merge_totals(
        _with_distance_totals(_with_count_indicators(rides)), keys
    ).select(*keys, *_measure_exprs("int"))


def repaired_daily_summary(rides: DataFrame, count_type: str = "int") -> DataFrame:
    """Build the daily summary after normalizing labels like ``' Negócio'`` and distances like ``'4,3 km'``."""
    return daily_summary(
        repair_rides(rides), labels=UNACCENTED_LABELS, count_type=count_type
    )


def text_order_daily_summary(rides: DataFrame, count_type: str = "int") -> DataFrame:
    """Build the daily summary with lexicographic max and min distances, so ``'9'`` is greater than ``'100'``.

    Use this only for compatibility with tables that were published that way.
    """
    totals = _with_distance_totals(_aggregate_counts(rides, [DAY])).withColumns(
        dict.fromkeys(_MIN_MAX_COLUMNS, F.col("distancia"))
    )
    daily_totals = _merge_totals(totals, [DAY]).withColumns(
        {name: parse_distance(name) for name in _MIN_MAX_COLUMNS}
    )
    return daily_totals.select(DAY, *_measure_exprs(count_type))


def period_summary(rides: DataFrame) -> DataFrame:
    """Roll up the daily totals into measures per day, month, year and overall."""
    keys = ["grain", "period_key"]
    daily_totals = _merge_totals(
        _with_distance_totals(_aggregate_counts(rides, [DAY])), [DAY]
    )
    per_period = daily_totals.select(
        "*", F.inline(periods_of(DAY, "day", "month", "year", "total"))
    )
    return _merge_totals(per_period, keys).select(*keys, *_measure_exprs("bigint"))


def _with_count_indicators(
    rides: DataFrame,
    labels: Labels = STANDARD_LABELS,
    columns: SummaryColumns = STANDARD_COLUMNS,
) -> DataFrame:
    return rides.withColumns(
        _count_indicators(labels, columns.category, columns.purpose)
    )


def _aggregate_counts(
    rides: DataFrame,
    keys: Sequence[Column | str],
    labels: Labels = STANDARD_LABELS,
    columns: SummaryColumns = STANDARD_COLUMNS,
) -> DataFrame:
    return (
        _with_count_indicators(rides, labels, columns)
        .groupBy(*keys, column_named(columns.measure))
        .agg(*_sum_exprs(*_COUNT_COLUMNS))
    )


def _with_distance_totals(
    counts: DataFrame, measure: str = STANDARD_COLUMNS.measure
) -> DataFrame:
    distance = F.col("_distance")
    ride_count = F.col("qt_corr")
    # Rounding preserves ordering, and Spark compares decimals of up to 18 digits as plain integers.
    min_max_exprs = dict.fromkeys(_MIN_MAX_COLUMNS, distance.cast("decimal(18,2)"))
    sums = {
        "distance_sum": distance * ride_count,
        "distance_count": F.when(distance.isNotNull(), ride_count),
    }
    parsed_distance = parse_distance(column_named(measure).cast("string"))
    return counts.withColumn("_distance", parsed_distance).withColumns(
        min_max_exprs | sums
    )


def _merge_totals(totals: DataFrame, keys: Sequence[Column | str]) -> DataFrame:
    return totals.groupBy(*keys).agg(
        *_sum_exprs(*_COUNT_COLUMNS, "distance_sum", "distance_count"),
        F.max("longest").alias("longest"),
        F.min("shortest").alias("shortest"),
    )


def _sum_exprs(*names: str) -> list[Column]:
    return [F.expr(f"sum({name}) AS {name}") for name in names]


# Cache the expressions below: building them takes hundreds of JVM calls, which a stream would repeat every micro-batch.
@cache
def _count_indicators(
    labels: Labels, category_name: str, purpose_name: str
) -> dict[str, Column]:
    category = column_named(category_name)
    purpose = column_named(purpose_name)
    conditions = {
        "qt_corr": F.lit(True),
        "qt_corr_neg": category == labels.business,
        "qt_corr_pess": category == labels.personal,
        "qt_corr_reuni": purpose == labels.meeting,
        "qt_corr_nao_reuni": purpose != labels.meeting,
    }
    return {
        name: F.when(condition, 1).otherwise(0)
        for name, condition in conditions.items()
    }


@cache
def _measure_exprs(count_type: str) -> tuple[Column, ...]:
    overflow_error = F.raise_error(
        F.lit(f"a ride count does not fit {count_type}; use count_type='bigint'")
    )
    measures = {
        name: F.coalesce(F.col(name).try_cast(count_type), overflow_error)
        for name in _COUNT_COLUMNS
    } | {
        "vl_max_dist": F.col("longest").try_cast(PUBLISHED_DISTANCE_TYPE),
        "vl_min_dist": F.col("shortest").try_cast(PUBLISHED_DISTANCE_TYPE),
        "vl_avg_dist": rounded_mean(F.col("distance_sum"), F.col("distance_count")),
    }
    return tuple(measures[name].alias(name) for name in MEASURES)
