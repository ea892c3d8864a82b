"""Transforms that clean raw ride records.

A *transform* is any function from a DataFrame to a DataFrame. The ones here can be chained with your own.
"""

from collections import Counter
from collections.abc import Callable, Iterable, Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridelog.errors import ValidationError
from ridelog.functions.dates import day_key, parse_ride_time
from ridelog.functions.numbers import parse_distance, repair_distance
from ridelog.functions.text import column_named, normalize_label
from ridelog.operators.parsing import with_column_evaluated_once
from ridelog.schema import BUSINESS, DAY, PERSONAL, REQUIRED_VALUES

Transform = Callable[[DataFrame], DataFrame]

LABEL_COLUMNS = ("categoria", "proposito")
OTHER_KIND = "outra"


def apply_transforms(df: DataFrame, transforms: Iterable[Transform]) -> DataFrame:
    """Apply the transforms in order. Spark collapses a chain of column transforms into one projection."""
    return reduce(DataFrame.transform, transforms, df)


def add_day_key(source_col: str = "data_inicio", target_col: str = DAY) -> Transform:
    """Return a transform that adds a day key derived from a time column."""
    return lambda df: df.withColumn(target_col, day_key(column_named(source_col)))


def lowercase_values(*columns: str) -> Transform:
    """Return a transform that lowercases the values of the given string columns."""
    return lambda df: df.withColumns(
        {name: F.lower(column_named(name)) for name in columns}
    )


def lowercase_column_names(df: DataFrame) -> DataFrame:
    """Lowercase all column names. Raises ``ValidationError`` if that would create duplicate names."""
    names = [name.lower() for name in df.columns]
    duplicates = sorted(name for name, count in Counter(names).items() if count > 1)
    if duplicates:
        raise ValidationError(
            f"columns differ only in letter case: {', '.join(duplicates)}"
        )
    return df.toDF(*names)


def is_complete(columns: Sequence[str] = REQUIRED_VALUES) -> Column:
    """Return a predicate that all the columns are non-null. Unlike ``dropna``, it is pushed down to the Parquet scan."""
    return reduce(and_, [column_named(name).isNotNull() for name in columns])


def clean_rides(raw: DataFrame) -> DataFrame:
    """Apply the silver rules: drop rows with a null start, category or distance, lowercase labels and add the day key.

    Nothing is trimmed, validated or deduplicated, and extra columns pass through.
    """
    return apply_transforms(
        raw.filter(is_complete()), [lowercase_values(*LABEL_COLUMNS), add_day_key()]
    )


def with_reject_reason(raw: DataFrame) -> DataFrame:
    """Apply the strict silver rules, returning every row with a ``reject_reason`` that is null for valid rides.

    Valid rides have a parseable start time and a non-negative distance, and are cleaned as in ``clean_rides``.
    Rejected rows keep their original values and have a null day key.
    """
    has_valid_distance = (parse_distance("distancia") >= 0).eqNullSafe(True)
    reason = (
        F.when(~is_complete(), "missing_value")
        .when(parse_ride_time("data_inicio").isNull(), "bad_start")
        .when(~has_valid_distance, "bad_distance")
    )
    is_valid = F.col("reject_reason").isNull()
    cleaned_cols = {
        name: F.when(is_valid, F.lower(name)).otherwise(F.col(name))
        for name in LABEL_COLUMNS
    }
    cleaned_cols[DAY] = F.when(is_valid, day_key("data_inicio"))
    return with_column_evaluated_once(raw, "reject_reason", reason).withColumns(
        cleaned_cols
    )


def repair_rides(rides: DataFrame) -> DataFrame:
    """Strip accents and padding from the labels, and commas and units from the distance."""
    labels = {name: normalize_label(name) for name in LABEL_COLUMNS}
    return rides.withColumns(labels | {"distancia": repair_distance("distancia")})


def with_ride_kind(rides: DataFrame) -> DataFrame:
    """Add ``ride_kind``, suitable as a partition key: the category if business or personal, otherwise ``outra``."""
    is_known_category = F.col("categoria").isin(BUSINESS, PERSONAL)
    return rides.withColumn(
        "ride_kind", F.when(is_known_category, F.col("categoria")).otherwise(OTHER_KIND)
    )
