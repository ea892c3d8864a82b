"""Parsing of the stored distance and time strings into additional typed columns."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridelog.functions.dates import ride_minutes, parse_ride_time
from ridelog.functions.numbers import parse_distance


def with_distance(rides: DataFrame) -> DataFrame:
    """Add a numeric ``distance``, which is null if the value cannot be parsed."""
    return with_column_evaluated_once(rides, "distance", parse_distance("distancia"))


def count_distances(rides: DataFrame, keys: Sequence[Column | str]) -> DataFrame:
    """Count rides per group and distance string as ``copies``, then parse ``distance`` once per aggregated row."""
    return with_distance(
        rides.groupBy(*keys, "distancia").agg(F.count("*").alias("copies"))
    )


def with_start_time(rides: DataFrame) -> DataFrame:
    """Add ``started_at`` as a timestamp without time zone, which is null if the start time is invalid."""
    return with_column_evaluated_once(
        rides, "started_at", parse_ride_time("data_inicio")
    )


def with_duration(rides: DataFrame) -> DataFrame:
    """Add ``started_at``, ``ended_at`` and the duration in ``minutes``, which is null if implausible."""
    with_timestamps = with_column_evaluated_once(
        with_start_time(rides), "ended_at", parse_ride_time("data_fim")
    )
    return with_timestamps.withColumn("minutes", ride_minutes("started_at", "ended_at"))


def with_column_evaluated_once(
    df: DataFrame, name: str, expression: Column
) -> DataFrame:
    """Add a column from an expensive expression, evaluating it only once per row.

    With a plain ``withColumn``, Spark inlines the expression into every filter that references the column. It does not
    push those filters through a generator, so a single-element ``explode`` prevents re-evaluation. It also starts a
    new method in the generated code, which keeps each method small enough for the JVM to compile.
    """
    return df.withColumn(name, F.explode(F.array(expression)))
