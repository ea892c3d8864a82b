"""Distribution statistics for ride distances."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from ridelog.functions.dates import month_key
from ridelog.operators.parsing import count_distances, with_distance
from ridelog.operators.ranking import exact_percentiles, top_n_per_group
from ridelog.operators.skew import join_lookup
from ridelog.schema import DAY, DISTANCE_TYPE, ROUTE, TOTAL_DISTANCE_TYPE
from ridelog.scratch import materialize

PERCENTILES = {"p50_dist": 50, "p90_dist": 90, "p99_dist": 99}


def distance_percentiles(
    rides: DataFrame, percents: Mapping[str, int] = PERCENTILES
) -> DataFrame:
    """Compute exact distance percentiles per day, with the number of non-null distances as ``measured_rides``."""
    percentiles = exact_percentiles(
        count_distances(rides, [DAY]), [DAY], "distance", percents
    )
    return percentiles.withColumnRenamed("group_rows", "measured_rides")


def estimated_distance_percentiles(
    rides: DataFrame, percents: Mapping[str, int] = PERCENTILES, accuracy: int = 5000
) -> DataFrame:
    """Estimate distance percentiles per month and category with mergeable sketches (rank error <= ``1 / accuracy``)."""
    fractions = [percent / 100 for percent in percents.values()]
    stats = (
        with_distance(rides)
        .groupBy(month_key("data_inicio").alias("month_key"), "categoria")
        .agg(
            F.count("distance").alias("measured_rides"),
            F.min("distance").alias("least"),
            F.max("distance").alias("greatest"),
            F.percentile_approx(
                F.col("distance").cast("double"), fractions, accuracy
            ).alias("found"),
        )
    )
    # Clamp to the min and max: the sketch holds doubles, which can fall just outside a high-precision decimal range.
    approx_percentiles = F.col("found").cast(ArrayType(TOTAL_DISTANCE_TYPE))
    estimates = [
        F.greatest("least", F.least("greatest", approx_percentiles[index]))
        .cast(DISTANCE_TYPE)
        .alias(name)
        for index, name in enumerate(percents)
    ]
    return stats.filter(F.col("measured_rides") > 0).select(
        "month_key", "categoria", "measured_rides", *estimates
    )


def longest_rides(rides: DataFrame, count: int = 3) -> DataFrame:
    """Return the ``count`` longest rides per day with their ``ride_rank``. Ties are broken by start time and route.

    A first pass finds each day's top distances, so that only the rides with those distances have to be sorted.
    """
    distances = count_distances(rides, [DAY]).dropna(subset="distance").drop("copies")
    top_distances = top_n_per_group(
        distances, [DAY], [F.desc("distance")], count, with_ties=True
    )
    candidates = join_lookup(rides, materialize(top_distances), [DAY, "distancia"])
    tiebreakers = ["data_inicio", *ROUTE]
    ranked = top_n_per_group(
        candidates,
        [DAY],
        [F.desc("distance"), *map(F.asc_nulls_last, tiebreakers)],
        count,
        "ride_rank",
    )
    return ranked.select(DAY, "ride_rank", "distance", *tiebreakers)
