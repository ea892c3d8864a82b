"""Approximate route statistics from bounded-size sketches. Only the sketches are shuffled, never the routes."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridelog.functions.dates import periods_of
from ridelog.operators.routes import filter_known_routes
from ridelog.schema import DAY, ROUTE

# Sketches are merged in two stages so that no single task has to merge a sketch from every other task.
_MERGE_GROUPS = 256


def build_daily_route_sketches(rides: DataFrame, precision: int = 14) -> DataFrame:
    """Build a HyperLogLog ``sketch`` of each day's routes, with the exact count of rides that have a known route.

    A sketch has ``2 ** precision`` registers; the default uses at most 16 KB with a relative error of about 0.8%.
    """
    return (
        filter_known_routes(rides)
        .groupBy(DAY)
        .agg(
            F.count("*").alias("rides"),
            F.hll_sketch_agg(F.xxhash64(*ROUTE), precision).alias("sketch"),
        )
    )


def estimate_distinct_routes(sketches: DataFrame) -> DataFrame:
    """Estimate the distinct route count per day, per month and overall, using only the daily sketches."""
    return (
        sketches.select(
            "rides", "sketch", F.inline(periods_of(DAY, "day", "month", "total"))
        )
        .groupBy("grain", "period_key")
        .agg(
            F.sum("rides").alias("rides"),
            F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("routes_estimate"),
        )
    )


def frequent_routes(rides: DataFrame, one_in: int = 1000) -> DataFrame:
    """Find, in a single pass, every route that accounts for at least one in ``one_in`` rides with a known route.

    A frequent-items sketch with ``m`` counters never undercounts, and overcounts by at most ``3.5 / m`` of all rides.
    The sketch is sized to keep this error below a quarter of the threshold.
    """
    num_counters = 2 ** math.ceil(math.log2(14 * one_in))
    max_items_tracked = F.lit(num_counters * 3 // 4)
    partial_sketches = (
        filter_known_routes(rides)
        .select(
            F.to_json(F.array(*ROUTE)).alias("route"),
            F.pmod(F.spark_partition_id(), _MERGE_GROUPS).alias("group"),
        )
        .groupBy("group")
        .agg(
            F.call_function(
                "approx_top_k_accumulate", F.col("route"), max_items_tracked
            ).alias("sketch"),
            F.count("*").alias("rides"),
        )
    )
    merged_sketch = partial_sketches.groupBy(F.lit("all").alias("scope")).agg(
        F.call_function(
            "approx_top_k_combine", F.col("sketch"), max_items_tracked
        ).alias("sketch"),
        F.sum("rides").alias("total_rides"),
    )
    places = F.from_json("item", "array<string>")
    return (
        merged_sketch.select(
            F.inline(
                F.call_function(
                    "approx_top_k_estimate", F.col("sketch"), max_items_tracked
                )
            ),
            "total_rides",
        )
        .filter(F.col("count") * one_in >= F.col("total_rides"))
        .select(
            places[0].alias("local_inicio"),
            places[1].alias("local_fim"),
            F.col("count").alias("rides_estimate"),
            "total_rides",
        )
    )
