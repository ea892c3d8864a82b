"""Approximate queries that trade accuracy for bounded memory, and sampling for exploratory analysis."""

from pyspark.sql import DataFrame, SparkSession

from ridelog.operators.distances import estimated_distance_percentiles
from ridelog.operators.sampling import stratified_sample
from ridelog.operators.sketches import (
    build_daily_route_sketches,
    estimate_distinct_routes,
    frequent_routes,
)
from ridelog.plans.layout import create_scratch_layout
from ridelog.queries.inputs import read_export_rides
from ridelog.schema import DAY
from ridelog.sinks.changes import upsert_summary
from ridelog.sources.tables import read_table


def approx_distinct_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct route counts per day, per month and overall from stored daily sketches."""
    sketch_table = create_scratch_layout(spark).table("route_sketches")
    upsert_summary(
        build_daily_route_sketches(read_export_rides(spark, data_dir)),
        sketch_table,
        [DAY],
    )
    return estimate_distinct_routes(read_table(spark, sketch_table))


def approx_distance_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median, 90th and 99th percentiles of distance per month and category."""
    return estimated_distance_percentiles(read_export_rides(spark, data_dir))


def approx_frequent_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return routes that account for at least 0.1% of all rides, with estimated counts."""
    return frequent_routes(read_export_rides(spark, data_dir))


def stratified_ride_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a deterministic, weighted 10% sample of rides that covers every day and category."""
    return stratified_sample(read_export_rides(spark, data_dir))
