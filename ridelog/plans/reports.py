"""Registry of named reports that run on the stored layers."""

from collections.abc import Callable
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from ridelog.errors import ValidationError
from ridelog.models import duration, forecast, labels, rules, segments
from ridelog.operators import (
    distances,
    duplicates,
    exploration,
    network,
    quality,
    routes,
    sampling,
    sketches,
    summary,
    timeline,
    usage,
)
from ridelog.plans.layout import Layout
from ridelog.sources.tables import read_table


@dataclass(frozen=True)
class Report:
    """A report computed from a single layer.

    Attributes:
        needs_cutoff: Whether ``compute`` also takes the cutoff date that splits rides into training and scoring sets.
    """

    compute: Callable[..., DataFrame]
    purpose: str
    layer: str = "silver"
    needs_cutoff: bool = False


def _estimate_distinct_routes(rides: DataFrame) -> DataFrame:
    return sketches.estimate_distinct_routes(sketches.build_daily_route_sketches(rides))


REPORTS = {
    "nulls": Report(
        quality.null_counts,
        "nulls per column, and the rows that cleaning drops",
        "bronze",
    ),
    "profile": Report(
        quality.profile_columns,
        "distinct, blank, longest and commonest values per column",
        "bronze",
    ),
    "reconciliation": Report(
        quality.reconcile_layers, "why the layers' counts differ, per day", "bronze"
    ),
    "partitions": Report(
        exploration.day_census, "size of each day, and keys that are no dates"
    ),
    "copies": Report(
        duplicates.count_copies, "each distinct ride with the times it was exported"
    ),
    "missing-days": Report(
        timeline.calendar_gaps, "runs of days that need a back-fill", "gold"
    ),
    "distance-outliers": Report(
        routes.implausible_distances, "rides far longer or shorter than their route"
    ),
    "periods": Report(
        summary.period_summary, "the summary by day, month, year and in total"
    ),
    "places": Report(summary.place_summary, "the daily summary per start place"),
    "features": Report(timeline.daily_features, "daily inputs for usage models"),
    "unusual-days": Report(
        timeline.unusual_days, "days far from their weekday's usual count"
    ),
    "percentiles": Report(
        distances.distance_percentiles, "exact distance percentiles per day"
    ),
    "estimated-percentiles": Report(
        distances.estimated_distance_percentiles, "percentiles per month and category"
    ),
    "longest-rides": Report(
        distances.longest_rides, "the rides behind each day's maximum"
    ),
    "purposes": Report(
        usage.purpose_shares, "share of every purpose per month and category"
    ),
    "hours": Report(usage.hour_of_week_demand, "rides in each hour of the week"),
    "durations": Report(usage.duration_and_speed, "duration and speed per day"),
    "peaks": Report(
        usage.peak_concurrency, "the most rides under way at once, per day"
    ),
    "top-routes": Report(routes.top_routes, "each month's most used routes"),
    "frequent-routes": Report(
        sketches.frequent_routes, "routes with a thousandth of all rides, from a sketch"
    ),
    "distinct-routes": Report(
        _estimate_distinct_routes, "estimated number of different routes per period"
    ),
    "flow-balance": Report(routes.flow_balance, "where cars pile up or run short"),
    "place-rank": Report(
        network.rank_places, "places by the traffic that flows to them"
    ),
    "service-areas": Report(network.connected_areas, "sets of places that rides link"),
    "hub-distances": Report(
        network.distances_from_hub, "shortest distances from the busiest place"
    ),
    "sample": Report(
        sampling.stratified_sample, "a weighted tenth of every day and category"
    ),
    "segments": Report(
        segments.usage_segments, "five usage patterns by hour, weekend and distance"
    ),
    "rules": Report(
        rules.purpose_rules, "categories and places that go with a purpose"
    ),
    "predict-category": Report(
        labels.predict_categories,
        "business or personal, for later rides",
        needs_cutoff=True,
    ),
    "predict-purpose": Report(
        labels.suggest_purposes,
        "a purpose for rides that declare none",
        needs_cutoff=True,
    ),
    "predict-duration": Report(
        duration.predict_durations,
        "the minutes that later rides take",
        needs_cutoff=True,
    ),
    "forecast": Report(
        forecast.forecast_demand, "a month of daily demand", needs_cutoff=True
    ),
}


def run_report(
    spark: SparkSession, layout: Layout, name: str, cutoff: date | None = None
) -> DataFrame:
    """Run the named report from ``REPORTS`` on the layout's stored tables."""
    report = REPORTS[name]
    if report.needs_cutoff and cutoff is None:
        raise ValidationError(f"report {name} needs a cutoff date")
    layer_df = read_table(spark, layout.layers[report.layer])
    return (
        report.compute(layer_df, cutoff)
        if report.needs_cutoff
        else report.compute(layer_df)
    )
