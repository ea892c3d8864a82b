"""Route and place statistics. A route is an ordered pair of non-null start and end places, compared by exact match."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ridelog.functions.dates import month_key
from ridelog.functions.numbers import ceil_divide
from ridelog.operators.cleaning import is_complete
from ridelog.operators.parsing import count_distances, with_distance
from ridelog.operators.ranking import exact_percentiles, top_n_per_group
from ridelog.operators.skew import join_lookup, split_by_hot_keys
from ridelog.schema import BUSINESS, ROUTE
from ridelog.scratch import materialize

_MEDIAN_COLUMNS = (*ROUTE, "route_rides", "route_median")


def filter_known_routes(rides: DataFrame) -> DataFrame:
    """Return the rides that have both a start and an end place."""
    return rides.filter(is_complete(ROUTE))


def route_medians(rides: DataFrame) -> DataFrame:
    """Compute the exact lower median (``route_median``) and count (``route_rides``) of positive distances per route.

    Most routes have few rides and are sorted in a single shuffle. Hot routes use ``exact_percentiles``, which needs
    more stages but never processes an entire route in one task.
    """
    hot_rides, cold_rides = split_by_hot_keys(filter_known_routes(rides), ROUTE)
    return (
        _mark_medians(cold_rides)
        .dropna(subset="route_median")
        .select(*_MEDIAN_COLUMNS)
        .union(_hot_route_medians(hot_rides))
    )


def implausible_distances(
    rides: DataFrame, factor: int = 3, min_rides: int = 5
) -> DataFrame:
    """Return rides that are more than ``factor`` times longer or shorter than their route's median distance.

    Routes with fewer than ``min_rides`` positive distances are skipped.
    """
    hot_rides, cold_rides = split_by_hot_keys(filter_known_routes(rides), ROUTE)
    rides_with_medians = (
        _mark_medians(cold_rides)
        .withColumn(
            "route_median", F.max("route_median").over(Window.partitionBy(*ROUTE))
        )
        .unionByName(
            join_lookup(
                _filter_positive_distances(hot_rides),
                materialize(_hot_route_medians(hot_rides)),
                ROUTE,
            )
        )
    )
    distance = F.col("distance")
    median = F.col("route_median")
    return (
        rides_with_medians.filter(F.col("route_rides") >= min_rides)
        .filter((distance > median * factor) | (distance * factor < median))
        .select(*ROUTE, "data_inicio", "distance", "route_median", "route_rides")
    )


def top_routes(rides: DataFrame, count: int = 10) -> DataFrame:
    """Return each month's top routes by ride count, with their ``route_rank``. Ties are broken by place name."""
    route_counts = (
        filter_known_routes(rides)
        .groupBy(month_key("data_inicio").alias("month_key"), *ROUTE)
        .agg(
            F.count("*").alias("rides"),
            F.count_if(F.col("categoria") == BUSINESS).alias("business_rides"),
        )
    )
    ranked = top_n_per_group(
        route_counts,
        ["month_key"],
        [F.desc("rides"), *map(F.asc, ROUTE)],
        count,
        rank="route_rank",
    )
    return ranked.select("month_key", "route_rank", *ROUTE, "rides", "business_rides")


def flow_balance(rides: DataFrame) -> DataFrame:
    """Count departures, arrivals, round trips, net arrivals and distinct destinations per place."""
    route_counts = rides.groupBy(*ROUTE).agg(F.count("*").alias("rides"))
    endpoints = route_counts.select(
        "*", F.posexplode(F.array(*ROUTE)).alias("end", "place")
    ).filter(F.col("place").isNotNull())
    is_departure = F.col("end") == 0
    is_round_trip = is_departure & (F.col("local_inicio") == F.col("local_fim"))
    departures, arrivals, round_trips = (
        F.sum(F.when(condition, F.col("rides")).otherwise(0))
        for condition in (is_departure, ~is_departure, is_round_trip)
    )
    return endpoints.groupBy("place").agg(
        departures.alias("departures"),
        arrivals.alias("arrivals"),
        round_trips.alias("round_trips"),
        (arrivals - departures).alias("net_arrivals"),
        F.count_if(is_departure & F.col("local_fim").isNotNull()).alias("destinations"),
    )


def _filter_positive_distances(rides: DataFrame) -> DataFrame:
    return with_distance(rides).filter(F.col("distance") > 0)


def _hot_route_medians(rides: DataFrame) -> DataFrame:
    distance_counts = count_distances(rides, ROUTE).filter(F.col("distance") > 0)
    return exact_percentiles(
        distance_counts, ROUTE, "distance", {"route_median": 50}
    ).toDF(*_MEDIAN_COLUMNS)


def _mark_medians(rides: DataFrame) -> DataFrame:
    """Filter to positive distances, add ``route_rides``, and set ``route_median`` on each route's median row only."""
    route_window = Window.partitionBy(*ROUTE).orderBy("distance")
    ride_count = F.count("*").over(
        route_window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    is_median_row = F.row_number().over(route_window) == ceil_divide(ride_count, 2)
    return _filter_positive_distances(rides).withColumns(
        {
            "route_rides": ride_count,
            "route_median": F.when(is_median_row, F.col("distance")),
        }
    )
