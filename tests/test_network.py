"""Tests that compare the graph operators with pure Python reference implementations."""

import heapq
import random
from collections import Counter, defaultdict
from unittest.mock import patch

import pytest

from ridelog.operators import network
from ridelog.operators.network import connected_areas, distances_from_hub, rank_places
from ridelog.operators.skew import BROADCAST_LIMIT_SETTING
from ridelog.queries import sql
from ridelog.queries.network import hub_shortest_distances, service_areas
from ridelog.session import settings
from tests.compare import to_multiset, fetch_sql_rows
from tests.samples import make_silver_df, ride

TRIPS_SQL = f"SELECT local_inicio, local_fim, distance FROM {sql.PARSED_RIDES}"


def make_rides_from_trips(spark, trips):
    return make_silver_df(
        spark,
        [
            ride("any", str(distance), origin=src, destination=dst)
            for src, dst, distance in trips
        ],
    )


def flood_fill(trips) -> list[tuple]:
    neighbours = defaultdict(set)
    for src, dst, _ in trips:
        endpoints = {src, dst} - {None}
        for place in endpoints:
            neighbours[place] |= endpoints
    rows, unvisited = [], set(neighbours)
    while unvisited:
        component, frontier = set(), {unvisited.pop()}
        while frontier:
            component |= frontier
            frontier = (
                set().union(*(neighbours[place] for place in frontier)) - component
            )
        unvisited -= component
        rows += [(place, min(component), len(component)) for place in component]
    return rows


def dijkstra(trips) -> list[tuple]:
    edges = defaultdict(lambda: defaultdict(list))
    departure_counts = Counter()
    for src, dst, distance in trips:
        if None not in (src, dst, distance) and src != dst and distance > 0:
            edges[src][dst].append(distance)
            departure_counts[src] += 1
    hub = min(departure_counts, key=lambda place: (-departure_counts[place], place))
    visited, queue = {}, [(0, 0, hub)]
    while queue:
        total_distance, hops, place = heapq.heappop(queue)
        if place not in visited:
            visited[place] = (place, hub, total_distance, hops)
            for dst, distances in edges[place].items():
                heapq.heappush(
                    queue,
                    (
                        total_distance + sorted(distances)[(len(distances) - 1) // 2],
                        hops + 1,
                        dst,
                    ),
                )
    return list(visited.values())


@pytest.mark.parametrize("links_per_batch", ["1", "10000"])
def test_connected_components_with_long_chain_and_isolated_vertices(
    spark, links_per_batch
):
    chain = [(f"stop {i}", f"stop {i + 1}", 1) for i in range(25)]
    trips = [
        *chain,
        ("loop", "loop", 1),
        (None, "arrival", 1),
        (None, None, 1),
        ("😀", "￥", 1),
        ("", "x", 1),
    ]
    with settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": links_per_batch}
    ):
        areas_df = connected_areas(make_rides_from_trips(spark, trips))
    assert to_multiset(areas_df) == to_multiset(flood_fill(trips))


def test_shortest_paths_prefer_fewer_hops_and_use_median_weights(spark):
    trips = [
        *[("hub", "a", distance) for distance in (900, 1, 2, 3)],
        ("a", "b", 3),
        ("hub", "b", 5),
        ("hub", "c", 50),
        ("b", "c", 1),
        ("c", "hub", 1),
        ("c", "free", 0),
        ("one way", "hub", 1),
        ("hub", None, 1),
    ]
    expected = [
        ("hub", "hub", 0, 0),
        ("a", "hub", 2, 1),
        ("b", "hub", 5, 1),
        ("c", "hub", 6, 2),
    ]
    assert (
        to_multiset(distances_from_hub(make_rides_from_trips(spark, trips)))
        == to_multiset(expected)
        == to_multiset(dijkstra(trips))
    )


def test_eighty_edge_chain_converges_in_two_iterations(spark):
    trips = [(f"stop {i}", f"stop {i + 1}", 2) for i in range(80)]
    with patch.object(network, "in_blocks", wraps=network.in_blocks) as in_blocks_spy:
        assert to_multiset(
            distances_from_hub(make_rides_from_trips(spark, trips))
        ) == to_multiset(dijkstra(trips))
    assert in_blocks_spy.call_count == 2


def test_shortest_paths_across_blocks_without_broadcast(spark):
    rng = random.Random(4)
    trips = [
        (str(rng.randrange(25)), str(rng.randrange(25)), rng.randint(1, 9))
        for _ in range(80)
    ]
    with settings(
        spark,
        {
            BROADCAST_LIMIT_SETTING: "0",
            "spark.sql.execution.arrow.maxRecordsPerBatch": "1",
        },
    ):
        assert to_multiset(
            distances_from_hub(make_rides_from_trips(spark, trips))
        ) == to_multiset(dijkstra(trips))


def test_pagerank_without_broadcast(spark):
    trips = [("a", "b", 1), ("a", "b", 1), ("a", "c", 1), ("b", "c", 1), ("c", "c", 1)]
    a = b = c = 1 / 3
    for _ in range(2):
        base_rank = 0.05 + 0.85 * c / 3
        a, b, c = (
            base_rank,
            base_rank + 0.85 * a * 2 / 3,
            base_rank + 0.85 * (a / 3 + b),
        )
    with settings(spark, {BROADCAST_LIMIT_SETTING: "0"}):
        scores = dict(
            rank_places(make_rides_from_trips(spark, trips), iterations=2).collect()
        )
    assert scores == pytest.approx({"a": a, "b": b, "c": c})


@pytest.mark.parametrize(
    ("query", "expected"),
    [(service_areas, flood_fill), (hub_shortest_distances, dijkstra)],
)
def test_matches_reference_on_generated_data(spark, generated_data, query, expected):
    data_dir = str(generated_data / "sf0.001")
    assert to_multiset(query(spark, data_dir)) == to_multiset(
        expected(fetch_sql_rows(data_dir, TRIPS_SQL))
    )


@pytest.mark.parametrize(
    ("query", "expected"),
    [(service_areas, flood_fill), (hub_shortest_distances, dijkstra)],
)
def test_matches_reference_on_edge_case_rows(spark, odd_data, query, expected):
    assert to_multiset(query(spark, odd_data)) == to_multiset(
        expected(fetch_sql_rows(odd_data, TRIPS_SQL))
    )
