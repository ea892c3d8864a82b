"""Graph algorithms on the network of places connected by rides.

Rides are first aggregated to distinct routes and places get numeric IDs, so iterations shuffle only numbers. Each
iteration is a lookup join and an aggregation, which distributes a high-degree node's links across tasks. Results are
checkpointed to shared storage at least every few iterations, which limits recomputation after losing an executor.
"""

import heapq
from collections.abc import Iterator
from dataclasses import replace
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridelog.operators.components import (
    connected_components,
    map_to_leaders,
    in_blocks,
    iter_link_blocks,
)
from ridelog.operators.routes import route_medians
from ridelog.operators.skew import RepeatedJoin, join_lookup
from ridelog.schema import ROUTE, TOTAL_DISTANCE_TYPE
from ridelog.scratch import Materialized, materialize, materialize_as_parquet

_ALL_NODES = -1  # virtual node ID, never assigned to a place
_ITERATIONS_PER_CHECKPOINT = 5


class _Network(NamedTuple):
    """A graph of ``places`` (``place``, ``node`` ID, ``departures``) and ``links`` from ``node`` to ``neighbour``."""

    places: Materialized
    links: DataFrame


def rank_places(
    rides: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Compute the PageRank ``score`` of every place, with links weighted by ride count. Scores sum to 1.

    Self-loops are ignored. A dangling node (a place without departures) distributes its score evenly over all places.
    """
    places, links = _build_network(_count_routes(_drop_self_loops(rides)))
    weights = links.select(
        "node",
        "neighbour",
        (F.col("route_rides") / F.col("departures") * damping).alias("share"),
    )
    # A score is the inflow over links plus a uniform teleport term, which includes the dangling nodes' scores. That term
    # is the inflow of a virtual node that propagates it on behalf of all places, avoiding a global sum per iteration.
    teleport = F.when(F.col("departures") > 0, 1 - damping).otherwise(1.0) / max(
        places.count, 1
    )
    weights = materialize(
        weights.union(places.rows.select("node", F.lit(_ALL_NODES), teleport)).hint(
            "rebalance"
        )
    ).rows
    incoming = weights.select("neighbour", "share").union(
        places.rows.select("node", F.lit(0.0))
    )
    virtual_links = (
        incoming.groupBy("neighbour")
        .agg(F.sum("share").alias("share"))
        .withColumn("node", F.lit(_ALL_NODES))
    )

    initial_inflow = F.when(
        F.col("neighbour") == _ALL_NODES, 1 / max(places.count, 1)
    ).otherwise(0.0)
    inflows = materialize(
        virtual_links.select("neighbour", initial_inflow).toDF("node", "inflow")
    )
    with RepeatedJoin(weights.unionByName(virtual_links), ["node"]) as outgoing:
        for remaining_iterations in reversed(range(iterations)):
            next_inflows = (
                outgoing.join(inflows)
                .groupBy("neighbour")
                .agg(F.sum(F.col("inflow") * F.col("share")))
            )
            # Every iteration has one row per node, so the measured size can be reused.
            inflows = replace(inflows, rows=next_inflows.toDF("node", "inflow"))
            if remaining_iterations % _ITERATIONS_PER_CHECKPOINT == 0:
                inflows = materialize(inflows.rows)
    teleport_score = (
        inflows.rows.filter(F.col("node") == _ALL_NODES).agg(F.sum("inflow")).scalar()
    )
    return places.rows.join(inflows.rows, "node").select(
        "place", (F.col("inflow") + teleport_score).alias("score")
    )


def connected_areas(rides: DataFrame) -> DataFrame:
    """Group places into weakly connected components (areas), each named after its lexicographically smallest place."""
    places, links = _build_network(_count_routes(rides))
    members = map_to_leaders(places.rows, "node", connected_components(links))
    areas = members.groupBy("node").agg(
        F.min("place").alias("area_name"), F.count("*").alias("area_places")
    )
    return join_lookup(members, materialize(areas), ["node"]).select(
        "place", "area_name", "area_places"
    )


def distances_from_hub(rides: DataFrame) -> DataFrame:
    """Compute the shortest distance from the busiest origin to every reachable place, breaking ties by fewest legs.

    A leg is an observed route, weighted by its median distance. Each iteration starts from the frontier of paths that
    the previous one improved, and every task extends them as far as its local legs allow. Only improved paths are
    stored. The search stops when the frontier is empty.
    """
    places, links = _build_network(route_medians(_drop_self_loops(rides)))
    hub_row = places.rows.orderBy(F.desc("departures"), "place").first()
    hub, hub_node = (hub_row.place, hub_row.node) if hub_row else (None, None)
    empty_path = F.struct(
        F.lit(0).cast(TOTAL_DISTANCE_TYPE).alias("shortest_distance"),
        F.lit(0).alias("legs"),
    )
    frontier = materialize(
        places.rows.filter(F.col("node") == hub_node).select(
            "node", empty_path.alias("path")
        )
    )
    known_paths = frontier.rows
    legs = materialize(links.select("node", "neighbour", "route_median"))
    with RepeatedJoin(legs.rows, ["node"]) as outgoing:
        while frontier.count:
            legs_with_paths = in_blocks(outgoing.join(frontier, "left"), legs.count)
            extended_paths = legs_with_paths.mapInArrow(
                _extend_paths, known_paths.schema.toNullable()
            )
            candidates = materialize_as_parquet(
                extended_paths.groupBy("node").agg(F.min("path").alias("offer"))
            )
            unimproved = join_lookup(known_paths, candidates, ["node"]).filter(
                "path <= offer"
            )
            frontier = materialize_as_parquet(
                candidates.rows.join(unimproved, "node", "left_anti").toDF(
                    "node", "path"
                )
            )
            known_paths = known_paths.union(frontier.rows)
    reachable = places.rows.join(
        known_paths.groupBy("node").agg(F.min("path").alias("path")), "node"
    )
    return reachable.select("place", F.lit(hub).cast("string").alias("hub"), "path.*")


def _extend_paths(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Run multi-source Dijkstra on each block of legs, starting from every node with a non-null ``path``."""
    for block in iter_link_blocks(batches):
        block = block.sort_by("node").combine_chunks()
        origins = block["node"].to_numpy()
        sources = block.filter(block["path"].is_valid()).flatten()
        sources = sources.group_by(
            ["path.shortest_distance", "path.legs", "node"]
        ).aggregate([])
        queue = sorted(zip(*sources.to_pydict().values()))
        best_paths = {node: (distance, legs) for distance, legs, node in queue}
        improved_paths = {}
        while queue:
            distance, legs, node = heapq.heappop(queue)
            if (distance, legs) > best_paths[node]:
                continue
            outgoing = block[
                origins.searchsorted(node) : origins.searchsorted(node, side="right")
            ]
            for neighbour, weight in zip(
                outgoing["neighbour"].to_pylist(), outgoing["route_median"].to_pylist()
            ):
                path = (distance + weight, legs + 1)
                if neighbour not in best_paths or path < best_paths[neighbour]:
                    best_paths[neighbour] = improved_paths[neighbour] = path
                    heapq.heappush(queue, (*path, neighbour))
        yield pa.record_batch(
            [list(improved_paths), list(improved_paths.values())],
            schema=block.select(["node", "path"]).schema,
        )


def _drop_self_loops(rides: DataFrame) -> DataFrame:
    return rides.filter(F.col("local_inicio") != F.col("local_fim"))


def _count_routes(rides: DataFrame) -> DataFrame:
    return rides.groupBy(*ROUTE).agg(F.count("*").alias("route_rides"))


def _build_network(routes: DataFrame) -> _Network:
    """Build the graph from distinct routes with ``route_rides``. A route with one null endpoint adds a node but no link."""
    routes = materialize(routes).rows
    endpoints = (
        routes.select("local_inicio", "route_rides")
        .union(routes.select("local_fim", F.lit(0)))
        .dropna()
    )
    departures = endpoints.groupBy(F.col("local_inicio").alias("place")).agg(
        F.sum("route_rides").alias("departures")
    )
    # The IDs are non-deterministic because they depend on row order, so checkpoint them before use.
    places = materialize(departures.withColumn("node", F.monotonically_increasing_id()))
    origins = places.narrow(lambda df: df.withColumnRenamed("place", "local_inicio"))
    destinations = places.narrow(
        lambda df: df.select("place", "node").toDF("local_fim", "neighbour")
    )
    links = join_lookup(
        join_lookup(routes, origins, ["local_inicio"]), destinations, ["local_fim"]
    )
    return _Network(places, links.drop(*ROUTE))
