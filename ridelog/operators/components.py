"""Connected components of a graph with 64-bit node IDs.

Uses randomised contraction (Bögeholz, Brand and Todor, 2020): each iteration orders the nodes randomly and merges every
node into the first one it is known to reach. The graph shrinks by a constant factor per iteration, regardless of its
diameter. Every step is checkpointed to shared storage, so losing an executor recomputes at most one step.
"""

import math
from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridelog.operators.skew import join_lookup
from ridelog.scratch import Materialized, materialize, materialize_as_parquet

_LINKS_PER_TASK = 250_000
_BATCHES_PER_BLOCK = 32


def connected_components(links: DataFrame) -> Materialized:
    """Map each ``node`` to the ``leader`` of its component, given an edge list of ``node`` and ``neighbour``.

    Links are undirected and self-loops are ignored. The leader is an arbitrary representative of the component, not
    necessarily its smallest node.
    """
    leader_mappings = []
    remaining = _deduplicate_links(links)
    while remaining.count:
        leaders = _choose_leaders(remaining, seed=len(leader_mappings))
        remaining = _deduplicate_links(
            map_to_leaders(
                map_to_leaders(remaining.rows, "node", leaders), "neighbour", leaders
            )
        )
        leader_mappings.append(leaders)
    if not leader_mappings:
        return remaining.narrow(lambda df: df.toDF("node", "leader"))

    # Compose the mappings in reverse order, so each join is only as large as the graph was at that iteration.
    while len(leader_mappings) > 1:
        later = leader_mappings.pop()
        earlier = leader_mappings.pop()
        leader_mappings.append(
            materialize(map_to_leaders(earlier.rows, "leader", later))
        )
    return leader_mappings[0]


def map_to_leaders(df: DataFrame, column: str, leaders: Materialized) -> DataFrame:
    """Replace the node in ``column`` with its leader, if it has one."""
    lookup = leaders.narrow(
        lambda leaders_df: leaders_df.select("node", "leader").toDF(column, "_leader")
    )
    return (
        join_lookup(df, lookup, [column], "left")
        .withColumn(column, F.coalesce("_leader", column))
        .drop("_leader")
    )


def in_blocks(links: DataFrame, count: int) -> DataFrame:
    """Coalesce the ``count`` links into large partitions, so that each task can traverse long paths locally."""
    return links.coalesce(max(1, math.ceil(count / _LINKS_PER_TASK)))


def iter_link_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Yield a partition's links as Arrow tables, each with a bounded number of batches. Runs on executors."""
    while block_batches := list(islice(batches, _BATCHES_PER_BLOCK)):
        yield pa.Table.from_batches(block_batches)


def union_sets(leaders: np.ndarray, pairs: np.ndarray) -> np.ndarray:
    """Merge the sets of ``pairs[0][i]`` and ``pairs[1][i]`` for each ``i`` using union-find. Runs on executors.

    Both ``leaders`` and the result map each index to the smallest index in its set.
    """
    pairs = leaders[pairs]
    # Attach each pair's larger root to its smaller root and compress paths, until every pair shares a root.
    while (pairs[0] != pairs[1]).any():
        np.minimum.at(leaders, pairs.max(axis=0), pairs.min(axis=0))
        while (leaders != leaders[leaders]).any():
            leaders = leaders[leaders]
        pairs = leaders[pairs]
    return leaders


def _deduplicate_links(pairs: DataFrame) -> Materialized:
    links = pairs.filter(F.col("node") != F.col("neighbour"))
    canonical = links.select(
        F.least("node", "neighbour"), F.greatest("node", "neighbour")
    ).toDF("node", "neighbour")
    return materialize_as_parquet(canonical.distinct())


def _choose_leaders(links: Materialized, seed: int) -> Materialized:
    """Choose each linked node's leader: the node with the lowest seeded hash reachable within a single block of links.

    The candidates always include the node and all its neighbours, and cover more of the graph as it shrinks.
    """

    def hash_node(column: str) -> Column:
        return F.xxhash64(F.lit(seed), column)

    hashed = in_blocks(links.rows, links.count).select(
        "node", "neighbour", hash_node("node"), hash_node("neighbour")
    )
    candidates = hashed.mapInArrow(_emit_leader_candidates, "node bigint, offer bigint")
    return materialize(
        candidates.groupBy("node").agg(
            F.min_by("offer", hash_node("offer")).alias("leader")
        )
    )


def _emit_leader_candidates(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for block in iter_link_blocks(batches):
        columns = [column.to_numpy() for column in block.columns]
        # Index the nodes from 0 in hash order, and encode the links as pairs of those indexes.
        endpoints = np.concatenate(columns[:2])
        hashes = np.concatenate(columns[2:])
        nodes, first_seen, indexes = np.unique(
            endpoints, return_index=True, return_inverse=True
        )
        hash_order = np.argsort(hashes[first_seen])
        nodes = nodes[hash_order]
        pairs = np.argsort(hash_order)[indexes].reshape(2, -1)
        yield pa.record_batch(
            {"node": nodes, "offer": nodes[union_sets(np.arange(len(nodes)), pairs)]}
        )
