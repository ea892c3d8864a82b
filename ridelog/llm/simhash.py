"""Near-duplicate detection with SimHash (Charikar, 2002), using exact tiled comparisons.

Distinct fingerprints are ordered by popcount and split into tiles. Each task computes all pairwise Hamming distances
between two tiles. Fingerprints whose popcounts differ by more than the radius cannot match, so a tile is paired only
with itself and the subsequent tiles within that popcount range. Each tile pair emits a spanning forest rather than
all of its edges, and Spark merges the forests into connected components.

Tiling alone is quadratic, so larger corpora also use blocking: the same comparison runs within *cells* of fingerprints
that agree on some bit blocks, chosen so that any two fingerprints within the radius share a cell. Blocking does not
change the result.
"""

import math
from collections.abc import Iterator
from functools import partial
from itertools import combinations, pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ridelog.functions.text import column_named
from ridelog.llm.batches import map_text_batches, expand_ranges
from ridelog.llm.rows import ADDRESS_COLUMNS, drop_by_address, field, pack_with_address
from ridelog.llm.words import WHITESPACE, Words
from ridelog.operators.components import (
    connected_components,
    map_to_leaders,
    union_sets,
)
from ridelog.operators.skew import join_lookup
from ridelog.scratch import Materialized, materialize_as_parquet
from ridelog.session import get_shuffle_partitions

_SEED = 42
_BITS_OF_BYTE = (np.arange(256)[:, None] >> np.arange(8)) & 1
_CHUNK_ROWS = 16  # Tile rows compared at once; small enough for the results to stay in the CPU cache


def find_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 4,
    radius: int = 4,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return one row per document with its id, ``fingerprint`` (16 hex digits) and ``component_id``.

    Documents are linked if their fingerprints are within Hamming distance ``radius``. ``component_id`` is the smallest
    id in the document's connected component, and is null only if all of those ids are null. Null texts and texts with
    no words get a zero fingerprint and are linked like any other. Duplicate rows each get a result. Other columns are
    not read, and texts are neither shuffled nor materialized.
    """
    fingerprints = docs.select(
        column_named(id_col).alias("id"),
        fingerprint(column_named(text_col), shingle_words),
    )
    return _with_component_min(fingerprints, F.col("id"), radius).select(
        F.col("id").alias(id_col),
        F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        F.col("best").alias("component_id"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 4,
    radius: int = 4,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Deduplicate to exactly one full row per ``find_near_duplicates`` component, keeping the smallest id."""
    packed = pack_with_address(docs)
    hashed = packed.select(
        *ADDRESS_COLUMNS,
        field(id_col).alias("id"),
        fingerprint(field(text_col), shingle_words),
    )
    sort_key = F.struct(
        F.isnull("id").alias("nameless"), "id", "fingerprint", *ADDRESS_COLUMNS
    )
    return drop_by_address(
        packed,
        _with_component_min(hashed, sort_key, radius).filter(sort_key != F.col("best")),
    )


def fingerprint(text: Column, shingle_words: int = 4) -> Column:
    """Return a ``select`` expression that adds ``fingerprint``, the bits set in more than half of the shingle hashes.

    Each shingle is ``shingle_words`` consecutive words, ASCII-lowercased, joined by single spaces and hashed with
    XXH64. A text with fewer words forms a single shingle.
    """
    return map_text_batches(
        text, "fingerprint bigint", partial(_compute_fingerprints, shingle_words)
    )


def link_fingerprints(
    fingerprints: Materialized,
    radius: int,
    tile_rows: int = 8192,
    max_partners: int = 500_000,
) -> DataFrame:
    """Return edges (``node``, ``neighbour``) with the same connected components as all pairs within ``radius``.

    Args:
        fingerprints: The distinct ``fingerprint`` values.
        tile_rows: Approximate number of fingerprints per tile.
        max_partners: Approximate limit on comparison candidates per fingerprint, which sets the blocking granularity.
            A skewed cell that exceeds it is simply split into more tiles.
    """
    masks = F.lit(build_blocking_masks(fingerprints.count, radius, max_partners))
    value = F.col("fingerprint")
    cell = F.xxhash64("mask", F.col("fingerprint").bitwiseAND(F.col("mask")))
    members = fingerprints.rows.select(value, F.explode(masks).alias("mask"))
    members = members.select(
        value, cell.alias("cell"), F.bit_count(value).alias("ones")
    )

    # A cumulative popcount histogram (at most 65 bins per cell) positions each fingerprint without sorting the cell.
    popcount_window = Window.partitionBy("cell").orderBy("ones")
    histogram = members.groupBy("cell", "ones").agg(F.count("*").alias("alike"))
    histogram = histogram.withColumns(
        {
            "before": F.sum("alike").over(popcount_window) - F.col("alike"),
            "within_reach": F.sum("alike").over(
                popcount_window.rangeBetween(Window.unboundedPreceding, radius)
            ),
        }
    )
    with_offsets = join_lookup(
        members, materialize_as_parquet(histogram), ["cell", "ones"]
    )
    tile = F.floor(
        (F.col("before") + F.pmod(F.xxhash64(value), "alike")) / tile_rows
    ).alias("tile")
    last_candidate_tile = F.floor((F.max("within_reach") - 1) / tile_rows).alias(
        "last_partner"
    )
    tiles = with_offsets.groupBy("cell", tile).agg(
        F.collect_list(value).alias("values"), last_candidate_tile
    )

    # An explicit partition count stops Spark from coalescing these partitions, which are small but CPU-intensive.
    num_partitions = get_shuffle_partitions(fingerprints.rows.sparkSession)
    left = tiles.select(
        "cell", F.explode(F.sequence("tile", "last_partner")).alias("tile"), "values"
    )
    right = tiles.select("cell", "tile", F.col("values").alias("partners"))
    pairs = left.repartition(num_partitions, "cell", "tile").join(
        right.hint("merge"), ["cell", "tile"]
    )
    return pairs.select("values", "partners").mapInArrow(
        partial(_link_tiles, radius), "node bigint, neighbour bigint"
    )


def build_blocking_masks(count: int, radius: int, max_partners: int) -> np.ndarray:
    """Build bit masks such that any two fingerprints within ``radius`` are equal under at least one mask.

    When split into ``radius + n`` bit blocks, such fingerprints match on at least ``n``, so there is one mask per
    combination of ``n`` blocks. For small inputs ``n`` is 0: a single zero mask puts all fingerprints in the same cell.
    """

    def estimate_candidates(n: int) -> float:
        return math.comb(radius + n, n) * count / 2 ** (64 * n / max(radius + n, 1))

    matching_blocks = 0
    while estimate_candidates(matching_blocks) > max(
        max_partners, 2 * estimate_candidates(matching_blocks + 1)
    ):
        matching_blocks += 1
    bounds = (
        np.linspace(0, 64, radius + matching_blocks + 1).round().astype(int).tolist()
    )
    blocks = [(1 << stop) - (1 << start) for start, stop in pairwise(bounds)]
    return np.array(
        [sum(subset) for subset in combinations(blocks, matching_blocks)], np.uint64
    ).view(np.int64)


def _with_component_min(
    fingerprints: DataFrame, sort_key: Column, radius: int
) -> DataFrame:
    """Add ``best``, the minimum ``sort_key`` in the row's component. Fingerprints are deduplicated before linking."""
    materialized = materialize_as_parquet(fingerprints).rows
    distinct = materialize_as_parquet(
        materialized.groupBy("fingerprint").agg(
            F.min(sort_key).alias("best"), F.count("*").alias("documents")
        )
    )
    leaders = connected_components(link_fingerprints(distinct, radius))
    members = map_to_leaders(
        distinct.rows.withColumn("leader", F.col("fingerprint")), "leader", leaders
    )
    components = members.groupBy("leader").agg(
        F.min("best").alias("best"), F.sum("documents").alias("documents")
    )
    duplicate_components = materialize_as_parquet(
        components.filter("documents > 1").select("leader", "best")
    )
    min_keys = join_lookup(
        members.select("fingerprint", "leader"), duplicate_components, ["leader"]
    ).drop("leader")
    joined = join_lookup(
        materialized, materialize_as_parquet(min_keys), ["fingerprint"], "left"
    )
    return joined.withColumn("best", F.coalesce("best", sort_key))


def _compute_fingerprints(shingle_words: int, texts: pa.Array) -> list[np.ndarray]:
    words = Words(texts, WHITESPACE)
    # Joining words with single spaces makes every shingle a contiguous slice.
    joined = words.joined()
    offsets = np.append(0, np.cumsum(words.ends - words.starts + 1))
    num_shingles = np.maximum(words.counts - shingle_words + 1, words.counts > 0)
    text_ids, first_words = expand_ranges(
        words.first[:-1], words.first[:-1] + num_shingles
    )
    starts = offsets[first_words]
    stops = offsets[first_words + np.minimum(words.counts, shingle_words)[text_ids]] - 1
    slices = zip(memoryview(starts), memoryview(stops))
    hashes = np.fromiter(
        (xxhash.xxh64_intdigest(joined[start:stop], _SEED) for start, stop in slices),
        "<u8",
    )

    # Deriving bit counts from per-text histograms of each byte takes 8 passes over the hashes instead of 64.
    votes = [
        np.bincount(text_ids * 256 + byte, minlength=len(texts) * 256).reshape(-1, 256)
        @ _BITS_OF_BYTE
        for byte in hashes.view(np.uint8).reshape(-1, 8).T
    ]
    return [
        np.packbits(
            2 * np.hstack(votes) > num_shingles[:, None], axis=1, bitorder="little"
        )
        .view("<i8")
        .ravel()
    ]


def _link_tiles(
    radius: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for pair in zip(*batch.columns):
            left, right = (tile.values.to_numpy().view(np.uint64) for tile in pair)
            nodes = np.concatenate([left, right]).view(np.int64)
            leaders = np.arange(len(nodes))
            for start in range(0, len(left), _CHUNK_ROWS):
                hits = np.flatnonzero(
                    np.bitwise_count(left[start : start + _CHUNK_ROWS, None] ^ right)
                    <= radius
                )
                if len(hits):
                    leaders = union_sets(
                        leaders,
                        np.stack(
                            [start + hits // len(right), len(left) + hits % len(right)]
                        ),
                    )
            is_linked = nodes != nodes[leaders]
            yield pa.record_batch(
                {"node": nodes[is_linked], "neighbour": nodes[leaders[is_linked]]}
            )
