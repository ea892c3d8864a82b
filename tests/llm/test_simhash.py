"""Tests for SimHash fingerprints, tiled comparison and connected components against brute-force references."""

import random
import re
import string

import numpy as np
import pytest
import xxhash

from ridelog.llm import queries
from ridelog.llm.simhash import (
    build_blocking_masks,
    drop_near_duplicates,
    find_near_duplicates,
    link_fingerprints,
)
from ridelog.scratch import materialize_as_parquet
from ridelog.sources.datasets import read_dataset
from tests.compare import to_multiset
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    assert_preserves_input_columns,
    documents,
    generate_text,
)

ALL_BITS = 2**64 - 1


def reference_fingerprint(text) -> int:
    lowercased = (text or "").translate(
        str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
    )
    words = re.findall(r"[^\x20\x09-\x0D]+", lowercased)
    shingles = [
        " ".join(words[start : start + 4])
        for start in range(max(len(words) - 3, bool(words)))
    ]
    hashes = np.array(
        [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles],
        np.uint64,
    )
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * np.count_nonzero(hashes >> bit & 1) > len(hashes)
    )


def find_near_duplicate_pairs(fingerprints) -> list[tuple]:
    return [
        (a, b)
        for a in fingerprints
        for b in fingerprints
        if a < b and (a ^ b).bit_count() <= 4
    ]


def reference_connected_components(nodes, edges) -> dict:
    components = {node: frozenset([node]) for node in nodes}
    for a, b in edges:
        if b not in components[a]:
            components.update(
                dict.fromkeys(
                    components[a] | components[b], components[a] | components[b]
                )
            )
    return components


def brute_force(rows) -> list[tuple]:
    fingerprints = [(row[0], reference_fingerprint(row[1])) for row in rows]
    distinct = {value for _, value in fingerprints}
    components = reference_connected_components(
        distinct, find_near_duplicate_pairs(distinct)
    )
    return [
        (
            doc_id,
            f"{value:016x}",
            min(
                (
                    n
                    for n, v in fingerprints
                    if v in components[value] and n is not None
                ),
                default=None,
            ),
        )
        for doc_id, value in fingerprints
    ]


def test_query_matches_brute_force(spark, tables):
    docs = read_dataset(spark, tables, queries.DOCUMENTS).collect()
    assert to_multiset(queries.near_duplicates(spark, tables)) == to_multiset(
        brute_force(docs)
    )


@pytest.mark.parametrize("max_partners", [500_000, 100, 0.05])
def test_tiling_preserves_connected_components_at_any_bucket_size(spark, max_partners):
    rng = random.Random(9)
    values = {0, 0b1111, 0b11111, ALL_BITS, ALL_BITS >> 4}
    for _ in range(40):
        value = rng.getrandbits(64)
        for _ in range(rng.choice([2, 10, 40])):
            values.add(
                value := value
                ^ sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 5)))
            )
    signed = np.array(sorted(values), np.uint64).view(np.int64).tolist()
    fingerprints_df = materialize_as_parquet(
        spark.createDataFrame([(value,) for value in signed], "fingerprint bigint")
    )
    signed_edges = link_fingerprints(
        fingerprints_df, radius=4, tile_rows=16, max_partners=max_partners
    ).collect()
    edges = [(a & ALL_BITS, b & ALL_BITS) for a, b in signed_edges]
    assert reference_connected_components(
        values, edges
    ) == reference_connected_components(values, find_near_duplicate_pairs(values))


@pytest.mark.parametrize(
    "count, masks", [(0, 1), (400_000, 1), (10**7, 5), (3 * 10**10, 15), (10**12, 35)]
)
def test_near_duplicate_fingerprints_always_share_a_bucket(count, masks):
    rng = random.Random(1)
    blocking_masks = build_blocking_masks(count, 4, 500_000).tolist()
    assert len(blocking_masks) == masks
    for _ in range(2000):
        flipped_bits = sum(1 << bit for bit in rng.sample(range(64), 4))
        assert any(mask & flipped_bits == 0 for mask in blocking_masks)


def test_keeps_one_document_from_large_duplicate_cluster(spark, no_broadcast):
    rng = random.Random(3)
    original = generate_text(rng, 800)
    texts = (
        [generate_text(rng, 50) for _ in range(40)]
        + [original] * 40
        + [f"{original} x{n}" for n in range(40)]
    )
    deduplicated_df = drop_near_duplicates(documents(spark, enumerate(texts)))
    assert sorted(row.doc_id for row in deduplicated_df.collect()) == list(range(41))


def test_edge_case_rows(awkward):
    assert to_multiset(find_near_duplicates(awkward)) == to_multiset(
        brute_force(EDGE_CASE_ROWS)
    )
    rows = drop_near_duplicates(awkward).collect()
    assert to_multiset((row.doc_id,) for row in rows) == to_multiset(
        (doc_id,) for doc_id in (1, 4, None, 6, 7, 8)
    )
    assert_preserves_input_columns(rows)


def test_empty_input(no_documents):
    assert find_near_duplicates(no_documents).collect() == []
