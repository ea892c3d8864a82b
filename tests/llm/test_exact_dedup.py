"""Tests for exact deduplication using a tree merge of sorted digest runs."""

import hashlib
import random

import pytest
from pyspark.sql import functions as F

from ridelog.llm import queries
from ridelog.llm.exact_dedup import (
    drop_exact_duplicates,
    find_exact_duplicates,
    iter_merge_levels,
)
from tests.compare import assert_matches_sql, to_multiset
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    assert_preserves_input_columns,
    documents,
    physical_plan,
)


def brute_force(rows, select_id) -> list[tuple]:
    results = []
    for doc_id, text, *_ in rows:
        group = [other[0] for other in rows if (other[1] or "") == (text or "")]
        keep_id = select_id(
            (other for other in group if other is not None), default=None
        )
        digest = hashlib.sha256((text or "").encode()).hexdigest()
        results.append((doc_id, keep_id, len(group), doc_id == keep_id, digest))
    return results


def test_query_matches_reference_sql(spark, tables):
    assert_matches_sql(
        queries.exact_duplicates(spark, tables), tables, queries.EXACT_DUPLICATES_SQL
    )


def test_handles_hot_key_across_partitions_and_merge_levels(spark, no_broadcast):
    rng = random.Random(2)
    ids = [-(2**63), 2**63 - 1, *range(-200, 200)]
    rows = [
        (doc_id, "hot" if doc_id % 3 == 0 else f"text {rng.randrange(150)}")
        for doc_id in ids
    ]
    result_df = find_exact_duplicates(
        documents(spark, rows).repartition(11), keep="largest", fan_in=2
    )
    assert to_multiset(result_df) == to_multiset(brute_force(rows, max))


def test_merge_keeps_runs_sorted_and_bounded_and_resolves_hash_collisions(spark):
    # Simulate texts 0 to 299, where each digest is shared by three texts that differ only in checksum.
    digests = spark.range(1200).select(
        (F.col("id") % 16).cast("int").alias("team"),
        F.col("id").alias("rank"),
        F.unhex(F.sha2((F.col("id") % 100).cast("string"), 256)).alias("sha256"),
        F.lit(5).alias("length"),
        (F.col("id") % 300).alias("checksum"),
    )
    levels = list(iter_merge_levels(digests, fan_in=4, run_length=16))
    assert not any(
        keyword in physical_plan(levels[-1])
        for keyword in ("Python", "Arrow", "Pandas", "SinglePartition")
    )
    levels = [level.collect() for level in levels]
    assert [len({row.team for row in level}) for level in levels] == [16, 4, 1]
    for row in sum(levels, []):
        keys = [(entry.key.lead, entry.key.checksum) for entry in row.run]
        assert keys == sorted(set(keys)) and len(keys) <= 48
    root_entries = [
        (entry.key.checksum, entry.best, entry.copies)
        for row in levels[-1]
        for entry in row.run
    ]
    assert sorted(root_entries) == [(i, i, 4) for i in range(300)]


def test_applies_custom_text_normalization(spark):
    result_df = find_exact_duplicates(
        documents(spark, [(1, "Cat"), (2, "cat"), (3, "cat ")]), normalize=F.lower
    )
    assert {row.doc_id: row.keep_id for row in result_df.collect()} == {
        1: 1,
        2: 1,
        3: 3,
    }


def test_edge_case_rows(awkward):
    assert to_multiset(find_exact_duplicates(awkward)) == to_multiset(
        brute_force(EDGE_CASE_ROWS, min)
    )
    deduplicated = drop_exact_duplicates(awkward).collect()
    assert to_multiset((row.doc_id,) for row in deduplicated) == to_multiset(
        (doc_id,) for doc_id in (1, 3, 4, None, 6, 7, 8)
    )
    assert_preserves_input_columns(deduplicated)


def test_empty_input_and_invalid_fan_in(no_documents):
    assert find_exact_duplicates(no_documents).collect() == []
    with pytest.raises(ValueError):
        find_exact_duplicates(no_documents, fan_in=3)
