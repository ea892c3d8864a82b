"""Tests for source mixing: per-source targets, document positions and output order."""

import random
import re
from collections import Counter, defaultdict
from itertools import product

import numpy as np
import pytest

from ridelog.llm import queries
from ridelog.llm.mixing import Curriculum, mix_documents, plan_mix
from ridelog.sources.datasets import read_dataset
from tests.compare import to_multiset
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    assert_preserves_input_columns,
    documents,
    generate_text,
)


def size_of(text) -> int:
    return len(re.findall(r"[^\x20\x09-\x0D]+", text or ""))


def compute_capped_targets(sizes: dict) -> dict:
    """Allocate the budget with weights 5, 2, 1, capping each source at 3x its size and redistributing the excess."""
    names = sorted(sizes, key=lambda name: (name is None, name))
    weights = {name: (5, 2, 1)[rank % 3] for rank, name in enumerate(names)}
    targets = {}
    while True:
        remaining = sum(sizes.values()) - sum(targets.values())
        shares = {
            name: remaining * weight / sum(weights.values())
            for name, weight in weights.items()
        }
        capped_sources = [name for name in shares if shares[name] > 3 * sizes[name]]
        if not capped_sources:
            return targets | shares
        for name in capped_sources:
            targets[name] = 3 * sizes[name]
            del weights[name]


def assert_meets_targets(plan: list, rows: list) -> None:
    sizes = Counter()
    max_doc_sizes = Counter()
    sampled_sizes = Counter()
    for _, text, _, source, *_ in rows:
        sizes[source] += size_of(text)
        max_doc_sizes[source] = max(max_doc_sizes[source], size_of(text))
    targets = compute_capped_targets(sizes)
    assert to_multiset((row.doc_id, row.size) for row in plan) == to_multiset(
        (row[0], size_of(row[1])) for row in rows
    )
    for row in plan:
        assert (row.source_size, row.target) == (
            sizes[row.source],
            pytest.approx(targets[row.source]),
        )
        assert row.taken == row.size * len(row.positions) <= 3 * row.size
        sampled_sizes[row.source] += row.taken
    assert all(
        abs(sampled_sizes[name] - targets[name]) <= max_doc_sizes[name] / 2
        for name in sizes
    )
    for name in +sizes:
        assert (
            np.ptp(
                [len(row.positions) for row in plan if row.source == name and row.size]
            )
            <= 1
        )


def test_query_meets_targets(spark, tables):
    rows = read_dataset(spark, tables, queries.DOCUMENTS).collect()
    assert_meets_targets(queries.source_mix(spark, tables).collect(), rows)


def test_excess_is_redistributed_iteratively_regardless_of_partitioning(
    spark, no_broadcast
):
    rng = random.Random(5)
    counts = {"B": 1, "a": 9, "b": 200, "é": 25, "\uffff": 3, "😀": 30, None: 60}
    sources = [source for source, count in counts.items() for _ in range(count)]
    rows = [
        (doc_id, generate_text(rng, rng.randint(1, 20)), None, name)
        for doc_id, name in enumerate(sources)
    ]
    plan = plan_mix(documents(spark, rows), queries.CURRICULUM).collect()
    assert_meets_targets(plan, rows)
    mixed = mix_documents(
        documents(spark, rows[::-1], partitions=5), queries.CURRICULUM
    ).collect()
    assert to_multiset((row.doc_id, row.position) for row in mixed) == to_multiset(
        (r.doc_id, p) for r in plan for p in r.positions
    )


def test_short_documents_fill_remaining_budget_when_long_one_would_overshoot(spark):
    sizes = [1000, 512, 256, 128, 64, 32, 16, 8, 4, 2, 1, 0]
    rows = [
        (doc_id, "word " * size, None, name)
        for doc_id, (name, size) in enumerate(product("abcdefgh", sizes))
    ]
    plan = plan_mix(
        documents(spark, rows), Curriculum([(1,)], budget=1 + 700 / sum(sizes))
    ).collect()
    for name in "abcdefgh":
        copies = sorted(
            (position, row.size)
            for row in plan
            if row.source == name
            for position in row.positions
        )
        positions, sampled_sizes = np.array(copies).T
        unrepeated_sizes = [
            row.size for row in plan if row.source == name and len(row.positions) == 1
        ]
        assert abs(sampled_sizes.sum() - sum(sizes) - 700) <= min(unrepeated_sizes) / 2
        assert positions == pytest.approx(
            (sampled_sizes.cumsum() - sampled_sizes / 2) / (sum(sizes) + 700)
        )


def test_positions_follow_schedule_inverse_cdf_and_rows_are_sorted(spark):
    schedules = {"early": (2, 0), "late": (0, 0, 4), "steady": (1,)}
    rows = [
        (doc_id, "two words", None, [*schedules, "unnamed"][doc_id % 4])
        for doc_id in range(400)
    ]
    mixed = mix_documents(
        documents(spark, rows), Curriculum(schedules, budget=1.5)
    ).collect()
    assert [row.position for row in mixed] == sorted(row.position for row in mixed)
    positions = defaultdict(list)
    for row in mixed:
        positions[row.source].append(row.position)
    # The three schedules have equal integrals, so each source gets two epochs. Positions follow their inverse CDFs.
    progress = (np.arange(200) + 0.5) / 200
    expected = {
        "early": 1 - np.sqrt(1 - progress),
        "late": 0.5 + np.sqrt(progress) / 2,
        "steady": progress,
    }
    assert positions == {
        name: pytest.approx(values.tolist()) for name, values in expected.items()
    }


def test_edge_case_rows(awkward):
    plan = plan_mix(awkward, queries.CURRICULUM).collect()
    assert_meets_targets(plan, EDGE_CASE_ROWS)
    mixed = mix_documents(awkward, queries.CURRICULUM).collect()
    assert sum(size_of(row.text) for row in mixed) == sum(row.taken for row in plan)
    assert_preserves_input_columns(mixed, "position")


def test_empty_input_and_null_text(spark, no_documents):
    assert plan_mix(no_documents, queries.CURRICULUM).collect() == []
    assert plan_mix(documents(spark, [(1, None)]), queries.CURRICULUM).collect() == [
        (1, 0, 0, 0.0, 0, None, [])
    ]


@pytest.mark.parametrize("schedules", [[], [()], {"web": (1, -1)}])
def test_invalid_schedules_are_rejected(schedules):
    with pytest.raises(ValueError):
        Curriculum(schedules)
