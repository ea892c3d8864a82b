"""Tests for line deduplication and the multi-level compaction of its index runs."""

import random
import string

import pytest

from ridelog.errors import ValidationError
from ridelog.llm import queries
from ridelog.llm.line_dedup import LineIndex, drop_repeated_lines
from ridelog.session import settings
from tests.compare import assert_matches_sql, to_multiset
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    assert_preserves_input_columns,
    documents,
    physical_plan,
)

RESULT = ("doc_id", "text", "n_lines", "n_dropped")


def brute_force(rows) -> list[tuple]:
    lowercase_map = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
    first_doc_by_key = {}
    results = []
    for doc_id, text, *_ in sorted(rows, key=lambda row: (row[0] is None, row[0] or 0)):
        lines = (text or "").split("\n")
        keys = [line.strip(" \t\n\v\f\r").translate(lowercase_map) for line in lines]
        retained_lines = [
            line
            for line, key in zip(lines, keys)
            if len(key) < 10 or first_doc_by_key.setdefault(key, doc_id) == doc_id
        ]
        results.append(
            (
                doc_id,
                "\n".join(retained_lines),
                len(lines),
                len(lines) - len(retained_lines),
            )
        )
    return results


def test_query_matches_reference_sql(spark, tables):
    assert_matches_sql(
        queries.repeated_lines(spark, tables), tables, queries.REPEATED_LINES_SQL
    )


def test_handles_key_edge_cases_and_skewed_lines(spark, no_broadcast):
    rng = random.Random(7)
    line_pool = [
        "123456789",
        "1234567890",
        "é" * 9,
        "é" * 10,
        "É" * 10,
        "",
        "\u00a0common footer",
        "\v Common FOOTER\r",
    ]
    line_pool += ["common footer"] * 30 + [f"a line with number {i}" for i in range(60)]
    rows = [
        (doc_id, "\n".join(rng.choices(line_pool, k=rng.randint(1, 6))))
        for doc_id in range(-40, 80)
    ]
    assert to_multiset(
        drop_repeated_lines(documents(spark, rows), batches=5).select(*RESULT)
    ) == to_multiset(brute_force(rows))


def test_index_compacts_reloads_and_replays_batches(spark, tmp_path):
    index_dir = str(tmp_path / "line index")
    rows = [
        (i, f"everyone has this\nshared line {i}\nshared line {i - 1}")
        for i in range(5)
    ]
    for batch_id, expected in enumerate(brute_force(rows)):
        index, batch_df = LineIndex(
            spark, index_dir, buckets=2 + batch_id, fan_in=2
        ), documents(spark, [rows[batch_id]], 1)
        assert index.add(batch_df, batch_id).select(*RESULT).collect() == [expected]
    assert [run[:4] for run in index.runs()] == [(0, 3, 2, 2), (4, 4, 0, 2)]
    assert index.add(batch_df, 4).select(*RESULT).collect() == [expected]

    # Simulate a failure before the last batch committed its run.
    (tmp_path / "line index" / index.runs()[-1].name / "_SUCCESS").unlink()
    assert index.add(batch_df, 4).select(*RESULT).collect() == [expected]
    with pytest.raises(ValidationError):
        index.admit(batch_df, 2)

    older_run, newer_run = map(index._read_sorted, index.runs())
    with settings(spark, {"spark.sql.legacy.bucketedTableScan.outputOrdering": "true"}):
        plan = physical_plan(
            newer_run.join(older_run.hint("merge"), ["high", "low"], "left_anti")
        )
    assert "SortMergeJoin" in plan and "Exchange" not in plan and "Sort [" not in plan


def test_edge_case_rows(awkward):
    rows = drop_repeated_lines(awkward).collect()
    assert to_multiset([row[name] for name in RESULT] for row in rows) == to_multiset(
        brute_force(EDGE_CASE_ROWS)
    )
    assert_preserves_input_columns(rows, "n_lines")


def test_empty_input(no_documents):
    assert drop_repeated_lines(no_documents).collect() == []
