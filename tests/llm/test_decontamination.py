"""Tests for the FM-index and contamination detection, checked against a brute-force reference."""

import random
import re

import numpy as np
from hypothesis import given
from hypothesis import settings as examples
from hypothesis import strategies as st

from ridelog.llm import queries
from ridelog.llm.decontamination import (
    cut_contamination,
    drop_contaminated,
    find_contamination,
)
from ridelog.llm.fm_index import FmIndex, suffix_array
from tests.compare import assert_matches_sql
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    LONG_TEXT,
    assert_preserves_input_columns,
    documents,
    physical_plan,
)

ITEM_SCHEMA = "item_id bigint, text string"
WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")

symbols = st.lists(st.integers(1, 3), max_size=150)


def tokenize_words(text) -> tuple:
    return tuple(word.encode().lower() for word in WORD.findall(text or ""))


def brute_force(text, items, ngram_size: int) -> tuple:
    words = tokenize_words(text)
    offsets = [match.span() for match in WORD.finditer(text or "")]
    hit_indices = set()
    matched_ids = set()
    for item_id, item_text in items:
        item_words = tokenize_words(item_text)
        length = min(ngram_size, len(item_words))
        ngrams = {
            item_words[start : start + length]
            for start in range(len(item_words) - length + 1)
        } - {()}
        for start in range(len(words)):
            if words[start : start + length] in ngrams:
                hit_indices.update(range(start, start + length))
                matched_ids.add(item_id)
    span_starts, span_ends = (
        sorted(i for i in hit_indices if i + step not in hit_indices)
        for step in (-1, 1)
    )
    spans = [
        (offsets[first][0], offsets[last][1], last - first + 1)
        for first, last in zip(span_starts, span_ends)
    ]
    return len(words), len(hit_indices), sorted(map(str, matched_ids - {None})), spans


def assert_matches_brute_force(rows, items, ngram_size: int) -> None:
    for row in rows:
        assert (row.n_words, row.n_hit, row.item_ids, row.spans) == brute_force(
            row.text, items, ngram_size
        )


@examples(deadline=None, database=None)
@given(symbols, st.sampled_from([4, 1 << 25]))
def test_suffixes_are_sorted(tokens, alphabet_size):
    text = [*tokens, 0]
    expected = sorted(range(len(text)), key=lambda start: text[start:])
    assert suffix_array(np.array(text, np.int32), alphabet_size).tolist() == expected


@examples(deadline=None, database=None)
@given(symbols, st.lists(st.integers(1, 4), min_size=1, max_size=4), st.integers(1, 9))
def test_fm_index_locates_all_occurrences(tokens, pattern, sample_rate):
    index = FmIndex(np.array([*tokens, 0], np.int32), 5, sample_rate)
    (start,), (stop,) = index.search(
        np.array([[*pattern, 1]]), np.array([len(pattern)])
    )
    expected = [
        offset
        for offset in range(len(tokens))
        if tokens[offset : offset + len(pattern)] == pattern
    ]
    assert sorted(index.locate(np.arange(start, stop))) == expected


def test_query_matches_reference_sql_without_shuffle(spark, tables):
    overlap = queries.benchmark_overlap(spark, tables)
    assert (
        "Exchange" not in physical_plan(overlap)
        and physical_plan(overlap).count("ArrowEvalPython") == 1
    )
    assert_matches_sql(overlap, tables, queries.BENCHMARK_OVERLAP_SQL)


def test_matches_brute_force_across_shards_and_blocks(spark, no_broadcast):
    rng = random.Random(10)

    def generate_text(num_words: int) -> str:
        vocabulary = ["a", "A", "b", "7", "é", "É", "😀"]
        separators = [" ", ", ", "\n", "_"]
        return "".join(
            rng.choice(vocabulary) + rng.choice(separators) for _ in range(num_words)
        )

    items = [
        (item_id, generate_text(rng.randint(2, 12)))
        for item_id in (2, 10, 10, 33, 100, None, 5, 6)
    ]
    docs = documents(
        spark, [(doc_id, generate_text(rng.randint(0, 40))) for doc_id in range(150)]
    )
    result_df = find_contamination(
        docs,
        spark.createDataFrame(items, ITEM_SCHEMA),
        4,
        block_bytes=80,
        shard_bytes=500,
    )
    rows = result_df.collect()
    assert len(rows) == 150 and any(len(row.spans) > 1 for row in rows)
    assert_matches_brute_force(rows, items, 4)


def test_removes_contaminated_spans_or_documents(spark):
    items = spark.createDataFrame([(1, "one two three four five")], ITEM_SCHEMA)
    texts = [
        "É: One, two THREE four! Then three four five.",
        "ends with one two",
        "three starts this",
        None,
    ]
    docs = documents(spark, enumerate(texts), partitions=1)
    assert [
        row.text for row in sorted(cut_contamination(docs, items, 3).collect())
    ] == ["É: ! Then .", *texts[1:]]
    assert (
        sorted(drop_contaminated(docs, items, 3).collect())
        == sorted(docs.collect())[1:]
    )


def test_edge_case_rows(spark, awkward):
    items = [
        (1, None),
        (2, "?!"),
        (3, "second LINE"),
        (3, "second LINE"),
        (None, "12345"),
        (4, LONG_TEXT[-200:]),
    ]
    rows = find_contamination(
        awkward, spark.createDataFrame(items, ITEM_SCHEMA)
    ).collect()
    assert len(rows) == len(EDGE_CASE_ROWS)
    assert_matches_brute_force(rows, items, 10)
    assert_preserves_input_columns(rows, "n_words", "spans")


def test_empty_corpus_or_benchmark(spark, no_documents):
    items = spark.createDataFrame([(1, "a b")], ITEM_SCHEMA)
    assert find_contamination(no_documents, items).collect() == []
    assert find_contamination(documents(spark, [(1, "a b")]), items.limit(0)).first()[
        -4:
    ] == (2, 0, [], [])
