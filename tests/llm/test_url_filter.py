"""Tests for URL rules, hostname segmentation and naive Bayes scoring. All hosts are fictional."""

import math
from collections import Counter

import pytest
from hypothesis import given
from hypothesis import settings as examples
from hypothesis import strategies as st

from ridelog.llm import queries
from ridelog.llm.segmentation import count_words, segment_names, viterbi
from ridelog.llm.url_filter import ALLOW, BLOCK, Rule, filter_urls, extract_visible_text
from ridelog.sources.datasets import read_dataset
from tests.llm.corpus import (
    assert_preserves_input_columns,
    stored,
    with_conflicting_columns,
)

COUNTS = {
    "best": 50,
    "casino": 20,
    "royal": 10,
    "city": 40,
    "library": 15,
    "news": 30,
    "new": 60,
    "s": 2,
    "no": 70,
}


@pytest.fixture(scope="module")
def word_counts(spark):
    return stored(
        spark.createDataFrame(COUNTS.items(), "word string, count bigint").coalesce(1)
    )


def all_splits(text: str):
    for index in range(1, len(text)):
        yield from ([text[:index], *rest] for rest in all_splits(text[index:]))
    yield [text]


@examples(deadline=None, database=None)
@given(
    st.text("abc", min_size=1, max_size=8),
    st.dictionaries(st.text("abc", min_size=1, max_size=3), st.integers(1, 99)),
)
def test_viterbi_finds_most_probable_segmentation(text, counts):
    total = sum(counts.values())

    def probability(words):
        return math.prod(
            counts.get(word, 0.5 / 10 ** len(word)) / (total + 1) for word in words
        )

    segmentation = viterbi(text, counts, total)
    assert "".join(segmentation) == text
    assert math.isclose(
        probability(segmentation), max(map(probability, all_splits(text)))
    )


def test_segments_names_without_broadcast(spark, word_counts, no_broadcast):
    expected = {
        "bestcasino24.citynews.test": ["best", "casino", "city", "news", "test"],
        "xqzroyal-library": ["xqz", "royal", "library"],
        "10.0.0.1": [],
    }
    names_df = spark.createDataFrame(
        [(name,) for name in [*expected, *expected, None]], "name string"
    )
    assert sorted(map(tuple, segment_names(names_df, word_counts).collect())) == sorted(
        expected.items()
    )


def test_counts_words_in_visible_text_only(spark):
    pages = [
        (
            "<p class='x'>Ünï <b>best</b>&amp;best</p><script>var hidden='</p>'</script>",
        ),
        (None,),
        ("",),
    ]
    counts_df = count_words(
        spark.createDataFrame(pages, "html string"), extract_visible_text("html")
    )
    assert dict(counts_df.collect()) == {"ünï": 1, "best": 2}


def test_rule_matching_and_edge_case_urls(spark, word_counts):
    expected = {
        "https://WWW.Example.com/en/1?x=/es/": (
            "www.example.com",
            "/en/1",
            "www.example.com/en/",
            ALLOW,
        ),
        "http://m.example.com/en/#top": (
            "m.example.com",
            "/en/",
            "example.com/en/",
            BLOCK,
        ),
        "http://notexample.com/en/": ("notexample.com", "/en/", "com/", ALLOW),
        "http://example.com/EN/": ("example.com", "/EN/", "com/", ALLOW),
        "x://net/es/a://b.com/\nc": ("net", "/es/a://b.com/\nc", "net/es/", BLOCK),
        "http://example.com": ("example.com", "", None),
        "http://É.com:80/en/": ("É.com:80", "/en/", None),
        "http://a.net?/es/": ("a.net", "", None),
        f"http://{'best' * 5000}.org/{'p/' * 5000}": (
            f"{'best' * 5000}.org",
            f"/{'p/' * 5000}",
            None,
        ),
        "example.com/en/": ("", "", None),
        "": ("", "", None),
        None: ("", "", None),
    }
    pages_df = stored(
        with_conflicting_columns(
            spark.createDataFrame([(url,) for url in [*expected] * 2], "url string")
        )
    )
    rows = filter_urls(pages_df, queries.URL_RULES, word_counts).collect()
    assert len(rows) == 2 * len(expected) and {row.verdict for row in rows} == {
        ALLOW,
        BLOCK,
    }
    for row in rows:
        assert (row.host, row.path, row.rule, row.verdict)[
            : len(expected[row.url])
        ] == expected[row.url]
    assert_preserves_input_columns(rows, "host", "path")


def test_scores_match_naive_bayes_and_generalize_to_unseen_hosts(spark, word_counts):
    urls = [
        ("http://casinoroyal.test/play/1", None),
        ("http://bestcasino.test/play/22", BLOCK),
        ("http://citylibrary.test/read", None),
        ("http://newcasino.test/play", None),
        ("http://librarynews.test/read", None),
    ]
    rules = [Rule(BLOCK, "casinoroyal.test"), Rule(ALLOW, "citylibrary.test")]
    pages_df = spark.createDataFrame(urls, "url string, label string")
    rows_by_host = {
        row.host: row
        for row in filter_urls(
            pages_df, rules, word_counts, label_col="label"
        ).collect()
    }
    assert (
        rows_by_host["newcasino.test"].verdict,
        rows_by_host["librarynews.test"].verdict,
    ) == (BLOCK, ALLOW)

    blocked = Counter("casino royal test /play /0 best casino test /play /0".split())
    allowed = Counter("city library test /read".split())
    vocab_size = len(blocked | allowed)
    odds = 2 * math.prod(
        (blocked[token] + 1)
        / (blocked.total() + vocab_size)
        / ((allowed[token] + 1) / (allowed.total() + vocab_size))
        for token in ("casino", "test", "/play")
    )
    assert rows_by_host["newcasino.test"].block_score == pytest.approx(
        odds / (1 + odds)
    )


def test_empty_rules_vocabulary_and_input(spark, word_counts):
    pages_df = spark.createDataFrame([("http://bestcasino.test/",)], "url string")
    row = filter_urls(pages_df, [], word_counts.limit(0)).first()
    assert (row.rule, row.verdict, row.block_score, row.host_words) == (
        None,
        ALLOW,
        0.5,
        ["bestcasino", "test"],
    )
    assert (
        filter_urls(pages_df.limit(0), queries.URL_RULES, word_counts).collect() == []
    )


def test_query_classifies_every_page(spark, tables):
    rows = queries.url_verdicts(spark, tables).collect()
    assert (
        len({row.page_id for row in rows})
        == len(rows)
        == read_dataset(spark, tables, queries.PAGES).count()
    )
    verdicts = {rule.host + rule.path: rule.verdict for rule in queries.URL_RULES}
    assert all(
        row.verdict == verdicts.get(row.rule, BLOCK if row.block_score > 0.5 else ALLOW)
        for row in rows
    )
