"""Tests for the language identification CRF, using exhaustive enumeration, held-out text and code-switched text."""

import random
from itertools import pairwise, product

import numpy as np
import pytest

from ridelog.errors import ValidationError
from ridelog.llm import queries
from ridelog.llm.crf import Posterior
from ridelog.llm.language import (
    CrfTraining,
    filter_languages,
    identify_languages,
    train_language_model,
)
from ridelog.sources.datasets import read_dataset
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    assert_preserves_input_columns,
    documents,
    physical_plan,
)

# Three synthetic languages that share the word "no".
SYLLABLES = {
    "aa": ["ka", "ri", "to", "mu"],
    "bb": ["sch", "ö", "ein", "ver"],
    "cc": ["да", "ми", "ло", "ше"],
}


def sentence(rng: random.Random, lang: str, num_words: int, shared: float = 0.0) -> str:
    words = (
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)))
        for _ in range(num_words)
    )
    return " ".join("no" if rng.random() < shared else word for word in words)


@pytest.fixture(scope="module")
def model(spark):
    """Train a model on a small sample of an imbalanced corpus in which one language is rare."""
    rng = random.Random(8)
    languages = ["aa"] * 500 + ["bb"] * 500 + ["cc"] * 8
    rows = [
        (doc_id, sentence(rng, lang, 40, shared=0.2), lang)
        for doc_id, lang in enumerate(languages)
    ]
    return train_language_model(
        documents(spark, rows), CrfTraining(max_examples=30, shard_bytes=8000)
    )


def test_forward_backward_matches_enumeration():
    rng = np.random.default_rng(0)
    scores = rng.normal(size=(3, 6))
    transitions = rng.normal(size=(3, 3))
    start_mask = np.array([True, False, False, False, True, False])
    marginals = np.zeros((3, 6))
    expected_transitions = np.zeros((3, 3))
    for labels in product(range(3), repeat=6):
        label_pairs = [
            pair
            for pair, is_start in zip(pairwise(labels), start_mask[1:])
            if not is_start
        ]
        weight = np.exp(
            scores[labels, range(6)].sum()
            + sum(transitions[pair] for pair in label_pairs)
        )
        marginals[labels, range(6)] += weight
        for pair in label_pairs:
            expected_transitions[pair] += weight
    posterior = Posterior(scores, start_mask, transitions)
    total_weight = marginals[:, 0].sum()
    assert np.allclose(posterior.marginals(), marginals / total_weight)
    assert np.allclose(
        posterior.expected_transitions(), expected_transitions / total_weight
    )


def test_evidence_propagates_across_blocks():
    scores = np.zeros((2, 1000))
    transitions = np.log([[0.999, 0.001], [0.001, 0.999]])
    scores[1, 400] = -50
    marginals = Posterior(scores, np.arange(1000) == 0, transitions).marginals()
    assert np.allclose(marginals[0], 0.5 + 0.998 ** abs(np.arange(1000) - 400) / 2)


def test_segments_code_switched_text_at_language_boundaries(spark, model):
    rng = random.Random(9)
    half_lengths = {"cc": 3, "aa": 9, "bb": 2}
    segments = [
        (lang, f"{sentence(rng, lang, n)} no {sentence(rng, lang, n)}")
        for lang, n in half_lengths.items()
    ]
    text = "😀 " + " — ".join(segment for _, segment in segments).upper() + "!"
    predictions = identify_languages(documents(spark, [(1, text)]), model)
    row = predictions.first()
    assert [
        (segment.lang, text[segment.start : segment.end].lower())
        for segment in row.segments
    ] == segments
    assert (row.lang_pred, row.score) == ("aa", pytest.approx(19 / 31, abs=0.02))
    assert "Exchange" not in physical_plan(predictions)


def test_filter_keeps_confident_predictions_of_target_languages(spark, model):
    rng = random.Random(10)
    mixed_text = " ".join(sentence(rng, lang, 10) for lang in SYLLABLES)
    late_switch_text = f"{sentence(rng, 'aa', 20_000)} {sentence(rng, 'bb', 30_000)}"
    docs = documents(
        spark,
        enumerate([sentence(rng, "aa", 10), late_switch_text, mixed_text, "123", None]),
    )
    assert {row.doc_id for row in filter_languages(docs, model).collect()} == {0, 1}
    assert {
        row.doc_id for row in filter_languages(docs, model, ["bb", "und"]).collect()
    } == {1, 3, 4}


def test_held_out_accuracy(spark, tables):
    docs = read_dataset(spark, tables, queries.DOCUMENTS)
    rows = (
        queries.document_languages(spark, tables)
        .join(docs.select("doc_id", "lang"), "doc_id")
        .collect()
    )
    assert len(rows) == docs.count()
    assert np.mean([row.lang_pred == row.lang for row in rows if row.held_out]) >= 0.98


def test_edge_case_rows(awkward):
    rows = identify_languages(
        awkward, train_language_model(awkward, CrfTraining(epochs=1))
    ).collect()
    assert len(rows) == len(EDGE_CASE_ROWS)
    for row in rows:
        if any(map(str.isalpha, row.text or "")):
            assert row.lang_pred in ("en", "de") and 0.5 <= row.score <= 1
        else:
            assert (row.lang_pred, row.score, row.segments) == ("und", 0, [])
    assert_preserves_input_columns(rows, "score")


def test_oversized_word_is_classified_but_excluded_from_training(spark, model):
    docs = documents(spark, [(1, "ver" * 300_000, "aa"), (2, "ka" * 300_000, "bb")])
    assert not train_language_model(docs).parameters.any()
    assert dict(
        identify_languages(docs, model).select("doc_id", "lang_pred").collect()
    ) == {1: "bb", 2: "aa"}


def test_empty_input_and_too_many_languages(spark, no_documents):
    empty_model = train_language_model(no_documents)
    assert identify_languages(no_documents, empty_model).collect() == []
    assert (
        identify_languages(documents(spark, [(1, "words")]), empty_model)
        .first()
        .lang_pred
        == "und"
    )
    with pytest.raises(ValidationError):
        train_language_model(documents(spark, [(i, "a", str(i)) for i in range(300)]))
