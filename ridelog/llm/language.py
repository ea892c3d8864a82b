"""Word-level language identification with a linear-chain conditional random field (Lafferty et al., 2001).

A word's features are its prefixes and suffixes, its character n-grams, and the set of languages whose lexicon contains
it. Learned transitions use context to disambiguate words shared by several languages. Training labels are per document,
so code-switched sentences are synthesized by concatenating runs of words from random documents.
"""

from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridelog.errors import ValidationError
from ridelog.functions.text import column_named
from ridelog.llm.batches import (
    map_text_batches,
    expand_ranges,
    is_run_start,
    build_list_array,
)
from ridelog.llm.crf import Posterior
from ridelog.llm.rows import field, pack, unpack
from ridelog.llm.training import TrainingShards, sample_examples
from ridelog.llm.words import NOT_ALPHABETIC, Words, extend_hashes

UNDETERMINED = "und"
MAX_LANGUAGES = 256

_FEATURE_BITS = 17
_NUM_FEATURES = 1 << _FEATURE_BITS
_MAX_NGRAM_LENGTH = 3
_MAX_AFFIX_LENGTH = 4
_CHUNK_BYTES_TIMES_LANGUAGES = 4 * 1024 * 1024
_RUNS_PER_STEP = 160
_RUNS_PER_CHAIN = 8
_PREDICTION_SCHEMA = "lang_pred string, score double, segments array<struct<lang: string, start: bigint, end: bigint>>"


@dataclass(frozen=True)
class CrfTraining:
    """Hyperparameters for training the CRF with AdaGrad on the conditional likelihood.

    Attributes:
        max_examples: Maximum number of labelled training documents, sampled by ID hash and balanced across languages.
        lexicon_size: Maximum number of (word, language) pairs in the lexicon, most frequent first.
        longest_run: Maximum number of words in a synthetic sentence before it switches documents.
        longest_word: Maximum training word length in bytes. Longer words, such as gene sequences, are still labelled.
        epochs: Number of rounds of parameter averaging across shards.
        steps: Number of gradient updates per task in each epoch.
        rate: Initial learning rate.
        shard_bytes: Approximate size of the training text per task.
    """

    max_examples: int = 5_000
    lexicon_size: int = 20_000
    longest_run: int = 24
    longest_word: int = 1024
    epochs: int = 2
    steps: int = 60
    rate: float = 0.2
    shard_bytes: int = 2 * 1024 * 1024


class LanguageModel(NamedTuple):
    """A trained CRF, about 0.5 MB per language.

    ``parameters`` has one row per language: the hashed feature weights, followed by the transition scores to each
    language. ``lexicon`` maps each ``word`` to a hash of the set of ``languages`` that contain it.
    """

    languages: list[str]
    parameters: np.ndarray
    lexicon: pa.Table


def train_language_model(
    docs: DataFrame,
    training: CrfTraining = CrfTraining(),
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
    lang_col: str = "lang",
) -> LanguageModel:
    """Train on the documents with a non-null ID and language, deduplicated by ID.

    Raises:
        ValidationError: The number of languages exceeds ``MAX_LANGUAGES``, which bounds the model size.
    """
    labelled_df = docs.select(
        *map(column_named, (id_col, text_col)), column_named(lang_col).cast("string")
    )
    labelled_df = labelled_df.toDF("id", "text", "lang").dropna(subset=["id", "lang"])
    labels_df = labelled_df.groupBy("id").agg(F.max("lang").alias("lang"))
    language_counts = dict(
        sorted(labels_df.groupBy("lang").count().limit(MAX_LANGUAGES + 1).collect())
    )
    if len(language_counts) > MAX_LANGUAGES:
        raise ValidationError(f"{lang_col} has more than {MAX_LANGUAGES} values")
    languages = list(language_counts)
    label = (
        F.array_position(F.lit(languages).cast("array<string>"), F.col("lang")) - 1
    ).cast("int")
    class_size = F.lit(list(language_counts.values())).cast("array<bigint>")[
        F.col("label")
    ]
    examples = sample_examples(
        labelled_df.drop("lang"),
        labels_df.withColumn("label", label),
        training.max_examples,
        class_size,
    )

    parameters = np.zeros((len(languages), _NUM_FEATURES + len(languages)), np.float32)
    with TrainingShards(examples, training.shard_bytes) as shards:
        model = LanguageModel(
            languages,
            parameters,
            _build_lexicon(shards.examples, training.lexicon_size),
        )
        for epoch in range(training.epochs):
            deltas = shards.learn(
                partial(_train_shard, model, training, epoch), "change"
            ).toArrow()
            parameters.flat[deltas["feature"].to_numpy()] += deltas["change"].to_numpy()
    return model


def identify_languages(
    docs: DataFrame, model: LanguageModel, *, text_col: str = "text"
) -> DataFrame:
    """Predict the language of every word in a single scan with no shuffle. Adds or replaces three columns:

    - ``lang_pred``: the language with the highest expected word count, and ``score``: its expected share of the words.
    - ``segments``: runs of words with the same most likely ``lang``, with ``start`` and ``end`` in code points.

    All rows are preserved, and duplicates get identical results. Ties go to the language that sorts first. Texts that
    are null or have no letters get ``und`` with score 0 and no segments, as do all texts if the model has no languages.
    """
    return unpack(
        _predict_rows(docs, model, text_col), "lang_pred", "score", "segments"
    )


def filter_languages(
    docs: DataFrame,
    model: LanguageModel,
    allowed_languages: list[str] | None = None,
    min_score: float = 0.5,
    *,
    text_col: str = "text",
) -> DataFrame:
    """Keep rows predicted as one of ``allowed_languages`` with a score of at least ``min_score``. Adds no columns.

    Defaults to all of the model's languages. Undetermined texts are dropped unless ``und`` is explicitly allowed.
    """
    language = F.col("lang_pred")
    allowed_df = _predict_rows(docs, model, text_col).filter(
        language.isin(
            model.languages if allowed_languages is None else allowed_languages
        )
    )
    return unpack(
        allowed_df.filter((F.col("score") >= min_score) | (language == UNDETERMINED))
    )


def _predict_rows(docs: DataFrame, model: LanguageModel, text_col: str) -> DataFrame:
    chunk_bytes = _CHUNK_BYTES_TIMES_LANGUAGES // max(len(model.languages), 2)
    return pack(docs).select(
        "row",
        map_text_batches(
            field(text_col),
            _PREDICTION_SCHEMA,
            partial(_predict_batch, model),
            chunk_bytes,
        ),
    )


def _build_lexicon(examples_df: DataFrame, max_size: int) -> pa.Table:
    """Build a lexicon of words seen in at least three examples of a language. Rarer words would cause label leakage."""
    words = F.array_distinct(
        F.regexp_extract_all(F.lower("text"), F.lit(r"[\p{L}\p{M}]+"), 0)
    )
    doc_freq_df = (
        examples_df.select("label", F.explode(words).alias("word"))
        .groupBy("label", "word")
        .count()
    )
    top_words_df = (
        doc_freq_df.filter("count >= 3 AND length(word) <= 40")
        .orderBy(F.desc("count"), "word", "label")
        .limit(max_size)
    )
    return (
        top_words_df.groupBy("word")
        .agg(F.xxhash64(F.sort_array(F.collect_set("label"))).alias("languages"))
        .toArrow()
    )


def _extract_features(
    vocabulary: pa.Array, lexicon: pa.Table
) -> tuple[np.ndarray, np.ndarray]:
    """Return the features of the given words as parallel arrays of word indices and hashed feature indices."""
    delimited_text = "".join(
        f"<{word}>" for word in vocabulary.to_numpy(zero_copy_only=False)
    )
    code_points = np.frombuffer(delimited_text.encode("utf-32-le"), "<u4")
    is_word_start = code_points == ord("<")
    is_word_end = code_points == ord(">")
    char_to_word = np.cumsum(is_word_start) - 1

    lexicon_hashes = lexicon["languages"].take(
        pc.index_in(vocabulary, value_set=lexicon["word"].cast(vocabulary.type))
    )
    word_indices = [np.arange(len(vocabulary))]
    hashes = [lexicon_hashes.fill_null(0).to_numpy().view(np.uint64)]
    ngram_hashes = np.zeros(len(code_points) + 1, np.uint64)
    for length in range(1, _MAX_AFFIX_LENGTH + 2):
        ngram_hashes = extend_hashes(ngram_hashes[:-1], code_points[length - 1 :])
        is_valid = char_to_word[: len(ngram_hashes)] == char_to_word[length - 1 :]
        if length > _MAX_NGRAM_LENGTH:
            is_valid &= is_word_start[: len(ngram_hashes)] | is_word_end[length - 1 :]
        word_indices.append(char_to_word[: len(ngram_hashes)][is_valid])
        hashes.append(ngram_hashes[is_valid])
    return np.concatenate(word_indices), (
        np.concatenate(hashes) >> np.uint64(64 - _FEATURE_BITS)
    ).view(np.int64)


def _sum_by_group(groups: np.ndarray, values: np.ndarray, n_groups: int) -> np.ndarray:
    """Sum the columns of ``values`` into ``n_groups`` groups."""
    return np.stack([np.bincount(groups, row, n_groups) for row in values])


def _predict_batch(model: LanguageModel, texts: pa.Array) -> list:
    has_letters = pc.match_substring_regex(texts, r"\pL")
    words = Words.of_any_script(pc.if_else(has_letters, texts, ""), NOT_ALPHABETIC)
    if not len(words) or not model.languages:
        return [[UNDETERMINED] * len(texts), np.zeros(len(texts)), [[]] * len(texts)]
    vocabulary, codes = words.encode()
    word_indices, features = _extract_features(vocabulary, model.lexicon)
    scores = _sum_by_group(
        word_indices, model.parameters.take(features, axis=1), len(vocabulary)
    ).take(codes, axis=1)
    start_mask = is_run_start(words.owners)
    marginals = Posterior(
        scores, start_mask, model.parameters[:, _NUM_FEATURES:].astype(float)
    ).marginals()

    label_names = pa.array([*model.languages, UNDETERMINED])
    language_shares = _sum_by_group(words.owners, marginals, len(texts)) / np.maximum(
        words.counts, 1
    )
    predictions = label_names.take(
        np.where(words.counts > 0, language_shares.argmax(axis=0), len(model.languages))
    )
    labels = marginals.argmax(axis=0)
    segment_starts = np.flatnonzero(start_mask | is_run_start(labels))
    bounds = words.characters(segment_starts, np.append(segment_starts[1:], len(words)))
    segments = pa.StructArray.from_arrays(
        [label_names.take(labels[segment_starts]), *bounds], ["lang", "start", "end"]
    )
    return [
        predictions,
        language_shares.max(axis=0).clip(0, 1),
        build_list_array(words.owners[segment_starts], segments, len(texts)),
    ]


def _train_shard(
    model: LanguageModel,
    training: CrfTraining,
    epoch: int,
    texts: pa.Array,
    text_labels: np.ndarray,
) -> dict[str, np.ndarray]:
    """Train on synthetic sentences from one shard and return the delta (``change``) of each updated parameter."""
    words = Words.of_any_script(texts, NOT_ALPHABETIC)
    vocabulary, codes = words.encode()
    rng = np.random.default_rng([epoch, len(words)])
    parameters = model.parameters.copy()
    squared_grad_sum = np.ones_like(parameters)
    transition_columns = _NUM_FEATURES + np.arange(len(model.languages))
    for _ in range(training.steps if len(words) else 0):
        sampled_indices, start_mask = _sample_code_switched_sentences(
            words, training, rng
        )
        if not len(sampled_indices):
            continue
        unique_codes, word_inverse = np.unique(
            codes[sampled_indices], return_inverse=True
        )
        word_indices, features = _extract_features(
            vocabulary.take(unique_codes), model.lexicon
        )
        scores = _sum_by_group(
            word_indices, parameters.take(features, axis=1), len(unique_codes)
        ).take(word_inverse, axis=1)
        posterior = Posterior(
            scores, start_mask, parameters[:, _NUM_FEATURES:].astype(float)
        )

        # The gradient is the observed minus the expected count of each (feature, label) pair.
        one_hot = np.eye(len(model.languages))[
            :, text_labels[words.owners[sampled_indices]]
        ]
        word_grad = _sum_by_group(
            word_inverse, one_hot - posterior.marginals(), len(unique_codes)
        )
        columns, feature_inverse = np.unique(features, return_inverse=True)
        feature_grad = _sum_by_group(
            feature_inverse, word_grad.take(word_indices, axis=1), len(columns)
        )
        transition_grad = (one_hot[:, :-1] * ~start_mask[1:]) @ one_hot[
            :, 1:
        ].T - posterior.expected_transitions()
        columns = np.append(columns, transition_columns)
        gradient = np.hstack([feature_grad, transition_grad])
        squared_grad_sum[:, columns] += gradient**2
        parameters[:, columns] += (
            training.rate * gradient / np.sqrt(squared_grad_sum[:, columns])
        )
    deltas = (parameters - model.parameters).ravel()
    return {
        "feature": np.flatnonzero(deltas),
        "change": deltas[deltas != 0].astype(float),
    }


def _sample_code_switched_sentences(
    words: Words, training: CrfTraining, rng: np.random.Generator
) -> tuple[np.ndarray, np.ndarray]:
    """Sample synthetic code-switched sentences, returning their word indices and a sentence-start mask."""
    doc_indices = rng.choice(np.flatnonzero(words.counts), _RUNS_PER_STEP)
    starts = rng.integers(words.first[doc_indices], words.first[doc_indices + 1])
    stops = np.minimum(
        starts + rng.integers(1, training.longest_run + 1, len(doc_indices)),
        words.first[doc_indices + 1],
    )
    run_indices, word_indices = expand_ranges(starts, stops)
    is_valid_length = (
        words.ends[word_indices] - words.starts[word_indices] <= training.longest_word
    )
    return word_indices[is_valid_length], is_run_start(
        run_indices[is_valid_length] // _RUNS_PER_CHAIN
    )
