"""Toxicity scoring with sparse logistic regression, trained with FTRL-proximal (McMahan et al., 2013).

Features are binary indicators for unigrams, bigrams and skip-grams, hashed to 40 bits. The large hash space keeps long
non-toxic texts from colliding with the few predictive features. It adds no cost, because the L1 penalty leaves nearly
all weights at zero and only the non-zero weights are broadcast.

In inflected languages an insult has many forms, each too rare to learn. So a *stem*, a prefix shared by different
words in the same text, is added as an extra feature of that text.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridelog.functions.text import column_named
from ridelog.llm.batches import map_text_batches, distinct_pairs, is_run_start
from ridelog.llm.rows import field, pack, unpack
from ridelog.llm.training import TrainingShards, sample_examples
from ridelog.llm.words import NOT_ALPHANUMERIC, Words, extend_hashes

_FEATURE_BITS = 40
_STEM_LENGTHS = range(3, 9)
_INTERCEPT = 0  # Bias feature, present in every text
_CANDIDATE_FRACTION = (
    1 / 16
)  # Fraction of l1 that a feature's |z| must exceed to carry over to the next epoch


@dataclass(frozen=True)
class Ftrl:
    """Hyperparameters for FTRL-proximal training.

    Attributes:
        alpha, beta: The per-feature learning rate is ``alpha / (beta + sqrt(sum of squared gradients))``.
        l1, l2: Regularisation strengths. A feature's weight is zero until its accumulated gradient exceeds ``l1``.
        toxic_weight: Class weight of toxic examples relative to non-toxic ones, to offset class imbalance.
        max_skip: Maximum number of words skipped between the two words of a skip-gram.
        epochs: Number of rounds of parameter averaging across shards.
        passes: Number of passes over each shard per epoch.
        max_examples: Maximum number of labelled documents to train on, sampled by a hash of their ids.
        max_features: Maximum number of features carried between epochs, largest ``|z|`` first, at 24 bytes each.
        shard_bytes: Approximate size of the training text per task.
    """

    alpha: float = 8.0
    beta: float = 1.0
    l1: float = 4.0
    l2: float = 0.0
    toxic_weight: float = 2.0
    max_skip: int = 2
    epochs: int = 3
    passes: int = 2
    max_examples: int = 50_000
    max_features: int = 500_000
    shard_bytes: int = 4 * 1024 * 1024

    def weights(self, z: np.ndarray, sqrt_n: np.ndarray) -> np.ndarray:
        """Compute the weights that minimise the regularised loss so far, given the two FTRL accumulators."""
        return (np.clip(z, -self.l1, self.l1) - z) / (
            (self.beta + sqrt_n) / self.alpha + self.l2
        )


class ToxicityModel(NamedTuple):
    """A sparse model of hashed features and their non-zero weights."""

    features: np.ndarray
    weights: np.ndarray
    max_skip: int


def train_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    ftrl: Ftrl = Ftrl(),
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "toxic",
) -> ToxicityModel:
    """Train a toxicity model on the documents labelled 0 or 1 in ``labels``.

    Null ids and labels are ignored. Duplicate ids collapse to one example with the maximum label and text. If there
    are no examples, the model is empty and scores every text 0.5.
    """
    texts = docs.select(
        column_named(id_col).alias("id"), column_named(text_col).alias("text")
    )
    targets = labels.select(
        column_named(id_col).alias("id"),
        column_named(label_col).cast("int").alias("label"),
    ).dropna()
    matched_labels = (
        targets.groupBy("id")
        .agg(F.max("label").alias("label"))
        .join(texts.select("id").distinct(), "id")
    )
    state = pa.schema(
        {"feature": pa.int64(), "z": pa.float64(), "root": pa.float64()}
    ).empty_table()
    with TrainingShards(
        sample_examples(texts, matched_labels, ftrl.max_examples), ftrl.shard_bytes
    ) as shards:
        for _ in range(ftrl.epochs):
            averaged = shards.learn(partial(_train_shard, ftrl, state), "z", "root")
            candidates = averaged.filter(F.abs("z") > ftrl.l1 * _CANDIDATE_FRACTION)
            state = (
                candidates.orderBy(F.abs("z").desc(), "feature")
                .limit(ftrl.max_features)
                .toArrow()
            )
    weights = ftrl.weights(state["z"].to_numpy(), state["root"].to_numpy())
    return ToxicityModel(
        state["feature"].to_numpy()[weights != 0], weights[weights != 0], ftrl.max_skip
    )


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, *, text_col: str = "text"
) -> DataFrame:
    """Add ``score``, the probability that the whole text is toxic, in a single scan with no shuffle.

    All rows are preserved, and identical texts get the same score. Null or empty texts get the model's base rate. An
    existing ``score`` column is replaced.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(tuple(model))

    def score_batch(texts: pa.Array) -> list[np.ndarray]:
        model_features, weights, max_skip = broadcast_model.value
        text_ids, features = _extract_features(texts, max_skip)
        indices = _lookup_indices(features, model_features)
        text_ids, indices = distinct_pairs(
            text_ids[indices >= 0], indices[indices >= 0]
        )
        return [_logistic(np.bincount(text_ids, weights[indices], len(texts)))]

    return unpack(
        pack(docs).select(
            "row", map_text_batches(field(text_col), "score double", score_batch)
        ),
        "score",
    )


def _extract_features(texts: pa.Array, max_skip: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the text index and feature hash of every feature occurrence."""
    words = Words.of_any_script(texts, NOT_ALPHANUMERIC)
    vocabulary, codes = words.encode()
    hashes = _hash_words(vocabulary)[codes]
    text_ids = [np.arange(len(texts), dtype=np.int32), words.owners]
    features = [np.full(len(texts), _INTERCEPT, np.uint64), hashes]
    for distance in range(1, max_skip + 2):
        same_text = words.owners[distance:] == words.owners[:-distance]
        text_ids.append(words.owners[distance:][same_text])
        features.append(
            extend_hashes(hashes[:-distance] + np.uint64(distance), hashes[distance:])[
                same_text
            ]
        )
    for stem_text_ids, stem_hashes in _find_shared_stems(
        vocabulary, words.owners, codes
    ):
        text_ids.append(stem_text_ids)
        features.append(stem_hashes)
    return np.concatenate(text_ids), (
        np.concatenate(features) >> np.uint64(64 - _FEATURE_BITS)
    ).view(np.int64)


def _find_shared_stems(
    vocab: pa.Array, text_ids: np.ndarray, codes: np.ndarray
) -> Iterator[tuple[np.ndarray, ...]]:
    """For each stem length, yield the text indices and hashes of proper prefixes shared by distinct words in a text."""
    # Sorting a text's distinct words makes those with the same stem adjacent.
    order = pc.sort_indices(vocab).to_numpy()
    text_ids, ranks = distinct_pairs(text_ids, np.argsort(order)[codes])
    vocab = vocab.take(order)
    word_lengths = pc.utf8_length(vocab).to_numpy()
    for length in _STEM_LENGTHS:
        is_longer = word_lengths[ranks] > length
        text_ids = text_ids[is_longer]
        ranks = ranks[is_longer]
        stems = pc.utf8_slice_codeunits(vocab, 0, length).dictionary_encode()
        stem_ids = stems.indices.to_numpy()[ranks]
        is_first = is_run_start(text_ids) | is_run_start(stem_ids)
        is_second = ~is_first & np.roll(is_first, 1)
        shared_ids, inverse = np.unique(stem_ids[is_second], return_inverse=True)
        yield text_ids[is_second].astype(np.int32), extend_hashes(
            _hash_words(stems.dictionary.take(shared_ids)), length
        )[inverse]


def _hash_words(words: pa.Array) -> np.ndarray:
    return np.fromiter(
        map(xxhash.xxh3_64_intdigest, words.to_numpy(zero_copy_only=False)), np.uint64
    )


def _train_shard(
    ftrl: Ftrl, state: pa.Table, texts: pa.Array, labels: np.ndarray
) -> dict[str, np.ndarray]:
    """Run online FTRL updates over one shard, starting from ``state``, and return the updated state.

    Per feature, ``z`` is the sum of gradients minus the proximal terms, and ``root`` (``sqrt_n``) is the square root of
    the sum of squared gradients.
    """
    known_features, known_z, known_sqrt_n = (
        column.to_numpy() for column in state.columns
    )
    features, examples = _index_features(texts, ftrl.max_skip, known_features)
    indices = _lookup_indices(features, known_features)
    # New features have index -1, so they are initialised from the appended zero.
    z = np.append(known_z, 0)[indices]
    sqrt_n = np.append(known_sqrt_n, 0)[indices]
    for _ in range(ftrl.passes):
        for active_indices, label in zip(examples, labels):
            old_z = z[active_indices]
            old_sqrt_n = sqrt_n[active_indices]
            weights = ftrl.weights(old_z, old_sqrt_n)
            gradient = (_logistic(weights.sum()) - label) * (
                ftrl.toxic_weight if label else 1
            )
            sqrt_n[active_indices] = new_sqrt_n = np.sqrt(old_sqrt_n**2 + gradient**2)
            z[active_indices] = (
                old_z + gradient - (new_sqrt_n - old_sqrt_n) / ftrl.alpha * weights
            )
    # Most new features have a negligible z, so prune them before the shuffle rather than after it.
    keep = (indices >= 0) | (np.abs(z) > ftrl.l1 * _CANDIDATE_FRACTION)
    absent = _lookup_indices(known_features, features) < 0
    return {
        "feature": np.concatenate([features[keep], known_features[absent]]),
        "z": np.concatenate([z[keep], known_z[absent]]),
        "root": np.concatenate([sqrt_n[keep], known_sqrt_n[absent]]),
    }


def _index_features(
    texts: pa.Array, max_skip: int, known_features: np.ndarray
) -> tuple[np.ndarray, list[np.ndarray]]:
    """Return the features that are already known or occur in at least two texts, and each text's indices into them."""
    text_ids, features = _extract_features(texts, max_skip)
    features, text_ids = distinct_pairs(features, text_ids, 63 - _FEATURE_BITS)
    is_first = is_run_start(features)
    keep = ~(is_first & np.roll(is_first, -1)) | (
        _lookup_indices(features, known_features) >= 0
    )
    features = features[keep]
    text_ids = text_ids[keep]
    is_first = is_first[keep]
    text_ids, indices = distinct_pairs(text_ids, np.cumsum(is_first) - 1)
    return features[is_first], np.split(
        indices, np.searchsorted(text_ids, np.arange(1, len(texts)))
    )


def _lookup_indices(features: np.ndarray, value_set: np.ndarray) -> np.ndarray:
    return pc.index_in(features, value_set=pa.array(value_set)).fill_null(-1).to_numpy()


def _logistic(margin: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -margin))
