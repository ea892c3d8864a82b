"""Segment concatenated names such as ``cheapwatchshop`` into their most likely words under a unigram model.

The vocabulary remains a DataFrame, so it can be arbitrarily large. Each name is joined with the counts of its own
substrings, so a task receives only the words that can occur in the names it segments.
"""

import math
from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridelog.functions.text import as_column
from ridelog.llm.batches import iter_chunks, sanitize_utf8
from ridelog.llm.words import NOT_ALPHABETIC, Words
from ridelog.operators.skew import join_lookup
from ridelog.scratch import materialize_as_parquet

MAX_WORD_LENGTH = 24

_LETTER_RUN_PATTERN = r"\p{L}+"
_UNKNOWN_LETTER_COST = math.log(10)


def count_words(df: DataFrame, text: Column | str = "text") -> DataFrame:
    """Return the ``count`` of each lowercased ``word`` across all texts, where a word is a run of letters."""

    def count_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in iter_chunks(batch.column(0)):
                vocabulary, word_ids = Words.of_any_script(
                    texts, NOT_ALPHABETIC
                ).encode()
                yield pa.record_batch(
                    {
                        "word": vocabulary.cast(texts.type),
                        "count": np.bincount(word_ids),
                    }
                )

    partial_counts_df = df.select(
        sanitize_utf8(as_column(text)).alias("text")
    ).mapInArrow(count_batches, "word string, count bigint")
    return partial_counts_df.groupBy("word").agg(F.sum("count").alias("count"))


def segment_names(names_df: DataFrame, word_counts_df: DataFrame) -> DataFrame:
    """Segment each distinct, non-null ``name`` into ``words``. Non-letter characters act as separators and are dropped.

    Matching is case-sensitive, so lowercase both inputs. Only vocabulary words of up to ``MAX_WORD_LENGTH`` letters
    are matched. Out-of-vocabulary spans stay intact, so an empty vocabulary leaves runs of letters unsplit.
    """
    distinct_names_df = materialize_as_parquet(
        names_df.select("name").dropna().distinct()
    ).rows
    runs_df = distinct_names_df.select(
        "name",
        F.posexplode(F.regexp_extract_all("name", F.lit(_LETTER_RUN_PATTERN), 0)).alias(
            "at", "run"
        ),
    )
    substrings_df = (
        runs_df.select("run")
        .distinct()
        .select(F.xxhash64("run").alias("run_key"), F.split("run", "").alias("letters"))
        .select(
            "run_key",
            F.explode(F.transform("letters", _longest_candidate_word)).alias("piece"),
        )
        .select(
            "run_key",
            "piece",
            F.explode(F.sequence(F.lit(1), F.length("piece"))).alias("length"),
        )
        .select("run_key", F.left("piece", "length").alias("word"))
        .distinct()
    )
    vocabulary = materialize_as_parquet(
        word_counts_df.filter("count > 0"), total=F.sum("count")
    )
    matched_vocabulary = materialize_as_parquet(
        vocabulary.rows.join(substrings_df.select("word").distinct(), "word")
    )
    known_words_col = F.collect_list(F.struct("word", "count")).alias("known")
    candidates_df = (
        join_lookup(substrings_df, matched_vocabulary, ["word"])
        .groupBy("run_key")
        .agg(known_words_col)
    )

    @F.arrow_udf("array<string>")
    def segment_runs(
        letter_runs: pa.Array, known_words: pa.Array, totals: pa.Array
    ) -> pa.Array:
        rows = zip(letter_runs.to_pylist(), known_words.to_pylist(), totals.to_pylist())
        words = [
            viterbi(
                run, {entry["word"]: entry["count"] for entry in entries or ()}, total
            )
            for run, entries, total in rows
        ]
        return pa.array(words, pa.list_(pa.string()))

    run_candidates_df = (
        runs_df.select("run", F.xxhash64("run").alias("run_key"))
        .distinct()
        .join(candidates_df, "run_key", "left")
    )
    total_count = F.lit(vocabulary.metrics["total"] or 0)
    segmented_runs = materialize_as_parquet(
        run_candidates_df.select(
            "run", segment_runs("run", "known", total_count).alias("words")
        )
    )
    ordered_words = F.flatten(
        F.sort_array(F.collect_list(F.struct("at", "words")))["words"]
    ).alias("words")
    segmented_df = (
        join_lookup(runs_df, segmented_runs, ["run"]).groupBy("name").agg(ordered_words)
    )
    return distinct_names_df.join(segmented_df, "name", "left").withColumn(
        "words", F.coalesce("words", F.array())
    )


def viterbi(
    letters: str, word_counts: Mapping[str, int], total_count: int
) -> list[str]:
    """Return the segmentation that maximizes the product of word probabilities.

    A known word's probability is its count relative to ``total_count``. An unknown word gets a pseudocount of 0.5,
    divided by 10 for each of its letters.
    """
    word_cost = math.log(total_count + 1)
    # For each prefix, store the cost of its best segmentation and the start index of the last word.
    best = [(0.0, 0)]
    best_unknown = (math.inf, 0)
    for end in range(1, len(letters) + 1):
        cost, start = min(
            best_unknown, (best[end - 1][0] + word_cost + math.log(2), end - 1)
        )
        best_unknown = (cost + _UNKNOWN_LETTER_COST, start)
        known_candidates = [
            (best[start][0] + word_cost - math.log(count), start)
            for start in range(max(0, end - MAX_WORD_LENGTH), end)
            if (count := word_counts.get(letters[start:end]))
        ]
        best.append(min([best_unknown, *known_candidates]))
    words, end = [], len(letters)
    while end:
        words.append(letters[best[end][1] : end])
        end = best[end][1]
    return words[::-1]


def _longest_candidate_word(_letter: Column, index: Column) -> Column:
    return F.array_join(F.slice("letters", index + 1, MAX_WORD_LENGTH), "")
