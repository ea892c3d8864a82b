"""Tests for word tokenization, chunking, row addresses and prefix sums."""

import re
from itertools import accumulate

import numpy as np
import pyarrow as pa
from hypothesis import given
from hypothesis import settings as examples
from hypothesis import strategies as st
from pyspark.sql import functions as F

from ridelog.llm.batches import iter_chunks
from ridelog.llm.prefix_sums import compute_prefix_sums
from ridelog.llm.rows import ADDRESS_COLUMNS, pack_with_address
from ridelog.llm.words import WHITESPACE, Words
from tests.llm.corpus import documents, physical_plan


@examples(deadline=None, database=None)
@given(st.lists(st.text("aZ É😀\t\n\x0b\x1c\u00a0,", max_size=12), max_size=6))
def test_words_and_offsets_match_regex(texts):
    words = Words(pa.array(texts, pa.string()), WHITESPACE)
    vocabulary, codes = words.encode()
    word_indices = np.arange(len(words))
    actual = zip(
        words.owners,
        vocabulary.take(codes).to_pylist(),
        *words.characters(word_indices, word_indices + 1),
    )
    assert list(actual) == [
        (text_index, match[0].replace("Z", "z"), *match.span())
        for text_index, text in enumerate(texts)
        for match in re.finditer(r"[^\x20\x09-\x0D]+", text)
    ]


def test_chunks_are_bounded_without_splitting_texts():
    texts = ["a" * length for length in (0, 3, 50, 4, 4, 4, 0, 9)]
    chunks = [chunk.to_pylist() for chunk in iter_chunks(pa.array(texts), 10)]
    assert sum(chunks, []) == texts
    assert all(len("".join(chunk[1:])) < 10 for chunk in chunks)


def test_prefix_sums_across_partitions_and_tied_keys(spark):
    df = spark.range(45_000).select(
        F.greatest("id", F.lit(30_000)).alias("key"), (F.col("id") % 7).alias("value")
    )
    result_df, totals = compute_prefix_sums(
        df, ["key"], offset=F.col("value"), rank=F.lit(1)
    )
    columns = result_df.toArrow().sort_by("rank").to_pydict()
    assert columns["rank"] == list(range(45_000)) and columns["key"] == sorted(
        columns["key"]
    )
    assert [*columns["offset"], totals["offset"]] == list(
        accumulate(columns["value"], initial=0)
    )


def test_row_addresses_are_unique_after_explode(spark):
    docs = documents(spark, [(1, "a"), (1, "a"), (2, "b")])
    assert "ExistingRDD" not in physical_plan(
        pack_with_address(docs.filter("doc_id > 0").select("text"))
    )
    exploded_df = pack_with_address(docs.withColumn("copy", F.explode(F.lit([1, 2]))))
    assert exploded_df.select(*ADDRESS_COLUMNS).distinct().count() == 6
