"""Detect and remove benchmark contamination in training documents.

Each task splits its documents into shards of about 1 MB and builds an FM-index per shard. Every *window* (word n-gram)
of the benchmark items is located by backward search, and Spark merges the matches into spans to remove. Documents are
not shuffled. Benchmark items are broadcast in blocks of bounded size, with one document scan per block.
"""

from functools import partial, reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridelog.llm.batches import (
    map_text_batches,
    distinct_pairs,
    expand_ranges,
    build_list_array,
    sanitize_utf8,
)
from ridelog.llm.fm_index import FmIndex
from ridelog.llm.prefix_sums import compute_prefix_sums
from ridelog.llm.rows import (
    ADDRESS_COLUMNS,
    field,
    pack,
    pack_with_address,
    replace_field,
    unpack,
)
from ridelog.llm.words import NOT_ALPHANUMERIC, Words
from ridelog.operators.skew import join_on_unique_keys
from ridelog.scratch import materialize_as_parquet

BLOCK_BYTES = 4 * 1024 * 1024
SHARD_BYTES = 1024 * 1024

_MATCH_COLUMNS = ("starts", "ends", "item_ids")
_POSITIONS_TYPE = "array<struct<word: bigint, character: bigint>>"
_MATCH_SCHEMA = f"n_words bigint, starts {_POSITIONS_TYPE}, ends {_POSITIONS_TYPE}, item_ids array<string>"

# FM-index alphabet: the shard terminator, the document separator, then the word codes.
_SHARD_END, _DOCUMENT_END, _FIRST_WORD = range(3)


class _BenchmarkWindows(NamedTuple):
    """The distinct windows in a block of benchmark items.

    Each row of ``words`` holds indices into ``vocabulary``, padded by repeating the last index. The items containing
    window ``n`` are ``items[item_bounds[n]:item_bounds[n + 1]]``, as indices into ``item_ids``.
    """

    vocabulary: pa.Array
    words: np.ndarray
    lengths: np.ndarray
    item_bounds: np.ndarray
    items: np.ndarray
    item_ids: pa.Array


def find_contamination(
    docs: DataFrame,
    items: DataFrame,
    window_words: int = 10,
    *,
    block_bytes: int = BLOCK_BYTES,
    shard_bytes: int = SHARD_BYTES,
    text_col: str = "text",
) -> DataFrame:
    """Annotate each document with its overlap with the benchmark ``items`` (columns ``item_id`` and ``text``).

    Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased. A window is ``window_words``
    consecutive words of an item, or the whole item if it is shorter. The following columns are added, replacing any
    existing columns of the same name:

    - ``n_words``: the document's word count, and ``n_hit``: the number of words covered by a matching window.
    - ``item_ids``: the IDs of the matching items, as sorted distinct strings.
    - ``spans``: maximal runs of matched words, with ``start`` and ``end`` in code points and a ``words`` count.

    All rows are preserved, and duplicates get identical results. Null and empty texts have no words, in either input.
    Items with a null ID still match but are omitted from ``item_ids``. Items that share an ID are reported as one.
    """
    matches_df = _find_matches(
        docs, items, window_words, text_col, block_bytes, shard_bytes
    )
    n_hit = F.aggregate(
        "spans.words", F.lit(0).cast("long"), lambda acc, n_words: acc + n_words
    )
    item_ids = F.sort_array(F.array_distinct(F.array_compact("item_ids")))
    return unpack(
        matches_df.withColumns({"n_hit": n_hit, "item_ids": item_ids}),
        "n_words",
        "n_hit",
        "item_ids",
        "spans",
    )


def drop_contaminated(
    docs: DataFrame, items: DataFrame, window_words: int = 10, *, text_col: str = "text"
) -> DataFrame:
    """Return the rows with no ``find_contamination`` matches, with only their original columns."""
    return unpack(
        _find_matches(docs, items, window_words, text_col).filter(F.size("starts") == 0)
    )


def cut_contamination(
    docs: DataFrame, items: DataFrame, window_words: int = 10, *, text_col: str = "text"
) -> DataFrame:
    """Remove ``find_contamination`` spans from each text, keeping the original rows and columns. Nulls stay null."""
    text = field(text_col)
    clean_starts = F.array_prepend(F.col("spans.end").cast("array<int>"), 0)
    clean_ends = F.array_append(F.col("spans.start").cast("array<int>"), F.length(text))
    segments = F.zip_with(
        clean_starts,
        clean_ends,
        lambda start, end: F.substring(text, start + 1, end - start),
    )
    clean_text = F.when(F.size("spans") > 0, F.array_join(segments, "")).otherwise(text)
    return unpack(
        replace_field(
            _find_matches(docs, items, window_words, text_col), text_col, clean_text
        )
    )


def _find_matches(
    docs: DataFrame,
    items: DataFrame,
    window_words: int,
    text_col: str,
    block_bytes: int = BLOCK_BYTES,
    shard_bytes: int = SHARD_BYTES,
) -> DataFrame:
    """Return packed rows with their matches from all benchmark blocks and the merged ``spans``."""

    def search_block(packed_df: DataFrame, block_df: DataFrame) -> DataFrame:
        search_fn = partial(
            _search_shard, _build_windows(block_df.toArrow(), window_words)
        )
        return packed_df.select(
            "*",
            map_text_batches(field(text_col), _MATCH_SCHEMA, search_fn, shard_bytes),
        )

    *earlier_blocks, last_block_df = _split_into_blocks(items, block_bytes)
    if not earlier_blocks:
        return _merge_spans(search_block(pack(docs), last_block_df))
    packed_df = pack_with_address(docs)
    # Materialize each block's matches before collecting the next block, so only one is in memory at a time.
    match_dfs = (
        search_block(packed_df, block_df)
        .filter(F.size("starts") > 0)
        .select(*ADDRESS_COLUMNS, *_MATCH_COLUMNS)
        for block_df in earlier_blocks
    )
    materialized_df = reduce(
        DataFrame.union, (materialize_as_parquet(df).rows for df in match_dfs)
    )
    earlier_matches_df = materialized_df.groupBy(*ADDRESS_COLUMNS).agg(
        F.collect_list(F.struct(*_MATCH_COLUMNS)).alias("others")
    )
    matches_df = join_on_unique_keys(
        search_block(packed_df, last_block_df),
        materialize_as_parquet(earlier_matches_df),
        ADDRESS_COLUMNS,
        "left",
    )
    merged_cols = {
        name: F.coalesce(F.concat(name, F.flatten(f"others.{name}")), name)
        for name in _MATCH_COLUMNS
    }
    return _merge_spans(matches_df.withColumns(merged_cols))


def _split_into_blocks(items: DataFrame, block_bytes: int) -> list[DataFrame]:
    """Deduplicate items and split them into one or more blocks, each under ``block_bytes`` excluding its last item."""
    distinct_df = items.select(
        F.col("item_id").cast("string"), sanitize_utf8(F.col("text")).alias("text")
    ).distinct()
    item_bytes = F.octet_length(F.concat_ws(" ", "item_id", "text"))
    offsets_df, totals = compute_prefix_sums(
        distinct_df, ["item_id", F.xxhash64("text")], offset=item_bytes
    )
    starts = range(0, totals["offset"] + 1, block_bytes)
    return [
        offsets_df.filter(F.col("offset").between(start, start + block_bytes - 1))
        for start in starts
    ]


def _build_windows(block: pa.Table, window_words: int) -> _BenchmarkWindows:
    words = Words(block["text"].combine_chunks(), NOT_ALPHANUMERIC)
    vocabulary, codes = words.encode()
    window_counts = np.maximum(words.counts - window_words + 1, words.counts > 0)
    item_indices, window_starts = expand_ranges(
        words.first[:-1], words.first[:-1] + window_counts
    )
    lengths = np.minimum(words.counts, window_words).astype(np.int32)[item_indices]
    columns = [
        codes[window_starts + np.minimum(offset, lengths - 1)]
        for offset in range(window_words)
    ]
    unique_windows, window_indices = np.unique(
        np.column_stack([lengths, *columns]), axis=0, return_inverse=True
    )
    window_indices, item_indices = distinct_pairs(window_indices.ravel(), item_indices)
    item_bounds = np.searchsorted(window_indices, np.arange(len(unique_windows) + 1))
    return _BenchmarkWindows(
        vocabulary,
        unique_windows[:, 1:],
        unique_windows[:, 0],
        item_bounds,
        item_indices,
        block["item_id"].combine_chunks(),
    )


def _search_shard(windows: _BenchmarkWindows, texts: pa.Array) -> list:
    """Index and search one shard, returning each text's word count, match starts and ends, and matching item IDs."""
    words = Words(texts, NOT_ALPHANUMERIC)
    vocabulary, codes = words.encode()
    symbols = np.append(
        np.insert(codes + _FIRST_WORD, words.first[1:], _DOCUMENT_END),
        np.int32(_SHARD_END),
    )
    # Reserve an out-of-vocabulary symbol for benchmark words that do not occur in the shard.
    index = FmIndex(symbols, alphabet=_FIRST_WORD + len(vocabulary) + 1)
    shard_codes = (
        pc.index_in(windows.vocabulary, value_set=vocabulary)
        .fill_null(len(vocabulary))
        .to_numpy()
    )
    window_indices, suffix_rows = expand_ranges(
        *index.search((shard_codes + _FIRST_WORD)[windows.words], windows.lengths)
    )
    positions, window_indices = distinct_pairs(
        index.locate(suffix_rows), window_indices
    )

    doc_indices = (
        np.searchsorted(
            words.first + np.arange(len(texts) + 1), positions, side="right"
        )
        - 1
    )
    word_starts = positions - doc_indices
    word_bounds = word_starts, word_starts + windows.lengths[window_indices]
    starts, ends = (
        build_list_array(
            doc_indices,
            pa.StructArray.from_arrays(offsets, ["word", "character"]),
            len(texts),
        )
        for offsets in zip(word_bounds, words.characters(*word_bounds))
    )
    doc_indices, window_indices = distinct_pairs(doc_indices, window_indices)
    match_indices, item_offsets = expand_ranges(
        windows.item_bounds[window_indices], windows.item_bounds[window_indices + 1]
    )
    doc_indices, item_indices = distinct_pairs(
        doc_indices[match_indices], windows.items[item_offsets]
    )
    return [
        words.counts,
        starts,
        ends,
        build_list_array(doc_indices, windows.item_ids.take(item_indices), len(texts)),
    ]


def _merge_spans(matches_df: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent matches into ``spans``: sort starts and ends independently, then split at gaps."""
    starts, ends = F.col("starts"), F.col("ends")

    def has_gap_before(index: Column) -> Column:
        return F.coalesce(
            F.get(starts, index)["word"] > F.get(ends, index - 1)["word"], F.lit(True)
        )

    def build_span(start: Column, end: Column) -> Column:
        n_words = (end["word"] - start["word"]).alias("words")
        return F.struct(
            start["character"].alias("start"), end["character"].alias("end"), n_words
        )

    span_starts = F.filter(starts, lambda _, index: has_gap_before(index))
    span_ends = F.filter(ends, lambda _, index: has_gap_before(index + 1))
    sorted_bounds_df = matches_df.withColumns(
        {"starts": F.sort_array(starts), "ends": F.sort_array(ends)}
    )
    return sorted_bounds_df.withColumn(
        "spans", F.zip_with(span_starts, span_ends, build_span)
    )
