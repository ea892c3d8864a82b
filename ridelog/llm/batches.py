"""Helpers for applying NumPy functions to a text column in chunks of bounded byte size."""

from collections.abc import Callable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

CHUNK_BYTES = 2 * 1024 * 1024


def map_text_batches(
    text: Column,
    schema: str,
    batch_fn: Callable[[pa.Array], Sequence],
    chunk_bytes: int = CHUNK_BYTES,
) -> Column:
    """Return a ``select`` expression that applies ``batch_fn`` in an Arrow UDF to produce the columns in ``schema``.

    ``batch_fn`` receives about ``chunk_bytes`` of complete, non-null texts and returns one array per output column.
    Task memory therefore scales with the larger of ``chunk_bytes`` and the longest text. PySpark broadcasts
    ``batch_fn`` along with any model it references.
    """
    spark_type = StructType.fromDDL(schema)
    arrow_type = to_arrow_type(spark_type)
    names = spark_type.names

    @F.arrow_udf(spark_type)
    def process_batch(texts: pa.Array) -> pa.Array:
        results = [
            pa.StructArray.from_arrays(batch_fn(chunk), names)
            for chunk in iter_chunks(texts, chunk_bytes)
        ]
        return pa.chunked_array(
            [result.cast(arrow_type) for result in results], arrow_type
        ).combine_chunks()

    # Wrap the UDF in a generator so it is evaluated once, however many of its columns are selected or filtered on.
    return F.inline(F.array(process_batch(sanitize_utf8(text))))


def sanitize_utf8(text: Column) -> Column:
    """Replace nulls with empty strings and invalid UTF-8 bytes with U+FFFD."""
    return F.make_valid_utf8(F.coalesce(text.cast("string"), F.lit("")))


def iter_chunks(texts: pa.Array, chunk_bytes: int = CHUNK_BYTES) -> Iterator[pa.Array]:
    """Yield consecutive slices, each smaller than ``chunk_bytes`` excluding its first text."""
    chunk_ids = (
        np.cumsum(pc.binary_length(texts).to_numpy(), dtype=np.int64) // chunk_bytes
    )
    for start, stop in pairwise([*np.flatnonzero(is_run_start(chunk_ids)), len(texts)]):
        yield texts[start:stop]


def is_run_start(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the first element of each run of equal values."""
    mask = np.ones(len(values), dtype=bool)
    mask[1:] = values[1:] != values[:-1]
    return mask


def distinct_pairs(
    major: np.ndarray, minor: np.ndarray, minor_bits: int = 32
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted, distinct pairs from two non-negative integer arrays. Each packed pair must fit in 63 bits."""
    packed = np.left_shift(major, minor_bits, dtype=np.int64)
    packed |= minor
    packed.sort()
    packed = packed[is_run_start(packed)]
    return packed >> minor_bits, packed & ((1 << minor_bits) - 1)


def expand_ranges(
    starts: np.ndarray, stops: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Expand half-open ranges into parallel arrays of range indices and values."""
    lengths = stops - starts
    range_indices = np.repeat(np.arange(len(starts)), lengths)
    return (
        range_indices,
        np.arange(len(range_indices)) + (stops - np.cumsum(lengths))[range_indices],
    )


def build_list_array(
    parent_indices: np.ndarray, values: pa.Array, num_lists: int
) -> pa.ListArray:
    """Group ``values`` into ``num_lists`` lists by ``parent_indices``, which must be sorted in ascending order."""
    return pa.ListArray.from_arrays(
        np.searchsorted(parent_indices, np.arange(num_lists + 1)).astype(np.int32),
        values,
    )
