"""Skew-aware helpers for joining, splitting and replicating rows.

A *lookup* table has at most one row per key. It is broadcast if its measured size is within
``spark.ridelog.broadcastLimitBytes``, which avoids shuffling the input. Larger lookups use a shuffle join: each hot key
is salted in proportion to its row count, and only the lookup rows of hot keys are replicated.
"""

from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridelog.functions.text import quote_name
from ridelog.scratch import Materialized, materialize

BROADCAST_LIMIT_SETTING = "spark.ridelog.broadcastLimitBytes"
_DEFAULT_BROADCAST_LIMIT = 32 * 1024 * 1024

_NUM_SLICES = 32_768
_COPIES_PER_CHUNK = 10_000


class HotKeys:
    """Detects hot keys: keys whose row count exceeds one *slice*, defined as 1/32,768 of all rows.

    There are therefore fewer than 32,768 hot keys, each stored as a hash, so the broadcast is always under 1 MB. A hash
    collision with a hot key causes unnecessary salting but does not affect results.
    """

    def __init__(self, rows: DataFrame, keys: Sequence[str], min_slice_rows: int = 1):
        """Count rows per key. A slice has at least ``min_slice_rows`` rows, regardless of input size."""
        self._hash = F.xxhash64(
            *[F.col(key).try_cast(rows.schema[key].dataType) for key in keys]
        )
        key_counts = rows.groupBy(self._hash.alias("_hash")).agg(
            F.count("*").alias("_rows")
        )
        rows_per_slice = key_counts.agg(
            F.greatest(F.sum("_rows") / _NUM_SLICES, F.lit(min_slice_rows))
        ).scalar()
        slice_counts = key_counts.select(
            "_hash",
            F.ceil(F.col("_rows") / rows_per_slice).cast("int").alias("_slices"),
        )
        self._hot = materialize(slice_counts.filter(F.col("_slices") > 1))

    def __len__(self) -> int:
        return self._hot.count

    def with_slices(self, rows: DataFrame) -> DataFrame:
        """Add ``_slices``, the slice count for each row's key. It is 1 unless the key is hot."""
        joined = rows.join(
            F.broadcast(self._hot.rows), self._hash == F.col("_hash"), "left"
        )
        return joined.drop("_hash").withColumn(
            "_slices", F.coalesce("_slices", F.lit(1))
        )


class LookupJoin:
    """Joins a large DataFrame to lookups. Hot keys are detected once, and only if a lookup cannot be broadcast."""

    def __init__(self, rows: DataFrame, keys: Sequence[str]):
        self._rows = rows
        self._keys = list(keys)

    def join(
        self, lookup: Materialized, how: str = "inner", limit_factor: int = 1
    ) -> DataFrame:
        """Join the rows to ``lookup``, using a broadcast join if it fits and a salted sort-merge join otherwise.

        Args:
            how: ``inner`` or ``left``.
            limit_factor: Multiplier for the broadcast limit, for rows that are especially expensive to shuffle.
        """
        if lookup.size_bytes <= _get_broadcast_limit(self._rows) * limit_factor:
            return self._rows.join(F.broadcast(lookup.rows), self._keys, how)
        salt_values = F.explode(F.sequence(F.lit(0), F.col("_slices") - 1))
        salted_lookup = (
            self._hot_keys.with_slices(lookup.rows)
            .withColumn("_salt", salt_values)
            .drop("_slices")
        )
        return (
            self._salted_rows()
            .join(salted_lookup.hint("merge"), [*self._keys, "_salt"], how)
            .drop("_salt")
        )

    def _salted_rows(self) -> DataFrame:
        # Salting by source partition ID also distributes exact duplicates and is deterministic across task retries.
        salt = F.pmod(F.spark_partition_id(), "_slices")
        return (
            self._hot_keys.with_slices(self._rows)
            .withColumn("_salt", salt)
            .drop("_slices")
        )

    @cached_property
    def _hot_keys(self) -> HotKeys:
        return HotKeys(self._rows, self._keys)


class RepeatedJoin(LookupJoin):
    """A ``LookupJoin`` for iterative use. Inside its ``with`` block the rows are cached and shuffled at most once."""

    _arranged: DataFrame | None = None

    def __enter__(self) -> "RepeatedJoin":
        self._rows.persist()
        return self

    def __exit__(self, *_exc_info) -> None:
        if self._arranged is not None:
            self._arranged.unpersist()
        self._rows.unpersist()

    def _salted_rows(self) -> DataFrame:
        if self._arranged is None:
            keys = [*self._keys, "_salt"]
            self._arranged = (
                super()
                ._salted_rows()
                .repartition(*keys)
                .sortWithinPartitions(*keys)
                .persist()
            )
            # Spark only uses a cached DataFrame's partitioning once the cache is materialized.
            self._arranged.count()
        return self._arranged


def join_lookup(
    rows: DataFrame, lookup: Materialized, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``rows`` to a single lookup using ``LookupJoin``."""
    return LookupJoin(rows, keys).join(lookup, how)


def join_on_unique_keys(
    rows: DataFrame, lookup: Materialized, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Like ``join_lookup``, for rows with unique join keys that need no salting. Also supports semi and anti joins."""
    can_broadcast = lookup.size_bytes <= _get_broadcast_limit(rows)
    return rows.join(
        lookup.rows.hint("broadcast" if can_broadcast else "merge"), list(keys), how
    )


def split_by_hot_keys(
    rows: DataFrame, keys: Sequence[str], min_slice_rows: int = 10_000
) -> tuple[DataFrame, DataFrame]:
    """Split the input into hot-key rows and the remaining rows, whose keys each fit in a single task."""
    hot_keys = HotKeys(rows, keys, min_slice_rows)
    if not hot_keys:
        return rows.limit(0), rows
    rows_with_slices = hot_keys.with_slices(rows)
    return rows_with_slices.filter("_slices > 1").drop(
        "_slices"
    ), rows_with_slices.filter("_slices = 1").drop("_slices")


def repeat_rows(rows: DataFrame, count_column: str) -> DataFrame:
    """Replicate each row by its ``count_column`` value and drop that column. Large counts are split across tasks."""
    num_copies = F.col(count_column)
    chunks = rows.filter(num_copies > 0).withColumn(
        "_made",
        F.explode(F.sequence(F.lit(0), num_copies - 1, F.lit(_COPIES_PER_CHUNK))),
    )
    chunk_size = F.least(num_copies - F.col("_made"), F.lit(_COPIES_PER_CHUNK)).cast(
        "int"
    )
    # An explicit partition count stops Spark from coalescing the chunks, which are tiny until they are exploded.
    num_partitions = rows.sparkSession.sparkContext.defaultParallelism
    return (
        chunks.repartition(num_partitions, *map(quote_name, chunks.columns))
        .withColumn("_copy", F.explode(F.array_repeat(F.lit(True), chunk_size)))
        .drop(count_column, "_made", "_copy")
    )


def _get_broadcast_limit(rows: DataFrame) -> int:
    """Return ridelog's broadcast limit, falling back to an explicitly set, positive Spark threshold, then to 32 MB."""
    spark = rows.sparkSession
    if ridelog_limit := spark.conf.get(BROADCAST_LIMIT_SETTING, None):
        return int(ridelog_limit)
    configured_threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold", None)
    threshold = (
        spark._jsparkSession.sessionState().conf().autoBroadcastJoinThreshold()
        if configured_threshold
        else 0
    )
    return threshold if threshold > 0 else _DEFAULT_BROADCAST_LIMIT
