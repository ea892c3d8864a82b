"""Exact deduplication by a tree merge of sorted digest runs, using only built-in SQL functions.

A *run* is a sorted array with one entry per distinct text: its digest, preferred ID and row count. Each input partition
starts as its own merge group (the ``team`` column). Each level combines ``fan_in`` groups, as in a binomial tree: runs
are split on the next bits of the digest and shuffled, and sub-runs covering the same digest range (``slice``) are
merged. Ranges narrow as groups grow, so run length stays stable and the root has the same parallelism as the leaves.
A merge sees at most ``fan_in`` entries per text, regardless of how many duplicates it has.
"""

from collections.abc import Callable, Iterator
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridelog.functions.text import column_named
from ridelog.llm.rows import ADDRESS_COLUMNS, drop_by_address, field, pack_with_address
from ridelog.operators.skew import join_lookup
from ridelog.scratch import materialize_as_parquet

KeepStrategy = Literal["smallest", "largest"]
Normalizer = Callable[[Column], Column]

_PREFIX_BITS = 60


def find_exact_duplicates(
    docs: DataFrame,
    keep: KeepStrategy = "smallest",
    normalize: Normalizer | None = None,
    *,
    fan_in: int = 8,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return one row per document with its integer ID, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256``.

    Texts are compared after applying ``normalize``, if given, and nulls are treated as empty. ``keep`` selects the ID
    retained in each duplicate group; a null ID is retained only if the group has no other. Identical rows are each
    counted and get the same result. Other columns are ignored, and texts are neither shuffled nor materialized.
    """
    digests_df = docs.select(
        *_digest_columns(column_named(id_col), column_named(text_col), keep, normalize)
    )
    return _with_duplicate_stats(digests_df, fan_in).select(
        _rank(F.col("rank"), keep).alias(id_col),
        _rank(F.col("best"), keep).alias("keep_id"),
        F.col("copies").alias("group_size"),
        F.col("rank").eqNullSafe(F.col("best")).alias("kept"),
        F.lower(F.hex("sha256")).alias("text_sha256"),
    )


def drop_exact_duplicates(
    docs: DataFrame,
    keep: KeepStrategy = "smallest",
    normalize: Normalizer | None = None,
    *,
    fan_in: int = 8,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return the rows kept by ``find_exact_duplicates``, with all columns. Ties on ID and text keep a single row."""
    packed_df = pack_with_address(docs)
    stats_df = _with_duplicate_stats(
        packed_df.select(
            *ADDRESS_COLUMNS,
            *_digest_columns(field(id_col), field(text_col), keep, normalize),
        ),
        fan_in,
    )
    duplicates_df = stats_df.filter("copies > 1")
    grouped_candidates = duplicates_df.filter("rank <=> best").groupBy(
        "sha256", "length", "checksum"
    )
    retained_df = grouped_candidates.agg(
        F.min(F.struct(*ADDRESS_COLUMNS)).alias("address")
    ).select("address.*")
    return drop_by_address(
        packed_df, duplicates_df.join(retained_df, list(ADDRESS_COLUMNS), "left_anti")
    )


def iter_merge_levels(
    digests_df: DataFrame, fan_in: int, run_length: int = 4096
) -> Iterator[DataFrame]:
    """Yield each level's runs (``team``, ``slice``, ``run``), from the leaves to the single merge group at the root."""
    if fan_in < 2 or fan_in.bit_count() != 1:
        raise ValueError("fan_in must be 2, 4, 8 or a higher power of two")
    max_group_id, max_group_rows = (
        digests_df.groupBy("team").count().agg(F.max("team"), F.max("count")).first()
    )
    bits_per_level = fan_in.bit_length() - 1
    slice_bits = ((max_group_rows or 0) // run_length).bit_length()

    hash_prefix = (
        F.conv(F.substring(F.hex("sha256"), 1, _PREFIX_BITS // 4), 16, 10)
        .cast("long")
        .alias("lead")
    )
    grouped_by_digest = digests_df.groupBy("team", "sha256", "length", "checksum")
    entries_df = grouped_by_digest.agg(
        F.min("rank").alias("best"), F.count("*").alias("copies")
    )
    entry = F.struct(
        F.struct(hash_prefix, "sha256", "length", "checksum").alias("key"),
        "best",
        "copies",
    )
    grouped_by_slice = entries_df.groupBy(
        "team", F.shiftright(hash_prefix, _PREFIX_BITS - slice_bits).alias("slice")
    )
    runs_df = grouped_by_slice.agg(F.sort_array(F.collect_list(entry)).alias("run"))
    yield runs_df
    while max_group_id:
        max_group_id = max_group_id >> bits_per_level
        slice_bits = slice_bits + bits_per_level
        runs_df = _merge_runs(_split_runs(runs_df, bits_per_level, slice_bits))
        yield runs_df


def _digest_columns(
    doc_id: Column, text: Column, keep: KeepStrategy, normalize: Normalizer | None
) -> list[Column]:
    """Build the merge group, rank and SHA-256 columns, plus a length and independent checksum to verify matches."""
    text = F.coalesce(text, F.lit(""))
    text = F.coalesce(normalize(text), F.lit("")) if normalize else text
    return [
        F.spark_partition_id().alias("team"),
        _rank(doc_id.cast("long"), keep).alias("rank"),
        F.unhex(F.sha2(text, 256)).alias("sha256"),
        F.octet_length(text).alias("length"),
        F.xxhash64(text).alias("checksum"),
    ]


def _rank(doc_id: Column, keep: KeepStrategy) -> Column:
    """Return a sort key that is smallest for the ID to keep. Applying it twice returns the original ID."""
    return {"smallest": doc_id, "largest": F.bitwise_not(doc_id)}[keep]


def _split_runs(runs_df: DataFrame, bits_per_level: int, slice_bits: int) -> DataFrame:
    """Split each run into the next level's slices and assign the sub-runs to the parent merge group."""
    subslices = F.sequence(
        F.shiftleft("slice", bits_per_level),
        F.shiftleft(F.col("slice") + 1, bits_per_level) - 1,
    )
    exploded_df = runs_df.select(
        F.shiftright("team", bits_per_level).alias("team"),
        F.explode(subslices).alias("slice"),
        "run",
    )
    subrun = F.filter(
        "run",
        lambda entry: F.shiftright(entry["key"]["lead"], _PREFIX_BITS - slice_bits)
        == F.col("slice"),
    )
    return exploded_df.withColumn("run", subrun)


def _merge_runs(subruns_df: DataFrame) -> DataFrame:
    """Merge the sub-runs of each slice, combining adjacent entries with the same digest, length and checksum."""
    # sort_array uses a natural merge sort, so it detects the already sorted sub-runs and merges them.
    merged_df = subruns_df.groupBy("team", "slice").agg(
        F.sort_array(F.flatten(F.collect_list("run"))).alias("run")
    )
    run, key_starts = F.col("run"), F.col("heads")

    def mark_key_start(entry: Column, index: Column) -> Column:
        return F.when(~entry["key"].eqNullSafe(F.get(run, index - 1)["key"]), index + 1)

    def combine_entries(start: Column, index: Column) -> Column:
        entries = F.slice(
            run,
            start,
            F.coalesce(F.get(key_starts, index + 1), F.size(run) + 1) - start,
        )
        copies = F.aggregate(
            entries["copies"], F.lit(0).cast("long"), lambda acc, count: acc + count
        )
        return F.struct(
            entries[0]["key"].alias("key"),
            F.array_min(entries["best"]).alias("best"),
            copies.alias("copies"),
        )

    marked_df = merged_df.withColumn(
        "heads", F.array_compact(F.transform(run, mark_key_start))
    )
    return marked_df.select(
        "team", "slice", F.transform(key_starts, combine_entries).alias("run")
    )


def _with_duplicate_stats(digests_df: DataFrame, fan_in: int) -> DataFrame:
    """Add the minimum rank (``best``) and row count (``copies``) of each row's duplicate group."""
    materialized_df = materialize_as_parquet(digests_df).rows
    *_, root_df = iter_merge_levels(materialized_df, fan_in)
    duplicate_groups_df = (
        root_df.select(F.inline_outer("run"))
        .filter("copies > 1")
        .select("key.*", "best", "copies")
        .drop("lead")
    )
    joined_df = join_lookup(
        materialized_df,
        materialize_as_parquet(duplicate_groups_df),
        ["sha256", "length", "checksum"],
        "left",
    )
    return joined_df.withColumns(
        {"best": F.coalesce("best", "rank"), "copies": F.coalesce("copies", F.lit(1))}
    )
