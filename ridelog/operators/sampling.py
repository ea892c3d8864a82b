"""Deterministic stratified sampling of rides for exploratory analysis.

Rides are hashed into buckets (*cells*), and each stratum's quota is allocated to its cells using only their row counts.
Nearly every cell is then fully included or excluded, which only needs a filter on the scan. Only the few partially
sampled cells are shuffled and sorted.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ridelog.functions.numbers import ceil_divide, integer_divide
from ridelog.functions.text import quote_name
from ridelog.operators.duplicates import count_copies
from ridelog.operators.parsing import with_column_evaluated_once
from ridelog.operators.ranking import with_positions
from ridelog.operators.skew import join_lookup, repeat_rows
from ridelog.schema import DAY
from ridelog.scratch import materialize

# Cells per stratum for rides with a purpose. Rides with a null purpose get a separate set of the same size.
_CELLS = 64
# Number of sub-buckets used to sort a partially sampled cell.
_PIECES = 4096


def stratified_sample(
    rides: DataFrame,
    strata: Sequence[str] = (DAY, "categoria"),
    one_in: int = 10,
    seed: int = 0,
) -> DataFrame:
    """Sample exactly one in ``one_in`` rides, rounded up, from each stratum and add a ``sample_weight`` column.

    All rides in a stratum have the same inclusion probability. Rides with a null purpose and large groups of duplicates
    are represented in almost exact proportion. The sample depends only on row values and the seed, not on row order.

    Args:
        strata: Columns to stratify by. They must not contain nulls.
    """
    columns = [quote_name(name) for name in rides.columns]
    row_hash = F.xxhash64(F.lit(seed), *columns)
    bucketed = with_column_evaluated_once(
        rides,
        "_cell",
        F.pmod(row_hash, _CELLS) + F.isnull("proposito").cast("int") * _CELLS,
    )
    cell_keys = [*strata, "_cell"]
    quotas = _allocate_cell_quotas(
        bucketed.groupBy(*cell_keys).agg(F.count("*").alias("_rows")),
        strata,
        one_in,
        seed,
    )
    candidates = join_lookup(bucketed, materialize(quotas), cell_keys)

    partial_cell_rows = materialize(
        count_copies(candidates.filter(~F.col("_whole")))
    ).rows
    ranked = with_positions(
        partial_cell_rows, cell_keys, F.pmod(F.xxhash64(row_hash), _PIECES), columns
    )
    sample_count = _systematic_allocation(
        "rows_before",
        "copies",
        "group_rows",
        "_quota",
        F.xxhash64(F.lit(seed), *cell_keys),
    )
    partial_cell_sample = repeat_rows(
        ranked.select(*columns, "sample_weight", sample_count.alias("_drawn")), "_drawn"
    )
    return (
        candidates.filter("_whole")
        .select(*columns, "sample_weight")
        .unionByName(partial_cell_sample)
    )


def _allocate_cell_quotas(
    cell_counts: DataFrame, strata: Sequence[str], one_in: int, seed: int
) -> DataFrame:
    """Return the cells to sample, with their ``_quota``, a ``_whole`` flag if fully sampled, and ``sample_weight``.

    A stratum's quota is allocated to its *sections* in proportion to their row counts. A cell skewed by duplicates is
    its own section; the rest form two sections, with and without a purpose. Each section's quota is taken from a
    contiguous range of its cells.
    """
    row_count = F.col("_rows")
    cell_id = F.col("_cell")
    stratum_window = Window.partitionBy(*strata)
    section_window = Window.partitionBy(*strata, "_section")
    mean_rows = F.col("_stratum_rows") / _CELLS
    is_skewed = row_count > mean_rows + 4 * F.sqrt(mean_rows) + 4
    sections = (
        cell_counts.withColumn("_stratum_rows", F.sum(row_count).over(stratum_window))
        .withColumn("_stratum_quota", ceil_divide(F.col("_stratum_rows"), one_in))
        .withColumn(
            "_section",
            F.when(is_skewed, cell_id + 0.5).otherwise(cell_id - cell_id % _CELLS),
        )
        .withColumn("_section_rows", F.sum(row_count).over(section_window))
        .withColumn(
            "_section_start",
            F.sum(row_count).over(stratum_window.orderBy("_section"))
            - F.col("_section_rows"),
        )
        .withColumn(
            "_cell_start",
            F.sum(row_count).over(section_window.orderBy(cell_id)) - row_count,
        )
    )
    stratum_hash = F.xxhash64(F.lit(seed), *strata)
    section_quota = _systematic_allocation(
        "_section_start",
        "_section_rows",
        "_stratum_rows",
        "_stratum_quota",
        stratum_hash,
    )
    cell_quota = _circular_block_allocation(
        "_cell_start",
        "_rows",
        "_section_rows",
        "_share",
        F.xxhash64(stratum_hash, "_section"),
    )
    weight = F.col("_stratum_rows") / F.col("_stratum_quota")
    return (
        with_column_evaluated_once(sections, "_share", section_quota)
        .withColumn("_quota", cell_quota)
        .filter(F.col("_quota") > 0)
        .select(
            *strata,
            "_cell",
            "_quota",
            (F.col("_quota") == row_count).alias("_whole"),
            weight.alias("sample_weight")
        )
    )


def _systematic_allocation(
    start: str, size: str, total: str, quota: str, offset_hash: Column
) -> Column:
    """Count how many of ``quota`` evenly spaced samples from ``total`` rows fall in ``[start, start + size)``."""

    def count_samples_before(position: Column) -> Column:
        return integer_divide(
            position.cast("decimal(19,0)") * F.col(quota) + F.pmod(offset_hash, total),
            F.col(total),
        )

    return count_samples_before(F.col(start) + F.col(size)) - count_samples_before(
        F.col(start)
    )


def _circular_block_allocation(
    start: str, size: str, total: str, quota: str, offset_hash: Column
) -> Column:
    """Like ``_systematic_allocation``, but sample a contiguous block that starts at any offset and wraps around."""

    def count_samples_before(position: Column) -> Column:
        shifted = position + F.pmod(offset_hash, total)
        return integer_divide(shifted, F.col(total)) * F.col(quota) + F.least(
            F.pmod(shifted, total), quota
        )

    return count_samples_before(F.col(start) + F.col(size)) - count_samples_before(
        F.col(start)
    )
