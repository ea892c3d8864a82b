"""Compact the small files produced by appends."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridelog.errors import ValidationError
from ridelog.functions.numbers import ceil_divide
from ridelog.operators.skew import join_lookup
from ridelog.scratch import Materialized, materialize
from ridelog.session import get_scan_settings, settings
from ridelog.sinks.tables import FILE_NO, prepare_for_write, rewrite_files
from ridelog.sources.tables import collect_partition_keys, read_partitions, read_table
from ridelog.table import Table

ROWS_PER_FILE = 5_000_000  # about 100 MB of ride data
_MIN_ROWS_PER_CORE = 250_000
# Output files are assigned to tasks by hash. Using more tasks than full-size files reduces collisions.
_TASKS_PER_FILE = 3
# Partitions below this size do not justify a dedicated scan and task.
_MIN_DEDICATED_SCAN_ROWS = 10_000
# Each dedicated scan adds a branch to the query plan. A rewrite batches this many, or one per core if that is more.
_SCANS_PER_REWRITE = 100
# Compacted files get equal numbers of splits, so a split of tiny files should hold nearly as many rows as any other.
_EVEN_SPLIT_SETTINGS = {"spark.sql.files.openCostInBytes": "4k"}


def compact(
    spark: SparkSession, table: Table, rows_per_file: int = ROWS_PER_FILE
) -> DataFrame:
    """Compact partitions that have more files than their row count requires, without changing the data.

    The target file size is reduced below ``rows_per_file`` if a file would otherwise exceed one core's share of the
    table, so that a skewed partition is not written or read by a single task. Concurrent writes are not supported.
    Rerunning an interrupted compaction recovers without data loss.

    Returns:
        One row per partition: its keys, ``row_count``, ``files_before`` and ``files_after``.
    """
    if not table.partition_by:
        raise ValidationError(f"{table.name} has no partitions to compact")
    prepare_for_write(spark, table, read_table(spark, table).schema)
    with settings(spark, get_scan_settings(spark)):
        stats_before = materialize(
            _get_partition_file_stats(spark, table), table_rows=F.sum("row_count")
        )
        _compact_fragmented_partitions(spark, table, stats_before, rows_per_file)
        stats_after_df = materialize(_get_partition_file_stats(spark, table)).rows
    comparison_df = stats_after_df.join(
        stats_before.rows.select("_key", F.col("files").alias("files_before")), "_key"
    )
    return comparison_df.select(
        "_key.*", "row_count", "files_before", F.col("files").alias("files_after")
    )


def _compact_fragmented_partitions(
    spark: SparkSession, table: Table, census: Materialized, rows_per_file: int
) -> None:
    """Rewrite each fragmented partition by coalescing it to one task per output file.

    Only tiny partitions and those with an oversized file that must be split are shuffled instead.
    """
    table_rows = census.metrics["table_rows"] or 0
    num_cores = spark.sparkContext.defaultParallelism
    target_file_rows = min(
        rows_per_file, max(table_rows // num_cores, _MIN_ROWS_PER_CORE)
    )
    target_file_count = ceil_divide(F.col("row_count"), target_file_rows).alias(
        "_needed"
    )
    fragmented = census.narrow(
        lambda rows: rows.filter(F.col("files") > target_file_count)
    )
    should_coalesce = (F.col("row_count") >= _MIN_DEDICATED_SCAN_ROWS) & (
        F.col("most_file_rows") <= target_file_rows
    )
    output_dfs = [
        read_partitions(spark, table, [tuple(key)]).coalesce(num_files)
        for key, num_files in fragmented.rows.filter(should_coalesce)
        .select("_key", target_file_count)
        .collect()
    ]
    to_shuffle = fragmented.narrow(
        lambda rows: rows.filter(~should_coalesce).select("_key", target_file_count)
    )
    if keys := collect_partition_keys(
        to_shuffle.rows.select("_key.*"), table.partition_by
    ):
        tasks = max(table_rows // target_file_rows, num_cores) * _TASKS_PER_FILE
        output_dfs.append(
            _repartition_to_files(
                read_partitions(spark, table, keys), table, to_shuffle, tasks
            )
        )
    batch_size = max(_SCANS_PER_REWRITE, num_cores)
    with settings(spark, _EVEN_SPLIT_SETTINGS):
        for start in range(0, len(output_dfs), batch_size):
            rewrite_files(
                reduce(DataFrame.unionByName, output_dfs[start : start + batch_size]),
                table,
            )


def _repartition_to_files(
    rows: DataFrame, table: Table, file_counts: Materialized, tasks: int
) -> DataFrame:
    """Distribute each partition's rows across its output files by hashing the source file name and row index."""
    row_hash = F.xxhash64("_metadata.file_name", "_metadata.row_index")
    hashed_df = rows.withColumns(
        {"_key": F.struct(*table.partition_by), "_row": row_hash}
    )
    salted_df = join_lookup(hashed_df, file_counts, ["_key"]).withColumn(
        FILE_NO, F.pmod("_row", "_needed")
    )
    return (
        salted_df.drop("_key", "_row", "_needed")
        .repartition(tasks, *table.partition_by, FILE_NO)
        .drop(FILE_NO)
    )


def _get_partition_file_stats(spark: SparkSession, table: Table) -> DataFrame:
    """Return row and file counts per partition. Partition keys are wrapped in a struct to make joins null-safe."""
    file_stats_df = (
        read_table(spark, table)
        .groupBy(*table.partition_by, "_metadata.file_name")
        .count()
    )
    return file_stats_df.groupBy(F.struct(*table.partition_by).alias("_key")).agg(
        F.sum("count").alias("row_count"),
        F.count("*").alias("files"),
        F.max("count").alias("most_file_rows"),
    )
