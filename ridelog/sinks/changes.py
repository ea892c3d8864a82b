"""Row-level table changes. Each operation is idempotent and rewrites only the affected partitions."""

from collections.abc import Collection, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridelog.errors import ValidationError
from ridelog.operators.ranking import top_n_per_group
from ridelog.scratch import materialize
from ridelog.sinks.catalog import evolve_table_schema
from ridelog.sinks.tables import prepare_for_write, rewrite_partitions, write_table
from ridelog.sources.tables import (
    PartitionKey,
    collect_partition_keys,
    read_partitions,
    read_table,
)
from ridelog.table import Table


def replace_where(
    df: DataFrame, table: Table, condition: Column | str
) -> set[PartitionKey]:
    """Replace the existing rows that match ``condition`` with ``df``.

    Existing rows for which the condition evaluates to null are retained. If any new row does not match the condition,
    a ``ValidationError`` is raised and the table is left unchanged.

    Returns:
        The partitions that were rewritten or emptied, or an empty set for an unpartitioned table.
    """
    spark = df.sparkSession
    condition = F.expr(condition) if isinstance(condition, str) else condition
    is_unmatched = ~condition.eqNullSafe(True)
    if not df.filter(is_unmatched).isEmpty():
        raise ValidationError(
            f"the replacement for {table.name} holds rows that do not meet the condition"
        )
    prepare_for_write(spark, table, df.schema)
    existing_df = read_table(spark, table)
    if not table.partition_by:
        write_table(
            existing_df.filter(is_unmatched).unionByName(df, allowMissingColumns=True),
            table,
        )
        return set()
    affected_partitions = collect_partition_keys(
        existing_df.filter(condition).unionByName(df, allowMissingColumns=True),
        table.partition_by,
    )
    retained_df = read_partitions(spark, table, affected_partitions).filter(
        is_unmatched
    )
    rewrite_partitions(
        retained_df.unionByName(df, allowMissingColumns=True),
        table,
        affected_partitions,
    )
    return affected_partitions


def upsert_summary(df: DataFrame, table: Table, keys: Sequence[str]) -> int:
    """Upsert into a table with one row per key, and return the number of input rows.

    If the table is partitioned by the keys, only the matching partitions are overwritten. An unpartitioned table is
    rewritten in full, which for a summary is far cheaper than keeping one file per row.
    """
    spark = df.sparkSession
    if table.partition_by not in ((), tuple(keys)):
        raise ValidationError(
            f"{table.name} must be unpartitioned or partitioned by {list(keys)}"
        )
    if table.partition_by or not prepare_for_write(spark, table, df.schema):
        return write_table(df, table, rebalance=False)
    union_df = df.withColumn("_given", F.lit(True)).unionByName(
        read_table(spark, table), allowMissingColumns=True
    )
    merged = materialize(
        top_n_per_group(union_df, keys, [F.col("_given").desc_nulls_last()], 1),
        given=F.count("_given"),
    )
    write_table(merged.rows.drop("_given"), table)
    return merged.metrics["given"]


def append_missing(
    df: DataFrame,
    table: Table,
    key_col: str,
    within: Collection[PartitionKey] | None = None,
) -> int:
    """Append rows whose key is not already in the table, and return the number appended.

    Args:
        df: Input rows. Keys must be unique and non-null.
        within: The only partitions that can contain these keys. If omitted, the entire key column is scanned.
    """
    spark = df.sparkSession
    prepare_for_write(spark, table, df.schema)
    evolve_table_schema(spark, table, df.schema)
    existing_df = (
        read_table(spark, table)
        if within is None
        else read_partitions(spark, table, within)
    )
    existing_keys_df = existing_df.select(key_col).filter(F.col(key_col).isNotNull())
    return write_table(df.join(existing_keys_df, key_col, "left_anti"), table, "append")


def upsert_versions(
    df: DataFrame,
    versions_df: DataFrame,
    table: Table,
    within: Collection[PartitionKey],
) -> int:
    """Upsert the current versions of records into a partitioned table, and return the number of rows appended.

    Only partitions that contain an outdated version are rewritten. New versions are appended unless already present.
    One join of keys and versions detects both cases, so full rows are joined only if at least one is already stored.

    Args:
        df: The current version of each record that has not been deleted.
        versions_df: Two columns, the key and the current version, for the records in ``df`` and those to delete.
        within: The only partitions that can contain any version of these records.
    """
    spark, (key_col, version_col) = df.sparkSession, versions_df.columns
    prepare_for_write(spark, table, df.schema)
    evolve_table_schema(spark, table, df.schema)
    current_df = versions_df.toDF(key_col, "_current")
    outdated = F.col("_current").isNotNull() & ~F.col("_current").eqNullSafe(
        F.col(version_col)
    )
    keyed_df = read_partitions(spark, table, within).filter(F.col(key_col).isNotNull())
    matched_df = keyed_df.join(current_df, key_col).withColumn("_outdated", outdated)
    # Check for empty input first, or Spark would shuffle all the versions before finding the other join side empty.
    statuses = (
        set()
        if keyed_df.isEmpty()
        else collect_partition_keys(matched_df, [*table.partition_by, "_outdated"])
    )
    stale_partitions = {
        tuple(partition) for *partition, is_outdated in statuses if is_outdated
    }
    current_version_partitions = {
        tuple(partition) for *partition, is_outdated in statuses if not is_outdated
    }
    if stale_partitions:
        existing_df = read_partitions(spark, table, stale_partitions)
        # Exclude null keys from the join to avoid skew: they may be most of the table and would all go to one task.
        joined_df = existing_df.filter(F.col(key_col).isNotNull()).join(
            current_df, key_col, "left"
        )
        retained_df = existing_df.filter(F.col(key_col).isNull()).unionByName(
            joined_df.filter(~outdated).drop("_current")
        )
        rewrite_partitions(retained_df, table, stale_partitions)
    return append_missing(df, table, key_col, current_version_partitions)
