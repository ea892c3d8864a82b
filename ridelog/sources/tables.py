"""Readers that load tables by name, location or partition."""

import logging
from collections import defaultdict
from collections.abc import Collection, Sequence
from functools import reduce
from operator import and_, or_
from typing import NamedTuple

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ridelog.functions.text import column_named
from ridelog.session import get_scan_settings, settings
from ridelog.sources.literals import create_literal_df
from ridelog.table import Table

log = logging.getLogger(__name__)

PartitionKey = tuple


class TableReadResult(NamedTuple):
    """A table's rows and whether they were read through the catalog (``'table'``) or by location (``'path'``)."""

    rows: DataFrame
    served_by: str


def open_table(spark: SparkSession, table: Table) -> TableReadResult:
    """Read a table by name, falling back to its location if it is not in the catalog (e.g. without a metastore)."""
    if spark.catalog.tableExists(table.name):
        return TableReadResult(spark.table(table.name), "table")
    log.warning(
        "table %s is not in the catalog; reading its files at %s",
        table.name,
        table.location,
    )
    return TableReadResult(read_location(spark, table), "path")


def read_table(spark: SparkSession, table: Table) -> DataFrame:
    """Return a table as a DataFrame, reading by name and falling back to its location."""
    return open_table(spark, table).rows


def read_location(spark: SparkSession, table: Table) -> DataFrame:
    """Read a table directly from its location, merging file schemas and reading partition values as strings."""
    df = read_data_files(spark, table.location)
    if df is not None:
        return df
    if table.base_schema is None:
        raise FileNotFoundError(f"no data files at {table.location}")
    return create_literal_df(spark, [], table.base_schema)


def read_data_files(spark: SparkSession, location: str) -> DataFrame | None:
    """Read the Parquet files under an existing location, or return ``None`` if there are none."""
    string_partition_settings = {
        "spark.sql.sources.partitionColumnTypeInference.enabled": "false"
    }
    try:
        with settings(spark, string_partition_settings | get_scan_settings(spark)):
            return spark.read.option("mergeSchema", True).parquet(location)
    except AnalysisException as error:
        if error.getCondition() == "UNABLE_TO_INFER_SCHEMA":
            return None
        raise


def count_rows(spark: SparkSession, table: Table) -> int:
    """Return the table's row count, which comes from the Parquet file footers."""
    with settings(spark, get_scan_settings(spark)):
        return read_table(spark, table).count()


def collect_partition_keys(df: DataFrame, columns: Sequence[str]) -> set[PartitionKey]:
    """Collect the distinct partition keys in ``df`` to the driver.

    The result has one entry per partition directory, regardless of row count. Spark holds the same list in memory when
    writing these rows.
    """
    return {
        normalize_partition_key(key)
        for key in df.select(*map(column_named, columns)).distinct().collect()
    }


def normalize_partition_key(key: PartitionKey) -> PartitionKey:
    """Replace empty strings in a key with ``None``. Both are written to the default partition and read back as null."""
    return tuple(None if value == "" else value for value in key)


def build_partition_filter(
    columns: Sequence[str], keys: Collection[PartitionKey]
) -> Column:
    """Build a null-safe predicate that matches any of the partition keys. Matches no rows if ``keys`` is empty."""
    first_column, *other_columns = map(column_named, columns)
    first_values_by_suffix = defaultdict(set)
    for key in keys:
        first_values_by_suffix[key[1:]].add(key[0])
    predicates = []
    for suffix, values in first_values_by_suffix.items():
        in_filter = first_column.isin(sorted(values - {None})) | (
            first_column.isNull() & F.lit(None in values)
        )
        suffix_filters = [
            column.eqNullSafe(value)
            for column, value in zip(other_columns, suffix, strict=True)
        ]
        predicates.append(reduce(and_, suffix_filters, in_filter))
    return reduce(or_, predicates, F.lit(False))


def read_partitions(
    spark: SparkSession, table: Table, keys: Collection[PartitionKey]
) -> DataFrame:
    """Read the given partitions. Partition pruning skips all other files."""
    return read_table(spark, table).filter(
        build_partition_filter(table.partition_by, keys)
    )
