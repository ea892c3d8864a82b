"""Catalog metadata queries for databases and tables. No data files are read."""

import json
from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridelog.functions.text import quote_name
from ridelog.sources.literals import create_literal_df

_LISTING_SCHEMA = (
    "database_name string, table_name string, is_external boolean, table_location string, "
    "partition_column string, partition_count bigint"
)


def get_table_metadata(spark: SparkSession, name: str) -> dict:
    """Return a table's catalog metadata, including its ``type``, ``location`` and ``partition_columns``."""
    return json.loads(
        spark.sql(
            "DESCRIBE EXTENDED IDENTIFIER(:name) AS JSON", {"name": name}
        ).first()[0]
    )


def describe_table(spark: SparkSession, name: str) -> DataFrame:
    """Return a human-readable description of a table's columns, partitioning, provider, location and properties."""
    return spark.sql("DESCRIBE EXTENDED IDENTIFIER(:name)", {"name": name})


def list_databases(spark: SparkSession) -> DataFrame:
    """Return one row per database."""
    return spark.sql("SHOW DATABASES").toDF("database_name")


def list_tables(spark: SparkSession, database: str) -> DataFrame:
    """Return one row per table in the database with its type, location and partitioning. Excludes temporary views."""
    tables_df = spark.sql(
        "SHOW TABLES IN IDENTIFIER(:database)", {"database": database}
    ).filter(~F.col("isTemporary"))
    rows = [
        _build_listing_row(spark, database, row.tableName)
        for row in tables_df.collect()
    ]
    return create_literal_df(spark, rows, _LISTING_SCHEMA)


def list_columns(spark: SparkSession, layers: Mapping[str, str]) -> DataFrame:
    """Return one row per layer and column with its data type. ``layers`` maps layer labels to table names."""
    return reduce(
        DataFrame.unionByName,
        [_list_table_columns(spark, layer, name) for layer, name in layers.items()],
    )


def _build_listing_row(spark: SparkSession, database: str, table: str) -> tuple:
    name = f"{database}.{quote_name(table)}"
    metadata = get_table_metadata(spark, name)
    partition_by = ",".join(metadata.get("partition_columns", []))
    partition_count = (
        spark.sql("SHOW PARTITIONS IDENTIFIER(:name)", {"name": name}).count()
        if partition_by
        else 0
    )
    return (
        database,
        table,
        metadata["type"] == "EXTERNAL",
        metadata.get("location"),
        partition_by or None,
        partition_count,
    )


def _list_table_columns(spark: SparkSession, layer: str, name: str) -> DataFrame:
    partition_by = get_table_metadata(spark, name).get("partition_columns", [])
    rows = [
        (layer, column, data_type, column in partition_by)
        for column, data_type in spark.table(name).dtypes
    ]
    return create_literal_df(
        spark,
        rows,
        "layer string, column_name string, data_type string, is_partition boolean",
    )
