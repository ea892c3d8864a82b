"""Create, evolve and drop catalog entries. Tables created here are external, so dropping one preserves its files."""

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from ridelog import filesystem
from ridelog.errors import ValidationError
from ridelog.functions.text import quote_name
from ridelog.scratch import generate_unique_name
from ridelog.session import get_scan_settings, settings
from ridelog.sources.catalog import get_table_metadata
from ridelog.sources.tables import read_data_files
from ridelog.table import Table


def create_database(spark: SparkSession, name: str, location: str) -> None:
    """Create the database if it does not exist."""
    sql_args = {"name": name, "location": location}
    spark.sql(
        "CREATE DATABASE IF NOT EXISTS IDENTIFIER(:name) LOCATION :location", sql_args
    )


def ensure_table(spark: SparkSession, table: Table, schema: StructType) -> bool:
    """Register the table in the catalog if needed, and return whether it already existed.

    Data files left at the location by an earlier session count as an existing table and are registered with their
    own schema. The table is created from ``schema`` only if it has no data files.
    """
    if spark.catalog.tableExists(table.name):
        partition_cols = get_table_metadata(spark, table.name).get(
            "partition_columns", []
        )
        if [name.lower() for name in partition_cols] != [
            name.lower() for name in table.partition_by
        ]:
            raise ValidationError(
                f"{table.name} is partitioned by {partition_cols}, not by {list(table.partition_by)}"
            )
        return True
    existing_df = (
        read_data_files(spark, table.location)
        if filesystem.exists(spark, table.location)
        else None
    )
    if existing_df is None:
        filesystem.make_directory(spark, table.location)
        _register_table(spark, table, schema)
    else:
        _register_existing_data(spark, table, existing_df.schema, schema)
    return existing_df is not None


def recover_partitions(spark: SparkSession, table: Table) -> None:
    """Register partition directories missing from the catalog, e.g. if a write was killed before updating it."""
    if table.partition_by:
        with settings(
            spark,
            {"spark.sql.hive.gatherFastStats": "false"} | get_scan_settings(spark),
        ):
            spark.catalog.recoverPartitions(table.name)


def evolve_table_schema(
    spark: SparkSession, table: Table, schema: StructType
) -> StructType:
    """Add missing columns from ``schema`` and return the table's schema. New columns are null for existing rows."""
    current_schema = spark.table(table.name).schema
    existing_cols = {name.lower() for name in current_schema.names}
    new_cols = StructType(
        [field for field in schema if field.name.lower() not in existing_cols]
    )
    if not new_cols.fields:
        return current_schema
    spark.sql(
        f"ALTER TABLE IDENTIFIER(:name) ADD COLUMNS ({_format_column_ddl(new_cols)})",
        {"name": table.name},
    )
    return spark.table(table.name).schema


def create_table_as(spark: SparkSession, name: str, query: str, base_dir: str) -> None:
    """Create a table from a SQL query in a new subdirectory of ``base_dir``, unless the table already exists."""
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS IDENTIFIER(:name) USING parquet LOCATION :location AS {query}",
        {"name": name, "location": f"{base_dir}/{generate_unique_name()}"},
    )


def drop_table(spark: SparkSession, name: str) -> None:
    """Drop an external table from the catalog. Managed tables are rejected, since their files would be deleted."""
    if (
        spark.catalog.tableExists(name)
        and get_table_metadata(spark, name).get("type") != "EXTERNAL"
    ):
        raise ValidationError(f"{name} is not an external table")
    spark.sql("DROP TABLE IF EXISTS IDENTIFIER(:name)", {"name": name})


def _register_existing_data(
    spark: SparkSession, table: Table, file_schema: StructType, new_schema: StructType
) -> None:
    partition_globs = [f"{name}=*" for name in table.partition_by]
    missing_levels = partition_globs and not filesystem.has_glob_match(
        spark, table.location, "/".join(partition_globs)
    )
    extra_levels = filesystem.has_glob_match(
        spark, table.location, "/".join([*partition_globs, "*=*"])
    )
    if missing_levels or extra_levels:
        raise ValidationError(
            f"the files at {table.location} are not partitioned by {list(table.partition_by)}"
        )
    # Directory names carry no type information, so partition column types come from the incoming schema.
    fields = [
        new_schema[field.name] if field.name in table.partition_by else field
        for field in file_schema
    ]
    _register_table(spark, table, StructType(fields))
    recover_partitions(spark, table)


def _register_table(spark: SparkSession, table: Table, schema: StructType) -> None:
    # Set dynamic overwrite on the table so that no INSERT OVERWRITE from any session or thread wipes other partitions.
    partitioning = (
        f"PARTITIONED BY ({', '.join(map(quote_name, table.partition_by))})"
        if table.partition_by
        else ""
    )
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS IDENTIFIER(:name) ({_format_column_ddl(schema)}) USING parquet "
        f"OPTIONS (partitionOverwriteMode 'dynamic') {partitioning} LOCATION :location",
        {"name": table.name, "location": table.location},
    )


def _format_column_ddl(schema: StructType) -> str:
    return ", ".join(
        f"{quote_name(field.name)} {field.dataType.simpleString()}" for field in schema
    )
