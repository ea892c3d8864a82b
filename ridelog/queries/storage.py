"""Queries that write, update and maintain tables."""

from dataclasses import replace
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridelog.errors import TableExistsError
from ridelog.operators.cleaning import clean_rides
from ridelog.plans.layout import create_scratch_layout
from ridelog.queries import sql
from ridelog.queries.inputs import (
    read_batch_rides,
    read_export_rides,
    create_silver_layout,
    read_raw_export,
)
from ridelog.schema import BUSINESS, DAY, PERSONAL, RIDE_COLUMNS
from ridelog.scratch import new_scratch_path, generate_unique_name
from ridelog.sinks import changes
from ridelog.sinks.catalog import create_table_as, drop_table
from ridelog.sinks.compaction import compact
from ridelog.sinks.files import write_parquet
from ridelog.sinks.tables import WRITE_MODES, write_table
from ridelog.sources.datasets import (
    BATCHES,
    WIDE_EXPORT,
    iter_deliveries,
    select_batch,
    read_dataset,
)
from ridelog.sources.files import read_parquet
from ridelog.sources.tables import open_table, read_table

MARCH_CORRECTION = "dt_refe = '2024-03-26' OR (dt_refe BETWEEN '2024-03-27' AND '2024-03-31' AND proposito = 'reunião')"


def parquet_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the export with the newer schema to Parquet, overwrite it with the initial export and read it back."""
    output_path = new_scratch_path(spark)
    write_parquet(read_dataset(spark, data_dir, WIDE_EXPORT), output_path)
    write_parquet(read_raw_export(spark, data_dir), output_path)
    return read_parquet(spark, output_path)


PARQUET_EXPORT_SQL = "SELECT * FROM ride_export"


def read_table_or_path(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count silver rides per day, once via the catalog and once via the path fallback for an unregistered name."""
    silver = create_silver_layout(spark, data_dir).silver
    read_results = [
        open_table(spark, table)
        for table in (silver, replace(silver, name=f"{silver.name}_unregistered"))
    ]
    tagged_dfs = [
        result.rows.select(F.lit(result.served_by).alias("read_by"), DAY)
        for result in read_results
    ]
    return (
        reduce(DataFrame.union, tagged_dfs)
        .groupBy("read_by", DAY)
        .agg(F.count("*").alias("rides"))
    )


READ_TABLE_OR_PATH_SQL = f"""
SELECT unnest(['table', 'path']) AS read_by, dt_refe, count(*) AS rides FROM {sql.EXPORT_RIDES} GROUP BY dt_refe"""


def write_modes(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each write mode, write the later batches to a table seeded with the initial export and report the result."""
    layout = create_scratch_layout(spark)
    export_df = read_raw_export(spark, data_dir)
    batches_df = read_dataset(spark, data_dir, BATCHES).select(*RIDE_COLUMNS)

    def evaluate_write_mode(mode: str) -> DataFrame:
        table = layout.table(f"rides_{mode}")
        write_table(export_df, table)
        try:
            write_table(batches_df, table, mode)
            failed = False
        except TableExistsError:
            failed = True
        return read_table(spark, table).agg(
            F.lit(mode).alias("write_mode"),
            F.lit(failed).alias("failed"),
            F.count("*").alias("table_rows"),
            F.count("proposito").alias("declared_rows"),
        )

    return reduce(DataFrame.union, map(evaluate_write_mode, WRITE_MODES))


WRITE_MODES_SQL = f"""
SELECT 'overwrite' AS write_mode, false AS failed, count(*) AS table_rows, count(proposito) AS declared_rows
FROM ride_batches
UNION ALL SELECT 'append', false, count(*), count(proposito) FROM {sql.DELIVERIES}
UNION ALL SELECT 'ignore', false, count(*), count(proposito) FROM ride_export
UNION ALL SELECT 'error', true, count(*), count(proposito) FROM ride_export"""


def replace_where(
    spark: SparkSession,
    data_dir: str,
    condition: str = MARCH_CORRECTION,
    batch_no: int = 1,
) -> DataFrame:
    """Return silver after replacing the rides that match ``condition`` with the matching rides from one batch."""
    silver = create_silver_layout(spark, data_dir).silver
    changes.replace_where(
        select_batch(read_batch_rides(spark, data_dir), batch_no).filter(condition),
        silver,
        condition,
    )
    return read_table(spark, silver)


CORRECTED_RIDES = f"""(
    SELECT * FROM {sql.EXPORT_RIDES} WHERE ({MARCH_CORRECTION}) IS NOT TRUE
    UNION ALL
    SELECT * EXCLUDE (batch_no) FROM {sql.BATCH_RIDES} WHERE batch_no = 1 AND ({MARCH_CORRECTION}))"""

REPLACE_WHERE_SQL = f"SELECT * FROM {CORRECTED_RIDES}"


def snapshot_table_as_select(spark: SparkSession, data_dir: str) -> DataFrame:
    """Snapshot personal rides with CTAS, then drop the table and recreate it from business rides.

    The third CTAS is a no-op because the table already exists.
    """
    snapshot = create_scratch_layout(spark).table("snapshot")
    silver_view = generate_unique_name()

    def create_if_absent(condition: str) -> None:
        create_table_as(
            spark,
            snapshot.name,
            f"SELECT * FROM {silver_view} WHERE {condition}",
            snapshot.location,
        )

    read_export_rides(spark, data_dir).createTempView(silver_view)
    try:
        create_if_absent(f"categoria = '{PERSONAL}'")
        drop_table(spark, snapshot.name)
        create_if_absent(f"categoria = '{BUSINESS}'")
        create_if_absent("true")
    finally:
        spark.catalog.dropTempView(silver_view)
    return spark.table(snapshot.name)


SNAPSHOT_TABLE_AS_SELECT_SQL = (
    f"SELECT * FROM {sql.EXPORT_RIDES} WHERE categoria = 'negocio'"
)


def silver_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append each delivery to silver, compact the table and return ride and file counts per day."""
    silver = create_scratch_layout(spark).silver
    for delivery in iter_deliveries(spark, data_dir):
        write_table(clean_rides(delivery), silver, "append")
    return compact(spark, silver).withColumnRenamed("row_count", "rides")
