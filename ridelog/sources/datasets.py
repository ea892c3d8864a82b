"""Readers for the app's raw Parquet datasets, stored in one data directory as ``<name>.parquet``."""

from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridelog.schema import BATCH_SCHEMA, LINE_SCHEMA, MESSAGE_SCHEMA, RIDE_SCHEMA
from ridelog.sources.files import read_parquet

EXPORT = "ride_export"  # initial full export
BATCHES = "ride_batches"  # incremental deliveries, numbered by batch_no
WIDE_EXPORT = (
    "ride_export_v2"  # a delivery in the v2 schema, which adds fare and payment method
)
FEED = "ride_feed"  # ride events, one per message
CSV_LINES = "ride_csv_lines"  # raw export files, one row per line

_SCHEMAS = {
    EXPORT: RIDE_SCHEMA,
    BATCHES: BATCH_SCHEMA,
    FEED: MESSAGE_SCHEMA,
    CSV_LINES: LINE_SCHEMA,
}


def dataset_location(data_dir: str, name: str) -> str:
    """Return the path of a dataset, which may be a single file or a directory."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_dataset(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a dataset using its declared schema, if it has one."""
    return read_parquet(spark, dataset_location(data_dir, name), _SCHEMAS.get(name))


def read_delivery(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a dataset with an inferred schema, so that the job can validate and preserve the delivered columns."""
    return read_parquet(spark, dataset_location(data_dir, name))


def list_batch_numbers(batches: DataFrame) -> list[int]:
    """Return the distinct batch numbers in ascending order. Each corresponds to one job run."""
    return sorted(
        row.batch_no for row in batches.select("batch_no").distinct().collect()
    )


def select_batch(batches: DataFrame, batch_no: int) -> DataFrame:
    """Return the rides in the given batch."""
    return batches.filter(F.col("batch_no") == batch_no).drop("batch_no")


def iter_deliveries(spark: SparkSession, data_dir: str) -> Iterator[DataFrame]:
    """Yield the initial export, then each incremental delivery in order."""
    yield read_delivery(spark, data_dir, EXPORT)
    batches = read_delivery(spark, data_dir, BATCHES)
    for batch_no in list_batch_numbers(batches):
        yield select_batch(batches, batch_no)


def read_all_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union all deliveries, adding each one's sequence number as ``run_no``. The initial export is run 0."""
    batches = read_dataset(spark, data_dir, BATCHES)
    run_no = F.array_position(
        F.lit(list_batch_numbers(batches)).cast("array<int>"), F.col("batch_no")
    ).cast("int")
    initial_df = read_dataset(spark, data_dir, EXPORT).withColumn("run_no", F.lit(0))
    return initial_df.unionByName(batches.withColumn("run_no", run_no).drop("batch_no"))
