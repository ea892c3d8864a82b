"""Input readers and setup helpers shared by the queries."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from ridelog.operators.cleaning import clean_rides
from ridelog.plans.job import run_job, run_stage
from ridelog.plans.layout import Layout, create_scratch_layout
from ridelog.scratch import new_scratch_path
from ridelog.session import get_scan_settings, settings
from ridelog.sinks.tables import write_table
from ridelog.sources.datasets import BATCHES, EXPORT, read_dataset, read_delivery
from ridelog.streaming.runtime import StreamOptions


def read_raw_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the initial export in its raw (bronze) form."""
    return read_dataset(spark, data_dir, EXPORT)


def read_export_rides(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the initial export in its cleaned (silver) form."""
    return clean_rides(read_raw_export(spark, data_dir))


def read_batch_rides(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read and clean the rides from subsequent batches, including their ``batch_no``."""
    return clean_rides(read_dataset(spark, data_dir, BATCHES))


def create_silver_layout(spark: SparkSession, data_dir: str) -> Layout:
    """Create a scratch layout and load the initial export into silver."""
    layout = create_scratch_layout(spark)
    write_table(read_export_rides(spark, data_dir), layout.silver)
    return layout


def create_gold_layout(spark: SparkSession, data_dir: str) -> Layout:
    """Create a scratch layout, load the initial export into silver and run the gold stage."""
    layout = create_silver_layout(spark, data_dir)
    run_stage(spark, layout, "gold")
    return layout


def create_layout_and_run_job(
    spark: SparkSession, data_dir: str, compact_gold: bool = False
) -> Layout:
    """Create a scratch layout and run the full job once on the initial export."""
    layout = create_scratch_layout(spark, compact_gold)
    run_job(spark, layout, read_delivery(spark, data_dir, EXPORT))
    return layout


def run_stream_to_completion(
    spark: SparkSession, start_query: Callable[[StreamOptions], StreamingQuery]
) -> None:
    """Start a streaming query with a new checkpoint and block until it has processed all of its input."""
    with settings(spark, get_scan_settings(spark)):
        start_query(
            StreamOptions(checkpoint=new_scratch_path(spark))
        ).awaitTermination()
