"""Streaming ingestion of CSV exports from a landing directory."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import LongType, StructField, StructType

from ridelog.operators.cleaning import clean_rides
from ridelog.plans.layout import Layout
from ridelog.schema import DAY, RIDE_SCHEMA, SILVER_SCHEMA
from ridelog.sinks.tables import append_exactly_once, write_table
from ridelog.sources.exports import (
    ExportNamer,
    number_lines,
    parse_lines,
    with_file_metadata,
)
from ridelog.sources.tables import read_partitions
from ridelog.streaming.runtime import (
    MAX_BYTES_PER_BATCH,
    StreamOptions,
    prepare_table,
    start_foreach_batch,
)
from ridelog.table import Table

log = logging.getLogger(__name__)

LOAD_ID = "load_id"


@dataclass(frozen=True)
class IngestTables:
    """Output tables of the file ingestion stream.

    Each micro-batch writes a ``load_id`` partition to ``bronze`` and ``refused_files``, which a replay overwrites.
    ``silver`` is partitioned only by day, and each load's files are moved into it exactly once.
    """

    bronze: Table
    silver: Table
    refused_files: Table

    @classmethod
    def of(cls, layout: Layout) -> "IngestTables":
        """Define the streaming tables in a layout, alongside the batch job's tables."""
        return cls(
            bronze=layout.table("stream_bronze", [LOAD_ID]),
            silver=layout.table("stream_silver", [DAY]),
            refused_files=layout.table("stream_refused_files", [LOAD_ID]),
        )


def start_export_ingest(
    spark: SparkSession,
    landing_dir: str,
    tables: IngestTables,
    options: StreamOptions,
    max_bytes: int = MAX_BYTES_PER_BATCH,
    export_namer: ExportNamer | None = None,
) -> StreamingQuery:
    """Append raw records from incoming export files to bronze and the cleaned rides to silver.

    Files append to a day and never overwrite it. Files missing a required column are recorded as rejected and skipped.
    Files must appear in ``landing_dir`` atomically, e.g. via a rename. For exports split into several files,
    ``export_namer`` maps a file path to its export name.
    """
    load_id_field = StructField(LOAD_ID, LongType())
    prepare_table(
        spark, tables.bronze, StructType([*RIDE_SCHEMA, load_id_field]), LOAD_ID
    )
    prepare_table(spark, tables.silver, SILVER_SCHEMA, DAY)

    def ingest_batch(batch_df: DataFrame, batch_id: int) -> None:
        delivery = parse_lines(number_lines(batch_df)).by_export(export_namer)
        load_id = F.lit(batch_id).cast("long")
        if delivery.refused_files:
            log.warning(
                "%d file(s) refused; see table %s",
                delivery.refused_files,
                tables.refused_files.name,
            )
            write_table(
                delivery.refused.withColumn(LOAD_ID, load_id), tables.refused_files
            )
        write_table(
            delivery.rows.withColumn(LOAD_ID, load_id), tables.bronze, rebalance=False
        )
        bronze_df = read_partitions(
            batch_df.sparkSession, tables.bronze, [(batch_id,)]
        ).drop(LOAD_ID)
        append_exactly_once(clean_rides(bronze_df), tables.silver, batch_id)

    text_df = spark.readStream.option("maxBytesPerTrigger", max_bytes).text(
        landing_dir, recursiveFileLookup=True
    )
    return start_foreach_batch(with_file_metadata(text_df), ingest_batch, options)
