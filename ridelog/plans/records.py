"""Row count audit log and daily summary version history for numbered runs.

Both tables are partitioned by run, so recording a run again overwrites its previous record.
"""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridelog.operators.deliveries import build_summary_versions
from ridelog.plans.job import StageReport
from ridelog.plans.layout import Layout, read_gold
from ridelog.schema import DAY, MEASURES
from ridelog.scratch import materialize
from ridelog.sinks.tables import prepare_for_write, rewrite_partitions, write_table
from ridelog.sources.literals import create_literal_df
from ridelog.sources.tables import collect_partition_keys, read_table

_AUDIT_SCHEMA = "run_no int, layer string, rows_written bigint, table_rows bigint"


def record_run(
    spark: SparkSession, layout: Layout, run_no: int, reports: list[StageReport]
) -> None:
    """Record the row counts of a run that just finished and, if it wrote gold, the summary rows it changed."""
    record_audit(spark, layout, run_no, reports)
    if any(report.stage == "gold" for report in reports):
        record_history(
            read_gold(spark, layout).withColumn("from_run", F.lit(run_no)), layout
        )


def record_audit(
    spark: SparkSession, layout: Layout, run_no: int, reports: Iterable[StageReport]
) -> None:
    """Write a run's per-stage row counts to the audit table."""
    audit_df = create_literal_df(
        spark, [(run_no, *report) for report in reports], _AUDIT_SCHEMA
    )
    write_table(audit_df, layout.audit, rebalance=False)


def read_audit(spark: SparkSession, layout: Layout) -> DataFrame:
    """Read ``rows_written`` and the post-write ``table_rows`` for each ``run_no`` and ``layer``."""
    return read_table(spark, layout.audit).select(
        F.col("run_no").cast("int"), "layer", "rows_written", "table_rows"
    )


def record_history(summaries: DataFrame, layout: Layout) -> None:
    """Merge summary rows, each tagged with its run number in ``from_run``, into the history table.

    Pass the latest run after it finishes, or multiple runs at once to backfill.
    """
    spark = summaries.sparkSession
    versions_df = build_summary_versions(summaries)
    if not prepare_for_write(spark, layout.gold_history, versions_df.schema):
        write_table(versions_df, layout.gold_history)
        return
    incoming_df = materialize(summaries).rows
    existing_df = (
        read_history(spark, layout)
        .drop("to_run")
        .join(incoming_df, [DAY, "from_run"], "left_anti")
    )
    versions_df = build_summary_versions(existing_df.unionByName(incoming_df))
    rewrite_partitions(
        versions_df,
        layout.gold_history,
        collect_partition_keys(incoming_df, ["from_run"]),
    )


def read_history(spark: SparkSession, layout: Layout) -> DataFrame:
    """Read all daily summary versions. Each is valid from ``from_run`` until ``to_run``, which is null if current."""
    return read_table(spark, layout.gold_history).select(
        DAY, F.col("from_run").cast("int"), "to_run", *MEASURES
    )
