"""Queries that run pipeline stages and return the resulting tables."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridelog.operators.cleaning import add_day_key, apply_transforms, lowercase_values
from ridelog.operators.summary import period_summary
from ridelog.plans.job import ExtraLayer, JobOptions, run_job, run_stage
from ridelog.plans.layout import Layout, read_gold, create_scratch_layout
from ridelog.plans.records import read_audit, record_audit
from ridelog.queries import sql
from ridelog.queries.inputs import (
    create_layout_and_run_job,
    create_gold_layout,
    read_raw_export,
)
from ridelog.schema import DAY, RIDE_COLUMNS, RIDE_SCHEMA
from ridelog.scratch import materialize
from ridelog.sinks.catalog import ensure_table
from ridelog.sources import datasets
from ridelog.sources.datasets import (
    dataset_location,
    iter_deliveries,
    select_batch,
    read_delivery,
)
from ridelog.sources.tables import read_table

_INCREMENTAL = JobOptions(delivered_days_only=True)


def silver_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the silver stage on the initial export and return the silver table."""
    layout = _create_export_backed_layout(spark, data_dir)
    run_stage(spark, layout, "silver")
    return read_table(spark, layout.silver)


SILVER_CLEAN_SQL = f"SELECT * FROM {sql.EXPORT_RIDES}"


def silver_strict_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the silver table after strict cleaning, unioned with the quarantined rows and their ``reject_reason``."""
    layout = _create_export_backed_layout(spark, data_dir)
    run_stage(spark, layout, "silver", options=JobOptions(strict=True))
    combined_df = read_table(spark, layout.silver).unionByName(
        read_table(spark, layout.quarantine), allowMissingColumns=True
    )
    return combined_df.select(*RIDE_COLUMNS, DAY, "reject_reason")


SILVER_STRICT_QUARANTINE_SQL = f"""
WITH screened AS (
    SELECT *, CASE WHEN NOT {sql.HAS_REQUIRED_VALUES} THEN 'missing_value'
        WHEN {sql.parse_ride_time("data_inicio")} IS NULL THEN 'bad_start'
        WHEN coalesce({sql.distance()} < 0, true) THEN 'bad_distance' END AS reject_reason
    FROM ride_export)
SELECT {sql.RIDE_COLUMNS}, dt_refe, reject_reason FROM {sql.clean("screened")} WHERE reject_reason IS NULL
UNION ALL
SELECT {sql.RIDE_COLUMNS}, NULL, reject_reason FROM screened WHERE reject_reason IS NOT NULL"""


def gold_daily_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the gold table from the silver table and return it."""
    return read_gold(spark, create_gold_layout(spark, data_dir))


GOLD_DAILY_SUMMARY_SQL = sql.summary(sql.EXPORT_RIDES)


def incremental_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full job once per delivery and return gold. Each run aggregates only the days in its delivery."""
    layout = create_scratch_layout(spark)
    for delivery in iter_deliveries(spark, data_dir):
        run_job(spark, layout, delivery, options=_INCREMENTAL)
    return read_gold(spark, layout)


INCREMENTAL_RUNS_SQL = sql.summary(sql.newest(sql.DELIVERED_RIDES))


def restart_after_stop(
    spark: SparkSession, data_dir: str, batch_no: int = 1
) -> DataFrame:
    """Return two gold snapshots of a second run: ``stopped`` after silver, then ``restarted`` at the gold stage."""
    layout = create_layout_and_run_job(spark, data_dir, compact_gold=True)
    run_job(
        spark,
        layout,
        select_batch(read_delivery(spark, data_dir, datasets.BATCHES), batch_no),
        last="silver",
    )
    stopped_df = materialize(read_gold(spark, layout)).rows.select(
        F.lit("stopped").alias("phase"), "*"
    )
    run_stage(spark, layout, "Gold")
    return stopped_df.unionByName(
        read_gold(spark, layout).withColumn("phase", F.lit("restarted"))
    )


_FIRST_TWO_RUNS = f"(FROM {sql.DELIVERED_RIDES} WHERE run_no = 0 OR batch_no = 1)"

RESTART_AFTER_STOP_SQL = f"""
SELECT 'stopped' AS phase, * FROM ({sql.summary(sql.EXPORT_RIDES)})
UNION ALL
SELECT 'restarted', * FROM ({sql.summary(sql.newest(_FIRST_TWO_RUNS))})"""


def schema_widening_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the initial export, then a delivery with the newer schema, and return silver with the merged schema."""
    layout = create_layout_and_run_job(spark, data_dir, compact_gold=True)
    run_job(
        spark,
        layout,
        read_delivery(spark, data_dir, datasets.WIDE_EXPORT),
        options=_INCREMENTAL,
    )
    return read_table(spark, layout.silver)


_BOTH_SCHEMA_EXPORTS = "(SELECT 0 AS run_no, * FROM ride_export UNION ALL BY NAME SELECT 1 AS run_no, * FROM ride_export_v2)"

SCHEMA_WIDENING_RUN_SQL = f"""
SELECT {sql.RIDE_COLUMNS}, valor, forma_pagamento, dt_refe FROM {sql.newest(sql.clean(_BOTH_SCHEMA_EXPORTS))}"""


def write_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the job once per delivery and return the audit log of rows written and total rows per run and layer."""
    layout = create_scratch_layout(spark, compact_gold=True)
    for run_no, delivery in enumerate(iter_deliveries(spark, data_dir)):
        record_audit(spark, layout, run_no, run_job(spark, layout, delivery))
    return read_audit(spark, layout)


WRITE_AUDIT_SQL = f"""
WITH raw AS (SELECT run_no, count(*) AS n FROM {sql.DELIVERIES} GROUP BY run_no),
days AS (SELECT run_no, dt_refe, count(*) AS n FROM {sql.DELIVERED_RIDES} GROUP BY ALL),
runs AS (SELECT 0 AS run_no UNION SELECT run_no FROM raw),
stored AS (
    SELECT runs.run_no, arg_max(n, days.run_no) AS n
    FROM runs JOIN days ON days.run_no <= runs.run_no GROUP BY runs.run_no, dt_refe),
counts AS (
    SELECT run_no,
        (SELECT coalesce(sum(n), 0)::BIGINT FROM raw WHERE raw.run_no = runs.run_no) AS delivered,
        (SELECT coalesce(sum(n), 0)::BIGINT FROM days WHERE days.run_no = runs.run_no) AS cleaned,
        (SELECT coalesce(sum(n), 0)::BIGINT FROM stored WHERE stored.run_no = runs.run_no) AS stored_rides,
        (SELECT count(*) FROM stored WHERE stored.run_no = runs.run_no) AS stored_days
    FROM runs)
SELECT run_no, 'bronze' AS layer, delivered AS rows_written, delivered AS table_rows FROM counts
UNION ALL SELECT run_no, 'silver', cleaned, stored_rides FROM counts
UNION ALL SELECT run_no, 'gold', stored_days, stored_days FROM counts"""


def custom_transform_chain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply built-in transforms (start and end day keys, lowercased places) and a custom flag to the raw export."""

    def flag_same_place(df: DataFrame) -> DataFrame:
        return df.withColumn("same_place", F.col("local_inicio") == F.col("local_fim"))

    transforms = [
        add_day_key(),
        add_day_key("data_fim", "dt_fim"),
        lowercase_values("local_inicio", "local_fim"),
        flag_same_place,
    ]
    return apply_transforms(read_raw_export(spark, data_dir), transforms)


CUSTOM_TRANSFORM_CHAIN_SQL = f"""
SELECT * REPLACE (lower(local_inicio) AS local_inicio, lower(local_fim) AS local_fim),
    {sql.day_key()} AS dt_refe, {sql.day_key("data_fim")} AS dt_fim,
    lower(local_inicio) = lower(local_fim) AS same_place
FROM ride_export"""


def custom_layer_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the job with a user-defined monthly summary as a fourth layer and return that table."""

    def build_monthly_summary(rides: DataFrame) -> DataFrame:
        return (
            period_summary(rides)
            .filter("grain = 'month'")
            .drop("grain")
            .withColumnRenamed("period_key", "month_key")
        )

    layout = create_scratch_layout(spark, compact_gold=True)
    options = JobOptions(
        extra_layers=[
            ExtraLayer("monthly", source="silver", build=build_monthly_summary)
        ]
    )
    run_job(
        spark, layout, read_delivery(spark, data_dir, datasets.EXPORT), options=options
    )
    return read_table(spark, layout.table("monthly"))


_RIDES_WITH_MONTH = f"(SELECT *, left(dt_refe, 7) AS month_key FROM {sql.EXPORT_RIDES})"

CUSTOM_LAYER_RUN_SQL = sql.summary(_RIDES_WITH_MONTH, "month_key", "BIGINT")


def _create_export_backed_layout(spark: SparkSession, data_dir: str) -> Layout:
    """Create a scratch layout whose bronze table points at the initial export. Treat that table as read-only."""
    layout = replace(
        create_scratch_layout(spark),
        locations={"bronze": dataset_location(data_dir, datasets.EXPORT)},
    )
    ensure_table(spark, layout.bronze, RIDE_SCHEMA)
    return layout
