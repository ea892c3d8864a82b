"""CLI command handlers. Handlers signal failure by raising ``ProcessingError``."""

import logging
from argparse import Namespace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ridelog.errors import ValidationError
from ridelog.operators.cleaning import Transform, clean_rides
from ridelog.operators.deliveries import diff_redeliveries, summary_as_of
from ridelog.operators.exploration import register_views, count_layer_rows, show_layers
from ridelog.operators.summary import (
    daily_summary,
    repaired_daily_summary,
    text_order_daily_summary,
)
from ridelog.plans import records, refresh, retention, withdrawal
from ridelog.plans.job import JobOptions, run_job
from ridelog.plans.layout import Layout, read_layers
from ridelog.plans.reports import run_report
from ridelog.schema import BATCH_SCHEMA, DAY, MESSAGE_SCHEMA, SILVER_SCHEMA
from ridelog.scratch import materialize
from ridelog.sinks import compaction
from ridelog.sinks.files import write_parquet
from ridelog.sources.exports import (
    check_headers,
    inspect_exports,
    ragged_lines,
    read_exports,
)
from ridelog.sources.files import read_parquet
from ridelog.sources.tables import collect_partition_keys, read_partitions
from ridelog.streaming.deliveries import start_delivery_refresh
from ridelog.streaming.exports import IngestTables, start_export_ingest
from ridelog.streaming.messages import (
    arrival_status_tables,
    message_table,
    start_lane_routing,
    start_message_landing,
)
from ridelog.streaming.monitors import (
    count_table,
    start_place_demand,
    start_quality_monitor,
)
from ridelog.streaming.rides import FeedTables, start_ride_upsert
from ridelog.streaming.runtime import StreamOptions, parquet_stream

log = logging.getLogger(__name__)

SUMMARIES = {
    "standard": daily_summary,
    "text-order": text_order_daily_summary,
    "repaired": repaired_daily_summary,
}

STREAMS = {
    "exports": "append CSV exports to bronze and silver as they land",
    "deliveries": "keep each summary day at its newest delivery, in whatever order deliveries come",
    "messages": "store each feed message exactly once",
    "lanes": "split the feed into timely, late and invalid messages",
    "rides": "keep silver and gold at the latest version of every ride in the feed",
    "demand": "count the feed's rides per start place in sliding one-hour windows",
    "quality": "count the feed's repeats and flaws per hour",
}


def run(spark: SparkSession, args: Namespace) -> None:
    """Load one delivery of CSV exports into bronze, silver and gold."""
    if args.hold_below is not None and args.run_no is None:
        raise ValidationError(
            "--hold-below needs --run-no, under which held rides are kept"
        )
    if args.withdrawable and args.run_no is None:
        raise ValidationError(
            "--withdrawable needs --run-no, by which the delivery is named later"
        )
    options = JobOptions(
        strict=args.strict,
        guard=(
            None
            if args.hold_below is None
            else refresh.ShrinkGuard(args.run_no, args.hold_below)
        ),
        withdrawable_as=args.run_no if args.withdrawable else None,
        summarize=_get_summary_transform(args),
        delivered_days_only=args.delivered_days_only,
    )
    layout = _build_layout(args)
    reports = run_job(
        spark,
        layout,
        args.input,
        first=args.from_stage,
        last=args.to_stage,
        options=options,
    )
    if args.run_no is not None:
        records.record_run(spark, layout, args.run_no, reports)


def check(spark: SparkSession, args: Namespace) -> None:
    """Validate CSV exports before loading, and fail if any file would be rejected."""
    files_df = inspect_exports(spark, args.input, check_headers).drop(
        "header_line_no", "header_text"
    )
    if args.lines:
        _output_result(
            inspect_exports(spark, args.input, ragged_lines).drop("line_no"), args
        )
    else:
        _output_result(files_df.orderBy("accepted", "file_id"), args)
    if rejected_count := files_df.filter("NOT accepted").count():
        raise ValidationError(
            f"{rejected_count} of {files_df.count()} file(s) lack a required column"
        )


def diff(spark: SparkSession, args: Namespace) -> None:
    """Show which rides a delivery would add to or remove from existing silver partitions. No tables are modified."""
    incoming_df = _read_complete_delivery(spark, args.input).select(
        *SILVER_SCHEMA.names
    )
    existing_df = read_partitions(
        spark, _build_layout(args).silver, collect_partition_keys(incoming_df, [DAY])
    ).select(*SILVER_SCHEMA.names)
    _output_result(
        diff_redeliveries(
            existing_df, incoming_df.withColumn("batch_no", F.lit(1))
        ).drop("batch_no"),
        args,
    )


def correct(spark: SparkSession, args: Namespace) -> None:
    """Replace stored rides matching a predicate with rides from CSV exports, and update gold."""
    rides_df = _read_complete_delivery(spark, args.input)
    refresh.correct_rides(
        rides_df,
        _prepare_writable_layout(spark, args),
        args.where,
        _get_summary_transform(args),
    )


def merge_late(spark: SparkSession, args: Namespace) -> None:
    """Merge late-arriving rides from feed messages into their day partitions, and update gold."""
    added_count = refresh.merge_late_rides(
        read_parquet(spark, args.input),
        _prepare_writable_layout(spark, args),
        _get_summary_transform(args),
    )
    log.info("added %d late rides", added_count)


def withdraw(spark: SparkSession, args: Namespace) -> None:
    """Take back a delivery that was loaded with --withdrawable, keeping what later ones have replaced."""
    day_count = withdrawal.withdraw(
        spark,
        _prepare_writable_layout(spark, args),
        args.run_no,
        _get_summary_transform(args),
    )
    log.info("restored or removed %d day(s)", day_count)


def archive(spark: SparkSession, args: Namespace) -> None:
    """Move old day partitions from silver to the archive, retaining their gold summaries."""
    log.info(
        "archived %d rides",
        retention.archive_days(
            spark, _prepare_writable_layout(spark, args), args.before
        ),
    )


def verify(spark: SparkSession, args: Namespace) -> None:
    """Reconcile gold with silver, and fail on mismatched days unless they are repaired."""
    if args.repair:
        _output_result(
            refresh.repair_stale_days(
                spark,
                _prepare_writable_layout(spark, args),
                _get_summary_transform(args),
            ),
            args,
        )
        return
    stale_days = materialize(
        refresh.find_stale_days(
            spark, _build_layout(args), _get_summary_transform(args)
        )
    )
    _output_result(stale_days.rows, args)
    if stale_days.count:
        raise ValidationError(
            f"gold disagrees with silver on {stale_days.count} day(s)"
        )


def compact(spark: SparkSession, args: Namespace) -> None:
    """Compact small files in silver's day partitions."""
    stats_df = compaction.compact(
        spark, _prepare_writable_layout(spark, args).silver, args.rows_per_file
    )
    files_before, files_after = (
        stats_df.groupBy().sum("files_before", "files_after").first()
    )
    log.info("silver had %d files and now has %d", files_before or 0, files_after or 0)


def explore(spark: SparkSession, args: Namespace) -> None:
    """Show each layer's schema, sample rows and row count."""
    layers = read_layers(spark, _build_layout(args))
    show_layers(layers, args.rows)
    count_layer_rows(layers).show()


def sql(spark: SparkSession, args: Namespace) -> None:
    """Run a SQL query. Layers are registered as the views bronze, silver and gold, and under their table names."""
    layout = _build_layout(args)
    layers = read_layers(spark, layout)
    register_views(
        layers | {layout.names.get(name, name): df for name, df in layers.items()}
    )
    _output_result(spark.sql(args.query), args)


def report(spark: SparkSession, args: Namespace) -> None:
    """Run an analysis on the stored layers."""
    _output_result(run_report(spark, _build_layout(args), args.name, args.cutoff), args)


def audit(spark: SparkSession, args: Namespace) -> None:
    """Show the row counts of the numbered runs, newest first."""
    _output_result(
        records.read_audit(spark, _build_layout(args)).orderBy(
            F.desc("run_no"), "layer"
        ),
        args,
    )


def history(spark: SparkSession, args: Namespace) -> None:
    """Show the version history of the daily summaries, or a snapshot of gold as of a given run."""
    history_df = records.read_history(spark, _build_layout(args))
    _output_result(
        history_df if args.as_of is None else summary_as_of(history_df, args.as_of),
        args,
    )


def stream(spark: SparkSession, args: Namespace) -> None:
    """Run a streaming job. Its tables are separate from the batch job's tables."""
    options = StreamOptions(args.checkpoint, args.interval)
    _start_stream(
        spark, _prepare_writable_layout(spark, args), args.job, args.input, options
    ).awaitTermination()


def _start_stream(
    spark: SparkSession, layout: Layout, job: str, source: str, options: StreamOptions
) -> StreamingQuery:
    if job == "exports":
        return start_export_ingest(spark, source, IngestTables.of(layout), options)
    if job == "deliveries":
        batches_df = parquet_stream(spark, source, BATCH_SCHEMA)
        return start_delivery_refresh(
            batches_df, layout.table("delivery_gold", [DAY]), options
        )
    feed_df = parquet_stream(spark, source, MESSAGE_SCHEMA)
    if job == "messages":
        return start_message_landing(feed_df, message_table(layout), options)
    if job == "lanes":
        return start_lane_routing(feed_df, arrival_status_tables(layout), options)
    if job == "rides":
        return start_ride_upsert(feed_df, FeedTables.of(layout), options)
    if job == "demand":
        return start_place_demand(feed_df, count_table(layout, "place_demand"), options)
    return start_quality_monitor(feed_df, count_table(layout, "feed_quality"), options)


def _build_layout(args: Namespace) -> Layout:
    return Layout(
        args.database,
        args.root,
        dict(args.table),
        dict(args.location),
        args.compact_gold,
    )


def _prepare_writable_layout(spark: SparkSession, args: Namespace) -> Layout:
    layout = _build_layout(args)
    layout.create_database(spark)
    return layout


def _get_summary_transform(args: Namespace) -> Transform:
    return partial(SUMMARIES[args.summary], count_type=args.count_type)


def _read_complete_delivery(spark: SparkSession, location: str) -> DataFrame:
    """Read and clean CSV exports. Fail if any file is rejected, since its rides would appear to be deleted."""
    delivery = read_exports(spark, location)
    if delivery.refused_files or not delivery.accepted_files:
        raise ValidationError(
            f"{delivery.accepted_files} file(s) accepted and {delivery.describe_refusals()}"
        )
    return clean_rides(delivery.rows)


def _output_result(df: DataFrame, args: Namespace) -> None:
    if args.output:
        write_parquet(df, args.output, mode="error")
    else:
        df.show(args.rows, truncate=120)
