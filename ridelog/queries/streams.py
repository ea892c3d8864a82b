"""Queries that run a streaming job until all available input is processed and return its output table."""

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession

from ridelog.plans.layout import create_scratch_layout
from ridelog.queries import sql
from ridelog.queries.inputs import run_stream_to_completion
from ridelog.schema import BATCH_SCHEMA, DAY, MEASURES, MESSAGE_SCHEMA, RIDE_COLUMNS
from ridelog.sources.datasets import BATCHES, FEED, dataset_location
from ridelog.streaming.deliveries import start_delivery_refresh
from ridelog.streaming.messages import (
    arrival_status_tables,
    message_table,
    start_lane_routing,
    start_message_landing,
)
from ridelog.streaming.monitors import (
    DEMAND_KEYS,
    QUALITY_KEYS,
    count_table,
    read_counts,
    start_place_demand,
    start_quality_monitor,
)
from ridelog.streaming.rides import FeedTables, start_ride_upsert
from ridelog.streaming.runtime import refresh_and_read_table, parquet_stream

# A backfill runs few micro-batches and rewrites little data, so it favours fewer, wider time slices than a live job.
SLICE_HOURS = 4


def stream_deduplicate_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the feed and return the bronze table of deduplicated messages."""
    bronze = message_table(create_scratch_layout(spark))
    run_stream_to_completion(
        spark,
        partial(start_message_landing, _read_feed_stream(spark, data_dir), bronze),
    )
    return refresh_and_read_table(spark, bronze).select(*MESSAGE_SCHEMA.names)


STREAM_DEDUPLICATE_MESSAGES_SQL = f"SELECT * FROM {sql.MESSAGES}"


def stream_late_routing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route messages to one table per arrival status (``timely``, ``late`` or ``invalid``) and return their union."""
    tables = arrival_status_tables(create_scratch_layout(spark))
    run_stream_to_completion(
        spark, partial(start_lane_routing, _read_feed_stream(spark, data_dir), tables)
    )
    status_dfs = [refresh_and_read_table(spark, table) for table in tables.values()]
    return reduce(DataFrame.unionByName, status_dfs).select(
        "message_id", "lane", DAY, "delay_seconds"
    )


STREAM_LATE_ROUTING_SQL = f"""
WITH timed AS (
    SELECT message_id, {sql.parse_ride_time("data_inicio")} AS started_at,
        date_diff('second', started_at, date_trunc('second', sent_at)) AS delay_seconds
    FROM {sql.MESSAGES})
SELECT message_id,
    CASE WHEN started_at IS NULL THEN 'invalid' WHEN delay_seconds > 86400 THEN 'late' ELSE 'timely' END AS lane,
    strftime(started_at, '%Y-%m-%d') AS dt_refe, delay_seconds
FROM timed"""


def stream_ride_upsert(
    spark: SparkSession, data_dir: str, slice_hours: int = SLICE_HOURS
) -> DataFrame:
    """Upsert the feed into silver and return the latest version of each ride, unless that version is incomplete."""
    tables = FeedTables.of(create_scratch_layout(spark), slice_hours)
    run_stream_to_completion(
        spark,
        partial(
            start_ride_upsert,
            _read_feed_stream(spark, data_dir),
            tables,
            with_gold=False,
        ),
    )
    return refresh_and_read_table(spark, tables.silver).select(
        "ride_id", "message_id", "sent_at", *RIDE_COLUMNS, DAY
    )


STREAM_RIDE_UPSERT_SQL = f"SELECT ride_id, message_id, sent_at, {sql.RIDE_COLUMNS}, dt_refe FROM {sql.FEED_RIDES}"


def stream_gold_daily(
    spark: SparkSession, data_dir: str, slice_hours: int = SLICE_HOURS
) -> DataFrame:
    """Return the feed's gold table, which aggregates the latest version of each ride by day."""
    tables = FeedTables.of(create_scratch_layout(spark), slice_hours)
    run_stream_to_completion(
        spark, partial(start_ride_upsert, _read_feed_stream(spark, data_dir), tables)
    )
    return refresh_and_read_table(spark, tables.gold).select(DAY, *MEASURES)


STREAM_GOLD_DAILY_SQL = sql.summary(sql.FEED_RIDES)


def stream_day_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the deliveries into gold and return each day's summary from the latest delivery containing that day."""
    gold = create_scratch_layout(spark).gold
    batches = parquet_stream(spark, dataset_location(data_dir, BATCHES), BATCH_SCHEMA)
    run_stream_to_completion(spark, partial(start_delivery_refresh, batches, gold))
    return refresh_and_read_table(spark, gold).select(DAY, "batch_no", *MEASURES)


STREAM_DAY_REFRESH_SQL = sql.summary(
    sql.newest(sql.BATCH_RIDES, order="batch_no"), "dt_refe, batch_no"
)


def stream_place_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct rides per start place in one-hour windows that slide every 30 minutes."""
    table = count_table(create_scratch_layout(spark), "place_demand")
    run_stream_to_completion(
        spark, partial(start_place_demand, _read_feed_stream(spark, data_dir), table)
    )
    return read_counts(spark, table, DEMAND_KEYS)


STREAM_PLACE_DEMAND_SQL = f"""
WITH starts AS (
    SELECT ride_id, local_inicio, time_bucket(INTERVAL 30 MINUTE, {sql.parse_ride_time("data_inicio")}) AS half_hour
    FROM ride_feed WHERE ride_id IS NOT NULL AND local_inicio IS NOT NULL)
SELECT window_start, local_inicio, count(DISTINCT ride_id) AS rides
FROM (SELECT *, unnest([half_hour, half_hour - INTERVAL 30 MINUTE]) AS window_start FROM starts)
WHERE window_start IS NOT NULL GROUP BY ALL"""


def stream_quality_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count deliveries, distinct messages, and distinct incomplete or unparseable messages per ``sent_at`` hour."""
    table = count_table(create_scratch_layout(spark), "feed_quality")
    run_stream_to_completion(
        spark, partial(start_quality_monitor, _read_feed_stream(spark, data_dir), table)
    )
    return read_counts(spark, table, QUALITY_KEYS)


STREAM_QUALITY_MONITOR_SQL = f"""
SELECT date_trunc('hour', sent_at) AS sent_hour, count(*) AS deliveries, count(DISTINCT message_id) AS messages,
    count(DISTINCT message_id) FILTER (NOT {sql.HAS_REQUIRED_VALUES}) AS incomplete,
    count(DISTINCT message_id) FILTER (data_inicio IS NOT NULL AND {sql.parse_ride_time("data_inicio")} IS NULL) AS bad_start,
    count(DISTINCT message_id) FILTER (distancia IS NOT NULL AND {sql.distance()} IS NULL) AS bad_distance
FROM ride_feed GROUP BY sent_hour"""


def _read_feed_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return parquet_stream(spark, dataset_location(data_dir, FEED), MESSAGE_SCHEMA)
