"""Tests that streaming jobs match batch results on incremental, out-of-order input across restarts and a crash."""

from dataclasses import dataclass
from functools import partial, reduce
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from ridelog.queries import sql, streams
from ridelog.queries.exports import ARCHIVED_RECORDS_SQL
from ridelog.schema import BATCH_SCHEMA, DAY, MEASURES, MESSAGE_SCHEMA, RIDE_COLUMNS
from ridelog.sinks.compaction import compact
from ridelog.streaming import monitors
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
    read_counts,
    start_place_demand,
    start_quality_monitor,
)
from ridelog.streaming.rides import FeedTables, start_ride_upsert
from ridelog.streaming.runtime import (
    StreamOptions,
    refresh_and_read_table,
    parquet_stream,
)
from tests import samples
from tests.compare import assert_matches_sql, counts_and_means


@dataclass
class CrashRecoveryHarness:
    """Runs a job to completion on one input chunk, crashes it on a second, then restarts it from its checkpoint."""

    inbox: Path
    options: StreamOptions

    def run(self, start_query, write_chunk) -> None:
        write_chunk(0)
        start_query().awaitTermination()
        write_chunk(1)
        with pytest.MonkeyPatch.context() as patch, pytest.raises(
            StreamingQueryException, match="lost before commit"
        ):
            patch.setattr(
                DataStreamWriter,
                "foreachBatch",
                crash_after_writing(DataStreamWriter.foreachBatch),
            )
            start_query().awaitTermination()
        start_query().awaitTermination()

    def run_on_rows(self, start_query, chunks, fields) -> None:
        def write_chunk(index: int) -> None:
            samples.write_parquet_rows(
                self.inbox / f"{index}.parquet", chunks[index], fields
            )

        self.run(start_query, write_chunk)

    def run_on_feed(self, start_query) -> None:
        self.run_on_rows(
            start_query, [samples.FEED[:6], samples.FEED[6:]], samples.FEED_FIELDS
        )


def crash_after_writing(foreach_batch):
    """Wrap ``foreachBatch`` so each micro-batch fails after writing, forcing Spark to replay it on restart."""

    def patched_foreach_batch(writer, process_batch):
        def process_and_crash(batch_df, batch_id):
            process_batch(batch_df, batch_id)
            raise RuntimeError("lost before commit")

        return foreach_batch(writer, process_and_crash)

    return patched_foreach_batch


@pytest.fixture
def ordeal(tmp_path) -> CrashRecoveryHarness:
    (tmp_path / "inbox").mkdir()
    return CrashRecoveryHarness(
        tmp_path / "inbox", StreamOptions(str(tmp_path / "checkpoint"))
    )


@pytest.fixture
def feed(spark, ordeal) -> DataFrame:
    return parquet_stream(spark, str(ordeal.inbox), MESSAGE_SCHEMA)


def test_message_landing_deduplicates_messages(spark, layout, odd_data, ordeal, feed):
    table = message_table(layout)
    ordeal.run_on_feed(lambda: start_message_landing(feed, table, ordeal.options))
    landed_df = refresh_and_read_table(spark, table).select(*MESSAGE_SCHEMA.names)
    assert_matches_sql(landed_df, odd_data, streams.STREAM_DEDUPLICATE_MESSAGES_SQL)


def test_messages_are_routed_by_arrival_status(spark, layout, odd_data, ordeal, feed):
    tables = arrival_status_tables(layout)
    ordeal.run_on_feed(lambda: start_lane_routing(feed, tables, ordeal.options))
    routed_df = reduce(
        DataFrame.union,
        [
            refresh_and_read_table(spark, tables[status]).filter(f"lane = '{status}'")
            for status in tables
        ],
    )
    status_df = routed_df.select("message_id", "lane", DAY, "delay_seconds")
    assert_matches_sql(status_df, odd_data, streams.STREAM_LATE_ROUTING_SQL)
    assert_matches_sql(
        routed_df.select(*MESSAGE_SCHEMA.names),
        odd_data,
        streams.STREAM_DEDUPLICATE_MESSAGES_SQL,
    )


def test_ride_upsert_moves_ride_and_drops_empty_day_partition(
    spark, layout, odd_data, ordeal, feed
):
    tables = FeedTables.of(layout)
    ordeal.run_on_feed(lambda: start_ride_upsert(feed, tables, ordeal.options))
    silver_df = refresh_and_read_table(spark, tables.silver).select(
        "ride_id", "message_id", "sent_at", *RIDE_COLUMNS, DAY
    )
    assert_matches_sql(silver_df, odd_data, streams.STREAM_RIDE_UPSERT_SQL)
    assert_matches_sql(
        refresh_and_read_table(spark, tables.gold).select(DAY, *MEASURES),
        odd_data,
        streams.STREAM_GOLD_DAILY_SQL,
    )


def test_micro_batch_rewrites_only_partitions_with_updated_rides(
    spark, layout, ordeal, feed
):
    tables = FeedTables.of(layout)

    def upsert_and_list_files(*messages) -> set[str]:
        file = ordeal.inbox / f"{len(list(ordeal.inbox.iterdir()))}.parquet"
        samples.write_parquet_rows(file, messages, samples.FEED_FIELDS)
        start_ride_upsert(feed, tables, ordeal.options).awaitTermination()
        return {
            str(path.relative_to(layout.root))
            for path in Path(layout.root).rglob("part-*")
        }

    initial_messages = [
        samples.message(n, n, "2024-05-06 12:00:00", f"05-06-2024 0{n}:00", "10")
        for n in (7, 8, 9)
    ]
    files_before = upsert_and_list_files(*initial_messages)
    stale_message = samples.message(
        1, 8, "2024-05-06 11:00:00", "05-06-2024 07:30", "99"
    )
    assert upsert_and_list_files(*initial_messages, stale_message) == files_before

    correction = samples.message(2, 8, "2024-05-06 13:00:00", "05-06-2024 08:00", "2")
    files_after = upsert_and_list_files(
        correction,
        samples.message(3, 3, "2024-05-06 13:00:00", "05-06-2024 09:30", "2"),
    )
    rewritten_dirs = {
        file.rpartition("/")[0]
        for file in files_before - files_after
        if file.startswith("feed_silver")
    }
    assert rewritten_dirs == {"feed_silver/dt_refe=2024-05-06/start_hour=8"}
    assert counts_and_means(refresh_and_read_table(spark, tables.gold)) == {
        "2024-05-06": (4, 6)
    }


def test_incremental_counts_are_compacted_periodically(
    spark, layout, ordeal, monkeypatch
):
    monkeypatch.setattr(monitors, "FOLD_EVERY", 2)
    for index in range(6):
        messages = [
            samples.message(n, n, "2024-05-06 09:00:00", "05-06-2024 08:10")
            for n in (0, index)
        ]
        samples.write_parquet_rows(
            ordeal.inbox / f"{index}.parquet", messages, samples.FEED_FIELDS
        )
    table = count_table(layout, "counts")
    stream_df = parquet_stream(spark, str(ordeal.inbox), MESSAGE_SCHEMA, 1)
    start_place_demand(stream_df, table, ordeal.options).awaitTermination()
    assert [
        row.rides for row in read_counts(spark, table, monitors.DEMAND_KEYS).collect()
    ] == [6, 6]
    assert {
        row.batch_id: row.rides
        for row in refresh_and_read_table(spark, table).collect()
    } == {0: 4, 4: 1, 5: 1}


@pytest.mark.parametrize(
    ("start", "keys", "expected"),
    [
        (start_place_demand, monitors.DEMAND_KEYS, streams.STREAM_PLACE_DEMAND_SQL),
        (
            start_quality_monitor,
            monitors.QUALITY_KEYS,
            streams.STREAM_QUALITY_MONITOR_SQL,
        ),
    ],
    ids=["place_demand", "quality"],
)
def test_monitors_do_not_double_count(
    spark, layout, odd_data, ordeal, feed, start, keys, expected
):
    table = count_table(layout, "counts")
    ordeal.run_on_feed(lambda: start(feed, table, ordeal.options))
    assert_matches_sql(read_counts(spark, table, keys), odd_data, expected)


def test_refresh_keeps_latest_delivery_when_split_and_out_of_order(
    spark, layout, odd_data, ordeal
):
    batches_df = parquet_stream(spark, str(ordeal.inbox), BATCH_SCHEMA)
    chunks = [samples.BATCHES[-3:], samples.BATCHES[:-3]]
    start_query = partial(
        start_delivery_refresh, batches_df, layout.gold, ordeal.options
    )
    ordeal.run_on_rows(start_query, chunks, samples.BATCH_FIELDS)
    gold_df = refresh_and_read_table(spark, layout.gold).select(
        DAY, "batch_no", *MEASURES
    )
    assert_matches_sql(gold_df, odd_data, streams.STREAM_DAY_REFRESH_SQL)


def test_export_files_are_ingested_exactly_once(spark, layout, odd_data, ordeal):
    tables = IngestTables.of(layout)

    def write_chunk(index: int) -> None:
        for file_id, lines in list(samples.CSV_FILES.items())[index::2]:
            samples.write_csv_file(ordeal.inbox / f"{file_id}.csv", lines)

    ordeal.run(
        lambda: start_export_ingest(spark, str(ordeal.inbox), tables, ordeal.options),
        write_chunk,
    )
    assert_matches_sql(
        refresh_and_read_table(spark, tables.bronze).select(*RIDE_COLUMNS),
        odd_data,
        ARCHIVED_RECORDS_SQL,
    )
    silver_df = refresh_and_read_table(spark, tables.silver).select(*RIDE_COLUMNS, DAY)
    assert_matches_sql(
        silver_df, odd_data, "FROM " + sql.clean(f"({ARCHIVED_RECORDS_SQL})")
    )
    assert refresh_and_read_table(spark, tables.refused_files).count() == 4
    # Both loads contain rides for 2 January: one complete ride from each of the first three files.
    assert compact(spark, tables.silver).filter("dt_refe = '2024-01-02'").collect() == [
        ("2024-01-02", 3, 2, 1)
    ]
