"""Tests that table updates shuffle full rows only when necessary and lose no data."""

import json

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridelog import filesystem
from ridelog.plans.withdrawal import deliver_days, withdraw
from ridelog.schema import DAY, RIDE_COLUMNS
from ridelog.session import settings
from ridelog.sinks import compaction, tables
from ridelog.sinks.changes import upsert_versions
from ridelog.sinks.compaction import compact
from ridelog.sinks.staging import Staging
from ridelog.sinks.tables import write_table
from ridelog.sources.literals import create_literal_df
from ridelog.sources.tables import read_location, read_table
from tests.compare import to_multiset
from tests.test_recovery import killed_in
from tests.test_tables import EDGE_CASE_KEYS
from tests.test_task_sizes import get_max_group_size, collect_task_metrics


@pytest.fixture
def table(layout):
    return layout.table("by_day", ["day"])


def make_daily_rows(spark, days, rows_per_day: int) -> DataFrame:
    """Build ``rows_per_day`` rows of ``(n, day)`` for each day, with duplicates and nulls in ``n``."""
    numbers_df = spark.range(0, rows_per_day, numPartitions=1).select(
        F.nullif(F.col("id") % 100, F.lit(0)).alias("n")
    )
    return numbers_df.withColumn("day", F.explode(F.lit(days).cast("array<string>")))


def make_daily_rides(spark, days, rows_per_day: int) -> DataFrame:
    """Build synthetic silver rows from ``make_daily_rows``, with ``n`` in every ride column."""
    ride_columns = [F.col("n").cast("string").alias(name) for name in RIDE_COLUMNS]
    return make_daily_rows(spark, days, rows_per_day).select(
        *ride_columns, F.col("day").alias(DAY)
    )


def copies(df: DataFrame):
    """Return each distinct row with its occurrence count."""
    return to_multiset(df.groupBy(*df.columns).count())


def count_shuffled_rows(task_metrics: list[dict]) -> int:
    """Return the total number of shuffle records written across tasks."""
    return sum(
        metrics["Shuffle Write Metrics"]["Shuffle Records Written"]
        for metrics in task_metrics
    )


def test_compaction_uses_one_task_per_partition_without_shuffle(spark, table, tmp_path):
    days = [*EDGE_CASE_KEYS, "007"]
    batch_df = make_daily_rows(spark, days, 6000)
    for _ in range(2):
        write_table(batch_df, table, "append")
    task_metrics = collect_task_metrics(spark, tmp_path, lambda: compact(spark, table))
    assert count_shuffled_rows(task_metrics) < 100
    assert (
        max(metrics["Output Metrics"]["Records Written"] for metrics in task_metrics)
        == 12_000
    )
    assert len(read_table(spark, table).inputFiles()) == len(days)
    assert (
        copies(read_table(spark, table))
        == copies(read_location(spark, table))
        == copies(batch_df.union(batch_df))
    )


def test_compaction_splits_hot_partition_across_tasks_without_shuffle(
    spark, table, tmp_path
):
    write_table(
        make_daily_rows(spark, ["hot"], 48_000).repartition(24), table, rebalance=False
    )
    assert (
        count_shuffled_rows(
            collect_task_metrics(
                spark, tmp_path, lambda: compact(spark, table, rows_per_file=30_000)
            )
        )
        < 100
    )
    compacted_df = read_table(spark, table)
    assert (
        len(compacted_df.inputFiles()) == 2
        and get_max_group_size(compacted_df, "_metadata.file_name") <= 36_000
    )
    assert copies(compacted_df) == copies(make_daily_rows(spark, ["hot"], 48_000))


def test_compaction_splits_oversized_file_and_merges_small_files(spark, table):
    write_table(make_daily_rows(spark, ["hot"], 20_000), table)
    for _ in range(2):
        write_table(
            make_daily_rows(spark, ["hot", "tiny", "", None], 1), table, "append"
        )
    report_df = compact(spark, table, rows_per_file=12_000)
    assert to_multiset(report_df) == to_multiset(
        [("hot", 20_002, 3, 2), ("tiny", 2, 2, 1), (None, 4, 4, 1)]
    )


def test_compaction_spanning_multiple_rewrites_resumes_after_crash(
    spark, table, monkeypatch
):
    monkeypatch.setattr(compaction, "_SCANS_PER_REWRITE", 1)
    days = [str(day) for day in range(2 * spark.sparkContext.defaultParallelism + 1)]
    write_table(
        make_daily_rows(spark, days, 10_000).repartition(2), table, rebalance=False
    )
    with killed_in(tables, "_swap_in", lambda *_: None):
        compact(spark, table)
    assert {row.files_after for row in compact(spark, table).collect()} == {1}
    assert copies(read_table(spark, table)) == copies(
        make_daily_rows(spark, days, 10_000)
    )


def test_compaction_completes_pending_rewrite_with_file_numbers(spark, table):
    df = make_daily_rows(spark, ["a", None], 3)
    staging = Staging.new(spark, table, "rewrite")
    write_table(df.limit(0), table)
    assert compact(spark, table).isEmpty()
    staged_df = df.withColumn("_file_no", F.lit(0))
    staged_df.write.parquet(staging.rows)
    plan = {"schema": staged_df.schema.jsonValue(), "keys": [], "tasks": 3}
    filesystem.write_text(spark, f"{staging.folder}/plan.json", json.dumps(plan))
    staging.mark("pending")
    compact(spark, table)
    assert to_multiset(read_table(spark, table)) == to_multiset(df)


def test_overwritten_partitions_are_backed_up_and_restored_without_shuffle(
    spark, layout, tmp_path
):
    initial_df = make_daily_rides(spark, [*EDGE_CASE_KEYS, "untouched"], 5000)
    write_table(initial_df, layout.silver)

    def load_and_roll_back() -> None:
        deliver_days(make_daily_rides(spark, [*EDGE_CASE_KEYS, "new"], 1), layout, 1)
        assert withdraw(spark, layout, 1) == len(EDGE_CASE_KEYS) + 1

    assert (
        count_shuffled_rows(collect_task_metrics(spark, tmp_path, load_and_roll_back))
        < 1000
    )
    assert (
        copies(read_table(spark, layout.silver))
        == copies(read_location(spark, layout.silver))
        == copies(initial_df)
    )


@pytest.mark.parametrize(
    "days", [[], ["new"], ["", *map(str, range(100))]], ids=["none", "only new", "many"]
)
def test_rolls_back_batch_overwriting_zero_or_many_small_partitions(
    spark, layout, days
):
    initial_df = make_daily_rides(spark, [None, *map(str, range(100))], 2)
    write_table(initial_df, layout.silver)
    assert (
        deliver_days(make_daily_rides(spark, days, 1), layout, 1)
        == withdraw(spark, layout, 1)
        == len(days)
    )
    restored_df = read_table(spark, layout.silver)
    assert (
        to_multiset(restored_df) == to_multiset(initial_df)
        and len(restored_df.inputFiles()) == 101
    )


@pytest.mark.parametrize(
    ("stored_id", "key_joins"),
    [(None, 0), (-1, 1), (7, 2)],
    ids=["no key", "other", "outdated"],
)
def test_upsert_shuffles_full_rows_only_for_write(
    spark, table, tmp_path, stored_id, key_joins
):
    """Incoming keys are shuffled once to look up existing versions, and again to delete outdated ones."""
    write_table(
        create_literal_df(
            spark, [(stored_id, 1, "a")], "id long, version int, day string"
        ),
        table,
    )
    updates_df = spark.range(5000).withColumns({"version": F.lit(2), "day": F.lit("a")})

    def upsert() -> None:
        assert (
            upsert_versions(
                updates_df, updates_df.select("id", "version"), table, [("a",)]
            )
            == 5000
        )

    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert (
            count_shuffled_rows(collect_task_metrics(spark, tmp_path, upsert))
            < (1 + key_joins) * 5000 + 100
        )


def test_upsert_handles_null_and_duplicate_keys(spark, table):
    def make_df(rows) -> DataFrame:
        return create_literal_df(spark, rows, "id long, version int, day string")

    def upsert(rows, tombstones=()) -> int:
        versions_df = make_df([*rows, *tombstones]).drop("day")
        return upsert_versions(
            make_df(rows), versions_df, table, [("a",), ("b",), ("c",), ("d",), (None,)]
        )

    retained_rows = [
        (None, None, "a"),
        (None, 1, "a"),
        (1, 1, "a"),
        (2, 2, None),
        (2, 2, None),
        (3, 1, "c"),
        (4, 2, "b"),
    ]
    outdated_rows = [
        (4, 1, "a"),
        (5, 1, "a"),
        (5, 1, "a"),
        (6, None, None),
        (7, 1, "d"),
    ]
    skipped_rows = [(2, 2, ""), (3, None, "a"), (4, 2, "b")]
    new_rows = [(5, 2, "b"), (6, 2, None), (8, 1, "a")]
    write_table(make_df(retained_rows + outdated_rows), table)
    assert upsert([]) == 0
    assert [
        upsert(skipped_rows + new_rows, tombstones=[(7, 2, "d")]) for _ in range(2)
    ] == [3, 0]
    assert (
        to_multiset(read_table(spark, table))
        == to_multiset(read_location(spark, table))
        == to_multiset(retained_rows + new_rows)
    )
