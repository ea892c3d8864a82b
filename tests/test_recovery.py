"""Tests that tables and row counts stay correct after task failures, retries and interrupted writes."""

from contextlib import contextmanager

import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F

from ridelog import filesystem
from ridelog.scratch import materialize, materialize_as_parquet
from ridelog.sinks import tables
from ridelog.sinks.changes import replace_where, upsert_summary
from ridelog.sinks.compaction import compact
from ridelog.sinks.tables import append_exactly_once, write_table
from ridelog.sources.tables import read_location, read_table
from tests.compare import to_multiset

ROW_COUNT = 60_000


def numbers(spark, failing_attempts: int = 0):
    """Build a three-day DataFrame whose two tasks each fail partway through their first ``failing_attempts`` attempts."""

    def inject_task_failure(batches):
        for batch_index, batch in enumerate(batches):
            if (
                batch_index == 2
                and TaskContext.get().attemptNumber() < failing_attempts
            ):
                raise RuntimeError("task lost")
            yield batch

    df = spark.range(0, ROW_COUNT, numPartitions=2).withColumn(
        "day", (F.col("id") % 3).cast("string")
    )
    return df.mapInArrow(inject_task_failure, df.schema)


@pytest.mark.parametrize("rebalance", [True, False])
def test_retried_write_stores_and_counts_each_row_once(spark, layout, rebalance):
    table = layout.table("retried", ["day"])
    assert (
        write_table(numbers(spark, failing_attempts=1), table, rebalance=rebalance)
        == ROW_COUNT
    )
    assert read_location(spark, table).agg(
        F.count("*"), F.count_distinct("id")
    ).first() == (ROW_COUNT, ROW_COUNT)


@pytest.mark.parametrize("store", [materialize, materialize_as_parquet])
def test_materialize_does_not_double_count_retried_tasks(spark, store):
    materialized = store(numbers(spark, failing_attempts=1))
    assert materialized.count == materialized.rows.count() == ROW_COUNT


@pytest.mark.parametrize("partition_by", [(), ("day",)])
def test_failed_overwrite_preserves_existing_rows(spark, layout, partition_by):
    table = layout.table("kept", partition_by)
    write_table(spark.range(2).withColumn("day", F.lit("1")), table)
    with pytest.raises(Exception, match="task lost"):
        write_table(numbers(spark, failing_attempts=99), table, rebalance=False)
    assert (
        to_multiset(read_table(spark, table))
        == to_multiset(read_location(spark, table))
        == to_multiset([(0, "1"), (1, "1")])
    )


def test_append_does_not_commit_temp_files_from_interrupted_write(spark, layout):
    table = layout.table("appended")
    write_table(spark.range(1), table)
    spark.range(100, 101).write.parquet(
        f"{table.location}/_temporary/0/task_202401010000_0001_m_000000"
    )
    write_table(spark.range(1, 2), table, "append")
    assert to_multiset(read_table(spark, table)) == to_multiset([(0,), (1,)])


@contextmanager
def killed_in(module, name: str, last_act):
    """Patch function ``name`` in ``module`` to call ``last_act`` and crash; expect ``InterruptedError`` from the block."""

    def simulate_crash(*args, **_kwargs):
        last_act(*args)
        raise InterruptedError

    with pytest.MonkeyPatch.context() as monkeypatch, pytest.raises(InterruptedError):
        monkeypatch.setattr(module, name, simulate_crash)
        yield


def make_two_day_df(spark, start: int, stop: int):
    return spark.range(start, stop, numPartitions=2).withColumn(
        "day", (F.col("id") % 2).cast("string")
    )


@pytest.mark.parametrize("change", ["replace", "compact"])
def test_rewrite_recovers_from_crash_between_delete_and_rename(spark, layout, change):
    table = layout.table("rewritten", ["day"])
    for start in (0, 4):
        write_table(make_two_day_df(spark, start, start + 4), table, "append")

    def rewrite() -> None:
        if change == "replace":
            replace_where(make_two_day_df(spark, 0, 2), table, "id < 2")
        else:
            compact(spark, table)

    with killed_in(
        tables, "_insert", lambda *_: tables._purge_partitions(spark, table, [("0",)])
    ):
        rewrite()
    assert read_table(spark, table).count() == 4
    rewrite()
    assert (
        to_multiset(read_table(spark, table))
        == to_multiset(read_location(spark, table))
        == to_multiset(make_two_day_df(spark, 0, 8))
    )


def test_unpartitioned_table_recovers_from_crash_between_renames(spark, layout):
    table = layout.table("summary")
    write_table(make_two_day_df(spark, 0, 8), table)
    with killed_in(filesystem, "move", filesystem.move):
        replace_where(make_two_day_df(spark, 0, 2), table, "id < 2")
    upsert_summary(make_two_day_df(spark, 8, 9), table, ["id"])
    assert (
        to_multiset(read_table(spark, table))
        == to_multiset(read_location(spark, table))
        == to_multiset(make_two_day_df(spark, 0, 9))
    )


def test_append_exactly_once_is_idempotent_across_retries(spark, layout):
    table = layout.table("loaded", ["day"])
    with killed_in(filesystem, "move", filesystem.move):
        append_exactly_once(make_two_day_df(spark, 0, 4), table, 1)
    for _ in range(2):
        append_exactly_once(make_two_day_df(spark, 0, 4), table, 1)
        append_exactly_once(make_two_day_df(spark, 4, 6), table, 10)
    assert to_multiset(read_table(spark, table)) == to_multiset(
        make_two_day_df(spark, 0, 6)
    )
