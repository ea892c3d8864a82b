"""Tests that tasks that buffer rows in memory have a bounded input size, regardless of core count."""

import json
from collections.abc import Callable, Iterator
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridelog.operators.cleaning import with_ride_kind
from ridelog.operators.duplicates import count_copies
from ridelog.plans.withdrawal import deliver_days, withdraw
from ridelog.schema import DAY, RIDE_COLUMNS
from ridelog.session import settings
from ridelog.sinks.tables import write_table
from ridelog.sources.tables import read_table
from tests.compare import to_multiset

ROW_COUNT = 24_000
SINGLE_CORE_SETTINGS = {
    "spark.sql.files.minPartitionNum": "1",
    "spark.sql.shuffle.partitions": "1",
}


@pytest.fixture(scope="module")
def large_file(spark, tmp_path_factory) -> str:
    """Write one 24 MB Parquet file with small row groups and 1 KB of synthetic text per row."""
    output_dir = str(tmp_path_factory.mktemp("large") / "rows")
    note = F.concat(
        *[F.sha2(F.concat_ws("-", "id", F.lit(part)), 512) for part in range(8)]
    )
    df = spark.range(0, ROW_COUNT, numPartitions=1).withColumn("note", note)
    df.write.option("parquet.block.size", 512 * 1024).parquet(
        output_dir, compression="none"
    )
    return output_dir


@pytest.fixture
def rows(spark, large_file) -> Iterator[DataFrame]:
    """Read the large file with session settings that, unless overridden, assign all of it to a single task."""
    with settings(spark, SINGLE_CORE_SETTINGS):
        yield spark.read.parquet(large_file)


def with_reader_task_id(df: DataFrame) -> DataFrame:
    """Add ``reader``, the partition ID of the task that reads the row."""
    return df.withColumn("reader", F.spark_partition_id())


def add_constant_ride_columns(df: DataFrame) -> DataFrame:
    """Add ride columns with constant placeholder values."""
    return df.withColumns(
        dict.fromkeys(RIDE_COLUMNS, F.lit("1")) | {DAY: F.lit("2024-05-06")}
    )


def get_max_group_size(df: DataFrame, column: str) -> int:
    """Return the row count of the largest group when grouping by ``column``."""
    return df.groupBy(column).count().agg(F.max("count")).first()[0]


def collect_task_metrics(
    spark: SparkSession, log_dir: Path, action: Callable[[], object]
) -> list[dict]:
    """Run ``action`` with event logging to ``log_dir`` and return per-task metrics."""
    sc, jvm = spark.sparkContext._jsc.sc(), spark._jvm
    log_conf = (
        sc.getConf()
        .set("spark.eventLog.compress", "false")
        .set("spark.eventLog.rolling.enabled", "false")
    )
    listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
        "events", jvm.scala.Option.empty(), jvm.java.net.URI(log_dir.as_uri()), log_conf
    )
    listener.start()
    sc.addSparkListener(listener)
    try:
        action()
        sc.listenerBus().waitUntilEmpty()
    finally:
        sc.removeSparkListener(listener)
        listener.stop()
    events = map(json.loads, (log_dir / "events").read_bytes().splitlines())
    return [event["Task Metrics"] for event in events if "Task Metrics" in event]


def measure_peak_task_memory(
    spark: SparkSession, log_dir: Path, action: Callable[[], object]
) -> int:
    """Run ``action`` with event logging to ``log_dir`` and return peak per-task on-heap execution memory in bytes."""
    return max(
        task["Peak On Heap Execution Memory"]
        for task in collect_task_metrics(spark, log_dir, action)
    )


def test_count_copies_bounds_task_size_before_and_after_shuffle(rows):
    counts_df = count_copies(with_reader_task_id(rows))
    assert get_max_group_size(counts_df, "reader") < ROW_COUNT / 4
    assert get_max_group_size(counts_df, "_metadata.file_name") < ROW_COUNT / 4


def test_count_copies_sums_across_splits_and_preserves_session_conf(spark, rows):
    conf_before = spark.conf.getAll
    kinds_df = rows.select(
        F.when(F.col("id") % 3 == 0, "")
        .when(F.col("id") == 1, "one")
        .alias("ride.kind")
    )
    assert to_multiset(count_copies(kinds_df)) == to_multiset(
        [("", 8000), ("one", 1), (None, 15_999)]
    )
    assert spark.conf.getAll == conf_before


def test_delivery_is_read_in_small_splits(spark, layout, rows):
    assert (
        deliver_days(
            with_reader_task_id(add_constant_ride_columns(rows.drop("note"))), layout, 1
        )
        == ROW_COUNT
    )
    assert (
        get_max_group_size(read_table(spark, layout.silver), "reader") < ROW_COUNT / 4
    )


def test_hot_partition_backup_and_restore_bound_row_group_size(spark, layout):
    write_table(
        add_constant_ride_columns(spark.range(0, 300_000, numPartitions=1)),
        layout.silver,
    )
    deliver_days(add_constant_ride_columns(spark.range(1)), layout, 1)
    assert withdraw(spark, layout, 1) == 1
    for table in (layout.replaced_rides, layout.silver):
        footers = [
            pq.read_metadata(file) for file in read_table(spark, table).inputFiles()
        ]
        sizes = [
            footer.row_group(index).num_rows
            for footer in footers
            for index in range(footer.num_row_groups)
        ]
        assert sum(sizes) == 300_000 and max(sizes) <= 250_000


@pytest.mark.parametrize(
    ("own_size", "most_rows"), [("1g", ROW_COUNT / 4), ("1m", ROW_COUNT / 12)]
)
def test_composite_key_write_uses_session_split_size_only_if_smaller(
    spark, layout, rows, own_size, most_rows
):
    table = layout.table("rides_by_kind", [DAY, "ride_kind"])
    category = F.when(F.col("id") % 2 == 0, "negocio").otherwise("pessoal")
    rides_df = with_ride_kind(
        add_constant_ride_columns(rows.drop("note")).withColumn("categoria", category)
    )
    with settings(spark, {"spark.sql.files.maxPartitionBytes": own_size}):
        write_table(with_reader_task_id(rides_df), table)
        assert spark.conf.get("spark.sql.files.maxPartitionBytes") == own_size
    stored_df = read_table(spark, table)
    assert to_multiset(stored_df.groupBy("ride_kind").count()) == to_multiset(
        [("negocio", ROW_COUNT // 2), ("pessoal", ROW_COUNT // 2)]
    )
    assert get_max_group_size(stored_df, "reader") < most_rows


def test_task_memory_is_bounded_for_large_row_group(spark, layout, tmp_path):
    table = layout.table("rides_by_kind", [DAY, "ride_kind"])
    input_dir = str(tmp_path / "rides")
    category = F.when(F.col("id") % 100 == 0, "pessoal").otherwise("negocio")
    add_constant_ride_columns(spark.range(0, 10**6, numPartitions=1)).withColumn(
        "categoria", category
    ).write.parquet(input_dir)
    rides_df = with_ride_kind(spark.read.parquet(input_dir))
    assert [
        pq.read_metadata(file).num_row_groups for file in rides_df.inputFiles()
    ] == [1]
    assert (
        measure_peak_task_memory(spark, tmp_path, lambda: write_table(rides_df, table))
        < 100 * 1024**2
    )
    stored_df = read_table(spark, table)
    assert to_multiset(stored_df.groupBy("ride_kind").count()) == to_multiset(
        [("negocio", 990_000), ("pessoal", 10_000)]
    )


@pytest.mark.parametrize(
    ("own_size", "most_rows"), [("1g", 4 * ROW_COUNT), ("8m", ROW_COUNT / 2)]
)
def test_write_uses_session_advisory_partition_size_only_if_small(
    spark, layout, rows, own_size, most_rows
):
    doubled_df = add_constant_ride_columns(rows.union(rows))
    with settings(spark, {"spark.sql.adaptive.advisoryPartitionSizeInBytes": own_size}):
        conf_before = spark.conf.getAll
        assert (
            write_table(doubled_df.union(doubled_df).union(doubled_df), layout.silver)
            == 6 * ROW_COUNT
        )
        assert spark.conf.getAll == conf_before
    assert (
        get_max_group_size(read_table(spark, layout.silver), "_metadata.file_name")
        < most_rows
    )


def test_task_writes_one_file_per_partition_when_partitions_exceed_open_file_limit(
    spark, layout
):
    table = layout.table("numbers", ["key"])
    write_table(
        spark.range(0, 600, numPartitions=1).withColumn("key", F.col("id") % 30),
        table,
        rebalance=False,
    )
    stored_df = read_table(spark, table)
    assert to_multiset(stored_df) == to_multiset([(i, i % 30) for i in range(600)])
    assert len(stored_df.inputFiles()) == 30
