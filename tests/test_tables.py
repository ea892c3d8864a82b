"""Tests for writing, updating, compacting and re-registering tables."""

from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from ridelog import filesystem
from ridelog.errors import TableExistsError, ValidationError
from ridelog.sinks.catalog import create_table_as, drop_table
from ridelog.sinks.changes import append_missing, replace_where, upsert_summary
from ridelog.sinks.compaction import compact
from ridelog.sinks.tables import replace_partitions, write_table
from ridelog.sources.literals import create_literal_df
from ridelog.sources.tables import (
    open_table,
    read_location,
    read_partitions,
    read_table,
)
from tests.compare import to_multiset

EDGE_CASE_KEYS = ["o'x", "a/b=c%", "${x}\\", " padded ", "2024-01-01", None]


@pytest.fixture
def frame(spark):
    """Return a DataFrame factory whose schema defaults to ``(n, day)``."""
    return lambda *rows, schema="n int, day string": create_literal_df(
        spark, rows, schema
    )


@pytest.fixture
def table(layout):
    return layout.table("by_day", ["day"])


def list_matching_files(spark, table, condition="true") -> set[str]:
    return {
        row[0]
        for row in read_table(spark, table)
        .filter(condition)
        .select("_metadata.file_path")
        .collect()
    }


def test_overwrite_replaces_only_incoming_partitions(spark, frame, table):
    assert write_table(frame((1, "a"), (2, "b"), (3, "b")), table) == 3
    files_before = list_matching_files(spark, table, "day = 'a'")
    assert write_table(frame((4, "b"), (5, "c")), table) == 2
    assert write_table(frame(), table) == 0
    assert to_multiset(read_table(spark, table)) == to_multiset(
        [(1, "a"), (4, "b"), (5, "c")]
    )
    assert list_matching_files(spark, table, "day = 'a'") == files_before
    assert (
        spark.conf.get("spark.sql.sources.partitionOverwriteMode").lower() == "static"
    )


def test_overwrite_preserves_other_partitions_of_externally_registered_table(
    spark, frame, table
):
    frame((1, "a"), (2, "b")).write.partitionBy("day").saveAsTable(
        table.name, path=table.location
    )
    write_table(frame((3, "b")), table)
    assert to_multiset(read_table(spark, table)) == to_multiset([(1, "a"), (3, "b")])


def test_replacing_partitions_with_empty_input_removes_directories_and_metadata(
    spark, frame, table
):
    days = [*EDGE_CASE_KEYS, *map(str, range(30))]
    write_table(frame((-1, "kept"), *enumerate(days)), table)
    files_before = list_matching_files(spark, table, "day = 'kept'")
    replace_partitions(frame(), table, {(day,) for day in days})
    assert (
        to_multiset(read_table(spark, table))
        == to_multiset(read_location(spark, table))
        == to_multiset([(-1, "kept")])
    )
    assert list_matching_files(spark, table) == files_before
    assert to_multiset(spark.sql(f"SHOW PARTITIONS {table.name}")) == to_multiset(
        [("day=kept",)]
    )
    assert {
        path.split("/")[-1]
        for path in filesystem.glob_paths(spark, table.location, "*")
    } <= {"day=kept", "_SUCCESS"}


def test_read_and_overwrite_match_composite_partition_keys_exactly(
    spark, frame, layout
):
    table = layout.table("pairs", ["day", "kind"])
    schema = "n int, day string, kind int"
    write_table(
        frame((1, "a", 1), (2, "a", None), (3, "b", 1), (4, "b", None), schema=schema),
        table,
    )
    write_table(frame((5, "a", 1), (6, "b", None), schema=schema), table)
    assert to_multiset(
        read_partitions(spark, table, [("a", None), ("b", 1)])
    ) == to_multiset([(2, "a", None), (3, "b", 1)])
    assert read_partitions(spark, table, []).isEmpty()


def test_schema_evolution_matches_by_name_and_preserves_columns(spark, frame, table):
    write_table(frame((1, "a")), table)
    write_table(frame(("b", "x"), schema="DAY string, `new. col` string"), table)
    write_table(frame(("c",), schema="day string"), table)
    expected = to_multiset([(1, None, "a"), (None, "x", "b"), (None, None, "c")])
    assert to_multiset(read_table(spark, table)) == expected
    assert to_multiset(read_location(spark, table)) == expected


def test_ignore_and_error_modes_write_only_new_tables(spark, frame, table):
    assert write_table(frame((1, "a")), table, "error") == 1
    assert write_table(frame((2, "b")), table, "ignore") == 0
    with pytest.raises(TableExistsError):
        write_table(frame((2, "b")), table, "errorifexists")
    with pytest.raises(ValueError, match="unknown write mode"):
        write_table(frame((2, "b")), table, "upsert")
    assert to_multiset(read_table(spark, table)) == to_multiset([(1, "a")])


def test_dropped_table_is_readable_by_path_and_reregistered_on_write(
    spark, frame, table, caplog
):
    write_table(frame((1, "2024-01-01"), (2, "2024-01-02")), table)
    drop_table(spark, table.name)

    result = open_table(spark, table)
    assert result.served_by == "path" and "not in the catalog" in caplog.text
    assert result.rows.dtypes == [("n", "int"), ("day", "string")]

    write_table(frame((3, "2024-01-02")), table)
    assert to_multiset(spark.table(table.name)) == to_multiset(
        [(1, "2024-01-01"), (3, "2024-01-02")]
    )


def test_write_rejects_mismatched_partitioning(spark, frame, table):
    write_table(frame((1, "a")), table)
    with pytest.raises(ValidationError, match="partition columns"):
        write_table(frame((2, "b")).drop("day"), table)
    with pytest.raises(ValidationError, match="partitioned by"):
        write_table(frame((2, "b")), replace(table, partition_by=()))
    drop_table(spark, table.name)
    with pytest.raises(ValidationError, match="partitioned by"):
        write_table(frame((2, "b")), replace(table, partition_by=()))
    assert to_multiset(read_table(spark, table)) == to_multiset([(1, "a")])


@pytest.mark.parametrize("partition_by", [(), ("day",)])
def test_replace_where(spark, frame, layout, partition_by):
    table = layout.table("replaced", partition_by)
    write_table(
        frame((1, "a"), (None, "a"), (9, "b"), *[(2, key) for key in EDGE_CASE_KEYS]),
        table,
    )
    expected = to_multiset([(None, "a"), (9, "b"), (3, "b"), (4, "c")])
    for _ in range(2):
        replace_where(frame((3, "b"), (4, "c")), table, "n < 5")
        assert to_multiset(read_table(spark, table)) == expected
    for invalid_value in (7, None):
        with pytest.raises(ValidationError, match="do not meet"):
            replace_where(frame((1, "a"), (invalid_value, "a")), table, F.col("n") < 5)
    assert to_multiset(read_location(spark, table)) == expected
    if partition_by:
        assert spark.sql(f"SHOW PARTITIONS {table.name}").count() == 3


def test_replace_where_with_empty_string_key_preserves_null_partition_rows(
    spark, frame, table
):
    write_table(frame((9, None), (1, "a")), table)
    replace_where(frame((2, "")), table, "n < 5")
    assert to_multiset(read_table(spark, table)) == to_multiset([(9, None), (2, None)])


@pytest.mark.parametrize("partition_by", [(), ("day",)])
def test_upsert_summary(spark, frame, layout, partition_by):
    table = layout.table("summary", partition_by)
    upsert_summary(frame((1, "a"), (2, "b")), table, ["day"])
    assert upsert_summary(frame((0, "b"), (3, "c")), table, ["day"]) == 2
    assert to_multiset(read_table(spark, table)) == to_multiset(
        [(1, "a"), (0, "b"), (3, "c")]
    )


def test_append_missing_skips_existing_keys(spark, frame, table):
    assert append_missing(frame((1, "a")), table, "n") == 1
    assert append_missing(frame((1, "b"), (2, "b")), table, "n") == 1
    assert to_multiset(read_table(spark, table)) == to_multiset([(1, "a"), (2, "b")])


def test_compaction_rewrites_only_fragmented_partitions(spark, frame, table):
    appended_rows = [(1, "small"), (1, None), *[(1, "large")] * 20]
    write_table(frame((1, "tidy"), *appended_rows), table)
    for _ in range(2):
        write_table(frame(*appended_rows), table, "append")
    files_before = list_matching_files(spark, table, "day = 'tidy'")

    report = {
        row.day: row[1:] for row in compact(spark, table, rows_per_file=30).collect()
    }

    assert report.pop("large") in [(60, 3, 1), (60, 3, 2)]
    assert report == {"tidy": (1, 1, 1), "small": (3, 3, 1), None: (3, 3, 1)}
    assert list_matching_files(spark, table, "day = 'tidy'") == files_before
    assert to_multiset(read_table(spark, table)) == to_multiset(
        [(1, "tidy"), *appended_rows * 3]
    )


def test_create_table_as_and_drop(spark, layout):
    name = f"{layout.database}.snapshot"
    for value in (1, 2):
        create_table_as(spark, name, f"SELECT {value} AS n", layout.root)
    assert spark.table(name).collect() == [(1,)]
    drop_table(spark, name)
    assert not spark.catalog.tableExists(name)


def test_drop_table_rejects_managed_table(spark, layout):
    spark.sql(f"CREATE TABLE {layout.database}.managed (n int) USING parquet")
    with pytest.raises(ValidationError, match="not an external table"):
        drop_table(spark, f"{layout.database}.managed")
