"""Tests for the batch job and the tables it registers in the catalog."""

import json

import pytest
from pyspark.errors import AnalysisException

from ridelog.errors import StageError, UnknownStageError, ValidationError
from ridelog.operators.exploration import preview_layers
from ridelog.plans.job import ExtraLayer, JobOptions, run_job, run_stage
from ridelog.plans.layout import read_gold, create_scratch_layout
from ridelog.sinks.catalog import drop_table
from ridelog.sources.catalog import (
    describe_table,
    list_columns,
    list_databases,
    list_tables,
)
from ridelog.sources.tables import read_table
from tests.compare import to_multiset, counts_and_means
from tests.samples import (
    EXPECTED_AFTER_FIRST,
    EXPECTED_AFTER_SECOND,
    CSV_FILES,
    FIRST_DELIVERY,
    SECOND_DELIVERY,
    make_bronze_df,
    write_csv_file,
)


def list_layer_files(spark, layout) -> list:
    return [
        sorted(read_table(spark, table).inputFiles())
        for table in layout.layers.values()
    ]


@pytest.fixture(scope="module")
def loaded(spark):
    """Return a layout populated by one job run. It is shared, so tests must not modify it."""
    layout = create_scratch_layout(spark)
    reports = run_job(spark, layout, make_bronze_df(spark, FIRST_DELIVERY))
    assert [(report.rows_written, report.table_rows) for report in reports] == [
        (4, 4),
        (3, 3),
        (2, 2),
    ]
    return layout


def test_partial_run_resumes_from_files_without_catalog_entries(spark, layout):
    run_job(spark, layout, make_bronze_df(spark, FIRST_DELIVERY))
    run_job(spark, layout, make_bronze_df(spark, SECOND_DELIVERY), last="SILVER")
    assert counts_and_means(read_gold(spark, layout)) == EXPECTED_AFTER_FIRST

    for table in layout.layers.values():
        drop_table(spark, table.name)
    run_stage(spark, layout, "Gold", options=JobOptions(delivered_days_only=True))
    assert counts_and_means(read_gold(spark, layout)) == EXPECTED_AFTER_SECOND

    reports = run_job(spark, layout, make_bronze_df(spark, SECOND_DELIVERY))
    assert [(report.rows_written, report.table_rows) for report in reports] == [
        (2, 2),
        (2, 3),
        (3, 3),
    ]
    assert counts_and_means(read_gold(spark, layout)) == EXPECTED_AFTER_SECOND


def test_invalid_input_fails_in_bronze_and_leaves_layers_unchanged(
    spark, layout, tmp_path
):
    run_job(spark, layout, make_bronze_df(spark, FIRST_DELIVERY))
    files_before = list_layer_files(spark, layout)
    cases = [
        (str(tmp_path / "absent"), AnalysisException, "PATH_NOT_FOUND"),
        (
            make_bronze_df(spark, SECOND_DELIVERY).drop("proposito"),
            ValidationError,
            "proposito",
        ),
        (
            write_csv_file(tmp_path / "misspelt.csv", CSV_FILES[4]),
            ValidationError,
            "misspelt.csv lacks distancia",
        ),
        (None, ValidationError, "no input"),
    ]
    for source, cause_type, error_pattern in cases:
        with pytest.raises(StageError, match=error_pattern) as exc_info:
            run_job(spark, layout, source)
        assert exc_info.value.stage == "bronze" and isinstance(
            exc_info.value.__cause__, cause_type
        )
    with pytest.raises(UnknownStageError, match="platinum"):
        run_job(spark, layout, make_bronze_df(spark, SECOND_DELIVERY), last="platinum")
    assert list_layer_files(spark, layout) == files_before


def test_all_rejected_files_are_recorded_when_run_fails(spark, layout, tmp_path):
    for i in range(12):
        write_csv_file(tmp_path / f"{i}.csv", CSV_FILES[4])
    with pytest.raises(StageError, match="12 file"):
        run_job(spark, layout, str(tmp_path))
    assert read_table(spark, layout.refused_files).count() == 12


def test_stage_failure_skips_downstream_stages(spark, layout):
    failing_options = JobOptions(transforms=[lambda df: df.select("no_such_column")])
    with pytest.raises(StageError, match="silver stage failed"):
        run_job(
            spark,
            layout,
            make_bronze_df(spark, FIRST_DELIVERY),
            options=failing_options,
        )
    assert not spark.catalog.tableExists(layout.gold.name)


def test_catalog_reports_layer_metadata(spark, loaded):
    spark.range(1).createOrReplaceTempView("not_a_table")
    assert (loaded.database,) in list_databases(spark).collect()
    assert to_multiset(
        list_tables(spark, loaded.database).drop("database_name", "table_location")
    ) == to_multiset(
        [
            ("bronze", True, None, 0),
            ("silver", True, "dt_refe", 2),
            ("gold", True, "dt_refe", 2),
        ]
    )
    columns = list_columns(
        spark, {layer: table.name for layer, table in loaded.layers.items()}
    ).collect()
    assert (
        len(columns) == 24
        and ("gold", "vl_avg_dist", "decimal(17,2)", False) in columns
    )
    partition_columns = {row[:3] for row in columns if row.is_partition}
    assert partition_columns == {
        ("silver", "dt_refe", "string"),
        ("gold", "dt_refe", "string"),
    }
    details = {
        row.col_name: row.data_type
        for row in describe_table(spark, loaded.gold.name).collect()
    }
    assert details["Location"].endswith(loaded.gold.location)


def test_preview_assigns_row_numbers_per_layer(spark, loaded):
    preview_rows = preview_layers(
        {name: read_table(spark, table) for name, table in loaded.layers.items()}, 3
    ).collect()
    expected_counts = {"bronze": 3, "silver": 3, "gold": 2}
    assert to_multiset(row[:2] for row in preview_rows) == to_multiset(
        (layer, i + 1) for layer, count in expected_counts.items() for i in range(count)
    )
    assert {
        json.loads(row.row_json)["dt_refe"]
        for row in preview_rows
        if row.layer == "gold"
    } == set(EXPECTED_AFTER_FIRST)


def test_extra_layers_run_after_gold_and_by_name(spark, layout):
    busy_days_layer = ExtraLayer(
        "busy_days",
        "GOLD",
        lambda df: df.filter("qt_corr > 1"),
        partition_by=["dt_refe"],
    )
    busy_count_layer = ExtraLayer(
        "busy_count", "busy_days", lambda df: df.groupBy().count()
    )
    options = JobOptions(extra_layers=[busy_days_layer, busy_count_layer])
    reports = run_job(
        spark, layout, make_bronze_df(spark, FIRST_DELIVERY), options=options
    )
    assert reports[3:] == [("busy_days", 1, 1), ("busy_count", 1, 1)]
    assert run_stage(spark, layout, "Busy_Count", options=options) == (
        "busy_count",
        1,
        1,
    )
    with pytest.raises(UnknownStageError, match="busy_days"):
        run_job(spark, layout, options=JobOptions(extra_layers=[busy_count_layer]))
    with pytest.raises(ValidationError, match="two stages"):
        run_job(
            spark,
            layout,
            options=JobOptions(extra_layers=[busy_days_layer, busy_days_layer]),
        )


def test_batch_without_valid_rides_changes_only_bronze(spark, layout):
    incomplete_df = make_bronze_df(spark, FIRST_DELIVERY[-1:])
    assert run_job(spark, layout, incomplete_df) == [
        ("bronze", 1, 1),
        ("silver", 0, 0),
        ("gold", 0, 0),
    ]
    run_job(spark, layout, make_bronze_df(spark, FIRST_DELIVERY))
    reports = run_job(
        spark, layout, incomplete_df, options=JobOptions(delivered_days_only=True)
    )
    assert reports == [("bronze", 1, 1), ("silver", 0, 3), ("gold", 0, 2)]
