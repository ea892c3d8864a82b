"""Tests that queries match their reference SQL, followed by tests for the storage and catalog queries."""

import importlib
import json
import pkgutil

import pytest

import ridelog.queries
from ridelog.queries import exploration, storage
from ridelog.queries.sql import DELIVERED_RIDES, EXPORT_RIDES
from ridelog.schema import GOLD_SCHEMA, RIDE_SCHEMA, SILVER_SCHEMA
from tests.compare import assert_matches_sql, to_multiset, fetch_sql_rows
from tests.samples import EXPORT

# Queries in these modules write no tables, so they are fast enough to run against every dataset.
READ_ONLY_MODULES = ("exports", "quality", "summaries", "usage")


def find_queries_with_sql(module_names) -> list:
    """Return a ``(query, sql)`` pytest param for each function ``name`` whose module defines ``NAME_SQL``."""
    modules = [
        importlib.import_module(f"ridelog.queries.{name}") for name in module_names
    ]
    return [
        pytest.param(
            getattr(module, attr_name.removesuffix("_SQL").lower()),
            sql,
            id=attr_name.lower(),
        )
        for module in modules
        for attr_name, sql in vars(module).items()
        if attr_name.endswith("_SQL")
    ]


ALL_QUERIES = find_queries_with_sql(
    module.name for module in pkgutil.iter_modules(ridelog.queries.__path__)
)
READ_ONLY_QUERIES = find_queries_with_sql(READ_ONLY_MODULES)


@pytest.mark.parametrize(("query", "sql"), ALL_QUERIES)
def test_matches_sql_on_edge_case_rows(spark, odd_data, query, sql):
    assert_matches_sql(query(spark, odd_data), odd_data, sql)


@pytest.mark.parametrize(("query", "sql"), READ_ONLY_QUERIES)
def test_matches_sql_on_generated_data(spark, generated_data, query, sql):
    data_dir = str(generated_data / "sf0.001")
    assert_matches_sql(query(spark, data_dir), data_dir, sql)


@pytest.mark.parametrize(("query", "sql"), READ_ONLY_QUERIES)
def test_matches_sql_on_empty_datasets(spark, empty_data, query, sql):
    assert_matches_sql(query(spark, empty_data), empty_data, sql)


def test_compaction_preserves_rides_and_leaves_one_file_per_day(spark, odd_data):
    report_rows = storage.silver_compaction(spark, odd_data).collect()
    expected_counts = fetch_sql_rows(
        odd_data,
        f"SELECT dt_refe, count(*), count(DISTINCT run_no) FROM {DELIVERED_RIDES} GROUP BY 1",
    )
    assert to_multiset(report_rows) == to_multiset((*row, 1) for row in expected_counts)


def test_preview_returns_five_rows_from_each_layer(spark, odd_data):
    preview_rows = exploration.layer_preview(spark, odd_data).collect()

    def parse_layer_rows(layer: str, columns: list[str]):
        return to_multiset(
            map(json.loads(row.row_json).get, columns)
            for row in preview_rows
            if row.layer == layer
        )

    assert to_multiset(row[:1] for row in preview_rows) == {
        ("bronze",): 5,
        ("silver",): 5,
        ("gold",): 5,
    }
    assert parse_layer_rows("bronze", RIDE_SCHEMA.names) <= to_multiset(EXPORT)
    assert parse_layer_rows("silver", SILVER_SCHEMA.names) <= to_multiset(
        fetch_sql_rows(odd_data, f"FROM {EXPORT_RIDES}")
    )
    daily_counts = fetch_sql_rows(
        odd_data, f"SELECT dt_refe, count(*) FROM {EXPORT_RIDES} GROUP BY dt_refe"
    )
    assert parse_layer_rows("gold", ["dt_refe", "qt_corr"]) <= to_multiset(daily_counts)


def test_catalog_partition_count_includes_malformed_dates(spark, odd_data):
    [(day_count,)] = fetch_sql_rows(
        odd_data, f"SELECT count(DISTINCT dt_refe) FROM {EXPORT_RIDES}"
    )
    listing = exploration.catalog_listing(spark, odd_data).collect()
    assert {row.table_name: row.partition_count for row in listing} == {
        "bronze": 0,
        "silver": day_count,
        "gold": day_count,
    }
    assert (
        len({row.database_name for row in listing}) == 1
        and len({row.table_location for row in listing}) == 3
    )


def test_registered_schemas_match_declared_schemas(spark, odd_data):
    schemas = {"bronze": RIDE_SCHEMA, "silver": SILVER_SCHEMA, "gold": GOLD_SCHEMA}
    declared_columns = [
        (layer, field.name, field.dataType.simpleString())
        for layer in schemas
        for field in schemas[layer]
    ]
    assert to_multiset(exploration.layer_schemas(spark, odd_data)) == to_multiset(
        (*row, row[1] == "dt_refe") for row in declared_columns
    )


def test_table_details_describe_gold(spark, odd_data):
    details = {
        row.col_name: row.data_type
        for row in exploration.table_details(spark, odd_data).collect()
    }
    assert (
        details.items()
        >= {"Table": "gold", "Type": "EXTERNAL", "vl_avg_dist": "decimal(17,2)"}.items()
    )
