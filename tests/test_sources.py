"""Tests for reading CSV exports and Parquet directories."""

import gzip

import pytest
from pyspark.errors import AnalysisException

from ridelog.queries.exports import ARCHIVED_RECORDS_SQL
from ridelog.schema import LINE_SCHEMA, RIDE_COLUMNS
from ridelog.session import settings
from ridelog.sinks.files import write_parquet
from ridelog.sources.exports import (
    HEADER_PEEK_THRESHOLD_BYTES,
    normalize_archived_lines,
    parse_lines,
    read_exports,
)
from ridelog.sources.files import read_csv, read_parquet
from ridelog.sources.literals import create_literal_df
from tests.compare import assert_matches_sql, to_multiset
from tests.samples import CSV_FILES, EXPORT, make_bronze_df, write_csv_file


def test_csv_columns_are_read_as_strings_in_header_order(spark, tmp_path):
    df = read_csv(
        spark, write_csv_file(tmp_path / "rides.csv", ["B;a", "007;", '"x;y";2'])
    )
    assert df.dtypes == [("B", "string"), ("a", "string")]
    assert to_multiset(df) == to_multiset([("007", None), ("x;y", "2")])


@pytest.mark.parametrize("read", [read_csv, read_parquet, read_exports])
def test_missing_path_fails_fast(spark, tmp_path, read):
    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        read(spark, str(tmp_path / "absent"))


def test_parquet_round_trip_preserves_values(spark, tmp_path):
    write_parquet(make_bronze_df(spark, EXPORT), str(tmp_path / "export"))
    assert to_multiset(read_parquet(spark, str(tmp_path / "export"))) == to_multiset(
        EXPORT
    )


@pytest.fixture(params=["128m", "100"], ids=["whole files", "split files"])
def any_splits(spark, request):
    with settings(spark, {"spark.sql.files.maxPartitionBytes": request.param}):
        yield


@pytest.mark.usefixtures("any_splits")
def test_each_file_is_parsed_with_its_own_header(spark, tmp_path, odd_data):
    for file_id, lines in CSV_FILES.items():
        write_csv_file(tmp_path / f"sent {file_id % 2}" / f"{file_id}.csv", lines)
    delivery = read_exports(spark, str(tmp_path))

    assert_matches_sql(
        delivery.rows.select(*RIDE_COLUMNS), odd_data, ARCHIVED_RECORDS_SQL
    )
    assert delivery.rows.columns == [*RIDE_COLUMNS, "app.canal `x`"]
    assert [row[-1] for row in delivery.rows.collect() if row[-1]] == ["app"]
    assert (delivery.accepted_files, delivery.refused_files) == (4, 4)
    assert {
        row.file_id.rpartition("/")[2]: row.missing_names
        for row in delivery.refused.collect()
    } == {
        "4.csv": ["distancia"],
        "5.csv": ["data_inicio", "categoria", "distancia", "proposito"],
        "6.csv": ["categoria"],
        "8.csv": ["data_inicio", "categoria", "distancia", "proposito"],
    }


def test_split_crlf_file_with_bom_skips_only_header(spark, tmp_path):
    records = [(f"start {i}", "c", str(i), "p") for i in range(400)]
    lines = [
        "\N{BYTE ORDER MARK}DATA_INICIO;categoria;distancia;proposito",
        *map(";".join, records),
    ]
    path = write_csv_file(tmp_path / "large.csv", lines, "\r\n")
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "1000"}):
        df = read_exports(spark, path).rows
        assert df.rdd.getNumPartitions() > 4
        assert to_multiset(
            df.select("data_inicio", "categoria", "distancia", "proposito")
        ) == to_multiset(records)


@pytest.mark.usefixtures("any_splits")
@pytest.mark.parametrize("peek_above", [0, HEADER_PEEK_THRESHOLD_BYTES])
def test_file_and_line_parsers_match_on_tabs_boms_and_leading_blank_lines(
    spark, tmp_path, peek_above
):
    header = "data_inicio;categoria;distancia;proposito"
    bom = "\N{BYTE ORDER MARK}"
    files = {
        1: [bom + header, "\t", "first"],
        2: ["\t", header, "refused"],
        3: [bom, *[" "] * 300, header, "late", header],
        4: [" "],
    }
    for file_id, lines in files.items():
        write_csv_file(tmp_path / f"{file_id}.csv", lines)
    archive = [
        (file_id, *line)
        for file_id, lines in files.items()
        for line in enumerate(lines, start=1)
    ]
    from_lines = parse_lines(
        normalize_archived_lines(create_literal_df(spark, archive, LINE_SCHEMA))
    )
    for delivery in (read_exports(spark, str(tmp_path), peek_above), from_lines):
        assert sorted(row.data_inicio for row in delivery.rows.collect()) == [
            "data_inicio",
            "first",
            "late",
        ]
        assert (delivery.accepted_files, delivery.refused_files) == (2, 2)


def test_header_detection_avoids_full_scan_of_large_file(spark, tmp_path):
    # The gzip file is deliberately truncated, so a full scan would fail.
    compressed = gzip.compress(
        b"data_inicio;categoria;distancia;proposito\n" + b"a;b;c;d\n" * 5_000_000
    )
    (tmp_path / "cut.csv.gz").write_bytes(compressed[:-100])
    assert read_exports(spark, str(tmp_path), peek_above=1000).accepted_files == 1
