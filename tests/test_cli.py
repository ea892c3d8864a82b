"""Tests for the CLI. Each command starts with an empty catalog to simulate a new process without a metastore."""

from pathlib import Path

import pytest

from ridelog.cli import main
from ridelog.plans.reports import REPORTS
from ridelog.schema import RIDE_COLUMNS
from ridelog.scratch import generate_unique_name
from ridelog.sources.datasets import FEED, dataset_location
from tests.compare import to_multiset, counts_and_means
from tests.samples import (
    EXPECTED_AFTER_FIRST,
    CSV_FILES,
    FIRST_DELIVERY,
    SECOND_DELIVERY,
    write_csv_file,
)


class CliRunner:
    """Runs CLI commands against a shared set of tables."""

    def __init__(self, spark, folder: Path):
        self.spark, self.folder = spark, folder

    def status(self, *args: str) -> int:
        table_args = [
            "--root",
            f"{self.folder}/tables",
            "--database",
            generate_unique_name(),
            "--table",
            "gold=per_day",
        ]
        return main(
            [*args, *table_args, "--location", f"silver={self.folder}/elsewhere"]
        )

    def result(self, *args: str):
        output_path = str(self.folder / generate_unique_name())
        assert self.status(*args, "--output", output_path) == 0
        return self.spark.read.parquet(output_path)

    def gold(self) -> dict:
        return counts_and_means(self.result("sql", "SELECT * FROM per_day"))

    def export(self, rides) -> str:
        lines = [
            ";".join(field or "" for field in row) for row in (RIDE_COLUMNS, *rides)
        ]
        return write_csv_file(self.folder / f"{generate_unique_name()}.csv", lines)


@pytest.fixture
def shell(spark, tmp_path) -> CliRunner:
    return CliRunner(spark, tmp_path)


@pytest.fixture
def exports(tmp_path) -> str:
    for file_id, lines in CSV_FILES.items():
        write_csv_file(tmp_path / "exports" / f"{file_id}.csv", lines)
    return str(tmp_path / "exports")


def test_load_and_query_commands(shell, exports, capsys, caplog):
    assert shell.status("run", "--input", f"{exports}/absent") == 1
    assert "bronze stage failed" in caplog.text

    assert shell.status("run", "--input", exports) == 0
    assert shell.gold()["2024-01-02"] == (3, 38)
    assert shell.spark.read.parquet(f"{shell.folder}/tables/refused_files").count() == 4
    assert (shell.folder / "elsewhere" / "dt_refe=2024-01-02").is_dir()
    assert (
        "4.csv lacks distancia" in caplog.text
        and "read 8 rows and kept 6" in caplog.text
    )

    assert shell.status("sql", "SELECT DT_REFE FROM gold WHERE QT_CORR_NEG > 0") == 0
    assert "2024-01-02" in capsys.readouterr().out
    assert shell.status("explore") == 0
    assert "vl_avg_dist: decimal(17,2)" in capsys.readouterr().out

    assert shell.result("report", "hours").count() == 168
    assert shell.status("report", "forecast") == 1
    assert shell.status("compact") == 0


def test_check_validates_files_before_loading(spark, exports, capsys, caplog):
    assert main(["check", "--input", exports]) == 1
    assert "4 of 8 file(s)" in caplog.text and "[distancia]" in capsys.readouterr().out
    assert main(["check", "--lines", "--input", f"{exports}/1.csv"]) == 0
    assert "repeated_header" in capsys.readouterr().out


def test_numbered_runs_with_hold_below_threshold(shell, caplog):
    assert (
        shell.status("run", "--input", shell.export(FIRST_DELIVERY), "--run-no", "1")
        == 0
    )
    second_export = shell.export(SECOND_DELIVERY)
    changes_df = shell.result("diff", "--input", second_export).select(
        "distancia", "old_copies", "new_copies"
    )
    assert to_multiset(changes_df) == to_multiset(
        [("2", 1, 0), ("4", 1, 0), ("10", 0, 1)]
    )

    assert shell.status("run", "--input", second_export, "--hold-below", "0.6") == 1
    assert (
        shell.status(
            "run", "--input", second_export, "--hold-below", "0.6", "--run-no", "2"
        )
        == 0
    )
    assert "held back 1 rides" in caplog.text
    assert shell.gold() == EXPECTED_AFTER_FIRST | {"2024-05-08": (1, 20)}
    assert (
        counts_and_means(shell.result("history", "--as-of", "1"))
        == EXPECTED_AFTER_FIRST
    )
    assert (2, "silver", 1, 4) in to_multiset(shell.result("audit"))


def test_maintenance_commands(shell, odd_data):
    assert shell.status("run", "--input", shell.export(FIRST_DELIVERY)) == 0
    assert (
        shell.status(
            "run", "--input", shell.export(SECOND_DELIVERY), "--to-stage", "silver"
        )
        == 0
    )
    assert [shell.status("verify", *flags) for flags in ([], ["--repair"], [])] == [
        1,
        0,
        0,
    ]
    assert (
        shell.status(
            "correct", "--input", shell.export([]), "--where", "dt_refe > '2024-05-06'"
        )
        == 0
    )
    assert shell.gold() == {"2024-05-06": (1, 1)}
    assert shell.status("merge-late", "--input", dataset_location(odd_data, FEED)) == 0
    assert shell.gold()["2024-03-10"] == (1, 5)


def test_stream_processes_available_data_and_stops(shell, odd_data):
    feed_path = dataset_location(odd_data, FEED)
    assert (
        shell.status(
            "stream",
            "messages",
            "--input",
            feed_path,
            "--checkpoint",
            f"{shell.folder}/checkpoint",
        )
        == 0
    )
    assert shell.spark.read.parquet(f"{shell.folder}/tables/feed_bronze").count() == 12


def test_help_describes_each_report(capsys):
    with pytest.raises(SystemExit, match="0"):
        main(["report", "--help"])
    help_text = capsys.readouterr().out
    assert all(
        name in help_text and report.purpose in help_text
        for name, report in REPORTS.items()
    )


def test_withdraw_and_archive_commands(shell):
    assert shell.status("run", "--input", shell.export(FIRST_DELIVERY)) == 0
    assert (
        shell.status("run", "--input", shell.export(SECOND_DELIVERY), "--withdrawable")
        == 1
    )
    assert (
        shell.status(
            "run",
            "--input",
            shell.export(SECOND_DELIVERY),
            "--withdrawable",
            "--run-no",
            "1",
        )
        == 0
    )
    assert shell.status("withdraw", "--run-no", "1") == 0
    assert shell.status("archive", "--before", "2024-05-07") == 0
    assert shell.result("sql", "SELECT DISTINCT dt_refe FROM silver").collect() == [
        ("2024-05-07",)
    ]
    assert shell.status("verify") == 0 and shell.gold() == EXPECTED_AFTER_FIRST
