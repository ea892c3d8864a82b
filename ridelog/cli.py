"""Turn ride exports into bronze, silver and gold tables, keep them up to date and analyse them."""

import argparse
import logging
from collections.abc import Callable, Mapping, Sequence
from datetime import date

from pyspark.errors import PySparkException
from pyspark.sql import SparkSession

from ridelog import commands
from ridelog.errors import ProcessingError
from ridelog.plans.reports import REPORTS
from ridelog.session import build_session
from ridelog.sinks.compaction import ROWS_PER_FILE

log = logging.getLogger("ridelog")

Parser = argparse.ArgumentParser


def main(arguments: Sequence[str] | None = None) -> int:
    """Run one command and return the process's exit status: 0 on success and 1 on failure."""
    args = _build_parser().parse_args(arguments)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    log.setLevel(logging.INFO)
    owns_session = SparkSession.getActiveSession() is None
    spark = (
        build_session(f"ridelog {args.command}", dict(args.conf))
        if owns_session
        else SparkSession.active()
    )
    try:
        args.action(spark, args)
    except (ProcessingError, PySparkException) as error:
        log.error("%s", error)
        return 1
    finally:
        if owns_session:
            spark.stop()
    return 0


def _build_parser() -> Parser:
    parser = Parser(
        prog="ridelog",
        description=__doc__,
        epilog="@FILE stands for the arguments in that file, one per line.",
        fromfile_prefix_chars="@",
    )
    subparsers = parser.add_subparsers(dest="command", metavar="COMMAND", required=True)

    def command(action: Callable, *option_groups: Callable[[Parser], None]) -> Parser:
        added = subparsers.add_parser(
            action.__name__.replace("_", "-"),
            help=action.__doc__,
            description=action.__doc__,
            formatter_class=argparse.RawDescriptionHelpFormatter,
        )
        added.set_defaults(action=action)
        _add_key_value_option(added, "--conf", "KEY=VALUE", "a Spark setting")
        for add_options in option_groups:
            add_options(added)
        return added

    _add_ingestion_commands(command)
    _add_maintenance_commands(command)
    _add_query_commands(command)
    return parser


def _add_ingestion_commands(command: Callable[..., Parser]) -> None:
    run = command(commands.run, _table_options, _summary_options)
    run.add_argument(
        "--input", help="CSV file or folder; only the bronze stage needs it"
    )
    run.add_argument(
        "--from-stage", default="bronze", help="stage to begin or restart with"
    )
    run.add_argument("--to-stage", help="stage to stop after")
    run.add_argument(
        "--strict",
        action="store_true",
        help="quarantine rides with a bad start time or distance",
    )
    run.add_argument(
        "--delivered-days-only",
        action="store_true",
        help="summarise just the delivered days",
    )
    run.add_argument(
        "--run-no",
        type=int,
        help="record the run under this number in the audit trail and the history",
    )
    run.add_argument(
        "--withdrawable",
        action="store_true",
        help="save the rides that this run replaces",
    )
    run.add_argument(
        "--hold-below",
        type=float,
        metavar="SHARE",
        help="hold back days that shrink below this share",
    )

    check = command(commands.check, _result_options)
    check.add_argument("--input", required=True, help="CSV file or folder")
    check.add_argument(
        "--lines",
        action="store_true",
        help="list the lines that loading would pad, cut or misread",
    )

    diff = command(commands.diff, _table_options, _result_options)
    diff.add_argument("--input", required=True, help="CSV file or folder")

    stream = command(commands.stream, _table_options)
    _add_choice_argument(stream, "job", commands.STREAMS)
    stream.add_argument("--input", required=True, help="folder that files arrive in")
    stream.add_argument(
        "--checkpoint", required=True, help="the job's own folder on shared storage"
    )
    stream.add_argument(
        "--interval",
        help="time between micro-batches; without it, the job catches up and stops",
    )


def _add_maintenance_commands(command: Callable[..., Parser]) -> None:
    correct = command(commands.correct, _table_options, _summary_options)
    correct.add_argument(
        "--input", required=True, help="CSV file or folder with the replacement rides"
    )
    correct.add_argument(
        "--where", required=True, help="SQL condition on silver's columns"
    )

    merge = command(commands.merge_late, _table_options, _summary_options)
    merge.add_argument(
        "--input", required=True, help="Parquet file or folder of feed messages"
    )

    withdraw = command(commands.withdraw, _table_options, _summary_options)
    withdraw.add_argument(
        "--run-no",
        type=int,
        required=True,
        help="number of the run that loaded the delivery",
    )

    archive = command(commands.archive, _table_options)
    archive.add_argument(
        "--before",
        type=date.fromisoformat,
        required=True,
        help="the first day that stays in silver",
    )

    verify = command(commands.verify, _table_options, _summary_options, _result_options)
    verify.add_argument(
        "--repair", action="store_true", help="rewrite the days that disagree"
    )

    compact = command(commands.compact, _table_options)
    compact.add_argument(
        "--rows-per-file", type=int, default=ROWS_PER_FILE, help="size to aim for"
    )


def _add_query_commands(command: Callable[..., Parser]) -> None:
    explore = command(commands.explore, _table_options)
    explore.add_argument(
        "--rows", type=int, default=5, help="rows to show of each layer"
    )

    sql = command(commands.sql, _table_options, _result_options)
    sql.add_argument("query", help="Spark SQL")

    report = command(commands.report, _table_options, _result_options)
    _add_choice_argument(
        report, "name", {name: listed.purpose for name, listed in REPORTS.items()}
    )
    report.add_argument(
        "--cutoff",
        type=date.fromisoformat,
        help="for models: the first day not to learn from",
    )

    command(commands.audit, _table_options, _result_options)

    history = command(commands.history, _table_options, _result_options)
    history.add_argument(
        "--as-of",
        type=int,
        metavar="RUN_NO",
        help="show gold as it stood after this run",
    )


def _table_options(parser: Parser) -> None:
    group = parser.add_argument_group("tables")
    group.add_argument("--root", required=True, help="folder that holds the tables")
    group.add_argument(
        "--database",
        default="ridelog",
        help="database to register them in (default: %(default)s)",
    )
    _add_key_value_option(
        group,
        "--table",
        "ROLE=NAME",
        "another name for a table, such as gold=rides_per_day",
    )
    _add_key_value_option(
        group, "--location", "ROLE=PATH", "another folder for a table"
    )
    group.add_argument(
        "--compact-gold", action="store_true", help="gold is not partitioned by day"
    )


def _summary_options(parser: Parser) -> None:
    group = parser.add_argument_group(
        "summary", "Use the same values for all commands on one gold table."
    )
    group.add_argument(
        "--summary",
        choices=commands.SUMMARIES,
        default="standard",
        help="how gold is computed",
    )
    group.add_argument(
        "--count-type",
        choices=("int", "bigint"),
        default="int",
        help="type of gold's counts",
    )


def _result_options(parser: Parser) -> None:
    group = parser.add_argument_group("result")
    group.add_argument("--output", help="new Parquet folder for the whole result")
    group.add_argument(
        "--rows", type=int, default=20, help="rows to show when there is no --output"
    )


def _add_choice_argument(
    parser: Parser, name: str, purposes: Mapping[str, str]
) -> None:
    parser.add_argument(
        name, choices=purposes, metavar=name.upper(), help="one of those listed below"
    )
    parser.epilog = "\n".join(
        f"  {choice:23}{purpose}" for choice, purpose in purposes.items()
    )


def _add_key_value_option(parser, flag: str, form: str, meaning: str) -> None:
    def assignment(text: str) -> tuple[str, str]:
        key, _, value = text.partition("=")
        if not (key and value):
            raise argparse.ArgumentTypeError(f"expected {form}, got {text!r}")
        return key, value

    parser.add_argument(
        flag,
        type=assignment,
        action="append",
        default=[],
        metavar=form,
        help=f"{meaning}; repeatable",
    )
