"""The batch job that loads one input batch through the bronze, silver and gold layers.

Each batch overwrites bronze. In silver and gold, only the days in the batch are replaced. Each stage reads only from a
persisted upstream layer and is safe to rerun, so an interrupted run can be resumed from a named stage.
"""

import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridelog.errors import StageError, UnknownStageError, ValidationError
from ridelog.operators.cleaning import (
    Transform,
    apply_transforms,
    clean_rides,
    lowercase_column_names,
    with_reject_reason,
)
from ridelog.operators.quality import require_columns
from ridelog.operators.summary import daily_summary
from ridelog.plans.layout import Layout
from ridelog.plans.refresh import ShrinkGuard, refresh_with_shrink_guard, replace_days
from ridelog.plans.withdrawal import deliver_days
from ridelog.schema import DAY
from ridelog.sinks.changes import upsert_summary
from ridelog.sinks.tables import write_table
from ridelog.sources.exports import ExportNamer, read_exports
from ridelog.sources.tables import (
    count_rows,
    collect_partition_keys,
    read_partitions,
    read_table,
)
from ridelog.table import Table

log = logging.getLogger(__name__)

# A path to CSV exports, or a DataFrame that is already parsed into columns.
Source = str | DataFrame


@dataclass(frozen=True)
class ExtraLayer:
    """A user-defined layer that runs as a stage after gold.

    Attributes:
        name: The stage name, also used as its table's role in the layout.
        source: The upstream layer to read from.
        build: Transforms the source layer's rows into this layer's rows.
        partition_by: Partition columns. If set, a run overwrites only the partitions it produces; otherwise it
            overwrites the whole table.
    """

    name: str
    source: str
    build: Transform
    partition_by: Sequence[str] = ()


@dataclass(frozen=True)
class JobOptions:
    """Configuration options for the batch job.

    Attributes:
        allow_no_files: Continue with an empty batch instead of failing when no CSV file is accepted.
        export_of: Maps a file path to its export name, for exports that span multiple files.
        transforms: Applied in order to the bronze rows before they are cleaned.
        strict: Keep only rides with a valid start time and distance, and quarantine the other rows.
        guard: Holds back incoming days that have far fewer rows than the stored ones.
        withdrawable_as: Batch number under which to retain the data needed to roll back this batch later.
        summarize: Transforms silver rows into gold rows.
        delivered_days_only: Summarise only the days in bronze instead of all of silver. The result is the same as long
            as every earlier run completed gold, and the cost scales with the batch instead of the full history.
        extra_layers: Additional stages, run in order after gold.
    """

    allow_no_files: bool = False
    export_of: ExportNamer | None = None
    transforms: Sequence[Transform] = ()
    strict: bool = False
    guard: ShrinkGuard | None = None
    withdrawable_as: int | None = None
    summarize: Transform = daily_summary
    delivered_days_only: bool = False
    extra_layers: Sequence[ExtraLayer] = ()


DEFAULT_OPTIONS = JobOptions()


class StageReport(NamedTuple):
    """The number of rows a stage wrote and its table's row count after the write."""

    stage: str
    rows_written: int
    table_rows: int


class _Stage(NamedTuple):
    table: Table
    write: Callable[[], int]


def run_job(
    spark: SparkSession,
    layout: Layout,
    source: Source | None = None,
    *,
    first: str = "bronze",
    last: str | None = None,
    options: JobOptions = DEFAULT_OPTIONS,
) -> list[StageReport]:
    """Run all stages, or those from ``first`` to ``last`` (case-insensitive). Only bronze needs a ``source``.

    Raises:
        UnknownStageError: A stage name is unknown. No stage has run.
        StageError: A stage failed. No later stage has run.
    """
    stages = _plan_stages(spark, layout, source, options)
    stage_names = list(stages)
    selected_names = stage_names[
        _get_stage_index(first, stage_names) : _get_stage_index(
            stage_names[-1] if last is None else last, stage_names
        )
        + 1
    ]
    if not selected_names:
        raise ValidationError(f"stage {first} comes after stage {last}")
    reports = {}
    for name in selected_names:
        reports[name] = _run_stage(spark, layout, name, stages[name])
        if name == "silver":
            rows_read = (
                reports["bronze"].table_rows
                if "bronze" in reports
                else count_rows(spark, layout.bronze)
            )
            log.info(
                "silver: read %d rows and kept %d",
                rows_read,
                reports[name].rows_written,
            )
    return list(reports.values())


def run_stage(
    spark: SparkSession,
    layout: Layout,
    stage: str,
    source: Source | None = None,
    options: JobOptions = DEFAULT_OPTIONS,
) -> StageReport:
    """Run a single stage by name. Raises the same errors as ``run_job``."""
    [report] = run_job(spark, layout, source, first=stage, last=stage, options=options)
    return report


def _plan_stages(
    spark: SparkSession, layout: Layout, source: Source | None, options: JobOptions
) -> dict[str, _Stage]:
    stages = {
        "bronze": _Stage(
            layout.bronze, partial(_write_bronze, spark, layout, source, options)
        ),
        "silver": _Stage(layout.silver, partial(_write_silver, spark, layout, options)),
        "gold": _Stage(layout.gold, partial(_write_gold, spark, layout, options)),
    }
    for layer in options.extra_layers:
        upstream_names = list(stages)
        if layer.name.lower() in upstream_names:
            raise ValidationError(f"there are two stages named {layer.name}")
        source_table = stages[
            upstream_names[_get_stage_index(layer.source, upstream_names)]
        ].table
        target_table = layout.table(layer.name, layer.partition_by)
        stages[layer.name.lower()] = _Stage(
            target_table,
            partial(_write_extra_layer, spark, source_table, layer.build, target_table),
        )
    return stages


def _get_stage_index(stage: str, names: list[str]) -> int:
    if stage.lower() not in names:
        raise UnknownStageError(
            f"unknown stage {stage!r}; expected one of {', '.join(names)}"
        )
    return names.index(stage.lower())


def _run_stage(
    spark: SparkSession, layout: Layout, name: str, stage: _Stage
) -> StageReport:
    try:
        layout.create_database(spark)
        report = StageReport(name, stage.write(), count_rows(spark, stage.table))
    except Exception as error:
        raise StageError(name, str(error)) from error
    log.info(
        "%s: wrote %d rows; %s now holds %d",
        name,
        report.rows_written,
        stage.table.name,
        report.table_rows,
    )
    return report


def _write_bronze(
    spark: SparkSession, layout: Layout, source: Source | None, options: JobOptions
) -> int:
    if source is None:
        raise ValidationError("no input was given")
    if isinstance(source, DataFrame):
        return write_table(
            require_columns(lowercase_column_names(source)), layout.bronze
        )
    batch = read_exports(spark, source).by_export(options.export_of)
    write_table(batch.refused, layout.refused_files)
    if not batch.accepted_files and not options.allow_no_files:
        rejection_details = (
            f"see table {layout.refused_files.name}: {batch.describe_refusals()}"
        )
        raise ValidationError(
            f"no file at {source} has the required columns; {rejection_details}"
        )
    if batch.refused_files:
        log.warning(
            "see table %s: %s", layout.refused_files.name, batch.describe_refusals()
        )
    return write_table(batch.rows, layout.bronze)


def _write_silver(spark: SparkSession, layout: Layout, options: JobOptions) -> int:
    raw_rides = _read_transformed_bronze(spark, layout, options)
    rides = (
        _quarantine_rejects(raw_rides, layout)
        if options.strict
        else clean_rides(raw_rides)
    )
    write_days = (
        replace_days
        if options.withdrawable_as is None
        else partial(deliver_days, batch_no=options.withdrawable_as)
    )
    if not options.guard:
        return write_days(rides, layout)
    guard_results = refresh_with_shrink_guard(rides, layout, options.guard, write_days)
    counts_by_outcome = dict(guard_results.groupBy("outcome").sum("new_rows").collect())
    if held_count := counts_by_outcome.pop("held", 0):
        log.warning(
            "silver: held back %d rides of shrunken days; see table %s",
            held_count,
            layout.held_rides.name,
        )
    return sum(counts_by_outcome.values())


def _quarantine_rejects(raw_rides: DataFrame, layout: Layout) -> DataFrame:
    """Write rows that fail strict validation to the quarantine table and return the valid rides."""
    validated = with_reject_reason(raw_rides)
    is_valid = F.col("reject_reason").isNull()
    write_table(validated.filter(~is_valid).drop(DAY), layout.quarantine)
    return validated.filter(is_valid).drop("reject_reason")


def _write_gold(spark: SparkSession, layout: Layout, options: JobOptions) -> int:
    if options.delivered_days_only:
        days = collect_partition_keys(
            clean_rides(_read_transformed_bronze(spark, layout, options)), [DAY]
        )
        rides = read_partitions(spark, layout.silver, days)
    else:
        rides = read_table(spark, layout.silver)
    return upsert_summary(options.summarize(rides), layout.gold, [DAY])


def _write_extra_layer(
    spark: SparkSession, origin: Table, build: Transform, table: Table
) -> int:
    return write_table(build(read_table(spark, origin)), table)


def _read_transformed_bronze(
    spark: SparkSession, layout: Layout, options: JobOptions
) -> DataFrame:
    return apply_transforms(read_table(spark, layout.bronze), options.transforms)
