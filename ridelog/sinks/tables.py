"""Writers for whole tables and whole partitions.

A failed write leaves the existing data unchanged. Overwrites of data that cannot be recomputed are staged first. If the
process is killed while committing the staged data, the next write to the table completes the commit.
"""

import json
import secrets
from collections.abc import Collection, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ridelog import filesystem
from ridelog.errors import TableExistsError, ValidationError
from ridelog.functions.text import column_named, quote_name
from ridelog.session import (
    estimate_input_bytes,
    get_scan_settings,
    settings,
    get_size_setting,
    get_small_split_settings,
)
from ridelog.sinks.catalog import ensure_table, recover_partitions, evolve_table_schema
from ridelog.sinks.staging import Staging
from ridelog.sources.literals import create_literal_df
from ridelog.sources.tables import (
    PartitionKey,
    normalize_partition_key,
    collect_partition_keys,
    read_partitions,
)
from ridelog.table import Table

WRITE_MODES = ("overwrite", "append", "ignore", "error")

# Use many shuffle partitions so that few small days hash to the same one as a skewed day and get split along with it.
# AQE then coalesces and splits them by size. Up to this count, Spark streams rows directly to the shuffle files. Above
# it, each task first buffers its entire input, which is at least one row group, however large.
_SHUFFLE_PARTITIONS = 200

# Bounds on the shuffled bytes per write task. The maximum is about a million rides, which take 300 MB to sort.
_MIN_TASK_BYTES = 1024**2
_MAX_TASK_BYTES = 64 * 1024**2

# Each open file buffers a row group. A task's open files share the buffer size Parquet would give to a single file.
_MAX_OPEN_FILES = 8
_FILE_BUFFER_BYTES = 128 * 1024**2

FILE_NO = "_file_no"

_PARTITIONED_INSERT_SETTINGS = {
    # Needed for tables that were registered elsewhere without this option.
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    # AQE splits skewed partitions, but Spark disables it in stateful streaming queries.
    "spark.sql.adaptive.enabled": "true",
    # Per-file overhead dominates when writing many small partitions, so avoid coalescing them into one task.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1b",
    # A row group is read by a single task, so a skewed partition needs many row groups to be read in parallel.
    "parquet.block.row.count.limit": "250000",
    # One map task's share of a skewed partition cannot be split, so stream it to its file instead of sorting it.
    # A task falls back to sorting its remaining rows only once it reaches this many partitions.
    "spark.sql.maxConcurrentOutputFileWriters": str(_MAX_OPEN_FILES),
    "parquet.block.size": str(_FILE_BUFFER_BYTES // _MAX_OPEN_FILES),
}

# Spark would otherwise run a union of single-partition DataFrames as one task.
_SEPARATE_UNION_PARTITIONS_SETTINGS = {"spark.sql.unionOutputPartitioning": "false"}
# Read exactly one whole file per task.
_TASK_PER_FILE_SETTINGS = {
    "spark.sql.files.maxPartitionBytes": "1t",
    "spark.sql.files.openCostInBytes": "1t",
}

# Empty inserts commit no files, so they can run concurrently as long as none cleans up the shared output directory or
# writes a _SUCCESS marker to it.
_CONCURRENT_INSERT_SETTINGS = {
    "mapreduce.fileoutputcommitter.cleanup.skipped": "true",
    "mapreduce.fileoutputcommitter.marksuccessfuljobs": "false",
}
_MAX_CONCURRENT_INSERTS = 16


def prepare_for_write(spark: SparkSession, table: Table, schema: StructType) -> bool:
    """Register the table if needed, commit any pending staged rewrites, and return whether the table existed."""
    existed = ensure_table(spark, table, schema)
    pending_rewrites = Staging.marked(spark, table, "rewrite", "pending")
    for staging in pending_rewrites:
        _swap_in(staging)
    return existed or bool(pending_rewrites)


def write_table(
    rows: DataFrame, table: Table, mode: str = "overwrite", rebalance: bool = True
) -> int:
    """Write rows to a table, registering it if needed, and return the number of rows written.

    Columns are matched by name. New columns are added to the table schema, and missing columns are written as null.

    Args:
        mode: ``overwrite`` replaces only the partitions present in ``rows`` (dynamic partition overwrite), or the
            whole table if it is unpartitioned. ``append`` adds the rows. ``ignore`` and ``error`` write only if the
            table is new; otherwise ``ignore`` does nothing and ``error`` raises ``TableExistsError``.
        rebalance: Shuffle a partitioned write so that each small partition gets one file and large partitions are
            split across tasks. Disable it if all rows belong to one partition, each row has its own partition, or
            each input file maps to a single partition.
    """
    mode = "error" if mode.lower() == "errorifexists" else mode.lower()
    if mode not in WRITE_MODES:
        raise ValueError(
            f"unknown write mode {mode!r}; expected one of {', '.join(WRITE_MODES)}"
        )
    _require_partition_columns(rows, table)
    existed = prepare_for_write(rows.sparkSession, table, rows.schema)
    if existed and mode == "error":
        raise TableExistsError(f"table {table.name} already exists")
    if existed and mode == "ignore":
        return 0
    if existed and mode == "overwrite" and not table.partition_by:
        observation = Observation()
        _rewrite_via_staging(
            rows.observe(observation, F.count("*").alias("rows")), table, keys=()
        )
        return observation.get["rows"]
    output_df = (
        _rebalance_by_partition(rows, table)
        if rebalance and table.partition_by
        else rows
    )
    return _insert_with_metric(output_df, table, mode == "overwrite", F.count("*"))


def append_exactly_once(rows: DataFrame, table: Table, load_id: int) -> None:
    """Append rows to a partitioned table. Idempotent per ``load_id``, even when retried after a partial write."""
    spark, kind = rows.sparkSession, f"load-{load_id}"
    _prepare_partitioned_write(rows, table)
    if already_staged := Staging.marked(spark, table, kind, "written"):
        already_staged[0].publish()
    else:
        staging = Staging.new(spark, table, kind)
        output_df = _rebalance_by_partition(_align_to_table_schema(rows, table), table)
        with filesystem.working_folder(spark, staging.rows), _write_settings(
            rows, table
        ):
            output_df.write.parquet(
                staging.rows, mode="append", partitionBy=list(table.partition_by)
            )
            staging.mark("written")
            staging.publish()
    recover_partitions(spark, table)


def replace_partitions(
    rows: DataFrame,
    table: Table,
    keys: Collection[PartitionKey],
    rebalance: bool = True,
) -> None:
    """Overwrite the given partitions with ``rows``. Partitions that receive no rows are truncated and dropped.

    Rerun this if it is interrupted. If ``rows`` is read from the same partitions, use ``rewrite_partitions`` instead.

    Args:
        rebalance: See ``write_table``.
    """
    _prepare_partitioned_write(rows, table)
    _replace_partitions(rows, table, keys, rebalance)


def rewrite_partitions(
    rows: DataFrame, table: Table, keys: Collection[PartitionKey]
) -> None:
    """Like ``replace_partitions``, but stage the rows first so that a crash at any point loses no data."""
    _prepare_partitioned_write(rows, table)
    _rewrite_via_staging(rows, table, keys)


def rewrite_files(rows: DataFrame, table: Table) -> None:
    """Rewrite the partitions in ``rows`` via staging, without a shuffle. Each task writes one file per partition."""
    _prepare_partitioned_write(rows, table)
    _rewrite_via_staging(rows, table, (), by_file=True)


def _rewrite_via_staging(
    rows: DataFrame, table: Table, keys: Collection[PartitionKey], by_file: bool = False
) -> None:
    staging = Staging.new(rows.sparkSession, table, "rewrite")
    # Staged files are moved into an unpartitioned table as is, so they must already match its schema. For a partitioned
    # table, they are read back and inserted.
    staged_df = rows if table.partition_by else _align_to_table_schema(rows, table)
    with filesystem.working_folder(staging.spark, staging.folder):
        if by_file:
            with _write_settings(staged_df, table), settings(
                staging.spark, _SEPARATE_UNION_PARTITIONS_SETTINGS
            ):
                staged_df.write.parquet(
                    staging.rows, partitionBy=list(table.partition_by)
                )
        else:
            with settings(staging.spark, get_scan_settings(staging.spark)):
                staged_df.write.parquet(staging.rows)
        plan = {
            "schema": staged_df.schema.jsonValue(),
            "keys": list(keys),
            "by_file": by_file,
        }
        filesystem.write_text(
            staging.spark, f"{staging.folder}/plan.json", json.dumps(plan, default=str)
        )
        staging.mark("pending")
        _swap_in(staging)


def _swap_in(staging: Staging) -> None:
    """Commit a staged rewrite to the table. Safe to retry after an interruption at any point."""
    spark, table = staging.spark, staging.table
    plan = json.loads(filesystem.read_text(spark, f"{staging.folder}/plan.json"))
    schema = StructType.fromJson(plan["schema"])
    if not table.partition_by:
        if not staging.has("emptied"):
            _insert(create_literal_df(spark, [], schema), table, overwrite=True)
            staging.mark("emptied")
        staging.publish()
    elif plan.get("by_file"):
        _insert(
            spark.read.schema(schema).parquet(staging.rows),
            table,
            overwrite=True,
            by_file=True,
        )
    else:
        # Pending compactions staged by an earlier version still include the file number column.
        _replace_partitions(
            spark.read.schema(schema).parquet(staging.rows).drop(FILE_NO),
            table,
            plan["keys"],
        )
    staging.advance("pending", "done")


def _prepare_partitioned_write(rows: DataFrame, table: Table) -> None:
    if not table.partition_by:
        raise ValidationError(f"{table.name} has no partitions")
    _require_partition_columns(rows, table)
    prepare_for_write(rows.sparkSession, table, rows.schema)


def _replace_partitions(
    rows: DataFrame,
    table: Table,
    keys: Collection[PartitionKey],
    rebalance: bool = True,
) -> None:
    def stringify_key(key: PartitionKey) -> PartitionKey:
        return tuple(
            None if value is None else str(value)
            for value in normalize_partition_key(key)
        )

    keys_metric = F.collect_set(F.struct(*map(column_named, table.partition_by)))
    written_keys = _insert_with_metric(
        _rebalance_by_partition(rows, table) if rebalance else rows,
        table,
        True,
        keys_metric,
    )
    if stale_keys := set(map(stringify_key, keys)) - set(
        map(stringify_key, written_keys)
    ):
        _purge_partitions(rows.sparkSession, table, stale_keys)


def _insert(
    rows: DataFrame, table: Table, overwrite: bool, by_file: bool = False
) -> None:
    """Insert into a registered table without a shuffle. Each task writes one file per table partition in its input."""
    with _write_settings(rows, table), settings(
        rows.sparkSession, _TASK_PER_FILE_SETTINGS if by_file else {}
    ):
        _align_to_table_schema(rows, table).write.insertInto(
            table.name, overwrite=overwrite
        )


def _align_to_table_schema(rows: DataFrame, table: Table) -> DataFrame:
    """Add any new columns to the table, then reorder and cast ``rows`` to match its schema."""
    return rows.to(evolve_table_schema(rows.sparkSession, table, rows.schema))


@contextmanager
def _write_settings(rows: DataFrame, table: Table) -> Iterator[None]:
    """Temporarily apply the Spark settings for a write.

    Partitioned writes use small input splits because all of a split's rows for one day go to the same write task.
    """
    spark = rows.sparkSession
    split_settings = get_small_split_settings(spark) if table.partition_by else {}
    with settings(
        spark, _new_attempt_settings() | get_scan_settings(spark) | split_settings
    ):
        with settings(
            spark,
            (
                _PARTITIONED_INSERT_SETTINGS | _get_task_size_settings(rows)
                if table.partition_by
                else {}
            ),
        ):
            yield


def _new_attempt_settings() -> dict[str, str]:
    """Return settings with a random Hadoop attempt ID.

    With the default ID, a commit would also publish orphaned files left by a killed write.
    """
    return {"mapreduce.job.application.attempt.id": str(secrets.randbits(31))}


def _get_task_size_settings(rows: DataFrame) -> dict[str, str]:
    """Return the advisory partition size: the session's value or the input size per core, capped to bound sorting."""
    spark = rows.sparkSession
    key = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    bytes_per_core = estimate_input_bytes(rows) // spark.sparkContext.defaultParallelism
    task_bytes = get_size_setting(spark, key) or max(bytes_per_core, _MIN_TASK_BYTES)
    return {key: str(min(task_bytes, _MAX_TASK_BYTES))}


def _rebalance_by_partition(rows: DataFrame, table: Table) -> DataFrame:
    return rows.hint(
        "rebalance", _SHUFFLE_PARTITIONS, *map(column_named, table.partition_by)
    )


def _insert_with_metric(rows: DataFrame, table: Table, overwrite: bool, metric: Column):
    observation = Observation()
    _insert(rows.observe(observation, metric.alias("metric")), table, overwrite)
    return observation.get["metric"]


def _require_partition_columns(rows: DataFrame, table: Table) -> None:
    input_columns = {name.lower() for name in rows.columns}
    missing = [name for name in table.partition_by if name.lower() not in input_columns]
    if missing:
        raise ValidationError(
            f"rows for {table.name} lack the partition columns {missing}"
        )


def _purge_partitions(
    spark: SparkSession, table: Table, keys: Collection[PartitionKey]
) -> None:
    """Truncate the partitions before dropping them, so that path-based reads stay consistent with the catalog."""
    existing_df = read_partitions(spark, table, keys)
    nulls = ", ".join(["NULL"] * (len(existing_df.columns) - len(table.partition_by)))
    params_by_spec = {}
    for key_index, key in enumerate(
        collect_partition_keys(existing_df, table.partition_by)
    ):
        param_names = [
            f"key{key_index}_{column_index}" for column_index in range(len(key))
        ]
        assignments = (
            f"{quote_name(name)} = :{param}"
            for name, param in zip(table.partition_by, param_names)
        )
        params_by_spec[f"PARTITION ({', '.join(assignments)})"] = dict(
            zip(param_names, key), name=table.name
        )

    def truncate(spec: str) -> None:
        spark.sql(
            f"INSERT OVERWRITE IDENTIFIER(:name) {spec} SELECT {nulls} LIMIT 0",
            params_by_spec[spec],
        )

    if params_by_spec:
        *concurrent_specs, last_spec = params_by_spec
        with settings(spark, _new_attempt_settings()):
            with settings(spark, _CONCURRENT_INSERT_SETTINGS), ThreadPoolExecutor(
                _MAX_CONCURRENT_INSERTS
            ) as pool:
                # Wrap each insert separately so it gets its own copy of the caller's job group and local properties.
                futures = [
                    pool.submit(inheritable_thread_target(spark)(truncate), spec)
                    for spec in concurrent_specs
                ]
                for future in futures:
                    future.result()
            truncate(last_spec)
        all_params = {
            param: value
            for params in params_by_spec.values()
            for param, value in params.items()
        }
        spark.sql(
            f"ALTER TABLE IDENTIFIER(:name) DROP {', '.join(params_by_spec)}",
            all_params,
        )
