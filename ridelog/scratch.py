"""Materialize intermediate results to shared storage so that they survive executor loss."""

import tempfile
import uuid
from collections.abc import Callable, Mapping
from dataclasses import dataclass, replace
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, MapType, StringType, StructType

from ridelog.errors import ProcessingError
from ridelog.functions.text import quote_name
from ridelog.session import is_local, get_scan_settings, settings

_FIELD_OVERHEAD_BYTES = 24


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``, made ready for ``DataFrame.checkpoint``.

    Where nothing names one, a single-machine session gets a temporary folder. A cluster gets an error, since its
    executors could not see such a folder.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if not is_local(spark):
            raise ProcessingError(
                "set spark.checkpoint.dir to a folder that every executor can reach"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="ridelog-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def generate_unique_name() -> str:
    """Generate a directory, database or view name that is unique across runs."""
    return f"ridelog_{uuid.uuid4().hex}"


def new_scratch_path(spark: SparkSession) -> str:
    """Return a unique path under the checkpoint directory."""
    return f"{ensure_checkpoint_dir(spark)}/{generate_unique_name()}"


@dataclass(frozen=True)
class Materialized:
    """A DataFrame materialized to shared storage, with the metrics collected during the write."""

    rows: DataFrame
    count: int
    size_bytes: int
    metrics: Mapping[str, Any]

    def narrow(self, transform: Callable[[DataFrame], DataFrame]) -> "Materialized":
        """Apply a filter or projection. It must not add data, so that ``size_bytes`` remains an upper bound."""
        return replace(self, rows=transform(self.rows))


def materialize(rows: DataFrame, **metrics: Column) -> Materialized:
    """Compute ``rows`` once into a reliable checkpoint, collecting the row count, size and any additional metrics.

    Metrics are collected in the final stage, where Spark counts each task once even if it is retried.
    """
    ensure_checkpoint_dir(rows.sparkSession)
    return _materialize_with_metrics(
        rows, lambda observed_df: observed_df.checkpoint(), metrics
    )


def materialize_as_parquet(rows: DataFrame, **metrics: Column) -> Materialized:
    """Like ``materialize``, but write to a Parquet directory so that Spark has accurate size statistics.

    A checkpoint inherits its plan's size estimate, and a join's estimate is the product of its input sizes. With
    iterative self-joins, the estimate quickly grows to millions of digits and query planning stalls.
    """
    scratch_path = new_scratch_path(rows.sparkSession)

    def write_and_reload(observed_df: DataFrame) -> DataFrame:
        observed_df.write.parquet(scratch_path)
        return rows.sparkSession.read.schema(rows.schema).parquet(scratch_path)

    return _materialize_with_metrics(rows, write_and_reload, metrics)


def _materialize_with_metrics(
    rows: DataFrame,
    write_fn: Callable[[DataFrame], DataFrame],
    metrics: Mapping[str, Column],
) -> Materialized:
    observation = Observation()
    size = F.expr(
        f"struct(count(*), coalesce(sum({_row_size_sql(rows.schema)}), 0)) AS _size"
    )
    with settings(rows.sparkSession, get_scan_settings(rows.sparkSession)):
        stored_df = write_fn(
            rows.observe(
                observation,
                size,
                *[metric.alias(name) for name, metric in metrics.items()],
            )
        )
    observed_metrics = dict(observation.get)
    return Materialized(stored_df, *observed_metrics.pop("_size"), observed_metrics)


def _row_size_sql(schema: StructType) -> str:
    """Build a SQL expression that estimates a row's in-memory size in bytes, erring on the high side."""
    length_exprs = [
        f"coalesce(octet_length(string({quote_name(field.name)})), 0)"
        for field in schema
        if isinstance(
            field.dataType, (StringType, BinaryType, ArrayType, MapType, StructType)
        )
    ]
    return " + ".join([f"{_FIELD_OVERHEAD_BYTES * len(schema)}L", *length_exprs])
