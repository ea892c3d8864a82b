"""Spark session setup and configuration. The library works with any session; ``build_session`` is a convenience."""

import sys
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# Spark's default file open cost is 4 MB, equivalent to 300,000 rides. With many small files, that default packs all
# the files of a skewed date partition into one task.
_FILE_SPLIT_SETTINGS = {"spark.sql.files.openCostInBytes": "256k"}
# In local mode, parallel partition discovery (one task per directory) only adds overhead.
_LOCAL_LISTING_SETTINGS = {
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "10000"
}

# Rides take 20 times their Parquet size in memory, so a split holds up to 400,000 rides, or 100 MB in memory.
MAX_SPLIT_BYTES = 4 * 1024**2


def build_session(
    app_name: str = "ridelog", overrides: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. Configure the master, memory and catalog through ``spark-submit`` or ``overrides``."""
    spark = (
        SparkSession.builder.appName(app_name)
        .config(map={**_DEFAULTS, **(overrides or {})})
        .getOrCreate()
    )
    for key, value in get_scan_settings(spark).items():
        spark.conf.set(key, value)
    return spark


def is_local(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode."""
    return spark.sparkContext.master.startswith("local")


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def get_scan_settings(spark: SparkSession) -> dict[str, str]:
    """Return the default file listing and split settings, excluding any already set on the session."""
    return filter_unset_settings(
        spark,
        _FILE_SPLIT_SETTINGS | (_LOCAL_LISTING_SETTINGS if is_local(spark) else {}),
    )


def get_small_split_settings(spark: SparkSession) -> dict[str, str]:
    """Return settings that cap the session's split size at ``MAX_SPLIT_BYTES``, for tasks that buffer all input."""
    configured_bytes = (
        spark._jsparkSession.sessionState().conf().filesMaxPartitionBytes()
    )
    return {
        "spark.sql.files.maxPartitionBytes": str(min(configured_bytes, MAX_SPLIT_BYTES))
    }


def get_size_setting(spark: SparkSession, key: str) -> int | None:
    """Return a size setting in bytes, or ``None`` if it is not explicitly set."""
    size = spark.conf.get(key, None)
    return (
        None
        if size is None
        else spark._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes(size)
    )


def filter_unset_settings(
    spark: SparkSession, defaults: Mapping[str, str]
) -> dict[str, str]:
    """Return the entries of ``defaults`` that are not explicitly set on the session."""
    return {
        key: value
        for key, value in defaults.items()
        if spark.conf.get(key, None) is None
    }


def estimate_input_bytes(df: DataFrame) -> int:
    """Estimate the input size from Spark's plan statistics. Suitable for sizing tasks, but not a guaranteed bound."""
    leaf_nodes = df._jdf.queryExecution().optimizedPlan().collectLeaves()
    try:
        return sum(
            leaf_nodes.apply(index).stats().sizeInBytes()
            for index in range(leaf_nodes.size())
        )
    except (
        ValueError
    ):  # After hundreds of joins, a checkpoint's estimate exceeds Python's digit limit for int parsing.
        return sys.maxsize


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    """Apply SQL settings within a ``with`` block and restore the previous values on exit."""
    previous_values = {key: spark.conf.get(key, None) for key in values}
    try:
        for key, value in values.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in previous_values.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
