"""Tests that the skew helpers return correct results and distribute hot keys across tasks."""

import math
import random
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from ridelog.errors import ProcessingError
from ridelog.operators.duplicates import count_copies
from ridelog.operators.ranking import exact_percentiles
from ridelog.operators.routes import implausible_distances, route_medians
from ridelog.operators.skew import BROADCAST_LIMIT_SETTING, join_lookup, repeat_rows
from ridelog.scratch import materialize, ensure_checkpoint_dir
from ridelog.session import settings
from ridelog.sinks.tables import write_table
from ridelog.sources.literals import create_literal_df
from ridelog.sources.tables import read_table
from tests.compare import to_multiset

NO_COALESCE_SETTINGS = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


@pytest.fixture
def skewed(spark):
    """Return 30,000 rows: a third are duplicates with key 0, a third have a null key, and the rest have unique keys."""
    key = F.when(F.col("id") % 3 == 0, 0).when(F.col("id") % 3 == 1, F.col("id"))
    return spark.range(0, 30_000, numPartitions=16).select(
        key.alias("key"), F.lit("same").alias("payload")
    )


@pytest.mark.parametrize("how", ["inner", "left"])
def test_join_is_salted_when_lookup_exceeds_broadcast_limit(spark, skewed, how):
    lookup = materialize(
        spark.range(15_000).select(
            F.col("id").alias("key"), (F.col("id") * 2).alias("found")
        )
    )
    with settings(
        spark,
        {BROADCAST_LIMIT_SETTING: str(lookup.size_bytes - 1)} | NO_COALESCE_SETTINGS,
    ):
        rows = (
            join_lookup(skewed, lookup, ["key"], how)
            .withColumn("task", F.spark_partition_id())
            .collect()
        )
    assert to_multiset(row[:-1] for row in rows) == to_multiset(
        skewed.join(lookup.rows, "key", how)
    )
    assert len({row.task for row in rows if row.key == 0}) >= 4


@pytest.mark.parametrize(
    ("threshold", "salted"), [("1k", True), ("1m", False), ("-1", False)]
)
def test_session_threshold_limits_broadcast_size(spark, skewed, threshold, salted):
    lookup = materialize(spark.range(1000).toDF("key"))
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": threshold}):
        assert (
            "_salt"
            in join_lookup(skewed, lookup, ["key"])._jdf.queryExecution().toString()
        ) == salted


def test_hot_partition_is_written_by_multiple_tasks(spark, layout):
    table = layout.table("hot", ["day"])
    ids_df = spark.range(0, 30_000, numPartitions=8)
    df = ids_df.selectExpr("sha(string(id)) AS n", "if(id % 2 = 0, 0, id % 20) AS day")
    with settings(spark, {"spark.sql.adaptive.advisoryPartitionSizeInBytes": "150k"}):
        write_table(df, table)
    file_counts = dict(
        read_table(spark, table)
        .groupBy("day")
        .agg(F.count_distinct("_metadata.file_name"))
        .collect()
    )
    assert file_counts.pop(0) >= 4 and set(file_counts.values()) == {1}


def test_mid_sized_write_parallelizes_hot_partition(spark, layout):
    table = layout.table("hot", ["day"])
    write_table(
        spark.range(0, 400_000, numPartitions=8).selectExpr(
            "sha(string(id)) AS n", "0 AS day"
        ),
        table,
    )
    assert len(read_table(spark, table).inputFiles()) >= min(
        spark.sparkContext.defaultParallelism, 3
    )


def test_route_medians_and_outliers_on_skewed_routes(spark):
    is_hot_route = F.col("id") < 20_001
    rides_df = spark.range(20_011).select(
        F.when(is_hot_route, "hub")
        .otherwise((F.col("id") % 2).cast("string"))
        .alias("local_inicio"),
        F.lit("centre").alias("local_fim"),
        F.lit("any").alias("data_inicio"),
        F.when(F.col("id").isin(0, 20_010), 1)
        .otherwise(F.col("id") + 100_000)
        .cast("string")
        .alias("distancia"),
    )
    medians = [
        ("hub", "centre", 20_001, 110_000),
        ("0", "centre", 5, 120_004),
        ("1", "centre", 5, 120_005),
    ]
    assert to_multiset(route_medians(rides_df)) == to_multiset(medians)
    outliers_df = implausible_distances(rides_df).select(
        "local_inicio", "distance", "route_median"
    )
    assert to_multiset(outliers_df) == to_multiset(
        [("hub", 1, 110_000), ("0", 1, 120_004)]
    )


def test_repeat_rows_distributes_large_counts_across_tasks(spark):
    counts_df = create_literal_df(
        spark,
        [("none", 0), ("few", 2), ("many", 100_001)],
        "name string, copies bigint",
    )
    with settings(spark, NO_COALESCE_SETTINGS):
        repeated_df = repeat_rows(counts_df, "copies").withColumn(
            "task", F.spark_partition_id()
        )
        stats_df = repeated_df.groupBy("name").agg(
            F.count("*"), F.count_distinct("task")
        )
        actual = {row[0]: row[1:] for row in stats_df.collect()}
    assert actual.keys() == {"few", "many"} and actual["few"] == (2, 1)
    assert actual["many"][0] == 100_001 and actual["many"][1] >= 4


def test_exact_percentiles_match_nearest_rank(spark):
    rng = random.Random(1)
    groups = {
        "wide": [Decimal(rng.randint(-(10**9), 10**9)) / 1000 for _ in range(500)],
        "narrow": [100 + Decimal(rng.randint(0, 50)) / 10**6 for _ in range(301)],
        "single": [Decimal(0)],
    }
    rows = [(name, str(value)) for name, values in groups.items() for value in values]
    df = create_literal_df(
        spark,
        [*rows, ("single", None), ("void", None)],
        "name string, value decimal(21,6)",
    )
    percents = (1, 50, 99, 100)
    expected = [
        (
            name,
            len(values),
            *[
                sorted(values)[math.ceil(percent * len(values) / 100) - 1]
                for percent in percents
            ],
        )
        for name, values in groups.items()
    ]
    actual_df = exact_percentiles(
        count_copies(df),
        ["name"],
        "value",
        {f"p{percent}": percent for percent in percents},
    )
    assert to_multiset(actual_df) == to_multiset(
        [*expected, ("void", 0, None, None, None, None)]
    )


def test_materialize_reports_row_count_metrics_and_size(spark):
    result = materialize(
        create_literal_df(spark, [("x" * 1000,), (None,)], "text string"),
        filled=F.count("text"),
    )
    assert (result.count, result.metrics) == (2, {"filled": 1})
    assert 1000 < result.size_bytes < 1100


def test_checkpoint_dir_is_required_on_cluster(spark, monkeypatch):
    assert ensure_checkpoint_dir(spark) == spark.conf.get("spark.checkpoint.dir")
    monkeypatch.setattr(type(spark.conf), "get", lambda *_: None)
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    with pytest.raises(ProcessingError, match="spark.checkpoint.dir"):
        ensure_checkpoint_dir(spark)
