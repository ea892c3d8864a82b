"""Tests that sketches meet their error bounds and samples are exactly sized, deterministic and representative."""

import math
from bisect import bisect_left, bisect_right
from collections import Counter

import pytest
from pyspark.sql import functions as F

from ridelog.operators.sampling import stratified_sample
from ridelog.operators.sketches import frequent_routes
from ridelog.queries import estimates, sql
from tests.compare import to_multiset, fetch_sql_rows
from tests.samples import EXPORT, make_silver_df

RIDES_WITH_ROUTE = f"(FROM {sql.EXPORT_RIDES} WHERE local_inicio IS NOT NULL AND local_fim IS NOT NULL)"


@pytest.fixture(params=["odd", "generated"])
def data_dir(request, odd_data, generated_data) -> str:
    return odd_data if request.param == "odd" else str(generated_data / "sf0.01")


def test_approx_distinct_routes(spark, data_dir):
    exact = fetch_sql_rows(
        data_dir,
        f"""SELECT grain, period_key, count(*), count(DISTINCT (local_inicio, local_fim))
        FROM (SELECT *, unnest(['day', 'month', 'total']) AS grain, unnest([dt_refe, dt_refe[:7], 'all']) AS period_key
            FROM {RIDES_WITH_ROUTE}) GROUP BY ALL""",
    )
    estimated = {
        row[:3]: row.routes_estimate
        for row in estimates.approx_distinct_routes(spark, data_dir).collect()
    }
    assert estimated == pytest.approx({row[:3]: row[3] for row in exact}, rel=0.03)


def test_approx_distance_quantiles(spark, data_dir):
    groups = fetch_sql_rows(
        data_dir,
        f"""SELECT {sql.MONTH_KEY}, categoria, list(distance ORDER BY distance)
        FROM {sql.PARSED_RIDES} WHERE distance IS NOT NULL GROUP BY ALL""",
    )
    estimated = {
        row[:2]: row[2:]
        for row in estimates.approx_distance_quantiles(spark, data_dir).collect()
    }
    assert len(estimated) == len(groups)
    for month, category, distances in groups:
        count, *quantiles = estimated[month, category]
        assert count == len(distances) and quantiles == sorted(quantiles)
        for probability, quantile in zip((0.5, 0.9, 0.99), quantiles):
            assert bisect_left(distances, quantile) <= (probability + 0.001) * count + 1
            assert (
                bisect_right(distances, quantile) >= (probability - 0.001) * count - 1
            )


def test_approx_frequent_routes(spark, data_dir):
    exact = to_multiset(
        fetch_sql_rows(
            data_dir, f"SELECT local_inicio, local_fim FROM {RIDES_WITH_ROUTE}"
        )
    )
    total = exact.total()
    estimated = estimates.approx_frequent_routes(spark, data_dir).collect()
    assert {row[:2] for row in estimated} >= {
        route for route, count in exact.items() if count * 1000 >= total
    }
    for row in estimated:
        assert row.total_rides == total
        assert 0 <= row.rides_estimate - exact[row[:2]] <= total / 4000


def test_route_at_threshold_is_retained_when_sketch_exceeds_capacity(spark):
    origin = F.when(F.col("id") % 100 == 0, "busy").otherwise(
        F.col("id").cast("string")
    )
    rides_df = spark.range(0, 50_000, numPartitions=5).select(
        origin.alias("local_inicio"), F.lit("x").alias("local_fim")
    )
    [route] = frequent_routes(rides_df, one_in=100).collect()
    assert route.local_inicio == "busy" and 500 <= route.rides_estimate <= 625


def test_stratified_sample(spark, data_dir):
    rides = fetch_sql_rows(data_dir, f"FROM {sql.EXPORT_RIDES}")
    sample = estimates.stratified_ride_sample(spark, data_dir).collect()
    stratum_sizes = Counter((row[7], row[2]) for row in rides)
    sample_sizes = Counter((row.dt_refe, row.categoria) for row in sample)

    assert sample_sizes == {
        stratum: math.ceil(size / 10) for stratum, size in stratum_sizes.items()
    }
    assert to_multiset(row[:-1] for row in sample) <= to_multiset(rides)
    weights = {
        stratum: size / sample_sizes[stratum] for stratum, size in stratum_sizes.items()
    }
    assert all(
        row.sample_weight == weights[row.dt_refe, row.categoria] for row in sample
    )
    error = sum(row.sample_weight for row in sample if row.proposito is None) - sum(
        row[6] is None for row in rides
    )
    assert abs(error) / len(rides) <= 2 / math.sqrt(len(sample))


def test_sample_depends_on_seed_but_not_row_order(spark):
    sample = to_multiset(
        stratified_sample(make_silver_df(spark, EXPORT), ["categoria"], one_in=2)
    )
    assert (
        to_multiset(
            stratified_sample(
                make_silver_df(spark, EXPORT[::-1]).repartition(3),
                ["categoria"],
                one_in=2,
            )
        )
        == sample
    )
    assert (
        to_multiset(
            stratified_sample(
                make_silver_df(spark, EXPORT), ["categoria"], one_in=2, seed=1
            )
        )
        != sample
    )


def test_duplicate_rows_are_sampled_proportionally(spark):
    ride_no = F.when(F.col("id") % 3 > 0, F.col("id")).otherwise(0).alias("ride_no")
    rides_df = spark.range(30_000).select(
        ride_no, F.lit("day").alias("dt_refe"), F.lit("any").alias("proposito")
    )
    sample = to_multiset(stratified_sample(rides_df, ["dt_refe"]).select("ride_no"))
    assert sample.total() == 3000
    assert sample.pop((0,)) == pytest.approx(1000, abs=2) and set(sample.values()) == {
        1
    }
