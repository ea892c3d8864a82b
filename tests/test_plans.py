"""Tests that physical plans use the optimizations needed to scale to large inputs."""

import re

import pytest

from ridelog.operators.skew import BROADCAST_LIMIT_SETTING
from ridelog.queries import exports, models, quality, refreshes, summaries, usage
from ridelog.session import settings
from ridelog.sinks.tables import write_table
from ridelog.sources.tables import read_partitions
from tests.samples import FIRST_DELIVERY, make_silver_df

NO_BROADCAST_SETTINGS = {
    BROADCAST_LIMIT_SETTING: "0",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}


@pytest.fixture
def plan_of(capsys):
    """Return a function that captures the formatted physical plan of a DataFrame."""

    def capture_plan(df) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    return capture_plan


def test_daily_summary_scans_four_columns_once_without_sorting(
    spark, odd_data, plan_of
):
    plan = plan_of(summaries.daily_summary(spark, odd_data))
    assert re.findall("ReadSchema: struct<(.*)>", plan) == [
        "data_inicio:string,categoria:string,distancia:string,proposito:string"
    ]
    assert (
        "PushedFilters: [IsNotNull(data_inicio), IsNotNull(categoria), IsNotNull(distancia)]"
        in plan
    )
    assert "partial_sum" in plan and "Sort" not in plan and "Python" not in plan


def test_day_lookup_prunes_other_partitions(spark, layout):
    write_table(make_silver_df(spark, FIRST_DELIVERY), layout.silver)
    [file] = read_partitions(
        spark, layout.silver, [("2024-05-07",), ("absent",)]
    ).inputFiles()
    assert "dt_refe=2024-05-07" in file


def test_top_routes_are_limited_before_final_shuffle(spark, odd_data, plan_of):
    assert re.search(
        r"row_number\(\), 10, Partial",
        plan_of(usage.top_routes_per_month(spark, odd_data)),
    )


@pytest.mark.parametrize(
    "query",
    [
        exports.csv_ragged_lines,
        models.usage_association_rules,
        quality.route_distance_outliers,
        refreshes.redelivery_row_diff,
        summaries.longest_rides_per_day,
        usage.purpose_mix,
    ],
)
def test_joins_return_same_rows_with_broadcast_disabled(
    spark, odd_data, plan_of, query
):
    expected = sorted(map(repr, query(spark, odd_data).collect()))
    with settings(spark, NO_BROADCAST_SETTINGS):
        result_df = query(spark, odd_data)
        assert not re.search("Cartesian|NestedLoop", plan_of(result_df))
        assert sorted(map(repr, result_df.collect())) == expected
