"""Tests that check queries on a small synthetic ride dataset against hand-calculated results."""

from datetime import date, datetime
from decimal import Decimal

import pytest

from ridelog.queries import (
    exploration,
    models,
    quality,
    refreshes,
    streams,
    summaries,
    usage,
)
from ridelog.sources import datasets
from tests import samples
from tests.compare import assert_same_rows, to_multiset
from tests.samples import message, ride

# 30 April and 7 and 14 May 2024 are Tuesdays, and 1 May is a Wednesday.
EXPORT_ROWS = [
    ride("04-30-2024 23:30", "10", origin="A", destination="B", end="05-01-2024 00:30"),
    ride("05-01-2024 00:10", "4", origin="A", destination="B", end="05-01-2024 00:30"),
    ride(
        "05-01-2024 00:30", "n/d", origin="A", destination="A", end="05-01-2024 00:40"
    ),
    ride("05-07-2024 08:00", "1", origin="B", destination=None),
    ride("05-14-2024 08:00", "2", origin="A", destination="B"),
    ride("05-14-2024 09:00", "2", "Pessoal", "Lazer", "A", "B"),
    ride("05-14-2024 10:00", "8", " ", None, None, "B"),
    ride("05-14-2024 11:00", None, origin="C", destination="C"),
]
BATCH_ROWS = [
    (1, *ride("05-01-2024 08:00", "3", "Pessoal")),
    (1, *ride("05-14-2024 08:00", "6")),
    (2, *ride("04-30-2024 08:00", "99")),
    (2, *ride("05-01-2024 08:00", "99")),
    (2, *ride("05-07-2024 08:00", "99")),
    (2, *ride("05-20-2024 08:00", "99")),
    (3, *ride("05-07-2024 08:00", "7", "Pessoal")),
    (3, *ride(None)),
]
FEED_MESSAGES = [
    message(1, 1, "2024-05-06 08:20:00", "05-06-2024 08:10", "40", origin="A"),
    message(1, 1, "2024-05-06 08:20:00", "05-06-2024 08:10", "40", origin="A"),
    message(2, 1, "2024-05-07 08:41:00", "05-06-2024 08:40", "4", origin="A"),
    message(3, 2, "2024-05-06 08:50:00", "05-06-2024 08:45", "1", "Pessoal", None, "A"),
    message(4, 3, "2024-05-06 08:55:00", "soon", "far", None, origin="A"),
]


@pytest.fixture(scope="module")
def run(spark, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("worked")
    samples.write_datasets(data_dir)
    samples.write_parquet_rows(
        data_dir / f"{datasets.EXPORT}.parquet", EXPORT_ROWS, samples.RIDE_FIELDS
    )
    samples.write_parquet_rows(
        data_dir / f"{datasets.BATCHES}.parquet", BATCH_ROWS, samples.BATCH_FIELDS
    )
    samples.write_parquet_rows(
        data_dir / f"{datasets.FEED}.parquet", FEED_MESSAGES, samples.FEED_FIELDS
    )
    return lambda query: query(spark, str(data_dir))


def test_peak_concurrency_counts_overnight_ride_on_both_days_with_exclusive_end(run):
    assert to_multiset(run(usage.peak_concurrent_rides)) == to_multiset(
        [
            (date(2024, 4, 30), 1, datetime(2024, 4, 30, 23, 30)),
            (date(2024, 5, 1), 2, datetime(2024, 5, 1, 0, 10)),
        ]
    )


def test_unusual_demand_days(run):
    assert sorted(run(usage.unusual_demand_days).collect()) == [
        ("2024-04-30", 1, 1, 0, "usual"),
        ("2024-05-01", 2, 2, 0, "usual"),
        ("2024-05-07", 1, 1, 0, "usual"),
        ("2024-05-14", 3, 1, 0, "high"),
    ]


def test_duration_and_speed(run):
    assert sorted(run(usage.daily_duration_speed).collect()) == [
        ("2024-04-30", 1, 0, 60, 60, 10),
        ("2024-05-01", 2, 0, 15, 20, 12),
        ("2024-05-07", 0, 1, None, None, None),
        ("2024-05-14", 0, 3, None, None, None),
    ]


def test_flow_balance(run):
    assert sorted(run(usage.place_flow_balance).collect()) == [
        ("A", 5, 1, 1, -4, 2),
        ("B", 1, 5, 0, 4, 0),
    ]


def test_daily_features(run):
    expected = [
        ("2024-04-30", 2, 1, 1.0, 1.0, 0, 0, 0.0, 1),
        ("2024-05-01", 3, 2, 1.0, 1.0, 1, 0, 1 / 7, 2),
        ("2024-05-07", 2, 1, 1.0, 1.0, 0, 1, 3 / 7, 3),
        ("2024-05-14", 2, 3, 1 / 3, 1 / 3, 0, 1, 1 / 7, 6),
    ]
    assert_same_rows(run(summaries.daily_model_features).collect(), expected)


def test_period_rollup_averages_over_rides(run):
    assert sorted(run(summaries.period_rollup).filter("grain != 'day'").collect()) == [
        ("month", "2024-04", 1, 1, 0, 10, 10, 10, 1, 0),
        ("month", "2024-05", 6, 4, 1, 8, 1, Decimal("3.40"), 4, 1),
        ("total", "all", 7, 5, 1, 10, 1, Decimal("4.50"), 5, 1),
        ("year", "2024", 7, 5, 1, 10, 1, Decimal("4.50"), 5, 1),
    ]


def test_fare_summary(run):
    summary_df = run(summaries.summary_of_named_columns)
    fare = Decimal("21.50")
    assert summary_df.columns[:5] == [
        "dt_corrida",
        "qt_corr",
        "qt_cartao",
        "qt_faturado",
        "vl_max_valor",
    ]
    assert sorted(summary_df.collect()) == [
        ("2024-03-27", 1, 0, 0, fare, fare, fare, 1, 0),
        ("2024-04-02", 1, 1, 0, None, None, None, 0, 1),
    ]


def test_missing_days(run):
    gaps = [
        (date(2024, 5, 2), date(2024, 5, 6), 5),
        (date(2024, 5, 8), date(2024, 5, 13), 6),
    ]
    assert sorted(run(quality.missing_days).collect()) == gaps


def test_column_profile(run):
    profile = {row[0]: row[1:] for row in run(quality.column_profile).collect()}
    assert profile["categoria"] == (3, 1, 7, "Negocio", 6)
    assert profile["distancia"] == (7, 0, 3, "2", 2)
    assert profile["data_inicio"] == (8, 0, 16, "04-30-2024 23:30", 1)


def test_reconciliation(run):
    counts_by_day = {
        row[0]: row[1:] for row in run(quality.layer_reconciliation).collect()
    }
    assert (counts_by_day["2024-05-01"], counts_by_day["2024-05-14"]) == (
        (2, 0, 2, 0, 0, 1),
        (4, 1, 3, 1, 1, 0),
    )


def test_association_rules(run):
    # Five of the six rides with a purpose go to a meeting, and they are the five business rides.
    rules = run(models.usage_association_rules).collect()
    assert_same_rows(rules, [("negocio", None, None, "reunião", 5, 5, 1.0, 1.2)])


def test_overwrite_scope(run):
    scopes = [(1, 2, 2, 5, 4, 1), (2, 4, 1, 4, 4, 4), (3, 1, 1, 1, 0, 0)]
    assert sorted(run(refreshes.partition_filter_scope).collect()) == scopes


def test_delivery_rollback_restores_keeps_and_removes_day_partitions(run):
    assert sorted(
        run(refreshes.withdraw_delivery)
        .select("dt_refe", "batch_no", "vl_max_dist")
        .collect()
    ) == [
        ("2024-04-30", None, 10),
        ("2024-05-01", 1, 3),
        ("2024-05-07", 3, 7),
        ("2024-05-14", 1, 6),
    ]


def test_explore_stored_layers_reports_counts_and_prints_schema(run, capsys):
    actual = {
        row[:2]: row.amount for row in run(exploration.explore_stored_layers).collect()
    }
    assert actual == {
        **{("rows", "bronze"): 2, ("rows", "silver"): 5, ("rows", "gold"): 5},
        **{
            ("category", "negocio"): 4,
            ("category", "pessoal"): 1,
            ("personal_day", "2024-05-07"): 1,
        },
        **{
            ("partition", f"2024-{day}"): 1
            for day in ("04-30", "05-01", "05-07", "05-14", "05-20")
        },
        **{
            ("business_day", f"2024-{day}"): 1
            for day in ("04-30", "05-01", "05-14", "05-20")
        },
    }
    assert "vl_avg_dist: decimal(17,2)" in capsys.readouterr().out


def test_streaming_deduplication_and_late_routing(run):
    assert sorted(
        row.message_id for row in run(streams.stream_deduplicate_messages).collect()
    ) == [1, 2, 3, 4]
    assert sorted(run(streams.stream_late_routing).collect()) == [
        (1, "timely", "2024-05-06", 600),
        (2, "late", "2024-05-06", 86_460),
        (3, "timely", "2024-05-06", 300),
        (4, "invalid", None, None),
    ]


def test_streaming_ride_upsert_and_summaries(run):
    assert sorted(
        run(streams.stream_ride_upsert).select("ride_id", "distancia").collect()
    ) == [(1, "4"), (2, "1")]
    assert run(streams.stream_gold_daily).collect() == [
        ("2024-05-06", 2, 1, 1, 4, 1, Decimal("2.50"), 1, 0)
    ]
    latest_by_day = {
        row.dt_refe[5:]: (row.batch_no, row.vl_max_dist)
        for row in run(streams.stream_day_refresh).collect()
    }
    assert latest_by_day == {
        "04-30": (2, 99),
        "05-01": (2, 99),
        "05-07": (3, 7),
        "05-14": (1, 6),
        "05-20": (2, 99),
    }


def test_streaming_demand_and_quality_counts(run):
    demand = {
        f"{row.window_start:%H:%M}": row.rides
        for row in run(streams.stream_place_demand).collect()
    }
    assert demand == {"07:30": 1, "08:00": 2, "08:30": 2}
    hourly_counts = [
        (datetime(2024, 5, 6, 8), 4, 3, 1, 1, 1),
        (datetime(2024, 5, 7, 8), 1, 1, 0, 0, 0),
    ]
    assert sorted(run(streams.stream_quality_monitor).collect()) == hourly_counts
