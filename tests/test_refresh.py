"""Tests for incremental updates to silver and gold, and for per-run history and audit records."""

from datetime import date
from decimal import Decimal
from pathlib import Path

import pytest

from ridelog.errors import ValidationError
from ridelog.operators.deliveries import summary_as_of
from ridelog.operators.summary import daily_summary
from ridelog.plans import records, refresh, retention, withdrawal
from ridelog.plans.job import JobOptions, StageReport, run_job
from ridelog.plans.layout import read_gold, create_scratch_layout
from ridelog.schema import MESSAGE_SCHEMA
from ridelog.sinks.catalog import drop_table
from ridelog.sinks.changes import replace_where
from ridelog.sinks.tables import write_table
from ridelog.sources.datasets import FEED, read_dataset
from ridelog.sources.tables import read_location, read_table
from tests.compare import to_multiset, counts_and_means
from tests.samples import (
    EXPECTED_AFTER_FIRST,
    EXPECTED_AFTER_SECOND,
    FIRST_DELIVERY,
    SECOND_DELIVERY,
    make_silver_df,
    message,
    make_bronze_df,
    ride,
)
from tests.test_recovery import killed_in


@pytest.fixture(params=[False, True], ids=["gold by day", "compact gold"])
def loaded(spark, request):
    """Return a layout with ``FIRST_DELIVERY`` loaded into silver and gold."""
    layout = create_scratch_layout(spark, compact_gold=request.param)
    refresh.refresh_days(make_silver_df(spark, FIRST_DELIVERY), layout)
    return layout


def test_incremental_gold_refresh_matches_full_rebuild(spark, loaded):
    changes_df = refresh.refresh_days(
        make_silver_df(spark, FIRST_DELIVERY[:1] + SECOND_DELIVERY), loaded
    )
    assert [row.outcome for row in changes_df.orderBy("dt_refe").collect()] == [
        "unchanged",
        "updated",
        "inserted",
    ]
    assert to_multiset(read_gold(spark, loaded)) == to_multiset(
        daily_summary(read_table(spark, loaded.silver))
    )


def test_correction_propagates_to_gold_and_removes_empty_day(spark, loaded):
    condition = "distancia IN ('1', '2', '10')"
    with pytest.raises(ValidationError, match="do not meet"):
        refresh.correct_rides(make_silver_df(spark, SECOND_DELIVERY), loaded, condition)
    assert counts_and_means(read_gold(spark, loaded)) == EXPECTED_AFTER_FIRST
    refresh.correct_rides(make_silver_df(spark, SECOND_DELIVERY[:1]), loaded, condition)
    assert counts_and_means(read_gold(spark, loaded)) == {"2024-05-07": (2, 7)}


def test_stale_days_are_found_and_repaired(spark, loaded):
    replace_where(make_silver_df(spark, SECOND_DELIVERY), loaded.silver, "true")
    expected_stale_days = [
        ("2024-05-06", "orphaned", 1, None),
        ("2024-05-07", "outdated", 2, 1),
        ("2024-05-08", "missing", None, 1),
    ]
    assert to_multiset(refresh.repair_stale_days(spark, loaded)) == to_multiset(
        expected_stale_days
    )
    assert counts_and_means(read_gold(spark, loaded)) == {
        "2024-05-07": (1, 10),
        "2024-05-08": (1, 20),
    }
    assert refresh.find_stale_days(spark, loaded).isEmpty()


def test_merge_late_rides_is_idempotent(spark, layout, odd_data):
    write_table(
        make_silver_df(
            spark, [ride("03-10-2024 02:30", "5"), ride("03-10-2024 08:00", "6")]
        ),
        layout.silver,
    )
    assert [
        refresh.merge_late_rides(read_dataset(spark, odd_data, FEED), layout)
        for _ in range(2)
    ] == [5, 0]
    assert counts_and_means(read_gold(spark, layout))["2024-03-10"] == (
        3,
        Decimal("5.33"),
    )


def test_merge_updates_moves_and_deletes_rides_without_reading_other_partitions(
    spark, loaded
):
    def merge(sent_at: str, *versions) -> int:
        messages = [
            message(hash((sent_at, ride_id)), ride_id, sent_at, *fields)
            for ride_id, *fields in versions
        ]
        return refresh.merge_late_rides(
            spark.createDataFrame(messages, MESSAGE_SCHEMA), loaded
        )

    # Corrupt the 2024-05-06 partition's file so that any attempt to read it fails.
    next(Path(loaded.silver.location).glob("dt_refe=2024-05-06/part-*")).write_bytes(
        b"unreadable"
    )
    original_rides = [
        (1, "05-07-2024 10:00", "500"),
        (2, "05-08-2024 10:00", "7"),
        (3, "05-07-2024 11:00", "9"),
    ]
    corrected_rides = [
        (1, "05-07-2024 10:00", "6"),
        (2, "05-09-2024 10:00", "7"),
        (3, "05-07-2024 11:00", None),
    ]
    assert merge("2024-05-10", *original_rides) == 3
    with killed_in(refresh, "rebuild_gold_days", lambda *_: None):
        merge("2024-05-11", *corrected_rides)
    assert [
        merge("2024-05-11", *corrected_rides),
        merge("2024-05-10", *original_rides),
    ] == [0, 0]
    expected = {"2024-05-06": (1, 1), "2024-05-07": (3, 4), "2024-05-09": (1, 7)}
    assert counts_and_means(read_gold(spark, loaded)) == expected


def test_interrupted_archiving_resumes_without_duplicating_rides(spark, layout):
    expired_rides = [*FIRST_DELIVERY[:1] * 2, ride("01-01-1970 00:00")]
    retained_rides = [*FIRST_DELIVERY[1:3], ride("02-30-2020 08:00")]
    refresh.refresh_days(make_silver_df(spark, expired_rides + retained_rides), layout)
    retained_files = set(Path(layout.silver.location).glob("dt_refe=2024-05-07/part-*"))
    with killed_in(retention, "rewrite_partitions", lambda *_: None):
        retention.archive_days(spark, layout, date(2000, 1, 1))
    assert [
        retention.archive_days(spark, layout, date(2024, 5, 7)) for _ in range(2)
    ] == [2, 0]
    assert to_multiset(read_table(spark, layout.archive)) == to_multiset(
        make_silver_df(spark, expired_rides)
    )
    for read in (read_table, read_location):
        assert to_multiset(read(spark, layout.silver)) == to_multiset(
            make_silver_df(spark, retained_rides)
        )
    assert (
        set(Path(layout.silver.location).glob("dt_refe=2024-05-07/part-*"))
        == retained_files
    )
    assert refresh.find_stale_days(spark, layout).isEmpty()


def test_batches_roll_back_in_any_order_after_reruns_and_crashes(spark, layout):
    for batch_no, rides in [
        (None, FIRST_DELIVERY),
        (1, SECOND_DELIVERY),
        (1, SECOND_DELIVERY),
        (2, [ride("05-07-2024 08:00", "30")]),
    ]:
        run_job(
            spark,
            layout,
            make_bronze_df(spark, rides),
            options=JobOptions(withdrawable_as=batch_no),
        )
    with pytest.raises(ValidationError, match="later 2"):
        withdrawal.deliver_days(make_silver_df(spark, SECOND_DELIVERY), layout, 1)
    for table in (layout.delivered_days, layout.replaced_rides):
        drop_table(spark, table.name)
    with killed_in(withdrawal, "rebuild_gold_days", lambda *_: None):
        withdrawal.withdraw(spark, layout, 1)
    assert [withdrawal.withdraw(spark, layout, batch_no) for batch_no in (1, 1, 9)] == [
        1,
        0,
        0,
    ]
    assert counts_and_means(read_gold(spark, layout)) == {
        "2024-05-06": (1, 1),
        "2024-05-07": (1, 30),
    }
    assert withdrawal.withdraw(spark, layout, 2) == 1
    assert counts_and_means(read_gold(spark, layout)) == EXPECTED_AFTER_FIRST
    assert to_multiset(read_location(spark, layout.silver)) == to_multiset(
        make_silver_df(spark, FIRST_DELIVERY)
    )


def test_shrink_guard_quarantines_rejected_rides(spark, layout):
    write_table(
        make_silver_df(
            spark, [ride("05-06-2024 08:00")] * 3 + [ride("05-07-2024 08:00")] * 2
        ),
        layout.silver,
    )
    outcomes_df = refresh.refresh_with_shrink_guard(
        make_silver_df(spark, FIRST_DELIVERY[:1] + SECOND_DELIVERY),
        layout,
        refresh.ShrinkGuard(4),
    )
    assert [row.outcome for row in outcomes_df.orderBy("dt_refe").collect()] == [
        "held",
        "replaced",
        "added",
    ]
    assert to_multiset(read_table(spark, layout.silver).select("distancia")) == {
        ("5",): 3,
        ("10",): 1,
        ("20",): 1,
    }
    assert read_table(spark, layout.held_rides).select(
        "batch_no", "distancia"
    ).collect() == [(4, "1")]


def test_history_reconstructs_summary_as_of_each_run(spark, layout):
    for run_no, rides in [
        (9, FIRST_DELIVERY),
        (10, FIRST_DELIVERY[:1] + SECOND_DELIVERY),
        (10, FIRST_DELIVERY[:1] + SECOND_DELIVERY),
    ]:
        summary_df = daily_summary(make_silver_df(spark, rides))
        records.record_history(
            summary_df.selectExpr("*", f"{run_no} AS from_run"), layout
        )
        drop_table(spark, layout.gold_history.name)
    history_df = records.read_history(spark, layout)
    assert history_df.count() == 4
    assert [
        counts_and_means(summary_as_of(history_df, run_no)) for run_no in (9, 10)
    ] == [EXPECTED_AFTER_FIRST, EXPECTED_AFTER_SECOND]


def test_restarted_run_upserts_audit_records(spark, layout):
    records.record_audit(
        spark, layout, 7, [StageReport("bronze", 4, 4), StageReport("silver", 3, 3)]
    )
    records.record_audit(
        spark, layout, 7, [StageReport("silver", 3, 5), StageReport("gold", 2, 2)]
    )
    expected = [(7, "bronze", 4, 4), (7, "silver", 3, 5), (7, "gold", 2, 2)]
    assert to_multiset(records.read_audit(spark, layout)) == to_multiset(expected)
