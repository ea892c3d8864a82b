"""Incremental refresh queries that show how later deliveries affect previously loaded days."""

from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from ridelog.operators.cleaning import clean_rides, with_ride_kind
from ridelog.operators.deliveries import (
    compare_overwrite_scopes,
    diff_redeliveries,
    summary_as_of,
)
from ridelog.operators.summary import daily_summary
from ridelog.plans import refresh, retention, withdrawal
from ridelog.plans.job import run_stage
from ridelog.plans.layout import read_gold, create_scratch_layout
from ridelog.plans.records import read_history, record_history
from ridelog.queries import sql
from ridelog.queries.inputs import (
    read_batch_rides,
    read_export_rides,
    create_gold_layout,
    create_silver_layout,
)
from ridelog.queries.storage import CORRECTED_RIDES, MARCH_CORRECTION
from ridelog.schema import DAY, MEASURES
from ridelog.sinks.tables import write_table
from ridelog.sources.datasets import (
    FEED,
    read_all_deliveries,
    list_batch_numbers,
    iter_deliveries,
    select_batch,
    read_dataset,
)
from ridelog.sources.literals import create_literal_df
from ridelog.sources.tables import read_table

_OUTCOME_SCHEMA = (
    "batch_no int, dt_refe string, stored_rows bigint, new_rows bigint, outcome string"
)


def silver_day_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return silver after each delivery overwrites only the day partitions for which it has cleaned rides."""
    silver = create_scratch_layout(spark).silver
    for delivery in iter_deliveries(spark, data_dir):
        write_table(clean_rides(delivery), silver)
    return read_table(spark, silver)


SILVER_DAY_REFRESH_SQL = (
    f"SELECT {sql.RIDE_COLUMNS}, dt_refe FROM {sql.newest(sql.DELIVERED_RIDES)}"
)


def refresh_two_key_partitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """A table partitioned by day and ride kind after every delivery has replaced exactly the pairs that it holds."""
    table = create_scratch_layout(spark).table("rides_by_kind", [DAY, "ride_kind"])
    for delivery in iter_deliveries(spark, data_dir):
        write_table(with_ride_kind(clean_rides(delivery)), table)
    return read_table(spark, table)


_RIDES_BY_KIND = f"""(
    SELECT *, CASE WHEN categoria IN ('negocio', 'pessoal') THEN categoria ELSE 'outra' END AS ride_kind
    FROM {sql.DELIVERED_RIDES})"""

REFRESH_TWO_KEY_PARTITIONS_SQL = f"""
SELECT {sql.RIDE_COLUMNS}, dt_refe, ride_kind FROM {sql.newest(_RIDES_BY_KIND, "dt_refe, ride_kind")}"""


def partition_filter_scope(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the existing rides each delivery would overwrite when filtering by day, value lists or key pairs."""
    return compare_overwrite_scopes(
        read_export_rides(spark, data_dir), read_batch_rides(spark, data_dir)
    )


PARTITION_FILTER_SCOPE_SQL = f"""
WITH stored AS {sql.EXPORT_RIDES},
keys AS (
    SELECT batch_no, list(DISTINCT dt_refe) AS days, list(DISTINCT categoria) AS categories,
        list(DISTINCT [dt_refe, categoria]) AS pairs
    FROM {sql.BATCH_RIDES} GROUP BY batch_no)
SELECT batch_no, len(days) AS day_keys, len(categories) AS category_keys, count(dt_refe) AS rows_by_day,
    count(dt_refe) FILTER (list_contains(categories, categoria)) AS rows_by_lists,
    count(dt_refe) FILTER (list_contains(pairs, [dt_refe, categoria])) AS rows_by_pairs
FROM keys LEFT JOIN stored ON list_contains(days, dt_refe)
GROUP BY ALL"""


def gold_refresh_changed_days(
    spark: SparkSession, data_dir: str, batch_no: int = 1
) -> DataFrame:
    """Refresh gold from one batch and return its daily summaries, marked ``inserted``, ``updated`` or ``unchanged``."""
    layout = create_gold_layout(spark, data_dir)
    return refresh.refresh_days(
        select_batch(read_batch_rides(spark, data_dir), batch_no), layout
    )


GOLD_REFRESH_CHANGED_DAYS_SQL = f"""
WITH stored AS ({sql.summary(sql.EXPORT_RIDES)}),
fresh AS ({sql.summary(f"{sql.BATCH_RIDES} WHERE batch_no = 1")})
SELECT *, CASE WHEN dt_refe NOT IN (SELECT dt_refe FROM stored) THEN 'inserted'
    WHEN dt_refe IN (SELECT dt_refe FROM (FROM fresh INTERSECT FROM stored)) THEN 'unchanged'
    ELSE 'updated' END AS outcome
FROM fresh"""


def gold_merge_late_rides(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return gold after merging late-arriving rides from the feed with the initial export."""
    layout = create_gold_layout(spark, data_dir)
    refresh.merge_late_rides(read_dataset(spark, data_dir, FEED), layout)
    return read_gold(spark, layout)


GOLD_MERGE_LATE_RIDES_SQL = sql.summary(
    f"(FROM {sql.EXPORT_RIDES} UNION ALL BY NAME FROM {sql.FEED_RIDES})"
)


def gold_after_correction(
    spark: SparkSession,
    data_dir: str,
    condition: str = MARCH_CORRECTION,
    batch_no: int = 1,
) -> DataFrame:
    """Return gold after one batch replaces the silver rides matching ``condition``. Days left empty are deleted."""
    layout = create_gold_layout(spark, data_dir)
    refresh.correct_rides(
        select_batch(read_batch_rides(spark, data_dir), batch_no).filter(condition),
        layout,
        condition,
    )
    return read_gold(spark, layout)


GOLD_AFTER_CORRECTION_SQL = sql.summary(CORRECTED_RIDES)


def stale_gold_days(spark: SparkSession, data_dir: str, batch_no: int = 1) -> DataFrame:
    """Write one batch to silver only and return the days that are missing or outdated in gold."""
    layout = create_gold_layout(spark, data_dir)
    write_table(
        select_batch(read_batch_rides(spark, data_dir), batch_no), layout.silver
    )
    return refresh.find_stale_days(spark, layout)


STALE_GOLD_DAYS_SQL = f"""
WITH stored AS ({sql.summary(sql.EXPORT_RIDES)}),
wrong AS ({sql.summary(f"{sql.BATCH_RIDES} WHERE batch_no = 1")} EXCEPT FROM stored)
SELECT dt_refe, if(stored.qt_corr IS NULL, 'missing', 'outdated') AS fault,
    stored.qt_corr AS stored_rides, wrong.qt_corr AS correct_rides
FROM wrong LEFT JOIN stored USING (dt_refe)"""


def gold_change_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the daily summary's SCD Type 2 history table from all deliveries in a single pass and return it."""
    layout = create_scratch_layout(spark)
    rides = clean_rides(read_all_deliveries(spark, data_dir)).withColumnRenamed(
        "run_no", "from_run"
    )
    record_history(daily_summary(rides, also_by=["from_run"]), layout)
    return read_history(spark, layout)


GOLD_CHANGE_HISTORY_SQL = f"""
WITH opened AS (
    SELECT *, row({sql.MEASURES}) AS measures FROM ({sql.summary(sql.DELIVERED_RIDES, "dt_refe, run_no")})
    QUALIFY measures IS DISTINCT FROM lag(measures) OVER (PARTITION BY dt_refe ORDER BY run_no))
SELECT dt_refe, run_no AS from_run, lead(run_no) OVER (PARTITION BY dt_refe ORDER BY run_no) AS to_run, {sql.MEASURES}
FROM opened"""


def gold_as_of_run(spark: SparkSession, data_dir: str, run_no: int = 2) -> DataFrame:
    """Return the point-in-time daily summary as of the given run, read from the history table."""
    return summary_as_of(gold_change_history(spark, data_dir), run_no)


GOLD_AS_OF_RUN_SQL = sql.summary(sql.newest(f"{sql.DELIVERED_RIDES} WHERE run_no <= 2"))


def refresh_shrink_guard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the silver refresh outcome per batch and day: ``added``, ``replaced`` or ``held`` (too few rows)."""
    layout = create_silver_layout(spark, data_dir)
    batches = read_batch_rides(spark, data_dir)
    outcome_dfs = [
        refresh.refresh_with_shrink_guard(
            select_batch(batches, batch_no), layout, refresh.ShrinkGuard(batch_no)
        )
        for batch_no in list_batch_numbers(batches)
    ]
    return reduce(
        DataFrame.unionByName,
        outcome_dfs,
        create_literal_df(spark, [], _OUTCOME_SCHEMA),
    )


REFRESH_SHRINK_GUARD_SQL = f"""
WITH days AS (SELECT run_no, batch_no, dt_refe, count(*) AS new_rows FROM {sql.DELIVERED_RIDES} GROUP BY ALL),
earlier AS (
    SELECT *, list(new_rows) OVER (
        PARTITION BY dt_refe ORDER BY run_no ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS sizes
    FROM days)
SELECT batch_no, dt_refe,
    list_reduce(list_concat([0::BIGINT], sizes), lambda kept, sent: if(2 * sent < kept, kept, sent)) AS stored_rows,
    new_rows,
    CASE WHEN stored_rows = 0 THEN 'added' WHEN 2 * new_rows < stored_rows THEN 'held' ELSE 'replaced' END AS outcome
FROM earlier WHERE run_no > 0"""


def redelivery_row_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rides added or removed for each redelivered day, compared with its previous delivery."""
    return diff_redeliveries(
        read_export_rides(spark, data_dir), read_batch_rides(spark, data_dir)
    )


REDELIVERY_ROW_DIFF_SQL = f"""
WITH rides AS {sql.DELIVERED_RIDES},
resent AS (
    SELECT *, lag(run_no) OVER (PARTITION BY dt_refe ORDER BY run_no) AS earlier_run
    FROM (SELECT DISTINCT run_no, batch_no, dt_refe FROM rides) QUALIFY earlier_run IS NOT NULL)
SELECT resent.batch_no, {sql.RIDE_COLUMNS}, rides.dt_refe,
    count(*) FILTER (rides.run_no = earlier_run) AS old_copies,
    count(*) FILTER (rides.run_no = resent.run_no) AS new_copies
FROM resent JOIN rides ON rides.dt_refe = resent.dt_refe AND rides.run_no IN (resent.run_no, earlier_run)
GROUP BY ALL HAVING old_copies <> new_copies"""


def withdraw_delivery(
    spark: SparkSession, data_dir: str, batch_no: int = 2
) -> DataFrame:
    """Load all batches, roll back the given one, and return gold with each day's source batch."""
    layout = create_silver_layout(spark, data_dir)
    batches = read_batch_rides(spark, data_dir)
    for current_batch_no in list_batch_numbers(batches):
        withdrawal.deliver_days(
            select_batch(batches, current_batch_no), layout, current_batch_no
        )
    run_stage(spark, layout, "gold")
    withdrawal.withdraw(spark, layout, batch_no)
    gold_with_batch_df = read_gold(spark, layout).join(
        withdrawal.get_source_batch_by_day(spark, layout), DAY, "left"
    )
    return gold_with_batch_df.select(DAY, "batch_no", *MEASURES)


WITHDRAW_DELIVERY_SQL = sql.summary(
    sql.newest(f"{sql.DELIVERED_RIDES} WHERE batch_no IS DISTINCT FROM 2"),
    "dt_refe, batch_no",
)


def silver_retention(
    spark: SparkSession, data_dir: str, cutoff: date = date(2024, 1, 1)
) -> DataFrame:
    """Archive the days before ``cutoff`` and return daily ride counts for silver, the archive and gold."""
    layout = create_gold_layout(spark, data_dir)
    retention.archive_days(spark, layout, cutoff)
    run_stage(spark, layout, "gold")
    return retention.count_retained_rides(spark, layout)


SILVER_RETENTION_SQL = f"""
SELECT dt_refe, count(*) FILTER (NOT expired) AS silver_rides, count(*) FILTER (expired) AS archived_rides,
    count(*) AS gold_rides
FROM (SELECT dt_refe, coalesce({sql.REAL_DATE} < DATE '2024-01-01', false) AS expired FROM {sql.EXPORT_RIDES})
GROUP BY dt_refe"""
