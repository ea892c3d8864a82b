"""Data quality queries over the initial export."""

from pyspark.sql import DataFrame, SparkSession

from ridelog.operators.duplicates import count_copies
from ridelog.operators.quality import null_counts, profile_columns, reconcile_layers
from ridelog.operators.routes import implausible_distances
from ridelog.operators.timeline import calendar_gaps
from ridelog.queries import sql
from ridelog.queries.inputs import read_export_rides, read_raw_export
from ridelog.schema import RIDE_COLUMNS


def null_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the nulls in each bronze column and the rows that cleaning would drop for missing required values."""
    return null_counts(read_raw_export(spark, data_dir))


_NULL_CHECKS = {name: f"{name} IS NULL" for name in RIDE_COLUMNS} | {
    "required": f"NOT {sql.HAS_REQUIRED_VALUES}"
}

NULL_AUDIT_SQL = "\nUNION ALL".join(f"""
SELECT '{name}' AS check_name, count(*) FILTER ({failure_condition}) AS null_rows, count(*) AS total_rows, null_rows = 0 AS passed
FROM ride_export""" for name, failure_condition in _NULL_CHECKS.items())


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each bronze column: distinct count, blank count, maximum length and most frequent value."""
    return profile_columns(read_raw_export(spark, data_dir))


COLUMN_PROFILE_SQL = "\nUNION ALL".join(
    f"""
SELECT '{name}' AS column_name, count(*) AS distinct_values,
    coalesce(sum(n) FILTER (trim(cell, ' ') = ''), 0)::BIGINT AS blank_rows, max(length(cell))::INTEGER AS max_length,
    first(cell ORDER BY n DESC, cell) FILTER (cell IS NOT NULL) AS top_value,
    coalesce(max(n) FILTER (cell IS NOT NULL), 0) AS top_rows
FROM (SELECT {name} AS cell, count(*) AS n FROM ride_export GROUP BY cell)"""
    for name in RIDE_COLUMNS
)


def layer_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile daily counts across bronze, silver and the summary, breaking down the differences by cause."""
    return reconcile_layers(read_raw_export(spark, data_dir))


LAYER_RECONCILIATION_SQL = f"""
SELECT dt_refe, count(*) AS bronze_rows, count(*) FILTER (NOT kept) AS dropped_rows,
    count(*) FILTER (kept) AS silver_rows,
    count(*) FILTER (kept AND lower(categoria) NOT IN ('negocio', 'pessoal')) AS other_category,
    count(*) FILTER (kept AND proposito IS NULL) AS undeclared_purpose,
    count(*) FILTER (kept AND distance IS NULL) AS unreadable_distance
FROM (SELECT *, {sql.day_key()} AS dt_refe, {sql.HAS_REQUIRED_VALUES} AS kept, {sql.distance()} AS distance FROM ride_export)
GROUP BY dt_refe"""


def deduplicate_rides(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the cleaned rides and count how many times each appears in the export."""
    return count_copies(read_export_rides(spark, data_dir))


DEDUPLICATE_RIDES_SQL = (
    f"SELECT *, count(*) AS copies FROM {sql.EXPORT_RIDES} GROUP BY ALL"
)


def missing_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the date ranges that have no rides and need a backfill."""
    return calendar_gaps(read_export_rides(spark, data_dir))


MISSING_DAYS_SQL = f"""
WITH days AS (SELECT DISTINCT {sql.REAL_DATE} AS day FROM {sql.EXPORT_RIDES}),
steps AS (SELECT day, lead(day) OVER (ORDER BY day) AS next_day FROM days WHERE day IS NOT NULL)
SELECT day + 1 AS first_missing, next_day - 1 AS last_missing, (next_day - day - 1)::INTEGER AS days_missing
FROM steps WHERE next_day - day > 1"""


def route_distance_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return rides whose distance is an outlier for their route, such as those recorded in the wrong unit."""
    return implausible_distances(read_export_rides(spark, data_dir))


ROUTE_DISTANCE_OUTLIERS_SQL = f"""
WITH measured AS (FROM {sql.PARSED_RIDES} WHERE distance > 0),
routes AS (
    SELECT local_inicio, local_fim, list(distance ORDER BY distance)[(count(*) + 1) // 2] AS route_median,
        count(*) AS route_rides
    FROM measured GROUP BY ALL HAVING route_rides >= 5)
SELECT local_inicio, local_fim, data_inicio, distance, route_median, route_rides
FROM measured JOIN routes USING (local_inicio, local_fim)
WHERE distance > 3 * route_median OR 3 * distance < route_median"""
