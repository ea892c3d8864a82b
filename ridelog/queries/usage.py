"""Queries about how riders use the app."""

from pyspark.sql import DataFrame, SparkSession

from ridelog.operators.routes import flow_balance, top_routes
from ridelog.operators.timeline import unusual_days
from ridelog.operators.usage import (
    duration_and_speed,
    hour_of_week_demand,
    peak_concurrency,
    purpose_shares,
)
from ridelog.queries import sql
from ridelog.queries.inputs import read_export_rides


def purpose_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ride count, share and total distance for each purpose, by month and category."""
    return purpose_shares(read_export_rides(spark, data_dir))


PURPOSE_MIX_SQL = f"""
SELECT month_key, categoria, proposito, count(*) AS rides,
    (count(*) / sum(count(*)) OVER (PARTITION BY month_key, categoria))::DOUBLE AS share,
    sum(distance)::DECIMAL(31, 6) AS total_distance
FROM (SELECT *, {sql.MONTH_KEY} AS month_key FROM {sql.PARSED_RIDES})
GROUP BY month_key, categoria, proposito"""


def weekday_hour_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return total, business, personal and meeting ride counts for each hour of the week."""
    return hour_of_week_demand(read_export_rides(spark, data_dir))


WEEKDAY_HOUR_DEMAND_SQL = f"""
WITH week AS (SELECT (range // 24 + 1)::INTEGER AS iso_weekday, (range % 24)::INTEGER AS start_hour FROM range(168))
SELECT iso_weekday, start_hour, count(started_at) AS rides,
    count(*) FILTER (categoria = 'negocio') AS business_rides,
    count(*) FILTER (categoria = 'pessoal') AS personal_rides,
    count(*) FILTER (proposito = 'reunião') AS meeting_rides
FROM week LEFT JOIN {sql.PARSED_RIDES} ON isodow(started_at) = iso_weekday AND hour(started_at) = start_hour
GROUP BY iso_weekday, start_hour"""


def daily_duration_speed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ride duration statistics and average speed for each day."""
    return duration_and_speed(read_export_rides(spark, data_dir))


DAILY_DURATION_SPEED_SQL = f"""
SELECT dt_refe, count(minutes) AS timed_rides, count(*) - count(minutes) AS untimed_rides,
    avg(minutes) AS mean_minutes, max(minutes) AS max_minutes,
    60 * sum(distance) FILTER (minutes IS NOT NULL AND distance > 0)::DOUBLE
        / sum(minutes) FILTER (distance > 0) AS distance_per_hour
FROM {sql.PARSED_RIDES} GROUP BY dt_refe"""


def peak_concurrent_rides(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the peak number of concurrent rides per day, which is the fleet size required that day."""
    return peak_concurrency(read_export_rides(spark, data_dir))


PEAK_CONCURRENT_RIDES_SQL = f"""
WITH under_way AS (
    SELECT unnest(range(started_at, ended_at, INTERVAL 1 MINUTE)) AS moment
    FROM {sql.PARSED_RIDES} WHERE minutes IS NOT NULL)
SELECT moment::DATE AS calendar_day, count(*) AS peak_rides, moment AS peak_at
FROM under_way GROUP BY moment
QUALIFY row_number() OVER (PARTITION BY calendar_day ORDER BY peak_rides DESC, moment) = 1"""


def unusual_demand_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each day's ride count as ``high``, ``low`` or ``usual`` relative to the median for its weekday."""
    return unusual_days(read_export_rides(spark, data_dir))


UNUSUAL_DEMAND_DAYS_SQL = f"""
WITH days AS (
    SELECT dt_refe, isodow({sql.REAL_DATE}) AS weekday, count(*) AS qt_corr FROM {sql.EXPORT_RIDES} GROUP BY dt_refe),
centred AS (SELECT *, median(qt_corr) OVER (PARTITION BY weekday) AS weekday_median FROM days WHERE weekday IS NOT NULL)
SELECT dt_refe, qt_corr, weekday_median,
    median(abs(qt_corr - weekday_median)) OVER (PARTITION BY weekday) AS weekday_spread,
    CASE WHEN qt_corr > weekday_median + 5 * weekday_spread THEN 'high'
        WHEN qt_corr < weekday_median - 5 * weekday_spread THEN 'low' ELSE 'usual' END AS verdict
FROM centred"""


def top_routes_per_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten routes by ride count for each month, with their business ride counts."""
    return top_routes(read_export_rides(spark, data_dir))


TOP_ROUTES_PER_MONTH_SQL = f"""
WITH routes AS (
    SELECT {sql.MONTH_KEY} AS month_key, local_inicio, local_fim, count(*) AS rides,
        count(*) FILTER (categoria = 'negocio') AS business_rides
    FROM {sql.EXPORT_RIDES} WHERE local_inicio IS NOT NULL AND local_fim IS NOT NULL GROUP BY ALL)
SELECT month_key,
    (row_number() OVER (PARTITION BY month_key ORDER BY rides DESC, local_inicio, local_fim))::INTEGER AS route_rank,
    local_inicio, local_fim, rides, business_rides
FROM routes QUALIFY route_rank <= 10"""


def place_flow_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare departures and arrivals by location to show vehicle surpluses and shortages."""
    return flow_balance(read_export_rides(spark, data_dir))


PLACE_FLOW_BALANCE_SQL = f"""
WITH leaving AS (
    SELECT local_inicio AS place, count(*) AS n, count(*) FILTER (local_inicio = local_fim) AS loops,
        count(DISTINCT local_fim) AS ends
    FROM {sql.EXPORT_RIDES} GROUP BY place),
coming AS (SELECT local_fim AS place, count(*) AS n FROM {sql.EXPORT_RIDES} GROUP BY place)
SELECT place, coalesce(leaving.n, 0) AS departures, coalesce(coming.n, 0) AS arrivals,
    coalesce(loops, 0) AS round_trips, arrivals - departures AS net_arrivals, coalesce(ends, 0) AS destinations
FROM leaving FULL JOIN coming USING (place) WHERE place IS NOT NULL"""
