"""Summary queries over the original export, computed in a single pass and not persisted."""

from pyspark.sql import DataFrame, SparkSession

from ridelog.operators import summary
from ridelog.operators.cleaning import clean_rides, lowercase_values
from ridelog.operators.distances import distance_percentiles, longest_rides
from ridelog.operators.timeline import daily_features
from ridelog.queries import sql
from ridelog.queries.inputs import read_export_rides
from ridelog.schema import BUSINESS, DAY
from ridelog.sources.datasets import WIDE_EXPORT, read_delivery


def daily_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily ride counts by category and purpose, with the maximum, minimum and mean distance."""
    return summary.daily_summary(read_export_rides(spark, data_dir))


DAILY_SUMMARY_SQL = sql.summary(sql.EXPORT_RIDES)


_FARE_MEASURES = {
    "qt_corr_neg": "qt_cartao",
    "qt_corr_pess": "qt_faturado",
    "vl_max_dist": "vl_max_valor",
    "vl_min_dist": "vl_min_valor",
    "vl_avg_dist": "vl_avg_valor",
    "qt_corr_reuni": "qt_negocio",
    "qt_corr_nao_reuni": "qt_nao_negocio",
}


def summary_of_named_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reuse the daily summary to aggregate fares and count card and invoice rides in the newer export schema."""
    rides_df = clean_rides(read_delivery(spark, data_dir, WIDE_EXPORT)).transform(
        lowercase_values("forma_pagamento")
    )
    return summary.daily_summary(
        rides_df.withColumnRenamed(DAY, "dt_corrida"),
        labels=summary.Labels("cartão", "faturado", BUSINESS),
        columns=summary.SummaryColumns(
            "dt_corrida", "forma_pagamento", "categoria", "valor", _FARE_MEASURES
        ),
    )


_FARES = f"""(
    SELECT dt_refe, lower(forma_pagamento) AS categoria, categoria AS proposito, valor AS distancia
    FROM {sql.clean("ride_export_v2")})"""

SUMMARY_OF_NAMED_COLUMNS_SQL = f"""
FROM ({sql.summary(_FARES, business="cartão", personal="faturado", meeting=BUSINESS)})
    AS fares(dt_corrida, qt_corr, {", ".join(_FARE_MEASURES.values())})"""


def gold_daily_summary_text_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily summary with lexicographic min and max distances, to match previously published tables."""
    return summary.text_order_daily_summary(read_export_rides(spark, data_dir))


GOLD_DAILY_SUMMARY_TEXT_ORDER_SQL = f"""
WITH numeric_order AS ({DAILY_SUMMARY_SQL}),
texts AS (SELECT dt_refe, max(distancia) AS last_text, min(distancia) AS first_text FROM {sql.EXPORT_RIDES} GROUP BY 1)
SELECT numeric_order.* REPLACE (
    TRY_CAST(round({sql.distance("last_text")}, 2) AS DECIMAL(17, 2)) AS vl_max_dist,
    TRY_CAST(round({sql.distance("first_text")}, 2) AS DECIMAL(17, 2)) AS vl_min_dist)
FROM numeric_order JOIN texts USING (dt_refe)"""


def daily_summary_repaired(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily summary after normalizing accented or padded labels and distances with a comma or unit."""
    return summary.repaired_daily_summary(read_export_rides(spark, data_dir))


# DuckDB's strip_accents decomposes the text and drops its combining marks.
_REPAIRED_RIDES = f"""(
    SELECT * REPLACE (
        trim(strip_accents(categoria), ' ') AS categoria,
        trim(strip_accents(proposito), ' ') AS proposito,
        replace(regexp_replace(trim(distancia, ' '), '[kK][mM]$', ''), ',', '.') AS distancia)
    FROM {sql.EXPORT_RIDES})"""

DAILY_SUMMARY_REPAIRED_SQL = sql.summary(_REPAIRED_RIDES, meeting="reuniao")


def daily_summary_by_place(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily summary by start location. Null locations form their own group."""
    return summary.place_summary(read_export_rides(spark, data_dir))


DAILY_SUMMARY_BY_PLACE_SQL = sql.summary(sql.EXPORT_RIDES, "dt_refe, local_inicio")


def period_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up the summary measures by day, month and year, with a grand total."""
    return summary.period_summary(read_export_rides(spark, data_dir))


_RIDES_PER_PERIOD = f"""(
    SELECT *, unnest(['day', 'month', 'year', 'total']) AS grain,
        unnest([dt_refe, left(dt_refe, 7), left(dt_refe, 4), 'all']) AS period_key
    FROM {sql.EXPORT_RIDES})"""

PERIOD_ROLLUP_SQL = sql.summary(_RIDES_PER_PERIOD, "grain, period_key", "BIGINT")


def daily_model_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the daily feature table for usage models: counts, shares, lag features and month-to-date totals."""
    return daily_features(read_export_rides(spark, data_dir))


DAILY_MODEL_FEATURES_SQL = f"""
WITH days AS (
    SELECT dt_refe, {sql.REAL_DATE} AS day, count(*) AS qt_corr,
        count(*) FILTER (categoria = 'negocio') / count(*) AS business_share,
        count(*) FILTER (proposito = 'reunião') / count(*) AS meeting_share
    FROM {sql.EXPORT_RIDES} GROUP BY dt_refe)
SELECT dt_refe, isodow(day)::INTEGER AS iso_weekday, qt_corr, business_share, meeting_share,
    coalesce((SELECT qt_corr FROM days WHERE day = today.day - 1), 0) AS rides_day_before,
    coalesce((SELECT qt_corr FROM days WHERE day = today.day - 7), 0) AS rides_week_before,
    coalesce((SELECT sum(qt_corr) FROM days WHERE today.day - day BETWEEN 1 AND 7), 0) / 7 AS mean_7_days_before,
    (sum(qt_corr) OVER (PARTITION BY left(dt_refe, 7) ORDER BY day))::BIGINT AS month_to_date
FROM days AS today WHERE day IS NOT NULL"""


def daily_distance_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exact median, 90th and 99th percentile distance for each day."""
    return distance_percentiles(read_export_rides(spark, data_dir))


DAILY_DISTANCE_PERCENTILES_SQL = f"""
SELECT dt_refe, n AS measured_rides, sorted[(50 * n + 99) // 100] AS p50_dist,
    sorted[(90 * n + 99) // 100] AS p90_dist, sorted[(99 * n + 99) // 100] AS p99_dist
FROM (
    SELECT dt_refe, count(distance) AS n, list(distance ORDER BY distance NULLS LAST) AS sorted
    FROM {sql.PARSED_RIDES} GROUP BY dt_refe)"""


def longest_rides_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three rides by distance for each day."""
    return longest_rides(read_export_rides(spark, data_dir))


LONGEST_RIDES_PER_DAY_SQL = f"""
SELECT dt_refe,
    (row_number() OVER (PARTITION BY dt_refe
        ORDER BY distance DESC, data_inicio, local_inicio NULLS LAST, local_fim NULLS LAST))::INTEGER AS ride_rank,
    distance, data_inicio, local_inicio, local_fim
FROM {sql.PARSED_RIDES} WHERE distance IS NOT NULL QUALIFY ride_rank <= 3"""
