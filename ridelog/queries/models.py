"""Queries that train a model on the earlier rides in the initial export and score the later ones."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from ridelog.models.duration import predict_durations
from ridelog.models.forecast import forecast_demand
from ridelog.models.labels import predict_categories, suggest_purposes
from ridelog.models.rules import purpose_rules
from ridelog.models.segments import usage_segments
from ridelog.queries import sql
from ridelog.queries.inputs import read_export_rides

HOLDOUT_START_DATE = date(2024, 3, 1)


def category_classifier(
    spark: SparkSession, data_dir: str, cutoff: date = HOLDOUT_START_DATE
) -> DataFrame:
    """Return each holdout ride's predicted probability of being a business ride, along with its actual category."""
    return predict_categories(read_export_rides(spark, data_dir), cutoff)


def purpose_imputation(
    spark: SparkSession, data_dir: str, cutoff: date = HOLDOUT_START_DATE
) -> DataFrame:
    """Impute missing purposes, and predict a purpose for every holdout ride for evaluation."""
    return suggest_purposes(read_export_rides(spark, data_dir), cutoff)


def duration_regression(
    spark: SparkSession, data_dir: str, cutoff: date = HOLDOUT_START_DATE
) -> DataFrame:
    """Return the predicted and actual duration of each holdout ride."""
    return predict_durations(read_export_rides(spark, data_dir), cutoff)


def daily_demand_forecast(
    spark: SparkSession, data_dir: str, cutoff: date = HOLDOUT_START_DATE
) -> DataFrame:
    """Return a one-month forecast of daily business and personal ride counts, along with the actuals."""
    return forecast_demand(read_export_rides(spark, data_dir), cutoff)


def ride_usage_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster rides into five usage segments by hour, weekend flag and distance."""
    return usage_segments(read_export_rides(spark, data_dir))


def usage_association_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine association rules that predict a purpose from combinations of category and places."""
    return purpose_rules(read_export_rides(spark, data_dir))


USAGE_ASSOCIATION_RULES_SQL = f"""
WITH declared AS (FROM {sql.EXPORT_RIDES} WHERE proposito IS NOT NULL),
purposes AS (SELECT proposito, count(*) / sum(count(*)) OVER () AS share FROM declared GROUP BY proposito),
counted AS (
    SELECT categoria, local_inicio, local_fim, proposito, count(*) AS rule_rides,
        grouping(categoria, local_inicio, local_fim) AS free
    FROM declared GROUP BY proposito, CUBE (categoria, local_inicio, local_fim)),
rules AS (
    SELECT *, (sum(rule_rides) OVER (PARTITION BY categoria, local_inicio, local_fim))::BIGINT AS condition_rides
    FROM counted
    WHERE free < 7 AND free = 4 * (categoria IS NULL)::INT + 2 * (local_inicio IS NULL)::INT + (local_fim IS NULL)::INT)
SELECT categoria, local_inicio, local_fim, proposito, condition_rides, rule_rides,
    rule_rides / condition_rides AS confidence, confidence / share AS lift
FROM rules JOIN purposes USING (proposito)
WHERE rule_rides >= 5 AND 10000 * rule_rides >= (SELECT count(*) FROM declared) AND confidence >= 0.5"""
