"""Ride category and purpose classification. Models are trained only on rides that start before the cutoff."""

import math
from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridelog.models.features import TraitModel, starts_before, trip_features
from ridelog.operators.parsing import with_distance, with_start_time
from ridelog.schema import BUSINESS, PERSONAL, RIDE_COLUMNS, ROUTE
from ridelog.scratch import materialize

_MAX_ITERATIONS = 15
_REGULARISATION = 0.002


def predict_categories(rides: DataFrame, cutoff: date) -> DataFrame:
    """Classify business and personal rides on or after the cutoff using their time, locations and distance.

    Returns each ride with its true ``categoria``, its ``business_probability`` and the ``predicted`` category.
    """
    features_df = _with_features(
        rides.filter(F.col("categoria").isin(BUSINESS, PERSONAL)), trip_features()
    )
    examples = _count_examples(features_df.filter(starts_before(cutoff)), "categoria")
    scored = _fit_classifier(examples, [BUSINESS, PERSONAL]).score(
        features_df.filter(~starts_before(cutoff))
    )
    probability = 1 / (1 + F.exp(F.col("scores")[1] - F.col("scores")[0]))
    return scored.select(
        "data_inicio",
        *ROUTE,
        "distancia",
        "categoria",
        probability.alias("business_probability"),
        F.when(probability >= 0.5, BUSINESS).otherwise(PERSONAL).alias("predicted"),
    )


def suggest_purposes(
    rides: DataFrame, cutoff: date, class_count: int = 10
) -> DataFrame:
    """Predict one of the most frequent purposes for unlabelled rides and for all rides on or after the cutoff.

    Labelled rides on or after the cutoff serve as a holdout set. ``predicted`` is null only if no ride before the
    cutoff has a purpose.
    """
    features_df = _with_features(
        rides, trip_features().withField("category", F.col("categoria"))
    )
    is_training = starts_before(cutoff) & F.col("proposito").isNotNull()
    examples = _count_examples(features_df.filter(is_training), "proposito")
    label_counts = (
        examples.groupBy("answer")
        .agg(F.sum("weight").alias("rides"))
        .orderBy(F.desc("rides"), "answer")
    )
    classes = [row.answer for row in label_counts.take(class_count)]
    scored = _fit_classifier(examples, classes).score(features_df.filter(~is_training))
    predicted_index = F.array_position("scores", F.array_max("scores")).cast("int") - 1
    return scored.select(
        *RIDE_COLUMNS, F.get(_string_array(classes), predicted_index).alias("predicted")
    )


def _with_features(rides: DataFrame, features: Column) -> DataFrame:
    """Filter to rides with a valid start time and add the ``traits`` feature column."""
    return with_distance(
        with_start_time(rides).filter(F.col("started_at").isNotNull())
    ).withColumn("traits", features)


def _count_examples(rides: DataFrame, label_col: str) -> DataFrame:
    counts = rides.groupBy("traits", F.col(label_col).alias("answer")).agg(
        F.count("*").alias("weight")
    )
    return materialize(counts).rows


def _fit_classifier(examples: DataFrame, classes: list[str]) -> TraitModel:
    """Fit a model that outputs one logit per class. Training is skipped if fewer than two classes have examples."""
    label = F.array_position(_string_array(classes), F.col("answer")) - 1
    examples = examples.withColumn("label", label).filter(F.col("label") >= 0)
    seen_classes = {row.answer for row in examples.select("answer").distinct().take(2)}
    if len(seen_classes) < 2:
        return TraitModel(
            [
                -math.inf if seen_classes and name not in seen_classes else 0.0
                for name in classes
            ]
        )
    estimator = LogisticRegression(
        family="multinomial",
        weightCol="weight",
        maxIter=_MAX_ITERATIONS,
        regParam=_REGULARISATION,
        tol=1e-4,
    )
    return TraitModel.fit(examples, estimator)


def _string_array(values: list[str]) -> Column:
    return F.lit(values).cast("array<string>")
