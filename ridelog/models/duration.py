"""Ride duration prediction."""

from datetime import date

from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridelog.functions.dates import MINUTES_PER_DAY
from ridelog.models.features import TraitModel, starts_before, trip_features
from ridelog.operators.parsing import with_distance, with_duration
from ridelog.schema import ROUTE
from ridelog.scratch import materialize

_MAX_ITERATIONS = 25
_REGULARISATION = 0.0002


def predict_durations(rides: DataFrame, cutoff: date) -> DataFrame:
    """Train on rides before the cutoff and predict the duration in minutes of rides on or after it.

    Only rides with a valid duration and a positive distance are used. The model is linear in log duration, so rush
    hours and place types have multiplicative effects and outliers have little influence. Distance is bucketed into
    narrow bands, which captures non-linear effects and absorbs unit errors.
    """
    valid_rides = with_distance(with_duration(rides)).filter(
        (F.col("distance") > 0) & F.col("minutes").isNotNull()
    )
    features_df = valid_rides.withColumn("traits", trip_features(bands_per_doubling=6))
    examples = materialize(
        features_df.filter(starts_before(cutoff))
        .groupBy("traits")
        .agg(F.avg(F.log("minutes")).alias("label"), F.count("*").alias("weight"))
    )
    estimator = LinearRegression(
        weightCol="weight",
        regParam=_REGULARISATION,
        solver="l-bfgs",
        maxIter=_MAX_ITERATIONS,
    )
    model = (
        TraitModel.fit(examples.rows, estimator)
        if examples.count
        else TraitModel([0.0])
    )
    scored = model.score(features_df.filter(~starts_before(cutoff)))
    minutes = F.least(
        F.greatest(F.exp(F.col("scores")[0]), F.lit(1.0)), F.lit(float(MINUTES_PER_DAY))
    )
    return scored.select(
        "data_inicio",
        *ROUTE,
        "distance",
        F.col("minutes").alias("actual_minutes"),
        minutes.alias("predicted_minutes")
    )
