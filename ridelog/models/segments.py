"""Clustering rides into usage patterns."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridelog.functions.dates import is_weekend
from ridelog.operators.parsing import with_distance, with_start_time
from ridelog.scratch import materialize

# Log distance is binned at 1/20 of a standard deviation, so training runs on a small weighted grid.
_CELLS_PER_STDDEV = 20


def usage_segments(rides: DataFrame, segments: int = 5, seed: int = 0) -> DataFrame:
    """Cluster rides with k-means on start hour, weekend flag and log distance, each scaled to unit variance.

    Returns one row per distinct ``start_hour``, ``is_weekend`` and ``distance``, with its ``rides`` and ``segment``.
    """
    points = materialize(
        with_distance(with_start_time(rides))
        .filter(F.col("started_at").isNotNull() & (F.col("distance") > 0))
        .groupBy(
            F.hour("started_at").alias("start_hour"),
            is_weekend("started_at").alias("is_weekend"),
            "distance",
        )
        .agg(F.count("*").alias("rides"))
    )
    if points.count < 2:
        return points.rows.withColumn("segment", F.lit(0))

    features = _standardise_axes(
        points.rows,
        [F.col("start_hour"), F.col("is_weekend").cast("int"), F.log("distance")],
    )
    grid_cells = points.rows.groupBy(
        "start_hour", "is_weekend", F.floor(features[-1] * _CELLS_PER_STDDEV)
    ).agg(
        array_to_vector(F.array(*map(_ride_weighted_mean, features))).alias("features"),
        F.sum("rides").alias("weight"),
    )
    kmeans = KMeans(
        k=segments,
        seed=seed,
        weightCol="weight",
        predictionCol="segment",
        maxIter=60,
        tol=0.02,
    )
    model = kmeans.fit(
        materialize(grid_cells.select("features", "weight").orderBy("features")).rows
    )
    return model.transform(
        points.rows.withColumn("features", array_to_vector(F.array(*features)))
    ).drop("features")


def _ride_weighted_mean(value: Column) -> Column:
    return F.sum(value * F.col("rides")) / F.sum("rides")


def _standardise_axes(points: DataFrame, features: list[Column]) -> list[Column]:
    """Divide each feature by its ride-weighted standard deviation. Constant features are not scaled."""
    variance_exprs = [
        F.when(
            F.min(col) < F.max(col),
            _ride_weighted_mean(col * col) - _ride_weighted_mean(col) ** 2,
        )
        for col in features
    ]
    variances = points.agg(*variance_exprs).first()
    return [
        col / variance**0.5 if (variance or 0) > 0 else col.cast("double")
        for col, variance in zip(features, variances)
    ]
