"""Categorical ride features, stored in the ``traits`` struct column, and linear models over them."""

from collections.abc import Mapping
from dataclasses import dataclass, field
from datetime import date

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizer
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridelog.functions.dates import is_weekend
from ridelog.functions.text import extract_place_type
from ridelog.operators.parsing import with_column_evaluated_once
from ridelog.schema import DAY

# Number of feature hashing buckets. Hashing bounds the model size without dropping rare values.
BUCKETS = 2**15


def trip_features(bands_per_doubling: int = 1) -> Column:
    """Build a feature struct of weekday or weekend start hour, place types and names, and distance band.

    Requires the ``started_at`` and ``distance`` columns.
    """
    return F.struct(
        (F.hour("started_at") + is_weekend("started_at").cast("int") * 24).alias(
            "hour"
        ),
        extract_place_type("local_inicio").alias("origin"),
        extract_place_type("local_fim").alias("destination"),
        F.lower("local_inicio").alias("origin_name"),
        F.lower("local_fim").alias("destination_name"),
        F.floor(F.log2("distance") * bands_per_doubling).alias("band"),
    )


def starts_before(cutoff: date) -> Column:
    """Check whether a ride with a valid start precedes the cutoff. Enables partition pruning on stored silver data."""
    return F.col(DAY) < cutoff.isoformat()


@dataclass(frozen=True)
class TraitModel:
    """A linear model with one or more outputs, each an intercept plus the weights of the ride's feature values.

    Attributes:
        weights: One weight per output for each bucket seen in training. Unseen buckets have zero weight.
    """

    intercepts: list[float]
    weights: Mapping[int, list[float]] = field(default_factory=dict)

    @classmethod
    def fit(
        cls, examples: DataFrame, estimator: LinearRegression | LogisticRegression
    ) -> "TraitModel":
        """Fit the estimator on the examples' hashed ``traits``."""
        examples = examples.withColumn(
            "tokens",
            F.array_compact(F.array(*_buckets(examples))).cast("array<string>"),
        )
        # The vocabulary can hold every bucket, so the vectorizer only removes empty buckets from the feature space.
        vectorizer = CountVectorizer(
            inputCol="tokens", outputCol="features", vocabSize=BUCKETS
        ).fit(examples)
        # Without standardisation, regularisation shrinks the weights of rare values the most.
        model = estimator.setStandardization(False).fit(vectorizer.transform(examples))
        if isinstance(estimator, LinearRegression):
            coefficients = model.coefficients.toArray().reshape(-1, 1)
            intercepts = [model.intercept]
        else:
            coefficients = model.coefficientMatrix.toArray().T
            intercepts = model.interceptVector.toArray().tolist()
        return cls(
            intercepts,
            dict(
                zip(map(int, vectorizer.vocabulary), coefficients.tolist(), strict=True)
            ),
        )

    def score(self, rides: DataFrame) -> DataFrame:
        """Add ``scores``, with one score per output. The weights are broadcast to avoid shuffling the rides."""
        # The extra last row holds zero weights for null feature values.
        weight_matrix = np.zeros((BUCKETS + 1, len(self.intercepts)))
        intercepts = self.intercepts
        for bucket, weights in self.weights.items():
            weight_matrix[bucket] = weights
        broadcast_weights = rides.sparkSession.sparkContext.broadcast(weight_matrix)

        @F.arrow_udf("array<double>")
        def scores(*buckets: pa.Array) -> pa.Array:
            sums = (
                sum(
                    broadcast_weights.value[ids.fill_null(BUCKETS).to_numpy()]
                    for ids in buckets
                )
                + intercepts
            )
            return pa.FixedSizeListArray.from_arrays(
                sums.ravel(), len(intercepts)
            ).cast(pa.list_(pa.float64()))

        return with_column_evaluated_once(rides, "scores", scores(*_buckets(rides)))


def _buckets(rides: DataFrame) -> list[Column]:
    """Return the hash bucket of each feature in ``traits``, or null where the value is null."""
    features = {
        name: F.col("traits")[name] for name in rides.schema["traits"].dataType.names
    }
    return [
        F.when(
            value.isNotNull(), F.pmod(F.xxhash64(F.lit(name), value), F.lit(BUCKETS))
        )
        for name, value in features.items()
    ]
