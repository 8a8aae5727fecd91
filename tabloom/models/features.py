"""Shared feature engineering and linear model helpers."""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml import Estimator
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, cos, dayofyear, hour, lit, minute, sin, when

DAYS_PER_YEAR = 365.25


def cyclical_time_features(timestamp: Column) -> list[Column]:
    """Return the sine and cosine encodings of the time of day, then of the time of year."""
    phases = [
        (hour(timestamp) + minute(timestamp) / 60) / 24,
        dayofyear(timestamp) / DAYS_PER_YEAR,
    ]
    return [trig_func(phase * math.tau) for phase in phases for trig_func in (sin, cos)]


def clamp(value: Column, limit: float) -> Column:
    """Clamp a value to ``[-limit, limit]`` so that a single outlier cannot dominate a fit."""
    return when(value > limit, limit).when(value < -limit, -limit).otherwise(value)


def to_training_examples(
    df: DataFrame, features: Sequence[Column], label: Column
) -> DataFrame:
    """Build the ``features`` and ``label`` columns that Spark ML estimators expect."""
    vector = array_to_vector(array(*features))
    return df.select(vector.alias("features"), label.cast("double").alias("label"))


@dataclass(frozen=True)
class LinearModel:
    """Fitted weights, applied as a column expression to avoid building vectors when scoring."""

    weights: tuple[float, ...]
    intercept: float = 0.0

    @classmethod
    def fit(cls, estimator: Estimator, training_df: DataFrame) -> "LinearModel":
        """Fit a Spark linear or logistic regression on :func:`to_training_examples` output."""
        model = estimator.fit(training_df)
        return cls(tuple(model.coefficients.toArray().tolist()), model.intercept)

    def score(self, features: Sequence[Column]) -> Column:
        """Return the intercept plus the weighted sum of the features."""
        terms = (
            feature * weight
            for feature, weight in zip(features, self.weights, strict=True)
        )
        return sum(terms, lit(self.intercept))
