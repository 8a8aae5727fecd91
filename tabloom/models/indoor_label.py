"""Classify readings as indoor or outdoor to impute missing labels.

The logistic regression uses the time of day and year, and the temperature's deviation from both
the global and the per-room indoor baseline.
"""

import datetime as dt
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    exp,
    lit,
    percentile_approx,
    when,
    zeroifnull,
)

from tabloom.models.features import (
    LinearModel,
    clamp,
    cyclical_time_features,
    to_training_examples,
)
from tabloom.operators.lookup import join_lookup
from tabloom.operators.projection import filter_not_null
from tabloom.plans.readings import INDOOR, OUTDOOR, TYPED_COLUMNS
from tabloom.workspace import checkpoint_df, stage_df

# Deviations from the indoor baseline are clamped to this many degrees; larger ones add no signal.
MAX_DEVIATION = 15.0
# Shrinkage strength: a room's offset gets half weight at this many labelled indoor readings.
ROOM_PRIOR_READINGS = 3
REGULARISATION = 1e-3


@dataclass(frozen=True)
class IndoorModel:
    """A classifier with an indoor baseline (``usual``), room offsets and a log-odds model."""

    usual: float
    rooms: DataFrame
    log_odds: LinearModel

    def predict(self, readings: DataFrame) -> DataFrame:
        """Add ``p_indoor`` to readings with a time and temperature. Unseen rooms get no offset."""
        p_indoor = 1 / (1 + exp(-self.log_odds.score(_features(self.usual))))
        return _join_room_stats(readings, self.rooms).select(
            *readings.columns, p_indoor.alias("p_indoor")
        )


@dataclass(frozen=True)
class BaseRateModel:
    """A constant-probability fallback for training data that doesn't contain both classes."""

    p_indoor: float

    def predict(self, readings: DataFrame) -> DataFrame:
        """Add ``p_indoor`` to the readings."""
        return readings.withColumn("p_indoor", lit(self.p_indoor))


def fit_indoor_model(training_df: DataFrame) -> IndoorModel | BaseRateModel:
    """Fit on readings that are labelled indoor or outdoor and have a timestamp and temperature."""
    readings = stage_df(training_df.select("room_id", "noted_at", "temp", "indoor"))
    indoor_temp = when(col("indoor"), col("temp"))
    median = percentile_approx(indoor_temp, 0.5, 100)
    n_total, n_indoor, baseline = readings.agg(
        count("*"), count(indoor_temp), median
    ).first()
    if n_indoor in (0, n_total):
        return BaseRateModel((n_indoor + 1) / (n_total + 2))

    room_offset = F.sum(clamp(indoor_temp - baseline, MAX_DEVIATION)) / (
        count(indoor_temp) + ROOM_PRIOR_READINGS
    )
    room_stats = checkpoint_df(
        readings.groupBy("room_id").agg(
            count("*").alias("room_rows"), room_offset.alias("room_warmth")
        )
    )
    examples = checkpoint_df(
        to_training_examples(
            _join_room_stats(readings, room_stats), _features(baseline), col("indoor")
        )
    )
    estimator = LogisticRegression(regParam=REGULARISATION, tol=1e-4)
    return IndoorModel(baseline, room_stats, LinearModel.fit(estimator, examples))


def predict_indoor(readings: DataFrame, train_before: dt.date) -> DataFrame:
    """Train on labelled readings before a date; add ``p_indoor`` and ``predicted`` to the rest."""
    valid_df = filter_not_null(readings, "noted_at", "temp")
    is_training = (col("indoor") | col("outdoor")) & (col("day") < lit(train_before))
    scored_df = fit_indoor_model(valid_df.filter(is_training)).predict(
        valid_df.filter(~is_training).select(*TYPED_COLUMNS)
    )
    predicted_label = when(col("p_indoor") >= 0.5, INDOOR).otherwise(OUTDOOR)
    return scored_df.drop("day").withColumn("predicted", predicted_label)


def _join_room_stats(readings: DataFrame, room_stats: DataFrame) -> DataFrame:
    return join_lookup(
        readings, room_stats, ["room_id"], weight="room_rows", how="left"
    )


def _features(baseline: float) -> list[Column]:
    deviation = col("temp") - baseline
    room_deviation = deviation - zeroifnull("room_warmth")
    return [
        clamp(deviation, MAX_DEVIATION),
        clamp(room_deviation, MAX_DEVIATION),
        *cyclical_time_features(col("noted_at")),
    ]
