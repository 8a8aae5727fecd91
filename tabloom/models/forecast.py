"""Forecast each room's daily mean indoor temperature from the preceding days.

The forecast is the room's level (a rolling median of its daily means) plus a weighted sum of three
deviations from level: the room's previous mean, its recent median, and the previous day's average
across all rooms.
"""

import datetime as dt

from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    avg,
    col,
    count,
    date_add,
    lag,
    lit,
    percentile_approx,
    zeroifnull,
)

from tabloom.models.features import LinearModel, clamp, to_training_examples
from tabloom.operators.lookup import join_lookup
from tabloom.operators.projection import filter_not_null, filter_since, has_rows
from tabloom.plans.daily import daily_mean
from tabloom.plans.readings import filter_indoor_temps
from tabloom.workspace import checkpoint_df

# Rolling window sizes, in preceding daily means, for a room's level and its recent median.
LEVEL_DAYS, RECENT_DAYS = 21, 5
# Deviations from the room's level beyond this many degrees are treated as spikes and clamped.
MAX_DEVIATION = 3.0
REGULARISATION = 0.05


def forecast_room_means(readings: DataFrame, train_before: dt.date) -> DataFrame:
    """Train on days before the cutoff; return actual, previous and forecast means for the rest."""
    histories = build_room_histories(readings)
    model = fit_forecast(histories.filter(col("day") < lit(train_before)))
    forecasts = filter_since(histories, "day", train_before).withColumn(
        "forecast_temp", forecast(model)
    )
    return forecasts.select(
        "room_id", "day", "actual_temp", "previous_temp", "forecast_temp"
    )


def fit_forecast(histories: DataFrame) -> LinearModel | None:
    """Fit a model on :func:`build_room_histories` output, or return None if it is empty."""
    if not has_rows(histories):
        return None
    estimator = LinearRegression(regParam=REGULARISATION, solver="normal")
    training_df = to_training_examples(
        histories, _features(), _clamped_deviation("actual_temp")
    )
    # Drop the intercept: it captures the training season's drift, which may not carry over.
    return LinearModel(LinearModel.fit(estimator, training_df).weights)


def forecast(model: LinearModel | None) -> Column:
    """Forecast a :func:`build_room_histories` row, using the previous mean if there is no model."""
    return col("level") + model.score(_features()) if model else col("previous_temp")


def build_room_histories(readings: DataFrame) -> DataFrame:
    """Return ``actual_temp`` and lag features per room and day, excluding each room's first day."""
    room_features = checkpoint_df(_build_per_room_features(readings))
    building_features = room_features.groupBy(date_add("day", 1).alias("day")).agg(
        count("*").alias("rooms"),
        avg(_clamped_deviation("actual_temp")).alias("building"),
    )
    return join_lookup(
        room_features, building_features, ["day"], weight="rooms", how="left"
    )


def _clamped_deviation(col_name: str) -> Column:
    return clamp(col(col_name) - col("level"), MAX_DEVIATION)


def _features() -> list[Column]:
    return [
        _clamped_deviation("previous_temp"),
        _clamped_deviation("recent"),
        zeroifnull("building"),
    ]


def _build_per_room_features(readings: DataFrame) -> DataFrame:
    """Build lag and rolling features. Window partitions are small: at most one row per day."""
    daily_means = daily_mean(filter_indoor_temps(readings, "room_id"), by=["room_id"])
    room_window = Window.partitionBy("room_id").orderBy("day")

    def rolling_median(n_rows: int) -> Column:
        return percentile_approx("mean_temp", 0.5).over(
            room_window.rowsBetween(-n_rows, -1)
        )

    room_features = daily_means.select(
        "room_id",
        "day",
        col("mean_temp").alias("actual_temp"),
        lag("mean_temp").over(room_window).alias("previous_temp"),
        rolling_median(RECENT_DAYS).alias("recent"),
        rolling_median(LEVEL_DAYS).alias("level"),
    )
    return filter_not_null(room_features, "previous_temp")
