"""Fit a daily and seasonal baseline for each sensor and score readings against it.

A sensor is identified by its room and its label, indoor or outdoor. Its baseline temperature is an
intercept plus daily and yearly harmonics, fitted by ridge regression that shrinks sparse sensors
towards the pooled fit for their label. Spark aggregates each sensor to fixed-size sufficient
statistics; only the small linear solve runs in NumPy.
"""

import sys

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    count,
    expr,
    greatest,
    lit,
    percentile_approx,
    when,
)

from tabloom.models.features import cyclical_time_features
from tabloom.operators.lookup import join_lookup
from tabloom.operators.projection import filter_not_null
from tabloom.plans.readings import INDOOR, OUTDOOR
from tabloom.workspace import checkpoint_df, stage_df, write_parquet

# Pickle this module by value, so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

SENSOR_KEY = ("room_id", "label")
COLUMNS = ("id", *SENSOR_KEY, "noted_at", "temp")

# A reading is faulty if its absolute residual exceeds this multiple of the sensor's error scale.
FAULT_THRESHOLD = 5.0
# Lower bound on the error scale, in degrees, because many sensors report whole degrees.
MIN_ERROR_SCALE = 0.5
# Each sensor's prior acts as PRIOR_READINGS pseudo-observations that follow the pooled harmonics
# of its label, with a residual of PRIOR_ERROR degrees.
PRIOR_READINGS, PRIOR_ERROR = 5.0, 2.0

_NUM_TERMS = 5
_UPPER_TRIANGLE_INDICES = [
    (row, col) for row in range(_NUM_TERMS + 1) for col in range(row, _NUM_TERMS + 1)
]
_IQR_IN_SIGMAS = 1.349


def filter_scorable_readings(readings: DataFrame) -> DataFrame:
    """Keep indoor or outdoor readings with a non-null room, timestamp and temperature."""
    label = when(F.col("indoor"), INDOOR).when(F.col("outdoor"), OUTDOOR)
    labelled = readings.withColumn("label", label).select(*COLUMNS)
    return filter_not_null(labelled, *SENSOR_KEY, "noted_at", "temp")


def fit_sensors(readings: DataFrame) -> DataFrame:
    """Return each sensor's ``readings`` count, baseline ``weights`` and ``usual_error`` scale.

    Outliers far from the sensor's median are excluded so that faults don't bias the fit.
    """
    quartiles = percentile_approx("temp", [0.25, 0.5, 0.75], 200)
    sigma = (quartiles[2] - quartiles[0]) / _IQR_IN_SIGMAS
    spread = greatest(sigma, lit(PRIOR_ERROR))
    robust_stats = readings.groupBy(*SENSOR_KEY).agg(
        count("*").alias("readings"),
        quartiles[1].alias("median"),
        spread.alias("spread"),
    )
    deviation = F.col("temp") - F.col("median")
    with_stats = join_lookup(readings, robust_stats, SENSOR_KEY, weight="readings")
    inliers = with_stats.filter(F.abs(deviation) <= FAULT_THRESHOLD * F.col("spread"))

    term_columns = {
        f"x{i}": term for i, term in enumerate([*_regression_terms(), deviation])
    }
    sums = array(
        *(expr(f"sum(x{row} * x{col})") for row, col in _UPPER_TRIANGLE_INDICES)
    )
    sensors = checkpoint_df(
        inliers.withColumns(term_columns)
        .groupBy(*SENSOR_KEY, "readings", "median")
        .agg(sums.alias("sums"))
    )
    solve_udf = arrow_udf(_solve_sensors, "weights array<double>, usual_error double")
    fitted = join_lookup(
        sensors, _pool_sums_by_label(sensors), ["label"], weight="sensors"
    ).withColumn("fit", solve_udf("sums", "side_sums", "median"))
    return fitted.select(*SENSOR_KEY, "readings", "fit.*")


def score_readings(
    readings: DataFrame, model: DataFrame, fault_threshold: float = FAULT_THRESHOLD
) -> DataFrame:
    """Add ``expected_temp``, the signed ``score`` and ``faulty``; null for an unknown sensor."""
    expected = sum(
        F.col("weights")[i] * term for i, term in enumerate(_regression_terms())
    )
    return (
        join_lookup(readings, model, SENSOR_KEY, weight="readings", how="left")
        .withColumn("expected_temp", expected)
        .withColumn(
            "score", (F.col("temp") - F.col("expected_temp")) / F.col("usual_error")
        )
        .select(
            *COLUMNS,
            "expected_temp",
            "score",
            (F.abs("score") > fault_threshold).alias("faulty"),
        )
    )


def find_faults(readings: DataFrame, model_path: str) -> DataFrame:
    """Fit the sensor baselines, save the model for reuse and score the input readings."""
    scorable = stage_df(filter_scorable_readings(readings))
    return score_readings(scorable, write_parquet(fit_sensors(scorable), model_path))


def _regression_terms() -> list[Column]:
    return [lit(1.0), *cyclical_time_features(F.col("noted_at"))]


def _pool_sums_by_label(sensors: DataFrame) -> DataFrame:
    """Pool sums by label, centring each sensor so room offsets aren't mistaken for seasonality."""
    centred = [
        expr(f"sum(sums[{i}] - sums[{row}] * sums[{col}] / sums[0])")
        for i, (row, col) in enumerate(_UPPER_TRIANGLE_INDICES)
    ]
    return sensors.groupBy("label").agg(
        count("*").alias("sensors"), array(*centred).alias("side_sums")
    )


def _solve_sensors(sums: pa.Array, side_sums: pa.Array, medians: pa.Array) -> pa.Array:
    sensor_gram = _to_gram_matrices(sums)
    pooled_gram = _to_gram_matrices(side_sums)
    prior = _solve_ridge(pooled_gram, np.ones(_NUM_TERMS), np.zeros(_NUM_TERMS))
    # The intercept is not penalised; only the harmonics are shrunk towards the pooled fit.
    weights = _solve_ridge(
        sensor_gram, np.r_[0.0, np.full(_NUM_TERMS - 1, PRIOR_READINGS)], prior
    )

    residual_coeffs = np.c_[weights, -np.ones(len(weights))]
    rss = np.einsum("si,sij,sj->s", residual_coeffs, sensor_gram, residual_coeffs).clip(
        0
    )
    variance = (rss + PRIOR_READINGS * PRIOR_ERROR**2) / (
        sensor_gram[:, 0, 0] + PRIOR_READINGS
    )
    weights[:, 0] += medians.to_numpy()
    columns = [
        pa.array(list(weights), pa.list_(pa.float64())),
        np.sqrt(variance).clip(MIN_ERROR_SCALE),
    ]
    return pa.StructArray.from_arrays(columns, ["weights", "usual_error"])


def _to_gram_matrices(sums: pa.Array) -> np.ndarray:
    """Unpack each sensor's sums into a symmetric Gram matrix; the last index is the temperature."""
    rows, cols = np.array(_UPPER_TRIANGLE_INDICES).T
    upper = sums.flatten().to_numpy().reshape(-1, len(_UPPER_TRIANGLE_INDICES))
    matrices = np.empty((len(upper), _NUM_TERMS + 1, _NUM_TERMS + 1))
    matrices[:, rows, cols] = matrices[:, cols, rows] = upper
    return matrices


def _solve_ridge(
    gram_matrices: np.ndarray, penalty: np.ndarray, prior: np.ndarray
) -> np.ndarray:
    lhs = gram_matrices[:, :_NUM_TERMS, :_NUM_TERMS] + np.diag(penalty)
    rhs = gram_matrices[:, :_NUM_TERMS, _NUM_TERMS] + penalty * prior
    return np.linalg.solve(lhs, rhs[..., None])[..., 0]
