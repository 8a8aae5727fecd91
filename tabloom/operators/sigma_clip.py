"""Iterative sigma clipping per group, computed on a histogram of the values."""

import sys

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    collect_list,
    count,
    greatest,
    least,
    lit,
    sort_array,
    sqrt,
    struct,
)

from tabloom.operators.lookup import join_lookup
from tabloom.operators.percentiles import get_group_limit, build_histogram
from tabloom.workspace import checkpoint_df, stage_df

# Pickle these helpers by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Prevents rounding error from clipping a value that lies exactly on the threshold.
TOLERANCE = 1e-9

_CLIP_RESULT_SCHEMA = "kept bigint, rounds int, mean double, low double, high double"


def sigma_clip(df: DataFrame, col: str, key: str, sigmas: float = 3.0) -> DataFrame:
    """Per key, remove values over ``sigmas`` standard deviations from the mean until convergence.

    Returns ``key``, the ``total`` and ``kept`` value counts, the number of ``rounds`` that removed
    outliers, and the ``mean``, ``low`` and ``high`` of the remaining values. Low-cardinality groups
    are clipped in memory within one task; the others use distributed iterations.
    """
    if sigmas < 1:
        raise ValueError(f"fewer than one deviation could remove every value: {sigmas}")
    histogram = build_histogram(df, col, [key])
    cardinalities = checkpoint_df(
        histogram.groupBy(key).agg(count("*").alias("entries"))
    )
    is_large = F.col("entries") > get_group_limit(df)
    if cardinalities.filter(is_large).isEmpty():
        return _clip_in_memory(histogram, key, sigmas)
    joined = join_lookup(histogram, cardinalities, [key], weight="entries")
    large_results = _clip_distributed(
        checkpoint_df(joined.filter(is_large).drop("entries")), key, sigmas
    )
    return _clip_in_memory(joined.filter(~is_large), key, sigmas).unionByName(
        large_results
    )


def _clip(values: np.ndarray, counts: np.ndarray, sigmas: float) -> tuple:
    rounds = 0
    while True:
        mean = np.average(values, weights=counts)
        distance = np.abs(values - mean)
        is_inlier = (
            distance
            <= sigmas * np.sqrt(np.average(distance**2, weights=counts)) + TOLERANCE
        )
        if is_inlier.all():
            return counts.sum(), rounds, mean, values.min(), values.max()
        values = values[is_inlier]
        counts = counts[is_inlier]
        rounds = rounds + 1


def _clip_in_memory(histogram: DataFrame, key: str, sigmas: float) -> DataFrame:
    def clip_groups(values: pa.Array, counts: pa.Array) -> pa.Array:
        results = [
            _clip(
                group_values.values.to_numpy(), group_counts.values.to_numpy(), sigmas
            )
            for group_values, group_counts in zip(values, counts)
        ]
        stat_fields = [(name, pa.float64()) for name in ("mean", "low", "high")]
        count_fields = [("kept", pa.int64()), ("rounds", pa.int32())]
        return pa.array(results, pa.struct([*count_fields, *stat_fields]))

    groups = histogram.groupBy(key).agg(
        F.sum("copies").alias("total"),
        sort_array(collect_list(struct("value", "copies"))).alias("entries"),
    )
    result = arrow_udf(clip_groups, _CLIP_RESULT_SCHEMA)(
        "entries.value", "entries.copies"
    )
    return groups.select(key, "total", result.alias("outcome")).select(
        key, "total", "outcome.*"
    )


def _clip_distributed(histogram: DataFrame, key: str, sigmas: float) -> DataFrame:
    """Clip in distributed passes. Inliers always form a range, so only its bounds are tracked."""
    value = F.col("value")
    frequency = F.col("copies")
    mean = F.col("mean")
    bounds = histogram.groupBy(key).agg(
        F.sum(frequency).alias("total"),
        lit(0).alias("rounds"),
        F.min(value).alias("low"),
        F.max(value).alias("high"),
    )

    def filter_inliers(state: DataFrame) -> DataFrame:
        joined = join_lookup(histogram, state, [key], weight="total")
        return joined.filter(value.between(F.col("low"), F.col("high")))

    while True:
        means = (
            filter_inliers(bounds)
            .groupBy(key, "total", "rounds")
            .agg(
                F.sum(frequency).alias("kept"),
                (F.sum(value * frequency) / F.sum(frequency)).alias("mean"),
                F.min(value).alias("low"),
                F.max(value).alias("high"),
            )
        )
        stddev = sqrt(F.sum(frequency * (value - mean) ** 2) / F.sum(frequency))
        max_distance = (sigmas * stddev + TOLERANCE).alias("reach")
        stats = stage_df(filter_inliers(means).groupBy(means.columns).agg(max_distance))
        low = greatest("low", mean - F.col("reach"))
        high = least("high", mean + F.col("reach"))
        has_outliers = (low > F.col("low")) | (high < F.col("high"))
        if stats.filter(has_outliers).isEmpty():
            return stats.drop("reach")
        rounds = F.col("rounds") + has_outliers.cast("int")
        bounds = stats.select(
            key, "total", rounds.alias("rounds"), low.alias("low"), high.alias("high")
        )
