"""Exact percentile bands over trailing windows of days.

Adding each day's histogram to every window would duplicate it once per day of the window. But a
percentile needs individual values only near its rank; elsewhere, counts are enough. So values are
bucketed, windows are aggregated per bucket, and only buckets containing a target rank are expanded.
"""

import math

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    collect_list,
    date_add,
    explode,
    floor,
    lit,
    percentile_approx,
    sequence,
)

from tabloom.functions.arrays import literal_array
from tabloom.operators.lookup import join_lookup
from tabloom.operators.percentiles import HIGH, LOW, group_bands, build_histogram
from tabloom.workspace import checkpoint_df

NUM_BUCKETS = 64


def rolling_bands(
    daily_counts: DataFrame, days: int, lo: float = LOW, hi: float = HIGH
) -> DataFrame:
    """Compute the band over each day and the preceding ``days - 1`` from a histogram by ``day``."""
    bucketed = _with_buckets(daily_counts)
    bucket_counts = (
        bucketed.groupBy("day", "slot")
        .agg(F.sum("copies").alias("copies"), F.min("value").alias("value"))
        .withColumn("ahead", explode(sequence(lit(0), lit(days - 1))))
        .withColumn("last_day", date_add("day", "ahead"))
    )
    bucket_counts = checkpoint_df(
        bucket_counts.withColumn(
            "is_open", _bucket_contains_rank(lo) | _bucket_contains_rank(hi)
        )
    )

    target_buckets = (
        bucket_counts.filter("is_open")
        .groupBy("day", "slot")
        .agg(F.max("copies").alias("rows"), collect_list("last_day").alias("last_days"))
    )
    expanded = join_lookup(
        bucketed, target_buckets, ["day", "slot"], weight="rows"
    ).select(explode("last_days").alias("day"), "value", "copies")
    aggregated = bucket_counts.filter("NOT is_open").select(
        "last_day", "value", "copies"
    )
    window_counts = build_histogram(
        expanded.union(aggregated), "value", ["day"], weight="copies"
    )
    return group_bands(window_counts, ["day"], lo, hi)


def _with_buckets(daily_counts: DataFrame) -> DataFrame:
    """Assign entries to buckets of roughly equal size. The bands are exact for any split points."""
    probs = literal_array([i / NUM_BUCKETS for i in range(1, NUM_BUCKETS)], "double")
    quantiles = (
        daily_counts.agg(percentile_approx("value", probs, 10 * NUM_BUCKETS)).first()[0]
        or []
    )
    splits = [-math.inf, *sorted(filter(math.isfinite, {0.0, *quantiles})), math.inf]
    return Bucketizer(splits=splits, inputCol="value", outputCol="slot").transform(
        daily_counts
    )


def _bucket_contains_rank(p: float) -> Column:
    """Check whether the row's bucket contains either value used to interpolate the percentile."""
    window = Window.partitionBy("last_day")
    position = (F.sum("copies").over(window) - 1) * float(p)
    end_rank = F.sum("copies").over(window.orderBy("slot"))
    start_rank = end_rank - F.sum("copies").over(
        window.orderBy("slot").rangeBetween(0, 0)
    )
    return (end_rank > floor(position)) & (start_rank <= ceil(position))
