"""Exact percentiles, interpolated linearly at position ``(n - 1) * p`` of the sorted values.

Rows are first counted per distinct value. That aggregation distributes a skewed group across the
cluster and reduces sensor data to a few thousand entries, regardless of the number of readings.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    count,
    floor,
    isnan,
    lit,
    percentile,
    try_divide,
    when,
)

from tabloom.functions.text import column
from tabloom.operators.lookup import join_lookup
from tabloom.operators.ordering import with_running_total
from tabloom.workspace import checkpoint_df

LOW, HIGH = 0.05, 0.95

GROUP_LIMIT_SETTING = "spark.tabloom.histogram.maxValuesPerTask"
DEFAULT_GROUP_LIMIT = 200_000


@dataclass(frozen=True)
class Band:
    """A closed interval. It is empty if its bounds are unset, for example when there is no data."""

    low: float | None = None
    high: float | None = None

    def bounds(self) -> tuple[Column, Column]:
        """Return the lower and upper bounds as literal columns."""
        return lit(self.low).cast("double"), lit(self.high).cast("double")

    def contains(self, value: Column) -> Column:
        """Check whether the value is within the bounds, inclusive."""
        return value.between(*self.bounds())


def get_group_limit(df: DataFrame) -> int:
    """Return the maximum number of distinct values per group that a task may hold in memory."""
    return int(df.sparkSession.conf.get(GROUP_LIMIT_SETTING, str(DEFAULT_GROUP_LIMIT)))


def build_histogram(
    df: DataFrame, col: str, by: Sequence[str] = (), weight: str | None = None
) -> DataFrame:
    """Return checkpointed counts (``copies``) per ``by`` and ``value``, excluding null and NaN."""
    value = column(col).cast("double")
    frequency = F.sum(column(weight)) if weight else count("*")
    valid_df = df.filter(value.isNotNull() & ~isnan(value))
    grouped = valid_df.groupBy(*map(column, by), value.alias("value"))
    return checkpoint_df(grouped.agg(frequency.alias("copies")))


def histogram_quantiles(
    histogram: DataFrame, probs: Sequence[float] = (LOW, HIGH), by: Sequence[str] = ()
) -> DataFrame:
    """Return the ``total`` count and the ``quantiles`` array for each group of a histogram.

    Spark's ``percentile`` holds a group's distinct values in one task, so it is used only when
    cardinality is known to be low. Otherwise a distributed sort finds the values at the target ranks.
    """
    if not all(0 <= p <= 1 for p in probs):
        raise ValueError(f"probabilities must lie between 0 and 1: {probs}")
    grouped = histogram.groupBy(*map(column, by))
    max_cardinality = (
        grouped.agg(count("*").alias("_values")).agg(F.max("_values")).first()[0]
    )
    if (max_cardinality or 0) > get_group_limit(histogram):
        return _quantiles_by_sorting(histogram, probs, by)
    quantiles = percentile("value", [float(p) for p in probs], F.col("copies"))
    return grouped.agg(F.sum("copies").alias("total"), quantiles.alias("quantiles"))


def _quantiles_by_sorting(
    histogram: DataFrame, probs: Sequence[float], by: Sequence[str]
) -> DataFrame:
    cumulative = with_running_total(histogram, "value", F.col("copies"), by)

    def value_at(rank: Column) -> Column:
        return F.min(when(F.col("running_total") > rank, F.col("value")))

    def quantile(p: float) -> Column:
        position = (F.col("group_total") - 1) * float(p)
        lower = value_at(floor(position))
        upper = value_at(ceil(position))
        return lower + (upper - lower) * F.max(position - floor(position))

    return cumulative.groupBy(*map(column, by)).agg(
        F.sum("copies").alias("total"), array(*map(quantile, probs)).alias("quantiles")
    )


def exact_quantiles(
    df: DataFrame,
    col: str,
    probs: Sequence[float] = (LOW, HIGH),
    by: Sequence[str] = (),
) -> DataFrame:
    """Return the ``total`` value count and the ``quantiles`` array of ``col`` for each group."""
    return histogram_quantiles(build_histogram(df, col, by), probs, by)


def histogram_band(histogram: DataFrame, lo: float = LOW, hi: float = HIGH) -> Band:
    """Return the band between two percentiles of a whole histogram."""
    return Band(*histogram_quantiles(histogram, (lo, hi)).first()["quantiles"] or ())


def percentile_band(df: DataFrame, col: str, lo: float = LOW, hi: float = HIGH) -> Band:
    """Return the band between two percentiles of a whole column."""
    return Band(*exact_quantiles(df, col, (lo, hi)).first()["quantiles"] or ())


def group_bands(
    histogram: DataFrame, by: Sequence[str], lo: float = LOW, hi: float = HIGH
) -> DataFrame:
    """Return ``total``, ``band_low`` and ``band_high`` for each group of a histogram."""
    bounds = {"band_low": F.col("quantiles")[0], "band_high": F.col("quantiles")[1]}
    return (
        histogram_quantiles(histogram, (lo, hi), by)
        .withColumns(bounds)
        .drop("quantiles")
    )


def trim_percentiles(
    df: DataFrame, col: str, lo: float = LOW, hi: float = HIGH
) -> DataFrame:
    """Keep rows whose value is within the percentile band. The rows themselves are not shuffled."""
    return df.filter(percentile_band(df, col, lo, hi).contains(column(col)))


def trim_group_percentiles(
    df: DataFrame, col: str, by: Sequence[str], lo: float = LOW, hi: float = HIGH
) -> DataFrame:
    """Keep rows within their group's percentile band, adding ``band_low`` and ``band_high``."""
    bands = group_bands(build_histogram(df, col, by), by, lo, hi).withColumnRenamed(
        "total", "_total"
    )
    joined = join_lookup(df, bands, by, weight="_total").drop("_total")
    return joined.filter(column(col).between(F.col("band_low"), F.col("band_high")))


def summarize_trim(
    histogram: DataFrame, bands: DataFrame, by: Sequence[str]
) -> DataFrame:
    """Return each group's ``total``, in-band count (``kept``) and trimmed mean (``mean_kept``)."""
    in_band = F.col("value").between(F.col("band_low"), F.col("band_high"))
    kept_count = when(in_band, F.col("copies")).otherwise(0)
    return (
        join_lookup(histogram, bands, by, weight="total")
        .groupBy(*map(column, by), "band_low", "band_high")
        .agg(
            F.sum("copies").alias("total"),
            F.sum(kept_count).alias("kept"),
            try_divide(F.sum(kept_count * F.col("value")), F.sum(kept_count)).alias(
                "mean_kept"
            ),
        )
    )
