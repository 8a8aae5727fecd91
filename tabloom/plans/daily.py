"""Daily mean temperatures and the hottest and coldest days.

``readings`` arguments are validated and typed.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import avg, col, count, trunc, when

from tabloom.operators.day_levels import fit_day_levels
from tabloom.operators.projection import filter_not_null
from tabloom.operators.ranking import LIST_LENGTH, extremes
from tabloom.plans.cleaning import clean_readings
from tabloom.plans.readings import (
    filter_indoor_temps,
    parse_readings,
    validate_and_aggregate,
)
from tabloom.sinks.csv import write_csv
from tabloom.workspace import checkpoint_df

EXTREME_KINDS = ("hottest", "coldest")


def daily_mean(
    df: DataFrame,
    date_col: str = "day",
    value_col: str = "temp",
    by: Sequence[str] = (),
) -> DataFrame:
    """Compute each day's row count (``readings``), non-null count (``temps``) and ``mean_temp``."""
    grouped = filter_not_null(df, date_col).groupBy(*by, date_col)
    return grouped.agg(count("*").alias("readings"), *_mean_aggregates(value_col))


def _mean_aggregates(value_col: str) -> list[Column]:
    return [count(value_col).alias("temps"), avg(value_col).alias("mean_temp")]


def rank_days(
    means: DataFrame, k: int = LIST_LENGTH, by: Sequence[str] = ()
) -> DataFrame:
    """Return the ``k`` hottest and ``k`` coldest daily means. Ties go to the earlier day."""
    return extremes(means, "mean_temp", "day", EXTREME_KINDS, k, by)


def daily_extremes(
    raw_df: DataFrame, out: str, k: int = LIST_LENGTH, strict: bool = False
) -> DataFrame:
    """Validate and aggregate raw readings in one pass, then call :func:`write_extremes`.

    Every valid, dated reading is included, regardless of its label and without trimming. Invalid
    rows go to ``<out>/quarantine`` or, with ``strict``, fail the run before anything is written.
    """
    parsed = parse_readings(raw_df)
    means = validate_and_aggregate(
        parsed, "day", _mean_aggregates("temp"), f"{out}/quarantine", strict
    )
    return write_extremes(filter_not_null(means, "day"), out, k)


def write_extremes(means: DataFrame, out: str, k: int = LIST_LENGTH) -> DataFrame:
    """Write ``<out>/hottest_<k>`` and ``<out>/coldest_<k>`` in rank order; return both rankings."""
    ranked = rank_days(means, k).withColumnRenamed("mean_temp", "temp")
    rankings = checkpoint_df(ranked.select("kind", "place", "day", "temp"))
    for kind in EXTREME_KINDS:
        sorted_df = rankings.filter(col("kind") == kind).orderBy("place").limit(k)
        write_csv(
            sorted_df.select(col("day").alias("date"), "temp"), f"{out}/{kind}_{k}"
        )
    return rankings


def room_extremes(readings: DataFrame, k: int = LIST_LENGTH) -> DataFrame:
    """Return each room's hottest and coldest days by mean indoor temperature."""
    means = daily_mean(filter_indoor_temps(readings, "room_id"), by=["room_id"])
    return rank_days(means.drop("temps"), k, by=["room_id"])


def monthly_extremes(readings: DataFrame, k: int = LIST_LENGTH) -> DataFrame:
    """Rank each month's hottest and coldest days after cleaning, so outliers do not skew them."""
    means = daily_mean(clean_readings(readings)).withColumn(
        "month", trunc("day", "month")
    )
    return rank_days(means.drop("temps"), k, by=["month"])


def indoor_and_outdoor_means(readings: DataFrame) -> DataFrame:
    """Return indoor and outdoor reading counts and means, with one row per room and day."""
    indoor_temp, outdoor_temp = (
        when(col(flag_col), col("temp")) for flag_col in ("indoor", "outdoor")
    )
    return (
        filter_not_null(readings.filter("indoor OR outdoor"), "room_id", "day", "temp")
        .groupBy("room_id", "day")
        .agg(
            count(indoor_temp).alias("indoor_readings"),
            count(outdoor_temp).alias("outdoor_readings"),
            avg(indoor_temp).alias("indoor_mean"),
            avg(outdoor_temp).alias("outdoor_mean"),
        )
    )


def room_adjusted_means(readings: DataFrame) -> DataFrame:
    """Return daily indoor means, both unadjusted and adjusted for which rooms reported."""
    day_effects = fit_day_levels(
        filter_indoor_temps(readings, "room_id", "day"), "day", "room_id", "temp"
    )
    return day_effects.toDF("day", "readings", "mean_temp", "adjusted_temp")
