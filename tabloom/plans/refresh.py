"""Pipelines that clean raw readings, load the readings table and maintain its summary."""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count

from tabloom.functions.numbers import parse_decimal
from tabloom.functions.times import LOOKBACK_DAYS, lookback_cutoff
from tabloom.operators.projection import filter_not_null
from tabloom.plans.cleaning import (
    select_clean_columns,
    clean_readings,
    validate_and_clean,
)
from tabloom.plans.feed import checked_feed, export_feed
from tabloom.plans.loads import load_feed, load_rows
from tabloom.plans.sensor_files import extract_valid_readings
from tabloom.sinks.day_table import DayPartitionedTable
from tabloom.sinks.target import DayRange, Target


def _to_table_rows(cleaned: DataFrame) -> DataFrame:
    """Convert cleaned readings to table rows, parsing decimal temperatures from the raw strings."""
    return select_clean_columns(cleaned, parse_decimal(col("raw.temp"), col("temp")))


def rebuild_from_readings(raw: DataFrame, target: Target, quarantine_path: str) -> None:
    """Validate and clean all landed readings, then overwrite the whole table with them."""
    load_rows(_to_table_rows(validate_and_clean(raw, quarantine_path)), target)


def refresh_from_files(
    files: DataFrame,
    target: Target,
    out: str,
    as_of: dt.date | None = None,
    lookback_days: int = LOOKBACK_DAYS,
) -> None:
    """Clean delivered CSV files into ``<out>/clean``, then reload the table's lookback window."""
    date_range = DayRange(lookback_cutoff(as_of, lookback_days))
    readings = extract_valid_readings(files, f"{out}/refused")
    feed = export_feed(_to_table_rows(clean_readings(readings)), f"{out}/clean")
    load_feed(feed, target, date_range)


def summary_table(
    spark: SparkSession, name: str, location: str | None = None
) -> DayPartitionedTable:
    """Define the table that summarises readings per room and day."""
    schema = (
        "room_id string, day date, readings bigint, mean_temp double, min_temp double,"
        " max_temp double"
    )
    return DayPartitionedTable(spark, name, schema, "day", location)


def _summarise(readings: DataFrame) -> DataFrame:
    temp = col("temp").cast("double")
    return (
        filter_not_null(readings, "noted_date")
        .groupBy("room_id", col("noted_date").alias("day"))
        .agg(
            count("*").alias("readings"),
            avg(temp).alias("mean_temp"),
            F.min(temp).alias("min_temp"),
            F.max(temp).alias("max_temp"),
        )
    )


def build_summary(stored: DataFrame, summary: Target) -> None:
    """Rebuild the summary from all stored readings with a non-null date."""
    load_rows(_summarise(stored), summary)


def refresh_summary(
    feed: DataFrame,
    summary: Target,
    as_of: dt.date | None = None,
    lookback_days: int = LOOKBACK_DAYS,
) -> None:
    """Recompute the summary for only the days that an incremental load of ``feed`` overwrites."""
    date_range = DayRange(lookback_cutoff(as_of, lookback_days))
    load_rows(_summarise(checked_feed(feed, date_range)), summary, date_range)
