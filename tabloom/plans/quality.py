"""Data quality checks for readings: duplicates, outages, late arrivals and invalid values.

``readings`` arguments are DataFrames of valid, typed readings.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    datediff,
    explode,
    isnotnull,
    least,
    lit,
    regexp_replace,
    sequence,
    try_divide,
    when,
)

from tabloom.operators.projection import filter_not_null
from tabloom.operators.versions import get_latest_per_key
from tabloom.plans.readings import VALID_STATUS, get_quarantine_columns, parse_readings
from tabloom.session import create_literal_df
from tabloom.workspace import write_parquet

MINUTES_PER_DAY = 24 * 60
MAX_LOOKBACK_DAYS = 14


def get_latest_versions(raw: DataFrame, quarantine_path: str) -> DataFrame:
    """Return the latest valid record per id, quarantining invalid rows and rows without an id."""
    parsed = parse_readings(raw)
    is_usable = (col("status") == VALID_STATUS) & isnotnull("id")
    rejected = parsed.filter(~is_usable).select(get_quarantine_columns(parsed))
    write_parquet(rejected.replace(VALID_STATUS, "no_id", "status"), quarantine_path)
    order_columns = ["received_at", "temp", "noted_at", "room_id", "label"]
    latest = get_latest_per_key(parsed.filter(is_usable), "id", order_columns)
    return latest.select(
        "id", "room_id", "noted_at", "temp", "label", "received_at", "versions"
    )


def find_outages(readings: DataFrame) -> DataFrame:
    """Find gaps of more than a day between a room's consecutive temperature readings.

    Such a gap always crosses a day boundary, so only each day's first and last timestamps are
    needed. This limits the window input to one row per room and day, regardless of data volume.
    """
    daily_bounds = (
        filter_not_null(readings, "room_id", "noted_at", "temp")
        .groupBy("room_id", "day")
        .agg(F.min("noted_at").alias("first_after"), F.max("noted_at").alias("last"))
    )
    with_previous = daily_bounds.withColumn(
        "last_before", F.lag("last").over(Window.partitionBy("room_id").orderBy("day"))
    )
    gap = (
        (col("first_after") - col("last_before")).cast("interval minute").cast("bigint")
    )
    gaps = with_previous.select(
        "room_id", "last_before", "first_after", gap.alias("gap_minutes")
    )
    return gaps.filter(col("gap_minutes") > MINUTES_PER_DAY)


def coverage_by_lookback(
    readings: DataFrame, max_days: int = MAX_LOOKBACK_DAYS
) -> DataFrame:
    """Count the readings a daily load would miss for each lookback from 0 to ``max_days`` days."""
    lag = datediff(col("received_at").cast("date"), "day")
    lag_counts = (
        filter_not_null(readings, "day")
        .groupBy("day", least(lag, lit(max_days + 1)))
        .count()
    )
    # A zero-count placeholder row keeps every lookback in the result when there are no readings.
    placeholder = create_literal_df(
        readings.sparkSession, [(None, 0, 0)], "day date, lag int, rows bigint"
    )
    lookbacks = sequence(lit(0), lit(max_days))
    exploded = placeholder.union(lag_counts).withColumn("days_back", explode(lookbacks))
    is_missed = col("lag") > col("days_back")
    row_count = col("rows")
    missed_count = F.sum(when(is_missed, row_count).otherwise(0))
    return exploded.groupBy("days_back").agg(
        (F.sum(row_count) - missed_count).alias("caught"),
        missed_count.alias("missed"),
        count_distinct(when(is_missed, col("day"))).alias("days_affected"),
        try_divide(missed_count, F.sum(row_count)).alias("missed_share"),
    )


def profile_invalid_cells(raw: DataFrame) -> DataFrame:
    """Profile invalid values by ``shape``: their text with each digit sequence replaced by 9.

    Faulty loggers repeat the same errors, so a few patterns such as ``9F`` cover the quarantine.
    """
    invalid_rows = parse_readings(raw).filter(col("status") != VALID_STATUS)
    cells = invalid_rows.selectExpr(
        "room_id",
        "received_at",
        "stack(2, 'noted_date', raw.noted_date, status <> 'bad_temp',"
        " 'temp', raw.temp, status <> 'bad_time') AS (cell, text, is_invalid)",
    )
    pattern = regexp_replace("text", r"\d+", "9").alias("shape")
    return (
        cells.filter("is_invalid")
        .groupBy("cell", pattern)
        .agg(
            count("*").alias("readings"),
            count_distinct("room_id").alias("rooms"),
            F.min("text").alias("example"),
            F.min("received_at").alias("first_seen"),
            F.max("received_at").alias("last_seen"),
        )
    )
