"""Parse raw sensor readings and quarantine invalid rows.

A raw reading has the string columns ``id``, ``room_id``, ``noted_date``, ``temp`` and ``out_in``.
It is *invalid* if its timestamp or temperature is present but malformed; missing values are valid.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, struct, when

from tabloom.errors import BadRowsError
from tabloom.functions.numbers import try_number
from tabloom.functions.reuse import built_once
from tabloom.functions.text import (
    column,
    matches_label,
    is_present,
    normalize_label,
    null_if_missing,
    quoted,
)
from tabloom.functions.times import try_timestamp
from tabloom.operators.projection import (
    with_columns_no_pushdown,
    filter_not_null,
    require_columns,
)
from tabloom.session import settings
from tabloom.workspace import checkpoint_df, write_parquet

# Maps the header names of a readings CSV to table column names.
CSV_COLUMNS = {
    "id": "id",
    "room_id/id": "room_id",
    "noted_date": "noted_date",
    "temp": "temp",
    "out/in": "out_in",
}
RAW_COLUMNS = tuple(CSV_COLUMNS.values())
TYPED_COLUMNS = ("id", "room_id", "noted_at", "day", "temp", "label")

VALID_STATUS = "good"
INDOOR, OUTDOOR = "in", "out"


def reading_status(parsed_time: Column, parsed_temp: Column) -> Column:
    """Return ``good``, ``bad_time``, ``bad_temp`` or ``bad_both`` based on the parsed values."""
    is_invalid_time = parsed_time.isNull() & is_present(col("noted_date"))
    is_invalid_temp = parsed_temp.isNull() & is_present(col("temp"))
    return (
        when(is_invalid_time & is_invalid_temp, "bad_both")
        .when(is_invalid_time, "bad_time")
        .when(is_invalid_temp, "bad_temp")
        .otherwise(VALID_STATUS)
    )


def parse_readings(raw: DataFrame) -> DataFrame:
    """Parse rows into ``id``, ``room_id``, ``noted_at``, ``day``, ``temp``, ``label``, ``status``.

    Missing and invalid values become null. ``indoor`` and ``outdoor`` flag the two known labels,
    ``raw`` holds the original values, and other input columns pass through.
    """
    require_columns(raw, RAW_COLUMNS)
    parse_exprs, typed_columns = _reading_expressions()
    passthrough_columns = [
        column(name) for name in raw.columns if name not in RAW_COLUMNS
    ]
    return with_columns_no_pushdown(raw, **parse_exprs).select(
        *passthrough_columns, *typed_columns
    )


@built_once
def _reading_expressions() -> tuple[dict[str, Column], list[Column]]:
    parse_exprs = {
        "noted_at": try_timestamp(col("noted_date")),
        "_number": try_number(col("temp")),
    }
    noted_at = col("noted_at")
    parsed_temp = col("_number")
    out_in = col("out_in")
    return parse_exprs, [
        null_if_missing(col("id")).alias("id"),
        null_if_missing(col("room_id")).alias("room_id"),
        noted_at,
        noted_at.cast("date").alias("day"),
        parsed_temp.alias("temp"),
        when(is_present(out_in), normalize_label(out_in)).alias("label"),
        matches_label(out_in, INDOOR).alias("indoor"),
        matches_label(out_in, OUTDOOR).alias("outdoor"),
        reading_status(noted_at, parsed_temp).alias("status"),
        struct(*RAW_COLUMNS).alias("raw"),
    ]


def filter_valid_rows(parsed: DataFrame) -> DataFrame:
    """Return the parsed rows that passed validation."""
    return parsed.filter(col("status") == VALID_STATUS)


def get_quarantine_columns(parsed: DataFrame) -> list[str]:
    """Return the columns to quarantine: raw values, passthrough columns and status."""
    excluded = {*RAW_COLUMNS, *TYPED_COLUMNS, "indoor", "outdoor", "raw"}
    return ["raw.*", *(quoted(name) for name in parsed.columns if name not in excluded)]


def bad_rows(parsed: DataFrame) -> DataFrame:
    """Return the invalid rows with their original values."""
    return parsed.filter(col("status") != VALID_STATUS).select(
        get_quarantine_columns(parsed)
    )


def require_valid_rows(parsed: DataFrame) -> None:
    """Eagerly validate all rows and raise :class:`BadRowsError` if any are invalid."""
    invalid_rows = bad_rows(parsed)
    if invalid_count := invalid_rows.count():
        raise BadRowsError(invalid_rows, invalid_count)


def parse_valid_readings(raw: DataFrame) -> DataFrame:
    """Parse raw readings and return only the valid rows."""
    return filter_valid_rows(parse_readings(raw))


def validate_and_aggregate(
    parsed: DataFrame,
    group_key: Column | str,
    aggregations: Sequence[Column],
    quarantine_path: str,
    strict: bool = False,
) -> DataFrame:
    """Quarantine invalid rows and aggregate valid rows by key, including a ``readings`` count.

    Validation and aggregation share one pass, in which each distinct invalid row forms its own
    group. With ``strict``, an invalid row raises :class:`BadRowsError` and nothing is written.
    """
    invalid_record = when(
        col("status") != VALID_STATUS, struct(get_quarantine_columns(parsed))
    )
    grouped = parsed.withColumn("fault", invalid_record).groupBy(group_key, "fault")
    aggregated = checkpoint_df(grouped.agg(count("*").alias("readings"), *aggregations))
    invalid_rows = filter_not_null(aggregated, "fault").selectExpr(
        "fault.*", "readings AS copies"
    )
    if strict and (invalid_count := invalid_rows.agg(F.sum("copies")).first()[0]):
        raise BadRowsError(invalid_rows, invalid_count)
    write_parquet(invalid_rows, quarantine_path)
    return aggregated.filter("fault IS NULL").drop("fault")


def filter_indoor_temps(readings: DataFrame, *required_columns: str) -> DataFrame:
    """Return indoor readings where ``temp`` and all ``required_columns`` are non-null."""
    return filter_not_null(readings.filter("indoor"), "temp", *required_columns)


def write_typed_readings(raw: DataFrame, out: str) -> DataFrame:
    """Write the typed table and its quarantine in one pass, and return the rows of both.

    Valid rows go to ``<out>/output=typed``, invalid rows with their ``raw`` values to
    ``<out>/output=quarantine``.
    """
    is_valid = col("status") == VALID_STATUS
    routed = parse_readings(raw).select(
        *TYPED_COLUMNS,
        "received_at",
        "status",
        when(~is_valid, col("raw")).alias("raw"),
        when(is_valid, "typed").otherwise("quarantine").alias("output"),
    )
    # Concurrent writers keep both files open, so tasks can skip sorting by the partition column.
    with settings(raw.sparkSession, {"spark.sql.maxConcurrentOutputFileWriters": "3"}):
        return write_parquet(routed, out, "output").drop("raw", "output")
