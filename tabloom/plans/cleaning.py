"""Clean indoor readings by trimming outliers. ``readings`` arguments are validated and typed."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, when, zeroifnull

from tabloom.functions.times import format_iso_date
from tabloom.operators.percentiles import (
    HIGH,
    LOW,
    build_histogram,
    histogram_band,
    trim_group_percentiles,
    trim_percentiles,
    summarize_trim,
)
from tabloom.operators.projection import filter_not_null, rename_columns, select_columns
from tabloom.operators.rolling import rolling_bands
from tabloom.operators.sigma_clip import sigma_clip
from tabloom.plans.readings import (
    RAW_COLUMNS,
    CSV_COLUMNS,
    VALID_STATUS,
    INDOOR,
    filter_valid_rows,
    filter_indoor_temps,
    parse_readings,
    validate_and_aggregate,
)
from tabloom.sinks.csv import write_csv
from tabloom.workspace import checkpoint_df

ROLLING_WINDOW_DAYS = 30
_BAND_COLUMNS = {"band_low": "p05", "band_high": "p95"}


def clean_readings(readings: DataFrame, lo: float = LOW, hi: float = HIGH) -> DataFrame:
    """Return the indoor readings whose temperature is within the exact global percentile band."""
    return trim_percentiles(filter_indoor_temps(readings), "temp", lo, hi)


def validate_and_clean(
    raw_df: DataFrame,
    quarantine_path: str,
    lo: float = LOW,
    hi: float = HIGH,
    strict: bool = False,
) -> DataFrame:
    """Clean raw readings like :func:`clean_readings`, validating in the pass that finds the band.

    Invalid rows are quarantined or, with ``strict``, fail the run before anything is written.
    """
    parsed = parse_readings(raw_df)
    value = when(col("indoor"), col("temp")).alias("value")
    counts = filter_not_null(
        validate_and_aggregate(parsed, value, [], quarantine_path, strict), "value"
    )
    band = histogram_band(counts.withColumnRenamed("readings", "copies"), lo, hi)
    return filter_indoor_temps(filter_valid_rows(parsed)).filter(
        band.contains(col("temp"))
    )


def select_clean_columns(readings: DataFrame, temp: Column | None = None) -> DataFrame:
    """Project indoor readings to the five columns of the clean outputs and the readings table."""
    return readings.select(
        "id",
        "room_id",
        col("day").alias("noted_date"),
        "temp" if temp is None else temp.alias("temp"),
        lit(INDOOR).alias("out_in"),
    )


def write_readings_csv(df: DataFrame, path: str) -> DataFrame:
    """Overwrite a CSV in the load jobs' input format and return its rows as read back."""
    formatted = select_columns(df, RAW_COLUMNS).withColumn(
        "noted_date", format_iso_date(col("noted_date"))
    )
    return rename_columns(write_csv(formatted.toDF(*CSV_COLUMNS), path), CSV_COLUMNS)


def write_clean_csv(cleaned: DataFrame, path: str) -> DataFrame:
    """Overwrite the clean CSV with already cleaned readings and return its rows."""
    return write_readings_csv(select_clean_columns(cleaned), path)


def build_band_report(
    readings: DataFrame, lo: float = LOW, hi: float = HIGH
) -> DataFrame:
    """Return one row with the indoor temperature count, percentile bounds and outlier counts."""
    histogram = build_histogram(filter_indoor_temps(readings), "temp")
    low, high = histogram_band(histogram, lo, hi).bounds()

    def count_where(condition: Column) -> Column:
        return zeroifnull(F.sum(when(condition, col("copies"))))

    return histogram.agg(
        count_where(lit(True)).alias("temps"),
        low.alias("p05"),
        high.alias("p95"),
        count_where(col("value") < low).alias("below"),
        count_where(col("value") > high).alias("above"),
    )


def build_cleaning_funnel(
    parsed: DataFrame, lo: float = LOW, hi: float = HIGH
) -> DataFrame:
    """Count, per room, the readings kept and the readings dropped at each cleaning stage.

    Unlike the other jobs here, the input includes invalid rows. The readings are parsed once: the
    band and the stage totals are both derived from counts per room and temperature.
    """
    temp = col("temp")
    is_invalid = col("status") != VALID_STATUS
    drop_rules = {
        "bad": is_invalid,
        "not_indoor": ~col("indoor"),
        "no_temp": temp.isNull(),
    }
    drop_reason = _first_matching_condition(drop_rules)
    group_keys = (
        "room_id",
        drop_reason.alias("screened"),
        when(drop_reason.isNull(), temp).alias("temp"),
    )
    counts = checkpoint_df(
        parsed.groupBy(*group_keys).agg(count("*").alias("readings"))
    )

    low, high = histogram_band(
        build_histogram(counts, "temp", weight="readings"), lo, hi
    ).bounds()
    trim_rules = {"below": temp < low, "above": temp > high, "kept": lit(True)}
    stage = coalesce("screened", _first_matching_condition(trim_rules))
    stage_totals = [
        F.sum(when(stage == name, col("readings")).otherwise(0)).alias(name)
        for name in drop_rules | trim_rules
    ]
    return counts.groupBy("room_id").agg(
        F.sum("readings").alias("total"), *stage_totals
    )


def _first_matching_condition(conditions: dict[str, Column]) -> Column:
    """Return the name of the first true condition, or null if none matches."""
    return coalesce(*(when(condition, name) for name, condition in conditions.items()))


def trim_by_room(readings: DataFrame, lo: float = LOW, hi: float = HIGH) -> DataFrame:
    """Trim indoor readings to per-room percentile bands, so that no room is dropped entirely."""
    indoor_df = filter_indoor_temps(readings, "room_id").select(
        "id", "room_id", "day", "temp"
    )
    return rename_columns(
        trim_group_percentiles(indoor_df, "temp", ["room_id"], lo, hi), _BAND_COLUMNS
    )


def trim_by_recent_days(
    readings: DataFrame,
    window_days: int = ROLLING_WINDOW_DAYS,
    lo: float = LOW,
    hi: float = HIGH,
) -> DataFrame:
    """Summarize each day after trimming to a trailing ``window_days`` band that tracks seasonality.

    The windows are built from daily histograms, so no reading is duplicated or shuffled.
    """
    daily_counts = build_histogram(
        filter_indoor_temps(readings, "day"), "temp", ["day"]
    )
    summary = summarize_trim(
        daily_counts, rolling_bands(daily_counts, window_days, lo, hi), ["day"]
    )
    return rename_columns(summary, {**_BAND_COLUMNS, "total": "readings"})


def clip_by_room(readings: DataFrame, sigmas: float = 3.0) -> DataFrame:
    """Summarize each room's indoor temperatures after sigma clipping to convergence."""
    clipped = sigma_clip(
        filter_indoor_temps(readings, "room_id"), "temp", "room_id", sigmas
    )
    renames = {
        "total": "readings",
        "mean": "mean_temp",
        "low": "min_temp",
        "high": "max_temp",
    }
    return rename_columns(clipped, renames)
