"""Queries over the sensor readings landing table."""

from pyspark.sql import DataFrame, SparkSession

from tabloom.plans import cleaning, daily, quality, sketches
from tabloom.plans.readings import parse_readings, write_typed_readings
from tabloom.queries.defaults import read_valid_readings, create_run_table
from tabloom.sources.landing import read_landed
from tabloom.workspace import run_folder


def _read_raw_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_landed(spark, data_dir, "sensor_readings")


def readings_typed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the readings into a typed table and a quarantine; return all rows with their status."""
    return write_typed_readings(
        _read_raw_readings(spark, data_dir), run_folder(spark, "readings_typed")
    )


def daily_extremes(
    spark: SparkSession, data_dir: str, *, strict: bool = False
) -> DataFrame:
    """Write the five hottest and five coldest days by mean temperature.

    Invalid rows are quarantined or, with ``strict``, fail the run before anything is written.
    """
    output_dir = run_folder(spark, "daily_extremes")
    return daily.daily_extremes(
        _read_raw_readings(spark, data_dir), output_dir, strict=strict
    )


def clean_indoor_readings(
    spark: SparkSession, data_dir: str, *, strict: bool = False
) -> DataFrame:
    """Write the indoor readings with ISO dates, trimmed to the 5th to 95th percentile.

    Invalid rows are quarantined or, with ``strict``, fail the run before anything is written.
    """
    output_dir = run_folder(spark, "clean_indoor_readings")
    clean_df = cleaning.validate_and_clean(
        _read_raw_readings(spark, data_dir), f"{output_dir}/quarantine", strict=strict
    )
    return cleaning.write_clean_csv(clean_df, f"{output_dir}/clean")


def daily_mean_temperature(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily mean temperatures used to rank the hottest and coldest days."""
    return daily.daily_mean(read_valid_readings(spark, data_dir))


def room_daily_extremes(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each room's five hottest and five coldest days by mean indoor temperature."""
    return daily.room_extremes(read_valid_readings(spark, data_dir))


def monthly_clean_extremes(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each month's five hottest and five coldest days after cleaning."""
    return daily.monthly_extremes(read_valid_readings(spark, data_dir))


def indoor_outdoor_daily_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean indoor and outdoor temperatures, with one row per room and day."""
    return daily.indoor_and_outdoor_means(read_valid_readings(spark, data_dir))


def room_adjusted_daily_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Adjust the daily indoor means for differences in which rooms reported each day."""
    return daily.room_adjusted_means(read_valid_readings(spark, data_dir))


def indoor_percentile_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the exact percentile bounds used for cleaning and the outlier counts."""
    return cleaning.build_band_report(read_valid_readings(spark, data_dir))


def cleaning_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each room's retained readings and those dropped at each cleaning stage."""
    return cleaning.build_cleaning_funnel(
        parse_readings(_read_raw_readings(spark, data_dir))
    )


def room_percentile_trim(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trim the indoor readings to per-room percentile bounds."""
    return cleaning.trim_by_room(read_valid_readings(spark, data_dir))


def rolling_percentile_trim(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trim each day's indoor readings to percentile bounds from a rolling 30-day window."""
    return cleaning.trim_by_recent_days(read_valid_readings(spark, data_dir))


def sigma_clip_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sigma-clip each room's indoor readings at three standard deviations until no outliers remain."""
    return cleaning.clip_by_room(read_valid_readings(spark, data_dir))


def latest_reading_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate resent and corrected readings, keeping the latest version of each id."""
    output_dir = run_folder(spark, "latest_reading_versions")
    return quality.get_latest_versions(
        _read_raw_readings(spark, data_dir), f"{output_dir}/set_aside"
    )


def sensor_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps of more than a day in each room's temperature readings."""
    return quality.find_outages(read_valid_readings(spark, data_dir))


def lookback_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the late-arriving readings missed by each lookback window from 0 to 14 days."""
    return quality.coverage_by_lookback(read_valid_readings(spark, data_dir))


def bad_cell_shapes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile invalid timestamps and temperatures by format pattern to help find root causes."""
    return quality.profile_invalid_cells(_read_raw_readings(spark, data_dir))


def approx_percentile_trim(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trim the indoor readings to approximate percentile bounds, and report bounds and counts."""
    output_dir = run_folder(spark, "approx_percentile_trim")
    return sketches.write_approximate_trim(
        read_valid_readings(spark, data_dir), f"{output_dir}/clean"
    )


def approx_monthly_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store a sketch per room and day, and estimate monthly percentiles using only the sketches."""
    table = create_run_table(
        sketches.sketch_table, spark, run_folder(spark, "approx_monthly_percentiles")
    )
    sketches.store_daily_sketches(read_valid_readings(spark, data_dir), table)
    return sketches.monthly_percentiles(table.read())


def approx_daily_distinct(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily distinct counts of reading ids and reporting rooms."""
    return sketches.daily_distinct(read_valid_readings(spark, data_dir))
