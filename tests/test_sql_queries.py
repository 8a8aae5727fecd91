"""Compare every query that can be expressed in SQL with its reference SQL."""

import pytest

from tabloom.queries import (
    loads,
    loads_sql,
    readings,
    readings_sql,
    streams,
    streams_sql,
)
from tests.support.checks import assert_same_rows
from tests.support.dataset import Dataset

SQL_BY_QUERY = {
    readings.readings_typed: readings_sql.READINGS_TYPED,
    readings.daily_extremes: readings_sql.DAILY_EXTREMES,
    readings.clean_indoor_readings: readings_sql.CLEAN_INDOOR_READINGS,
    readings.daily_mean_temperature: readings_sql.DAILY_MEAN_TEMPERATURE,
    readings.room_daily_extremes: readings_sql.ROOM_DAILY_EXTREMES,
    readings.monthly_clean_extremes: readings_sql.MONTHLY_CLEAN_EXTREMES,
    readings.indoor_outdoor_daily_means: readings_sql.INDOOR_OUTDOOR_DAILY_MEANS,
    readings.indoor_percentile_bounds: readings_sql.INDOOR_PERCENTILE_BOUNDS,
    readings.cleaning_funnel: readings_sql.CLEANING_FUNNEL,
    readings.room_percentile_trim: readings_sql.ROOM_PERCENTILE_TRIM,
    readings.rolling_percentile_trim: readings_sql.ROLLING_PERCENTILE_TRIM,
    readings.latest_reading_versions: readings_sql.LATEST_READING_VERSIONS,
    readings.sensor_outages: readings_sql.SENSOR_OUTAGES,
    readings.lookback_coverage: readings_sql.LOOKBACK_COVERAGE,
    readings.bad_cell_shapes: readings_sql.BAD_CELL_SHAPES,
    loads.full_load: loads_sql.FULL_LOAD,
    loads.incremental_load: loads_sql.INCREMENTAL_LOAD,
    loads.backfill_date_range: loads_sql.BACKFILL_DATE_RANGE,
    loads.upsert_load: loads_sql.UPSERT_LOAD,
    loads.append_load: loads_sql.APPEND_LOAD,
    loads.purge_recent_days: loads_sql.PURGE_RECENT_DAYS,
    loads.readings_to_table_rebuild: loads_sql.READINGS_TO_TABLE_REBUILD,
    loads.daily_summary_refresh: loads_sql.DAILY_SUMMARY_REFRESH,
    loads.load_run_replay: loads_sql.LOAD_RUN_REPLAY,
    loads.database_load: loads_sql.DATABASE_LOAD,
    loads.load_reconciliation: loads_sql.LOAD_RECONCILIATION,
    loads.incremental_load_preview: loads_sql.INCREMENTAL_LOAD_PREVIEW,
    loads.table_csv_export: loads_sql.TABLE_CSV_EXPORT,
    loads.table_restore_check: loads_sql.TABLE_RESTORE_CHECK,
    streams.stream_daily_extremes: streams_sql.STREAM_DAILY_EXTREMES,
    streams.stream_clean_readings: streams_sql.STREAM_CLEAN_READINGS,
    streams.stream_reading_dedup: streams_sql.STREAM_READING_DEDUP,
    streams.stream_room_hourly: streams_sql.STREAM_ROOM_HOURLY,
    streams.stream_window_load: streams_sql.STREAM_WINDOW_LOAD,
}

FEED_VALIDATING_QUERIES = [
    loads.incremental_load,
    loads.incremental_load_preview,
    loads.daily_summary_refresh,
    loads.database_load,
    loads.upsert_load,
]


@pytest.mark.parametrize("query", SQL_BY_QUERY)
def test_query_matches_reference_sql(spark, data, query):
    assert_same_rows(query(spark, data.path), data.sql(SQL_BY_QUERY[query]))


@pytest.mark.parametrize("query", [*FEED_VALIDATING_QUERIES, loads.load_reconciliation])
def test_query_matches_reference_sql_when_feed_has_bad_row(
    spark, tables_root, tmp_path, query
):
    # A synthetic row with an invalid date, far older than any load window.
    bad_row = ("old", "Made-up", "2023-02-30", "20", "in")
    invalid_data = Dataset(tables_root / "sf0.001").extended(
        tmp_path, {"clean_feed": [bad_row]}
    )
    assert_same_rows(
        query(spark, invalid_data.path), invalid_data.sql(SQL_BY_QUERY[query])
    )
