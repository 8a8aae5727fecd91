"""Queries that replay a landing table through a streaming job and return the job's stored output."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tabloom.functions.times import start_of_day
from tabloom.queries.defaults import HISTORY_END, create_run_table
from tabloom.sources.landing import read_landed
from tabloom.sources.replay import get_slice_count
from tabloom.streaming import deliveries, loads, readings
from tabloom.streaming.job import StreamJob
from tabloom.workspace import get_file_count_and_size, run_folder


def _replay(
    job: StreamJob, data_dir: str, table: str, order: str = "received_at"
) -> DataFrame:
    _, size_bytes = get_file_count_and_size(job.spark, f"{data_dir}/{table}.parquet")
    source_df = read_landed(job.spark, data_dir, table, spread=True)
    return job.replay(source_df, order, get_slice_count(job.spark, size_bytes))


def stream_pets_flatten(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten incoming JSON files and append the rows to a table."""
    job = deliveries.FlattenPets(spark, run_folder(spark, "stream_pets_flatten"))
    return _replay(job, data_dir, "pet_files")


def stream_nutrition_flatten(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten incoming XML files into a table with schema evolution; return it in long format."""
    job = deliveries.FlattenNutrition(
        spark, run_folder(spark, "stream_nutrition_flatten")
    )
    _replay(job, data_dir, "nutrition_files")
    return job.filled_cells()


def stream_csv_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate incoming CSV files and append the typed readings from the valid files."""
    job = deliveries.IngestSensorFiles(spark, run_folder(spark, "stream_csv_ingest"))
    return _replay(job, data_dir, "sensor_csv_files")


def stream_daily_extremes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the five hottest and coldest days as readings arrive, with no limit on lateness."""
    job = readings.DailyExtremes(spark, run_folder(spark, "stream_daily_extremes"))
    return _replay(job, data_dir, "sensor_readings")


def stream_clean_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean incoming readings using percentile bounds calibrated once on historical data."""
    job = readings.CleanReadings(spark, run_folder(spark, "stream_clean_readings"))
    raw_df = read_landed(spark, data_dir, "sensor_readings")
    job.calibrate(raw_df.filter(col("received_at") < start_of_day(HISTORY_END)))
    return _replay(job, data_dir, "sensor_readings")


def stream_reading_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate resent readings in the stream while keeping corrections."""
    job = readings.DeduplicateReadings(spark, run_folder(spark, "stream_reading_dedup"))
    return _replay(job, data_dir, "sensor_readings")


def stream_room_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain hourly indoor statistics per room, routing late readings to a separate output."""
    output_dir = run_folder(spark, "stream_room_hourly")
    job = readings.HourlyRoomStats(
        spark, output_dir, create_run_table(readings.hourly_table, spark, output_dir)
    )
    return _replay(job, data_dir, "sensor_readings")


def stream_window_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply a stream of load runs to an initially empty table."""
    output_dir = run_folder(spark, "stream_window_load")
    read_batches = partial(read_landed, spark, data_dir, "run_batches")
    target = create_run_table(loads.run_readings_table, spark, output_dir)
    job = loads.ApplyLoadRuns(spark, output_dir, read_batches, target)
    return _replay(job, data_dir, "load_runs", order="run_id")
