"""Parquet landing tables, each stored at ``<folder>/<name>.parquet``."""

from pyspark.sql import DataFrame, SparkSession

from tabloom.workspace import get_file_count_and_size

DELIVERY_SCHEMA = (
    "file_id bigint, file_path string, received_at timestamp_ntz, body string"
)
READING_CELLS_SCHEMA = (
    "id string, room_id string, noted_date string, temp string, out_in string"
)
STORED_READINGS_SCHEMA = (
    "id string, room_id string, noted_date date, temp decimal(38,10), out_in string"
)

SCHEMAS = {
    "sensor_readings": f"{READING_CELLS_SCHEMA}, received_at timestamp_ntz",
    "sensor_csv_files": DELIVERY_SCHEMA,
    "clean_feed": READING_CELLS_SCHEMA,
    "stored_readings": STORED_READINGS_SCHEMA,
    "load_runs": "run_id bigint, run_date date, load_mode string",
    "run_batches": f"run_id bigint, {READING_CELLS_SCHEMA}",
    "pet_files": DELIVERY_SCHEMA,
    "pet_lines": "line_id bigint, received_at timestamp_ntz, body string",
    "nutrition_files": DELIVERY_SCHEMA,
}

_SPLIT_BYTES = 128 * 2**20
_MIN_BYTES_PER_TASK = 128 * 2**10


def read_landed(
    spark: SparkSession, folder: str, name: str, spread: bool = False
) -> DataFrame:
    """Read a landing table with its declared schema.

    Documents compress well and cost far more to parse than to shuffle, so document tables with too
    few files to use every core are repartitioned. ``spread`` enables the same for any table.
    A table with at least one full input split per core is never shuffled.
    """
    path = f"{folder}/{name}.parquet"
    df = spark.read.schema(SCHEMAS[name]).parquet(path)
    if not (spread or "body" in df.columns):
        return df
    num_cores = spark.sparkContext.defaultParallelism
    num_files, total_bytes = get_file_count_and_size(spark, path)
    num_tasks = min(num_cores, total_bytes // _MIN_BYTES_PER_TASK)
    return (
        df.repartition(num_tasks)
        if num_files < num_tasks and total_bytes < num_cores * _SPLIT_BYTES
        else df
    )
