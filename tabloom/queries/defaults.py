"""Default dates and locations for the predefined queries."""

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tabloom.plans.readings import parse_valid_readings
from tabloom.sinks.day_table import DayPartitionedTable, folder_identifier
from tabloom.sources.landing import read_landed

# The reference date for incremental loads, and the month that the backfill reloads.
AS_OF = dt.date(2024, 3, 31)
BACKFILL_FIRST = dt.date(2024, 2, 1)
BACKFILL_LAST = dt.date(2024, 2, 29)
# Data received before this date is historical: it is loaded first or used to calibrate a stream.
HISTORY_END = dt.date(2024, 1, 1)
# Models are trained on data before this date and applied to the rest.
TRAINING_END = dt.date(2024, 3, 1)


def read_valid_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read ``sensor_readings`` and return its valid, typed rows."""
    return parse_valid_readings(read_landed(spark, data_dir, "sensor_readings"))


def get_run_database(spark: SparkSession, run_dir: str) -> str:
    """Create a run-scoped catalog database under ``run_dir`` if needed and return its name."""
    database = folder_identifier(run_dir)
    statement = f"CREATE DATABASE IF NOT EXISTS {database} LOCATION :folder"
    spark.sql(statement, args={"folder": f"{run_dir}/tables"})
    return database


def create_run_table(
    table_factory: Callable[[SparkSession, str], DayPartitionedTable],
    spark: SparkSession,
    run_dir: str,
) -> DayPartitionedTable:
    """Define a target table in the run-scoped catalog database under ``run_dir``."""
    return table_factory(spark, f"{get_run_database(spark, run_dir)}.target")
