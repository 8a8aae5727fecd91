"""Load into an existing readings table that was created and populated externally.

The table may be in the catalog or in a database, with its columns in any order and with extra
columns. Loads never create or alter it, and leave extra columns null in the rows they write.
"""

import functools
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tabloom.errors import MissingTableError
from tabloom.plans import loads
from tabloom.sinks.jdbc_table import Database
from tabloom.sinks.target import DayRange, Target
from tabloom.workspace import exists, write_parquet


def resolve_target_table(
    spark: SparkSession,
    name: str,
    database: Database | None = None,
    location: str | None = None,
) -> Target:
    """Resolve the named readings table in ``database`` if given, otherwise in the catalog.

    A table not registered in a new session's catalog is found by its directory: ``location``, or
    its default warehouse path. Raises ``MissingTableError`` if the table does not exist.
    """
    if database:
        target = loads.readings_database_table(spark, database, name)
    else:
        target = loads.readings_table(spark, name, location)
    if not target.is_present():
        raise MissingTableError(f"there is no table {name}")
    target.ensure_table()
    return target


def load_with_snapshots(
    feed: DataFrame, target: Target, runs: Mapping[str, DayRange], out: str
) -> DataFrame:
    """Load the feed once per named run, in order, and return the union of the table snapshots.

    Each run overwrites its date range and then snapshots the table to ``<out>/<run>/rows`` so the
    table owner can audit the changes; ``after_run`` identifies each snapshot. A feed with an
    invalid row leaves the table unchanged and is reported in ``<out>/<run>/refused``. After an
    interruption, calling this again resumes from the first run without a complete snapshot.
    """
    spark, snapshots = feed.sparkSession, []
    for run, date_range in runs.items():
        snapshot_path = f"{out}/{run}/rows"
        if not exists(spark, f"{snapshot_path}/_SUCCESS"):
            with loads.reporting_refusal(f"{out}/{run}"):
                loads.load_feed(feed, target, date_range)
            write_parquet(target.read_all_columns(), snapshot_path)
        snapshots.append(
            spark.read.parquet(snapshot_path).select(lit(run).alias("after_run"), "*")
        )
    return functools.reduce(DataFrame.unionByName, snapshots)
