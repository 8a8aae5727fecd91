"""Queries that load, compare and export tables.

Each load writes to its own table, initially empty or a copy of ``stored_readings``, and reads its
result back from there. Rerunning with the same ``spark.tabloom.run.folder`` resumes the load.
"""

from urllib.parse import urlparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col

from tabloom.functions.csv_text import format_csv_record
from tabloom.functions.times import start_of_day
from tabloom.plans import history, loads, reconcile, redelivery, refresh
from tabloom.plans.feed import export_feed, read_readings_csv
from tabloom.plans.readings import RAW_COLUMNS
from tabloom.queries.defaults import (
    AS_OF,
    BACKFILL_FIRST,
    BACKFILL_LAST,
    HISTORY_END,
    create_run_table,
)
from tabloom.session import is_local
from tabloom.sinks.day_table import DayPartitionedTable
from tabloom.sinks.jdbc_table import Database
from tabloom.sinks.journal import Journal
from tabloom.sources.landing import read_landed
from tabloom.workspace import exists, run_folder, touch

DATABASE_URL_SETTING = "spark.tabloom.jdbc.url"
DATABASE_TABLE = "clean_readings"


def _read_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_landed(spark, data_dir, "clean_feed")


def _read_stored_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_landed(spark, data_dir, "stored_readings")


def _create_working_copy(
    spark: SparkSession, data_dir: str, job_name: str
) -> tuple[DayPartitionedTable, str]:
    """Return a job's working copy of ``stored_readings`` and its run directory."""
    out = run_folder(spark, job_name)
    target = create_run_table(loads.readings_table, spark, out)
    target.ensure_table()
    if not exists(spark, f"{out}/_COPIED"):
        target.truncate_table()
        target.rewrite(_read_stored_readings(spark, data_dir))
        touch(spark, f"{out}/_COPIED")
    return target, out


def full_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite the whole readings table with the cleaned feed."""
    target, out = _create_working_copy(spark, data_dir, "full_load")
    with loads.reporting_refusal(out):
        loads.full_load(_read_feed(spark, data_dir), target)
    return target.read()


def incremental_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reload the readings table's lookback window from the cleaned feed."""
    target, out = _create_working_copy(spark, data_dir, "incremental_load")
    with loads.reporting_refusal(out):
        loads.incremental_load(_read_feed(spark, data_dir), target, AS_OF)
    return target.read()


def backfill_date_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill a past month outside the incremental load's lookback window."""
    target, out = _create_working_copy(spark, data_dir, "backfill_date_range")
    with loads.reporting_refusal(out):
        loads.backfill(
            _read_feed(spark, data_dir), target, BACKFILL_FIRST, BACKFILL_LAST
        )
    return target.read()


def upsert_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the cleaned feed into the readings table by id."""
    target, out = _create_working_copy(spark, data_dir, "upsert_load")
    with loads.reporting_refusal(out):
        loads.upsert(
            _read_feed(spark, data_dir),
            Journal(target, f"{out}/journal"),
            f"{out}/without_id",
        )
    return target.read()


def append_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append each valid batch to the readings table exactly once."""
    target, out = _create_working_copy(spark, data_dir, "append_load")
    batches = read_landed(spark, data_dir, "run_batches")
    loads.append(batches, Journal(target, f"{out}/journal"), f"{out}/verdicts")
    return target.read()


def pets_redelivery_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge pet files into the flat table, with each redelivery replacing its earlier version."""
    return _merge_by_path(spark, data_dir, "pet_files", redelivery.PET_FILES)


def sensor_redelivery_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep only the readings from each CSV file's latest version to avoid double counting."""
    return _merge_by_path(spark, data_dir, "sensor_csv_files", redelivery.SENSOR_FILES)


def _merge_by_path(
    spark: SparkSession, data_dir: str, name: str, kind: redelivery.LatestDeliveries
) -> DataFrame:
    """Load a landing table's historical deliveries, then merge in the later ones."""
    files = read_landed(spark, data_dir, name)
    out = run_folder(spark, f"{name}_merge")
    journal = Journal(create_run_table(kind.table, spark, out), f"{out}/journal")
    is_historical = col("received_at") < start_of_day(HISTORY_END)
    kind.merge(files.filter(is_historical), journal, f"{out}/refused/history")
    kind.merge(files.filter(~is_historical), journal, f"{out}/refused/later")
    return kind.read(journal.table)


def purge_recent_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delete the days in the lookback window from the readings table without reloading them."""
    target, _ = _create_working_copy(spark, data_dir, "purge_recent_days")
    loads.purge(target, AS_OF)
    return target.read()


def readings_to_table_rebuild(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate, clean and fully load all landed readings in one run."""
    target, out = _create_working_copy(spark, data_dir, "readings_to_table_rebuild")
    raw = read_landed(spark, data_dir, "sensor_readings")
    refresh.rebuild_from_readings(raw, target, f"{out}/quarantine")
    return target.read()


def csv_to_table_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the raw CSV files and load them incrementally in one run."""
    target, out = _create_working_copy(spark, data_dir, "csv_to_table_refresh")
    refresh.refresh_from_files(
        read_landed(spark, data_dir, "sensor_csv_files"), target, out, AS_OF
    )
    return target.read()


def daily_summary_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the readings table per room and day, then refresh the summary incrementally."""
    out = run_folder(spark, "daily_summary_refresh")
    summary = create_run_table(refresh.summary_table, spark, out)
    refresh.build_summary(_read_stored_readings(spark, data_dir), summary)
    with loads.reporting_refusal(out):
        refresh.refresh_summary(_read_feed(spark, data_dir), summary, AS_OF)
    return summary.read()


def load_run_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the history of load runs against an empty table and return the ledger."""
    out = run_folder(spark, "load_run_replay")
    return history.replay_runs(
        read_landed(spark, data_dir, "load_runs"),
        read_landed(spark, data_dir, "run_batches"),
        create_run_table(loads.readings_table, spark, out),
        history.get_ledger_table(spark, f"{out}/ledger"),
    )


def database_load(
    spark: SparkSession, data_dir: str, *, database: Database | None = None
) -> DataFrame:
    """Run a full and then an incremental load into a database table; return daily statistics.

    Uses ``database`` if given, otherwise ``spark.tabloom.jdbc.url``. If neither is set, a local
    session falls back to an embedded database in the run directory.
    """
    out = run_folder(spark, "database_load")
    database = database or _session_database(spark, out)
    target = loads.readings_database_table(spark, database, DATABASE_TABLE)
    loads.load_rows(_read_stored_readings(spark, data_dir), target)
    with loads.reporting_refusal(out):
        loads.incremental_load(_read_feed(spark, data_dir), target, AS_OF)
    return reconcile.describe_days(target.read())


def _session_database(spark: SparkSession, out: str) -> Database:
    if url := spark.conf.get(DATABASE_URL_SETTING, None):
        return Database.from_settings(spark, url)
    output_uri = urlparse(out)
    if not is_local(spark) or output_uri.scheme not in ("", "file"):
        raise RuntimeError(
            f"set {DATABASE_URL_SETTING} to a database that all executors can reach"
        )
    return Database.embedded(spark, f"{output_uri.path}/database")


def load_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the feed against the readings table by day."""
    return reconcile.reconcile_days(
        _read_feed(spark, data_dir), _read_stored_readings(spark, data_dir)
    )


def incremental_load_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run an incremental load and return the net changes it would make."""
    feed = _read_feed(spark, data_dir)
    stored = _read_stored_readings(spark, data_dir)
    return reconcile.preview_incremental_load(feed, stored, AS_OF)


def table_csv_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the readings table as a reloadable CSV feed and return its records."""
    exported = export_feed(
        _read_stored_readings(spark, data_dir), run_folder(spark, "table_csv_export")
    )
    return exported.select(format_csv_record(array(*RAW_COLUMNS)).alias("csv_record"))


def table_restore_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the readings table, load the CSV files into a new table and compare the two by day.

    A day is a mismatch if the round trip changes its data, as happens with a room named ``NA``.
    """
    stored = _read_stored_readings(spark, data_dir)
    out = run_folder(spark, "table_restore_check")
    export_feed(stored, f"{out}/export")
    restored = create_run_table(loads.readings_table, spark, out)
    restored.ensure_table()
    with loads.reporting_refusal(out):
        loads.full_load(read_readings_csv(spark, f"{out}/export"), restored)
    return reconcile.compare_days(restored.read(), stored)
