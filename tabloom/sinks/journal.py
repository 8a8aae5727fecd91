"""Write-ahead journal that makes non-idempotent table writes recoverable.

Overwriting a date range is safe to retry after a failure. Retrying an append would duplicate rows,
and a merge reads the same partitions it overwrites. Both therefore persist their recovery data in
a numbered journal step, mark the step ready, modify the table, and mark the step done.
"""

from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tabloom.functions.text import column
from tabloom.operators.lookup import broadcast_if_small, join_lookup
from tabloom.operators.projection import filter_not_null, has_rows, select_columns
from tabloom.session import create_literal_df
from tabloom.sinks.day_table import Day, DayPartitionedTable, distinct_days
from tabloom.workspace import (
    checkpoint_df,
    list_child_names,
    exists,
    release,
    stage_durably,
    stage_df,
    touch,
    write_parquet,
)


class Journal:
    """Write-ahead journal for one table. Its folder must be retained for the table's lifetime.

    After an interruption, retry the write or call :meth:`recover` before any other kind of load.
    A run deletes its staged ``rows`` once their step is done. Staged rows left behind by a
    recovered step are never read again and can safely be expired.
    """

    def __init__(self, table: DayPartitionedTable, folder: str):
        self.spark = table.spark
        self.table = table
        self.folder = folder

    def recover(self) -> None:
        """Create the table if it does not exist, and complete any interrupted write."""
        self.table.ensure_table()
        step = max(self._steps(), default=None)
        if step is None or not self._has(step, "_READY") or self._has(step, "_DONE"):
            return
        if self._has(step, "batches"):
            self._append_the_rest(step)
        else:
            self._publish(step, distinct_days(self._load(step, "days"), "day"))
        touch(self.spark, f"{step}/_DONE")

    def append_batches(
        self, df: DataFrame, batches_df: DataFrame, batch_col: str
    ) -> None:
        """Append the rows of the given batches in one job, skipping batches already appended.

        ``batches_df`` contains ``batch_col`` and a ``rows`` column with each batch's row count.
        """
        self.recover()
        batches_df = batches_df.select(column(batch_col), col("rows").alias("_rows"))
        committed_paths = [
            f"{step}/batches"
            for step in self._steps()
            if self._has(step, "_DONE") and self._has(step, "batches")
        ]
        if committed_paths:
            batches_df = batches_df.join(
                self.spark.read.parquet(*committed_paths), batch_col, "left_anti"
            )
        if not has_rows(batches_df):
            return

        step = self._next_step()
        batches_df = write_parquet(batches_df, f"{step}/batches")
        pending_df = join_lookup(df, batches_df, [batch_col], weight="_rows")
        pending_df = stage_durably(
            select_columns(pending_df, self.table.columns), f"{step}/rows"
        )
        existing_files = self.table.file_names(
            distinct_days(pending_df, self.table.day_col)
        )
        files_df = create_literal_df(self.spark, zip(existing_files), "_file string")
        write_parquet(files_df, f"{step}/earlier_files")
        touch(self.spark, f"{step}/_READY")
        self.table.append_rows(pending_df)
        touch(self.spark, f"{step}/_DONE")
        release(pending_df)

    def merge_by_key(
        self, df: DataFrame, key: str, key_index_df: DataFrame | None = None
    ) -> None:
        """Upsert ``df``, replacing all existing rows with a matching key in any partition.

        ``key_index_df`` maps existing keys to their days. If omitted, the table's key column is
        scanned to find the affected partitions. Other partitions and existing rows with a null key
        are left unchanged. ``df`` is read twice.
        """
        self.recover()
        day = column(self.table.day_col)
        incoming_df = select_columns(df, self.table.columns)
        # Once checkpointed, a large key set uses a plain shuffle join, so Spark can split skewed partitions.
        key_days_df = checkpoint_df(incoming_df.select(column(key), day).distinct())
        keys_df = broadcast_if_small(key_days_df.select(column(key)))
        key_index_df = self.table.read() if key_index_df is None else key_index_df
        matched_df = filter_not_null(key_index_df, key).join(keys_df, key, "left_semi")

        days = distinct_days(
            matched_df.select(day).union(key_days_df.select(day)), self.table.day_col
        )
        unmatched_df = self.table.read_days(days).join(keys_df, key, "left_anti")
        self.replace(days, incoming_df.unionByName(unmatched_df))
        release(key_days_df)

    def replace(self, days: Collection[Day], df: DataFrame) -> None:
        """Overwrite the partitions for ``days`` with ``df``.

        All rows of ``df`` must belong to those partitions, and may be read from them. The rows are
        written once, already partitioned, and their files are then moved into the table.
        """
        step = self._next_step()
        write_parquet(
            create_literal_df(self.spark, zip(days), "day date"), f"{step}/days"
        )
        staged_df = self.table.save_partitions(df, f"{step}/rows")
        touch(self.spark, f"{step}/_READY")
        self._publish(step, days)
        touch(self.spark, f"{step}/_DONE")
        release(staged_df)

    def _publish(self, step: str, days: Collection[Day]) -> None:
        staging_path = f"{step}/rows"
        if not self.table.takes_files_from(staging_path):
            schema = self.spark.table(self.table.name).schema
            self.table.rewrite(
                self.spark.read.schema(schema).parquet(staging_path), days
            )
            return
        if not self._has(step, "_CLEARED"):
            self.table.remove(days)
            touch(self.spark, f"{step}/_CLEARED")
        self.table.take_files(staging_path)

    def _append_the_rest(self, step: str) -> None:
        """Resume an interrupted append, skipping rows in files written since the step began."""
        self.table.settle()
        staged_df = self._load(step, "rows")
        existing_df = self.table.read_days(distinct_days(staged_df, self.table.day_col))
        with_file_df = existing_df.withColumn("_file", col("_metadata.file_name"))
        appended_df = with_file_df.join(
            self._load(step, "earlier_files"), "_file", "left_anti"
        )
        missing_df = stage_df(staged_df.exceptAll(appended_df.drop("_file")))
        self.table.append_rows(missing_df)
        release(missing_df)

    def _steps(self) -> list[str]:
        names = filter(str.isdigit, list_child_names(self.spark, self.folder))
        return [f"{self.folder}/{name}" for name in sorted(names)]

    def _next_step(self) -> str:
        latest_id = max(
            (int(step.rpartition("/")[2]) for step in self._steps()), default=0
        )
        return f"{self.folder}/{latest_id + 1:08d}"

    def _has(self, step: str, name: str) -> bool:
        return exists(self.spark, f"{step}/{name}")

    def _load(self, step: str, name: str) -> DataFrame:
        return self.spark.read.parquet(f"{step}/{name}")
