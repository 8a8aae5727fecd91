"""A Parquet table in the catalog with one partition per day."""

import datetime as dt
import functools
import json
import uuid
from collections.abc import Collection

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, expr, lit
from pyspark.sql.types import StructType

from tabloom.functions.text import column, quoted
from tabloom.operators.projection import require_columns, select_columns
from tabloom.session import settings
from tabloom.sinks.target import DayRange, Target
from tabloom.workspace import (
    list_child_names,
    exists,
    make_folder,
    move_contents,
    qualify_path,
    release,
    same_file_system,
    stage_durably,
    touch,
)

Day = dt.date | None

_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
_OVERWRITE_MODE = "spark.sql.sources.partitionOverwriteMode"
_WRITE_SETTINGS = {
    _OVERWRITE_MODE: "dynamic",
    # Each day is written to separate files anyway, so even small writes benefit from full parallelism.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
}


def distinct_days(df: DataFrame, day_col: str) -> set[Day]:
    """Collect the distinct days, with ``None`` for nulls. Dates have low cardinality, so this is safe."""
    return {day for (day,) in df.select(column(day_col)).distinct().collect()}


def day_partition_filter(day_col: str, days: Collection[Day]) -> Column:
    """Build a predicate for the given days that enables partition pruning."""
    predicate = (
        f"{quoted(day_col)} IN ({', '.join(map(_sql_literal, days))})"
        if days
        else "false"
    )
    return expr(
        f"{predicate} OR {quoted(day_col)} IS NULL" if None in days else predicate
    )


def folder_identifier(path: str) -> str:
    """Return a deterministic identifier derived from a directory path."""
    return f"tabloom_{uuid.uuid5(uuid.NAMESPACE_URL, path).hex}"


def _parse_partition_day(partition: str) -> Day:
    value = partition.partition("=")[2]
    return None if value == _NULL_PARTITION else dt.date.fromisoformat(value)


def _sql_literal(day: Day) -> str:
    return "NULL" if day is None else f"DATE '{day.isoformat()}'"


class DayPartitionedTable(Target):
    """A day-partitioned table in which a load overwrites only the affected partitions.

    New files replace old ones only after every task has succeeded. Partitions left without rows
    are dropped afterwards; rerun the load to recover from a failure between the two steps.

    With a ``location``, the table is external, and existing files are registered in the session's
    catalog if needed. Without one, the table is managed, and a directory left at its default
    location by an earlier session is registered in the same way.

    An existing table that is not partitioned solely by day keeps its definition. A load then stages
    the table's new contents in ``<table path>_overwrites`` and performs a full overwrite.
    :meth:`ensure_table` completes an interrupted overwrite.
    """

    def __init__(
        self,
        spark: SparkSession,
        name: str,
        schema: str,
        day_col: str,
        location: str | None = None,
    ):
        self.spark = spark
        *self._namespace, self._own_name = name.split(".")
        self.name = ".".join(map(quoted, name.split(".")))
        self.schema = schema
        self.columns = StructType.fromDDL(schema).names
        self.day_col = day_col
        self.location = location and qualify_path(spark, location)

    def is_present(self) -> bool:
        """Return whether the table exists in the catalog or can be registered from storage."""
        if self.spark.catalog.tableExists(self.name):
            return True
        table_path = self._home()
        return (
            exists(self.spark, table_path)
            or self._stopped_overwrite(table_path) is not None
        )

    def ensure_table(self) -> None:
        if self.spark.catalog.tableExists(self.name):
            require_columns(self.spark.table(self.name), self.columns)
            if not self._is_by_day:
                self._finish_overwrite()
            return
        create_sql = (
            f"CREATE TABLE IF NOT EXISTS {self.name} ({self.schema}) "
            f"USING parquet PARTITIONED BY ({quoted(self.day_col)})"
        )
        table_path = self._home()
        if staging_dir := self._stopped_overwrite(table_path):
            # The original files may already be deleted, so infer the schema from the staged data.
            make_folder(self.spark, table_path)
            schema = self.spark.read.parquet(f"{staging_dir}/rows").schema
            self.spark.catalog.createTable(self.name, table_path, "parquet", schema)
            self.ensure_table()
        elif self.location is None and not exists(self.spark, table_path):
            self.spark.sql(create_sql)
        elif any(
            name.endswith(".parquet")
            for name in list_child_names(self.spark, table_path)
        ):
            self.spark.catalog.createTable(self.name, table_path, "parquet")
            self.ensure_table()
        else:
            make_folder(self.spark, table_path)
            self.spark.sql(
                f"{create_sql} LOCATION :location", args={"location": table_path}
            )
            self.spark.catalog.recoverPartitions(self.name)

    def read(self) -> DataFrame:
        return select_columns(self.read_all_columns(), self.columns)

    def read_all_columns(self) -> DataFrame:
        return self.spark.table(self.name)

    def read_days(self, days: Collection[Day]) -> DataFrame:
        """Read the rows for the given days, pruning all other partitions."""
        return self.read().filter(day_partition_filter(self.day_col, days))

    def file_names(self, days: Collection[Day]) -> set[str]:
        """List the names of files that may contain the given days, without scanning any data."""
        return {path.rpartition("/")[2] for path in self.read_days(days).inputFiles()}

    def stored_days(self) -> set[Day]:
        """Return the days in the table, using only catalog metadata if it is partitioned by day."""
        if not self._is_by_day:
            return distinct_days(self.read(), self.day_col)
        partitions = self.spark.sql(f"SHOW PARTITIONS {self.name}").collect()
        return {_parse_partition_day(partition) for (partition,) in partitions}

    def append_rows(self, df: DataFrame) -> None:
        self._insert(df, overwrite=False)

    def delete_days(self, days: DayRange) -> None:
        self.remove({day for day in self.stored_days() if day in days})

    def replace_days(self, df: DataFrame, days: DayRange) -> None:
        replace_condition = days.covers(column(self.day_col))
        if self._is_by_day:
            stale_days = {day for day in self.stored_days() if day in days}
            self.rewrite(df.filter(replace_condition), stale_days)
        else:
            self._overwrite_whole(replace_condition, df.filter(replace_condition))

    def rewrite(self, df: DataFrame, stale_days: Collection[Day] = ()) -> None:
        """Overwrite the days present in ``df`` and drop any ``stale_days`` absent from it."""
        if not self._is_by_day:
            days = {*stale_days, *distinct_days(df, self.day_col)}
            self._overwrite_whole(day_partition_filter(self.day_col, days), df)
            return
        old_files = self.file_names(stale_days) if stale_days else set()
        self._insert(df, overwrite=True)
        # Partitions that still contain their old files received no new rows.
        if old_files and (stale_files := old_files & self.file_names(stale_days)):
            stale_df = self.read_days(stale_days).filter(
                col("_metadata.file_name").isin(stale_files)
            )
            self._drop(distinct_days(stale_df, self.day_col))

    def remove(self, days: Collection[Day]) -> None:
        """Delete all rows for the given days."""
        if self._is_by_day:
            self._drop(self.stored_days().intersection(days))
        elif days:
            self._overwrite_whole(
                day_partition_filter(self.day_col, days), self.read().limit(0)
            )

    def takes_files_from(self, staging_dir: str) -> bool:
        """Return whether Parquet partitions in ``staging_dir`` can be moved directly into the table."""
        is_parquet = self._details.get("provider", "").lower() == "parquet"
        is_compatible = (
            self._is_by_day and is_parquet and "num_buckets" not in self._details
        )
        return is_compatible and same_file_system(
            self.spark, staging_dir, self._details["location"]
        )

    def save_partitions(self, df: DataFrame, staging_dir: str) -> DataFrame:
        """Stage ``df`` in a new directory outside the table, using the table's schema and partitioning."""
        with settings(df.sparkSession, _WRITE_SETTINGS):
            return stage_durably(self._by_day(df), staging_dir, self.day_col)

    def take_files(self, staging_dir: str) -> None:
        """Move files staged by :meth:`save_partitions` into the table, resuming any interrupted move."""
        move_contents(self.spark, staging_dir, self._details["location"])
        names = list_child_names(self.spark, self._details["location"])
        if (
            new_days := {_parse_partition_day(name) for name in names if "=" in name}
            - self.stored_days()
        ):
            partition_specs = " ".join(map(self._partition, new_days))
            self.spark.sql(
                f"ALTER TABLE {self.name} ADD IF NOT EXISTS {partition_specs}"
            )
        self.spark.catalog.refreshTable(self.name)

    def settle(self) -> None:
        """Commit leftover output and recover partitions after an interrupted append.

        An interrupted append may leave completed task output that the next append would commit as
        its own, as well as partitions that are not registered in the catalog.
        """
        self.append_rows(self.read().limit(0))
        if self._details.get("partition_columns"):
            self.spark.catalog.recoverPartitions(self.name)

    @functools.cached_property
    def _details(self) -> dict:
        metadata_df = self.spark.sql(f"DESCRIBE TABLE EXTENDED {self.name} AS JSON")
        return json.loads(metadata_df.collect()[0][0])

    @property
    def _is_by_day(self) -> bool:
        return self._details.get("partition_columns") == [self.day_col]

    def _home(self) -> str:
        """Return the table's explicit location, or its default location in the catalog."""
        if self.location:
            return self.location
        catalog = self.spark.catalog
        namespace = ".".join(map(quoted, self._namespace)) or catalog.currentDatabase()
        return f"{catalog.getDatabase(namespace).locationUri}/{self._own_name.lower()}"

    def _overwrite_whole(self, replace_condition: Column, df: DataFrame) -> None:
        retained_df = self.spark.table(self.name).filter(
            ~coalesce(replace_condition, lit(False))
        )
        staging_dir = self._overwrite_step(self._details["location"], 0)
        staged_df = stage_durably(
            retained_df.union(self._as_stored(df)), f"{staging_dir}/rows"
        )
        self._finish_overwrite()
        release(staged_df)

    def _finish_overwrite(self) -> None:
        if staging_dir := self._stopped_overwrite(self._details["location"]):
            staged_df = self.spark.read.parquet(f"{staging_dir}/rows")
            aligned_df = select_columns(staged_df, self.spark.table(self.name).columns)
            with settings(self.spark, {_OVERWRITE_MODE: "static"}):
                aligned_df.write.insertInto(self.name, overwrite=True)
            touch(self.spark, f"{staging_dir}/_DONE")

    def _stopped_overwrite(self, table_path: str) -> str | None:
        """Return the directory of an overwrite that was staged but not completed, if any."""
        staging_dir = self._overwrite_step(table_path, -1)
        is_staged = exists(self.spark, f"{staging_dir}/rows/_SUCCESS")
        return (
            staging_dir
            if is_staged and not exists(self.spark, f"{staging_dir}/_DONE")
            else None
        )

    def _overwrite_step(self, table_path: str, offset: int) -> str:
        """Return the staging directory of the next overwrite (``offset`` 0) or the latest one (-1)."""
        staging_root = table_path.rstrip("/") + "_overwrites"
        return (
            f"{staging_root}/{len(list_child_names(self.spark, staging_root)) + offset}"
        )

    def _as_stored(self, df: DataFrame) -> DataFrame:
        """Align ``df`` with the table's column order and types, filling extra table columns with null."""
        require_columns(df, self.columns)
        fields = self.spark.table(self.name).schema
        values = [
            column(f.name) if f.name in self.columns else lit(None) for f in fields
        ]
        return df.select(
            *(v.cast(f.dataType).alias(f.name) for v, f in zip(values, fields))
        )

    def _by_day(self, df: DataFrame) -> DataFrame:
        # Rebalancing co-locates each day's rows and splits skewed days across as many tasks as needed.
        return self._as_stored(df).hint("rebalance", column(self.day_col))

    def _partition(self, day: Day) -> str:
        return f"PARTITION ({quoted(self.day_col)} = {_sql_literal(day)})"

    def _insert(self, df: DataFrame, overwrite: bool) -> None:
        with settings(df.sparkSession, _WRITE_SETTINGS):
            self._by_day(df).write.insertInto(self.name, overwrite=overwrite)
        self.spark.catalog.refreshTable(self.name)

    def _drop(self, days: Collection[Day]) -> None:
        if not days:
            return
        partition_specs = list(map(self._partition, days))
        if self._details["type"] != "MANAGED":
            # Dropping an external partition keeps its files, which would reappear on the next write.
            null_literals = ["NULL"] * (len(self.spark.table(self.name).columns) - 1)
            empty_query = f"SELECT {', '.join(null_literals)} LIMIT 0"
            for partition_spec in partition_specs:
                self.spark.sql(
                    f"INSERT OVERWRITE {self.name} {partition_spec} {empty_query}"
                )
        self.spark.sql(
            f"ALTER TABLE {self.name} DROP IF EXISTS {', '.join(partition_specs)}"
        )
