"""Keep a table in sync with the latest accepted delivery of each file path."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tabloom.operators.deliveries import filter_accepted, materialise_and_report_rejects
from tabloom.operators.lookup import broadcast_if_small
from tabloom.operators.versions import get_latest_per_key
from tabloom.plans import pets, sensor_files
from tabloom.sinks.day_table import DayPartitionedTable
from tabloom.sinks.journal import Journal
from tabloom.workspace import checkpoint_df, release

_VERSION_COLUMNS = ("file_path", "received_at", "file_id")


@dataclass(frozen=True)
class LatestDeliveries:
    """Merges deliveries of one file type, given its parser, row extractor and row schema.

    Each delivery is stored as its data rows plus one marker row. The marker records the version
    even for an empty file, so an older version cannot overwrite it. Markers are stored in the
    null-day partition, so a merge reads only that partition and the ones it changes.
    """

    parse: Callable[[DataFrame], DataFrame]
    rows_of: Callable[[DataFrame, Sequence[str]], DataFrame]
    schema: str

    def table(
        self, spark: SparkSession, name: str, location: str | None = None
    ) -> DayPartitionedTable:
        """Define the target table, partitioned by delivery date to limit partition rewrites."""
        schema = (
            f"file_path string, file_id bigint, {self.schema},"
            " is_marker boolean, received_at timestamp_ntz, received_on date"
        )
        return DayPartitionedTable(spark, name, schema, "received_on", location)

    def read(self, table: DayPartitionedTable) -> DataFrame:
        """Read the current data rows with their source ``file_path`` and ``file_id``."""
        return (
            table.read()
            .filter("NOT is_marker")
            .drop("is_marker", "received_at", "received_on")
        )

    def merge(self, files: DataFrame, journal: Journal, rejects_path: str) -> None:
        """Upsert deliveries into the journal's table by file path.

        A delivery is applied only if it is accepted and newer than the stored version of its path,
        so merges are idempotent and order-independent.
        """
        journal.recover()
        validated = materialise_and_report_rejects(self.parse(files), rejects_path)
        deliveries = filter_accepted(validated)
        markers = journal.table.read_days([None]).filter("is_marker")
        versions = deliveries.select(
            *_VERSION_COLUMNS, lit(False).alias("is_stored")
        ).union(markers.select(*_VERSION_COLUMNS, lit(True)))
        latest = get_latest_per_key(
            versions, "file_path", ["received_at", "file_id", "is_stored"]
        )
        new_file_ids = checkpoint_df(latest.filter("NOT is_stored").select("file_id"))

        updates = deliveries.join(
            broadcast_if_small(new_file_ids), "file_id", "left_semi"
        )
        day = col("received_at").cast("date").alias("received_on")
        rows = self.rows_of(updates, _VERSION_COLUMNS).select(
            "*", day, lit(False).alias("is_marker")
        )
        new_markers = updates.select(*_VERSION_COLUMNS, lit(True).alias("is_marker"))
        upsert_rows = rows.unionByName(new_markers, allowMissingColumns=True)
        journal.merge_by_key(upsert_rows, "file_path", markers.select("file_path", day))
        release(validated, new_file_ids)


PET_FILES = LatestDeliveries(pets.parse_pet_files, pets.flat_pets, pets.FLAT_SCHEMA)
SENSOR_FILES = LatestDeliveries(
    sensor_files.judge_sensor_files,
    sensor_files.typed_records,
    sensor_files.RECORD_SCHEMA,
)
