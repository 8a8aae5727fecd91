"""Streaming state store, partitioned by day so that a micro-batch reads only the affected partitions."""

import datetime as dt
from collections.abc import Callable, Collection

from pyspark.sql import DataFrame, SparkSession

from tabloom.sinks.day_table import DayPartitionedTable, folder_identifier
from tabloom.sinks.journal import Journal
from tabloom.workspace import get_file_count_and_size

SPARE_FILES = 8
_BYTES_PER_FILE = 8 * 2**20


class DayStore(DayPartitionedTable):
    """A table in ``folder``, partitioned by ``day`` and designed for frequent small appends."""

    def __init__(self, spark: SparkSession, folder: str, schema: str):
        super().__init__(spark, folder_identifier(folder), schema, "day", folder)
        self.journal = Journal(self, f"{folder}_journal")

    def recover(self) -> None:
        """Create or register the table, and complete any interrupted append or compaction."""
        self.journal.recover()
        self.settle()

    def compact(
        self,
        days: Collection[dt.date],
        transform: Callable[[DataFrame], DataFrame] | None = None,
    ) -> None:
        """Compact the stored ``days`` that have too many small files, applying ``transform`` if given."""
        if days_to_compact := list(filter(self._is_crowded, days)):
            df = self.read_days(days_to_compact)
            self.journal.replace(days_to_compact, transform(df) if transform else df)

    def _is_crowded(self, day: dt.date) -> bool:
        file_count, size_bytes = get_file_count_and_size(
            self.spark, f"{self.location}/day={day.isoformat()}"
        )
        return file_count > SPARE_FILES + size_bytes // _BYTES_PER_FILE
