"""A batch-partitioned Parquet table with idempotent appends."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tabloom.session import create_literal_df
from tabloom.workspace import list_child_names, exists, write_parquet

PART_COLUMN = "part"


class BatchPartitionedTable:
    """A table whose partitions are written in ascending order, e.g. one per micro-batch or load run.

    Rewriting a partition overwrites it, so retries do not create duplicates. In-progress
    partitions and those left by an interrupted writer are not read.
    """

    def __init__(self, spark: SparkSession, path: str, schema: str):
        self.spark = spark
        self.path = path
        self.schema = schema

    def write(self, df: DataFrame, batch_id: int) -> DataFrame:
        """Write or overwrite one partition, and return its rows read back from storage."""
        return write_parquet(df, self._folder(batch_id))

    def next_part(self) -> int:
        """Return the ID following the latest committed partition, or 1 if there is none."""
        return (self._latest_part() or 0) + 1

    def read(self, before: int | None = None, all_columns: bool = False) -> DataFrame:
        """Read all partitions, or only those with an ID less than ``before``.

        Uses the declared schema, or the merged schema of all partitions if ``all_columns`` is set.
        """
        latest_id = self._latest_part(before)
        if latest_id is None:
            return create_literal_df(self.spark, [], self.schema)
        reader = self.spark.read
        reader = (
            reader.option("mergeSchema", True)
            if all_columns
            else reader.schema(self.schema)
        )
        return (
            reader.parquet(self.path)
            .filter(col(PART_COLUMN) <= latest_id)
            .drop(PART_COLUMN)
        )

    def read_latest(self) -> DataFrame:
        """Read only the latest committed partition."""
        latest_id = self._latest_part()
        if latest_id is None:
            return create_literal_df(self.spark, [], self.schema)
        return self.spark.read.schema(self.schema).parquet(self._folder(latest_id))

    def _folder(self, batch_id: int) -> str:
        return f"{self.path}/{PART_COLUMN}={batch_id}"

    def _latest_part(self, before: int | None = None) -> int | None:
        prefix = f"{PART_COLUMN}="
        names = [
            name
            for name in list_child_names(self.spark, self.path)
            if name.startswith(prefix)
        ]
        for batch_id in sorted(
            (int(name.removeprefix(prefix)) for name in names), reverse=True
        ):
            in_range = before is None or batch_id < before
            if in_range and exists(self.spark, f"{self._folder(batch_id)}/_SUCCESS"):
                return batch_id
        return None
