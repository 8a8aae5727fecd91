"""Base class for streaming jobs."""

from abc import ABC, abstractmethod
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tabloom.session import settings
from tabloom.sinks.parts import BatchPartitionedTable
from tabloom.sources.inbox import land_deliveries
from tabloom.sources.replay import NUM_SLICES, replay_in_slices


class StreamJob(ABC):
    """A streaming job that stores its checkpoint and outputs under one folder.

    On restart, Spark replays the uncommitted micro-batch with the same batch ID and rows.
    :meth:`store` must be idempotent to guarantee exactly-once output.
    """

    output_mode = "append"
    query_settings: Mapping[str, str] = {}

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def prepare(self) -> None:
        """Run any setup or validation before each start."""

    def transform(self, stream_df: DataFrame) -> DataFrame:
        """Build the streaming plan whose micro-batches are passed to :meth:`store`."""
        return stream_df

    @abstractmethod
    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        """Write one micro-batch to the outputs."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the current contents of the main output."""

    def start(
        self, stream_df: DataFrame, interval: str | None = None
    ) -> StreamingQuery:
        """Start or resume the query.

        Without a trigger ``interval`` such as ``"5 minutes"``, process all available data and stop.
        """
        self.prepare()
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        writer = (
            self.transform(stream_df)
            .writeStream.outputMode(self.output_mode)
            .foreachBatch(self.store)
            .trigger(**trigger)
            .option("checkpointLocation", f"{self.folder}/checkpoint")
        )
        with settings(stream_df.sparkSession, self.query_settings):
            return writer.start()

    def drain(self, stream_df: DataFrame) -> DataFrame:
        """Process all available data and return the main output."""
        self.start(stream_df).awaitTermination()
        return self.result()

    def take_in(self, inbox_path: str) -> None:
        """Ingest the files in ``inbox_path`` that are new or modified since last ingested."""
        self.start(
            land_deliveries(self.spark, inbox_path, f"{self.folder}/inbox")
        ).awaitTermination()

    def replay(
        self,
        df: DataFrame,
        order_col: str = "received_at",
        num_slices: int = NUM_SLICES,
    ) -> DataFrame:
        """Replay a stored table through the job in slices, restarting the query for each one."""
        for stream_df in replay_in_slices(
            df, order_col, f"{self.folder}/replay", num_slices
        ):
            self.start(stream_df).awaitTermination()
        return self.result()

    def _output(self, name: str, schema: str) -> BatchPartitionedTable:
        return BatchPartitionedTable(self.spark, f"{self.folder}/{name}", schema)
