"""Shuffle large numbers of small records in batches to avoid Spark's per-row overhead.

Records with the same destination ``to`` are batched into a message: one row holding a compressed
Arrow table. With very many destinations, each message would hold only a record or two, so messages
are instead routed through several shuffle stages, each splitting them at most ``fan_out`` ways.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tabloom.llm.arrays import find_runs, splitmix64
from tabloom.llm.tasks import coalesce_tables, map_batches

MESSAGE_SCHEMA = "to long, payload binary"
FAN_OUT = 1024
_RELAY_BATCH_BYTES = 32 * 2**20


def compressed(table: pa.Table) -> bytes:
    """Serialise a table to zstd-compressed Arrow IPC bytes for storage in a binary column."""
    sink = pa.BufferOutputStream()
    options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
    with pa.ipc.new_stream(sink, table.schema, options=options) as writer:
        writer.write_table(table)
    return sink.getvalue().to_pybytes()


def expanded(payload: bytes | pa.Buffer) -> pa.Table:
    """Deserialise a payload produced by :func:`compressed`."""
    return pa.ipc.open_stream(
        payload, options=pa.ipc.IpcReadOptions(use_threads=False)
    ).read_all()


def contents(batches: Iterable[pa.RecordBatch | pa.Table]) -> Iterator[pa.Table]:
    """Lazily deserialise each message into a table of records."""
    return (
        expanded(payload.as_buffer())
        for batch in batches
        for payload in batch["payload"]
    )


def read_messages(messages: pa.Table) -> pa.Table:
    """Deserialise one or more messages into a single table."""
    return pa.concat_tables(contents([messages])).combine_chunks()


@dataclass(frozen=True)
class ShuffleRouter:
    """Routes records to a fixed number of destinations, in order per sender and destination."""

    destinations: int
    fan_out: int = FAN_OUT

    def wrap(self, records: pa.Table, stage: int = 1) -> dict:
        """Batch records into message rows by their destination column ``to``."""
        buckets = records["to"].to_numpy()
        if self.fan_out**stage < self.destinations:
            buckets = (splitmix64(buckets) % self.fan_out**stage).astype(np.int64)
        # Downcast first, since NumPy uses radix sort for the narrowest integer types.
        order = np.argsort(
            buckets.astype(np.min_scalar_type(buckets.max(initial=0))), kind="stable"
        )
        records, (starts, lengths) = records.take(order), find_runs(buckets[order])
        payloads = [
            compressed(records.slice(*run)) for run in zip(starts, lengths, strict=True)
        ]
        return {
            "to": pa.array(buckets[order[starts]], pa.int64()),
            "payload": pa.array(payloads, pa.binary()),
        }

    def deliver(self, messages: DataFrame) -> DataFrame:
        """Reshuffle until each message has one destination. Callers must still group by ``to``."""
        stage = 1
        while self.fan_out**stage < self.destinations:
            stage += 1
            messages = self._relayed(messages, stage)
        return messages

    def _relayed(self, messages: DataFrame, stage: int) -> DataFrame:
        def rebatch(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
            for records in coalesce_tables(contents(batches), _RELAY_BATCH_BYTES):
                yield self.wrap(records, stage)

        rebalanced = messages.hint("rebalance", "to").sortWithinPartitions("to")
        return map_batches(rebalanced, rebatch, MESSAGE_SCHEMA)
