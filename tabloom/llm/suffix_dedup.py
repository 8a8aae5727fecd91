"""Deduplicate long substrings using a distributed sparse suffix array.

Only suffixes that start at an anchor are sorted (see :mod:`tabloom.llm.suffix_segments`), which is
enough to find every repeat. An initial shuffle of anchor hashes finds the anchors that occur more
than once. The text around them is then partitioned into buckets of bounded size, and each bucket is
ordered by deep-shallow sorting. Hashes are only used for routing; every repeat is verified by
comparing bytes.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    collect_list,
    length,
    monotonically_increasing_id,
    octet_length,
    size,
    struct,
    when,
)

from tabloom.llm.arrays import distinct, lengths_to_offsets, lengths_to_run_ids
from tabloom.llm.parcels import (
    FAN_OUT,
    MESSAGE_SCHEMA,
    ShuffleRouter,
    read_messages,
    compressed,
    contents,
)
from tabloom.llm.rows import ROW_KEY, select_keyed_text, row_struct
from tabloom.llm.storing import materialise
from tabloom.llm.suffix_segments import (
    MAX_WINDOW,
    AnchoredText,
    WindowGeometry,
    merge_spans,
    find_repeated_spans,
    explode_windows,
    deduplicate_segments,
)
from tabloom.llm.tasks import coalesce_tables, map_batches, slices_by_size
from tabloom.llm.words import from_utf8_buffers, to_utf8_buffers
from tabloom.workspace import release

BLOCK_BYTES = 4 * 2**20
_SPAN_SCHEMA = "rank long, tie long, start long, end long"
_REMOVAL_SCHEMA = "spans array<struct<start:long, end:long>>, kept binary"
_SEGMENT_BATCH_BYTES = 32 * 2**20


def find_repeated_passages(
    docs: DataFrame,
    min_bytes: int = 100,
    block_bytes: int = BLOCK_BYTES,
    fan_out: int = FAN_OUT,
) -> DataFrame:
    """Return ``doc_id``, ``n_bytes``, removed ``spans`` and ``kept`` bytes for each input row.

    A byte of the UTF-8 text is removed if it lies in a substring of ``min_bytes`` that also starts
    earlier in the input: in a document with a smaller ``doc_id``, or at a lower offset in the same
    document. Occurrences may overlap but never cross documents. ``spans`` are the maximal removed
    ranges. ``block_bytes`` and ``fan_out`` control task sizing and never affect the result.

    Null text is treated as empty, and very long texts are split into overlapping chunks across
    tasks. A null ``doc_id`` sorts last, and different texts with the same id are ordered by hash.
    Duplicate rows count as one document: none precedes another, and all get the same result. Other
    columns are ignored. Empty input gives empty output.
    """
    spans = _find_spans(docs, WindowGeometry(min_bytes), block_bytes, fan_out)
    rows = _with_spans_removed(select_keyed_text(docs), spans, whole_characters=False)
    return rows.select(
        "doc_id",
        octet_length("text").cast("long").alias("n_bytes"),
        "cut.spans",
        _deduplicated_or_original(col("text").cast("binary"), "binary").alias("kept"),
    )


def drop_repeated_passages(docs: DataFrame, min_bytes: int = 100) -> DataFrame:
    """Remove the spans found by :func:`find_repeated_passages` from ``text``.

    Partially covered characters are also removed, so the text remains valid UTF-8. Rows whose text
    is removed entirely are dropped. Other rows and columns are unchanged, including null texts.
    """
    spans = _find_spans(docs, WindowGeometry(min_bytes), BLOCK_BYTES, FAN_OUT)
    rows = select_keyed_text(docs, row_struct(docs)).drop("text")
    rows = _with_spans_removed(rows, spans, whole_characters=True, text="row.text")
    rows = rows.filter((size("cut.spans") == 0) | (length("cut.kept") > 0))
    updated_row = col("row").withField(
        "text", _deduplicated_or_original(col("row.text"), "string")
    )
    return rows.select(updated_row.alias("row")).select("row.*")


def _deduplicated_or_original(original: Column, data_type: str) -> Column:
    return when(size("cut.spans") > 0, col("cut.kept").cast(data_type)).otherwise(
        original
    )


def _find_spans(
    docs: DataFrame, geometry: WindowGeometry, block_bytes: int, fan_out: int
) -> DataFrame:
    """Return ``ROW_KEY`` and the possibly overlapping ``spans`` of each document with a repeat."""
    if not 1 <= geometry.length <= MAX_WINDOW:
        raise ValueError(
            f"min_bytes must be from 1 to {MAX_WINDOW}, not {geometry.length}"
        )
    blocks = materialise(_build_blocks(docs, geometry, block_bytes))
    n_blocks, n_bytes = blocks.agg(F.count("*"), F.sum("n_bytes")).first()
    bucket_router = ShuffleRouter((n_bytes or 0) // (2 * block_bytes) + 1, fan_out)

    # An anchor is hot if its segments alone would take up a large fraction of a bucket.
    hot_threshold = block_bytes // geometry.length + 1
    repeated_anchors = _find_repeated_anchors(
        blocks, geometry, bucket_router, ShuffleRouter(n_blocks, fan_out), hot_threshold
    )
    partitioned = materialise(
        _partition_segments(blocks, repeated_anchors, geometry, bucket_router)
    )
    release(blocks, repeated_anchors)

    local_spans = map_batches(partitioned.filter("to IS NULL"), contents, _SPAN_SCHEMA)
    bucket_spans = _find_bucket_repeats(
        bucket_router.deliver(partitioned.filter("to IS NOT NULL")), geometry
    )
    span_list = collect_list(struct("start", "end")).alias("spans")
    spans = materialise(
        local_spans.union(bucket_spans).groupBy(*ROW_KEY).agg(span_list)
    )
    release(partitioned)
    return spans


def _build_blocks(
    docs: DataFrame, geometry: WindowGeometry, block_bytes: int
) -> DataFrame:
    """Split the text into numbered, compressed blocks.

    Consecutive chunks of a document overlap by one byte less than the window length.
    """
    chunk_bytes = block_bytes + geometry.length - 1

    def split_into_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for batch in batches:
            chunks = [
                {
                    **row,
                    "offset": offset,
                    "text": row["text"][offset : offset + chunk_bytes],
                }
                for row in batch.to_pylist()
                for offset in range(
                    0, len(row["text"]) - geometry.length + 1, block_bytes
                )
            ]
            sizes = np.array([len(chunk["text"]) for chunk in chunks], np.int64)
            for start, count in slices_by_size(sizes, block_bytes):
                payload = compressed(
                    pa.Table.from_pylist(chunks[start : start + count])
                )
                yield {
                    "n_bytes": [sizes[start : start + count].sum()],
                    "payload": [payload],
                }

    texts = select_keyed_text(docs).select(*ROW_KEY, col("text").cast("binary"))
    blocks = map_batches(texts, split_into_blocks, "n_bytes long, payload binary")
    return blocks.withColumn("block", monotonically_increasing_id())


def _find_repeated_anchors(
    blocks: DataFrame,
    geometry: WindowGeometry,
    bucket_router: ShuffleRouter,
    block_router: ShuffleRouter,
    hot_threshold: int,
) -> DataFrame:
    """Return messages for each block with the ``hash`` and ``is_hot`` of its repeated anchors."""

    def count_anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for batch in batches:
            for block_id, chunks in zip(
                batch["block"].to_pylist(), contents([batch]), strict=True
            ):
                hashes, counts = np.unique(
                    AnchoredText(chunks, geometry).hashes, return_counts=True
                )
                records = {
                    "to": (hashes % bucket_router.destinations).astype(np.int32),
                    "block": np.full(len(hashes), block_id),
                    "hash": hashes,
                    "count": counts.astype(np.int32),
                }
                yield bucket_router.wrap(pa.table(records))

    def report_repeats(messages: pa.Table) -> pa.Table:
        records = read_messages(messages)
        _, anchor_ids = distinct(records["hash"].to_numpy())
        totals = np.bincount(anchor_ids, records["count"].to_numpy())[anchor_ids]
        replies = {
            "to": records["block"],
            "hash": records["hash"],
            "is_hot": totals > hot_threshold,
        }
        return pa.table(block_router.wrap(pa.table(replies).filter(totals > 1)))

    anchor_counts = bucket_router.deliver(
        map_batches(blocks, count_anchors, MESSAGE_SCHEMA)
    )
    replies = anchor_counts.groupBy("to").applyInArrow(report_repeats, MESSAGE_SCHEMA)
    return materialise(block_router.deliver(replies))


def _partition_segments(
    blocks: DataFrame,
    repeated_anchors: DataFrame,
    geometry: WindowGeometry,
    bucket_router: ShuffleRouter,
) -> DataFrame:
    """Build messages that route the segments around repeated anchors to their buckets.

    Duplicates within a block are resolved locally, and their spans are emitted with a null ``to``.
    The remaining segments of a hot anchor are routed per window to avoid skew, so that a very
    common phrase does not send all its distinct contexts to one task.
    """
    schema = pa.schema({"to": pa.int64(), "payload": pa.binary()})

    def build_messages(
        segments: pa.Table, hot_hashes: np.ndarray
    ) -> Iterator[pa.Table]:
        segments, spans = deduplicate_segments(segments, geometry)
        yield pa.table({"to": [None], "payload": [compressed(pa.table(spans))]}, schema)
        hashes = segments["hash"].to_numpy()
        bucket_ids = (hashes % bucket_router.destinations).astype(np.int32)
        is_hot = np.isin(hashes, hot_hashes)
        bucketed = segments.drop_columns("hash").append_column("to", [bucket_ids])
        yield pa.table(bucket_router.wrap(bucketed.filter(~is_hot)))
        for exploded in explode_windows(segments.filter(is_hot), geometry):
            yield from build_messages(exploded, hot_hashes[:0])

    def partition_block(block: pa.Table, replies: pa.Table) -> pa.Table:
        if not len(replies):
            return schema.empty_table()
        anchors = read_messages(replies)
        hashes = anchors["hash"].to_numpy()
        is_hot = anchors["is_hot"].to_numpy()
        batches = AnchoredText(read_messages(block), geometry).segments(hashes)
        return pa.concat_tables(
            messages
            for batch in batches
            for messages in build_messages(batch, hashes[is_hot])
        )

    return (
        blocks.groupBy("block")
        .cogroup(repeated_anchors.groupBy("to"))
        .applyInArrow(partition_block, MESSAGE_SCHEMA)
    )


def _find_bucket_repeats(messages: DataFrame, geometry: WindowGeometry) -> DataFrame:
    """Find repeated spans per bucket, dropping duplicates incrementally to limit memory use."""

    def sort_bucket(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        deduplicated = []
        for incoming in coalesce_tables(contents(batches), _SEGMENT_BATCH_BYTES):
            segments, spans = deduplicate_segments(
                pa.concat_tables([*deduplicated, incoming]), geometry
            )
            deduplicated = [segments]
            yield pa.record_batch(spans)
        yield pa.record_batch(find_repeated_spans(deduplicated[0], geometry))

    return messages.groupBy("to").applyInArrow(sort_bucket, _SPAN_SCHEMA)


def _with_spans_removed(
    rows: DataFrame, spans: DataFrame, whole_characters: bool, text: str = "text"
) -> DataFrame:
    """Add a ``cut`` struct with the merged ``spans`` and, if there are any, the ``kept`` bytes."""

    def remove_spans(texts: pa.Array, span_lists: pa.Array) -> pa.Array:
        data, offsets = to_utf8_buffers(texts)
        doc_idx = lengths_to_run_ids(
            pc.list_value_length(span_lists).fill_null(0).to_numpy()
        )
        starts, ends = (
            field.to_numpy() + offsets[doc_idx]
            for field in span_lists.flatten().flatten()
        )
        if whole_characters:
            is_continuation = np.append(data >> 6 == 0b10, False)
            for _ in range(3):
                starts = starts - is_continuation[starts]
                ends = ends + is_continuation[ends]
        first_span_idx, starts, ends = merge_spans(doc_idx, starts, ends)
        doc_idx = doc_idx[first_span_idx]

        boundaries = np.concatenate(
            [[0], np.column_stack([starts, ends]).ravel(), [len(data)]]
        )
        is_kept = np.repeat(
            np.arange(len(boundaries) - 1) % 2 == 0, np.diff(boundaries)
        )
        n_removed = np.bincount(doc_idx, ends - starts, len(texts)).astype(np.int64)
        kept_bytes = from_utf8_buffers(
            data[is_kept], offsets - lengths_to_offsets(n_removed)
        ).cast(pa.binary())
        span_bounds = [starts - offsets[doc_idx], ends - offsets[doc_idx]]
        merged_spans = pa.ListArray.from_arrays(
            lengths_to_offsets(np.bincount(doc_idx, minlength=len(texts))),
            pa.StructArray.from_arrays(span_bounds, ["start", "end"]),
        )
        return pa.StructArray.from_arrays([merged_spans, kept_bytes], ["spans", "kept"])

    # Only send texts with spans to remove to Python. Marking the UDF nondeterministic prevents
    # Spark from evaluating it a second time for a filter on its result.
    affected_text = when(col("spans").isNotNull(), col(text)).otherwise("")
    remove_spans_udf = arrow_udf(remove_spans, _REMOVAL_SCHEMA).asNondeterministic()
    joined = rows.join(spans.hint("merge"), ROW_KEY, "left")
    return joined.withColumn("cut", remove_spans_udf(affected_text, "spans"))
