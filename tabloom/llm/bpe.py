"""BPE encoding by divide-and-conquer tree merging, and decoding.

Long texts are recursively bisected at arbitrary character offsets, even inside words, and the
leaves are encoded in separate tasks. During the merge, a window around each boundary is re-encoded
and doubled until its ends match both halves. Its tokens replace the originals between those ends.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_compact,
    arrow_udf,
    coalesce,
    length,
    monotonically_increasing_id,
    octet_length,
    posexplode,
)

from tabloom.llm.rows import select_keyed_text
from tabloom.llm.storing import materialise
from tabloom.llm.tasks import columns_by_name, map_texts
from tabloom.llm.tokenizer import broadcast_codec

LEAF_CHARS = 32_768
_INITIAL_RADIUS = 64
# Tokens on each side of the replaced span that must match in the separate and merged encodings.
_MIN_MATCHING_TOKENS = 8

EncodedText = tuple[str, np.ndarray]


def encode_documents(
    docs: DataFrame,
    tokenizer_path: str,
    with_decoded: bool = False,
    leaf_chars: int = LEAF_CHARS,
) -> DataFrame:
    """Tokenize each row's full text and return its ``doc_id`` and token ``ids``.

    No special tokens are added. ``with_decoded`` decodes the ids into a ``decoded`` column in the
    same pass. Texts longer than ``leaf_chars`` are split, encoded in parallel and merged.

    Null text is treated as empty and produces no tokens. Null or duplicate document ids and
    duplicate rows are preserved. Other columns are ignored. Empty input returns an empty result.
    """
    codec = broadcast_codec(docs.sparkSession, tokenizer_path)
    schema = "doc_id long, ids array<int>" + (
        ", decoded string" if with_decoded else ""
    )
    leaf_schema = "row_number long, doc_id long, leaf int, text string, ids array<int>"

    def build_output(doc_id: pa.Array, ids: pa.ListArray) -> dict:
        decoded = {"decoded": codec().decode(ids)} if with_decoded else {}
        return {"doc_id": doc_id, "ids": ids, **decoded}

    def encode_short_texts(batch: pa.RecordBatch) -> dict:
        return build_output(batch["doc_id"], codec().encode(batch["text"]))

    def split_into_leaves(batch: pa.RecordBatch) -> dict:
        leaves = [
            list(bisect_text(text, leaf_chars)) for text in batch["text"].to_pylist()
        ]
        return columns_by_name(batch) | {"leaves": leaves}

    def encode_leaves(batch: pa.RecordBatch) -> dict:
        return columns_by_name(batch) | {"ids": codec().encode(batch["text"])}

    def merge_leaves(leaves: pa.Table) -> pa.Table:
        leaves = leaves.sort_by("leaf")
        ids = [cell.values.to_numpy() for cell in leaves["ids"]]
        encoded = list(zip(leaves["text"].to_pylist(), ids, strict=True))
        _, ids = merge_encoded_leaves(encoded, codec().encode_one)
        return pa.table(
            build_output(leaves["doc_id"][:1], pa.array([ids], pa.list_(pa.int32())))
        )

    texts_df = select_keyed_text(docs).select("doc_id", "text")
    is_long = (octet_length("text") > leaf_chars) & (length("text") > leaf_chars)
    long_df = texts_df.filter(is_long).withColumn(
        "row_number", monotonically_increasing_id()
    )
    split_df = materialise(
        map_texts(
            long_df,
            split_into_leaves,
            "row_number long, doc_id long, leaves array<string>",
        )
    )
    leaves_df = split_df.select(
        "row_number", "doc_id", posexplode("leaves").alias("leaf", "text")
    )
    encoded_df = map_texts(
        leaves_df.repartition("row_number", "leaf"), encode_leaves, leaf_schema
    )
    merged_df = encoded_df.groupBy("row_number").applyInArrow(merge_leaves, schema)
    return map_texts(texts_df.filter(~is_long), encode_short_texts, schema).union(
        merged_df
    )


def decode_ids(spark: SparkSession, ids: Column, tokenizer_path: str) -> Column:
    """Decode an array of token ids to text, including special tokens.

    A null array is treated as empty. Null and out-of-vocabulary ids are skipped.
    """
    codec = broadcast_codec(spark, tokenizer_path)

    def decode(batch: pa.Array) -> pa.Array:
        return codec().decode(batch)

    non_null_ids = coalesce(array_compact(ids.cast("array<int>")), array())
    return arrow_udf(decode, "string")(non_null_ids)


def bisect_text(text: str, leaf_chars: int) -> Iterator[str]:
    """Recursively bisect a text, yielding leaves of at most ``leaf_chars`` characters in order."""
    if len(text) <= leaf_chars:
        yield text
    else:
        yield from bisect_text(text[: len(text) // 2], leaf_chars)
        yield from bisect_text(text[len(text) // 2 :], leaf_chars)


def merge_encoded_leaves(
    leaves: list[EncodedText], encode: Callable[[str], list[int]]
) -> EncodedText:
    """Merge consecutive, independently encoded leaves into the full text and its token ids."""
    if len(leaves) == 1:
        return leaves[0]
    left = merge_encoded_leaves(leaves[: len(leaves) // 2], encode)
    right = merge_encoded_leaves(leaves[len(leaves) // 2 :], encode)
    radius = _INITIAL_RADIUS
    while (ids := _reencode_boundary(left, right, radius, encode)) is None:
        radius *= 2
    return left[0] + right[0], ids


def _reencode_boundary(
    left: EncodedText,
    right: EncodedText,
    radius: int,
    encode: Callable[[str], list[int]],
) -> np.ndarray | None:
    """Return the merged ids, or None if boundary effects may extend past ``radius`` characters."""
    (left_text, left_ids), (right_text, right_ids) = left, right
    tail = left_text[-radius:]
    head = right_text[:radius]
    tail_ids, head_ids, window_ids = (
        np.array(encode(text), np.int32) for text in (tail, head, tail + head)
    )

    prefix_len = _common_prefix_length(tail_ids, window_ids)
    suffix_len = _common_prefix_length(head_ids[::-1], window_ids[prefix_len:][::-1])
    n_replaced_left = len(tail_ids) - prefix_len
    n_replaced_right = len(head_ids) - suffix_len
    # Truncation distorts the window's outer tokens, so count only those that match the full half.
    n_matching_left = (
        _common_prefix_length(tail_ids[::-1], left_ids[::-1]) - n_replaced_left
    )
    n_matching_right = _common_prefix_length(head_ids, right_ids) - n_replaced_right
    if n_matching_left < _MIN_MATCHING_TOKENS and radius < len(left_text):
        return None
    if n_matching_right < _MIN_MATCHING_TOKENS and radius < len(right_text):
        return None
    boundary_ids = window_ids[prefix_len : len(window_ids) - suffix_len]
    return np.concatenate(
        [
            left_ids[: len(left_ids) - n_replaced_left],
            boundary_ids,
            right_ids[n_replaced_right:],
        ]
    )


def _common_prefix_length(left: np.ndarray, right: np.ndarray) -> int:
    min_len = min(len(left), len(right))
    return int(np.append(left[:min_len] != right[:min_len], True).argmax())
