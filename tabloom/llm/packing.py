"""Pack tokenised documents into training sequences, splitting only those that are too long."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    array_sort,
    col,
    collect_list,
    concat,
    lit,
    monotonically_increasing_id,
    pmod,
    struct,
    xxhash64,
)

from tabloom.llm.arrays import lengths_to_offsets, lengths_to_run_ids, concat_ranges
from tabloom.llm.bin_completion import pack_lengths
from tabloom.llm.rows import select_keyed_text
from tabloom.llm.storing import materialise
from tabloom.llm.tasks import map_texts
from tabloom.llm.tokenizer import ENCODING_BATCH_BYTES, broadcast_codec
from tabloom.llm.words import from_utf8_buffers

POOL_PIECES = 16_384
SEARCH_STEPS = 300_000


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    max_tokens: int,
    end_id: int,
    pool_pieces: int = POOL_PIECES,
    search_steps: int = SEARCH_STEPS,
) -> DataFrame:
    """Pack documents into sequences of at most ``max_tokens``, returning one row per piece.

    Each document is encoded as its token ids followed by ``end_id``. Only documents over the limit
    are split, and every piece but the first is then full length. The output columns are ``doc_id``,
    ``piece``, ``start`` and ``length`` within the document, ``ids`` as little-endian 32-bit
    integers, ``sequence_id`` and ``offset`` within the sequence.

    A full-length piece gets its own sequence. The rest are hash-partitioned into pools of about
    ``pool_pieces``, and each pool is packed by bin completion within ``search_steps``. Every piece
    is assigned, and no pool uses more sequences than best-fit decreasing would.

    Null or empty text yields only ``end_id``. Duplicate rows and null ids are packed normally, and
    ties in length are broken by ``doc_id``. Other columns are ignored, and empty input produces
    empty output.
    """
    pieces = _split_documents(docs, tokenizer_path, max_tokens, end_id)
    # Give each piece a unique id; a packed sequence reuses the id of its first piece.
    pieces = materialise(
        pieces.withColumn("sequence_id", monotonically_increasing_id())
    )
    is_full = col("length") == max_tokens
    full_pieces, short_pieces = pieces.filter(is_full), pieces.filter(~is_full)
    full_pieces = full_pieces.withColumn("offset", lit(0).cast("long"))

    def pack_pool(pool: pa.Table) -> pa.Table:
        doc_order = pc.sort_indices(pool["doc_id"]).to_numpy()
        lengths = pool["length"].to_numpy()
        bins = pack_lengths(lengths[doc_order].tolist(), max_tokens, search_steps)
        packed_order = doc_order[np.concatenate(bins)]
        bin_sizes = np.array(list(map(len, bins)))
        bin_starts = np.repeat(lengths_to_offsets(bin_sizes)[:-1], bin_sizes)
        token_offsets = lengths_to_offsets(lengths[packed_order])
        sequence_id, offset = np.empty((2, len(pool)), np.int64)
        sequence_id[packed_order] = pool["sequence_id"].to_numpy()[
            packed_order[bin_starts]
        ]
        offset[packed_order] = token_offsets[:-1] - token_offsets[bin_starts]
        packed = pool.drop_columns(["sequence_id", "pool"])
        return packed.append_column("sequence_id", [sequence_id]).append_column(
            "offset", [offset]
        )

    n_pools = short_pieces.count() // pool_pieces + 1
    pooled = short_pieces.withColumn(
        "pool", pmod(xxhash64("sequence_id"), lit(n_pools))
    )
    schema = ", ".join(f"{name} {dtype}" for name, dtype in full_pieces.dtypes)
    return full_pieces.union(pooled.groupBy("pool").applyInArrow(pack_pool, schema))


def assemble_sequences(pieces: DataFrame) -> DataFrame:
    """Return one row per ``sequence_id`` with its ``ids``, ``doc_ids`` and document ``offsets``."""
    parts = array_sort(collect_list(struct("offset", "doc_id", "ids"))).alias("parts")
    sequences = pieces.groupBy("sequence_id").agg(parts)
    return sequences.select(
        "sequence_id",
        aggregate("parts.ids", lit(b""), lambda acc, ids: concat(acc, ids)).alias(
            "ids"
        ),
        col("parts.doc_id").alias("doc_ids"),
        col("parts.offset").alias("offsets"),
    )


def _split_documents(
    docs: DataFrame, tokenizer_path: str, max_tokens: int, end_id: int
) -> DataFrame:
    get_codec = broadcast_codec(docs.sparkSession, tokenizer_path)

    def encode_and_split(batch: pa.RecordBatch) -> dict:
        encoded = get_codec().encode(batch["text"])
        offsets = encoded.offsets.to_numpy()
        ids = np.insert(encoded.values.to_numpy(), offsets[1:], end_id).astype("<u4")
        n_tokens = np.diff(offsets).astype(np.int64) + 1
        n_pieces = -(-n_tokens // max_tokens)
        doc_idx = lengths_to_run_ids(n_pieces)
        piece_idx = concat_ranges(0, n_pieces)
        end = n_tokens[doc_idx] - (n_pieces[doc_idx] - 1 - piece_idx) * max_tokens
        start = np.maximum(end - max_tokens, 0)
        return {
            "doc_id": batch["doc_id"].take(doc_idx),
            "piece": piece_idx,
            "start": start,
            "length": end - start,
            "ids": from_utf8_buffers(ids, 4 * lengths_to_offsets(end - start)),
        }

    schema = "doc_id long, piece int, start long, length long, ids binary"
    return map_texts(
        select_keyed_text(docs).select("doc_id", "text"),
        encode_and_split,
        schema,
        ENCODING_BATCH_BYTES,
    )
