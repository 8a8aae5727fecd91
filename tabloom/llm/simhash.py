"""Detect near-duplicate documents with SimHash, using covering-code anchors as join keys.

Fingerprints within Hamming distance ``d`` differ by at most one bit in one of ``d // 2 + 1``
blocks. Each block's anchors are the codewords of a Hamming code, which has covering radius 1. Every
fingerprint is indexed under its nearest (home) anchor and probes all anchors within that radius
plus one bit, so any matching pair is found at the home anchor of either fingerprint (Afrati et al.,
"Fuzzy joins using MapReduce"). For ``d = 3``, each fingerprint probes about 31 of 2^27 anchors.
"""

import functools
import itertools
import operator
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    coalesce,
    col,
    collect_list,
    explode,
    expr,
    lit,
    struct,
)

from tabloom.llm.arrays import lengths_to_offsets, concat_ranges
from tabloom.llm.components import (
    EDGE_SCHEMA,
    connected_components,
    build_spanning_stars,
)
from tabloom.llm.rows import ROW_KEY, filter_kept_rows, select_keyed_text, with_chunks
from tabloom.llm.storing import materialise
from tabloom.llm.tasks import columns_by_name, map_batches, map_texts
from tabloom.llm.words import split_words

HASH_SEED = 42
_RESIDENTS_PER_ROW = 512
_PROBE_BATCH_SIZE = 1024


def find_simhash_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Return ``doc_id``, 64-bit ``fingerprint``, ``component_id`` and ``kept`` for each input row.

    Fingerprints match if their Hamming distance is at most ``max_distance``, and no match is
    missed. ``component_id`` is the smallest ``doc_id`` in the connected component, and that
    document is marked ``kept``.

    All shingles contribute to the fingerprint, regardless of text length. A text with fewer than
    ``shingle_words`` words is a single shingle; a null text or one without words has fingerprint 0.
    Ties in the per-bit majority vote resolve to 0. A null ``doc_id`` sorts last, and duplicate rows
    get the same result. Other columns are ignored. Empty input gives empty output.
    """
    return _flag_duplicates(docs, shingle_words, max_distance).drop(*ROW_KEY)


def drop_simhash_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Keep exactly one row per :func:`find_simhash_duplicates` cluster, with columns unchanged."""
    return filter_kept_rows(docs, _flag_duplicates(docs, shingle_words, max_distance))


def compute_fingerprints(texts: pa.Array, shingle_words: int) -> np.ndarray:
    """Return the SimHash of each text's shingles as a signed integer, after ASCII lowercasing."""
    words, word_counts = split_words(pc.ascii_lower(texts.cast(pa.string())))
    joined_text = pc.binary_join(pa.ListArray.from_arrays([0, len(words)], words), " ")[
        0
    ]
    word_starts = lengths_to_offsets(pc.binary_length(words).to_numpy() + 1)

    widths = np.minimum(word_counts, shingle_words)
    n_shingles = np.where(word_counts > 0, word_counts - widths + 1, 0)
    first_word_idx = concat_ranges(lengths_to_offsets(word_counts)[:-1], n_shingles)
    starts = word_starts[first_word_idx]
    ends = word_starts[first_word_idx + np.repeat(widths, n_shingles)] - 1
    shingles = map(
        joined_text.as_buffer().to_pybytes().__getitem__,
        map(slice, starts.data, ends.data),
    )
    hashes = map(xxhash.xxh64_intdigest, shingles, itertools.repeat(HASH_SEED))

    bit_counts = _count_set_bits(
        np.fromiter(hashes, np.uint64, len(first_word_idx)),
        lengths_to_offsets(n_shingles),
    )
    return np.packbits(2 * bit_counts > n_shingles[:, None], bitorder="little").view(
        "<i8"
    )


def _count_set_bits(hashes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Count set bits per position in each run of hashes, updating eight 8-bit counters per add."""
    boundaries = np.union1d(
        offsets[offsets < len(hashes)], np.arange(0, len(hashes), 255)
    )
    counts = np.zeros((len(boundaries) + 1, 64), np.int64)
    for shift in range(8):
        packed_counts = np.add.reduceat(
            (hashes >> shift) & 0x0101010101010101, boundaries
        )
        counts[1:, shift::8] = packed_counts.astype("<u8").view(np.uint8).reshape(-1, 8)
    return np.diff(counts.cumsum(axis=0)[np.searchsorted(boundaries, offsets)], axis=0)


def build_fingerprint_edges(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Build edges that connect distinct ``fingerprint`` values as all matching pairs would.

    To handle skew, the fingerprints indexed under a hot anchor are split across several rows, Spark
    distributes its probes across tasks, and each task reduces its matches to a spanning forest.
    """
    probes = _generate_anchor_probes(fingerprints, max_distance)
    indexed = with_chunks(
        probes.filter("is_home"), ["anchor"], "fingerprint", _RESIDENTS_PER_ROW
    )
    anchor_index = indexed.groupBy("anchor", "chunk").agg(
        collect_list("fingerprint").alias("near")
    )
    probe = col("fingerprint")

    def is_match(candidate: Column) -> Column:
        return (candidate < probe) & (
            bit_count(candidate.bitwiseXOR(probe)) <= max_distance
        )

    def build_spanning_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for batch in batches:
            for start in range(0, len(batch), _PROBE_BATCH_SIZE):
                nodes, neighbours = batch.slice(start, _PROBE_BATCH_SIZE).columns
                sources = np.repeat(
                    nodes.to_numpy(), pc.list_value_length(neighbours).to_numpy()
                )
                yield build_spanning_stars(sources, neighbours.flatten().to_numpy())

    candidates = probes.drop("is_home").join(
        materialise(anchor_index).hint("merge"), "anchor"
    )
    matches = candidates.select(probe, F.filter("near", is_match).alias("near")).filter(
        "size(near) > 0"
    )
    return map_batches(matches, build_spanning_edges, EDGE_SCHEMA)


def _generate_anchor_probes(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Pair each ``fingerprint`` with every ``anchor`` within two bits of one of its blocks.

    ``is_home`` marks the nearest anchor for each block.
    """
    if not 0 <= max_distance < 64:
        raise ValueError(f"max_distance must be from 0 to 63, not {max_distance}")
    n_blocks = max_distance // 2 + 1
    n_parity_bits = (64 // n_blocks + 1).bit_length() - 1
    length = 2**n_parity_bits - 1

    # The syndrome is the XOR of the 1-based positions of the set bits.
    parities = [
        bit_count(col("word").bitwiseAND(_parity_mask(parity_bit, length)))
        % 2
        * 2**parity_bit
        for parity_bit in range(n_parity_bits)
    ]
    words = (
        fingerprints.select(
            "fingerprint", explode(lit(list(range(n_blocks)))).alias("block")
        )
        .withColumn(
            "word", expr(f"(fingerprint >>> (block * {length})) & {2**length - 1}L")
        )
        .withColumn("syndrome", functools.reduce(operator.add, parities))
    )
    # Flipping two bits gives a codeword if their positions XOR to the syndrome; 0 means no flip.
    flips = (
        words.withColumn("one", explode(lit(list(range(length + 1)))))
        .withColumn("other", expr("one ^ syndrome"))
        .filter("one > other OR other = 0")
    )
    codeword = "word ^ ((1L << one) >>> 1) ^ ((1L << other) >>> 1)"
    return flips.selectExpr(
        "fingerprint",
        f"({codeword}) * {n_blocks} + block AS anchor",
        "other = 0 AS is_home",
    )


def _parity_mask(parity_bit: int, length: int) -> int:
    return sum(
        1 << (position - 1)
        for position in range(1, length + 1)
        if position >> parity_bit & 1
    )


def _flag_duplicates(
    docs: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    def add_fingerprints(batch: pa.RecordBatch) -> dict:
        return columns_by_name(batch) | {
            "fingerprint": compute_fingerprints(batch["text"], shingle_words)
        }

    schema = "doc_id long, rank long, tie long, fingerprint long"
    rows = materialise(map_texts(select_keyed_text(docs), add_fingerprints, schema))
    fingerprints = materialise(
        rows.groupBy("fingerprint").agg(
            F.min(struct(*ROW_KEY, "doc_id")).alias("first")
        )
    )
    roots = connected_components(
        build_fingerprint_edges(fingerprints, max_distance)
    ).hint("merge")

    with_roots = fingerprints.join(
        roots.withColumnRenamed("node", "fingerprint"), "fingerprint", "left"
    )
    with_roots = with_roots.withColumn("root", coalesce("root", "fingerprint"))
    canonical_docs = materialise(
        with_roots.groupBy("root").agg(F.min("first").alias("leader"))
    )
    clusters = with_roots.join(canonical_docs.hint("merge"), "root").select(
        "fingerprint", "leader"
    )
    is_canonical = (col("rank") == col("leader.rank")) & (
        col("tie") == col("leader.tie")
    )
    return rows.join(clusters.hint("merge"), "fingerprint").select(
        "doc_id",
        "fingerprint",
        col("leader.doc_id").alias("component_id"),
        is_canonical.alias("kept"),
        *ROW_KEY,
    )
