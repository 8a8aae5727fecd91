"""An Elias-Fano n-gram trie (Pibiri and Venturini, 2017), searchable without decompression."""

import functools
import uuid
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyarrow import fs

from tabloom.llm.arrays import distinct, lengths_to_offsets, find_runs, run_start_mask

# Probabilities are quantised as -log10(p), with this bit width and step count per power of ten.
PROBABILITY_BITS, STEPS_PER_DECADE = 12, 256

_BITS_OF_BYTE = np.unpackbits(
    np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"
)
_NTH_SET_BIT = np.argsort(1 - _BITS_OF_BYTE, axis=1, kind="stable").ravel()


@dataclass(frozen=True)
class PackedInts:
    """Bit-packed integers of ``width`` bits each (at most 56), stored contiguously in ``data``."""

    data: np.ndarray
    width: int

    @classmethod
    def of(cls, values: np.ndarray, width: int) -> "PackedInts":
        """Pack the low ``width`` bits of each value."""
        value_bytes = (
            values.astype("<i8").view(np.uint8).reshape(-1, 8)[:, : width // 8 + 1]
        )
        bits = np.unpackbits(value_bytes.ravel(), bitorder="little").reshape(
            -1, 8 * value_bytes.shape[1]
        )
        return cls(
            np.pad(np.packbits(bits[:, :width], bitorder="little"), (0, 8)), width
        )

    def __getitem__(self, index: np.ndarray) -> np.ndarray:
        unaligned_words = np.ndarray(len(self.data) - 7, "<i8", self.data, strides=(1,))
        bit_offset = index * self.width
        return unaligned_words[bit_offset >> 3] >> (bit_offset & 7) & (
            (1 << self.width) - 1
        )


class _BitSelectIndex:
    """Select index that finds the position of the n-th set bit in a bit vector."""

    def __init__(self, octets: np.ndarray):
        self.octets = octets
        self.before = lengths_to_offsets(np.bitwise_count(octets))

    def __getitem__(self, rank: np.ndarray) -> np.ndarray:
        byte_idx = np.searchsorted(self.before, rank, side="right") - 1
        return (
            8 * byte_idx
            + _NTH_SET_BIT[
                rank
                - self.before[byte_idx]
                + 8 * self.octets[byte_idx].astype(np.int64)
            ]
        )


@dataclass(frozen=True)
class EliasFano:
    """A non-decreasing sequence stored as packed low bits and unary-coded gaps of the high bits."""

    low: PackedInts
    high: np.ndarray

    @classmethod
    def of(cls, values: np.ndarray) -> "EliasFano":
        """Encode a non-empty array of non-negative values in about 2 + log2(mean gap) bits each."""
        width = max((int(values[-1]) // len(values)).bit_length() - 1, 0)
        # A zero bit starts each high-bits bucket, and a trailing zero terminates the last one.
        positions = (values >> width) + np.arange(len(values)) + 1
        bits = np.zeros(positions[-1] + 2, bool)
        bits[positions] = True
        return cls(PackedInts.of(values, width), np.packbits(bits, bitorder="little"))

    def __getitem__(self, index: np.ndarray) -> np.ndarray:
        return (self._ones[index] - index - 1) << self.low.width | self.low[index]

    def successor(self, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the index of the first element >= each value, and whether it is an exact match."""
        high = np.minimum(values >> self.low.width, self._zeros.before[-1] - 2)
        low = values - (high << self.low.width)
        left = self._zeros[high] - high
        bucket_end = self._zeros[high + 1] - high - 1
        right = bucket_end.copy()
        active = np.flatnonzero(left < bucket_end)
        while len(active):
            mid = (left[active] + right[active]) >> 1
            is_less = self.low[mid] < low[active]
            left[active[is_less]] = mid[is_less] + 1
            right[active[~is_less]] = mid[~is_less]
            active = active[left[active] < right[active]]
        return left, (left < bucket_end) & (self.low[left] == low)

    @functools.cached_property
    def _ones(self) -> _BitSelectIndex:
        return _BitSelectIndex(self.high)

    @functools.cached_property
    def _zeros(self) -> _BitSelectIndex:
        return _BitSelectIndex(~self.high)


@dataclass(frozen=True)
class NgramTrie:
    """A trie of fixed-length n-grams, each with a quantised probability and an exact count.

    At each level, ``pointers`` holds the offset of each parent's first child. ``words`` holds each
    child's word id plus one, offset by the last value before its sibling group so that the level
    is monotonically increasing. ``counts`` is a cumulative sum.
    """

    pointers: list[EliasFano]
    words: list[EliasFano]
    counts: EliasFano
    probabilities: PackedInts

    @classmethod
    def of(
        cls, ngrams: Sequence[np.ndarray], counts: np.ndarray, probabilities: np.ndarray
    ) -> "NgramTrie":
        """Build a trie from word id columns, summing the counts and probabilities of duplicates."""
        pointers, words = [], []
        node, n_nodes = np.zeros(len(counts), np.int64), 1
        for ids in ngrams:
            child_rows, child_node = distinct(node * (ids.max() + 1) + ids)
            parents = node[child_rows]
            word_ids = ids[child_rows]
            gaps = np.where(
                run_start_mask(parents), word_ids + 1, np.diff(word_ids, prepend=0)
            )
            pointers.append(
                EliasFano.of(
                    lengths_to_offsets(np.bincount(parents, minlength=n_nodes))
                )
            )
            words.append(EliasFano.of(lengths_to_offsets(gaps)))
            node, n_nodes = child_node, len(child_rows)
        steps = np.rint(-np.log10(np.bincount(node, probabilities)) * STEPS_PER_DECADE)
        quantised = PackedInts.of(
            steps.clip(0, 2**PROBABILITY_BITS - 1), PROBABILITY_BITS
        )
        cumulative_counts = lengths_to_offsets(
            np.bincount(node, counts).astype(np.int64)
        )
        return cls(pointers, words, EliasFano.of(cumulative_counts), quantised)

    def find(self, ngrams: Sequence[np.ndarray]) -> np.ndarray:
        """Return each n-gram's leaf index, or -1 if absent. Each distinct edge is looked up once."""
        rows = np.arange(len(ngrams[0]))
        node = np.zeros(len(ngrams[0]), np.int64)
        for ids, pointers, words in zip(ngrams, self.pointers, self.words, strict=True):
            ids = ids[rows]
            unique_idx, inverse_idx = distinct(node * (ids.max(initial=0) + 1) + ids)
            run_starts, run_lengths = find_runs(node[unique_idx])
            parents = node[unique_idx[run_starts]]
            base = np.repeat(words[pointers[parents]], run_lengths)
            positions, is_equal = words.successor(base + ids[unique_idx] + 1)
            is_found = (
                is_equal & (positions <= np.repeat(pointers[parents + 1], run_lengths))
            )[inverse_idx]
            rows = rows[is_found]
            node = positions[inverse_idx[is_found]] - 1
        leaves = np.full(len(ngrams[0]), -1)
        leaves[rows] = node
        return leaves

    def count(self, leaves: np.ndarray) -> np.ndarray:
        """Return the occurrence counts of the n-grams at the given leaves."""
        return self.counts[leaves + 1] - self.counts[leaves]

    def to_table(self) -> pa.Table:
        """Serialise to a table with one row per sequence: ``width``, ``low`` and ``high`` bits."""
        sequences = [
            (seq.low, seq.high) for seq in (*self.pointers, *self.words, self.counts)
        ]
        sequences.append((self.probabilities, np.zeros(1, np.uint8)))
        rows = [
            (low.width, low.data.tobytes(), high.tobytes()) for low, high in sequences
        ]
        return pa.table(list(zip(*rows, strict=True)), ["width", "low", "high"])

    @classmethod
    def from_table(cls, table: pa.Table) -> "NgramTrie":
        """Deserialise the output of :meth:`to_table` using zero-copy views of its buffers."""

        def view_as_bytes(cell: pa.Scalar) -> np.ndarray:
            return np.frombuffer(cell.as_buffer(), np.uint8)

        *levels, counts, quantised = (
            EliasFano(
                PackedInts(view_as_bytes(low), width.as_py()), view_as_bytes(high)
            )
            for width, low, high in zip(*table.columns, strict=True)
        )
        return cls(
            levels[: len(levels) // 2],
            levels[len(levels) // 2 :],
            counts,
            quantised.low,
        )


def save_table(table: pa.Table, output_dir: str) -> str:
    """Write an Arrow file and return its URI. Unique names keep task attempts from colliding."""
    uri = f"{output_dir}/{uuid.uuid4().hex}.arrow"
    file_system, path = _resolve_filesystem(uri)
    with file_system.open_output_stream(path) as sink, pa.ipc.new_file(
        sink, table.schema
    ) as writer:
        writer.write_table(table)
    return uri


def load_table(uri: str) -> pa.Table:
    """Read an Arrow file, memory-mapping locally mounted files and downloading remote ones."""
    file_system, path = _resolve_filesystem(uri)
    return pa.ipc.open_file(file_system.open_input_file(path)).read_all()


def _resolve_filesystem(uri: str) -> tuple[fs.FileSystem, str]:
    if uri.startswith("file:"):
        return fs.LocalFileSystem(use_mmap=True), uri.removeprefix("file:")
    return fs.FileSystem.from_uri(uri.replace("s3a://", "s3://", 1))
