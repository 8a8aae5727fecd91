"""Task-local segment operations for suffix-array deduplication.

A *window* is a substring of the minimum repeat length. Its *anchor* is its minimiser: the short
substring with the smallest hash, which is at the same offset in identical windows. Adjacent windows
usually share an anchor, and together form a *segment*. A segment's ``context`` is a fixed-width row
of bytes centred on the anchor. Its first byte is at document offset ``origin``, and its windows
start in columns ``first`` to ``last``.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view

from tabloom.llm.arrays import (
    combined_hash,
    distinct,
    to_uint64_words,
    lengths_to_run_ids,
    concat_ranges,
    find_runs,
    run_start_mask,
)
from tabloom.llm.deep_shallow import build_suffix_array
from tabloom.llm.words import dictionary_encode, to_utf8_buffers

MAX_WINDOW = 2**14
_WINDOW_BATCH_SIZE = 2**16 - MAX_WINDOW
_CONTEXT_BATCH_BYTES = 2**24
_OCCURRENCE_KEY = ("rank", "tie", "origin")


@dataclass(frozen=True)
class WindowGeometry:
    """Anchor and context sizes for windows of ``length`` bytes."""

    length: int

    @property
    def anchor(self) -> int:
        """The anchor length: the largest power of two up to a third of the window length."""
        return 1 << max((self.length // 3).bit_length() - 1, 0)

    @property
    def slack(self) -> int:
        """The maximum offset of an anchor within its window."""
        return self.length - self.anchor

    @property
    def width(self) -> int:
        """The context length in bytes."""
        return self.length + self.slack


class AnchoredText:
    """A segment index over text chunks (``rank``, ``tie``, ``offset``, ``text``)."""

    def __init__(self, chunks: pa.Table, geometry: WindowGeometry):
        self.pieces, self.windows = chunks, geometry
        self.data, self.offsets = to_utf8_buffers(chunks["text"].combine_chunks())
        is_window_start = np.ones(len(self.data), bool)
        is_window_start[self.offsets[1:, None] - np.arange(1, geometry.length)] = False
        batch_starts = range(
            0, len(self.data) - geometry.length + 1, _WINDOW_BATCH_SIZE
        )
        runs = [self._minimiser_runs(start, is_window_start) for start in batch_starts]
        self.anchors, self.starts, self.counts = map(
            np.concatenate, zip(*runs, strict=True)
        )
        self.hashes = _hash_rows(
            sliding_window_view(self.data, geometry.anchor)[self.anchors]
        )

    def segments(self, repeated_hashes: np.ndarray) -> Iterator[pa.Table]:
        """Yield batches of the segments whose anchor ``hash`` is in ``repeated_hashes``."""
        segment_idx = np.flatnonzero(np.isin(self.hashes, repeated_hashes))
        batch_size = _CONTEXT_BATCH_BYTES // self.windows.width
        return (
            self._table(segment_idx[i : i + batch_size])
            for i in range(0, len(segment_idx), batch_size)
        )

    def _minimiser_runs(
        self, start: int, is_window_start: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return the anchor offset, start offset and window count of each segment in one batch."""
        batch = self.data[start : start + _WINDOW_BATCH_SIZE + self.windows.length - 1]
        hashes, n_covered = batch.astype(np.uint32), 1
        while n_covered < self.windows.anchor:
            hashes = (
                hashes[:-n_covered] * np.uint32(0x9E3779B1 + 2 * n_covered)
                + hashes[n_covered:]
            )
            hashes ^= hashes >> 15
            n_covered *= 2
        # Store the position in the low 16 bits so that ties resolve to the leftmost hash.
        positions = np.arange(len(hashes), dtype=np.uint32)
        minima = (hashes * np.uint32(0x85EBCA6B)) & np.uint32(0xFFFF0000) | positions
        n_covered = 1
        while n_covered <= self.windows.slack:
            step = min(n_covered, self.windows.slack + 1 - n_covered)
            minima = np.minimum(minima[:-step], minima[step:])
            n_covered = n_covered + step

        is_window_start = is_window_start[start : start + len(minima)]
        run_starts, counts = find_runs(minima, is_window_start)
        run_starts, counts = (
            run_starts[is_window_start[run_starts]],
            counts[is_window_start[run_starts]],
        )
        return (
            start + (minima[run_starts] & 0xFFFF).astype(np.int64),
            start + run_starts,
            counts,
        )

    def _table(self, segment_idx: np.ndarray) -> pa.Table:
        anchors = self.anchors[segment_idx]
        starts = self.starts[segment_idx]
        slack = self.windows.slack
        origin = anchors - slack
        contexts = sliding_window_view(np.pad(self.data, slack), self.windows.width)[
            anchors
        ]
        first = starts - origin
        last = starts - origin + self.counts[segment_idx] - 1
        chunk_idx = np.searchsorted(self.offsets, starts, side="right") - 1
        return pa.table(
            {
                "rank": self.pieces["rank"].take(chunk_idx),
                "tie": self.pieces["tie"].take(chunk_idx),
                "origin": origin
                - self.offsets[chunk_idx]
                + self.pieces["offset"].to_numpy()[chunk_idx],
                **_mask_contexts(contexts, first, last, self.windows),
                "hash": self.hashes[segment_idx],
            }
        )


def explode_windows(segments: pa.Table, geometry: WindowGeometry) -> Iterator[pa.Table]:
    """Explode segments into one segment per window, with ``hash`` computed on the whole window."""
    batch_size = _CONTEXT_BATCH_BYTES // geometry.width // (geometry.slack + 1) + 1
    for start in range(0, len(segments), batch_size):
        batch = segments.slice(start, batch_size)
        first, last = (
            batch[name].to_numpy().astype(np.int64) for name in ("first", "last")
        )
        rows, columns = lengths_to_run_ids(last - first + 1), concat_ranges(
            first, last - first + 1
        )
        contexts = _context_matrix(batch, geometry)
        hashes = _hash_rows(
            sliding_window_view(contexts, geometry.length, axis=1)[rows, columns]
        )
        key_columns = {name: batch[name].take(rows) for name in _OCCURRENCE_KEY}
        context_columns = _mask_contexts(contexts[rows], columns, columns, geometry)
        yield pa.table({**key_columns, **context_columns, "hash": hashes})


def deduplicate_segments(
    segments: pa.Table, geometry: WindowGeometry
) -> tuple[pa.Table, dict]:
    """Return the first occurrence of each distinct segment and the spans of later duplicates."""
    segments = segments.sort_by([(name, "ascending") for name in _OCCURRENCE_KEY])
    first = segments["first"].to_numpy()
    last = segments["last"].to_numpy()
    context_ids = dictionary_encode(segments["context"].combine_chunks())[1].astype(
        np.int64
    )
    dedup_keys = (context_ids * MAX_WINDOW + first) * MAX_WINDOW + last
    _, earliest_idx, group_ids = np.unique(
        dedup_keys, return_index=True, return_inverse=True
    )
    ranks = _occurrence_ranks(segments)
    duplicate_idx = np.flatnonzero(ranks > ranks[earliest_idx[group_ids]])
    spans = _to_document_spans(
        segments,
        duplicate_idx,
        first[duplicate_idx],
        last[duplicate_idx] + geometry.length,
    )
    return segments.take(np.sort(earliest_idx)), spans


def find_repeated_spans(segments: pa.Table, geometry: WindowGeometry) -> dict:
    """Return the spans covered by windows that also occur in an earlier segment.

    ``segments`` must be sorted by occurrence, earliest first. One suffix array sorts the suffixes
    that start at the anchors, and another sorts the reversed prefixes that end there. Two windows
    are equal if they start at the same offset from their anchors and, in both suffix arrays, lie in
    the same run of sufficiently large longest common prefix (LCP) values.
    """
    contexts = _context_matrix(segments, geometry)
    order, forward_lcp = build_suffix_array(contexts[:, geometry.slack :])
    shares_anchor = (
        np.maximum(forward_lcp, np.append(forward_lcp[1:], 0)) >= geometry.anchor
    )
    order = order[shares_anchor]
    forward_lcp = forward_lcp[shares_anchor]
    reverse_order, reverse_lcp = build_suffix_array(
        contexts[order, : geometry.length][:, ::-1]
    )
    reverse_positions = np.argsort(reverse_order)

    ranks = _occurrence_ranks(segments)[order]
    first = segments["first"].to_numpy()[order]
    last = segments["last"].to_numpy()[order]
    first_repeat = np.full(len(order), geometry.width)
    last_repeat = np.full(len(order), -1)
    for column in range(geometry.slack + 1):
        active_idx = np.flatnonzero((first <= column) & (column <= last))
        forward_run_ids = np.cumsum(forward_lcp < geometry.anchor + column)[active_idx]
        reverse_run_ids = np.cumsum(reverse_lcp < geometry.length - column)[
            reverse_positions[active_idx]
        ]
        unique_idx, window_ids = distinct(
            forward_run_ids * (len(order) + 1) + reverse_run_ids
        )
        min_ranks = ranks[active_idx[unique_idx]]
        np.minimum.at(min_ranks, window_ids, ranks[active_idx])
        repeat_idx = active_idx[ranks[active_idx] > min_ranks[window_ids]]
        first_repeat[repeat_idx] = np.minimum(first_repeat[repeat_idx], column)
        last_repeat[repeat_idx] = column

    # All windows of a segment overlap at its anchor, so its repeats form a single span.
    has_repeat = last_repeat >= 0
    return _to_document_spans(
        segments,
        order[has_repeat],
        first_repeat[has_repeat],
        last_repeat[has_repeat] + geometry.length,
    )


def merge_spans(
    doc_idx: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent spans within each document.

    For each merged span, returns the index of its first input span, its start and its end.
    """
    order = np.argsort((doc_idx << 32) + starts)
    doc_offsets = doc_idx[order] << 32
    max_ends = np.maximum.accumulate(doc_offsets + ends[order])
    is_new_span = np.ones(len(order), bool)
    is_new_span[1:] = (doc_offsets + starts[order])[1:] > max_ends[:-1]
    return (
        order[is_new_span],
        starts[order[is_new_span]],
        (max_ends - doc_offsets)[np.roll(is_new_span, -1)],
    )


def _hash_rows(rows: np.ndarray) -> np.ndarray:
    return combined_hash(to_uint64_words(rows).T)


def _context_matrix(segments: pa.Table, geometry: WindowGeometry) -> np.ndarray:
    return to_utf8_buffers(segments["context"].combine_chunks())[0].reshape(
        -1, geometry.width
    )


def _mask_contexts(
    contexts: np.ndarray, first: np.ndarray, last: np.ndarray, geometry: WindowGeometry
) -> dict:
    """Return ``first``, ``last`` and ``context``, with bytes outside those windows set to zero."""
    first = first.astype(np.int16)
    last = last.astype(np.int16)
    columns = np.arange(geometry.width, dtype=np.int16)
    is_inside = (columns >= first[:, None]) & (
        columns < last[:, None] + geometry.length
    )
    buffers = [None, pa.py_buffer(contexts * is_inside)]
    masked = pa.Array.from_buffers(pa.binary(geometry.width), len(contexts), buffers)
    return {"first": first, "last": last, "context": masked}


def _occurrence_ranks(segments: pa.Table) -> np.ndarray:
    """Return dense ranks of sorted segments. The same offset in duplicate rows shares a rank."""
    return np.cumsum(
        run_start_mask(*(segments[name].to_numpy() for name in _OCCURRENCE_KEY))
    )


def _to_document_spans(
    segments: pa.Table, rows: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> dict:
    """Convert column ranges in the given ``rows`` of sorted segments to merged document spans."""
    rank, tie, origin = (segments[name].to_numpy() for name in _OCCURRENCE_KEY)
    doc_idx = np.cumsum(run_start_mask(rank, tie))[rows]
    first_span_idx, starts, ends = merge_spans(
        doc_idx, origin[rows] + starts, origin[rows] + ends
    )
    return {
        "rank": rank[rows[first_span_idx]],
        "tie": tie[rows[first_span_idx]],
        "start": starts,
        "end": ends,
    }
