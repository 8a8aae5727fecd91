"""Test bin completion against exhaustive search, and packed sequences against the tokenizer."""

import functools
import random
from collections import Counter, defaultdict

import numpy as np
from tokenizers import Tokenizer

from tabloom.llm import packing, queries
from tabloom.llm.bin_completion import best_fit_decreasing, lower_bound, pack_lengths
from tabloom.llm.tokenizer import get_tokenizer_path


def compute_min_bin_count(lengths, capacity) -> int:
    @functools.cache
    def solve_subset(item_mask: int) -> tuple[int, int]:
        """Return the minimum ``(bin count, last bin load)`` for the items in ``item_mask``."""
        candidates = []
        for item, length in enumerate(lengths):
            if item_mask >> item & 1:
                num_bins, load = solve_subset(item_mask ^ 1 << item)
                fits = load + length <= capacity
                candidates.append(
                    (num_bins, load + length) if fits else (num_bins + 1, length)
                )
        return min(candidates, default=(0, capacity))

    return solve_subset(2 ** len(lengths) - 1)[0]


def test_small_pools_pack_optimally_and_can_beat_best_fit():
    rng, num_improved = random.Random(0), 0
    for case in range(250):
        low, high = (1, 30) if case % 5 == 0 else (5, 16)
        lengths = [
            rng.randint(low, high) for _ in range(rng.randint(0, 3) + 7 * bool(case))
        ]
        bins = pack_lengths(lengths, 30, max_steps=100_000)
        assert sorted(item for bin_items in bins for item in bin_items) == list(
            range(len(lengths))
        )
        assert all(sum(lengths[item] for item in bin_items) <= 30 for bin_items in bins)
        assert (
            lower_bound(lengths, 30) <= len(bins) == compute_min_bin_count(lengths, 30)
        )
        num_improved += len(bins) < len(best_fit_decreasing(lengths, 30))
    assert num_improved >= 3


def test_zero_max_steps_falls_back_to_best_fit():
    lengths = [5, 4, 4, 3, 2, 2]
    assert len(pack_lengths(lengths, 10, max_steps=0)) == 3
    assert len(pack_lengths(lengths, 10, max_steps=100)) == 2


def test_packed_sequences_contain_each_chunk_once_without_gaps(docs, rows):
    path = get_tokenizer_path(queries.PACKING_VOCABULARY)
    tokenizer = Tokenizer.from_file(path)
    expected = Counter()
    for doc_id, text in rows:
        ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2], "<u4"
        )
        boundaries = [0, *reversed(range(len(ids), 0, -128))]
        for chunk_index, (start, end) in enumerate(zip(boundaries, boundaries[1:])):
            expected[
                doc_id, chunk_index, start, end - start, ids[start:end].tobytes()
            ] += 1

    packed_df = packing.pack_documents(
        docs, path, max_tokens=128, end_id=2, pool_pieces=16
    )
    chunks = sorted(packed_df.collect(), key=lambda row: row.offset)
    assert Counter((*row[:4], bytes(row.ids)) for row in chunks) == expected
    sequences = defaultdict(bytes)
    for row in chunks:
        assert 4 * row.offset == len(sequences[row.sequence_id])
        sequences[row.sequence_id] += row.ids
    assert all(len(ids) <= 4 * 128 for ids in sequences.values())
    assembled_rows = packing.assemble_sequences(packed_df).collect()
    assert {row.sequence_id: row.ids for row in assembled_rows} == sequences
