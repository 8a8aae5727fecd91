"""Tests deep-shallow sort against ``sorted``, and deduplication against a sliding-window reference."""

import os
import random
from collections import Counter

import numpy as np
import pytest

from tabloom.llm import suffix_dedup
from tabloom.llm.deep_shallow import build_suffix_array
from tests.llm.corpus import (
    collect_row_counts,
    create_documents_df,
    generate_text,
    remove_duplicate_spans,
)


def collect_dedup_results(passages_df) -> Counter:
    return Counter(
        (row.doc_id, tuple(map(tuple, row.spans)), bytes(row.kept))
        for row in passages_df.collect()
    )


@pytest.mark.parametrize(
    "count, width, noise", [(0, 9, 0), (1, 1, 1), (300, 5, 1), (900, 70, 0.03)]
)
@pytest.mark.parametrize("shallow_depth", [3, 32])
def test_suffix_array_is_sorted_with_correct_lcp_lengths(
    count, width, noise, shallow_depth
):
    rng = np.random.default_rng(count)
    random_bytes = rng.choice([0, 1, 128, 255], (count, width)).astype(np.uint8)
    suffixes = random_bytes * (rng.random((count, width)) < noise)
    suffix_array, lcp = build_suffix_array(suffixes, shallow_depth)
    sorted_suffixes = [suffixes[i].tobytes() for i in suffix_array]
    assert sorted_suffixes == sorted(row.tobytes() for row in suffixes)
    assert list(lcp[1:]) == [
        len(os.path.commonprefix(pair))
        for pair in zip(sorted_suffixes, sorted_suffixes[1:])
    ]


def test_removes_exactly_the_duplicate_windows(docs, rows):
    assert collect_dedup_results(
        suffix_dedup.find_repeated_passages(docs)
    ) == remove_duplicate_spans(rows, 100)


@pytest.mark.parametrize("length", [9, 100])
def test_matches_reference_with_small_blocks_low_fan_out_and_skewed_anchors(
    spark, length
):
    rng = random.Random(length)
    phrase = generate_text(1, 12)
    passage = generate_text(2, 70)
    texts = [
        f"{generate_text(n, 15)} {phrase} {generate_text(-n, 15)}"
        for n in range(10, 70)
    ]
    texts += [
        passage[rng.randrange(200) :][: rng.randrange(90, 250)] for _ in range(40)
    ]
    texts += ["".join(rng.choices("\0a", (40, 1), k=400)) for _ in range(8)]
    texts += [
        generate_text(3, 500),
        generate_text(3, 500)[::-1],
        generate_text(4, 30) + generate_text(3, 500),
    ]
    texts += ["x" + passage[:length], "y" + passage[1:length] + "z"]
    rng.shuffle(texts)
    rows = list(enumerate(texts))
    passages_df = suffix_dedup.find_repeated_passages(
        create_documents_df(spark, rows), length, block_bytes=1000, fan_out=4
    )
    assert collect_dedup_results(passages_df) == remove_duplicate_spans(rows, length)


def test_span_removal_leaves_no_partial_utf8_characters(spark):
    passage = generate_text(5, 40)
    # In UTF-8, ä and Ĥ share their last byte, and ö and ü share their first byte.
    rows = [(1, f"ä{passage}ö"), (2, f"<Ĥ{passage}ü>"), (3, passage), (4, None)]
    deduped_df = suffix_dedup.drop_repeated_passages(create_documents_df(spark, rows))
    assert collect_row_counts(deduped_df, "doc_id", "text") == Counter(
        [rows[0], (2, "<>"), (4, None)]
    )
