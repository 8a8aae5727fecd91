"""Tests for fingerprints, anchor joins and components against an all-pairs Python reference."""

import random
from collections import Counter

import pytest

from tabloom.llm import simhash
from tabloom.llm.components import connected_components
from tests.llm import corpus
from tests.llm.corpus import collect_row_counts, find_connected_components, id_order


def signed(value: int) -> int:
    return value - (value >> 63 << 64)


def test_components_match_all_pairs_reference(docs, rows):
    fingerprints = [corpus.simhash(text) for _, text in rows]
    components = find_connected_components(
        len(rows), lambda a, b: (fingerprints[a] ^ fingerprints[b]).bit_count() <= 3
    )
    expected = Counter(
        (
            doc_id,
            signed(fingerprint),
            min((rows[n][0] for n in component), key=id_order),
        )
        for (doc_id, _), fingerprint, component in zip(
            rows, fingerprints, components, strict=True
        )
    )
    assert (
        collect_row_counts(
            simhash.find_simhash_duplicates(docs),
            "doc_id",
            "fingerprint",
            "component_id",
        )
        == expected
    )


@pytest.mark.parametrize("distance", [1, 3, 6])
def test_anchor_join_has_no_false_negatives_or_positives(spark, monkeypatch, distance):
    monkeypatch.setattr(simhash, "_RESIDENTS_PER_ROW", 4)
    rng, values = random.Random(distance), {0, 1 << 63, 2**64 - 1}

    def flip_random_bits(value: int, num_bits: int) -> int:
        return value ^ sum(1 << bit for bit in rng.sample(range(64), num_bits))

    for _ in range(300):
        value = rng.getrandbits(64)
        values |= {value, flip_random_bits(value, distance + (rng.random() < 0.3))}
    values = sorted(
        values | {flip_random_bits(12345, rng.randint(1, 4)) for _ in range(150)},
        key=signed,
    )
    components = find_connected_components(
        len(values), lambda a, b: (values[a] ^ values[b]).bit_count() <= distance
    )
    expected = {
        (signed(value), signed(values[min(component)]))
        for value, component in zip(values, components)
    }

    df = spark.createDataFrame(
        [(signed(value),) for value in values], "fingerprint long"
    )
    components_df = connected_components(simhash.build_fingerprint_edges(df, distance))
    assert collect_row_counts(components_df) == Counter(
        (node, root) for node, root in expected if node != root
    )


def test_components_merge_across_tasks(spark):
    rng = random.Random(0)
    path = rng.sample(range(100, 130), 30)
    edges = [
        *zip(path, path[1:]),
        *((500, leaf) for leaf in range(200, 260)),
        (7, 8),
        (8, 7),
    ]
    rng.shuffle(edges)
    df = spark.createDataFrame(
        [(max(edge), min(edge)) for edge in edges], "node long, root long"
    )
    expected = [
        (8, 7),
        *((n, 100) for n in range(101, 130)),
        *((n, 200) for n in range(201, 260)),
    ]
    assert collect_row_counts(connected_components(df, links_per_task=10)) == Counter(
        [*expected, (500, 200)]
    )
