"""Test embedding deduplication against brute-force pairwise comparison, and check LSH recall."""

import math
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import col

from tabloom.llm.embedding_dedup import LshConfig, find_embedding_duplicates
from tests.llm.corpus import collect_row_counts, find_connected_components, id_order

SCHEMA = "vec_id long, embedding array<double>, label int"


def cosine_similarity(a, b) -> float:
    unit_vectors = []
    for vector in (a, b):
        if (
            not vector
            or None in vector
            or not all(map(math.isfinite, vector))
            or not any(vector)
        ):
            return -1
        unit_vectors.append(np.array(vector) / math.hypot(*vector))
    return unit_vectors[0] @ unit_vectors[1] if len(a) == len(b) else -1


def make_edge_case_vectors() -> list[tuple]:
    rng = np.random.default_rng(1)
    centroids = rng.standard_normal((12, 16))
    dense_cluster = [centroids[0] + 0.08 * rng.standard_normal(16) for _ in range(40)]
    pairs = [
        centroid + 0.04 * rng.standard_normal(16) for centroid in [*centroids[1:]] * 2
    ]
    chain = [[math.cos(0.15 * step), math.sin(0.15 * step)] for step in range(8)]
    regular_rows = [
        (n, list(map(float, v)), 0)
        for n, v in enumerate([*dense_cluster, *pairs, *chain], 100)
    ]
    return regular_rows + [
        (1, None, 0),
        (2, [], 0),
        (3, [0.0, 0.0], 0),
        (4, [0.0, -0.0], 0),
        (5, [1.0, None], 0),
        (6, [1.0, math.nan], 0),
        (7, [math.inf, 0.0], 0),
        (8, [1.0, 0.0], None),
        (9, [1.0, 0.0], None),
        (10, [1.0, 0.0], 1),
        (10, [1.0, 0.0], 1),
        (None, [2.0, 0.0], 1),
        (11, [1e300, 1e298], 1),
        (12, [1e-300, 0.0], 1),
        (13, [1.0, 0.0, 0.0], 1),
        (None, None, 2),
    ]


@pytest.mark.parametrize(
    "vectors", [make_edge_case_vectors(), []], ids=["odd", "empty"]
)
def test_edges_and_components_match_brute_force(spark, vectors):
    def has_edge(i, j):
        (_, a, label_a), (_, b, label_b) = vectors[i], vectors[j]
        return (
            i != j
            and label_a is not None
            and label_a == label_b
            and cosine_similarity(a, b) >= 0.98
        )

    expected = Counter()
    for node, component in enumerate(find_connected_components(len(vectors), has_edge)):
        vec_id = vectors[node][0]
        canonical_id = min((vectors[n][0] for n in component), key=id_order)
        expected[
            vec_id,
            sum(has_edge(node, n) for n in component),
            canonical_id,
            vec_id == canonical_id,
        ] += 1

    df = spark.createDataFrame(vectors, SCHEMA).selectExpr(
        "*", "1 AS node", "2 AS vector"
    )
    assert (
        collect_row_counts(find_embedding_duplicates(df, col("label"), chunk_vectors=8))
        == expected
    )


def test_lsh_has_high_recall_at_threshold_and_few_false_positives():
    rng = np.random.default_rng(2)
    bases, _ = np.linalg.qr(rng.standard_normal((2000, 64, 2)))
    anchors, orthogonal = bases[..., 0], bases[..., 1]
    similar = 0.98 * anchors + math.sqrt(1 - 0.98**2) * orthogonal
    buckets = [
        LshConfig().buckets(vectors, 0.98) for vectors in (anchors, similar, orthogonal)
    ]
    assert (buckets[0] == buckets[1]).any(axis=1).mean() >= 0.995
    assert (buckets[0] == buckets[2]).any(axis=1).mean() <= 0.002
