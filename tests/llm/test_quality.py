"""Tests for quality classifier accuracy on held-out labels and shrinkage of per-site rates."""

import numpy as np
import pytest
from pyspark.sql.functions import col

from tabloom.llm import quality, queries
from tabloom.llm.quality_signals import SIGNALS
from tabloom.llm.rows import sample_labelled_docs
from tests.llm.corpus import collect_row_counts, create_documents_df

# Uses only the capitals signal: "good" has log-odds 4, "BAD" -4 and "soSO" 0.
CAPITALS_CLASSIFIER = quality.QualityClassifier(
    [np.array([0.0, 1.0] if name == "capitals" else []) for name in SIGNALS],
    np.array([-8.0]),
    4,
    0,
)


def test_predictions_match_held_out_labels(spark, tables_root):
    docs, labels_df = (
        queries.read_table(spark, f"{tables_root}/sf0.01", name)
        for name in ("documents", "labels")
    )
    classifier = quality.fit_quality_classifier(
        docs, labels_df.filter("doc_id % 2 = 0")
    )
    scores_df = quality.score_quality(docs, classifier, *queries.document_site())
    confusion_matrix = collect_row_counts(
        scores_df.join(labels_df.filter("doc_id % 2 = 1"), "doc_id"), "quality", "kept"
    )
    assert confusion_matrix[1, False] <= 0.01 * confusion_matrix[1, True]
    assert confusion_matrix[0, True] <= 0.1 * confusion_matrix[0, False]


def test_site_rate_adjusts_borderline_scores_with_shrinkage_for_sparse_sites(spark):
    # Synthetic sites.
    texts_by_url = {
        "https://fine.example/a/": ["good"] * 40 + ["soSO"],
        "https://spam.example/a/": ["BAD"] * 40 + ["soSO"],
        "https://tiny.example/a/": ["BAD", "soSO"],
        "https://lone.example/a/": ["soSO"],
        "https://Mixed.example/news/": ["good"] * 30 + ["soSO"],
        "https://mixed.example/ads/?x=1": ["BAD"] * 30 + ["soSO"],
        "no address": ["soSO"],
    }
    rows = [(0, text, url) for url, texts in texts_by_url.items() for text in texts]
    docs = spark.createDataFrame(rows, "doc_id long, text string, url string")
    scores_df = quality.score_quality(
        docs, CAPITALS_CLASSIFIER, *quality.parse_url_site(col("url"))
    )
    score_by_site = {
        (r.host, r.path): r.score
        for r in scores_df.filter("text_score = 0.5").collect()
    }

    assert (
        score_by_site["fine.example", "a"]
        > 0.9
        > 0.1
        > score_by_site["spam.example", "a"]
    )
    assert (
        score_by_site["mixed.example", "news"]
        > 0.9
        > 0.1
        > score_by_site["mixed.example", "ads"]
    )
    assert (
        score_by_site["spam.example", "a"] + 0.1
        < score_by_site["tiny.example", "a"]
        < 0.5
    )
    assert (
        score_by_site["lone.example", "a"]
        == score_by_site[None, None]
        == pytest.approx(0.5, abs=0.01)
    )


def test_rejects_only_blank_texts_without_labels(spark, docs, rows):
    labels_df = spark.createDataFrame(
        [(None, 1), (10, None)], "doc_id long, quality int"
    )
    classifier = quality.fit_quality_classifier(docs, labels_df)
    scores_df = quality.score_quality(docs, classifier, *queries.document_site())
    expected = [(doc_id, bool((text or "").strip())) for doc_id, text in rows]
    assert sorted(
        collect_row_counts(scores_df, "doc_id", "kept").elements(), key=str
    ) == sorted(expected, key=str)


def test_training_sample_respects_max_rows_with_duplicate_ids(spark):
    docs = create_documents_df(spark, [(n % 10, f"text {n}") for n in range(50)])
    labels_df = spark.createDataFrame(
        [(n % 12, n // 12) for n in range(24)], "doc_id long, y int"
    )
    assert collect_row_counts(
        sample_labelled_docs(docs, labels_df, "y", max_rows=4), "label"
    ) == {(1,): 4}
