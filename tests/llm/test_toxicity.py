"""Tests for toxicity classifier accuracy on held-out labels and fairness across identity groups."""

from collections import Counter, defaultdict

import pyarrow as pa

from tabloom.llm import queries, toxicity
from tests.llm.corpus import collect_row_counts, create_documents_df, generate_text

LABEL_SCHEMA = "doc_id long, toxic int"


def test_predictions_match_held_out_labels(spark, tables_root):
    folder = f"{tables_root}/sf0.1"
    scores_df = queries.toxicity_scores(spark, folder).filter("held_out")
    labels_df = queries.read_table(spark, folder, "labels")
    confusion_matrix = collect_row_counts(
        scores_df.join(labels_df, "doc_id"), "toxic", "predicted"
    )
    assert confusion_matrix[1, 1] >= 0.9 * (
        confusion_matrix[1, 1] + confusion_matrix[1, 0]
    )
    assert confusion_matrix[0, 1] <= 0.01 * confusion_matrix[0, 0]


def test_counterfactual_pairing_prevents_flagging_neutral_identity_mentions(spark):
    # Synthetic, deliberately biased labels: one identity group appears only in the toxic texts.
    insults = ("idiots", "morons", "scum", "losers", "trash", "clowns")
    toxic_texts = [
        f"Those muslims are {insults[n % 6]}. {generate_text(n, 8)}" for n in range(90)
    ]
    neutral_texts = [
        f"Those people are here. {generate_text(n, 8)}" for n in range(100, 400)
    ]
    docs = create_documents_df(spark, list(enumerate(toxic_texts + neutral_texts)))
    labels_df = spark.createDataFrame(
        [(n, int(n < 90)) for n in range(390)], LABEL_SCHEMA
    )
    eval_texts = pa.array(
        ["Those muslims are here.", "Those hindus are here.", "You are morons!"]
    )

    baseline_probs, paired_probs = (
        toxicity.fit_toxicity_classifier(docs, labels_df, pairing_weight).probabilities(
            eval_texts
        )
        for pairing_weight in (0.0, 1.0)
    )
    assert baseline_probs[0] > 0.7 > baseline_probs[1]
    assert paired_probs[2] > 0.7 > 0.1 > paired_probs[0]
    assert abs(paired_probs[0] - paired_probs[1]) < 0.02


def test_counterfactuals_swap_whole_words_within_category():
    terms = [("cats", "dogs"), ("red", "blue"), ("alone",)]
    pairs = toxicity.generate_counterfactuals(
        ["Red CATS purr. Bobcats hunt alone!", "dogs"], terms
    )
    assert list(pairs) == [("red cats purr", "blue dogs purr"), ("dogs", "cats")]


def test_scores_every_row_using_only_its_text(spark, docs, rows):
    labels_df = spark.createDataFrame(
        [(None, 1), (1, 0), (4, None), (42, 1), (42, 0)], LABEL_SCHEMA
    )
    classifier = toxicity.fit_toxicity_classifier(docs, labels_df)
    scores = toxicity.score_toxicity(docs, classifier).collect()
    assert Counter(row.doc_id for row in scores) == Counter(
        doc_id for doc_id, _ in rows
    )
    assert all(0 < row.score < 1 for row in scores)
    scores_by_id = defaultdict(set)
    for doc_id, score in scores:
        scores_by_id[doc_id].add(score)
    assert (
        scores_by_id[1] == scores_by_id[2]
        and scores_by_id[30] == scores_by_id[31]
        and len(scores_by_id[42]) <= 1
    )
