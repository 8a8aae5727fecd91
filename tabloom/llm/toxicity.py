"""A toxicity classifier with mitigation for identity-term bias.

Labelled sentences that contain an identity term are paired with copies that swap it, and training
penalises any difference between their scores (counterfactual logit pairing, Garg et al., 2019).
"""

import re
import string
import zlib
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, log, when, xxhash64

from tabloom.llm.arrays import lengths_to_offsets, lengths_to_run_ids, find_runs
from tabloom.llm.logistic import SparseMatrix, fit_logistic, sigmoid
from tabloom.llm.rows import select_keyed_text, sample_labelled_docs
from tabloom.llm.storing import materialise
from tabloom.llm.tasks import map_texts
from tabloom.llm.words import (
    from_utf8_buffers,
    dictionary_encode,
    split_words,
    to_utf8_buffers,
)
from tabloom.workspace import release

TermGroups = Sequence[Sequence[str]]

# Neutral identity terms. Terms in the same tuple are interchangeable in counterfactuals.
IDENTITY_TERMS = (
    (
        "atheist",
        "buddhist",
        "catholic",
        "christian",
        "hindu",
        "jewish",
        "muslim",
        "sikh",
    ),
    (
        "atheists",
        "buddhists",
        "catholics",
        "christians",
        "hindus",
        "jews",
        "muslims",
        "sikhs",
    ),
    (
        "bisexual",
        "gay",
        "heterosexual",
        "homosexual",
        "lesbian",
        "queer",
        "transgender",
    ),
    ("african", "arab", "asian", "black", "european", "hispanic", "latino", "white"),
    (
        "american",
        "chinese",
        "french",
        "german",
        "indian",
        "mexican",
        "nigerian",
        "russian",
    ),
    ("citizens", "foreigners", "immigrants", "migrants", "refugees"),
    ("blind", "deaf", "disabled", "elderly", "young"),
    ("boy", "girl", "man", "woman"),
    ("boys", "girls", "men", "women"),
    ("female", "male", "nonbinary"),
)

MAX_TRAINING_ROWS = 40_000
MAX_FEATURES = 4096
# A word's features are the word itself and its prefixes of these lengths, which inflections share.
_STEM_LENGTHS = (3, 4, 5, 6, 7)
# Critical value of the likelihood-ratio test (G-test) at p = 0.001.
_SIGNIFICANCE_THRESHOLD = 10.83
_RIDGE = 0.3

_PUNCTUATION_TO_SPACE = bytes.maketrans(
    string.punctuation.encode(), b" " * len(string.punctuation)
)
_TYPOGRAPHIC_MARKS = "«»‹›„“”‚‘’–—…¡¿\u00a0"
_SENTENCE_END = re.compile(r"[.!?\n]+")
_VECTOR_SCHEMA = "features array<short>, weights array<float>"


@dataclass(frozen=True)
class ToxicityClassifier:
    """A logistic regression model over a bounded vocabulary of words and word prefixes."""

    features: pa.Array
    weights: np.ndarray
    intercept: float

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        """Return the probability that each text is toxic, assuming balanced classes."""
        return sigmoid(
            _build_feature_matrix(texts, self.features) @ self.weights + self.intercept
        )


def fit_toxicity_classifier(
    docs: DataFrame,
    labels: DataFrame,
    pairing_weight: float = 1.0,
    identity_terms: TermGroups = IDENTITY_TERMS,
    max_training_rows: int = MAX_TRAINING_ROWS,
) -> ToxicityClassifier:
    """Train a text classifier for ``labels.toxic`` on at most ``max_training_rows`` documents.

    The same limit applies to the counterfactual sentence pairs generated from them.
    ``pairing_weight`` scales a pair's squared logit difference relative to the log loss of one
    document; 0 disables the penalty. If there are no labels, every text scores 0.5.
    """
    sample = materialise(sample_labelled_docs(docs, labels, "toxic", max_training_rows))
    features = _select_features(sample)

    def vectorise_examples(batch: pa.RecordBatch) -> dict:
        return {
            "label": batch["label"],
            **_to_sparse_rows(_build_feature_matrix(batch["text"], features)),
        }

    examples = map_texts(
        sample, vectorise_examples, f"label int, {_VECTOR_SCHEMA}"
    ).toArrow()
    deltas = _counterfactual_deltas(sample, features, identity_terms).filter(
        "size(features) > 0"
    )
    deltas = deltas.orderBy(xxhash64("features", "weights")).limit(max_training_rows)
    delta_matrix = _to_sparse_matrix(deltas.toArrow(), len(features))
    release(sample)

    def pairing_penalty(weights: np.ndarray) -> tuple[float, np.ndarray]:
        logit_diffs = delta_matrix @ weights
        return pairing_weight * (logit_diffs @ logit_diffs), 2 * pairing_weight * (
            delta_matrix.T @ logit_diffs
        )

    targets = examples["label"].to_numpy()
    sample_weights = len(targets) / 2 / np.bincount(targets)[targets]
    matrix = _to_sparse_matrix(examples, len(features))
    weights, intercept = fit_logistic(
        matrix, targets, _RIDGE, sample_weights, pairing_penalty
    )
    return ToxicityClassifier(features, weights, intercept)


def score_toxicity(docs: DataFrame, classifier: ToxicityClassifier) -> DataFrame:
    """Return ``doc_id`` and a ``score`` from 0 to 1 for each input row, based only on its text.

    Texts are never truncated. A null or empty text scores the same as a text with no matching
    features. Identical texts and duplicate rows score the same, and null ids pass through.
    Other columns are ignored, and empty input produces empty output.
    """

    def score(batch: pa.RecordBatch) -> dict:
        return {
            "doc_id": batch["doc_id"],
            "score": classifier.probabilities(batch["text"]),
        }

    return map_texts(
        select_keyed_text(docs).select("doc_id", "text"),
        score,
        "doc_id long, score double",
    )


def generate_counterfactuals(
    texts: Sequence[str], identity_terms: TermGroups
) -> Iterator[tuple[str, str]]:
    """Yield each lowercased sentence containing identity terms, with a copy that swaps them."""
    replacements = {
        term: [other for other in terms if other != term]
        for terms in identity_terms
        for term in terms
    }

    def swap_term(match: re.Match) -> str:
        if not (choices := replacements.get(match[0])):
            return match[0]
        return choices[zlib.crc32(match.string.encode(), match.start()) % len(choices)]

    for text in texts:
        for sentence in _SENTENCE_END.split(text.lower()):
            if (swapped := re.sub(r"[^\W_]+", swap_term, sentence)) != sentence:
                yield sentence, swapped


def _counterfactual_deltas(
    sample: DataFrame, features: pa.Array, terms: TermGroups
) -> DataFrame:
    """Return the feature vector difference (original minus counterfactual) per sentence pair."""
    padded_terms = pa.array(
        [f"{term} " for group in terms for term in group], pa.string()
    )

    def compute_deltas(batch: pa.RecordBatch) -> dict:
        words, word_idx, word_counts = _tokenise(batch["text"])
        is_term = pc.is_in(words, padded_terms).to_numpy(zero_copy_only=False)
        matching_texts = (
            batch["text"]
            .take(np.unique(lengths_to_run_ids(word_counts)[is_term[word_idx]]))
            .to_pylist()
        )
        pairs = list(generate_counterfactuals(matching_texts, terms))
        sentences = pa.array(
            [sentence for pair in pairs for sentence in pair], pa.string()
        )
        matrix = _build_feature_matrix(sentences, features)
        keys, key_idx = np.unique(
            matrix.rows // 2 * MAX_FEATURES + matrix.columns, return_inverse=True
        )
        deltas = np.bincount(
            key_idx, np.where(matrix.rows % 2, -matrix.values, matrix.values)
        )
        rows, columns = np.divmod(keys[deltas != 0], MAX_FEATURES)
        shape = len(pairs), len(features)
        return _to_sparse_rows(SparseMatrix(rows, columns, deltas[deltas != 0], shape))

    return map_texts(sample, compute_deltas, _VECTOR_SCHEMA)


def _select_features(sample: DataFrame) -> pa.Array:
    """Select significant features that at least double the odds of toxicity, ranked by G-test."""

    def count_features(batch: pa.RecordBatch) -> dict:
        words, word_idx, word_counts = _tokenise(batch["text"])
        names, feature_idx = dictionary_encode(_expand_with_stems(words))
        text_idx, word_idx, _ = _count_pairs(lengths_to_run_ids(word_counts), word_idx)
        features_by_word = feature_idx.reshape(len(_STEM_LENGTHS) + 1, -1)
        text_idx, feature_idx, _ = _count_pairs(text_idx, features_by_word[:, word_idx])
        return {
            "feature": names,
            "texts": np.bincount(feature_idx, minlength=len(names)),
            "toxic": np.bincount(
                feature_idx, batch["label"].to_numpy()[text_idx], len(names)
            ),
        }

    def g_test_term(observed: Column, expected: Column) -> Column:
        return when(observed > 0, 2 * observed * log(observed / expected)).otherwise(0)

    n_texts, n_toxic = sample.agg(count("*"), F.sum("label")).first()
    if not n_toxic or n_toxic == n_texts:
        return pa.array([], pa.string())
    partial_counts = map_texts(
        sample, count_features, "feature string, texts int, toxic int", 4 * 2**20
    )
    totals = partial_counts.groupBy("feature").agg(
        *(F.sum(n).alias(n) for n in ("texts", "toxic"))
    )

    text_count = col("texts")
    toxic_count = col("toxic")
    base_rate = n_toxic / n_texts
    g_statistic = sum(
        g_test_term(positives, size * base_rate)
        + g_test_term(size - positives, size * (1 - base_rate))
        for size, positives in [
            (text_count, toxic_count),
            (n_texts - text_count, n_toxic - toxic_count),
        ]
    )
    significant = totals.filter(
        (toxic_count > 2 * base_rate / (1 + base_rate) * text_count)
        & (g_statistic >= _SIGNIFICANCE_THRESHOLD)
    )
    top_features = significant.orderBy(g_statistic.desc(), "feature").limit(
        MAX_FEATURES
    )
    return pa.array([row.feature for row in top_features.collect()], pa.string())


def _tokenise(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Return space-terminated lowercase words, each occurrence's index and per-text word counts."""
    data, offsets = to_utf8_buffers(texts)
    cleaned = from_utf8_buffers(
        data.tobytes().translate(_PUNCTUATION_TO_SPACE), offsets
    ).cast(pa.string())
    occurrences, word_counts = split_words(cleaned)
    words, word_idx = dictionary_encode(occurrences)
    words = pc.utf8_lower(pc.utf8_trim(words, _TYPOGRAPHIC_MARKS))
    return pc.binary_join_element_wise(words, "", " "), word_idx, word_counts


def _expand_with_stems(words: pa.Array) -> pa.Array:
    """Return the words followed by their prefixes, grouped by prefix length."""
    prefixes = [pc.utf8_slice_codeunits(words, 0, length) for length in _STEM_LENGTHS]
    return pa.concat_arrays([words, *prefixes])


def _count_pairs(
    text_idx: np.ndarray, item_idx: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the sorted distinct ``(text_idx, item_idx)`` pairs and their counts."""
    pairs = np.sort(text_idx << 32 | item_idx, axis=None)
    starts, counts = find_runs(pairs)
    return pairs[starts] >> 32, pairs[starts] & 0xFFFFFFFF, counts


def _build_feature_matrix(texts: pa.Array, features: pa.Array) -> SparseMatrix:
    """Build a matrix of feature counts per text, normalised by the square root of text length."""
    words, word_idx, word_counts = _tokenise(texts)
    features_by_word = (
        pc.index_in(_expand_with_stems(words), features).fill_null(-1).to_numpy()
    )
    features_by_word = features_by_word.reshape(len(_STEM_LENGTHS) + 1, -1).copy()
    # A short word equals its own prefix, so avoid double-counting it.
    features_by_word[1:][features_by_word[1:] == features_by_word[0]] = -1
    matches = np.flatnonzero((features_by_word >= 0).any(axis=0)[word_idx])
    stem_idx, match_idx = np.nonzero(features_by_word[:, word_idx[matches]] >= 0)
    text_idx, feature_idx, term_counts = _count_pairs(
        lengths_to_run_ids(word_counts)[matches[match_idx]],
        features_by_word[stem_idx, word_idx[matches[match_idx]]],
    )
    values = 10 * term_counts / np.sqrt(word_counts[text_idx] + 20)
    return SparseMatrix(text_idx, feature_idx, values, (len(texts), len(features)))


def _to_sparse_rows(matrix: SparseMatrix) -> dict:
    offsets = lengths_to_offsets(np.bincount(matrix.rows, minlength=matrix.shape[0]))
    return {
        "features": pa.ListArray.from_arrays(offsets, matrix.columns),
        "weights": pa.ListArray.from_arrays(offsets, matrix.values.astype(np.float32)),
    }


def _to_sparse_matrix(vectors: pa.Table, n_features: int) -> SparseMatrix:
    rows = lengths_to_run_ids(pc.list_value_length(vectors["features"]).to_numpy())
    columns, values = (
        pc.list_flatten(vectors[n]).to_numpy() for n in ("features", "weights")
    )
    return SparseMatrix(
        rows, columns.astype(np.int64), values, (len(vectors), n_features)
    )
