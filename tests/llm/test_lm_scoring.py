"""Test Elias-Fano structures against NumPy, and scoring against a dict-based reference model."""

import math
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import col

from tabloom.llm import lm_scoring
from tabloom.llm.elias_fano import EliasFano, NgramTrie, load_table, save_table
from tabloom.llm.ngram_blocks import backoff_weight
from tests.llm.corpus import create_documents_df, id_order, generate_text, split_words

BOUNDARY_TOKEN = b""
TINY_SIZING = lm_scoring.PartitionConfig(
    block_bytes=8000, tokens_per_shard=2000, fan_out=4, portion_bytes=9000
)


class ReferenceNgramModel:
    def __init__(self, texts, order):
        self.order = order
        self.counts = Counter()
        self.contexts = Counter()
        for text in texts:
            for ngram in self.grams(text):
                self.counts.update(ngram[i:] for i in range(order))
                self.contexts.update(ngram[i:-1] for i in range(order))
        self.words = [ngram[0] for ngram in self.counts if len(ngram) == 1]

    def grams(self, text):
        tokens = (
            [BOUNDARY_TOKEN] * (self.order - 1) + split_words(text) + [BOUNDARY_TOKEN]
        )
        return list(zip(*(tokens[i:] for i in range(self.order))))

    def probability(self, ngram):
        context_count = self.contexts[ngram[:-1]]
        if len(ngram) == 1:
            return (self.counts[ngram] + 0.1) / (
                context_count + 0.1 * (len(self.words) + 1)
            )
        backoff = backoff_weight(context_count)
        return (self.counts[ngram] + backoff * self.probability(ngram[1:])) / (
            context_count + backoff
        )

    def check(self, scores_df, rows, is_training):
        expected_rows = sorted(self.row(*row, is_training) for row in rows)
        actual_rows = sorted(
            (id_order(row.doc_id), *row[1:]) for row in scores_df.collect()
        )
        assert [row[:4] for row in actual_rows] == [row[:4] for row in expected_rows]
        for (*_, n_tokens, _, unigram_score, score, total), expected in zip(
            actual_rows, expected_rows, strict=True
        ):
            assert total == self.contexts[()]
            assert unigram_score == pytest.approx(expected[4], rel=1e-9)
            assert score == pytest.approx(expected[5], abs=n_tokens / 512)

    def row(self, doc_id, text, is_training):
        ngrams = self.grams(text)
        return (
            *(id_order(doc_id), not is_training(doc_id), len(ngrams)),
            sum(self.counts[ngram[-1:]] > 0 for ngram in ngrams),
            sum(math.log10(self.probability(ngram[-1:])) for ngram in ngrams),
            sum(math.log10(self.probability(ngram)) for ngram in ngrams),
        )


@pytest.mark.parametrize(
    "count, universe", [(1, 1), (500, 40), (500, 10**5), (64, 2**50)]
)
def test_elias_fano_supports_compressed_access_and_search(count, universe):
    rng = np.random.default_rng(count)
    values = np.sort(rng.integers(0, universe, count))
    encoded = EliasFano.of(values)
    query_values = np.append(values, rng.integers(0, 9 * universe, 300))
    indices, is_match = encoded.successor(query_values)
    assert list(encoded[np.arange(count)]) == list(values)
    assert list(indices) == list(np.searchsorted(values, query_values))
    assert list(is_match) == list(np.isin(query_values, values))
    bits_per_value = 3 + math.log2(max(universe / count, 1))
    assert (
        encoded.low.data.nbytes + encoded.high.nbytes <= count * bits_per_value / 8 + 10
    )


def test_memory_mapped_trie_finds_exactly_the_stored_ngrams(tmp_path):
    rng = np.random.default_rng(0)
    ngrams = rng.integers(0, 9, (3, 400))
    query_ngrams = rng.integers(0, 11, (3, 900))
    original_trie = NgramTrie.of(ngrams, np.ones(400), np.full(400, 0.001))
    trie = NgramTrie.from_table(
        load_table(save_table(original_trie.to_table(), f"file:{tmp_path}"))
    )
    ngram_counts = Counter(zip(*ngrams))
    leaves = trie.find(query_ngrams)
    counts = np.array([ngram_counts[ngram] for ngram in zip(*query_ngrams)])
    assert list(leaves >= 0) == list(counts > 0)
    assert list(trie.count(leaves[counts > 0])) == list(counts[counts > 0])
    neg_log10_probs = trie.probabilities[leaves[counts > 0]] / 256
    assert np.allclose(10**-neg_log10_probs, counts[counts > 0] * 0.001, rtol=0.005)


def test_smoothed_probabilities_sum_to_one_per_context():
    model = ReferenceNgramModel([generate_text(n, 60) for n in range(5)], order=3)
    for context in [
        (BOUNDARY_TOKEN, BOUNDARY_TOKEN),
        (b"never", b"seen"),
        model.grams(generate_text(0, 60))[5][:2],
    ]:
        next_words = [*model.words, b"unknown"]
        assert sum(
            model.probability((*context, word)) for word in next_words
        ) == pytest.approx(1)


def test_corpus_is_scored_with_model_fit_on_training_split(docs, rows):
    def is_training(doc_id):
        return doc_id is not None and doc_id % 3 != 0

    scores_df = lm_scoring.score_corpus(
        docs, col("doc_id") % 3 != 0, sizing=TINY_SIZING
    )
    reference_model = ReferenceNgramModel(
        [text for doc_id, text in rows if is_training(doc_id)], order=2
    )
    reference_model.check(scores_df, rows, is_training)


@pytest.mark.parametrize("order, n_training", [(1, 6), (3, 6), (2, 0)])
def test_saved_model_scores_separate_corpus(spark, tmp_path, order, n_training):
    training_rows = [(n, generate_text(n % 4, 150 * n)) for n in range(n_training)]
    eval_rows = [
        (1, generate_text(1, 150)),
        (2, generate_text(9, 200)),
        (3, "wholly unknown words"),
        (4, None),
    ]
    lm_scoring.fit_ngram_model(
        create_documents_df(spark, training_rows), order, str(tmp_path / "my model")
    )
    model = lm_scoring.load_ngram_model(spark, str(tmp_path / "my model"))
    reference_model = ReferenceNgramModel([text for _, text in training_rows], order)
    reference_model.check(
        model.score(create_documents_df(spark, eval_rows)), eval_rows, lambda _: False
    )
