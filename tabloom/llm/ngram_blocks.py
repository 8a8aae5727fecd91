"""Blocks of tokenised documents, a few megabytes each, with their n-gram lookup results."""

import functools
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from tabloom.llm.arrays import (
    combined_hash,
    distinct,
    lengths_to_offsets,
    concat_ranges,
    splitmix64,
)
from tabloom.llm.elias_fano import STEPS_PER_DECADE
from tabloom.llm.parcels import compressed, expanded
from tabloom.llm.words import dictionary_encode, split_words

BLOCK_SCHEMA = (
    "block long, docs binary, tokens binary, words binary, answers array<binary>"
)
# Additive smoothing, applied to every word and to one shared out-of-vocabulary entry.
PSEUDO_COUNT = 0.1
NOT_FOUND = -1


def backoff_weight(context_count: np.ndarray) -> np.ndarray:
    """Return the weight of the next lower order, as a pseudo-count, for each context count.

    As in Witten-Bell smoothing, it grows with the number of distinct successor words. That number
    is estimated by Heaps' law to avoid shuffling all successors of a context to a single task.
    """
    return 16 * np.cbrt(np.maximum(context_count, 1)) ** 2


@dataclass
class Block:
    """A batch of tokenised documents and its lookup results.

    ``tokens`` holds indices into ``words``, whose last entry, the empty string, is the end token.
    The end token also pads the contexts at the start of a document. ``docs`` has ``doc_id``,
    ``is_training`` and ``n_tokens``. ``answers[n - 1]`` has one lookup result per distinct n-gram.
    """

    docs: pa.Table
    tokens: np.ndarray
    words: pa.Array | None
    answers: list[pa.Table] = field(default_factory=list)
    number: int = 0
    _grams: dict = field(default_factory=dict)

    @classmethod
    def of(cls, batch: pa.RecordBatch) -> "Block":
        """Tokenise a batch with the columns ``doc_id``, ``is_training`` and ``text``."""
        words, counts = split_words(pc.ascii_lower(batch["text"].cast(pa.string())))
        words, tokens = dictionary_encode(words)
        tokens = np.insert(tokens, np.cumsum(counts), len(words))
        docs = pa.table(batch.drop_columns("text")).append_column(
            "n_tokens", [counts + 1]
        )
        return cls(
            docs, tokens, pa.concat_arrays([words, pa.array([""])]).cast(pa.binary())
        )

    @classmethod
    def from_row(cls, row: dict) -> "Block":
        """Deserialise a row produced by :meth:`to_row`."""
        byte_planes = expanded(row["tokens"]).columns
        tokens = (
            np.column_stack([plane.to_numpy() for plane in byte_planes])
            .view(np.int32)
            .ravel()
        )
        words = row["words"] and expanded(row["words"])["word"].combine_chunks()
        lookup_results = list(map(expanded, row["answers"]))
        return cls(expanded(row["docs"]), tokens, words, lookup_results, row["block"])

    def to_row(self) -> dict:
        """Serialise to a ``BLOCK_SCHEMA`` row. Tokens compress best as separate byte planes."""
        byte_planes = list(self.tokens.view(np.uint8).reshape(-1, 4).T.copy())
        words = (
            None if self.words is None else compressed(pa.table({"word": self.words}))
        )
        return {
            "block": [self.number],
            "docs": [compressed(self.docs)],
            "tokens": [compressed(pa.table(byte_planes, list("0123")))],
            "words": pa.array([words], pa.binary()),
            "answers": pa.array(
                [list(map(compressed, self.answers))], pa.list_(pa.binary())
            ),
        }

    def grams(self, order: int) -> tuple[np.ndarray, np.ndarray]:
        """Return one end position per distinct n-gram, and the n-gram id ending at each token."""
        if order not in self._grams:
            if order == 1:
                ends = np.zeros(self.tokens[-1] + 1, np.int64)
                ends[self.tokens] = np.arange(len(self.tokens))
                self._grams[order] = ends, self.tokens.astype(np.int64)
            else:
                context_ids = self._at_previous_token(self.grams(order - 1)[1] + 1, 0)
                self._grams[order] = distinct(
                    context_ids * (self.tokens[-1] + 1) + self.tokens
                )
        return self._grams[order]

    def training_counts(self, order: int) -> np.ndarray:
        """Count the occurrences of each distinct n-gram in the block's training documents."""
        ends, ngram_ids = self.grams(order)
        is_training = np.repeat(self.docs["is_training"].to_numpy(), self._lengths)
        return np.bincount(ngram_ids[is_training], minlength=len(ends)).astype(np.int32)

    def addressed(self, order: int, n_shards: int, split_above: int) -> dict:
        """Return each distinct ``word`` or n-gram (ids ``w0``, ``w1``...) with its shard ``to``.

        N-grams are hash-partitioned by context. To limit skew, a context seen at least
        ``split_above`` times is salted across a number of shards proportional to its count.
        """
        if order == 1:
            words = self.words.to_numpy(zero_copy_only=False)
            hashes = np.fromiter(
                map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words)
            )
            return {"to": (hashes % n_shards).astype(np.int32), "word": self.words}
        ends, _ = self.grams(order)
        ids = self.answers[0]["id"].to_numpy()
        positions = concat_ranges(0, self._lengths)[ends]
        columns = [
            ids[self.tokens[np.where(positions >= lag, ends - lag, -1)]]
            for lag in reversed(range(order))
        ]
        n_salts = (self.context_counts(order)[ends] // split_above + 1).astype(
            np.uint64
        )
        shard_ids = (
            combined_hash(columns[:-1]) + splitmix64(columns[-1]) % n_salts
        ) % n_shards
        return {"to": shard_ids.astype(np.int32)} | {
            f"w{n}": ids for n, ids in enumerate(columns)
        }

    def context_counts(self, order: int) -> np.ndarray:
        """Return the training count of the ``order - 1`` token context preceding each token."""
        counts = self.answers[order - 2]["count"].to_numpy()[self.grams(order - 1)[1]]
        return self._at_previous_token(counts, self.answers[0]["count"][-1].as_py())

    def scores(self, train_tokens: int, vocabulary_size: int) -> dict:
        """Compute ``n_known``, the unigram ``base_score`` and the model ``score`` per document."""
        counts = self.answers[0]["count"].to_numpy()[self.tokens]
        base_probs = (counts + PSEUDO_COUNT) / (
            train_tokens + PSEUDO_COUNT * (vocabulary_size + 1)
        )
        probs = base_probs
        for order, lookup_results in enumerate(self.answers[1:], start=2):
            steps = lookup_results["steps"].to_numpy()
            ngram_probs = np.where(
                steps == NOT_FOUND, 0, 10 ** (steps / -STEPS_PER_DECADE)
            )
            context_counts = self.context_counts(order)
            backoff = backoff_weight(context_counts)
            probs = (
                ngram_probs[self.grams(order)[1]]
                + backoff / (context_counts + backoff) * probs
            )
        return {
            "doc_id": self.docs["doc_id"],
            "held_out": pc.invert(self.docs["is_training"]),
            "n_tokens": self._lengths,
            "n_known": np.add.reduceat(counts > 0, self._starts, dtype=np.int64),
            "base_score": np.add.reduceat(np.log10(base_probs), self._starts),
            "score": np.add.reduceat(np.log10(np.minimum(probs, 1)), self._starts),
        }

    @functools.cached_property
    def _lengths(self) -> np.ndarray:
        return self.docs["n_tokens"].to_numpy()

    @functools.cached_property
    def _starts(self) -> np.ndarray:
        return lengths_to_offsets(self._lengths)[:-1]

    def _at_previous_token(self, values: np.ndarray, fill_value: int) -> np.ndarray:
        shifted = np.roll(values, 1)
        shifted[self._starts] = fill_value
        return shifted
