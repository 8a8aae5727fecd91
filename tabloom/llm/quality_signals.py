"""Language-independent features for distinguishing prose from low-quality text."""

import string

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tabloom.llm.arrays import lengths_to_run_ids, find_runs, splitmix64
from tabloom.llm.words import dictionary_encode, split_words, to_utf8_buffers

_BYTE_CLASSES = {
    "capitals": string.ascii_uppercase,
    "digits": string.digits,
    "sentence_marks": ".,",
    "exclamations": "!?",
    "symbols": "#$%&*+<=>^|~",
    "line_breaks": "\n",
}
SIGNALS = (
    *_BYTE_CLASSES,
    "byte_entropy",
    "log_words",
    "word_length",
    "echoed_words",
    "repeated_words",
    "top_word",
    "repeated_pairs",
    "repeated_lines",
)


def compute_text_signals(texts: pa.Array) -> np.ndarray:
    """Compute one row of ``SIGNALS`` per full text. Most are fractions of bytes, words or lines."""
    data, offsets = to_utf8_buffers(texts)
    n_bytes = np.maximum(np.diff(offsets), 1)
    histograms = [
        np.bincount(text, minlength=256) for text in np.split(data, offsets[1:-1])
    ]
    byte_freqs = np.array(histograms) / n_bytes[:, None]
    signals = {
        name: byte_freqs[:, list(chars.encode())].sum(axis=1)
        for name, chars in _BYTE_CLASSES.items()
    }
    signals["byte_entropy"] = -(
        byte_freqs * np.log2(np.maximum(byte_freqs, 1e-12))
    ).sum(axis=1)

    words, counts = split_words(texts)
    word_ids = dictionary_encode(words)[1].astype(np.int64)
    text_ids = lengths_to_run_ids(counts)
    n_words = np.maximum(counts, 1)
    bigram_ends = np.flatnonzero(text_ids[1:] == text_ids[:-1]) + 1
    adjacent_repeats = bigram_ends[word_ids[bigram_ends] == word_ids[bigram_ends - 1]]
    bigram_hashes = (
        splitmix64(word_ids[bigram_ends - 1] << 32 | word_ids[bigram_ends]) >> 32
    ).astype(np.int64)
    repeated_words, top_word_repeats = _count_repeats(text_ids, word_ids, len(texts))

    lines = pc.split_pattern(texts, "\n")
    n_lines = pc.list_value_length(lines).to_numpy()
    repeated_lines, _ = _count_repeats(
        lengths_to_run_ids(n_lines), dictionary_encode(lines.flatten())[1], len(texts)
    )
    signals |= {
        "log_words": np.log(n_words),
        "word_length": n_bytes / n_words,
        "echoed_words": np.bincount(text_ids[adjacent_repeats], minlength=len(texts))
        / n_words,
        "repeated_words": repeated_words / n_words,
        "top_word": top_word_repeats / n_words,
        "repeated_pairs": _count_repeats(
            text_ids[bigram_ends], bigram_hashes, len(texts)
        )[0]
        / n_words,
        "repeated_lines": repeated_lines / n_lines,
    }
    return np.column_stack([signals[name] for name in SIGNALS])


def _count_repeats(
    text_ids: np.ndarray, item_ids: np.ndarray, n_texts: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the total and maximum repeat counts of the 32-bit item ids in each text."""
    keys = np.sort(text_ids << 32 | item_ids)
    starts, lengths = find_runs(keys)
    max_repeats = np.zeros(n_texts, np.int64)
    np.maximum.at(max_repeats, keys[starts] >> 32, lengths - 1)
    return np.bincount(keys[starts] >> 32, lengths - 1, n_texts), max_repeats
