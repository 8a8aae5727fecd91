"""Vectorised byte and word operations on text batches that avoid a Python object per word."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tabloom.llm.arrays import lengths_to_offsets


def to_utf8_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated UTF-8 bytes of the texts and the offsets that delimit each text."""
    binary = texts.cast(pa.large_binary())
    _, offsets, data = binary.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(binary) + 1, 8 * binary.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def from_utf8_buffers(data: np.ndarray | bytes, offsets: np.ndarray) -> pa.Array:
    """Build a binary array from bytes and offsets; the inverse of :func:`to_utf8_buffers`."""
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts on ASCII whitespace; return all words in order and each text's word count."""
    word_lists = pc.ascii_split_whitespace(texts)
    words = word_lists.flatten()
    is_word = pc.binary_length(words).to_numpy() > 0
    counts = np.diff(lengths_to_offsets(is_word)[word_lists.offsets.to_numpy()])
    return words.filter(is_word), counts


def dictionary_encode(words: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return the distinct words in order of appearance and each input word's index into them."""
    encoded = pc.dictionary_encode(words)
    return encoded.dictionary, encoded.indices.to_numpy()
