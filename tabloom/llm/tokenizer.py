"""Encode and decode batches with a ``tokenizers`` vocabulary file, caching token ids per word."""

import functools
import os
from collections.abc import Callable
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from tabloom.llm.arrays import lengths_to_offsets
from tabloom.llm.tasks import ship_package
from tabloom.llm.words import from_utf8_buffers, dictionary_encode, to_utf8_buffers

# Each distinct word is looked up once per batch, so larger batches need fewer lookups overall.
ENCODING_BATCH_BYTES = 6 * 2**20
WORD_CACHE_BYTES = 32 * 2**20
_WORD_BATCH_SIZE = 256
_MAX_CHUNKS = 128
_ENCODED_WORD_SCHEMA = pa.schema(
    {"word": pa.large_binary(), "ids": pa.list_(pa.int32())}
)
# Split from the preceding letters, so punctuated variants of a word don't inflate the cache.
_PUNCTUATION = "!#$%&()*+,./:;?"
_PROBE_TEXT = (
    "It's 12345 o'clock,  my   dear!\n\nÉtude\t— naïve 東京 .\n\n \r\n "
    + "x".join(_PUNCTUATION)
)
_IS_PUNCTUATION = bytes(chr(byte) in _PUNCTUATION for byte in range(256))


def get_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a vocabulary file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def broadcast_codec(spark: SparkSession, path: str) -> Callable[[], "Codec"]:
    """Broadcast a vocabulary file and return a function that tasks call to get its codec."""
    ship_package(spark)
    broadcast_json = spark.sparkContext.broadcast(
        Path(path).read_text(encoding="utf-8")
    )
    return lambda: _get_worker_codec(broadcast_json.value)


@functools.lru_cache(maxsize=1)
def _get_worker_codec(tokenizer_json: str) -> "Codec":
    # Spark already runs a worker per core.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return Codec(tokenizer_json)


class Codec:
    """A tokenizer wrapper with a word cache and no added special tokens, truncation or padding.

    Texts are pre-split into words only if the tokenizer splits a probe text at the same
    boundaries. Otherwise, each text is encoded whole. Words and their token ids are cached
    across batches, using at most ``remembered_bytes`` regardless of word length.
    """

    def __init__(self, tokenizer_json: str, remembered_bytes: int = WORD_CACHE_BYTES):
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self._remembered = _ENCODED_WORD_SCHEMA.empty_table()
        self._remembered_bytes = remembered_bytes
        self._splits_words = self._agrees_on_probe()

    def encode_one(self, text: str) -> list[int]:
        """Return the token ids of a single text, bypassing the cache."""
        return self._encode_whole([text])[0]

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return the token ids of each text."""
        if self._splits_words:
            return self._encode_by_words(texts)
        return pa.array(self._encode_whole(texts.to_pylist()), pa.list_(pa.int32()))

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """Decode each list of ids to text, keeping special tokens and skipping unknown ids."""
        tokens, flat_ids = self._tokens, ids.flatten()
        min_id, max_id = (bound.as_py() or 0 for bound in pc.min_max(flat_ids).values())
        if (
            self.tokenizer.decoder
            or tokens.null_count
            or min_id < 0
            or max_id >= len(tokens)
        ):
            non_negative_ids = [
                [token for token in row if token >= 0] for row in ids.to_pylist()
            ]
            return pa.array(
                self.tokenizer.decode_batch(non_negative_ids, False), pa.string()
            )
        # A tokenizer without a decoder joins tokens with spaces.
        offsets = lengths_to_offsets(pc.list_value_length(ids).to_numpy())
        return pc.binary_join(
            pa.ListArray.from_arrays(offsets, tokens.take(flat_ids)), " "
        )

    @functools.cached_property
    def _tokens(self) -> pa.Array:
        ids = range(self.tokenizer.get_vocab_size())
        return pa.array(map(self.tokenizer.id_to_token, ids), pa.string())

    def _agrees_on_probe(self) -> bool:
        splitter = self.tokenizer.pre_tokenizer
        added_tokens = self.tokenizer.get_added_tokens_decoder()
        added_texts = pa.array(
            [token.content for token in added_tokens.values()], pa.string()
        )
        if splitter is None or len(_pretokenise(added_texts)[0]) > len(added_texts):
            return False
        if any(token.lstrip or token.rstrip for token in added_tokens.values()):
            return False
        words = _pretokenise(pa.array([_PROBE_TEXT]))[0].cast(pa.string()).to_pylist()
        text_splits, *word_splits = (
            [p for p, _ in splitter.pre_tokenize_str(t)] for t in [_PROBE_TEXT, *words]
        )
        ids_match = sum(self._encode_whole(words), []) == self.encode_one(_PROBE_TEXT)
        return ids_match and sum(word_splits, []) == text_splits

    def _encode_whole(self, texts: list[str]) -> list[list[int]]:
        encodings = self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [encoding.ids for encoding in encodings]

    def _encode_by_words(self, texts: pa.Array) -> pa.ListArray:
        words, text_offsets = _pretokenise(texts)
        distinct_words, word_idx = dictionary_encode(words)
        ids = self._word_ids(distinct_words.cast(pa.large_binary())).take(word_idx)
        return pa.ListArray.from_arrays(
            ids.offsets.to_numpy()[text_offsets], ids.values
        )

    def _word_ids(self, words: pa.Array) -> pa.ListArray:
        """Return the token ids of each distinct word, encoding only the cache misses."""
        positions = pc.index_in(self._remembered["word"], words)
        hit_idx = positions.drop_null().to_numpy()
        miss_idx = np.delete(np.arange(len(words)), hit_idx)
        new_entries = self._encoded_words(words.take(miss_idx))
        batch_entries = pa.concat_tables(
            [self._remembered.filter(positions.is_valid()), new_entries]
        ).combine_chunks()
        self._remember(new_entries, batch_entries)
        return (
            batch_entries["ids"]
            .combine_chunks()
            .take(np.argsort(np.append(hit_idx, miss_idx)))
        )

    def _encoded_words(self, words: pa.Array) -> pa.Table:
        texts = words.cast(pa.large_string())
        ids_type = _ENCODED_WORD_SCHEMA.field("ids").type
        ids = [
            pa.array(
                self._encode_whole(texts.slice(start, _WORD_BATCH_SIZE).to_pylist()),
                ids_type,
            )
            for start in range(0, len(texts), _WORD_BATCH_SIZE)
        ]
        return pa.table(
            [words, pa.chunked_array(ids, ids_type).combine_chunks()],
            _ENCODED_WORD_SCHEMA.names,
        )

    def _remember(self, new_entries: pa.Table, batch_entries: pa.Table) -> None:
        """Cache the new entries. On overflow, keep only this batch's entries, if they fit."""
        candidates = (
            pa.concat_tables([self._remembered, new_entries]),
            batch_entries,
            _ENCODED_WORD_SCHEMA.empty_table(),
        )
        cache = next(
            table for table in candidates if table.nbytes <= self._remembered_bytes
        )
        self._remembered = (
            cache.combine_chunks() if cache["word"].num_chunks > _MAX_CHUNKS else cache
        )


def _pretokenise(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts at word boundaries; return the byte strings and each text's offset into them.

    A word ends at punctuation after an ASCII letter, and at a space or line feed after a character
    that cannot be whitespace. In UTF-8, non-ASCII whitespace has the lead byte C2 (two-byte
    sequences) or E1 to E3 (three-byte sequences).
    """
    data, offsets = to_utf8_buffers(texts)
    is_boundary = (data == 0x20) | (data == 0x0A)
    is_boundary[1:] &= data[:-1] > 0x20
    is_boundary[2:] &= data[:-2] != 0xC2
    is_boundary[3:] &= (data[:-3] < 0xE1) | (data[:-3] > 0xE3)
    is_letter = (data | 0x20) - ord("a") < 26
    is_boundary[1:] |= is_letter[:-1] & np.frombuffer(
        data[1:].tobytes().translate(_IS_PUNCTUATION), bool
    )
    is_boundary = np.append(is_boundary, False)
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    return from_utf8_buffers(data, boundaries), np.searchsorted(boundaries, offsets)
