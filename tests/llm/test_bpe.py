"""Test per-word and tree-merged BPE encoding against tokenizing the full text."""

import functools
from collections import Counter
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col
from tokenizers import Tokenizer, pre_tokenizers

from tabloom.llm import bpe
from tabloom.llm.tokenizer import Codec
from tests.llm.corpus import generate_text

# Fragments sensitive to split boundaries: contractions, combining marks, whitespace, special tokens.
FRAGMENTS = (
    "a",
    "the",
    "ing",
    "'",
    "s",
    "'ll",
    "1",
    "!",
    ".",
    "Σ",
    "İ",
    "東",
    "🙂",
    "<|endoftext|>",
    " ",
    "\n",
    "\t",
    "\x1c",
    "\u0085",
    "\u00a0",
    "\u2003",
    "e\u0301",
    "\u0301",
    "\u0323",
    "\u1100",
    "\u1161",
)
REPEATED_FRAGMENTS = st.builds(
    str.__mul__, st.sampled_from(FRAGMENTS), st.sampled_from([1, 1, 1, 2, 3, 37, 150])
)
TEXTS = st.lists(REPEATED_FRAGMENTS, max_size=60).map("".join)


@functools.cache
def codec_of(path: str) -> Codec:
    return Codec(Path(path).read_text(encoding="utf-8"))


def encode_reference(codec: Codec, text: str | None) -> list[int]:
    return codec.tokenizer.encode(text or "", add_special_tokens=False).ids


def encode_with_tree(
    codec: Codec, text: str, leaf_chars: int, encode_fn=None
) -> list[int]:
    chunks = bpe.bisect_text(text, leaf_chars)
    leaves = [
        (chunk, np.array(encode_reference(codec, chunk), np.int32)) for chunk in chunks
    ]
    return bpe.merge_encoded_leaves(leaves, encode_fn or codec.encode_one)[1].tolist()


@settings(max_examples=100, deadline=None, derandomize=True, database=None)
@given(texts=st.lists(TEXTS, min_size=1, max_size=3), leaf_chars=st.integers(20, 400))
def test_splitting_preserves_token_ids(vocabulary, texts, leaf_chars):
    codec = codec_of(vocabulary)
    expected = [encode_reference(codec, text) for text in texts]
    assert codec.encode(pa.array(texts)).to_pylist() == expected
    assert encode_with_tree(codec, texts[0], leaf_chars) == expected[0]


@pytest.mark.parametrize("gap", [" ", ""], ids=["words", "unsplit"])
def test_merging_leaves_reencodes_small_fraction_of_text(vocabulary, gap):
    codec, window_lengths = codec_of(vocabulary), []
    text = gap.join(word.strip(".,") for word in generate_text(7, 4000).split())

    def encode_and_record(window: str) -> list[int]:
        window_lengths.append(len(window))
        return codec.encode_one(window)

    assert encode_with_tree(codec, text, 4000, encode_and_record) == encode_reference(
        codec, text
    )
    assert 0 < sum(window_lengths) < len(text) / 5


@pytest.mark.parametrize(
    "splitter",
    [None, pre_tokenizers.ByteLevel(use_regex=False), pre_tokenizers.ByteLevel(True)],
)
def test_incompatible_pre_tokenizer_falls_back_to_full_text(vocabulary, splitter):
    tokenizer = Tokenizer.from_file(vocabulary)
    tokenizer.pre_tokenizer = splitter
    codec = Codec(tokenizer.to_str())
    text = generate_text(8, 200)
    assert codec.encode(pa.array([text])).to_pylist() == [encode_reference(codec, text)]
    assert codec_of(vocabulary)._splits_words


@pytest.mark.parametrize("limit", [0, 3000, 100_000])
def test_word_cache_respects_byte_limit_and_preserves_token_ids(vocabulary, limit):
    codec = Codec(Path(vocabulary).read_text(encoding="utf-8"), remembered_bytes=limit)
    # Text without spaces is treated as a single word, regardless of its size.
    unspaced_batches = [[f"{n}{'東京' * 2000}"] for n in range(8)]
    for texts in [
        *([generate_text(n, 30), ""] for n in range(150)),
        [""],
        *unspaced_batches,
        [generate_text(0, 30)],
    ]:
        assert codec.encode(pa.array(texts)).to_pylist() == [
            encode_reference(codec, text) for text in texts
        ]
        assert codec._remembered.nbytes <= limit


def test_document_encoding_and_decoding_match_tokenizer(docs, rows, vocabulary):
    codec, expected = codec_of(vocabulary), Counter()
    for doc_id, text in rows:
        ids = encode_reference(codec, text)
        expected[
            doc_id, tuple(ids), codec.tokenizer.decode(ids, skip_special_tokens=False)
        ] += 1
    encoded_rows = bpe.encode_documents(
        docs, vocabulary, with_decoded=True, leaf_chars=700
    ).collect()
    assert (
        Counter((row.doc_id, tuple(row.ids), row.decoded) for row in encoded_rows)
        == expected
    )


def test_decoding_skips_invalid_token_ids(spark, vocabulary):
    ids_df = spark.createDataFrame(
        [(None,), ([],), ([65, None, -1, 10**6, 66],)], "ids array<int>"
    )
    decoded_rows = ids_df.select(
        bpe.decode_ids(spark, col("ids"), vocabulary)
    ).collect()
    assert [row[0] for row in decoded_rows] == [
        "",
        "",
        codec_of(vocabulary).tokenizer.decode([65, 66]),
    ]
