"""Tests for each stage on edge-case rows, the end-to-end pipeline, and the query checksums."""

import re
import zlib
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from tabloom.llm import queries
from tabloom.llm.tokenizer import get_tokenizer_path
from tests.llm.corpus import (
    collect_row_counts,
    find_connected_components,
    generate_text,
    sha256,
    simhash,
    remove_duplicate_spans,
)


@pytest.fixture(scope="module")
def folder(tables_root):
    return f"{tables_root}/sf0.001"


@pytest.fixture(scope="module")
def texts(folder):
    table = pq.read_table(f"{folder}/documents.parquet").to_pydict()
    return dict(zip(table["doc_id"], table["text"], strict=True))


def test_quality_filter_does_not_modify_retained_rows(spark, docs, rows, folder):
    actual = collect_row_counts(corpus_pipeline.filter_quality(spark, docs, folder))
    assert actual <= collect_row_counts(docs)
    assert not {1, 2, 3, 52} & {row[0] for row in actual}
    assert sum(row[0] == 42 for row in actual.elements()) == rows.count(
        (42, generate_text(42, 80))
    )


def test_exact_dedup_keeps_one_row_per_text(spark, docs, rows, folder):
    def normalize_whitespace(text):
        return re.sub(r"[\x20\x09-\x0D]+", " ", text or "")

    actual = collect_row_counts(corpus_pipeline.drop_copies(spark, docs, folder))
    assert actual <= collect_row_counts(docs)
    distinct_texts = {normalize_whitespace(text) for _, text in rows}
    assert sorted(normalize_whitespace(row[1]) for row in actual.elements()) == sorted(
        distinct_texts
    )
    assert not {2, 6, 31, 32} & {row[0] for row in actual}


def test_near_dedup_keeps_one_row_per_component(spark, docs, rows, folder):
    fingerprints = [simhash(text) for _, text in rows]
    components = find_connected_components(
        len(rows), lambda a, b: (fingerprints[a] ^ fingerprints[b]).bit_count() <= 3
    )
    actual = collect_row_counts(corpus_pipeline.drop_near_copies(spark, docs, folder))
    assert actual <= collect_row_counts(docs)
    assert actual.total() == len(set(map(min, components)))
    assert not {2, 3, 5, 6, 31, 32, 33} & {row[0] for row in actual}


def test_passage_dedup_updates_text_and_char_count(spark, docs, rows, folder):
    deduped_df = corpus_pipeline.cut_repeated_passages(spark, docs, folder)
    assert deduped_df.dtypes == docs.dtypes
    actual = deduped_df.collect()
    expected = [
        (doc_id, remaining.decode(errors="ignore"))
        for doc_id, spans, remaining in remove_duplicate_spans(rows, 100).elements()
        if remaining or not spans
    ]
    assert Counter((row.doc_id, row.text or "") for row in actual) == Counter(expected)
    assert all(
        (row.n_chars or 0) == len(row.text or "") and row.spans == "x" for row in actual
    )


def test_packing_emits_first_piece_for_every_row(spark, docs, folder):
    pieces_df = corpus_pipeline.pack_sequences(spark, docs, folder)
    assert collect_row_counts(
        pieces_df.filter("piece = 0"), "doc_id"
    ) == collect_row_counts(docs, "doc_id")


def test_packed_sequences_decode_to_filtered_deduplicated_documents(
    spark, folder, texts
):
    tokenizer = Tokenizer.from_file(get_tokenizer_path(queries.PACKING_VOCABULARY))
    tokens_by_doc = {}
    for row in corpus_pipeline.run(spark, folder).orderBy("piece").collect():
        assert row.ids_crc32 == zlib.crc32(row.ids)
        tokens_by_doc.setdefault(row.doc_id, []).extend(
            np.frombuffer(row.ids, "<u4").tolist()
        )

    quality_rows = queries.document_quality(spark, folder).collect()
    accepted_ids = sorted(row.doc_id for row in quality_rows if row.kept)
    fingerprints = [simhash(texts[doc_id]) for doc_id in accepted_ids]
    components = find_connected_components(
        len(accepted_ids),
        lambda a, b: (fingerprints[a] ^ fingerprints[b]).bit_count() <= 3,
    )
    canonical_docs = [
        (accepted_ids[i], texts[accepted_ids[i]]) for i in set(map(min, components))
    ]
    deduped = remove_duplicate_spans(canonical_docs, 100)
    expected = {
        doc_id: remaining.decode(errors="ignore")
        for doc_id, _, remaining in deduped
        if remaining
    }
    assert {
        doc_id: tokenizer.decode(token_ids[:-1], False)
        for doc_id, token_ids in tokens_by_doc.items()
    } == expected
    assert len(texts) / 2 < len(expected) < len(accepted_ids) < len(texts)


def test_passage_query_hashes_remaining_text(spark, folder, texts):
    expected = Counter()
    for doc_id, spans, remaining in remove_duplicate_spans(list(texts.items()), 100):
        size = len(texts[doc_id].encode())
        expected[
            doc_id, size, size - len(remaining), len(spans), sha256(remaining)
        ] += 1
    assert collect_row_counts(queries.repeated_passages(spark, folder)) == expected


def test_token_query_hashes_token_ids_and_decoded_text(spark, folder, texts):
    tokenizer = Tokenizer.from_file(get_tokenizer_path(queries.ENCODING_VOCABULARY))
    expected = Counter()
    for doc_id, text in texts.items():
        token_ids = tokenizer.encode(text, add_special_tokens=False).ids
        decoded = tokenizer.decode(token_ids, skip_special_tokens=False)
        expected[
            doc_id,
            len(token_ids),
            sha256(" ".join(map(str, token_ids))),
            sha256(decoded),
        ] += 1
    assert collect_row_counts(queries.token_round_trip(spark, folder)) == expected


def test_simhash_query_formats_fingerprints_as_hex(spark, folder, texts):
    expected = Counter(
        (doc_id, f"{simhash(text):016x}") for doc_id, text in texts.items()
    )
    assert (
        collect_row_counts(
            queries.simhash_duplicates(spark, folder), "doc_id", "fingerprint"
        )
        == expected
    )


def test_shard_query_reports_size_and_checksum_per_document(spark, folder, texts):
    expected = Counter(
        (doc_id, len(text.encode()) + 1, zlib.crc32(text.encode()))
        for doc_id, text in texts.items()
    )
    assert (
        collect_row_counts(
            queries.balanced_shards(spark, folder), "doc_id", "size", "text_crc32"
        )
        == expected
    )


def test_language_model_outperforms_unigram_baseline_on_held_out_documents(
    spark, folder, texts
):
    held_out = queries.language_model_scores(spark, folder).filter("held_out").collect()
    assert {row.doc_id for row in held_out} == {
        doc_id for doc_id in texts if zlib.crc32(b"%d" % doc_id) % 10 == 0
    }
    assert sum(row.score for row in held_out) > sum(row.base_score for row in held_out)
