"""Test exact deduplication against Python and SQL reference implementations."""

import re
from collections import Counter, defaultdict

import duckdb
from pyspark.sql.functions import sha2

from tabloom.llm import exact_dedup, queries, queries_sql
from tests.llm.corpus import (
    collect_row_counts,
    create_documents_df,
    id_order,
    make_edge_case_documents,
    sha256,
)


def compute_expected_dedup_results(rows) -> Counter:
    ids_by_content = defaultdict(list)
    for doc_id, text in sorted(rows, key=lambda row: id_order(row[0])):
        ids_by_content[re.sub(r"[\x20\x09-\x0D]+", " ", text or "")].append(doc_id)
    return Counter(
        (doc_id, ids[0], len(ids), rank == 0, sha256(content))
        for content, ids in ids_by_content.items()
        for rank, doc_id in enumerate(ids)
    )


def test_dedup_results_match_python_reference(docs, rows):
    result_df = exact_dedup.find_exact_duplicates(docs, salts=2)
    assert collect_row_counts(result_df) == compute_expected_dedup_results(rows)


def test_hash_collisions_do_not_merge_distinct_documents(spark, monkeypatch):
    monkeypatch.setattr(
        exact_dedup, "_digest", lambda content: sha2(content, 256).substr(1, 1)
    )
    result_df = exact_dedup.find_exact_duplicates(
        create_documents_df(spark, make_edge_case_documents())
    )
    expected = Counter(
        row[:4]
        for row in compute_expected_dedup_results(make_edge_case_documents()).elements()
    )
    assert collect_row_counts(result_df.drop("text_sha256")) == expected


def test_query_matches_sql_reference(spark, tables_root):
    folder = tables_root / "sf0.01"
    conn = duckdb.connect()
    conn.read_parquet(f"{folder}/documents.parquet").create_view("documents")
    expected = Counter(conn.sql(queries_sql.EXACT_DUPLICATES).fetchall())
    assert collect_row_counts(queries.exact_duplicates(spark, str(folder))) == expected
