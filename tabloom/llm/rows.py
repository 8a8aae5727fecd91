"""Helpers for keying, filtering and sampling documents.

``doc_id`` may be null or non-unique. Documents are ordered by ``ROW_KEY``: by ``doc_id`` with nulls
last, then by a hash of the text. Rows that match on both are duplicates of the same document.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    lit,
    pmod,
    struct,
    to_json,
    xxhash64,
)

from tabloom.functions.text import column
from tabloom.llm.storing import materialise
from tabloom.operators.lookup import broadcast_if_small

ROW_KEY = ["rank", "tie"]
_MAX_RANK = 2**63 - 1


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return coalesce(col("text").cast("string"), lit(""))


def row_struct(df: DataFrame) -> Column:
    """Pack all columns into a ``row`` struct to avoid name collisions with temporary columns."""
    return struct(*map(column, df.columns)).alias("row")


def select_keyed_text(docs: DataFrame, *extra_columns: Column) -> DataFrame:
    """Select only ``doc_id``, the full ``text``, the ``ROW_KEY`` columns and ``extra_columns``."""
    doc_id = col("doc_id").cast("long")
    return docs.select(
        doc_id.alias("doc_id"),
        text_or_empty().alias("text"),
        coalesce(doc_id, lit(_MAX_RANK)).alias("rank"),
        xxhash64(text_or_empty(), doc_id.isNull()).alias("tie"),
        *extra_columns,
    )


def filter_kept_rows(docs: DataFrame, keep_flags: DataFrame) -> DataFrame:
    """Filter ``docs`` by ``keep_flags``, which holds ``ROW_KEY`` and ``kept`` for each input row.

    Kept documents are deduplicated to one row each. Only keys with rows to drop are joined, which
    avoids shuffling the text as long as those keys are few enough to broadcast.
    """
    key_stats = keep_flags.groupBy(*ROW_KEY).agg(
        count("*").alias("rows"), F.max("kept").alias("kept")
    )
    affected_keys = materialise(
        key_stats.filter(~col("kept") | (col("rows") > 1)).drop("rows")
    )
    rows = select_keyed_text(docs, row_struct(docs))
    unaffected = rows.join(
        broadcast_if_small(affected_keys.select(*ROW_KEY)), ROW_KEY, "left_anti"
    ).select("row.*")
    duplicate_keys = affected_keys.filter("kept").select(*ROW_KEY)
    if duplicate_keys.isEmpty():
        return unaffected
    # Spark applies the one-row-per-key limit both before and after the shuffle.
    row_number = F.row_number().over(
        Window.partitionBy(*ROW_KEY).orderBy(xxhash64(to_json("row")))
    )
    duplicates = rows.join(broadcast_if_small(duplicate_keys), ROW_KEY, "left_semi")
    return unaffected.union(
        duplicates.withColumn("place", row_number).filter("place = 1").select("row.*")
    )


def sample_labelled_docs(
    docs: DataFrame, labels: DataFrame, label_column: str, max_rows: int
) -> DataFrame:
    """Sample up to ``max_rows`` documents by hash, returning ``text`` and a 0/1 ``label``.

    Null ids and labels are ignored, conflicting labels resolve to 1, and identical texts are
    deduplicated.
    """
    valid_labels = labels.select(
        col("doc_id").cast("long").alias("doc_id"),
        (column(label_column).cast("double") > 0).cast("int").alias("label"),
    ).dropna()
    doc_labels = valid_labels.groupBy("doc_id").agg(F.max("label").alias("label"))
    doc_labels = materialise(
        doc_labels.join(
            select_keyed_text(docs).select("doc_id").distinct().hint("merge"), "doc_id"
        )
    )
    # Only the lowest hashes can be sampled, so pre-filter to reduce the input to the top-k task.
    sample_key = xxhash64("doc_id") / 2.0**64 + 0.5
    candidates = doc_labels.filter(
        sample_key <= (2 * max_rows + 100) / max(doc_labels.count(), 1)
    )
    sampled = candidates.orderBy(sample_key, "doc_id").limit(max_rows)
    # At most max_rows ids, so this broadcast does not grow with the data.
    examples = select_keyed_text(docs).join(broadcast(sampled), "doc_id")
    deduplicated = examples.groupBy("doc_id", "label").agg(F.min("text").alias("text"))
    return deduplicated.groupBy("text").agg(F.max("label").alias("label"))


def with_chunks(
    df: DataFrame,
    group_keys: Sequence[str],
    hash_column: str,
    chunk_size: int,
    min_members: int = 1,
) -> DataFrame:
    """Hash-partition each group into chunks of up to roughly ``chunk_size`` rows.

    Adds ``chunks`` (the group's chunk count) and ``chunk`` (the row's chunk index). Groups with
    fewer than ``min_members`` rows are dropped.
    """
    group_sizes = df.groupBy(*group_keys).count().filter(col("count") >= min_members)
    # Spark only splits skewed join keys if neither side comes directly from an aggregate.
    chunk_counts = materialise(
        group_sizes.select(*group_keys, ceil(col("count") / chunk_size).alias("chunks"))
    )
    joined = df.join(chunk_counts.hint("merge"), list(group_keys))
    return joined.withColumn("chunk", pmod(xxhash64(hash_column), col("chunks")))
