"""Exact deduplication by skew-safe combining, in DataFrame operations only."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    lit,
    monotonically_increasing_id,
    regexp_replace,
    sha2,
    shiftright,
    struct,
    when,
)

from tabloom.llm.rows import ROW_KEY, filter_kept_rows, select_keyed_text
from tabloom.llm.storing import materialise
from tabloom.operators.lookup import join_lookup

# Every run of ASCII white space but a lone space, which needs no replacing.
_IRREGULAR_SPACE = r"\s(?:\s++|(?<! ))"


def find_exact_duplicates(docs: DataFrame, salts: int = 1024) -> DataFrame:
    """One row per input row: ``doc_id``, ``keep_id``, ``group_size``, ``kept``, ``text_sha256``.

    Texts are equal if they are identical once each run of ASCII white space is one space. Of equal
    texts the row with the smallest ``doc_id`` stays.

    Copies are combined in three stages: within each input partition, then within ``salts`` groups
    per digest, then across the winners of those groups. Each stage compares the full content, so a
    digest collision merges nothing, and no task receives a whole group of copies. A text whose
    digest occurs once equals no other and is not carried through the stages.

    A null text is empty, and texts of any length are compared whole. A null ``doc_id`` comes last.
    Of rows tied for the smallest ``doc_id``, repeated rows included, exactly one is ``kept``. Other
    columns are ignored, and no rows give no rows.
    """
    return _flag_duplicates(docs, salts).drop(*ROW_KEY)


def drop_exact_duplicates(docs: DataFrame, salts: int = 1024) -> DataFrame:
    """The rows that :func:`exact_duplicates` keeps, with all their columns unchanged."""
    return filter_kept_rows(docs, _flag_duplicates(docs, salts))


def _digest(content: Column) -> Column:
    return sha2(content, 256)


def _flag_duplicates(docs: DataFrame, salts: int) -> DataFrame:
    rows = _with_candidate_content(docs)
    alone = rows.filter(col("content").isNull()).withColumns(
        {"keep_id": col("doc_id"), "group_size": lit(1).cast("long"), "kept": lit(True)}
    )
    # The high bits of a row number are its partition, so a partition's copies share a salt.
    contested = rows.filter(col("content").isNotNull()).withColumn(
        "salt", shiftright("row_number", 33) % salts
    )
    salted_group = ["text_sha256", "salt", "content"]

    # The partial half of this aggregate is the local stage, its final half the salted one.
    salt_winners = contested.groupBy(*salted_group).agg(
        F.min(struct("rank", "row_number", "doc_id")).alias("winner"),
        count("*").alias("rows"),
    )
    all_salts = Window.partitionBy("text_sha256", "content")
    winners = salt_winners.select(
        *salted_group,
        F.min("winner").over(all_salts).alias("winner"),
        F.sum("rows").over(all_salts).alias("group_size"),
    )
    decided = contested.join(winners.hint("merge"), salted_group).withColumns(
        {
            "keep_id": col("winner.doc_id"),
            "kept": col("row_number") == col("winner.row_number"),
        }
    )
    result = ["doc_id", "keep_id", "group_size", "kept", "text_sha256", *ROW_KEY]
    return alone.select(*result).union(decided.select(*result))


def _with_candidate_content(docs: DataFrame) -> DataFrame:
    """Numbered rows with their digest, and with their content if another row has that digest."""
    rows = select_keyed_text(docs).withColumn(
        "content", regexp_replace("text", _IRREGULAR_SPACE, " ")
    )
    rows = rows.withColumn("text_sha256", _digest(col("content"))).drop("text")
    shared = (
        rows.groupBy("text_sha256")
        .agg(count("*").alias("sharers"))
        .filter("sharers > 1")
    )
    marked = join_lookup(rows, shared, ["text_sha256"], weight="sharers", how="left")
    return materialise(
        marked.withColumns(
            {
                "content": when(col("sharers").isNotNull(), col("content")),
                "row_number": monotonically_increasing_id(),
            }
        )
    )
