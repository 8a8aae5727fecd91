"""Pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory of the corpus tables,
and processes the full output of the previous stage. All stages but the last return documents.

    spark-submit corpus_pipeline.py TABLES OUT
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from tabloom.llm import exact_dedup, packing, quality, queries, simhash, suffix_dedup
from tabloom.llm.storing import materialise
from tabloom.workspace import release, write_parquet


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality classifier rejects, including null and blank texts.

    The classifier is trained on the labelled part of the corpus, so ``docs`` needs no labels.
    """
    corpus, labels = (
        queries.read_table(spark, sf_dir, name) for name in ("documents", "labels")
    )
    classifier = quality.fit_quality_classifier(corpus, labels)
    return quality.drop_low_quality(docs, classifier, *queries.document_site())


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, ignoring whitespace differences and treating null as empty."""
    return exact_dedup.drop_exact_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row per SimHash near-duplicate cluster; texts with no words form one cluster."""
    return simhash.drop_simhash_duplicates(
        docs, queries.SHINGLE_WORDS, queries.MAX_BIT_DISTANCE
    )


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep only the first occurrence of each long passage and recompute ``n_chars``.

    Documents that become empty are dropped. Null and short texts pass through unchanged.
    """
    deduped_docs = suffix_dedup.drop_repeated_passages(docs, queries.MIN_REPEAT_BYTES)
    return deduped_docs.withColumn("n_chars", length("text").cast("long"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise every row and assign each chunk, with its token IDs, a position in a sequence."""
    return queries.build_packing_plan(docs)


STAGES = [
    ("quality_classifier", filter_quality),
    ("exact_dedup", drop_copies),
    ("simhash_near_dedup", drop_near_copies),
    ("suffix_array_dedup", cut_repeated_passages),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the stages on ``documents``, materialising each output as Parquet on shared storage."""
    docs = queries.read_table(spark, sf_dir, "documents")
    previous_outputs = []
    for _, stage in STAGES:
        docs = materialise(stage(spark, docs, sf_dir))
        release(*previous_outputs)
        previous_outputs = [docs]
    return docs


def main() -> None:
    """Run the pipeline and write one row per training sequence."""
    parser = argparse.ArgumentParser(
        description="Turn documents into packed training sequences."
    )
    parser.add_argument(
        "tables", help="the folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("out", help="the folder below which the sequences are written")
    args = parser.parse_args()
    chunks = run(
        SparkSession.builder.appName("corpus_pipeline").getOrCreate(), args.tables
    )
    sequences = write_parquet(
        packing.assemble_sequences(chunks), f"{args.out}/sequences"
    )
    print(f"{args.out}/sequences: {sequences.count()} sequences")


if __name__ == "__main__":
    main()
