"""Corpus queries that run each operator with production parameters on tables in ``data_dir``."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    crc32,
    length,
    lit,
    lower,
    lpad,
    sha2,
    size,
)

from tabloom.llm import (
    bpe,
    embedding_dedup,
    exact_dedup,
    lm_scoring,
    packing,
    quality,
    sharding,
    simhash,
    suffix_dedup,
    toxicity,
)
from tabloom.llm.rows import text_or_empty
from tabloom.llm.tokenizer import get_tokenizer_path

SHINGLE_WORDS, MAX_BIT_DISTANCE = 3, 3
MIN_COSINE = 0.98
MIN_REPEAT_BYTES = 100
SEQUENCE_TOKENS, END_OF_DOCUMENT_ID = 1024, 2
PACKING_VOCABULARY = "byte_bpe_50k.json"
ENCODING_VOCABULARY = "word_bpe_49k.json"
TOXICITY_THRESHOLD = 0.7
SHARDS = 16


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the ``documents``, ``labels`` or ``embeddings`` table."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def document_site() -> tuple[Column, Column]:
    """Return ``source`` and ``lang`` as proxies for host and path, since documents have no URL."""
    return col("source"), col("lang")


def build_packing_plan(docs: DataFrame) -> DataFrame:
    """Return each document piece's position in the training sequences and its token id checksum."""
    tokenizer_path = get_tokenizer_path(PACKING_VOCABULARY)
    pieces = packing.pack_documents(
        docs, tokenizer_path, SEQUENCE_TOKENS, END_OF_DOCUMENT_ID
    )
    checksum = crc32("ids").alias("ids_crc32")
    return pieces.select(
        "doc_id", "piece", "start", "length", checksum, "sequence_id", "offset", "ids"
    )


def _is_in_fold(fold: int, n_folds: int) -> Column:
    """Return whether ``doc_id`` hashes to ``fold``. Rows with a null id belong to every fold."""
    checksum = crc32(col("doc_id").cast("string").cast("binary"))
    return coalesce(checksum % n_folds == fold, lit(True))


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the retained copy of its whitespace-normalised text."""
    return exact_dedup.find_exact_duplicates(read_table(spark, data_dir, "documents"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality probability and classification from its text and site."""
    docs = read_table(spark, data_dir, "documents")
    classifier = quality.fit_quality_classifier(
        docs, read_table(spark, data_dir, "labels")
    )
    return quality.score_quality(docs, classifier, *document_site())


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's cosine-similarity matches within its label and its duplicate cluster."""
    vectors = read_table(spark, data_dir, "embeddings")
    return embedding_dedup.find_embedding_duplicates(vectors, col("label"), MIN_COSINE)


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's repeated byte and span counts and a digest of the remaining text."""
    docs = read_table(spark, data_dir, "documents")
    return suffix_dedup.find_repeated_passages(docs, MIN_REPEAT_BYTES).select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - length("kept")).alias("n_removed"),
        size("spans").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def sequence_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a plan that packs all documents into as few training sequences as possible."""
    return build_packing_plan(read_table(spark, data_dir, "documents")).drop("ids")


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under a bigram model fit on 90% of the corpus."""
    docs = read_table(spark, data_dir, "documents")
    return lm_scoring.score_corpus(docs, ~_is_in_fold(0, 10), order=2).select(
        "doc_id",
        "held_out",
        "n_tokens",
        "n_known",
        "train_tokens",
        "base_score",
        "score",
    )


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and digests of its token ids and decoded text."""
    docs = read_table(spark, data_dir, "documents")
    encoded = bpe.encode_documents(
        docs, get_tokenizer_path(ENCODING_VOCABULARY), with_decoded=True
    )
    return encoded.select(
        "doc_id",
        size("ids").cast("long").alias("n_tokens"),
        sha2(concat_ws(" ", col("ids").cast("array<string>")), 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for toxicity, holding out a third of them from classifier training."""
    docs = read_table(spark, data_dir, "documents")
    is_held_out = _is_in_fold(1, 3)
    labels = read_table(spark, data_dir, "labels").filter(~is_held_out)
    scores = toxicity.score_toxicity(
        docs, toxicity.fit_toxicity_classifier(docs, labels)
    )
    predicted = (col("score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted")
    return scores.select("doc_id", is_held_out.alias("held_out"), "score", predicted)


def simhash_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hexadecimal SimHash and its near-duplicate cluster."""
    docs = read_table(spark, data_dir, "documents")
    clusters = simhash.find_simhash_duplicates(docs, SHINGLE_WORDS, MAX_BIT_DISTANCE)
    return clusters.withColumn(
        "fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0"))
    )


def balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document a shard and slot, co-locating identical texts and balancing bytes."""
    load_columns = sharding.text_load_columns()
    doc_loads = read_table(spark, data_dir, "documents").select(
        "doc_id",
        crc32(text_or_empty().cast("binary")).alias("text_crc32"),
        *(value.alias(name) for name, value in load_columns.items()),
    )
    assigned = sharding.assign_shards(
        doc_loads, SHARDS, **{name: col(name) for name in load_columns}
    )
    return assigned.select(
        *("doc_id", "size", "text_crc32", lit("bytes").alias("law"), "shard", "slot"),
        lit(None).cast("int").alias("grown_shard"),
    )
