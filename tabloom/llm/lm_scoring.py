"""Score documents with an interpolated n-gram model stored in Elias-Fano tries.

The model contains every word and n-gram of its training text, so it grows with the corpus and is
never broadcast. It is stored in the shared folder as shards of bounded size. Each block of
documents shuffles its distinct n-grams to the shards, each task memory-maps one shard for lookups,
and the results are shuffled back. Text is split on ASCII whitespace with A-Z lowercased, and one
end token is appended to each document.
"""

import functools
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, monotonically_increasing_id

from tabloom.llm.elias_fano import NgramTrie, load_table, save_table
from tabloom.llm.ngram_blocks import BLOCK_SCHEMA, NOT_FOUND, Block, backoff_weight
from tabloom.llm.parcels import (
    FAN_OUT,
    MESSAGE_SCHEMA,
    ShuffleRouter,
    read_messages,
    contents,
)
from tabloom.llm.rows import select_keyed_text
from tabloom.llm.storing import materialise
from tabloom.llm.tasks import coalesce_tables, map_batches, map_texts
from tabloom.llm.words import dictionary_encode
from tabloom.session import create_literal_df
from tabloom.workspace import (
    make_folder,
    qualify_path,
    release,
    create_scratch_folder,
    write_parquet,
)

_SCORE_SCHEMA = "doc_id long, held_out boolean, n_tokens long, n_known long, base_score double, score double"
_SHARD_SCHEMA = "to long, file string, entries long, total long"
_TABLE_SCHEMA = (
    "order int, shards long, split_above long, train_tokens long, vocabulary_size long"
)


@dataclass(frozen=True)
class PartitionConfig:
    """Partition and batch sizes. These bound task memory and never affect scores."""

    block_bytes: int = 4 * 2**20
    tokens_per_shard: int = 1_000_000
    fan_out: int = FAN_OUT
    # Every block emits a record for a frequent word, so shards process their input in chunks.
    portion_bytes: int = 48 * 2**20


@dataclass(frozen=True)
class _Table:
    """A sharded vocabulary (order 1) or n-gram table. ``shards`` maps ``to`` to its ``file``."""

    order: int
    route: ShuffleRouter
    split_above: int
    is_highest: bool
    shards: DataFrame | None = None

    def for_tasks(self) -> "_Table":
        """Return a copy without the DataFrame, which cannot be serialised to executors."""
        return replace(self, shards=None)

    def addressed(self, block: Block) -> dict:
        return block.addressed(self.order, self.route.destinations, self.split_above)


@dataclass
class NgramModel:
    """A fitted n-gram model, returned by :func:`fit_ngram_model`."""

    sizing: PartitionConfig
    train_tokens: int = 0
    vocabulary_size: int = 0
    tables: list[_Table] = field(default_factory=list)

    def score(self, docs: DataFrame) -> DataFrame:
        """Score new documents, all marked ``held_out``, with the schema of :func:`score_corpus`."""
        blocks = _tokenise_into_blocks(docs, lit(False), self.sizing)
        for table in self.tables[:-1]:
            blocks = _with_lookup_results(blocks, table, self.sizing)
        return _score_blocks(self, blocks)


def fit_ngram_model(
    docs: DataFrame,
    order: int = 2,
    folder: str | None = None,
    sizing: PartitionConfig = PartitionConfig(),
) -> NgramModel:
    """Fit a model by counting all n-grams of ``docs`` up to ``order``, without pruning.

    If ``folder`` is given, the model is saved there for :func:`load_ngram_model`. Otherwise it is
    only available for the lifetime of the Spark application.
    """
    model, blocks = _fit(docs, lit(True), order, folder, sizing)
    release(blocks)
    if folder:
        totals = (model.train_tokens, model.vocabulary_size)
        metadata = []
        for table in model.tables:
            write_parquet(table.shards, f"{folder}/shards-{table.order}")
            metadata.append(
                (table.order, table.route.destinations, table.split_above, *totals)
            )
        write_parquet(
            create_literal_df(docs.sparkSession, metadata, _TABLE_SCHEMA),
            f"{folder}/tables",
        )
    return model


def load_ngram_model(
    spark: SparkSession, folder: str, sizing: PartitionConfig = PartitionConfig()
) -> NgramModel:
    """Load a model saved to ``folder`` by :func:`fit_ngram_model`."""
    metadata = sorted(spark.read.parquet(f"{folder}/tables").collect())
    model = NgramModel(sizing, metadata[0].train_tokens, metadata[0].vocabulary_size)
    for order, n_shards, split_above, *_ in metadata:
        shards = spark.read.parquet(f"{folder}/shards-{order}")
        router = ShuffleRouter(n_shards, sizing.fan_out)
        model.tables.append(
            _Table(order, router, split_above, order == len(metadata), shards)
        )
    return model


def score_corpus(
    docs: DataFrame,
    is_training: Column,
    order: int = 2,
    sizing: PartitionConfig = PartitionConfig(),
) -> DataFrame:
    """Train on the rows where ``is_training`` is true and score all rows, tokenising only once.

    Returns one row per input row with ``doc_id``, ``held_out``, ``n_tokens``, ``n_known`` (tokens
    seen in training), ``base_score`` (log10 probability under unigrams with add-0.1 smoothing),
    ``score`` (log10 probability under the full model) and ``train_tokens``.

    Null or empty text yields only the end token, and long text is not truncated. Rows with a null
    ``is_training`` are held out. Duplicate rows are counted each time, and null ids are preserved.
    With no training rows, every score is 0. Other columns are ignored, and empty input produces
    empty output.
    """
    return _score_blocks(*_fit(docs, is_training, order, None, sizing))


def _score_blocks(model: NgramModel, blocks: DataFrame) -> DataFrame:
    """Run the last table's lookup and score the blocks, which must have all earlier results."""
    totals = model.train_tokens, model.vocabulary_size
    scores = _look_up(
        blocks,
        model.tables[-1],
        model.sizing,
        lambda block: block.scores(*totals),
        _SCORE_SCHEMA,
    )
    return scores.withColumn("train_tokens", lit(model.train_tokens).cast("long"))


def _tokenise_into_blocks(
    docs: DataFrame, is_training: Column, sizing: PartitionConfig
) -> DataFrame:
    def tokenise(batch: pa.RecordBatch) -> dict:
        block = Block.of(batch)
        return block.to_row() | {
            "n_tokens": [len(block.tokens)],
            "n_words": [len(block.words)],
        }

    texts = select_keyed_text(
        docs, coalesce(is_training, lit(False)).alias("is_training")
    )
    texts = texts.select("doc_id", "is_training", "text")
    schema = f"{BLOCK_SCHEMA}, n_tokens long, n_words long"
    blocks = map_texts(texts, tokenise, schema, sizing.block_bytes)
    return materialise(blocks.withColumn("block", monotonically_increasing_id()))


def _fit(
    docs: DataFrame,
    is_training: Column,
    order: int,
    folder: str | None,
    sizing: PartitionConfig,
) -> tuple[NgramModel, DataFrame]:
    """Return the fitted model and the blocks with lookup results for all but its last table."""
    if order < 1:
        raise ValueError(f"order must be at least 1, not {order}")
    spark = docs.sparkSession
    folder = qualify_path(spark, folder or create_scratch_folder(spark))
    make_folder(spark, folder)
    model = NgramModel(sizing)
    blocks = _tokenise_into_blocks(docs, is_training, sizing)
    n_words, n_tokens = blocks.agg(F.sum("n_words"), F.sum("n_tokens")).first()

    for table_order in range(1, order + 1):
        if model.tables:
            blocks = _with_lookup_results(blocks, model.tables[-1], sizing)
        n_records = (n_words if table_order == 1 else n_tokens) or 0
        router = ShuffleRouter(n_records // sizing.tokens_per_shard + 1, sizing.fan_out)
        table = _Table(
            table_order, router, sizing.tokens_per_shard // 16 + 1, table_order == order
        )
        model.tables.append(
            replace(table, shards=_build_shards(blocks, table, sizing, folder))
        )

    n_entries, total_count = (
        model.tables[0].shards.agg(F.sum("entries"), F.sum("total")).first()
    )
    model.vocabulary_size, model.train_tokens = n_entries or 0, total_count or 0
    return model, blocks


def _shuffle_records(
    blocks: DataFrame, router: ShuffleRouter, build_records: Callable[[Block], pa.Table]
) -> DataFrame:
    def emit_messages(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for batch in batches:
            for row in batch.to_pylist():
                yield router.wrap(build_records(Block.from_row(row)))

    return router.deliver(map_batches(blocks, emit_messages, MESSAGE_SCHEMA))


def _build_shards(
    blocks: DataFrame, table: _Table, sizing: PartitionConfig, folder: str
) -> DataFrame:
    """Aggregate the blocks' training counts by shard and write one file per shard."""

    def build_count_records(block: Block) -> pa.Table:
        records = table.addressed(block) | {"count": block.training_counts(table.order)}
        if table.order > 1:
            records["seen"] = block.context_counts(table.order)[
                block.grams(table.order)[0]
            ]
        return pa.table(records).filter(records["count"] > 0)

    def write_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        records = functools.reduce(
            _merge_counts, coalesce_tables(contents(batches), sizing.portion_bytes)
        )
        counts = records["count"].to_numpy()
        if table.order == 1:
            words, word_ids = dictionary_encode(records["word"].combine_chunks())
            shard = pa.table(
                {"word": words, "count": np.bincount(word_ids, counts).astype(np.int64)}
            )
            # Frequent words get small ids, which keeps the gaps in the tries small.
            shard = shard.sort_by([("count", "descending")])
        else:
            context_counts = records["seen"].to_numpy()
            probabilities = counts / (context_counts + backoff_weight(context_counts))
            shard = NgramTrie.of(
                _word_ids(records, table.order), counts, probabilities
            ).to_table()
        summary = {
            "file": save_table(shard, folder),
            "entries": len(shard),
            "total": counts.sum(),
        }
        yield pa.RecordBatch.from_pylist([{"to": records["to"][0].as_py(), **summary}])

    messages = _shuffle_records(blocks, table.route, build_count_records)
    return materialise(messages.groupBy("to").applyInArrow(write_shard, _SHARD_SCHEMA))


def _merge_counts(earlier: pa.Table, later: pa.Table) -> pa.Table:
    """Merge two chunks of records, summing ``count`` per word or n-gram."""
    keys = [name for name in later.column_names if name != "count"]
    combined = pa.concat_tables([earlier, later], promote_options="permissive")
    totals = combined.group_by(keys, use_threads=False).aggregate([("count", "sum")])
    return totals.rename_columns({"count_sum": "count"})


def _word_ids(records: pa.Table, order: int) -> list[np.ndarray]:
    return [records[f"w{n}"].to_numpy() for n in range(order)]


def _with_lookup_results(
    blocks: DataFrame, table: _Table, sizing: PartitionConfig
) -> DataFrame:
    """Add the table's lookup results to each block and drop its words; later steps use word ids."""

    def drop_words(block: Block) -> dict:
        return replace(block, words=None).to_row()

    return _look_up(blocks, table, sizing, drop_words, BLOCK_SCHEMA)


def _look_up(
    blocks: DataFrame,
    table: _Table,
    sizing: PartitionConfig,
    transform: Callable[[Block], dict],
    schema: str,
) -> DataFrame:
    """Look up each block in ``table``, apply ``transform`` to it, and release the input blocks."""
    shards, table = table.shards.select("to", "file"), table.for_tasks()
    response_router = ShuffleRouter(blocks.count(), table.route.fan_out)

    def build_requests(block: Block) -> pa.Table:
        records = table.addressed(block)
        return pa.table(records | {"block": np.full(len(records["to"]), block.number)})

    def query_shard(
        key: tuple, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        _, file = key
        shard = load_table(file.as_py()) if file.is_valid else None
        lookup = _look_up_words if table.order == 1 else _look_up_ngrams
        for chunk in coalesce_tables(contents(batches), sizing.portion_bytes):
            responses = {
                "to": chunk["block"],
                "shard": chunk["to"],
                **lookup(shard, chunk, table),
            }
            yield pa.record_batch(response_router.wrap(pa.table(responses)))

    def merge_responses(rows: pa.Table, messages: pa.Table) -> pa.Table:
        block = Block.from_row(rows.to_pylist()[0])
        responses = read_messages(messages)
        # Each shard preserves request order, so a stable sort by shard aligns the two sides.
        response_idx = np.empty(len(responses), np.int64)
        request_shards = table.addressed(block)["to"]
        response_shards = responses["shard"]
        response_idx[pc.sort_indices(request_shards).to_numpy()] = pc.sort_indices(
            response_shards
        ).to_numpy()
        block.answers.append(responses.drop_columns(["to", "shard"]).take(response_idx))
        return pa.table(transform(block))

    requests_df = _shuffle_records(blocks, table.route, build_requests).join(
        shards.hint("merge"), "to", "left"
    )
    responses_df = materialise(
        requests_df.groupBy("to", "file").applyInArrow(query_shard, MESSAGE_SCHEMA)
    )
    cogrouped = blocks.groupBy("block").cogroup(
        response_router.deliver(responses_df).groupBy("to")
    )
    result = materialise(cogrouped.applyInArrow(merge_responses, schema))
    release(blocks, responses_df)
    return result


def _look_up_words(shard: pa.Table | None, requests: pa.Table, table: _Table) -> dict:
    """Return each word's ``count`` and ``id``. Unknown words get ids that match no n-gram."""
    if shard is None:
        shard = pa.schema({"word": pa.binary(), "count": pa.int64()}).empty_table()
    indices = (
        pc.index_in(requests["word"], shard["word"]).fill_null(len(shard)).to_numpy()
    )
    return {
        "id": indices.astype(np.int64) * table.route.destinations
        + requests["to"].to_numpy(),
        "count": np.append(shard["count"].to_numpy(), 0)[indices],
    }


def _look_up_ngrams(shard: pa.Table | None, requests: pa.Table, table: _Table) -> dict:
    """Return quantised n-gram probabilities (``steps``), plus ``count`` below the highest order."""
    steps = np.full(len(requests), NOT_FOUND, np.int16)
    counts = np.zeros(len(requests), np.int64)
    if shard is not None:
        trie = NgramTrie.from_table(shard)
        leaves = trie.find(_word_ids(requests, table.order))
        found = np.flatnonzero(leaves >= 0)
        steps[found] = trie.probabilities[leaves[found]]
        if not table.is_highest:
            counts[found] = trie.count(leaves[found])
    return {"steps": steps} if table.is_highest else {"steps": steps, "count": counts}
