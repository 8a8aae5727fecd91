"""Near-duplicate vector detection with p-stable LSH (Datar et al., 2004) and exact cosine similarity."""

import functools
import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    exists,
    explode,
    forall,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    posexplode,
    sequence,
    struct,
    when,
)

from tabloom.llm.arrays import combined_hash
from tabloom.llm.components import connected_components, build_spanning_stars
from tabloom.llm.rows import with_chunks
from tabloom.llm.storing import materialise
from tabloom.llm.tasks import columns_by_name, map_batches

CHUNK_VECTORS = 256
_VECTOR_BATCH_SIZE = 1024


@dataclass(frozen=True)
class LshConfig:
    """Euclidean LSH tables that hash unit vectors with ``projections`` quantised Gaussian projections.

    ``width`` is the quantisation step as a multiple of the maximum match distance. The number of
    tables is chosen to find a pair at that distance with probability ``recall``. Closer pairs have
    higher recall.
    """

    projections: int = 12
    width: float = 5.0
    recall: float = 0.999
    seed: int = 0

    @property
    def tables(self) -> int:
        """Number of hash tables needed to reach the target recall."""
        boundary_term = (
            math.sqrt(2 / math.pi) / self.width * -math.expm1(-(self.width**2) / 2)
        )
        collision_prob = (
            math.erf(self.width / math.sqrt(2)) - boundary_term
        ) ** self.projections
        return math.ceil(math.log1p(-self.recall) / math.log1p(-collision_prob))

    def buckets(self, vectors: np.ndarray, min_cosine: float) -> np.ndarray:
        """Return each vector's bucket in every table. All vectors must have the same dimension."""
        step = self.width * max(math.sqrt(2 - 2 * min_cosine), 1e-6)
        directions, offsets = _generate_projections(self, vectors.shape[1])
        scaled = _rescale_vectors(vectors)
        unit_vectors = scaled / np.linalg.norm(scaled, axis=1, keepdims=True)
        bins = np.floor(unit_vectors @ directions / step + offsets).astype(np.int64)
        table_ids = np.arange(self.tables) + self.tables * vectors.shape[1]
        return combined_hash([table_ids, *bins]).view(np.int64)


@functools.lru_cache(maxsize=4)
def _generate_projections(
    lsh_config: LshConfig, dimensions: int
) -> tuple[np.ndarray, np.ndarray]:
    rng = np.random.default_rng([lsh_config.seed, dimensions])
    directions = rng.standard_normal(
        (lsh_config.projections, dimensions, lsh_config.tables)
    )
    return directions, rng.random((lsh_config.projections, 1, lsh_config.tables))


def find_embedding_duplicates(
    embeddings_df: DataFrame,
    scope_col: Column | None = None,
    min_cosine: float = 0.98,
    lsh_config: LshConfig = LshConfig(),
    chunk_vectors: int = CHUNK_VECTORS,
) -> DataFrame:
    """Flag near-duplicates in a DataFrame with ``vec_id`` and ``embedding`` columns.

    Returns ``vec_id``, ``n_links``, ``component_id`` and ``kept`` for each input row. Two rows match
    if they have the same non-null ``scope_col`` value, share a bucket in any table and have a
    double-precision cosine similarity of at least ``min_cosine``. ``component_id`` is the minimum
    ``vec_id`` in the row's connected component, and ``kept`` is true if that is the row's own id.

    Identical vectors are hashed once. Buckets larger than ``chunk_vectors`` are compared
    exhaustively, as tiles in separate tasks. Each tile emits match counts and a spanning forest
    rather than individual pairs.

    Null, empty and zero vectors, and those with null or non-finite elements, never match. Neither
    do vectors of different dimensions. Duplicate rows match each other and get the same result. A
    null ``vec_id`` sorts last. Other columns are ignored. Empty input returns an empty result.
    """
    vector = col("embedding").cast("array<double>")
    is_finite = forall(
        vector, lambda value: coalesce(F.abs(value) < math.inf, lit(False))
    )
    vectors_df = embeddings_df.select(
        col("vec_id").cast("long").alias("vec_id"),
        (lit("") if scope_col is None else scope_col.cast("string")).alias("scope"),
        when(is_finite & exists(vector, lambda value: value != 0), vector).alias(
            "vector"
        ),
    )
    nodes_df = materialise(_assign_lsh_buckets(vectors_df, min_cosine, lsh_config))
    matches_df = materialise(
        _compare_tiles(_build_tiles(nodes_df, chunk_vectors), min_cosine)
    )
    roots_df = connected_components(
        matches_df.filter("node != root").select("node", "root").distinct()
    )
    degrees_df = (
        matches_df.groupBy("node").agg(F.sum("links").alias("links")).hint("merge")
    )

    components_df = nodes_df.join(roots_df.hint("merge"), "node", "left")
    components_df = components_df.withColumn("root", coalesce("root", "node"))
    min_ids_df = materialise(
        components_df.groupBy("root").agg(F.min("first_id").alias("leader"))
    )
    node_stats_df = components_df.join(degrees_df, "node", "left").join(
        min_ids_df.hint("merge"), "root"
    )
    component_id = coalesce("leader", "vec_id")
    return vectors_df.join(
        node_stats_df.hint("merge"), ["scope", "vector"], "left"
    ).select(
        "vec_id",
        (coalesce("links", lit(0)) + coalesce("copies", lit(1)) - 1).alias("n_links"),
        component_id.alias("component_id"),
        component_id.eqNullSafe(col("vec_id")).alias("kept"),
    )


def _assign_lsh_buckets(
    vectors_df: DataFrame, min_cosine: float, lsh_config: LshConfig
) -> DataFrame:
    """Deduplicate valid vectors per scope and assign each a ``node`` id and LSH ``buckets``."""

    def hash_vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for batch in batches:
            lengths = pc.list_value_length(batch["vector"]).to_numpy()
            for length in np.unique(lengths):
                for sub_batch in pa.table(batch.filter(lengths == length)).to_batches(
                    _VECTOR_BATCH_SIZE
                ):
                    buckets = lsh_config.buckets(
                        _to_matrix(sub_batch["vector"]), min_cosine
                    )
                    bucket_lists = pa.FixedSizeListArray.from_arrays(
                        buckets.ravel(), lsh_config.tables
                    )
                    yield columns_by_name(sub_batch) | {"buckets": bucket_lists}

    distinct_df = vectors_df.dropna(subset=["scope", "vector"]).groupBy(
        "scope", "vector"
    )
    distinct_df = distinct_df.agg(
        count("*").alias("copies"), F.min("vec_id").alias("first_id")
    )
    schema = "scope string, vector array<double>, copies long, first_id long, buckets array<long>"
    nodes_df = map_batches(distinct_df, hash_vectors, schema)
    return nodes_df.withColumn("node", monotonically_increasing_id())


def _build_tiles(nodes_df: DataFrame, chunk_vectors: int) -> DataFrame:
    """Build one row of ``members`` per chunk and per pair of chunks within each bucket.

    Only node ids are bucketed. Vectors are joined back for buckets with at least two members.
    """
    bucket_keys = ["scope", "table", "bucket"]
    entries_df = nodes_df.select(
        "node", "scope", posexplode("buckets").alias("table", "bucket")
    )
    candidates_df = with_chunks(
        entries_df, bucket_keys, "node", chunk_vectors, min_members=2
    )
    paired_df = candidates_df.join(
        nodes_df.drop("scope").hint("merge"), "node"
    ).withColumn("other", explode(sequence(lit(0), col("chunks") - 1)))
    earlier_buckets = F.slice("buckets", 1, col("table")).alias("earlier")
    member = struct("node", "chunk", "copies", "vector", earlier_buckets)
    tiles_df = paired_df.groupBy(
        *bucket_keys, least("chunk", "other"), greatest("chunk", "other")
    )
    is_cross_chunk = F.max(col("chunk") != col("other"))
    tiles_df = tiles_df.agg(
        collect_list(member).alias("members"), is_cross_chunk.alias("is_mixed")
    )
    return tiles_df.select("members", "is_mixed")


def _compare_tiles(tiles_df: DataFrame, min_cosine: float) -> DataFrame:
    """Return each matched ``node`` per tile, with its local ``root`` and matching row count ``links``."""

    def compare_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for batch in batches:
            tile_edges = [
                _compute_tile_edges(members.values, is_cross_chunk, min_cosine)
                for members, is_cross_chunk in zip(
                    batch[0], batch[1].to_pylist(), strict=True
                )
            ]
            yield dict(
                zip(["node", "root", "links"], np.hstack(tile_edges), strict=True)
            )

    return map_batches(tiles_df, compare_batches, "node long, root long, links long")


def _compute_tile_edges(
    members: pa.StructArray, is_cross_chunk: bool, min_cosine: float
) -> np.ndarray:
    vectors = _rescale_vectors(_to_matrix(members.field("vector")))
    dot_products = vectors @ vectors.T
    squared_norms = dot_products.diagonal()
    left, right = np.nonzero(
        dot_products / np.sqrt(squared_norms[:, None] * squared_norms) >= min_cosine
    )
    node, chunk, copies = (
        members.field(name).to_numpy() for name in ("node", "chunk", "copies")
    )
    pair_mask = chunk[left] < chunk[right] if is_cross_chunk else left < right
    left, right = left[pair_mask], right[pair_mask]
    # Count each pair only in the first table where it shares a bucket.
    for buckets in _to_matrix(members.field("earlier")).T:
        if not len(left):
            break
        pair_mask = buckets[left] != buckets[right]
        left, right = left[pair_mask], right[pair_mask]
    if not len(left):
        return np.empty((3, 0), np.int64)

    degrees = np.bincount(
        np.append(left, right), copies[np.append(right, left)], len(node)
    )
    stars = build_spanning_stars(node[left], node[right])
    root = node.copy()
    order = np.argsort(node)
    root[order[np.searchsorted(node, stars["node"], sorter=order)]] = stars["root"]
    return np.stack([node, root, degrees.astype(np.int64)])[:, degrees > 0]


def _to_matrix(list_array: pa.ListArray) -> np.ndarray:
    return list_array.flatten().to_numpy().reshape(len(list_array), -1)


def _rescale_vectors(vectors: np.ndarray) -> np.ndarray:
    """Scale each vector by a power of two (exact) to avoid overflow or underflow when squaring."""
    _, exponents = np.frexp(np.abs(vectors).max(axis=1, keepdims=True))
    return np.ldexp(vectors, -exponents)
