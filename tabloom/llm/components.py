"""Distributed connected components for graphs of any size."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, count, posexplode, when

from tabloom.llm.storing import materialise
from tabloom.llm.tasks import coalesce_tables, map_batches
from tabloom.workspace import release

EDGE_SCHEMA = "node long, root long"
_EDGE_BYTES = 16


def build_spanning_stars(left: np.ndarray, right: np.ndarray) -> dict[str, np.ndarray]:
    """Reduce an edge list to one star per connected component, rooted at its minimum node."""
    nodes, endpoints = np.unique(np.concatenate([left, right]), return_inverse=True)
    root = np.arange(len(nodes))
    endpoints = endpoints.reshape(2, -1)
    while endpoints.size:
        np.minimum.at(root, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(grandparent := root[root], root):
            root = grandparent
        endpoints = root[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    is_leaf = root != np.arange(len(nodes))
    return {"node": nodes[is_leaf], "root": nodes[root[is_leaf]]}


def connected_components(
    edges_df: DataFrame, links_per_task: int = 1_000_000
) -> DataFrame:
    """Map each non-root ``node`` to its ``root``, the minimum node in its connected component.

    ``edges_df`` must have ``root`` less than ``node``. Each task contracts its partition's edges to
    stars, and the large-star and small-star steps of Kiveris et al. (2014) merge stars across
    tasks. High-degree nodes are the roots of their edges, and no step collects a root's edges.
    """

    def contract_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for chunk in coalesce_tables(
            map(pa.table, batches), 2 * links_per_task * _EDGE_BYTES
        ):
            yield build_spanning_stars(
                chunk["node"].to_numpy(), chunk["root"].to_numpy()
            )

    edges_df = materialise(edges_df.select("node", "root"))
    while True:
        coalesced_df = edges_df.coalesce(edges_df.count() // links_per_task + 1)
        stars_df = materialise(
            map_batches(coalesced_df, contract_partition, EDGE_SCHEMA)
        )
        release(edges_df)
        if _are_disjoint(stars_df):
            return stars_df
        min_roots_df = materialise(_min_roots(stars_df))
        edges_df = materialise(_small_star(_large_star(stars_df, min_roots_df)))
        release(stars_df, min_roots_df)


def _are_disjoint(stars_df: DataFrame) -> bool:
    """Return whether every leaf appears in exactly one edge."""
    endpoints_df = stars_df.select(
        posexplode(array("root", "node")).alias("is_leaf", "end")
    )
    degrees_df = endpoints_df.groupBy("end").agg(
        F.max("is_leaf").alias("is_leaf"), count("*").alias("links")
    )
    return degrees_df.filter("is_leaf = 1 AND links > 1").count() == 0


def _min_roots(edges_df: DataFrame) -> DataFrame:
    return edges_df.groupBy("node").agg(F.min("root").alias("lowest"))


def _large_star(edges_df: DataFrame, min_roots_df: DataFrame) -> DataFrame:
    """Connect each node to the minimum neighbour of each of its smaller neighbours."""
    joined_df = edges_df.join(
        min_roots_df.withColumnRenamed("node", "root").hint("merge"), "root", "left"
    )
    return joined_df.select("node", coalesce("lowest", "root").alias("root"))


def _small_star(edges_df: DataFrame) -> DataFrame:
    """Connect each node and all its smaller neighbours to its minimum neighbour."""
    source_node = when(col("root") == col("lowest"), col("node")).otherwise(col("root"))
    joined_df = edges_df.join(_min_roots(edges_df).hint("merge"), "node")
    return joined_df.select(
        source_node.alias("node"), col("lowest").alias("root")
    ).distinct()
