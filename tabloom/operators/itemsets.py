"""Frequent itemset mining with a maximum itemset size.

Spark's FP-growth has no size limit, so one long basket that occurs often enough would make it
enumerate every subset. This module grows itemsets one item at a time and stops at the given size.
"""

import functools

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    col,
    collect_list,
    concat,
    explode,
    posexplode,
)

from tabloom.operators.lookup import join_lookup
from tabloom.workspace import checkpoint_df


def find_frequent_itemsets(
    baskets: DataFrame, min_count: int, max_size: int
) -> DataFrame:
    """Return sorted sets of up to ``max_size`` ``items`` with a ``count`` of ``min_count`` or more.

    ``baskets`` has sorted, distinct ``items`` and each basket's occurrence ``count``. Baskets are
    projected only onto prefixes known to be frequent, then pruned to the items that extend the
    prefix to another frequent itemset. Baskets that become identical are merged.
    """
    prefix, suffix = col("prefix"), col("rest")
    projected = baskets.select(
        F.slice("items", 1, 0).alias("prefix"), col("items").alias("rest"), "count"
    )
    levels = []
    for size in range(1, max_size + 1):
        candidates = projected.select("prefix", explode(suffix).alias("item"), "count")
        support_counts = candidates.groupBy("prefix", "item").agg(
            F.sum("count").alias("count")
        )
        frequent = checkpoint_df(support_counts.filter(col("count") >= min_count))
        itemset = concat(prefix, array("item"))
        levels.append(frequent.select(itemset.alias("items"), "count"))
        if size == max_size or frequent.isEmpty():
            break
        extended = _prune_infrequent_items(projected, frequent).select(
            "*",
            posexplode(F.slice(suffix, 1, F.size(suffix) - 1)).alias("index", "item"),
        )
        next_suffix = F.slice(suffix, col("index") + 2, F.size(suffix))
        projected = extended.select(
            itemset.alias("prefix"), next_suffix.alias("rest"), "count"
        )
    return functools.reduce(DataFrame.unionByName, levels)


def _prune_infrequent_items(projected: DataFrame, frequent: DataFrame) -> DataFrame:
    """Filter each basket's ``rest`` to the frequent extensions of its prefix."""
    # A prefix has at most (items in all baskets) / min_count extensions, so the lists are bounded.
    extensions = frequent.groupBy("prefix").agg(
        collect_list("item").alias("extensions"), F.max("count").alias("baskets")
    )
    pruned = join_lookup(projected, extensions, ["prefix"], weight="baskets").select(
        "prefix", array_intersect("rest", "extensions").alias("rest"), "count"
    )
    extendable = pruned.filter(F.size("rest") >= 2)
    return checkpoint_df(
        extendable.groupBy("prefix", "rest").agg(F.sum("count").alias("count"))
    )
