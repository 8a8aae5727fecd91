"""Shard rows by vector bin packing, balancing bytes, tokens and rows together.

Each group, largest first, is assigned to the shard whose residual capacity has the highest dot
product with its load (Panigrahy et al., 2011). The few groups that are large relative to a shard
are assigned first. The rest are hashed into partitions of bounded size (the ``lane`` column), and
each partition is packed independently into its share of the remaining capacity.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    count,
    greatest,
    lit,
    monotonically_increasing_id,
    octet_length,
    pmod,
    regexp_count,
    sha2,
    struct,
    xxhash64,
)

from tabloom.llm.rows import row_struct, text_or_empty
from tabloom.llm.storing import materialise
from tabloom.llm.tasks import ship_package
from tabloom.operators.ordering import with_running_total
from tabloom.session import create_literal_df
from tabloom.workspace import write_parquet

GROUPS_PER_PARTITION = 50_000
_DIMENSIONS = ("bytes", "tokens", "rows")
# Prioritise balancing bytes when the dimensions conflict, e.g. for a huge group of tiny rows.
_DIMENSION_WEIGHTS = np.array([256.0, 1.0, 1.0])
# A group is large if it exceeds this fraction of a shard in any dimension.
_LARGE_SHARE = 1 / 256
_PLACEMENT_SCHEMA = "group string, shard int"


def text_load_columns() -> dict[str, Column]:
    """Return a document's ``group``, ``size`` and ``tokens`` columns for :func:`assign_shards`.

    Identical texts form a group, with null treated as empty. The size is the UTF-8 length plus one
    separator byte, and the token count is the word count plus one end-of-document token.
    """
    return {
        "group": sha2(text_or_empty(), 256),
        "size": octet_length(text_or_empty()).cast("long") + 1,
        "tokens": regexp_count(text_or_empty(), lit(r"\S+")) + 1,
    }


def assign_shards(
    df: DataFrame,
    shards: int,
    group: Column,
    size: Column,
    tokens: Column,
    lane_groups: int = GROUPS_PER_PARTITION,
) -> DataFrame:
    """Add each row's ``shard`` and its consecutive ``slot`` within that shard, both zero-based.

    Rows in a group get the same shard and adjacent slots. Groups are never split, so a group above
    the target shard size produces an oversized shard, and the other shards split the rest evenly.

    Null group keys form one group, and a null size or token count is treated as 0. Duplicate rows
    each get a slot. Ties go to the lowest shard index. Existing ``shard`` and ``slot`` columns are
    replaced, and all other columns pass through unchanged. Empty input gives empty output.
    """
    if shards < 1:
        raise ValueError(f"there must be at least one shard, not {shards}")
    rows = materialise(
        df.select(
            row_struct(df.drop("shard", "slot")),
            concat_ws(":", group.isNull().cast("int"), group.cast("string")).alias(
                "group"
            ),
            coalesce(size.cast("long"), lit(0)).alias("bytes"),
            coalesce(tokens.cast("long"), lit(0)).alias("tokens"),
            lit(1).alias("rows"),
            monotonically_increasing_id().alias("row_number"),
        )
    )
    groups = materialise(
        rows.groupBy("group").agg(*(F.sum(name).alias(name) for name in _DIMENSIONS))
    )
    assigned = rows.select("group", "row_number").join(
        _assign_groups(groups, shards, lane_groups), "group"
    )
    assigned = materialise(
        assigned.select("shard", struct("group", "row_number").alias("order"))
    )
    slots = with_running_total(assigned, "order", lit(1), by=["shard"]).select(
        "order.row_number", "shard", (col("running_total") - 1).alias("slot")
    )
    return rows.join(slots.hint("merge"), "row_number").select("row.*", "shard", "slot")


def write_shards(assigned: DataFrame, path: str) -> DataFrame:
    """Write Parquet partitioned by ``shard``, with rows sorted by ``slot``."""
    ordered = assigned.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    return write_parquet(ordered, path, "shard")


def allocate_loads(loads: np.ndarray, capacities: np.ndarray) -> np.ndarray:
    """Return a shard index for each row of ``loads``, given one row of ``capacities`` per shard."""
    residual = capacities.copy()
    weighted = loads * _DIMENSION_WEIGHTS
    assignments = np.empty(len(loads), np.int32)
    for group in np.argsort(-(weighted * loads).sum(axis=1), kind="stable"):
        assignments[group] = shard = (residual @ weighted[group]).argmax()
        residual[shard] -= loads[group]
    return assignments


def _assign_groups(groups: DataFrame, shards: int, lane_groups: int) -> DataFrame:
    """Assign a ``shard`` to each ``group``. Loads are normalised by the mean load per shard."""
    ship_package(groups.sparkSession)
    n_groups, *totals = groups.agg(count("*"), *map(F.sum, _DIMENSIONS)).first()
    target_loads = {
        name: (total or 1) / shards
        for name, total in zip(_DIMENSIONS, totals, strict=True)
    }
    groups = groups.withColumns(
        {name: col(name) / target for name, target in target_loads.items()}
    )
    is_large = greatest(*_DIMENSIONS) > _LARGE_SHARE

    # Each dimension sums to `shards`, so fewer than 3 * shards / _LARGE_SHARE groups are large.
    large_groups = groups.filter(is_large).toArrow().sort_by("group")
    large_loads = _to_load_matrix(large_groups)
    shard_loads = np.zeros((shards, len(_DIMENSIONS)))
    large_shards = allocate_loads(large_loads, np.ones_like(shard_loads))
    np.add.at(shard_loads, large_shards, large_loads)
    capacities = np.column_stack(
        [_water_fill_capacities(loads) for loads in shard_loads.T]
    )
    # Clamp capacities to ratios that the small groups can meet without unbalancing shard bytes.
    capacities = capacities.clip(capacities[:, :1] / 2, capacities[:, :1] * 2)
    capacity_shares = capacities / capacities.sum(axis=0)

    def pack_partition(partition: pa.Table) -> pa.Table:
        partition = partition.sort_by("group")
        loads = _to_load_matrix(partition)
        return pa.table(
            {
                "group": partition["group"],
                "shard": allocate_loads(loads, capacity_shares * loads.sum(axis=0)),
            }
        )

    partition_id = pmod(xxhash64("group"), lit(n_groups // lane_groups + 1))
    partitions = (
        groups.filter(~is_large).withColumn("lane", partition_id).groupBy("lane")
    )
    large_assignments = zip(
        large_groups["group"].to_pylist(), large_shards.tolist(), strict=True
    )
    large_assignments = create_literal_df(
        groups.sparkSession, large_assignments, _PLACEMENT_SCHEMA
    )
    return large_assignments.union(
        partitions.applyInArrow(pack_partition, _PLACEMENT_SCHEMA)
    ).hint("merge")


def _to_load_matrix(groups: pa.Table) -> np.ndarray:
    return np.column_stack([groups[name].to_numpy() for name in _DIMENSIONS])


def _water_fill_capacities(shard_loads: np.ndarray) -> np.ndarray:
    """Return each shard's fraction of the remaining load in one dimension.

    Uses water-filling, which raises the least-loaded shards to a common level.
    """
    remaining = max(len(shard_loads) - shard_loads.sum(), 1e-9)
    level = (
        (np.sort(shard_loads).cumsum() + remaining) / np.arange(1, len(shard_loads) + 1)
    ).min()
    return np.maximum(level - shard_loads, 0) / remaining
