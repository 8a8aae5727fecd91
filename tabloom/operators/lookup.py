"""Skew-aware joins to a lookup table with one row per key.

Spark can severely underestimate the size of aggregates, so broadcasts here never rely on an
estimate: the table is materialised and measured first.
"""

import functools
import operator
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, octet_length, struct, to_json

from tabloom.functions.text import column
from tabloom.operators.projection import rename_columns
from tabloom.workspace import checkpoint_df

BROADCAST_SETTING = "spark.tabloom.lookup.broadcastBytes"
DEFAULT_BROADCAST_BYTES = 32 * 2**20
_ENTRY_OVERHEAD_BYTES = 32


def _get_broadcast_threshold(df: DataFrame) -> int:
    return int(
        df.sparkSession.conf.get(BROADCAST_SETTING, str(DEFAULT_BROADCAST_BYTES))
    )


def _estimate_row_bytes() -> Column:
    return octet_length(to_json(struct("*"))) + _ENTRY_OVERHEAD_BYTES


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Hint a broadcast join if the materialised ``df`` fits the threshold, else a sort-merge join."""
    total_bytes = df.agg(F.sum(_estimate_row_bytes())).first()[0] or 0
    return (
        broadcast(df)
        if total_bytes <= _get_broadcast_threshold(df)
        else df.hint("merge")
    )


def join_lookup(
    df: DataFrame, lookup: DataFrame, on: Sequence[str], weight: str, how: str = "inner"
) -> DataFrame:
    """Join the lookup's non-key columns to ``df`` (``inner`` or ``left``). The join is null-safe.

    ``weight`` is the lookup column holding each key's row count. The whole lookup is broadcast only
    if it fits the broadcast threshold. Otherwise only hot keys are broadcast: those whose share of
    the rows exceeds their share of the threshold, so their total size stays within it. Rows with
    hot keys are then never shuffled, and the remaining shuffle has no heavily skewed key.
    """
    key_aliases = {name: f"_lookup_{name}" for name in on}
    entries = checkpoint_df(rename_columns(lookup, key_aliases))
    condition = functools.reduce(
        operator.and_,
        [column(name).eqNullSafe(column(alias)) for name, alias in key_aliases.items()],
    )

    threshold = _get_broadcast_threshold(df)
    entry_bytes = _estimate_row_bytes()
    total_bytes, total_weight = entries.agg(F.sum(entry_bytes), F.sum(weight)).first()
    if (total_bytes or 0) <= threshold:
        return df.join(broadcast(entries), condition, how).drop(*key_aliases.values())

    is_hot = col(weight) * float(threshold) > entry_bytes * float(total_weight)
    hot_lookup = broadcast(entries.filter(is_hot))
    cold_lookup = entries.filter(~is_hot).hint("merge")
    hot_rows = df.join(hot_lookup, condition)
    cold_rows = df.join(hot_lookup, condition, "left_anti").join(
        cold_lookup, condition, how
    )
    return hot_rows.unionByName(cold_rows).drop(*key_aliases.values())
