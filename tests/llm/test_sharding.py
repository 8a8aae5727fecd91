"""Tests that sharding co-locates groups, assigns contiguous slots, and balances the load."""

import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tabloom.llm import sharding
from tests.llm.corpus import collect_row_counts


def compute_shard_totals(spark, loads, num_shards=4):
    df = spark.createDataFrame(loads, "name string, size long, words long")
    sharded_df = sharding.assign_shards(
        df, num_shards, *map(col, df.columns), lane_groups=1500
    )
    assert sharded_df.select("name", "shard").distinct().count() == len(
        {row[0] for row in loads}
    )
    totals_df = sharded_df.groupBy("shard").agg(
        F.sum("size"), F.sum("words"), F.count("*")
    )
    return list(zip(*totals_df.drop("shard").collect()))


def spread(totals) -> float:
    return max(totals) / min(totals) - 1


def test_preserves_rows_and_assigns_duplicate_texts_to_adjacent_slots(docs, tmp_path):
    sharded_df = sharding.assign_shards(
        docs.selectExpr("*", "7 AS slot"), 4, **sharding.text_load_columns()
    )
    assert sharded_df.columns == [*docs.columns, "shard", "slot"]
    assert collect_row_counts(sharded_df.drop("shard", "slot")) == collect_row_counts(
        docs
    )

    slots_by_shard = defaultdict(list)
    positions_by_text = defaultdict(list)
    for row in sharding.write_shards(sharded_df, str(tmp_path / "shards")).collect():
        slots_by_shard[row.shard].append(row.slot)
        positions_by_text[row.text or ""].append((row.shard, row.slot))
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )
    for positions in positions_by_text.values():
        shard, first_slot = min(positions)
        assert Counter(positions) == Counter(
            (shard, first_slot + n) for n in range(len(positions))
        )


@pytest.mark.parametrize("count", [400, 6000])
def test_balances_bytes_tokens_and_rows(spark, count):
    rng = random.Random(count)
    sizes = [int(rng.lognormvariate(6, 1)) + 1 for _ in range(count)]
    loads = [
        (str(n), size, size // rng.choice([2, 9]) + 1) for n, size in enumerate(sizes)
    ]
    byte_skew, token_skew, row_skew = map(spread, compute_shard_totals(spark, loads))
    assert byte_skew < 0.01 and token_skew < 0.1 and row_skew < 0.1


def test_balances_bytes_with_skewed_group_key(spark):
    rng = random.Random(0)
    loads = [(str(n), rng.randint(1, 900), rng.randint(1, 200)) for n in range(4000)]
    byte_totals, _, _ = compute_shard_totals(spark, [*loads, *[(None, 1, None)] * 2000])
    assert spread(byte_totals) < 0.02
