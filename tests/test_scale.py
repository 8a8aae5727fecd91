"""Test the query plan and workspace properties that let jobs scale to a large cluster."""

import datetime as dt
import re
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import expr

from tabloom import workspace
from tabloom.operators.lookup import BROADCAST_SETTING, broadcast_if_small
from tabloom.plans import cleaning, nutrition, pets, sensor_files
from tabloom.plans.readings import parse_readings
from tabloom.queries import readings
from tabloom.session import settings
from tabloom.sinks.day_table import DayPartitionedTable
from tabloom.sources.landing import read_landed
from tests.support.checks import list_part_files, get_physical_plan, recording


@pytest.mark.parametrize(
    ("table", "job", "python_steps"),
    [
        (
            "pet_files",
            lambda files_df: pets.flat_pets(pets.parse_pet_files(files_df)),
            0,
        ),
        ("sensor_csv_files", sensor_files.judge_sensor_files, 0),
        ("nutrition_files", nutrition.long_cells, 1),
        ("nutrition_files", nutrition.daily_value_shares, 1),
    ],
)
def test_files_are_parsed_once_and_without_a_shuffle(
    spark, typical, table, job, python_steps
):
    plan = get_physical_plan(job(spark.read.parquet(f"{typical.path}/{table}.parquet")))
    assert "Exchange" not in plan
    assert plan.count("EvalPython") == python_steps
    assert len(re.findall(r"\(body#\d+[,)]", plan)) == 1


def test_table_with_many_files_is_read_without_repartitioning(spark, typical, tmp_path):
    files_df = spark.read.parquet(f"{typical.path}/nutrition_files.parquet")
    repartitioned_df = files_df.union(files_df).repartition(
        spark.sparkContext.defaultParallelism
    )
    repartitioned_df.write.parquet(
        str(tmp_path / "nutrition_files.parquet"), compression="none"
    )
    assert "Exchange" not in get_physical_plan(
        read_landed(spark, str(tmp_path), "nutrition_files")
    )


def test_daily_means_read_two_columns_and_parse_them_once(spark, typical):
    plan = get_physical_plan(readings.daily_mean_temperature(spark, typical.path))
    assert "ReadSchema: struct<noted_date:string,temp:string>" in plan
    assert plan.count("regexp_replace") == 1


@pytest.mark.parametrize(
    "query",
    [
        readings.sensor_outages,
        readings.room_daily_extremes,
        readings.latest_reading_versions,
    ],
)
def test_readings_are_partially_aggregated_before_first_shuffle(spark, typical, query):
    pre_shuffle_plan = get_physical_plan(query(spark, typical.path)).rpartition(
        "Exchange"
    )[2]
    assert "partial_" in pre_shuffle_plan


def test_cleaning_funnel_scans_input_once(spark, tmp_path):
    derived_exprs = ["CAST(id AS STRING) AS id", "CAST(id % 40 AS STRING) AS temp"]
    literal_exprs = [
        "'R' AS room_id",
        "'1-1-2024 9:00' AS noted_date",
        "'in' AS out_in",
    ]
    raw_df = spark.range(9000).selectExpr(*derived_exprs, *literal_exprs)
    raw_df = workspace.write_parquet(raw_df, str(tmp_path / "raw"))
    with recording(spark, tmp_path) as metrics:
        (room,) = cleaning.build_cleaning_funnel(parse_readings(raw_df)).collect()
    assert (room.total, room.below, room.above, room.kept) == (9000, 450, 450, 8100)
    assert 9000 <= metrics.rows_read < 9500


def test_run_releases_only_its_own_checkpoints(spark, tmp_path):
    shared_dir = Path(workspace.get_shared_folder(spark).removeprefix("file:"))
    existing_checkpoints = set(shared_dir.glob("*/rdd-*"))
    checkpointed_df = workspace.checkpoint_df(spark.range(3))
    (new_checkpoint,) = set(shared_dir.glob("*/rdd-*")) - existing_checkpoints
    workspace.release(checkpointed_df)
    assert not new_checkpoint.exists() and all(map(Path.exists, existing_checkpoints))
    with pytest.raises(KeyError):
        workspace.release(workspace.write_parquet(spark.range(3), str(tmp_path)))
    with pytest.raises(FileExistsError):
        workspace.stage_durably(spark.range(3), str(tmp_path))


def test_skew_join_is_used_when_keys_exceed_broadcast_threshold(spark):
    skewed_df = spark.range(0, 60_000, numPartitions=8).selectExpr(
        "IF(id % 50 = 0, id, 1) AS key", "id"
    )
    keys_df = workspace.checkpoint_df(spark.range(100).toDF("key"))
    low_thresholds = {
        BROADCAST_SETTING: "100",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "32k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "32k",
    }
    with settings(spark, low_thresholds):
        unmatched_df = skewed_df.join(broadcast_if_small(keys_df), "key", "left_anti")
        assert len(unmatched_df.collect()) == 60_000 // 50 - 2
    assert "SortMergeJoin(skew=true)" in get_physical_plan(unmatched_df)


def test_large_day_partition_is_written_by_multiple_tasks(spark, tmp_path):
    day_col = expr("date_add(DATE '2024-01-01', IF(id % 100 = 0, 1, 0))")
    skewed_df = spark.range(0, 100_000, numPartitions=8).withColumn("day", day_col)
    table = DayPartitionedTable(
        spark, "one_large_day", "id bigint, day date", "day", str(tmp_path / "table")
    )
    table.ensure_table()
    with settings(spark, {"spark.sql.adaptive.advisoryPartitionSizeInBytes": "64k"}):
        table.rewrite(skewed_df)
    assert len(list_part_files(tmp_path / "table/day=2024-01-01")) > 1
    assert table.read().count() == 100_000


def test_intermediate_results_are_staged_in_session_shared_folder(spark):
    (file,) = workspace.stage_df(spark.range(1, numPartitions=1)).inputFiles()
    assert workspace.get_shared_folder(spark).removeprefix("file:") in file


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_never_falls_back_to_local_folder(master):
    context = SimpleNamespace(getCheckpointDir=lambda: None)
    session = SimpleNamespace(conf={"spark.master": master}, sparkContext=context)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        workspace.get_shared_folder(session)


def test_settings_are_restored_after_error(spark):
    original_conf = dict(spark.conf.getAll)
    overrides = {"spark.sql.shuffle.partitions": "7", "spark.sql.caseSensitive": "true"}
    with pytest.raises(KeyError), settings(spark, overrides):
        raise KeyError
    assert spark.conf.getAll == original_conf
