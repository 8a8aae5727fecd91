"""An interrupted built-in query resumes from its run folder without repeating completed work."""

import shutil
from unittest import mock

import pytest
from pyspark.sql.streaming import StreamingQuery

from tabloom.queries import loads, loads_sql, streams, streams_sql
from tabloom.sinks.day_table import DayPartitionedTable
from tabloom.sinks.journal import Journal
from tabloom.sinks.parts import BatchPartitionedTable
from tabloom.streaming.readings import DeduplicateReadings
from tabloom.workspace import RUN_FOLDER_SETTING
from tests.support.checks import assert_same_rows, stopping
from tests.support.dataset import Dataset


@pytest.fixture(scope="module")
def small(tables_root):
    return Dataset(tables_root / "sf0.001")


@pytest.fixture(autouse=True)
def run_folder(spark, tmp_path):
    spark.conf.set(RUN_FOLDER_SETTING, str(tmp_path / "run"))
    yield
    spark.conf.unset(RUN_FOLDER_SETTING)


def spy_on(cls: type, method: str):
    return mock.patch.object(
        cls, method, autospec=True, side_effect=getattr(cls, method)
    )


def test_load_run_replay_resumes_after_last_ledger_row(spark, small):
    with stopping(BatchPartitionedTable, "write", after=True):
        loads.load_run_replay(spark, small.path)
    with spy_on(BatchPartitionedTable, "write") as write_spy:
        ledger_df = loads.load_run_replay(spark, small.path)
    assert write_spy.call_count == len(small.table("load_runs")) - 1
    assert_same_rows(ledger_df, small.sql(loads_sql.LOAD_RUN_REPLAY))


def test_append_is_not_repeated_when_resumed_in_new_session(spark, small, tmp_path):
    with stopping(Journal, "append_batches", after=True):
        loads.append_load(spark, small.path)
    # Simulate a new session: the copied table is not registered in the catalog.
    spark.conf.set(
        RUN_FOLDER_SETTING, str(shutil.copytree(tmp_path / "run", tmp_path / "copy"))
    )
    with spy_on(DayPartitionedTable, "_insert") as insert_spy:
        result_df = loads.append_load(spark, small.path)
    assert insert_spy.call_count == 0
    assert_same_rows(result_df, small.sql(loads_sql.APPEND_LOAD))


def test_stream_resumes_after_last_committed_batch(spark, small):
    with stopping(StreamingQuery, "awaitTermination", after=True):
        streams.stream_reading_dedup(spark, small.path)
    with spy_on(DeduplicateReadings, "store") as store_spy:
        result_df = streams.stream_reading_dedup(spark, small.path)
    assert [call.args[2] for call in store_spy.call_args_list] == [1, 2]
    assert_same_rows(result_df, small.sql(streams_sql.STREAM_READING_DEDUP))
