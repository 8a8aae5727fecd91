"""Test loading into an existing, externally defined table. All rows and credentials are synthetic."""

import datetime as dt
import uuid

import pytest
from pyspark.sql import DataFrameWriter

from tabloom.cli import main
from tabloom.plans.takeover import resolve_target_table, load_with_snapshots
from tabloom.session import create_literal_df
from tabloom.sinks.jdbc_table import Database
from tabloom.sinks.target import ALL_DAYS, DayRange
from tabloom.sources.landing import READING_CELLS_SCHEMA
from tests.support.checks import assert_same_rows, rows_of, stopping

COLUMNS_DDL = "note {text}, out_in {text}, temp DECIMAL(30,10), noted_date DATE, room_id {text}, id {text}"
LEGACY_ROWS = """(note, id, noted_date) VALUES
    ('theirs', 'old', DATE('2024-01-01')), ('theirs', 'recent', DATE('2024-01-29')),
    ('theirs', 'undated', NULL)"""
FEED_ROWS = [
    ("OLD", "R", "2024-01-01", "1", "in"),
    ("NEW", "R", "2024-01-28", "2", "in"),
]
DAY_RANGE_BY_LOAD_MODE = {
    "incremental": DayRange(dt.date(2024, 1, 27)),
    "full": ALL_DAYS,
}
EXPECTED_ROWS_AFTER_LOAD = [
    ("incremental", "theirs", "old"),
    ("incremental", "theirs", "undated"),
    ("incremental", None, "NEW"),
    ("full", None, "OLD"),
    ("full", None, "NEW"),
]


@pytest.fixture
def name():
    return f"legacy_{uuid.uuid4().hex}"


@pytest.fixture
def catalog_table(spark, name):
    """Create an external table, so dropping it keeps the data files, as ending a session would."""
    location = f"{spark.conf.get('spark.sql.warehouse.dir')}/{name}"
    columns_ddl = COLUMNS_DDL.format(text="string")
    spark.sql(
        f"CREATE TABLE {name} ({columns_ddl}) USING parquet LOCATION '{location}'"
    )
    spark.sql(f"INSERT INTO {name} {LEGACY_ROWS}")
    return name


@pytest.fixture(scope="module")
def database(spark, tmp_path_factory):
    embedded_db = Database.embedded(
        spark, str(tmp_path_factory.mktemp("derby") / "database")
    )
    return Database(embedded_db.url, {"user": "loader", "password": "made-up"})


def load(spark, target, output_dir, rows=FEED_ROWS):
    feed_df = create_literal_df(spark, rows, READING_CELLS_SCHEMA)
    result_df = load_with_snapshots(
        feed_df, target, DAY_RANGE_BY_LOAD_MODE, str(output_dir)
    )
    assert result_df.columns == [
        "after_run",
        "note",
        "out_in",
        "temp",
        "noted_date",
        "room_id",
        "id",
    ]
    return result_df.select("after_run", "note", "id")


def test_new_session_recovers_interrupted_overwrite_and_preserves_schema(
    spark, catalog_table, tmp_path
):
    original_columns = spark.catalog.listColumns(catalog_table)
    with stopping(DataFrameWriter, "insertInto"):
        load(spark, resolve_target_table(spark, catalog_table), tmp_path)
    # Simulate a session that was killed after Spark deleted the old data files.
    data_file = spark._jvm.org.apache.hadoop.fs.Path(
        spark.table(catalog_table).inputFiles()[0]
    )
    data_file.getFileSystem(spark._jsc.hadoopConfiguration()).delete(
        data_file.getParent(), True
    )
    spark.sql(f"DROP TABLE {catalog_table}")

    assert_same_rows(
        load(spark, resolve_target_table(spark, catalog_table), tmp_path),
        EXPECTED_ROWS_AFTER_LOAD,
    )
    assert spark.catalog.listColumns(catalog_table) == original_columns
    assert_same_rows(
        load(spark, resolve_target_table(spark, catalog_table), tmp_path),
        EXPECTED_ROWS_AFTER_LOAD,
    )


def test_every_run_is_rejected_and_reported_when_feed_has_bad_row(
    spark, catalog_table, tmp_path
):
    invalid_feed = [*FEED_ROWS, ("BAD", "R", "2024-01-01", "68F", "in")]
    result_df = load(
        spark, resolve_target_table(spark, catalog_table), tmp_path, invalid_feed
    )
    unchanged_rows = [
        (mode, "theirs", key)
        for mode in DAY_RANGE_BY_LOAD_MODE
        for key in ("old", "recent", "undated")
    ]
    assert_same_rows(result_df, unchanged_rows)
    for mode in DAY_RANGE_BY_LOAD_MODE:
        assert rows_of(
            spark.read.parquet(f"{tmp_path}/{mode}/refused").select("id")
        ) == [("BAD",)]


def test_unknown_table_name_fails_without_creating_table(spark, name, tmp_path, capsys):
    (tmp_path / "in.csv").write_text("id,room_id/id,noted_date,temp,out/in\n")
    command = [
        "load",
        str(tmp_path / "in.csv"),
        "--mode",
        "full",
        "--table",
        name,
        "--existing",
    ]
    assert main(command) == 1
    assert f"there is no table {name}" in capsys.readouterr().err
    assert not spark.catalog.tableExists(name)
