"""Tests for load windows, rejected input and failure recovery for each target type.

All rows are synthetic, and some are deliberately malformed.
"""

import datetime as dt
import shutil
import uuid
from pathlib import Path
from urllib.parse import urlparse

import pytest
from tabloom.plans import redelivery
from tabloom.session import create_literal_df
from tabloom.sinks.jdbc_table import Database
from tabloom.sinks.journal import Journal
from tabloom.sources.landing import DELIVERY_SCHEMA, READING_CELLS_SCHEMA, SCHEMAS
from tests.support.checks import rows_of, unreadable

AS_OF = dt.date(2024, 1, 30)
THIRD = dt.date(2024, 1, 3)
INITIAL_DAYS_BY_ID = {"a": 26, "b": 27, "c": 29, "n": None}


def cells(reading_id, day, temp="29.5"):
    return reading_id, "Room", day and f"2024-01-{day:02}", temp, "in"


def create_feed_df(spark, days_by_id):
    """Create a feed DataFrame with one reading per id, dated on the given day of January."""
    return create_literal_df(
        spark, [cells(*item) for item in days_by_id.items()], READING_CELLS_SCHEMA
    )


def make_unique_table_name():
    return f"readings_{uuid.uuid4().hex}"


@pytest.fixture(scope="module")
def database(spark, tmp_path_factory):
    return Database.embedded(spark, str(tmp_path_factory.mktemp("derby") / "database"))


def create_batches_df(spark, rows):
    readings = [(run, *cells(*fields)) for run, *fields in rows]
    return create_literal_df(spark, readings, SCHEMAS["run_batches"])


def test_stale_delivery_does_not_overwrite_newer_empty_delivery(spark, tmp_path):
    pets = redelivery.PET_FILES

    def merge_deliveries(*files):
        rows = [
            (file_id, path, dt.datetime(2024, 1, file_id), body)
            for file_id, path, body in files
        ]
        pets.merge(
            create_literal_df(spark, rows, DELIVERY_SCHEMA), journal, rejected_path
        )

    table = pets.table(spark, make_unique_table_name())
    rejected_path = str(tmp_path / "refused")
    journal = Journal(table, str(tmp_path / "journal"))
    single_pet_json = '{"pets": [{"name": "Rex"}]}'
    merge_deliveries((2, "emptied", "{}"), (3, "kept", single_pet_json))
    (unaffected_partition_file,) = (
        Path(urlparse(file).path) for file in table.read_days([THIRD]).inputFiles()
    )
    with unreadable(unaffected_partition_file):
        merge_deliveries((5, "other", "{}"))
        merge_deliveries(
            (1, "emptied", single_pet_json),
            (3, "kept", single_pet_json),
            (4, "kept", '{"pets": ['),
        )
    assert rows_of(pets.read(table)) == [("kept", 3, "", "", "Rex", "", "")]
    assert rows_of(spark.read.parquet(rejected_path).select("file_id", "status")) == [
        (4, "malformed")
    ]
