"""Tests for Python worker memory usage in the XML jobs. All input files are synthetic."""

import datetime as dt
from inspect import isgeneratorfunction
from unittest import mock

import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, format_string, size

from tabloom.functions.xml_text import xml_nodes, xml_select
from tabloom.plans import flatten_files, nutrition
from tabloom.session import create_literal_df
from tabloom.sources.landing import DELIVERY_SCHEMA
from tests.support.checks import assert_same_rows, read_csv_output

FILES, FOODS_PER_FILE = 300, 10
RECEIVED_AT = dt.datetime(2024, 1, 1)


def make_food_name(file_id):
    return f"{file_id:04}" * 500


def food_file(file_id):
    food_xml = (
        f"<food><name>{make_food_name(file_id)}</name><carb>{file_id}</carb></food>"
    )
    return f"<nutrition>{food_xml * FOODS_PER_FILE}</nutrition>"


@pytest.fixture
def files(spark):
    rows = [(n, f"{n}.xml", RECEIVED_AT, food_file(n)) for n in range(FILES)]
    return create_literal_df(spark, rows, DELIVERY_SCHEMA)


@pytest.fixture
def most_bytes_held():
    """Yield a function that measures the job UDF's peak added Arrow memory with all files in one batch."""

    def measure_peak_bytes():
        parser = arrow_udf_spy.call_args.args[0]
        bodies = pa.array(map(food_file, range(FILES)))
        baseline_bytes = pa.total_allocated_bytes()
        output_batches = (
            parser(iter([bodies])) if isgeneratorfunction(parser) else [parser(bodies)]
        )
        return max(pa.total_allocated_bytes() - baseline_bytes for _ in output_batches)

    with mock.patch.object(F, "arrow_udf", wraps=arrow_udf) as arrow_udf_spy:
        yield measure_peak_bytes


def test_long_cells_uses_bounded_memory(files, most_bytes_held):
    cell_counts_df = (
        nutrition.long_cells(files).groupBy("file_id", "cell_value").count()
    )
    expected = [
        (n, value, FOODS_PER_FILE)
        for n in range(FILES)
        for value in (make_food_name(n), str(n))
    ]
    assert_same_rows(cell_counts_df, expected)
    assert most_bytes_held() < 2**20


def test_two_xml_udfs_can_share_a_projection(files):
    food_count = size(xml_select(col("body"), nutrition.FOOD_RECORD_PATHS)["foods"])
    node_count = size(xml_nodes(format_string("<r a='%d'/>", "file_id"))["nodes"])
    assert_same_rows(
        files.select(food_count, node_count), [(FOODS_PER_FILE, 2)] * FILES
    )


def test_load_typed_foods_uses_bounded_memory(files, most_bytes_held, tmp_path):
    foods_df = nutrition.load_typed_foods(files, str(tmp_path))
    expected = [(n, make_food_name(n), float(n), FOODS_PER_FILE) for n in range(FILES)]
    assert_same_rows(foods_df.groupBy("file_id", "name", "carb").count(), expected)
    assert most_bytes_held() < 2**20


def test_flatten_files_uses_bounded_memory(files, most_bytes_held, tmp_path):
    flatten_files.flatten_files(files.limit(0), files, str(tmp_path))
    header, records = read_csv_output(tmp_path / "nutrition_flat")
    assert header == ["carb", "name"]
    assert_same_rows(
        records, [(str(n), make_food_name(n)) for n in range(FILES)] * FOODS_PER_FILE
    )
    assert most_bytes_held() < 2**20
