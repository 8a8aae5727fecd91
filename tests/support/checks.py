"""Assertion helpers for query results and output files."""

import csv
import json
import math
import uuid
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from decimal import Decimal
from pathlib import Path
from types import SimpleNamespace
from unittest import mock

import pyarrow as pa
import pytest
from pyspark.sql import DataFrame, SparkSession


def rows_of(result: DataFrame | pa.Table | Iterable) -> list[tuple]:
    if isinstance(result, DataFrame):
        result = result.toArrow()
    if isinstance(result, pa.Table):
        return list(zip(*(column.to_pylist() for column in result.columns)))
    return [tuple(row) for row in result]


def _sort_key(row: tuple) -> tuple:
    exact_values = [
        f"{value:.10f}" if isinstance(value, Decimal) else repr(value)
        for value in row
        if not isinstance(value, float)
    ]
    return exact_values, [value for value in row if isinstance(value, float)]


def _values_match(left, right, tolerance: float) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=tolerance, abs_tol=tolerance)
    return left == right


def assert_same_rows(actual, expected, tolerance: float = 1e-9) -> None:
    """Assert that the rows match in any order, including duplicate counts.

    Column names and types are also checked when comparing a DataFrame with an Arrow table.
    """
    if isinstance(actual, DataFrame) and isinstance(expected, pa.Table):
        actual = actual.toArrow()
        assert actual.column_names == expected.column_names
        assert actual.schema.types == expected.schema.types, (
            actual.schema,
            expected.schema,
        )
    actual_rows, expected_rows = (
        sorted(rows_of(result), key=_sort_key) for result in (actual, expected)
    )
    for left, right in zip(actual_rows, expected_rows):
        pairs = zip(left, right, strict=True)
        assert all(
            _values_match(*pair, tolerance) for pair in pairs
        ), f"got {left}, expected {right}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"got {len(actual_rows)} rows, expected {len(expected_rows)}"


def list_part_files(output_dir: Path) -> list[Path]:
    return sorted(Path(output_dir).glob("part-*"))


def read_csv_output(output_dir: Path) -> tuple[list[str], list[tuple]]:
    """Return the header shared by all CSV part files and their combined records."""
    headers, records = set(), []
    for path in list_part_files(output_dir):
        with path.open(newline="", encoding="utf-8") as handle:
            header, *part_records = map(tuple, csv.reader(handle))
        headers.add(header)
        records += part_records
    (header,) = headers
    return list(header), records


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@contextmanager
def recording(spark: SparkSession, log_dir: Path) -> Iterator[SimpleNamespace]:
    """Capture metrics for the block from a Spark event log.

    ``jobs``, ``rows_read`` and ``rows_written`` are set on the yielded object after the block exits.
    """
    jvm = spark._jvm
    sc = spark.sparkContext._jsc.sc()
    log_name = uuid.uuid4().hex
    conf = sc.getConf().set("spark.eventLog.compress", "false")
    conf.set("spark.eventLog.rolling.enabled", "false")
    listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
        log_name, jvm.scala.Option.empty(), jvm.java.net.URI(log_dir.as_uri()), conf
    )
    listener.start()
    sc.listenerBus().waitUntilEmpty()
    sc.addSparkListener(listener)
    try:
        yield (metrics := SimpleNamespace())
        sc.listenerBus().waitUntilEmpty()
    finally:
        sc.removeSparkListener(listener)
        listener.stop()
    events = list(map(json.loads, (log_dir / log_name).read_bytes().splitlines()))
    tasks = [event["Task Metrics"] for event in events if "Task Metrics" in event]
    metrics.jobs = sum(event["Event"] == "SparkListenerJobStart" for event in events)
    metrics.rows_read = sum(task["Input Metrics"]["Records Read"] for task in tasks)
    metrics.rows_written = sum(
        task["Output Metrics"]["Records Written"] for task in tasks
    )


@contextmanager
def unreadable(path: Path) -> Iterator[None]:
    """Temporarily overwrite a file with null bytes so that any job reading it fails."""
    content = path.read_bytes()
    path.write_bytes(bytes(len(content)))
    yield
    path.write_bytes(content)


@contextmanager
def stopping(target_class: type, method_name: str, after: bool = False):
    """Inject a failure at the first call to a method and assert that the block raises it.

    If ``after`` is true, the original method runs before the failure is raised.
    """
    original = getattr(target_class, method_name)

    def inject_failure(*args, **kwargs):
        if after:
            original(*args, **kwargs)
        raise RuntimeError("simulated stop")

    with mock.patch.object(target_class, method_name, inject_failure), pytest.raises(
        Exception, match="simulated stop"
    ):
        yield
