"""Validate delivered files and parse the accepted ones.

A delivery is a row whose ``body`` holds one whole file. Every parser here operates on a single row,
so validation needs no shuffle and one invalid file never fails the others. Each adds ``status`` and
``detail``, an error message that is null for an accepted file.
"""

import functools
import operator
from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_distinct,
    array_except,
    array_join,
    coalesce,
    col,
    concat,
    exists,
    format_string,
    get,
    isnull,
    lit,
    size,
    struct,
    transform,
    try_element_at,
    when,
)

from tabloom.functions import json_text
from tabloom.functions.arrays import bind, first_true_position
from tabloom.functions.csv_text import csv_cells, split_csv_records, is_csv_record
from tabloom.functions.reuse import built_once
from tabloom.functions.xml_text import xml_select
from tabloom.operators.projection import with_columns_no_pushdown
from tabloom.workspace import stage_df, write_parquet

Columns = dict[str, Column]

ACCEPTED = "accepted"
MALFORMED = "malformed"
WRONG_SHAPE = "wrong_shape"
UNREADABLE = "unreadable"

REJECTION_SCHEMA = (
    "file_id bigint, file_path string, received_at timestamp_ntz, status string, detail string,"
    " body string"
)


def filter_accepted(deliveries: DataFrame) -> DataFrame:
    """Return the deliveries that passed validation."""
    return deliveries.filter(col("status") == ACCEPTED)


def refused(deliveries: DataFrame) -> DataFrame:
    """Return rejected deliveries with their error and body, so they can be fixed and resent."""
    columns = ["file_id", "file_path", "received_at", "status", "detail", "body"]
    return deliveries.filter(col("status") != ACCEPTED).select(columns)


def drop_accepted_bodies(deliveries: DataFrame) -> DataFrame:
    """Set ``body`` to null for accepted files before they are stored or cached."""
    return deliveries.withColumn("body", when(col("status") != ACCEPTED, col("body")))


def materialise_and_report_rejects(parsed: DataFrame, rejects_path: str) -> DataFrame:
    """Materialise the parsed files once, write a rejection report, and return all deliveries."""
    staged = stage_df(drop_accepted_bodies(parsed))
    write_parquet(refused(staged), rejects_path)
    return staged


def parse_csv_deliveries(files: DataFrame, required: Sequence[str]) -> DataFrame:
    """Parse each CSV file into ``header`` and ``rows`` (arrays of cells), and validate it.

    A file is accepted if every quoted cell ends with its closing quote, the header has all
    ``required`` names and no duplicates, and no record has more cells than the header.
    """
    records, parsed_cols, result_cols, status = _csv_expressions(tuple(required))
    parsed = files.withColumn("_records", records).withColumns(parsed_cols)
    return (
        with_columns_no_pushdown(parsed, **result_cols)
        .drop("_records")
        .withColumn("status", status)
    )


@built_once
def _csv_expressions(
    required: tuple[str, ...],
) -> tuple[Column, Columns, Columns, Column]:
    records = col("_records")
    header = col("header")
    rows = col("rows")
    parsed_cols = {
        "header": csv_cells(get(records, 0)),
        "rows": transform(F.slice(records, 2, size(records)), csv_cells),
    }
    missing = array_except(lit(list(required)), header)
    too_long = transform(rows, lambda cells: size(cells) > size(header))
    detail = (
        when(header.isNull(), "there is no header")
        .when(
            ~is_csv_record(try_element_at(records, lit(-1))),
            "a quoted cell does not close",
        )
        .when(
            size(missing) > 0,
            concat(lit("the header lacks "), array_join(missing, ", ")),
        )
        .when(size(array_distinct(header)) < size(header), "the header repeats a name")
        .when(
            array_contains(too_long, True),
            format_string(
                "record %d is longer than the header", first_true_position(too_long)
            ),
        )
    )
    result_cols = {"header": header, "rows": rows, "detail": detail}
    status = when(isnull("detail"), ACCEPTED).otherwise(UNREADABLE)
    return split_csv_records(col("body")), parsed_cols, result_cols, status


def parse_xml_deliveries(
    files: DataFrame, paths: Mapping[str, str], tags: Collection[str] | None = None
) -> DataFrame:
    """Add a column of records for each of ``paths``; null if the file is not well-formed."""
    parsed = with_columns_no_pushdown(files, _xml=xml_select(col("body"), paths, tags))
    flattened = (
        parsed.select("*", "_xml.*").drop("_xml").withColumnRenamed("fault", "detail")
    )
    status = when(col("detail").isNull(), ACCEPTED).otherwise(MALFORMED)
    return flattened.withColumn("status", status)


@dataclass(frozen=True)
class RecordSchema:
    """The declared schema of a JSON record: fields that hold a scalar, or an array of scalars.

    Declared fields may be missing or null. Undeclared fields are not validated.
    """

    scalars: tuple[str, ...]
    lists: tuple[str, ...] = ()

    def read(self, node: Column) -> Column:
        """Return a struct of the declared fields as text, or null on a schema mismatch."""
        return bind(
            json_text.json_fields(node, [*self.scalars, *self.lists]), self._from_fields
        )

    def _from_fields(self, fields: Column) -> Column:
        def build_record(arrays: Column) -> Column:
            checks = [fields.isNotNull()]
            text_cols = []
            for name in self.scalars:
                checks.append(~json_text.is_container(fields[name]))
                text_cols.append(json_text.scalar_text(fields[name]).alias(name))
            for name in self.lists:
                checks.append(
                    fields[name].isNull()
                    | ~exists(arrays[name], json_text.is_container)
                )
                text_cols.append(
                    transform(arrays[name], json_text.scalar_text).alias(name)
                )
            return when(functools.reduce(operator.and_, checks), struct(*text_cols))

        array_cols = [
            json_text.json_elements(fields[name]).alias(name) for name in self.lists
        ]
        return bind(struct(*array_cols), build_record)


def parse_json_deliveries(
    files: DataFrame, key: str, shape: RecordSchema | None
) -> DataFrame:
    """Parse files that hold one JSON object with an optional array of records under ``key``.

    Adds ``nodes``, the raw records, and ``records``, those parsed with the schema ``shape``. Both
    are null for a rejected file. Without a schema, any object is a valid record.
    """
    steps, result_cols = _json_expressions(key, shape)
    for name, expr in steps.items():
        files = files.withColumn(name, expr)
    return with_columns_no_pushdown(files, **result_cols).drop("_root", "_array")


@built_once
def _json_expressions(key: str, shape: RecordSchema | None) -> tuple[Columns, Columns]:
    is_valid_json = col("_root.valid")
    root = col("_root.node")
    array = col("_array")
    nodes = col("nodes")
    records = col("records")
    read_record = (
        shape.read if shape else lambda node: when(json_text.is_object(node), node)
    )
    mismatch_flags = transform(records, isnull)
    steps = {
        "_root": json_text.parse_json_root(col("body")),
        "_array": json_text.json_fields(root, [key])[key],
        "nodes": json_text.json_elements(coalesce(array, lit("[]"))),
        "records": transform(nodes, read_record),
        "detail": when(~is_valid_json, "not exactly one standard JSON value")
        .when(~json_text.is_object(root), "the document is not an object")
        .when(array.isNotNull() & ~json_text.is_array(array), f"{key} is not an array")
        .when(
            array_contains(mismatch_flags, True),
            format_string(
                "record %d does not have the declared shape",
                first_true_position(mismatch_flags),
            ),
        ),
    }
    is_accepted = isnull("detail")
    return steps, {
        "status": when(is_accepted, ACCEPTED)
        .when(is_valid_json, WRONG_SHAPE)
        .otherwise(MALFORMED),
        "detail": col("detail"),
        "nodes": when(is_accepted, nodes),
        "records": when(is_accepted, records),
    }


def parse_json_lines(lines: DataFrame, shape: RecordSchema) -> DataFrame:
    """Add ``record`` to each line; null unless its body is one record that matches the schema."""
    return with_columns_no_pushdown(lines, record=_parse_line_record(shape))


@built_once
def _parse_line_record(shape: RecordSchema) -> Column:
    return bind(json_text.parse_json_root(col("body"))["node"], shape.read)
