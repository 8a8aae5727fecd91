"""Flatten JSON records with an unknown schema into wide parent and child tables."""

from collections import Counter
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_join, col, explode_outer, map_keys, size

from tabloom.operators.deliveries import (
    parse_json_deliveries,
    materialise_and_report_rejects,
)
from tabloom.operators.json_tables import split_records
from tabloom.operators.lookup import broadcast_if_small
from tabloom.operators.projection import select_columns
from tabloom.operators.wide import (
    OVERFLOW_COLUMN,
    MAX_WIDE_COLUMNS,
    make_identifiers,
    map_to_columns,
    map_to_columns_with_overflow,
)
from tabloom.session import create_literal_df
from tabloom.workspace import release, stage_df, write_parquet

KEY_COLUMNS = ("file_id", "row_key", "parent_key")
_CATALOG_SCHEMA = (
    "table_name string, table_path string, column_name string, field_path string"
)


@dataclass(frozen=True)
class DiscoveredTables:
    """The union of all tables under a merged schema (``stacked``) and each table's ``columns``."""

    stacked: DataFrame
    columns: dict[str, list[str]]

    def table(self, name: str) -> DataFrame:
        """Return one table with only its own columns. Partition pruning skips the other tables."""
        rows = self.stacked.filter(col("table_name") == name)
        return select_columns(rows, [*KEY_COLUMNS, *self.columns[name]])


def flatten_discovered_json(
    files: DataFrame, records_key: str, out: str
) -> DiscoveredTables:
    """Write a table for the records under ``records_key`` and one per nested array, in one job.

    The tables are the partitions ``<out>/tables/table_name=<name>``, with one string column per
    field. Beyond ``MAX_WIDE_COLUMNS``, the least frequent fields go into the ``OVERFLOW_COLUMN``
    map. Within a file, ``row_key`` is a row's position (``3`` for the third record, ``3.2`` for the
    second element of one of its arrays) and ``parent_key`` is the position of its parent row.

    ``<out>/catalog`` maps names back to JSON paths, with a null column name for a table that has no
    fields. ``<out>/refused`` lists rejected files.
    """
    validated = parse_json_deliveries(files, records_key, shape=None).drop("records")
    parsed = materialise_and_report_rejects(validated, f"{out}/refused")
    split_df = stage_df(split_records(parsed, "file_id", "nodes", records_key))
    fields_by_table, field_counts = _discover_fields(split_df, records_key)
    table_names = make_identifiers(sorted(fields_by_table))
    top_fields = sorted(field_counts, key=lambda field: (-field_counts[field], field))[
        :MAX_WIDE_COLUMNS
    ]
    wide_columns = make_identifiers(
        top_fields, reserved=[*KEY_COLUMNS, "table_name", OVERFLOW_COLUMN]
    )

    catalog, columns = [], {}
    for path, name in table_names.items():
        field_to_column = {
            field: wide_columns.get(field, OVERFLOW_COLUMN)
            for field in sorted(fields_by_table[path])
        }
        columns[name] = sorted(set(field_to_column.values()))
        catalog += [
            (name, path, field_to_column.get(field), field)
            for field in field_to_column or [None]
        ]
    write_parquet(
        create_literal_df(files.sparkSession, catalog, _CATALOG_SCHEMA),
        f"{out}/catalog",
    )

    keyed_df = _with_row_keys(split_df, table_names)
    wide_df = (
        map_to_columns(keyed_df, wide_columns)
        if len(wide_columns) == len(field_counts)
        else map_to_columns_with_overflow(keyed_df, wide_columns)
    )
    stacked = write_parquet(wide_df, f"{out}/tables", "table_name")
    release(parsed, split_df)
    column_order = ["table_name", *KEY_COLUMNS, *sorted(set().union(*columns.values()))]
    return DiscoveredTables(select_columns(stacked, column_order), columns)


def _discover_fields(
    split_df: DataFrame, root_table: str
) -> tuple[dict[str, set[str]], Counter]:
    """Return each table's field paths and each path's count. The root table is always included."""
    occurrences = split_df.select(
        "table_path", explode_outer(map_keys("cells")).alias("field")
    )
    fields_by_table = {root_table: set()}
    field_counts = Counter()
    for table, field, count in (
        occurrences.groupBy(occurrences.columns).count().collect()
    ):
        fields_by_table.setdefault(table, set())
        if field is not None:
            fields_by_table[table].add(field)
            field_counts[field] += count
    return fields_by_table, field_counts


def _with_row_keys(split_df: DataFrame, table_names: dict[str, str]) -> DataFrame:
    schema = "table_path string, table_name string"
    name_lookup = broadcast_if_small(
        create_literal_df(split_df.sparkSession, table_names.items(), schema)
    )
    position = col("position").cast("array<string>")
    rows = split_df.filter(position.isNotNull()).join(name_lookup, "table_path")
    return rows.select(
        "table_name",
        "file_id",
        array_join(position, ".").alias("row_key"),
        array_join(F.slice(position, 1, size(position) - 1), ".").alias("parent_key"),
        "cells",
    )
