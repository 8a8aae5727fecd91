"""Wide tables whose columns are discovered from the data.

All field names are preserved. CSV output has a column for each. Query planning is slow with many
thousands of columns, so Parquet has columns for the most frequent and an overflow map for the rest.
"""

import re
import zlib
from collections import Counter
from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_contains,
    col,
    explode,
    ifnull,
    lit,
    map_filter,
    transform,
)

from tabloom.functions.arrays import literal_array
from tabloom.functions.text import quoted

MAX_WIDE_COLUMNS = 500
OVERFLOW_COLUMN = "more_cells"
_MAX_IDENTIFIER_LENGTH = 60


def names_by_frequency(df: DataFrame, names: Column) -> list[str]:
    """Return the distinct elements of the array ``names`` across all rows, most frequent first."""
    counts = df.select(explode(names).alias("name")).groupBy("name").count().collect()
    return [
        name for name, _ in sorted(counts, key=lambda row: (-row["count"], row["name"]))
    ]


def discover_names(df: DataFrame, names: Column) -> list[str]:
    """Return the distinct elements of the array ``names`` across all rows, in code point order."""
    return sorted(names_by_frequency(df, names))


def get_cell_values(names: Iterable[str]) -> Column:
    """Return an array of each name's value in the ``cells`` map, or ``''`` if null or missing."""
    return transform(
        literal_array(names), lambda name: ifnull(col("cells")[name], lit(""))
    )


def map_to_columns(df: DataFrame, column_names: Mapping[str, str]) -> DataFrame:
    """Expand the ``cells`` map into string columns; ``column_names`` maps keys to column names."""
    other_cols = [quoted(name) for name in df.columns if name != "cells"]
    cell_exprs = [
        f"cells[{i}] AS {quoted(name)}" for i, name in enumerate(column_names.values())
    ]
    return df.withColumn("cells", get_cell_values(column_names)).selectExpr(
        *other_cols, *cell_exprs
    )


def map_to_columns_with_overflow(
    df: DataFrame, column_names: Mapping[str, str]
) -> DataFrame:
    """Apply :func:`map_to_columns`, keeping unmapped cells in the ``OVERFLOW_COLUMN`` map."""
    mapped_keys = literal_array(column_names)
    overflow = map_filter("cells", lambda name, _: ~array_contains(mapped_keys, name))
    return map_to_columns(df.withColumn(OVERFLOW_COLUMN, overflow), column_names)


def name_checksum(name: str) -> str:
    """Return an 8-digit hex CRC32 to disambiguate names Spark would treat as the same column."""
    return f"{zlib.crc32(name.encode()):08x}"


def make_identifiers(
    names: Sequence[str], reserved: Sequence[str] = ()
) -> dict[str, str]:
    """Sanitize names into identifiers short enough for directories, adding a checksum on collision."""
    sanitized = {
        name: re.sub(r"\W", "_", name).lstrip("_")[:_MAX_IDENTIFIER_LENGTH] or "unnamed"
        for name in names
    }
    counts = Counter(ident.casefold() for ident in [*sanitized.values(), *reserved])
    return {
        name: (
            ident if counts[ident.casefold()] == 1 else f"{ident}_{name_checksum(name)}"
        )
        for name, ident in sanitized.items()
    }
