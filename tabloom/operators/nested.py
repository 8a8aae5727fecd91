"""Explode arrays of records into rows without a shuffle."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, lit, posexplode, posexplode_outer

from tabloom.functions.text import as_text, column
from tabloom.operators.projection import project_with_defaults


def explode_with_position(
    df: DataFrame, array_col: str, out_col: str, pos_col: str
) -> DataFrame:
    """Return one row per element, with its 1-based index in ``pos_col``. Other columns repeat."""
    other_cols = [column(name) for name in df.columns if name != array_col]
    exploded = df.select(
        *other_cols, posexplode(column(array_col)).alias(pos_col, out_col)
    )
    return exploded.withColumn(pos_col, column(pos_col) + 1)


def unnest_records(
    df: DataFrame, array_col: str, pos_col: str = "record_no"
) -> DataFrame:
    """Explode an array of structs into rows with a column per field. A null array yields no rows."""
    records = explode_with_position(df, array_col, "_record", pos_col)
    return records.select("*", "_record.*").drop("_record")


def explode_keep_empty(
    df: DataFrame, array_col: str, out_col: str, pos_col: str = "element_no"
) -> DataFrame:
    """Explode elements as text. A null or empty array yields one row with position 0 and ``''``."""
    other_cols = [column(name) for name in df.columns if name != array_col]
    exploded = df.select(
        *other_cols, posexplode_outer(column(array_col)).alias(pos_col, out_col)
    )
    return exploded.withColumns(
        {
            pos_col: coalesce(column(pos_col) + 1, lit(0)),
            out_col: coalesce(as_text(column(out_col)), lit("")),
        }
    )


def flatten_json(
    docs: DataFrame,
    records_col: str,
    fields: Sequence[str],
    array_col: str,
    out_col: str,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Flatten each record in ``records_col`` to one text row per element of its ``array_col``.

    Each row has the document's ``keep`` columns, ``record_no``, the record's ``fields``,
    ``element_no`` and the element as ``out_col``. A record without elements still yields a row.
    """
    records = unnest_records(
        docs.select(*map(column, [*keep, records_col])), records_col
    )
    filled = project_with_defaults(
        records, fields, keep=[*keep, "record_no", array_col]
    )
    return explode_keep_empty(filled, array_col, out_col)
