"""Projections and filters that reference columns by their exact names."""

import datetime as dt
import functools
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit

from tabloom.errors import MissingColumnsError
from tabloom.functions.text import as_text, column, matches_label, quoted


def require_columns(df: DataFrame, names: Sequence[str]) -> None:
    """Raise ``MissingColumnsError`` if ``df`` lacks any of the columns (case-sensitive)."""
    missing = [name for name in names if name not in df.columns]
    if missing:
        raise MissingColumnsError(f"missing column(s) {missing}; found {df.columns}")


def select_columns(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Select the named columns in the given order."""
    require_columns(df, names)
    return df.select(*map(column, names))


def rename_columns(df: DataFrame, mapping: Mapping[str, str]) -> DataFrame:
    """Rename all columns at once (case-sensitive), ignoring names that are not in ``df``."""
    return df.toDF(*(mapping.get(name, name) for name in df.columns))


def project_with_defaults(
    df: DataFrame, fields: Sequence[str], default: str = "", keep: Sequence[str] = ()
) -> DataFrame:
    """Select ``keep`` unchanged, then ``fields`` as strings, with ``default`` if null or missing."""
    source_exprs = [quoted(name) if name in df.columns else "NULL" for name in fields]
    string_exprs = [
        f"coalesce(CAST({expr} AS STRING), `<default>`) AS {quoted(name)}"
        for expr, name in zip(source_exprs, fields)
    ]
    return df.withColumn("<default>", lit(default)).selectExpr(
        *map(quoted, keep), *string_exprs
    )


def union_aligned(*dfs: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Union DataFrames by name: ``keep`` first, then all other columns as strings in name order."""
    string_dfs = [
        project_with_defaults(
            df, [name for name in df.columns if name not in keep], keep=keep
        )
        for df in dfs
    ]
    unioned = functools.reduce(
        lambda a, b: a.unionByName(b, allowMissingColumns=True), string_dfs
    )
    return project_with_defaults(
        unioned, sorted(set(unioned.columns) - set(keep)), keep=keep
    )


def filter_label(df: DataFrame, col: str, value: str = "in") -> DataFrame:
    """Keep rows whose label matches the ASCII word ``value``, ignoring case and padding."""
    return df.filter(matches_label(as_text(column(col)), value))


def filter_since(df: DataFrame, date_col: str, cutoff: dt.date) -> DataFrame:
    """Keep rows dated on or after ``cutoff``, with no upper bound."""
    return df.filter(column(date_col) >= lit(cutoff))


def filter_not_null(df: DataFrame, *names: str) -> DataFrame:
    """Keep rows where all of the named columns are non-null."""
    return df.filter(" AND ".join(f"{quoted(name)} IS NOT NULL" for name in names))


def has_rows(df: DataFrame) -> bool:
    """Check whether ``df`` is non-empty, stopping at the first row."""
    return not df.isEmpty()


def with_columns_no_pushdown(df: DataFrame, **columns: Column) -> DataFrame:
    """Add expensive columns while preventing predicate pushdown from re-evaluating them.

    After a plain projection, the optimizer pushes a filter down by inlining the whole expression
    once per reference. It cannot do so through a generator, so a single-row one acts as a barrier.
    Filters on the other columns are still pushed down to the scan.
    """
    other_cols = [quoted(name) for name in df.columns if name not in columns]
    computed_cols = ", ".join(map(quoted, columns))
    return df.withColumns(columns).selectExpr(
        *other_cols, f"inline(array(struct({computed_cols})))"
    )
