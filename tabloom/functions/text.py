"""String column helpers for missing-value markers, whitespace and labels."""

import re

from pyspark.sql import Column
from pyspark.sql.functions import (
    btrim,
    coalesce,
    col,
    concat,
    isnotnull,
    lit,
    lower,
    raise_error,
    when,
)

from tabloom.functions.reuse import built_once

# Missing-value markers that data loggers and spreadsheets write to CSV cells.
MISSING_MARKERS = (
    "",
    "NA",
    "N/A",
    "n/a",
    "<NA>",
    "#NA",
    "#N/A",
    "#N/A N/A",
    "NULL",
    "null",
    "None",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)

# Unicode whitespace and the four ASCII separators; the highest is the ideographic space (U+3000).
WHITE_SPACE = "".join(filter(str.isspace, map(chr, range(0x3001))))
_PADDING = r"(?U:[\s\x1c-\x1f]*+)"


def quoted(name: str) -> str:
    """Quote ``name`` as an SQL identifier; it may contain dots, slashes or backticks."""
    return "`" + name.replace("`", "``") + "`"


@built_once
def column(name: str) -> Column:
    """Return the top-level column with exactly this name."""
    return col(quoted(name))


def as_text(value: Column) -> Column:
    """Cast a value to string, preserving nulls."""
    return value.cast("string")


@built_once
def _missing_marker_literals() -> list[Column]:
    return [lit(marker) for marker in MISSING_MARKERS]


def is_present(text: Column) -> Column:
    """Return whether a value is neither null nor a missing-value marker. Never null."""
    return isnotnull(text) & ~text.isin(_missing_marker_literals())


def null_if_missing(text: Column) -> Column:
    """Replace missing-value markers with null."""
    return when(is_present(text), text)


def strip_text(text: Column) -> Column:
    """Trim leading and trailing Unicode whitespace; null becomes the empty string."""
    return btrim(coalesce(text, lit("")), lit(WHITE_SPACE))


def normalize_label(value: Column) -> Column:
    """Cast to string, trim and lowercase, so that labels match regardless of case or padding."""
    return lower(strip_text(as_text(value)))


def matches_label(text: Column, label: str) -> Column:
    """Return whether text is the ASCII word ``label``, ignoring case and padding. Never null."""
    return isnotnull(text) & text.rlike(
        rf"\A{_PADDING}(?i:{re.escape(label)}){_PADDING}\z"
    )


def require_parsed(text: Column, parsed: Column, expected: str) -> Column:
    """Return ``parsed``, failing the job if ``text`` is present but could not be parsed."""
    message = concat(lit(f"not {expected}: "), text)
    return coalesce(parsed, when(is_present(text), raise_error(message)))
