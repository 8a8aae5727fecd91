"""Parse and format CSV text stored in a column.

``from_csv`` takes a single record with a known column count and tolerates malformed quoting, so it
can neither map each input file's columns by its own header nor detect a truncated file. These
expressions do both inside the JVM. All regex quantifiers are possessive, so matching takes linear
time and constant stack space.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    array_remove,
    concat,
    length,
    lit,
    regexp_extract_all,
    replace,
    size,
    split,
    transform,
    when,
)

_QUOTED_CELL = r'"(?:[^"]++|"")*+"'
_UNQUOTED_CELL = r'(?!")(?:[^,\r\n]++|\r(?!\n))*+'
_CELL = f"(?:{_QUOTED_CELL}|{_UNQUOTED_CELL})"
_RECORD = f"{_CELL}(?:,{_CELL})*+"
_LINE_WITHOUT_QUOTES = r'[^"\r\n]*+'


def split_csv_records(text: Column) -> Column:
    """Split CSV text into records, dropping the byte order mark and empty lines.

    If a quoted cell does not end with its closing quote, everything from that record on becomes
    the last element, which :func:`is_csv_record` then rejects.
    """
    pattern = rf"(?s)\G(?:\A\ufeff)?+({_LINE_WITHOUT_QUOTES}|{_RECORD}|.++)(?:\r?\n|\z)"
    return array_remove(regexp_extract_all(text, lit(pattern), 1), "")


def is_csv_record(text: Column) -> Column:
    """Return whether the text is exactly one CSV record with well-formed quoting."""
    return text.rlike(rf"\A{_RECORD}\z")


def csv_cells(record: Column) -> Column:
    """Split one record into cells, unquoted but otherwise unchanged."""
    raw_cells = regexp_extract_all(concat(record, lit(",")), lit(rf"\G({_CELL}),"), 1)
    unquoted = transform(raw_cells, _unquote)
    return when(record.contains('"'), unquoted).otherwise(split(record, ","))


def format_csv_record(cells: Column) -> Column:
    """Format a string array as one minimally quoted record; null and empty cells are left blank."""
    record = array_join(transform(cells, _quote_if_needed), ",", "")
    # A single empty cell must be quoted, or readers would skip the record as an empty line.
    is_single_empty_cell = (size(cells) == 1) & (array_join(cells, "") == "")
    return when(is_single_empty_cell, '""').otherwise(record)


def _quote_if_needed(cell: Column) -> Column:
    quote = lit('"')
    quoted = concat(quote, replace(cell, quote, lit('""')), quote)
    return when(cell.rlike(r'[,"\r\n]'), quoted).otherwise(cell)


def _unquote(cell: Column) -> Column:
    content = replace(cell.substr(lit(2), length(cell) - 2), lit('""'), lit('"'))
    return when(cell.startswith('"'), content).otherwise(cell)
