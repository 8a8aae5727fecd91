"""Split JSON records with an unknown schema into parent and child rows.

A nested object is flattened into its parent's row; an array becomes a child table with one row per
element. SQL can unnest only a fixed number of levels, so an Arrow UDF traverses each record once,
to any depth. No shuffle is required.
"""

import json
import re
import sys
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, inline_outer
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from tabloom.functions.json_text import NAME_MARK

# Pickle these helpers by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

ELEMENT_CELL = "value"
_ROWS_TYPE = (
    "array<struct<table_path:string, position:array<int>, cells:map<string,string>>>"
)
_TOKEN = re.compile(r'[][{}]|null|"[^"\\]*+(?:\\.[^"\\]*+)*+"')


def split_records(
    documents: DataFrame, key: str, nodes_col: str, root_table: str
) -> DataFrame:
    """Return one row per record in the array ``nodes_col`` and per element of each nested array.

    The columns are ``key``, ``table_path`` (such as ``pets.shots``), ``position`` and ``cells``.
    ``position`` holds one 1-based index per enclosing array, so a child's position starts with its
    parent's. ``cells`` maps dotted field paths to text; a scalar element is stored under ``value``.
    An empty object becomes a null cell, and an empty array a row of its table with a null position.
    """
    rows_type = DataType.fromDDL(_ROWS_TYPE)
    arrow_type = to_arrow_type(rows_type)

    def split_batch(batch: pa.Array) -> pa.Array:
        rows_per_doc = (
            list(_iter_table_rows(records.as_py() or [], root_table))
            for records in batch
        )
        chunks = [pa.array([rows], arrow_type) for rows in rows_per_doc]
        return pa.chunked_array(chunks, arrow_type).combine_chunks()

    return documents.select(
        key, inline_outer(arrow_udf(split_batch, rows_type)(nodes_col))
    )


def _iter_table_rows(nodes: list[str], root_table: str) -> Iterator[tuple]:
    stack = [
        (
            root_table,
            [],
            [json.loads(node, object_pairs_hook=_restore_long_names) for node in nodes],
        )
    ]
    while stack:
        table, parent_position, elements = stack.pop()
        if not elements:
            yield table, None, []
        for index, element in enumerate(elements, 1):
            position, cells = [*parent_position, index], []
            for path, value in _flatten_fields(_parse_stringified_container(element)):
                if isinstance(value, list):
                    stack.append((f"{table}.{path}", position, value))
                else:
                    cells.append((path, _scalar_text(value) if value else None))
            yield table, position, cells


def _flatten_fields(element: object) -> Iterator[tuple[str, object]]:
    """Yield ``(path, value)`` for each leaf field. Dots in names are escaped to avoid collisions."""
    stack = [("", element if isinstance(element, dict) else {ELEMENT_CELL: element})]
    while stack:
        prefix, members = stack.pop()
        for name, member in members.items():
            path = prefix + name.replace("\\", "\\\\").replace(".", "\\.")
            value = _parse_stringified_container(member)
            if value and isinstance(value, dict):
                stack.append((f"{path}.", value))
            else:
                yield path, value


def _restore_long_names(pairs: Iterable[tuple[str, object]]) -> dict:
    """Build a dict with long field names restored. Duplicate names keep the last value."""
    members, pairs = {}, iter(pairs)
    for name, value in pairs:
        if name == NAME_MARK:
            name, value = value, next(pairs)[1]
        members[_sanitize_surrogates(name)] = value
    return members


def _parse_stringified_container(value: object) -> object:
    """Parse a deeply nested object or array that was encoded as a string, without recursion."""
    if not (isinstance(value, str) and value[0] in "[{"):
        return value
    stack = [[]]
    for token in _TOKEN.findall(value):
        if token in "[{":
            stack.append([])
            continue
        item = stack.pop() if token in "]}" else json.loads(token)
        stack[-1].append(
            _restore_long_names(zip(item[::2], item[1::2])) if token == "}" else item
        )
    return stack[0][0]


def _scalar_text(node: str) -> str:
    return _sanitize_surrogates(node[1:]) if node[0] == "=" else node[:-1]


def _sanitize_surrogates(text: str) -> str:
    """Replace unpaired surrogates, which JSON allows but UTF-8 cannot encode."""
    return text if text.isascii() else text.encode(errors="replace").decode()
