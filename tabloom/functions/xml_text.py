"""Parse XML text stored in a column.

This is the only format parsed outside the JVM. ``from_xml`` needs the tags in advance, loses
sibling order and merges tags that differ in case, and the ``xpath`` functions fail the whole job
on one malformed file. The Arrow UDFs here only parse text into elements; interpreting those
elements is left to Spark expressions.
"""

import sys
from collections.abc import Callable, Collection, Iterator, Mapping
from xml.etree.ElementTree import Element, TreeBuilder
from xml.parsers.expat import ExpatError, ParserCreate

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

# Ship these helpers with each task, so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

CHILD_TYPE = (
    "struct<tag:string, text:string, attributes:map<string,string>,"
    " children:array<struct<tag:string, text:string>>>"
)
NODE_TYPE = "struct<path:string, depth:int, node_value:string>"

# Yield results to Spark after this many characters, so that a worker never holds the parsed
# elements of a whole Arrow batch in memory.
_BATCH_CHARS = 128 * 2**10


def xml_select(
    text: Column, paths: Mapping[str, str], tags: Collection[str] | None = None
) -> Column:
    """Return a struct with ``fault`` and one field of matching elements per name in ``paths``.

    Paths are relative to the root, such as ``.//food``. Each match is the array of its children
    (``CHILD_TYPE``) in document order, filtered to ``tags`` if given. The ``attributes`` and
    ``children`` fields are null when empty. If the XML is malformed, only ``fault`` is set.
    """

    def extract_children(match: Element) -> list[tuple]:
        return [
            (
                child.tag,
                _element_text(child),
                child.items() or None,
                (
                    [(nested.tag, _element_text(nested)) for nested in child]
                    if len(child)
                    else None
                ),
            )
            for child in match
            if tags is None or child.tag in tags
        ]

    def select_matches(root: Element) -> list:
        return [
            [extract_children(match) for match in root.iterfind(path)]
            for path in paths.values()
        ]

    fields = ", ".join(f"{name} array<array<{CHILD_TYPE}>>" for name in paths)
    return _read_xml(text, select_matches, fields)


def xml_nodes(text: Column) -> Column:
    """Return ``struct(fault, nodes)`` with one node (``NODE_TYPE``) per element and attribute."""
    return _read_xml(
        text, lambda root: [_collect_nodes(root)], f"nodes array<{NODE_TYPE}>"
    )


def _read_xml(text: Column, extract: Callable[[Element], list], fields: str) -> Column:
    schema = StructType.fromDDL(f"fault string, {fields}")
    arrow_type = to_arrow_type(schema)
    null_fields = (None,) * (len(schema) - 1)

    def parse_document(document: str) -> tuple:
        try:
            return None, *extract(_parse(document))
        except ExpatError as error:
            return str(error), *null_fields

    def read_xml(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for documents in batches:
            for chunk in _batch_texts(documents):
                yield pa.array(
                    [parse_document(document) for document in chunk], arrow_type
                )

    return arrow_udf(read_xml, schema)(text)


def _batch_texts(documents: pa.Array) -> Iterator[list[str]]:
    """Yield texts in order, in chunks flushed at ``_BATCH_CHARS``. Null is treated as empty."""
    chunk, num_chars = [], 0
    for document in documents:
        chunk.append(document.as_py() or "")
        num_chars += len(chunk[-1])
        if num_chars >= _BATCH_CHARS:
            yield chunk
            chunk, num_chars = [], 0
    if chunk:
        yield chunk


def _parse(document: str) -> Element:
    """Parse XML to its root element, with names as written. External entities are never fetched."""
    builder, parser = TreeBuilder(), ParserCreate()
    parser.buffer_text = True
    parser.StartElementHandler = builder.start
    parser.EndElementHandler = builder.end
    parser.CharacterDataHandler = builder.data
    parser.Parse(document, True)
    return builder.close()


def _element_text(element: Element) -> str:
    """Return the stripped character data before the element's first child."""
    return element.text.strip() if element.text else ""


def _collect_nodes(root: Element) -> list[tuple]:
    nodes, stack = [], [(root, f"/{root.tag}[1]", 1)]
    while stack:
        element, path, depth = stack.pop()
        nodes.append((path, depth, _element_text(element)))
        for name, value in element.items():
            if name.partition(":")[0] != "xmlns":
                nodes.append((f"{path}/@{name}", depth, value))
        tag_counts = {}
        for child in element:
            position = tag_counts[child.tag] = tag_counts.get(child.tag, 0) + 1
            stack.append((child, f"{path}/{child.tag}[{position}]", depth + 1))
    return nodes
