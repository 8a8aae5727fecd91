"""Flatten XML records into named text cells.

A record is an array of child elements, as returned by :func:`tabloom.functions.xml_text.xml_select`.
Each child produces zero or more cells, in document order.
"""

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    flatten,
    lit,
    transform,
    when,
)

from tabloom.functions.arrays import map_entry, map_from_entries_keep_last
from tabloom.functions.reuse import built_once
from tabloom.operators.projection import with_columns_no_pushdown


@dataclass(frozen=True, eq=False)
class CellRules:
    """Per-tag overrides for the default structure-based flattening.

    ``attributes`` maps a tag to the attributes that are read instead of its content. ``groups``
    lists container tags, which produce no cell when empty.
    """

    attributes: Mapping[str, Sequence[str]] = field(default_factory=dict)
    groups: Sequence[str] = ()


def attributes_to_columns(child: Column, tag: str, names: Sequence[str]) -> Column:
    """Return a ``<tag>_<attribute>`` entry per name. Values are unstripped, or empty if missing."""
    values = {name: coalesce(child["attributes"][name], lit("")) for name in names}
    return array(
        *(map_entry(lit(f"{tag}_{name}"), value) for name, value in values.items())
    )


def flatten_one_level(child: Column) -> Column:
    """Return a ``<tag>_<subtag>`` entry per subelement of the child. Deeper levels are dropped."""

    def build_entry(element: Column) -> Column:
        return map_entry(
            concat(child["tag"], lit("_"), element["tag"]), element["text"]
        )

    return coalesce(transform(child["children"], build_entry), array())


def leaf_text(child: Column) -> Column:
    """Return an entry mapping ``<tag>`` to the child's stripped text."""
    return map_entry(child["tag"], child["text"])


def cell_entries(record: Column, rules: CellRules) -> Column:
    """Return the record's ``(key, value)`` entries in document order, including duplicate keys."""

    def flatten_child(child: Column) -> Column:
        is_group = child["children"].isNotNull() | child["tag"].isin(list(rules.groups))
        entries = when(is_group, flatten_one_level(child)).otherwise(
            array(leaf_text(child))
        )
        for tag, names in rules.attributes.items():
            attribute_entries = attributes_to_columns(child, tag, names)
            entries = when(child["tag"] == tag, attribute_entries).otherwise(entries)
        return entries

    return flatten(transform(record, flatten_child))


def source_tags(cell_names: Iterable[str]) -> set[str]:
    """Return the tags that can produce any of these cells, so a reader can skip all others."""
    split_names = [name.split("_") for name in cell_names]
    return {
        "_".join(parts[: i + 1]) for parts in split_names for i in range(len(parts))
    }


def flatten_xml(
    records: DataFrame, rules: CellRules, record_col: str = "record"
) -> DataFrame:
    """Replace ``record_col`` with ``cells``, a map from each cell name to its last value."""
    return with_columns_no_pushdown(records, cells=_cells(record_col, rules)).drop(
        record_col
    )


@built_once
def _cells(record_col: str, rules: CellRules) -> Column:
    return map_from_entries_keep_last(cell_entries(col(record_col), rules))
