"""Array helpers, mainly for ``(key, value)`` entries that may contain duplicate keys."""

import json
from collections.abc import Callable, Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_position,
    from_json,
    lit,
    map_from_entries,
    nullif,
    size,
    struct,
    transform,
    try_element_at,
    when,
)


def literal_array(values: Iterable, element_type: str = "string") -> Column:
    """Build a constant array, sent to the JVM as a single literal regardless of its length."""
    return from_json(lit(json.dumps(list(values))), f"array<{element_type}>")


def bind(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` only once.

    Spark does not eliminate common subexpressions inside array lambdas.
    """
    return transform(array(value), func)[0]


def map_entry(key: Column, value: Column) -> Column:
    """Build a ``(key, value)`` struct."""
    return struct(key.alias("key"), value.alias("value"))


def get_last_value(entries: Column, key: Column | str) -> Column:
    """Return the value of the last entry with this key, or null if there is none."""
    return try_element_at(F.filter(entries, lambda item: item["key"] == key), lit(-1))[
        "value"
    ]


def map_from_entries_keep_last(entries: Column) -> Column:
    """Build a map from entries, keeping the last value of a duplicate key even if it is empty."""

    def deduplicate_entries(items: Column) -> Column:
        keys = array_distinct(items["key"])
        deduped = transform(
            keys, lambda key: map_entry(key, get_last_value(items, key))
        )
        return when(size(keys) == size(items), items).otherwise(deduped)

    return map_from_entries(bind(entries, deduplicate_entries))


def first_true_position(flags: Column) -> Column:
    """Return the 1-based position of the first true flag, or null if there is none."""
    return nullif(array_position(flags, True), lit(0)).cast("int")
