"""Strictly parse JSON text stored in a column, preserving the original formatting of numbers.

On its own, ``from_json`` ignores trailing content, turns ``1.50`` into ``1.5``, and reads an
object into a string field as if it had been a string. To avoid this, one regular expression first
rewrites each scalar as a tagged string, and ``from_json`` then parses the text one level at a time
into *nodes*. A node is a string column that holds one JSON value:

    null       SQL null
    "tuna"     =tuna
    1.50       1.50=
    true       true=
    [...]      its text, with nested scalars still tagged; likewise {...}

Spark's JSON library also has fixed limits on nesting depth and field name length. Text that it
rejects is therefore retried once, with deeply nested containers encoded as strings (which is what
a node is anyway) and with each long field name moved into a value.
"""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    btrim,
    coalesce,
    concat,
    expr,
    from_json,
    get,
    lit,
    map_entries,
    regexp_extract_all,
    regexp_replace,
    size,
    struct,
    substr,
    substring_index,
    to_json,
    transform,
    when,
)
from pyspark.sql.types import StringType, StructField, StructType

from tabloom.functions.arrays import bind, map_entry, map_from_entries_keep_last

STANDARD_JSON = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "maxStringLen": str(2**31 - 1),
    "maxNestingDepth": str(2**31 - 1),
}

_MAX_NESTING_DEPTH = 200
_LONG_NAME_THRESHOLD = 1000
# A member with a long name is split into two members with these sentinel names. The sentinels are
# long themselves, so they cannot collide with any remaining name.
NAME_MARK = "n" * _LONG_NAME_THRESHOLD
VALUE_MARK = "v" * _LONG_NAME_THRESHOLD

_STRING_CONTENT = r'[^"\\]*+(?:\\.[^"\\]*+)*+'
_UNQUOTED_SCALAR = r"-?(?:0|[1-9]\d*+)(?:\.\d++)?+(?:[eE][+-]?\d++)?+|true|false"
_SCALAR_PREFIX = rf'(?:[^"\dtf-]++|"{_STRING_CONTENT}"\s*+:)*+'
_NEXT_SCALAR = (
    rf'\G({_SCALAR_PREFIX})(?:"({_STRING_CONTENT})"|({_UNQUOTED_SCALAR})(?!\s*+:))'
)
_NEXT_LONG_NAME = (
    rf'\G((?:[^"]++|"(?:[^"\\]|\\.){{0,{_LONG_NAME_THRESHOLD - 1}}}+"|"{_STRING_CONTENT}"(?!\s*+:))*+)'
    rf'("{_STRING_CONTENT}")'
)
_BRACKET_OR_CONTENT = rf'[\[\]{{}}]|(?:[^"\[\]{{}}]++|"{_STRING_CONTENT}")++'


def parse_json_root(text: Column) -> Column:
    """Parse text into ``struct(valid, node)``; valid means exactly one standard JSON value."""

    def parse_with_sentinel(tagged: Column) -> Column:
        # No tagged value is the empty string, so reaching this sentinel proves that all text was
        # consumed.
        wrapped = concat(lit("["), tagged, lit(',""]'))
        return from_json(wrapped, "array<string>", STANDARD_JSON)

    def parse(tagged: Column) -> Column:
        return coalesce(
            parse_with_sentinel(tagged),
            parse_with_sentinel(_enforce_parser_limits(tagged)),
        )

    def build_result(values: Column) -> Column:
        valid = coalesce((size(values) == 2) & (get(values, 1) == ""), lit(False))
        return struct(valid.alias("valid"), when(valid, get(values, 0)).alias("node"))

    return bind(
        bind(regexp_replace(text, _NEXT_SCALAR, '$1"$3=$2"'), parse), build_result
    )


def _enforce_parser_limits(tagged: Column) -> Column:
    """Rewrite the text to avoid long names and deep nesting; return null if it is malformed."""

    def stringify_if_well_formed(text: Column) -> Column:
        # The parser validates the syntax of a skipped field at any depth.
        probe = concat(lit('{"skipped":'), text, lit(',"reached":true}'))
        is_well_formed = from_json(probe, "reached boolean", STANDARD_JSON)["reached"]
        tokens = regexp_extract_all(text, lit(_BRACKET_OR_CONTENT), 0)
        return when(is_well_formed, bind(tokens, _stringify_deep_containers))

    replacement = f'$1"{NAME_MARK}":$2,"{VALUE_MARK}"'
    return bind(
        regexp_replace(tagged, _NEXT_LONG_NAME, replacement), stringify_if_well_formed
    )


def _stringify_deep_containers(tokens: Column) -> Column:
    """Rejoin the tokens, encoding containers nested beyond ``_MAX_NESTING_DEPTH`` as strings."""

    def track_splits(state: Column, token: Column) -> Column:
        opens = token.isin("[", "{").cast("int")
        closes = token.isin("]", "}").cast("int")
        depth = state["depth"] + opens - closes
        splits = state["cuts"]
        crosses_limit = state["depth"] + depth == 2 * _MAX_NESTING_DEPTH + 1
        splits = when(
            crosses_limit, array_append(splits, state["at"] + closes)
        ).otherwise(splits)
        return struct(
            (state["at"] + 1).alias("at"), depth.alias("depth"), splits.alias("cuts")
        )

    def join_segments(state: Column) -> Column:
        def build_segment(start: Column, index: Column) -> Column:
            end = coalesce(get(state["cuts"], index + 1), state["at"])
            text = array_join(F.slice(tokens, start + 1, end - start), "")
            as_string = btrim(to_json(array(text)), lit("[]"))
            return when(index % 2 == 1, as_string).otherwise(text)

        return array_join(transform(state["cuts"], build_segment), "")

    initial_state = expr("named_struct('at', 0, 'depth', 0, 'cuts', array(0))")
    return aggregate(tokens, initial_state, track_splits, join_segments)


def is_object(node: Column) -> Column:
    """Return whether the node is an object. Never null."""
    return node.isNotNull() & node.startswith("{")


def is_array(node: Column) -> Column:
    """Return whether the node is an array. Never null."""
    return node.isNotNull() & node.startswith("[")


def is_container(node: Column) -> Column:
    """Return whether the node is an object or an array, as opposed to a scalar or null."""
    return is_object(node) | is_array(node)


def json_type(node: Column) -> Column:
    """Return the type: ``null``, ``string``, ``object``, ``array``, ``boolean`` or ``number``."""
    return (
        when(node.isNull(), "null")
        .when(node.startswith("="), "string")
        .when(node.startswith("{"), "object")
        .when(node.startswith("["), "array")
        .when(node.isin("true=", "false="), "boolean")
        .otherwise("number")
    )


def scalar_text(node: Column) -> Column:
    """Return a string's content, the source text of a number or boolean, or null for JSON null."""
    content = substr(node, lit(2))
    return when(node.startswith("="), content).otherwise(substring_index(node, "=", 1))


def json_fields(node: Column, names: Sequence[str]) -> Column:
    """Extract the named fields as a struct of nodes, or null if the node is not an object."""
    schema = StructType([StructField(name, StringType()) for name in names])
    return when(is_object(node), from_json(node, schema, STANDARD_JSON))


def json_members(node: Column) -> Column:
    """Return a map from each field name to its node, or null if the node is not an object."""

    def restore_long_names(entries: Column) -> Column:
        def restore_name(member: Column, index: Column) -> Column:
            name = when(member["key"] == VALUE_MARK, get(entries, index - 1)["value"])
            return map_entry(name.otherwise(member["key"]), member["value"])

        restored = transform(entries, restore_name)
        return F.filter(restored, lambda _, index: entries[index]["key"] != NAME_MARK)

    members = map_entries(from_json(node, "map<string,string>", STANDARD_JSON))
    return when(
        is_object(node), map_from_entries_keep_last(bind(members, restore_long_names))
    )


def json_elements(node: Column) -> Column:
    """Return an array's elements as nodes, or null if the node is not an array."""
    return when(is_array(node), from_json(node, "array<string>", STANDARD_JSON))
