"""Decode binary file content to text. Content that cannot be decoded becomes null."""

import codecs
import re

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import (
    arrow_udf,
    decode,
    lit,
    lower,
    regexp_extract,
    substr,
    substring,
    try_validate_utf8,
    when,
)

_XML_DECLARATION = r"""\A<\?xml\s[^>]*?encoding\s*=\s*["']([\w.-]+)"""

# Prefixes that identify UTF-16 and UTF-32: a byte order mark or an XML declaration. Longest first.
_WIDE_ENCODINGS = {
    codecs.BOM_UTF32_BE: "utf-32",
    codecs.BOM_UTF32_LE: "utf-32",
    "<?".encode("utf-16-be"): "utf-16-be",
    "<?".encode("utf-16-le"): "utf-16-le",
    codecs.BOM_UTF16_BE: "utf-16",
    codecs.BOM_UTF16_LE: "utf-16",
}


def decode_utf8(content: Column) -> Column:
    """Decode bytes as UTF-8, preserving any byte order mark (BOM)."""
    return try_validate_utf8(content.cast("string"))


def decode_as_declared(content: Column) -> Column:
    """Decode bytes according to their BOM or XML declaration, defaulting to :func:`decode_utf8`.

    Spark supports only a few encodings, so non-UTF-8 files, and only those, are decoded in Python.
    """

    def decode_file(data: bytes) -> str | None:
        detected = next(
            (
                name
                for prefix, name in _WIDE_ENCODINGS.items()
                if data.startswith(prefix)
            ),
            None,
        )
        encoding = detected or re.match(_XML_DECLARATION.encode(), data)[1].decode()
        try:
            # The round trip rejects lone surrogates, which some codecs allow.
            return data.decode(encoding).encode().decode()
        except (LookupError, UnicodeError):
            return None

    def decode_batch(batch: pa.Array) -> pa.Array:
        return pa.array(
            [data and decode_file(data) for data in batch.to_pylist()], pa.string()
        )

    head = decode(substring(content, 1, 1024), "ISO-8859-1")
    is_non_utf8 = ~lower(regexp_extract(head, _XML_DECLARATION, 1)).isin("", "utf-8")
    for prefix in _WIDE_ENCODINGS:
        is_non_utf8 |= _starts_with(content, prefix)
    udf_decoded = arrow_udf(decode_batch, "string")(when(is_non_utf8, content))
    return when(is_non_utf8, udf_decoded).otherwise(decode_utf8(content))


def decode_xml(content: Column) -> Column:
    """Decode an XML file according to its BOM or declaration, and strip the BOM."""
    without_bom = substr(content, lit(len(codecs.BOM_UTF8) + 1))
    has_utf8_bom = _starts_with(content, codecs.BOM_UTF8)
    return when(has_utf8_bom, decode_utf8(without_bom)).otherwise(
        decode_as_declared(content)
    )


def _starts_with(content: Column, prefix: bytes) -> Column:
    return substring(content, 1, len(prefix)) == lit(prefix)
