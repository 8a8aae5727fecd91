"""Synthetic test documents and pure-Python reference implementations of the operators."""

import hashlib
import random
import re
from collections import Counter

import pyarrow as pa
import xxhash
from pyspark.sql.functions import col, length, lit, when

SYLLABLES = (
    "ba",
    "de",
    "fi",
    "go",
    "hu",
    "ké",
    "lo",
    "mü",
    "na",
    "pe",
    "ri",
    "so",
    "tu",
    "va",
)
# These names collide with columns that the operators use internally.
CONFLICTING_COLUMN_NAMES = (
    "rank",
    "tie",
    "row",
    "kept",
    "score",
    "to",
    "group",
    "spans",
    "host",
    "a.b",
)


def generate_text(seed: int, num_words: int) -> str:
    """Generate sentences of synthetic words with a skewed frequency distribution."""
    rng = random.Random(seed)
    lengths = rng.choices((1, 2, 3, 4), k=num_words)
    separators = rng.choices((" ", ", ", ". ", ".\n"), (30, 3, 3, 1), k=num_words)
    words = (
        "".join(rng.choices(SYLLABLES, k=n)) + sep
        for n, sep in zip(lengths, separators)
    )
    return "".join(words).strip().capitalize()


def make_edge_case_documents() -> list[tuple]:
    """Return edge-case ``(doc_id, text)`` rows.

    Covers null and duplicate IDs; null, blank and long texts; exact and near-duplicate texts; and
    duplicate rows.
    """
    passage = generate_text(100, 60)
    base = generate_text(101, 900)
    return [
        *((n, generate_text(n, 20 + 7 * n)) for n in range(10, 22)),
        (1, None),
        (2, ""),
        (3, " \t\r\n\x0b\x0c"),
        (4, "one"),
        (5, "ONE\ttwo"),
        (6, "one  two"),
        (
            7,
            "no-break\u00a0space \u3000 and <|endoftext|>  it's 東京 \x00\x00 e\u0301 \x1c",
        ),
        (-8, "one two"),
        (None, "one two"),
        (None, None),
        (None, generate_text(50, 40)),
        (30, base),
        (31, base),
        (32, base.replace(" ", "\n ")),
        (33, base + " indeed"),
        (40, f"{generate_text(40, 30)} {passage}"),
        (41, f"{passage} {generate_text(41, 30)} {passage}"),
        (42, generate_text(42, 80)),
        (42, generate_text(42, 80)),
        (43, generate_text(43, 50)),
        (43, generate_text(44, 50)),
        (50, generate_text(102, 12_000)),
        (51, "a" * 3000),
        (52, "ab " * 700),
        (2**62, "ü" * 151),
    ]


def create_documents_df(spark, rows, num_partitions: int = 3):
    """Create a documents DataFrame from ``(doc_id, text)`` rows.

    ``lang`` and ``source`` are constant or null, and extra columns test for name collisions.
    """
    ids, texts = zip(*rows) if rows else ((), ())
    table = pa.table(
        {"doc_id": pa.array(ids, pa.int64()), "text": pa.array(texts, pa.string())}
    )
    metadata_columns = {
        "lang": when(col("doc_id") % 5 != 0, "en"),
        "source": when(col("doc_id") % 7 != 0, "web"),
        "n_chars": length("text").cast("long"),
    }
    docs_df = (
        spark.createDataFrame(table)
        .repartition(num_partitions)
        .withColumns(metadata_columns)
    )
    return docs_df.select(
        "*", *(lit("x").alias(name) for name in CONFLICTING_COLUMN_NAMES)
    )


def collect_row_counts(df, *columns) -> Counter:
    """Collect ``df``, or only the given columns, as a multiset of row tuples."""
    return Counter(map(tuple, (df.select(*columns) if columns else df).collect()))


def id_order(doc_id) -> float:
    """Return a sort key that orders IDs ascending with nulls last."""
    return float("inf") if doc_id is None else doc_id


def sha256(data: str | bytes) -> str:
    return hashlib.sha256(data.encode() if isinstance(data, str) else data).hexdigest()


def split_words(text: str | None) -> list[bytes]:
    return re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())


def simhash(text: str | None, shingle_size: int = 3) -> int:
    words = split_words(text)
    shingles = [
        words[i : i + shingle_size]
        for i in range(max(len(words) - shingle_size + 1, bool(words)))
    ]
    hashes = [xxhash.xxh64_intdigest(b" ".join(shingle), 42) for shingle in shingles]
    return sum(
        1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes)
    )


def find_connected_components(num_nodes: int, has_edge) -> list[set[int]]:
    """Return the connected component of each node, indexed by node."""
    components = [{node} for node in range(num_nodes)]
    for i in range(num_nodes):
        for j in range(i):
            if components[i] is not components[j] and has_edge(i, j):
                merged = components[i] | components[j]
                for node in merged:
                    components[node] = merged
    return components


def remove_duplicate_spans(rows, window_size: int) -> Counter:
    """Remove duplicate byte spans by checking each sliding window against those already seen.

    Returns a multiset of ``(doc_id, removed spans, remaining bytes)``, one per input row.
    """
    seen, results = set(), {}
    for doc_id, text in sorted(set(rows), key=lambda row: id_order(row[0])):
        data = (text or "").encode()
        duplicate_mask = bytearray(len(data))
        for i in range(len(data) - window_size + 1):
            if data[i : i + window_size] in seen:
                duplicate_mask[i : i + window_size] = b"\1" * window_size
            seen.add(data[i : i + window_size])
        spans = tuple(match.span() for match in re.finditer(b"\1+", duplicate_mask))
        results[doc_id, text] = spans, bytes(
            b for b, is_duplicate in zip(data, duplicate_mask) if not is_duplicate
        )
    return Counter((row[0], *results[row]) for row in rows)
