"""Incrementally ingest raw files from a drop folder into a landing table as text.

The folder has a subfolder per source: ``sensors`` (CSV), ``pets`` (JSON) and ``nutrition`` (XML),
with files at any depth. A redelivered file overwrites its previous version there, so the landing
table is the only delivery history. A row is appended for every file that is new or whose content
has changed since it was last landed, whether or not it passes validation.
"""

import functools
import logging
from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    isnull,
    length,
    lit,
    max_by,
    sha2,
    timestamp_micros,
    unix_micros,
    when,
)

from tabloom.functions.encodings import decode_utf8, decode_xml
from tabloom.operators.deliveries import ACCEPTED, parse_xml_deliveries
from tabloom.operators.lookup import broadcast_if_small
from tabloom.operators.projection import with_columns_no_pushdown, has_rows
from tabloom.plans.pets import parse_pet_files
from tabloom.plans.sensor_files import judge_sensor_files
from tabloom.session import settings
from tabloom.sinks.parts import BatchPartitionedTable
from tabloom.sources.files import read_folder
from tabloom.sources.mounted import listing, mounted_path, read_files
from tabloom.workspace import checkpoint_df, exists, release

log = logging.getLogger(__name__)

EMPTY, UNDECODABLE = "empty", "undecodable"
LANDED_SCHEMA = (
    "source string, file_path string, run_no int, size_bytes bigint, body string, accepted boolean,"
    " status string, detail string, sha256 string, modified_at timestamp"
)

_FILE_KEY = ["source", "file_path"]
# Spark's default of 4 MiB would create one task, and one output file, per 32 small input files.
_OPEN_COST_BYTES = 64 * 2**10


class SourceFormat(NamedTuple):
    """The functions that decode one source's files to text and validate that text."""

    decode: Callable[[Column], Column]
    judge: Callable[[DataFrame], DataFrame]


SOURCES = {
    "sensors": SourceFormat(decode_utf8, judge_sensor_files),
    "pets": SourceFormat(decode_utf8, parse_pet_files),
    "nutrition": SourceFormat(
        decode_xml, lambda files: parse_xml_deliveries(files, {"root": "."}, ())
    ),
}


def landing_table(spark: SparkSession, path: str) -> BatchPartitionedTable:
    """Return the landing table at ``path``, partitioned by run."""
    return BatchPartitionedTable(spark, path, LANDED_SCHEMA)


def land_folder(folder: str, table: BatchPartitionedTable) -> DataFrame:
    """Append the folder's new and changed files to the table, and return their rows as stored.

    Files are compared by content hash, since copy tools may preserve or reset modification times.
    Rejected files are landed too, with their ``status`` and ``detail``, and are counted in a
    warning; ``body`` is null if decoding fails. Files whose names start with ``.`` or ``_`` are
    skipped as incomplete uploads. Runs that land at least one file are numbered from 1. Each run
    commits atomically, so an interrupted run is safe to retry.

    A mounted folder is listed by the executors. Any other store is only accessible through Spark's
    own reader, which holds the full file listing on the driver.
    """
    spark = table.spark
    if not exists(spark, folder):
        raise FileNotFoundError(folder)
    sources = [name for name in SOURCES if exists(spark, f"{folder}/{name}")]
    if root := mounted_path(spark, folder):
        return _land_from_mount(root, sources, table)
    return _land_from_remote_store(folder, sources, table)


def _land_from_mount(
    root: str, sources: list[str], table: BatchPartitionedTable
) -> DataFrame:
    existing = table.read()
    with listing(table.spark, root, sources) as file_listing:
        files_by_source = _read_source_files(
            root, file_listing.withColumnRenamed("subfolder", "source")
        )
        if not files_by_source or not has_rows(existing):
            return _append_pending_files(files_by_source, table)
        changed = checkpoint_df(
            _detect_changed_files(_union_sources(files_by_source), existing)
        )
    landed = _append_pending_files(_read_source_files(root, changed), table)
    release(changed)
    return landed


def _read_source_files(root: str, file_listing: DataFrame) -> dict[str, DataFrame]:
    """Read the listed files into one DataFrame per source, omitting sources with no files."""
    counts = sorted(file_listing.groupBy("source").count().collect())
    return {
        source: _with_fingerprint(
            read_files(
                file_listing.filter(col("source") == source), count, f"{root}/{source}"
            ),
            source,
        )
        for source, count in counts
    }


def _land_from_remote_store(
    folder: str, sources: list[str], table: BatchPartitionedTable
) -> DataFrame:
    spark, existing = table.spark, table.read()
    with settings(spark, _small_file_settings(spark)):
        files_by_source = {
            name: _with_fingerprint(read_folder(spark, f"{folder}/{name}"), name)
            for name in sources
        }
        if not files_by_source or not has_rows(existing):
            return _append_pending_files(_drop_empty_sources(files_by_source), table)
        changed = checkpoint_df(
            _detect_changed_files(_union_sources(files_by_source), existing)
        )
        landed = _append_pending_files(
            _drop_empty_sources(_filter_to_changed_files(files_by_source, changed)),
            table,
        )
        release(changed)
        return landed


def _drop_empty_sources(files_by_source: dict[str, DataFrame]) -> dict[str, DataFrame]:
    return {name: files for name, files in files_by_source.items() if has_rows(files)}


def _small_file_settings(spark: SparkSession) -> dict[str, str]:
    parallelism = str(spark.sparkContext.defaultParallelism)
    return {
        "spark.sql.files.openCostInBytes": str(_OPEN_COST_BYTES),
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": parallelism,
    }


def _with_fingerprint(files: DataFrame, source: str) -> DataFrame:
    size = length("content").cast("bigint")
    digest = sha2("content", 256)
    return files.withColumns(
        {"source": lit(source), "size_bytes": size, "sha256": digest}
    )


def _union_sources(files_by_source: dict[str, DataFrame]) -> DataFrame:
    return functools.reduce(DataFrame.unionByName, files_by_source.values())


def _detect_changed_files(files: DataFrame, existing: DataFrame) -> DataFrame:
    """Find files that are new or changed since last landed. Only keys and digests are shuffled."""
    latest = existing.groupBy(_FILE_KEY).agg(max_by("sha256", "run_no").alias("sha256"))
    changed = files.join(latest.hint("merge"), [*_FILE_KEY, "sha256"], "left_anti")
    return changed.select(*_FILE_KEY, "modified_at")


def _filter_to_changed_files(
    files_by_source: dict[str, DataFrame], changed: DataFrame
) -> dict[str, DataFrame]:
    """Filter each source to its changed files. Files older than all of those are not reread."""
    min_mtimes = changed.groupBy("source").agg(unix_micros(F.min("modified_at")))
    changed_keys = broadcast_if_small(changed.select(_FILE_KEY))
    return {
        name: files_by_source[name]
        .filter(col("modified_at") >= timestamp_micros(lit(min_mtime_micros)))
        .join(changed_keys, _FILE_KEY, "left_semi")
        for name, min_mtime_micros in min_mtimes.collect()
    }


def _append_pending_files(
    pending: dict[str, DataFrame], table: BatchPartitionedTable
) -> DataFrame:
    if not pending:
        return table.read().limit(0)
    run_no = table.next_part()
    validated = {
        name: _validate_files(files, SOURCES[name], run_no)
        for name, files in pending.items()
    }
    landed = table.write(_union_sources(validated), run_no)
    reject_counts = landed.filter(~col("accepted")).groupBy("source", "status").count()
    for source, status, count in sorted(reject_counts.collect()):
        log.warning(
            "run %d refused %d file(s) in %s as %s", run_no, count, source, status
        )
    return landed


def _validate_files(
    files: DataFrame, source_format: SourceFormat, run_no: int
) -> DataFrame:
    validated = source_format.judge(
        with_columns_no_pushdown(files, body=source_format.decode(col("content")))
    )
    is_empty = col("size_bytes") == 0
    is_undecodable = isnull("body")
    status = (
        when(is_empty, EMPTY).when(is_undecodable, UNDECODABLE).otherwise(col("status"))
    )
    detail = (
        when(is_empty, "the file has no bytes")
        .when(is_undecodable, "the bytes are not text in the file's encoding")
        .otherwise(col("detail"))
    )
    return validated.select(
        *(*_FILE_KEY, lit(run_no).alias("run_no"), "size_bytes", "body"),
        *(
            (status == ACCEPTED).alias("accepted"),
            status.alias("status"),
            detail.alias("detail"),
        ),
        *("sha256", "modified_at"),
    )
