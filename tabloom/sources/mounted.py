"""Executor-side listing and reading of a folder that is mounted on every node.

Spark's file readers keep every path on the driver and iterate over all of them for each job. With
many small files, this takes longer than the read itself, so this module keeps paths in a DataFrame.
"""

import functools
import itertools
import os
from collections.abc import Iterable, Iterator
from contextlib import contextmanager

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, timestamp_millis

from tabloom.session import create_literal_df
from tabloom.workspace import checkpoint_df, qualify_path, release

_ENTRY_SCHEMA = "subfolder string, file_path string, is_folder boolean"
# Hidden and temporary paths, which Spark's readers also ignore.
_HIDDEN_PATH_PATTERN = r"(\A|/)(\.[^/]*|_[^/=]*|[^/]*\._COPYING_)\z"
_FILES_PER_TASK = 4000
_BATCH_BYTES = 2 * 2**20


def mounted_path(spark: SparkSession, folder: str) -> str | None:
    """Return the folder's local path on each node, or None if it is not on a mounted filesystem."""
    scheme, _, path = qualify_path(spark, folder).partition(":")
    return path if scheme == "file" else None


@contextmanager
def listing(
    spark: SparkSession, root: str, subfolders: Iterable[str]
) -> Iterator[DataFrame]:
    """Recursively list files in ``subfolders``, yielding their ``subfolder`` and ``file_path``.

    The DataFrame is only valid inside the ``with`` block. Folders at the same depth are listed in
    parallel, and only their count is returned to the driver.
    """

    def scan_entries(batch: pa.RecordBatch) -> Iterator[dict]:
        for folder in batch.to_pylist():
            subfolder = folder["subfolder"]
            parent = folder["file_path"]
            with os.scandir(f"{root}/{subfolder}/{parent}".encode()) as entries:
                for entry in entries:
                    name, is_folder = (
                        entry.name.decode(errors="replace"),
                        entry.is_dir(),
                    )
                    if name.encode() == entry.name and (is_folder or entry.is_file()):
                        path = f"{parent}/{name}" if parent else name
                        yield {
                            "subfolder": subfolder,
                            "file_path": path,
                            "is_folder": is_folder,
                        }

    def list_folders(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        entries = itertools.chain.from_iterable(map(scan_entries, batches))
        return map(
            pa.RecordBatch.from_pylist, itertools.batched(entries, _FILES_PER_TASK)
        )

    roots_df = create_literal_df(
        spark, [(name, "", True) for name in subfolders], _ENTRY_SCHEMA
    )
    folders_df, level_dfs = roots_df, []
    try:
        while num_folders := folders_df.count():
            level_df = _repartition_by_file_count(folders_df, num_folders).mapInArrow(
                list_folders, _ENTRY_SCHEMA
            )
            level_dfs.append(
                checkpoint_df(
                    level_df.filter(~col("file_path").rlike(_HIDDEN_PATH_PATTERN))
                )
            )
            folders_df = level_dfs[-1].filter("is_folder")
        entries_df = functools.reduce(DataFrame.union, level_dfs, roots_df)
        yield entries_df.filter(~col("is_folder")).drop("is_folder")
    finally:
        release(*level_dfs)


def read_files(paths_df: DataFrame, num_files: int, folder: str) -> DataFrame:
    """Read only the files in ``paths_df``, returning ``file_path``, ``modified_at`` and ``content``.

    ``num_files`` is the row count of ``paths_df`` and only determines the number of tasks.
    """

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            records, buffered_bytes = [], 0
            for path in batch["file_path"].to_pylist():
                with open(f"{folder}/{path}".encode(), "rb", buffering=0) as file:
                    mtime_ms, content = (
                        os.fstat(file.fileno()).st_mtime_ns // 10**6,
                        file.read(),
                    )
                records.append(
                    {"file_path": path, "millis": mtime_ms, "content": content}
                )
                buffered_bytes += len(content)
                if buffered_bytes >= _BATCH_BYTES:
                    yield pa.RecordBatch.from_pylist(records)
                    records, buffered_bytes = [], 0
            if records:
                yield pa.RecordBatch.from_pylist(records)

    partitioned_df = _repartition_by_file_count(paths_df.select("file_path"), num_files)
    files_df = partitioned_df.mapInArrow(
        read_partition, "file_path string, millis bigint, content binary"
    )
    return files_df.select(
        "file_path", timestamp_millis("millis").alias("modified_at"), "content"
    )


def _repartition_by_file_count(paths_df: DataFrame, num_paths: int) -> DataFrame:
    num_cores = paths_df.sparkSession.sparkContext.defaultParallelism
    return paths_df.repartition(
        max(min(num_paths, num_cores), num_paths // _FILES_PER_TASK + 1)
    )
