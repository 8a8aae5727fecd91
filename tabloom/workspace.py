"""Shared storage for intermediate results, and file system helpers for jobs.

All operations use the cluster's file system, so the data survives executor loss. A run deletes
only its own intermediate results; use a retention policy to expire the rest.
"""

import logging
import tempfile
import uuid
import weakref
from contextlib import closing

from pyspark.sql import DataFrame, SparkSession

from tabloom.session import is_local

log = logging.getLogger(__name__)

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"
RUN_FOLDER_SETTING = "spark.tabloom.run.folder"

# Override cluster defaults so an overwrite replaces the whole output and writes a _SUCCESS marker.
_WRITE_OPTIONS = {
    "partitionOverwriteMode": "static",
    "mapreduce.fileoutputcommitter.marksuccessfuljobs": "true",
}

_managed_folders = weakref.WeakKeyDictionary()


def get_shared_folder(spark: SparkSession) -> str:
    """Return the folder shared by all executors. It must be configured except in local mode."""
    sc = spark.sparkContext
    folder = spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if not folder:
        if not is_local(spark):
            raise RuntimeError(
                f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
            )
        folder = tempfile.mkdtemp(prefix="tabloom-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(folder)
    return folder.rstrip("/")


def run_folder(spark: SparkSession, job_name: str) -> str:
    """Return a run's output path: under the configured run folder if set, otherwise a unique one.

    A job that is rerun with the same run folder resumes where it stopped.
    """
    base_folder = spark.conf.get(RUN_FOLDER_SETTING, None)
    folder = (
        qualify_path(spark, f"{base_folder}/{job_name}")
        if base_folder
        else _unique_folder_path(spark, job_name)
    )
    log.info("%s writes to %s", job_name, folder)
    return folder


def _unique_folder_path(spark: SparkSession, prefix: str) -> str:
    return f"{get_shared_folder(spark)}/tabloom/{prefix}-{uuid.uuid4().hex}"


def checkpoint_df(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to truncate its lineage. Best for aggregates that are read in full.

    The checkpoint is deleted by :func:`release` or on application exit.
    """
    get_shared_folder(df.sparkSession)
    checkpointed_df = df.checkpoint()
    _managed_folders[checkpointed_df] = (
        checkpointed_df._jdf.logicalPlan().rdd().getCheckpointFile().get()
    )
    fs, hadoop_path = _get_fs_and_path(
        df.sparkSession, _managed_folders[checkpointed_df]
    )
    fs.deleteOnExit(hadoop_path)
    return checkpointed_df


def write_parquet(df: DataFrame, path: str, *partition_by: str) -> DataFrame:
    """Overwrite ``path`` with ``df`` as Parquet and return a DataFrame that reads it back."""
    df.write.mode("overwrite").options(**_WRITE_OPTIONS).partitionBy(
        *partition_by
    ).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def stage_df(df: DataFrame, *partition_by: str) -> DataFrame:
    """Materialize ``df`` like :func:`checkpoint_df`, but as Parquet so later reads can be pruned.

    The data is written to a new, uniquely named folder, which is deleted by :func:`release` or on
    application exit.
    """
    folder = create_scratch_folder(df.sparkSession)
    staged_df = write_parquet(df, folder, *partition_by)
    _managed_folders[staged_df] = folder
    return staged_df


def stage_durably(df: DataFrame, folder: str, *partition_by: str) -> DataFrame:
    """Stage ``df`` like :func:`stage_df`, but keep the data on exit so a later run can recover it.

    The folder must not already exist. Only :func:`release` deletes it.
    """
    if exists(df.sparkSession, folder):
        raise FileExistsError(folder)
    staged_df = write_parquet(df, folder, *partition_by)
    _managed_folders[staged_df] = folder
    return staged_df


def release(*dfs: DataFrame) -> None:
    """Delete the files backing DataFrames that this run checkpointed or staged.

    Call this only when the DataFrames will not be read again.
    """
    for df in dfs:
        fs, hadoop_path = _get_fs_and_path(df.sparkSession, _managed_folders.pop(df))
        fs.delete(hadoop_path, True)
        fs.cancelDeleteOnExit(hadoop_path)


def create_scratch_folder(spark: SparkSession) -> str:
    """Create an empty subfolder of the shared folder, to be deleted on application exit."""
    folder = _unique_folder_path(spark, "staged")
    fs, hadoop_path = _get_fs_and_path(spark, folder)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)
    return folder


def _get_fs_and_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return (
        hadoop_path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()),
        hadoop_path,
    )


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified URI of ``path``, as Spark's readers and writers resolve it."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at ``path``."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def make_folder(spark: SparkSession, path: str) -> None:
    """Create the folder if it does not exist."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    fs.mkdirs(hadoop_path)


def move(spark: SparkSession, source: str, destination: str) -> None:
    """Move a file or folder to ``destination``, which must not already exist."""
    fs, src_path = _get_fs_and_path(spark, source)
    _, dst_path = _get_fs_and_path(spark, destination)
    if fs.exists(dst_path) or not fs.rename(src_path, dst_path):
        raise OSError(f"could not move {source} to {destination}")


def move_contents(spark: SparkSession, source: str, destination: str) -> None:
    """Recursively move data files to ``destination``, keeping relative paths and never overwriting."""
    fs, dst_root = _get_fs_and_path(spark, destination)
    path_cls = spark._jvm.org.apache.hadoop.fs.Path
    pending_folders = [(_get_fs_and_path(spark, source)[1], dst_root)]
    while pending_folders:
        src_folder, dst_folder = pending_folders.pop()
        for status in fs.listStatus(src_folder):
            src_path = status.getPath()
            name = src_path.getName()
            if name.startswith(("_", ".")):
                continue
            dst_path = path_cls(dst_folder, name)
            dst_exists = fs.exists(dst_path)
            if dst_exists and status.isDirectory():
                pending_folders.append((src_path, dst_path))
            elif dst_exists or not fs.rename(src_path, dst_path):
                raise OSError(f"could not move {src_path} to {dst_path}")


def same_file_system(spark: SparkSession, path_a: str, path_b: str) -> bool:
    """Return whether both paths are on the same file system, so files can move without a copy job."""
    return (
        _get_fs_and_path(spark, path_a)[0]
        .getUri()
        .equals(_get_fs_and_path(spark, path_b)[0].getUri())
    )


def modified_millis(spark: SparkSession, path: str) -> int:
    """Return a file's modification time in milliseconds since the Unix epoch."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.getFileStatus(hadoop_path).getModificationTime()


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty marker file and any missing parent folders."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    fs.createNewFile(hadoop_path)


def write_file(spark: SparkSession, path: str, content: bytes) -> None:
    """Write ``content`` to a new file at ``path``, which must not already exist."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    with closing(fs.create(hadoop_path, False)) as file:
        file.write(content)


def list_child_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the names of the direct children of ``folder``, or an empty list if it is missing."""
    fs, hadoop_path = _get_fs_and_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return [status.getPath().getName() for status in fs.listStatus(hadoop_path)]


def get_file_count_and_size(spark: SparkSession, path: str) -> tuple[int, int]:
    """Return the recursive file count and total bytes of ``path``, including marker files."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    summary = fs.getContentSummary(hadoop_path)
    return summary.getFileCount(), summary.getLength()
