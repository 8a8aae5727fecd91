"""Read raw CSV, JSON and XML files from a file, a folder or a glob."""

import re
from collections.abc import Sequence
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    assert_true,
    col,
    concat_ws,
    get,
    lit,
    monotonically_increasing_id,
    raise_error,
    size,
    substr,
    timestamp_millis,
    when,
    xxhash64,
)
from pyspark.sql.types import StringType, StructField, StructType

from tabloom.functions.csv_text import csv_cells, split_csv_records
from tabloom.functions.encodings import decode_as_declared
from tabloom.functions.text import column, null_if_missing
from tabloom.operators.deliveries import (
    ACCEPTED,
    RecordSchema,
    parse_json_deliveries,
    parse_xml_deliveries,
)
from tabloom.operators.nested import explode_with_position
from tabloom.operators.projection import require_columns
from tabloom.session import create_literal_df
from tabloom.workspace import modified_millis, qualify_path

_MALFORMED_RECORD = "<uneven record>"


def read_deliveries(
    spark: SparkSession, path: str, seen_df: DataFrame | None = None
) -> DataFrame:
    """Read one row per file, in the landing table schema, so files can be validated individually.

    ``file_id`` is a hash of the file's path and modification time; files whose ID is in ``seen_df``
    are not opened. Files are decoded as UTF-8 unless a UTF-16 byte order mark or an XML declaration
    specifies otherwise. ``body`` is null if decoding fails, and empty for a zero-byte file.
    """
    reader = spark.read.format("binaryFile")
    files_df = reader.load(path)
    empty_files_df = _empty_files(files_df)
    if seen_df is not None:
        is_seen = _file_id() == seen_df["file_id"]
        empty_files_df = empty_files_df.join(seen_df, is_seen, "left_anti")
        # This collect is bounded by the file listing that Spark has just built.
        new_paths = (
            files_df.join(seen_df, is_seen, "left_anti").select("path").collect()
        )
        files_df = (
            reader.load([_escape_glob(name) for (name,) in new_paths])
            if new_paths
            else files_df.limit(0)
        )
    return files_df.unionByName(empty_files_df, allowMissingColumns=True).select(
        _file_id().alias("file_id"),
        col("path").alias("file_path"),
        col("modificationTime").cast("timestamp_ntz").alias("received_at"),
        decode_as_declared(col("content")).alias("body"),
    )


def read_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Recursively read the files in a folder, including zero-byte files.

    Returns ``file_path`` (relative to the folder), ``modified_at`` and ``content``. Filters on
    ``modified_at`` are pushed down to the scan, so excluded files are not opened.
    """
    root = qualify_path(spark, folder)
    files_df = spark.read.load(
        _escape_glob(root), "binaryFile", recursiveFileLookup=True
    )
    return files_df.unionByName(
        _empty_files(files_df), allowMissingColumns=True
    ).select(
        substr("path", lit(len(root) + 2)).alias("file_path"),
        col("modificationTime").alias("modified_at"),
        "content",
    )


def _escape_glob(path: str) -> str:
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


def _file_id() -> Column:
    return xxhash64("path", "modificationTime")


def _empty_files(files_df: DataFrame) -> DataFrame:
    """Return the zero-byte files, which Spark lists but produces no rows for."""
    spark = files_df.sparkSession
    listed_paths = [
        (unquote(uri).replace(":///", ":/", 1),) for uri in files_df.inputFiles()
    ]
    skipped_paths = (
        create_literal_df(spark, listed_paths, "path string")
        .join(files_df, "path", "left_anti")
        .collect()
    )
    modified_times = [(path, modified_millis(spark, path)) for (path,) in skipped_paths]
    return create_literal_df(
        spark, modified_times, "path string, millis bigint"
    ).select(
        "path",
        timestamp_millis("millis").alias("modificationTime"),
        lit(b"").alias("content"),
    )


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read lines in parallel, returning a unique ``line_id``, ``file_path`` and ``body`` for each."""
    return spark.read.text(path).select(
        monotonically_increasing_id().alias("line_id"),
        col("_metadata.file_path"),
        col("value").alias("body"),
    )


def read_csv(
    spark: SparkSession,
    path: str,
    required_cols: Sequence[str] = (),
    multiline: bool = True,
) -> DataFrame:
    """Read CSV files with a common header as string columns, with missing values as null.

    Records with too few fields are padded. Extra fields or a mismatched header fail the job. Pass
    ``multiline=False`` if no field contains a line break, so that Spark can split large files.
    """
    reader = spark.read.options(
        header=True,
        enforceSchema=False,
        escape='"',
        multiLine=multiline,
        columnPruning=False,
    )
    header_df = reader.csv(path)
    require_columns(header_df, required_cols)
    schema = StructType(
        [*header_df.schema, StructField(_MALFORMED_RECORD, StringType())]
    )
    raw_df = reader.csv(path, schema, columnNameOfCorruptRecord=_MALFORMED_RECORD)

    malformed_record = column(_MALFORMED_RECORD)
    field_count = size(csv_cells(get(split_csv_records(malformed_record), 0)))
    is_valid = malformed_record.isNull() | (field_count <= len(header_df.columns))
    error_message = concat_ws(
        " ", lit("too many cells in the record of"), column(header_df.columns[0])
    )
    valid_df = raw_df.filter(assert_true(is_valid, error_message).isNull())
    return valid_df.select(
        *(null_if_missing(column(name)).alias(name) for name in header_df.columns)
    )


def read_json_documents(
    spark: SparkSession, path: str, key: str, schema: RecordSchema
) -> DataFrame:
    """Read each file's ``file_path`` and ``records`` under ``key``; a rejected file fails the job."""
    return _require_all_accepted(
        parse_json_deliveries(read_deliveries(spark, path), key, schema)
    )


def read_xml_records(spark: SparkSession, path: str, row_tag: str) -> DataFrame:
    """Return ``file_path``, ``record_no`` and ``record`` per ``row_tag`` element below the root.

    A malformed file fails the job.
    """
    parsed_df = parse_xml_deliveries(
        read_deliveries(spark, path), {"records": f".//{row_tag}"}
    )
    return explode_with_position(
        _require_all_accepted(parsed_df), "records", "record", "record_no"
    )


def _require_all_accepted(parsed_df: DataFrame) -> DataFrame:
    error = raise_error(concat_ws(": ", "file_path", "detail"))
    records = when(col("status") == ACCEPTED, col("records")).otherwise(error)
    return parsed_df.select("file_path", records.alias("records"))
