"""CSV writers that produce directories of UTF-8 part files, each with a header row.

Fields are quoted only when needed, embedded quotes are doubled, empty fields are unquoted and
whitespace is preserved.
"""

from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col

from tabloom.functions.csv_text import format_csv_record
from tabloom.functions.text import as_text, column

_CSV_OPTIONS = {
    "escape": '"',
    "emptyValue": "",
    "nullValue": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    # The writer quotes records starting with the comment character, so use one that needs quoting anyway.
    "comment": "\n",
}


def write_csv(df: DataFrame, path: str) -> DataFrame:
    """Overwrite a CSV output with LF line endings and read it back as a DataFrame."""
    df.write.mode("overwrite").options(header=True, lineSep="\n", **_CSV_OPTIONS).csv(
        path
    )
    reader = df.sparkSession.read.schema(df.schema)
    return reader.csv(path, header=True, escape='"', multiLine=True, lineSep="\n")


def write_flat_csv(df: DataFrame, path: str) -> list[str]:
    """Overwrite a CSV output with CRLF line endings and columns sorted by name; return the header."""
    header = sorted(df.columns)
    write_crlf_csv(df, path, header, array(*(as_text(column(name)) for name in header)))
    return header


def write_crlf_csv(
    df: DataFrame, path: str, header: Sequence[str], cells: Column
) -> None:
    """Overwrite a CSV output with CRLF line endings; the ``cells`` array must be in ``header`` order.

    Records are written as text because Spark's CSV writer also rewrites line breaks inside cells
    when using CRLF, and rejects column names that differ only in case.
    """
    header_line = ",".join(map(_quote_header_cell, header))

    def prepend_header(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first_batch = next(batches, None)
        # Each non-empty partition writes one file. Partition 0 writes one even when empty.
        if first_batch is not None or TaskContext.get().partitionId() == 0:
            yield pa.record_batch(
                {"record": [header_line]}, schema=getattr(first_batch, "schema", None)
            )
        if first_batch is not None:
            yield first_batch
            yield from batches

    records_df = df.select(cells.alias("cells")).select(
        format_csv_record(col("cells")).alias("record")
    )
    lines_df = records_df.mapInArrow(prepend_header, "record string")
    writer = lines_df.write.mode("overwrite").option("maxRecordsPerFile", 0)
    writer.text(path, lineSep="\r\n")


def _quote_header_cell(name: str) -> str:
    return '"' + name.replace('"', '""') + '"' if set(name) & set(',"\r\n') else name
