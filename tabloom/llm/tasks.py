"""Run this package's Python code in Spark tasks."""

import io
import weakref
import zipfile
from collections.abc import Callable, Iterable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tabloom.llm.arrays import lengths_to_offsets, find_runs
from tabloom.workspace import qualify_path, create_scratch_folder, write_file

BATCH_BYTES = 2 * 2**20

_shipped_contexts = weakref.WeakSet()


def ship_package(spark: SparkSession) -> None:
    """Send the library's code to the executors, so that they need not have it installed."""
    if spark.sparkContext in _shipped_contexts:
        return
    package = Path(__file__).parents[1]
    archive = io.BytesIO()
    with zipfile.ZipFile(archive, "w", strict_timestamps=False) as code:
        for module in package.rglob("*.py"):
            code.write(module, module.relative_to(package.parent))
    folder = qualify_path(spark, create_scratch_folder(spark))
    # Spark wants a name of its own for each file that it ships.
    path = f"{folder}/{folder.rpartition('/')[2]}.zip"
    write_file(spark, path, archive.getvalue())
    spark.sparkContext.addPyFile(path)
    _shipped_contexts.add(spark.sparkContext)


def map_batches(
    df: DataFrame, function: Callable[[Iterator[pa.RecordBatch]], Iterable], schema: str
) -> DataFrame:
    """``mapInArrow`` for a function that yields tables or columns by name, in any castable type."""
    ship_package(df.sparkSession)
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def typed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for columns in function(batches):
            yield from pa.table(columns).select(arrow_schema.names).cast(
                arrow_schema
            ).to_batches()
        # The worker lives on, and Arrow would keep this task's memory for itself.
        pa.default_memory_pool().release_unused()

    typed.__name__ = function.__name__
    return df.mapInArrow(typed, schema)


def map_texts(
    df: DataFrame,
    function: Callable[[pa.RecordBatch], dict],
    schema: str,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Apply ``function`` to batches of whole rows with about ``batch_bytes`` of ``text`` each."""

    def in_slices(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for batch in batches:
            sizes = pc.binary_length(batch["text"]).to_numpy()
            for start, length in slices_by_size(sizes, batch_bytes):
                yield function(batch.slice(start, length))

    in_slices.__name__ = function.__name__
    return map_batches(df, in_slices, schema)


def slices_by_size(sizes: np.ndarray, limit: int) -> Iterator[tuple[int, int]]:
    """The start and length of runs of items that exceed ``limit`` by their last item at most."""
    return zip(*find_runs(lengths_to_offsets(sizes)[:-1] // limit), strict=True)


def coalesce_tables(tables: Iterable[pa.Table], limit_bytes: int) -> Iterator[pa.Table]:
    """Consecutive tables joined up until they reach ``limit_bytes``."""
    waiting, size = [], 0
    for table in tables:
        waiting.append(table)
        size += table.nbytes
        if size >= limit_bytes:
            joined = pa.concat_tables(waiting).combine_chunks()
            waiting = []
            size = 0
            yield joined
    if waiting:
        yield pa.concat_tables(waiting).combine_chunks()


def columns_by_name(table: pa.Table | pa.RecordBatch) -> dict:
    """The columns by name."""
    return dict(zip(table.column_names, table.columns, strict=True))
