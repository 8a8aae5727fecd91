"""Replay a stored table as a stream, for backfills and testing streaming jobs on historical data."""

from collections.abc import Iterator

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import percentile_approx, size
from pyspark.sql.types import ArrayType

from tabloom.functions.arrays import literal_array
from tabloom.functions.text import column
from tabloom.workspace import exists, make_folder, move, write_parquet

NUM_SLICES = 3
BATCH_BYTES_SETTING = "spark.tabloom.stream.batchBytes"
_BATCH_BYTES_PER_CORE = 128 * 2**20


def get_batch_bytes(spark: SparkSession) -> int:
    """Return the target on-disk bytes per micro-batch. Excess input is left for later batches."""
    default = _BATCH_BYTES_PER_CORE * spark.sparkContext.defaultParallelism
    return int(spark.conf.get(BATCH_BYTES_SETTING, str(default)))


def get_slice_count(spark: SparkSession, table_bytes: int) -> int:
    """Return the number of replay slices for a table of the given on-disk size."""
    return max(NUM_SLICES, -(-table_bytes // get_batch_bytes(spark)))


def replay_in_slices(
    df: DataFrame, order_col: str, folder: str, num_slices: int = NUM_SLICES
) -> Iterator[DataFrame]:
    """Publish ``df`` to an inbox one slice at a time, yielding the inbox's stream after each.

    Rows are range-partitioned by ``order_col``, which must not be null, in one parallel pass. Each
    slice is published whole, so a job that catches up at every yield never sees rows out of order
    across micro-batches. Calling this again with the same folder resumes the replay.
    """
    spark = df.sparkSession
    staging_path = f"{folder}/waiting"
    inbox_path = f"{folder}/inbox"
    if not exists(spark, f"{staging_path}/_SUCCESS"):
        sliced_df = df.withColumn("slice", _slice_number(df, order_col, num_slices))
        write_parquet(sliced_df, staging_path, "slice")
    make_folder(spark, inbox_path)
    stream_df = spark.readStream.schema(df.schema).parquet(
        inbox_path, recursiveFileLookup=True
    )
    pending_slices = [
        i for i in range(num_slices) if exists(spark, f"{staging_path}/slice={i}")
    ]
    for slice_id in pending_slices:
        move(
            spark, f"{staging_path}/slice={slice_id}", f"{inbox_path}/slice-{slice_id}"
        )
        yield stream_df
    if not pending_slices:
        yield stream_df


def _slice_number(df: DataFrame, order_col: str, num_slices: int) -> Column:
    """Assign slice IDs by splitting ``order_col`` into ranges with roughly equal row counts."""
    sort_key = column(order_col)
    data_type = df.schema[order_col].dataType
    quantiles = percentile_approx(
        sort_key, [(n + 1) / num_slices for n in range(num_slices)], 30 * num_slices
    )
    # Collect the bounds as strings to avoid time zone conversion of timestamp_ntz values.
    bounds = (df.agg(quantiles.cast("array<string>")).first()[0] or [])[:-1]
    return size(
        F.filter(
            literal_array(bounds).cast(ArrayType(data_type)),
            lambda bound: sort_key > bound,
        )
    )
