"""Streaming source for files delivered to an inbox folder.

Spark's built-in file source reads each path once and skips zero-byte files. This source first
writes new files to a landing table, so empty files are reported and corrected ones are reingested.
"""

from pyspark.sql import DataFrame, SparkSession

from tabloom.operators.projection import has_rows
from tabloom.sources.files import read_deliveries
from tabloom.sources.landing import DELIVERY_SCHEMA
from tabloom.sources.replay import get_batch_bytes
from tabloom.workspace import list_child_names, make_folder, move, write_parquet


def land_deliveries(spark: SparkSession, inbox_path: str, folder: str) -> DataFrame:
    """Append new and modified files to the landing table in ``folder`` and return it as a stream."""
    landing_path = f"{folder}/landed"
    staging_path = f"{folder}/arriving"
    make_folder(spark, landing_path)
    seen_df = spark.read.schema(DELIVERY_SCHEMA).parquet(
        landing_path, recursiveFileLookup=True
    )
    if has_rows(
        write_parquet(
            read_deliveries(spark, inbox_path, seen_df.select("file_id")), staging_path
        )
    ):
        move(
            spark,
            staging_path,
            f"{landing_path}/{len(list_child_names(spark, landing_path)):08d}",
        )
    reader = spark.readStream.schema(DELIVERY_SCHEMA)
    rate_limited_reader = reader.option("maxBytesPerTrigger", get_batch_bytes(spark))
    return rate_limited_reader.parquet(landing_path, recursiveFileLookup=True)
