"""Materialise intermediate results in shared storage so that they survive executor loss."""

from pyspark.sql import DataFrame

from tabloom.session import settings
from tabloom.workspace import stage_df

_SPARK_CONF = {
    "spark.sql.parquet.compression.codec": "zstd",
    "spark.sql.execution.arrow.maxBytesPerBatch": "16m",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Free disk space: shuffle files are no longer needed once the result is in shared storage.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
}


def materialise(df: DataFrame) -> DataFrame:
    """Write ``df`` to the cluster's shared storage and read it back."""
    with settings(df.sparkSession, _SPARK_CONF):
        return stage_df(df)
