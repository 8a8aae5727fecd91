"""Select the latest version of each row, and compare tables that have no key.

Both use aggregations rather than windows or joins, so duplicates are combined before the shuffle.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, struct

from tabloom.functions.text import column


def get_latest_per_key(df: DataFrame, key: str, order_cols: Sequence[str]) -> DataFrame:
    """Return each key's maximum ``order_cols`` tuple (nulls lowest) and count of ``versions``."""
    latest = F.max(struct(*map(column, order_cols))).alias("winner")
    grouped = df.groupBy(column(key)).agg(latest, count("*").alias("versions"))
    return grouped.select(column(key), "winner.*", "versions")


def compare_row_counts(left: DataFrame, right: DataFrame) -> DataFrame:
    """Count each distinct row per side as ``left_copies`` and ``right_copies`` (null-safe)."""
    unioned = left.withColumn("_left", lit(True)).unionByName(
        right.withColumn("_left", lit(False))
    )
    return unioned.groupBy(*map(column, left.columns)).agg(
        count_if("_left").alias("left_copies"),
        count_if(~col("_left")).alias("right_copies"),
    )
