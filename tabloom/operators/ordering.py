"""Running totals over groups of any size."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, spark_partition_id

from tabloom.functions.text import column
from tabloom.operators.lookup import join_lookup
from tabloom.workspace import checkpoint_df


def with_running_total(
    df: DataFrame, order_col: str, weight: Column, by: Sequence[str] = ()
) -> DataFrame:
    """Add each group's ``running_total`` of ``weight`` in ``order_col`` order, and ``group_total``.

    ``order_col`` must be unique within a group. A window over the whole group would sort it in one
    task. Instead, the rows are range-partitioned and summed within each partition, and only the
    partition totals are accumulated across the group.
    """
    group_cols = [column(name) for name in by]
    repartitioned = df.repartitionByRange(*group_cols, column(order_col))
    # Range boundaries are sampled, so checkpoint to ensure both uses see the same partitions.
    checkpointed = checkpoint_df(
        repartitioned.withColumn("_slice", spark_partition_id())
    )

    group_window = Window.partitionBy(*group_cols)
    partition_totals = checkpointed.groupBy(*group_cols, "_slice").agg(
        F.sum(weight).alias("_own")
    )
    offsets = partition_totals.withColumns(
        {
            "_before": F.sum("_own").over(group_window.orderBy("_slice")) - col("_own"),
            "group_total": F.sum("_own").over(group_window),
        }
    )
    partition_window = Window.partitionBy(*group_cols, "_slice").orderBy(
        column(order_col)
    )
    return (
        join_lookup(checkpointed, offsets, [*by, "_slice"], weight="_own")
        .withColumn(
            "running_total", col("_before") + F.sum(weight).over(partition_window)
        )
        .drop("_slice", "_own", "_before")
    )
