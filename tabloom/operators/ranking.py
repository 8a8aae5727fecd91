"""Top-k and bottom-k rows, overall or per group.

Spark keeps only ``k`` rows per group in each task before it shuffles, so a group may be any size.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, explode, lit, row_number, when

from tabloom.functions.text import column

LIST_LENGTH = 5

# Round means so that floating-point error from the summation order cannot affect ranks.
TIE_DECIMALS = 9


def top_k(
    df: DataFrame, col: str, tie_col: str, k: int = LIST_LENGTH, by: Sequence[str] = ()
) -> DataFrame:
    """Return the top ``k`` rows and their ``place``: nulls last, ties by lowest ``tie_col``."""
    return _first_k(df, column(col).desc_nulls_last(), tie_col, k, by)


def bottom_k(
    df: DataFrame, col: str, tie_col: str, k: int = LIST_LENGTH, by: Sequence[str] = ()
) -> DataFrame:
    """Return the bottom ``k`` rows and their ``place``: nulls last, ties by lowest ``tie_col``."""
    return _first_k(df, column(col).asc_nulls_last(), tie_col, k, by)


def extremes(
    df: DataFrame,
    col: str,
    tie_col: str,
    labels: tuple[str, str],
    k: int = LIST_LENGTH,
    by: Sequence[str] = (),
) -> DataFrame:
    """Return the top and bottom ``k`` means in one pass, tagged with ``labels`` in that order."""
    top_label, bottom_label = labels
    mean = F.round(column(col), TIE_DECIMALS)
    tagged = df.withColumn("kind", explode(array(lit(top_label), lit(bottom_label))))
    scored = tagged.withColumn(
        "_score", when(F.col("kind") == top_label, -mean).otherwise(mean)
    )
    other_cols = [name for name in df.columns if name not in by]
    ranked = bottom_k(scored, "_score", tie_col, k, [*by, "kind"])
    return ranked.select(*map(column, [*by, "kind", "place", *other_cols]))


def _first_k(
    df: DataFrame, order: Column, tie_col: str, k: int, by: Sequence[str]
) -> DataFrame:
    window = Window.partitionBy(*map(column, by)).orderBy(order, column(tie_col))
    return df.withColumn("place", row_number().over(window)).filter(F.col("place") <= k)
