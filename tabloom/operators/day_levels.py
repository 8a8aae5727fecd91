"""Least-squares fit of the two-way fixed effects model ``value = day level + unit offset``.

Given the levels, each unit's offset is its mean residual, so eliminating the offsets leaves a
linear system with one unknown per day. The conjugate gradient method solves it with one Spark pass
over the units per iteration. Only vectors with one value per day are collected to the driver.
"""

from collections.abc import Callable

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_position,
    col,
    collect_list,
    count,
    explode,
    lit,
    struct,
    unix_date,
)

from tabloom.functions.arrays import literal_array
from tabloom.workspace import checkpoint_df

TOLERANCE = 1e-12


def fit_day_levels(
    df: DataFrame, day_col: str, unit_col: str, value_col: str
) -> DataFrame:
    """Return each day's row count (``rows``), unadjusted ``mean`` and fitted ``level``.

    The offsets sum to zero over the rows of each connected component of days and units.
    """
    cells = checkpoint_df(
        df.groupBy(unit_col, day_col).agg(
            count("*").alias("n"), F.sum(value_col).alias("total")
        )
    )
    mean = F.sum("total") / F.sum("n")
    daily_stats = checkpoint_df(
        cells.groupBy(day_col).agg(F.sum("n").alias("rows"), mean.alias("mean"))
    )
    daily_rows = daily_stats.select(unix_date(day_col), "rows", "mean").collect()
    if not daily_rows:
        return daily_stats.withColumn("level", col("mean"))
    epoch_days, weights, means = map(np.array, zip(*daily_rows))
    day_array = literal_array(epoch_days.tolist(), "int")
    day_idx = (array_position(day_array, unix_date(day_col)) - 1).cast("int")

    # The list is bounded: a unit has at most one cell per calendar day, regardless of row count.
    unit_cells = collect_list(struct(day_idx.alias("slot"), "n", "total")).alias(
        "cells"
    )
    units = checkpoint_df(cells.groupBy(unit_col).agg(unit_cells).select("cells"))

    def apply_normal_matrix(levels: np.ndarray) -> np.ndarray:
        vector = literal_array(levels, "double")
        return _centred_sums(
            units, lambda cell: cell["n"] * vector[cell["slot"]], len(means)
        )

    initial_levels = literal_array(means, "double")
    residual = _centred_sums(
        units,
        lambda cell: cell["total"] - cell["n"] * initial_levels[cell["slot"]],
        len(means),
    )
    scale = cells.agg(F.max(F.abs("total") / col("n"))).first()[0]
    levels = means + _solve_conjugate_gradient(
        apply_normal_matrix, residual, weights, TOLERANCE * scale
    )
    return daily_stats.withColumn("level", literal_array(levels, "double")[day_idx])


def _centred_sums(
    units: DataFrame, get_value: Callable[[Column], Column], n_days: int
) -> np.ndarray:
    """Sum the cell values by day after centring them on each unit's per-row mean."""
    zero = lit(0.0)
    unit_total = aggregate("cells", zero, lambda acc, cell: acc + get_value(cell))
    unit_row_count = aggregate("cells", zero, lambda acc, cell: acc + cell["n"])
    with_means = units.withColumn("centre", unit_total / unit_row_count)
    cell = col("cell")
    sums = (
        with_means.select("centre", explode("cells").alias("cell"))
        .groupBy(cell["slot"])
        .agg(F.sum(get_value(cell) - cell["n"] * col("centre")))
    )
    vector = np.zeros(n_days)
    for day_idx, total in sums.collect():
        vector[day_idx] = total
    return vector


def _solve_conjugate_gradient(
    matvec: Callable[[np.ndarray], np.ndarray],
    residual: np.ndarray,
    weights: np.ndarray,
    tolerance: float,
) -> np.ndarray:
    """Solve the system by conjugate gradients, preconditioned by the daily row counts.

    This preconditioner preserves the row-weighted mean level of each connected component. Starting
    from the unadjusted means, the offsets therefore sum to zero without computing the components.
    """
    solution = np.zeros_like(residual)
    direction = residual / weights
    rho = residual @ direction
    for _ in range(10 * len(residual) + 100):
        if np.abs(residual / weights).max() <= tolerance:
            return solution
        product = matvec(direction)
        step_size = rho / (direction @ product)
        solution = solution + step_size * direction
        residual = residual - step_size * product
        rho_prev = rho
        rho = residual @ (residual / weights)
        direction = residual / weights + rho / rho_prev * direction
    raise ArithmeticError("the day levels did not converge")
