"""Fixed-memory approximate aggregations for data where exact results are too expensive."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    kll_merge_agg_double,
    kll_sketch_agg_double,
    kll_sketch_get_quantile_double,
    lit,
    percentile_approx,
    trunc,
)

from tabloom.operators.percentiles import HIGH, LOW, Band
from tabloom.operators.projection import filter_not_null
from tabloom.plans.cleaning import write_clean_csv
from tabloom.plans.readings import filter_indoor_temps
from tabloom.sinks.day_table import DayPartitionedTable

# Rank error of at most 0.0001.
TRIM_ACCURACY = 10_000
# Rank error of about 0.003, with 99% confidence.
QUANTILE_SKETCH_SIZE = 1024
# Standard error of 0.8%.
DISTINCT_SKETCH_BITS = 14


def write_approximate_trim(
    readings: DataFrame, path: str, lo: float = LOW, hi: float = HIGH
) -> DataFrame:
    """Write the clean CSV using approximate bounds; return one row with bounds and counts."""
    indoor_readings = filter_indoor_temps(readings)
    percentile_expr = percentile_approx("temp", [lo, hi], TRIM_ACCURACY)
    reading_count, bounds = indoor_readings.agg(count("*"), percentile_expr).first()
    band = Band(*bounds or ())
    trimmed = write_clean_csv(indoor_readings.filter(band.contains(col("temp"))), path)
    lower_bound, upper_bound = band.bounds()
    return trimmed.agg(
        lit(reading_count).cast("bigint").alias("temps"),
        lower_bound.alias("p05"),
        upper_bound.alias("p95"),
        count("*").alias("kept"),
    )


def sketch_table(
    spark: SparkSession, name: str, location: str | None = None
) -> DayPartitionedTable:
    """Define the table of mergeable indoor temperature quantile sketches, one per room and day."""
    schema = "room_id string, day date, temps bigint, sketch binary"
    return DayPartitionedTable(spark, name, schema, "day", location)


def store_daily_sketches(readings: DataFrame, table: DayPartitionedTable) -> None:
    """Build KLL sketches per room and day, overwriting only the partitions the readings cover."""
    sketch = kll_sketch_agg_double("temp", QUANTILE_SKETCH_SIZE)
    by_room_day = filter_indoor_temps(readings, "room_id", "day").groupBy(
        "room_id", "day"
    )
    table.ensure_table()
    table.rewrite(by_room_day.agg(count("*").alias("temps"), sketch.alias("sketch")))


def monthly_percentiles(sketches: DataFrame) -> DataFrame:
    """Estimate each room's monthly 5th, 50th and 95th percentiles by merging its daily sketches."""
    monthly_sketches = sketches.groupBy(
        "room_id", trunc("day", "month").alias("month")
    ).agg(
        F.sum("temps").alias("temps"),
        kll_merge_agg_double("sketch", QUANTILE_SKETCH_SIZE).alias("sketch"),
    )
    percentiles = {
        name: kll_sketch_get_quantile_double("sketch", lit(p))
        for name, p in {"p05": LOW, "p50": 0.5, "p95": HIGH}.items()
    }
    return monthly_sketches.withColumns(percentiles).drop("sketch")


def daily_distinct(readings: DataFrame) -> DataFrame:
    """Return each day's exact reading count and approximate distinct counts of ids and rooms."""
    estimates = [
        hll_sketch_estimate(hll_sketch_agg(name, DISTINCT_SKETCH_BITS)).alias(alias)
        for name, alias in [("id", "distinct_ids"), ("room_id", "distinct_rooms")]
    ]
    by_day = filter_not_null(readings, "day").groupBy("day")
    return by_day.agg(count("*").alias("readings"), *estimates)
