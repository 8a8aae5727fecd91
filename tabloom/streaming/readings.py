"""Streaming jobs over raw readings.

These jobs do not use watermarks. Readings can arrive weeks late, and device clocks that run days
ahead would advance a watermark and cause late data to be dropped. State is bounded in other ways.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    datediff,
    hour,
    lit,
    make_dt_interval,
    when,
)

from tabloom.functions.times import LOOKBACK_DAYS
from tabloom.operators.lookup import broadcast_if_small
from tabloom.operators.percentiles import HIGH, LOW, Band, percentile_band
from tabloom.operators.projection import filter_not_null
from tabloom.operators.ranking import LIST_LENGTH
from tabloom.plans.cleaning import select_clean_columns
from tabloom.plans.daily import daily_mean, rank_days
from tabloom.plans.readings import (
    VALID_STATUS,
    bad_rows,
    parse_valid_readings,
    filter_valid_rows,
    filter_indoor_temps,
    parse_readings,
)
from tabloom.session import cached, create_literal_df
from tabloom.sinks.day_store import DayStore
from tabloom.sinks.day_table import DayPartitionedTable, distinct_days
from tabloom.sources.landing import SCHEMAS
from tabloom.streaming.job import StreamJob
from tabloom.workspace import exists, write_parquet

_SUBTOTAL_KEY = ["batch", "day", "hour", "room_id"]


class DailyExtremes(StreamJob):
    """Maintain rankings of the hottest and coldest days. State is one running mean per calendar day.

    Each micro-batch writes a new version of both rankings, so readers never see a partial update.
    """

    output_mode = "complete"
    # State is tiny at any scale, and each state partition writes files in every micro-batch.
    query_settings = {"spark.sql.shuffle.partitions": "4"}

    def __init__(self, spark: SparkSession, folder: str, k: int = LIST_LENGTH):
        super().__init__(spark, folder)
        self.k = k
        schema = "kind string, place int, day date, temps bigint, mean_temp double"
        self.lists = self._output("lists", schema)

    def transform(self, stream_df: DataFrame) -> DataFrame:
        return daily_mean(parse_valid_readings(stream_df)).drop("readings")

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        self.lists.write(rank_days(batch_df, self.k), batch_id)

    def result(self) -> DataFrame:
        return self.lists.read_latest()


class CleanReadings(StreamJob):
    """Clean incoming readings using a percentile band that is calibrated once and persisted."""

    _BAND_SCHEMA = "low double, high double"

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        schema = (
            "id string, room_id string, noted_date date, temp double, out_in string"
        )
        self.clean = self._output("clean", schema)
        self.quarantine = self._output(
            "quarantine", f"{SCHEMAS['sensor_readings']}, status string"
        )
        self.band = None
        if exists(spark, f"{folder}/band/_SUCCESS"):
            self.band = Band(*spark.read.parquet(f"{folder}/band").first())

    def calibrate(
        self, history_df: DataFrame, lower: float = LOW, upper: float = HIGH
    ) -> None:
        """Compute and persist the percentile band from raw readings, unless already calibrated."""
        if self.band is None:
            band = percentile_band(
                filter_indoor_temps(parse_valid_readings(history_df)),
                "temp",
                lower,
                upper,
            )
            band_df = create_literal_df(
                self.spark, [(band.low, band.high)], self._BAND_SCHEMA
            )
            write_parquet(band_df, f"{self.folder}/band")
            self.band = band

    def prepare(self) -> None:
        if self.band is None:
            raise RuntimeError("calibrate the band before starting the stream")

    def transform(self, stream_df: DataFrame) -> DataFrame:
        is_invalid = col("status") != VALID_STATUS
        is_indoor_inlier = col("indoor") & self.band.contains(col("temp"))
        filtered_df = (
            parse_readings(stream_df)
            .filter(is_invalid | is_indoor_inlier)
            .drop("label", "indoor", "outdoor")
        )
        return filtered_df.withColumn("raw", when(is_invalid, col("raw")))

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df) as parsed_df:
            self.quarantine.write(bad_rows(parsed_df), batch_id)
            self.clean.write(
                select_clean_columns(filter_valid_rows(parsed_df)), batch_id
            )

    def result(self) -> DataFrame:
        return self.clean.read()


class DeduplicateReadings(StreamJob):
    """Deduplicate readings, regardless of how late a duplicate arrives.

    Rows are checked against the output table, which avoids an unbounded state store. Duplicates
    share a timestamp, so each micro-batch reads only the affected day partitions and shuffles only
    existing rows with matching timestamps. Writes are idempotent: a replayed batch adds no rows.
    """

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        schema = "id string, room_id string, noted_at timestamp_ntz, temp double, label string, day date"
        self.readings = DayStore(spark, f"{folder}/readings", schema)

    def prepare(self) -> None:
        self.readings.recover()

    def transform(self, stream_df: DataFrame) -> DataFrame:
        valid_df = filter_not_null(parse_valid_readings(stream_df), "id", "noted_at")
        return valid_df.select("id", "room_id", "noted_at", "temp", "label", "day")

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df) as incoming_df:
            days = distinct_days(incoming_df, "day")
            timestamps_df = incoming_df.select("noted_at").distinct()
            existing_df = self.readings.read_days(days).join(
                broadcast_if_small(timestamps_df), "noted_at"
            )
            new_df = incoming_df.distinct().subtract(
                existing_df.select(incoming_df.columns).hint("merge")
            )
            self.readings.append_rows(new_df)
        self.readings.compact(days)

    def result(self) -> DataFrame:
        self.readings.ensure_table()
        return self.readings.read().drop("day")


def hourly_table(
    spark: SparkSession, name: str, location: str | None = None
) -> DayPartitionedTable:
    """Return the table of indoor statistics per room and clock hour."""
    schema = (
        "room_id string, hour_start timestamp_ntz, readings bigint, mean_temp double,"
        " min_temp double, max_temp double, day date"
    )
    return DayPartitionedTable(spark, name, schema, "day", location)


class HourlyRoomStats(StreamJob):
    """Incrementally update an :func:`hourly_table` and route late readings to ``<folder>/late``.

    Lateness is based on each reading's arrival time, so it does not depend on batch boundaries.
    Each micro-batch writes its own subtotals by day and then re-aggregates the affected days, which
    makes replays idempotent. Subtotals from earlier micro-batches, which can no longer be replayed,
    are compacted as files accumulate in a day partition.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        table: DayPartitionedTable,
        days: int = LOOKBACK_DAYS,
    ):
        super().__init__(spark, folder)
        self.table = table
        self.days = days
        self.late = self._output(
            "late",
            "id string, room_id string, noted_at timestamp_ntz, day date, temp double,"
            " received_at timestamp_ntz",
        )
        self.subtotals = DayStore(
            spark,
            f"{folder}/subtotals",
            "batch bigint, day date, hour int, room_id string, readings bigint, total double,"
            " min_temp double, max_temp double",
        )

    def prepare(self) -> None:
        self.table.ensure_table()
        self.subtotals.recover()

    def transform(self, stream_df: DataFrame) -> DataFrame:
        indoor_df = filter_indoor_temps(
            parse_valid_readings(stream_df), "room_id", "noted_at"
        )
        return indoor_df.select(
            "id", "room_id", "noted_at", "day", "temp", "received_at"
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        is_late = datediff(col("received_at").cast("date"), "day") > self.days
        with cached(batch_df) as incoming_df:
            self.late.write(incoming_df.filter(is_late), batch_id)
            on_time_df = incoming_df.filter(~is_late).withColumn("batch", lit(batch_id))
            days = distinct_days(on_time_df, "day")
            existing_df = self.subtotals.read_days(days).filter(
                col("batch") == batch_id
            )
            new_df = _compute_subtotals(on_time_df).join(
                existing_df.hint("merge"), _SUBTOTAL_KEY, "left_anti"
            )
            self.subtotals.append_rows(new_df)
        self.subtotals.compact(
            days, lambda subtotals_df: _compact_subtotals(subtotals_df, batch_id)
        )
        self.table.rewrite(_aggregate_subtotals(self.subtotals.read_days(days)))

    def result(self) -> DataFrame:
        return self.table.read().drop("day")


def _compute_subtotals(readings_df: DataFrame) -> DataFrame:
    hourly_df = readings_df.withColumn("hour", hour("noted_at"))
    return hourly_df.groupBy(_SUBTOTAL_KEY).agg(
        count("*").alias("readings"),
        F.sum("temp").alias("total"),
        F.min("temp").alias("min_temp"),
        F.max("temp").alias("max_temp"),
    )


def _compact_subtotals(subtotals_df: DataFrame, current_batch_id: int) -> DataFrame:
    """Merge the subtotals of all micro-batches before ``current_batch_id`` under a null batch ID."""
    relabeled_df = subtotals_df.withColumn(
        "batch", when(col("batch") == current_batch_id, col("batch"))
    )
    return relabeled_df.groupBy(_SUBTOTAL_KEY).agg(
        F.sum("readings").alias("readings"),
        F.sum("total").alias("total"),
        F.min("min_temp").alias("min_temp"),
        F.max("max_temp").alias("max_temp"),
    )


def _aggregate_subtotals(subtotals_df: DataFrame) -> DataFrame:
    hour_start = col("day").cast("timestamp_ntz") + make_dt_interval(
        lit(0), col("hour")
    )
    return subtotals_df.groupBy("day", "room_id", hour_start.alias("hour_start")).agg(
        F.sum("readings").alias("readings"),
        (F.sum("total") / F.sum("readings")).alias("mean_temp"),
        F.min("min_temp").alias("min_temp"),
        F.max("max_temp").alias("max_temp"),
    )
