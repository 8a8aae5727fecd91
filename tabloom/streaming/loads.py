"""Apply load runs from a stream of run notifications."""

import datetime as dt
import functools
import itertools
import operator
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from tabloom.functions.times import LOOKBACK_DAYS
from tabloom.plans.feed import parse_feed
from tabloom.plans.history import LOADED, LoadRun, validate_runs
from tabloom.session import create_literal_df
from tabloom.sinks.day_table import DayPartitionedTable
from tabloom.sinks.target import DayRange, Target
from tabloom.sources.landing import STORED_READINGS_SCHEMA
from tabloom.streaming.job import StreamJob

SUPERSEDED = "overtaken"
_RUN_STATUS_SCHEMA = "run_id bigint, status string, cutoff date, bad_rows bigint"


def run_readings_table(
    spark: SparkSession, name: str, location: str | None = None
) -> DayPartitionedTable:
    """Return the readings table, with a ``run_id`` column for the run that inserted each row."""
    return DayPartitionedTable(
        spark, name, f"run_id bigint, {STORED_READINGS_SCHEMA}", "noted_date", location
    )


class ApplyLoadRuns(StreamJob):
    """Consume load runs in ``run_id`` order and overwrite each run's date window in the target.

    ``read_batches`` returns the rows of all runs and is called once per micro-batch to pick up new
    data. Each run's status is written to ``<folder>/verdicts``. Runs in the same micro-batch are
    applied in a single write, excluding rows that a later run in that batch would delete. A run
    that arrives after a later run is skipped, as it would overwrite newer rows with stale ones.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        read_batches: Callable[[], DataFrame],
        target: Target,
        days: int = LOOKBACK_DAYS,
    ):
        super().__init__(spark, folder)
        self.read_batches = read_batches
        self.target = target
        self.days = days
        self.verdicts = self._output("verdicts", _RUN_STATUS_SCHEMA)

    def prepare(self) -> None:
        self.target.ensure_table()

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        min_run_id, max_run_id = batch_df.agg(F.min("run_id"), F.max("run_id")).first()
        parsed_df = parse_feed(
            self.read_batches().filter(col("run_id").between(min_run_id, max_run_id))
        )
        runs = validate_runs(batch_df, parsed_df, self.days)
        last_run_id = (
            self.verdicts.read(before=batch_id).agg(F.max("run_id")).first()[0]
        )
        pending_runs = [
            run for run in runs if last_run_id is None or run.run_id > last_run_id
        ]
        status_rows = [
            (
                run.run_id,
                run.status if run in pending_runs else SUPERSEDED,
                run.cutoff,
                run.bad_rows,
            )
            for run in runs
        ]
        self.verdicts.write(
            create_literal_df(self.spark, status_rows, _RUN_STATUS_SCHEMA), batch_id
        )

        if effective_runs := _get_effective_runs(pending_runs):
            is_retained = functools.reduce(
                operator.or_, itertools.starmap(_retained_rows_filter, effective_runs)
            )
            widest_run, _ = effective_runs[-1]
            self.target.replace_days(
                parsed_df.filter(is_retained), DayRange(widest_run.cutoff)
            )

    def result(self) -> DataFrame:
        return self.target.read()


def _get_effective_runs(
    runs: Sequence[LoadRun],
) -> list[tuple[LoadRun, dt.date | None]]:
    """Return the loaded runs whose windows are not fully overwritten by later runs, latest first.

    Each is paired with the earliest cutoff among the later runs, or ``None`` for the latest run.
    """
    effective_runs, overwritten_from = [], None
    for run in reversed([run for run in runs if run.status == LOADED]):
        if run.cutoff is None:
            return [*effective_runs, (run, overwritten_from)]
        if overwritten_from is None or run.cutoff < overwritten_from:
            effective_runs.append((run, overwritten_from))
            overwritten_from = run.cutoff
    return effective_runs


def _retained_rows_filter(run: LoadRun, overwritten_from: dt.date | None) -> Column:
    """Build a predicate for the rows that ``run`` inserts and later runs do not overwrite."""
    day = col("noted_date")
    is_inserted = (col("run_id") == run.run_id) & DayRange(run.cutoff).covers(day)
    if overwritten_from is None:
        return is_inserted
    return is_inserted & (day.isNull() | (day < lit(overwritten_from)))
