"""Replay a history of full and incremental load runs, each with its own batch of rows."""

import datetime as dt
import logging
from dataclasses import dataclass
from decimal import Decimal, localcontext
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from tabloom.functions.times import LOOKBACK_DAYS, lookback_cutoff
from tabloom.operators.lookup import broadcast_if_small
from tabloom.plans.feed import parse_feed
from tabloom.plans.loads import batch_verdicts
from tabloom.session import create_literal_df
from tabloom.sinks.parts import BatchPartitionedTable
from tabloom.sinks.target import DayRange, Target
from tabloom.workspace import stage_df

log = logging.getLogger(__name__)

FULL_LOAD_MODE = "full"
LOADED, REFUSED = "loaded", "refused"
LEDGER_SCHEMA = (
    "run_id bigint, status string, cutoff date, rows_deleted bigint, rows_inserted bigint,"
    " rows_after bigint, temp_sum_after decimal(38,10),"
    " day_totals array<struct<day:date, rows:bigint, temp_sum:decimal(38,10)>>"
)


class DayTotal(NamedTuple):
    """The target's row count and temperature sum for one day."""

    day: dt.date | None
    rows: int
    temp_sum: Decimal | None


@dataclass(frozen=True)
class LoadRun:
    """A load run and the validation result of its batch. A full load has no cutoff."""

    run_id: int
    cutoff: dt.date | None
    bad_rows: int

    @property
    def status(self) -> str:
        return REFUSED if self.bad_rows else LOADED


def validate_runs(
    runs: DataFrame, parsed: DataFrame, lookback_days: int = LOOKBACK_DAYS
) -> list[LoadRun]:
    """Validate all batches in one pass and return the runs in order. Collects one row per run."""
    validated_runs = []
    for row in sorted(runs.join(batch_verdicts(parsed), "run_id", "left").collect()):
        cutoff = (
            None
            if row.load_mode == FULL_LOAD_MODE
            else lookback_cutoff(row.run_date, lookback_days)
        )
        if row.bad_rows:
            log.warning("run %d is refused: %d bad row(s)", row.run_id, row.bad_rows)
        validated_runs.append(LoadRun(row.run_id, cutoff, row.bad_rows or 0))
    return validated_runs


def get_ledger_table(spark: SparkSession, path: str) -> BatchPartitionedTable:
    """Return the ledger: one row per completed run, with the target's daily totals after it."""
    return BatchPartitionedTable(spark, path, LEDGER_SCHEMA)


def replay_runs(
    runs: DataFrame,
    batches: DataFrame,
    target: Target,
    ledger: BatchPartitionedTable,
    lookback_days: int = LOOKBACK_DAYS,
) -> DataFrame:
    """Apply the runs not yet recorded in the ledger, in order, and return the full ledger.

    The target must start empty and be modified only by these runs. Deleted row counts come from
    the previous ledger row rather than the target, so retrying an interrupted run produces the
    same ledger row, and each run reads only the days it replaced in the target.
    """
    target.ensure_table()
    latest_entry = ledger.read_latest().first()
    totals = (
        [DayTotal(*total) for total in latest_entry.day_totals] if latest_entry else []
    )
    pending_runs = (
        runs.filter(col("run_id") > latest_entry.run_id) if latest_entry else runs
    )
    pending_batches = batches.join(
        broadcast_if_small(pending_runs), "run_id", "left_semi"
    )
    # Partition the staged data by run so that each run scans only its own batch.
    parsed = stage_df(parse_feed(pending_batches).drop("raw"), "run_id")

    for run in validate_runs(pending_runs, parsed, lookback_days):
        deleted, inserted = [], []
        if run.status == LOADED:
            day_range = DayRange(run.cutoff)
            target.replace_days(parsed.filter(col("run_id") == run.run_id), day_range)
            deleted = [total for total in totals if total.day in day_range]
            inserted = _day_totals(target, day_range)
            totals = [
                total for total in totals if total.day not in day_range
            ] + inserted
        counts = (_row_count(deleted), _row_count(inserted), _row_count(totals))
        entry = (run.run_id, run.status, run.cutoff, *counts, _temp_sum(totals), totals)
        ledger.write(
            create_literal_df(runs.sparkSession, [entry], LEDGER_SCHEMA), run.run_id
        )
    return ledger.read().drop("day_totals")


def _day_totals(target: Target, day_range: DayRange) -> list[DayTotal]:
    rows = target.read().filter(day_range.covers(col("noted_date")))
    totals = rows.groupBy("noted_date").agg(count("*"), F.sum("temp"))
    return [DayTotal(*total) for total in totals.collect()]


def _row_count(totals: list[DayTotal]) -> int:
    return sum(total.rows for total in totals)


def _temp_sum(totals: list[DayTotal]) -> Decimal | None:
    sums = [total.temp_sum for total in totals if total.temp_sum is not None]
    with localcontext(prec=60):
        return sum(sums) if sums else None
