"""Test exactly-once output when a stream stops after writing a micro-batch but before Spark commits it.

All rows are synthetic; some are intentionally invalid.
"""

import datetime as dt
import uuid

import pytest

from tabloom.session import create_literal_df, settings
from tabloom.sinks import day_store
from tabloom.sources.landing import DELIVERY_SCHEMA, SCHEMAS
from tabloom.sources.replay import BATCH_BYTES_SETTING, get_slice_count
from tabloom.streaming import deliveries, loads, readings
from tabloom.streaming.job import StreamJob
from tests.support.checks import (
    assert_same_rows,
    list_part_files,
    rows_of,
    stopping,
    unreadable,
)

NOON = dt.datetime(2024, 1, 10, 12)
TENTH = dt.date(2024, 1, 10)
FIRST = dt.date(2024, 1, 1)
EARLY_READINGS = [
    ("a", "R", "10-01-2024 11:05", "0", "In", NOON),
    ("ahead", "R", "20-01-2024 11:00", "30", "in", NOON),
]
LATER_READINGS = [
    ("a", "R", "10-1-2024 11:5", "-0.0", " in", NOON),
    ("a", "R", "10-01-2024 11:05", "9", "in", NOON),
    ("late", "R", "01-01-2024 11:00", "20", "in", NOON),
    ("bad", "R", "10-01-2024 11:00", "84F", "in", NOON),
]


@pytest.fixture
def interrupted(spark, tmp_path):
    """Return a function that runs a job on one batch, interrupts the second and restarts the job."""

    def run_with_restart(make_job, schema, first_rows, second_rows):
        input_dir = str(tmp_path / "inbox")
        job_dir = str(tmp_path / "job")
        create_literal_df(spark, first_rows, schema).write.parquet(input_dir)
        stream_df = spark.readStream.schema(schema).parquet(input_dir)
        job = make_job(spark, job_dir)
        job.drain(stream_df)
        create_literal_df(spark, second_rows, schema).write.mode("append").parquet(
            input_dir
        )
        with stopping(type(job), "store", after=True):
            make_job(spark, job_dir).drain(stream_df)
        job = make_job(spark, job_dir)
        job.drain(stream_df)
        return job

    return run_with_restart


def run_interrupted_on_readings(interrupted, make_job):
    return interrupted(
        make_job, SCHEMAS["sensor_readings"], EARLY_READINGS, LATER_READINGS
    )


def run_interrupted_on_files(interrupted, make_job, first_body, second_body):
    second_rows = [(2, "path", NOON, second_body), (3, "path", NOON, second_body[:9])]
    job = interrupted(
        make_job, DELIVERY_SCHEMA, [(1, "path", NOON, first_body)], second_rows
    )
    assert rows_of(job.refused.read().select("file_id", "body")) == [
        (3, second_body[:9])
    ]
    return job


def test_flatten_pets_is_exactly_once_after_restart(interrupted):
    body = '{"pets": [{"favFoods": ["tuna"]}]}'
    job = run_interrupted_on_files(interrupted, deliveries.FlattenPets, body, body)
    assert_same_rows(
        job.result().select("file_id", "fav_food"), [(1, "tuna"), (2, "tuna")]
    )


def test_ingest_sensor_files_is_exactly_once_after_restart(interrupted):
    body = "temp,id,room_id/id,noted_date,out/in\n21,a\n"
    job = run_interrupted_on_files(
        interrupted, deliveries.IngestSensorFiles, body, body
    )
    assert_same_rows(job.result().select("file_id", "temp"), [(1, 21.0), (2, 21.0)])


def test_nutrition_schema_evolves_with_new_columns(interrupted):
    first_body = "<n><food><name>a</name></food></n>"
    second_body = "<n><food><lot.no>7</lot.no></food></n>"
    wide_df = run_interrupted_on_files(
        interrupted, deliveries.FlattenNutrition, first_body, second_body
    ).result()
    assert wide_df.columns == ["file_id", "food_no", "lot.no", "name"]
    assert_same_rows(wide_df, [(1, 1, "", "a"), (2, 1, "7", "")])


def test_nutrition_column_names_are_preserved_unless_they_collide(interrupted):
    first_body = "<n><food><Brand>a</Brand><Größe>b</Größe></food></n>"
    second_body = "<n><food><brand>c</brand><Brand>d</Brand></food></n>"
    job = run_interrupted_on_files(
        interrupted, deliveries.FlattenNutrition, first_body, second_body
    )
    assert [name[:6] for name in job.result().columns[2:]] == [
        "Brand",
        "Größe",
        "brand~",
    ]
    cells_df = job.filled_cells().select("cell_name", "cell_value")
    assert_same_rows(
        cells_df, [("Brand", "a"), ("Größe", "b"), ("brand", "c"), ("Brand", "d")]
    )


def test_late_readings_update_daily_extremes(interrupted):
    extremes_df = run_interrupted_on_readings(
        interrupted, readings.DailyExtremes
    ).result()
    expected = [("coldest", 1, TENTH, 3, 3.0), ("coldest", 2, FIRST, 1, 20.0)]
    assert_same_rows(extremes_df.filter("kind = 'coldest' AND place <= 2"), expected)


def test_percentile_bounds_are_calibrated_only_once(spark, interrupted):
    histories = iter([EARLY_READINGS, [], []])

    def make_calibrated_job(spark, job_dir):
        job = readings.CleanReadings(spark, job_dir)
        job.calibrate(
            create_literal_df(spark, next(histories), SCHEMAS["sensor_readings"])
        )
        return job

    job = run_interrupted_on_readings(interrupted, make_calibrated_job)
    assert_same_rows(job.result().select("id", "temp"), [("a", 9.0), ("late", 20.0)])
    assert rows_of(job.quarantine.read()) == [(*LATER_READINGS[-1], "bad_temp")]


def test_deduplication_drops_duplicates_and_keeps_corrections(interrupted):
    deduplicated_df = (
        run_interrupted_on_readings(interrupted, readings.DeduplicateReadings)
        .result()
        .select("id", "temp")
    )
    assert_same_rows(
        deduplicated_df, [("a", 0.0), ("a", 9.0), ("ahead", 30.0), ("late", 20.0)]
    )


def test_future_event_time_does_not_mark_other_readings_late(spark, interrupted):
    table = readings.hourly_table(spark, f"hours_{uuid.uuid4().hex}")
    job = run_interrupted_on_readings(
        interrupted, lambda *args: readings.HourlyRoomStats(*args, table)
    )
    expected = [
        ("R", dt.datetime(2024, 1, 10, 11), 3, 3.0, 0.0, 9.0),
        ("R", dt.datetime(2024, 1, 20, 11), 1, 30.0, 30.0, 30.0),
    ]
    assert_same_rows(job.result(), expected)
    assert rows_of(job.late.read().select("id")) == [("late",)]


@pytest.mark.parametrize("store", ["readings", "subtotals"])
def test_batches_prune_day_partitions_and_compact_files(
    spark, tmp_path, monkeypatch, store
):
    monkeypatch.setattr(day_store, "SPARE_FILES", 2)
    table = readings.hourly_table(spark, f"hours_{uuid.uuid4().hex}")
    job = readings.DeduplicateReadings(spark, str(tmp_path))
    if store == "subtotals":
        job = readings.HourlyRoomStats(spark, str(tmp_path), table)

    def process_batch(batch_id, rows):
        job.store(
            job.transform(create_literal_df(spark, rows, SCHEMAS["sensor_readings"])),
            batch_id,
        )

    job.prepare()
    process_batch(0, EARLY_READINGS)
    (other_partition_file,) = list_part_files(tmp_path / store / "day=2024-01-20")
    with unreadable(other_partition_file):
        for batch_id in (1, 2, 2, 3, 4):
            process_batch(
                batch_id, [(f"r{batch_id}", "R", "10-01-2024 11:05", "5", "in", NOON)]
            )

    assert len(list_part_files(tmp_path / store / "day=2024-01-10")) <= 2
    counts = [getattr(row, "readings", 1) for row in job.result().collect()]
    assert sum(counts) == 6


def test_batch_byte_limit_does_not_skip_input(spark, tmp_path):
    (tmp_path / "inbox").mkdir()
    for i in range(3):
        (tmp_path / f"inbox/{i}.json").write_text('{"pets": [{}]}')
    job = deliveries.FlattenPets(spark, str(tmp_path / "job"))
    with settings(spark, {BATCH_BYTES_SETTING: "100"}):
        assert (get_slice_count(spark, 10), get_slice_count(spark, 1001)) == (3, 11)
        job.take_in(str(tmp_path / "inbox"))
    assert job.result().count() == len(list(tmp_path.glob("job/rows/part=*"))) == 3


def test_load_runs_in_one_batch_match_sequential_execution(spark, interrupted):
    days_by_run = {
        1: ["01", "05", "09"],
        2: ["01", "04", "08"],
        3: ["04", "09"],
        4: ["99"],
    }
    rows = [
        (run_id, "x", "R", f"2024-01-{day}", "20", "in")
        for run_id in days_by_run
        for day in days_by_run[run_id]
    ]
    batches_df = create_literal_df(spark, rows, SCHEMAS["run_batches"])
    table = loads.run_readings_table(spark, f"runs_{uuid.uuid4().hex}")
    later_runs = [
        (4, TENTH, "full"),
        (3, TENTH, "incremental"),
        (2, dt.date(2024, 1, 7), "incremental"),
    ]

    def make_job(*args):
        return loads.ApplyLoadRuns(*args, lambda: batches_df, table)

    job = interrupted(make_job, SCHEMAS["load_runs"], [(1, TENTH, "full")], later_runs)
    stored_rows = [(row.run_id, row.noted_date.day) for row in job.result().collect()]
    assert_same_rows(stored_rows, [(1, 1), (2, 4), (3, 9)])
    assert rows_of(job.verdicts.read().filter("status = 'refused'")) == [
        (4, "refused", None, 1)
    ]


def test_out_of_order_load_run_is_skipped(spark, interrupted):
    rows = [(run_id, "x", "R", "2024-01-09", "20", "in") for run_id in (1, 2)]
    batches_df = create_literal_df(spark, rows, SCHEMAS["run_batches"])
    table = loads.run_readings_table(spark, f"runs_{uuid.uuid4().hex}")

    def make_job(*args):
        return loads.ApplyLoadRuns(*args, lambda: batches_df, table)

    job = interrupted(
        make_job, SCHEMAS["load_runs"], [(2, TENTH, "full")], [(1, TENTH, "full")]
    )
    assert rows_of(job.result().select("run_id")) == [(2,)]
    statuses_df = job.verdicts.read().select("run_id", "status")
    assert_same_rows(statuses_df, [(1, "overtaken"), (2, "loaded")])


def test_interrupted_replay_resumes_in_order_regardless_of_partitioning(
    spark, tmp_path
):
    rows_by_batch = {}

    class RecordingJob(StreamJob):
        def store(self, batch_df, batch_id):
            rows_by_batch[batch_id] = sorted(rows_of(batch_df))

        def result(self):
            return None

    source_df = spark.range(14).repartition(7, "id")
    with stopping(RecordingJob, "store", after=True):
        RecordingJob(spark, str(tmp_path)).replay(source_df, "id")
    for _ in range(2):
        RecordingJob(spark, str(tmp_path)).replay(source_df, "id")
    assert list(rows_by_batch) == [0, 1, 2]
    assert sum(rows_by_batch.values(), []) == [(i,) for i in range(14)]
