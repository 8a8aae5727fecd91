"""Compare the CSV file queries with a pure Python reference implementation."""

import datetime as dt
from collections import defaultdict, namedtuple
from decimal import ROUND_HALF_UP, Decimal
from functools import cache
from statistics import fmean

from tabloom.queries import loads, sensor_files, streams
from tests.support import plain
from tests.support.checks import assert_same_rows, rows_of
from tests.support.results import run

Raw = namedtuple("Raw", "file_id record_no id room_id noted_date temp out_in")


@cache
def opened_files(data):
    files = data.rows("sensor_csv_files")
    return {file["file_id"]: plain.parse_sensor_file(file["body"]) for file in files}


def get_readable_files(data):
    return {
        file_id: [
            Raw(
                file_id,
                record_no,
                *(plain.null_if_missing(record.get(name)) for name in plain.CSV_HEADER)
            )
            for record_no, record in enumerate(parsed[1], 1)
        ]
        for file_id, parsed in opened_files(data).items()
        if parsed
    }


def has_bad_time(row):
    return row.noted_date is not None and plain.parse_timestamp(row.noted_date) is None


def has_bad_temp(row):
    return row.temp is not None and plain.number(row.temp) is None


def get_accepted_files(data):
    return {
        file_id: rows
        for file_id, rows in get_readable_files(data).items()
        if not any(has_bad_time(row) or has_bad_temp(row) for row in rows)
    }


def get_accepted_rows(data):
    return [row for rows in get_accepted_files(data).values() for row in rows]


def label(row):
    return row.out_in and row.out_in.strip().lower()


def day(row):
    return row.noted_date and plain.parse_timestamp(row.noted_date).date()


def get_clean_rows(data):
    indoor_rows = [
        row for row in get_accepted_rows(data) if label(row) == "in" and row.temp
    ]
    low, high = (
        plain.percentile([float(row.temp) for row in indoor_rows], p)
        for p in (0.05, 0.95)
    )
    return [row for row in indoor_rows if low <= float(row.temp) <= high]


def test_sensor_csv_ingest(spark, data):
    expected = [row for rows in get_readable_files(data).values() for row in rows]
    assert_same_rows(run(sensor_files.sensor_csv_ingest, spark, data), expected)


def test_sensor_csv_validation(spark, data):
    expected = {
        key: ("unreadable", None, None, None, None, True) for key in opened_files(data)
    }
    for file_id, rows in get_readable_files(data).items():
        bad_record_nos = [
            row.record_no for row in rows if has_bad_time(row) or has_bad_temp(row)
        ]
        counts = (len(rows), sum(map(has_bad_time, rows)), sum(map(has_bad_temp, rows)))
        status = "bad_values" if bad_record_nos else "accepted"
        expected[file_id] = (
            status,
            *counts,
            min(bad_record_nos, default=None),
            bool(bad_record_nos),
        )
    validation_df = run(sensor_files.sensor_csv_validation, spark, data)
    assert_same_rows(
        validation_df.withColumn("detail", validation_df["detail"].isNotNull()),
        [(file_id, *result) for file_id, result in expected.items()],
    )


def test_csv_header_union(spark, data):
    files = [parsed for parsed in opened_files(data).values() if parsed]
    records = [record for _, file_records in files for record in file_records]
    expected = []
    for position, name in enumerate(
        sorted({name for header, _ in files for name in header}), 1
    ):
        non_empty_count = sum(bool(record.get(name)) for record in records)
        file_count = sum(name in header for header, _ in files)
        expected.append(
            (
                name,
                position,
                file_count,
                non_empty_count,
                len(records) - non_empty_count,
            )
        )
    assert_same_rows(run(sensor_files.csv_header_union, spark, data), expected)


def test_sensor_csv_analysis(spark, data):
    temps_by_day = defaultdict(list)
    for row in filter(day, get_accepted_rows(data)):
        temps_by_day[str(day(row))] += [float(row.temp)] if row.temp else []
    means = {
        date: fmean(values) if values else None for date, values in temps_by_day.items()
    }
    ranked_rows = [
        (kind, rank, None, None, date, means[date], None)
        for kind, rank, date in plain.rank_top_and_bottom_k(
            means, ("hottest_5", "coldest_5")
        )
    ]
    clean_rows = [
        (
            "clean",
            None,
            row.id,
            row.room_id,
            day(row) and str(day(row)),
            float(row.temp),
            "in",
        )
        for row in get_clean_rows(data)
    ]
    assert_same_rows(
        run(sensor_files.sensor_csv_analysis, spark, data), ranked_rows + clean_rows
    )


def test_csv_to_table_refresh(spark, data):
    cutoff = dt.date(2024, 3, 28)
    stored_rows = rows_of(data.table("stored_readings"))
    expected = [row for row in stored_rows if (row[2] or dt.date.min) < cutoff]
    for row in get_clean_rows(data):
        if day(row) and day(row) >= cutoff:
            temp = Decimal(row.temp).quantize(Decimal("1e-10"), ROUND_HALF_UP)
            expected.append((row.id, row.room_id, day(row), temp, "in"))
    assert_same_rows(run(loads.csv_to_table_refresh, spark, data), expected)


def get_typed_rows(data):
    return [
        (
            *row[:4],
            plain.parse_timestamp(row.noted_date),
            plain.number(row.temp),
            label(row),
        )
        for row in get_accepted_rows(data)
    ]


def test_stream_csv_ingest(spark, data):
    assert_same_rows(run(streams.stream_csv_ingest, spark, data), get_typed_rows(data))


def test_sensor_redelivery_merge(spark, data):
    accepted_files = get_accepted_files(data)
    files = rows_of(
        data.table("sensor_csv_files").select(["received_at", "file_id", "file_path"])
    )
    latest_by_path = {
        path: file_id for _, file_id, path in sorted(files) if file_id in accepted_files
    }
    path_by_id = {file_id: path for path, file_id in latest_by_path.items()}
    expected = [
        (path_by_id[row[0]], *row)
        for row in get_typed_rows(data)
        if row[0] in path_by_id
    ]
    assert_same_rows(run(loads.sensor_redelivery_merge, spark, data), expected)
