"""End-to-end query tests on small synthetic datasets with hand-computed expected results."""

import datetime as dt
from decimal import Decimal

import pytest

from tabloom.queries import loads, readings
from tests.support.checks import assert_same_rows
from tests.support.dataset import Dataset

NOON = dt.datetime(2024, 3, 31, 12)
# The 11 valid indoor temperatures in rooms A and B are 0, 10, 20, ..., 100, so the outlier bounds are 5-95.
READINGS = [
    ("A", "9-3-2024 3:00", "0", "in"),
    ("A", "10-3-2024 3:00", "10", " In"),
    ("A", "11-3-2024 3:01", "20", "IN"),
    ("A", "11-3-2024 3:01", "40", "in"),
    ("A", "11-3-2024 4:00", "-5", "Out"),
    ("A", "11-3-2024 5:00", "7", "inside"),
    ("A", "10-3-2024 15:00", "NA", "in"),
    ("A", "10-3-2024 16:00", "71F", "in"),
    ("B", "29-2-2024 23:59", "50", "in"),
    ("B", "1-3-2024 0:00", "30", "in"),
    *[("B", None, temp, "in") for temp in ("60", "70", "80", "90", "100")],
    ("N/A", "31-2-2024 0:00", "8F", "out"),
]


def march_date(day: int) -> dt.date:
    return dt.date(2024, 3, day)


STORED_ROWS = [
    ("old", "A", march_date(27), Decimal(1), "in"),
    ("copied", "A", march_date(28), Decimal("20.5"), "in"),
    ("revised", None, march_date(29), Decimal(3), None),
    ("withdrawn", "NA", march_date(30), None, "in"),
    ("undated", "A", None, Decimal(4), "in"),
]
FEED_ROWS = [
    ("old", "A", "2024-03-27", "2", "in"),
    *[("copied", "A", "2024-03-28", "20.50", "in")] * 3,
    ("revised", "", "2024-03-29", "5", "null"),
    ("undated", "A", "NA", "4.0", "in"),
]


@pytest.fixture(scope="module")
def folder(tables_root, tmp_path_factory):
    empty_dataset = Dataset(tables_root / "sf0.001").emptied(
        tmp_path_factory.mktemp("no_rows")
    )
    rows_by_table = {
        "sensor_readings": [("id", *values, NOON) for values in READINGS],
        "stored_readings": STORED_ROWS,
        "clean_feed": FEED_ROWS,
    }
    return empty_dataset.extended(tmp_path_factory.mktemp("worked"), rows_by_table).path


def test_gap_of_exactly_one_day_is_not_an_outage(spark, folder):
    outage = ("A", dt.datetime(2024, 3, 10, 3), dt.datetime(2024, 3, 11, 3, 1), 1441)
    assert_same_rows(readings.sensor_outages(spark, folder), [outage])


def test_cleaning_funnel_rejects_readings_at_first_failed_check(spark, folder):
    expected = [
        ("A", 8, 1, 2, 1, 1, 0, 3),
        ("B", 7, 0, 0, 0, 0, 1, 6),
        (None, 1, 1, 0, 0, 0, 0, 0),
    ]
    assert_same_rows(readings.cleaning_funnel(spark, folder), expected)


def test_monthly_extremes_exclude_outliers_and_break_ties_by_date(spark, folder):
    leap_day = (dt.date(2024, 2, 29), 1, 50.0)
    mar_1 = (march_date(1), 1, 30.0)
    mar_10 = (march_date(10), 1, 10.0)
    mar_11 = (march_date(11), 2, 30.0)
    expected = [
        (dt.date(2024, 2, 1), kind, 1, *leap_day) for kind in ("hottest", "coldest")
    ]
    rankings = {"hottest": [mar_1, mar_11, mar_10], "coldest": [mar_10, mar_1, mar_11]}
    for kind, days in rankings.items():
        expected += [
            (march_date(1), kind, rank, *day) for rank, day in enumerate(days, 1)
        ]
    assert_same_rows(readings.monthly_clean_extremes(spark, folder), expected)


def test_indoor_and_outdoor_means_exclude_other_labels(spark, folder):
    expected = [
        ("A", march_date(9), 1, 0, 0.0, None),
        ("A", march_date(10), 1, 0, 10.0, None),
        ("A", march_date(11), 2, 1, 30.0, -5.0),
        ("B", dt.date(2024, 2, 29), 1, 0, 50.0, None),
        ("B", march_date(1), 1, 0, 30.0, None),
    ]
    assert_same_rows(readings.indoor_outdoor_daily_means(spark, folder), expected)


def test_reading_with_two_invalid_cells_counts_toward_both_patterns(spark, folder):
    expected = [
        ("temp", "9F", 2, 1, "71F", NOON, NOON),
        ("noted_date", "9-9-9 9:9", 1, 0, "31-2-2024 0:00", NOON, NOON),
    ]
    assert_same_rows(readings.bad_cell_shapes(spark, folder), expected)


def test_reconciliation_counts_extra_duplicates_as_unmatched(spark, folder):
    expected = [
        (march_date(27), 1, 1, 1, 1, False),
        (march_date(28), 3, 1, 2, 0, False),
        (march_date(29), 1, 1, 1, 1, False),
        (march_date(30), 0, 1, 0, 1, False),
        (None, 1, 1, 0, 0, True),
    ]
    assert_same_rows(loads.load_reconciliation(spark, folder), expected)


def test_incremental_preview_shows_net_changes_on_or_after_cutoff(spark, folder):
    expected = [
        (*STORED_ROWS[1], "insert", 2),
        (*STORED_ROWS[2], "delete", 1),
        ("revised", None, march_date(29), Decimal(5), None, "insert", 1),
        (*STORED_ROWS[3], "delete", 1),
    ]
    assert_same_rows(loads.incremental_load_preview(spark, folder), expected)


def test_summary_refresh_preserves_days_before_cutoff_and_drops_deleted_days(
    spark, folder
):
    expected = [
        ("A", march_date(27), 1, 1.0, 1.0, 1.0),
        ("A", march_date(28), 3, 20.5, 20.5, 20.5),
        (None, march_date(29), 1, 5.0, 5.0, 5.0),
    ]
    assert_same_rows(loads.daily_summary_refresh(spark, folder), expected)


def test_restore_changes_only_room_matching_null_marker(spark, folder):
    unchanged = [
        (day, 1, 1, 0, 0, True)
        for day in (march_date(27), march_date(28), march_date(29), None)
    ]
    changed = (march_date(30), 1, 1, 1, 1, False)
    assert_same_rows(loads.table_restore_check(spark, folder), [*unchanged, changed])
