"""Test the side outputs that jobs write. All inputs are synthetic; some are intentionally invalid."""

import datetime as dt

import pytest

from tabloom.errors import BadRowsError
from tabloom.plans import daily, nutrition, quality, readings, sensor_files, sketches
from tabloom.plans.json_discovery import flatten_discovered_json
from tabloom.session import create_literal_df
from tabloom.sources.landing import DELIVERY_SCHEMA, SCHEMAS
from tests.support.checks import assert_same_rows, read_csv_output, rows_of

NOON = dt.datetime(2024, 1, 10, 12)
VALID_READING = ("a", "R", "10-01-2024 11:05", "20", "In", NOON)
MISSING_ID_READING = ("NA", "R", "11-01-2024 11:05", "22", "In", NOON)
BAD = ("b", "NA", "10-01-2024 11:05", "84F", "Out", NOON)


@pytest.fixture
def raw(spark):
    return create_literal_df(
        spark, [VALID_READING, MISSING_ID_READING, BAD, BAD], SCHEMAS["sensor_readings"]
    )


@pytest.fixture
def output(spark, tmp_path):
    return lambda name: spark.read.parquet(str(tmp_path / name))


def deliveries(spark, *bodies):
    rows = [
        (file_id, f"path {file_id}", NOON, body)
        for file_id, body in enumerate(bodies, 1)
    ]
    return create_literal_df(spark, rows, DELIVERY_SCHEMA)


def test_rows_are_split_between_typed_table_and_quarantine(raw, output, tmp_path):
    readings.write_typed_readings(raw, str(tmp_path))
    assert_same_rows(
        output("output=typed").select("id", "temp"), [("a", 20.0), (None, 22.0)]
    )
    quarantined_df = output("output=quarantine").select(
        "raw.*", "received_at", "status"
    )
    assert rows_of(quarantined_df) == [(*BAD, "bad_temp")] * 2


def test_daily_extremes_quarantines_bad_rows_or_writes_nothing_in_strict_mode(
    raw, output, tmp_path
):
    with pytest.raises(BadRowsError, match="2 row"):
        daily.daily_extremes(raw, str(tmp_path), strict=True)
    assert not any(tmp_path.iterdir())
    daily.daily_extremes(raw, str(tmp_path))
    assert rows_of(output("quarantine")) == [(*BAD, "bad_temp", 2)]


def test_latest_versions_quarantines_invalid_and_missing_id_rows(raw, output, tmp_path):
    quality.get_latest_versions(raw, str(tmp_path / "aside"))
    assert_same_rows(
        output("aside"), [(*MISSING_ID_READING, "no_id"), *[(*BAD, "bad_temp")] * 2]
    )


def test_daily_sketches_are_built_incrementally(spark, raw):
    table = sketches.sketch_table(spark, "daily_sketches")
    valid_df = readings.parse_valid_readings(raw)
    for day in ("2024-01-10", "2024-01-11", "2024-01-11"):
        sketches.store_daily_sketches(valid_df.filter(f"day = '{day}'"), table)
    monthly_df = sketches.monthly_percentiles(table.read())
    assert rows_of(monthly_df.select("temps", "p05", "p95")) == [(2, 20.0, 22.0)]


def test_union_of_files_with_different_headers_preserves_values(
    spark, output, tmp_path
):
    files_df = deliveries(
        spark,
        'temp,id,room_id/id,noted_date,out/in,"a,b"\nNA,1,R,,in,"x\ny"\n',
        "id,Temp,temp,room_id/id,noted_date,out/in\n2,warm\n",
        "id;temp\n",
    )
    sensor_files.union_sensor_files(files_df, str(tmp_path))
    assert read_csv_output(tmp_path / "stacked") == (
        ["Temp", "a,b", "id", "noted_date", "out/in", "room_id/id", "temp"],
        [("", "x\ny", "1", "", "in", "R", "NA"), ("warm", "", "2", "", "", "", "")],
    )
    assert rows_of(output("refused").select("file_id", "status")) == [(3, "unreadable")]


def test_quarantined_food_record_lists_unparsable_fields(spark, output, tmp_path):
    fields_xml = (
        "<carb>1,5</carb><fiber/><remark>12g</remark><vitamins><a>trace</a></vitamins>"
    )
    files_df = deliveries(spark, f"<n><food/><food>{fields_xml}</food></n>", "<n>")
    loaded_df = nutrition.load_typed_foods(files_df, str(tmp_path))
    assert rows_of(loaded_df.select("food_no")) == [(1,)]
    quarantined_df = output("quarantine").select("food_no", "bad_cells")
    assert rows_of(quarantined_df) == [(2, ["carb", "vitamins_a"])]
    assert rows_of(output("refused").select("file_id", "body")) == [(2, "<n>")]


def test_json_discovery_produces_linked_tables_and_catalog(spark, output, tmp_path):
    order = '{"to": {"city": "Oslo"}, "lines": [{"price": 1.50, "tags": ["a", "b"]}]}'
    body = '{"orders": [{"gift": {}, "notes": []}, ' + order + "]}"
    tables = flatten_discovered_json(deliveries(spark, body), "orders", str(tmp_path))
    assert {name: sorted(rows_of(tables.table(name))) for name in tables.columns} == {
        "orders": [(1, "1", "", "", ""), (1, "2", "", "", "Oslo")],
        "orders_notes": [],
        "orders_lines": [(1, "2.1", "2", "1.50")],
        "orders_lines_tags": [(1, "2.1.1", "2.1", "a"), (1, "2.1.2", "2.1", "b")],
    }
    assert rows_of(output("catalog")) == [
        ("orders", "orders", "gift", "gift"),
        ("orders", "orders", "to_city", "to.city"),
        ("orders_lines", "orders.lines", "price", "price"),
        ("orders_lines_tags", "orders.lines.tags", "value", "value"),
        ("orders_notes", "orders.notes", None, None),
    ]
