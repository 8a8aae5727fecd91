"""Valid documents with many fields, long field names or deep nesting are processed without data loss.

All test documents are synthetic.
"""

import datetime as dt
import json

from tabloom.operators.wide import OVERFLOW_COLUMN
from tabloom.plans import flatten_files, nutrition, pets, sensor_files
from tabloom.plans.json_discovery import flatten_discovered_json
from tabloom.session import create_literal_df
from tabloom.sources.landing import DELIVERY_SCHEMA
from tabloom.streaming.deliveries import FlattenNutrition
from tests.support.checks import assert_same_rows, read_csv_output, recording, rows_of

WIDE_FIELDS = {f"n{i:05}": str(i) for i in range(10_001)}
WIDE_FOOD_XML = (
    "<n><food>"
    + "".join(f"<{k}>{v}</{k}>" for k, v in WIDE_FIELDS.items())
    + "</food></n>"
)
SIMPLE_FOOD_XML = "<n><food><name>Rye</name></food></n>"
LONG_NAME = 'x"\\' * 20_000


def deliveries(spark, *bodies):
    rows = [
        (n, f"path {n}", dt.datetime(2024, 1, n), body)
        for n, body in enumerate(bodies, 1)
    ]
    return create_literal_df(spark, rows, DELIVERY_SCHEMA)


def make_pet_json(members: str) -> str:
    return '{"pets": [{' + members + ', "name": "Rex"}]}'


def make_nested_pet_json(
    depth, inner_json='"]\\"["', opening='{"a":\n[', closing="]}"
) -> str:
    return make_pet_json('"extra": ' + opening * depth + inner_json + closing * depth)


def test_flatten_preserves_all_fields_of_wide_food_record(spark, tmp_path):
    files_df = deliveries(spark, WIDE_FOOD_XML, SIMPLE_FOOD_XML)
    output = flatten_files.flatten_nutrition_files(files_df, str(tmp_path))
    header, records = read_csv_output(tmp_path / "nutrition_flat")
    assert header == [*WIDE_FIELDS, "name"]
    assert sorted(records) == [
        (*[""] * len(WIDE_FIELDS), "Rye"),
        (*WIDE_FIELDS.values(), ""),
    ]
    assert output.summary().first().header == ",".join(header)
    other_cells = (
        nutrition.select_standard_columns(output.rows)
        .filter("name = ''")
        .first()
        .other_cells
    )
    assert other_cells == [f"{name}={value}" for name, value in WIDE_FIELDS.items()]


def test_union_preserves_all_columns_of_wide_csv(spark, tmp_path):
    cells = (
        dict.fromkeys(["id", "room_id/id", "noted_date", "temp", "out/in"], "x")
        | WIDE_FIELDS
    )
    files_df = deliveries(spark, ",".join(cells) + "\n" + ",".join(cells.values()))
    assert sensor_files.union_sensor_files(files_df, str(tmp_path)).count() == len(
        cells
    )
    header, (record,) = read_csv_output(tmp_path / "stacked")
    assert dict(zip(header, record, strict=True)) == cells


def test_stream_preserves_wide_record_and_continues(spark, tmp_path):
    job = FlattenNutrition(spark, str(tmp_path))
    job.replay(deliveries(spark, WIDE_FOOD_XML, SIMPLE_FOOD_XML))
    cells_df = job.filled_cells().select("cell_name", "cell_value")
    assert_same_rows(cells_df, [*WIDE_FIELDS.items(), ("name", "Rye")])


def test_json_discovery_preserves_all_fields_of_wide_record(spark, tmp_path):
    files_df = deliveries(
        spark,
        make_pet_json(json.dumps(WIDE_FIELDS)[1:-1]),
        make_pet_json('"name": null'),
    )
    row = (
        flatten_discovered_json(files_df, "pets", str(tmp_path))
        .stacked.filter("file_id = 1")
        .first()
    )
    cells = dict(zip(row.__fields__[4:], row[4:], strict=True))
    assert cells["name"] == "Rex"
    assert cells.pop(OVERFLOW_COLUMN) | cells == WIDE_FIELDS | {"name": "Rex"}


def test_deep_nesting_and_long_names_do_not_affect_validation_status(spark):
    valid_docs = [
        make_nested_pet_json(550),
        make_nested_pet_json(20_000),
        make_pet_json(f"{json.dumps(LONG_NAME)}: [1]"),
    ]
    malformed_docs = [
        make_nested_pet_json(550, "1 2"),
        make_nested_pet_json(550, "[1}"),
        make_nested_pet_json(550) + "x",
        make_nested_pet_json(550) + ', "b": 1',
    ]
    malformed_docs += [
        make_pet_json(json.dumps(LONG_NAME)),
        make_pet_json(f'"{"x" * 60_000}\\q": 1'),
    ]
    schema_mismatch_doc = make_pet_json('"favFoods": ' + "[" * 1100 + "]" * 1100)
    parsed_df = pets.parse_pet_files(
        deliveries(spark, *valid_docs, *malformed_docs, schema_mismatch_doc)
    )
    statuses = [status for (status,) in rows_of(parsed_df.select("status"))]
    assert statuses == [
        *["accepted"] * len(valid_docs),
        *["malformed"] * len(malformed_docs),
        "wrong_shape",
    ]
    assert rows_of(pets.flat_pets(parsed_df).select("name")) == [("Rex",)] * len(
        valid_docs
    )


def test_long_names_and_deeply_nested_values_are_reported_verbatim(spark, tmp_path):
    nested_doc = make_nested_pet_json(1100, '["]\\"[", 1.50]', '{"a": ', "}")
    files_df = deliveries(
        spark, make_pet_json(f"{json.dumps(LONG_NAME)}: 7"), nested_doc
    )
    assert {row[0] for row in pets.detect_schema_drift(files_df).collect()} == {
        LONG_NAME,
        "extra",
        "name",
    }
    union_df = flatten_discovered_json(files_df, "pets", str(tmp_path)).stacked
    assert {text for row in rows_of(union_df) for text in row[4:]} == {
        "",
        "Rex",
        "7",
        ']"[',
        "1.50",
    }
    catalog_df = spark.read.parquet(str(tmp_path / "catalog")).select(
        "table_path", "field_path"
    )
    escaped_name = LONG_NAME.replace("\\", "\\\\")
    assert {("pets", escaped_name), ("pets.extra" + ".a" * 1100, "value")} < set(
        rows_of(catalog_df)
    )


def test_json_discovery_job_count_is_independent_of_nesting_depth(spark, tmp_path):
    def count_jobs(depth: int) -> int:
        with recording(spark, tmp_path) as metrics:
            flatten_discovered_json(
                deliveries(spark, make_nested_pet_json(depth)),
                "pets",
                f"{tmp_path}/{depth}",
            )
        return metrics.jobs

    assert count_jobs(40) == count_jobs(2)
