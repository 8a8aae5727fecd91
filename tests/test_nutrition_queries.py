"""Tests for XML and combined JSON/XML queries against a pure-Python reference implementation."""

from collections import Counter, defaultdict
from functools import cache
from statistics import fmean

from tabloom.plans.nutrition import AMOUNT_FIELDS, NUTRIENTS
from tabloom.queries import documents, streams
from tests.support import plain
from tests.support.checks import assert_same_rows
from tests.support.results import run


@cache
def all_foods(data):
    """Return ``(file, food_no, cells, occurrence_counts)`` for each food."""
    return [
        (file, food_no, dict(fields), Counter(name for name, _ in fields))
        for file in data.rows("nutrition_files")
        for food_no, fields in enumerate(plain.parse_food_file(file["body"]) or [], 1)
    ]


def get_all_cells(data):
    return [
        (file["file_id"], food_no, name, value, occurrence_counts[name])
        for file, food_no, cells, occurrence_counts in all_foods(data)
        for name, value in cells.items()
    ]


def test_nutrition_flatten(spark, data):
    standard_columns = sorted(["name", "mfr", *AMOUNT_FIELDS])
    expected = [
        (
            *(cells.get(name, "") for name in standard_columns),
            [
                f"{name}={cells[name]}"
                for name in sorted(cells.keys() - standard_columns)
                if cells[name]
            ],
        )
        for _, _, cells, _ in all_foods(data)
    ]
    assert_same_rows(run(documents.nutrition_flatten, spark, data), expected)


def test_nutrition_cells(spark, data):
    assert_same_rows(run(documents.nutrition_cells, spark, data), get_all_cells(data))


def test_stream_nutrition_flatten(spark, data):
    expected = [cell[:4] for cell in get_all_cells(data) if cell[3]]
    assert_same_rows(run(streams.stream_nutrition_flatten, spark, data), expected)


def test_nutrition_column_catalog(spark, data):
    values_by_column = defaultdict(list)
    received_times = defaultdict(list)
    for file, _, cells, _ in all_foods(data):
        for name, value in cells.items():
            values_by_column[name].append(value)
            received_times[name].append(file["received_at"])
    expected = []
    for position, (name, raw_values) in enumerate(sorted(values_by_column.items()), 1):
        numeric_count = sum(plain.number(text) is not None for text in raw_values)
        counts = (len(raw_values), sum(map(bool, raw_values)), numeric_count)
        expected.append((name, position, *counts, min(received_times[name])))
    assert_same_rows(run(documents.nutrition_column_catalog, spark, data), expected)


def test_nutrition_unit_audit(spark, data):
    amounts = defaultdict(list)
    for file in data.rows("nutrition_files"):
        for food in plain.find_food_elements(file["body"]) or []:
            for child in plain.get_child_elements(food):
                if (amount := plain.number(plain.get_leading_text(child))) is not None:
                    amounts[child.tagName, child.getAttribute("units").strip()].append(
                        amount
                    )
    expected = [
        (*key, len(values), min(values), fmean(values), max(values))
        for key, values in amounts.items()
    ]
    assert_same_rows(run(documents.nutrition_unit_audit, spark, data), expected)


def test_xml_deep_flatten(spark, data):
    expected = []
    for file in data.rows("nutrition_files"):
        root = plain.parse_xml_root(file["body"])
        for element, path in plain.walk_elements_with_paths(root) if root else ():
            depth = path.count("/")
            expected.append(
                (file["file_id"], path, depth, plain.get_leading_text(element))
            )
            expected += [
                (file["file_id"], f"{path}/@{name}", depth, value)
                for name, value in element.attributes.items()
                if not name.startswith("xmlns")
            ]
    assert_same_rows(run(documents.xml_deep_flatten, spark, data), expected)


def test_nutrition_typed_load(spark, data):
    expected = []
    for file, food_no, cells, _ in all_foods(data):
        raw_values = [cells.get(name) for name in AMOUNT_FIELDS]
        if all(not text or plain.number(text) is not None for text in raw_values):
            names = (cells.get("name", ""), cells.get("mfr", ""))
            expected.append(
                (file["file_id"], food_no, *names, *map(plain.number, raw_values))
            )
    assert_same_rows(run(documents.nutrition_typed_load, spark, data), expected)


def test_nutrient_percentile_trim(spark, data):
    expected = []
    for nutrient in NUTRIENTS:
        parsed = [
            plain.number(cells.get(nutrient)) for _, _, cells, _ in all_foods(data)
        ]
        amounts = [amount for amount in parsed if amount is not None]
        low, high = plain.percentile(amounts, 0.05), plain.percentile(amounts, 0.95)
        retained_amounts = [amount for amount in amounts if low <= amount <= high]
        mean = fmean(retained_amounts) if retained_amounts else None
        expected.append(
            (nutrient, len(amounts), low, high, len(retained_amounts), mean)
        )
    assert_same_rows(run(documents.nutrient_percentile_trim, spark, data), expected)


def test_maker_calorie_extremes(spark, data):
    calories = defaultdict(list)
    for _, _, cells, _ in all_foods(data):
        total = plain.number(cells.get("calories_total"))
        if cells.get("mfr") and total is not None:
            calories[cells["mfr"]].append(total)
    means = {manufacturer: fmean(values) for manufacturer, values in calories.items()}
    expected = [
        (kind, rank, manufacturer, len(calories[manufacturer]), means[manufacturer])
        for kind, rank, manufacturer in plain.rank_top_and_bottom_k(
            means, ("highest", "lowest")
        )
    ]
    assert_same_rows(run(documents.maker_calorie_extremes, spark, data), expected)


def test_nutrition_daily_value_share(spark, data):
    @cache
    def parse_daily_values(body):
        return {
            child.tagName: plain.number(plain.get_leading_text(child))
            for element in plain.get_child_elements(plain.parse_xml_root(body))
            if element.tagName == "daily-values"
            for child in plain.get_child_elements(element)
        }

    expected = []
    for file, food_no, cells, _ in all_foods(data):
        for nutrient in NUTRIENTS:
            amount = plain.number(cells.get(nutrient))
            daily_value = parse_daily_values(file["body"]).get(nutrient)
            if amount is not None:
                percent = 100 * amount / daily_value if (daily_value or 0) > 0 else None
                expected.append(
                    (file["file_id"], food_no, nutrient, amount, daily_value, percent)
                )
    assert_same_rows(run(documents.nutrition_daily_value_share, spark, data), expected)


def test_document_validation(spark, data):
    parsed_files = [
        ("pets", file, *plain.parse_pet_file(file["body"]))
        for file in data.rows("pet_files")
    ]
    for file in data.rows("nutrition_files"):
        foods = plain.parse_food_file(file["body"])
        parsed_files.append(
            ("nutrition", file, "malformed" if foods is None else "accepted", foods)
        )
    expected = [
        (
            source,
            file["file_id"],
            status,
            None if records is None else len(records),
            records is None,
        )
        for source, file, status, records in parsed_files
    ]
    validation_df = run(documents.document_validation, spark, data)
    assert_same_rows(
        validation_df.withColumn("detail", validation_df["detail"].isNotNull()),
        expected,
    )


def test_flatten_files_run(spark, data):
    pet_files = [
        plain.parse_pet_file(file["body"])[1] for file in data.rows("pet_files")
    ]
    food_files = [
        plain.parse_food_file(file["body"]) for file in data.rows("nutrition_files")
    ]
    pets = [pet for records in pet_files for pet in records or []]
    pet_counts = (len(pets), sum(len(plain.flatten_pet(pet)) for pet in pets))
    pet_header = "birthYear,favFood,name,photo,species"
    food_count = len(all_foods(data))
    food_header = ",".join(sorted({cell[2] for cell in get_all_cells(data)}))
    expected = [
        ("pets_flat", len(pet_files), pet_files.count(None), *pet_counts, pet_header),
        (
            "nutrition_flat",
            len(food_files),
            food_files.count(None),
            food_count,
            food_count,
            food_header,
        ),
    ]
    assert_same_rows(run(documents.flatten_files_run, spark, data), expected)
