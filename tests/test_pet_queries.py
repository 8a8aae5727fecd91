"""Compare the JSON file queries with a pure Python reference implementation."""

import itertools
from collections import Counter, defaultdict

from tabloom.queries import documents, loads, streams
from tests.support import plain
from tests.support.checks import assert_same_rows
from tests.support.results import run

JSON_TYPES = {
    str: "string",
    plain.JsonNumber: "number",
    bool: "boolean",
    list: "array",
    dict: "object",
    type(None): "null",
}


def get_accepted_files(data):
    parsed_files = [
        (file, plain.parse_pet_file(file["body"])[1]) for file in data.rows("pet_files")
    ]
    return [(file, pets) for file, pets in parsed_files if pets is not None]


def get_all_pets(data):
    return [
        (file, pet_no, pet)
        for file, pets in get_accepted_files(data)
        for pet_no, pet in enumerate(pets, 1)
    ]


def get_flattened_rows(data):
    return [
        (file["file_id"], pet_no, *row)
        for file, pet_no, pet in get_all_pets(data)
        for row in plain.flatten_pet(pet)
    ]


def get_food_itemset(pet):
    return {food.strip().lower() for food in plain.get_favorite_foods(pet)} - {""}


def test_pets_flatten(spark, data):
    assert_same_rows(
        run(documents.pets_flatten, spark, data),
        [row[3:] for row in get_flattened_rows(data)],
    )


def test_stream_pets_flatten(spark, data):
    assert_same_rows(
        run(streams.stream_pets_flatten, spark, data), get_flattened_rows(data)
    )


def test_pet_records(spark, data):
    expected = []
    for file, pet_no, pet in get_all_pets(data):
        year, name, photo, species = (
            plain.json_scalar_to_text(pet.get(key)) for key in plain.PET_SCALAR_FIELDS
        )
        year = (
            int(year) if year.isascii() and year.isdigit() and len(year) <= 4 else None
        )
        foods = plain.get_favorite_foods(pet)
        expected.append((file["file_id"], pet_no, name, species, year, photo, foods))
    assert_same_rows(run(documents.pet_records, spark, data), expected)


def test_pet_lines_flatten(spark, data):
    parsed_lines = {
        line["line_id"]: plain.parse_json(line["body"])
        for line in data.rows("pet_lines")
    }
    expected = [
        (line_id, *row)
        for line_id, value in parsed_lines.items()
        if plain.is_pet(value)
        for row in plain.flatten_pet(value)
    ]
    assert_same_rows(run(documents.pet_lines_flatten, spark, data), expected)


def test_pet_field_drift(spark, data):
    occurrences = defaultdict(list)
    for file, _, pet in get_all_pets(data):
        for field, value in pet.items():
            occurrences[field, JSON_TYPES[type(value)]].append(
                (file["received_at"], file["file_id"])
            )
    schema_fields = (*plain.PET_SCALAR_FIELDS, "favFoods")
    expected = [
        (
            field,
            json_type,
            len(files),
            len(set(files)),
            min(files)[0],
            max(files)[0],
            field in schema_fields,
        )
        for (field, json_type), files in occurrences.items()
    ]
    assert_same_rows(run(documents.pet_field_drift, spark, data), expected)


def test_pets_redelivery_merge(spark, data):
    sorted_files = sorted(
        (file["received_at"], file["file_id"], file["file_path"], pets)
        for file, pets in get_accepted_files(data)
    )
    latest_by_path = {path: (file_id, pets) for _, file_id, path, pets in sorted_files}
    expected = [
        (path, file_id, *row[1:])
        for path, (file_id, pets) in latest_by_path.items()
        for pet in pets
        for row in plain.flatten_pet(pet)
    ]
    assert_same_rows(run(loads.pets_redelivery_merge, spark, data), expected)


def test_pet_top_foods(spark, data):
    food_counts = defaultdict(Counter)
    for *_, pet in get_all_pets(data):
        food_counts[
            plain.json_scalar_to_text(pet.get("species")).strip().lower()
        ].update(get_food_itemset(pet))
    expected = [
        (species, rank, food, counts[food])
        for species, counts in food_counts.items()
        for rank, food in enumerate(
            sorted(sorted(counts), key=counts.get, reverse=True)[:5], 1
        )
    ]
    assert_same_rows(run(documents.pet_top_foods, spark, data), expected)


def test_pet_food_sets(spark, data):
    baskets = [
        foods for *_, pet in get_all_pets(data) if (foods := get_food_itemset(pet))
    ]

    def is_frequent(count):
        return count >= 5 and 100 * count >= len(baskets)

    item_counts = Counter(itertools.chain(*baskets))
    frequent_items = {food for food, count in item_counts.items() if is_frequent(count)}
    itemset_counts = Counter(
        foods
        for basket in baskets
        for size in (2, 3, 4)
        for foods in itertools.combinations(sorted(basket & frequent_items), size)
    )
    expected = [
        (list(foods), n, n / len(baskets))
        for foods, n in itemset_counts.items()
        if is_frequent(n)
    ]
    assert_same_rows(run(documents.pet_food_sets, spark, data), expected)


def test_json_discovered_flatten_preserves_all_values(spark, data):
    def iter_leaves(value, index_path):
        if isinstance(value, dict):
            for member in value.values():
                yield from iter_leaves(member, index_path)
        elif isinstance(value, list):
            for index, element in enumerate(value, 1):
                yield from iter_leaves(element, [*index_path, str(index)])
        elif text := plain.json_scalar_to_text(value):
            yield ".".join(index_path), text

    expected = []
    for file in data.rows("pet_files"):
        root = plain.parse_json(file["body"])
        records = root.get("pets") if isinstance(root, dict) else None
        if isinstance(records, list) and all(
            isinstance(record, dict) for record in records
        ):
            expected += [(file["file_id"], *leaf) for leaf in iter_leaves(records, [])]

    rows = documents.json_discovered_flatten(spark, data.path).collect()
    cells = [
        (row.file_id, row.row_key, text) for row in rows for text in row[4:] if text
    ]
    assert_same_rows(cells, expected)
    keys = {(row.file_id, row.row_key) for row in rows}
    assert all(
        (row.file_id, row.parent_key) in keys
        for row in rows
        if row.table_name != "pets"
    )
    assert len({row[:3] for row in rows}) == len(rows)
