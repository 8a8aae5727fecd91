"""Jobs that parse, flatten and report on pet records in JSON files."""

import math
from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_remove,
    coalesce,
    col,
    count,
    count_distinct,
    explode,
    lit,
    size,
    sort_array,
    transform,
    try_divide,
    when,
)

from tabloom.functions.json_text import json_members, json_type
from tabloom.functions.text import normalize_label
from tabloom.operators.deliveries import (
    RecordSchema,
    parse_json_deliveries,
    parse_json_lines,
)
from tabloom.operators.itemsets import find_frequent_itemsets
from tabloom.operators.nested import explode_keep_empty, flatten_json, unnest_records
from tabloom.operators.projection import project_with_defaults, rename_columns
from tabloom.operators.ranking import LIST_LENGTH, top_k
from tabloom.sinks.csv import write_flat_csv
from tabloom.workspace import checkpoint_df, stage_df, write_parquet

PETS_KEY = "pets"
PET_SHAPE = RecordSchema(
    scalars=("birthYear", "name", "photo", "species"), lists=("favFoods",)
)

# Maps the flat CSV's header names to table column names.
FLAT_COLUMNS = {
    "birthYear": "birth_year",
    "favFood": "fav_food",
    "name": "name",
    "photo": "photo",
    "species": "species",
}
FLAT_SCHEMA = ", ".join(f"{name} string" for name in FLAT_COLUMNS.values())
_TABLE_COLUMN_NAMES = {**FLAT_COLUMNS, "record_no": "pet_no", "element_no": "food_no"}


def parse_pet_files(files: DataFrame) -> DataFrame:
    """Return each file with its validation status and, if accepted, its pets as ``records``."""
    return parse_json_deliveries(files, PETS_KEY, PET_SHAPE).drop("nodes")


def flat_pets(parsed: DataFrame, keep: Sequence[str] = ("file_id",)) -> DataFrame:
    """Return one row per pet and favourite food, or one with ``food_no`` 0 if the pet has none."""
    flat_df = flatten_json(
        parsed, "records", PET_SHAPE.scalars, "favFoods", "favFood", keep
    )
    renamed = rename_columns(flat_df, _TABLE_COLUMN_NAMES)
    return renamed.select(*keep, "pet_no", "food_no", *FLAT_COLUMNS.values())


def write_pets_csv(flat_df: DataFrame, path: str) -> list[str]:
    """Overwrite the flat pets CSV and return its header."""
    return write_flat_csv(
        flat_df.select(*FLAT_COLUMNS.values()).toDF(*FLAT_COLUMNS), path
    )


def typed_pets(files: DataFrame) -> DataFrame:
    """Return one row per pet, with its birth year as an integer and its foods as an array."""
    pets = unnest_records(
        parse_pet_files(files).select("file_id", "records"), "records", "pet_no"
    )
    projected = project_with_defaults(
        pets, PET_SHAPE.scalars, keep=["file_id", "pet_no", "favFoods"]
    )
    year = col("birthYear")
    foods = transform("favFoods", lambda food: coalesce(food, lit("")))
    return projected.select(
        "file_id",
        "pet_no",
        "name",
        "species",
        when(year.rlike(r"\A\d{1,4}\z"), year.try_cast("int")).alias("birth_year"),
        "photo",
        coalesce(foods, array()).alias("fav_foods"),
    )


def flatten_pet_lines(lines: DataFrame, out: str) -> DataFrame:
    """Flatten JSON Lines to ``<out>/pets_flat``; invalid lines go to ``<out>/quarantine``."""
    is_invalid = col("record").isNull()
    validated = parse_json_lines(lines, PET_SHAPE)
    parsed = stage_df(validated.withColumn("body", when(is_invalid, col("body"))))
    write_parquet(parsed.filter(is_invalid).drop("record"), f"{out}/quarantine")

    pets = parsed.filter(~is_invalid).select("line_id", "record.*")
    projected = project_with_defaults(
        pets, PET_SHAPE.scalars, keep=["line_id", "favFoods"]
    )
    flat_df = rename_columns(
        explode_keep_empty(projected, "favFoods", "favFood"), _TABLE_COLUMN_NAMES
    )
    columns = ["line_id", "food_no", *FLAT_COLUMNS.values()]
    return write_parquet(flat_df.select(columns), f"{out}/pets_flat")


def detect_schema_drift(files: DataFrame) -> DataFrame:
    """Report each pet field and JSON type, when it was seen, and whether flattening keeps it."""
    parsed = parse_json_deliveries(files, PETS_KEY, PET_SHAPE)
    pets = parsed.select("file_id", "received_at", explode("nodes").alias("pet"))
    fields = pets.select(
        "*", explode(json_members(col("pet"))).alias("field_name", "node")
    )
    return (
        fields.groupBy("field_name", json_type(col("node")).alias("json_type"))
        .agg(
            count("*").alias("pets"),
            count_distinct("file_id").alias("files"),
            F.min("received_at").alias("first_seen"),
            F.max("received_at").alias("last_seen"),
        )
        .withColumn(
            "flattened", col("field_name").isin(*PET_SHAPE.scalars, *PET_SHAPE.lists)
        )
    )


def _normalize_foods(foods: Column) -> Column:
    """Normalize case and whitespace in food names, drop empty ones, then deduplicate and sort."""
    return sort_array(
        array_distinct(array_remove(transform(foods, normalize_label), ""))
    )


def _parse_pet_records(files: DataFrame) -> DataFrame:
    return unnest_records(parse_pet_files(files).select("records"), "records")


def top_foods(files: DataFrame, k: int = LIST_LENGTH) -> DataFrame:
    """Return the top ``k`` favourite foods per species, ranked by number of pets."""
    pet_foods = _parse_pet_records(files).select(
        normalize_label(col("species")).alias("species"),
        explode(_normalize_foods(col("favFoods"))).alias("food"),
    )
    counts = pet_foods.groupBy("species", "food").agg(count("*").alias("pets"))
    ranked = top_k(counts, "pets", "food", k, by=["species"])
    return ranked.select("species", "place", "food", "pets")


def find_frequent_food_sets(
    files: DataFrame, min_support: float = 0.01, min_pets: int = 5, max_size: int = 4
) -> DataFrame:
    """Return frequent itemsets of two or more favourite foods, with their pet count and support."""
    basket_counts = (
        _parse_pet_records(files)
        .groupBy(_normalize_foods(col("favFoods")).alias("items"))
        .count()
    )
    baskets = checkpoint_df(basket_counts).filter(size("items") > 0)
    total = baskets.agg(F.sum("count")).first()[0] or 0
    min_count = max(min_pets, math.ceil(Fraction(str(min_support)) * total))
    return (
        find_frequent_itemsets(baskets, min_count, max_size)
        .filter(size("items") >= 2)
        .select(
            col("items").alias("foods"),
            col("count").alias("pets"),
            try_divide("count", lit(total)).alias("support"),
        )
    )
