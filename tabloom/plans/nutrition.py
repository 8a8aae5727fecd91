"""Jobs that parse, flatten and report on food records in nutrition XML files."""

from collections.abc import Collection

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_remove,
    avg,
    col,
    concat_ws,
    count,
    count_if,
    explode,
    flatten,
    inline,
    isnull,
    lit,
    map_entries,
    map_filter,
    map_keys,
    size,
    sort_array,
    transform,
    transform_values,
    when,
    zeroifnull,
)

from tabloom.functions.arrays import map_from_entries_keep_last, literal_array
from tabloom.functions.numbers import try_number
from tabloom.functions.reuse import built_once
from tabloom.functions.text import strip_text
from tabloom.functions.xml_text import xml_nodes
from tabloom.operators.deliveries import (
    parse_xml_deliveries,
    materialise_and_report_rejects,
)
from tabloom.operators.nested import explode_with_position
from tabloom.operators.ordering import with_running_total
from tabloom.operators.percentiles import (
    HIGH,
    LOW,
    group_bands,
    build_histogram,
    summarize_trim,
)
from tabloom.operators.projection import with_columns_no_pushdown, filter_not_null
from tabloom.operators.ranking import LIST_LENGTH, extremes
from tabloom.operators.wide import get_cell_values, discover_names, map_to_columns
from tabloom.operators.xml_cells import (
    CellRules,
    cell_entries,
    flatten_xml,
    leaf_text,
    source_tags,
)
from tabloom.session import create_literal_df
from tabloom.sinks.csv import write_crlf_csv
from tabloom.workspace import checkpoint_df, write_parquet

FOOD_RECORD_PATHS = {"foods": ".//food"}
FOOD_RULES = CellRules(
    attributes={"calories": ("total", "fat")}, groups=("vitamins", "minerals")
)

# A standard food record has two text fields and fourteen numeric fields, seven of them nutrients.
TEXT_FIELDS = ("name", "mfr")
NUTRIENTS = (
    "total-fat",
    "saturated-fat",
    "cholesterol",
    "sodium",
    "carb",
    "fiber",
    "protein",
)
AMOUNT_FIELDS = (
    "serving",
    "calories_total",
    "calories_fat",
    *NUTRIENTS,
    "vitamins_a",
    "vitamins_c",
    "minerals_ca",
    "minerals_fe",
)
COLUMN_NAMES = {
    field: field.replace("-", "_") for field in (*TEXT_FIELDS, *AMOUNT_FIELDS)
}


def parse_nutrition_files(files: DataFrame) -> DataFrame:
    """Return each file with its validation status and, if accepted, its ``foods`` as field maps."""
    return parse_xml_deliveries(files, FOOD_RECORD_PATHS).withColumn(
        "foods", _food_cell_maps()
    )


@built_once
def _food_cell_maps() -> Column:
    return transform(
        "foods", lambda food: map_from_entries_keep_last(cell_entries(food, FOOD_RULES))
    )


def flatten_foods(parsed: DataFrame) -> DataFrame:
    """Explode parsed files into one row per food, with ``file_id``, ``food_no`` and ``cells``."""
    return explode_with_position(
        parsed.select("file_id", "foods"), "foods", "cells", "food_no"
    )


def _food_records(files: DataFrame, tags: Collection[str] | None = None) -> DataFrame:
    parsed = parse_xml_deliveries(files, FOOD_RECORD_PATHS, tags).select(
        "file_id", "received_at", "foods"
    )
    return explode_with_position(parsed, "foods", "record", "food_no")


def read_foods(files: DataFrame, *fields: str) -> DataFrame:
    """Read ``file_id``, ``received_at``, ``food_no`` and ``cells`` for each food in a single pass.

    If ``fields`` are given, tags that cannot populate them are skipped.
    """
    return flatten_xml(_food_records(files, source_tags(fields) or None), FOOD_RULES)


def with_amounts(foods: DataFrame, *fields: str) -> DataFrame:
    """Add a double column for each field; null where the value is missing or non-numeric."""
    parsed = with_columns_no_pushdown(
        foods, _numbers=transform(get_cell_values(fields), try_number)
    )
    amount_exprs = [
        f"_numbers[{index}] AS {COLUMN_NAMES[field]}"
        for index, field in enumerate(fields)
    ]
    return parsed.selectExpr("*", *amount_exprs).drop("_numbers")


def write_foods_csv(foods: DataFrame, path: str) -> list[str]:
    """Overwrite the flat foods CSV with one column per observed field and return its header."""
    header = discover_names(foods, map_keys("cells"))
    write_crlf_csv(foods, path, header, get_cell_values(header))
    return header


def select_standard_columns(foods: DataFrame) -> DataFrame:
    """Select the standard fields, plus any non-empty extras as sorted ``name=value`` strings."""

    def is_extra_field(name: Column, value: Column) -> Column:
        return ~array_contains(literal_array(COLUMN_NAMES), name) & (value != "")

    extra_entries = sort_array(map_entries(map_filter("cells", is_extra_field)))
    pairs = transform(
        extra_entries, lambda entry: concat_ws("=", entry["key"], entry["value"])
    )
    wide_df = map_to_columns(
        foods.select("cells", pairs.alias("other_cells")), COLUMN_NAMES
    )
    return wide_df.select(*sorted(COLUMN_NAMES.values()), "other_cells")


def long_cells(files: DataFrame) -> DataFrame:
    """Return one row per food and field, with its last value and how many times it was set."""
    foods = _food_records(files).withColumn(
        "entries", cell_entries(col("record"), FOOD_RULES)
    )
    entries, names = col("entries"), col("names")
    long_df = with_columns_no_pushdown(
        foods, names=entries["key"], cells=map_from_entries_keep_last(entries)
    ).select("*", explode("cells").alias("cell_name", "cell_value"))
    times_set = size(names) - size(array_remove(names, col("cell_name")))
    columns = ["file_id", "food_no", "cell_name", "cell_value"]
    return long_df.select(*columns, times_set.alias("times_set"))


def build_column_catalog(files: DataFrame) -> DataFrame:
    """Profile each field: its position in the flat CSV and its non-empty and numeric counts."""
    long_df = read_foods(files).select(
        "received_at", explode("cells").alias("cell_name", "text")
    )
    field_stats = long_df.groupBy("cell_name").agg(
        count("*").alias("foods"),
        count_if(col("text") != "").alias("filled"),
        count(try_number(col("text"))).alias("numbers"),
        F.min("received_at").alias("first_seen"),
    )
    numbered = with_running_total(checkpoint_df(field_stats), "cell_name", lit(1))
    position = col("running_total").cast("int").alias("position")
    return numbered.select(
        "cell_name", position, "foods", "filled", "numbers", "first_seen"
    )


def audit_units(files: DataFrame) -> DataFrame:
    """Return the count, mean and range of top-level food amounts per ``tag`` and ``units``.

    The flat outputs drop units, so a tag that has several rows here mixes units in one column.
    """
    children = _food_records(files).select(inline("record"))
    amounts = filter_not_null(
        with_columns_no_pushdown(children, amount=try_number(col("text"))), "amount"
    )
    return amounts.groupBy(
        "tag", strip_text(col("attributes")["units"]).alias("units")
    ).agg(
        count("*").alias("amounts"),
        F.min("amount").alias("least"),
        avg("amount").alias("mean"),
        F.max("amount").alias("greatest"),
    )


def extract_xml_nodes(files: DataFrame) -> DataFrame:
    """Return a row per element and attribute of each well-formed file, with its path and value."""
    parsed = with_columns_no_pushdown(files, xml=xml_nodes(col("body")))
    return parsed.select("file_id", inline("xml.nodes"))


def load_typed_foods(files: DataFrame, out: str) -> DataFrame:
    """Overwrite ``<out>/foods`` with amounts cast to numbers and return its rows.

    Foods with a non-empty, non-numeric amount go to ``<out>/quarantine``, with the names of the
    invalid fields. Malformed files are listed in ``<out>/refused``.
    """

    def is_unparsable(name: Column, text: Column) -> Column:
        is_amount = array_contains(literal_array(AMOUNT_FIELDS), name)
        return is_amount & (text != "") & isnull(try_number(text))

    foods = flatten_foods(
        materialise_and_report_rejects(parse_nutrition_files(files), f"{out}/refused")
    )
    validated = foods.withColumn(
        "bad_cells", map_keys(map_filter("cells", is_unparsable))
    )
    is_invalid = size("bad_cells") > 0
    write_parquet(validated.filter(is_invalid), f"{out}/quarantine")
    typed = map_to_columns(
        with_amounts(validated.filter(~is_invalid), *AMOUNT_FIELDS),
        {name: name for name in TEXT_FIELDS},
    )
    return write_parquet(
        typed.select("file_id", "food_no", *COLUMN_NAMES.values()), f"{out}/foods"
    )


def _nutrient_amounts(foods: DataFrame) -> DataFrame:
    """Unpivot to one row per food and ``nutrient`` with a numeric ``amount``."""
    exploded = foods.withColumn("nutrient", explode(literal_array(NUTRIENTS)))
    parsed = with_columns_no_pushdown(
        exploded, amount=try_number(col("cells")[col("nutrient")])
    )
    return filter_not_null(parsed, "amount").drop("cells")


def _all_nutrients(spark: SparkSession) -> DataFrame:
    return create_literal_df(spark, [(name,) for name in NUTRIENTS], "nutrient string")


def trim_nutrients(files: DataFrame, lo: float = LOW, hi: float = HIGH) -> DataFrame:
    """Return each nutrient's percentile band and the count and mean of the amounts within it."""
    group_keys = ["nutrient"]
    histogram = build_histogram(
        _nutrient_amounts(read_foods(files, *NUTRIENTS)), "amount", group_keys
    )
    summary = summarize_trim(
        histogram, group_bands(histogram, group_keys, lo, hi), group_keys
    )
    return (
        _all_nutrients(files.sparkSession)
        .join(summary, group_keys, "left")
        .select(
            "nutrient",
            zeroifnull("total").alias("amounts"),
            col("band_low").alias("p05"),
            col("band_high").alias("p95"),
            zeroifnull("kept").alias("kept"),
            "mean_kept",
        )
    )


def manufacturer_extremes(files: DataFrame, k: int = LIST_LENGTH) -> DataFrame:
    """Return the top and bottom ``k`` manufacturers by mean calories per food."""
    foods = with_amounts(read_foods(files, "mfr", "calories_total"), "calories_total")
    manufacturer_stats = (
        filter_not_null(foods, "calories_total")
        .withColumn("mfr", col("cells")["mfr"])
        .filter(col("mfr") != "")
        .groupBy("mfr")
        .agg(count("*").alias("foods"), avg("calories_total").alias("mean_calories"))
    )
    return extremes(
        manufacturer_stats, "mean_calories", "mfr", ("highest", "lowest"), k
    )


def daily_value_shares(files: DataFrame) -> DataFrame:
    """Return each food's nutrients as a percentage of the daily values in the same file."""
    paths = {**FOOD_RECORD_PATHS, "advice": "daily-values"}
    parsed = parse_xml_deliveries(files, paths, source_tags(NUTRIENTS))
    raw_values = map_from_entries_keep_last(transform(flatten("advice"), leaf_text))
    nutrient_values = map_filter(raw_values, lambda name, _: name.isin(*NUTRIENTS))
    daily_values = transform_values(nutrient_values, lambda _, text: try_number(text))
    documents = parsed.select("file_id", daily_values.alias("daily_values"), "foods")

    foods = flatten_xml(
        explode_with_position(documents, "foods", "record", "food_no"), FOOD_RULES
    )
    daily_value = col("daily_values")[col("nutrient")]
    return _nutrient_amounts(foods).select(
        "file_id",
        "food_no",
        "nutrient",
        "amount",
        daily_value.alias("daily_value"),
        when(daily_value > 0, 100 * col("amount") / daily_value).alias("percent"),
    )
