"""Queries over the JSON and XML deliveries."""

from pyspark.sql import DataFrame, SparkSession

from tabloom.plans import flatten_files, json_discovery, nutrition, pets
from tabloom.sources.landing import read_landed
from tabloom.workspace import run_folder, write_parquet


def pets_flatten(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the pet JSON files into a CSV with one row per favourite food."""
    files = read_landed(spark, data_dir, "pet_files")
    output = flatten_files.flatten_pet_files(files, run_folder(spark, "pets_flatten"))
    return output.rows.select(*pets.FLAT_COLUMNS.values())


def nutrition_flatten(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the XML files into a CSV with one row per food and columns inferred from the data."""
    files = read_landed(spark, data_dir, "nutrition_files")
    output = flatten_files.flatten_nutrition_files(
        files, run_folder(spark, "nutrition_flatten")
    )
    return nutrition.select_standard_columns(output.rows)


def flatten_files_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the JSON and XML files and return a summary of both outputs."""
    json_output, xml_output = flatten_files.flatten_files(
        read_landed(spark, data_dir, "pet_files"),
        read_landed(spark, data_dir, "nutrition_files"),
        run_folder(spark, "flatten_files_run"),
    )
    return json_output.summary().union(xml_output.summary())


def document_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the validation status of each JSON and XML file."""
    return flatten_files.validate_documents(
        read_landed(spark, data_dir, "pet_files"),
        read_landed(spark, data_dir, "nutrition_files"),
    )


def pet_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a typed table with one row per pet, keeping its foods as an array."""
    typed = pets.typed_pets(read_landed(spark, data_dir, "pet_files"))
    return write_parquet(typed, run_folder(spark, "pet_records"))


def pet_lines_flatten(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten pet records delivered as JSON Lines, quarantining individual malformed lines."""
    lines = read_landed(spark, data_dir, "pet_lines")
    return pets.flatten_pet_lines(lines, run_folder(spark, "pet_lines_flatten"))


def pet_field_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report schema drift: the pet records' fields and JSON types, and which flattening drops."""
    return pets.detect_schema_drift(read_landed(spark, data_dir, "pet_files"))


def json_discovered_flatten(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten pet records into wide parent and child tables with inferred schemas; union them."""
    files = read_landed(spark, data_dir, "pet_files")
    out = run_folder(spark, "json_discovered_flatten")
    return json_discovery.flatten_discovered_json(files, pets.PETS_KEY, out).stacked


def pet_top_foods(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the five most popular foods for each species."""
    return pets.top_foods(read_landed(spark, data_dir, "pet_files"))


def pet_food_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find frequent itemsets of two to four foods, with a minimum support of 1% and five pets."""
    return pets.find_frequent_food_sets(read_landed(spark, data_dir, "pet_files"))


def nutrition_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """List all food values in long format, showing where a repeated tag overwrote a value."""
    return nutrition.long_cells(read_landed(spark, data_dir, "nutrition_files"))


def nutrition_column_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the flat food schema and profile each column's completeness and numeric content."""
    return nutrition.build_column_catalog(
        read_landed(spark, data_dir, "nutrition_files")
    )


def nutrition_unit_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the units used for each amount, to find flattened columns with mixed units."""
    return nutrition.audit_units(read_landed(spark, data_dir, "nutrition_files"))


def xml_deep_flatten(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the XML files to any depth as paths and values, attributes included."""
    return nutrition.extract_xml_nodes(read_landed(spark, data_dir, "nutrition_files"))


def nutrition_typed_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reload a table of foods with numeric amounts, quarantining records that fail to parse."""
    files = read_landed(spark, data_dir, "nutrition_files")
    return nutrition.load_typed_foods(files, run_folder(spark, "nutrition_typed_load"))


def nutrient_percentile_trim(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trim each of the seven nutrients to its own 5th to 95th percentile."""
    return nutrition.trim_nutrients(read_landed(spark, data_dir, "nutrition_files"))


def maker_calorie_extremes(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the top five and bottom five manufacturers by mean calories."""
    return nutrition.manufacturer_extremes(
        read_landed(spark, data_dir, "nutrition_files")
    )


def nutrition_daily_value_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Express each food's nutrients as a percentage of its file's daily values."""
    return nutrition.daily_value_shares(read_landed(spark, data_dir, "nutrition_files"))
