"""Queries over the raw sensor CSV files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat, lit

from tabloom.functions.times import format_iso_date
from tabloom.operators.ranking import LIST_LENGTH
from tabloom.plans import sensor_files
from tabloom.plans.readings import RAW_COLUMNS
from tabloom.sources.landing import read_landed
from tabloom.workspace import run_folder


def sensor_csv_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full sensor pipeline on the CSV files and union its three outputs."""
    files_df = read_landed(spark, data_dir, "sensor_csv_files")
    analysis = sensor_files.analyse_sensor_files(
        files_df, run_folder(spark, "sensor_csv_analysis")
    )
    extremes_df = analysis.extremes.select(
        concat("kind", lit(f"_{LIST_LENGTH}")).alias("output"),
        "place",
        format_iso_date(col("day")).alias("noted_date"),
        "temp",
    )
    clean_df = analysis.clean.withColumn("output", lit("clean"))
    return extremes_df.unionByName(clean_df, allowMissingColumns=True).select(
        "output", "place", *RAW_COLUMNS
    )


def sensor_csv_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the CSV files, in any column order, into one raw table with source metadata per row."""
    files_df = read_landed(spark, data_dir, "sensor_csv_files")
    return sensor_files.ingest_sensor_files(
        files_df, run_folder(spark, "sensor_csv_ingest")
    )


def sensor_csv_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the strict validation result for each CSV file."""
    validation_df = sensor_files.judge_sensor_files(
        read_landed(spark, data_dir, "sensor_csv_files")
    )
    return validation_df.select(*sensor_files.VALIDATION_COLUMNS)


def csv_header_union(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the CSV files into a merged schema sorted by column name, and profile its columns."""
    files_df = read_landed(spark, data_dir, "sensor_csv_files")
    return sensor_files.union_sensor_files(
        files_df, run_folder(spark, "csv_header_union")
    )
