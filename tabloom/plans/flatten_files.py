"""Flatten delivered JSON and XML files into CSV, one format at a time or both in one run."""

import logging
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_size, col, count, count_if, lit, zeroifnull

from tabloom.operators.deliveries import (
    ACCEPTED,
    parse_xml_deliveries,
    materialise_and_report_rejects,
)
from tabloom.plans import nutrition, pets

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class FlatOutput:
    """The result of writing a flattened CSV.

    ``rows`` holds the output rows. ``deliveries`` holds each input file's ``status`` and number of
    ``records``.
    """

    name: str
    location: str
    header: list[str]
    rows: DataFrame
    deliveries: DataFrame

    def summary(self) -> DataFrame:
        """Return one row with the input and output counts and the CSV header."""
        return self.deliveries.agg(
            lit(self.name).alias("output"),
            count("*").alias("files"),
            count_if(col("status") != ACCEPTED).alias("refused_files"),
            zeroifnull(F.sum("records")).alias("records"),
            lit(self.rows.count()).cast("bigint").alias("rows_written"),
            lit(",".join(self.header)).alias("header"),
        )


def flatten_pet_files(files: DataFrame, out: str) -> FlatOutput:
    """Write a row per favourite food to ``<out>/pets_flat``, rejects to ``<out>/pets_refused``."""
    parsed = materialise_and_report_rejects(
        pets.parse_pet_files(files), f"{out}/pets_refused"
    )
    flat_df = pets.flat_pets(parsed)
    location = f"{out}/pets_flat"
    header = pets.write_pets_csv(flat_df, location)
    return FlatOutput(
        "pets_flat",
        location,
        header,
        flat_df,
        _select_validation_results(parsed, "records"),
    )


def flatten_nutrition_files(files: DataFrame, out: str) -> FlatOutput:
    """Write a row per food to ``<out>/nutrition_flat``, rejects to ``<out>/nutrition_refused``."""
    parsed = materialise_and_report_rejects(
        nutrition.parse_nutrition_files(files), f"{out}/nutrition_refused"
    )
    flat_df = nutrition.flatten_foods(parsed)
    location = f"{out}/nutrition_flat"
    header = nutrition.write_foods_csv(flat_df, location)
    return FlatOutput(
        "nutrition_flat",
        location,
        header,
        flat_df,
        _select_validation_results(parsed, "foods"),
    )


def flatten_files(
    pet_files: DataFrame, nutrition_files: DataFrame, out: str
) -> list[FlatOutput]:
    """Run both flatten jobs concurrently and return once both outputs are complete.

    The jobs are independent: if one fails, the other still finishes before the error is raised.
    """
    with_job_settings = inheritable_thread_target(pet_files.sparkSession)
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(with_job_settings(flatten_pet_files), pet_files, out),
            pool.submit(
                with_job_settings(flatten_nutrition_files), nutrition_files, out
            ),
        ]
    outputs = [future.result() for future in futures]
    log.info(
        "flat files are complete at %s",
        " and ".join(output.location for output in outputs),
    )
    return outputs


def validate_documents(pet_files: DataFrame, nutrition_files: DataFrame) -> DataFrame:
    """Return the validation result of every JSON and XML file, without writing anything."""
    json_results = _select_validation_results(
        pets.parse_pet_files(pet_files), "records"
    )
    xml_results = _select_validation_results(
        parse_xml_deliveries(nutrition_files, nutrition.FOOD_RECORD_PATHS, tags=()),
        "foods",
    )
    return json_results.selectExpr("'pets' AS source", "*").union(
        xml_results.selectExpr("'nutrition'", "*")
    )


def _select_validation_results(parsed: DataFrame, records_col: str) -> DataFrame:
    record_count = array_size(records_col).cast("bigint")
    return parsed.select("file_id", "status", record_count.alias("records"), "detail")
