"""Jobs for delivered sensor CSV files, with columns resolved from each file's own header."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    array_remove,
    array_size,
    col,
    count,
    explode,
    format_string,
    get,
    isnull,
    least,
    posexplode,
    size,
    struct,
    transform,
    when,
)

from tabloom.functions.arrays import first_true_position, literal_array
from tabloom.functions.numbers import try_number
from tabloom.functions.reuse import built_once
from tabloom.functions.text import is_present, null_if_missing
from tabloom.functions.times import try_timestamp
from tabloom.operators.deliveries import (
    ACCEPTED,
    Columns,
    filter_accepted,
    parse_csv_deliveries,
    materialise_and_report_rejects,
)
from tabloom.operators.nested import unnest_records
from tabloom.operators.percentiles import HIGH, LOW
from tabloom.operators.projection import with_columns_no_pushdown
from tabloom.operators.ranking import LIST_LENGTH
from tabloom.operators.wide import discover_names
from tabloom.plans.cleaning import clean_readings, validate_and_clean, write_clean_csv
from tabloom.plans.daily import daily_mean, write_extremes
from tabloom.plans.readings import (
    RAW_COLUMNS,
    CSV_COLUMNS,
    TYPED_COLUMNS,
    parse_valid_readings,
    parse_readings,
)
from tabloom.sinks.csv import write_crlf_csv
from tabloom.workspace import write_parquet

BAD_VALUES = "bad_values"
RECORD_SCHEMA = "record_no int, id string, room_id string, noted_at timestamp_ntz, temp double, label string"
VALIDATION_COLUMNS = (
    "file_id",
    "status",
    "records",
    "bad_times",
    "bad_temps",
    "first_bad_record",
    "detail",
)


@dataclass(frozen=True)
class AnalysisResult:
    """The outputs of the sensor job: the hottest and coldest days, and the clean readings."""

    extremes: DataFrame
    clean: DataFrame


def _header_index(name: Column | str) -> Column:
    """Return the zero-based index of a column name in the file's header, or -1 if absent."""
    return (array_position("header", name) - 1).cast("int")


def parse_sensor_files(files: DataFrame) -> DataFrame:
    """Parse each delivery into an array of raw ``readings``, which is null for unreadable files."""
    parsed = parse_csv_deliveries(files, list(CSV_COLUMNS))
    return parsed.withColumn("readings", _map_rows_to_readings()).drop("header", "rows")


@built_once
def _map_rows_to_readings() -> Column:
    def build_reading(cells: Column) -> Column:
        fields = {
            name: get(cells, _header_index(csv_name))
            for csv_name, name in CSV_COLUMNS.items()
        }
        return struct(*(cell.alias(name) for name, cell in fields.items()))

    return when(col("status") == ACCEPTED, transform("rows", build_reading))


def judge_sensor_files(files: DataFrame) -> DataFrame:
    """Parse files with :func:`parse_sensor_files` and reject any with an invalid reading."""
    flag_columns, count_columns, status_columns = _value_checks()
    with_counts = with_columns_no_pushdown(
        parse_sensor_files(files).withColumns(flag_columns), **count_columns
    )
    return with_counts.drop(*flag_columns).withColumns(status_columns)


@built_once
def _value_checks() -> tuple[Columns, Columns, Columns]:
    def flag_invalid(array_column: str, parse: Callable[[Column], Column]) -> Column:
        return transform(
            array_column, lambda text: isnull(parse(text)) & is_present(text)
        )

    time_flags = col("_times")
    temp_flags = col("_temps")
    first_invalid = col("first_bad_record")
    flag_columns = {
        "_times": flag_invalid("readings.noted_date", try_timestamp),
        "_temps": flag_invalid("readings.temp", try_number),
    }
    count_columns = {
        "readings": col("readings"),
        "records": array_size("readings").cast("bigint"),
        "bad_times": array_size(array_remove(time_flags, False)).cast("bigint"),
        "bad_temps": array_size(array_remove(temp_flags, False)).cast("bigint"),
        "first_bad_record": least(
            first_true_position(time_flags), first_true_position(temp_flags)
        ),
    }
    error_message = format_string(
        "record %d has an invalid time or temperature", first_invalid
    )
    status_columns = {
        "status": when(first_invalid.isNull(), col("status")).otherwise(BAD_VALUES),
        "detail": when(first_invalid.isNull(), col("detail")).otherwise(error_message),
    }
    return flag_columns, count_columns, status_columns


def explode_raw_readings(
    parsed: DataFrame, keep: Sequence[str] = ("file_id",)
) -> DataFrame:
    """Explode accepted files into rows with the ``keep`` columns, ``record_no`` and raw values."""
    return unnest_records(filter_accepted(parsed).select(*keep, "readings"), "readings")


def typed_records(
    validated: DataFrame, keep: Sequence[str] = ("file_id",)
) -> DataFrame:
    """Explode accepted files into typed rows with the ``keep`` and ``RECORD_SCHEMA`` columns."""
    typed = parse_readings(explode_raw_readings(validated, keep))
    return typed.select(*keep, "record_no", *TYPED_COLUMNS).drop("day")


def ingest_sensor_files(files: DataFrame, out: str) -> DataFrame:
    """Write all records of readable files, even invalid ones, to ``<out>/raw`` and return them."""
    records = explode_raw_readings(
        materialise_and_report_rejects(parse_sensor_files(files), f"{out}/refused")
    )
    raw_columns = {name: null_if_missing(col(name)) for name in RAW_COLUMNS}
    return write_parquet(records.withColumns(raw_columns), f"{out}/raw")


def extract_valid_readings(files: DataFrame, rejects_path: str) -> DataFrame:
    """Eagerly validate files, report rejects and return the accepted files' typed readings."""
    return parse_valid_readings(
        explode_raw_readings(
            materialise_and_report_rejects(judge_sensor_files(files), rejects_path)
        )
    )


def analyse_readings(
    raw: DataFrame,
    out: str,
    k: int = LIST_LENGTH,
    lo: float = LOW,
    hi: float = HIGH,
    strict: bool = False,
) -> AnalysisResult:
    """Write the CSV outputs ``hottest_<k>``, ``coldest_<k>`` and ``clean`` under ``out``.

    Invalid rows go to ``<out>/quarantine`` or, with ``strict``, fail the run before any write.
    """
    cleaned = validate_and_clean(raw, f"{out}/quarantine", lo, hi, strict)
    return _write_analysis(parse_valid_readings(raw), cleaned, out, k)


def analyse_sensor_files(
    files: DataFrame, out: str, k: int = LIST_LENGTH, lo: float = LOW, hi: float = HIGH
) -> AnalysisResult:
    """Analyse files like :func:`analyse_readings`, reporting invalid files in ``<out>/refused``."""
    readings = extract_valid_readings(files, f"{out}/refused")
    return _write_analysis(readings, clean_readings(readings, lo, hi), out, k)


def _write_analysis(
    readings: DataFrame, cleaned: DataFrame, out: str, k: int
) -> AnalysisResult:
    extremes = write_extremes(daily_mean(readings), out, k)
    return AnalysisResult(extremes, write_clean_csv(cleaned, f"{out}/clean"))


def union_sensor_files(files: DataFrame, out: str) -> DataFrame:
    """Union readable files by column name into ``<out>/stacked`` and return column statistics."""
    accepted = filter_accepted(
        materialise_and_report_rejects(
            parse_csv_deliveries(files, list(CSV_COLUMNS)), f"{out}/refused"
        )
    )
    column_names = discover_names(accepted, col("header"))
    indexed = accepted.withColumn(
        "indexes", transform(literal_array(column_names), _header_index)
    )
    records = indexed.select("indexes", explode("rows").alias("cells"))
    aligned_cells = transform("indexes", lambda index: get("cells", index))
    write_crlf_csv(records, f"{out}/stacked", column_names, aligned_cells)

    file_columns = accepted.select(
        "rows", posexplode("header").alias("index", "column_name")
    )
    non_empty_count = size(
        F.filter("rows", lambda cells: get(cells, col("index")) != "")
    )
    position = array_position(literal_array(column_names), col("column_name"))
    return file_columns.groupBy("column_name").agg(
        position.cast("int").alias("position"),
        count("*").alias("files"),
        F.sum(non_empty_count).alias("filled_cells"),
        (records.count() - F.sum(non_empty_count)).alias("empty_cells"),
    )
