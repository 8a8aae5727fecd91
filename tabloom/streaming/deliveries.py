"""Parse delivered files as they arrive, quarantining rejected files without failing the stream."""

from abc import abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    create_map,
    explode,
    map_concat,
    map_from_arrays,
    map_keys,
)

from tabloom.functions.arrays import literal_array
from tabloom.functions.text import column
from tabloom.operators.deliveries import REJECTION_SCHEMA, refused, drop_accepted_bodies
from tabloom.operators.projection import union_aligned
from tabloom.operators.wide import (
    OVERFLOW_COLUMN,
    MAX_WIDE_COLUMNS,
    name_checksum,
    names_by_frequency,
    map_to_columns,
    map_to_columns_with_overflow,
)
from tabloom.plans import nutrition, pets, sensor_files
from tabloom.session import cached, create_literal_df
from tabloom.sinks.parts import PART_COLUMN
from tabloom.streaming.job import StreamJob


class DeliveryJob(StreamJob):
    """Appends accepted files' rows to ``<folder>/rows`` and rejections to ``<folder>/refused``."""

    schema: str

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.rows = self._output("rows", self.schema)
        self.refused = self._output("refused", REJECTION_SCHEMA)

    @abstractmethod
    def rows_of(self, parsed_df: DataFrame, batch_id: int) -> DataFrame:
        """Return the output rows for a micro-batch of parsed deliveries."""

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        with cached(drop_accepted_bodies(batch_df)) as parsed_df:
            self.refused.write(refused(parsed_df), batch_id)
            self.rows.write(self.rows_of(parsed_df, batch_id), batch_id)

    def result(self) -> DataFrame:
        return self.rows.read()


class FlattenPets(DeliveryJob):
    """Flattens JSON files into one row per favourite food."""

    schema = f"file_id bigint, pet_no int, food_no int, {pets.FLAT_SCHEMA}"

    def transform(self, stream_df: DataFrame) -> DataFrame:
        return pets.parse_pet_files(stream_df)

    def rows_of(self, parsed_df: DataFrame, batch_id: int) -> DataFrame:
        return pets.flat_pets(parsed_df)


class IngestSensorFiles(DeliveryJob):
    """Parses CSV files into typed readings, accepting or rejecting each file as a whole."""

    schema = f"file_id bigint, {sensor_files.RECORD_SCHEMA}"

    def transform(self, stream_df: DataFrame) -> DataFrame:
        return sensor_files.judge_sensor_files(stream_df)

    def rows_of(self, parsed_df: DataFrame, batch_id: int) -> DataFrame:
        return sensor_files.typed_records(parsed_df)


class FlattenNutrition(DeliveryJob):
    """Flattens XML files into a wide table whose schema evolves as new cell names appear.

    Each partition is written with only the columns its foods use, and schemas are merged on read,
    so a new tag never requires rewriting existing rows. ``<folder>/columns`` stores the mapping
    from cell name to column name. Once ``MAX_WIDE_COLUMNS`` is reached, cells with new names go
    into the ``OVERFLOW_COLUMN`` map.
    """

    keys = ("file_id", "food_no")
    schema = "file_id bigint, food_no int"

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.columns = self._output("columns", "cell_name string, column_name string")

    def transform(self, stream_df: DataFrame) -> DataFrame:
        return nutrition.parse_nutrition_files(stream_df)

    def rows_of(self, parsed_df: DataFrame, batch_id: int) -> DataFrame:
        return self._widened(nutrition.flatten_foods(parsed_df), batch_id)

    def result(self) -> DataFrame:
        """Return the wide table. A column is empty for rows written before it was added."""
        wide_df = self.rows.read(all_columns=True)
        return union_aligned(
            wide_df, keep=[*self.keys, *{OVERFLOW_COLUMN} & {*wide_df.columns}]
        )

    def filled_cells(self) -> DataFrame:
        """Unpivot the wide table into ``cell_name`` and ``cell_value``, dropping empty cells."""
        wide_df = self.result()
        column_map = {
            cell: name
            for cell, name in self.columns.read().collect()
            if name in wide_df.columns
        }
        values = array(*map(column, column_map.values())).cast("array<string>")
        cells = map_from_arrays(literal_array(column_map), values)
        if OVERFLOW_COLUMN in wide_df.columns:
            cells = map_concat(cells, coalesce(OVERFLOW_COLUMN, create_map()))
        long_df = wide_df.select(
            *self.keys, explode(cells).alias("cell_name", "cell_value")
        )
        return long_df.filter(col("cell_value") != "")

    def _widened(self, foods_df: DataFrame, batch_id: int) -> DataFrame:
        """Pivot cells into columns, registering a column for each new cell name up to the limit.

        Spark column names are case-insensitive, so a colliding name is suffixed with ``~`` and a
        checksum. XML names cannot contain ``~``.
        """
        column_map = dict(self.columns.read(before=batch_id).collect())
        new_mappings = []
        used_names = {
            name.casefold()
            for name in (*column_map, *self.keys, PART_COLUMN, OVERFLOW_COLUMN)
        }
        cell_names = names_by_frequency(foods_df, map_keys("cells"))
        for cell in cell_names:
            if cell not in column_map and len(column_map) < MAX_WIDE_COLUMNS:
                has_collision = cell.casefold() in used_names
                column_map[cell] = (
                    f"{cell}~{name_checksum(cell)}" if has_collision else cell
                )
                used_names.add(cell.casefold())
                new_mappings.append((cell, column_map[cell]))
        if new_mappings:
            self.columns.write(
                create_literal_df(self.spark, new_mappings, self.columns.schema),
                batch_id,
            )
        batch_columns = {
            cell: column_map[cell] for cell in cell_names if cell in column_map
        }
        return (
            map_to_columns(foods_df, batch_columns)
            if len(batch_columns) == len(cell_names)
            else map_to_columns_with_overflow(foods_df, batch_columns)
        )
