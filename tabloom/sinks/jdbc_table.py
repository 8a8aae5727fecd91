"""JDBC sink for a relational database table."""

import datetime as dt
import itertools
import logging
import uuid
from collections.abc import Iterator, Mapping, Sequence
from contextlib import closing, contextmanager
from dataclasses import dataclass, field

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import DataType, DecimalType, NumericType, StringType, StructType

from tabloom.functions.text import column
from tabloom.operators.projection import select_columns
from tabloom.sinks.target import ALL_DAYS, DayRange, Target

log = logging.getLogger(__name__)

PROPERTY_SETTINGS_PREFIX = "spark.tabloom.jdbc.properties."
CONNECTIONS_SETTING = "spark.tabloom.jdbc.connections"

# Other databases auto-commit TRUNCATE, so a failed load could not be rolled back.
_TRUNCATE_URL_PREFIXES = ("jdbc:postgresql:", "jdbc:derby:")
_ROWS_PER_REQUEST = "10000"
_MAX_STAGING_ATTEMPTS = 3


@dataclass(frozen=True)
class Database:
    """A JDBC URL, its connection properties, and the maximum concurrent connections per job."""

    url: str = field(repr=False)
    properties: Mapping[str, str] = field(default_factory=dict, repr=False)
    connections: int = 8

    @classmethod
    def from_settings(cls, spark: SparkSession, url: str) -> "Database":
        """Configure the database at ``url`` with connection properties from the Spark config.

        For example, ``spark.tabloom.jdbc.properties.password`` sets the ``password`` property.
        """
        properties = {
            key.removeprefix(PROPERTY_SETTINGS_PREFIX): value
            for key, value in spark.conf.getAll.items()
            if key.startswith(PROPERTY_SETTINGS_PREFIX)
        }
        return cls(
            url,
            properties,
            int(spark.conf.get(CONNECTIONS_SETTING, str(cls.connections))),
        )

    @classmethod
    def embedded(cls, spark: SparkSession, path: str) -> "Database":
        """Configure Spark's bundled Derby database, visible only to a local session's process."""
        spark._jvm.System.getProperties().putIfAbsent(
            "derby.stream.error.method", "java.io.Writer.nullWriter"
        )
        return cls(f"jdbc:derby:{path};create=true")

    def sql_type(self, data_type: DataType) -> str:
        """Map a Spark type to a SQL type: Derby's dialect for Derby, otherwise PostgreSQL's."""
        is_derby = self.url.startswith("jdbc:derby:")
        if isinstance(data_type, StringType):
            return "CLOB" if is_derby else "TEXT"
        if isinstance(data_type, DecimalType):
            precision = (
                min(data_type.precision, 31) if is_derby else data_type.precision
            )
            return f"NUMERIC({precision},{data_type.scale})"
        return data_type.simpleString().upper()


def _date_literal(day: dt.date) -> str:
    return f"{{d '{day.isoformat()}'}}"


def _range_predicates(name: str, bounds: Sequence[str]) -> list[str]:
    """Build predicates that partition a column's non-null values at ascending ``bounds``."""
    if not bounds:
        return [f"{name} IS NOT NULL"]
    between = [
        f"{name} >= {low} AND {name} < {high}"
        for low, high in itertools.pairwise(bounds)
    ]
    return [f"{name} < {bounds[0]}", *between, f"{name} >= {bounds[-1]}"]


class JdbcTable(Target):
    """A database table where each load is applied in a single transaction.

    Executors write to a staging table in parallel; the database then deletes the old rows and
    inserts the staged ones. Readers never see a partially applied load.
    """

    def __init__(
        self,
        spark: SparkSession,
        database: Database,
        name: str,
        schema: str,
        day_col: str,
    ):
        self.spark = spark
        self.database = database
        self.name = name
        self.schema = StructType.fromDDL(schema)
        self.day_col = day_col
        for identifier in [*name.split("."), *self.schema.names, day_col]:
            if not (identifier.isascii() and identifier.isidentifier()):
                raise ValueError(f"not a plain SQL identifier: {identifier!r}")

    def is_present(self) -> bool:
        with self._connect() as connection:
            metadata = connection.getMetaData()
            normalize_case = (
                str.upper if metadata.storesUpperCaseIdentifiers() else str.lower
            )
            namespace, _, table = normalize_case(self.name).rpartition(".")
            result_set = metadata.getTables(
                None, namespace or connection.getSchema(), table, None
            )
            while result_set.next():
                if result_set.getString("TABLE_NAME") == table:
                    return True
            return False

    def ensure_table(self) -> None:
        if not self.is_present():
            self._transact([self._create(self.name)])

    def read(self) -> DataFrame:
        return select_columns(self.read_all_columns(), self.schema.names)

    def read_all_columns(self) -> DataFrame:
        """Read all columns over parallel connections, using similarly sized partitions.

        Identifier casing varies by database, so columns outside the declared schema are lowercased.
        """
        predicates = self._shares()
        options = self._options(fetchsize=_ROWS_PER_REQUEST)
        df = self.spark.read.jdbc(
            self.database.url, self.name, predicates=predicates, properties=options
        ).coalesce(self.database.connections)
        declared_fields = {f.name.lower(): f for f in self.schema}
        return df.select(
            *(
                (
                    column(name).cast(f.dataType).alias(f.name)
                    if (f := declared_fields.get(name.lower()))
                    else column(name).alias(name.lower())
                )
                for name in df.columns
            )
        )

    def append_rows(self, df: DataFrame) -> None:
        with self._staged(df) as insert_statements:
            self._transact(insert_statements)

    def delete_days(self, days: DayRange) -> None:
        self._delete_then(days, [])

    def replace_days(self, df: DataFrame, days: DayRange) -> None:
        with self._staged(
            df.filter(days.covers(column(self.day_col)))
        ) as insert_statements:
            self._delete_then(days, insert_statements)

    def _delete_then(self, days: DayRange, statements: Sequence[str]) -> None:
        """Delete a date range, then execute ``statements`` in the same transaction."""
        delete_sql = self._delete(days)
        with self._transaction() as connection:
            try:
                connection.createStatement().execute(delete_sql)
            except Py4JJavaError:
                if not delete_sql.startswith("TRUNCATE"):
                    raise
                # A trigger, foreign key or missing privilege may block TRUNCATE but allow DELETE.
                log.warning(
                    "%s cannot be truncated; deleting its rows instead", self.name
                )
                connection.rollback()
                connection.createStatement().execute(f"DELETE FROM {self.name}")
            for statement in statements:
                connection.createStatement().execute(statement)

    def _shares(self) -> list[str]:
        """Build partition predicates that group consecutive small days and split large ones."""
        day_col = self.day_col
        count_sql = f"SELECT {day_col}, COUNT(*) AS row_count FROM {self.name} GROUP BY {day_col}"
        counts_by_day = dict(self._load(query=count_sql).collect())
        target_size = sum(counts_by_day.values()) // self.database.connections + 1
        null_count = counts_by_day.pop(None, 0)

        bounds, sizes = [], [0]
        for date, count in sorted(counts_by_day.items()):
            if sizes[-1] and sizes[-1] + count / 2 > target_size:
                bounds.append(_date_literal(date))
                sizes.append(0)
            sizes[-1] += count
        ranges = [
            *zip(_range_predicates(day_col, bounds), sizes, strict=True),
            (f"{day_col} IS NULL", null_count),
        ]
        return [
            predicate
            for condition, size in ranges
            for predicate in self._parts(condition, size, round(size / target_size))
        ]

    def _parts(self, condition: str, row_count: int, num_partitions: int) -> list[str]:
        """Build predicates that split rows matching ``condition`` at a numeric column's quantiles."""
        split_col = next(
            (f.name for f in self.schema if isinstance(f.dataType, NumericType)), None
        )
        if num_partitions < 2 or split_col is None:
            return [condition]
        sorted_sql = f"SELECT {split_col} FROM {self.name} WHERE {condition} ORDER BY {split_col}"
        bounds = set()
        for i in range(1, num_partitions):
            quantile_sql = f"{sorted_sql} OFFSET {row_count * i // num_partitions} ROWS FETCH FIRST ROW ONLY"
            bounds.update(*self._load(query=quantile_sql).collect())
        predicates = _range_predicates(
            split_col, [f"{bound:f}" for bound in sorted(bounds - {None})]
        )
        predicates[-1] = f"({predicates[-1]} OR {split_col} IS NULL)"
        return [f"{condition} AND {predicate}" for predicate in predicates]

    @contextmanager
    def _staged(self, df: DataFrame) -> Iterator[list[str]]:
        """Write ``df`` to a staging table and yield its INSERT statements (none if it is empty)."""
        df = select_columns(df, self.schema.names)
        expected_count = df.count()
        if expected_count == 0:
            yield []
            return
        columns = ", ".join(self.schema.names)
        namespace, dot, _ = self.name.rpartition(".")
        for _ in range(_MAX_STAGING_ATTEMPTS):
            staging = f"{namespace}{dot}staging_{uuid.uuid4().hex}"
            self._transact([self._create(staging)])
            try:
                # A task that is lost after committing gets retried, which duplicates its rows.
                if self._fill(staging, df) == expected_count:
                    yield [
                        f"INSERT INTO {self.name} ({columns}) SELECT {columns} FROM {staging}"
                    ]
                    return
                log.warning(
                    "%s does not hold exactly %d rows; staging again",
                    staging,
                    expected_count,
                )
            finally:
                self._transact([f"DROP TABLE {staging}"])
        raise RuntimeError(
            f"could not stage exactly {expected_count} rows for {self.name}"
        )

    def _fill(self, table: str, df: DataFrame) -> int:
        """Append ``df`` to ``table`` from the executors and return the table's row count."""
        options = self._options(dbtable=table, batchsize=_ROWS_PER_REQUEST)
        renamed_df = df.toDF(*self._load(dbtable=table).columns)
        renamed_df.write.format("jdbc").options(**options).mode("append").save()
        return self._load(query=f"SELECT COUNT(*) AS row_count FROM {table}").first()[0]

    def _create(self, table: str) -> str:
        columns = ", ".join(
            f"{f.name} {self.database.sql_type(f.dataType)}" for f in self.schema
        )
        return f"CREATE TABLE {table} ({columns})"

    def _delete(self, days: DayRange) -> str:
        if days == ALL_DAYS and self.database.url.startswith(_TRUNCATE_URL_PREFIXES):
            return f"TRUNCATE TABLE {self.name}"
        bounds = [(">=", days.first), ("<=", days.last)]
        filters = [
            f"{self.day_col} {op} {_date_literal(day)}" for op, day in bounds if day
        ]
        return f"DELETE FROM {self.name}" + (
            f" WHERE {' AND '.join(filters)}" if filters else ""
        )

    def _options(self, **options: str) -> dict[str, str]:
        database = self.database
        base_options = {"url": database.url, "numPartitions": str(database.connections)}
        return {**database.properties, **base_options, **options}

    def _load(self, **options: str) -> DataFrame:
        options = self._options(fetchsize=_ROWS_PER_REQUEST, **options)
        return self.spark.read.format("jdbc").options(**options).load()

    def _connect(self):
        """Open a connection for statements that Spark's JDBC writer cannot issue."""
        jvm_sql = self.spark._jvm.org.apache.spark.sql
        scala_options = self.spark._jvm.PythonUtils.toScalaMap(
            self._options(dbtable=self.name)
        )
        options = jvm_sql.execution.datasources.jdbc.JDBCOptions(scala_options)
        dialect = jvm_sql.jdbc.JdbcDialects.get(self.database.url)
        return closing(dialect.createConnectionFactory(options).apply(-1))

    def _transact(self, statements: Sequence[str]) -> None:
        with self._transaction() as connection:
            for statement in statements:
                connection.createStatement().execute(statement)

    @contextmanager
    def _transaction(self) -> Iterator:
        with self._connect() as connection:
            connection.setAutoCommit(False)
            try:
                yield connection
                connection.commit()
            except BaseException:
                connection.rollback()
                raise
