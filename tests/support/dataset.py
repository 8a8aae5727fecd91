"""Access a directory of landing tables with PyArrow and DuckDB, without Spark."""

from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

from tabloom.queries.readings_sql import READINGS_CTES
from tabloom.sources.landing import SCHEMAS


class Dataset:
    def __init__(self, folder: Path):
        self.path = str(folder)

    def table(self, name: str) -> pa.Table:
        return pq.read_table(f"{self.path}/{name}.parquet")

    def rows(self, name: str) -> list[dict]:
        return self.table(name).to_pylist()

    def sql(self, query: str) -> pa.Table:
        with duckdb.connect() as connection:
            for name in SCHEMAS:
                connection.execute(
                    f"CREATE VIEW {name} AS FROM '{self.path}/{name}.parquet'"
                )
            return pa.table(connection.sql(query))

    def readings(self, query: str) -> list[tuple]:
        """Run a SQL query that can reference the typed readings CTEs ``good`` and ``indoor``."""
        return [
            tuple(row.values())
            for row in self.sql(f"WITH {READINGS_CTES} {query}").to_pylist()
        ]

    def emptied(self, folder: Path) -> "Dataset":
        for name in SCHEMAS:
            pq.write_table(self.table(name).slice(0, 0), folder / f"{name}.parquet")
        return Dataset(folder)

    def extended(
        self, folder: Path, rows_by_table: dict[str, list[tuple]]
    ) -> "Dataset":
        for name in SCHEMAS:
            table = self.table(name)
            new_rows = [
                dict(zip(table.column_names, row, strict=True))
                for row in rows_by_table.get(name, [])
            ]
            combined = pa.concat_tables(
                [table, pa.Table.from_pylist(new_rows, table.schema)]
            )
            pq.write_table(combined, folder / f"{name}.parquet")
        return Dataset(folder)
