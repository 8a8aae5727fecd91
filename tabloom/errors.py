"""Validation errors that jobs raise before making any changes."""

from pyspark.sql import DataFrame


class MissingColumnsError(ValueError):
    """An input is missing required columns."""


class MissingTableError(LookupError):
    """A required table does not exist and the job is not allowed to create it."""


class BadRowsError(ValueError):
    """An input has values that are present but invalid. ``rows`` holds the offending rows."""

    def __init__(self, rows: DataFrame, count: int):
        super().__init__(f"refused: {count} row(s) with an invalid date or temperature")
        self.rows = rows
        self.count = count
