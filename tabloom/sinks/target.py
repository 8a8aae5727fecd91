"""Interface for the target table of a load."""

import datetime as dt
from abc import ABC, abstractmethod
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit


@dataclass(frozen=True)
class DayRange:
    """An inclusive date range from ``first`` to ``last``; either end may be unbounded.

    Only the fully unbounded range, ``ALL_DAYS``, includes rows with a null date.
    """

    first: dt.date | None = None
    last: dt.date | None = None

    def __post_init__(self) -> None:
        if self.first and self.last and self.first > self.last:
            raise ValueError(
                f"the range ends before it starts: {self.first} to {self.last}"
            )

    def __contains__(self, day: dt.date | None) -> bool:
        if day is None:
            return self.first is None and self.last is None
        return (self.first or dt.date.min) <= day <= (self.last or dt.date.max)

    def covers(self, day: Column) -> Column:
        """Return a predicate that matches rows in the range."""
        condition = lit(True)
        if self.first:
            condition &= day >= lit(self.first)
        if self.last:
            condition &= day <= lit(self.last)
        return condition


ALL_DAYS = DayRange()


class Target(ABC):
    """A target table with a date column and no primary key. Assumes one writer at a time."""

    day_col: str

    @abstractmethod
    def is_present(self) -> bool:
        """Return whether the table exists."""

    @abstractmethod
    def ensure_table(self) -> None:
        """Create the table if it does not exist. An existing table is never altered."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Read the table, selecting only the columns that loads populate."""

    @abstractmethod
    def read_all_columns(self) -> DataFrame:
        """Read the table with its full schema, including any extra columns."""

    @abstractmethod
    def append_rows(self, df: DataFrame) -> None:
        """Append ``df`` by column name, without matching or deleting existing rows."""

    @abstractmethod
    def delete_days(self, days: DayRange) -> None:
        """Delete the rows in the date range."""

    @abstractmethod
    def replace_days(self, df: DataFrame, days: DayRange) -> None:
        """Overwrite the date range with the rows of ``df`` that fall in it, even if none do."""

    def delete_since(self, cutoff: dt.date) -> None:
        """Delete the rows dated on or after ``cutoff``."""
        self.delete_days(DayRange(cutoff))

    def truncate_table(self) -> None:
        """Delete all rows, keeping the table definition."""
        self.delete_days(ALL_DAYS)
