"""Parse and format dates and timestamps, independently of the session time zone."""

import datetime as dt

from pyspark.sql import Column
from pyspark.sql.functions import lit, regexp_replace, when

from tabloom.functions.text import require_parsed

LOOKBACK_DAYS = 3

# day-month-year hour:minute. Any other text matches the last branch and leaves the groups empty.
_DAY_FIRST_TIME = r"(?s)\A(?:(\d\d?)-(\d\d?)-(?!0000)(\d{4}) (\d\d?:\d\d?)\z|.*)"
_ISO_DATE = r"\A(?!0000)\d{4}-\d\d-\d\d\z"


def try_timestamp(text: Column) -> Column:
    """A day-first time such as ``8-2-2024 9:05`` as a zone-free timestamp, otherwise null."""
    return regexp_replace(text, _DAY_FIRST_TIME, "$3-$2-$1 $4").try_cast(
        "timestamp_ntz"
    )


def strict_timestamp(text: Column) -> Column:
    """Like :func:`try_timestamp`, but fail the job if a non-missing value is not a valid time."""
    return require_parsed(text, try_timestamp(text), "a day-first time")


def try_date(text: Column) -> Column:
    """Parse a ``yyyy-MM-dd`` date, returning null if it is invalid."""
    return when(text.rlike(_ISO_DATE), text.try_cast("date"))


def parse_date(text: Column) -> Column:
    """Like :func:`try_date`, but fail the job if a non-missing value is not a valid date."""
    return require_parsed(text, try_date(text), "a yyyy-MM-dd date")


def format_iso_date(value: Column) -> Column:
    """Format a date or ``timestamp_ntz`` as ``yyyy-MM-dd``."""
    return value.cast("date").cast("string")


def start_of_day(day: dt.date) -> Column:
    """Return the start of ``day`` as a ``timestamp_ntz``."""
    return lit(day).cast("timestamp_ntz")


def lookback_cutoff(as_of: dt.date | None = None, days: int = LOOKBACK_DAYS) -> dt.date:
    """Return the earliest date that a load on ``as_of`` (default: today) overwrites."""
    if days < 0:
        raise ValueError(f"the look-back must not be negative: {days}")
    return (as_of or dt.date.today()) - dt.timedelta(days=days)
