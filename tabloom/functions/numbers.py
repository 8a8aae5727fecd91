"""Parse and format numeric strings.

A plain cast is too lenient for sensor data: it reads the Fahrenheit value ``71F`` as 71. A valid
number here consists of ASCII digits with an optional sign, decimal point and exponent, and may be
padded only with spaces or tabs.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, ltrim, octet_length, rtrim, when

from tabloom.functions.text import require_parsed

NUMBER_PATTERN = r"\A[ \t]*+[+-]?+(?:\d++\.?+\d*+|\.\d++)(?:[eE][+-]?+\d++)?+[ \t]*+\z"
NUMBER_LIMIT = 1e18
DECIMAL_PLACES = 10
DECIMAL_TYPE = f"decimal(38,{DECIMAL_PLACES})"


def try_number(text: Column) -> Column:
    """Parse text as a double, returning null if it is missing, non-numeric or out of range."""
    value = text.try_cast("double")
    # Text under 18 characters needs an exponent to reach the limit, so most cells are cast once.
    is_short = (octet_length(text) < 18) & ~text.contains("e") & ~text.contains("E")
    # A number just below the limit rounds up to it as a double, but its digits start with a nine.
    rounds_up = (F.abs(value) == NUMBER_LIMIT) & ltrim(text, lit(" \t+-.0")).startswith(
        "9"
    )
    is_in_range = is_short | (F.abs(value) < NUMBER_LIMIT) | rounds_up
    return when(text.rlike(NUMBER_PATTERN) & is_in_range, value)


def strict_number(text: Column) -> Column:
    """Like :func:`try_number`, but fail the job if a non-missing value is not a valid number."""
    return require_parsed(text, try_number(text), "a number")


def parse_decimal(text: Column, number: Column) -> Column:
    """Parse a decimal, rounding half up to ten places. ``number`` must be ``try_number(text)``."""
    # The decimal cast cannot handle extreme exponents such as 0e99, which all round to zero.
    is_zero = F.abs(number) < 10.0 ** -(DECIMAL_PLACES + 1)
    return when(is_zero, lit("0")).when(~is_zero, text).try_cast(DECIMAL_TYPE)


def plain_decimal_text(value: Column) -> Column:
    """Format a decimal with no exponent or trailing fractional zeros: ``21``, ``0.5``, ``-3.25``."""
    digits = value.cast(DECIMAL_TYPE).try_cast("string")
    return rtrim(rtrim(digits, lit("0")), lit("."))
