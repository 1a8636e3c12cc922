"""Strict number parsing. A plain cast would also accept padded integers, ``NaN`` or ``1d``."""

from pyspark.sql import Column
from pyspark.sql.functions import length, when

# Accepted number formats; each pattern must match the entire string.
INTEGER_PATTERN = r"\A[+-]?[0-9]+\z"
COUNT_PATTERN = r"\A[0-9]{1,15}\z"
DECIMAL_PATTERN = r"\A *[+-]?[0-9]+(?:\.[0-9]*)?(?:[eE][+-]?[0-9]{1,2})? *\z"


def parse_integer(text: Column) -> Column:
    """Parse an optionally signed 64-bit integer, returning null on invalid input or overflow."""
    return when(text.rlike(INTEGER_PATTERN), text.try_cast("bigint"))


def parse_count(text: Column) -> Column:
    """Parse a count of 1 to 15 digits (exactly representable as a double), returning null if invalid."""
    return when(text.rlike(COUNT_PATTERN), text.try_cast("bigint"))


def parse_decimal(text: Column) -> Column:
    """Parse a double with optional sign, fraction, exponent and surrounding spaces, returning null if invalid."""
    return when(text.rlike(DECIMAL_PATTERN), text.try_cast("double"))


def looks_numeric(text: Column) -> Column:
    """Check whether ``text`` has at least two characters and starts with a digit.

    This is the lenient check used by the video reports: ``12xyz`` passes and ``7`` does not.
    """
    return text.substr(1, 1).between("0", "9") & (length(text) >= 2)
