"""Date and time window expressions, all independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    floor,
    regexp_replace,
    unix_date,
    unix_micros,
    unix_seconds,
    when,
)

BATCH_SECONDS = 2
MICROS_PER_SECOND = 1_000_000
MILLIS_PER_DAY = 86_400_000

_COMPACT_DATE_PATTERN = r"\A(?!0000)([0-9]{4})([0-9]{2})([0-9]{2})\z"
_ISO_TIMESTAMP_PATTERN = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}T(?:[01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]\.[0-9]{3}\z"


def batch_id(timestamp: Column) -> Column:
    """Return the index of the two-second window containing ``timestamp``, counted from the epoch."""
    return floor(unix_seconds(timestamp) / BATCH_SECONDS)


def seconds_between(start: Column, end: Column) -> Column:
    """Return the elapsed time from ``start`` to ``end`` in fractional seconds."""
    return (unix_micros(end) - unix_micros(start)) / MICROS_PER_SECOND


def end_of_day_millis(day: Column) -> Column:
    """Return the UTC midnight following ``day``, in epoch milliseconds."""
    return (unix_date(day).cast("bigint") + 1) * MILLIS_PER_DAY


def parse_compact_date(text: Column) -> Column:
    """Parse a date like ``20250131``, returning null for other formats and invalid dates."""
    return when(
        text.rlike(_COMPACT_DATE_PATTERN),
        regexp_replace(text, _COMPACT_DATE_PATTERN, "$1-$2-$3").try_cast("date"),
    )


def date_of_iso_time(text: Column) -> Column:
    """The date of text like ``2021-03-04T05:06:07.890``; null unless that moment exists."""
    return when(text.rlike(_ISO_TIMESTAMP_PATTERN), text.substr(1, 10).try_cast("date"))
