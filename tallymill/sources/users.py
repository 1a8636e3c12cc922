"""Parse users from an XML dump with one row element per line."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    expr,
    posexplode,
    reverse,
    substring_index,
    transform,
    when,
)

from tallymill.functions.clock import date_of_iso_time
from tallymill.functions.numbers import parse_integer
from tallymill.functions.xml import (
    RowPattern,
    extract_raw_attributes,
    decode_entities,
    is_row,
)
from tallymill.operators.ranking import latest_per_key
from tallymill.operators.rejects import accepted, mark_rejects
from tallymill.operators.reuse import with_column_evaluated_once
from tallymill.sources.lines import get_line_origin

PROFILE_ATTRIBUTES = ("DisplayName", "Location", "AboutMe", "CreationDate")


def extract_row_attributes(lines: DataFrame) -> DataFrame:
    """Return ``line_id``, ``attr_name`` and the raw ``attr_value`` for each attribute of each complete row.

    Duplicate attributes keep their last value. Deduplication happens within each line to avoid a shuffle.
    """
    rows = with_column_evaluated_once(
        lines.filter(is_row(col("value"))),
        "texts",
        reverse(extract_raw_attributes(col("value"))),
    )
    rows_with_names = with_column_evaluated_once(
        rows, "names", transform("texts", lambda attr: substring_index(attr, "=", 1))
    )
    attr_value = substring_index(substring_index(expr("texts[place]"), '"', 2), '"', -1)
    return (
        rows_with_names.select(
            "line_id", "texts", "names", posexplode("names").alias("place", "attr_name")
        )
        .filter("array_position(names, attr_name) = place + 1")
        .select("line_id", "attr_name", attr_value.alias("attr_value"))
    )


def validate_user_lines(lines: DataFrame, attributes: Sequence[str] = ()) -> DataFrame:
    """Add ``user_id``, ``reputation`` and a raw string column named after each requested attribute.

    Invalid lines are marked with the first matching reject reason: ``not_a_row``, ``bad_id`` or ``bad_reputation``.
    """
    pattern = RowPattern(["Id", "Reputation", *attributes])
    match = col("match")
    parsed = with_column_evaluated_once(
        lines, "match", pattern.match(col("value"))
    ).withColumns(
        {
            "user_id": parse_integer(pattern.attribute(match, "Id")),
            "reputation": parse_integer(pattern.attribute(match, "Reputation")),
            **{name: pattern.attribute(match, name) for name in attributes},
        }
    )
    reject_reason = (
        when(~pattern.matched(match), "not_a_row")
        .when(col("user_id").isNull(), "bad_id")
        .when(col("reputation").isNull(), "bad_reputation")
    )
    return mark_rejects(
        parsed, reject_reason, get_line_origin(lines), col("value")
    ).drop("match")


def parse_user_records(lines: DataFrame, attributes: Sequence[str] = ()) -> DataFrame:
    """Return valid user records without deduplicating by user. Supports streaming DataFrames."""
    return accepted(validate_user_lines(lines, attributes))


def get_latest_users(lines: DataFrame, attributes: Sequence[str] = ()) -> DataFrame:
    """Return ``user_id``, ``reputation`` and the requested attributes from each user's last valid line."""
    latest = latest_per_key(
        parse_user_records(lines, attributes), ["user_id"], ["line_id"]
    )
    return latest.select("user_id", "reputation", *attributes)


def with_decoded_profile(users: DataFrame) -> DataFrame:
    """Replace the raw ``PROFILE_ATTRIBUTES`` with entity-decoded text and a ``created_on`` date."""
    return users.select(
        *[column for column in users.columns if column not in PROFILE_ATTRIBUTES],
        decode_entities(col("DisplayName")).alias("display_name"),
        decode_entities(col("Location")).alias("location"),
        decode_entities(col("AboutMe")).alias("about_me"),
        date_of_iso_time(col("CreationDate")).alias("created_on"),
    )
