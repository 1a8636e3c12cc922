"""Parse video crawl records: tab-separated lines with a variable field count and no header or quoting."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    coalesce,
    col,
    concat,
    lit,
    raise_error,
    rtrim,
    size,
    split,
    try_divide,
    when,
)

from tallymill.functions.numbers import looks_numeric, parse_count, parse_decimal
from tallymill.operators.ranking import latest_per_key
from tallymill.operators.rejects import accepted, mark_rejects
from tallymill.operators.reuse import with_column_evaluated_once
from tallymill.sources.lines import get_line_origin

# Fields in input order. The last one holds the rest of the line: tab-separated IDs of related videos.
FIELDS = (
    "video_id",
    "uploader",
    "raw_age",
    "category",
    "raw_length",
    "raw_views",
    "raw_rating",
    "raw_ratings",
    "raw_comments",
    "raw_links",
)
MIN_FIELDS = 6
TYPED_FIELDS = 7
RECENCY_COLUMNS = ("crawl_date", "line_id")

# Validation rules applied to a record's age and views before either is used.
GUARDS = {
    "two_characters": looks_numeric,
    "numeric": lambda text: parse_decimal(text).isNotNull(),
}
DEFAULT_GUARD = "two_characters"


def require_dates(lines: DataFrame) -> DataFrame:
    """Fail if a text file has no crawl date in its path. Table input always has a crawl date."""
    if "file_name" not in lines.columns:
        return lines
    error_message = concat(
        lit("a crawl file needs its date, as yyyy-MM-dd, in its path: "), "file_name"
    )
    return lines.withColumn(
        "crawl_date", coalesce("crawl_date", raise_error(error_message))
    )


def validate_video_lines(lines: DataFrame) -> DataFrame:
    """Split each line into named columns and mark lines with fewer than six fields as ``too_few_fields``."""
    split_lines = with_column_evaluated_once(
        lines, "fields", _split_fields(limit=len(FIELDS))
    )
    parsed = split_lines.selectExpr(
        "*", *[f"get(fields, {index}) AS {name}" for index, name in enumerate(FIELDS)]
    )
    reject_reason = when(col(FIELDS[MIN_FIELDS - 1]).isNull(), "too_few_fields")
    return mark_rejects(
        parsed.drop("fields"), reject_reason, get_line_origin(lines), col("value")
    )


def parse_video_records(lines: DataFrame) -> DataFrame:
    """Return records that have enough fields, with each field as a raw string. Supports streaming DataFrames."""
    return accepted(validate_video_lines(lines))


def get_latest_videos(records: DataFrame) -> DataFrame:
    """Return the latest record for each video, by crawl date and then line ID."""
    return latest_per_key(records, ["video_id"], RECENCY_COLUMNS)


def with_typed_fields(records: DataFrame) -> DataFrame:
    """Add ``age``, ``length``, ``views`` and ``rating`` as doubles, ``n_fields``, and remaining fields as ``extra``."""
    numeric_columns = {
        name: parse_decimal(col(f"raw_{name}"))
        for name in ("age", "length", "views", "rating")
    }
    fields = _split_fields(limit=-1)
    extra = F.slice(fields, TYPED_FIELDS + 1, size(fields))
    return records.withColumns(
        {**numeric_columns, "extra": extra, "n_fields": size(fields)}
    )


def with_counts(records: DataFrame, *names: str) -> DataFrame:
    """Add the named fields as integer columns. Values that are not plain digits become null."""
    return records.withColumns(
        {name: parse_count(col(f"raw_{name}")) for name in names}
    )


def with_guarded_measures(records: DataFrame, guard: str = DEFAULT_GUARD) -> DataFrame:
    """Add the ``guard_ok``, ``age``, ``views``, ``view_rate`` and ``rating`` columns used by the reports.

    Age and views both default to 0 unless both pass the guard. A value that passes but cannot be parsed
    also becomes 0. The default guard requires two characters, so it zeroes the views of a video under
    ten days old; ``numeric`` accepts any number. ``view_rate`` is null when age is 0. The rating is
    validated independently and is null if invalid.
    """
    if guard not in GUARDS:
        raise ValueError(f"unknown guard {guard!r}; choose from {', '.join(GUARDS)}")
    is_valid = GUARDS[guard]
    age = col("raw_age")
    views = col("raw_views")
    rating = col("raw_rating")

    def parse_or_zero(text: Column) -> Column:
        return coalesce(when(col("guard_ok"), parse_decimal(text)), lit(0.0))

    measures = {
        "age": parse_or_zero(age),
        "views": parse_or_zero(views),
        "rating": when(is_valid(rating), parse_decimal(rating)),
    }
    validated = records.withColumn("guard_ok", is_valid(age) & is_valid(views))
    return validated.withColumns(measures).withColumn(
        "view_rate", try_divide("views", "age")
    )


def extract_related_ids() -> Column:
    """Return an array of distinct related video IDs, excluding empty IDs and self-references."""
    related_ids = split(coalesce("raw_links", lit("")), "\t")
    return array_except(related_ids, array(lit(""), "video_id"))


def _split_fields(limit: int) -> Column:
    """Split a line on tabs, ignoring trailing empty fields."""
    line = col("value")
    return split(
        when(line.endswith("\t"), rtrim(line, lit("\t"))).otherwise(line), "\t", limit
    )
