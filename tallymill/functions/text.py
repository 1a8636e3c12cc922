"""Column functions for tokenizing text and parsing key-value pairs."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_remove,
    lit,
    nullif,
    regexp_extract,
    regexp_extract_all,
    split,
    substring_index,
)

# Only space, tab, line feed, carriage return and form feed delimit words; other whitespace does not.
WORD_PATTERN = r"[^ \t\n\r\f]+"
# A non-empty key, a comma and an integer, optionally followed by more comma-separated fields.
PAIR_PATTERN = r"\A[^,]++,([+-]?[0-9]++)(?:,|\z)"


def text_words(text: Column) -> Column:
    """Tokenize text into an array of words, preserving case and punctuation."""
    return regexp_extract_all(text, lit(WORD_PATTERN), 0)


def message_words(value: Column) -> Column:
    """Tokenize a message into an array of words, splitting on the space character only."""
    return array_remove(split(value, " "), "")


def pair_key(word: Column) -> Column:
    """Extract the key of a pair, e.g. ``a`` from ``a,17``."""
    return substring_index(word, ",", 1)


def pair_number(word: Column) -> Column:
    """Extract the value of a pair, e.g. 17 from ``a,17`` or ``a,17,anything``.

    Returns null if the key is empty or the value is not an integer.
    """
    return nullif(regexp_extract(word, PAIR_PATTERN, 1), lit("")).try_cast("bigint")
