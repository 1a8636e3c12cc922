"""Jobs that process directories of text files."""

from pyspark.sql import DataFrame, SparkSession

from tallymill.analytics.words import word_counts
from tallymill.sinks.text import read_key_values, write_key_values
from tallymill.sources.lines import read_lines
from tallymill.sources.tables import TEXT_LINES_SCHEMA


def count_words(spark: SparkSession, source: str, output: str) -> DataFrame:
    """Count the words in text files and write the counts as sorted ``word<TAB>count`` lines.

    Returns ``word`` and ``occurrences``, read back from the output files.
    """
    write_key_values(
        word_counts(read_lines(spark, source, TEXT_LINES_SCHEMA)),
        "word",
        "occurrences",
        output,
    )
    return read_key_values(spark, output, "word", "occurrences", "bigint")
