"""Parsers for words and ``key,number`` pairs in topic messages. All support batch and streaming DataFrames."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, forall, lit, posexplode, size, when

from tallymill.functions.text import message_words, pair_key, pair_number
from tallymill.operators.reuse import with_column_evaluated_once

ARRIVAL_ORDER = ("arrived_at", "shard_id", "msg_offset")


def explode_words(messages_df: DataFrame) -> DataFrame:
    """Explode messages into one row per ``word``, with its 1-based position as ``word_no``."""
    words_df = messages_df.select(
        "*", posexplode(message_words(col("value"))).alias("word_no", "word")
    )
    return words_df.withColumn("word_no", col("word_no") + 1).drop("value")


def extract_pairs(messages_df: DataFrame) -> DataFrame:
    """Return one row per valid pair, parsed into ``pair_key`` and ``number``."""
    word = col("word")
    pairs_df = with_column_evaluated_once(
        explode_words(messages_df), "number", pair_number(word)
    ).filter("number IS NOT NULL")
    return pairs_df.withColumn("pair_key", pair_key(word)).drop("word")


def with_status(messages_df: DataFrame) -> DataFrame:
    """Add ``status``: ``empty`` if there are no words, ``valid`` if all words are pairs, else ``malformed``."""
    words = message_words(coalesce("value", lit("")))
    all_pairs = forall(words, lambda word: pair_number(word).isNotNull())
    status = (
        when(size(words) == 0, "empty").when(all_pairs, "valid").otherwise("malformed")
    )
    return messages_df.withColumn("status", status)
