"""Synthetic ``letter,number`` messages for load testing the streaming jobs."""

import string
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import concat_ws, conv, floor, lit, md5, substr

from tallymill.streaming.runner import build_append_writer

# A message is one of these letters, a comma, and a number from 0 to 25.
LETTERS = string.ascii_lowercase
NUMBER_COUNT = 26


def with_generated_value(
    df: DataFrame, key_columns: Sequence[str], seed: int = 0
) -> DataFrame:
    """Set ``value`` to one of the 676 messages, chosen uniformly by hashing the seed and ``key_columns``.

    The value is deterministic per key, so task retries and batch replays give the same output. If ``df``
    is a captured topic, the result keeps the timing of real traffic but none of its payloads.
    """
    digest = md5(concat_ws(":", lit(seed), *key_columns))
    hash_value = conv(digest.substr(1, 12), 16, 10).cast("bigint")
    letter = substr(lit(LETTERS), (hash_value % len(LETTERS) + 1).cast("int"), lit(1))
    return df.withColumn(
        "value", concat_ws(",", letter, floor(hash_value / len(LETTERS)) % NUMBER_COUNT)
    )


def generate_message_stream(
    spark: SparkSession, messages_per_second: int, seed: int = 0
) -> DataFrame:
    """Return an unbounded stream of synthetic messages."""
    rate_df = (
        spark.readStream.format("rate")
        .option("rowsPerSecond", messages_per_second)
        .load()
    )
    metadata_df = rate_df.selectExpr(
        "0L AS shard_id",
        "value AS msg_offset",
        "timestamp AS arrived_at",
        "timestamp AS sent_at",
    )
    return with_generated_value(metadata_df, ["shard_id", "msg_offset"], seed)


@contextmanager
def growing_capture(
    spark: SparkSession, folder: str, messages_per_second: int
) -> Iterator[str]:
    """Yield a capture path and stream messages into it until exit. The writer is not listed in ``spark.streams``."""
    messages_df = generate_message_stream(spark.newSession(), messages_per_second)
    capture_path = f"{folder}/messages"
    query = (
        build_append_writer(messages_df, f"{folder}/feeding", capture_path)
        .trigger(processingTime="1 second")
        .start()
    )
    try:
        # The file sink's metadata log must exist before a reader starts.
        while not (query.lastProgress or query.awaitTermination(1)):
            pass
        yield capture_path
    finally:
        query.stop()
