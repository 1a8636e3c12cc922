"""Counts, means, sketches and archiving for a message stream. Late data is never dropped.

Aggregates over the whole stream use Spark's state store. Windowed aggregates would need either unbounded state or
a watermark that drops late rows, so each micro-batch is merged into their stored rows instead.
"""

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    timestamp_micros,
    unix_micros,
    window,
)

from tallymill.analytics.messages import LATE_AFTER_SECONDS, count_words_per_batch
from tallymill.analytics.sketches import build_distinct_sketch
from tallymill.functions.clock import batch_id, seconds_between
from tallymill.jobs.together import run_concurrently
from tallymill.operators.reuse import cached
from tallymill.sinks.keyed import KeyedTable, TableSpec
from tallymill.sources.messages import extract_pairs, with_status, explode_words
from tallymill.sources.streams import parse_kafka_options, stream_messages
from tallymill.sources.tables import MESSAGES_SCHEMA
from tallymill.streaming.corrections import add_to_totals
from tallymill.streaming.runner import (
    AVAILABLE_NOW,
    Pace,
    build_append_writer,
    build_batch_writer,
    build_update_writer,
    run_streams_into_table,
    run,
)

WORD_TOTALS = TableSpec("word string, count bigint", keys=("word",))
BATCH_COUNTS = TableSpec(
    "batch_id bigint, word string, occurrences bigint", keys=("batch_id", "word")
)
KEY_MEANS = TableSpec(
    "pair_key string, pairs bigint, total decimal(38, 0), mean double, lowest bigint, highest bigint",
    keys=("pair_key",),
)
WINDOW_MEANS = TableSpec(
    "window_start timestamp, pair_key string, pairs bigint, mean double, total decimal(38, 0)",
    keys=("window_start", "pair_key"),
)
MINUTE_SKETCHES = TableSpec(
    "minute_start timestamp, words bigint, distinct_words bigint, distinct_so_far bigint, "
    "sketch binary, sketch_so_far binary",
    keys=("minute_start",),
)
# A redelivered message keeps its arrival time, so deduplication only scans the batch IDs present in the micro-batch.
ARCHIVE = TableSpec(
    "batch_id bigint, shard_id bigint, msg_offset bigint, arrived_at timestamp, value string, status string",
    keys=("batch_id", "shard_id", "msg_offset"),
)


def capture_messages(
    spark: SparkSession,
    source: str,
    target: str,
    checkpoint: str,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Append a topic's raw messages to a table for auditing, backfills and replays."""
    run(
        spark,
        pace,
        build_append_writer(stream_messages(spark, source, pace), checkpoint, target),
    )
    return spark.read.schema(MESSAGES_SCHEMA).parquet(target)


def send_messages(
    spark: SparkSession,
    source: str,
    topic: str,
    checkpoint: str,
    pace: Pace = AVAILABLE_NOW,
) -> None:
    """Publish captured messages, without keys, to the topic at a kafka://host:port/topic URL."""
    writer = (
        stream_messages(spark, source, pace).select("value").writeStream.format("kafka")
    )
    run(
        spark,
        pace,
        writer.options(
            checkpointLocation=checkpoint, **parse_kafka_options(topic, "topic")
        ),
    )


def count_message_words(
    spark: SparkSession,
    source: str,
    target: str,
    checkpoint: str,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Maintain each word's count over the whole stream in a keyed table."""
    table = WORD_TOTALS.at(spark, target)
    counts = explode_words(stream_messages(spark, source, pace)).groupBy("word").count()
    return run_streams_into_table(
        spark, table, pace, build_update_writer(counts, checkpoint, table.upsert)
    )


def count_batches(
    spark: SparkSession,
    source: str,
    target: str,
    checkpoint: str,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Maintain word counts for each two-second batch of arrival time."""
    table = BATCH_COUNTS.at(spark, target)

    def process_micro_batch(messages: DataFrame, commit_id: str) -> None:
        add_to_totals(table, count_words_per_batch(messages), "occurrences", commit_id)

    messages = stream_messages(spark, source, pace).select("arrived_at", "value")
    return run_streams_into_table(
        spark,
        table,
        pace,
        build_batch_writer(messages, checkpoint, process_micro_batch),
    )


def mean_by_key(
    spark: SparkSession,
    source: str,
    target: str,
    checkpoint: str,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Maintain the count, exact sum, arithmetic mean, minimum and maximum of each key's values."""
    table = KEY_MEANS.at(spark, target)
    total = F.sum(col("number").cast("decimal(28, 0)"))
    means = (
        extract_pairs(stream_messages(spark, source, pace))
        .groupBy("pair_key")
        .agg(
            count("*").alias("pairs"),
            total.alias("total"),
            (total.cast("double") / count("*")).alias("mean"),
            F.min("number").alias("lowest"),
            F.max("number").alias("highest"),
        )
    )
    return run_streams_into_table(
        spark, table, pace, build_update_writer(means, checkpoint, table.upsert)
    )


def window_means(
    spark: SparkSession,
    source: str,
    target: str,
    untimely: str,
    checkpoint: str,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Average each key's values over one-minute event-time windows that slide every 30 seconds.

    Messages whose ``sent_at`` is null or more than 30 seconds from ``arrived_at`` are written to
    ``untimely``. The check is per message and does not depend on processing time.
    """
    table = WINDOW_MEANS.at(spark, target)
    messages = stream_messages(spark, source, pace)
    is_on_time = (
        F.abs(seconds_between(col("sent_at"), col("arrived_at"))) <= LATE_AFTER_SECONDS
    ).eqNullSafe(True)
    windowed_pairs = extract_pairs(messages.filter(is_on_time)).select(
        window("sent_at", "60 seconds", "30 seconds")["start"].alias("window_start"),
        "pair_key",
        lit(1).alias("pairs"),
        col("number").cast("decimal(19, 0)").alias("total"),
    )

    def process_micro_batch(new_pairs: DataFrame, commit_id: str) -> None:
        add_to_totals(
            table, new_pairs, "pairs", commit_id, mean=expr("double(total) / pairs")
        )

    side_output = build_append_writer(
        messages.filter(~is_on_time), f"{checkpoint}/untimely", untimely
    )
    means = run_streams_into_table(
        spark,
        table,
        pace,
        build_batch_writer(windowed_pairs, f"{checkpoint}/means", process_micro_batch),
        side_output,
    )
    return means.drop("total")


def archive_messages(
    spark: SparkSession,
    source: str,
    target: str,
    checkpoint: str,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Archive and return all messages, deduplicating redeliveries however late they arrive.

    Under ``target``, ``archive`` holds the valid messages and ``dead_letter`` the invalid ones.
    """
    archive = ARCHIVE.at(spark, f"{target}/archive")
    dead_letters = ARCHIVE.at(spark, f"{target}/dead_letter")

    def insert_if_absent(
        table: KeyedTable, messages: DataFrame, commit_id: str
    ) -> None:
        with table.matched(messages) as matched_messages:
            table.upsert(matched_messages.filter("stored IS NULL"), commit_id)

    def process_micro_batch(messages: DataFrame, commit_id: str) -> None:
        with cached(
            with_status(messages.distinct()).withColumn(
                "batch_id", batch_id(col("arrived_at"))
            )
        ) as validated:
            run_concurrently(
                validated.sparkSession,
                partial(
                    insert_if_absent,
                    archive,
                    validated.filter("status = 'valid'"),
                    commit_id,
                ),
                partial(
                    insert_if_absent,
                    dead_letters,
                    validated.filter("status != 'valid'"),
                    commit_id,
                ),
            )

    message_stream = stream_messages(spark, source, pace).drop("sent_at")
    valid_messages = run_streams_into_table(
        spark,
        archive,
        pace,
        build_batch_writer(message_stream, checkpoint, process_micro_batch),
    )
    return valid_messages.union(dead_letters.read()).drop("batch_id")


def estimate_distinct_words(
    spark: SparkSession,
    source: str,
    target: str,
    checkpoint: str,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Estimate per-minute and cumulative distinct word counts using fixed-size HyperLogLog sketches."""
    table = MINUTE_SKETCHES.at(spark, target)

    def process_micro_batch(words: DataFrame, commit_id: str) -> None:
        agg_exprs = count("*").alias("words"), build_distinct_sketch("word").alias(
            "sketch"
        )
        with cached(words.groupBy("minute_start").agg(*agg_exprs)) as new_sketches:
            table.upsert(_merge_minute_sketches(table.read(), new_sketches), commit_id)

    minute = window("arrived_at", "60 seconds")["start"].alias("minute_start")
    word_stream = explode_words(stream_messages(spark, source, pace)).select(
        minute, "word"
    )
    estimates = run_streams_into_table(
        spark,
        table,
        pace,
        build_batch_writer(word_stream, checkpoint, process_micro_batch),
    )
    return estimates.drop("sketch", "sketch_so_far")


def _merge_minute_sketches(
    stored_sketches: DataFrame, new_sketches: DataFrame
) -> DataFrame:
    """Recompute the cumulative union from the first minute in ``new_sketches``, seeded by the preceding stored minute."""
    minute = col("minute_start")
    is_affected = minute >= _collect_timestamp_literal(new_sketches, F.min(minute))
    seed = stored_sketches.filter(
        minute
        == _collect_timestamp_literal(
            stored_sketches.filter(~is_affected), F.max(minute)
        )
    )
    return (
        new_sketches.union(
            stored_sketches.filter(is_affected).select(*new_sketches.columns)
        )
        .union(seed.select("minute_start", "words", "sketch_so_far"))
        .groupBy("minute_start")
        .agg(F.sum("words").alias("words"), hll_union_agg("sketch").alias("sketch"))
        .withColumn(
            "sketch_so_far",
            hll_union_agg("sketch").over(Window.orderBy("minute_start")),
        )
        .withColumn("distinct_words", hll_sketch_estimate("sketch"))
        .withColumn("distinct_so_far", hll_sketch_estimate("sketch_so_far"))
        .filter(is_affected)
    )


def _collect_timestamp_literal(df: DataFrame, agg_expr: Column) -> Column:
    """Collect a timestamp aggregate as a literal so predicate pushdown can skip the sketches of other minutes."""
    return timestamp_micros(
        lit(df.agg(unix_micros(agg_expr)).first()[0]).cast("bigint")
    )
