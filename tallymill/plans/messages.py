"""Queries over ``topic_messages``. Streams read it in bounded micro-batches, with no ordering guarantee."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tallymill.analytics import messages as analytics
from tallymill.jobs.replay import prepare_stream_source, sort_capture
from tallymill.scratch import new_scratch_path
from tallymill.sources.messages import ARRIVAL_ORDER, extract_pairs, explode_words
from tallymill.sources.tables import read_table, table_path
from tallymill.streaming import halving
from tallymill.streaming import messages as streaming
from tallymill.streaming.ledger import MAX_ROWS, keep_offset_ledger
from tallymill.streaming.runner import Pace


def _read_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "topic_messages")


def _run_streaming_job(
    job: Callable[..., DataFrame], spark: SparkSession, data_dir: str, **locations: str
) -> DataFrame:
    locations = {
        "target": new_scratch_path(spark),
        "checkpoint": new_scratch_path(spark),
        **locations,
    }
    return job(
        spark,
        prepare_stream_source(spark, data_dir, "topic_messages", ARRIVAL_ORDER),
        **locations
    )


def message_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode each message into one row per word."""
    return explode_words(_read_messages(spark, data_dir)).select(
        "shard_id", "msg_offset", "word_no", "word"
    )


def message_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per word of the form ``key,number``."""
    return extract_pairs(_read_messages(spark, data_dir)).select(
        "shard_id", "msg_offset", "word_no", "pair_key", "number"
    )


def halving_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reproduce every streaming update to each word count's exponential moving average (EMA) in batch mode."""
    return analytics.compute_word_count_ema(_read_messages(spark, data_dir))


def offset_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing, redelivered, null and late messages per shard."""
    return analytics.compute_offset_audit(_read_messages(spark, data_dir))


def captured_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the messages into a table and return the stored values."""
    return _run_streaming_job(streaming.capture_messages, spark, data_dir).select(
        "shard_id", "msg_offset", "value"
    )


def word_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill a new table with the EMA of each word's per-batch count from a sorted copy, two files per trigger."""
    sorted_path = new_scratch_path(spark)
    trigger_config = Pace(max_files=2)
    sort_capture(spark, table_path(data_dir, "topic_messages"), sorted_path)
    return halving.average_word_counts(
        spark,
        sorted_path,
        new_scratch_path(spark),
        new_scratch_path(spark),
        pace=trigger_config,
    )


def offset_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally record offset ranges per shard and batch. Even small inputs are processed in three steps."""
    max_rows = min(MAX_ROWS, _read_messages(spark, data_dir).count() // 3 + 1)
    source_path = table_path(data_dir, "topic_messages")
    return keep_offset_ledger(
        spark, source_path, new_scratch_path(spark), new_scratch_path(spark), max_rows
    )


def word_averages_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the messages and upsert the EMA of each word's per-batch count into a copy of ``prior_averages``."""
    return _run_streaming_job(
        halving.average_word_counts,
        spark,
        data_dir,
        initial=table_path(data_dir, "prior_averages"),
    )


def key_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the key-value pairs and compute the EMA per key."""
    return _run_streaming_job(halving.average_pair_numbers, spark, data_dir)


def burst_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the messages and emit alerts for spikes in word counts."""
    return _run_streaming_job(halving.alert_on_bursts, spark, data_dir)


def word_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the messages and sessionize each word's occurrences with a one-minute inactivity gap."""
    return _run_streaming_job(halving.record_word_runs, spark, data_dir)


def batch_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the messages and count words per two-second batch."""
    return _run_streaming_job(streaming.count_batches, spark, data_dir)


def word_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the messages and maintain running counts in a table keyed by word."""
    return _run_streaming_job(streaming.count_message_words, spark, data_dir)


def key_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the key-value pairs and compute the arithmetic mean per key."""
    return _run_streaming_job(streaming.mean_by_key, spark, data_dir)


def window_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the on-time key-value pairs and compute sliding-window means."""
    return _run_streaming_job(
        streaming.window_means, spark, data_dir, untimely=new_scratch_path(spark)
    )


def archived_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the message stream and route it to archive and dead-letter outputs."""
    return _run_streaming_job(streaming.archive_messages, spark, data_dir)


def distinct_word_estimates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the messages and estimate per-minute and cumulative distinct word counts."""
    return _run_streaming_job(streaming.estimate_distinct_words, spark, data_dir)
