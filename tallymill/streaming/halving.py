"""Halving averages over a message stream, independent of micro-batch order and size.

The average is order-dependent, so it cannot be a Spark streaming aggregation. Each job stores its history in a
keyed table under its checkpoint, and a micro-batch recomputes a word from the earliest two-second batch it affects.
For in-order data, that is only the latest batch. Cost grows with shard lag, and late data is never dropped.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    expr,
    lit,
    max_by,
    monotonically_increasing_id,
    when,
    xxhash64,
    zeroifnull,
)

from tallymill.analytics.messages import count_words_per_batch
from tallymill.functions.clock import batch_id
from tallymill.operators.halving import (
    apply_halving_decay,
    compute_halving_summaries,
    with_halving_average,
)
from tallymill.operators.reuse import cached
from tallymill.sinks.keyed import KeyedTable, TableSpec
from tallymill.sources.messages import ARRIVAL_ORDER, extract_pairs
from tallymill.sources.streams import stream_messages
from tallymill.sources.tables import AVERAGES_SCHEMA
from tallymill.streaming.runner import (
    AVAILABLE_NOW,
    Pace,
    build_batch_writer,
    run_streams_into_table,
)

WORD_AVERAGES = TableSpec(AVERAGES_SCHEMA, keys=("word",))
KEY_AVERAGES = TableSpec(
    "pair_key string, average double, pairs bigint", keys=("pair_key",)
)
ALERTS = TableSpec(
    "batch_id bigint, word string, occurrences bigint, previous_average double",
    keys=("batch_id", "word"),
)
RUNS = TableSpec(
    "word string, first_batch_id bigint, last_batch_id bigint, occurrences bigint, average double",
    keys=("first_batch_id", "word"),
)

# One row per word and batch, with the average before that batch. A final sentinel row holds the current average.
WORD_HISTORY = TableSpec(ALERTS.schema, keys=("word", "batch_id"))
CURRENT_STATE_BATCH_ID = 2**62
# One row per word and batch, with the state of its run up to and including that batch.
_RUN_HISTORY = TableSpec(
    "batch_id bigint, word string, occurrences bigint, first_batch_id bigint, in_run bigint, average double",
    keys=("batch_id", "word"),
)
# Every message as received. "copy" orders a redelivered message as a unit, so its words do not interleave with the original's.
_MESSAGE_LOG = TableSpec(
    "batch_id bigint, delivery string, copy bigint, arrived_at timestamp, shard_id bigint, msg_offset bigint, "
    "value string",
    keys=("batch_id", "delivery", "copy"),
)


def average_word_counts(
    spark: SparkSession,
    source: str,
    target: str,
    checkpoint: str,
    initial: str = "",
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Maintain the halving average of each word's count per two-second batch, upserted as ``count``.

    If the target does not exist, it is initialized from the ``initial`` table, if given.
    Existing target values never contribute to an average, and words absent from the stream are preserved.
    """
    table = WORD_AVERAGES.at(spark, target, initial)
    history = WORD_HISTORY.at(spark, f"{checkpoint}/history")

    def process_micro_batch(messages: DataFrame, commit_id: str) -> None:
        current_averages = _upsert_word_history(history, messages, commit_id).filter(
            col("batch_id") == CURRENT_STATE_BATCH_ID
        )
        table.upsert(
            current_averages.withColumnRenamed("previous_average", "count"), commit_id
        )

    return _consume_messages(
        spark, source, table, checkpoint, pace, process_micro_batch
    )


def alert_on_bursts(
    spark: SparkSession,
    source: str,
    target: str,
    checkpoint: str,
    least_count: int = 5,
    least_ratio: float = 4.0,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Record an alert when a word's count in a batch spikes above its previous halving average.

    An alert is written as soon as the count meets both thresholds. Messages that arrive later for the same or an
    earlier batch update the alert, or delete it if the thresholds are no longer met.
    """
    table = ALERTS.at(spark, target)
    history = WORD_HISTORY.at(spark, f"{checkpoint}/history")
    count = col("occurrences")
    is_burst = (
        (count >= least_count) & (count >= least_ratio * col("previous_average"))
    ).eqNullSafe(True)

    def process_micro_batch(messages: DataFrame, commit_id: str) -> None:
        with table.matched(
            _upsert_word_history(history, messages, commit_id).filter(
                col("batch_id") < CURRENT_STATE_BATCH_ID
            )
        ) as batches:
            table.upsert(
                batches.filter(is_burst | col("stored").isNotNull()),
                commit_id,
                delete_where=~is_burst,
            )

    return _consume_messages(
        spark, source, table, checkpoint, pace, process_micro_batch
    )


def record_word_runs(
    spark: SparkSession,
    source: str,
    target: str,
    checkpoint: str,
    silent_batches: int = 30,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Maintain a halving average per word run, a session that ends after ``silent_batches`` batches without the word.

    The target contains both open and closed runs. No per-word state is held: a micro-batch reads history with a
    lookback of only ``silent_batches``, so an inactive word costs nothing until a late message merges its runs.
    """
    table = RUNS.at(spark, target)
    history = _RUN_HISTORY.at(spark, f"{checkpoint}/history")

    def process_micro_batch(messages: DataFrame, commit_id: str) -> None:
        with cached(count_words_per_batch(messages)) as counts:
            upserted = history.upsert(
                _with_runs(
                    _merge_counts_with_history(counts, history.read(), silent_batches),
                    silent_batches,
                ),
                commit_id,
            )
        runs = upserted.groupBy("word", "first_batch_id").agg(
            F.max("batch_id").alias("last_batch_id"),
            F.max("in_run").alias("occurrences"),
            max_by("average", "batch_id").alias("average"),
        )
        # A batch that is now mid-run may previously have started its own run, which must be deleted.
        stale_run_keys = upserted.filter("batch_id > first_batch_id").selectExpr(
            "word", "batch_id AS first_batch_id"
        )
        is_stale = col("last_batch_id").isNull()
        with table.matched(
            runs.unionByName(stale_run_keys, allowMissingColumns=True)
        ) as matched_runs:
            table.upsert(
                matched_runs.filter(~is_stale | col("stored").isNotNull()),
                commit_id,
                delete_where=is_stale,
            )

    return _consume_messages(
        spark, source, table, checkpoint, pace, process_micro_batch
    )


def average_pair_numbers(
    spark: SparkSession,
    source: str,
    target: str,
    checkpoint: str,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Maintain the halving average of each key's values, applying one pair at a time.

    Messages are ordered by arrival time, shard and offset, and pairs within a message from left to right.
    """
    table = KEY_AVERAGES.at(spark, target)
    state = KEY_AVERAGES.at(spark, f"{checkpoint}/keys")
    message_log = _MESSAGE_LOG.at(spark, f"{checkpoint}/messages")

    # The stored average is the decayed contribution of earlier pairs plus the old contribution of the recomputed range.
    added_pair_count = expr("new.steps - coalesce(old.steps, 0)")
    earlier_contribution = expr("stored.average - coalesce(old.pull, 0)")
    has_earlier_pairs = expr("stored.pairs > coalesce(old.steps, 0)")
    average = when(
        has_earlier_pairs,
        apply_halving_decay(earlier_contribution, added_pair_count) + col("new.pull"),
    ).otherwise(col("new.average"))
    update_exprs = {
        "average": average,
        "pairs": zeroifnull("stored.pairs") + added_pair_count,
    }

    def process_micro_batch(messages: DataFrame, commit_id: str) -> None:
        metadata_columns = {
            "batch_id": batch_id(col("arrived_at")),
            "delivery": lit(commit_id),
        }
        logged_messages = message_log.upsert(
            messages.withColumns(
                {**metadata_columns, "copy": monotonically_increasing_id()}
            ),
            commit_id,
        )
        affected_messages = message_log.read().filter(
            col("batch_id") >= logged_messages.agg(F.min("batch_id")).first()[0]
        )
        with state.matched(
            _summarize_logged_pairs(affected_messages, commit_id).filter(
                added_pair_count > 0
            )
        ) as matched_summaries:
            upserted = state.upsert(
                matched_summaries.withColumns(update_exprs), commit_id
            )
        table.upsert(upserted, commit_id)

    return _consume_messages(
        spark, source, table, checkpoint, pace, process_micro_batch
    )


def _consume_messages(
    spark: SparkSession,
    source: str,
    table: KeyedTable,
    checkpoint: str,
    pace: Pace,
    handler: Callable[[DataFrame, str], None],
) -> DataFrame:
    messages = stream_messages(spark, source, pace).drop("sent_at")
    return run_streams_into_table(
        spark,
        table,
        pace,
        build_batch_writer(messages, f"{checkpoint}/progress", handler),
    )


def _merge_counts_with_history(
    counts: DataFrame, history: DataFrame, lookback_batches: int = 0
) -> DataFrame:
    """Merge new counts with each word's history, starting ``lookback_batches`` before its ``first_changed`` batch.

    ``occurrences`` is the sum of the new and stored counts. ``stored`` is the batch's existing history row, if any.
    """
    recent_history = history.filter(
        col("batch_id") >= counts.agg(F.min("batch_id") - lookback_batches).first()[0]
    )
    stored = recent_history.selectExpr(
        "word", "batch_id", "occurrences", "struct(*) AS stored"
    )
    return (
        counts.unionByName(stored, allowMissingColumns=True)
        .withColumn(
            "first_changed",
            expr("min(if(stored IS NULL, batch_id, NULL)) OVER (PARTITION BY word)"),
        )
        .filter(col("batch_id") >= col("first_changed") - lookback_batches)
        .groupBy("word", "batch_id", "first_changed")
        .agg(F.sum("occurrences").alias("occurrences"), F.max("stored").alias("stored"))
    )


def _upsert_word_history(
    history: KeyedTable, messages: DataFrame, commit_id: str
) -> DataFrame:
    """Merge a micro-batch into a ``WORD_HISTORY`` table and return the upserted rows."""
    # The first stored row at or after a word's first changed batch holds the seed, as no stored batch lies between them.
    seed_expr = "min_by(stored.previous_average, stored.batch_id) OVER (PARTITION BY word) AS seed"
    # The first changed batch also emits the boundary rows of the series: the seed and the current-state sentinel.
    explode_expr = f"explode(map(batch_id - 1, seed, batch_id, occurrences, {CURRENT_STATE_BATCH_ID}, NULL)) AS (slot, value)"
    with cached(count_words_per_batch(messages)) as counts, history.rows_for(
        counts, ["word"]
    ) as stored:
        series = (
            _merge_counts_with_history(counts, stored)
            .selectExpr("*", seed_expr)
            .filter(col("batch_id") < CURRENT_STATE_BATCH_ID)
            .selectExpr("*", explode_expr)
            .filter(
                f"slot = batch_id OR batch_id = first_changed AND (value IS NOT NULL OR slot = {CURRENT_STATE_BATCH_ID})"
            )
            .selectExpr("word", "first_changed", "slot AS batch_id", "value")
        )
        averages = with_halving_average(
            series, ["word"], "batch_id", "value", "average"
        ).selectExpr(
            "*",
            "bigint(value) AS occurrences",
            "lag(average) OVER (PARTITION BY word ORDER BY batch_id) AS previous_average",
        )
        return history.upsert(averages.filter("batch_id >= first_changed"), commit_id)


def _with_runs(batches: DataFrame, silent_batches: int) -> DataFrame:
    """Sessionize ``_merge_counts_with_history`` output into runs, seeded by each word's last unchanged batch."""
    word_window = "(PARTITION BY word ORDER BY batch_id)"
    run_window = "(PARTITION BY word, run ORDER BY batch_id)"
    sessionized = (
        batches.selectExpr(
            "*",
            "batch_id < first_changed AS is_seed",
            f"lead(batch_id) OVER {word_window} AS next",
        )
        .filter("NOT is_seed OR next = first_changed")
        .selectExpr("*", f"batch_id - lag(batch_id) OVER {word_window} AS silence")
        .selectExpr(
            "*", f"count_if(silence > {silent_batches}) OVER {word_window} AS run"
        )
        .selectExpr(
            "*",
            "if(is_seed, stored.average, occurrences) AS value",
            f"min(if(is_seed, stored.first_batch_id, batch_id)) OVER {run_window} AS first_batch_id",
            f"sum(if(is_seed, stored.in_run, occurrences)) OVER {run_window} AS in_run",
        )
    )
    return with_halving_average(
        sessionized, ["word", "run"], "batch_id", "value", "average"
    ).filter("NOT is_seed")


def _summarize_logged_pairs(logged_messages: DataFrame, commit_id: str) -> DataFrame:
    """Summarize each key's logged pairs, excluding (``old``) and including (``new``) the micro-batch ``commit_id``."""
    sides = when(col("delivery") == commit_id, lit(["new"])).otherwise(
        lit(["old", "new"])
    )
    pairs = extract_pairs(
        logged_messages.withColumn("side", explode(sides)).withColumn(
            "copy", xxhash64("delivery", "copy")
        )
    )
    summaries = compute_halving_summaries(
        pairs, ["pair_key", "side"], [*ARRIVAL_ORDER, "copy", "word_no"], "number"
    )
    return summaries.groupBy("pair_key").agg(
        *[
            expr(
                f"max(if(side = '{side}', struct(steps, pull, average), NULL)) AS {side}"
            )
            for side in ("old", "new")
        ]
    )
