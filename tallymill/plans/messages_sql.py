"""DuckDB SQL equivalents of the queries in ``messages``."""

from tallymill.plans.parsing_sql import halving_average_sql, parse_integer_sql

_MESSAGES = """(
    SELECT *, row_number() OVER () AS copy, floor(epoch_us(arrived_at) / 2000000)::BIGINT AS batch_id,
           list_filter(string_split(value, ' '), lambda piece: piece <> '') AS words
    FROM topic_messages)"""
_WORDS = f"(SELECT *, unnest(words) AS word, generate_subscripts(words, 1)::INT AS word_no FROM {_MESSAGES})"
_NUMBER = parse_integer_sql("split_part(word, ',', 2)")
_PAIRS = f"""(
    SELECT *, split_part(word, ',', 1) AS pair_key, {_NUMBER} AS number
    FROM {_WORDS} WHERE pair_key <> '' AND number IS NOT NULL)"""

MESSAGE_WORDS = f"SELECT shard_id, msg_offset, word_no, word FROM {_WORDS}"

MESSAGE_PAIRS = f"SELECT shard_id, msg_offset, word_no, pair_key, number FROM {_PAIRS}"

CAPTURED_VALUES = "SELECT shard_id, msg_offset, value FROM topic_messages"

WORD_TOTALS = f"SELECT word, count(*) AS count FROM {_WORDS} GROUP BY word"

BATCH_COUNTS = f"SELECT batch_id, word, count(*) AS occurrences FROM {_WORDS} GROUP BY batch_id, word"

HALVING_HISTORY = f"""
SELECT *, {halving_average_sql("list(occurrences) OVER (PARTITION BY word ORDER BY batch_id)")} AS average FROM ({BATCH_COUNTS})"""

OFFSET_AUDIT = """
SELECT shard_id, count(*) AS messages, (sum(copies) - count(*))::BIGINT AS redelivered,
       min(msg_offset) AS first_offset, max(msg_offset) AS last_offset, count(*) FILTER (gap > 0) AS gaps,
       coalesce(sum(gap), 0)::BIGINT AS missing, coalesce(max(gap), 0) AS longest_gap,
       count(*) FILTER (value IS NULL) AS null_values,
       count(*) FILTER (epoch_us(arrived_at) - epoch_us(sent_at) > 30000000) AS late
FROM (SELECT *, msg_offset - lag(msg_offset) OVER (PARTITION BY shard_id ORDER BY msg_offset) - 1 AS gap
      FROM (SELECT shard_id, msg_offset, arrived_at, sent_at, value, count(*) AS copies
            FROM topic_messages GROUP BY ALL))
GROUP BY shard_id"""

WORD_AVERAGES = f"""
SELECT word, {halving_average_sql("list(occurrences ORDER BY batch_id)")} AS count FROM ({BATCH_COUNTS}) GROUP BY word"""

WORD_AVERAGES_JOB = f"""
SELECT word, coalesce(n.count, o.count) AS count FROM ({WORD_AVERAGES}) n FULL JOIN prior_averages o USING (word)"""

KEY_AVERAGES = f"""
SELECT pair_key, {halving_average_sql("list(number ORDER BY arrived_at, shard_id, msg_offset, copy, word_no)")} AS average,
       count(*) AS pairs
FROM {_PAIRS} GROUP BY pair_key"""

BURST_ALERTS = f"""
SELECT batch_id, word, occurrences, lag(average) OVER (PARTITION BY word ORDER BY batch_id) AS previous_average
FROM ({HALVING_HISTORY}) QUALIFY occurrences >= 5 AND occurrences >= 4 * previous_average"""

WORD_RUNS = f"""
SELECT word, min(batch_id) AS first_batch_id, max(batch_id) AS last_batch_id, sum(x)::BIGINT AS occurrences,
       {halving_average_sql("list(x ORDER BY batch_id)")} AS average
FROM (SELECT *, count(*) FILTER (silence > 30) OVER (PARTITION BY word ORDER BY batch_id) AS run
      FROM (SELECT word, batch_id, occurrences AS x,
                   batch_id - lag(batch_id) OVER (PARTITION BY word ORDER BY batch_id) AS silence
            FROM ({BATCH_COUNTS})))
GROUP BY word, run"""

KEY_MEANS = f"""
SELECT pair_key, count(*) AS pairs, sum(number)::DECIMAL(38, 0) AS total, avg(number) AS mean,
       min(number) AS lowest, max(number) AS highest
FROM {_PAIRS} GROUP BY pair_key"""

WINDOW_MEANS = f"""
SELECT to_timestamp(start) AS window_start, pair_key, count(*) AS pairs, avg(number) AS mean
FROM (SELECT pair_key, number, floor(epoch_us(sent_at) / 30000000) * 30 - unnest([0, 30]) AS start
      FROM {_PAIRS} WHERE abs(epoch_us(arrived_at) - epoch_us(sent_at)) <= 30000000)
GROUP BY start, pair_key"""

ARCHIVED_MESSAGES = f"""
SELECT DISTINCT shard_id, msg_offset, arrived_at, value,
       CASE WHEN coalesce(len(words), 0) = 0 THEN 'empty'
            WHEN words = list_filter(words, lambda word: word[1] <> ',' AND {_NUMBER} IS NOT NULL) THEN 'valid'
            ELSE 'malformed' END AS status
FROM {_MESSAGES}"""

OFFSET_LEDGER = f"""
SELECT batch_id, shard_id, min(msg_offset) AS first_offset, max(msg_offset) AS last_offset, count(*) AS rows_read,
       (sum(count(*)) OVER (PARTITION BY shard_id ORDER BY batch_id))::BIGINT AS rows_so_far
FROM {_MESSAGES} GROUP BY batch_id, shard_id"""
