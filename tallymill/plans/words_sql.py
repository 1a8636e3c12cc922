"""DuckDB SQL equivalents of the queries in ``words``."""

_TOKENIZE_TEMPLATE = r"""(
    FROM (SELECT *, unnest(regexp_split_to_array({text}, '[ \t\n\r\f]')) AS word FROM {table}) WHERE word <> '')"""
_LINE_WORDS = _TOKENIZE_TEMPLATE.format(text="value", table="text_lines")
_DOCUMENT_WORDS = _TOKENIZE_TEMPLATE.format(text="text", table="documents")

LINE_WORDS = f"SELECT line_id, word FROM {_LINE_WORDS}"

WORD_COUNTS = f"SELECT word, count(*) AS occurrences FROM {_LINE_WORDS} GROUP BY word"

WORD_COUNT_JOB = WORD_COUNTS

COMMONEST_WORDS_PER_FILE = f"""
SELECT file_name, (row_number() OVER (PARTITION BY file_name ORDER BY occurrences DESC, word))::INT AS rank,
       word, occurrences, occurrences / sum(occurrences) OVER (PARTITION BY file_name) AS share,
       (sum(occurrences) OVER (PARTITION BY word))::BIGINT AS folder_occurrences
FROM (SELECT file_name, word, count(*) AS occurrences FROM {_LINE_WORDS} GROUP BY file_name, word)
QUALIFY rank <= 5"""

FREQUENCY_RANKS = f"""
SELECT word, occurrences, row_number() OVER w AS rank, sum(occurrences) OVER w / sum(occurrences) OVER () AS coverage
FROM (SELECT word, count(*) AS occurrences FROM {_DOCUMENT_WORDS} GROUP BY word)
WINDOW w AS (ORDER BY occurrences DESC, word)"""

WRITTEN_FILE_LENGTHS = (
    "SELECT file_name, count(*) AS lines FROM text_lines GROUP BY file_name"
)

STREAMED_WORD_COUNTS = f"""
SELECT word, count(*) AS occurrences, count(DISTINCT file_name) AS files FROM {_LINE_WORDS} GROUP BY word"""
