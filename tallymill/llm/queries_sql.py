"""DuckDB SQL equivalents of the queries in ``queries``, limited to results that do not depend on a trained model."""

_TEXTS_SQL = "(SELECT doc_id, coalesce(text, '') AS text FROM documents)"
_WORD_PATTERN_SQL = r"'[^\x20\x09-\x0D]+'"
_LOWERCASE_TEXT_SQL = (
    "translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
)
_TRIGRAMS_SQL = "list_transform(range(1, len(words) - 1), lambda i: array_to_string(words[i : i + 2], ' '))"

EXACT_DUPLICATE_GROUPS = rf"""
SELECT doc_id, min(doc_id) OVER equal AS keep_id, count(*) OVER equal AS group_size, doc_id = keep_id AS kept,
       sha256(normalised) AS text_sha256
FROM (SELECT doc_id, regexp_replace(text, '[\x20\x09-\x0D]+', ' ', 'g') AS normalised FROM {_TEXTS_SQL})
WINDOW equal AS (PARTITION BY normalised)"""

NEAR_DUPLICATE_GROUPS = f"""
WITH RECURSIVE
sets AS MATERIALIZED (
    SELECT doc_id, if(len(words) IN (1, 2), [array_to_string(words, ' ')], list_distinct({_TRIGRAMS_SQL})) AS shingles
    FROM (SELECT doc_id, regexp_extract_all({_LOWERCASE_TEXT_SQL}, {_WORD_PATTERN_SQL}) AS words FROM {_TEXTS_SQL})),
members AS MATERIALIZED (SELECT doc_id, len(shingles) AS size, unnest(shingles) AS shingle FROM sets),
links AS MATERIALIZED (
    SELECT a.doc_id AS src, b.doc_id AS dst FROM members a JOIN members b USING (shingle)
    GROUP BY a.doc_id, b.doc_id, a.size, b.size HAVING 100 * count(*) >= 85 * (a.size + b.size - count(*))),
reached(doc_id, other) AS (
    SELECT doc_id, doc_id FROM sets UNION SELECT doc_id, dst FROM reached JOIN links ON src = other)
SELECT doc_id, len(shingles) AS n_shingles, component_id, doc_id = component_id AS kept
FROM sets JOIN (SELECT doc_id, min(other) AS component_id FROM reached GROUP BY doc_id) USING (doc_id)"""

# The columns of ``quality_verdicts`` up to and including ``base_failed``.
QUALITY_MEASURES = f"""
WITH
split AS MATERIALIZED (
    SELECT *, regexp_extract_all(text, {_WORD_PATTERN_SQL}) AS words,
           list_filter(string_split(text, chr(10)), lambda line: regexp_matches(line, {_WORD_PATTERN_SQL})) AS lines
    FROM {_TEXTS_SQL}),
repeated AS (
    FROM (SELECT doc_id, unnest({_TRIGRAMS_SQL}) AS triple, unnest(range(1, len(words) - 1)) AS place FROM split)
    QUALIFY count(*) OVER (PARTITION BY doc_id, triple) > 1),
covered AS (
    SELECT doc_id, count(DISTINCT word) AS repeat_words
    FROM (SELECT doc_id, place + unnest([0, 1, 2]) AS word FROM repeated) GROUP BY doc_id)
SELECT doc_id, len(words) AS n_words, coalesce(length(array_to_string(words, '')), 0) AS word_chars,
       len(regexp_extract_all(text, '[#*$%&|<>]')) AS n_symbols, len(lines) - len(list_distinct(lines)) AS n_dup_lines,
       coalesce(repeat_words, 0) AS n_repeat_words, n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed
FROM split LEFT JOIN covered USING (doc_id)"""
