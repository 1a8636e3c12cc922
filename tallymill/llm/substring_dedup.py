"""Substring deduplication using content-defined chunking with a gear rolling hash (Xia et al., 2014).

A chunk boundary is placed before each word where the hash of the preceding 16 bytes is a local minimum.
Boundaries depend only on nearby content, so copies of a passage are chunked identically at any offset, and an
insertion affects only adjacent chunks. A region with no local minimum, such as a run of one repeated word,
is split at its lowest hashes instead. Only chunk digests are compared across the corpus.
"""

from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr
from xxhash import xxh3_64_intdigest

from tallymill.llm.batches import Columns, to_utf8_bytes, with_batch_columns
from tallymill.llm.corpus import (
    document_key,
    select_keyed_texts,
    get_unused_column_name,
    text_or_empty,
)
from tallymill.llm.words import mix64
from tallymill.operators.skew import salted_join
from tallymill.scratch import ScratchTable, materialize

_GEAR_TABLE = mix64(np.arange(1, 257, dtype=np.uint64)).astype(np.uint16)
_WHITESPACE_TO_SPACE = bytes.maketrans(b"\t\n\v\f\r", b"     ")
# UTF-8 lead bytes of kana and ideographs. These scripts do not use spaces, so each character counts as a word.
_IS_IDEOGRAPH = np.isin(np.arange(256), range(0xE3, 0xEA))
_MAX_DOC_ID = (1 << 63) - 1
_MIN_PASSAGE_WORDS = 24
_RESULT_SCHEMA = (
    "text string, n_chunks bigint, shared_chars bigint, removed_chars bigint,"
    " removed array<struct<start: bigint, end: bigint>>"
)


class Chunks:
    """A text's chunk ``digests`` and boundary offsets (``bytes_before``, ``words_before``), including the end offset.

    A boundary has the lowest hash within ``reach`` words on either side, so chunks average ``2 * reach + 1`` words
    and never exceed ``4 * reach``. All ASCII whitespace is normalised to spaces. The digest of a chunk with at most
    ``reach`` words includes ``reach`` words of context on each side, to avoid false matches on common words.

    In a *repetition* (a run of identical chunks), each digest also encodes the preceding chunks until they total
    ``least_words`` words. A short repetition therefore matches only an equally long part of a longer one.
    """

    def __init__(self, text: bytes, reach: int, least_words: int = _MIN_PASSAGE_WORDS):
        text = text.translate(_WHITESPACE_TO_SPACE)
        byte_values = np.frombuffer(text, np.uint8)
        is_space = byte_values == ord(" ")
        candidate_offsets = (
            np.flatnonzero(
                is_space[:-1] & ~is_space[1:] | _IS_IDEOGRAPH.take(byte_values[1:])
            )
            + 1
        )

        hashes = compute_gear_hashes(byte_values)[candidate_offsets - 1]
        is_boundary = np.ones(len(hashes), bool)
        for distance in range(1, reach + 1):
            is_lower = hashes[distance:] < hashes[:-distance]
            is_boundary[distance:] &= is_lower
            is_boundary[:-distance] &= ~is_lower
        boundary_indexes = np.flatnonzero(
            _add_fallback_boundaries(is_boundary, hashes, max(4 * reach, 1))
        )

        word_starts = np.concatenate([[0], candidate_offsets, [len(text)]])
        bounds = (
            np.concatenate([[0], boundary_indexes + 1, [len(candidate_offsets) + 1]])
            if text
            else np.zeros(1, int)
        )
        self.bytes_before = word_starts[bounds].tolist()
        self.words_before = bounds.tolist()
        sizes = bounds[1:] - bounds[:-1]
        context_words = reach * (sizes <= reach)
        starts, ends = word_starts.take(
            [bounds[:-1] - context_words, bounds[1:] + context_words], mode="clip"
        ).tolist()
        digests = [
            xxh3_64_intdigest(text[start:end], size)
            for start, end, size in zip(starts, ends, sizes.tolist())
        ]
        self.digests = np.array(digests, np.uint64).view(np.int64)

        indexes = np.arange(len(digests))
        self._repetition_starts = indexes
        self._echoes = np.zeros_like(indexes)
        is_run_start = self.digests[1:] != self.digests[:-1]
        if not is_run_start.all():
            self._repetition_starts = np.maximum.accumulate(
                indexes * np.concatenate([[True], is_run_start])
            )
            max_lookback = max(least_words - 1, 0) // sizes
            self._echoes = np.minimum(indexes - self._repetition_starts, max_lookback)
            self.digests += self._echoes

    def firsts(self) -> np.ndarray:
        """Return the sorted indexes of the first occurrence of each distinct chunk in this text."""
        return np.sort(np.unique(self.digests, return_index=True)[1])

    def passages(
        self, is_marked: np.ndarray, least_words: int
    ) -> list[tuple[int, int]]:
        """Return the byte ranges of runs of marked chunks that span at least ``least_words`` words."""
        padded = np.concatenate([[False], is_marked, [False]])
        chunk_ranges = []
        for run_start, end in (
            np.flatnonzero(padded[1:] != padded[:-1]).reshape(-1, 2).tolist()
        ):
            start = run_start - self._lead(run_start, is_marked)
            if self.words_before[end] - self.words_before[start] >= least_words:
                if chunk_ranges and start <= chunk_ranges[-1][1]:
                    start = min(start, chunk_ranges.pop()[0])
                chunk_ranges.append((start, end))
        return [
            (self.bytes_before[start], self.bytes_before[end])
            for start, end in chunk_ranges
        ]

    def _lead(self, run_start: int, is_marked: np.ndarray) -> int:
        """Count the chunks before a marked run that belong to the same duplicate passage.

        A duplicate that starts inside a repetition covers its trailing chunks, but the leading ones get marked.
        """
        if self._echoes[run_start] or not (run_start and self._echoes[run_start - 1]):
            return int(self._echoes[run_start])
        return int(is_marked[self._repetition_starts[run_start - 1] : run_start].sum())


def compute_gear_hashes(byte_values: np.ndarray) -> np.ndarray:
    """Compute the 16-bit rolling hash ``hash = (hash << 1) + gear[byte]`` after each byte using recursive doubling."""
    hashes = _GEAR_TABLE.take(byte_values)
    for shift in (1, 2, 4, 8):
        hashes[shift:] += hashes[:-shift] << shift
    return hashes


def _add_fallback_boundaries(
    is_boundary: np.ndarray, hashes: np.ndarray, window_size: int
) -> np.ndarray:
    """Add boundaries at the minimum hash, including all ties, in each window of ``window_size`` words that has none.

    Breaking ties, or counting from the previous boundary, would make chunks depend on where a repetition starts.
    """
    padding = np.full(window_size - 1, -1, np.int32)
    ranks = np.where(is_boundary, np.int32(-1), hashes)
    window_minima = _reduce_sliding_windows(
        np.minimum, np.concatenate([padding, ranks, padding]), window_size
    )
    return ranks == _reduce_sliding_windows(np.maximum, window_minima, window_size)


def _reduce_sliding_windows(
    reducer: np.ufunc, values: np.ndarray, window_size: int
) -> np.ndarray:
    """Compute the sliding-window minimum or maximum of ``values`` using recursive doubling."""
    current_size = 1
    while step := min(current_size, window_size - current_size):
        values = reducer(values[:-step], values[step:])
        current_size = current_size + step
    return values


def with_repeats_removed(
    docs: DataFrame, least_words: int = _MIN_PASSAGE_WORDS, reach: int = 3
) -> DataFrame:
    """Remove passages from ``text`` that occur earlier in the same text or in a row with a smaller id.

    A passage is a run of duplicate chunks with at least ``least_words`` words; shorter common phrases are kept.
    Chunks at the edges of a duplicate include surrounding text and are also kept, about a dozen words in total.
    The defaults are tuned to detect duplicates longer than 50 words. A passage may overlap its earlier occurrence,
    so long runs of a repeated word or phrase are trimmed in every text.

    Adds ``n_chunks``, ``removed`` (code point ranges in the original text), ``removed_chars`` and ``shared_chars``
    (characters in passages shared with any other id, smaller or larger).

    Null texts become empty, and long texts are chunked in full. Rows with the same id, including duplicate rows,
    are not deduplicated against each other; null ids are all treated as the maximum id. Other columns are
    preserved unless an output column replaces them, and empty input returns no rows.
    """
    key_col = get_unused_column_name(docs, "doc")
    shared_col = get_unused_column_name(docs, "shared")
    shared_chunks_df = _find_shared_chunks(docs, least_words, reach).toDF(
        key_col, shared_col
    )
    joined_df = docs.withColumn(key_col, document_key()).join(
        shared_chunks_df, key_col, "left"
    )
    input_cols = [
        text_or_empty(),
        col(shared_col)["anywhere"],
        col(shared_col)["earlier"],
    ]
    return with_batch_columns(
        joined_df,
        input_cols,
        _RESULT_SCHEMA,
        partial(_remove_repeats_from_batch, least_words, reach),
    ).drop(key_col, shared_col)


def _find_shared_chunks(docs: DataFrame, least_words: int, reach: int) -> DataFrame:
    """Return each document's indexes of chunks shared with any other id (``anywhere``) or a smaller id (``earlier``)."""

    def chunk_texts(texts: pa.Array) -> Columns:
        chunked_texts = [
            Chunks(text, reach, least_words) for text in to_utf8_bytes(texts)
        ]
        first_indexes = [chunks.firsts() for chunks in chunked_texts]
        return first_indexes, [
            chunks.digests[indexes]
            for chunks, indexes in zip(chunked_texts, first_indexes)
        ]

    schema = "indexes array<bigint>, digests array<bigint>"
    chunk_table = ScratchTable(
        with_batch_columns(
            select_keyed_texts(docs), [col("text")], schema, chunk_texts
        ).drop("text")
    )
    explode_chunks_sql = "inline(arrays_zip(indexes, digests)) AS (index, digest)"
    chunks_df = chunk_table.rows.selectExpr(
        "doc.doc_id", "doc.text_hash", explode_chunks_sql
    )

    sort_key_sql = f"coalesce(doc_id, {_MAX_DOC_ID})"
    id_ranges_df = chunks_df.groupBy("digest").agg(
        expr(f"min({sort_key_sql}) AS owner"), expr(f"max({sort_key_sql}) AS last")
    )
    shared_digests_df = materialize(id_ranges_df.filter("owner < last").drop("last"))
    collect_indexes_sql = f"struct(collect_set(index) AS anywhere, collect_set(if(owner < {sort_key_sql}, index, NULL)) AS earlier)"
    shared_chunks_df = materialize(
        salted_join(chunks_df, shared_digests_df, "digest")
        .groupBy("doc_id", "text_hash")
        .agg(expr(collect_indexes_sql).alias("shared"))
        .selectExpr(
            "struct(doc_id IS NULL AS has_no_id, doc_id, text_hash) AS doc", "shared"
        )
    )
    chunk_table.discard()
    return shared_chunks_df


def _remove_repeats_from_batch(
    least_words: int, reach: int, texts: pa.Array, anywhere: pa.Array, earlier: pa.Array
) -> Columns:
    rows = zip(to_utf8_bytes(texts), anywhere.to_pylist(), earlier.to_pylist())
    return list(
        zip(
            *[
                _remove_repeats_from_text(
                    text, shared or [], seen or [], least_words, reach
                )
                for text, shared, seen in rows
            ]
        )
    )


def _remove_repeats_from_text(
    text: bytes, anywhere: list[int], earlier: list[int], least_words: int, reach: int
) -> tuple:
    chunks = Chunks(text, reach, least_words)
    is_duplicate = np.ones(len(chunks.digests), bool)
    is_duplicate[chunks.firsts()] = False
    is_duplicate[earlier] = True
    shared_ranges = (
        chunks.passages(np.isin(chunks.digests, chunks.digests[anywhere]), least_words)
        if anywhere
        else []
    )

    bounds = [
        bound
        for passage in chunks.passages(is_duplicate, least_words)
        for bound in passage
    ]
    segments = [
        text[start:end].decode() for start, end in pairwise([0, *bounds, len(text)])
    ]
    char_offsets = np.cumsum([len(segment) for segment in segments]).tolist()
    return (
        "".join(segments[::2]),
        len(chunks.digests),
        sum(len(text[start:end].decode()) for start, end in shared_ranges),
        sum(map(len, segments[1::2])),
        list(zip(char_offsets[::2], char_offsets[1::2])),
    )
