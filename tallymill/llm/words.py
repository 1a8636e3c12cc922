"""Word splitting and hashing within a task. Words are delimited by space, tab, LF, VT, FF and CR."""

from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from xxhash import xxh3_64_intdigest

from tallymill.llm.batches import Columns, lengths_to_offsets, with_batch_columns
from tallymill.llm.corpus import text_or_empty

SPACE_PATTERN = r"[\x20\x09-\x0D]+"

_UINT64_MASK = (1 << 64) - 1
_WORDS_PER_CALL = 10_000


def mix64(values: np.ndarray | int) -> np.ndarray | int:
    """Apply the bijective SplitMix64 finalizer to unsigned 64-bit integers."""
    values = (values ^ values >> 30) * 0xBF58476D1CE4E5B9 & _UINT64_MASK
    values = (values ^ values >> 27) * 0x94D049BB133111EB & _UINT64_MASK
    return values ^ values >> 31


def hash_word_ngrams(words: list[bytes], ngram_size: int) -> np.ndarray:
    """Return a 64-bit hash of each word n-gram, in order. The result is empty for fewer than ``ngram_size`` words."""
    word_hashes = np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))
    ngram_hashes = np.zeros(max(len(words) - ngram_size + 1, 0), np.uint64)
    for offset in range(ngram_size):
        ngram_hashes = mix64(
            ngram_hashes + word_hashes[offset : offset + len(ngram_hashes)]
        )
    return ngram_hashes


class WordBatch:
    """Dictionary-encoded words of a text batch: ``codes`` index into ``distinct``, and ``offsets`` delimit texts."""

    def __init__(self, texts: pa.Array):
        tokens = pc.ascii_split_whitespace(texts)
        is_word = pc.binary_length(tokens.values).to_numpy() > 0
        encoded = tokens.values.filter(is_word).dictionary_encode()
        self.distinct: pa.Array = encoded.dictionary.cast(pa.string())
        self.codes: np.ndarray = encoded.indices.to_numpy()
        self.offsets: np.ndarray = lengths_to_offsets(is_word)[
            tokens.offsets.to_numpy()
        ]

    def counts(self) -> np.ndarray:
        """Return the number of occurrences of each distinct word."""
        return np.bincount(self.codes, minlength=len(self.distinct))

    def text_counts(self) -> np.ndarray:
        """Return the document frequency of each distinct word."""
        pairs = np.sort(self._owners() << 32 | self.codes)
        return np.bincount(
            pairs[np.diff(pairs, prepend=-1) > 0] & 0xFFFFFFFF,
            minlength=len(self.distinct),
        )

    def places_in(self, vocabulary: pa.Array) -> np.ndarray:
        """Return the index of each distinct word in a large ``vocabulary``, or -1 if it is missing."""
        # Build the hash table over the smaller array.
        matches = pc.index_in(vocabulary, self.distinct).fill_null(-1).to_numpy()
        vocab_indices = np.full(len(self.distinct), -1)
        vocab_indices[matches[matches >= 0]] = np.flatnonzero(matches >= 0)
        return vocab_indices

    def sums(self, weights: np.ndarray) -> np.ndarray:
        """Sum the weights of the words in each text, given one weight per distinct word."""
        return np.bincount(self._owners(), weights[self.codes], len(self.offsets) - 1)

    def _owners(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.offsets) - 1), np.diff(self.offsets))


class WordMeasure(NamedTuple):
    """A DDL schema and the function that computes its columns from a ``WordBatch``."""

    schema: str
    compute: Callable[[WordBatch], Columns]


def with_word_measures(docs: DataFrame, *measures: WordMeasure) -> DataFrame:
    """Add the columns of all ``measures``, computed over ASCII-lowercased words. Each text is split only once."""

    def compute_measures(texts: pa.Array) -> Columns:
        words = WordBatch(pc.ascii_lower(texts))
        return [column for measure in measures for column in measure.compute(words)]

    return with_batch_columns(
        docs,
        [text_or_empty()],
        ", ".join(measure.schema for measure in measures),
        compute_measures,
    )


class WordwiseEncoder:
    """Tokenizes texts word by word, caching the token IDs of up to ``most_words`` words because most words recur."""

    def __init__(
        self,
        encode_words: Callable[[list[str]], list[list[int]]],
        most_words: int = 1_000_000,
    ):
        self._encode_words = encode_words
        self._most_words = most_words
        self._words = pa.array([], pa.string())
        self._ids = pa.array([], pa.list_(pa.int32()))

    def __call__(self, texts: pa.Array) -> pa.ListArray:
        return self.ids_of(WordBatch(texts))

    def ids_of(self, words: WordBatch) -> pa.ListArray:
        while (
            len(self._words) > self._most_words
            or self._words.nbytes > 32 * self._most_words
        ):
            # Common words tend to be cached first, so evict the newest entries.
            retained_count = len(self._words) * 3 // 4
            self._words, self._ids = (
                self._words[:retained_count],
                self._ids[:retained_count],
            )
        cache_indices = words.places_in(self._words)
        new_words = words.distinct.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._words) + np.arange(len(new_words))
        new_ids = [
            pa.array(
                self._encode_words(
                    new_words[start : start + _WORDS_PER_CALL].to_pylist()
                ),
                self._ids.type,
            )
            for start in range(0, len(new_words), _WORDS_PER_CALL)
        ]
        self._words, self._ids = pa.concat_arrays(
            [self._words, new_words]
        ), pa.concat_arrays([self._ids, *new_ids])
        ids_by_word = self._ids.take(cache_indices).take(words.codes)
        return pa.ListArray.from_arrays(
            ids_by_word.offsets.take(words.offsets), ids_by_word.values
        )
