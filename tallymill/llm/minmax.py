"""Shingle sets and their min-max hash signatures (Ji, Li, Yan, Tian and Zhang, 2013).

Under a random permutation, two sets have the same minimum with a probability equal to their Jaccard similarity,
and the same holds for the maximum. Keeping both halves the number of permutations. The estimate stays unbiased,
and its variance is a little lower, because the two ends are drawn without replacement.
"""

import math
from dataclasses import dataclass
from functools import cached_property

import numpy as np

from tallymill.llm.words import mix64, hash_word_ngrams

_SHINGLES_PER_STEP = 1024


@dataclass(frozen=True)
class SimilarityConfig:
    """When two texts are near duplicates, and how surely such a pair is found.

    Texts are linked if they share at least ``least_percent`` of all their distinct shingles of ``shingle_words``
    words. There are enough bands that a pair exactly on that threshold is missed at ``miss_rate``.
    """

    shingle_words: int = 5
    least_percent: int = 80
    permutations_per_band: int = 4
    miss_rate: float = 1e-6
    seed: int = 0

    def __post_init__(self):
        if not (
            self.shingle_words > 0
            and 0 < self.least_percent <= 100
            and 0 < self.miss_rate < 1
        ):
            raise ValueError(f"no texts can be compared by {self}")

    @property
    def bands(self) -> int:
        band_agrees = (self.least_percent / 100) ** (2 * self.permutations_per_band)
        return (
            1
            if band_agrees == 1
            else math.ceil(math.log(self.miss_rate) / math.log1p(-band_agrees))
        )

    def links(self, common, size, other_size):
        """Whether two sets with ``common`` shingles are linked. It takes numbers, arrays or columns."""
        return 100 * common >= self.least_percent * (size + other_size - common)

    def shingles(self, text: bytes) -> np.ndarray:
        """The sorted 64-bit hashes of a text's distinct shingles, with A-Z in lower case.

        A text with too few words is one shingle, and a text without words has none.
        """
        words = text.lower().split()
        hashes = np.sort(
            hash_word_ngrams(words, max(min(self.shingle_words, len(words)), 1))
        )
        return np.concatenate([hashes[:1], hashes[1:][hashes[1:] != hashes[:-1]]])

    def signature(self, shingles: np.ndarray) -> np.ndarray:
        """One row per permutation: the minimum and the maximum of a set that is not empty."""
        points = shingles.astype(np.uint32)
        lowest, highest = [], []
        for start in range(0, len(points), _SHINGLES_PER_STEP):
            permuted = self._permutations * points[start : start + _SHINGLES_PER_STEP]
            lowest.append(permuted.min(axis=1))
            highest.append(permuted.max(axis=1))
        return np.column_stack([np.minimum.reduce(lowest), np.maximum.reduce(highest)])

    def buckets(self, shingles: np.ndarray) -> np.ndarray:
        """One 64-bit key per band of the signature; none for the empty set."""
        if not len(shingles):
            return np.zeros(0, np.int64)
        return (
            (self.signature(shingles).reshape(self._mixers.shape) * self._mixers)
            .sum(axis=1)
            .view(np.int64)
        )

    @cached_property
    def _mixers(self) -> np.ndarray:
        places = np.arange(
            1, 1 + 2 * self.permutations_per_band * self.bands, dtype=np.uint64
        )
        return (mix64(mix64(places) + np.uint64(self.seed)) | 1).reshape(self.bands, -1)

    @cached_property
    def _permutations(self) -> np.ndarray:
        """Odd multipliers, each of which permutes the 32-bit numbers."""
        return (mix64(self._mixers[:, ::2]) | 1).astype(np.uint32).reshape(-1, 1)
