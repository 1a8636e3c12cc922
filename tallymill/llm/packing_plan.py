"""Plan the bin packing of pieces into sequences, using only the histogram of piece lengths.

Each sequence starts with the longest remaining piece. An index of the sums of one, two and three available lengths
finds a combination that fills the remaining space exactly, and that pattern is repeated until its pieces run out.
Pieces with no exact complement are packed by best fit. Runtime and plan size scale with capacity, not corpus size.
"""

from collections import Counter, defaultdict
from collections.abc import Mapping

import numpy as np

Pattern = tuple[int, ...]
Plan = list[tuple[Pattern, int]]

_LARGEST_COMBINATION = 3


class _PieceInventory:
    """Track ``counts`` of unplaced pieces by length, and the number of ways 0 to 3 available lengths form each sum."""

    def __init__(self, counts: Mapping[int, int], capacity: int):
        self.counts = np.zeros(capacity + 1, np.int64)
        self._ways = np.zeros((_LARGEST_COMBINATION + 1, capacity + 1), np.int64)
        self._ways[0, 0] = 1
        for length, count in counts.items():
            self.counts[length] = count
            for size in range(1, _LARGEST_COMBINATION + 1):
                self._ways[size, length:] += self._ways[size - 1, :-length]

    def take(self, pattern: Pattern) -> int:
        """Remove the pieces for as many repeats of ``pattern`` as possible, and return the repeat count."""
        required = Counter(pattern)
        repeats = min(
            int(self.counts[length]) // count for length, count in required.items()
        )
        for length, count in required.items():
            self.counts[length] -= repeats * count
            if not self.counts[length]:
                for size in range(_LARGEST_COMBINATION, 0, -1):
                    self._ways[size, length:] -= self._ways[size - 1, :-length]
        return repeats

    def exact_pattern(self, longest: int, capacity: int) -> Pattern | None:
        """Find an exact fit starting with ``longest``, adding pieces greedily until at most three can fill the gap."""
        available = self.counts.copy()
        pattern = []
        gap = capacity
        while True:
            pattern.append(longest)
            available[longest] -= 1
            gap -= longest
            for size in range(_LARGEST_COMBINATION + 1):
                if (
                    complement := self._complement(gap, size, gap, available)
                ) is not None:
                    return (*pattern, *complement)
            candidate_lengths = np.flatnonzero(available[:gap])
            if not len(candidate_lengths):
                return None
            longest = int(candidate_lengths[-1])

    def _complement(
        self, gap: int, size: int, max_length: int, available: np.ndarray
    ) -> Pattern | None:
        """Find ``size`` available lengths of at most ``max_length`` that sum to ``gap``, longest first.

        The most even split is preferred, which saves short pieces for the small gaps that only they can fill.
        """
        if not self._ways[size, gap]:
            return None
        if not size:
            return ()
        lengths = np.arange(-(-gap // size), min(gap, max_length) + 1)
        for length in lengths[
            (available[lengths] > 0) & (self._ways[size - 1, gap - lengths] > 0)
        ].tolist():
            available[length] -= 1
            rest = self._complement(gap - length, size - 1, length, available)
            available[length] += 1
            if rest is not None:
                return (length, *rest)
        return None


def plan_sequences(counts: Mapping[int, int], capacity: int) -> Plan:
    """Return (length pattern, sequence count) pairs that pack ``counts[length]`` pieces of each length."""
    if not all(0 < length <= capacity for length in counts):
        raise ValueError(f"every piece must have 1 to {capacity} tokens")
    inventory = _PieceInventory(
        {length: count for length, count in counts.items() if count}, capacity
    )
    plan, leftover_counts = [], {}
    while inventory.counts.any():
        longest = int(np.flatnonzero(inventory.counts)[-1])
        if pattern := inventory.exact_pattern(longest, capacity):
            plan.append((pattern, inventory.take(pattern)))
        else:
            leftover_counts[longest] = inventory.take((longest,))
    return plan + pack_best_fit_decreasing(leftover_counts, capacity)


def pack_best_fit_decreasing(counts: Mapping[int, int], capacity: int) -> Plan:
    """Pack by best-fit decreasing, assigning equal-length pieces to identical sequences in bulk."""
    groups_by_gap: dict[int, Plan] = defaultdict(list)
    for length in sorted(counts, reverse=True):
        remaining = counts[length]
        while remaining:
            gap = min(
                (
                    gap
                    for gap, groups in groups_by_gap.items()
                    if groups and gap >= length
                ),
                default=capacity,
            )
            pattern, num_sequences = (
                groups_by_gap[gap].pop() if gap < capacity else ((), remaining)
            )
            per_sequence = min(gap // length, remaining)
            num_filled = min(num_sequences, remaining // per_sequence)
            groups_by_gap[gap - per_sequence * length].append(
                ((*pattern, *[length] * per_sequence), num_filled)
            )
            if pattern and num_filled < num_sequences:
                groups_by_gap[gap].append((pattern, num_sequences - num_filled))
            remaining -= num_filled * per_sequence
    return [group for groups in groups_by_gap.values() for group in groups]
