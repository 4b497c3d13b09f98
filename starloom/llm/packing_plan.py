"""Compute a bin-packing plan for training sequences from a histogram of piece lengths.

Each sequence starts with the longest piece. A subset-sum index over up to three available pieces
gives a constant-time check for a combination that fills the remaining capacity exactly. An exact
fit is repeated until its pieces run out. Pieces with no exact fit are packed by best-fit decreasing.

Only piece counts are tracked, so time and memory depend on the capacity, not on corpus size.
"""

import math
from bisect import bisect_left, insort
from collections import Counter
from collections.abc import Mapping
from typing import NamedTuple

import numpy as np

_MAX_COMBINATION_SIZE = 3


class PackingPattern(NamedTuple):
    """A combination of piece ``lengths`` and the number of ``sequences`` that use it."""

    lengths: tuple[int, ...]
    sequences: int


def plan_sequences(
    piece_counts: Mapping[int, int], capacity: int
) -> list[PackingPattern]:
    """Return patterns that use every piece exactly once. ``piece_counts`` maps length to count."""
    inventory = _PieceInventory(piece_counts, capacity)
    patterns = []
    residual = {}
    for first_length in sorted(piece_counts, reverse=True):
        while inventory.counts[first_length]:
            lengths = inventory.full_sequence(first_length)
            if lengths is None:
                residual[first_length] = int(inventory.counts[first_length])
                inventory.add(first_length, -residual[first_length])
            else:
                patterns.append(PackingPattern(lengths, inventory.use_up(lengths)))
    return patterns + pack_best_fit_decreasing(residual, capacity)


def pack_best_fit_decreasing(
    piece_counts: Mapping[int, int], capacity: int
) -> list[PackingPattern]:
    """Put each piece, longest first, into the fullest sequence that still has room for it."""
    bins: list[tuple[int, tuple[int, ...], float]] = [(capacity, (), math.inf)]
    for length, remaining in sorted(piece_counts.items(), reverse=True):
        while remaining:
            free_space, lengths, num_sequences = bins.pop(bisect_left(bins, (length,)))
            per_sequence = min(free_space // length, remaining)
            num_used = min(num_sequences, remaining // per_sequence)
            insort(
                bins,
                (
                    free_space - per_sequence * length,
                    lengths + (length,) * per_sequence,
                    num_used,
                ),
            )
            if num_used < num_sequences:
                insort(bins, (free_space, lengths, num_sequences - num_used))
            remaining -= per_sequence * num_used
    return [
        PackingPattern(lengths, num_sequences)
        for _, lengths, num_sequences in bins
        if lengths
    ]


class _PieceInventory:
    """Counts of the pieces that remain to be packed, with a subset-sum index over their lengths.

    ``_ways[k, s]`` is the number of ways to choose ``k`` pieces whose lengths sum to ``s``. Sums
    are small enough to index the array directly. No combination needs more than three pieces of
    the same length, so at most three are indexed.
    """

    def __init__(self, piece_counts: Mapping[int, int], capacity: int):
        self.capacity = capacity
        self.counts = np.zeros(capacity + 1, np.int64)
        self._ways = np.zeros((_MAX_COMBINATION_SIZE + 1, capacity + 1), np.int64)
        self._ways[0, 0] = 1
        for length, count in piece_counts.items():
            self.add(length, count)

    def add(self, length: int, count: int) -> None:
        """Add pieces, or remove them if ``count`` is negative."""
        num_indexed = min(self.counts[length], _MAX_COMBINATION_SIZE)
        self.counts[length] += count
        delta = min(self.counts[length], _MAX_COMBINATION_SIZE) - num_indexed
        sizes = range(1, _MAX_COMBINATION_SIZE + 1)
        for _ in range(delta):
            for size in reversed(sizes):
                self._ways[size, length:] += self._ways[size - 1, :-length]
        for _ in range(-delta):
            for size in sizes:
                self._ways[size, length:] -= self._ways[size - 1, :-length]

    def use_up(self, lengths: tuple[int, ...]) -> int:
        """Remove a combination as many times as possible and return the number of repeats."""
        required = Counter(lengths)
        repeats = min(
            int(self.counts[length]) // count for length, count in required.items()
        )
        for length, count in required.items():
            self.add(length, -count * repeats)
        return repeats

    def full_sequence(self, first_length: int) -> tuple[int, ...] | None:
        """Return available lengths starting with ``first_length`` that sum to the capacity.

        Greedily adds the longest piece that fits until a combination fills the remaining gap.
        Returns ``None`` if no exact fit is found.
        """
        selected = []
        gap = self.capacity
        length = first_length
        while length:
            selected.append(length)
            self.add(length, -1)
            gap -= length
            length = self._part_of_complement(gap) or self._longest_within(gap)
        for length in selected:
            self.add(length, 1)
        return None if gap else tuple(selected)

    def _part_of_complement(self, gap: int) -> int | None:
        """Return the longest length in the smallest, most balanced combination summing to ``gap``.

        Balanced combinations conserve short pieces, which are needed most to fill later gaps.
        """
        for size in np.flatnonzero(self._ways[1:, gap]) + 1:
            lengths = np.arange(math.ceil(gap / size), gap + 1)
            is_candidate = (self.counts[lengths] > 0) & (
                self._ways[size - 1, gap - lengths] > 0
            )
            for length in lengths[is_candidate].tolist():
                self.add(length, -1)
                has_complement = self._ways[size - 1, gap - length] > 0
                self.add(length, 1)
                if has_complement:
                    return length
        return None

    def _longest_within(self, gap: int) -> int:
        return int(np.flatnonzero(self.counts[: gap + 1]).max(initial=0))
