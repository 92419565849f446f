"""Build a bin-packing plan for sequences from a histogram of piece lengths.

The plan is a list of patterns with repeat counts. Its size and cost depend on the capacity, not on the corpus size.
"""

from bisect import bisect_left, insort
from collections import Counter
from collections.abc import Iterator, Mapping
from typing import NamedTuple

import numpy as np


class PackingPattern(NamedTuple):
    """A combination of piece ``lengths`` used by ``repeats`` sequences."""

    lengths: tuple[int, ...]
    repeats: int


def plan_sequences(
    piece_counts: Mapping[int, int], capacity: int
) -> list[PackingPattern]:
    """Pack pieces into exact-fit combinations, longest first, then pack the rest by best-fit decreasing."""
    unplaced = _UnplacedPieces(piece_counts, capacity)
    patterns, residuals = [], {}
    while longest := unplaced.longest(capacity, Counter()):
        if exact_fit := _find_exact_fit(unplaced, longest, capacity):
            repeats = min(
                unplaced.counts[length] // count for length, count in exact_fit.items()
            )
            patterns.append(
                PackingPattern(
                    tuple(sorted(exact_fit.elements(), reverse=True)), repeats
                )
            )
            for length, count in exact_fit.items():
                unplaced.take(length, count * repeats)
        else:
            residuals[longest] = unplaced.counts[longest]
            unplaced.take(longest, residuals[longest])
    return patterns + best_fit_decreasing(residuals, capacity)


def best_fit_decreasing(
    piece_counts: Mapping[int, int], capacity: int
) -> list[PackingPattern]:
    """Assign each piece, longest first, to the fullest sequence it fits in. Identical sequences are filled in bulk."""
    bins: list[tuple[int, PackingPattern]] = []
    for length, remaining in sorted(piece_counts.items(), reverse=True):
        while remaining:
            bin_idx = bisect_left(bins, (length,))
            is_new = bin_idx == len(bins)
            free_space, pattern = (
                (capacity, PackingPattern((), remaining))
                if is_new
                else bins.pop(bin_idx)
            )
            pieces_per_bin = min(free_space // length, remaining)
            num_filled = min(pattern.repeats, remaining // pieces_per_bin)
            insort(
                bins,
                (
                    free_space - pieces_per_bin * length,
                    PackingPattern(
                        pattern.lengths + (length,) * pieces_per_bin, num_filled
                    ),
                ),
            )
            if num_filled < pattern.repeats and not is_new:
                insort(
                    bins,
                    (
                        free_space,
                        PackingPattern(pattern.lengths, pattern.repeats - num_filled),
                    ),
                )
            remaining -= pieces_per_bin * num_filled
    return [pattern for _, pattern in bins]


class _UnplacedPieces:
    """Counts of unplaced pieces, with lookup tables for sums of one, two or three of their lengths.

    ``_ways[n][total]`` counts the ordered choices of ``n`` available lengths that sum to ``total``. The tables are
    indexed by sum, so one lookup tells whether a gap can be filled. They also prune the search for matching lengths.
    """

    def __init__(self, piece_counts: Mapping[int, int], capacity: int):
        self.counts = {length: count for length, count in piece_counts.items() if count}
        self._lengths = np.array(sorted(self.counts), np.int64)
        self._ways = np.zeros((4, capacity + 1), np.int64)
        self._ways[0, 0] = 1
        for length in self.counts:
            self._index(length, 1)

    def take(self, length: int, count: int) -> None:
        """Remove ``count`` pieces of ``length``, dropping the length from the lookup tables if none remain."""
        self.counts[length] -= count
        if not self.counts[length]:
            self._lengths = self._lengths[self._lengths != length]
            self._index(length, -1)

    def longest(self, max_length: int, reserved: Counter) -> int:
        """Return the largest available length up to ``max_length``, excluding ``reserved`` pieces, or 0 if none."""
        candidates = self._lengths[
            : np.searchsorted(self._lengths, max_length, side="right")
        ]
        return next(
            (
                length
                for length in map(int, candidates[::-1])
                if self.counts[length] > reserved[length]
            ),
            0,
        )

    def complement(self, gap: int, reserved: Counter) -> tuple[int, ...]:
        """Return the lengths of the fewest unreserved pieces (at most three) that sum to ``gap``, or ``()`` if none."""
        for size in (1, 2, 3):
            for lengths in self._combinations(gap, size, 1):
                if all(
                    reserved[length] + lengths.count(length) <= self.counts[length]
                    for length in lengths
                ):
                    return lengths
        return ()

    def _combinations(
        self, total: int, size: int, min_length: int
    ) -> Iterator[tuple[int, ...]]:
        """Yield ascending lengths that sum to ``total``, most balanced first to save short pieces for small gaps."""
        if not self._ways[size, total]:
            return
        if size == 1:
            yield (total,)
            return
        low, high = np.searchsorted(self._lengths, [min_length, total // size + 1])
        candidates = self._lengths[low:high][::-1]
        for length in map(
            int, candidates[self._ways[size - 1, total - candidates] > 0]
        ):
            for rest in self._combinations(total - length, size - 1, length):
                yield (length, *rest)

    def _index(self, length: int, sign: int) -> None:
        """Add (``sign=1``) or remove (``sign=-1``) a length by binomial expansion, treating the tables as polynomials."""
        width = self._ways.shape[1]
        for size, coefficients in ((3, (3, 3, 1)), (2, (2, 1)), (1, (1,))):
            for power, coefficient in enumerate(coefficients, 1):
                if (shift := power * length) < width:
                    self._ways[size, shift:] += (
                        coefficient
                        * sign**power
                        * self._ways[size - power, : width - shift]
                    )


def _find_exact_fit(
    unplaced: _UnplacedPieces, first_length: int, capacity: int
) -> Counter | None:
    """Greedily find piece counts that include ``first_length`` and fill a sequence exactly, or return None.

    While the remaining gap has no exact complement, add the longest piece that fills at most half of it.
    """
    reserved = Counter([first_length])
    gap = capacity - first_length
    while gap:
        lengths = unplaced.complement(gap, reserved) or (
            unplaced.longest(gap // 2, reserved),
        )
        if not lengths[0]:
            return None
        reserved.update(lengths)
        gap -= sum(lengths)
    return reserved
