"""Bin packing of chunk lengths into sequences: exact fits first, then best-fit decreasing for the remainder.

Chunks of equal length are interchangeable, so planning needs only a length histogram. Each step repeats a
combination as many times as the counts allow, so runtime and plan size scale with capacity rather than corpus size.
"""

from bisect import bisect_left, insort
from collections import Counter
from collections.abc import Iterator, Mapping
from typing import NamedTuple

import numpy as np


class PackingPattern(NamedTuple):
    """The chunk counts by length (`pieces`) for one sequence, and the number of such sequences (`repeats`)."""

    pieces: Counter[int]
    repeats: int


def plan_sequences(counts: Mapping[int, int], capacity: int) -> list[PackingPattern]:
    """Return patterns that together hold exactly `counts[length]` chunks of each length from 1 to `capacity`."""
    inventory = _ChunkInventory(counts, capacity)
    patterns = []
    residual = {}
    while longest := inventory.longest(capacity, Counter()):
        if chunks := _find_exact_fit(inventory, longest, capacity):
            patterns.append(PackingPattern(chunks, inventory.consume(chunks)))
        else:
            residual[longest] = inventory.consume(Counter([longest]))
    return patterns + _best_fit_decreasing(residual, capacity)


class _ChunkInventory:
    """Counts of unassigned chunks, with an index of the sums reachable using one, two or three of their lengths.

    `_ways[k][s]` counts the ordered k-tuples of available lengths that sum to s. This rules out unreachable sums in
    constant time, but ignores how many chunks each length has, so combinations are also checked against the counts.
    """

    def __init__(self, counts: Mapping[int, int], capacity: int):
        self._counts = np.zeros(capacity + 1, np.int64)
        self._counts[list(counts)] = list(counts.values())
        self._ways = np.zeros((4, capacity + 1), np.int64)
        self._ways[0, 0] = 1
        for size in (1, 2, 3):
            for length in np.flatnonzero(self._counts):
                self._ways[size, length:] += self._ways[size - 1, :-length]

    def longest(self, limit: int, selected: Counter[int]) -> int:
        """Return the longest available length up to `limit`, excluding `selected` chunks, or 0 if there is none."""
        lengths = np.flatnonzero(self._counts[: limit + 1])[::-1]
        return next(
            (
                int(length)
                for length in lengths
                if self._counts[length] > selected[length]
            ),
            0,
        )

    def complement(self, gap: int, selected: Counter[int]) -> Counter[int] | None:
        """Return `selected` plus the fewest chunks (at most three) whose lengths sum to `gap`, or None."""
        return next(
            (
                chunks
                for size in range(4)
                for chunks in self._combinations(gap, size, selected)
            ),
            None,
        )

    def consume(self, chunks: Counter[int]) -> int:
        """Remove the combination as many times as possible and return the number of repeats."""
        repeats = min(
            int(self._counts[length]) // count for length, count in chunks.items()
        )
        for length, count in chunks.items():
            self._counts[length] -= repeats * count
            if not self._counts[length]:
                self._forget(length)
        return repeats

    def _combinations(
        self, gap: int, size: int, selected: Counter[int]
    ) -> Iterator[Counter[int]]:
        """Yield combinations that fill `gap`, even splits first to save short chunks for gaps only they can fill."""
        if not self._ways[size, gap]:
            return
        if size == 0:
            yield selected
            return
        min_length = -(-gap // size)
        feasible = (
            self._ways[1, min_length : gap + 1]
            * self._ways[size - 1, : gap - min_length + 1][::-1]
        )
        for length in map(int, np.flatnonzero(feasible) + min_length):
            if self._counts[length] > selected[length]:
                yield from self._combinations(
                    gap - length, size - 1, selected + Counter([length])
                )

    def _forget(self, length: int) -> None:
        """Remove `length` from the sum index by subtracting the tuples that use it once, twice or three times."""
        for size, count, orderings in (
            (1, 1, 1),
            (2, 1, 2),
            (2, 2, 1),
            (3, 1, 3),
            (3, 2, 3),
            (3, 3, 1),
        ):
            self._ways[size, count * length :] -= (
                orderings * self._ways[size - count, : -count * length]
            )


def _find_exact_fit(
    inventory: _ChunkInventory, first_length: int, capacity: int
) -> Counter[int] | None:
    """Find chunks that exactly fill a sequence, starting from one of `first_length`, or return None.

    Greedily adds the longest chunk that fits until at most three more can fill the remaining gap.
    """
    selected = Counter([first_length])
    gap = capacity - first_length
    while not (chunks := inventory.complement(gap, selected)):
        if not (length := inventory.longest(gap, selected)):
            return None
        selected[length] += 1
        gap -= length
    return chunks


def _best_fit_decreasing(
    counts: Mapping[int, int], capacity: int
) -> list[PackingPattern]:
    """Pack chunks using best-fit decreasing, updating sequences that share a pattern in bulk."""
    bins: list[tuple[int, PackingPattern]] = []

    def get_space(entry: tuple[int, PackingPattern]) -> int:
        return entry[0]

    for length, remaining in sorted(counts.items(), reverse=True):
        while remaining:
            index = bisect_left(bins, length, key=get_space)
            space, (chunks, repeats) = (
                bins.pop(index)
                if index < len(bins)
                else (capacity, (Counter(), remaining))
            )
            count = min(space // length, remaining)
            filled = min(repeats, remaining // count)
            remaining -= filled * count
            insort(
                bins,
                (
                    space - count * length,
                    PackingPattern(chunks + Counter({length: count}), filled),
                ),
                key=get_space,
            )
            if chunks and filled < repeats:
                insort(
                    bins,
                    (space, PackingPattern(chunks, repeats - filled)),
                    key=get_space,
                )
    return [pattern for _, pattern in bins]
