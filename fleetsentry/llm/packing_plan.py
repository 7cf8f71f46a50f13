"""Plan packed sequence layouts from a histogram of chunk lengths.

Follows Krell et al., "Efficient Sequence Packing without Cross-contamination" (2021). The cost
depends only on the sequence capacity, not on the number of chunks.
"""

import math
from bisect import bisect_left, insort
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

# Lengths are rounded up to at most this many sizes, as the pattern count grows quadratically.
MAX_SIZES = 512

_TOLERANCE = 1e-7
_ITERATIONS_PER_SIZE = 6


class SequenceLayout(NamedTuple):
    """A layout shared by `count` sequences: `runs` of (length, repeats) and `free` unused tokens."""

    free: int
    runs: tuple[tuple[int, int], ...]
    count: int


def plan_sequences(histogram: np.ndarray) -> list[SequenceLayout]:
    """Return layouts that hold exactly `histogram[n]` chunks of each length n from 1 to capacity.

    The capacity is the last index of the histogram.
    """
    capacity = len(histogram) - 1
    bin_width = math.ceil(capacity / MAX_SIZES)
    max_size = capacity // bin_width
    sizes = -(-np.arange(capacity + 1) // bin_width)
    patterns = enumerate_full_patterns(max_size)
    repeats = fit_pattern_counts(
        patterns, np.bincount(sizes, histogram)[: max_size + 1]
    )

    remaining = histogram.astype(np.int64)
    layouts = []
    for rounded in (np.floor(repeats), np.rint(repeats) - np.floor(repeats)):
        for pattern in np.flatnonzero(rounded):
            layouts += _apply_pattern(
                remaining, patterns[pattern], int(rounded[pattern]), bin_width
            )
    return _best_fit_decreasing(layouts, remaining)


def enumerate_full_patterns(total: int) -> np.ndarray:
    """Return all ways to sum up to three sizes to `total`, as descending, zero-padded rows."""
    second, third = np.tril_indices(total // 2 + 1)
    first = total - second - third
    return np.column_stack((first, second, third))[first >= second]


def fit_pattern_counts(patterns: np.ndarray, demand: np.ndarray) -> np.ndarray:
    """Fit non-negative pattern counts so that each size is used about `demand[size]` times.

    Solves non-negative least squares with the Lawson-Hanson active-set method. Its solutions use no
    more patterns than there are sizes, which keeps the rounding error small. Residuals are weighted
    by token count, because short leftover chunks are easy to place.
    """
    weights = np.arange(len(demand)) / (len(demand) - 1)
    scale = max(float(demand.max()), 1.0)
    target = weights * demand / scale
    active = _ActiveSet(patterns, weights)
    repeats = np.zeros(0)
    for _ in range(_ITERATIONS_PER_SIZE * len(demand)):
        gains = (weights * (target - active.usage(repeats)))[patterns.T].sum(axis=0)
        entering = int(gains.argmax())
        if gains[entering] <= _TOLERANCE or not active.add(entering):
            break
        repeats = np.append(repeats, 0.0)
        while (unconstrained := active.solve(target)).min(initial=1) < 0:
            infeasible = np.flatnonzero(unconstrained < 0)
            step_sizes = repeats[infeasible] / (
                repeats[infeasible] - unconstrained[infeasible]
            )
            leaving = infeasible[step_sizes.argmin()]
            repeats = np.delete(
                repeats + step_sizes.min() * (unconstrained - repeats), leaving
            ).clip(0)
            active.remove(leaving)
        repeats = unconstrained
    return np.bincount(active.members, repeats * scale, len(patterns))


class _ActiveSet:
    """Tracks the active patterns and incrementally updates the inverse of their Gram matrix."""

    def __init__(self, patterns: np.ndarray, weights: np.ndarray):
        self._patterns, self._weights = patterns, weights
        self._inverse = np.zeros((0, 0))
        self.members = np.zeros(0, np.int64)

    def _products(self, vector: np.ndarray) -> np.ndarray:
        return (self._weights * vector)[self._patterns[self.members]].sum(axis=1)

    def usage(self, repeats: np.ndarray) -> np.ndarray:
        """Return the weighted usage of each size, given the active patterns' repeat counts."""
        sizes = self._patterns[self.members]
        size_counts = np.bincount(
            sizes.ravel(), np.repeat(repeats, sizes.shape[1]), len(self._weights)
        )
        return self._weights * size_counts

    def solve(self, target: np.ndarray) -> np.ndarray:
        """Return the least-squares repeat counts of the active patterns, which may be negative."""
        return self._inverse @ self._products(target)

    def add(self, pattern: int) -> bool:
        """Add a pattern, or return False if it is linearly dependent on the active patterns."""
        column = self._weights * np.bincount(
            self._patterns[pattern], minlength=len(self._weights)
        )
        products = self._products(column)
        projected = self._inverse @ products
        schur_complement = column @ column - products @ projected
        if schur_complement <= _TOLERANCE:
            return False
        direction = np.append(projected, -1.0)
        new_inverse = np.outer(direction, direction / schur_complement)
        new_inverse[:-1, :-1] += self._inverse
        self._inverse, self.members = new_inverse, np.append(self.members, pattern)
        return True

    def remove(self, index: int) -> None:
        """Remove the active pattern at `index`."""
        column = self._inverse[:, index]
        new_inverse = self._inverse - np.outer(column, column / column[index])
        self._inverse = np.delete(np.delete(new_inverse, index, axis=0), index, axis=1)
        self.members = np.delete(self.members, index)


def _apply_pattern(
    remaining: np.ndarray, sizes: np.ndarray, count: int, bin_width: int
) -> Iterator[SequenceLayout]:
    """Fill up to `count` sequences of a pattern, consuming `remaining` until a size runs out.

    The last chunk may exceed its size by the space that the other chunks leave unused.
    """
    capacity = len(remaining) - 1
    sizes = sizes[sizes > 0].tolist()
    while count:
        lengths: list[int] = []
        for position, size in enumerate(sizes, 1):
            max_length = (
                capacity - sum(lengths) if position == len(sizes) else size * bin_width
            )
            candidate_lengths = range(max_length, (size - 1) * bin_width, -1)
            length = next(
                (n for n in candidate_lengths if remaining[n] > lengths.count(n)), None
            )
            if length is None:
                return
            lengths.append(length)
        runs = tuple(
            (length, lengths.count(length)) for length in dict.fromkeys(lengths)
        )
        n_sequences = min(
            count, *(int(remaining[length]) // repeats for length, repeats in runs)
        )
        np.subtract.at(remaining, lengths, n_sequences)
        count -= n_sequences
        yield SequenceLayout(capacity - sum(lengths), runs, n_sequences)


def _best_fit_decreasing(
    layouts: list[SequenceLayout], remaining: np.ndarray
) -> list[SequenceLayout]:
    """Place each remaining chunk, longest first, in the fullest sequence that has room for it."""
    capacity = len(remaining) - 1
    layouts = sorted([*layouts, SequenceLayout(capacity, (), int(remaining.sum()))])
    for length in range(capacity, 0, -1):
        n_unassigned = int(remaining[length])
        while n_unassigned:
            free, runs, count = layouts.pop(bisect_left(layouts, (length,)))
            repeats = min(free // length, n_unassigned)
            n_sequences = min(count, n_unassigned // repeats)
            n_unassigned -= n_sequences * repeats
            insort(
                layouts,
                SequenceLayout(
                    free - repeats * length, (*runs, (length, repeats)), n_sequences
                ),
            )
            if n_sequences < count:
                insort(layouts, SequenceLayout(free, runs, count - n_sequences))
    return [layout for layout in layouts if layout.runs]
