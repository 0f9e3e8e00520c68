"""Plan sequence packing patterns from a histogram of chunk lengths (Krell et al. 2021).

The histogram has one count per length up to the capacity, so planning cost does not grow with corpus size.
"""

from collections import Counter

import numpy as np

# The chunk lengths packed into one sequence.
Pattern = tuple[int, ...]

_TOLERANCE = 1e-9


def plan_patterns(histogram: np.ndarray) -> Counter[Pattern]:
    """Return pattern repeat counts that provide exactly ``histogram[n]`` slots for each length ``n``.

    The capacity is the last index of the histogram. Patterns of up to three lengths that exactly fill
    a sequence are fitted to the histogram, and their rounded counts are capped by the available chunks.
    The remainder is packed with best-fit decreasing, with no limit on chunks per sequence.
    """
    capacity = len(histogram) - 1
    remaining = histogram.astype(np.int64)
    plan = Counter({(capacity,): int(remaining[capacity])})
    remaining[capacity] = 0
    candidates = exact_patterns(capacity, remaining > 0)
    repeats = np.rint(fit_repeats(candidates, remaining)).astype(np.int64)
    for index in sorted(np.flatnonzero(repeats), key=lambda index: -repeats[index]):
        pattern = tuple(length for length in candidates[:, index].tolist() if length)
        plan[pattern] = int(
            min(
                repeats[index],
                *(remaining[length] // pattern.count(length) for length in pattern)
            )
        )
        np.subtract.at(remaining, list(pattern), plan[pattern])
    return plan + best_fit_decreasing(remaining)


def exact_patterns(capacity: int, is_present: np.ndarray) -> np.ndarray:
    """Return all descending triples of present lengths that sum to ``capacity``, one per column.

    A length of 0 marks an unused slot.
    """
    is_usable = np.concatenate([[True], is_present[1:]])
    middle, small = np.meshgrid(
        *(np.flatnonzero(is_usable[: capacity // divisor + 1]) for divisor in (2, 3))
    )
    large = capacity - middle - small
    return np.stack([large, middle, small])[
        :, (large >= middle) & (middle >= small) & is_usable[large]
    ]


def fit_repeats(patterns: np.ndarray, histogram: np.ndarray) -> np.ndarray:
    """Fit the repeat counts of ``patterns`` to ``histogram`` by non-negative least squares (NNLS).

    Uses the active-set method of Lawson and Hanson (1974). The solution has no more patterns than
    there are lengths, so rounding it introduces little error.
    """
    active_set = _ActiveSet(patterns, histogram)
    repeats = np.zeros(patterns.shape[1])
    is_candidate = np.ones(patterns.shape[1], bool)
    while is_candidate.any():
        gains = active_set.residual()[patterns].sum(axis=0) * is_candidate
        best_index = int(gains.argmax())
        if gains[best_index] <= 0.05 + _TOLERANCE * histogram.max():
            break
        is_candidate[best_index] = active_set.enter(best_index)
    repeats[active_set.members] = active_set.repeats
    return repeats


def best_fit_decreasing(histogram: np.ndarray) -> Counter[Pattern]:
    """Pack chunks, longest first, into the fullest sequence they fit. Identical sequences are processed in bulk."""
    capacity = len(histogram) - 1
    by_free_space: list[list[tuple[Pattern, int]]] = [[] for _ in range(capacity)] + [
        [((), int(histogram.sum()))]
    ]
    for length in range(capacity, 0, -1):
        remaining, free_space = int(histogram[length]), length
        while remaining:
            free_space = next(
                space
                for space in range(free_space, capacity + 1)
                if by_free_space[space]
            )
            pattern, count = by_free_space[free_space].pop()
            per_sequence = min(free_space // length, remaining)
            n_used = min(count, remaining // per_sequence)
            by_free_space[free_space - per_sequence * length].append(
                (pattern + (length,) * per_sequence, n_used)
            )
            if n_used < count:
                by_free_space[free_space].append((pattern, count - n_used))
            remaining -= n_used * per_sequence
    plan: Counter[Pattern] = Counter()
    for pattern, count in (
        entry for entries in by_free_space[:capacity] for entry in entries
    ):
        plan[pattern] += count
    return plan


class _ActiveSet:
    """Patterns with positive repeat counts and their inverse Gram matrix, maintained by rank-one updates."""

    def __init__(self, patterns: np.ndarray, histogram: np.ndarray) -> None:
        self.patterns = patterns
        self.histogram = histogram
        self.members = np.zeros(0, np.intp)
        self.repeats = np.zeros(0)
        self._room = np.zeros((len(histogram), len(histogram)))

    @property
    def inverse(self) -> np.ndarray:
        return self._room[: len(self.members), : len(self.members)]

    def residual(self) -> np.ndarray:
        """Return the chunk count minus the allocated slot count for each length."""
        return self.histogram - self._places(self.members, self.repeats)

    def enter(self, pattern_index: int) -> bool:
        """Add a pattern and refit, dropping any whose count reaches zero. Return whether the new one was retained."""
        slot_counts = self._places(np.array([pattern_index]), np.ones(1))
        dot_products = self._overlap(slot_counts)
        projection_coefs = self.inverse @ dot_products
        schur_complement = slot_counts @ slot_counts - dot_products @ projection_coefs
        if schur_complement <= _TOLERANCE or len(self.members) + 1 == len(self._room):
            return False
        self.members, self.repeats = np.append(self.members, pattern_index), np.append(
            self.repeats, 0
        )
        self.inverse[-1] = self.inverse[:, -1] = 0
        self._update(np.append(projection_coefs, -1), 1 / schur_complement)
        while True:
            delta = self.inverse @ self._overlap(self.residual())
            step_limits = np.divide(
                self.repeats, -delta, out=np.full(len(delta), np.inf), where=delta < 0
            )
            self.repeats = np.maximum(
                self.repeats + step_limits.min(initial=1) * delta, 0
            )
            if step_limits.min(initial=1) == 1:
                return pattern_index in self.members
            self._drop(int(step_limits.argmin()))

    def _drop(self, index: int) -> None:
        self._update(self.inverse[index].copy(), -1 / self.inverse[index, index])
        for values in (self.inverse, self.inverse.T, self.members, self.repeats):
            values[index] = values[-1]
        self.members, self.repeats = self.members[:-1], self.repeats[:-1]

    def _update(self, vector: np.ndarray, factor: float) -> None:
        self.inverse[:] += np.outer(vector, factor * vector)

    def _places(self, members: np.ndarray, repeats: np.ndarray) -> np.ndarray:
        slot_counts = np.bincount(
            self.patterns[:, members].ravel(), np.tile(repeats, 3), len(self.histogram)
        )
        slot_counts[0] = 0
        return slot_counts

    def _overlap(self, counts_by_length: np.ndarray) -> np.ndarray:
        return counts_by_length[self.patterns[:, self.members]].sum(axis=0)
