"""Build a sequence packing plan from a length histogram using non-negative least squares.

See Krell, Kosec, Perez and Fitzgibbon, "Efficient sequence packing without cross-contamination",
2021. Planning cost and plan size depend only on the capacity, not on the corpus size.
"""

from bisect import bisect_left, insort
from collections import Counter
from typing import NamedTuple

import numpy as np

# There are about capacity**2 / 12 patterns, so fitting needs roughly 300 MB at this capacity.
MAX_CAPACITY = 8192

_WORKING_SET_PASSES = 12
_GRADIENT_STEPS = 100


class PackingPattern(NamedTuple):
    """A sequence layout used ``repeats`` times; ``runs`` holds (piece length, count) pairs."""

    runs: tuple[tuple[int, int], ...]
    repeats: int


def plan_sequences(histogram: np.ndarray) -> list[PackingPattern]:
    """Return patterns that pack exactly ``histogram[n]`` pieces of each length n, 1 to capacity.

    The number of patterns is at most a small multiple of the capacity.
    """
    patterns, repeats = fit_repeats(enumerate_patterns(histogram), histogram)
    plan, residual = _round_repeats(patterns, repeats, histogram)
    return plan + pack_best_fit_decreasing(residual)


def enumerate_patterns(histogram: np.ndarray) -> np.ndarray:
    """Return every combination of up to three observed lengths that exactly fills a sequence.

    Each column is one pattern, with lengths in descending order and 0 for an unused slot.
    """
    capacity = len(histogram) - 1
    is_present = np.append(True, histogram[1:] > 0)
    patterns = [np.zeros((3, 0), np.int16)]
    for longest in np.flatnonzero(is_present)[1:]:
        remaining = capacity - longest
        middle = np.arange((remaining + 1) // 2, min(longest, remaining) + 1)
        middle = middle[is_present[middle] & is_present[remaining - middle]]
        patterns.append(
            np.array(
                [np.full_like(middle, longest), middle, remaining - middle], np.int16
            )
        )
    return np.concatenate(patterns, axis=1)


def fit_repeats(
    patterns: np.ndarray, histogram: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the active patterns and their repeat counts, fitted by non-negative least squares.

    Residuals are weighted by length, so the leftover pieces are short and easy to pack. Solving
    for one working set of patterns at a time keeps the solution sparse: each pass adds patterns
    whose gradient indicates an improvement, and drops those whose count fell to zero.
    """
    weights = np.linspace(0, 1, len(histogram)) ** 2
    rng = np.random.default_rng(0)
    active = np.zeros(0, np.intp)
    repeats = np.zeros(0)
    for _ in range(_WORKING_SET_PASSES):
        residual = histogram - _count_packed_pieces(
            patterns[:, active], repeats, len(histogram)
        )
        gains = _score_patterns(patterns, weights * residual)
        gains[active] = 0
        candidates = np.flatnonzero(gains > 1e-9)
        # Use weighted sampling, since the top-scoring patterns all share the same few lengths.
        priority = rng.exponential(size=len(candidates)) / gains[candidates]
        sampled = candidates[np.argsort(priority)[: 2 * len(histogram)]]
        active = np.append(active, sampled)
        repeats = np.append(repeats, np.zeros(len(sampled)))
        repeats = _run_projected_gradient_descent(
            patterns[:, active].astype(np.intp), repeats, histogram, weights
        )
        active = active[repeats > 0]
        repeats = repeats[repeats > 0]
    return patterns[:, active], repeats


def pack_best_fit_decreasing(histogram: np.ndarray) -> list[PackingPattern]:
    """Run best-fit decreasing bin packing, batching all pieces of the same length."""
    capacity = len(histogram) - 1
    groups: list[tuple[int, tuple, int]] = []
    for length in np.flatnonzero(histogram)[::-1].tolist():
        remaining = int(histogram[length])
        while remaining:
            best_idx = bisect_left(groups, (length,))
            new_group = capacity, (), remaining
            free_space, runs, count = (
                groups.pop(best_idx) if best_idx < len(groups) else new_group
            )
            pieces_per_bin = min(free_space // length, remaining)
            num_bins = min(count, remaining // pieces_per_bin)
            insort(
                groups,
                (
                    free_space - pieces_per_bin * length,
                    (*runs, (length, pieces_per_bin)),
                    num_bins,
                ),
            )
            if runs and count > num_bins:
                insort(groups, (free_space, runs, count - num_bins))
            remaining -= pieces_per_bin * num_bins
    return [PackingPattern(runs, count) for _, runs, count in groups]


def _count_packed_pieces(
    patterns: np.ndarray, repeats: np.ndarray, size: int
) -> np.ndarray:
    """Count the pieces of each length that the patterns consume at the given repeat counts."""
    return sum(np.bincount(lengths, repeats, size) for lengths in patterns)


def _score_patterns(patterns: np.ndarray, score_by_length: np.ndarray) -> np.ndarray:
    return sum(score_by_length[lengths] for lengths in patterns)


def _run_projected_gradient_descent(
    patterns: np.ndarray,
    repeats: np.ndarray,
    histogram: np.ndarray,
    weights: np.ndarray,
) -> np.ndarray:
    """Run accelerated projected gradient descent, with safe step sizes from Hessian row sums."""
    size = len(histogram)
    step_sizes = 1 / _score_patterns(
        patterns, weights * _count_packed_pieces(patterns, np.ones(len(repeats)), size)
    )
    lookahead = repeats
    for step in range(_GRADIENT_STEPS):
        gains = _score_patterns(
            patterns,
            weights * (histogram - _count_packed_pieces(patterns, lookahead, size)),
        )
        previous = repeats
        repeats = np.maximum(lookahead + step_sizes * gains, 0)
        lookahead = repeats + step / (step + 3) * (repeats - previous)
    return repeats


def _round_repeats(
    patterns: np.ndarray, repeats: np.ndarray, histogram: np.ndarray
) -> tuple[list[PackingPattern], np.ndarray]:
    """Round repeats to feasible integers, largest first; return the plan and residual histogram."""
    plan, residual = [], histogram.copy()
    for i in np.argsort(-repeats, kind="stable"):
        runs = tuple(Counter(filter(None, patterns[:, i].tolist())).items())
        if count := min(
            round(repeats[i]), *(int(residual[length]) // n for length, n in runs)
        ):
            plan.append(PackingPattern(runs, count))
            for length, n in runs:
                residual[length] -= n * count
    return plan, residual
