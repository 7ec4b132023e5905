"""Plan sequence packing from a histogram of piece sizes (based on Krell et al., 2021).

All patterns of up to three sizes that fill a sequence exactly are enumerated. Non-negative least
squares finds the repeat count of each pattern that best fits the histogram. The counts are rounded,
and the remaining pieces are packed with best-fit decreasing. The cost depends only on the number
of sizes, not on the number of pieces.
"""

from bisect import bisect_left, insort
from collections import Counter
from operator import itemgetter

import numpy as np

# Each plan entry is (number of sequences, piece count by size in each of them).
Plan = list[tuple[int, Counter]]

_PRICING_STEPS = 12
_GRADIENT_STEPS = 100
# Thresholds for rounding repeat counts up; the one that gives the fewest sequences is used.
_ROUNDING_POINTS = (0.25, 0.5, 0.75, 0.999)


def plan_sequences(histogram: np.ndarray) -> Plan:
    """Pack ``histogram[s]`` pieces of each size ``s`` into sequences of ``len(histogram) - 1``."""
    patterns, repeats = fit_repeats(enumerate_patterns(histogram), histogram)
    plans = []
    for threshold in _ROUNDING_POINTS:
        plan, residual = round_repeats(patterns, repeats, histogram, threshold)
        plans.append(plan + best_fit_decreasing(residual))
    return min(plans, key=lambda plan: sum(count for count, _ in plan))


def enumerate_patterns(histogram: np.ndarray) -> np.ndarray:
    """Return all sorted triples of observed sizes that fill a sequence; size 0 means no piece."""
    capacity = len(histogram) - 1
    is_available = np.append(True, histogram[1:] > 0)
    small, middle = np.nonzero(
        np.outer(is_available[: capacity // 3 + 1], is_available[: capacity // 2 + 1])
    )
    large = capacity - small - middle
    is_valid = (small <= middle) & (middle <= large) & is_available[large]
    return np.stack([small, middle, large])[:, is_valid]


def fit_repeats(
    patterns: np.ndarray, histogram: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Fit the histogram by least squares; return the patterns used and their positive repeats.

    An active-set method keeps the solution sparse, which limits rounding loss. The active set
    starts with the pairs, and each step adds the pattern with the steepest gradient for every size.
    """
    active = np.flatnonzero(patterns[0] == 0)
    repeats = _solve_least_squares(
        patterns[:, active], histogram, np.zeros(len(active))
    )
    for _ in range(_PRICING_STEPS):
        active = active[repeats > 0]
        repeats = repeats[repeats > 0]
        neg_gradient = _compute_residual(patterns[:, active], repeats, histogram)[
            patterns
        ].sum(axis=0)
        neg_gradient[active] = 0
        candidates = np.argsort(-neg_gradient, kind="stable")[
            : np.count_nonzero(neg_gradient > 0)
        ]
        _, first_indices = np.unique(patterns[:, candidates].T, return_index=True)
        entering = np.unique(candidates[first_indices // 3])
        active = np.append(active, entering)
        repeats = np.append(repeats, np.zeros(len(entering)))
        repeats = _solve_least_squares(patterns[:, active], histogram, repeats)
    return patterns[:, active[repeats > 0]], repeats[repeats > 0]


def round_repeats(
    patterns: np.ndarray, repeats: np.ndarray, histogram: np.ndarray, threshold: float
) -> tuple[Plan, np.ndarray]:
    """Round the repeats, capped by the available pieces; return the plan and residual histogram."""
    plan, remaining = [], histogram.tolist()
    rounded = np.floor(repeats + 1 - threshold).astype(np.int64)
    for index in np.argsort(-repeats, kind="stable")[: np.count_nonzero(rounded)]:
        sizes = Counter(size for size in patterns[:, index].tolist() if size)
        if count := min(
            int(rounded[index]), *(remaining[size] // n for size, n in sizes.items())
        ):
            plan.append((count, sizes))
            for size, n in sizes.items():
                remaining[size] -= count * n
    return plan, np.array(remaining)


def best_fit_decreasing(histogram: np.ndarray) -> Plan:
    """Run best-fit decreasing bin packing, treating identically filled sequences as one group."""
    capacity = len(histogram) - 1
    by_free_space = itemgetter(0)
    groups: list[tuple[int, int, Counter]] = []
    for size in range(capacity, 0, -1):
        remaining = int(histogram[size])
        while remaining:
            best_index = bisect_left(groups, size, key=by_free_space)
            fits = best_index < len(groups)
            free_space, count, sizes = (
                groups.pop(best_index) if fits else (capacity, remaining, Counter())
            )
            per_sequence = min(free_space // size, remaining)
            n_filled = min(count, remaining // per_sequence)
            insort(
                groups,
                (
                    free_space - per_sequence * size,
                    n_filled,
                    sizes + Counter({size: per_sequence}),
                ),
                key=by_free_space,
            )
            if fits and n_filled < count:
                insort(groups, (free_space, count - n_filled, sizes), key=by_free_space)
            remaining -= n_filled * per_sequence
    return [(count, sizes) for _, count, sizes in groups]


def _compute_residual(
    patterns: np.ndarray, repeats: np.ndarray, histogram: np.ndarray
) -> np.ndarray:
    residual = histogram - np.bincount(
        patterns.ravel(), np.tile(repeats, 3), len(histogram)
    )
    residual[0] = 0
    return residual


def _solve_least_squares(
    patterns: np.ndarray, histogram: np.ndarray, repeats: np.ndarray
) -> np.ndarray:
    """Refine non-negative repeat counts using accelerated projected gradient descent."""
    size_counts = np.bincount(patterns.ravel(), minlength=len(histogram))
    size_counts[0] = 0
    step_size = 1 / size_counts[patterns].sum(axis=0)
    lookahead = repeats
    for iteration in range(_GRADIENT_STEPS):
        neg_gradient = _compute_residual(patterns, lookahead, histogram)[patterns].sum(
            axis=0
        )
        prev_repeats = repeats
        repeats = np.maximum(lookahead + step_size * neg_gradient, 0)
        lookahead = repeats + iteration / (iteration + 3) * (repeats - prev_repeats)
    return repeats
