"""Bin packing on a length histogram, using the configuration linear program (LP).

A pattern is a multiset of lengths that fits in one bin. The LP chooses a bin count per pattern to
cover all items with as few bins as possible (Gilmore and Gomory, 1961). Its size depends only on
the capacity, not on the number of items.

Throughout, ``demand[n]`` counts the items of length ``n``, and the capacity is its last index.
"""

from __future__ import annotations

import math
from bisect import bisect_left, insort
from collections import Counter

import numpy as np

Pattern = tuple[int, ...]

# Maximum fraction of a length's demand covered in one step.
_STEP_SIZE = 0.25
# Covering a length's whole demand multiplies its price by exp(-_DISCOUNT).
_DISCOUNT = 0.008
# A pattern stays usable while its value is at least this fraction of the last knapsack bound.
_NEAR_OPTIMAL_RATIO = 0.997
# Re-solve the residual demand after rounding while it fills more than this many bins.
_FEW_BINS = 8


def solve_unbounded_knapsack(prices: np.ndarray) -> tuple[np.ndarray, list[Pattern]]:
    """Return the maximum total price and a pattern that achieves it for every capacity."""
    values, patterns = np.zeros(len(prices)), [()]
    for capacity in range(1, len(prices)):
        candidates = prices[capacity:0:-1] + values[:capacity]
        remainder = int(candidates.argmax())
        is_better = candidates[remainder] > values[capacity - 1]
        values[capacity] = candidates[remainder] if is_better else values[capacity - 1]
        patterns.append(
            (capacity - remainder, *patterns[remainder]) if is_better else patterns[-1]
        )
    return values, patterns


def _find_alternative_pattern(
    prices: np.ndarray, capacity: int, min_value: float
) -> Pattern | None:
    """Add items greedily by price density until a best pair reaches ``min_value``, else None."""
    selected: list[int] = []
    while prices[: capacity + 1].any():
        pair_values = prices[: capacity + 1] + prices[capacity::-1]
        split = int(pair_values.argmax())
        if pair_values[split] >= min_value:
            return (
                *selected,
                *(length for length in (split, capacity - split) if prices[length]),
            )
        selected.append(
            1 + int((prices[1 : capacity + 1] / np.arange(1, capacity + 1)).argmax())
        )
        capacity, min_value = capacity - selected[-1], min_value - prices[selected[-1]]
    return None


def solve_fractional(demand: np.ndarray) -> dict[Pattern, float]:
    """Cover the demand with fractional bin counts per pattern, using multiplicative weights.

    A length's price starts at its fraction of a bin, decays as its demand is covered, and ends at
    0, so the least-covered lengths get priority for scarce complementary items. Each phase solves
    one knapsack to price all patterns, then steps along the best pattern for each length. Prices
    never increase, so the knapsack values remain valid upper bounds throughout the phase.
    """
    capacity = len(demand) - 1
    # The exponent breaks ties in favour of long items, leaving short ones to fill gaps.
    prices = (np.arange(capacity + 1) / capacity) ** 1.002 * (demand > 0)
    required = demand.tolist()
    remaining = demand.astype(float).tolist()
    bin_counts: dict[Pattern, float] = Counter()
    while prices.any():
        values, best_patterns = solve_unbounded_knapsack(prices)
        active_lengths = np.flatnonzero(prices)[::-1].tolist()
        # Items over half the capacity each need their own bin anyway, so process them first.
        for length in [n for n in active_lengths if 2 * n > capacity] or active_lengths:
            slack = capacity - length
            target = remaining[length] - 0.99 * _STEP_SIZE * required[length]
            while prices[length] and remaining[length] > target:
                min_value = (
                    _NEAR_OPTIMAL_RATIO * (prices[length] + values[slack])
                    - prices[length]
                )
                subpattern = best_patterns[slack]
                item_prices = [prices[item_length] for item_length in subpattern]
                if sum(item_prices) < min_value or not all(item_prices):
                    subpattern = _find_alternative_pattern(prices, slack, min_value)
                if subpattern is None:
                    break
                pattern = tuple(sorted((length, *subpattern), reverse=True))
                item_counts = Counter(pattern).items()
                step = min(
                    min(remaining[n], _STEP_SIZE * required[n]) / count
                    for n, count in item_counts
                )
                bin_counts[pattern] += step
                for n, count in item_counts:
                    remaining[n] -= step * count
                    decay = math.exp(-_DISCOUNT * step * count / required[n])
                    prices[n] *= decay if remaining[n] > 1e-12 * required[n] else 0
    return bin_counts


def _round_fractional_solution(
    fractional: dict[Pattern, float], remaining: np.ndarray, plan: Counter
) -> None:
    """Add whole bins to ``plan`` and subtract their items from ``remaining``, longest first.

    Patterns with below-average fill are deferred, as their items may pack better with the rest.
    """
    mean_fill = sum(sum(p) * x for p, x in fractional.items()) / sum(
        fractional.values()
    )
    dense_patterns = [
        pattern for pattern in fractional if sum(pattern) >= math.floor(mean_fill)
    ]
    dense_patterns.sort(
        key=lambda pattern: (pattern[0], fractional[pattern] % 1), reverse=True
    )
    for round_fn in (math.floor, lambda _: 1):
        for pattern in dense_patterns:
            item_counts = Counter(pattern)
            num_bins = min(
                round_fn(fractional[pattern]),
                *(int(remaining[n]) // k for n, k in item_counts.items()),
            )
            if num_bins:
                plan[pattern] += num_bins
                for length, count in item_counts.items():
                    remaining[length] -= num_bins * count


def best_fit_decreasing(
    demand: np.ndarray, initial_plan: Counter | None = None
) -> Counter:
    """Pack items, longest first, into the fullest bin that fits, opening new bins as needed.

    Identical bins are processed together, so runtime does not depend on the number of items.
    """
    capacity = len(demand) - 1
    plan = Counter(initial_plan)
    bins_by_slack = sorted((capacity - sum(pattern), pattern) for pattern in plan)
    for length in np.flatnonzero(demand)[::-1].tolist():
        remaining = int(demand[length])
        while remaining:
            index = bisect_left(bins_by_slack, (length,))
            slack, pattern = (
                bins_by_slack[index] if index < len(bins_by_slack) else (capacity, ())
            )
            items_per_bin = min(slack // length, remaining)
            num_bins = (
                min(remaining // items_per_bin, plan[pattern])
                if pattern
                else remaining // items_per_bin
            )
            if pattern:
                plan[pattern] -= num_bins
                if not plan[pattern]:
                    del plan[pattern], bins_by_slack[index]
            new_pattern = tuple(
                sorted(pattern + (length,) * items_per_bin, reverse=True)
            )
            if new_pattern not in plan:
                insort(bins_by_slack, (slack - items_per_bin * length, new_pattern))
            plan[new_pattern] += num_bins
            remaining -= items_per_bin * num_bins
    return plan


def plan_bins(demand: np.ndarray) -> Counter:
    """Return integer bin counts per pattern that cover the demand exactly.

    Repeatedly round the fractional solution and re-solve the residual demand, then pack any
    remaining items with best-fit decreasing.
    """
    remaining, plan = demand.copy(), Counter()
    lengths = np.arange(len(demand))
    while (volume := remaining @ lengths) > 0:
        _round_fractional_solution(solve_fractional(remaining), remaining, plan)
        if not _FEW_BINS * lengths[-1] < remaining @ lengths < 0.9 * volume:
            break
    return best_fit_decreasing(remaining, plan)
