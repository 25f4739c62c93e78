"""Patience diff: align two sequences using the items that occur exactly once in each."""

from __future__ import annotations

from bisect import bisect_left
from collections import Counter
from collections.abc import Hashable, Sequence

Match = tuple[int, int]


def longest_increasing_subsequence(matches: Sequence[Match]) -> list[Match]:
    """Return the longest subsequence with increasing second indices, using patience sorting."""
    pile_tops: list[int] = []
    piles: list[tuple] = []
    for match in matches:
        pile = bisect_left(pile_tops, match[1])
        pile_tops[pile : pile + 1] = [match[1]]
        piles[pile : pile + 1] = [(match, piles[pile - 1] if pile else None)]
    subsequence = []
    node = piles[-1] if piles else None
    while node:
        match, node = node
        subsequence.append(match)
    return subsequence[::-1]


def _find_rarest_matches(
    left: Sequence[Hashable], right: Sequence[Hashable]
) -> list[Match]:
    """Match the items that are unique on both sides, falling back to the rarest shared items."""
    left_counts = Counter(left)
    right_counts = Counter(right)
    totals = {
        item: n + right_counts[item]
        for item, n in left_counts.items()
        if item in right_counts
    }
    min_count = min(totals.values(), default=0)
    positions: dict[Hashable, list[int]] = {
        item: [] for item, n in totals.items() if n == min_count
    }
    for i in range(len(right) - 1, -1, -1):
        if right[i] in positions:
            positions[right[i]].append(i)
    return [
        (i, positions[item].pop()) for i, item in enumerate(left) if positions.get(item)
    ]


def align(left: Sequence[Hashable], right: Sequence[Hashable]) -> list[Match]:
    """Return index pairs of matching items, increasing in both sequences."""
    matches: list[Match] = []
    gaps = [(0, len(left), 0, len(right))]
    while gaps:
        left_lo, left_hi, right_lo, right_hi = gaps.pop()
        while (
            left_lo < left_hi
            and right_lo < right_hi
            and left[left_lo] == right[right_lo]
        ):
            matches.append((left_lo, right_lo))
            left_lo, right_lo = left_lo + 1, right_lo + 1
        while (
            left_lo < left_hi
            and right_lo < right_hi
            and left[left_hi - 1] == right[right_hi - 1]
        ):
            left_hi, right_hi = left_hi - 1, right_hi - 1
            matches.append((left_hi, right_hi))
        if left_lo == left_hi or right_lo == right_hi:
            continue
        candidates = _find_rarest_matches(
            left[left_lo:left_hi], right[right_lo:right_hi]
        )
        anchors = [
            (left_lo + a, right_lo + b)
            for a, b in longest_increasing_subsequence(candidates)
        ]
        for left_pos, right_pos in anchors:
            gaps.append((left_lo, left_pos, right_lo, right_pos))
            left_lo, right_lo = left_pos + 1, right_pos + 1
        if anchors:
            matches += anchors
            gaps.append((left_lo, left_hi, right_lo, right_hi))
    return sorted(matches)
