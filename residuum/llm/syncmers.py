"""Document fingerprints from closed syncmers (Edgar, 2021), using only Spark SQL expressions.

A k-mer is a closed syncmer if its first or last s-mer has the smallest hash. Selection depends only
on the k-mer, so a passage has the same anchors regardless of its position. About two in
``k - s + 1`` k-mers are selected, and every window of ``2k - s - 1`` symbols contains at least one.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from residuum.llm.documents import sanitize_text


@dataclass(frozen=True)
class SyncmerScheme:
    """Syncmer parameters: the ``symbol`` regex, and the k-mer and s-mer lengths in symbols."""

    symbol: str
    k: int
    s: int

    def __post_init__(self) -> None:
        if not 0 < self.s < self.k - 1:
            raise ValueError("s must be positive and at least 2 less than k")


# Word-level anchors ignore whitespace. Long runs are split, and each character from U+2E80 onward
# is its own symbol, to handle scripts written without spaces.
WORD_SCHEME = SyncmerScheme(r"[\x{21}-\x{2E7F}]{1,32}|\S", k=8, s=2)
# Character-level anchors find shorter matches, at several times the cost.
CHARACTER_SCHEME = SyncmerScheme(r"(?s).", k=20, s=8)


def _evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once per row, even if ``func`` references it for every array element."""
    return F.transform(F.array(value), func)[0]


def _hash_at(symbols: Column, start: Column, count: int) -> Column:
    return F.xxhash64(
        symbols[start], *(symbols[start + offset] for offset in range(1, count))
    )


def anchors(text: Column, scheme: SyncmerScheme = WORD_SCHEME) -> Column:
    """Return a text's closed syncmers, each with its ``hash`` and zero-based symbol ``position``.

    A k-mer also qualifies if its first or last s-mer ties for the minimum. A text too short to
    contain a syncmer, including an empty one, yields a single anchor for the whole text.
    """
    last_offset = scheme.k - scheme.s

    def window_starts(items: Column, width: int) -> Column:
        count = F.size(items) - width + 1
        return F.when(count > 0, F.sequence(F.lit(0), count - 1)).otherwise(F.array())

    def find_syncmer_starts(smers: Column) -> Column:
        def is_closed_syncmer(start: Column) -> Column:
            inner = [smers[start + offset] for offset in range(1, last_offset)]
            return F.least(smers[start], smers[start + last_offset]) <= reduce(
                F.least, inner
            )

        return F.filter(window_starts(smers, last_offset + 1), is_closed_syncmer)

    def extract_anchors(symbols: Column) -> Column:
        def make_anchor(position: Column, hash_value: Column) -> Column:
            return F.struct(position.alias("position"), hash_value.alias("hash"))

        smers = F.transform(
            window_starts(symbols, scheme.s), lambda i: _hash_at(symbols, i, scheme.s)
        )
        syncmers = F.transform(
            _evaluate_once(smers, find_syncmer_starts),
            lambda i: make_anchor(i, _hash_at(symbols, i, scheme.k)),
        )
        fallback = F.array(make_anchor(F.lit(0), F.xxhash64(symbols)))
        return _evaluate_once(
            syncmers, lambda x: F.when(F.size(x) > 0, x).otherwise(fallback)
        )

    return _evaluate_once(
        F.regexp_extract_all(text, F.lit(scheme.symbol), 0), extract_anchors
    )


def add_anchors(
    docs: DataFrame,
    text: str = "text",
    name: str = "anchors",
    scheme: SyncmerScheme = WORD_SCHEME,
) -> DataFrame:
    """Add or replace column ``name`` with the :func:`anchors` of each full text.

    Null text is treated as empty. Rows are processed independently without a shuffle, so identical
    texts get identical anchors, duplicate rows are preserved, and empty input yields no rows.
    """
    return docs.withColumn(name, anchors(sanitize_text(text), scheme))


def fingerprint(anchor_array: Column) -> Column:
    """Encode anchors as a string in text order, with each hash's top 32 bits as 8 hex digits."""

    def to_hex(hash_value: Column) -> Column:
        return F.lpad(F.hex(F.shiftrightunsigned(hash_value, 32)), 8, "0")

    return F.array_join(F.transform(anchor_array["hash"], to_hex), "")


def likeness(first: Column, second: Column) -> Column:
    """Return the Jaccard similarity of two texts' anchor sets, from 0 to 1."""
    hashes_a, hashes_b = first["hash"], second["hash"]
    return F.size(F.array_intersect(hashes_a, hashes_b)) / F.size(
        F.array_union(hashes_a, hashes_b)
    )


def matching_positions(first: Column, second: Column) -> Column:
    """Return the ``first`` and ``second`` positions of each anchor shared by two texts.

    Matches from the same shared passage have the same difference between their positions. A
    repeated anchor yields one match, pairing its last occurrence in the first text with its first
    occurrence in the second.
    """

    def tag_with_side(anchor_array: Column, side: int) -> Column:
        return F.transform(
            anchor_array,
            lambda x: F.struct(
                x["hash"].alias("hash"),
                F.lit(side).alias("side"),
                x["position"].alias("at"),
            ),
        )

    def find_matches(merged: Column) -> Column:
        def match_next(entry: Column, index: Column) -> Column:
            next_entry = F.get(merged, index + 1)
            is_match = (entry["hash"] == next_entry["hash"]) & (
                entry["side"] < next_entry["side"]
            )
            return F.when(
                is_match,
                F.struct(entry["at"].alias("first"), next_entry["at"].alias("second")),
            )

        return F.sort_array(F.array_compact(F.transform(merged, match_next)))

    return _evaluate_once(
        F.sort_array(F.concat(tag_with_side(first, 0), tag_with_side(second, 1))),
        find_matches,
    )
