"""Tests for patience diff and removal of duplicate blocks from later documents."""

from __future__ import annotations

import random
from collections import Counter
from itertools import combinations, pairwise

from hypothesis import example, given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from residuum.llm.jobs import deduplicated_lines
from residuum.llm.line_dedup import (
    BOILERPLATE_MIN_DOCS,
    MIN_BLOCK_CHARS,
    find_common_lines,
    remove_repeated_lines,
)
from residuum.llm.patience import align, longest_increasing_subsequence
from residuum.llm.tables import read_table
from tests.llm.corpus import EDGE_CASE_ROWS, documents, generate_text

LINES_STRATEGY = st.lists(st.integers(0, 6), max_size=12)


def _brute_force(rows):
    """Remove sufficiently long blocks and boilerplate lines seen in any earlier document."""
    doc_freq = Counter(
        line for _, text in rows for line in set(map(str.strip, text.split("\n")))
    )
    seen, boilerplate = set(), set()
    for doc_id, text in sorted(rows):
        lines = [line.strip() for line in text.split("\n") if line.strip()]
        spans = combinations(range(len(lines) + 1), 2)
        blocks = [
            (a, b)
            for a, b in spans
            if b - a <= MIN_BLOCK_CHARS <= sum(map(len, lines[a:b]))
        ]
        drop_indices = {
            i for a, b in blocks if tuple(lines[a:b]) in seen for i in range(a, b)
        }
        drop_indices.update(i for i, line in enumerate(lines) if line in boilerplate)
        seen.update(tuple(lines[a:b]) for a, b in blocks)
        boilerplate.update(
            line for line in lines if doc_freq[line] >= BOILERPLATE_MIN_DOCS
        )
        yield doc_id, [line for i, line in enumerate(lines) if i not in drop_indices]


def _kept_lines(result):
    return [
        (row.doc_id, [line.strip() for line in row.text.split("\n") if line.strip()])
        for row in sorted(result.collect())
    ]


@given(st.permutations(range(7)))
def test_patience_sorting_finds_longest_increasing_subsequence(values):
    subsequences = (seq for size in range(8) for seq in combinations(values, size))
    max_length = max(len(seq) for seq in subsequences if list(seq) == sorted(seq))
    assert len(longest_increasing_subsequence(list(enumerate(values)))) == max_length


@given(LINES_STRATEGY, LINES_STRATEGY)
def test_alignment_matches_equal_lines_in_order(left, right):
    matches = align(left, right)
    assert all(left[a] == right[b] for a, b in matches)
    assert all(a < c and b < d for (a, b), (c, d) in pairwise(matches))
    assert bool(matches) == bool(set(left) & set(right))


def test_alignment_anchors_on_unique_lines_first():
    assert align("x}}}U", "yU}}}") == [(4, 1)]


@given(LINES_STRATEGY, LINES_STRATEGY)
@example([0, 0, 0], [0, 0])
def test_finds_all_moved_and_repeated_long_lines(later, earlier):
    expected = [i for i, line in enumerate(later) if line in earlier]
    assert find_common_lines(later, [30] * len(later), earlier, 20) == expected


def test_fully_aligns_long_repetitive_texts():
    size = 20_000
    indices, repeated = list(range(size)), [1] * size
    for later, earlier in [
        (repeated, [1]),
        (repeated, repeated),
        (indices, indices[::-1]),
    ]:
        assert find_common_lines(later, [30] * size, earlier, 20) == indices


def test_deduplication_of_injected_passages_matches_brute_force(spark, as_if_large):
    rng = random.Random(0)
    passages = [
        generate_text(1, 60),
        "\n".join(generate_text(2, 60).split()),
        f"{generate_text(3, 30)}\n\n{generate_text(4, 30)}",
    ]

    def make_text(doc_id):
        parts = [generate_text(100 + 3 * doc_id + n, 12) for n in range(3)]
        parts += rng.sample(passages, doc_id % 3)
        return "\n".join(
            [*rng.sample(parts, len(parts)), generate_text(doc_id + 5000, 8), "Yes."]
        )

    rows = [(doc_id, make_text(doc_id)) for doc_id in range(90)]
    rows += [(100 + i, rows[7][1]) for i in range(45)]
    assert _kept_lines(remove_repeated_lines(documents(spark, rows))) == list(
        _brute_force(rows)
    )


def test_removes_isolated_short_line_at_boilerplate_threshold(spark):
    frequent = [
        (n, f"{generate_text(n, 12)}\n Share this\n{generate_text(50 + n, 12)}")
        for n in range(10)
    ]
    infrequent = [(n, f"The.\n{generate_text(n, 12)}\nThe.") for n in range(10, 19)] * 2
    expected = [(*row, 0) for row in frequent[:1] + infrequent]
    expected += [(n, text.replace(" Share this\n", ""), 1) for n, text in frequent[1:]]
    result = remove_repeated_lines(documents(spark, frequent + infrequent))
    assert Counter(result.collect()) == Counter(expected)


def test_corpus_deduplication_matches_brute_force(spark, data_dir):
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text").collect()
    assert _kept_lines(deduplicated_lines(spark, data_dir)) == list(_brute_force(docs))


def test_handles_edge_case_rows_and_conflicting_columns(spark, odd_docs):
    first = generate_text(1, 10)
    second = generate_text(2, 10)
    overlapping_text = f"own\n\n  {first}\r\n\n{second}\n\nend\n"
    rows = [(20, f"{first}\n{second}")] * 2 + [(21, overlapping_text)] * 2
    rows += [(None, first), (22, EDGE_CASE_ROWS[8][1])]
    conflicting_cols = dict.fromkeys(["lines_removed", "document"], F.lit("old"))
    result = remove_repeated_lines(
        odd_docs.union(documents(spark, rows)).withColumns(conflicting_cols)
    )
    changed_rows = [(21, "own\n\n\nend\n", 3)] * 2 + [(None, "", 1), (22, "", 1)]
    expected = [(*row, 0) for row in EDGE_CASE_ROWS + rows[:2]] + changed_rows
    assert Counter(result.collect()) == Counter((*row, "old") for row in expected)


def test_empty_input_returns_no_rows(no_docs):
    assert remove_repeated_lines(no_docs).collect() == []
