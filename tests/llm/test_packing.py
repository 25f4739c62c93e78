"""Tests for the cutting-stock linear program (LP) and the sequence packing built on it."""

from __future__ import annotations

import math
import zlib
from collections import Counter
from itertools import accumulate, combinations_with_replacement, groupby

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from residuum.llm.cutting_stock import (
    solve_unbounded_knapsack,
    best_fit_decreasing,
    plan_bins,
    solve_fractional,
)
from residuum.llm.jobs import PACKING_TOKENIZER, packed_documents
from residuum.llm.packing import assemble_sequences, tokenize_and_split, pack
from residuum.llm.subwords import vocabulary_path
from residuum.llm.tables import read_table
from residuum.sources.scratch import literal_table
from tests.llm.corpus import EDGE_CASE_ROWS

DEMANDS_STRATEGY = st.lists(
    st.sampled_from([0, 0, 1, 2, 7, 1000, 10**10]), min_size=1, max_size=40
)


def _count_covered_demand(plan, size):
    return sum(
        (n * np.bincount(p, minlength=size) for p, n in plan.items()), np.zeros(size)
    )


def _expected_pieces(rows, capacity):
    tokenizer = Tokenizer.from_file(vocabulary_path(PACKING_TOKENIZER))
    for doc_id, text in rows:
        ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4"
        )
        for piece_idx, start in enumerate(range(0, len(ids), capacity)):
            piece = ids[start : start + capacity]
            yield doc_id, piece_idx, start, len(piece), piece.tobytes()


def _count_gapless_sequences(rows, capacity):
    placements = sorted((row.sequence_id, row.offset, row.length) for row in rows)
    for expected_id, (sequence_id, pieces) in enumerate(
        groupby(placements, lambda piece: piece[0])
    ):
        _, offsets, lengths = zip(*pieces)
        assert sequence_id == expected_id and sum(lengths) <= capacity
        assert offsets == (0, *accumulate(lengths[:-1]))
    return placements[-1][0] + 1


@given(st.lists(st.floats(0, 1), min_size=1, max_size=6))
def test_knapsack_matches_brute_force(values):
    prices = np.array([0.0, *values])
    best_values, patterns = solve_unbounded_knapsack(prices)
    candidates = list(combinations_with_replacement(range(len(prices)), len(values)))
    for capacity, pattern in enumerate(patterns):
        best = max(
            prices[list(items)].sum() for items in candidates if sum(items) <= capacity
        )
        assert sum(pattern) <= capacity
        assert [best_values[capacity], prices[list(pattern)].sum()] == pytest.approx(
            [best, best]
        )


@settings(deadline=None)
@given(DEMANDS_STRATEGY)
def test_plans_cover_demand_exactly(counts):
    demand = np.array([0, *counts])
    plan = plan_bins(demand)
    assert _count_covered_demand(
        solve_fractional(demand), len(demand)
    ) == pytest.approx(demand)
    assert (_count_covered_demand(plan, len(demand)) == demand).all()
    assert all(
        count > 0 and 0 < sum(pattern) < len(demand) for pattern, count in plan.items()
    )


def test_lp_uses_fewer_bins_than_best_fit_on_adversarial_input():
    demand = (
        np.bincount([51] * 6 + [27] * 6 + [26] * 6 + [23] * 12, minlength=101) * 100
    )
    assert (best_fit_decreasing(demand).total(), plan_bins(demand).total()) == (
        1100,
        900,
    )


def test_splits_packs_and_assembles_edge_case_rows(odd_docs):
    col_names = ["length", "offset", "rank", "row"]
    conflicting_df = odd_docs.withColumns(dict.fromkeys(col_names, F.lit("old")))
    packed_df = pack(
        tokenize_and_split(conflicting_df, vocabulary_path(PACKING_TOKENIZER), 64), 64
    )
    rows = packed_df.collect()
    actual = [(row.doc_id, row.piece, row.start, row.length, row.ids) for row in rows]
    assert Counter(actual) == Counter(_expected_pieces(EDGE_CASE_ROWS, 64))
    assert {(row.rank, row.row) for row in rows} == {("old", "old")}

    sequences = {
        row.sequence_id: row.ids for row in assemble_sequences(packed_df).collect()
    }
    assert len(sequences) == _count_gapless_sequences(rows, 64)
    assert all(
        sequences[row.sequence_id][4 * row.offset :].startswith(row.ids) for row in rows
    )


def test_corpus_packing_is_near_optimal(spark, data_dir):
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text").collect()
    rows = packed_documents(spark, data_dir).collect()
    expected = [
        (*piece[:4], zlib.crc32(piece[4])) for piece in _expected_pieces(docs, 2048)
    ]
    assert sorted(row[:5] for row in rows) == sorted(expected)
    lower_bound = math.ceil(sum(row.length for row in rows) / 2048)
    assert _count_gapless_sequences(rows, 2048) <= lower_bound + 1


def test_empty_input_returns_no_rows(no_docs):
    assert (
        pack(tokenize_and_split(no_docs, vocabulary_path(PACKING_TOKENIZER))).collect()
        == []
    )


def test_rejects_invalid_lengths(spark):
    with pytest.raises(ValueError, match="3 pieces"):
        pack(literal_table(spark, [(None,), (0,), (9,), (8,)], "length int"), 8)
