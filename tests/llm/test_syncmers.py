"""Tests for closed syncmers against a pure-Python reference implementation."""

from __future__ import annotations

import re
from itertools import pairwise

import pytest
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from residuum.llm import syncmers
from residuum.llm.syncmers import (
    CHARACTER_SCHEME,
    WORD_SCHEME,
    SyncmerScheme,
    add_anchors,
    anchors,
)
from residuum.sources.scratch import literal_table
from tests.llm.corpus import EDGE_CASE_ROWS, executed_plan, generate_text


def _hash(symbols):
    value = 42
    for symbol in symbols:
        value = xxh64_intdigest(symbol.encode(), value)
    return value - (value >> 63 << 64)


def _reference_syncmers(symbols, k, s):
    smers = [_hash(symbols[pos : pos + s]) for pos in range(len(symbols) - s + 1)]
    windows = (
        (pos, smers[pos : pos + k - s + 1]) for pos in range(len(symbols) - k + 1)
    )
    positions = [
        pos for pos, window in windows if min(window) in (window[0], window[-1])
    ]
    return [(pos, _hash(symbols[pos : pos + k])) for pos in positions] or [
        (0, _hash(symbols))
    ]


@pytest.mark.parametrize(
    ("scheme", "symbol"),
    [(WORD_SCHEME, r"(?a)[!-\u2e7f]{1,32}|\S"), (CHARACTER_SCHEME, r"(?s).")],
)
def test_anchors_match_reference_on_edge_cases(odd_docs, scheme, symbol):
    rows = add_anchors(
        odd_docs.withColumn("anchors", F.lit("old")), scheme=scheme
    ).collect()
    assert [row[:2] for row in rows] == EDGE_CASE_ROWS
    for row in rows:
        assert row.anchors == _reference_syncmers(
            re.findall(symbol, row.text or ""), scheme.k, scheme.s
        )
        assert all(
            b.position - a.position <= scheme.k - scheme.s
            for a, b in pairwise(row.anchors)
        )


def test_passage_anchors_are_context_independent(spark):
    passage = generate_text(1, 200)
    first = f"{generate_text(2, 30)} {passage}"
    second = f"{generate_text(3, 100)}\n{passage} {generate_text(4, 70)}"
    pairs = literal_table(
        spark, [(first, b) for b in (second, first, "")], "a string, b string"
    )
    a, b = F.col("a"), F.col("b")
    overlapping, identical, unrelated = (
        pairs.withColumns({"a": anchors(a), "b": anchors(b)})
        .select(
            syncmers.matching_positions(a, b).alias("matches"),
            syncmers.likeness(a, b).alias("likeness"),
            (syncmers.fingerprint(a) == syncmers.fingerprint(b)).alias("equal"),
        )
        .collect()
    )
    passage_positions = [
        pos
        for pos, _ in _reference_syncmers(passage.split(), WORD_SCHEME.k, WORD_SCHEME.s)
    ]
    assert overlapping.matches == [(30 + pos, 100 + pos) for pos in passage_positions]
    assert overlapping.likeness == pytest.approx(0.5, abs=0.1) and not overlapping.equal
    assert identical[1:] == (1.0, True)
    assert unrelated == ([], 0.0, False)


def test_add_anchors_avoids_python_udfs_and_shuffles(odd_docs, no_docs):
    assert not re.search("Python|Arrow|Exchange", executed_plan(add_anchors(odd_docs)))
    assert add_anchors(no_docs).collect() == []


def test_scheme_rejects_kmer_without_interior_smer():
    with pytest.raises(ValueError, match="less than k"):
        SyncmerScheme(".", k=4, s=3)
