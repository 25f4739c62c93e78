"""Tests for fuzzy lexicon matching and toxicity scoring. Toxic examples are synthetic."""

from __future__ import annotations

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from residuum.llm import fuzzy_lexicon
from residuum.llm.fuzzy_lexicon import CHARACTERS_PER_EDIT, FuzzyLexicon
from residuum.llm.jobs import toxicity_scores
from residuum.llm.toxicity import (
    THRESHOLD,
    Term,
    ToxicityModel,
    remove_toxic,
    score_toxicity,
)
from residuum.llm.toxicity_training import fit_toxicity
from residuum.sources.scratch import literal_table
from tests.llm.corpus import EDGE_CASE_ROWS, documents, generate_text

INSULTS = ("numbskull", "dimwit", "blockhead", "oaf")
MODEL = ToxicityModel(tuple(map(Term, INSULTS)))
LABEL_SCHEMA = "doc_id long, toxic int"


def _edit_distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, start=1):
        prev_row, row = row, [i]
        for j, y in enumerate(b):
            row.append(min(prev_row[j] + (x != y), prev_row[j + 1] + 1, row[j] + 1))
    return row[-1]


def _scores(*texts):
    return MODEL.score(pa.array(texts)).to_pylist()


@settings(deadline=None, max_examples=200)
@given(
    terms=st.lists(st.text("aé", min_size=1, max_size=11), max_size=8),
    words=st.lists(st.text("aéx", max_size=12), max_size=20),
    max_edits=st.integers(0, 2),
)
def test_automaton_matches_brute_force(terms, words, max_edits):
    def find_closest_term(word):
        candidates = [
            (_edit_distance(word, term), term_id) for term_id, term in enumerate(terms)
        ]
        limits = [
            min(max_edits, (len(term) - 1) // CHARACTERS_PER_EDIT) for term in terms
        ]
        return min(
            (pair for pair, limit in zip(candidates, limits) if pair[0] <= limit),
            default=(-1, -1),
        )

    words = [
        *words,
        *(f"x{term[:3]}{term[4:]}" for term in terms),
        *(term[1:] for term in terms),
    ]
    term_ids, distances = FuzzyLexicon(terms, max_edits).match(
        pa.array(words, pa.string())
    )
    assert list(zip(distances, term_ids)) == list(map(find_closest_term, words))


def test_automaton_cache_eviction_preserves_matches(monkeypatch):
    monkeypatch.setattr(fuzzy_lexicon, "_MAX_TRANSITIONS", 0)
    lexicon = FuzzyLexicon(INSULTS)
    words = pa.array(["dimwitt", "oaf", "oak"])
    assert [lexicon.match(words)[0].tolist() for _ in range(2)] == [[1, 3, -1]] * 2


def test_detects_misspellings_without_fuzzy_matching_short_terms():
    obfuscated = [
        "what a NUMSKULL!",
        "what a d1mw1t",
        "what a bl*ckhead",
        "stop,dimwit/oaf",
    ]
    assert min(_scores(*obfuscated)) >= THRESHOLD
    assert _scores("an oak and a loaf", "a numb skull") == [0, 0]


def test_quoted_insults_score_lower_than_direct_abuse():
    targeted, plain, between_quotes, quoted, reported = _scores(
        "you are a dimwit",
        "what a dimwit",
        '"yes" what a dimwit "no"',
        "the sign read “such a dimwit here”.",
        'they said "you dimwit"',
    )
    assert targeted > plain >= between_quotes >= THRESHOLD > quoted > reported


def test_long_text_does_not_dilute_toxic_passage():
    filler = generate_text(1, 4000)
    clustered, scattered = _scores(
        f"{filler} " * 5 + "oaf " * 4, " oaf ".join([filler] * 5)
    )
    assert clustered >= THRESHOLD > scattered


def test_handles_edge_case_rows_and_conflicting_columns(spark, odd_docs, no_docs):
    toxic_suffix_docs = documents(
        spark, [(50, generate_text(1, 20_000) + " you oaf" * 20)]
    )
    docs = odd_docs.union(toxic_suffix_docs).withColumn("score", F.lit("old"))
    *clean, toxic = score_toxicity(docs, MODEL).collect()
    assert clean == [(*row, 0.0, 0) for row in EDGE_CASE_ROWS]
    assert toxic.predicted == 1
    assert remove_toxic(docs, MODEL).collect() == [
        (*row, "old") for row in EDGE_CASE_ROWS
    ]
    assert score_toxicity(no_docs, MODEL).collect() == []


def test_held_out_accuracy_with_many_toxic_duplicates(spark, tmp_path):
    def make_text(doc_id):
        words = generate_text(
            doc_id if doc_id < 400 else 0, 80 + doc_id % 7 * 20
        ).split()
        for i in range(3 if is_toxic[doc_id] else 0):
            words[10 + 25 * i] = INSULTS[(doc_id + i) % 4]
        return " ".join(words)

    is_toxic = [int(doc_id % 5 == 0 or doc_id >= 400) for doc_id in range(600)]
    rows = [
        *((doc_id, make_text(doc_id)) for doc_id in range(600)),
        (600, None),
        (None, "no id"),
    ]
    labels = [*enumerate(is_toxic), (5, 0), (6, None), (None, 1), (600, 0), (9999, 1)]
    documents(spark, rows).coalesce(2).write.parquet(f"{tmp_path}/documents.parquet")
    literal_table(spark, labels, LABEL_SCHEMA).coalesce(1).write.parquet(
        f"{tmp_path}/labels.parquet"
    )

    scored_rows = toxicity_scores(spark, str(tmp_path)).collect()
    held_out = [row for row in scored_rows if row.held_out and row.doc_id < 600]
    assert len(scored_rows) == len(rows) and len(held_out) > 150
    assert [row.predicted for row in held_out] == [
        is_toxic[row.doc_id] for row in held_out
    ]


@pytest.mark.parametrize("table", ["no_docs", "odd_docs"])
def test_model_fitted_without_toxic_examples_removes_nothing(
    request, spark, odd_docs, table
):
    model = fit_toxicity(
        request.getfixturevalue(table), literal_table(spark, [(4, 0)], LABEL_SCHEMA)
    )
    assert model.terms == ()
    assert remove_toxic(odd_docs, model).count() == len(EDGE_CASE_ROWS)
