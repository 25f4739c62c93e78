"""Tests for naive Bayes language identification."""

from __future__ import annotations

import math
from collections import Counter

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from residuum.llm import language_id
from residuum.llm.jobs import predicted_languages
from residuum.llm.language_id import (
    NgramHasher,
    fit_language_classifier,
    identify_language,
    filter_by_language_score,
)
from residuum.llm.tables import read_table
from residuum.sources.scratch import literal_table
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    SYLLABLES,
    documents,
    executed_plan,
    generate_text,
)

SCHEMA = "text string, lang string"


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (generate_text(seed, 60, language), language)
        for language in SYLLABLES
        for seed in range(5)
    ]
    return fit_language_classifier(
        literal_table(spark, [*rows, (None, "xx"), ("no label", None)], SCHEMA)
    )


def test_posteriors_match_reference_naive_bayes(spark):
    def ngrams(text):
        padded = f" {text.lower()} "
        return [
            padded[i : i + n] for n in range(1, 5) for i in range(len(padded) - n + 1)
        ]

    rows = [("Abba bab", "a"), ("", "a"), ("cäb ca", "b")]
    hasher = NgramHasher(bits=20)
    counts = {
        lang: Counter(g for x, y in rows if y == lang for g in ngrams(x))
        for lang in "ab"
    }
    texts = ["b", "Ca", "ä", "zz"]
    classifier = fit_language_classifier(
        literal_table(spark, rows, SCHEMA), hashing=hasher, smoothing=1.0
    )
    for text, actual in zip(texts, classifier.classify(pa.array(texts)).to_pylist()):
        joint = {
            lang: prior
            * math.prod((freqs[g] + 1) / (freqs.total() + 2**20) for g in ngrams(text))
            for (lang, freqs), prior in zip(counts.items(), (2 / 3, 1 / 3))
        }
        assert actual["lang_pred"] == max(joint, key=joint.get)
        assert actual["score"] == pytest.approx(
            max(joint.values()) / sum(joint.values()), rel=1e-4
        )


def test_classifies_held_out_documents_accurately(spark, data_dir):
    predictions = predicted_languages(spark, data_dir).where(
        "held_out AND lang_pred != 'und'"
    )
    eval_rows = predictions.join(
        read_table(spark, data_dir, "documents"), "doc_id"
    ).collect()
    assert len(eval_rows) > 30
    assert sum(row.lang == row.lang_pred for row in eval_rows) >= 0.97 * len(eval_rows)


def test_prediction_uses_full_text(spark, model):
    mixed_df = documents(
        spark, [(1, f"{generate_text(1, 3000, 'en')} {generate_text(2, 9000, 'de')}")]
    )
    assert identify_language(mixed_df, model).first().lang_pred == "de"


def test_handles_edge_case_rows_and_conflicting_columns(odd_docs, model):
    result = identify_language(odd_docs.withColumn("score", F.lit("old")), model)
    assert model.languages == ("de", "en", "fr")
    assert result.columns == ["doc_id", "text", "score", "lang_pred"]
    rows = result.collect()
    assert [row[:2] for row in rows] == EDGE_CASE_ROWS
    assert [row[2:] for row in rows[:4]] == [(0.0, "und")] * 4
    assert all(row.lang_pred in SYLLABLES and 0 < row.score <= 1 for row in rows[4:])


def test_filter_scores_each_text_once_and_leaves_rows_unchanged(odd_docs, model):
    filtered_df = filter_by_language_score(odd_docs, model, min_score=0.0)
    assert [tuple(row) for row in filtered_df.collect()] == EDGE_CASE_ROWS[4:]
    assert executed_plan(filtered_df).count("ArrowEvalPython") == 1


def test_tie_predicts_first_language_and_scores_below_threshold(spark):
    df = literal_table(spark, [("same", "b"), ("same", "a")], SCHEMA)
    tied_model = fit_language_classifier(df)
    assert {row[2:] for row in identify_language(df, tied_model).collect()} == {
        ("a", 0.5)
    }
    assert filter_by_language_score(df, tied_model).isEmpty()


def test_handles_empty_input_and_empty_training_set(no_docs, odd_docs, model):
    assert identify_language(no_docs, model).collect() == []
    empty_model = fit_language_classifier(no_docs.withColumn("lang", F.lit("en")))
    assert {
        row.lang_pred for row in identify_language(odd_docs, empty_model).collect()
    } == {"und"}
    assert (
        filter_by_language_score(odd_docs, empty_model).count()
        == len(EDGE_CASE_ROWS) - 4
    )


def test_rejects_too_many_languages(spark, monkeypatch):
    monkeypatch.setattr(language_id, "MAX_LANGUAGES", 1)
    with pytest.raises(ValueError, match="more than 1"):
        fit_language_classifier(literal_table(spark, [("a", "a"), ("b", "b")], SCHEMA))
