"""Tests for the attention network, context windows and corpus scoring."""

from __future__ import annotations

import math
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from residuum.llm.arrays import lengths_to_offsets
from residuum.llm.attention import (
    Adam,
    AttentionConfig,
    AttentionNetwork,
    build_context_windows,
)
from residuum.llm.jobs import language_model_scores
from residuum.llm.language_model import fit_language_model, score_texts
from residuum.llm.tables import read_table
from residuum.llm.word_counts import lower_words
from tests.llm.corpus import EDGE_CASE_ROWS

SMALL_ARCHITECTURE = AttentionConfig(inputs=9, outputs=9, width=6, window=6, stride=4)


def _weights():
    return SMALL_ARCHITECTURE.initial_weights(np.full(9, 1 / 9), seed=1).astype(
        np.float64
    )


def _windows(*texts):
    offsets = lengths_to_offsets(list(map(len, texts)))
    return build_context_windows(
        np.concatenate(texts).astype(int), offsets, 8, SMALL_ARCHITECTURE
    )


def _unigram_scores(train_texts, texts):
    def tokenize(text):
        return [*re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower()), None]

    counts = Counter(token for text in train_texts for token in tokenize(text))
    total = counts.total()
    for tokens in map(tokenize, texts):
        score = sum(
            math.log10((counts[token] + 1) / (total + len(counts) + 1))
            for token in tokens
        )
        yield pytest.approx(
            (len(tokens), sum(token in counts for token in tokens), total, score)
        )


def _base_columns(row):
    return row.n_tokens, row.n_known, row.train_tokens, row.base_score


def test_windows_predict_each_token_once_from_preceding_context():
    texts = [list(np.arange(length) % 8) for length in (0, 3, 4, 5, 21)]
    windows = _windows(*texts)
    for text_idx, text in enumerate(texts):
        mask = windows.row == text_idx
        assert windows.predicted[mask][windows.counted[mask]].tolist() == [*text, 8]
        for i, inputs in enumerate(windows.read[mask]):
            assert inputs.tolist() == ([8] * 3 + text + [8] * 6)[4 * i : 4 * i + 6]


@pytest.mark.parametrize("size", [2, 15])
def test_batched_attention_matches_per_position_reference(size):
    network = AttentionNetwork(SMALL_ARCHITECTURE, size * _weights())
    windows = _windows([3, 1, 4, 1, 5, 2, 6] * 3)
    actual = network.log_probabilities(windows.read, windows.predicted)
    for (window, step), target in np.ndenumerate(windows.predicted):
        context = network.embeddings[
            windows.read[window, : SMALL_ARCHITECTURE.overlap + step + 1]
        ][::-1]
        query = context[0] @ network.query
        scores = context @ query + network.distance_bias[: len(context)]
        exp_scores = np.exp(scores - scores.max())
        hidden = np.concatenate([context[0], exp_scores @ context / exp_scores.sum()])
        logits = network.output @ hidden + network.output_bias[:, 0]
        assert actual[window, step] == pytest.approx(
            logits[target] - np.logaddexp.reduce(logits)
        )


def test_gradient_matches_finite_differences():
    weights, (inputs, targets, mask, _) = _weights(), _windows([3, 1, 4, 1, 5], [2])

    def loss(params):
        return (
            -AttentionNetwork(SMALL_ARCHITECTURE, params)
            .log_probabilities(inputs, targets)[mask]
            .sum()
        )

    expected = [
        (loss(weights + h) - loss(weights - h)) / 2e-6
        for h in 1e-6 * np.eye(len(weights))
    ]
    actual = AttentionNetwork(SMALL_ARCHITECTURE, weights).gradient(
        inputs, targets, mask
    )
    assert actual == pytest.approx(expected, abs=1e-6)


def test_attention_learns_dependencies_beyond_previous_token():
    inputs, targets, mask, _ = _windows(
        *([a, b] * 20 for a in range(8) for b in range(8))
    )
    weights = _weights()
    network = AttentionNetwork(SMALL_ARCHITECTURE, weights)
    optimizer = Adam(weights, 0.05)
    for _ in range(150):
        optimizer.step(network.gradient(inputs, targets, mask))
    assert -network.log_probabilities(inputs, targets)[mask].mean() < 0.3 * math.log(8)


def test_training_improves_held_out_scores_and_reversed_text_scores_lower(
    spark, data_dir, ranks_path
):
    docs = read_table(spark, data_dir, "documents")
    held_out = [row.text for row in docs.where("doc_id % 5 = 0").collect()]
    trained = fit_language_model(docs.where("doc_id % 5 != 0"), ranks_path).subwords
    untrained = fit_language_model(
        docs.where("doc_id % 5 != 0"), ranks_path, schedule=()
    ).subwords
    words, reversed_words = (
        lower_words(pa.array(t[::step] for t in held_out)) for step in (1, -1)
    )
    assert 0.98 * untrained.score(words).sum() < trained.score(words).sum() < 0
    assert trained.score(reversed_words).sum() < 1.3 * trained.score(words).sum()


def test_corpus_base_scores_match_brute_force(spark, data_dir):
    docs = sorted(
        read_table(spark, data_dir, "documents").select("doc_id", "text").collect()
    )
    held_out = [zlib.crc32(str(row.doc_id).encode()) % 7 == 2 for row in docs]
    train_texts = [
        row.text for row, is_held_out in zip(docs, held_out) if not is_held_out
    ]
    actual = sorted(language_model_scores(spark, data_dir).collect())
    assert [row.held_out for row in actual] == held_out
    expected = _unigram_scores(train_texts, [row.text for row in docs])
    assert list(map(_base_columns, actual)) == list(expected)


@pytest.mark.parametrize("learned", [0, 9])
def test_edge_case_rows_with_few_common_words_or_no_training(
    odd_docs, no_docs, ranks_path, learned
):
    train_texts = [text for doc_id, text in EDGE_CASE_ROWS if doc_id in range(learned)]
    model = fit_language_model(
        odd_docs.where(f"doc_id < {learned}"), ranks_path, common_words=20
    )
    indexed_df = odd_docs.selectExpr(
        "*", "'old' AS score", "monotonically_increasing_id() AS word"
    )
    actual = sorted(score_texts(indexed_df, model).collect(), key=lambda row: row.word)
    assert [row.doc_id for row in actual] == [doc_id for doc_id, _ in EDGE_CASE_ROWS]
    expected = _unigram_scores(train_texts, [text for _, text in EDGE_CASE_ROWS])
    assert list(map(_base_columns, actual)) == list(expected)
    assert all(-math.inf < row.score < 0 for row in actual)
    assert actual[0].score == pytest.approx(actual[1].score)
    assert score_texts(no_docs, model).collect() == []
