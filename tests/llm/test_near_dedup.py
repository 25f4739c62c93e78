"""Tests for BagMinHash, connected components and near-duplicate clustering."""

from __future__ import annotations

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from residuum.llm.arrays import lengths_to_offsets
from residuum.llm.bag_minhash import compute_signatures
from residuum.llm.components import connected_components
from residuum.llm.jobs import near_duplicate_classes
from residuum.llm.near_dedup import label_near_duplicates, remove_near_duplicates
from residuum.llm.tables import read_table
from residuum.sources.scratch import literal_table
from tests.llm.corpus import EDGE_CASE_ROWS, documents, generate_text


def _signatures(bags, size):
    elements = np.array([element for bag in bags for element in bag], np.uint64)
    weights = np.array([weight for bag in bags for weight in bag.values()])
    return compute_signatures(
        elements, weights, lengths_to_offsets(list(map(len, bags))), size
    )


def _weighted_jaccard(a, b):
    overlap = sum(min(a[element], b[element]) for element in a.keys() & b.keys())
    return overlap / (sum(a.values()) + sum(b.values()) - overlap)


def _connected_components(nodes, edges):
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            components.update(
                dict.fromkeys(merged := components[a] | components[b], merged)
            )
    return {node: min(component) for node, component in components.items()}


def _brute_force(rows):
    def count_shingles(words):
        return Counter(tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1)))

    bags = {doc_id: count_shingles(text.lower().split()) for doc_id, text in rows}
    edges = [
        (a, b)
        for a, b in combinations(bags, 2)
        if _weighted_jaccard(bags[a], bags[b]) >= 0.8
    ]
    return _connected_components(bags, edges)


@pytest.mark.parametrize(
    ("a", "b"),
    [
        ([1], [3]),
        ([5], [7]),
        ([1, 1, 1, 0], [0, 1, 1, 1]),
        ([1000, 3, 70], [600, 90, 70]),
        ([10**6], [777_777]),
    ],
)
def test_signature_match_rate_estimates_weighted_jaccard(a, b):
    def make_bags(weights):
        return [{10 * n + k: w for k, w in enumerate(weights) if w} for n in range(400)]

    match_rates = (
        _signatures(make_bags(a), 125) == _signatures(make_bags(b), 125)
    ).mean(1)
    similarity = _weighted_jaccard(make_bags(a)[0], make_bags(b)[0])
    assert match_rates.mean() == pytest.approx(similarity, abs=0.008)
    assert match_rates.var() == pytest.approx(
        similarity * (1 - similarity) / 125, rel=0.25
    )


def test_signature_is_independent_of_batch():
    bags = [{1: 1}, {2: 9, 3: 1}, dict.fromkeys(range(5000), 2)]
    assert (
        _signatures(bags, 64) == np.vstack([_signatures([bag], 64) for bag in bags])
    ).all()


def test_connected_components_of_path_and_star_graphs(spark):
    path = random.Random(0).sample(range(40), 40)
    edges = [
        *zip(path, path[1:]),
        *((999, leaf) for leaf in range(100, 400)),
        (7, 7),
        (500, 500),
    ]
    expected = _connected_components({node for edge in edges for node in edge}, edges)
    actual = connected_components(
        literal_table(spark, edges * 2, "a long, b long")
    ).collect()
    assert sorted(actual) == sorted(
        pair for pair in expected.items() if pair[0] != pair[1]
    )


def test_clusters_near_similarity_threshold_match_brute_force(spark, as_if_large):
    rng = random.Random(0)

    def mutate(words, num_edits):
        positions = rng.sample(range(len(words)), num_edits)
        return [
            str(rng.random()) if i in positions else word
            for i, word in enumerate(words)
        ]

    base_words = generate_text(1, 140).split()
    chain = [generate_text(2, 140).split()]
    for _ in range(20):
        chain.append(mutate(chain[-1], 2))
    texts = [
        " ".join(words)
        for words in chain + [mutate(base_words, 1 + n % 5) for n in range(150)]
    ]
    texts += [
        f"{generate_text(3, 100)} {generate_text(100 + n, 20)}" for n in range(60)
    ]
    texts += [generate_text(4, 50)] * 100 + [
        " ".join([generate_text(5, 9)] * repeats) for repeats in (2, 10, 11)
    ]
    rows = list(enumerate(rng.sample(texts, len(texts))))
    result = label_near_duplicates(documents(spark, rows)).select("doc_id", "class_id")
    assert dict(result.collect()) == _brute_force(rows)


def test_corpus_clusters_match_brute_force(spark, data_dir):
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text").collect()
    result = near_duplicate_classes(spark, data_dir).select("doc_id", "class_id")
    assert dict(result.collect()) == _brute_force(docs)


def test_handles_edge_case_rows_and_conflicting_columns(spark, odd_docs):
    extra_rows = [(None, "ONE"), (30, EDGE_CASE_ROWS[8][1] + " and more")]
    conflicting_cols = dict.fromkeys(["class_id", "document"], F.lit("old"))
    docs = odd_docs.union(documents(spark, extra_rows)).withColumns(conflicting_cols)
    class_ids = [0, 0, 0, 3, 4, 5, 6, 7, 8, 4, 4, None, 4, 8]
    expected_labeled = [
        (*row, class_id, "old")
        for row, class_id in zip(EDGE_CASE_ROWS + extra_rows, class_ids, strict=True)
    ]
    assert Counter(label_near_duplicates(docs).collect()) == Counter(expected_labeled)
    expected_deduped = [
        (*EDGE_CASE_ROWS[i], "old", "old") for i in (0, 3, 4, 5, 6, 7, 8, 10, 11)
    ]
    assert Counter(remove_near_duplicates(docs).collect()) == Counter(expected_deduped)


def test_empty_input_returns_no_rows(no_docs):
    assert label_near_duplicates(no_docs).collect() == []
