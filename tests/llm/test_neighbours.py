"""Tests comparing NN-descent and graph search with brute-force k-NN."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from residuum.llm.jobs import nearest_neighbours
from residuum.llm.neighbours import build_graph, measure_recall, search
from residuum.llm.tables import read_table
from residuum.sources.scratch import literal_table
from tests.support import recorded_plans

SCHEMA = "vec_id long, embedding array<double>"


def _brute_force_knn(rows, queries, k):
    for query_id, query_vector in sorted(queries):
        ranked = sorted(
            (math.dist(query_vector, vector), n) for n, vector in rows if n != query_id
        )
        for rank, (distance, vec_id) in enumerate(ranked[:k], start=1):
            yield query_id, rank, vec_id, pytest.approx(distance, rel=1e-12)


def test_narrow_beam_recall_on_clustered_data_matches_measured_recall(spark):
    rng = np.random.default_rng(0)
    points = rng.normal(size=(2000, 6))
    points += 8 * rng.integers(0, 2, size=(2000, 6)) * [1, 1, 0, 0, 0, 0]
    rows = list(enumerate(points.tolist()))
    df = literal_table(spark, rows, SCHEMA)
    graph = build_graph(df, degree=8)

    adjacency = dict(graph.table.select("node", "links").collect())
    vectors = np.array([row.vector for row in sorted(graph.table.collect())])
    nearest = [
        np.linalg.norm(vectors - vector, axis=1).argsort()[1] for vector in vectors
    ]
    assert (
        np.mean(
            [neighbour in adjacency[node] for node, neighbour in enumerate(nearest)]
        )
        > 0.95
    )

    unseen_queries = [(-n, (points[n] + 0.3).tolist()) for n in range(1, 21)]
    result = search(
        graph, literal_table(spark, rows[::20] + unseen_queries, SCHEMA), beam_width=16
    )
    retrieved = {(row.query_id, row.vec_id) for row in result.collect()}
    indexed_recall, unseen_recall = (
        np.mean(
            [
                (match[0], match[2]) in retrieved
                for match in _brute_force_knn(rows, queries, 10)
            ]
        )
        for queries in (rows[::20], unseen_queries)
    )
    assert min(indexed_recall, unseen_recall) >= 0.9
    assert measure_recall(graph, result) == pytest.approx(indexed_recall)


def test_beam_widens_until_min_recall_is_met(spark):
    points = np.random.default_rng(0).normal(size=(1040, 64))
    points /= np.linalg.norm(points, axis=1, keepdims=True)
    all_rows = list(enumerate(points.tolist()))
    rows, queries = all_rows[:1000], all_rows[1000:]
    graph = build_graph(literal_table(spark, rows, SCHEMA), degree=8)
    expected = {(match[0], match[2]) for match in _brute_force_knn(rows, queries, 10)}

    def compute_recall(**options):
        result = search(
            graph, literal_table(spark, queries, SCHEMA), beam_width=16, **options
        )
        return (
            len(expected & {(row.query_id, row.vec_id) for row in result.collect()})
            / 400
        )

    assert compute_recall() >= 0.95
    assert compute_recall(min_recall=0) < 0.9


def test_spark_query_count_is_independent_of_hop_count(spark):
    def count_plans(size):
        df = literal_table(spark, [(n, [n + 1.0]) for n in range(size)], SCHEMA)
        queries = literal_table(spark, [(-1, [0.5])], SCHEMA)
        with recorded_plans() as plans:
            result = search(build_graph(df, degree=4), queries, k=2, beam_width=size)
        assert sorted(result.collect()) == [(-1, 1, 0, 0.5), (-1, 2, 1, 1.5)]
        return len(plans)

    assert count_plans(1000) == count_plans(3)


def test_sharded_search_with_batched_queries_matches_brute_force(spark, monkeypatch):
    monkeypatch.setattr("residuum.llm.neighbours.TASK_VECTORS", 50)
    rows = list(
        enumerate(
            np.random.default_rng(0).integers(1, 7, (200, 3)).astype(float).tolist()
        )
    )
    df = literal_table(spark, rows, SCHEMA)
    graph = build_graph(df)
    assert graph.shards == 3
    actual = sorted(search(graph, df, k=5).collect())
    assert [tuple(row) for row in actual] == list(_brute_force_knn(rows, rows, 5))


def test_recall_counts_id_with_multiple_vectors_once(spark):
    rows = [(f"id{n}", [n + shift]) for n in range(1, 6) for shift in (0.0, 0.1)]
    schema = "vec_id string, embedding array<double>"
    graph = build_graph(literal_table(spark, [("id0", [0.5]), *rows], schema))
    result = search(graph, literal_table(spark, [("id0", [0.5])], schema), k=4)
    assert measure_recall(graph, result, k=4) == 1


def test_nearest_neighbours_job_matches_brute_force(spark, data_dir):
    rows = (
        read_table(spark, data_dir, "embeddings")
        .select("vec_id", "embedding")
        .collect()
    )
    expected = _brute_force_knn(
        rows, [row for row in rows if row.vec_id % 100 == 0], 10
    )
    actual = sorted(nearest_neighbours(spark, data_dir).collect())
    assert [tuple(row) for row in actual] == list(expected)


def test_handles_duplicates_ties_and_invalid_vectors(spark):
    valid = [(n, [1.0, 1.0]) for n in range(10, 60)]
    valid += [(1, [2.0, 1.0]), (2, [3.0, 1.0]), (3, [9.0, 0.0])]
    invalid = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, math.inf],
        [1.0, 1.0, 1.0],
    ]
    rows = [
        *valid,
        valid[-1],
        (None, [1.0, 1.0]),
        *((-1 - n, v) for n, v in enumerate(invalid)),
    ]
    df = literal_table(spark, rows, SCHEMA).withColumns(
        {"rank": F.lit(0), "vector": F.lit(0)}
    )
    actual = sorted(search(build_graph(df), df, k=4).collect())
    assert [tuple(row) for row in actual] == list(_brute_force_knn(valid, valid, 4))


@pytest.mark.parametrize("size", [0, 1, 3])
def test_handles_fewer_than_k_candidates(spark, size):
    rows = [(n, [n + 1.0]) for n in range(size)]
    df = literal_table(spark, rows, SCHEMA)
    actual = sorted(search(build_graph(df), df).collect())
    assert [tuple(row) for row in actual] == list(_brute_force_knn(rows, rows, 10))
