"""Centroid initialization for k-means using k-means|| (Bahmani et al., 2012).

A single random initialization often converges to a poor local optimum, and many restarts on the
full dataset take hundreds of passes. Instead, a few passes sample candidates with probability
proportional to their squared distance from the existing candidates, and aggregate each row into
its nearest candidate. The restarts are then compared on those aggregates. Sampling is based on a
row hash, so it is independent of partitioning.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial
from itertools import count

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from residuum.functions.columns import column
from residuum.operators import _kmeans_kernel

WEIGHT_COLUMN = "_weight"
NUM_STARTS = 12

# Candidates sampled per centroid in each round, plus extras that save Lloyd iterations later.
_DRAWS_PER_CENTRE, _EXTRA_DRAWS = 8, 128
# Keep sampling while a round reduces the cost by this factor, which indicates missed clusters.
_LARGE_GAIN = 4
_CANDIDATES_PER_CENTRE = 4
_MIN_GAIN = 1e-5


def seed_centres(
    points: DataFrame, features: Sequence[str], k_values: Sequence[int], seed: int
) -> list[np.ndarray]:
    """Return initial centroids for each cluster count in ``k_values``.

    ``points`` must contain distinct rows weighted by ``WEIGHT_COLUMN``. Fewer centroids than
    requested are returned only if every point is already a centroid.
    """
    candidates = np.zeros((0, len(features)))
    cost = np.inf
    sample_size = _DRAWS_PER_CENTRE * max(k_values) + _EXTRA_DRAWS
    for round_index in count():
        sums, sampled = _run_sampling_round(
            points, features, candidates, sample_size, f"{seed}:{round_index}"
        )
        previous_cost = cost
        cost = sums[:, 1].sum() if round_index else np.inf
        if not len(sampled) or (
            len(candidates) >= max(k_values) and _LARGE_GAIN * cost > previous_cost
        ):
            break
        candidates = np.unique(np.vstack([candidates, sampled]), axis=0)

    weights = sums[:, 0]
    rng = np.random.default_rng(seed)
    means = candidates + sums[:, 2:] / weights[:, None]
    return [
        _select_best_initialization(means, weights, min(k, len(means)), rng)[1]
        for k in k_values
    ]


def _run_sampling_round(
    points: DataFrame,
    features: Sequence[str],
    candidates: np.ndarray,
    sample_size: int,
    salt: str,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the weight, cost and offset sums per candidate, and the newly sampled points."""
    hash_bits = F.shiftrightunsigned(
        F.xxhash64(F.lit(salt), *map(column, points.columns)), 11
    )
    exponential_key = -F.log((hash_bits + 0.5) / 2.0**53)
    names = [f"c{i}" for i in range(len(features) + 3)]
    input_df = points.select(
        F.col(WEIGHT_COLUMN).cast("double"), exponential_key, *map(column, features)
    )
    partials_df = input_df.toDF(*names[1:]).mapInArrow(
        partial(_kmeans_kernel.sweep, candidates, sample_size),
        ", ".join(f"{n} double" for n in names),
    )
    merged_df = (
        partials_df.groupBy("c0")
        .sum(*names[1:])
        .orderBy("c0")
        .limit(len(candidates) + sample_size)
    )
    rows = np.array(merged_df.collect())[:, 1:]
    sums = rows[: len(candidates)]
    sampled = rows[len(candidates) :]
    return sums, sampled[:, 2:] / sampled[:, :1]


def _select_best_initialization(
    points: np.ndarray, weights: np.ndarray, k: int, rng: np.random.Generator
) -> tuple[float, np.ndarray]:
    initializations = (
        _init_kmeans_plus_plus(points, weights, k, rng) for _ in range(NUM_STARTS)
    )
    return min(
        (_run_weighted_lloyd(points, weights, init) for init in initializations),
        key=lambda trial: trial[0],
    )


def _distances(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return sum((p - c[:, None]) ** 2 for p, c in zip(points.T, centroids.T))


def _init_kmeans_plus_plus(
    points: np.ndarray, weights: np.ndarray, k: int, rng: np.random.Generator
) -> np.ndarray:
    """Select ``k`` initial centroids using greedy k-means++ (Arthur and Vassilvitskii, 2007)."""
    selected_indices = [rng.choice(len(points), p=weights / weights.sum())]
    min_distances = _distances(points, points[selected_indices])[0]
    while len(selected_indices) < k:
        costs = weights * min_distances
        candidates = rng.choice(
            len(points), _CANDIDATES_PER_CENTRE, p=costs / costs.sum()
        )
        candidate_distances = np.minimum(
            min_distances, _distances(points, points[candidates])
        )
        best_index = (candidate_distances @ weights).argmin()
        selected_indices.append(candidates[best_index])
        min_distances = candidate_distances[best_index]
    return points[selected_indices]


def _run_weighted_lloyd(
    points: np.ndarray, weights: np.ndarray, centroids: np.ndarray
) -> tuple[float, np.ndarray]:
    """Run weighted Lloyd iterations until the cost converges or a cluster is empty."""
    cost = np.inf
    while True:
        distances = _distances(points, centroids)
        previous_cost = cost
        cost = distances.min(axis=0) @ weights
        member_weights = (
            distances.argmin(axis=0) == np.arange(len(centroids))[:, None]
        ) * weights
        cluster_weights = member_weights.sum(axis=1, keepdims=True)
        if cost >= previous_cost * (1 - _MIN_GAIN) or not cluster_weights.all():
            return cost, centroids
        centroids = member_weights @ points / cluster_weights
