"""Executor-side k-means kernels for seed sampling, Lloyd iterations and labelling.

Spark does not compile distance expressions for dozens of centres efficiently, and would recompile
them on every iteration. On Arrow batches, the distances take only a few array operations.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_DISTANCE_BATCH_SIZE = 2**17

# Squared distances below this fraction of the squared norm are lost to floating-point
# cancellation when computed with a matrix product.
_CANCELLATION_TOLERANCE = 1e-12


def _find_nearest_candidates(points: np.ndarray, candidates: np.ndarray) -> np.ndarray:
    squared_norms = (candidates**2).sum(axis=1)
    nearest = (squared_norms - points @ (2 * candidates.T)).argmin(axis=1)
    distances = ((points - candidates[nearest]) ** 2).sum(axis=1)
    is_imprecise = (distances > 0) & (
        distances < _CANCELLATION_TOLERANCE * squared_norms[nearest]
    )
    nearest[is_imprecise] = (
        ((points[is_imprecise, None] - candidates) ** 2).sum(axis=2).argmin(axis=1)
    )
    return nearest


def sweep(
    candidates: np.ndarray, draws: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Reduce a partition of (weight, waiting time, coordinates) to one row per candidate or sample.

    Output rows are (sort key, weight, cost, coordinates). Each candidate has a negative sort key
    and the summed weights, costs and offsets of the points nearest to it. Each sampled point has
    waiting time divided by cost as its sort key, so the smallest keys form a cost-weighted sample.
    """
    n_features = candidates.shape[1]
    sums, samples = np.zeros((len(candidates), n_features + 3)), np.zeros(
        (0, n_features + 3)
    )
    sums[:, 0] = np.arange(-len(candidates), 0)
    for batch in batches:
        rows = np.column_stack([values.to_numpy() for values in batch.columns])
        weight = rows[:, 0]
        waiting_time = rows[:, 1]
        points = rows[:, 2:]
        cost = weight
        if len(candidates):
            chunks = np.array_split(
                points, 1 + len(points) * len(candidates) // _DISTANCE_BATCH_SIZE
            )
            nearest = np.concatenate(
                [_find_nearest_candidates(chunk, candidates) for chunk in chunks]
            )
            offsets = points - candidates[nearest]
            cost = weight * (offsets**2).sum(axis=1)
            for total, terms in zip(sums.T[1:], [weight, cost, *(weight * offsets.T)]):
                total += np.bincount(nearest, terms, len(candidates))
        eligible_rows = np.column_stack(
            [waiting_time, np.ones(len(waiting_time)), cost, points]
        )[cost > 0]
        eligible_rows[:, 0] /= eligible_rows[:, 2]
        samples = np.vstack([samples, eligible_rows])
        samples = samples[samples[:, 0].argsort()[:draws]]
    yield pa.record_batch(
        {f"c{i}": values for i, values in enumerate(np.vstack([sums, samples]).T)}
    )


def _assign_nearest_centres(
    features: Sequence[np.ndarray], centres: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each row's nearest centre index and squared distance. Ties go to the lowest index.

    Centres are processed one at a time, reusing a few buffers that stay in the CPU cache.
    """
    delta, distance = np.empty((2, len(features[0])))
    nearest = np.zeros(len(delta), np.int32)
    min_distance = np.full(len(delta), np.inf)
    for cluster_id, centre in enumerate(centres):
        distance.fill(0)
        for feature, coordinate in zip(features, centre):
            distance += np.square(
                np.subtract(feature, coordinate, out=delta), out=delta
            )
        np.maximum(
            nearest, (distance < min_distance) * np.int32(cluster_id), out=nearest
        )
        np.minimum(min_distance, distance, out=min_distance)
    return nearest.astype(np.intp), min_distance


def assign(
    models: Sequence[tuple[list[int], np.ndarray]], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Reduce a partition of (weight, coordinates) to one row per centre, in model order.

    Each model is a (feature indices, centres) pair. An output row holds the centre's index across
    all models and the sums of weight, squared distance and coordinates. Ties go to the lowest index.
    """
    sums = None
    for batch in batches:
        weight, *features = (values.to_numpy() for values in batch.columns)
        weighted_features = [weight * feature for feature in features]
        model_sums = []
        for feature_indices, centres in models:
            nearest, distances = _assign_nearest_centres(
                [features[i] for i in feature_indices], centres
            )
            terms = [weight, weight * distances, *weighted_features]
            model_sums.append([np.bincount(nearest, x, len(centres)) for x in terms])
        sums = np.hstack(model_sums) + (0 if sums is None else sums)
    if sums is not None:
        columns = [np.arange(sums.shape[1], dtype=float), *sums]
        yield pa.record_batch({f"c{i}": values for i, values in enumerate(columns)})


def label(
    models: Sequence[tuple[list[int], np.ndarray]], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Map (coordinates, value) rows to one cluster ID per model, passing the value through.

    The ID is null if any of the model's features is null or NaN, or if the model has no centres.
    """
    for batch in batches:
        *coordinates, value = batch.columns
        features, cluster_ids = [
            values.to_numpy(zero_copy_only=False) for values in coordinates
        ], []
        for feature_indices, centres in models:
            nearest, distances = _assign_nearest_centres(
                [features[i] for i in feature_indices], centres
            )
            is_unassigned = np.isnan(distances) | (len(centres) == 0)
            cluster_ids.append(pa.array(nearest.astype(np.int32), mask=is_unassigned))
        yield pa.record_batch(
            {f"c{i}": values for i, values in enumerate([*cluster_ids, value])}
        )
