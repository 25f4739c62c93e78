"""Executor-side kernel for :func:`residuum.operators.covariance.pairwise_moments`.

Hundreds of column pairs would need thousands of SQL aggregates, far more than Spark compiles
efficiently. As matrix products on Arrow batches, they take only a few BLAS calls.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

SCHEMA = (
    "a int, b int, n double, mean_a double, mean_b double, "
    "squares_a double, squares_b double, products double"
)

# A centred sum of squares below this fraction of the uncentred sum has lost too much precision.
_CANCELLATION_TOLERANCE = 1e-5


def partition_moments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Reduce a partition of row weights and double columns to one row per pair of columns."""
    batch_moments = (
        _compute_batch_moments(batch) for batch in batches if batch.num_rows
    )
    if (first := next(batch_moments, None)) is None:
        return
    n, mean, squares, products = reduce(_merge, batch_moments, first)
    a, b = (indices.astype(np.int32) for indices in np.triu_indices(len(n)))
    columns = [
        a,
        b,
        n[a, b],
        mean[a, b],
        mean[b, a],
        squares[a, b],
        squares[b, a],
        products[a, b],
    ]
    yield pa.record_batch(
        columns, names=[field.split()[0] for field in SCHEMA.split(",")]
    )


def _compute_batch_moments(batch: pa.RecordBatch) -> tuple[np.ndarray, ...]:
    """Return moment matrices. Entry [a, b] covers column a on rows where a and b are non-null."""
    columns = np.array(
        [values.to_numpy(zero_copy_only=False) for values in batch.columns]
    )
    row_weights, x = columns[0], columns[1:]
    is_valid = ~np.isnan(x)
    weights = (is_valid * row_weights).T
    origin = np.nan_to_num(
        np.take_along_axis(x, is_valid.argmax(axis=1, keepdims=True), axis=1)
    )
    offsets = np.where(is_valid, x - origin, 0.0)
    n = is_valid.astype(float) @ weights
    mean_offset = offsets @ weights / np.where(n > 0, n, 1)
    uncentred = offsets**2 @ weights
    mean = origin + mean_offset
    squares = uncentred - n * mean_offset**2
    products = (offsets * row_weights) @ offsets.T - n * mean_offset * mean_offset.T
    for a, b in np.argwhere(squares < _CANCELLATION_TOLERANCE * uncentred):
        pair_weights, values_a, values_b = columns[[0, a + 1, b + 1]][
            :, is_valid[a] & is_valid[b]
        ]
        mean[a, b] = values_a[0] + np.average(
            values_a - values_a[0], weights=pair_weights
        )
        centred = values_a - mean[a, b]
        squares[a, b] = (pair_weights * centred) @ centred
        values_b = values_b - np.average(values_b, weights=pair_weights)
        products[a, b] = products[b, a] = (pair_weights * centred) @ values_b
    return n, mean, squares, products


def _merge(
    first: tuple[np.ndarray, ...], second: tuple[np.ndarray, ...]
) -> tuple[np.ndarray, ...]:
    """Combine the moments of two sets of rows (Chan, Golub and LeVeque, 1979)."""
    (n1, mean1, squares1, products1), (n2, mean2, squares2, products2) = first, second
    fraction = n2 / np.where(n2 > 0, n1 + n2, 1)
    delta = mean2 - mean1
    return (
        n1 + n2,
        np.where(n1 == 0, mean2, mean1 + fraction * delta),
        squares1 + squares2 + n1 * fraction * delta**2,
        products1 + products2 + n1 * fraction * delta * delta.T,
    )
