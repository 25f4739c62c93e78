"""BagMinHash (Ertl, 2018) signatures for estimating weighted Jaccard similarity.

Each unit of an element's weight drives a Poisson process whose points are assigned to random
signature components. Each component stores its minimum arrival time. Units are grouped into the
ranges (0, 1], (1, 2], (2, 4], (4, 8] and so on. Each range is sampled as one process and bisected
only when a point must be attributed to a unit. The cost is therefore logarithmic in the weight, and
a process is pruned as soon as it can no longer affect the signature.

Random draws are hashes of the element and the path to the point, and times are integers, so a
bag's signature is deterministic and independent of batching.
"""

from __future__ import annotations

import math
from typing import NamedTuple

import numpy as np

from residuum.llm.arrays import (
    lengths_to_offsets,
    lengths_to_row_indices,
    runs,
    splitmix64,
)

_TICKS_PER_UNIT = 2**44
_INFINITE_TIME = np.iinfo(np.int64).max


class _PoissonProcesses(NamedTuple):
    """A batch of processes, each over ``span`` weight units with the first ``held`` in its bag."""

    bag: np.ndarray
    span: np.ndarray
    held: np.ndarray
    draw: np.ndarray
    time: np.ndarray

    def where(self, condition: np.ndarray) -> _PoissonProcesses:
        indices = np.flatnonzero(condition)
        return _PoissonProcesses(*(field[indices] for field in self))


def _concatenate(*parts: _PoissonProcesses) -> _PoissonProcesses:
    return _PoissonProcesses(*map(np.concatenate, zip(*parts)))


def _waiting_time(draw: np.ndarray, rate: np.ndarray | int) -> np.ndarray:
    uniform = ((draw >> np.uint64(16)).view(np.int64) + 1) * 2.0**-48
    return (np.log(uniform) * (-_TICKS_PER_UNIT / rate)).astype(np.int64)


def _update_signatures(
    signatures: np.ndarray, bag: np.ndarray, draw: np.ndarray, time: np.ndarray
) -> None:
    signature_size = signatures.shape[1]
    component = ((draw.view(np.int64) & 0xFFFF) * signature_size) >> 16
    np.minimum.at(signatures.ravel(), bag * signature_size + component, time)


def _create_root_processes(
    bag: np.ndarray, elements: np.ndarray, weights: np.ndarray
) -> _PoissonProcesses:
    parts, lower_bound = [], 0
    while len(bag):
        span = np.full(len(bag), max(lower_bound, 1))
        draw = splitmix64(splitmix64(elements) + np.uint64(lower_bound))
        parts.append(
            _PoissonProcesses(
                bag, span, weights - lower_bound, draw, _waiting_time(draw, span)
            )
        )
        lower_bound += max(lower_bound, 1)
        remaining = np.flatnonzero(weights > lower_bound)
        bag = bag[remaining]
        elements = elements[remaining]
        weights = weights[remaining]
    return _concatenate(*parts)


def _split_into_unit_processes(
    processes: _PoissonProcesses, horizon: np.ndarray
) -> _PoissonProcesses:
    """Bisect processes into units, keeping those in the bag with a point before its time horizon.

    The point is assigned to either half with equal probability. The process is memoryless, so the
    other half restarts from the current time.
    """
    unit_processes = []
    while len(processes.bag):
        is_active = (processes.time < horizon[processes.bag]) & (processes.held > 0)
        unit_processes.append(processes.where(is_active & (processes.span == 1)))
        bag, span, held, draw, time = processes.where(is_active & (processes.span > 1))
        half_span = span // 2
        split_draw = splitmix64(draw + span.astype(np.uint64))
        is_upper = (split_draw & np.uint64(1)).view(np.int64)
        next_draw = splitmix64(split_draw)
        next_time = time + _waiting_time(next_draw, half_span)
        processes = _concatenate(
            _PoissonProcesses(bag, half_span, held - half_span * is_upper, draw, time),
            _PoissonProcesses(
                bag, half_span, held - half_span * (1 - is_upper), next_draw, next_time
            ),
        )
    return _concatenate(*unit_processes)


def _simulate_processes(
    processes: _PoissonProcesses, horizon: np.ndarray, signatures: np.ndarray
) -> None:
    """Update signatures with each unit's points up to the horizon, batched by expected count."""
    bag = processes.bag
    time = processes.time
    rng_state = splitmix64(~processes.draw)
    _update_signatures(signatures, bag, processes.draw, time)
    while len(bag):
        counts = (horizon[bag] - time) // _TICKS_PER_UNIT + 1
        process_indices = lengths_to_row_indices(counts)
        offsets = lengths_to_offsets(counts)
        draws = splitmix64(rng_state[process_indices] + runs(0, counts).view(np.uint64))
        elapsed = lengths_to_offsets(_waiting_time(draws, 1))
        times = (time - elapsed[offsets[:-1]])[process_indices] + elapsed[1:]
        _update_signatures(signatures, bag[process_indices], draws, times)
        time = times[offsets[1:] - 1]
        rng_state = rng_state + counts.view(np.uint64)
        active = np.flatnonzero(time < horizon[bag])
        bag = bag[active]
        time = time[active]
        rng_state = rng_state[active]


def compute_signatures(
    elements: np.ndarray, weights: np.ndarray, offsets: np.ndarray, signature_size: int
) -> np.ndarray:
    """Compute one signature row of ``signature_size`` components for each non-empty bag.

    Elements must be distinct uint64 values within a bag, and weights must be positive integers.
    """
    roots = _create_root_processes(
        lengths_to_row_indices(np.diff(offsets)), elements, weights
    )
    signatures = np.full((len(offsets) - 1, signature_size), _INFINITE_TIME)
    # Most bags fill every component within this horizon. The rest retry with the horizon doubled.
    num_points = signature_size * (math.log(signature_size) + 2.5)
    horizon = (
        num_points * _TICKS_PER_UNIT / np.add.reduceat(weights, offsets[:-1])
    ).astype(np.int64)
    while len(roots.bag):
        _simulate_processes(
            _split_into_unit_processes(roots, horizon), horizon, signatures
        )
        roots = roots.where((signatures.max(1) >= horizon)[roots.bag])
        horizon *= 2
    return signatures


def compute_band_keys(signatures: np.ndarray, num_bands: int) -> np.ndarray:
    """Hash each LSH band of consecutive components, along with its index, to a 64-bit key."""
    keys = np.tile(
        splitmix64(np.arange(num_bands, dtype=np.uint64)), (len(signatures), 1)
    )
    for component in (
        signatures.view(np.uint64).reshape(len(signatures), num_bands, -1).T
    ):
        keys = splitmix64(keys ^ component.T)
    return keys.view(np.int64)
