"""Executor-side nearest-neighbour kernels: NN-descent and beam search within one shard."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa

from residuum.llm.arrays import (
    from_list_array,
    lengths_to_offsets,
    lengths_to_row_indices,
    runs,
    splitmix64,
    to_list_array,
)

# Maximum number of candidates generated for each member of a neighbourhood per iteration.
_CANDIDATES_PER_NODE = 4
# Number of extra random edges per node, which let a search escape isolated clusters.
_LONG_RANGE_EDGES = 3
_ENTRY_POINTS = 32

_CENTRE_BATCH_SIZE = 64
_SEARCH_BATCH_SIZE = 32


def _to_matrix(vectors: pa.ChunkedArray) -> np.ndarray:
    return (
        from_list_array(vectors.combine_chunks())[0]
        .astype(np.float64)
        .reshape(len(vectors), -1)
    )


def _rescale_to_float32(points: np.ndarray, *others: np.ndarray) -> list[np.ndarray]:
    """Return float32 copies for computing approximate distances.

    All arrays get the same shift and scale, chosen so that ``points`` fits single precision.
    """
    sample = points[:: 1 + len(points) // 256]
    centre = np.median(sample, axis=0)
    scale = np.median(np.abs(sample - centre).max(axis=1)) or 1.0
    return [
        ((x - centre) / scale).clip(-1e15, 1e15).astype(np.float32)
        for x in (points, *others)
    ]


def _random_nodes(seeds: np.ndarray, count: int, num_nodes: int) -> np.ndarray:
    hashes = splitmix64(
        splitmix64(seeds.astype(np.uint64))[:, None] + np.arange(count, dtype=np.uint64)
    )
    return (hashes % np.uint64(max(num_nodes, 1))).astype(np.int64)


def _top_k_indices_per_group(
    groups: np.ndarray, sort_keys: np.ndarray, k: int
) -> np.ndarray:
    """Return the indices of the ``k`` smallest keys in each group, ordered by group and key."""
    order = sort_keys.argsort()
    downcast_groups = groups.astype(np.min_scalar_type(groups.max()))
    return order[downcast_groups[order].argsort(kind="stable")][
        runs(0, np.bincount(groups)) < k
    ]


def _kth_distances(groups: np.ndarray, distances: np.ndarray, k: int) -> np.ndarray:
    """Return each group's k-th distance, or infinity if it has fewer than ``k`` entries.

    The inputs must already be filtered and ordered by :func:`_top_k_indices_per_group`.
    """
    sizes = np.bincount(groups)
    return np.where(sizes == k, distances[sizes.cumsum() - 1], np.inf)


def _is_first_occurrence(sorted_values: np.ndarray) -> np.ndarray:
    return np.diff(sorted_values, prepend=-1) > 0


def _distinct(values: np.ndarray) -> np.ndarray:
    """Return the sorted distinct values. Much faster than ``np.unique`` on integers."""
    sorted_values = np.sort(values, axis=None)
    return sorted_values.compress(_is_first_occurrence(sorted_values))


def _pad_ragged_indices(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return an index matrix and validity mask for ragged rows. Padding repeats the last index."""
    is_valid = np.arange(lengths.max()) < lengths[:, None]
    return (
        lengths_to_offsets(lengths)[:-1, None] + np.cumsum(is_valid, axis=1) - 1,
        is_valid,
    )


def _build_neighbourhoods(
    edges: np.ndarray, is_new: np.ndarray, n: int, degree: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each node's forward edges and sampled reverse edges, with flags marking the new ones.

    Reverse edges are sampled by hash, new ones first, up to ``2 * degree`` total edges per node.
    Taking the nearest would exclude outliers from every neighbourhood. Edges are encoded as
    ``node * n + neighbour``, where ``n`` is the number of nodes.
    """
    all_edges = np.concatenate([edges, edges % n * n + edges // n])
    hashes = splitmix64(edges.astype(np.uint64)) / 2.0**64
    sampled = _top_k_indices_per_group(
        all_edges // n, np.concatenate([hashes, hashes + 2 - is_new]), 2 * degree
    )
    flagged_edges = np.sort((2 * all_edges + np.tile(~is_new, 2))[sampled])
    flagged_edges = flagged_edges[_is_first_occurrence(flagged_edges >> 1)]
    return flagged_edges >> 1, flagged_edges & 1 == 0


def _local_join(
    points: np.ndarray, edges: np.ndarray, is_new: np.ndarray, radii: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield candidate edges and their squared distances from the NN-descent local join.

    Each member of a neighbourhood is paired with the nearest other members within its radius. At
    least one member of each pair must be new.
    """
    centres, members = np.divmod(edges, len(points))
    splits = range(_CENTRE_BATCH_SIZE, len(points), _CENTRE_BATCH_SIZE)
    for indices, is_valid in zip(
        *(np.split(x, splits) for x in _pad_ragged_indices(np.bincount(centres)))
    ):
        nodes = members[indices]
        is_old = ~is_new[indices]
        width = indices.shape[1]
        vectors = points.take(nodes, axis=0)
        vectors -= vectors[:, :1].copy()
        sq_norms = np.where(
            is_valid, np.einsum("bij,bij->bi", vectors, vectors), np.inf
        )
        scores = (-2 * vectors) @ vectors.swapaxes(1, 2)
        scores += sq_norms[:, None, :]
        old_penalty = np.where(is_old, np.float32(np.inf), np.float32(0))
        scores += np.minimum(old_penalty[:, :, None], old_penalty[:, None, :])
        scores[:, range(width), range(width)] = np.inf

        scores = scores.reshape(-1, width)
        nodes = nodes.ravel()
        sq_norms = sq_norms.ravel()
        rows, radius = np.arange(len(nodes)), radii[nodes]
        for _ in range(_CANDIDATES_PER_NODE):
            nearest = scores.argmin(axis=1)
            sq_dists = scores[np.arange(len(rows)), nearest] + sq_norms[rows]
            in_radius = np.flatnonzero(sq_dists < radius[rows])
            rows = rows[in_radius]
            nearest = nearest[in_radius]
            scores = scores.take(in_radius, axis=0)
            scores[np.arange(len(rows)), nearest] = np.inf
            yield nodes[rows] * len(points) + nodes[
                rows // width * width + nearest
            ], sq_dists[in_radius]


def _nn_descent(points: np.ndarray, degree: int, tolerance: float) -> np.ndarray:
    """Build an approximate k-NN graph by iteratively comparing neighbours of neighbours."""
    n = len(points)
    nodes = np.arange(len(points))[:, None]
    edges = _distinct(
        nodes * n + (nodes + 1 + _random_nodes(nodes[:, 0], degree, n - 1)) % n
    )
    distances = np.full(len(edges), np.inf, np.float32)
    is_new = np.ones(len(edges), bool)
    update_rate = 1.0
    while update_rate > tolerance:
        radii = _kth_distances(edges // n, distances, degree)
        num_existing = len(edges)
        candidates = _local_join(
            points, *_build_neighbourhoods(edges, is_new, n, degree), radii
        )
        edges, distances = map(np.concatenate, zip((edges, distances), *candidates))
        # Use the index as a tie-breaker so existing edges sort before duplicate candidates.
        edges, indices = np.divmod(
            np.sort(edges * len(edges) + np.arange(len(edges))), len(edges)
        )
        is_first = _is_first_occurrence(edges)
        edges = edges[is_first]
        indices = indices[is_first]
        top_k = _top_k_indices_per_group(edges // n, distances[indices], degree)
        edges = edges[top_k]
        distances = distances[indices[top_k]]
        is_new = indices[top_k] >= num_existing
        update_rate = is_new.sum() / (n * degree)
    return _build_neighbourhoods(edges, is_new, n, degree)[0]


def build_shard_graph(shard: pa.Table, degree: int, tolerance: float) -> pa.Table:
    """Build a shard's graph as ``node``, ``vector`` and an intra-shard adjacency list, ``links``."""
    shard = shard.select(["node", "vector"]).sort_by("node")
    n, nodes = len(shard), np.arange(len(shard))
    knn_edges = _nn_descent(
        *_rescale_to_float32(_to_matrix(shard["vector"])), degree, tolerance
    )
    # Linking each node to the next forms a ring, which makes every node reachable.
    long_range = np.column_stack(
        [_random_nodes(~nodes, _LONG_RANGE_EDGES, n), (nodes + 1) % n]
    )
    src, dst = np.divmod(
        _distinct(np.append(knn_edges, nodes[:, None] * n + long_range)), n
    )
    links = to_list_array(
        shard["node"].to_numpy()[dst], lengths_to_offsets(np.bincount(src))
    )
    return shard.append_column("links", links)


def _beam_search(
    points: np.ndarray,
    links: np.ndarray,
    queries: np.ndarray,
    entry_points: np.ndarray,
    width: int,
) -> list[np.ndarray]:
    """Return each query's beam, expanding it until no closer nodes are found."""
    n = len(points)
    offsets = np.arange(len(queries) + 1, dtype=np.int32) * len(points)
    unvisited = np.ones(offsets[-1], bool)
    radii = np.full(len(queries), np.inf, np.float32)
    # Each (query, node) pair is encoded as ``query_index * n + node``.
    beam = np.zeros(0, np.int32)
    distances = np.zeros(0, np.float32)
    candidates = (offsets[:-1, None] + entry_points).astype(np.int32).ravel()
    while len(frontier := _distinct(candidates.compress(unvisited.take(candidates)))):
        unvisited[frontier] = False
        sq_dists = np.empty(len(frontier), np.float32)
        splits = frontier.searchsorted(offsets)
        for query, offset, (start, end) in zip(
            queries, offsets, pairwise(splits.tolist())
        ):
            if start < end:
                diffs = points.take(frontier[start:end] - offset, axis=0)
                diffs -= query
                np.vecdot(diffs, diffs, out=sq_dists[start:end])
        in_radius = np.flatnonzero(sq_dists < radii.repeat(np.diff(splits)))
        num_existing = len(beam)
        beam = np.append(beam, frontier[in_radius])
        distances = np.append(distances, sq_dists[in_radius])
        top_k = _top_k_indices_per_group(beam // n, distances, width)
        beam, distances = beam[top_k], distances[top_k]
        radii = _kth_distances(beam // n, distances, width)
        query_indices, nodes = np.divmod(beam[top_k >= num_existing], n)
        candidates = (offsets[query_indices, None] + links.take(nodes, axis=0)).ravel()
    return np.split(beam % n, np.bincount(beam // n).cumsum()[:-1])


def search_shard(
    shard: pa.Table, searches: pa.Table, width: int, count: int
) -> pa.Table:
    """Return the ``count`` nearest nodes in the beam of each ``search``, including ties.

    The entry points are random nodes seeded by the search's ``hash``, plus its ``own`` node if that
    is in this shard. The full beam is re-ranked in double precision using the original vectors.
    """
    result_nodes = [np.zeros(0, np.int64)]
    result_dists = [np.zeros(0)]
    if len(searches):
        shard = shard.sort_by("node")
        nodes = shard["node"].to_numpy()
        points = _to_matrix(shard["vector"])
        dst, offsets = from_list_array(shard["links"].combine_chunks())
        links = nodes.searchsorted(dst).astype(np.int32)[
            _pad_ragged_indices(np.diff(offsets))[0]
        ]
        queries = _to_matrix(searches["target"])
        own_nodes = searches["own"].fill_null(0).to_numpy()
        random_entries = _random_nodes(
            searches["hash"].to_numpy(), _ENTRY_POINTS, len(nodes)
        )
        entry_points = np.column_stack(
            [random_entries, nodes.searchsorted(own_nodes) % len(nodes)]
        )
        points_f32, queries_f32 = _rescale_to_float32(points, queries)
        for start in range(0, len(queries), _SEARCH_BATCH_SIZE):
            batch = slice(start, start + _SEARCH_BATCH_SIZE)
            beams = _beam_search(
                points_f32, links, queries_f32[batch], entry_points[batch], width
            )
            for query, beam in zip(queries[batch], beams):
                # cumsum fixes the summation order, so results are reproducible across CPUs.
                distances = np.sqrt(((points[beam] - query) ** 2).cumsum(axis=1)[:, -1])
                is_top_k = distances <= np.sort(distances)[:count][-1]
                result_nodes.append(nodes[beam[is_top_k]])
                result_dists.append(distances[is_top_k])
    search_ids = searches["search"].take(
        lengths_to_row_indices(np.array([len(x) for x in result_nodes[1:]], np.int64))
    )
    return pa.table(
        {
            "search": search_ids,
            "node": np.concatenate(result_nodes),
            "distance": np.concatenate(result_dists),
        }
    )
