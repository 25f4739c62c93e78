"""Approximate nearest neighbours using greedy search on an NN-descent graph (Dong et al., 2011).

Vectors are randomly partitioned into shards of bounded size, and edges never cross shards. Each
vector is therefore shuffled once for all NN-descent iterations, and each query once per shard
rather than once per visited node. Every query searches every shard, and the results are merged.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from residuum.functions.columns import column
from residuum.llm import _graph_kernel
from residuum.llm.batches import map_partitions, prepare_workers
from residuum.operators.ordering import sort_into_blocks
from residuum.sources.scratch import materialize

# Per-task limits on vectors and total vector components, applied separately to nodes and queries.
TASK_VECTORS, TASK_COMPONENTS = 2**15, 2**22

# Smaller tables still use up to _FEW_SHARDS shards, provided each gets at least _SMALL_SHARD nodes.
_FEW_SHARDS, _SMALL_SHARD = 12, 2**12

# Number of queries sampled to estimate recall.
RECALL_SAMPLE_SIZE = 200


def filter_valid_vectors(df: DataFrame, id_column: str, vector: str) -> DataFrame:
    """Return ``id`` and ``vector`` for rows with a non-null ID and a finite, non-zero vector."""
    values = column(vector)
    is_finite = F.forall(values, lambda x: F.abs(x) < float("inf"))
    valid_rows = df.where(
        column(id_column).isNotNull() & is_finite & F.exists(values, lambda x: x != 0)
    )
    return valid_rows.select(column(id_column).alias("id"), values.alias("vector"))


def _top_k_per_group(
    df: DataFrame, k: int, group_by: list[str], order_by: list[str | Column]
) -> DataFrame:
    """Return the top ``k`` rows per group with their ``rank``. Spark prunes before the shuffle."""
    rank = F.row_number().over(Window.partitionBy(*group_by).orderBy(*order_by))
    return df.withColumn("rank", rank).where(F.col("rank") <= k)


def _parts(num_vectors: int, dimensions: int) -> int:
    """Return the number of partitions needed to stay within the per-task limits."""
    return math.ceil(
        max(1, num_vectors / TASK_VECTORS, num_vectors * dimensions / TASK_COMPONENTS)
    )


def _group_by_task(df: DataFrame, task_id: Column, num_tasks: int) -> GroupedData:
    """Group rows by task ID, one group per partition. Hashing so few keys would cause skew."""
    prepare_workers(df.sparkSession)
    return (
        df.withColumn("task", task_id.cast("int"))
        .repartitionById(num_tasks, "task")
        .groupBy("task")
    )


def _with_vector_hash(df: DataFrame, vector: str) -> DataFrame:
    """Add the vector's ``hash``, used as a leading sort key to avoid comparing arrays."""
    return df.withColumn("hash", F.xxhash64(vector))


def _replicate_rows(df: DataFrame, index_column: str, num_copies: int) -> DataFrame:
    return df.withColumn(
        index_column, F.explode(F.sequence(F.lit(0), F.lit(num_copies - 1)))
    )


@dataclass(frozen=True)
class NeighbourGraph:
    """A sharded nearest-neighbour graph index.

    The materialized ``table`` has one ``node`` per distinct ``vector``, with its adjacency list in
    ``links``. ``members`` has the ``id`` and ``vector`` of all indexed rows. A node belongs to shard
    ``node % shards``.
    """

    table: DataFrame
    members: DataFrame
    size: int
    dimensions: int
    shards: int


def build_graph(
    df: DataFrame,
    id_column: str = "vec_id",
    vector: str = "embedding",
    degree: int = 20,
    tolerance: float = 0.1,
) -> NeighbourGraph:
    """Build the graph index. Identical vectors share a node, so duplicates cannot dominate it.

    Each node starts with ``degree`` random neighbours in its shard. NN-descent stops after the first
    iteration that replaces at most a ``tolerance`` fraction of the shard's edges. The graph need not
    be exact, because :func:`search` compensates with a wider beam.

    Rows with a null ID are skipped, as are vectors that are null, empty or all zero, contain a null
    or non-finite component, or differ from the most common length. Empty input gives an empty
    graph. Other columns are ignored.
    """
    valid_rows = filter_valid_vectors(df, id_column, vector)
    length_counts = valid_rows.groupBy(F.size("vector").alias("size")).count()
    dimensions = next(
        (row.size for row in length_counts.orderBy(F.desc("count"), "size").take(1)), 0
    )
    members = materialize(valid_rows.where(F.size("vector") == dimensions).distinct())
    numbered = sort_into_blocks(
        members.select("vector").distinct(), [F.xxhash64("vector")]
    )
    nodes = materialize(
        numbered.select((F.col("position") - 1).alias("node"), "vector")
    )
    num_nodes = nodes.count()
    num_shards = max(
        _parts(num_nodes, dimensions), min(_FEW_SHARDS, num_nodes // _SMALL_SHARD)
    )
    adjacency = _group_by_task(
        nodes, F.col("node") % num_shards, num_shards
    ).applyInArrow(
        lambda shard: _graph_kernel.build_shard_graph(shard, degree, tolerance),
        f"{nodes.schema.toDDL()}, links array<long>",
    )
    return NeighbourGraph(
        materialize(adjacency), members, num_nodes, dimensions, num_shards
    )


def _init_searches(queries: DataFrame, graph: NeighbourGraph) -> DataFrame:
    """Give each distinct ``target`` a ``search`` ID and its matching node (``own``), if any."""
    nodes = graph.table.select(
        F.col("vector").alias("target"), F.col("node").alias("own")
    )
    targets = _with_vector_hash(queries.select("target").distinct(), "target")
    searches = targets.join(
        _with_vector_hash(nodes, "target"), ["hash", "target"], "left"
    )
    return searches.withColumn("search", F.monotonically_increasing_id())


def _get_node_members(graph: NeighbourGraph, max_ids: int) -> DataFrame:
    """Return each ``node`` with the ``max_ids`` smallest IDs that share its vector."""
    join_keys = ["hash", "vector"]
    smallest_ids = _top_k_per_group(
        _with_vector_hash(graph.members, "vector"), max_ids, join_keys, ["id"]
    )
    return smallest_ids.join(
        _with_vector_hash(graph.table, "vector"), join_keys
    ).select("node", "id")


def _find_nearest_nodes(
    searches: DataFrame, graph: NeighbourGraph, beam_width: int, k: int
) -> DataFrame:
    """Return the ``k`` nearest nodes found by each search across all shards, including ties.

    Shards are random samples, so ``beam_width`` is split evenly between them.
    """
    num_shards = graph.shards
    num_groups = _parts(searches.count(), graph.dimensions)
    nodes = _replicate_rows(graph.table, "group", num_groups).withColumn(
        "shard", F.col("node") % num_shards
    )
    queries = _replicate_rows(searches, "shard", num_shards).withColumn(
        "group", F.pmod("hash", F.lit(num_groups))
    )
    task_id = F.col("group") * num_shards + F.col("shard")
    shard_beam_width = math.ceil(beam_width / num_shards)
    nodes, queries = (
        _group_by_task(df, task_id, num_groups * num_shards) for df in (nodes, queries)
    )
    candidates = nodes.cogroup(queries).applyInArrow(
        lambda shard, shard_queries: _graph_kernel.search_shard(
            shard, shard_queries, shard_beam_width, k
        ),
        "search long, node long, distance double",
    )
    rank = F.rank().over(Window.partitionBy("search").orderBy("distance"))
    return candidates.withColumn("place", rank).where(F.col("place") <= k)


def search(
    graph: NeighbourGraph,
    queries: DataFrame,
    k: int = 10,
    id_column: str = "vec_id",
    vector: str = "embedding",
    beam_width: int = 400,
    min_recall: float = 0.95,
) -> DataFrame:
    """Find the approximate ``k`` nearest neighbours of each query, excluding its own ID.

    Beam search keeps the nearest nodes seen so far and follows their edges until none leads closer.
    The width starts at ``beam_width`` and doubles until a sample of the queries reaches
    ``min_recall`` (see :func:`measure_recall`), or until the beam covers the whole graph and the
    search is exact. All queries then use that width. The default ``min_recall`` leaves a margin so
    that recall over all queries reaches 0.9.

    The result has ``query_id``, a one-based ``rank``, the neighbour's ID, and the Euclidean distance
    as ``score``. Ties are broken by the smaller ID, and duplicate rows count once. If an ID has
    multiple vectors, the closest pair is used. Queries that are invalid for the index return no rows.
    """
    valid_queries = filter_valid_vectors(queries, id_column, vector).where(
        F.size("vector") == graph.dimensions
    )
    valid_queries = materialize(valid_queries.distinct().toDF("query_id", "target"))
    searches = materialize(_init_searches(valid_queries, graph))
    members = materialize(_get_node_members(graph, k + 1))
    query_searches = _with_vector_hash(valid_queries, "target").join(
        searches, ["hash", "target"]
    )
    query_searches = materialize(query_searches.select("query_id", "search"))
    [(max_vectors_per_id,)] = (
        members.groupBy("id").count().agg(F.max("count")).collect()
    )

    def find_top_k(search_subset: DataFrame, width: int) -> DataFrame:
        nodes = _find_nearest_nodes(
            search_subset, graph, width, (k + 1) * (max_vectors_per_id or 1)
        )
        candidates = (
            nodes.join(members, "node")
            .join(query_searches, "search")
            .where("id != query_id")
        )
        scores = candidates.groupBy("query_id", "id").agg(
            F.min("distance").alias("score")
        )
        return materialize(_top_k_per_group(scores, k, ["query_id"], ["score", "id"]))

    width = max(beam_width, (k + 1) * graph.shards)
    if width < graph.size:
        sample_queries = materialize(
            valid_queries.join(
                _sample_query_ids(valid_queries, RECALL_SAMPLE_SIZE), "query_id"
            )
        )
        bounds = _compute_exact_knn_bounds(graph, sample_queries, k)
        sample_searches = materialize(
            searches.join(
                _with_vector_hash(sample_queries, "target"), ["hash", "target"], "semi"
            )
        )
        while (
            width < graph.size
            and _compute_recall(find_top_k(sample_searches, width), bounds, k)
            < min_recall
        ):
            width *= 2
    return find_top_k(searches, width).select(
        "query_id", "rank", F.col("id").alias(id_column), "score"
    )


def measure_recall(
    graph: NeighbourGraph,
    result: DataFrame,
    k: int = 10,
    sample_size: int = RECALL_SAMPLE_SIZE,
    queries: DataFrame | None = None,
) -> float:
    """Estimate the recall@k of a :func:`search` result.

    Up to ``sample_size`` of its queries are compared with every indexed row, batch by batch. Their
    vectors come from ``queries`` (two columns: ID and vector) if given, otherwise from the indexed
    rows. A neighbour counts as a hit if it is no farther than the true k-th nearest ID. Recall is 1
    if there are no neighbours.
    """
    query_vectors = (graph.members if queries is None else queries).toDF(
        "query_id", "target"
    )
    sample_queries = query_vectors.join(
        _sample_query_ids(result, sample_size), "query_id"
    )
    return _compute_recall(
        result, _compute_exact_knn_bounds(graph, sample_queries, k), k
    )


def _sample_query_ids(queries: DataFrame, sample_size: int) -> DataFrame:
    ids = queries.select("query_id").distinct()
    return F.broadcast(ids.orderBy(F.xxhash64("query_id")).limit(sample_size))


def _compute_exact_knn_bounds(
    graph: NeighbourGraph, queries: DataFrame, k: int
) -> dict:
    """Map each ``query_id`` to the maximum distance and count of its brute-force top ``k``."""
    query_rows = queries.dropDuplicates(["query_id"]).collect()

    def scan_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors = (
                batch["vector"]
                .flatten()
                .to_numpy()
                .reshape(len(batch), -1)
                .astype(np.float64)
            )
            encoded_ids = batch["id"].dictionary_encode()
            ids = encoded_ids.dictionary.to_numpy(zero_copy_only=False)
            id_indices = encoded_ids.indices.to_numpy()
            for query_index, (query_id, target) in enumerate(query_rows):
                min_distances = np.full(len(ids), np.inf)
                np.minimum.at(
                    min_distances, id_indices, np.linalg.norm(vectors - target, axis=1)
                )
                candidates = np.flatnonzero(ids != query_id)
                top_k = candidates[min_distances[candidates].argsort()[:k]]
                arrays = [
                    np.full(len(top_k), query_index),
                    encoded_ids.dictionary.take(top_k),
                    min_distances[top_k],
                ]
                yield pa.record_batch(arrays, ["probe", "id", "distance"])

    id_type = graph.members.schema["id"].dataType.simpleString()
    batch_top_k = map_partitions(
        scan_partition, graph.members, f"probe long, id {id_type}, distance double"
    )
    distances = batch_top_k.groupBy("probe", "id").agg(
        F.min("distance").alias("distance")
    )
    nearest = _top_k_per_group(distances, k, ["probe"], ["distance"])
    ground_truth = nearest.groupBy("probe").agg(F.max("distance"), F.count("*"))
    return {
        query_rows[query_index].query_id: bounds
        for query_index, *bounds in ground_truth.collect()
    }


def _compute_recall(result: DataFrame, bounds: dict, k: int) -> float:
    retrieved = result.where(
        F.col("query_id").isin(list(bounds)) & (F.col("rank") <= k)
    ).collect()
    hits = sum(row.score <= bounds[row.query_id][0] * (1 + 1e-12) for row in retrieved)
    return hits / sum(count for _, count in bounds.values()) if bounds else 1.0
