"""Cluster near-duplicate documents by the weighted Jaccard similarity of their shingles.

Each text is represented as a bag (multiset) of lowercased word shingles, weighted by frequency.

1. Identical bags are collapsed into one node, and BagMinHash LSH bands bucket similar nodes.
2. Each node is compared exactly with the centre of each of its buckets. This takes linear time and
   resolves a group of near-duplicates of any size.
3. If a bucket's remaining nodes still span multiple clusters, an exact prefix filter finds the few
   cross-cluster pairs that could meet the threshold, and those are verified too.

Bucket sizes are therefore uncapped, and no match within a bucket is lost, without an all-pairs join.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from residuum.functions.columns import column
from residuum.llm.arrays import runs, to_list_array, to_struct
from residuum.llm.bag_minhash import compute_band_keys, compute_signatures
from residuum.llm.batches import map_texts
from residuum.llm.components import connected_components
from residuum.llm.documents import (
    join_document_results,
    document_key,
    temp_column_name,
    sanitize_text,
)
from residuum.llm.words import shingle_hashes
from residuum.operators.joins import lookup_join
from residuum.sources.scratch import materialize

_CHUNK_BYTES = 2**19


@dataclass(frozen=True)
class SimilarityConfig:
    """Shingling and LSH settings. Texts match if their similarity is at least ``threshold``.

    The default bands miss about 1 in 20,000 pairs at a similarity of 0.8.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    bands: int = 25
    rows_per_band: int = 5

    def _bags(self, texts: pa.Array) -> tuple[np.ndarray, ...]:
        """Return shingles sorted per text, text offsets, and offsets of runs of equal shingles."""
        shingles, offsets = shingle_hashes(texts, self.shingle_words)
        for start, end in pairwise(offsets.tolist()):
            shingles[start:end].sort()
        is_boundary = np.concatenate([[True], shingles[1:] != shingles[:-1], [True]])
        is_boundary[offsets] = True
        return shingles, offsets, np.flatnonzero(is_boundary)

    def sketch(self, texts: pa.Array) -> pa.StructArray:
        """Compute each bag's exact-match ``digest`` and its LSH ``buckets``, one per band."""
        shingles, offsets, run_offsets = self._bags(texts)
        signatures = compute_signatures(
            shingles[run_offsets[:-1]],
            np.diff(run_offsets),
            np.searchsorted(run_offsets, offsets),
            self.bands * self.rows_per_band,
        )
        buckets = compute_band_keys(signatures, self.bands).ravel()
        return to_struct(
            digest=pa.array(
                [
                    xxh3_128_digest(shingles[start:end])
                    for start, end in pairwise(offsets)
                ]
            ),
            buckets=to_list_array(buckets, np.arange(len(offsets)) * self.bands),
        )

    def units(self, texts: pa.Array) -> pa.ListArray:
        """Convert each bag to a set of numbered shingle occurrences (units).

        The Jaccard similarity of these sets equals the weighted Jaccard similarity of the bags.
        """
        shingles, offsets, run_offsets = self._bags(texts)
        return to_list_array(
            shingles.view(np.int64) + runs(0, np.diff(run_offsets)), offsets
        )

    def reached(self, overlap: Column, size: Column, other_size: Column) -> Column:
        """Check whether two bags with the given overlap and sizes meet the Jaccard threshold."""
        return overlap / (size + other_size - overlap) >= self.threshold


def _bucket_members(nodes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the nodes that share a bucket, and the bucket memberships of non-centre nodes.

    A node's ``standing`` is the total document count of its buckets. It is highest for the text
    that most others resemble, so using that node as the ``centre`` resolves the most matches.
    """
    members = nodes.select("node", "copies", F.explode("buckets").alias("bucket"))
    bucket_sizes = members.groupBy("bucket").agg(
        F.count("*").alias("n"), F.sum("copies").alias("mass")
    )
    collisions = lookup_join(
        members, materialize(bucket_sizes.where("n > 1").drop("n")), "bucket", "inner"
    )
    candidates = materialize(
        collisions.groupBy("node").agg(
            F.sum("mass").alias("standing"), F.collect_list("bucket").alias("buckets")
        )
    )
    members = candidates.select(
        "node", "standing", F.explode("buckets").alias("bucket")
    )
    centre = F.max(F.struct("standing", "node"))["node"].alias("centre")
    centres = materialize(members.groupBy("bucket").agg(centre))
    non_centres = lookup_join(members, centres, "bucket", "inner").where(
        "node != centre"
    )
    return candidates.select("node"), non_centres


def _verify_pairs(
    pairs: DataFrame, bags: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return the (``node``, ``other``) pairs whose exact similarity meets the threshold.

    The skewed side is joined last, directly from storage, so adaptive query execution can split it.
    """
    with_node_bags = materialize(pairs.distinct()).join(bags, "node")
    with_both_bags = with_node_bags.join(bags.toDF("other", "theirs"), "other")
    overlap = F.size(F.array_intersect("units", "theirs"))
    # The explode stops the optimiser from inlining the expensive overlap expression into the filter.
    with_overlap = with_both_bags.withColumn("overlap", F.explode(F.array(overlap)))
    is_match = similarity.reached(F.col("overlap"), F.size("units"), F.size("theirs"))
    return with_overlap.where(is_match).select(*pairs.columns)


def _with_component(df: DataFrame, components: DataFrame) -> DataFrame:
    labelled = lookup_join(df, components, "node")
    return labelled.withColumn("component", F.coalesce("component", "node"))


def _find_unresolved_nodes(non_centres: DataFrame, components: DataFrame) -> DataFrame:
    """Find nodes that share a bucket with a not-yet-compared node from another cluster."""
    labelled = materialize(_with_component(non_centres, components))
    bucket_flags = labelled.groupBy("bucket").agg(
        (F.min("component") < F.max("component")).alias("mixed")
    )
    unresolved = lookup_join(
        labelled, materialize(bucket_flags.where("mixed")), "bucket", "inner"
    )
    return materialize(unresolved.select("node", "component", "standing").distinct())


def _generate_candidate_pairs(
    unresolved: DataFrame, bags: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Generate all cross-cluster pairs that could match, using a positional prefix filter.

    Only units that occur in multiple clusters are considered, rarest first. The overlap of two bags
    is bounded by the units remaining in each (``left``), counting from their first shared unit.
    """
    size, remaining = F.col("size"), F.col("left")
    postings = unresolved.join(bags, "node").select(
        *unresolved.columns,
        F.size("units").alias("size"),
        F.explode("units").alias("unit"),
    )
    unit_stats = postings.groupBy("unit").agg(
        F.count("*").alias("uses"),
        (F.min("component") < F.max("component")).alias("crosses"),
    )
    cross_cluster_postings = postings.join(
        materialize(unit_stats.where("crosses").drop("crosses")), "unit"
    )
    frequency_window = Window.partitionBy("node").orderBy(F.desc("uses"), "unit")
    ranked = cross_cluster_postings.withColumn(
        "left", F.row_number().over(frequency_window)
    )
    prefixes = materialize(
        ranked.where(similarity.reached(remaining, size, remaining)).drop("uses")
    )

    # Nodes in a unit's main cluster are joined only to nodes in other clusters, never to each other.
    main_cluster = F.max(F.struct("standing", "component"))["component"].alias("main")
    prefix_stats = materialize(
        prefixes.groupBy("unit").agg(main_cluster, F.min("size").alias("smallest"))
    )
    candidates = prefixes.join(prefix_stats, "unit").where(
        similarity.reached(remaining, size, F.col("smallest"))
    )
    candidates = materialize(
        candidates.select("unit", "node", "component", "size", "left", "main")
    )
    other_candidates = candidates.drop("main").toDF(
        "unit", "other", "other_class", "other_size", "other_left"
    )
    is_canonical_pair = F.expr("component < other_class OR other_class = main")
    return (
        candidates.where("component != main")
        .join(other_candidates, "unit")
        .where(
            is_canonical_pair
            & similarity.reached(
                F.least(remaining, "other_left"), size, F.col("other_size")
            )
        )
        .select("node", "other")
    )


def find_duplicates(
    docs: DataFrame,
    id_column: str = "doc_id",
    text: str = "text",
    similarity: SimilarityConfig = SimilarityConfig(),
) -> DataFrame:
    """Map each ``document`` in a multi-row cluster to the cluster's smallest key, ``original``."""
    keyed_docs = docs.select(document_key(id_column, text), sanitize_text(text)).toDF(
        "document", "text"
    )
    sketch = map_texts(
        similarity.sketch,
        F.col("text"),
        "digest binary, buckets array<long>",
        _CHUNK_BYTES,
    )
    sketches = materialize(
        keyed_docs.select("document", sketch.alias("s")).select("document", "s.*")
    )
    distinct_bags = sketches.groupBy("digest").agg(
        F.min("document").alias("document"),
        F.count("*").alias("copies"),
        F.first("buckets").alias("buckets"),
    )
    nodes = materialize(
        distinct_bags.withColumn("node", F.monotonically_increasing_id())
    )
    candidates, non_centres = _bucket_members(nodes)

    candidate_docs = materialize(
        lookup_join(nodes.select("node", "document"), candidates, "node", "inner")
    )
    texts = join_document_results(
        keyed_docs, F.col("document"), candidate_docs, "wanted"
    ).select("wanted.node", "text")
    units = map_texts(similarity.units, F.col("text"), "array<long>", _CHUNK_BYTES)
    texts = texts.where(F.col("node").isNotNull()).dropDuplicates(["node"])
    bags = materialize(texts.select("node", units.alias("units")))

    centre_pairs = non_centres.select("node", F.col("centre").alias("other"))
    components = connected_components(_verify_pairs(centre_pairs, bags, similarity))
    if not (unresolved := _find_unresolved_nodes(non_centres, components)).isEmpty():
        pairs = _generate_candidate_pairs(unresolved, bags, similarity)
        if not (edges := materialize(_verify_pairs(pairs, bags, similarity))).isEmpty():
            components = connected_components(components.union(edges))

    labelled = materialize(_with_component(nodes.drop("buckets"), components))
    clusters = labelled.groupBy("component").agg(
        F.min("document").alias("original"), F.sum("copies").alias("rows")
    )
    duplicate_nodes = lookup_join(
        labelled, materialize(clusters.where("rows > 1")), "component", "inner"
    )
    originals = materialize(duplicate_nodes.select("digest", "original"))
    members = lookup_join(sketches.drop("buckets"), originals, "digest", "inner")
    return materialize(members.select("document", "original").distinct())


def label_near_duplicates(
    docs: DataFrame,
    id_column: str = "doc_id",
    text: str = "text",
    similarity: SimilarityConfig = SimilarityConfig(),
) -> DataFrame:
    """Add or overwrite ``class_id`` with the smallest ID in each near-duplicate cluster.

    Clusters are the connected components of matching pairs. Texts are compared without truncation.
    A text shorter than a shingle becomes a single shingle, so it only matches texts with the same
    words. Null, empty and blank texts form one cluster. All rows are returned, including duplicates.
    Null IDs sort last, so ``class_id`` is null only if every ID in the cluster is null. Empty input
    gives an empty result.
    """
    result_column = temp_column_name()
    duplicates = find_duplicates(docs, id_column, text, similarity)
    joined = join_document_results(
        docs, document_key(id_column, text), duplicates, result_column
    )
    class_id = F.coalesce(F.col(result_column)["original"]["id"], column(id_column))
    return joined.withColumn("class_id", class_id).drop(result_column)


def remove_near_duplicates(
    docs: DataFrame,
    id_column: str = "doc_id",
    text: str = "text",
    similarity: SimilarityConfig = SimilarityConfig(),
) -> DataFrame:
    """Keep the row with the smallest ID in each cluster from :func:`label_near_duplicates`.

    Rows are returned unchanged. Ties are broken by text hash, then by a hash of the whole row.
    """
    result_column = temp_column_name()
    rank_column = temp_column_name()
    duplicates = find_duplicates(docs, id_column, text, similarity)
    joined = join_document_results(
        docs, document_key(id_column, text), duplicates, result_column
    )
    original = F.col(result_column)["original"]
    dedup_window = Window.partitionBy(original).orderBy(
        F.xxhash64(F.to_json(F.struct(*map(column, docs.columns))))
    )
    originals = (
        joined.where(F.col(result_column)["document"] == original)
        .withColumn(rank_column, F.row_number().over(dedup_window))
        .where(F.col(rank_column) == 1)
    )
    return (
        joined.where(F.col(result_column).isNull())
        .union(originals.drop(rank_column))
        .drop(result_column)
    )
