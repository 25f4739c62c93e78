"""Connected components of a graph stored as an edge list."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from residuum.operators.joins import lookup_join
from residuum.sources.scratch import materialize


def connected_components(edge_list: DataFrame) -> DataFrame:
    """Map each ``node`` to the smallest node in its ``component``. That root has no output row.

    ``edge_list`` has two integer columns. Each iteration sets a node's parent to its smallest
    neighbour, redirects parent edges to the grandparent, and redirects all other edges to the
    parents of their endpoints (based on Liu and Tarjan, 2019). Path lengths halve until every
    component is a star. Parents are computed by aggregation and attached with salted joins, so
    high-degree nodes do not cause task skew.
    """
    src, dst = edge_list.columns
    edges = edge_list.select(
        F.greatest(src, dst).alias("node"), F.least(src, dst).alias("component")
    )
    edges = materialize(edges.where("node > component"))
    while True:
        parents = materialize(
            edges.groupBy("node").agg(F.min("component").alias("parent"))
        )
        joined = lookup_join(edges, parents, "node", "inner")
        joined = lookup_join(joined, parents.toDF("component", "above"), "component")
        new_src = F.expr("if(component = parent, node, parent)")
        new_dst = F.coalesce("above", "component")
        has_changed = (new_src != F.col("node")) | F.col("above").isNotNull()
        edges = materialize(
            joined.where(new_src != new_dst)
            .groupBy(
                F.greatest(new_src, new_dst).alias("node"),
                F.least(new_src, new_dst).alias("component"),
            )
            .agg(F.max(has_changed).alias("moved"))
        )
        if edges.where("moved").isEmpty():
            return edges.drop("moved")
