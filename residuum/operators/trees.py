"""A histogram-based regression tree, grown level by level from sums per node, feature and bin.

Each level requires one scan, whose output size is independent of the row count. Unlike MLlib, the
split thresholds are exact percentiles of the full dataset rather than of a sample.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from fractions import Fraction
from typing import NamedTuple

import numpy as np
from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from residuum.functions import statistics
from residuum.functions.columns import column, quoted, sql_double
from residuum.operators.quantiles import grouped_order_statistics
from residuum.operators.shaping import unpivot_values


class Split(NamedTuple):
    """A split rule: rows with ``feature <= threshold`` go to the left child."""

    feature: str
    threshold: float


@dataclass(frozen=True)
class RegressionTree:
    """A fitted tree rooted at node 1. Internal node ``i`` has children ``2i`` and ``2i + 1``."""

    splits: dict[int, Split]
    means: dict[int, float]

    @classmethod
    def from_dict(cls, data: Mapping) -> RegressionTree:
        splits = {int(node): Split(*split) for node, split in data["splits"].items()}
        return cls(splits, {int(node): mean for node, mean in data["means"].items()})

    def leaf(self) -> Column:
        """Return each row's leaf ID, or null if a feature on its decision path is null."""
        return F.expr(self._descend_sql(1, {node: str(node) for node in self.means}))

    def prediction(self) -> Column:
        """Return the fitted mean of each row's leaf."""
        return F.expr(
            self._descend_sql(1, {n: sql_double(m) for n, m in self.means.items()})
        )

    def with_nodes(self, df: DataFrame) -> DataFrame:
        """Explode each row into one row per ``node`` on its path from root to leaf."""
        levels = range(max(self.means).bit_length())
        path_nodes = F.array(*(F.shiftright("node", level) for level in levels))
        leaf_df = df.withColumn("node", self.leaf())
        return leaf_df.withColumn("node", F.explode_outer(path_nodes)).where("node > 0")

    def _descend_sql(self, node: int, leaf_exprs: Mapping[int, str]) -> str:
        if node not in self.splits:
            return leaf_exprs[node]
        feature = quoted(self.splits[node].feature)
        threshold = sql_double(self.splits[node].threshold)
        left, right = (
            self._descend_sql(2 * node + side, leaf_exprs) for side in (0, 1)
        )
        return f"CASE WHEN {feature} <= {threshold} THEN {left} WHEN {feature} > {threshold} THEN {right} END"


def _candidate_thresholds(df: DataFrame, features: Sequence[str]) -> list[list[float]]:
    """Return the distinct values that bracket percentiles 1 to 99 of each feature."""
    ranks = F.expr(
        "flatten(transform(sequence(1, 99), p -> array((n - 1) * p div 100,"
        " ((n - 1) * p + 99) div 100)))"
    )
    values_df = unpivot_values(df, [column(name) for name in features])
    order_stats = grouped_order_statistics(values_df, "place", "value", ranks).collect()
    return [
        sorted({r.value for r in order_stats if r.group == i})
        for i in range(len(features))
    ]


def _find_best_split(
    counts: np.ndarray, sums: np.ndarray, min_leaf_size: int
) -> tuple[int, int] | None:
    """Return the feature index and last left bin that most reduce squared error, or ``None``."""
    left_count = counts.cumsum(axis=1)
    left_sum = sums.cumsum(axis=1)
    n, total = left_count[:, -1:], left_sum[:, -1:]
    gains = (
        (left_sum - left_count * total / n) ** 2
        * n
        / np.maximum(left_count * (n - left_count), 1)
    )
    gains[(np.minimum(left_count, n - left_count) < min_leaf_size) | (counts == 0)] = 0
    return np.unravel_index(gains.argmax(), gains.shape) if gains.any() else None


def fit_tree(
    df: DataFrame,
    features: Sequence[str],
    target: str,
    max_depth: int = 4,
    min_leaf_fraction: float = 0.01,
) -> RegressionTree | None:
    """Fit a tree up to ``max_depth`` levels deep, ignoring rows with a null feature or target.

    Each leaf holds at least ``min_leaf_fraction`` of the remaining rows. Returns ``None`` if no
    rows remain.
    """
    complete_df = df.dropna(subset=[quoted(name) for name in (*features, target)])
    [(row_count, target_mean)] = complete_df.agg(
        F.count("*"), statistics.mean(column(target))
    ).collect()
    if not row_count:
        return None
    min_leaf_size = max(math.ceil(Fraction(str(min_leaf_fraction)) * row_count), 1)
    tree = RegressionTree({}, {1: target_mean})
    thresholds = _candidate_thresholds(complete_df, features)
    bin_cols = [f"_bin{i}" for i in range(len(features))]
    edges = [
        [-math.inf, *np.nextafter(values, math.inf), math.inf] for values in thresholds
    ]
    binned_df = Bucketizer(
        splitsArray=edges, inputCols=[*features], outputCols=bin_cols
    ).transform(complete_df)

    for level in range(max_depth):
        extra_cols = tree.leaf().alias("node"), (column(target) - target_mean).alias(
            "centred"
        )
        unpivoted_df = unpivot_values(
            binned_df, bin_cols, *extra_cols, data_type="int"
        ).where(F.col("node") >= 2**level)
        totals_df = unpivoted_df.groupBy("node", "place", "value").agg(
            F.count("*"), F.sum("centred")
        )
        histograms = defaultdict(
            lambda: np.zeros((2, len(features), max(map(len, edges))))
        )
        for node, feature_index, bin_index, *bin_stats in totals_df.collect():
            histograms[node][:, feature_index, bin_index] = bin_stats
        for node, histogram in histograms.items():
            if best_split := _find_best_split(*histogram, min_leaf_size):
                feature_index, bin_index = best_split
                tree.splits[node] = Split(
                    features[feature_index], thresholds[feature_index][bin_index]
                )
                for side, child_stats in enumerate(
                    np.split(histogram[:, feature_index], [bin_index + 1], axis=1)
                ):
                    tree.means[2 * node + side] = target_mean + float(
                        child_stats[1].sum() / child_stats[0].sum()
                    )
    return tree
