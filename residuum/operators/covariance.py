"""Single-pass means and co-moments of many columns, used for correlation and linear regression."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from residuum.functions import statistics
from residuum.functions.columns import column, double, quoted
from residuum.operators import _moment_kernel

# Maximum number of groups collected to the driver. Exceeding it raises instead of truncating.
MAX_GROUPS = 10_000


def moment_matched_values(value: Column) -> Column:
    """Aggregate to at most three (value, weight) pairs that preserve the moments and null count.

    Two values lie one standard deviation either side of the mean. Paired with columns that are
    constant in the group, they give the same :func:`pairwise_moments` as the original rows.
    """
    n, mean = F.count(value), statistics.mean(value)
    stddev = F.sqrt(F.try_divide(statistics.squared_deviations(value), n))
    lower_weight = F.when(stddev > 0, n / 2).otherwise(0.0)
    null_count = F.count("*") - n
    pairs = [
        (mean - stddev, lower_weight),
        (mean + stddev, n - lower_weight),
        (double(None), null_count),
    ]
    entries = [
        F.struct(x.alias("value"), w.cast("double").alias("weight")) for x, w in pairs
    ]
    return F.filter(F.array(*entries), lambda entry: entry["weight"] > 0)


def pairwise_moments(
    df: DataFrame, values: Sequence[Column], weight: str | None = None
) -> DataFrame:
    """Compute the moments of each pair of expressions over rows where both are non-null.

    Returns one row per index pair ``a <= b`` that has such rows: ``n``, ``mean_a``, ``mean_b``, the
    centred sums ``squares_a`` and ``squares_b`` (exactly 0 for a constant), and ``products``.
    Each partition contributes one row per pair to the shuffle, regardless of its size. ``weight``
    names an optional column of positive frequency weights.
    """
    inputs = [column(weight) if weight else F.lit(1), *values]
    input_df = df.select(
        *(value.cast("double").alias(f"x{i}") for i, value in enumerate(inputs))
    )
    partial_moments_df = input_df.mapInArrow(
        _moment_kernel.partition_moments, _moment_kernel.SCHEMA
    )
    pair_window = Window.partitionBy("a", "b")

    def merge_means(mean: Column) -> Column:
        min_mean = F.min(mean).over(pair_window)
        max_mean = F.max(mean).over(pair_window)
        weighted_mean = F.sum(mean * F.col("n")).over(pair_window) / F.sum("n").over(
            pair_window
        )
        return F.when(min_mean == max_mean, min_mean).otherwise(weighted_mean)

    def merge_moments(name: str, x: str, y: str) -> Column:
        between_partition_term = (
            f"n * (mean_{x} - centre_{x}) * (mean_{y} - centre_{y})"
        )
        return F.expr(f"sum({name} + {between_partition_term}) AS {name}")

    return (
        partial_moments_df.where("n > 0")
        .withColumns(
            {f"centre_{side}": merge_means(F.col(f"mean_{side}")) for side in "ab"}
        )
        .groupBy("a", "b")
        .agg(
            F.sum("n").cast("bigint").alias("n"),
            F.min("centre_a").alias("mean_a"),
            F.min("centre_b").alias("mean_b"),
            merge_moments("squares_a", "a", "a"),
            merge_moments("squares_b", "b", "b"),
            merge_moments("products", "a", "b"),
        )
    )


@dataclass(frozen=True, eq=False)
class Covariance:
    """Column means and the population covariance matrix over ``n`` complete rows."""

    names: tuple[str, ...]
    n: int
    means: np.ndarray
    matrix: np.ndarray

    @classmethod
    def pooled(cls, groups: Sequence[Covariance]) -> Covariance:
        """Merge per-group covariances into the covariance of all their rows."""
        n = sum(group.n for group in groups)
        origin = groups[0].means
        means = origin + sum(group.n * (group.means - origin) for group in groups) / n
        scatter_matrix = sum(
            g.n * (g.matrix + np.outer(g.means - means, g.means - means))
            for g in groups
        )
        return cls(groups[0].names, n, means, scatter_matrix / n)


def group_covariances(
    df: DataFrame, names: Sequence[str], by: Sequence[str]
) -> dict[tuple, Covariance]:
    """Compute per-group covariances for a small number of columns and groups, such as data splits.

    Rows with a null in any of the columns are skipped. Groups with no complete rows are omitted.
    """
    values = [f"double({quoted(name)})" for name in names]
    upper_indices = np.triu_indices(len(values))
    agg_exprs = {
        "means": [f"avg({x})" for x in values],
        "constants": [f"if(min({x}) = max({x}), min({x}), NULL)" for x in values],
        "products": [
            f"covar_pop({values[a]}, {values[b]})" for a, b in zip(*upper_indices)
        ],
    }
    agg_cols = [
        F.expr(f"array({', '.join(exprs)}) AS {name}")
        for name, exprs in agg_exprs.items()
    ]
    complete_df = df.where(
        " AND ".join(f"{quoted(name)} IS NOT NULL" for name in names)
    )
    rows = (
        complete_df.groupBy(*by)
        .agg(F.count("*").alias("n"), *agg_cols)
        .take(MAX_GROUPS + 1)
    )
    if len(rows) > MAX_GROUPS:
        raise ValueError(f"{', '.join(by)} make more than {MAX_GROUPS} groups")

    def build_covariance(row: Row) -> Covariance:
        constants = np.array(row.constants, dtype=float)
        has_variance = np.isnan(constants)
        matrix = np.zeros((len(values), len(values)))
        matrix[upper_indices] = matrix.T[upper_indices] = row.products
        means = np.where(has_variance, row.means, constants)
        return Covariance(
            tuple(names), row.n, means, matrix * np.outer(has_variance, has_variance)
        )

    return {tuple(row[: len(by)]): build_covariance(row) for row in rows if row.n}


def wide_covariance(df: DataFrame, values: Mapping[str, Column]) -> Covariance | None:
    """Return the covariance of dozens of non-null expressions, or ``None`` for empty input."""
    rows = pairwise_moments(df, list(values.values())).collect()
    if not rows:
        return None
    means = np.zeros(len(values))
    matrix = np.zeros((len(values), len(values)))
    for row in rows:
        means[row.a] = row.mean_a
        matrix[row.a, row.b] = matrix[row.b, row.a] = row.products / row.n
    return Covariance(tuple(values), rows[0].n, means, matrix)
