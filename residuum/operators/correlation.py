"""Pairwise Pearson correlations, each computed over rows where both columns are non-null.

``r`` is null if there are fewer than two such rows or either column is constant on them. Spark's
``corr`` raises an error there in ANSI mode, and MLlib's does not support pairwise null deletion.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations_with_replacement

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from residuum.functions import statistics
from residuum.functions.columns import column
from residuum.operators.covariance import pairwise_moments
from residuum.operators.shaping import unpivot_values
from residuum.sources.scratch import literal_table

# Correlations above this magnitude are treated as exactly 1 or -1 to allow for rounding error.
_PERFECT_CORRELATION_THRESHOLD = 1 - 1e-14


def _pearson() -> Column:
    r = F.expr("products / (sqrt(squares_a) * sqrt(squares_b))")
    rounded_r = F.when(
        F.abs(r) > _PERFECT_CORRELATION_THRESHOLD, F.signum(r)
    ).otherwise(r)
    return F.when(F.expr("squares_a > 0 AND squares_b > 0"), rounded_r).alias("r")


def _upper_triangle(
    df: DataFrame, columns: Sequence[str], weight_col: str | None = None
) -> DataFrame:
    index_pairs = combinations_with_replacement(range(len(columns)), 2)
    pairs_df = literal_table(
        df.sparkSession,
        [(a, b, columns[a], columns[b]) for a, b in index_pairs],
        "a int, b int, column_a string, column_b string",
    )
    moments_df = pairwise_moments(df, [column(name) for name in columns], weight_col)
    joined_df = pairs_df.join(moments_df, ["a", "b"], "left").fillna({"n": 0})
    return joined_df.select("column_a", "column_b", "n", _pearson())


def correlate_all(
    df: DataFrame, columns: Sequence[str], weight_col: str | None = None
) -> DataFrame:
    """Compute the correlation matrix in one scan, as ``column_a``, ``column_b``, ``n`` and ``r``.

    ``weight_col`` names an optional column of frequency weights.
    """
    symmetric_pairs = (
        "array_distinct(array(array(column_a, column_b), array(column_b, column_a)))"
    )
    triangle_df = _upper_triangle(df, columns, weight_col)
    symmetric_df = triangle_df.selectExpr(
        f"explode({symmetric_pairs}) AS pair", "n", "r"
    )
    return symmetric_df.selectExpr(
        "pair[0] AS column_a", "pair[1] AS column_b", "n", "r"
    )


def lower_triangle(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the correlations below the diagonal for a heat map, with axes in ``columns`` order."""
    return (
        _upper_triangle(df, columns)
        .where("column_a != column_b")
        .selectExpr("column_b AS row_name", "column_a AS column_name", "r")
    )


def correlate_with_target(
    df: DataFrame, columns: Sequence[str], target_col: str
) -> DataFrame:
    """Return each column's correlation with ``target_col`` as ``column_name``, ``n`` and ``r``."""
    x, y = F.col("value"), F.col("target")
    moments_df = (
        unpivot_values(
            df,
            list(map(column, columns)),
            column(target_col).cast("double").alias("target"),
        )
        .dropna()
        .groupBy("place")
        .agg(
            F.count("*").alias("n"),
            statistics.squared_deviations(x).alias("squares_a"),
            statistics.squared_deviations(y).alias("squares_b"),
            F.regr_sxy(y, x).alias("products"),
        )
    )
    columns_df = literal_table(
        df.sparkSession, enumerate(columns), "place int, column_name string"
    )
    joined_df = columns_df.join(moments_df, "place", "left").fillna({"n": 0})
    return joined_df.select("column_name", "n", _pearson())


def correlation_significance(
    df: DataFrame, columns: Sequence[str], target_col: str, alpha: float = 0.05
) -> DataFrame:
    """Add a two-sided t-test of zero correlation at ``alpha`` to :func:`correlate_with_target`."""
    r, dof = F.col("r"), F.col("n") - 2.0
    t_statistic = F.when((dof > 0) & (F.abs(r) < 1), r * F.sqrt(dof / (1 - r * r)))
    return (
        correlate_with_target(df, columns, target_col)
        .withColumn("t_statistic", t_statistic)
        .withColumn("p_value", statistics.t_test_p_value(F.col("t_statistic"), dof))
        .withColumn("rejected", F.col("p_value") < alpha)
    )
