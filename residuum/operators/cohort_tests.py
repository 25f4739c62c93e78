"""Two-sample tests between cohorts defined by filter conditions.

All comparisons share the same few scans, and only partial aggregates are shuffled.
Null values are skipped, and rows where a condition is null are excluded from that cohort.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from residuum.functions import statistics
from residuum.functions.columns import column
from residuum.operators.quantiles import medians
from residuum.operators.shaping import unpivot_values
from residuum.sources.scratch import literal_table

_SUMMARY_SCHEMA = "struct<n: bigint, mean: double, squares: double>"
_EMPTY_SUMMARY = {"n": 0, "mean": None, "squares": None}


class Cohorts(NamedTuple):
    """Two filter conditions, as Columns or SQL strings. A row may match both or neither."""

    a: Column | str
    b: Column | str

    @classmethod
    def at_threshold(cls, col_name: str, threshold: float) -> Cohorts:
        """Split rows into values at or below the threshold and values above it."""
        return cls(column(col_name) <= threshold, column(col_name) > threshold)

    @classmethod
    def one_against_rest(cls, col_name: str, category: object) -> Cohorts:
        """Build one-vs-rest cohorts. The rest includes rows with a null category."""
        return cls(column(col_name) == category, ~column(col_name).eqNullSafe(category))

    @classmethod
    def one_against_another(
        cls, col_name: str, category_a: object, category_b: object
    ) -> Cohorts:
        """Build one-vs-one cohorts from two categories."""
        return cls(column(col_name) == category_a, column(col_name) == category_b)

    def conditions(self) -> list[Column]:
        return [
            F.expr(predicate) if isinstance(predicate, str) else predicate
            for predicate in self
        ]

    def among(self, condition: Column) -> Cohorts:
        """Restrict both cohorts to rows that also match ``condition``."""
        return Cohorts(*(condition & predicate for predicate in self.conditions()))


def compare_means(
    df: DataFrame, value_col: str, comparisons: Mapping[str, Cohorts]
) -> DataFrame:
    """Test whether two cohorts have the same mean.

    Returns one row per ``comparison`` with both sizes and means, and the structs ``student`` (pooled
    variance) and ``welch`` (unequal variances), each with ``statistic``, ``df`` and ``p_value``.
    """
    summaries = _summarize_cohorts(df, _cohort_value_columns(value_col, comparisons))
    a, b = F.col("a"), F.col("b")
    return literal_table(
        df.sparkSession,
        zip(comparisons, summaries[::2], summaries[1::2]),
        f"comparison string, a {_SUMMARY_SCHEMA}, b {_SUMMARY_SCHEMA}",
    ).select(
        "comparison",
        *statistics.sizes_and_means(a, b),
        F.struct(*statistics.student(a, b).columns()).alias("student"),
        F.struct(*statistics.welch(a, b).columns()).alias("welch"),
    )


def compare_variances(
    df: DataFrame, value_col: str, comparisons: Mapping[str, Cohorts]
) -> DataFrame:
    """Test whether two cohorts have the same variance.

    Uses the Brown-Forsythe (1974) variant of Levene's test: an ANOVA of the absolute deviations
    from each cohort's exact median. Returns one row per ``comparison`` with both sizes and medians,
    ``statistic``, ``df`` and ``p_value``. The input is scanned about three times, so it should be
    cheap to recompute.
    """
    cohort_cols = _cohort_value_columns(value_col, comparisons)
    cohort_medians = medians(df, cohort_cols)
    summaries = _summarize_cohorts(
        df,
        [F.abs(x - (median or 0.0)) for x, median in zip(cohort_cols, cohort_medians)],
    )
    a, b = (
        statistics.remove_rounding_noise(F.col(s), F.col(f"median_{s}")) for s in "ab"
    )
    return literal_table(
        df.sparkSession,
        zip(
            comparisons,
            summaries[::2],
            summaries[1::2],
            cohort_medians[::2],
            cohort_medians[1::2],
        ),
        f"comparison string, a {_SUMMARY_SCHEMA}, b {_SUMMARY_SCHEMA}, median_a double, median_b double",
    ).select(
        "comparison",
        F.col("a.n").alias("n_a"),
        F.col("b.n").alias("n_b"),
        "median_a",
        "median_b",
        *statistics.two_sample_anova(a, b).columns(),
    )


def _cohort_value_columns(
    value_col: str, comparisons: Mapping[str, Cohorts]
) -> list[Column]:
    """Return one value column per cohort, null outside it, ordered a then b for each comparison."""
    conditions = [
        predicate
        for cohorts in comparisons.values()
        for predicate in cohorts.conditions()
    ]
    return [
        F.when(condition, column(value_col).cast("double")) for condition in conditions
    ]


def _summarize_cohorts(df: DataFrame, cohort_cols: Sequence[Column]) -> list[dict]:
    summary_expr = statistics.summarize(F.col("value"))
    summaries = dict(
        unpivot_values(df, cohort_cols).groupBy("place").agg(summary_expr).collect()
    )
    return [
        summaries[i].asDict() if i in summaries else _EMPTY_SUMMARY
        for i in range(len(cohort_cols))
    ]
