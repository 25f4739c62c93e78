"""Aggregate functions for summary statistics, and significance tests built on them.

Undefined statistics evaluate to null, never NaN or an error.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

# Apache Commons Math ships with Spark, so p-values need no Python worker.
_SPECIAL_FUNCTIONS = "org.apache.commons.math3.special"

_ROUNDING_TOLERANCE = 2.0**-51


def mean(value: Column) -> Column:
    """Aggregate function: return the mean, with no rounding error for a constant sample."""
    return F.when(F.min(value) == F.max(value), F.min(value)).otherwise(F.avg(value))


def squared_deviations(value: Column) -> Column:
    """Aggregate function: return the sum of squared deviations from the mean.

    A constant sample returns exactly 0. Otherwise, merging partial aggregates could leave
    rounding noise that a significance test would treat as real variance.
    """
    sum_squares = F.var_pop(value) * F.count(value)
    return F.when(F.min(value) == F.max(value), 0.0).otherwise(sum_squares)


def summarize(value: Column) -> Column:
    """Aggregate function: return the ``n``, ``mean`` and ``squares`` struct for the tests below."""
    return F.struct(
        F.count(value).alias("n"),
        mean(value).alias("mean"),
        squared_deviations(value).alias("squares"),
    )


def pool_summaries(summary: Column) -> Column:
    """Aggregate function: merge :func:`summarize` structs into a summary of the combined sample.

    Loses precision when the mean is thousands of times the spread, so centre such values first.
    """
    n = F.sum(summary["n"])
    total = F.sum(summary["n"] * summary["mean"])
    raw_between_ss = (
        F.sum(summary["n"] * summary["mean"] * summary["mean"]) - total * total / n
    )
    means_equal = F.min(summary["mean"]) == F.max(summary["mean"])
    between_ss = F.when(means_equal, 0.0).otherwise(
        F.greatest(raw_between_ss, F.lit(0.0))
    )
    return F.struct(
        n.alias("n"),
        F.when(means_equal, F.min(summary["mean"])).otherwise(total / n).alias("mean"),
        (F.sum(summary["squares"]) + between_ss).alias("squares"),
    )


def remove_rounding_noise(summary: Column, median: Column) -> Column:
    """Set ``squares`` to 0 if it is within rounding tolerance.

    ``summary`` describes absolute deviations from ``median``. The values of a two-element sample
    are equidistant from their median, but rounding the median can make their deviations differ.
    """
    tolerance = summary["n"] * F.pow(
        _ROUNDING_TOLERANCE * (F.abs(median) + summary["mean"]), 2
    )
    sum_squares = F.when(summary["squares"] <= tolerance, 0.0).otherwise(
        summary["squares"]
    )
    return summary.withField("squares", sum_squares)


def sizes_and_means(a: Column, b: Column) -> list[Column]:
    """Return the ``n_a``, ``n_b``, ``mean_a`` and ``mean_b`` columns for two sample summaries."""
    samples = {"a": a, "b": b}
    return [
        samples[key][stat].alias(f"{stat}_{key}")
        for stat in ("n", "mean")
        for key in samples
    ]


def sample_stddev(sum_squares: Column, n: Column) -> Column:
    """Compute the sample standard deviation from the sum of squared deviations; null if n < 2."""
    return F.when(n > 1, F.sqrt(sum_squares / (n - 1)))


def f_test_p_value(
    statistic: Column, between_dof: Column, within_dof: Column
) -> Column:
    """Return the upper-tail probability of the F distribution.

    For very large samples, the beta function's argument is so close to 1 that it loses precision.
    In that range, the chi-square approximation with Bartlett's correction is more accurate.
    """

    def call_special_function(function: str, *arguments: Column) -> Column:
        class_name, _, method = f"{_SPECIAL_FUNCTIONS}.{function}".rpartition(".")
        return F.reflect(F.lit(class_name), F.lit(method), *arguments).cast("double")

    a = within_dof / 2.0
    b = between_dof / 2.0
    ss_ratio = between_dof * statistic / within_dof
    exact = call_special_function("Beta.regularizedBeta", 1 / (1 + ss_ratio), a, b)
    approx = call_special_function(
        "Gamma.regularizedGammaQ", b, (a + (b - 1) / 2) * F.log1p(ss_ratio)
    )
    is_large_sample = within_dof > F.greatest(F.lit(1e7), 1e4 * F.pow(between_dof, 1.5))
    return F.when(
        statistic.isNotNull(), F.when(is_large_sample, approx).otherwise(exact)
    )


def t_test_p_value(statistic: Column, dof: Column) -> Column:
    """Return the two-sided p-value from Student's t distribution."""
    return f_test_p_value(F.pow(statistic, 2), F.lit(1.0), dof)


class TwoSampleResult(NamedTuple):
    """Result columns of a two-sample test."""

    statistic: Column
    df: Column
    p_value: Column

    def columns(self, statistic: str = "statistic") -> list[Column]:
        """Return the three result columns, aliased for use in ``select``."""
        return [
            self.statistic.alias(statistic),
            self.df.alias("df"),
            self.p_value.alias("p_value"),
        ]


def _t_test(a: Column, b: Column, se_squared: Column, dof: Column) -> TwoSampleResult:
    is_defined = F.when((a["n"] > 1) & (b["n"] > 1), se_squared > 0)
    statistic = F.when(is_defined, (a["mean"] - b["mean"]) / F.sqrt(se_squared))
    return TwoSampleResult(
        statistic, F.when(is_defined, dof), t_test_p_value(statistic, dof)
    )


def student(a: Column, b: Column) -> TwoSampleResult:
    """Compute Student's two-sided t-test with pooled variance from two :func:`summarize` structs."""
    dof = a["n"] + b["n"] - 2.0
    pooled_var = F.try_divide(a["squares"] + b["squares"], dof)
    return _t_test(
        a, b, F.try_divide(pooled_var, a["n"]) + F.try_divide(pooled_var, b["n"]), dof
    )


def welch(a: Column, b: Column) -> TwoSampleResult:
    """Compute Welch's two-sided t-test for unequal variances from two :func:`summarize` structs."""
    se_sq_a, se_sq_b = (
        F.try_divide(s["squares"], s["n"] * (s["n"] - 1.0)) for s in (a, b)
    )
    weight_a = F.try_divide(se_sq_a, se_sq_a + se_sq_b)
    inverse_dof = F.try_divide(F.pow(weight_a, 2), a["n"] - 1) + F.try_divide(
        F.pow(1 - weight_a, 2), b["n"] - 1
    )
    return _t_test(a, b, se_sq_a + se_sq_b, F.try_divide(F.lit(1.0), inverse_dof))


def two_sample_anova(a: Column, b: Column) -> TwoSampleResult:
    """Compute a one-way ANOVA for two samples, where F is the square of Student's t."""
    result = student(a, b)
    return result._replace(statistic=F.pow(result.statistic, 2))
