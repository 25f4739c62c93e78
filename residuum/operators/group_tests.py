"""Statistical tests that compare a numeric column across groups.

Supports any number and size of groups. Null values are skipped. Except in :func:`levene`,
``value`` may also name a column of ``statistics.summarize`` structs, which lets the caller
pre-aggregate before a join.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from residuum.functions import statistics
from residuum.functions.columns import column, double
from residuum.operators.joins import lookup_join
from residuum.operators.quantiles import grouped_quantiles
from residuum.operators.shaping import select_group_and_value, stack
from residuum.sources.scratch import literal_table, materialize_summary

# Number of tiles per side used to partition the pairwise self-join of groups.
_TILES = 16


def summarize_groups(df: DataFrame, keys: Sequence[str], value: str) -> DataFrame:
    """Group by ``keys`` and compute ``rows`` plus the values' ``n``, ``mean`` and ``squares``."""
    if isinstance(df.schema[value].dataType, StructType):
        count = F.sum(column(value)["n"])
        summary = statistics.pool_summaries(column(value))
    else:
        count = F.count("*")
        summary = statistics.summarize(column(value).cast("double"))
    summaries = df.groupBy(*map(column, keys)).agg(
        count.alias("rows"), summary.alias("_sample")
    )
    return materialize_summary(summaries.select("*", "_sample.*").drop("_sample"))


def _pooled_mean() -> Column:
    return F.sum(F.col("n") * F.col("mean")) / F.sum("n")


def mean_deviation(df: DataFrame, group: str, value: str) -> DataFrame:
    """Return each non-null group's row count, mean and absolute difference from the grand mean."""
    summaries = summarize_groups(df, [group], value)
    [(grand_mean,)] = summaries.agg(_pooled_mean()).collect()
    difference = F.abs(F.col("mean") - double(grand_mean)).alias("difference")
    non_null_groups = summaries.where(column(group).isNotNull())
    return non_null_groups.select(
        column(group), F.col("rows").alias("n"), "mean", difference
    )


def anova_from_summaries(summaries: DataFrame, factor: str) -> DataFrame:
    """Run a one-way ANOVA on :func:`summarize_groups` output for each value of ``factor``.

    Returns ``n``, ``num_groups``, ``f_statistic`` and ``p_value``. The last two are null if there
    is only one group or the within-group variance is zero.
    """
    grand_means = materialize_summary(
        summaries.groupBy(factor).agg(_pooled_mean().alias("centre"))
    )
    sums_of_squares = (
        lookup_join(summaries, grand_means, factor, "inner")
        .groupBy(factor)
        .agg(
            F.sum("n").alias("n"),
            F.count("*").alias("num_groups"),
            F.expr("sum(n * (mean - centre) * (mean - centre)) AS explained"),
            F.sum("squares").alias("residual"),
        )
    )
    dof_between = F.col("num_groups") - 1.0
    dof_within = F.col("n") - F.col("num_groups")
    f_ratio = (F.col("explained") / dof_between) / (F.col("residual") / dof_within)
    statistic = F.when((dof_between > 0) & (F.col("residual") > 0), f_ratio)
    p_value = statistics.f_test_p_value(statistic, dof_between, dof_within)
    return sums_of_squares.select(
        factor,
        "n",
        "num_groups",
        statistic.alias("f_statistic"),
        p_value.alias("p_value"),
    )


def anova(df: DataFrame, factors: Sequence[str], value: str) -> DataFrame:
    """Run a one-way ANOVA of ``value`` for each factor column, using a single scan.

    Rows with a null factor are excluded from that factor's test only. The factors must have a
    common type, as all numeric types do.
    """
    levels = stack("factor", {name: [column(name).alias("level")] for name in factors})
    stacked = df.select(levels, column(value).alias("value")).dropna()
    return _anova_table(
        summarize_groups(stacked, ["factor", "level"], "value"), factors
    )


def _anova_table(summaries: DataFrame, factors: Sequence[str]) -> DataFrame:
    """Return one ANOVA result row per factor, including factors with no groups."""
    results = {
        row.factor: row for row in anova_from_summaries(summaries, "factor").collect()
    }
    rows = [results.get(name, (name, 0, 0, None, None)) for name in factors]
    schema = (
        "factor string, n bigint, num_groups bigint, f_statistic double, p_value double"
    )
    return literal_table(summaries.sparkSession, rows, schema)


def levene(df: DataFrame, group: str, value: str) -> DataFrame:
    """Test the non-null groups for equal variances. Returns the same schema as :func:`anova`.

    Runs an ANOVA on absolute deviations from each group's exact median (Brown and Forsythe, 1974).
    """
    values = select_group_and_value(df, group, value)
    medians = materialize_summary(
        grouped_quantiles(values, "group", "value", {"median": 0.5}).drop("n")
    )
    deviations = lookup_join(values, medians, "group", "inner").withColumns(
        {"factor": F.lit(group), "distance": F.expr("abs(value - median)")}
    )
    denoised = statistics.remove_rounding_noise(
        F.struct("n", "mean", "squares"), F.col("median")
    )
    summaries = summarize_groups(deviations, ["factor", "group", "median"], "distance")
    return _anova_table(summaries.withColumn("squares", denoised["squares"]), [group])


def pairwise_welch(
    df: DataFrame, group: str, value: str, within: Sequence[str] = ()
) -> DataFrame:
    """Run Welch's t-test on every pair of non-null groups, for each stratum in ``within``.

    Returns one row per pair with ``group_a < group_b``. Rows are first aggregated to one summary
    per group. The summaries are then equi-joined on tiles to distribute the output across tasks.
    """
    summaries = summarize_groups(
        df.dropna(subset=[*within, group, value]), [*within, group], value
    )

    def build_join_side(side: str, other_side: str) -> DataFrame:
        return summaries.select(
            *within,
            column(group).alias(f"group_{side}"),
            F.struct("n", "mean", "squares").alias(side),
            F.pmod(F.hash(column(group)), F.lit(_TILES)).alias(f"tile_{side}"),
            F.explode(F.sequence(F.lit(0), F.lit(_TILES - 1))).alias(
                f"tile_{other_side}"
            ),
        )

    a, b = F.col("a"), F.col("b")
    return (
        build_join_side("a", "b")
        .join(build_join_side("b", "a"), [*within, "tile_a", "tile_b"])
        .where("group_a < group_b")
        .select(
            *within,
            "group_a",
            "group_b",
            *statistics.sizes_and_means(a, b),
            *statistics.welch(a, b).columns("t_statistic"),
        )
    )
