"""One-vs-rest variance tests for every group, using a single global sort."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from residuum.functions import statistics
from residuum.functions.columns import double
from residuum.operators.joins import lookup_join
from residuum.operators.ordering import add_block_offsets, running_sum, sort_with_groups
from residuum.operators.shaping import select_group_and_value
from residuum.sources.scratch import cached, materialize_summary

# A sum of squares below this fraction of the sums it was subtracted from is rounding error.
_ROUNDING_TOLERANCE = 1e-13


def one_vs_rest_levene(df: DataFrame, group: str, value: str) -> DataFrame:
    """Run Levene's test, centred on exact medians, for each non-null group against all other rows.

    Replicating the other rows for each group would multiply the row count by the number of groups.
    Instead, all values are sorted once. A group's own positions locate the median of the rest in
    that order, and the sums for the rest are the overall sums minus the group's.
    """
    with cached(select_group_and_value(df, group, value)) as values:
        sorted_df = sort_with_groups(values, [F.col("value")], "group")
    block_stats = _summarize_block_groups(sorted_df)
    overall = _compute_overall_summary(block_stats)
    ranked_df = add_block_offsets(
        sorted_df, "position", block_stats.groupBy("block").sum("n")
    )
    ranked_df = ranked_df.withColumn("centred", F.col("value") - double(overall.mean))
    group_stats = _with_rest_median(
        ranked_df, _compute_group_stats(ranked_df, block_stats, overall.n)
    )
    group_summary, rest_summary = _distance_summaries(overall)
    result = statistics.two_sample_anova(F.col("own"), F.col("rest"))
    return group_stats.withColumns({"own": group_summary, "rest": rest_summary}).select(
        F.col("group").alias(group),
        "n_group",
        "n_rest",
        "median_group",
        "median_rest",
        result.statistic.alias("statistic"),
        result.p_value.alias("p_value"),
    )


def _summarize_block_groups(sorted_df: DataFrame) -> DataFrame:
    """Aggregate by block and group in one scan. All sizes, offsets and moments derive from this."""
    summary = statistics.summarize(F.col("value")).alias("summary")
    block_stats = sorted_df.groupBy("block", "group").agg(
        summary, F.max("slot").alias("last_slot")
    )
    n = F.col("summary.n")
    group_window = Window.partitionBy("group")
    offset = F.sum(n).over(group_window.orderBy("block")) - F.col("last_slot")
    window_cols = F.sum(n).over(group_window).alias("n_group"), offset.alias(
        "slot_to_place"
    )
    return materialize_summary(
        block_stats.select("block", "group", "summary.*", *window_cols)
    )


def _compute_overall_summary(block_stats: DataFrame) -> Row:
    """Summarize all values, shifting by one of the means before pooling to preserve precision."""
    origin = next((row.mean for row in block_stats.take(1)), 0.0)
    shifted = F.struct("n", (F.col("mean") - origin).alias("mean"), "squares")
    [(pooled,)] = block_stats.agg(statistics.pool_summaries(shifted)).collect()
    return Row(
        n=pooled.n or 0, mean=origin + (pooled.mean or 0.0), squares=pooled.squares
    )


def _compute_group_stats(
    ranked_df: DataFrame, block_stats: DataFrame, n_total: int
) -> DataFrame:
    """Compute each group's statistics and the global positions of the rest's middle values.

    ``position`` is a row's global rank and ``place`` is its rank within the group, so their
    difference is the number of preceding rows outside the group.
    """
    join_key = F.struct("block", "group").alias("cell")
    non_null_df = ranked_df.where("group IS NOT NULL").select("*", join_key)
    # A row precedes the k-th row of the rest if fewer than k rows of the rest precede it.
    before_lower = "position - place < (n_rest + 1) div 2"
    before_upper = "position - place < n_rest div 2 + 1"
    agg_exprs = {
        "median_group": "avg(value) FILTER (WHERE abs(2 * place - n_group - 1) <= 1)",
        "distance_sum": "sum(centred * sign(2 * place - n_group - 1))",
        "own_sum": "sum(centred)",
        "own_squares": "sum(centred * centred)",
        "own_sum_before": f"sum(if({before_lower}, centred, 0))",
        "lower_middle": f"(n_rest + 1) div 2 + count_if({before_lower})",
        "upper_middle": f"n_rest div 2 + 1 + count_if({before_upper})",
    }
    return materialize_summary(
        lookup_join(
            non_null_df,
            block_stats.select(join_key, "n_group", "slot_to_place"),
            "cell",
            "inner",
        )
        .withColumn("place", F.col("slot") + F.col("slot_to_place"))
        .withColumn("n_rest", n_total - F.col("n_group"))
        .groupBy("group", "n_group", "n_rest")
        .agg(*(F.expr(f"{expr} AS {name}") for name, expr in agg_exprs.items()))
    )


def _with_rest_median(ranked_df: DataFrame, group_stats: DataFrame) -> DataFrame:
    """Add ``median_rest`` and the sum of centred values up to the rest's lower middle value."""
    positions = group_stats.selectExpr(
        "group", "explode(array(lower_middle, upper_middle)) AS position"
    )
    [(first, last)] = positions.agg(F.min("position"), F.max("position")).collect()
    running_totals = running_sum(
        ranked_df.drop("group"), "centred", "total", first or 0, last or 0
    )
    rest_medians = (
        running_totals.join(positions, "position")
        .groupBy("group")
        .agg(
            F.avg("value").alias("median_rest"),
            F.min_by("total", "position").alias("sum_before"),
        )
    )
    return group_stats.join(rest_medians, "group", "left")


def _distance_summaries(overall: Row) -> tuple[Column, Column]:
    """Summarize the absolute deviations from the median, for the group and for the rest."""
    total_ss = double(overall.squares)

    def summarize(
        n: Column, total: Column, squares: Column, median: Column, abs_dev_sum: Column
    ):
        mean = F.try_divide(abs_dev_sum, n)
        within_ss = (
            squares - 2 * median * total + n * median * median - abs_dev_sum * mean
        )
        within_ss = F.when(
            within_ss > _ROUNDING_TOLERANCE * total_ss, within_ss
        ).otherwise(0.0)
        return F.struct(n.alias("n"), mean.alias("mean"), within_ss.alias("squares"))

    group_sum = F.col("own_sum")
    group_ss = F.col("own_squares")
    n_rest = F.col("n_rest")
    group_median = F.col("median_group") - double(overall.mean)
    rest_median = F.col("median_rest") - double(overall.mean)
    # Centred values sum to 0, and absolute deviations sum to the upper half minus the lower half.
    lower_half_sum = F.col("sum_before") - F.col("own_sum_before")
    rest_abs_dev_sum = -group_sum - 2 * lower_half_sum + (n_rest % 2) * rest_median
    return (
        summarize(
            F.col("n_group"), group_sum, group_ss, group_median, F.col("distance_sum")
        ),
        summarize(
            n_rest, -group_sum, total_ss - group_ss, rest_median, rest_abs_dev_sum
        ),
    )
