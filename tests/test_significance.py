"""Check mean, variance and correlation tests against known values and brute-force results."""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from residuum.functions import statistics
from residuum.operators import correlation, group_tests
from residuum.operators.cohort_tests import Cohorts, compare_means, compare_variances
from residuum.operators.one_vs_rest import one_vs_rest_levene
from residuum.sources import scratch
from tests.support import assert_same_rows, create_df, collect_rows, settings

A, B = [1, 2, 3, 4, 5], [2, 4, 6, 8, 10, 18]


def create_grouped_df(spark, **samples):
    rows = [(name, x) for name, values in samples.items() for x in values]
    return create_df(spark, rows, "g string, x double")


def between(group_a, group_b):
    return Cohorts.one_against_another("g", group_a, group_b)


def test_t_tests_match_known_values_and_change_sign_when_samples_are_swapped(spark):
    comparisons = {"ab": between("a", "b"), "ba": Cohorts("g = 'b'", "g = 'a'")}
    ab, ba = compare_means(
        create_grouped_df(spark, a=[*A, None], b=B), "x", comparisons
    ).collect()
    assert (ab.n_a, ab.n_b, ab.mean_a, ab.mean_b) == (5, 6, 3, 8)
    assert tuple(ab.student) == pytest.approx((-1.899901, 9, 0.089902), abs=1e-6)
    assert tuple(ab.welch) == pytest.approx((-2.070197, 5.916445, 0.084525), abs=1e-6)
    assert ba.welch.statistic == pytest.approx(-ab.welch.statistic)


def test_levene_matches_known_values(spark):
    df = create_grouped_df(spark, a=A, b=B)
    [row] = compare_variances(df, "x", {"ab": between("a", "b")}).collect()
    assert row[1:] == pytest.approx((5, 6, 3, 7, 2.643357, 9, 0.138428), abs=1e-6)
    assert_same_rows(
        group_tests.levene(df, "g", "x"), [("g", 11, 2, row.statistic, row.p_value)]
    )


def test_undefined_statistics_are_null(spark):
    df = create_grouped_df(
        spark, a=A, one=[1], c=[0.1] * 147, d=[0.7] * 93, e=[0.1, 0.7], f=[-0.3, 1.1]
    )
    degenerate = {
        "one": between("a", "one"),
        "none": between("a", "z"),
        "flat": between("c", "d"),
    }
    for row in compare_means(df, "x", degenerate).collect():
        assert set(row.student) == set(row.welch) == {None}
    levene_df = compare_variances(df, "x", degenerate | {"pairs": between("e", "f")})
    assert set(collect_rows(levene_df.select("statistic", "df", "p_value"))) == {
        (None, None, None)
    }

    def filter_groups(*names):
        return df.where(F.col("g").isin(*names))

    for subset_df in (
        filter_groups("c", "d"),
        filter_groups("e", "f"),
        filter_groups("a"),
        filter_groups("a", "one"),
    ):
        result_df = one_vs_rest_levene(subset_df, "g", "x")
        assert {row.statistic for row in result_df.collect()} == {None}
    for subset_df in (filter_groups("c", "d"), filter_groups("a")):
        assert group_tests.anova(subset_df, ["g"], "x").first().p_value is None
    assert group_tests.levene(filter_groups("e", "f"), "g", "x").first().p_value is None


def test_rest_cohort_includes_null_categories(spark):
    df = create_df(spark, [("a", 1), ("b", 2), (None, 3)], "g string, x int")
    [row] = compare_means(df, "x", {"a": Cohorts.one_against_rest("g", "a")}).collect()
    assert (row.n_a, row.n_b) == (1, 2)


def f_statistic(samples):
    pooled = np.concatenate(samples)
    ss_between = sum(len(x) * (x.mean() - pooled.mean()) ** 2 for x in samples)
    ss_within = sum(len(x) * x.var() for x in samples)
    return ss_between / (len(samples) - 1) / (ss_within / (len(pooled) - len(samples)))


@pytest.mark.parametrize("small_summary_rows", [scratch.SMALL_SUMMARY_ROWS, 3])
def test_multi_group_statistics_match_brute_force(
    spark, monkeypatch, small_summary_rows
):
    monkeypatch.setattr(scratch, "SMALL_SUMMARY_ROWS", small_summary_rows)
    rng = np.random.default_rng(3)
    groups = np.r_[np.zeros(500, int), rng.integers(-1, 25, 1001)]
    values = 1000 + np.round(rng.normal(3.0 * (groups == 0), 1 + groups % 3), 1)
    rows = [(None if g < 0 else g, x) for g, x in zip(groups.tolist(), values.tolist())]
    df = create_df(spark, rows, "g int, x double")

    expected = []
    for group in range(25):
        samples = [values[groups == group], values[groups != group]]
        statistic = f_statistic([np.abs(x - np.median(x)) for x in samples])
        expected.append(
            (group, *map(len, samples), *map(np.median, samples), statistic)
        )
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        assert_same_rows(one_vs_rest_levene(df, "g", "x").drop("p_value"), expected)

    expected_f = f_statistic([values[groups == group] for group in range(25)])
    assert group_tests.anova(df, ["g"], "x").first().f_statistic == pytest.approx(
        expected_f, 1e-9
    )
    pairs_df = group_tests.pairwise_welch(df, "g", "x").select("group_a", "group_b")
    assert sorted(collect_rows(pairs_df)) == list(combinations(range(25), 2))


def test_pre_aggregated_summaries_give_same_results_as_raw_rows(spark):
    df = create_grouped_df(spark, a=A * 3, b=B, c=[0.1] * 147, d=[0.7] * 93)
    summary = statistics.summarize(F.col("x")).alias("x")
    partial_agg_df = (
        df.withColumn("part", F.spark_partition_id()).groupBy("g", "part").agg(summary)
    )
    for compare in (group_tests.pairwise_welch, group_tests.mean_deviation):
        assert_same_rows(
            compare(partial_agg_df, "g", "x"), collect_rows(compare(df, "g", "x"))
        )


def test_correlation_significance_matches_known_values(spark):
    rows = [
        (x, y, 0.1, 3 * y + 0.1, None)
        for x, y in zip([1, 2, 3, 4, 7], [2, 5, 4, 9, 15])
    ]
    df = create_df(spark, rows, "x int, y int, flat double, twin double, void double")
    result_df = correlation.correlation_significance(
        df, ["x", "flat", "twin", "void"], "y"
    )
    expected = [
        ("x", 5, 0.970369, 0.006096, True),
        ("flat", 5, None, None, None),
        ("twin", 5, 1.0, None, None),
        ("void", 0, None, None, None),
    ]
    assert_same_rows(result_df.drop("t_statistic"), expected, tolerance=1e-4)


def test_correlations_use_pairwise_complete_rows(spark):
    rng = np.random.default_rng(4)
    x = rng.normal(size=(900, 5))
    x[:, 0] = 6e13 + np.round(1e4 * (x[:, 0] + x[:, 1]))
    x[rng.random(x.shape) < 0.2] = np.nan
    outlier_mask = rng.random(900) < 0.1
    x[~outlier_mask, 4] = np.nan
    x[outlier_mask, 3], x[outlier_mask, 2] = 1e6 + 0.1, 1e7 + x[outlier_mask, 2]
    rows = [[None if np.isnan(value) else value for value in row] for row in x.tolist()]
    df = create_df(spark, rows, ", ".join(f"c{i} double" for i in range(5)))

    expected = []
    for a, b in np.ndindex(5, 5):
        u, v = x[~np.isnan(x[:, a] + x[:, b])][:, [a, b]].T
        r = np.corrcoef(u - u[0], v - v[0])[0, 1] if np.ptp(u) and np.ptp(v) else None
        expected.append((f"c{a}", f"c{b}", len(u), pytest.approx(r, abs=1e-7)))
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "64"}):
        actual = sorted(collect_rows(correlation.correlate_all(df, df.columns)))
    assert actual == expected
