"""Test exact quantiles against sorted data and approximate ones against their error bounds."""

from __future__ import annotations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from residuum.operators import quantiles as exact
from residuum.operators.quantiles import grouped_quantiles, order_statistics, quantiles
from residuum.operators.sketches import frequent_values
from residuum.plans.housing import OUTLIER_COLUMNS
from residuum.plans.profiles import approx_frequent_values, approx_quantiles
from residuum.plans.roll_cleaning import approx_iqr_filter
from residuum.sources import scratch
from residuum.sources.saved import SavedTable
from tests.support import assert_same_rows, run_reference_query, create_df

PROBABILITIES = {"low": 0.0, "q1": 0.25, "median": 0.5, "most": 0.9, "high": 1.0}

_random = np.random.default_rng(1)
SAMPLES = {
    "heavy tails": _random.standard_cauchy(4001),
    "tiny spread": 6e13 + _random.integers(0, 10**6, 4000),
    "a third is one value": np.r_[np.zeros(1500), _random.normal(0.3, 1, 3000)],
    "neighbouring doubles": 1 + np.arange(500) * 2.0**-52,
    "single": np.array([-3.0]),
}


@pytest.fixture
def samples(spark, monkeypatch):
    """Build the sample DataFrame, using few buckets to force as many passes as large data needs."""
    monkeypatch.setattr(exact, "FIRST_PASS_BITS", 4)
    monkeypatch.setattr(exact, "BUCKETS_PER_PASS", 64)
    rows = [(name, x) for name, values in SAMPLES.items() for x in values.tolist()]
    rows += [("single", None), ("void", None), (None, 1.0)]
    return create_df(spark, rows, "g string, x double")


def test_quartiles_are_interpolated(spark):
    df = create_df(spark, [[1], [2], [3], [4], [None]], "x int")
    assert quantiles(df, [F.col("x")], [0.25, 0.5, 0.75]) == [[1.75, 2.5, 3.25]]


def test_quantiles_of_multiple_expressions_match_numpy(samples):
    probs = list(PROBABILITIES.values())
    exprs = [F.when(F.col("g") == name, F.col("x")) for name in [*SAMPLES, "void"]]
    *actual, null_quantiles = quantiles(samples, exprs, probs)
    np.testing.assert_allclose(
        actual, [np.quantile(x, probs) for x in SAMPLES.values()], 1e-15
    )
    assert null_quantiles == [None] * len(probs)


@pytest.mark.parametrize("small_summary_rows", [scratch.SMALL_SUMMARY_ROWS, 3])
def test_grouped_quantiles_match_numpy(samples, monkeypatch, small_summary_rows):
    monkeypatch.setattr(scratch, "SMALL_SUMMARY_ROWS", small_summary_rows)
    probs = list(PROBABILITIES.values())
    expected = [(name, len(x), *np.quantile(x, probs)) for name, x in SAMPLES.items()]
    assert_same_rows(
        grouped_quantiles(samples, "g", "x", PROBABILITIES), expected, 1e-15
    )


def test_integers_beyond_double_precision_stay_exact(spark, monkeypatch):
    monkeypatch.setattr(exact, "BUCKETS_PER_PASS", 8)
    values = [-(2**63), *(2**62 + n for n in range(200)), 2**63 - 1]
    df = create_df(spark, [[value] for value in values], "x bigint")
    [order_stats] = order_statistics(df, [F.col("x")], lambda n: [0, 77, n - 1, n])
    assert order_stats == (202, {0: values[0], 77: values[77], 201: values[201]})


@settings(max_examples=12, deadline=None, derandomize=True, database=None)
@given(st.lists(st.floats(-1e300, 1e300), min_size=3, max_size=60))
def test_order_statistics_of_arbitrary_doubles_match_sorted_values(spark, values):
    df = create_df(spark, [[value] for value in values], "x double")
    [order_stats] = order_statistics(df, [F.col("x")], range)
    assert order_stats.value_at == dict(enumerate(sorted(values)))


def assert_within_rank_error(values, probability, estimate):
    assert (values == estimate).any()
    assert (values < estimate).sum() <= (probability + 0.001) * len(values) + 1
    assert (values <= estimate).sum() >= (probability - 0.001) * len(values) - 1


def test_estimates_are_monotonic_and_within_rank_error_on_edge_cases(samples):
    probs = list(PROBABILITIES.values())
    exprs = [F.when(F.col("g") == name, F.col("x")) for name in SAMPLES]
    actual = exact.estimate_quantiles(samples, exprs, probs, rank_error=0.001)
    for values, (n, estimates) in zip(SAMPLES.values(), actual):
        assert n == len(values) and estimates == sorted(estimates)
        for probability, estimate in zip(probs, estimates):
            assert_within_rank_error(values, probability, estimate)


def test_approx_quantiles_are_within_rank_error(spark, odd_dir):
    columns = dict(run_reference_query(odd_dir, "roll")) | dict(
        run_reference_query(odd_dir, "sales")
    )
    estimates = approx_quantiles(spark, odd_dir).collect()
    assert len(estimates) == 78
    for name, probability, n, estimate in estimates:
        assert n == columns[name].count()
        assert_within_rank_error(columns[name].dropna(), probability, estimate)


def test_approx_iqr_filter_applies_estimated_bounds_exactly(spark, odd_dir, tmp_path):
    inliers = run_reference_query(odd_dir, "roll")
    steps = sorted(approx_iqr_filter(spark, odd_dir, str(tmp_path)).collect())
    for step, name in zip(steps, OUTLIER_COLUMNS, strict=True):
        assert (step.column_name, step.rows_in) == (name, len(inliers))
        assert_within_rank_error(inliers[name].dropna(), 0.25, step.q1)
        assert_within_rank_error(inliers[name].dropna(), 0.75, step.q3)
        assert step.upper_bound == step.q3 + 2.99 * (step.q3 - step.q1)
        inliers = inliers[
            inliers[name].between(
                step.lower_bound, step.upper_bound, inclusive="neither"
            )
        ]
        assert step.rows_out == len(inliers)
    saved_df = SavedTable(spark, f"{tmp_path}/inliers").read()
    assert {row.id for row in saved_df.select("id").collect()} == set(inliers.id)


def test_frequent_values_are_found_when_cardinality_exceeds_sketch_capacity(spark):
    case_expr = "CASE WHEN id % 3 = 0 THEN -1 WHEN id % 300 = 1 THEN -2 WHEN id % 150 = 2 THEN -3"
    df = spark.range(300_000, numPartitions=8).selectExpr(
        f"{case_expr} ELSE id END AS x"
    )
    actual = dict(frequent_values(df, "x", 0.005, 0.001).drop("n").collect())
    assert actual == {
        -1: pytest.approx(100_000, abs=150),
        -3: pytest.approx(2000, abs=150),
    }


def test_frequent_strings_and_parcel_ids_are_reported_verbatim(spark, odd_dir):
    properties_df = spark.read.parquet(f"{odd_dir}/properties_2017.parquet")
    sales_df = spark.read.parquet(f"{odd_dir}/predictions_2017.parquet")
    actual = approx_frequent_values(spark, odd_dir).collect()
    for name, df in {"propertyzoningdesc": properties_df, "parcelid": sales_df}.items():
        counts = {str(v): n for v, n in df.groupBy(name).count().dropna().collect()}
        total = sum(counts.values())
        reported = {row.value: row for row in actual if row.column_name == name}
        assert {value for value, n in counts.items() if n >= 0.005 * total} <= set(
            reported
        )
        for value, row in reported.items():
            assert row.n == total and counts[value] >= 0.004 * total
            assert abs(row.estimated_rows - counts[value]) <= 0.001 * total
