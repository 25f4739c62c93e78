"""Tests for profiling, histograms and density estimates on generic, non-housing tables."""

from __future__ import annotations

from datetime import date, datetime

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from residuum.operators import histograms, profiling
from residuum.operators.distributions import box_plot_summary, density_curves
from tests.support import assert_same_rows, create_df, collect_rows

BIN_EDGE_VALUES = [0.1 + step * 0.07 for step in range(11)] + [0.1, 0.31, 0.45, 0.8]


def get_bin_counts_and_range(df, closed):
    bins = (
        histograms.equal_width_counts(df, df.columns, closed=closed)
        .orderBy("bin")
        .collect()
    )
    return [row.num_rows for row in bins], [bins[0].lower_edge, bins[-1].upper_edge]


@pytest.mark.parametrize("values", [BIN_EDGE_VALUES, [2016.0] * 3, [0.0]])
def test_bins_match_numpy_and_pandas(spark, values):
    df = create_df(spark, [(x, None) for x in [*values, None]], "x double, void double")
    counts, edges = np.histogram(values)
    assert get_bin_counts_and_range(df, "left") == (
        counts.tolist(),
        [edges[0], edges[-1]],
    )
    bins, edges = pd.cut(values, 10, retbins=True)
    assert get_bin_counts_and_range(df, "right") == (
        bins.value_counts().tolist(),
        [edges[0], edges[-1]],
    )


def test_bins_covering_no_dates_have_null_bounds(spark):
    first, middle, last = (date(2017, 1, day) for day in (1, 2, 3))
    df = create_df(spark, [[first], [last], [last], [None]], "day date")
    bins_with_dates = {0: (first, first, 1), 5: (middle, middle, 0), 9: (last, last, 2)}
    expected = [
        (index, *bins_with_dates.get(index, (None, None, 0))) for index in range(10)
    ]
    assert_same_rows(histograms.day_histogram(df, "day"), expected)
    single_day_histogram = histograms.day_histogram(
        df.where(F.col("day") == last), "day"
    )
    assert collect_rows(single_day_histogram.where("first_day IS NOT NULL")) == [
        (5, last, last, 2)
    ]


def test_profile_covers_all_column_types(spark):
    schema = (
        "id int, `a.b` int, text string, flag boolean, seen timestamp_ntz, void double"
    )
    rows = [
        (3, 1, "x", True, datetime(2017, 1, 1), None),
        (1, 3, "X", True, datetime(2017, 1, 2), None),
        (2, None, "x", False, None, None),
        (4, 8, "", None, None, None),
    ]
    profile = profiling.profile_table(create_df(spark, rows, schema), keys=["id"])
    report = {row[:3]: row[3] for row in collect_rows(profile.report())}
    assert [row.id for row in profile.head.collect()] == [1, 2, 3]
    assert report["shape", "*", "rows"] == 4 and report["shape", "*", "columns"] == 5
    assert report["nulls", "seen", "percent_missing"] == 50
    assert report["row_nulls", "*", "3"] == 2
    assert [report["describe", "a.b", stat] for stat in ("mean", "25%", "max")] == [
        4,
        2,
        8,
    ]
    assert (
        report["describe", "void", "count"] == 0
        and report["describe", "void", "std"] is None
    )
    assert [report["values", "text", value] for value in ("x", "X", "")] == [2, 1, 1]
    assert report["values", "flag", "true"] == 2
    assert report["bins", "seen", "9"] == 1 and ("bins", "void", "0") not in report
    assert ("void", 4, 100.0) in collect_rows(profile.missing_per_column)


@pytest.mark.parametrize(("data_type", "value"), [("string", "x"), ("double", 1.5)])
def test_profile_handles_string_only_and_numeric_only_tables(spark, data_type, value):
    df = create_df(spark, [(1, value)], f"id int, only {data_type}")
    assert ("shape", "*", "rows", 1) in collect_rows(
        profiling.profile_table(df, keys=["id"]).report()
    )


def test_whiskers_end_at_most_extreme_values_within_iqr_fences(spark):
    rows = [*(("a", x) for x in (1, 2, 3, 4, 7, 7.5, 30, None)), ("b", 5), (None, 1)]
    actual = box_plot_summary(create_df(spark, rows, "g string, x double"), "g", "x")
    assert_same_rows(
        actual, [("a", 7, 2.5, 4.0, 7.25, 1.0, 7.5, 1), ("b", 1, *[5.0] * 5, 0)]
    )


@pytest.mark.parametrize("limits", [None, (-40.0, 40.0)])
def test_density_curves_match_exact_gaussian_kde(spark, limits):
    rng = np.random.default_rng(2)
    samples = {"wide": rng.standard_t(2, 900), "narrow": 1e-3 * rng.normal(size=96)}
    rows = [(name, x) for name, values in samples.items() for x in values.tolist()]
    rows += [("single", 1.0), *[("constant", 0.1)] * 3, ("wide", None), (None, 0.0)]
    curves = density_curves(
        create_df(spark, rows, "g string, x double"), "g", "x", 101, limits=limits
    )
    actual = curves.orderBy("point").toArrow().to_pandas()
    assert set(actual.g) == set(samples)
    for name, values in samples.items():
        bandwidth = values.std(ddof=1) * len(values) ** -0.2
        grid = np.linspace(
            *(limits or (values.min() - 3 * bandwidth, values.max() + 3 * bandwidth)),
            101,
        )
        kernels = np.exp(-0.5 * ((grid[:, None] - values) / bandwidth) ** 2)
        expected = kernels.sum(axis=1) / (1000 * bandwidth * np.sqrt(2 * np.pi))
        np.testing.assert_allclose(actual.x[actual.g == name], grid, atol=1e-12)
        np.testing.assert_allclose(
            actual.density[actual.g == name], expected, 1e-10, 1e-13
        )
