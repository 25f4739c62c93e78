"""Test results when a county code, a feature, the error column or an entire split is missing.

Expected values are computed directly from the rows rather than from the SQL definitions.
"""

from __future__ import annotations

import math
from collections import Counter

import pandas as pd
import pytest

from residuum.plans import clusters, comparisons, correlations, models
from residuum.plans.homes import STUDY_FOLDER_SETTING, load_prepared_homes
from residuum.plans.housing import ERROR_COLUMN, MODEL_FEATURES
from residuum.plans.tables import PROPERTIES, SALES
from tests.odd_tables import make_edge_case_tables, write_tables
from tests.support import collect_rows, settings


def make_tables_with_sparse_column(data_dir, table, column):
    """Write the edge-case tables with the given column set to null in three of every four rows."""
    tables = make_edge_case_tables(homes=200)
    rows = [
        row | {column: None} if i % 4 else row for i, row in enumerate(tables[table])
    ]
    return write_tables(data_dir, tables | {table: rows})


def test_unknown_and_null_fips_codes_default_to_ventura(spark, odd_dir):
    tables = make_edge_case_tables()
    county_by_fips = {6037: "Los Angeles", 6059: "Orange"}
    joined_rows = [
        (home.get("fips"), sale[ERROR_COLUMN])
        for home in tables[PROPERTIES]
        for sale in tables[SALES]
        if home.get("parcelid") == sale["parcelid"] is not None
        if sale[ERROR_COLUMN] is not None and not math.isnan(sale[ERROR_COLUMN])
    ]
    assert {None, 6001} <= {fips for fips, _ in joined_rows}
    counties = pd.Series(
        [county_by_fips.get(fips, "Ventura") for fips, _ in joined_rows]
    )
    errors = pd.Series([error for _, error in joined_rows])
    abs_deviations = (errors - errors.groupby(counties).transform("median")).abs()
    fitted = abs_deviations.groupby(counties).transform("mean")
    expected_f = (
        fitted.var() / (abs_deviations - fitted).var() * (len(joined_rows) - 3) / 2
    )

    actual = comparisons.levene_test(spark, odd_dir).first()
    assert actual[:4] == ("county", len(joined_rows), 3, pytest.approx(expected_f))


def test_sparse_feature_only_affects_subsets_that_include_it(spark, tmp_path):
    data_dir = make_tables_with_sparse_column(tmp_path, PROPERTIES, "lotsizesquarefeet")
    with settings(spark, {STUDY_FOLDER_SETTING: f"{tmp_path}/study"}):
        subsets_df = models.feature_subset_search(spark, data_dir)
        rmse_by_subset = dict(collect_rows(subsets_df.select("features", "train_rmse")))
        ols_row = models.ols_regression(spark, data_dir).first()
        tree_features = {
            row.feature for row in models.error_segment_tree(spark, data_dir).collect()
        }
    assert all(
        (rmse is None) == ("lotsize" in subset)
        for subset, rmse in rmse_by_subset.items()
    )
    assert rmse_by_subset["+".join(sorted(MODEL_FEATURES))] == pytest.approx(
        ols_row.train_rmse
    )
    assert len(tree_features) > 1 and "lotsizesquarefeet" not in tree_features


def test_row_counts_are_reported_when_error_column_is_sparse(spark, tmp_path):
    data_dir = make_tables_with_sparse_column(tmp_path, SALES, ERROR_COLUMN)
    with settings(spark, {STUDY_FOLDER_SETTING: f"{tmp_path}/study"}):
        homes = collect_rows(
            load_prepared_homes(spark, data_dir, ["split", ERROR_COLUMN])
        )
        selection_rows = models.model_selection(spark, data_dir).collect()
        correlation_rows = correlations.correlation_test(spark, data_dir).collect()
        target_rows = clusters.cluster_target_test(spark, data_dir).collect()
        regression_rows = clusters.per_cluster_regression(spark, data_dir).collect()
        assert clusters.cluster_feature_regression(spark, data_dir).isEmpty()

    split_counts = Counter(split for split, error in homes if error is None)
    assert split_counts.total() == len(homes) and len(split_counts) == 3
    assert all(
        (row.n, row.rmse) == (split_counts[row.split], None) for row in selection_rows
    )
    assert [(row.n, row.r) for row in correlation_rows] == [
        (split_counts["train"], None)
    ] * 4
    assert (
        sum(row.n for row in target_rows)
        == len(clusters.FEATURE_SETS) * split_counts["train"]
    )
    assert sum(row.n_train for row in regression_rows) == split_counts["train"]
    assert sum(row.n_validate for row in regression_rows) == split_counts["validate"]


def test_row_counts_are_reported_without_train_split(spark, tmp_path):
    columns = [f"double(id) AS {name}" for name in (*MODEL_FEATURES, ERROR_COLUMN)]
    homes_df = spark.range(5).selectExpr(
        *columns, "if(id < 3, 'validate', 'test') AS split"
    )
    result_df = models.select_model(homes_df, str(tmp_path)).select(
        "split", "n", "rmse"
    )
    assert set(collect_rows(result_df)) == {("validate", 3, None), ("test", 2, None)}
