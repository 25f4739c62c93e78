"""Test regression models against row-level reference fits and optimality conditions."""

from __future__ import annotations

from itertools import combinations_with_replacement

import numpy as np
import pytest
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import functions as F

from residuum.operators import covariance, regression
from residuum.operators.evaluation import (
    MetricsLog,
    score_predictions,
    tweedie_deviance,
)
from residuum.operators.regression import (
    RegressionModel,
    fit_tweedie,
    linear_design,
    polynomial_design,
)
from residuum.plans import models
from residuum.plans.housing import MODEL_FEATURES, COLUMN_RENAMES
from residuum.sources.saved import SavedTable, load_model
from residuum.streaming.monitors import stream_model_monitor
from tests.support import assert_same_rows, run_reference_query, create_df, collect_rows

FEATURES = list(MODEL_FEATURES)


@pytest.fixture(scope="module")
def splits(odd_dir):
    return dict(
        list(run_reference_query(odd_dir, "exploration_splits").groupby("split"))
    )


@pytest.fixture
def line(spark):
    rows = [
        (x, y, 0.1, 2.0 * x)
        for x, y in [(1, 2), (2, 5), (3, 4), (4, 9), (7, 15), (9, None)]
    ]
    return create_df(spark, rows, "x int, y int, flat double, twin double")


def matrix(pdf, train, features=FEATURES, degree=1):
    """Build a polynomial design matrix with an intercept, standardising features on train."""
    scaled = (
        (pdf[features] - train[features].mean()) / train[features].std(ddof=0)
    ).to_numpy()
    indices = range(len(features))
    terms = [
        t for d in range(degree + 1) for t in combinations_with_replacement(indices, d)
    ]
    return np.array([scaled[:, list(term)].prod(axis=1) for term in terms]).T


def fit(train, features=FEATURES, degree=1, l1=0.0, l2=0.0):
    """Return a reference predictor fitted in NumPy, by proximal gradient descent if regularised."""
    x = matrix(train, train, features, degree)
    y = train.logerror.to_numpy()
    weights, step = np.linalg.lstsq(x, y)[0], 1 / x.shape[1]
    for _ in range(3000 if l1 or l2 else 0):
        weights += step * x.T @ (y - x @ weights) / len(y)
        weights[1:] = (weights[1:] - weights[1:].clip(-step * l1, step * l1)) / (
            1 + step * l2
        )
    return lambda pdf: matrix(pdf, train, features, degree) @ weights


def rmse(pdf, predict):
    return np.sqrt(((pdf.logerror - predict(pdf)) ** 2).mean())


def test_coefficients_match_closed_form_solutions(line):
    design = linear_design(line, ["x"], "y")
    assert design.least_squares().in_original_units().weights == pytest.approx(
        [2.169811]
    )
    scaled_alpha = 1 / design.scaler.scales["x"]
    assert design.lasso(scaled_alpha).in_original_units().weights == pytest.approx(
        [1.933962]
    )
    assert design.ridge(1.0).weights[0] == pytest.approx(
        design.least_squares().weights[0] / 2
    )
    assert design.lasso(100).coefficients() == {"intercept": 7, "x": 0}


def test_constant_and_collinear_features_do_not_affect_fit(line):
    simple, redundant = (
        linear_design(line, names, "y") for names in (["x"], ["flat", "x", "twin"])
    )
    assert (
        redundant.unique_least_squares() is None
        and redundant.independent_terms() == [("x",)]
    )
    expected_rmse = simple.rmse(simple.unique_least_squares())
    assert redundant.rmse(redundant.least_squares()) == pytest.approx(expected_rmse)
    assert redundant.rmse(redundant.lasso(1e-9)) == pytest.approx(expected_rmse)
    weights = fit_tweedie(line, ["flat", "x", "twin"], "y", 1.5).weights
    assert weights == pytest.approx([0, *fit_tweedie(line, ["x"], "y", 1.5).weights, 0])
    assert fit_tweedie(line, ["flat"], "y", 1.5).intercept == pytest.approx(np.log(7))


def test_recovers_polynomial_from_large_magnitude_and_binary_features(spark):
    rows = [
        (34e6 + 1000 * n, n % 2, (n / 10 - 2) ** 3 + n * (n % 2)) for n in range(40)
    ]
    df = create_df(spark, rows, "far double, flag int, y double")
    model = polynomial_design(df, ["far", "flag"], "y", degree=3).least_squares()
    assert df.select(F.max(F.abs(F.col("y") - model.prediction()))).first()[0] < 1e-9


def test_lasso_matches_mllib(spark):
    rng = np.random.default_rng(6)
    x = rng.normal(size=(300, 3)) @ rng.normal(size=(3, 3))
    y = x @ [1, 0, -0.5] + rng.normal(size=300)
    df = create_df(
        spark, np.c_[x, y].tolist(), "a double, b double, c double, label double"
    )
    design = linear_design(df, ["a", "b", "c"], "label")
    assembler = VectorAssembler(inputCols=["a", "b", "c"], outputCol="features")
    estimator = LinearRegression(regParam=0.2, elasticNetParam=1.0, tol=1e-12)
    expected = estimator.fit(
        assembler.transform(design.scaler.transform(df))
    ).coefficients
    assert design.lasso(0.2).weights == pytest.approx(expected.tolist(), abs=1e-5)


@pytest.mark.parametrize("power", [1, 2])
def test_tweedie_deviance_is_continuous_in_power(line, power):
    deviances = (
        F.avg(tweedie_deviance(F.col("y"), F.col("x"), p))
        for p in (power, power + 1e-6)
    )
    deviance, perturbed_deviance = line.agg(*deviances).first()
    assert deviance == pytest.approx(perturbed_deviance, rel=1e-4)


def test_group_covariances_raises_when_max_groups_exceeded(line, monkeypatch):
    monkeypatch.setattr(covariance, "MAX_GROUPS", 4)
    with pytest.raises(ValueError, match="more than 4 groups"):
        covariance.group_covariances(line, ["twin", "y"], by=["x"])


def test_solvers_raise_on_non_convergence(line, monkeypatch):
    monkeypatch.setattr(regression, "_LASSO_MAX_SWEEPS", 1)
    monkeypatch.setattr(regression, "_TWEEDIE_STEPS", 1)
    with pytest.raises(RuntimeError, match="lasso did not converge"):
        linear_design(line, ["x"], "y").lasso(0.1)
    with pytest.raises(RuntimeError, match="Tweedie model did not converge"):
        fit_tweedie(line, ["x"], "y", 1.5)


def test_bias_lowers_r2_not_explained_variance_and_metrics_are_append_only(
    spark, line, tmp_path
):
    [score] = score_predictions(line, "y", {"x": F.col("x")})
    assert score[1:] == pytest.approx((5, 4.472136, 0.667925, 0.056604), abs=1e-6)
    [constant_score] = score_predictions(line, "flat", {"x": F.col("x")})
    assert constant_score.explained_variance is None and constant_score.r2 is None
    for scores in ([score], [constant_score, score]):
        MetricsLog(SavedTable(spark, str(tmp_path))).record(scores)
    metrics_df = SavedTable(spark, str(tmp_path)).read()
    assert_same_rows(metrics_df, [(1, *score), (2, *constant_score), (3, *score)])


@pytest.mark.runs(job=models.ols_regression)
def test_ols_reports_coefficients_in_original_units(run, spark, splits):
    train = splits["train"]
    rows = run.result.collect()
    assert [row.term for row in rows] == ["intercept", *FEATURES]
    intercept, *weights = (row.coefficient for row in rows)
    np.testing.assert_allclose(
        intercept + train[FEATURES] @ weights, fit(train)(train), atol=1e-10
    )
    assert rows[0][2:] == pytest.approx((len(train), rmse(train, fit(train))))
    saved_model = load_model(spark, f"{run.output_dir}/model", RegressionModel)
    assert list(saved_model.in_original_units().weights) == weights


@pytest.mark.runs(job=models.lasso_regression)
def test_lasso_coefficients_satisfy_kkt_conditions(run, splits):
    x = matrix(splits["train"], splits["train"])
    y = splits["train"].logerror
    result_pdf = run.result.toArrow().to_pandas()
    assert len(result_pdf) == 24
    for alpha, terms in result_pdf.groupby("alpha"):
        weights = terms.coefficient.to_numpy()
        neg_gradient = x.T @ (y - x @ weights) / len(y)
        l1_gradient = alpha * np.sign(np.r_[0, weights[1:]])
        np.testing.assert_allclose(
            neg_gradient[weights != 0], l1_gradient[weights != 0], atol=1e-10
        )
        assert np.abs(neg_gradient).max() <= alpha + 1e-10


@pytest.mark.runs(job=models.tweedie_regression)
def test_tweedie_regression_minimises_deviance(run, splits):
    x = matrix(splits["train"], splits["train"])
    y = splits["train"].tax_value.to_numpy()
    rows = run.result.collect()
    mean = np.exp(x @ [row.coefficient for row in rows])
    irls_step = np.linalg.solve(x.T * mean**0.5 @ x, x.T @ ((y - mean) / mean**0.5))
    assert np.abs(irls_step).max() < 1e-6
    deviance = (4 * (y**0.5 - mean**0.5) ** 2 / mean**0.5).mean()
    assert rows[0][2:] == pytest.approx((len(y), deviance))


@pytest.mark.runs(job=models.polynomial_regression)
def test_polynomial_predictions_match_reference_on_held_out_splits(run, splits):
    expected = []
    for split in ("validate", "test"):
        homes = splits[split].drop_duplicates("id")
        predictions = (fit(splits["train"], degree=degree)(homes) for degree in (2, 3))
        expected += zip(homes.id, homes.split, *predictions)
    assert_same_rows(run.result, expected, tolerance=1e-6)


@pytest.mark.runs(job=models.model_selection)
def test_best_validation_model_is_evaluated_on_test_split_and_saved(run, spark, splits):
    train = splits["train"]
    predictors = {
        "ols": fit(train),
        "lasso": fit(train, l1=0.001),
        "tweedie": fit(train, l2=1.0),
        "poly2": fit(train, degree=2),
        "poly3": fit(train, degree=3),
    }
    best_name = min(
        predictors, key=lambda name: rmse(splits["validate"], predictors[name])
    )
    predictors["baseline"] = fit(train, degree=0)
    expected = []
    for split, names in {
        "validate": predictors,
        "test": ["baseline", best_name],
    }.items():
        for name in names:
            y_true = splits[split].logerror
            residual = y_true - predictors[name](splits[split])
            mse = (residual**2).mean()
            variance = y_true.var(ddof=0)
            scores = mse**0.5, 1 - residual.var(ddof=0) / variance, 1 - mse / variance
            expected.append((split, name, len(y_true), *scores, name == best_name))
    assert_same_rows(run.result, expected, 1e-7)

    assert SavedTable(spark, f"{run.output_dir}/validate_metrics").read().count() == 6
    saved_model = load_model(spark, f"{run.output_dir}/model", RegressionModel)
    schema = ", ".join(f"{name} double" for name in FEATURES)
    [actual] = collect_rows(
        create_df(spark, train[FEATURES].values[:1], schema).select(
            saved_model.prediction()
        )
    )
    assert actual == pytest.approx(predictors[best_name](train[:1]))


@pytest.mark.runs(job=models.penalty_search)
def test_penalty_search_evaluates_every_alpha_and_flags_best(run, splits):
    rows = run.result.collect()
    for name, penalty in {"lasso": "l1", "tweedie": "l2"}.items():
        trials = [row for row in rows if row.model == name]
        assert [row.alpha for row in trials] == [0.0001, 0.001, 0.01, 0.1, 1, 10]
        for row in trials:
            predict = fit(splits["train"], **{penalty: row.alpha})
            expected = [rmse(splits[split], predict) for split in ("train", "validate")]
            assert [row.train_rmse, row.validate_rmse] == pytest.approx(
                expected, rel=1e-9
            )
        best_rmse = min(row.validate_rmse for row in trials)
        assert [row.validate_rmse for row in trials if row.is_best] == [best_rmse]


@pytest.mark.runs(job=models.feature_subset_search)
def test_feature_subset_search_evaluates_every_subset(run, splits):
    rows = run.result.collect()
    assert len({row.features for row in rows}) == len(rows) == 255
    for row in rows:
        features = row.features.split("+")
        assert features == sorted(features) and len(features) == row.num_features
        predict = fit(splits["train"], features)
        expected = [rmse(splits[split], predict) for split in ("train", "validate")]
        assert [row.train_rmse, row.validate_rmse] == pytest.approx(expected, rel=1e-9)


@pytest.mark.runs(job=models.score_all_properties)
def test_scores_all_properties(run, odd_dir, splits):
    properties = run_reference_query(odd_dir, "roll").rename(columns=COLUMN_RENAMES)
    train = splits["train"]
    inputs = properties[FEATURES]
    in_range = (
        (inputs >= train[FEATURES].min()) & (inputs <= train[FEATURES].max())
    ).all(axis=1)
    expected = [
        (
            (property_id, None, None)
            if np.isnan(prediction)
            else (property_id, prediction, is_in_range)
        )
        for property_id, prediction, is_in_range in zip(
            properties.id, fit(train)(properties), in_range
        )
    ]
    assert_same_rows(run.result.drop("parcelid"), expected)


def test_model_monitor_reports_monthly_rmse_and_reuses_model(
    spark, odd_dir, splits, tmp_path
):
    sales = run_reference_query(odd_dir, "scored_sales").rename(columns=COLUMN_RENAMES)
    sales = sales.dropna(subset=[*FEATURES, "transactiondate"])
    predictors = [fit(splits["train"], degree=degree) for degree in (1, 0)]
    expected = [
        (month, len(pdf), *(rmse(pdf, predict) for predict in predictors))
        for month, pdf in sales.groupby(
            sales.transactiondate.map(lambda day: day.replace(day=1))
        )
    ]
    for _ in range(2):
        assert_same_rows(stream_model_monitor(spark, odd_dir, str(tmp_path)), expected)
    assert len(list((tmp_path / "model").iterdir())) == 1
