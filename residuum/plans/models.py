"""Train, evaluate and select models that predict valuation error from area, rooms and location."""

from __future__ import annotations

from collections import Counter
from collections.abc import Mapping, Sequence
from functools import partial
from itertools import combinations
from typing import TypeVar

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from residuum.catalog import job
from residuum.functions.columns import all_of, double
from residuum.operators import evaluation
from residuum.operators.covariance import Covariance, group_covariances
from residuum.operators.evaluation import SCORE_SCHEMA, MetricsLog, score_predictions
from residuum.operators.group_tests import summarize_groups
from residuum.operators.histograms import value_ranges
from residuum.operators.missing import find_non_empty_columns
from residuum.operators.regression import (
    DesignSummary,
    RegressionModel,
    fit_and_score,
    fit_tweedie,
    linear_design,
    polynomial_design,
)
from residuum.operators.sampling import TEST, TRAIN, VALIDATE, only
from residuum.operators.trees import fit_tree
from residuum.plans.homes import load_prepared_homes, training_homes
from residuum.plans.housing import ERROR_COLUMN, MODEL_FEATURES, COLUMN_RENAMES
from residuum.plans.tables import SourceTables
from residuum.sources.saved import Batch, SavedTable, load_model, save_model
from residuum.sources.scratch import cached, literal_table, new_scratch_path

LASSO_PENALTY = 0.001
TWEEDIE_PENALTY = 1.0
PENALTY_GRID = (0.0001, 0.001, 0.01, 0.1, 1.0, 10.0)
CANDIDATE_FEATURES = (
    "bathrooms",
    "bedrooms",
    "latitude",
    "longitude",
    "lotsizesquarefeet",
    "sq_footage",
    "tax_value",
    "yr_built",
)
MAX_CANDIDATES = 16

BASELINE = "baseline"
_TIE_TOLERANCE = 1e-12

Choice = TypeVar("Choice", str, float)

# Maps each candidate model to a function that fits it from a degree-3 design summary.
CANDIDATE_MODELS = {
    BASELINE: DesignSummary.baseline,
    "ols": lambda design: design.up_to_degree(1).least_squares(),
    "lasso": lambda design: design.up_to_degree(1).lasso(LASSO_PENALTY),
    "tweedie": lambda design: design.up_to_degree(1).ridge(TWEEDIE_PENALTY),
    "poly2": lambda design: design.up_to_degree(2).least_squares(),
    "poly3": DesignSummary.least_squares,
}


def predicted(model: RegressionModel | None) -> Column:
    """Return the model's prediction column, or null if there was no training data to fit one."""
    return model.prediction() if model else double(None)


@job
def mean_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate on every split a baseline that predicts the train split's mean valuation error."""
    split_stats = summarize_groups(
        load_prepared_homes(spark, data_dir, [ERROR_COLUMN, "split"]),
        ["split"],
        ERROR_COLUMN,
    )
    prediction = double(
        next((row.mean for row in only(split_stats, TRAIN).collect()), None)
    )
    bias = F.col("mean") - prediction
    return split_stats.select(
        "split",
        F.col("rows").alias("n"),
        prediction.alias("prediction"),
        bias.alias("mean_residual"),
        F.sqrt(F.try_divide("squares", "n") + bias * bias).alias("rmse"),
    )


def _training_design(spark: SparkSession, data_dir: str) -> DesignSummary | None:
    train_df = training_homes(spark, data_dir, [*MODEL_FEATURES, ERROR_COLUMN])
    return linear_design(train_df, MODEL_FEATURES, ERROR_COLUMN)


@job
def ols_regression(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit OLS, the study's selected model, on train and return coefficients in original units.

    Saves the fitted ``model``.
    """
    rows = []
    if design := _training_design(spark, data_dir):
        model = design.least_squares()
        save_model(spark, f"{output_dir or new_scratch_path(spark)}/model", model)
        coefficients = model.in_original_units().coefficients().items()
        rows = [
            (term, weight, design.n, design.rmse(model))
            for term, weight in coefficients
        ]
    schema = "term string, coefficient double, n bigint, train_rmse double"
    return literal_table(spark, rows, schema)


@job
def lasso_regression(
    spark: SparkSession,
    data_dir: str,
    alphas: Sequence[float] = (0.0001, 0.001, 0.01, 1.0),
) -> DataFrame:
    """Return standardised lasso coefficients per penalty, showing which features stay nonzero."""
    rows = []
    if design := _training_design(spark, data_dir):
        rows = [
            (alpha, *term)
            for alpha in alphas
            for term in design.lasso(alpha).coefficients().items()
        ]
    return literal_table(spark, rows, "alpha double, term string, coefficient double")


@job
def tweedie_regression(
    spark: SparkSession, data_dir: str, power: float = 1.5
) -> DataFrame:
    """Fit a log-link Tweedie model of assessed value and return its standardised coefficients.

    The valuation error can be negative, so a power above 0 needs this positive target instead.
    """
    target = F.col("tax_value")
    train_df = training_homes(spark, data_dir, [*MODEL_FEATURES, "tax_value"]).where(
        target > 0
    )
    rows = []
    if model := fit_tweedie(train_df, MODEL_FEATURES, "tax_value", power):
        deviance = evaluation.tweedie_deviance(target, model.prediction(), power)
        [fit_stats] = train_df.agg(F.count(deviance), F.avg(deviance)).collect()
        rows = [(*term, *fit_stats) for term in model.coefficients().items()]
    schema = "term string, coefficient double, n bigint, mean_deviance double"
    return literal_table(spark, rows, schema)


@job
def polynomial_regression(
    spark: SparkSession, data_dir: str, degrees: Sequence[int] = (2, 3)
) -> DataFrame:
    """Predict each held-out home's error with polynomial models (degrees 2 and 3 by default)."""
    homes = load_prepared_homes(
        spark, data_dir, ["id", *MODEL_FEATURES, ERROR_COLUMN, "split"]
    )
    design = polynomial_design(
        only(homes, TRAIN), MODEL_FEATURES, ERROR_COLUMN, max(degrees)
    )
    models = {
        d: design.up_to_degree(d).least_squares() if design else None for d in degrees
    }
    predictions = [
        predicted(model).alias(f"prediction_degree_{d}") for d, model in models.items()
    ]
    holdout_df = homes.where(F.col("split") != TRAIN).drop(ERROR_COLUMN).distinct()
    return holdout_df.select("id", "split", *predictions)


def _score_models(
    homes: DataFrame, rows: int, models: Mapping[str, RegressionModel | None]
) -> list[Row]:
    """Score each model, reporting the split size ``rows`` as ``n`` even if no rows were scored."""
    scores = score_predictions(
        homes, ERROR_COLUMN, {name: predicted(m) for name, m in models.items()}
    )
    return [Row(**score.asDict() | {"n": rows}) for score in scores]


def _select_lowest_error(errors: Mapping[Choice, float | None]) -> Choice:
    """Return the key with the lowest error, breaking ties within tolerance by smallest key."""
    valid_errors = {key: error for key, error in errors.items() if error is not None}
    threshold = min(valid_errors.values(), default=0.0) * (1 + _TIE_TOLERANCE)
    return min(
        [key for key, error in valid_errors.items() if error <= threshold] or errors
    )


def select_model(
    homes: DataFrame, output_dir: str, batch: Batch | None = None
) -> DataFrame:
    """Compute and save the outputs of :func:`model_selection` for homes with a ``split`` column.

    Appending scores is idempotent for a given ``batch``.
    """
    spark = homes.sparkSession
    split_sizes = Counter(dict(homes.groupBy("split").count().collect()))
    design = polynomial_design(
        only(homes, TRAIN), MODEL_FEATURES, ERROR_COLUMN, degree=3
    )
    models = {
        name: fit(design) if design else None for name, fit in CANDIDATE_MODELS.items()
    }

    validation_scores = _score_models(
        only(homes, VALIDATE), split_sizes[VALIDATE], models
    )
    MetricsLog(SavedTable(spark, f"{output_dir}/validate_metrics")).record(
        validation_scores, batch
    )
    best_name = _select_lowest_error(
        {
            score.model: score.rmse
            for score in validation_scores
            if score.model != BASELINE
        }
    )
    if models[best_name]:
        save_model(spark, f"{output_dir}/model", models[best_name])

    test_scores = _score_models(
        only(homes, TEST),
        split_sizes[TEST],
        {m: models[m] for m in (BASELINE, best_name)},
    )
    scores = {VALIDATE: validation_scores, TEST: test_scores}
    rows = [
        (split, *score, score.model == best_name)
        for split in scores
        for score in scores[split]
    ]
    return literal_table(
        spark, rows, f"split string, {SCORE_SCHEMA}, is_winner boolean"
    )


@job
def model_selection(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compare five models and the baseline on validate, then score the best of the five on test.

    All models are fitted from one summary of the train split, and the test split is not used for
    selection. Appends to the table ``validate_metrics`` and saves the best ``model``.
    """
    homes = load_prepared_homes(
        spark, data_dir, [*MODEL_FEATURES, ERROR_COLUMN, "split"]
    )
    return select_model(homes, output_dir or new_scratch_path(spark))


def _compute_split_covariances(
    homes: DataFrame, features: Sequence[str]
) -> tuple[Covariance | None, Covariance | None]:
    """Compute train and validation covariances in one scan, to fit and score many linear models."""
    covariances = group_covariances(
        homes.where(F.col("split") != TEST), [*features, ERROR_COLUMN], by=["split"]
    )
    return covariances.get((TRAIN,)), covariances.get((VALIDATE,))


@job
def penalty_search(
    spark: SparkSession, data_dir: str, alphas: Sequence[float] = PENALTY_GRID
) -> DataFrame:
    """Grid-search penalties for the lasso and power-0 Tweedie models, flagging the best for each."""
    homes = load_prepared_homes(
        spark, data_dir, [*MODEL_FEATURES, ERROR_COLUMN, "split"]
    )
    covariances = _compute_split_covariances(homes, MODEL_FEATURES)
    rows = []
    for name, fit in {
        "lasso": DesignSummary.lasso,
        "tweedie": DesignSummary.ridge,
    }.items():
        errors = {
            alpha: fit_and_score(partial(fit, alpha=alpha), *covariances)
            for alpha in alphas
        }
        best_alpha = _select_lowest_error(
            {alpha: rmse.held_out for alpha, rmse in errors.items()}
        )
        rows += [
            (name, alpha, *rmse, alpha == best_alpha) for alpha, rmse in errors.items()
        ]
    schema = "model string, alpha double, train_rmse double, validate_rmse double, is_best boolean"
    return literal_table(spark, rows, schema)


@job
def feature_subset_search(
    spark: SparkSession, data_dir: str, candidates: Sequence[str] = CANDIDATE_FEATURES
) -> DataFrame:
    """Evaluate OLS on every non-empty subset of the candidate features, reusing one summary.

    If a feature was dropped as sparse, only the subsets that contain it get null scores.
    """
    if len(candidates) > MAX_CANDIDATES:
        raise ValueError(f"More than {MAX_CANDIDATES} candidates make too many subsets")
    homes = load_prepared_homes(spark, data_dir, [*candidates, ERROR_COLUMN, "split"])
    usable_features = find_non_empty_columns(homes, candidates)
    covariances = _compute_split_covariances(homes, usable_features)
    rows = []
    for size in range(1, len(candidates) + 1):
        for subset in combinations(candidates, size):
            fit = partial(
                DesignSummary.least_squares, terms=[(feature,) for feature in subset]
            )
            errors = (
                fit_and_score(fit, *covariances)
                if set(subset) <= set(usable_features)
                else (None, None)
            )
            rows.append(("+".join(subset), size, *errors))
    schema = (
        "features string, num_features int, train_rmse double, validate_rmse double"
    )
    return literal_table(spark, rows, schema)


@job
def error_segment_tree(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    candidates: Sequence[str] = CANDIDATE_FEATURES,
    depth: int = 4,
    min_share: float = 0.01,
) -> DataFrame:
    """Fit a regression tree on the train split to find feature interactions and threshold effects.

    Returns each node's split condition, plus its row count and mean error on the train and
    validation splits. Saves the fitted ``tree``.
    """
    homes = load_prepared_homes(spark, data_dir, [*candidates, ERROR_COLUMN, "split"])
    train_df, rows = only(homes, TRAIN), []
    if tree := fit_tree(
        train_df,
        find_non_empty_columns(train_df, candidates),
        ERROR_COLUMN,
        depth,
        min_share,
    ):
        save_model(spark, f"{output_dir or new_scratch_path(spark)}/tree", tree)
        segments = tree.with_nodes(homes.where(F.col("split") != TEST)).groupBy(
            "node", "split"
        )
        segment_stats = {
            row[:2]: row[2:]
            for row in segments.agg(F.count("*"), F.avg(ERROR_COLUMN)).collect()
        }
        for node in sorted(tree.means):
            node_stats = (
                *segment_stats[node, TRAIN],
                *segment_stats.get((node, VALIDATE), (0, None)),
            )
            rows.append((node, *tree.splits.get(node, (None, None)), *node_stats))
    schema = """
        node int, feature string, threshold double, n_train bigint, mean_train double,
        n_validate bigint, mean_validate double
    """
    return literal_table(spark, rows, schema)


@job
def regression_metrics(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    models: Sequence[str] = ("zero", "county_mean", "zip_mean", "zero"),
) -> DataFrame:
    """Score naive predictors over all sales, and append each score to the table ``metrics``.

    They predict either zero or the mean error of the sale's county or ZIP region. The table is
    append-only, so a model that is listed twice gets two entries.
    """
    region_columns = {"county_mean": "fips", "zip_mean": "regionidzip"}
    sales = SourceTables(spark, data_dir).scored_sales(*region_columns.values())
    with cached(sales.select(ERROR_COLUMN, *region_columns.values())) as sales:
        predictions_df = sales.withColumn("zero", F.lit(0.0))
        for name, region in region_columns.items():
            predictions_df = evaluation.with_group_mean(
                predictions_df, sales, region, ERROR_COLUMN, name
            )
        scores = score_predictions(
            predictions_df, ERROR_COLUMN, {name: F.col(name) for name in models}
        )
    metrics_log = MetricsLog(
        SavedTable(spark, f"{output_dir or new_scratch_path(spark)}/metrics")
    )
    for name in models:
        metrics_log.record([score for score in scores if score.model == name])
    return metrics_log.read()


@job
def score_all_properties(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit and save the selected OLS model, then predict the error of every property, sold or not.

    ``within_train_range`` is false where the model has to extrapolate. Saves the ``model`` and the
    table ``scores``.
    """
    output_path = output_dir or new_scratch_path(spark)
    train_df = training_homes(spark, data_dir, [*MODEL_FEATURES, ERROR_COLUMN])
    model = None
    if design := linear_design(train_df, MODEL_FEATURES, ERROR_COLUMN):
        save_model(spark, f"{output_path}/model", design.least_squares())
        model = load_model(spark, f"{output_path}/model", RegressionModel)
    train_ranges = value_ranges(train_df, MODEL_FEATURES)
    within_train_range = all_of(
        F.col(name).between(*map(double, train_ranges[name])) for name in MODEL_FEATURES
    )

    properties = (
        SourceTables(spark, data_dir).properties().withColumnsRenamed(COLUMN_RENAMES)
    )
    scores = properties.withColumn("predicted_logerror", predicted(model)).select(
        "id",
        "parcelid",
        "predicted_logerror",
        F.when(F.col("predicted_logerror").isNotNull(), within_train_range).alias(
            "within_train_range"
        ),
    )
    return SavedTable(spark, f"{output_path}/scores").replace(scores).read()
