"""Regression models for a numeric target.

Least squares, ridge and lasso depend on the data only through its covariance statistics. Spark
computes those in one scan, so each penalty, degree or feature subset only requires solving for a
few dozen unknowns instead of another pass. The Tweedie model has no such sufficient statistics and
is fitted with MLlib.

All fits standardise features by their mean and population standard deviation, leave the intercept
unpenalised and skip rows with a null input.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from itertools import combinations_with_replacement
from typing import NamedTuple

import numpy as np
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from residuum.functions.columns import column, sql_double
from residuum.operators.covariance import Covariance, group_covariances, wide_covariance
from residuum.operators.scaling import Scaler, fit_standard
from residuum.sources.scratch import cached

# The features whose product a weight applies to: ("area",) or ("area", "area", "rooms").
Term = tuple[str, ...]

# Directions with less than this fraction of the largest variance are treated as collinear.
_COLLINEARITY_TOLERANCE = 1e-12

_LASSO_TOLERANCE = 1e-13
_LASSO_MAX_SWEEPS = 100_000
_TWEEDIE_STEPS = 100


@dataclass(frozen=True)
class RegressionModel:
    """An intercept plus weighted products of scaled features, with an optional log link."""

    scaler: Scaler
    terms: tuple[Term, ...]
    weights: tuple[float, ...]
    intercept: float
    log_link: bool = False

    @classmethod
    def from_dict(cls, data: Mapping) -> RegressionModel:
        scaler = Scaler.from_dict(data["scaler"])
        terms = tuple(map(tuple, data["terms"]))
        return cls(
            scaler, terms, tuple(data["weights"]), data["intercept"], data["log_link"]
        )

    def prediction(self) -> Column:
        """Return the prediction from unscaled features; null if any feature it uses is null."""
        products = (_term_sql(self.scaler, term) for term in self.terms)
        weighted_terms = (
            f"{sql_double(weight)} * {x}" for weight, x in zip(self.weights, products)
        )
        linear_predictor = F.expr(
            f"nanvl({' + '.join([sql_double(self.intercept), *weighted_terms])}, NULL)"
        )
        return F.exp(linear_predictor) if self.log_link else linear_predictor

    def coefficients(self) -> dict[str, float]:
        """Return the intercept and the weight of each term, in the model's scaled feature space."""
        names = ("*".join(term) for term in self.terms)
        return {"intercept": self.intercept, **dict(zip(names, self.weights))}

    def in_original_units(self) -> RegressionModel:
        """Return the equivalent model for unscaled features. All terms must have degree 1."""
        names = [name for (name,) in self.terms]
        weights = [
            weight / self.scaler.scales[name]
            for name, weight in zip(names, self.weights)
        ]
        shift = sum(
            weight * self.scaler.offsets[name] for name, weight in zip(names, weights)
        )
        scaler = Scaler.identity(names)
        intercept = self.intercept - shift
        return RegressionModel(
            scaler, self.terms, tuple(weights), intercept, self.log_link
        )


def _term_sql(scaler: Scaler, term: Term) -> str:
    return "(" + " * ".join(map(scaler.operand_sql, term)) + ")"


@dataclass(frozen=True, eq=False)
class DesignSummary:
    """Sufficient statistics for fitting and scoring linear models on a dataset.

    ``covariance`` covers the ``terms`` of the scaled features, followed by the target.
    """

    scaler: Scaler
    terms: tuple[Term, ...]
    covariance: Covariance

    @classmethod
    def from_covariance(
        cls, raw_cov: Covariance, scaler: Scaler | None = None
    ) -> DesignSummary:
        """Build a summary from the covariance of the unscaled features, followed by the target.

        By default, the scaler is fitted on this data. For held-out data, pass the training
        ``scaler``.
        """
        features = raw_cov.names[:-1]
        stddevs = [math.sqrt(variance) or 1.0 for variance in raw_cov.matrix.diagonal()]
        scaler = scaler or Scaler(
            dict(zip(features, raw_cov.means.tolist())), dict(zip(features, stddevs))
        )
        offsets = np.array([*(scaler.offsets[name] for name in features), 0.0])
        scales = np.array([*(scaler.scales[name] for name in features), 1.0])
        means = (raw_cov.means - offsets) / scales
        matrix = raw_cov.matrix / np.outer(scales, scales)
        terms = tuple((name,) for name in features)
        return cls(scaler, terms, Covariance(raw_cov.names, raw_cov.n, means, matrix))

    @property
    def n(self) -> int:
        return self.covariance.n

    def independent_terms(self) -> list[Term]:
        """Return the terms that are neither constant nor a linear combination of earlier terms."""
        selected: list[Term] = []
        for term in self.terms:
            gram, _ = self._normal_equations([*selected, term])
            if np.linalg.eigvalsh(gram)[0] > _COLLINEARITY_TOLERANCE * gram.trace():
                selected.append(term)
        return selected

    def baseline(self) -> RegressionModel:
        """Return the intercept-only model, which always predicts the target mean."""
        return self._model([], np.zeros(0))

    def least_squares(self, terms: Sequence[Term] | None = None) -> RegressionModel:
        """Fit ordinary least squares, using the minimum-norm solution if rank-deficient."""
        terms = self.terms if terms is None else terms
        gram, target_cov = self._normal_equations(terms)
        # Powers of a skewed feature have far higher variance than the feature, so rescale first.
        scales = np.sqrt(np.maximum(gram.diagonal(), 1.0))
        solution = np.linalg.lstsq(
            gram / np.outer(scales, scales),
            target_cov / scales,
            _COLLINEARITY_TOLERANCE,
        )[0]
        return self._model(terms, solution / scales)

    def unique_least_squares(self) -> RegressionModel | None:
        """Fit least squares on all terms, or return ``None`` if the solution is not unique."""
        return (
            self.least_squares()
            if len(self.independent_terms()) == len(self.terms)
            else None
        )

    def ridge(self, alpha: float) -> RegressionModel:
        """Minimise half the MSE plus ``alpha / 2`` times the squared L2 norm of the weights.

        This is also the penalised Tweedie model with power 0, the only one that allows negative
        targets.
        """
        gram, target_cov = self._normal_equations(self.terms)
        penalised_gram = gram + alpha * np.eye(len(gram))
        return self._model(
            self.terms,
            np.linalg.lstsq(penalised_gram, target_cov, _COLLINEARITY_TOLERANCE)[0],
        )

    def lasso(self, alpha: float) -> RegressionModel:
        """Minimise half the MSE plus ``alpha`` times the L1 norm of the weights.

        Uses coordinate descent on the covariances (Friedman, Hastie and Tibshirani, 2010), so
        weights eliminated by the penalty are exactly 0.
        """
        gram, target_cov = self._normal_equations(self.terms)
        weights = np.zeros(len(target_cov))
        for _ in range(_LASSO_MAX_SWEEPS):
            previous_weights = weights.copy()
            for j in np.flatnonzero(gram.diagonal()):
                residual_cov = (
                    target_cov[j] - gram[j] @ weights + gram[j, j] * weights[j]
                )
                weights[j] = (
                    residual_cov - np.clip(residual_cov, -alpha, alpha)
                ) / gram[j, j]
            # A weight shrunk almost to zero still carries the rounding error of the covariances.
            tolerance_scale = np.abs([weights, target_cov]).max()
            if (
                np.abs(weights - previous_weights).max()
                <= _LASSO_TOLERANCE * tolerance_scale
            ):
                return self._model(self.terms, weights)
        raise RuntimeError(f"The lasso did not converge in {_LASSO_MAX_SWEEPS} sweeps")

    def up_to_degree(self, degree: int) -> DesignSummary:
        """Return this summary restricted to terms of degree at most ``degree``."""
        terms = tuple(term for term in self.terms if len(term) <= degree)
        indices = [*self._places(terms), -1]
        full_cov = self.covariance
        names = tuple(full_cov.names[index] for index in indices)
        subset_cov = Covariance(
            names,
            full_cov.n,
            full_cov.means[indices],
            full_cov.matrix[np.ix_(indices, indices)],
        )
        return DesignSummary(self.scaler, terms, subset_cov)

    def rmse(self, model: RegressionModel) -> float:
        """Compute the RMSE on this dataset of a linear model that uses the same scaler."""
        if model.scaler != self.scaler or model.log_link:
            raise ValueError(
                "Only a model without a link and with this design's scaler fits"
            )
        residual = np.zeros(len(self.terms) + 1)
        residual[[*self._places(model.terms), -1]] = [*model.weights, -1.0]
        bias = residual @ self.covariance.means + model.intercept
        return math.sqrt(
            max(residual @ self.covariance.matrix @ residual, 0.0) + bias**2
        )

    def _places(self, terms: Sequence[Term]) -> list[int]:
        return [self.terms.index(term) for term in terms]

    def _normal_equations(self, terms: Sequence[Term]) -> tuple[np.ndarray, np.ndarray]:
        indices = self._places(terms)
        return (
            self.covariance.matrix[np.ix_(indices, indices)],
            self.covariance.matrix[indices, -1],
        )

    def _model(self, terms: Sequence[Term], weights: np.ndarray) -> RegressionModel:
        means = self.covariance.means
        intercept = float(means[-1] - weights @ means[self._places(terms)])
        return RegressionModel(
            self.scaler, tuple(terms), tuple(weights.tolist()), intercept
        )


def compute_rmse(rows: Covariance, model: RegressionModel) -> float:
    """Compute a linear model's RMSE from a dataset's unscaled covariance."""
    return DesignSummary.from_covariance(rows, model.scaler).rmse(model)


class RmseScores(NamedTuple):
    """A model's RMSE on the training and held-out sets; ``None`` for an empty set."""

    train: float | None
    held_out: float | None


def fit_and_score(
    fit: Callable[[DesignSummary], RegressionModel | None],
    train: Covariance | None,
    held_out: Covariance | None,
) -> RmseScores:
    """Fit and score a linear model from training and held-out covariances, without rescanning."""
    if train is None:
        return RmseScores(None, None)
    design = DesignSummary.from_covariance(train)
    model = fit(design)
    if model is None:
        return RmseScores(None, None)
    return RmseScores(design.rmse(model), held_out and compute_rmse(held_out, model))


def linear_design(
    df: DataFrame, features: Sequence[str], target: str
) -> DesignSummary | None:
    """Build the design summary for linear terms in one scan; return ``None`` if empty."""
    covariances = group_covariances(df, [*features, target], by=[])
    return DesignSummary.from_covariance(covariances[()]) if covariances else None


def polynomial_design(
    df: DataFrame, features: Sequence[str], target: str, degree: int
) -> DesignSummary | None:
    """Build the design summary for all polynomial terms up to ``degree``; return ``None`` if empty.

    An initial scan standardises the features, as the cubes of raw coordinates are nearly collinear.
    """
    non_null_df = df.dropna(subset=[*features, target])
    scaler = fit_standard(non_null_df, features)
    terms = tuple(
        term
        for size in range(degree)
        for term in combinations_with_replacement(features, size + 1)
    )
    term_exprs = {"*".join(term): F.expr(_term_sql(scaler, term)) for term in terms}
    covariance = wide_covariance(non_null_df, term_exprs | {target: column(target)})
    return DesignSummary(scaler, terms, covariance) if covariance else None


def fit_tweedie(
    df: DataFrame, features: Sequence[str], target: str, power: float
) -> RegressionModel | None:
    """Fit an unpenalised Tweedie model with a log link to a positive target; ``None`` if empty.

    Constant or linearly dependent features get a weight of 0.
    """
    design = linear_design(df, features, target)
    if design is None:
        return None
    active_terms = (
        design.independent_terms() if design.covariance.matrix[-1, -1] else []
    )
    intercept, weights = math.log(design.baseline().intercept), {}
    if active_terms:
        scaled_df = design.scaler.transform(df.dropna(subset=[*features, target]))
        assembler = VectorAssembler(
            inputCols=[name for (name,) in active_terms], outputCol="features"
        )
        train_df = assembler.transform(scaled_df).select(
            "features", column(target).alias("label")
        )
        estimator = GeneralizedLinearRegression(
            family="tweedie",
            variancePower=power,
            linkPower=0.0,
            maxIter=_TWEEDIE_STEPS,
            tol=1e-7,
        )
        with cached(train_df):
            model = estimator.fit(train_df)
        if model.summary.numIterations >= _TWEEDIE_STEPS:
            raise RuntimeError(
                f"The Tweedie model did not converge in {_TWEEDIE_STEPS} steps"
            )
        intercept, weights = model.intercept, dict(
            zip(active_terms, model.coefficients.tolist())
        )
    all_weights = tuple(weights.get(term, 0.0) for term in design.terms)
    return RegressionModel(
        design.scaler, design.terms, all_weights, intercept, log_link=True
    )
