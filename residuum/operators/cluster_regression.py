"""Linear regression with each row's cluster as an additional categorical feature."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column
from pyspark.sql import functions as F

from residuum.operators.clustering import ClusteringModel
from residuum.operators.covariance import Covariance
from residuum.operators.regression import DesignSummary, RegressionModel


@dataclass(frozen=True)
class ClusterRegression:
    """A fixed-effects model with one intercept per cluster and shared ``slopes``."""

    clustering: ClusteringModel
    slopes: RegressionModel
    intercepts: list[float]

    @classmethod
    def from_dict(cls, data: Mapping) -> ClusterRegression:
        clustering = ClusteringModel.from_dict(data["clustering"])
        return cls(
            clustering, RegressionModel.from_dict(data["slopes"]), data["intercepts"]
        )

    @classmethod
    def fit(
        cls, clustering: ClusteringModel, covariances: Sequence[Covariance]
    ) -> ClusterRegression:
        """Fit by least squares from per-cluster covariances, with the target as the last column.

        The intercepts absorb all between-cluster differences, so the slopes are estimated from
        within-cluster variation.
        """
        total_cov = Covariance.pooled(covariances)
        within_cov = replace(
            total_cov,
            matrix=sum(cov.n * cov.matrix for cov in covariances) / total_cov.n,
        )
        slopes = replace(
            DesignSummary.from_covariance(within_cov).least_squares(), intercept=0.0
        )
        means = [
            DesignSummary.from_covariance(cov, slopes.scaler).covariance.means
            for cov in covariances
        ]
        return cls(
            clustering, slopes, [float(m[-1] - m[:-1] @ slopes.weights) for m in means]
        )

    def within(self, cluster_id: int) -> RegressionModel:
        """Return the linear model for a single cluster."""
        return replace(self.slopes, intercept=self.intercepts[cluster_id])

    def prediction(self) -> Column:
        """Return the prediction from unscaled features, or null if any feature is null."""
        return self.slopes.prediction() + F.get(
            F.lit(self.intercepts), self.clustering.number()
        )
