"""K-means on DataFrames.

In each iteration of Lloyd's algorithm, tasks pre-aggregate their rows by nearest centre, so only k
sums per task are shuffled. Unlike MLlib's ``KMeans``, this fits several models in each pass,
accepts initial centres, and gives results that do not depend on partitioning.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from residuum.functions.columns import column, prefix_label, quoted, sql_double
from residuum.operators import _kmeans_kernel
from residuum.operators.histograms import value_ranges
from residuum.operators.scaling import Scaler
from residuum.operators.seeding import WEIGHT_COLUMN, seed_centres
from residuum.sources.scratch import cached, literal_table

LABEL_PREFIX = "cluster_"
MAX_STEPS = 300

# A fit converges when no centre would move by more than this fraction of the widest feature range.
TOLERANCE = 2e-3


@dataclass(frozen=True)
class ClusteringModel:
    """A fitted k-means model with scaled ``centres`` and training cluster ``sizes``.

    ``inertia`` is the sum of squared distances from the training rows to their nearest centres.
    """

    scaler: Scaler
    centres: list[list[float]]
    sizes: list[int]
    inertia: float

    @classmethod
    def from_dict(cls, data: Mapping) -> ClusteringModel:
        return cls(**{**data, "scaler": Scaler.from_dict(data["scaler"])})

    @property
    def features(self) -> list[str]:
        return self.scaler.columns

    def centroids(self) -> list[dict[str, float]]:
        """Return the centres in the features' original units."""
        scales = self.scaler.scales
        offsets = self.scaler.offsets
        return [
            {
                name: x * scales[name] + offsets[name]
                for name, x in zip(self.features, centre)
            }
            for centre in self.centres
        ]

    def centroid_table(self, spark: SparkSession) -> DataFrame:
        """Return one row per ``cluster`` with its centroid in original units and its size ``n``."""
        rows = [
            (f"{LABEL_PREFIX}{cluster_id}", *centroid.values(), self.sizes[cluster_id])
            for cluster_id, centroid in enumerate(self.centroids())
        ]
        feature_schema = ", ".join(f"{quoted(name)} double" for name in self.features)
        return literal_table(spark, rows, f"cluster string, {feature_schema}, n bigint")

    def number(self) -> Column:
        """Return the zero-based nearest cluster ID for unscaled features; null if any is null."""
        feature_exprs = [self.scaler.operand_sql(name) for name in self.features]
        return F.expr(_nearest_sql(_distances_sql(feature_exprs, self.centres)))

    def label(self, df: DataFrame, with_centroid: bool = False) -> DataFrame:
        """Add a ``cluster`` column and, optionally, ``centroid_<feature>`` columns."""
        cluster_id = F.col("cluster")
        new_columns = {"cluster": prefix_label(LABEL_PREFIX, cluster_id)}
        for name in self.features if with_centroid else []:
            coordinates = F.lit([centroid[name] for centroid in self.centroids()])
            new_columns[f"centroid_{name}"] = F.get(
                coordinates.cast("array<double>"), cluster_id
            )
        return df.withColumn("cluster", self.number()).withColumns(new_columns)


def assign_clusters(
    df: DataFrame, models: Mapping[str, ClusteringModel], value_col: str
) -> DataFrame:
    """Return one :meth:`ClusteringModel.number` column per named model, plus ``value_col``.

    Distances are computed on Arrow batches, because SQL expressions for many models generate more
    code than the JVM runs efficiently.
    """
    exprs_by_model = [
        list(map(model.scaler.operand_sql, model.features)) for model in models.values()
    ]
    feature_exprs = list(
        dict.fromkeys(expr for model_exprs in exprs_by_model for expr in model_exprs)
    )
    model_specs = [
        (list(map(feature_exprs.index, model_exprs)), np.array(model.centres))
        for model_exprs, model in zip(exprs_by_model, models.values())
    ]
    input_df = df.selectExpr(
        *(f"double({expr})" for expr in feature_exprs), quoted(value_col)
    )
    output_types = ["int"] * len(models) + [input_df.dtypes[-1][1]]
    assigned_df = input_df.toDF(
        *(f"c{i}" for i in range(len(feature_exprs) + 1))
    ).mapInArrow(
        partial(_kmeans_kernel.label, model_specs),
        ", ".join(f"c{i} {dtype}" for i, dtype in enumerate(output_types)),
    )
    return assigned_df.toDF(*models, value_col)


def _distances_sql(
    feature_exprs: Sequence[str], centres: Iterable[Sequence[float]]
) -> str:
    """Build a SQL array of the squared distances from a row to each centre."""

    def squared_distance_sql(centre: Sequence[float]) -> str:
        deltas = [
            f"({expr} - {sql_double(x)})" for expr, x in zip(feature_exprs, centre)
        ]
        return " + ".join(f"{delta} * {delta}" for delta in deltas)

    return f"array({', '.join(map(squared_distance_sql, centres)) or 'double(NULL)'})"


def _nearest_sql(distances: str) -> str:
    return f"int(array_position({distances}, nanvl(array_min({distances}), NULL))) - 1"


class _KMeansState(NamedTuple):
    """The feature columns and current centres of a model being fitted."""

    features: Sequence[str]
    centres: np.ndarray

    def distances_sql(self) -> str:
        return _distances_sql([quoted(name) for name in self.features], self.centres)


class _AssignmentStats(NamedTuple):
    """Cluster statistics from one assignment pass. An empty cluster uses its centre as its mean."""

    sizes: list[int]
    means: np.ndarray
    inertia: float


def _assign_points(
    points: DataFrame, models: Mapping[int, _KMeansState]
) -> dict[int, _AssignmentStats]:
    """Assign rows to their nearest centres and return statistics for all models in one pass."""
    feature_cols = points.drop(WEIGHT_COLUMN).columns
    model_specs = [
        (list(map(feature_cols.index, model.features)), model.centres)
        for model in models.values()
    ]
    output_cols = [f"c{i}" for i in range(len(feature_cols) + 3)]
    input_df = points.select(
        F.col(WEIGHT_COLUMN).cast("double"), *map(column, feature_cols)
    ).toDF(*output_cols[2:])
    partial_sums_df = input_df.mapInArrow(
        partial(_kmeans_kernel.assign, model_specs),
        ", ".join(f"{name} double" for name in output_cols),
    )
    end_offsets = np.cumsum([len(centres) for _, centres in model_specs])
    totals = np.zeros((end_offsets[-1], len(feature_cols) + 2))
    stats_by_model = {}
    for centre_index, *sums in (
        partial_sums_df.groupBy("c0").sum(*output_cols[1:]).collect()
    ):
        totals[int(centre_index)] = sums
    for model_id, (feature_indices, centres), model_totals in zip(
        models, model_specs, np.split(totals, end_offsets)
    ):
        sizes = model_totals[:, :1]
        sums = model_totals[:, 2:][:, feature_indices]
        means = np.divide(sums, sizes, out=centres.copy(), where=sizes > 0)
        stats_by_model[model_id] = _AssignmentStats(
            sizes.ravel().astype(int).tolist(), means, float(model_totals[:, 1].sum())
        )
    return stats_by_model


def _scale_points(df: DataFrame, scaler: Scaler) -> DataFrame:
    scaled_exprs = [
        f"{scaler.operand_sql(name)} AS {quoted(name)}" for name in scaler.columns
    ]
    return df.dropna(subset=scaler.columns).selectExpr(*scaled_exprs)


def fit_clusterings(
    df: DataFrame,
    feature_sets: Sequence[Sequence[str]],
    k_values: Sequence[int],
    seed: int,
    scale: bool = True,
    tolerance: float = TOLERANCE,
) -> list[ClusteringModel]:
    """Fit one model per feature set and k in ``k_values``, ordered by feature set first.

    Rows with a null in any feature are dropped. With ``scale``, features are first min-max scaled
    to [0, 1]. Clusters are never empty, so a model has fewer than k if there are fewer than k
    distinct points. Clusters are numbered in lexicographic order of their centres. Raises
    ``RuntimeError`` if a fit has not converged within ``tolerance`` after ``MAX_STEPS``.
    """
    feature_cols = list(
        dict.fromkeys(name for features in feature_sets for name in features)
    )
    ranges = value_ranges(df.dropna(subset=feature_cols), feature_cols)
    scaler = Scaler.from_ranges(ranges) if scale else Scaler.identity(feature_cols)
    if ranges[feature_cols[0]][0] is None:
        return [
            ClusteringModel(scaler.select(f), [], [], 0.0)
            for f in feature_sets
            for _ in k_values
        ]
    max_range = (
        1.0 if scale else max(high - low for low, high in ranges.values()) or 1.0
    )

    grouped_points = _scale_points(df, scaler).groupBy(*map(column, feature_cols))
    with cached(grouped_points.agg(F.count("*").alias(WEIGHT_COLUMN))) as points:
        initial_states = []
        for features in feature_sets:
            initial_centres = seed_centres(points, features, k_values, seed)
            initial_states += [
                _KMeansState(features, centres) for centres in initial_centres
            ]
        fitted = _run_lloyd_iterations(points, initial_states, tolerance * max_range)

    def build_sorted_model(
        model: _KMeansState, stats: _AssignmentStats
    ) -> ClusteringModel:
        centres, sizes = zip(*sorted(zip(model.centres.tolist(), stats.sizes)))
        return ClusteringModel(
            scaler.select(model.features), list(centres), list(sizes), stats.inertia
        )

    return [build_sorted_model(model, stats) for model, stats in fitted]


def fit_clustering(
    df: DataFrame, features: Sequence[str], k: int, seed: int
) -> ClusteringModel:
    """Min-max scale the features to [0, 1] and fit ``k`` clusters."""
    return fit_clusterings(df, [features], [k], seed)[0]


def _run_lloyd_iterations(
    points: DataFrame, starts: Sequence[_KMeansState], tolerance: float
) -> list[tuple[_KMeansState, _AssignmentStats]]:
    """Iterate all models together. Each stops on convergence, keeping its last evaluated centres."""
    active_models = dict(enumerate(starts))
    results = {}
    for _ in range(MAX_STEPS):
        for model_id, stats in _assign_points(points, active_models).items():
            model = active_models.pop(model_id)
            results[model_id] = model, stats
            if 0 in stats.sizes:
                stats.means[stats.sizes.index(0)] = _find_farthest_point(points, model)
            elif np.linalg.norm(stats.means - model.centres, axis=1).max() <= tolerance:
                continue
            active_models[model_id] = model._replace(centres=stats.means)
        if not active_models:
            return list(results.values())
    raise RuntimeError(f"K-means did not converge in {MAX_STEPS} steps")


def _find_farthest_point(points: DataFrame, model: _KMeansState) -> Sequence[float]:
    """Return the point farthest from its nearest centre, used to reseed an empty cluster."""
    feature_cols = [column(name) for name in model.features]
    distance = F.expr(f"array_min({model.distances_sql()})")
    return points.select(*feature_cols).orderBy(distance.desc(), *feature_cols).first()


def refine_clustering(
    df: DataFrame,
    scaler: Scaler,
    start: Sequence[Sequence[float]],
    max_steps: int = MAX_STEPS,
) -> ClusteringModel:
    """Run Lloyd's algorithm from the scaled centres in ``start`` until no row changes cluster.

    Cluster order is preserved, ties go to the lowest index, and empty clusters keep their centres.
    """
    if not len(start):
        return ClusteringModel(scaler, [], [], 0.0)
    model = previous = _KMeansState(scaler.columns, np.array(start, dtype=float))
    previous_sizes = None
    with cached(
        _scale_points(df, scaler).withColumn(WEIGHT_COLUMN, F.lit(1))
    ) as points:
        for _ in range(max_steps):
            stats = _assign_points(points, {0: model})[0]
            if stats.sizes == previous_sizes and _have_same_assignments(
                points, previous, model
            ):
                break
            previous, previous_sizes = model, stats.sizes
            model = model._replace(centres=stats.means)
    return ClusteringModel(scaler, stats.means.tolist(), stats.sizes, stats.inertia)


def _have_same_assignments(
    points: DataFrame, first: _KMeansState, second: _KMeansState
) -> bool:
    """Return whether two models assign every row to the same cluster."""
    before, after = (_nearest_sql(model.distances_sql()) for model in (first, second))
    return points.where(f"{before} != {after}").count() == 0
