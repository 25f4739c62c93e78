"""Cluster homes by location and size, and test whether the valuation error varies by cluster."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from residuum.catalog import job
from residuum.functions.columns import all_of, has_number, quoted
from residuum.operators.cluster_regression import ClusterRegression
from residuum.operators.clustering import (
    LABEL_PREFIX,
    ClusteringModel,
    fit_clustering,
    fit_clusterings,
    assign_clusters,
    refine_clustering,
)
from residuum.operators.covariance import Covariance, group_covariances
from residuum.operators.group_tests import (
    anova_from_summaries,
    mean_deviation,
    summarize_groups,
)
from residuum.operators.histograms import Grid
from residuum.operators.regression import DesignSummary, fit_and_score, compute_rmse
from residuum.operators.sampling import TEST, TRAIN, VALIDATE, only
from residuum.operators.scaling import fit_min_max
from residuum.operators.shaping import stack, union_labelled
from residuum.plans.homes import EXPLORED_COLUMNS, load_prepared_homes, training_homes
from residuum.plans.housing import CLUSTER_SEED, ERROR_COLUMN, LOCATION, MODEL_FEATURES
from residuum.plans.tables import SourceTables
from residuum.sources.saved import SavedTable, load_model, save_model
from residuum.sources.scratch import literal_table, new_scratch_path

NUM_CLUSTERS = 5
LOCATION_AND_SIZE_FEATURES = (*LOCATION, "sq_footage")
FEATURE_SETS = (
    LOCATION,
    ("latitude", "sq_footage"),
    ("longitude", "sq_footage"),
    LOCATION_AND_SIZE_FEATURES,
    ("sq_footage",),
)
HOME_PROFILE_FEATURES = (
    *LOCATION_AND_SIZE_FEATURES,
    "bedrooms",
    "bathrooms",
    "lotsizesquarefeet",
    "tax_value",
    "yr_built",
)

# Centroid convergence tolerance for the cluster search, as a fraction of the feature range.
_SEARCH_TOLERANCE = 0.008


def _load_properties_with_features(
    spark: SparkSession, data_dir: str, features: Sequence[str]
) -> DataFrame:
    return SourceTables(spark, data_dir).properties(all_of(map(has_number, features)))


@job
def kmeans_assign(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    k: int = NUM_CLUSTERS,
    features: Sequence[str] = LOCATION,
) -> DataFrame:
    """Assign a cluster and centroid to each property with all ``features`` (default: location).

    Saves the fitted ``clustering`` model, including its scaler, and the ``centroids`` table.
    """
    base_dir = output_dir or new_scratch_path(spark)
    points = _load_properties_with_features(spark, data_dir, features).select(
        "id", *features
    )
    model = fit_clustering(points, features, k, CLUSTER_SEED)
    save_model(spark, f"{base_dir}/clustering", model)
    SavedTable(spark, f"{base_dir}/centroids").replace(
        model.centroid_table(spark).coalesce(1)
    )
    return model.label(points, with_centroid=True).drop(*features)


@job
def kmeans_centroids(
    spark: SparkSession,
    data_dir: str,
    features: Sequence[str] = (*LOCATION, "yearbuilt"),
    k: int = NUM_CLUSTERS,
) -> DataFrame:
    """Return cluster centroids and sizes for any property columns (default: location and age)."""
    properties = SourceTables(spark, data_dir).properties()
    return fit_clustering(properties, features, k, CLUSTER_SEED).centroid_table(spark)


@job
def kmeans_elbow(
    spark: SparkSession,
    data_dir: str,
    counts: Sequence[int] = range(2, 12),
    features: Sequence[str] = LOCATION,
) -> DataFrame:
    """Return centroids, cluster sizes and inertia for each k, fitted on unscaled features.

    Defaults to location and k = 2 to 11. Choose the k at which inertia stops falling steeply.
    """
    points = _load_properties_with_features(spark, data_dir, features)
    models = fit_clusterings(points, [features], counts, CLUSTER_SEED, scale=False)
    rows = [
        (k, cluster_id, *centroid, size, model.inertia)
        for k, model in zip(counts, models)
        if len(model.centres) == k
        for cluster_id, (centroid, size) in enumerate(zip(model.centres, model.sizes))
    ]
    feature_schema = ", ".join(f"{quoted(name)} double" for name in features)
    return literal_table(
        spark, rows, f"k int, cluster int, {feature_schema}, n bigint, inertia double"
    )


@job
def kmeans_warm_start(
    spark: SparkSession, data_dir: str, k: int = NUM_CLUSTERS
) -> DataFrame:
    """Run k-means on location until convergence, starting from the largest cities' centroids.

    The fit is deterministic, so every run gives the same centroids.
    """
    geocoded = _load_properties_with_features(spark, data_dir, LOCATION)
    scaler = fit_min_max(geocoded, LOCATION)
    cities_by_size = (
        scaler.transform(geocoded.where(F.col("regionidcity").isNotNull()))
        .groupBy("regionidcity")
        .agg(F.count("*").alias("n"), F.array(*map(F.avg, LOCATION)).alias("centre"))
        .orderBy(F.desc("n"), "regionidcity")
    )
    top_cities = sorted(cities_by_size.take(k))
    model = refine_clustering(geocoded, scaler, [city.centre for city in top_cities])
    rows = [
        (city.regionidcity, *centroid.values(), size)
        for city, centroid, size in zip(top_cities, model.centroids(), model.sizes)
    ]
    schema = "start_city double, latitude double, longitude double, n bigint"
    return literal_table(spark, rows, schema)


@job
def kmeans_holdout_assign(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    k: int = NUM_CLUSTERS,
) -> DataFrame:
    """Fit location and size clusters on the training split, and assign homes from all splits.

    Assignment reloads the saved ``clustering`` model, as a later run would.
    """
    path = f"{output_dir or new_scratch_path(spark)}/clustering"
    homes = load_prepared_homes(
        spark, data_dir, ["id", *LOCATION_AND_SIZE_FEATURES, "split"]
    )
    save_model(
        spark,
        path,
        fit_clustering(only(homes, TRAIN), LOCATION_AND_SIZE_FEATURES, k, CLUSTER_SEED),
    )
    labelled = load_model(spark, path, ClusteringModel).label(
        homes.distinct(), with_centroid=True
    )
    return labelled.drop(*LOCATION_AND_SIZE_FEATURES)


def report_cluster_errors(
    train: DataFrame, output_dir: str, k: int = NUM_CLUSTERS
) -> DataFrame:
    """Build the :func:`cluster_error_report` result for the given homes and save its outputs."""
    spark = train.sparkSession
    model = fit_clustering(train, LOCATION_AND_SIZE_FEATURES, k, CLUSTER_SEED)
    save_model(spark, f"{output_dir}/clustering", model)
    labelled = (
        SavedTable(spark, f"{output_dir}/clustered_train")
        .replace(model.label(train))
        .read()
    )
    error_stats = mean_deviation(labelled, "cluster", ERROR_COLUMN)
    return model.centroid_table(spark).drop("n").join(error_stats, "cluster")


@job
def cluster_error_report(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    k: int = NUM_CLUSTERS,
) -> DataFrame:
    """Cluster the training homes by location and size, and compare each cluster's mean error.

    Saves the fitted ``clustering`` model, including its scaler, and the ``clustered_train`` table.
    """
    train = training_homes(spark, data_dir, EXPLORED_COLUMNS)
    return report_cluster_errors(train, output_dir or new_scratch_path(spark), k)


@job
def cluster_target_test(
    spark: SparkSession, data_dir: str, k: int = NUM_CLUSTERS
) -> DataFrame:
    """Cluster the training homes on five feature sets, and test each with a one-way ANOVA.

    The five models share their scans of the data during both fitting and testing.
    """
    train = training_homes(spark, data_dir, [*LOCATION_AND_SIZE_FEATURES, ERROR_COLUMN])
    fitted_models = fit_clusterings(train, FEATURE_SETS, [k], CLUSTER_SEED)
    models = {"+".join(model.features): model for model in fitted_models}
    centroids = literal_table(
        spark,
        [
            (name, cluster_id, *map(centroid.get, LOCATION_AND_SIZE_FEATURES))
            for name, model in models.items()
            for cluster_id, centroid in enumerate(model.centroids())
        ],
        "feature_set string, cluster int, latitude double, longitude double, sq_footage double",
    )
    summaries = _summarise_errors_by_cluster(train, "feature_set", models)
    anova_results = anova_from_summaries(summaries, "feature_set").drop(
        "n", "num_groups"
    )
    cluster_stats = summaries.selectExpr("feature_set", "cluster", "rows AS n", "mean")
    return centroids.join(cluster_stats, ["feature_set", "cluster"]).join(
        anova_results, "feature_set"
    )


def _summarise_errors_by_cluster(
    homes: DataFrame, key_column: str, models: Mapping
) -> DataFrame:
    """Summarise the error by model (``key_column``) and ``cluster`` in a single scan."""
    assignments = assign_clusters(
        homes, {f"in {name}": models[name] for name in models}, ERROR_COLUMN
    )
    clusters = stack(
        key_column,
        {name: [assignments[f"in {name}"].alias("cluster")] for name in models},
    )
    return summarize_groups(
        assignments.select(clusters, ERROR_COLUMN),
        [key_column, "cluster"],
        ERROR_COLUMN,
    )


@job
def cluster_search(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    feature_sets: Sequence[Sequence[str]] = (
        LOCATION_AND_SIZE_FEATURES,
        HOME_PROFILE_FEATURES,
    ),
    counts: Sequence[int] = range(2, 12),
    chosen_set: int = 0,
    chosen_k: int = NUM_CLUSTERS,
) -> DataFrame:
    """Run a grid search over feature sets and k (default: 2 to 11) on the training homes.

    Values of k above the number of distinct points are omitted. Saves the ``clustering`` model with
    its scaler and the ``clustered_train`` table for ``feature_sets[chosen_set]`` and ``chosen_k``.
    """
    if chosen_k not in counts or chosen_set not in range(len(feature_sets)):
        raise ValueError("The chosen feature set and k must be among those searched")
    base_dir = output_dir or new_scratch_path(spark)
    rows = []
    columns = dict.fromkeys(
        ["id", *(name for features in feature_sets for name in features), ERROR_COLUMN]
    )
    train = training_homes(spark, data_dir, list(columns))
    for set_index, features in enumerate(feature_sets):
        fitted_models = fit_clusterings(
            train, [features], counts, CLUSTER_SEED, True, _SEARCH_TOLERANCE
        )
        models = dict(zip(counts, fitted_models))
        if set_index == chosen_set:
            save_model(spark, f"{base_dir}/clustering", models[chosen_k])
            SavedTable(spark, f"{base_dir}/clustered_train").replace(
                models[chosen_k].label(train)
            )
        rows += [
            (
                "+".join(features),
                row.k,
                row.cluster,
                *coordinate,
                row.rows,
                row.mean,
                models[row.k].inertia,
            )
            for row in _summarise_errors_by_cluster(
                train.dropna(subset=features), "k", models
            ).collect()
            if len(models[row.k].centres) == row.k
            for coordinate in models[row.k].centroids()[row.cluster].items()
        ]
    schema = """
        feature_set string, k int, cluster int, feature string, centroid double, n bigint,
        mean double, inertia double
    """
    return literal_table(spark, rows, schema)


@job
def cluster_overlay(
    spark: SparkSession,
    data_dir: str,
    k: int = NUM_CLUSTERS,
    features: Sequence[str] = LOCATION,
    x: str = "longitude",
    y: str = "latitude",
) -> DataFrame:
    """Bin two features into a grid, and return row counts per cell and cluster, plus centroids."""
    points = _load_properties_with_features(spark, data_dir, features).select(*features)
    model = fit_clustering(points, features, k, CLUSTER_SEED)
    grid = Grid.fit(points, [x, y])
    axes = {"x_bin": x, "y_bin": y}
    binned = grid.locate(model.label(points), **axes)
    centroids = grid.locate(model.centroid_table(spark), **axes)
    layers = {
        "cell": binned.groupBy("cluster", *axes).agg(F.count("*").alias("num_rows")),
        "centroid": centroids.withColumnRenamed("n", "num_rows"),
    }
    overlay = union_labelled("kind", layers)
    return overlay.select("kind", "cluster", *axes, *axes.values(), "num_rows")


@job
def per_cluster_regression(
    spark: SparkSession, data_dir: str, k: int = NUM_CLUSTERS
) -> DataFrame:
    """Fit an error model per geographic cluster, and compare it with a single pooled model.

    Both are scored on the cluster's validation rows. The RMSE is null if there are none or the fit
    is not unique. A single scan summarises every cluster and split for all fits and scores.
    """
    homes = load_prepared_homes(
        spark, data_dir, [*MODEL_FEATURES, ERROR_COLUMN, "split"]
    )
    model = fit_clustering(only(homes, TRAIN), LOCATION, k, CLUSTER_SEED)
    labelled = model.label(homes.where(F.col("split") != TEST))
    covariances = group_covariances(
        labelled, [*MODEL_FEATURES, ERROR_COLUMN], by=["split", "cluster"]
    )
    train_covs = [cov for (split, _), cov in covariances.items() if split == TRAIN]
    pooled_cov = Covariance.pooled(train_covs) if train_covs else None
    counts = {
        row[:2]: row[2]
        for row in labelled.groupBy("split", "cluster").count().collect()
    }

    rows = []
    for cluster, *centroid, _ in model.centroid_table(spark).collect():
        train_cov = covariances.get((TRAIN, cluster))
        validation_cov = covariances.get((VALIDATE, cluster))
        sizes = [counts.get((split, cluster), 0) for split in (TRAIN, VALIDATE)]
        cluster_scores = fit_and_score(
            DesignSummary.unique_least_squares, train_cov, validation_cov
        )
        pooled_scores = fit_and_score(
            DesignSummary.unique_least_squares, pooled_cov, validation_cov
        )
        rows.append(
            (
                cluster,
                *centroid,
                *sizes,
                cluster_scores.held_out,
                pooled_scores.held_out,
            )
        )
    schema = """
        cluster string, latitude double, longitude double, n_train bigint, n_validate bigint,
        rmse_cluster double, rmse_overall double
    """
    return literal_table(spark, rows, schema)


@job
def cluster_feature_regression(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    k: int = NUM_CLUSTERS,
) -> DataFrame:
    """Fit an error model with per-cluster intercepts, and compare it with OLS and the baseline.

    Reports training and validation RMSE per location and size cluster and for ``all``. Saves the
    ``model``, which includes the scaler, the clustering and the coefficients.
    """
    parameter_columns = [
        *(f"centroid_{name}" for name in LOCATION_AND_SIZE_FEATURES),
        "intercept",
        *(f"weight_{name}" for name in MODEL_FEATURES),
    ]
    schema = f"""
        split string, cluster string, {", ".join(f"{name} double" for name in parameter_columns)}, n bigint,
        rmse double, rmse_ols double, rmse_baseline double
    """
    homes = load_prepared_homes(
        spark, data_dir, [*MODEL_FEATURES, ERROR_COLUMN, "split"]
    )
    clustering = fit_clustering(
        only(homes, TRAIN), LOCATION_AND_SIZE_FEATURES, k, CLUSTER_SEED
    )
    assignments = homes.where(F.col("split") != TEST).withColumn(
        "cluster", clustering.number()
    )
    covariances = group_covariances(
        assignments, [*MODEL_FEATURES, ERROR_COLUMN], by=["split", "cluster"]
    )
    train_covs = [
        covariances[split, cluster_id]
        for split, cluster_id in sorted(covariances)
        if split == TRAIN
    ]
    if not train_covs:
        return literal_table(spark, [], schema)
    model = ClusterRegression.fit(clustering, train_covs)
    save_model(spark, f"{output_dir or new_scratch_path(spark)}/model", model)
    pooled_design = DesignSummary.from_covariance(Covariance.pooled(train_covs))
    model_getters = (
        model.within,
        lambda _: pooled_design.least_squares(),
        lambda _: pooled_design.baseline(),
    )

    def score_clusters(split: str, cluster_ids: Sequence[int]) -> list:
        cluster_covs = {
            i: covariances[split, i] for i in cluster_ids if (split, i) in covariances
        }
        n = sum(cov.n for cov in cluster_covs.values())
        sse_per_model = [
            sum(
                cov.n * compute_rmse(cov, get_model(i)) ** 2
                for i, cov in cluster_covs.items()
            )
            for get_model in model_getters
        ]
        return [n, *(math.sqrt(sse / n) if n else None for sse in sse_per_model)]

    weights = model.slopes.in_original_units().weights
    rows = []
    for split in (TRAIN, VALIDATE):
        for cluster_id, centroid in enumerate(clustering.centroids()):
            cluster_params = (
                *centroid.values(),
                model.within(cluster_id).in_original_units().intercept,
                *weights,
            )
            rows.append(
                (
                    split,
                    f"{LABEL_PREFIX}{cluster_id}",
                    *cluster_params,
                    *score_clusters(split, [cluster_id]),
                )
            )
        shared_params = (*[None] * (len(LOCATION_AND_SIZE_FEATURES) + 1), *weights)
        rows.append(
            (
                split,
                "all",
                *shared_params,
                *score_clusters(split, range(len(train_covs))),
            )
        )
    return literal_table(spark, rows, schema)
