"""K-means tests: results must be consistent with their centroids, which must be near-optimal."""

from __future__ import annotations

import numpy as np
import pytest

from residuum.operators import clustering
from residuum.operators.cluster_regression import ClusterRegression
from residuum.operators.clustering import (
    ClusteringModel,
    fit_clustering,
    refine_clustering,
)
from residuum.operators.scaling import Scaler
from residuum.plans import clusters
from residuum.plans.housing import LOCATION, MODEL_FEATURES
from residuum.sources.saved import SavedTable, load_model
from residuum.sources.scratch import materialize
from tests.support import (
    assert_same_rows,
    run_reference_query,
    create_df,
    recorded_plans,
    collect_rows,
)

PLACE = list(LOCATION)
PLACE_AND_SIZE = list(clusters.LOCATION_AND_SIZE_FEATURES)


@pytest.fixture(scope="module")
def located(odd_dir):
    return run_reference_query(odd_dir, "roll").dropna(subset=PLACE).sort_values("id")


@pytest.fixture(scope="module")
def homes(odd_dir):
    return run_reference_query(odd_dir, "exploration_splits").sort_values("id")


@pytest.fixture(scope="module")
def train(homes):
    return homes[homes.split == "train"]


def table(df, *order_by):
    return df.orderBy(*order_by).toArrow().to_pandas()


def squared_distances(points, centres):
    return ((np.asarray(points)[:, None] - np.asarray(centres)) ** 2).sum(axis=2)


def run_lloyd(points, centres):
    labels = None
    while not np.array_equal(
        labels, labels := squared_distances(points, centres).argmin(axis=1)
    ):
        centres = [
            points[labels == i].mean(axis=0) if i in labels else c
            for i, c in enumerate(centres)
        ]
    return np.array(centres), labels


def verify_centroids_and_get_labels(rows, centroids, features, scale=True):
    """Assert that centroids are sorted, converged and near-optimal, then return each row's label."""
    ranges = np.ptp(rows[features].to_numpy(), axis=0)
    ranges = ranges if scale else ranges.max()
    points = rows[features].to_numpy() / ranges
    centres = centroids[features].to_numpy() / ranges
    assert centres.tolist() == sorted(centres.tolist())
    labels = squared_distances(points, centres).argmin(axis=1)
    means = [points[labels == label].mean(axis=0) for label in range(len(centres))]
    assert np.linalg.norm(means - centres, axis=1).max() < 0.01

    rng = np.random.default_rng(0)
    candidates = np.unique(points, axis=0)
    inits = (rng.choice(candidates, len(centres), replace=False) for _ in range(30))
    best_inertia = min(
        squared_distances(points, run_lloyd(points, init)[0]).min(axis=1).sum()
        for init in inits
    )
    assert squared_distances(points, centres).min(axis=1).sum() < 1.1 * best_inertia
    return labels


def test_cluster_count_is_capped_at_distinct_points(spark):
    df = create_df(spark, [(1, 5), (1, 5), (3, 5), (None, 5)], "x int, y int")
    model = fit_clustering(df, ["x", "y"], k=5, seed=1)
    assert model.centroids() == [
        {"x": 1, "y": 5},
        {"x": 3, "y": 5},
    ] and model.sizes == [2, 1]
    labels = [(1, "cluster_0"), (1, "cluster_0"), (3, "cluster_1"), (None, None)]
    assert_same_rows(model.label(df).drop("y"), labels)


@pytest.mark.parametrize(
    ("features", "far"), [(2, 1e6), (5, 1e6), (6, 1e6), (8, 1e6), (3, -1e10)]
)
def test_recovers_blobs_despite_extreme_outlier(spark, features, far):
    noise = np.random.default_rng(5).normal(0, 0.3, (100_000, features))
    blobs = np.repeat(10 * np.arange(4), 25_000)[:, None] + noise
    columns = [f"x{i}" for i in range(features)]
    df = create_df(
        spark,
        [*blobs.tolist(), [far] * features],
        ", ".join(f"{c} double" for c in columns),
    )
    df = materialize(df)
    model = fit_clustering(df, columns, k=5, seed=1)
    assert sorted(model.sizes) == [1, 25_000, 25_000, 25_000, 25_000]
    repartitioned_model = fit_clustering(df.repartition(7), columns, k=5, seed=1)
    np.testing.assert_allclose(repartitioned_model.centres, model.centres, atol=1e-12)


def test_large_k_is_preserved_with_enough_distinct_points(spark):
    df = spark.range(60).selectExpr("pow(0.5, id) AS x")
    assert len(fit_clustering(df, ["x"], k=50, seed=1).sizes) == 50


def test_fit_raises_on_non_convergence(spark, monkeypatch):
    monkeypatch.setattr(
        clustering, "seed_centres", lambda *_: [np.array([[0.0], [0.01]])]
    )
    monkeypatch.setattr(clustering, "MAX_STEPS", 2)
    with pytest.raises(RuntimeError, match="did not converge"):
        fit_clustering(spark.range(100), ["id"], k=2, seed=1)


def test_empty_cluster_is_reinitialised(spark, monkeypatch):
    monkeypatch.setattr(
        clustering, "seed_centres", lambda *_: [np.array([[0.5], [9.0]])]
    )
    model = fit_clustering(
        create_df(spark, [[0], [0], [1], [10]], "x int"), ["x"], k=2, seed=1
    )
    assert model.sizes == [3, 1]


def test_refine_breaks_ties_by_lowest_index_and_keeps_empty_clusters(spark):
    df = create_df(spark, [[0], [1], [2]], "x int")
    model = refine_clustering(df, Scaler.identity(["x"]), [[0], [2], [50]])
    assert (model.centres, model.sizes) == ([[0.5], [2], [50]], [2, 1, 0])


def test_assign_clusters_matches_individual_models(spark):
    rows = [(0.0, 1), (1.0, 4), (2.0, None), (None, 9), (float("nan"), 2), (2.0, None)]
    df = create_df(
        spark, [(*row, n) for n, row in enumerate(rows)], "x double, y int, id long"
    )
    scaler = Scaler.from_ranges({"y": (0.0, 2.0), "x": (0.0, 2.0)})
    models = {
        "tied": ClusteringModel(Scaler.identity(["x"]), [[0.0], [2.0]], [1, 1], 0.0),
        "scaled": ClusteringModel(
            scaler, [[0.0, 0.0], [2.0, 0.5], [9.0, 9.0]], [1, 1, 1], 0.0
        ),
        "unfitted": ClusteringModel(Scaler.identity(["y"]), [], [], 0.0),
    }
    expected_df = df.select(
        *(model.number().alias(name) for name, model in models.items()), "id"
    )
    assert_same_rows(
        clustering.assign_clusters(df, models, "id"), collect_rows(expected_df)
    )


def test_error_summary_plan_size_does_not_grow_with_k(spark):
    homes = materialize(
        spark.range(40).selectExpr("double(id) AS x", "id / 2 AS logerror")
    )

    def get_plan_size(k):
        model = ClusteringModel(
            Scaler.identity(["x"]), [[float(n)] for n in range(k)], [1] * k, 0.0
        )
        with recorded_plans() as plans:
            errors = table(
                clusters._summarise_errors_by_cluster(homes, "k", {k: model}), "cluster"
            )
        assert errors.rows.tolist() == [1] * (k - 1) + [41 - k]
        return max(len(plan) for _, plan in plans)

    assert get_plan_size(40) < 1.2 * get_plan_size(2)


@pytest.mark.runs(job=clusters.kmeans_assign)
def test_kmeans_assign_labels_match_saved_model(run, spark, located):
    actual = table(run.result, "id")
    centroids = table(
        SavedTable(spark, f"{run.output_dir}/centroids").read(), "cluster"
    )
    labels = verify_centroids_and_get_labels(located, centroids, PLACE)
    assert actual.id.tolist() == located.id.tolist()
    assert actual.cluster.tolist() == [f"cluster_{label}" for label in labels]
    assert actual.centroid_longitude.tolist() == centroids.longitude[labels].tolist()
    saved_model = load_model(spark, f"{run.output_dir}/clustering", ClusteringModel)
    assert (
        saved_model.sizes == np.bincount(labels).tolist()
        and len(saved_model.sizes) == 5
    )


@pytest.mark.runs(job=clusters.kmeans_centroids)
def test_kmeans_centroids_supports_arbitrary_columns(run, located):
    actual = table(run.result, "cluster")
    labels = verify_centroids_and_get_labels(
        located.dropna(subset="yearbuilt"), actual, [*PLACE, "yearbuilt"]
    )
    assert actual.n.tolist() == np.bincount(labels).tolist()


@pytest.mark.runs(job=clusters.kmeans_elbow)
def test_elbow_sizes_and_inertia_match_centroids(run, located):
    actual = table(run.result, "k", "cluster")
    assert actual.groupby("k").size().to_dict() == {k: k for k in range(2, 12)}
    for _, model in actual.groupby("k"):
        labels = verify_centroids_and_get_labels(located, model, PLACE, scale=False)
        assert model.n.tolist() == np.bincount(labels).tolist()
        inertia = squared_distances(located[PLACE], model[PLACE]).min(axis=1).sum()
        np.testing.assert_allclose(model.inertia, inertia, 1e-12)


def test_warm_start_matches_reference_lloyd(spark, data_dir):
    rows = run_reference_query(data_dir, "roll").dropna(subset=PLACE)
    mins = rows[PLACE].min()
    ranges = rows[PLACE].max() - rows[PLACE].min()
    scaled = (rows[PLACE] - mins) / ranges
    cities = sorted(rows.groupby("regionidcity").size().nlargest(5).index)
    initial_centres = scaled.groupby(rows.regionidcity).mean().loc[cities]
    centres, labels = run_lloyd(scaled.to_numpy(), initial_centres.to_numpy())
    unscaled_centres = centres * ranges.to_numpy() + mins.to_numpy()
    expected = zip(cities, *unscaled_centres.T, np.bincount(labels).tolist())
    assert_same_rows(clusters.kmeans_warm_start(spark, data_dir), expected)


@pytest.mark.runs(job=clusters.kmeans_holdout_assign)
def test_holdout_rows_are_assigned_to_training_centroids(run, homes, train):
    actual = table(run.result, "id")
    centroids = (
        actual.groupby("cluster")
        .first()
        .rename(columns=lambda c: c.split("centroid_")[-1])
    )
    verify_centroids_and_get_labels(train, centroids, PLACE_AND_SIZE)
    ranges = np.ptp(train[PLACE_AND_SIZE].to_numpy(), axis=0)
    distinct = homes.drop_duplicates("id")
    nearest = squared_distances(
        distinct[PLACE_AND_SIZE] / ranges, centroids[PLACE_AND_SIZE] / ranges
    ).argmin(1)
    assert actual.split.tolist() == distinct.split.tolist()
    assert actual.cluster.tolist() == centroids.index[nearest].tolist()


@pytest.mark.runs(job=clusters.cluster_error_report)
def test_cluster_error_report_is_consistent_with_centroids(run, spark, train):
    actual = table(run.result, "cluster")
    errors = train.logerror.groupby(
        verify_centroids_and_get_labels(train, actual, PLACE_AND_SIZE)
    )
    assert actual.n.tolist() == errors.size().tolist()
    np.testing.assert_allclose(actual["mean"], errors.mean())
    np.testing.assert_allclose(
        actual.difference, abs(errors.mean() - train.logerror.mean())
    )
    saved_df = SavedTable(spark, f"{run.output_dir}/clustered_train").read()
    assert dict(collect_rows(saved_df.groupBy("cluster").count())) == dict(
        zip(actual.cluster, actual.n)
    )


@pytest.mark.runs(job=clusters.cluster_target_test)
def test_cluster_anova_matches_reference_for_each_feature_set(run, train):
    actual = table(run.result, "cluster")
    assert len(actual) == 25
    for name, model in actual.groupby("feature_set"):
        features = name.split("+")
        assert model[PLACE_AND_SIZE].dropna(axis=1).columns.tolist() == features
        errors = train.logerror.groupby(
            verify_centroids_and_get_labels(train, model, features)
        )
        ss_between = ((errors.transform("mean") - train.logerror.mean()) ** 2).sum()
        ss_within = ((errors.transform("mean") - train.logerror) ** 2).sum()
        np.testing.assert_allclose(model[["n", "mean"]], errors.agg(["size", "mean"]))
        np.testing.assert_allclose(
            model.f_statistic, ss_between / 4 / ss_within * (len(train) - 5)
        )
        # The F survival function has a closed form for four numerator degrees of freedom.
        within_ratio = ss_within / (ss_within + ss_between)
        half_dof = (len(train) - 5) / 2
        np.testing.assert_allclose(
            model.p_value, within_ratio**half_dof * (1 + half_dof * (1 - within_ratio))
        )


@pytest.mark.runs(job=clusters.cluster_overlay)
def test_overlay_counts_properties_per_grid_cell(run, located):
    actual = table(run.result, "cluster", "x_bin", "y_bin")
    centroids = actual[actual.kind == "centroid"]
    cells = actual[actual.kind == "cell"]
    labels = verify_centroids_and_get_labels(located, centroids, PLACE)

    def assign_bins(rows):
        coords = located[["longitude", "latitude"]]
        scaled = (
            50 * (rows[coords.columns] - coords.min()) / (coords.max() - coords.min())
        )
        return scaled.clip(upper=49).to_numpy(int)

    occupied, counts = np.unique(
        np.c_[labels, assign_bins(located)], axis=0, return_counts=True
    )
    np.testing.assert_array_equal(cells[["x_bin", "y_bin"]], occupied[:, 1:])
    np.testing.assert_array_equal(cells.num_rows, counts)
    np.testing.assert_array_equal(centroids[["x_bin", "y_bin"]], assign_bins(centroids))
    np.testing.assert_array_equal(centroids.num_rows, np.bincount(labels))


@pytest.mark.runs(job=clusters.per_cluster_regression)
def test_fits_one_regression_per_cluster(run, homes, train):
    actual = table(run.result, "cluster")
    labels = verify_centroids_and_get_labels(train, actual, PLACE)
    validation = homes[homes.split == "validate"]
    ranges = np.ptp(train[PLACE].to_numpy(), axis=0)
    validation_labels = squared_distances(
        validation[PLACE] / ranges, actual[PLACE] / ranges
    ).argmin(axis=1)
    features = train[list(MODEL_FEATURES)]

    def compute_rmse(train_rows, eval_rows):
        x_train, x_eval = (
            np.c_[
                np.ones(len(rows)),
                (rows[features.columns] - features.mean()) / features.std(),
            ]
            for rows in (train_rows, eval_rows)
        )
        residuals = (
            eval_rows.logerror
            - x_eval @ np.linalg.lstsq(x_train, train_rows.logerror)[0]
        )
        return np.sqrt((residuals**2).mean())

    for row in actual.itertuples():
        cluster_train = train[labels == row.Index]
        cluster_validation = validation[validation_labels == row.Index]
        assert (row.n_train, row.n_validate) == (
            len(cluster_train),
            len(cluster_validation),
        )
        expected = compute_rmse(cluster_train, cluster_validation), compute_rmse(
            train, cluster_validation
        )
        assert (row.rmse_cluster, row.rmse_overall) == pytest.approx(expected, rel=1e-9)


@pytest.mark.runs(job=clusters.cluster_search)
def test_search_is_consistent_with_centroids_and_saves_selected_model(
    run, spark, train
):
    candidates = table(run.result, "cluster").groupby(["feature_set", "k"])
    assert len(candidates) == 20
    for (name, k), model in candidates:
        features = name.split("+")
        cluster_stats = model.groupby("cluster").first()
        centroids = model.pivot(index="cluster", columns="feature", values="centroid")
        errors = train.logerror.groupby(
            verify_centroids_and_get_labels(train, centroids, features)
        )
        np.testing.assert_allclose(
            cluster_stats[["n", "mean"]], errors.agg(["size", "mean"])
        )
        ranges = np.ptp(train[features].to_numpy(), axis=0)
        inertia = (
            squared_distances(train[features] / ranges, centroids[features] / ranges)
            .min(axis=1)
            .sum()
        )
        np.testing.assert_allclose(cluster_stats.inertia, [inertia] * k)
    saved_model = load_model(spark, f"{run.output_dir}/clustering", ClusteringModel)
    labelled_df = SavedTable(spark, f"{run.output_dir}/clustered_train").read()
    assert saved_model.features == PLACE_AND_SIZE and len(saved_model.sizes) == 5
    assert (
        table(labelled_df.groupBy("cluster").count(), "cluster")["count"].tolist()
        == saved_model.sizes
    )


def test_elbow_overlay_and_assign_accept_custom_features(spark, odd_dir):
    features = ["yearbuilt", "roomcnt", "latitude"]
    row_count = len(run_reference_query(odd_dir, "roll").dropna(subset=features))
    elbow = table(clusters.kmeans_elbow(spark, odd_dir, [3], features), "cluster")
    assert elbow.columns[2:5].tolist() == features and elbow.n.sum() == row_count
    overlay = clusters.cluster_overlay(spark, odd_dir, 2, features, x="yearbuilt")
    assert table(overlay, "kind").groupby("kind").num_rows.sum().tolist() == [
        row_count,
        row_count,
    ]
    assert (
        clusters.kmeans_assign(spark, odd_dir, k=2, features=features).count()
        == row_count
    )


@pytest.mark.runs(job=clusters.cluster_feature_regression)
def test_regression_uses_cluster_as_one_hot_feature(run, spark, homes, train):
    actual = table(run.result, "split", "cluster")
    features = list(MODEL_FEATURES)
    cluster_rows = actual[actual.cluster != "all"].drop_duplicates("cluster")
    centroids = cluster_rows.rename(columns=lambda name: name.removeprefix("centroid_"))
    verify_centroids_and_get_labels(train, centroids, PLACE_AND_SIZE)
    ranges = np.ptp(train[PLACE_AND_SIZE].to_numpy(), axis=0)
    labels = squared_distances(
        homes[PLACE_AND_SIZE] / ranges, centroids[PLACE_AND_SIZE] / ranges
    ).argmin(1)

    scaled = (
        (homes[features] - train[features].mean()) / train[features].std()
    ).to_numpy()
    ones = np.ones((len(homes), 1))
    train_mask = (homes.split == "train").to_numpy()
    design_matrices = [np.c_[np.eye(5)[labels], scaled], np.c_[ones, scaled], ones]
    predictions = np.array(
        [x @ np.linalg.lstsq(x[train_mask], train.logerror)[0] for x in design_matrices]
    )
    weighted_sums = (
        homes[features].to_numpy()
        @ cluster_rows[[f"weight_{name}" for name in features]].iloc[0]
    )
    np.testing.assert_allclose(
        cluster_rows.intercept.to_numpy()[labels] + weighted_sums,
        predictions[0],
        atol=1e-9,
    )
    for row in actual.itertuples():
        cluster_mask = row.cluster == "all" or labels == int(row.cluster[-1])
        residuals = (predictions - homes.logerror.to_numpy())[
            :, (homes.split == row.split) & cluster_mask
        ]
        assert row[-4:] == pytest.approx(
            (residuals.shape[1], *(residuals**2).mean(axis=1) ** 0.5)
        )

    saved_model = load_model(spark, f"{run.output_dir}/model", ClusterRegression)
    first_row_df = create_df(
        spark, homes[features].values[:1], ", ".join(f"{c} double" for c in features)
    )
    assert first_row_df.select(saved_model.prediction()).first()[0] == pytest.approx(
        predictions[0, 0]
    )
