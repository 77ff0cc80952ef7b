"""Tests for k-means, k-modes, silhouette scores and k selection on data with known results."""

from itertools import product

import numpy as np
import pytest
from numpy.testing import assert_allclose
from pyspark.ml.evaluation import ClusteringEvaluator

from cohortscope.errors import FitError
from cohortscope.operators import kmeans, silhouette
from cohortscope.operators.choose_k import (
    best_k_cost,
    best_k_silhouette,
    kmeans_k_sweep,
    kmodes_k_sweep,
)
from cohortscope.operators.condense import collapse_to_weighted
from cohortscope.operators.kmeans import KMeansModel, kmeans_fit, kmeans_refine
from cohortscope.operators.kmeans_by_group import kmeans_by_group
from cohortscope.operators.kmodes import (
    KModesModel,
    kmodes_cost,
    kmodes_fit,
    kmodes_modes,
    kmodes_refine,
)
from cohortscope.operators.kprototypes import kprototypes_sweep
from cohortscope.operators.scaling import vector_assemble
from cohortscope.operators.seeding import choose_centres
from cohortscope.operators.vector_kmeans import fill_empty_clusters, vector_kmeans
from cohortscope.small_tables import create_local_df
from tests import brute_force
from tests.support import assert_rows, column

XY = ["x", "y"]
TRUE_CENTROIDS = np.array([[0.0, 0.0], [8.0, 0.0], [0.0, 8.0]])
POINTS = np.random.default_rng(3).normal(
    np.repeat(TRUE_CENTROIDS, [900, 500, 100], axis=0)
)


def create_points_df(spark, points):
    return create_local_df(
        spark, np.asarray(points, float).tolist(), "x double, y double"
    )


def test_kmeans_recovers_true_centroids_regardless_of_partitioning(spark):
    df = create_points_df(spark, POINTS)
    centroids = np.array(kmeans_fit(df, XY, 3).prototypes)
    assert_allclose(centroids, TRUE_CENTROIDS, atol=0.3)
    assert_allclose(centroids, brute_force.cluster_means(POINTS, centroids))
    assert_allclose(
        kmeans_fit(collapse_to_weighted(df, XY).repartition(5), XY, 3).prototypes,
        centroids,
    )


def test_kmeans_seeds_from_input_and_runs_one_lloyd_step_per_iteration(spark, settings):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    df = create_points_df(spark, POINTS)
    models = [kmeans_fit(df, XY, 5, max_iter=n) for n in range(3)]
    initial, first, second = (np.array(model.prototypes) for model in models)
    assert all(centroid in POINTS.tolist() for centroid in initial.tolist())
    assert_allclose(first, brute_force.cluster_means(POINTS, initial))
    assert_allclose(second, brute_force.cluster_means(POINTS, first))
    settings({"spark.sql.shuffle.partitions": "1"})
    assert_allclose(kmeans_fit(df.coalesce(1), XY, 5, max_iter=2).prototypes, second)


def test_kmeans_by_group_runs_one_lloyd_step_per_iteration(spark):
    df = create_points_df(spark, POINTS).selectExpr("x > 0 AS name", *XY)
    initial, first = (
        np.array(sorted(kmeans_by_group(df, "name", XY, 3, max_iter=n).collect()))
        for n in range(2)
    )
    for name in (0, 1):
        mask, points = initial[:, 0] == name, POINTS[(POINTS[:, 0] > 0) == name]
        assert all(
            centroid in points.tolist() for centroid in initial[mask, -2:].tolist()
        )
        assert_allclose(
            first[mask, -2:], brute_force.cluster_means(points, initial[mask, -2:])
        )


def test_empty_cluster_is_reseeded_at_farthest_point(spark, monkeypatch):
    monkeypatch.setattr(
        kmeans, "choose_centres", lambda *_: np.array([[0.0, 0.0], [99.0, 99.0]])
    )
    assert kmeans_fit(
        create_points_df(spark, [(0, 0), (0, 2), (9, 0)]), XY, 2
    ).prototypes == [[0, 1], [9, 0]]


def test_k_sweep_continues_after_failed_fit(spark, monkeypatch):
    def fail_seeding_for_k3(candidates, weights, k, seed):
        if k == 3:
            raise FloatingPointError("made up for the test")
        return choose_centres(candidates, weights, k, seed)

    monkeypatch.setattr(kmeans, "choose_centres", fail_seeding_for_k3)
    sweep = kmeans_k_sweep(
        create_points_df(spark, POINTS), XY, [0, 2, 3, 4], max_iter=2
    )
    assert [k for k, score in sweep.silhouettes.items() if score is None] == [0, 3]
    assert list(sweep.models) == [2, 4]


def test_kprototypes_combines_numeric_and_categorical_costs(spark):
    rows = [
        (0.0, "a"),
        (0.2, "a"),
        (0.1, None),
        (0.3, None),
        (0.2, None),
        (5.0, "a"),
        (5.4, "b"),
    ]
    df = create_local_df(spark, [*rows, rows[-1]], "x double, y string")
    fits = kprototypes_sweep(df, ["x"], ["y"], [3, 8], seed=1, max_iter=20)
    ((model, cost),) = fits.values()
    expected = [
        (0.1, "a", 2, 0.02),
        (0.2, None, 3, 0.02),
        (15.8 / 3, "b", 3, 1 + 0.32 / 3),
    ]
    assert_rows(model.summary(df).drop("cluster"), expected)
    assert cost == pytest.approx(sum(row[-1] for row in expected))


def test_k_sweep_finds_true_k_and_matches_mllib_silhouette(spark):
    df = create_points_df(spark, POINTS)
    sweep = kmeans_k_sweep(df, XY, range(1, 6))
    assert best_k_silhouette(sweep.silhouettes) == 3
    assert sweep.silhouettes[1] is None
    predictions_df = vector_assemble(sweep.models[4].transform(df, "prediction"), XY)
    assert sweep.silhouettes[4] == pytest.approx(
        ClusteringEvaluator().evaluate(predictions_df)
    )


def test_kmeans_with_few_distinct_points(spark):
    df = create_points_df(spark, [(0, 0)] * 1000 + [(0, 1), (5, 5), (5, 6)])
    assert sorted(kmeans_fit(df, XY, 9).prototypes) == [[0, 0], [0, 1], [5, 5], [5, 6]]


def test_seeding_handles_duplicate_points_with_distinct_ids(spark):
    df = spark.range(20_000).selectExpr(
        "id", "0 AS name", "double(id % 2) AS x", "0D AS y"
    )
    weighted_df = collapse_to_weighted(df, df.columns)
    assert sorted(kmeans_fit(weighted_df, XY, 2).prototypes) == [[0, 0], [1, 0]]
    assert sorted(column(kmeans_by_group(weighted_df, "name", XY, 2), "x")) == [0, 1]


@pytest.mark.parametrize("rows", [[], [(1.0, None)], [(1.0, 2.0), (float("nan"), 2.0)]])
def test_kmeans_rejects_empty_null_or_nan_input(spark, rows):
    with pytest.raises(FitError):
        kmeans_fit(create_local_df(spark, rows, "x double, y double"), XY, 2)


def test_ties_resolve_to_lowest_cluster_id_and_empty_clusters_keep_centroids(spark):
    initial_model = KMeansModel(XY, [2, 5, 7], [[-1.0, 0.0], [1.0, 0.0], [50.0, 50.0]])
    df = create_points_df(spark, [(0, 0), (-2, 0), (4, 0)])
    assert column(initial_model.transform(df), "cluster") == [2, 2, 5]
    model = kmeans_refine(df, initial_model)
    expected = [(2, -1.0, 0.0, 2, 2.0), (5, 4.0, 0.0, 1, 0.0), (7, 50.0, 50.0, 0, 0.0)]
    assert_rows(model.summary(df), expected)
    assert (
        model.iterations,
        kmeans_refine(df, initial_model, max_iter=1).iterations,
    ) == (2, 1)


@pytest.mark.usefixtures("join_strategy")
def test_kmeans_by_group_fits_one_model_per_group(spark):
    groups = {"hot": POINTS[:1400], None: POINTS[1300:] * 2, "copies": np.ones((50, 2))}
    rows = [
        (name, *point) for name, points in groups.items() for point in points.tolist()
    ]
    df = create_local_df(spark, rows, "name string, x double, y double")
    result = kmeans_by_group(df, "name", XY, 2).orderBy("cluster").collect()
    for name, points in groups.items():
        group_rows = [row for row in result if row.name == name]
        centroids = np.array([(row.x, row.y) for row in group_rows])
        assert [row.cluster for row in group_rows] == (
            [0] if name == "copies" else [0, 1]
        )
        assert sum(row.n for row in group_rows) == len(points)
        assert_allclose(
            centroids, brute_force.cluster_means(points, centroids), atol=1e-4
        )


@pytest.mark.parametrize("labels_per_task", [1, 2, 3, 100])
def test_silhouette_is_independent_of_labels_per_task(
    spark, monkeypatch, labels_per_task
):
    monkeypatch.setattr(silhouette, "LABELS_PER_TASK", labels_per_task)
    rows = [
        ("a", [0.0]),
        ("a", [1.0]),
        ("b", [4.0]),
        ("b", [6.0]),
        ("c", [20.0]),
        (None, [3.0]),
    ]
    df = create_local_df(spark, rows, "label string, vector array<double>")
    result = silhouette.silhouette_by_label(df, "vector", "label").orderBy("label")
    assert column(result, "overall") == pytest.approx([0.690313478228618] * 3)
    assert column(result, "silhouette")[2] == 0


def test_blockwise_silhouette_matches_brute_force_for_high_cardinality_labels(
    spark, monkeypatch
):
    monkeypatch.setattr(silhouette, "LABELS_PER_TASK", 500)
    monkeypatch.setattr(silhouette, "ROWS_PER_TASK", 1500)
    points = np.random.default_rng(0).normal(size=(4500, 3))
    labels = np.arange(4500) % 2000
    rows = zip(labels.tolist(), points.tolist(), strict=True)
    df = create_local_df(spark, rows, "label int, vector array<double>")
    result = silhouette.silhouette_by_label(df, "vector", "label").orderBy("label")
    expected = np.bincount(
        labels, brute_force.silhouettes(points, labels)
    ) / np.bincount(labels)
    assert_allclose(column(result, "silhouette"), expected, atol=1e-9)


def test_silhouette_is_zero_for_identical_clusters_and_null_for_single_cluster(spark):
    df = create_local_df(
        spark, [(0, 0.5), (0, 0.5), (1, 0.5), (1, 0.5)], "cluster int, x double"
    )
    assert_rows(
        silhouette.silhouette_by_cluster(df, ["x"]), [(n, 2, 0.0, 0.0) for n in (0, 1)]
    )
    single_cluster_result = silhouette.silhouette_by_cluster(
        df.where("cluster = 0"), ["x"]
    )
    assert_rows(single_cluster_result, [(0, 2, None, None)])


def test_vector_kmeans_fills_empty_clusters_when_duplicates_dominate(spark):
    rows = [([0.0, 0.0],)] * 500 + [([10.0**power, 0.0],) for power in range(-3, 6)]
    df = create_local_df(spark, rows, "vector array<double>")
    result = vector_kmeans(df, "vector", 10)
    assert set(column(result, "cluster")) == set(range(10))
    assert max(column(result, "sq_dist")) < 1e-20
    assert len(fill_empty_clusters(df, "vector", np.zeros((1, 2)), 12)[0]) == 10


@pytest.mark.parametrize("n_vectors", [0, 1, 3])
def test_fewer_vectors_than_clusters(spark, n_vectors):
    df = create_local_df(
        spark, [([n + 1.0] * 64,) for n in range(n_vectors)], "vector array<float>"
    )
    assert_rows(vector_kmeans(df, "vector", 10), [(n, 0.0) for n in range(n_vectors)])


def test_kmodes_breaks_ties_by_lowest_cluster_id_and_treats_null_as_category(
    spark, tmp_path
):
    model = KModesModel(XY, [0, 1, 2], [["a", "a"], ["b", None], ["never", "seen"]])
    rows = [("b", "a"), ("b", None), (None, None), ("new", "new")]
    df = create_local_df(spark, rows, "x string, y string")
    assert_rows(model.transform(df).drop(*XY), [(0, 1), (1, 0), (1, 1), (0, 2)])
    assert_rows(
        kmodes_cost(df, model), [(0, 2, 3, 0.75), (1, 2, 1, 0.25), (2, 0, 0, None)]
    )
    first_step = kmodes_refine(df, model, max_iter=1)
    refined = kmodes_refine(df, model)
    assert first_step.prototypes == [["b", "a"], [None, None], ["never", "seen"]]
    assert refined.prototypes == [["b", None], [None, None], ["never", "seen"]]
    refined.save(spark, str(tmp_path))
    assert KModesModel.load(spark, str(tmp_path)) == refined


def test_mode_frequency_ties_resolve_in_code_point_order(spark):
    df = create_local_df(
        spark, [(0, "a", "😀"), (0, "Z", "￮")], "cluster int, x string, y string"
    )
    assert_rows(kmodes_modes(df, XY), [(0, 2, "Z", "￮")])


def test_kmodes_cost_is_non_increasing_and_fit_is_independent_of_partitioning(spark):
    rng = np.random.default_rng(8)
    columns = [f"c{n}" for n in range(8)]
    true_labels = np.repeat(np.arange(3), 200)[:, None]
    rows = np.where(
        rng.random((600, 8)) < 0.4, true_labels, rng.integers(0, 6, (600, 8))
    )
    df = create_local_df(
        spark, rows.tolist(), ", ".join(f"{name} int" for name in columns)
    )
    models = [kmodes_fit(df, columns, 3, max_iter=max_iter) for max_iter in (0, 1, 100)]
    costs = [sum(column(model.summary(df), "cost")) for model in models]
    assert costs[0] > costs[1] >= costs[2]
    assert kmodes_fit(df.repartition(7), columns, 3) == models[-1]


def test_kmodes_requires_at_least_k_distinct_rows(spark):
    df = create_local_df(spark, list(product("ab", repeat=2)) * 3, "x string, y string")
    assert kmodes_k_sweep(df, XY, [3, 4, 5]).costs == {3: 3, 4: 0, 5: None}
    with pytest.raises(FitError, match="fewer than 5"):
        kmodes_fit(df, XY, 5)


def test_best_k_selection():
    assert best_k_silhouette({4: 0.6, 2: None, 3: 0.6}) == 3
    costs = {2: 100, 3: 70, 4: 30, 5: 35, 6: 20, 7: 20, 8: None}
    assert (best_k_cost(costs), best_k_cost(costs, "elbow")) == (6, 4)
    assert (
        best_k_cost({2: 10, 3: 9, 4: 1}, "elbow") == best_k_cost({2: 5}, "elbow") == 2
    )
    for select_k in (best_k_silhouette, best_k_cost):
        with pytest.raises(FitError):
            select_k({2: None})
