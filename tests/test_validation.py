"""Tests for categorical cluster separation and clustering stability on data with known results."""

from collections import Counter

import numpy as np
import pytest

from cohortscope.operators.validation import (
    adjusted_rand_index,
    kmeans_stability,
    matching_silhouette,
)
from cohortscope.small_tables import create_local_df
from tests import brute_force
from tests.support import assert_rows


@pytest.mark.usefixtures("join_strategy")
def test_matching_silhouette_with_nulls_singletons_and_disjoint_clusters(spark):
    clusters = [
        Counter({("a", None): 3, ("a", "b"): 1, (None, None): 2}),
        Counter({("a", "b"): 2, ("c", "b"): 2}),
        Counter({("x", "y"): 2, ("x", "z"): 1}),
        Counter({("c", None): 1}),
    ]
    rows = [
        (label, *pattern)
        for label, counts in enumerate(clusters)
        for pattern in counts.elements()
    ]
    df = create_local_df(spark, rows, "cluster int, p string, q string")
    scores = brute_force.matching_silhouettes(clusters)
    expected = [
        (label, counts.total(), scores[label]) for label, counts in enumerate(clusters)
    ]
    assert_rows(matching_silhouette(df, ["p", "q"]), expected)
    assert_rows(
        matching_silhouette(df.where("cluster = 0"), ["p", "q"]), [(0, 6, None)]
    )


def test_kmeans_is_stable_at_true_k_and_unstable_at_larger_k(spark):
    rng = np.random.default_rng(2)
    points = rng.normal(size=(600, 3)) + 30 * np.eye(3)[rng.integers(0, 3, 600)]
    rows = [(*point, index < 300) for index, point in enumerate(points.tolist())]
    df = create_local_df(spark, rows, "x double, y double, z double, first boolean")
    stability_by_k = kmeans_stability(df, ["x", "y", "z"], "first", [1, 3, 7])
    assert stability_by_k[1] == stability_by_k[3] == 1
    assert stability_by_k[7] < 0.8


def test_adjusted_rand_index():
    labels_a, noise = np.random.default_rng(4).integers(0, 3, (2, 60))
    labels_b = np.where(noise == 0, 3, labels_a)
    contingency = np.zeros((4, 4))
    np.add.at(contingency, (labels_a, labels_b), 1)
    expected = brute_force.adjusted_rand_index(labels_a, labels_b)
    assert adjusted_rand_index(contingency) == pytest.approx(expected)
