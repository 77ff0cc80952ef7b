"""Invariants that a converged clustering must satisfy, whichever local optimum it reached."""

from collections import Counter

import numpy as np
import pandas as pd
import pytest

from cohortscope.registry import PROFILE_MEANS, SCALED_COLUMNS
from tests import brute_force

Z = list(SCALED_COLUMNS)


def assert_centroids_converged(
    centroids: pd.DataFrame, cases: pd.DataFrame, count: str | None = "n"
) -> np.ndarray:
    """Assert that each centroid is the mean of a non-empty cluster and its statistics match."""
    centroids = centroids.sort_values("cluster")
    distances = brute_force.squared_distances(
        cases[Z].to_numpy(), centroids[Z].to_numpy()
    )
    labels = distances.argmin(axis=1)
    for cluster_index, centroid in enumerate(centroids.to_dict("records")):
        members = cases[labels == cluster_index]
        assert len(members) > 0
        assert np.linalg.norm(members[Z].mean() - [centroid[name] for name in Z]) < 0.01
        if count:
            assert centroid[count] == len(members)
        if "cost" in centroid:
            cost = distances[labels == cluster_index, cluster_index].sum()
            assert centroid["cost"] == pytest.approx(cost, rel=1e-12, abs=1e-9)
        for mean_col in set(PROFILE_MEANS) & set(centroid):
            expected = members[PROFILE_MEANS[mean_col]].astype(float).mean()
            assert centroid[mean_col] == pytest.approx(expected, nan_ok=True)
    return labels


def assert_modes_converged(rows: list, columns: list[str], patterns: Counter) -> int:
    """Assert that modes hold their clusters' most frequent levels and cost at most 1.5x baseline."""
    modes = assert_mode_sizes(rows, columns, patterns)
    for mode, members in zip(
        modes, brute_force.members_by_mode(patterns, modes), strict=True
    ):
        for feature_index, level in enumerate(mode):
            assert not members or level in brute_force.most_frequent_levels(
                members, feature_index
            )
    cost = brute_force.mode_cost(patterns, modes)
    assert cost <= 1.5 * frequency_baseline_cost(patterns, len(modes))
    return cost


def assert_mode_sizes(rows: list, columns: list[str], patterns: Counter) -> list[tuple]:
    rows = sorted(rows, key=lambda row: row.cluster)
    assert [row.cluster for row in rows] == list(range(len(rows)))
    modes = [tuple(row[column] for column in columns) for row in rows]
    clusters = brute_force.members_by_mode(patterns, modes)
    assert [row.n for row in rows] == [cluster.total() for cluster in clusters]
    return modes


def frequency_baseline_cost(patterns: Counter, k: int) -> int:
    return brute_force.mode_cost(
        patterns, [pattern for pattern, _ in patterns.most_common(k)]
    )
