"""Brute-force, in-memory reference implementations of the algorithms."""

from collections import Counter

import numpy as np


def squared_distances(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return np.square(points[:, None, :] - centroids[None, :, :]).sum(axis=2)


def lloyd(
    points: np.ndarray, centroids: np.ndarray, max_iter: int = 100
) -> tuple[np.ndarray, int]:
    for iteration in range(1, max_iter + 1):
        new_centroids = cluster_means(points, centroids)
        shift = np.linalg.norm(new_centroids - centroids, axis=1).max()
        centroids = new_centroids
        if shift <= 1e-4:
            return centroids, iteration
    return centroids, max_iter


def cluster_means(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    labels = squared_distances(points, centroids).argmin(axis=1)
    return np.array(
        [
            points[labels == i].mean(axis=0) if i in labels else c
            for i, c in enumerate(centroids)
        ]
    )


def silhouettes(points: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Compute each point's silhouette score from pairwise squared Euclidean distances."""
    _, cluster_indices, sizes = np.unique(
        labels, return_inverse=True, return_counts=True
    )
    scores = np.zeros(len(points))
    for row, cluster in enumerate(cluster_indices):
        totals = np.bincount(
            cluster_indices, np.square(points - points[row]).sum(axis=1)
        )
        if sizes[cluster] > 1:
            a = totals[cluster] / (sizes[cluster] - 1)
            b = np.delete(totals / sizes, cluster).min()
            scores[row] = 0.0 if a == b else (b - a) / max(a, b)
    return scores


def matching_silhouettes(clusters: list[Counter]) -> list[float]:
    """Compute each cluster's mean silhouette score from pairwise Hamming distances."""

    def total_distance(pattern, cluster: Counter) -> int:
        return sum(n * hamming_distance(pattern, other) for other, n in cluster.items())

    def silhouette(pattern, cluster: Counter) -> float:
        if cluster.total() == 1:
            return 0.0
        a = total_distance(pattern, cluster) / (cluster.total() - 1)
        b = min(
            total_distance(pattern, c) / c.total() for c in clusters if c is not cluster
        )
        return 0.0 if a == b else (b - a) / max(a, b)

    return [
        sum(n * silhouette(pattern, c) for pattern, n in c.items()) / c.total()
        for c in clusters
    ]


def adjusted_rand_index(labels_a: np.ndarray, labels_b: np.ndarray) -> float:
    """Compute the adjusted Rand index of two labellings by pair counting."""
    i, j = np.triu_indices(len(labels_a), k=1)
    same_cluster = np.column_stack(
        [labels_a[i] == labels_a[j], labels_b[i] == labels_b[j]]
    )
    a, b = same_cluster.mean(axis=0)
    return (same_cluster.all(axis=1).mean() - a * b) / ((a + b) / 2 - a * b)


def principal_axes(points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the top two principal axes and their explained variance ratios, using SVD."""
    _, singular_values, axes = np.linalg.svd(
        points - points.mean(axis=0), full_matrices=False
    )
    oriented_axes = [axis * np.sign(axis[np.abs(axis).argmax()]) for axis in axes[:2]]
    return np.array(oriented_axes), singular_values[:2] ** 2 / np.sum(
        singular_values**2
    )


def members_by_mode(patterns: Counter, modes: list) -> list[Counter]:
    clusters = [Counter() for _ in modes]
    for pattern, count in patterns.items():
        distances = [hamming_distance(pattern, mode) for mode in modes]
        clusters[distances.index(min(distances))][pattern] = count
    return clusters


def hamming_distance(pattern, mode) -> int:
    return sum(a != b for a, b in zip(pattern, mode, strict=True))


def mode_cost(patterns: Counter, modes: list) -> int:
    return sum(
        n * min(hamming_distance(p, mode) for mode in modes)
        for p, n in patterns.items()
    )


def most_frequent_levels(patterns: Counter, feature_index: int) -> list:
    counts = Counter()
    for pattern, count in patterns.items():
        counts[pattern[feature_index]] += count
    max_count = max(counts.values())
    return [level for level, count in counts.items() if count == max_count]


def kmodes(patterns: Counter, modes: list) -> tuple[list, int]:
    for iteration in range(1, 101):
        new_modes = [
            (
                tuple(min(most_frequent_levels(members, i)) for i in range(len(mode)))
                if members
                else mode
            )
            for mode, members in zip(
                modes, members_by_mode(patterns, modes), strict=True
            )
        ]
        if new_modes == modes:
            return modes, iteration
        modes = new_modes
    return modes, 100
