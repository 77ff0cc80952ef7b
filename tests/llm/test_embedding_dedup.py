"""Tests for embedding deduplication against a brute-force all-pairs comparison."""

import math

import numpy as np
import pytest
from numpy.testing import assert_allclose

from cohortscope.llm import embedding_dedup
from cohortscope.llm.embedding_dedup import (
    CrossPolytopeIndex,
    find_near_duplicate_vectors,
    rotate,
)
from cohortscope.small_tables import create_local_df
from tests.llm import brute_force
from tests.llm.corpora import (
    assert_same_rows,
    check_passthrough_and_collect,
    with_conflicting_columns,
)

SCHEMA = "vec_id bigint, embedding array<double>, label int"
RESULT_COLUMNS = ("vec_id", "n_links", "component_id", "kept")


def l2_normalize(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=-1, keepdims=True)


def make_pairs_with_cosine(
    cosine: float, n_pairs: int, dimensions: int, seed: int
) -> list[np.ndarray]:
    base, other = l2_normalize(
        np.random.default_rng(seed).normal(size=(2, n_pairs, dimensions))
    )
    orthogonal = l2_normalize(other - base * (base * other).sum(axis=1, keepdims=True))
    return [base, cosine * base + math.sqrt(1 - cosine**2) * orthogonal]


def test_links_have_no_false_positives_and_high_recall(spark, monkeypatch):
    monkeypatch.setattr(embedding_dedup, "PART_VECTORS", 40)
    rng = np.random.default_rng(0)
    cluster = rng.normal(size=48) + 0.05 * rng.normal(size=(400, 48))
    angles = np.arange(12)[:, None] * 0.2
    arc = np.hstack([np.cos(angles), np.sin(angles), np.zeros((12, 46))])
    exact_cases = np.vstack(
        [
            cluster,
            cluster[:50],
            arc,
            *make_pairs_with_cosine(0.9299999, 100, 48, seed=1),
        ]
    )
    vectors = np.vstack(
        [exact_cases, *make_pairs_with_cosine(0.9300001, 200, 48, seed=2)]
    )
    is_similar = l2_normalize(vectors) @ l2_normalize(vectors).T >= 0.93
    expected = brute_force.groups(range(len(vectors)), lambda a, b: is_similar[a, b])

    df = create_local_df(
        spark, [(n, row, 0) for n, row in enumerate(vectors.tolist())], SCHEMA
    )
    rows = find_near_duplicate_vectors(df).select(*RESULT_COLUMNS).collect()
    mismatches = [
        row for row in rows if (row.n_links, row.component_id) != expected[row.vec_id]
    ]
    assert len(rows) == len(vectors)
    assert all(row.kept == (row.vec_id == row.component_id) for row in rows)
    assert all(
        row.vec_id >= len(exact_cases) and row.n_links == 0 for row in mismatches
    )
    assert len(mismatches) <= 4


def test_dense_cluster_with_outliers_gets_exact_link_counts_in_few_tiles(
    spark, monkeypatch
):
    compare = embedding_dedup._compare
    n_tiles = spark.sparkContext.accumulator(0)
    monkeypatch.setattr(embedding_dedup, "PART_VECTORS", 20)
    monkeypatch.setattr(
        embedding_dedup, "_compare", lambda *args: n_tiles.add(1) or compare(*args)
    )
    rng = np.random.default_rng(1)
    noise_scale = np.repeat([0.1, 0.38], [4000, 4])[:, None]
    vectors = np.ones(64) + noise_scale * rng.normal(size=(4004, 64))
    df = create_local_df(
        spark, [(n, row, 0) for n, row in enumerate(vectors.tolist())], SCHEMA
    )
    actual = dict(find_near_duplicate_vectors(df).select("vec_id", "n_links").collect())
    assert actual == dict(
        enumerate(
            (l2_normalize(vectors) @ l2_normalize(vectors).T >= 0.93).sum(axis=1) - 1
        )
    )
    assert n_tiles.value < 2000


def test_invalid_and_incomparable_vectors_have_no_links(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, math.inf],
    ]
    cases = [
        *[(1, [1.0, 2.0], 0, 3, 1, True)] * 2,
        (2, [1.0, 2.0], 0, 3, 1, False),
        (3, [1e300, 2e300], 0, 3, 1, False),
        (4, [1e-300, 2.1e-300], 0, 3, 1, False),
        (5, [1.0, 2.0], 1, 0, 5, True),
        (6, [1.0, 2.0, 0.0], 0, 0, 6, True),
        (7, [-1.0, -2.0], 0, 0, 7, True),
        *((n, [1.0, 2.0], None, 0, n, True) for n in (8, 9)),
        *(
            (n, vector, 0, 0, n, True)
            for n, vector in enumerate(invalid_vectors * 2, 10)
        ),
        (None, [1.0, 2.0], 0, 0, None, True),
    ]
    df = with_conflicting_columns(
        create_local_df(spark, [case[:3] for case in cases], SCHEMA), "kept"
    )
    actual = check_passthrough_and_collect(
        find_near_duplicate_vectors(df), *RESULT_COLUMNS
    )
    assert_same_rows(actual, [(case[0], *case[3:]) for case in cases])


@pytest.mark.parametrize("n_vectors", [10, 10**4, 10**8])
def test_planned_index_maintains_recall_across_dataset_sizes(n_vectors):
    index = CrossPolytopeIndex.plan(n_vectors, 64, threshold=0.93, recall=0.99)

    def collision_rate(a: np.ndarray, b: np.ndarray) -> float:
        shape = len(a), index.n_probes, index.n_tables
        buckets_a = index.buckets(a).reshape(shape)
        buckets_b = index.buckets(b).reshape(shape)
        return (
            ((buckets_a[:, :1] == buckets_b) | (buckets_a == buckets_b[:, :1]))
            .any(axis=(1, 2))
            .mean()
        )

    assert collision_rate(*make_pairs_with_cosine(0.93, 500, 64, seed=3)) >= 0.97
    assert (
        collision_rate(*make_pairs_with_cosine(0.0, 500, 64, seed=4)) <= 1 / n_vectors
    )


def test_rotation_is_orthogonal_and_mixes_coordinates():
    rotated = rotate(np.eye(64), np.random.default_rng(0))
    assert_allclose(rotated.T @ rotated, np.eye(64), atol=1e-12)
    assert np.abs(rotated).max() < 0.6
