"""Euclidean k-means on non-null scalar feature columns.

MLlib's estimator cannot take initial centres or fit several values of k in the same passes, and
its seed does not make results reproducible across partitionings. Each Lloyd iteration is a single
distributed sum, so it is implemented here. Wide vectors use MLlib; see ``vector_kmeans``.
"""

import math
from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import desc, expr

from cohortscope.errors import FitError
from cohortscope.functions.aggregates import WEIGHT, count_where, weighted_mean
from cohortscope.functions.checks import is_finite
from cohortscope.functions.distances import squared_euclidean
from cohortscope.functions.sql import to_aliased_columns, quoted
from cohortscope.operators.batches import (
    POINT,
    assemble_points,
    map_vectors,
    squared_distances,
    sum_over_vectors,
)
from cohortscope.operators.condense import (
    ensure_collapsed,
    collapse_to_weighted,
    ensure_weights,
)
from cohortscope.operators.prototypes import (
    CLUSTER,
    PrototypeModel,
    iterate_until_converged,
)
from cohortscope.operators.seeding import (
    choose_centres,
    draws_per_pass,
    weighted_sample_key_expr,
)
from cohortscope.workspace import cached

# Defaults for a final fit: random seed, iteration limit and convergence tolerance on centre shift.
SEED = 42
MAX_ITER = 100
TOLERANCE = 1e-4


@dataclass(frozen=True)
class KMeansModel(PrototypeModel):
    """K-means cluster centres; ``transform`` adds the ``cluster`` and ``sq_dist`` columns."""

    VALUE_TYPE = "double"
    DISTANCE = "sq_dist"
    distance = staticmethod(squared_euclidean)


@dataclass(frozen=True)
class ClusterStats:
    """Count, mean, variance and sum of squared distances of the rows assigned to each centre.

    The mean of an empty cluster is its centre.
    """

    sizes: np.ndarray
    means: np.ndarray
    variances: np.ndarray
    costs: np.ndarray


def kmeans_fit(
    df: DataFrame,
    columns: Sequence[str],
    k: int,
    seed: int = SEED,
    max_iter: int = MAX_ITER,
) -> KMeansModel:
    """Fit ``k`` centres on all rows, or fewer if there are fewer than ``k`` distinct points."""
    return kmeans_fit_many(df, columns, [k], seed, max_iter)[k]


def kmeans_fit_many(
    df: DataFrame,
    columns: Sequence[str],
    ks: Iterable[int],
    seed: int,
    max_iter: int,
    constrain: Callable[[np.ndarray], np.ndarray] = np.asarray,
) -> dict[int, KMeansModel]:
    """Fit one model per k on all rows, sharing each pass over the data between the models.

    Each iteration updates the centres by applying ``constrain`` to the cluster means. The centre
    of an empty cluster is instead reinitialised to the point farthest from its nearest centre.
    """
    ks = list(ks)
    if min(ks) < 1:
        raise FitError("k must be at least 1")
    with cached(assemble_points(collapse_to_weighted(df, columns), columns)) as points:
        candidates = _sample_candidate_centres(points, len(columns), max(ks), seed)
        (candidate_stats,) = members_of(points, POINT, [candidates])
        initial_models = {}
        for k in ks:
            centres = choose_centres(
                candidates, candidate_stats.sizes, k, seed
            ).tolist()
            initial_models[k] = KMeansModel(
                list(columns), list(range(len(centres))), centres
            )

        def update_centres(stats: ClusterStats) -> np.ndarray:
            centres = constrain(stats.means)
            for empty_idx in np.flatnonzero(stats.sizes == 0):
                farthest = (
                    _non_centre_points(points, centres)
                    .orderBy(desc("_gap"), POINT)
                    .first()
                )
                centres[empty_idx] = farthest[POINT] if farthest else centres[empty_idx]
            return centres

        return _run_lloyd(points, initial_models, update_centres, max_iter, TOLERANCE)


def kmeans_refine(
    df: DataFrame,
    model: KMeansModel,
    max_iter: int = MAX_ITER,
    tolerance: float = TOLERANCE,
) -> KMeansModel:
    """Refine the centres until none shifts by more than ``tolerance``, preserving cluster IDs."""
    with cached(
        assemble_points(ensure_collapsed(df, model.columns), model.columns)
    ) as points:
        return _run_lloyd(
            points, {0: model}, lambda stats: stats.means, max_iter, tolerance
        )[0]


def members_of(
    vectors: DataFrame, column: str, centre_sets: Sequence[np.ndarray]
) -> list[ClusterStats]:
    """Compute cluster statistics for each set of centres in a single pass."""

    def cluster_sums(
        centres: np.ndarray, matrix: np.ndarray, weights: np.ndarray
    ) -> np.ndarray:
        distances = squared_distances(matrix, centres)
        nearest = distances.argmin(axis=0)
        membership = (nearest == np.arange(len(centres))[:, None]) * weights
        terms = [np.ones(len(matrix)), distances.min(axis=0), matrix - centres[nearest]]
        return np.column_stack([membership @ term for term in terms])

    def aggregate_batch(matrix: np.ndarray, weights: np.ndarray) -> np.ndarray:
        return np.vstack(
            [cluster_sums(centres, matrix, weights) for centres in centre_sets]
        )

    all_centres = np.vstack(centre_sets)
    sums = sum_over_vectors(
        vectors, column, (len(all_centres), 2 + all_centres.shape[1]), aggregate_batch
    )
    sizes, costs = sums[:, 0], sums[:, 1]
    shifts = sums[:, 2:] / np.maximum(sizes, 1)[:, None]
    variances = np.maximum(
        costs / np.maximum(sizes, 1) - np.square(shifts).sum(axis=1), 0.0
    )
    offsets = np.cumsum([len(centres) for centres in centre_sets])[:-1]
    per_set = (
        np.split(values, offsets)
        for values in (sizes, all_centres + shifts, variances, costs)
    )
    return list(map(ClusterStats, *per_set))


def kmeans_centroids(assigned_df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return each cluster's feature means in long format: ``(cluster, feature, value, n)``."""
    agg_exprs = {
        "n": count_where(),
        **{column: weighted_mean(quoted(column)) for column in columns},
    }
    means_df = (
        ensure_weights(assigned_df).groupBy(CLUSTER).agg(*to_aliased_columns(agg_exprs))
    )
    long_df = means_df.unpivot([CLUSTER, "n"], list(columns), "feature", "value")
    return long_df.select(CLUSTER, "feature", "value", "n")


def _sample_candidate_centres(
    points: DataFrame, n_features: int, k: int, seed: int
) -> np.ndarray:
    """Run the k-means|| oversampling passes. The first also rejects null or non-finite features."""
    feature_exprs = [f"{POINT}[{i}]" for i in range(n_features)]
    flagged_df = points.selectExpr(
        "*", f"forall({POINT}, x -> {is_finite('x')}) AS _finite"
    )
    first_row = flagged_df.orderBy(
        "_finite", expr(weighted_sample_key_expr(feature_exprs, WEIGHT, seed, 0)), POINT
    ).first()
    if first_row is None:
        raise FitError("there are no rows to cluster")
    if not first_row["_finite"]:
        raise FitError(
            "k-means needs finite features without nulls; standardise them first"
        )
    candidates = [first_row[POINT]]
    for pass_idx, n_draws in enumerate(draws_per_pass(k)[1:], 1):
        sample_key = expr(
            weighted_sample_key_expr(feature_exprs, f"{WEIGHT} * _gap", seed, pass_idx)
        )
        sampled_df = (
            _non_centre_points(points, np.array(candidates))
            .orderBy(sample_key, POINT)
            .limit(n_draws)
        )
        candidates += [row[POINT] for row in sampled_df.collect()]
    return np.array(candidates)


def _non_centre_points(points: DataFrame, centres: np.ndarray) -> DataFrame:
    """Return non-centre points, with the squared distance to the nearest centre as ``_gap``."""

    def compute_min_distances(matrix: np.ndarray, _: object) -> list[np.ndarray]:
        return [squared_distances(matrix, centres).min(axis=0)]

    return map_vectors(points, POINT, ["_gap"], compute_min_distances, keep=True).where(
        "_gap > 0"
    )


def _run_lloyd(
    points: DataFrame,
    initial_models: Mapping[int, KMeansModel],
    update_centres: Callable[[ClusterStats], np.ndarray],
    max_iter: int,
    tolerance: float,
) -> dict[int, KMeansModel]:
    def step(models: Mapping[int, KMeansModel]) -> dict[int, list[list[float]]]:
        model_stats = members_of(
            points, POINT, [np.array(m.prototypes) for m in models.values()]
        )
        return dict(
            zip(
                models,
                (update_centres(stats).tolist() for stats in model_stats),
                strict=True,
            )
        )

    return iterate_until_converged(
        initial_models, step, lambda a, b: math.dist(a, b) <= tolerance, max_iter
    )
