"""Select the number of clusters by fitting each candidate k and comparing the scores."""

import logging
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, replace
from typing import Literal

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession

from cohortscope.errors import FitError
from cohortscope.operators.condense import ensure_collapsed
from cohortscope.operators.kmeans import KMeansModel, kmeans_fit_many
from cohortscope.operators.kmodes import (
    KModesModel,
    kmodes_fit_many,
    compute_cluster_sizes_and_costs,
)
from cohortscope.operators.silhouette import ModelScore, score_models
from cohortscope.small_tables import create_local_df

log = logging.getLogger(__name__)

# Sweep defaults: the random seed, and each algorithm's candidate k values and iteration limit.
SWEEP_SEED = 123
KMEANS_KS = range(2, 11)
KMEANS_MAX_ITER = 60
KMODES_KS = range(2, 13)
KMODES_MAX_ITER = 50

SILHOUETTE_CURVE_SCHEMA = "k int, silhouette double"

CostRule = Literal["min", "elbow"]


@dataclass(frozen=True)
class KMeansSweep:
    """Silhouette score per k (``None`` on failure), and the model for each scored k."""

    silhouettes: dict[int, float | None]
    models: dict[int, KMeansModel]

    def curve(self, spark: SparkSession) -> DataFrame:
        """Return the silhouette curve with one row per k."""
        return create_local_df(spark, self.silhouettes.items(), SILHOUETTE_CURVE_SCHEMA)


@dataclass(frozen=True)
class KModesSweep:
    """Cost per k (``None`` on failure), and the model and cluster sizes for each fitted k."""

    costs: dict[int, int | None]
    models: dict[int, KModesModel]
    sizes: dict[int, list[int]]

    def mean_mismatch(self, k: int) -> float | None:
        """Return the fraction of values that differ from their cluster's mode."""
        n_values = (
            sum(self.sizes[k]) * len(self.models[k].columns) if k in self.models else 0
        )
        return self.costs[k] / n_values if n_values else None

    def curve(self, spark: SparkSession) -> DataFrame:
        """Return the cost curve with one row per k."""
        rows = [(k, cost, self.mean_mismatch(k)) for k, cost in self.costs.items()]
        return create_local_df(
            spark, rows, "k int, cost bigint, avg_dissim_per_feature double"
        )


def kmeans_k_sweep(
    df: DataFrame,
    columns: Sequence[str],
    ks: Iterable[int] = KMEANS_KS,
    seed: int = SWEEP_SEED,
    max_iter: int = KMEANS_MAX_ITER,
) -> KMeansSweep:
    """Fit and score k-means for each k. Failed or single-cluster fits get no score."""
    ks, points_df = list(ks), ensure_collapsed(df, columns)

    def fit_and_score(candidate_ks: list[int]) -> dict[int, ModelScore]:
        try:
            return score_models(
                points_df,
                kmeans_fit_many(points_df, columns, candidate_ks, seed, max_iter),
            )
        except (
            ValueError,
            ArithmeticError,
            MemoryError,
            PySparkException,
            Py4JJavaError,
        ) as error:
            log.warning("k-means failed for k in %s: %s", candidate_ks, error)
        # The fits share passes over the data, so retry each k separately to isolate the failure.
        retry_scores = [
            fit_and_score([k]) for k in candidate_ks if len(candidate_ks) > 1
        ]
        return {k: score for scores in retry_scores for k, score in scores.items()}

    scores = fit_and_score(ks)
    silhouettes = {k: scores[k].silhouette if k in scores else None for k in ks}
    return KMeansSweep(
        silhouettes, {k: scores[k].used for k in _drop_null_scores(silhouettes)}
    )


def kmodes_k_sweep(
    df: DataFrame,
    columns: Sequence[str],
    ks: Iterable[int] = KMODES_KS,
    seed: int = SWEEP_SEED,
    max_iter: int = KMODES_MAX_ITER,
) -> KModesSweep:
    """Fit k-modes and compute the cost for each k.

    The cost is ``None`` if k exceeds the number of distinct combinations.
    """
    ks = list(ks)
    patterns_df = ensure_collapsed(df, columns)
    sweep = evaluate_kmodes_models(
        patterns_df, kmodes_fit_many(patterns_df, columns, ks, seed, max_iter)
    )
    return replace(sweep, costs={k: sweep.costs.get(k) for k in ks})


def evaluate_kmodes_models(
    df: DataFrame, models: Mapping[int, KModesModel]
) -> KModesSweep:
    """Compute the cost and cluster sizes of each fitted k-modes model."""
    stats_by_cluster = compute_cluster_sizes_and_costs(df, models)
    costs, sizes = {}, {}
    for k, model in models.items():
        model_stats = [
            stats_by_cluster.get((k, cluster), (0, 0)) for cluster in model.clusters
        ]
        sizes[k] = [size for size, _ in model_stats]
        costs[k] = sum(cost for _, cost in model_stats)
    return KModesSweep(costs, dict(models), sizes)


def best_k_silhouette(silhouettes: Mapping[int, float | None]) -> int:
    """Return the k with the highest silhouette score, preferring the smaller k on ties.

    Raises ``FitError`` if no k has a score.
    """
    valid_scores = _drop_null_scores(silhouettes)
    if not valid_scores:
        raise FitError("no number of clusters has a silhouette")
    return max(valid_scores, key=valid_scores.get)


def best_k_cost(costs: Mapping[int, float | None], rule: CostRule = "min") -> int:
    """Select k from a cost curve, preferring the smaller k on ties.

    ``min`` selects the lowest cost, which favours the largest k. ``elbow`` selects the point
    farthest below the chord joining the curve's endpoints. Raises ``FitError`` if no k has a cost.
    """
    valid_costs = _drop_null_scores(costs)
    if not valid_costs:
        raise FitError(
            "no number of clusters has a cost; too few distinct combinations"
        )
    if rule == "min":
        return min(valid_costs, key=valid_costs.get)
    if rule != "elbow":
        raise ValueError(f"rule must be 'min' or 'elbow', not {rule!r}")
    min_k, max_k = min(valid_costs), max(valid_costs)

    def distance_below_chord(k: int) -> float:
        # Scale by (max_k - min_k) to avoid division, so ties between integer costs stay exact.
        chord = valid_costs[min_k] * (max_k - k) + valid_costs[max_k] * (k - min_k)
        return chord - valid_costs[k] * (max_k - min_k)

    return max(valid_costs, key=distance_below_chord)


def _drop_null_scores(scores: Mapping[int, float | None]) -> dict[int, float]:
    return {k: score for k, score in sorted(scores.items()) if score is not None}
