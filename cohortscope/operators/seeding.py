"""K-means|| initialization (Bahmani et al., 2012) with deterministic, value-based sampling.

Each pass samples candidates with probability proportional to a point's weight times its squared
distance to the nearest existing candidate. A final pass weights each candidate by the rows nearest
to it, and greedy k-means++ selects k of them. Centres are not refined here: the initial centres are
data points, and every Lloyd step is a full pass over the data that counts as an iteration.
"""

from collections.abc import Iterable

import numpy as np

from cohortscope.functions.draws import uniform
from cohortscope.workspace import register_module_by_value

register_module_by_value(__name__)

_OVERSAMPLING_PASSES = 2
_DRAWS_PER_CENTRE = 4
_NUM_RESTARTS = 8


def draws_per_pass(k: int) -> list[int]:
    """Return the number of candidates to sample in each pass, which depends only on ``k``."""
    return [1] + [_DRAWS_PER_CENTRE * k] * _OVERSAMPLING_PASSES


def weighted_sample_key_expr(
    coordinates: Iterable[str], weight_expr: str, seed: int, pass_index: int
) -> str:
    """Build a sort key whose lowest values give a single-pass weighted sample without replacement."""
    # Round to nine decimals to ignore floating-point noise between two fits of the same scaler.
    draw = uniform(
        [str(pass_index), *(f"rint({value} * 1e9D)" for value in coordinates)], seed
    )
    return f"try_divide(-ln(1 - {draw}), {weight_expr})"


def choose_centres(
    candidates: np.ndarray, weights: np.ndarray, k: int, seed: int
) -> np.ndarray:
    """Select up to ``k`` candidates as initial centres, sorted by descending cluster weight.

    The result does not depend on the order of ``candidates``.
    """
    order = np.lexsort(candidates.T)
    candidates, weights = candidates[order], weights[order]
    sq_distances = np.square(candidates[:, None] - candidates).sum(axis=2)
    rng = np.random.default_rng(seed)
    trials = [
        _greedy_kmeans_plus_plus(sq_distances, weights, k, rng)
        for _ in range(_NUM_RESTARTS)
    ]
    best_indices = min(
        trials, key=lambda indices: sq_distances[indices].min(axis=0) @ weights
    )
    cluster_weights = np.bincount(
        sq_distances[best_indices].argmin(axis=0), weights, len(best_indices)
    )
    return candidates[best_indices][np.argsort(-cluster_weights, kind="stable")]


def _greedy_kmeans_plus_plus(
    sq_distances: np.ndarray, weights: np.ndarray, k: int, rng: np.random.Generator
) -> list[int]:
    """Select each centre as the lowest-cost of a few sampled by weighted squared distance."""
    centre_indices = []
    sampling_weights = weights
    min_sq_distances = np.full(len(sq_distances), np.inf)
    while len(centre_indices) < k and sampling_weights.sum() > 0:
        draws = rng.choice(
            len(sq_distances),
            _DRAWS_PER_CENTRE,
            p=sampling_weights / sampling_weights.sum(),
        )
        centre_indices.append(
            draws[
                (np.minimum(min_sq_distances, sq_distances[draws]) @ weights).argmin()
            ]
        )
        min_sq_distances = np.minimum(
            min_sq_distances, sq_distances[centre_indices[-1]]
        )
        sampling_weights = weights * min_sq_distances
    return centre_indices
