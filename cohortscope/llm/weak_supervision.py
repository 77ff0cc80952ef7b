"""Train a classifier from noisy labeler votes alone (data programming; Ratner et al., 2016).

Spark counts each combination of votes and traits across all candidates. These counts are sufficient
statistics for both the label model and the classifier, and their cardinality is bounded by the
labelers rather than by the data size.
"""

from collections import defaultdict
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, lit

from cohortscope.functions.sql import literal
from cohortscope.small_tables import collect_bounded

# The prior on labeler accuracy, and its strength as a pseudo-count of votes.
PRIOR_RELIABILITY = 0.8
PRIOR_VOTES = 10
# The soft label for a candidate on which every labeler abstains.
ALL_ABSTAIN_LABEL = 0.1

_RELIABILITY_BOUNDS = (0.55, 0.99)
_EM_STEPS = 200
_NEWTON_STEPS = 25
_L2_PENALTY = 0.02


@dataclass(frozen=True)
class WeakClassifier:
    """Estimated labeler reliabilities and logistic regression weights, keyed by proposer."""

    reliabilities: dict[int, list[float]]
    weights: dict[int, list[float]]

    def probability(self) -> Column:
        """Return the positive-class probability given ``proposer``, ``votes`` and ``traits``."""
        if not self.weights:
            return lit(None).cast("double")
        vote_indicators = (
            "transform(votes, vote -> vote > 0), transform(votes, vote -> vote < 0)"
        )
        features = f"concat(array(true), {vote_indicators}, traits)"
        weights = f"{literal(self.weights)}[proposer]"
        terms = f"zip_with({features}, {weights}, (present, weight) -> IF(present, weight, 0D))"
        return expr(
            f"1 / (1 + exp(-aggregate({terms}, 0D, (total, term) -> total + term)))"
        )


def fit_weak_classifier(candidates: DataFrame, max_patterns: int) -> WeakClassifier:
    """Fit one model per ``proposer`` from ``votes`` and ``traits``.

    A vote is 1 (positive), -1 (negative) or 0 (abstain).
    """
    patterns = candidates.groupBy("proposer", "votes", "traits").count()
    by_proposer = defaultdict(list)
    for proposer, *pattern in sorted(
        collect_bounded(patterns, "vote patterns", max_patterns)
    ):
        by_proposer[proposer].append(pattern)
    reliabilities, weights = {}, {}
    for proposer, rows in by_proposer.items():
        votes, traits, counts = map(np.array, zip(*rows, strict=True))
        reliability = estimate_reliabilities(votes, counts)
        labels = np.where(
            votes.any(axis=1), _posterior(votes, reliability), ALL_ABSTAIN_LABEL
        )
        features = np.column_stack([np.ones(len(votes)), votes > 0, votes < 0, traits])
        reliabilities[proposer] = reliability.tolist()
        # Log-scale the counts so that frequent patterns do not dominate rare ones.
        weights[proposer] = _logistic_regression(
            features, labels, np.log2(1 + counts)
        ).tolist()
    return WeakClassifier(reliabilities, weights)


def estimate_reliabilities(votes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Estimate each labeler's accuracy, excluding abstentions, by expectation-maximisation."""
    reliability = np.full(votes.shape[1], PRIOR_RELIABILITY)
    for _ in range(_EM_STEPS):
        posterior = _posterior(votes, reliability)[:, None]
        n_correct = counts @ ((votes > 0) * posterior + (votes < 0) * (1 - posterior))
        n_votes = counts @ (votes != 0)
        reliability = (n_correct + PRIOR_VOTES * PRIOR_RELIABILITY) / (
            n_votes + PRIOR_VOTES
        )
        reliability = reliability.clip(*_RELIABILITY_BOUNDS)
    return reliability


def _posterior(votes: np.ndarray, reliability: np.ndarray) -> np.ndarray:
    return _sigmoid(votes @ np.log(reliability / (1 - reliability)))


def _logistic_regression(
    features: np.ndarray, labels: np.ndarray, sample_weight: np.ndarray
) -> np.ndarray:
    weights = np.zeros(features.shape[1])
    for _ in range(_NEWTON_STEPS):
        predicted = _sigmoid(features @ weights)
        gradient = (
            features.T @ (sample_weight * (predicted - labels)) + _L2_PENALTY * weights
        )
        hessian = (features.T * sample_weight * predicted * (1 - predicted)) @ features
        weights -= np.linalg.solve(
            hessian + _L2_PENALTY * np.eye(len(weights)), gradient
        )
    return weights


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-log_odds))
