"""Exact silhouette scores (Rousseeuw, 1987) under squared Euclidean distance, in linear time.

A row's mean squared distance to a cluster is its squared distance to the cluster's mean plus the
cluster's variance. This avoids pairwise row comparisons: one pass computes each cluster's size,
mean and variance, and a second scores the rows. A row in a singleton cluster scores 0, and the
silhouette is undefined when there is only one cluster.
"""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from functools import partial
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql.functions import (
    aggregate,
    col,
    expr,
    lit,
    monotonically_increasing_id,
    try_add,
)

from cohortscope.functions.aggregates import (
    WEIGHT,
    count_where,
    weighted_mean,
    weighted_sum,
)
from cohortscope.functions.sql import to_aliased_columns, quoted
from cohortscope.operators.batches import (
    POINT,
    assemble_points,
    map_vectors,
    squared_distances,
    sum_over_vectors,
)
from cohortscope.operators.condense import ensure_weights
from cohortscope.operators.kmeans import KMeansModel, members_of
from cohortscope.operators.prototypes import CLUSTER
from cohortscope.workspace import checkpoint, register_module_by_value, stage

register_module_by_value(__name__)

LABELS_PER_TASK = 20_000
ROWS_PER_TASK = 100_000

# Per row: mean intra-cluster distance, cluster size, and mean distance to the nearest other cluster.
_TERMS = ("own", "size", "other")
_MAX_DISTANCES_PER_BATCH = 4_000_000
# Round scores so that identical clusterings tie regardless of summation order.
_SCORE_DECIMALS = 12


@dataclass(frozen=True)
class ModelScore:
    """A model with empty clusters removed, its sum of squared distances and its mean silhouette."""

    used: KMeansModel
    cost: float
    silhouette: float | None


def score_models(
    df: DataFrame, models: Mapping[int, KMeansModel]
) -> dict[int, ModelScore]:
    """Score several models that use the same feature columns in two shared passes."""
    if not models:
        return {}
    points = assemble_points(df, next(iter(models.values())).columns)
    centre_sets = [np.array(model.prototypes) for model in models.values()]
    model_stats = members_of(points, POINT, centre_sets)
    scorers = [
        partial(
            _silhouettes_by_centre, centres, stats.sizes, stats.means, stats.variances
        )
        for centres, stats in zip(centre_sets, model_stats, strict=True)
    ]

    def sum_silhouettes(matrix: np.ndarray, weights: np.ndarray) -> np.ndarray:
        return np.array([scorer(matrix) @ weights for scorer in scorers])

    scores = {}
    sums = sum_over_vectors(points, POINT, (len(models),), sum_silhouettes)
    for key, stats, total in zip(models, model_stats, sums, strict=True):
        non_empty = dict(compress(models[key].numbered(), stats.sizes))
        model = replace(
            models[key], clusters=list(non_empty), prototypes=list(non_empty.values())
        )
        mean = (
            round(float(total / stats.sizes.sum()), _SCORE_DECIMALS)
            if len(non_empty) > 1
            else None
        )
        scores[key] = ModelScore(model, float(stats.costs.sum()), mean)
    return scores


def silhouette_by_cluster(assigned_df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Apply ``silhouette_by_label`` to rows with scalar feature ``columns`` and a ``cluster``."""
    return silhouette_by_label(
        assemble_points(assigned_df, columns, CLUSTER), POINT, CLUSTER
    )


def silhouette_by_label(vectors: DataFrame, column: str, label: str) -> DataFrame:
    """Return each non-null label's size ``n`` and mean ``silhouette``, plus the ``overall`` mean.

    With at most ``LABELS_PER_TASK`` labels, their statistics are sent to every task to avoid
    shuffling the rows. Above that limit they stay on the executors, and each block of labels is
    cogrouped with each block of rows.
    """
    labelled_df = (
        ensure_weights(vectors).select(label, column, WEIGHT).dropna(subset=[label])
    )
    stats_df = checkpoint(_compute_label_stats(labelled_df, column, label))
    n_labels = stats_df.count()
    if n_labels <= LABELS_PER_TASK:
        compute_terms = partial(
            _compute_block_terms, *_label_stats_to_arrays(stats_df.toArrow())
        )
        terms_df = map_vectors(labelled_df, column, _TERMS, compute_terms)
    else:
        terms_df = _compute_terms_blockwise(
            labelled_df, stats_df, math.ceil(n_labels / LABELS_PER_TASK)
        )

    intra_expr = "try_divide(own * size, size - 1)"
    score_expr = (
        f"coalesce(try_divide(other - {intra_expr}, greatest({intra_expr}, other)), 0)"
    )
    agg_exprs = {
        "n": count_where(),
        "silhouette": weighted_mean(score_expr if n_labels > 1 else "NULL"),
    }
    per_label_df = checkpoint(
        terms_df.groupBy(label).agg(*to_aliased_columns(agg_exprs))
    )
    overall = per_label_df.selectExpr("sum(silhouette * n) / sum(n)").first()[0]
    return per_label_df.withColumn("overall", lit(overall).cast("double"))


def _compute_terms_blockwise(
    labelled_df: DataFrame, stats_df: DataFrame, n_label_blocks: int
) -> DataFrame:
    """Compute each row's silhouette terms per label block and take the minimum across blocks."""
    label, column, _ = labelled_df.columns
    rows_df = stage(labelled_df.withColumn("_id", monotonically_increasing_id()))
    n_row_blocks = math.ceil(rows_df.count() / ROWS_PER_TASK)

    def group_by_block(
        df: DataFrame, row_block_expr: str, label_block_expr: str
    ) -> GroupedData:
        block_keys = {"_row_block": row_block_expr, "_label_block": label_block_expr}
        return df.select("*", *to_aliased_columns(block_keys)).groupBy(*block_keys)

    def compute_terms(row_block: pa.Table, label_stats: pa.Table) -> pa.Table:
        if not len(row_block) or not len(label_stats):
            return pa.table({})
        matrix = np.stack(row_block[column].to_numpy()).astype(float)
        terms = _compute_block_terms(
            *_label_stats_to_arrays(label_stats), matrix, row_block
        )
        return pa.table(
            [*row_block.select([label, "_id", WEIGHT]), *terms], schema.names
        )

    schema = rows_df.select(
        label, "_id", WEIGHT, *to_aliased_columns(dict.fromkeys(_TERMS, "0D"))
    ).schema
    hash_template = "int(pmod(xxhash64({}), {}))"
    replicate_template = "explode(sequence(0, {} - 1))"
    left = group_by_block(
        rows_df,
        hash_template.format("_id", n_row_blocks),
        replicate_template.format(n_label_blocks),
    )
    right = group_by_block(
        stats_df,
        replicate_template.format(n_row_blocks),
        hash_template.format(quoted(label), n_label_blocks),
    )
    min_aggs = to_aliased_columns({term: f"min({term})" for term in _TERMS})
    block_terms_df = left.cogroup(right).applyInArrow(compute_terms, schema)
    return block_terms_df.groupBy(label, "_id", WEIGHT).agg(*min_aggs)


def _label_stats_to_arrays(label_stats: pa.Table) -> list[np.ndarray]:
    sorted_stats = label_stats.sort_by(label_stats.column_names[0])
    return [np.array(values.to_pylist()) for values in sorted_stats.columns[:4]]


def _compute_label_stats(labelled_df: DataFrame, column: str, label: str) -> DataFrame:
    """Compute each label's size, mean vector and mean squared distance to that mean."""
    summary = Summarizer.metrics("mean", "variance").summary(
        array_to_vector(column), col(WEIGHT)
    )
    weight_aggs = to_aliased_columns(
        {"n": count_where(), "squares": weighted_sum(f"double({WEIGHT})")}
    )
    summary_df = labelled_df.groupBy(label).agg(summary.alias("summary"), *weight_aggs)
    unbiased_variance = aggregate(
        vector_to_array("summary.variance"), lit(0.0), try_add
    )
    variance = unbiased_variance * expr("1 - squares / n / n")
    return summary_df.select(
        label, "n", vector_to_array("summary.mean"), variance
    ).toDF(label, "_n", "_mean", "_variance")


def _compute_silhouettes(
    own: np.ndarray, size: np.ndarray, other: np.ndarray
) -> np.ndarray:
    """Compute silhouettes from mean distances to the ``own`` and nearest ``other`` clusters.

    The ``own`` mean includes the row itself. The result is NaN where ``other`` is infinite.
    """
    with np.errstate(invalid="ignore", divide="ignore"):
        intra_distance = own * size / (size - 1)
        scores = (other - intra_distance) / np.maximum(intra_distance, other)
    return np.where(
        ((size == 1) | (intra_distance == other)) & np.isfinite(other), 0.0, scores
    )


def _silhouettes_by_centre(
    centres: np.ndarray,
    sizes: np.ndarray,
    means: np.ndarray,
    variances: np.ndarray,
    matrix: np.ndarray,
) -> np.ndarray:
    nearest = squared_distances(matrix, centres).argmin(axis=0)
    mean_distances = (
        squared_distances(matrix, means)
        + np.where(sizes > 0, variances, np.inf)[:, None]
    )
    own_idx = nearest, np.arange(len(matrix))
    own = mean_distances[own_idx]
    mean_distances[own_idx] = np.inf
    return _compute_silhouettes(own, sizes[nearest], mean_distances.min(axis=0))


def _compute_block_terms(
    labels: np.ndarray,
    sizes: np.ndarray,
    means: np.ndarray,
    variances: np.ndarray,
    matrix: np.ndarray,
    batch: pa.RecordBatch | pa.Table,
) -> list[np.ndarray]:
    """Compute each row's ``_TERMS`` for one sorted label block; missing terms are infinite."""

    def mean_distance(label_idx: np.ndarray) -> np.ndarray:
        return np.square(matrix - means[label_idx]).sum(axis=1) + variances[label_idx]

    row_labels = batch.column(0).to_numpy(zero_copy_only=False)
    own_idx = np.searchsorted(labels, row_labels).clip(max=len(labels) - 1)
    own_idx[labels[own_idx] != row_labels] = -1
    other_idx = _find_nearest_other_label(matrix, means, variances, own_idx)
    own, size = (
        np.where(own_idx < 0, np.inf, term)
        for term in (mean_distance(own_idx), sizes[own_idx])
    )
    return [own, size, np.where(other_idx == own_idx, np.inf, mean_distance(other_idx))]


def _find_nearest_other_label(
    matrix: np.ndarray, means: np.ndarray, variances: np.ndarray, own: np.ndarray
) -> np.ndarray:
    """Find the index of each row's nearest label, excluding its own, using matrix products."""
    origin = means.mean(axis=0)
    matrix, means = matrix - origin, means - origin
    offsets = (np.square(means).sum(axis=1) + variances) / 2
    batch_size = max(1, _MAX_DISTANCES_PER_BATCH // len(means))
    nearest = []
    for start in range(0, len(matrix), batch_size):
        rows = slice(start, start + batch_size)
        scores = offsets - matrix[rows] @ means.T
        scores[own[rows, None] == np.arange(len(means))] = np.inf
        nearest.append(scores.argmin(axis=1))
    return np.concatenate(nearest)
