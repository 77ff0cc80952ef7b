"""Correlation and PCA projection of high-dimensional vectors stored in an array column."""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame

from cohortscope.functions.sql import quoted
from cohortscope.operators.batches import map_vectors, sum_over_vectors
from cohortscope.operators.projection import AXES, compute_principal_components
from cohortscope.small_tables import create_local_df


@dataclass(frozen=True)
class VectorMoments:
    """Each dimension's ``mean`` and ``scale``, and the covariance of the scaled dimensions.

    ``scale`` is the reciprocal of the sample standard deviation, or 0 for a constant dimension.
    """

    mean: np.ndarray
    scale: np.ndarray
    correlation: np.ndarray


def filter_valid_vectors(df: DataFrame, column: str, n_dims: int) -> DataFrame:
    """Keep the rows whose vector has exactly ``n_dims`` values, all finite and non-null."""
    vector = quoted(column)
    # array_contains returns null for an array with nulls but no NaN, so one check rejects both.
    return df.where(
        f"size({vector}) = {n_dims} AND NOT array_contains({vector}, float('nan')) "
        f"AND array_min({vector}) > float('-inf') AND array_max({vector}) < float('inf')"
    )


def compute_vector_moments(
    vectors: DataFrame, column: str, n_dims: int
) -> VectorMoments:
    """Compute the moments in one pass; each task contributes one partial Gram matrix."""
    first_row = vectors.select(column).first()
    # Shifting by an observed vector keeps sums small, and exactly 0 in a constant dimension.
    origin = np.array(first_row[0]) if first_row else np.zeros(n_dims)

    def compute_gram_matrix(matrix: np.ndarray, weights: np.ndarray) -> np.ndarray:
        # Append a column of ones so the same product also yields the count and per-dimension sums.
        shifted = np.column_stack([matrix - origin, np.ones(len(matrix))])
        return (shifted.T * weights) @ shifted

    gram = sum_over_vectors(
        vectors, column, (n_dims + 1, n_dims + 1), compute_gram_matrix
    )
    count, sums = max(gram[-1, -1], 1), gram[-1, :-1]
    covariance = (gram[:-1, :-1] - np.outer(sums, sums) / count) / max(count - 1, 1)
    stddev = np.sqrt(np.maximum(covariance.diagonal(), 0.0))
    scale = np.divide(1.0, stddev, out=np.zeros(n_dims), where=stddev > 0)
    return VectorMoments(
        origin + sums / count, scale, covariance * np.outer(scale, scale)
    )


def vector_correlation(vectors: DataFrame, column: str, n_dims: int) -> DataFrame:
    """Return Pearson's ``correlation`` for each ``dim_a < dim_b``; null if either is constant."""
    moments = compute_vector_moments(vectors, column, n_dims)
    has_variance = moments.scale > 0
    correlation = moments.correlation.clip(-1.0, 1.0)
    rows = [
        (a, b, correlation[a, b] if has_variance[a] and has_variance[b] else None)
        for a in range(n_dims)
        for b in range(a + 1, n_dims)
    ]
    return create_local_df(
        vectors.sparkSession, rows, "dim_a int, dim_b int, correlation double"
    )


def project_vectors(vectors: DataFrame, column: str, n_dims: int) -> DataFrame:
    """Standardise each vector and replace it with its PCA scores ``pc1`` and ``pc2``."""
    moments = compute_vector_moments(vectors, column, n_dims)
    mean = moments.mean
    components = compute_principal_components(moments.correlation)[0] * moments.scale
    return map_vectors(
        vectors, column, AXES, lambda matrix, _: components @ (matrix - mean).T
    )
