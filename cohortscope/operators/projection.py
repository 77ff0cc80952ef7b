"""PCA projection onto the first two principal components, for plotting."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from cohortscope.errors import FitError
from cohortscope.functions.aggregates import weighted_mean
from cohortscope.functions.sql import to_column_map, literal, quoted
from cohortscope.operators.condense import ensure_weights
from cohortscope.small_tables import create_local_df
from cohortscope.stored_model import StoredModel

AXES = ("pc1", "pc2")

# Loadings this close in magnitude are treated as tied when choosing a component's sign.
_TIE_TOLERANCE = 1e-12


@dataclass(frozen=True)
class Projection(StoredModel):
    """A 2D projection of ``columns``, with each component's explained variance ratio."""

    columns: list[str]
    components: list[list[float]]
    explained: list[float | None]

    def transform(self, df: DataFrame) -> DataFrame:
        """Add the projected coordinates ``pc1`` and ``pc2``."""
        coordinates = {
            axis: " + ".join(
                f"{quoted(column)} * {literal(loading)}"
                for column, loading in zip(self.columns, component, strict=True)
            )
            for axis, component in zip(AXES, self.components, strict=True)
        }
        return df.withColumns(to_column_map(coordinates))

    def loadings(self, spark: SparkSession) -> DataFrame:
        """Return the loadings, with one row per component and feature."""
        rows = [
            (index + 1, column, loading, self.explained[index])
            for index, component in enumerate(self.components)
            for column, loading in zip(self.columns, component, strict=True)
        ]
        schema = "component int, feature string, loading double, explained_share double"
        return create_local_df(spark, rows, schema)


def fit_projection(df: DataFrame, columns: Sequence[str]) -> Projection:
    """Fit a two-component PCA on standardised ``columns`` in a single pass.

    With exactly two columns, return the identity projection.
    """
    if len(columns) < len(AXES):
        raise FitError(f"a projection needs two columns, found only {list(columns)}")
    if len(columns) == len(AXES):
        return Projection(list(columns), [[1.0, 0.0], [0.0, 1.0]], [None, None])
    components, variance_ratios = compute_principal_components(
        _compute_covariance(df, columns)
    )
    return Projection(list(columns), components.tolist(), variance_ratios)


def compute_principal_components(
    covariance: np.ndarray,
) -> tuple[np.ndarray, list[float | None]]:
    """Return the two leading unit eigenvectors as rows, and their explained variance ratios.

    Each vector's sign is chosen so that its largest-magnitude entry is positive, which keeps charts
    from flipping between runs.
    """
    eigenvalues, eigenvectors = np.linalg.eigh(covariance)
    components = eigenvectors.T[::-1][: len(AXES)].copy()
    for component in components:
        magnitudes = np.abs(component)
        component *= np.sign(
            component[np.argmax(magnitudes >= magnitudes.max() - _TIE_TOLERANCE)]
        )
    eigenvalues = np.maximum(eigenvalues[::-1], 0.0)
    total = eigenvalues.sum()
    return components, [
        float(value / total) if total else None for value in eigenvalues[: len(AXES)]
    ]


def _compute_covariance(df: DataFrame, columns: Sequence[str]) -> np.ndarray:
    quoted_cols = [quoted(column) for column in columns]
    row_idx, col_idx = np.triu_indices(len(quoted_cols))
    products = [
        f"{quoted_cols[i]} * {quoted_cols[j]}"
        for i, j in zip(row_idx, col_idx, strict=True)
    ]
    row = (
        ensure_weights(df)
        .selectExpr(*map(weighted_mean, quoted_cols + products))
        .first()
    )
    means, moments = np.split(
        np.array([value or 0.0 for value in row]), [len(quoted_cols)]
    )
    covariance = np.empty((len(quoted_cols), len(quoted_cols)))
    covariance[row_idx, col_idx] = covariance[col_idx, row_idx] = moments
    return covariance - np.outer(means, means)
