"""K-prototypes clustering (Huang, 1998) for mixed numeric and categorical features.

The distance is the squared Euclidean distance plus the number of categorical mismatches. One-hot
encoding the categories, scaled so that two levels are at distance 1, makes the sum a squared
Euclidean distance too. Fitting therefore reuses k-means, with each prototype's categorical values
set to the cluster modes on every iteration.
"""

import math
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
from pyspark.sql import DataFrame

from cohortscope.functions.aggregates import WEIGHT
from cohortscope.functions.distances import mismatch_count, squared_euclidean
from cohortscope.functions.sql import literal, to_aliased_columns, quoted
from cohortscope.operators.batches import POINT, assemble_points
from cohortscope.operators.condense import ensure_collapsed
from cohortscope.operators.kmeans import kmeans_fit_many, members_of
from cohortscope.operators.profiles import level_counts
from cohortscope.operators.prototypes import PrototypeModel
from cohortscope.small_tables import collect_bounded

MAX_LEVELS = 1000


@dataclass(frozen=True)
class KPrototypesModel(PrototypeModel):
    """K-prototypes model whose first ``n_numeric`` columns are numeric and the rest categorical.

    ``transform`` adds the ``cluster`` and ``distance`` columns.
    """

    n_numeric: int = 0

    DISTANCE = "distance"

    def distance(self, row: Iterable[str], prototype: Iterable[str]) -> str:
        row = list(row)
        prototype = list(prototype)
        split = self.n_numeric
        numeric_distance = squared_euclidean(row[:split], prototype[:split])
        return f"{numeric_distance} + {mismatch_count(row[split:], prototype[split:])}"

    def value_types(self) -> list[str]:
        return ["double"] * self.n_numeric + ["string"] * (
            len(self.columns) - self.n_numeric
        )


def kprototypes_sweep(
    df: DataFrame,
    numeric_cols: Sequence[str],
    categorical_cols: Sequence[str],
    k_values: Iterable[int],
    seed: int,
    max_iter: int,
) -> dict[int, tuple[KPrototypesModel, float]]:
    """Return the fitted model and its total distance for each k with enough distinct rows.

    Null is treated as a level. At most ``MAX_LEVELS`` levels are allowed across all categorical
    columns.
    """
    weighted_df = ensure_collapsed(df, [*numeric_cols, *categorical_cols])
    level_rows = collect_bounded(
        level_counts(weighted_df, categorical_cols).orderBy("level"),
        "levels",
        MAX_LEVELS,
    )
    one_hot_levels = [
        (name, row.level)
        for name in categorical_cols
        for row in level_rows
        if row.variable == name
    ]
    feature_exprs = [f"double({quoted(name)})" for name in numeric_cols] + [
        f"IF(string({quoted(name)}) <=> {literal(level)}, {literal(math.sqrt(0.5))}, 0D)"
        for name, level in one_hot_levels
    ]
    feature_cols = [f"_axis_{i}" for i in range(len(feature_exprs))]
    encoded_df = weighted_df.select(
        *to_aliased_columns(dict(zip(feature_cols, feature_exprs, strict=True))), WEIGHT
    )
    widths = [
        len(numeric_cols),
        *(sum(pair[0] == name for pair in one_hot_levels) for name in categorical_cols),
    ]
    one_hot_ranges = list(pairwise(np.cumsum(widths)))

    def get_mode_indices(means: np.ndarray) -> np.ndarray:
        return np.column_stack(
            [
                start + means[:, start:end].argmax(axis=1)
                for start, end in one_hot_ranges
            ]
        )

    def project_to_modes(means: np.ndarray) -> np.ndarray:
        projected = np.where(
            np.arange(len(feature_cols)) < len(numeric_cols), means, 0.0
        )
        np.put_along_axis(
            projected, get_mode_indices(means.round(12)), math.sqrt(0.5), axis=1
        )
        return projected

    def build_model(centres: np.ndarray, iterations: int) -> KPrototypesModel:
        prototypes = [
            [
                *centre[: len(numeric_cols)],
                *(
                    one_hot_levels[index - len(numeric_cols)][1]
                    for index in mode_indices
                ),
            ]
            for centre, mode_indices in zip(
                centres.tolist(), get_mode_indices(centres), strict=True
            )
        ]
        columns = [*numeric_cols, *categorical_cols]
        clusters = list(range(len(centres)))
        return KPrototypesModel(
            columns, clusters, prototypes, iterations, len(numeric_cols)
        )

    models = kmeans_fit_many(
        encoded_df, feature_cols, k_values, seed, max_iter, project_to_modes
    )
    centres_by_k = {
        k: np.array(model.prototypes)
        for k, model in models.items()
        if len(model.clusters) == k
    }
    if not centres_by_k:
        return {}
    cluster_stats = members_of(
        assemble_points(encoded_df, feature_cols), POINT, list(centres_by_k.values())
    )
    return {
        k: (
            build_model(centres_by_k[k], models[k].iterations),
            float(stats.costs.sum()),
        )
        for k, stats in zip(centres_by_k, cluster_stats, strict=True)
    }
