"""Cluster validation metrics: categorical silhouette scores and k-means stability."""

from collections.abc import Iterable, Sequence
from math import comb

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from cohortscope.functions.aggregates import WEIGHT, count_where, weighted_mean
from cohortscope.functions.sql import to_aliased_columns
from cohortscope.operators.batches import (
    POINT,
    assemble_points,
    squared_distances,
    sum_over_vectors,
)
from cohortscope.operators.choose_k import KMEANS_KS, KMEANS_MAX_ITER, SWEEP_SEED
from cohortscope.operators.condense import (
    ensure_collapsed,
    collapse_to_weighted,
    count_combinations,
)
from cohortscope.operators.joins import lookup_join
from cohortscope.operators.kmeans import kmeans_fit_many
from cohortscope.operators.profiles import level_counts
from cohortscope.operators.prototypes import CLUSTER


def matching_silhouette(assigned: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return each cluster's size ``n`` and exact mean ``silhouette`` under Hamming distance.

    The probability that a row matches a random cluster member on a column is the frequency of its
    level in that cluster, so level counts give all mean distances without pairwise comparisons.
    Rows in singleton clusters score 0, and the silhouette is null if there is only one cluster.
    """
    pattern_cols = [CLUSTER, *columns]
    patterns = collapse_to_weighted(assigned, pattern_cols)
    targets = patterns.withColumnRenamed(CLUSTER, "target")
    sizes = count_combinations(targets, ["target"], "size")
    target_counts = lookup_join(
        level_counts(targets, columns, ["target"]), sizes, ["target"]
    )
    target_counts = target_counts.selectExpr(
        "variable", "level", "target", "size", "n AS matches"
    )
    pattern_levels = level_counts(patterns, columns, pattern_cols).withColumnRenamed(
        "n", WEIGHT
    )

    n_cols = len(columns)
    n_others = f"size - int(target = {CLUSTER})"
    distances = (
        lookup_join(pattern_levels, target_counts, ["variable", "level"])
        .groupBy(*pattern_cols, WEIGHT, "target", "size")
        .agg(
            *to_aliased_columns(
                {"distance": f"try_divide({n_cols} * size - sum(matches), {n_others})"}
            )
        )
    )
    # The join omits clusters that share no level with a row, so default to the maximum distance.
    terms = {
        "own": f"min(distance) FILTER (WHERE target = {CLUSTER})",
        "other": f"coalesce(min(distance) FILTER (WHERE target <> {CLUSTER}), {n_cols})",
    }
    score = weighted_mean("coalesce(try_divide(other - own, greatest(own, other)), 0)")
    aggs = {
        "n": count_where(),
        "silhouette": score if sizes.count() > 1 else "double(NULL)",
    }
    per_pattern = distances.groupBy(*pattern_cols, WEIGHT).agg(
        *to_aliased_columns(terms)
    )
    return per_pattern.groupBy(CLUSTER).agg(*to_aliased_columns(aggs))


def kmeans_stability(
    df: DataFrame, columns: Sequence[str], split_col: str, ks: Iterable[int] = KMEANS_KS
) -> dict[int, float]:
    """For each k, compare models fitted on the two splits given by the boolean ``split_col``.

    Agreement is the adjusted Rand index over all rows: 1 if identical, about 0 if unrelated.
    """
    ks = list(ks)
    points = ensure_collapsed(df, [*columns, split_col])
    split_models = [
        kmeans_fit_many(
            points.where(predicate), columns, ks, SWEEP_SEED, KMEANS_MAX_ITER
        )
        for predicate in (col(split_col), ~col(split_col))
    ]
    centre_pairs = [
        [np.array(models[k].prototypes) for models in split_models] for k in ks
    ]
    shape = (len(ks), max(ks), max(ks))

    def build_contingency_tables(matrix: np.ndarray, weights: np.ndarray) -> np.ndarray:
        tables = np.zeros(shape)
        for table, pair in zip(tables, centre_pairs, strict=True):
            labels = tuple(
                squared_distances(matrix, centres).argmin(axis=0) for centres in pair
            )
            np.add.at(table, labels, weights)
        return tables

    totals = sum_over_vectors(
        assemble_points(points, columns), POINT, shape, build_contingency_tables
    )
    return dict(zip(ks, map(adjusted_rand_index, totals), strict=True))


def adjusted_rand_index(counts: np.ndarray) -> float:
    """Compute the adjusted Rand index from a contingency table (Hubert and Arabie, 1985)."""

    def count_pairs(sizes: np.ndarray) -> int:
        return sum(comb(int(size), 2) for size in np.ravel(sizes))

    joint_pairs = count_pairs(counts)
    total_pairs = count_pairs(counts.sum())
    row_pairs = count_pairs(counts.sum(axis=1))
    col_pairs = count_pairs(counts.sum(axis=0))
    denom = (row_pairs + col_pairs) * total_pairs - 2 * row_pairs * col_pairs
    return (
        2 * (joint_pairs * total_pairs - row_pairs * col_pairs) / denom
        if denom
        else 1.0
    )
