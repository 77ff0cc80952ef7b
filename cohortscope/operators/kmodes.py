"""Distributed k-modes (Huang, 1998) with unweighted simple matching.

Values are compared as strings, and null is its own level. Each iteration assigns the distinct
combinations to clusters, counts levels per cluster and column, and collects only the new modes.
"""

import operator
from collections.abc import Iterable, Mapping, Sequence
from copy import deepcopy
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc, expr

from cohortscope.errors import FitError
from cohortscope.functions.aggregates import WEIGHT, count_where, weighted_sum
from cohortscope.functions.distances import mismatch_count, unpack_prototypes
from cohortscope.functions.draws import uniform
from cohortscope.functions.sql import array, literal, to_aliased_columns, quoted, struct
from cohortscope.operators.condense import (
    ensure_collapsed,
    count_combinations,
    ensure_weights,
)
from cohortscope.operators.prototypes import (
    CLUSTER,
    PrototypeModel,
    iterate_until_converged,
)
from cohortscope.workspace import cached

# Defaults for the final fit: random seed and iteration limit.
SEED = 321
MAX_ITER = 100


@dataclass(frozen=True)
class KModesModel(PrototypeModel):
    """Fitted cluster modes; ``transform`` adds ``cluster`` and ``mismatches``."""

    VALUE_TYPE = "string"
    DISTANCE = "mismatches"
    distance = staticmethod(mismatch_count)


def kmodes_fit(
    df: DataFrame,
    columns: Sequence[str],
    k: int,
    seed: int = SEED,
    max_iter: int = MAX_ITER,
) -> KModesModel:
    """Fit ``k`` modes on all rows; raise ``FitError`` if there are too few distinct combinations."""
    models = kmodes_fit_many(df, columns, [k], seed, max_iter)
    if k not in models:
        raise FitError(f"fewer than {k} distinct combinations of {', '.join(columns)}")
    return models[k]


def kmodes_fit_many(
    df: DataFrame, columns: Sequence[str], ks: Iterable[int], seed: int, max_iter: int
) -> dict[int, KModesModel]:
    """Fit one model for each k that has enough distinct combinations, in shared passes.

    Each model is initialised with the k most frequent combinations, using ``seed`` to break ties.
    The cost never increases, so the result is at least as good as the initial modes.
    """
    ks = list(ks)
    with cached(ensure_collapsed(df, columns)) as patterns_df:
        top_patterns = _most_frequent_patterns(patterns_df, columns, max(ks), seed)
        initial_models = {
            k: KModesModel(list(columns), list(range(k)), top_patterns[:k])
            for k in ks
            if k <= len(top_patterns)
        }
        return _run_kmodes_iterations(patterns_df, columns, initial_models, max_iter)


def kmodes_refine(
    df: DataFrame, initial_model: KModesModel, max_iter: int = MAX_ITER
) -> KModesModel:
    """Refine a model until no mode changes, preserving cluster IDs and empty clusters' modes."""
    with cached(ensure_collapsed(df, initial_model.columns)) as patterns_df:
        return _run_kmodes_iterations(
            patterns_df, initial_model.columns, {0: initial_model}, max_iter
        )[0]


def kmodes_modes(assigned_df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return each cluster's size ``n`` and its most frequent level in every column."""
    pivot_exprs = {
        column: f"max(IF(slot = {column_index}, level, NULL))"
        for column_index, column in enumerate(columns)
    }
    modes_df = _compute_modes(assigned_df, [CLUSTER], columns)
    return modes_df.groupBy(CLUSTER).agg(
        *to_aliased_columns({"n": "max(n)", **pivot_exprs})
    )


def kmodes_cost(df: DataFrame, model: KModesModel) -> DataFrame:
    """Return ``n``, ``cost`` (total mismatches) and ``avg_dissim_per_feature`` per cluster."""
    summary_df = model.summary(df).select(CLUSTER, "n", "cost")
    return with_mismatch_rate(summary_df, len(model.columns))


def compute_cluster_sizes_and_costs(
    df: DataFrame, models: Mapping[int, KModesModel]
) -> dict[tuple[int, int], tuple[int, int]]:
    """Compute the size and total mismatches of each non-empty ``(model, cluster)`` in one pass."""
    if not models:
        return {}
    agg_columns = to_aliased_columns(
        {"n": count_where(), "cost": weighted_sum(KModesModel.DISTANCE)}
    )
    rows = (
        _assign_clusters_per_model(df, models)
        .groupBy("_model", CLUSTER)
        .agg(*agg_columns)
        .collect()
    )
    return {(model_id, cluster): (n, cost) for model_id, cluster, n, cost in rows}


def with_mismatch_rate(totals_df: DataFrame, n_columns: int) -> DataFrame:
    """Add the fraction of values that differ from their mode, computed from ``cost`` and ``n``."""
    return totals_df.withColumn(
        "avg_dissim_per_feature", expr(f"try_divide(cost, n * {n_columns})")
    )


def _string_array_expr(columns: Sequence[str]) -> str:
    return array(f"string({quoted(column)})" for column in columns)


def _most_frequent_patterns(
    patterns_df: DataFrame, columns: Sequence[str], limit: int, seed: int
) -> list[list]:
    counts_df = count_combinations(patterns_df, columns).selectExpr(
        f"{_string_array_expr(columns)} AS levels", WEIGHT
    )
    sorted_df = counts_df.orderBy(
        desc(WEIGHT), expr(uniform(["levels"], seed)), "levels"
    )
    return [row.levels for row in sorted_df.limit(limit).collect()]


def _compute_modes(
    assigned_df: DataFrame, group_keys: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Return the most frequent level per group and column index (``slot``).

    Ties resolve to the smallest level, with nulls first.
    """
    long_df = ensure_weights(assigned_df).selectExpr(
        *group_keys,
        WEIGHT,
        f"posexplode({_string_array_expr(columns)}) AS (slot, level)",
    )
    agg_exprs = {"level": "min_by(level, struct(-n, level))", "n": "sum(n)"}
    return (
        count_combinations(long_df, [*group_keys, "slot", "level"], "n")
        .groupBy(*group_keys, "slot")
        .agg(*to_aliased_columns(agg_exprs))
    )


def _assign_clusters_per_model(
    df: DataFrame, models: Mapping[int, KModesModel]
) -> DataFrame:
    """Replicate each row per model, identified by ``_model``, and assign it a cluster."""
    largest_model = max(models.values(), key=lambda model: len(model.clusters))
    max_k = len(largest_model.clusters)

    def flatten_modes(model: KModesModel) -> str:
        # Pad to max_k with copies of the first mode; ties always resolve to the original.
        modes = model.prototypes + model.prototypes[:1] * (
            max_k - len(model.prototypes)
        )
        return literal([level for mode in modes for level in mode])

    models_expr = array(
        struct(
            _model=literal(model_id),
            _numbers=literal(model.clusters),
            _modes=flatten_modes(model),
        )
        for model_id, model in models.items()
    )
    replicated_df = ensure_weights(df).selectExpr("*", f"inline({models_expr})")
    modes = unpack_prototypes("_modes", max_k, len(largest_model.columns))
    return KModesModel.label(replicated_df, largest_model.columns, modes, "_numbers")


def _run_kmodes_iterations(
    patterns_df: DataFrame,
    columns: Sequence[str],
    initial_models: Mapping[int, KModesModel],
    max_iter: int,
) -> dict[int, KModesModel]:
    def run_iteration(models: Mapping[int, KModesModel]) -> dict[int, list[list]]:
        modes = {
            model_id: deepcopy(dict(model.numbered()))
            for model_id, model in models.items()
        }
        modes_df = _compute_modes(
            _assign_clusters_per_model(patterns_df, models),
            ["_model", CLUSTER],
            columns,
        )
        for model_id, cluster, column_index, level, _ in modes_df.collect():
            modes[model_id][cluster][column_index] = level
        return {
            model_id: list(modes_by_cluster.values())
            for model_id, modes_by_cluster in modes.items()
        }

    return iterate_until_converged(initial_models, run_iteration, operator.eq, max_iter)
