"""Association measures: Pearson's r for numeric columns and Cramér's V for categorical ones."""

from collections.abc import Sequence
from itertools import combinations, combinations_with_replacement

from pyspark.sql import DataFrame

from cohortscope.functions.aggregates import WEIGHT, count_where, weighted_mean
from cohortscope.functions.sql import array, literal, to_aliased_columns, quoted, struct
from cohortscope.operators.condense import (
    ensure_collapsed,
    row_count,
    count_combinations,
)
from cohortscope.operators.joins import lookup_join
from cohortscope.workspace import checkpoint

_VARIABLE_COLUMNS = ["variable_a", "variable_b"]


def correlation_matrix(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute Pearson's ``correlation`` per column pair over the ``n`` rows with both non-null.

    The correlation is null if either column is constant on those rows.
    """
    weighted_df = ensure_collapsed(df, columns)
    means = weighted_df.selectExpr(
        *(weighted_mean(quoted(column)) for column in columns)
    ).first()
    # Sums of products lose precision unless the values are centred first.
    centred_exprs = {
        column: f"double({quoted(column)}) - {literal(mean or 0.0)}"
        for column, mean in zip(columns, means, strict=True)
    }
    pairs_expr = array(
        struct(
            a=literal(a),
            b=literal(b),
            x=f"nvl2({quoted(b)}, {centred_exprs[a]}, NULL)",
            y=f"nvl2({quoted(a)}, {centred_exprs[b]}, NULL)",
        )
        for a, b in combinations_with_replacement(columns, 2)
    )

    def covariance_expr(u: str, v: str) -> str:
        return (
            f"({weighted_mean(f'{u} * {v}')} - {weighted_mean(u)} * {weighted_mean(v)})"
        )

    agg_exprs = {
        "n": count_where("x IS NOT NULL"),
        "varies": "min(x) < max(x) AND min(y) < max(y)",
        "r": f"try_divide({covariance_expr('x', 'y')}, "
        f"sqrt({covariance_expr('x', 'x')} * {covariance_expr('y', 'y')}))",
    }
    upper_triangle_df = (
        weighted_df.selectExpr(WEIGHT, f"inline({pairs_expr})")
        .groupBy("a", "b")
        .agg(*to_aliased_columns(agg_exprs))
    )
    symmetric_pairs_expr = array(
        [struct(feature_a="a", feature_b="b"), struct(feature_a="b", feature_b="a")]
    )
    return upper_triangle_df.selectExpr(
        f"inline(array_distinct({symmetric_pairs_expr}))",
        "n",
        "CASE WHEN varies THEN IF(a = b, 1.0D, signum(r) * least(abs(r), 1.0D)) END AS correlation",
    )


def cramers_v_matrix(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute uncorrected ``chi2`` and ``cramers_v`` for each alphabetically ordered column pair.

    Null counts as a level. V is null if either column has a single level. Contingency tables are
    stored sparsely: each empty cell contributes its expected count to chi2, and those counts sum
    to n minus the expected counts of the non-empty cells.
    """
    cells_df = _contingency_cells(df, columns)
    for side in ("a", "b"):
        join_keys = [*_VARIABLE_COLUMNS, f"level_{side}"]
        marginal_exprs = {f"total_{side}": "sum(observed)", f"cells_{side}": "count(*)"}
        cells_df = lookup_join(
            cells_df,
            cells_df.groupBy(*join_keys).agg(*to_aliased_columns(marginal_exprs)),
            join_keys,
        )
    n = row_count(df).first().n_rows
    expected = f"(double(total_a) * total_b / {n})"
    nonempty_chi2 = (
        f"sum((observed - {expected}) * (observed - {expected}) / {expected})"
    )
    # Both operands are close to n squared, so use exact integer arithmetic to avoid cancellation.
    empty_chi2 = (
        f"double({n * n}BD - sum(cast(total_a AS decimal(19, 0)) * total_b)) / {n}"
    )
    agg_exprs = {
        "n": "sum(observed)",
        "chi2": f"{nonempty_chi2} + {empty_chi2}",
        # 1 / cell count sums to 1 over each level's non-empty cells, so these sums count levels.
        "freedom": "round(least(sum(1 / cells_a), sum(1 / cells_b))) - 1",
    }
    return (
        cells_df.groupBy(*_VARIABLE_COLUMNS)
        .agg(*to_aliased_columns(agg_exprs))
        .selectExpr(
            *_VARIABLE_COLUMNS,
            "n",
            "IF(freedom > 0, chi2, 0.0D) AS chi2",
            "IF(freedom > 0, least(sqrt(chi2 / (n * freedom)), 1.0D), NULL) AS cramers_v",
        )
    )


def _contingency_cells(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    pairs_expr = array(
        struct(
            variable_a=literal(a),
            variable_b=literal(b),
            level_a=f"string({quoted(a)})",
            level_b=f"string({quoted(b)})",
        )
        for a, b in combinations(sorted(columns), 2)
    )
    long_df = count_combinations(df, columns).selectExpr(
        WEIGHT, f"inline({pairs_expr})"
    )
    return checkpoint(
        count_combinations(
            long_df, [*_VARIABLE_COLUMNS, "level_a", "level_b"], "observed"
        )
    )
