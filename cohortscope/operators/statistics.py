"""Counts, means and exact medians of numeric columns."""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Row

from cohortscope.functions.aggregates import (
    WEIGHT,
    count_where,
    weighted_mean,
    weighted_sum,
)
from cohortscope.functions.checks import is_finite
from cohortscope.functions.sql import array, literal, to_aliased_columns, quoted, struct
from cohortscope.operators.condense import ensure_weights

# First-pass bins are log-scaled, with a relative width of 1/256. They need no prior scan, and
# the range of doubles limits them to 2 * 710 * 256 per column; real columns fill a few hundred.
_BINS_PER_LOG_UNIT = 256
_BINS_PER_REFINEMENT = 4096


@dataclass(frozen=True)
class ImputationStats:
    """A column's lower median, and its mean and sample stddev after median imputation."""

    n_rows: int
    n_values: int
    median: float | None = None
    mean: float | None = None
    stddev: float | None = None


def column_diagnostics(
    df: DataFrame, columns: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Compute ``n_rows``, ``n_values`` and ``mean`` per group and ``feature`` in one pass."""
    stats_expr = array(
        struct(
            feature=literal(column),
            n_rows=count_where(),
            n_values=count_where(f"{quoted(column)} IS NOT NULL"),
            mean=weighted_mean(quoted(column)),
        )
        for column in columns
    )
    group_stats = (
        ensure_weights(df)
        .groupBy(*by)
        .agg(*to_aliased_columns({"figures": stats_expr}))
    )
    return group_stats.selectExpr(*map(quoted, by), "inline(figures)")


def compute_imputation_stats(
    df: DataFrame, expressions: Mapping[str, str], rank_error: float = 0.0
) -> dict[str, ImputationStats]:
    """Compute statistics for each ``name: expression``, treating NaN and infinities as missing.

    One pass builds a bounded-size histogram for all columns, which gives the moments and the
    median bin. If that bin has several distinct values, further passes subdivide it, so the median
    is exact without sorting or collecting the column. A positive ``rank_error`` stops refinement
    once the bin holds at most that fraction of the values.
    """
    doubles = array(f"double({sql})" for sql in expressions.values())
    long_df = ensure_weights(df).selectExpr(
        f"posexplode({doubles}) AS (slot, value)", WEIGHT
    )
    long_df = long_df.selectExpr(
        "slot", f"IF({is_finite('value')}, value, NULL) AS value", WEIGHT
    )
    bin_idx = f"floor(log1p(abs(value)) * {_BINS_PER_LOG_UNIT})"
    histogram = _build_histogram(
        long_df, f"signum(value) * expm1({bin_idx} / {_BINS_PER_LOG_UNIT})"
    )

    statistics = {}
    for col_idx, name in enumerate(expressions):
        n_rows = sum(row.n for row in histogram if row.slot == col_idx)
        bins = [row for row in histogram if row.slot == col_idx and row.low is not None]
        if bins:
            median = _find_lower_median(
                long_df.where(f"slot = {col_idx}"), bins, rank_error
            )
            statistics[name] = _stats_after_imputation(median, bins, n_rows)
        else:
            statistics[name] = ImputationStats(n_rows, 0)
    return statistics


def _build_histogram(long_df: DataFrame, edge_expr: str) -> list[Row]:
    """Aggregate values by bin edge. Sums are relative to the edge to preserve precision."""
    aggs = {
        "n": count_where(),
        "low": "min(value)",
        "high": "max(value)",
        "total": weighted_sum("value - edge"),
        "squares": weighted_sum("(value - edge) * (value - edge)"),
    }
    binned = long_df.selectExpr("*", f"{edge_expr} AS edge")
    return binned.groupBy("slot", "edge").agg(*to_aliased_columns(aggs)).collect()


def _find_lower_median(long_df: DataFrame, bins: list[Row], rank_error: float) -> float:
    n_values = sum(row.n for row in bins)
    rank = (n_values + 1) // 2
    while True:
        for median_bin in sorted(bins, key=lambda row: row.low):
            if rank <= median_bin.n:
                break
            rank -= median_bin.n
        if median_bin.low == median_bin.high or median_bin.n <= rank_error * n_values:
            return median_bin.low
        low, high, span = map(
            literal, (median_bin.low, median_bin.high, median_bin.high - median_bin.low)
        )
        bin_idx = f"floor((value - {low}) / {span} * {_BINS_PER_REFINEMENT})"
        bin_df = long_df.where(f"value BETWEEN {low} AND {high}")
        bins = _build_histogram(
            bin_df, f"{low} + {bin_idx} / {_BINS_PER_REFINEMENT} * {span}"
        )


def _stats_after_imputation(
    median: float, bins: list[Row], n_rows: int
) -> ImputationStats:
    n_values = sum(row.n for row in bins)
    if len(bins) == 1 and bins[0].low == bins[0].high:
        return ImputationStats(n_rows, n_values, median, median, 0.0)
    groups = [(row.n, row.edge + row.total / row.n) for row in bins]
    groups.append((n_rows - n_values, median))
    mean = math.fsum(n * group_mean for n, group_mean in groups) / n_rows
    ss_between = math.fsum(
        n * (group_mean - mean) * (group_mean - mean) for n, group_mean in groups
    )
    ss_within = math.fsum(
        max(row.squares - row.total * row.total / row.n, 0.0)
        for row in bins
        if row.low < row.high
    )
    stddev = math.sqrt((ss_between + ss_within) / (n_rows - 1))
    return ImputationStats(n_rows, n_values, median, mean, stddev)
