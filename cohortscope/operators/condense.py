"""Collapse duplicate rows into a single row weighted by their count.

Clustering features have low cardinality: a registry of any size has few distinct combinations of
age, delay and scores. Identical rows always share a cluster, so collapsing them is lossless. Every
statistic, fit and profile in this package honours the weight column and gives the same result on
the original and collapsed tables. The large table is read once, and iterative fits run on the
collapsed rows. These stay in a distributed DataFrame, since high-cardinality data will not shrink.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from cohortscope.functions.aggregates import WEIGHT, count_where
from cohortscope.functions.sql import to_aliased_columns
from cohortscope.workspace import checkpoint


def ensure_weights(df: DataFrame) -> DataFrame:
    """Add a weight column set to 1 unless one already exists."""
    return df if WEIGHT in df.columns else df.withColumn(WEIGHT, expr("1L"))


def count_combinations(
    df: DataFrame, columns: Sequence[str], count_column: str = WEIGHT
) -> DataFrame:
    """Compute the weighted row count of each distinct combination of ``columns``.

    Partial aggregation reduces frequent combinations before the shuffle.
    """
    return (
        ensure_weights(df)
        .groupBy(*columns)
        .agg(*to_aliased_columns({count_column: count_where()}))
    )


def collapse_to_weighted(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Aggregate to one weighted row per combination of ``columns`` and checkpoint for reuse."""
    return checkpoint(count_combinations(df, columns))


def ensure_collapsed(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return ``columns`` with weights, collapsing duplicates only if ``df`` is unweighted."""
    return (
        df.select(*columns, WEIGHT)
        if WEIGHT in df.columns
        else collapse_to_weighted(df, columns)
    )


def row_count(df: DataFrame) -> DataFrame:
    """Return a single-row DataFrame with the weighted row count as ``n_rows``."""
    return count_combinations(df, [], "n_rows")
