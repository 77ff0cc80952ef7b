"""Helpers for adding result columns to a DataFrame with arbitrary column names."""

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, struct, transform, xxhash64

from cohortscope.functions.sql import quoted

ROW_KEY = "row"


def column(name: str) -> Column:
    """Reference a column by its exact name, even if it contains dots or backticks."""
    return col(quoted(name))


def row_key(id_column: str, *content: Column) -> Column:
    """Build a composite key from the id and a content hash, as ids may be null or non-unique."""
    # Hash each value separately so (null, 'a') and ('a', null) do not collide.
    digest = xxhash64(*map(xxhash64, content))
    return struct(column(id_column).alias("id"), digest.alias("content")).alias(ROW_KEY)


def bind(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once even if ``func`` uses it in a lambda."""
    return transform(array(value), lambda x: func(x))[0]


def with_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Add the fields of ``struct_col`` as top-level columns."""
    temp_name = _unique_column_name(df, "_record")
    df = df.withColumn(temp_name, struct_col)
    fields = {
        name: col(temp_name)[name] for name in df.schema[temp_name].dataType.names
    }
    return df.withColumns(fields).drop(temp_name)


def join_by_row_key(
    df: DataFrame,
    key: Column,
    results: DataFrame,
    build_columns: Callable[[Column], Mapping[str, Column]],
    how: str = "left",
) -> DataFrame:
    """Add ``build_columns(result)``, where ``result`` is the ``results`` row matching ``key``.

    ``results`` must be unique on ``ROW_KEY``. Results are computed on narrow DataFrames, so this
    join is the only step that shuffles full rows. The key is computed before the join, so text that
    is not needed downstream is not shuffled.
    """
    key_name = _unique_column_name(df, "_key")
    result_name = _unique_column_name(df, "_fact")
    lookup = results.select(
        col(ROW_KEY).alias(key_name), struct("*").alias(result_name)
    )
    joined = df.withColumn(key_name, key).join(lookup, key_name, how)
    return joined.withColumns(dict(build_columns(col(result_name)))).drop(
        key_name, result_name
    )


def select_distinct_by_key(df: DataFrame, key: Column, keys_df: DataFrame) -> DataFrame:
    """Return one row of ``df`` for each matching ``ROW_KEY`` in ``keys_df``."""
    key_name = _unique_column_name(df, "_key")
    matched = df.withColumn(key_name, key).join(
        keys_df.select(col(ROW_KEY).alias(key_name)), key_name, "semi"
    )
    return matched.dropDuplicates([key_name]).drop(key_name)


def _unique_column_name(df: DataFrame, name: str) -> str:
    existing_names = {col_name.lower() for col_name in df.columns}
    while name in existing_names:
        name += "_"
    return name
