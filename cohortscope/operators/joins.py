"""Joins that handle skewed keys by broadcasting or salting."""

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, ceil, col, count, desc, expr

from cohortscope.operators.selection import cohort_select, require_columns
from cohortscope.workspace import checkpoint

MAX_BROADCAST_BYTES = 128 * 1024**2
# Per-row memory overhead in a broadcast hash table, excluding the row's values.
ROW_OVERHEAD_BYTES = 64
ROWS_PER_SALT = 5_000_000

# Any key outside the 1,000 most frequent accounts for less than 0.1% of the rows.
_MAX_HOT_KEYS = 1000
_SAMPLED_ROWS_PER_SALT = 100


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    join_keys: Sequence[str],
    how: str = "inner",
    lookup_bytes: int | None = None,
) -> DataFrame:
    """Join a large DataFrame to a lookup table of any size using null-safe equality.

    The lookup size is estimated unless ``lookup_bytes`` is given. A small lookup is broadcast to
    avoid shuffling ``df``. Otherwise both sides are shuffled, with each hot key salted in
    proportion to its row count. ``how`` is inner, left, left_semi or left_anti.
    """
    if lookup_bytes is None:
        lookup_df = checkpoint(lookup_df)
        lookup_bytes = estimate_broadcast_bytes(lookup_df)
    if lookup_bytes <= MAX_BROADCAST_BYTES:
        return _null_safe_join(df, broadcast(lookup_df), join_keys, how)
    return _salted_join(df, lookup_df, join_keys, how)


def estimate_broadcast_bytes(lookup_df: DataFrame) -> int:
    """Estimate an upper bound on a table's broadcast size in bytes."""
    size_expr = (
        f"coalesce(sum(octet_length(to_json(struct(*))) + {ROW_OVERHEAD_BYTES}), 0)"
    )
    return lookup_df.selectExpr(size_expr).first()[0]


def cohort_join(
    df: DataFrame, source_df: DataFrame, key: str, marker_column: str
) -> DataFrame:
    """Semi-join ``df`` to the rows of ``source_df`` where ``marker_column`` is populated."""
    cohort_keys_df = (
        cohort_select(source_df, marker_column).select(key).dropna().distinct()
    )
    return lookup_join(df, cohort_keys_df, [key], "left_semi")


def join_attributes(
    predictions_df: DataFrame, source_df: DataFrame, key: str
) -> DataFrame:
    """Left-join stored predictions to ``source_df``, which must have one row per key."""
    require_columns(predictions_df, [key], "the predictions")
    require_columns(source_df, [key], "the source")
    return predictions_df.join(source_df, key, "left")


def _salted_join(
    df: DataFrame, lookup_df: DataFrame, join_keys: Sequence[str], how: str
) -> DataFrame:
    # Detect hot keys from a sample. Sampling affects only task balance, never the join result.
    sample_fraction = min(1.0, _SAMPLED_ROWS_PER_SALT / ROWS_PER_SALT)
    n_salts = (
        ceil(count("*") / (sample_fraction * ROWS_PER_SALT)).cast("int").alias("_salts")
    )
    hot_keys_df = (
        df.select(*join_keys)
        .sample(sample_fraction, seed=0)
        .groupBy(*join_keys)
        .agg(n_salts)
        .where("_salts > 1")
    )
    hot_keys_df = broadcast(
        checkpoint(hot_keys_df.orderBy(desc("_salts")).limit(_MAX_HOT_KEYS))
    )

    def with_salt(input_df: DataFrame, salt_expr: str) -> DataFrame:
        return (
            _null_safe_join(input_df, hot_keys_df, join_keys, "left")
            .withColumn("_salt", expr(salt_expr))
            .drop("_salts")
        )

    # Salting by input partition ID also distributes exact duplicate rows.
    salted_df = with_salt(df, "pmod(spark_partition_id(), coalesce(_salts, 1))")
    replicated_lookup_df = with_salt(
        lookup_df, "explode(sequence(0, coalesce(_salts, 1) - 1))"
    )
    return _null_safe_join(
        salted_df, replicated_lookup_df.hint("merge"), [*join_keys, "_salt"], how
    ).drop("_salt")


def _null_safe_join(
    left: DataFrame, right: DataFrame, join_keys: Sequence[str], how: str
) -> DataFrame:
    aliases = {key: f"_right_{key}" for key in join_keys}
    join_condition = reduce(
        and_, (col(key).eqNullSafe(col(alias)) for key, alias in aliases.items())
    )
    return left.join(right.withColumnsRenamed(aliases), join_condition, how).drop(
        *aliases.values()
    )
