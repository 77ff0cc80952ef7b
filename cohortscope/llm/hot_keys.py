"""Salting helpers for aggregating by a skewed key and joining the result back.

Each row gets a ``salt``. The aggregation collects the salts seen for each key, and the join uses
both key and salt. This spreads hot keys across tasks without replicating rare keys or broadcasting.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import collect_set, explode, lit, pmod, xxhash64

N_SALTS = 1024


def add_salt(df: DataFrame, *hash_columns: str) -> DataFrame:
    """Add a deterministic ``salt`` derived from ``hash_columns``, which should vary within a key."""
    return df.withColumn(
        "salt", pmod(xxhash64(*hash_columns), lit(N_SALTS)).cast("int")
    )


def aggregate_salted(
    salted_df: DataFrame, keys: Sequence[str], *agg_exprs: Column
) -> DataFrame:
    """Return one row per key with ``agg_exprs`` and the key's distinct ``salts``."""
    return salted_df.groupBy(*keys).agg(*agg_exprs, collect_set("salt").alias("salts"))


def join_salted_aggregates(
    salted_df: DataFrame,
    aggregates_df: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Join per-key aggregates back to ``salted_df`` on ``keys`` and ``salt``."""
    exploded_df = aggregates_df.withColumn("salt", explode("salts")).drop("salts")
    return salted_df.join(exploded_df, [*keys, "salt"], how).drop("salt")
