"""Deterministic sampling without replacement.

Rows are selected by a hash of their key and the seed, because ``DataFrame.sample`` returns different
rows when the input partitioning changes. Keys must uniquely identify a row.
"""

import math
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, row_number

from cohortscope.functions.aggregates import WEIGHT
from cohortscope.functions.draws import uniform
from cohortscope.functions.sql import literal, quoted, struct
from cohortscope.operators.condense import row_count
from cohortscope.operators.joins import lookup_join
from cohortscope.workspace import checkpoint

# The default size and seed of a fixed-size sample.
TARGET_SIZE = 100_000
TARGET_SEED = 2025

# Random draws are grouped into log-scale buckets whose upper bound is about 9% above the lower.
_BUCKETS_PER_DOUBLING = 8


class SampleSpec(NamedTuple):
    """A sampling fraction and random seed."""

    fraction: float
    seed: int


def is_sampled(key: str, fraction: float, seed: int) -> str:
    """Return a SQL predicate that selects each row with probability ``fraction``."""
    if not 0 <= fraction <= 1:
        raise ValueError(f"fraction must lie within 0..1, not {fraction}")
    return f"{uniform([quoted(key)], seed)} < {float(fraction)!r}D"


def fraction_for_target_size(target_size: int, n_rows: int) -> float:
    """Return the sampling fraction that yields about ``target_size`` of ``n_rows`` rows."""
    return 1.0 if n_rows <= target_size else target_size / n_rows


def sample_fraction(df: DataFrame, key: str, fraction: float, seed: int) -> DataFrame:
    """Sample each row independently with probability ``fraction``."""
    return df.where(is_sampled(key, fraction, seed))


def sample_target_size(
    df: DataFrame, key: str, target_size: int = TARGET_SIZE, seed: int = TARGET_SEED
) -> DataFrame:
    """Sample about ``target_size`` rows, or return all rows if the input is smaller."""
    return sample_fraction(
        df, key, fraction_for_target_size(target_size, df.count()), seed
    )


def sample_weighted_rows(
    weighted_df: DataFrame, target_size: int = TARGET_SIZE, seed: int = TARGET_SEED
) -> DataFrame:
    """Sample distinct weighted rows like ``sample_target_size``, without requiring a row key.

    Each weight is replaced by the number of its source rows that are sampled. Drawing geometric
    skips between sampled rows makes the cost proportional to the sample size.
    """
    fraction = fraction_for_target_size(
        target_size, row_count(weighted_df).first().n_rows
    )
    if fraction == 1:
        return weighted_df
    draw = uniform(["_values", "number"], seed)
    expected_count = f"{WEIGHT} * {literal(fraction)}"
    next_position = (
        f"state.place + floor(ln(1 - {draw}) / {literal(math.log1p(-fraction))}) + 1"
    )
    # Cap the draws at about ten standard deviations above the mean; by then the skips have almost
    # certainly passed the last row.
    draw_indices = f"sequence(1L, least({WEIGHT}, ceil({expected_count} + 10 * sqrt({expected_count}) + 20)))"
    next_state = struct(
        place=next_position, kept=f"state.kept + int({next_position} <= {WEIGHT})"
    )
    sampled_count = f"aggregate({draw_indices}, {struct(place='0L', kept='0L')}, (state, number) -> {next_state}).kept"
    hashed_df = weighted_df.selectExpr("*", "xxhash64(to_json(struct(*))) AS _values")
    sampled_df = checkpoint(
        hashed_df.withColumn(WEIGHT, expr(sampled_count)).drop("_values")
    )
    return sampled_df.where(f"{WEIGHT} > 0")


def sample_stratified(
    df: DataFrame,
    key: str,
    strata: Sequence[str],
    target_size: int = TARGET_SIZE,
    seed: int = TARGET_SEED,
) -> DataFrame:
    """Sample exactly ``ceil(target_size * m / N)`` of a stratum's m rows, covering every stratum.

    Selects the rows with the lowest random draws without sorting a whole stratum. The first pass
    counts rows per narrow bucket of draws to find the buckets that fill each quota. The second pass
    filters out higher buckets before the shuffle and ranks only the few rows left in each bucket.
    """
    bucket_expr = f"floor(log2(_draw + 1e-18D) * {_BUCKETS_PER_DOUBLING})"
    draws_df = df.withColumn("_draw", expr(uniform([quoted(key)], seed)))
    draws_df = draws_df.withColumn("_band", expr(bucket_expr))
    bucket_keys = [*strata, "_band"]
    counts_df = checkpoint(draws_df.groupBy(*bucket_keys).agg(count("*").alias("_n")))
    n_rows = counts_df.agg(F.sum("_n")).first()[0] or 0
    if n_rows <= target_size:
        return df

    stratum_window = Window.partitionBy(*strata)
    counts_df = counts_df.withColumns(
        {
            "_size": F.sum("_n").over(stratum_window).cast("decimal(19, 0)"),
            "_below": F.sum("_n").over(stratum_window.orderBy("_band")) - col("_n"),
        }
    )
    quota = f"(_size * {target_size} + {n_rows - 1}) DIV {n_rows}"
    eligible_buckets_df = counts_df.select(
        *bucket_keys, expr(f"{quota} - _below AS _room")
    ).where("_room > 0")
    rank = row_number().over(Window.partitionBy(*bucket_keys).orderBy("_draw", key))
    ranked_df = lookup_join(draws_df, eligible_buckets_df, bucket_keys).withColumn(
        "_rank", rank
    )
    return ranked_df.where("_rank <= _room").select(*df.columns)
