"""Test that samples and row numbers are independent of input partitioning and order."""

from collections import Counter

import pytest
from pyspark.sql.functions import desc

from cohortscope.functions.aggregates import WEIGHT
from cohortscope.operators.numbering import (
    add_sequential_id_from_blocks,
    add_sequential_id,
)
from cohortscope.operators.sampling import (
    sample_weighted_rows,
    sample_fraction,
    sample_stratified,
    sample_target_size,
)
from tests.support import assert_rows, column

N_ROWS = 30_000


@pytest.fixture
def population(spark):
    """Return skewed strata: one has a third of the rows, one is null and five have a single row."""
    branches = (
        "WHEN id < 5 THEN -id - 1 WHEN id % 3 = 0 THEN 0 WHEN id % 7 > 0 THEN id % 11"
    )
    return spark.range(N_ROWS).selectExpr("id", f"CASE {branches} END AS stratum")


@pytest.mark.parametrize(
    "draw",
    [
        lambda df, seed: sample_fraction(df, "id", 0.1, seed),
        lambda df, seed: sample_target_size(df, "id", 3000, seed),
        lambda df, seed: sample_stratified(df, "id", ["stratum"], 3000, seed),
    ],
    ids=["fraction", "target size", "proportional"],
)
def test_samples_are_uniform_deterministic_and_independent_across_seeds(
    population, draw
):
    sampled_ids = sorted(column(draw(population, 1), "id"))
    shuffled_df = population.repartition(5).sortWithinPartitions(desc("id"))
    assert (
        sorted(column(draw(shuffled_df, 1), "id"))
        == sampled_ids
        == sorted(set(sampled_ids))
    )
    decile_counts = Counter(key * 10 // N_ROWS for key in sampled_ids)
    assert all(abs(decile_counts[decile] - 300) < 5 * 300**0.5 for decile in range(10))
    overlap = set(sampled_ids) & set(column(draw(population, 2), "id"))
    assert abs(len(overlap) - 300) < 5 * 300**0.5


@pytest.mark.usefixtures("join_strategy")
@pytest.mark.parametrize("target", [1, 3000, N_ROWS - 1])
def test_stratified_sample_meets_exact_stratum_quotas(population, target):
    sizes = Counter(column(population, "stratum"))
    actual = Counter(
        column(sample_stratified(population, "id", ["stratum"], target), "stratum")
    )
    assert actual == {
        stratum: -(-target * size // N_ROWS) for stratum, size in sizes.items()
    }


def test_sampled_weights_follow_binomial_distribution(spark):
    weighted_df = spark.range(20_001).selectExpr(
        "id", f"IF(id = 0, 940000L, 3L) AS {WEIGHT}"
    )
    weights = dict(sample_weighted_rows(weighted_df, 250_000).collect())
    assert weights == dict(
        sample_weighted_rows(weighted_df.repartition(3), 250_000).collect()
    )
    assert weights.pop(0) == pytest.approx(235_000, abs=2000)
    expected = {1: 20_000 * 27 / 64, 2: 20_000 * 9 / 64, 3: 20_000 / 64}
    assert Counter(weights.values()) == pytest.approx(expected, abs=80, rel=0.06)


def test_sample_fraction_handles_boundary_and_invalid_fractions(population):
    assert sample_fraction(population, "id", 0, seed=1).count() == 0
    assert sample_fraction(population, "id", 1, seed=1).count() == N_ROWS
    with pytest.raises(ValueError, match="within 0..1"):
        sample_fraction(population, "id", 8, seed=1)


def test_sequential_ids_are_contiguous_across_range_partitions(spark, settings):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    keys_df = spark.range(5000).selectExpr("xxhash64(id) AS key").repartition(3)
    expected = [
        (key, row_id) for row_id, key in enumerate(sorted(column(keys_df, "key")), 1)
    ]
    assert_rows(add_sequential_id(keys_df, ["key"]), expected)
    assert_rows(add_sequential_id(keys_df.limit(0), ["key"]), [])


@pytest.mark.usefixtures("join_strategy")
def test_sequential_ids_are_contiguous_across_many_sparse_block_ids(spark):
    block_expr = "bigint(pow(id DIV 3 - 2500, 5)) AS block"
    df = spark.range(15_000).selectExpr("id", block_expr, "id % 3 + 7 AS index")
    assert_rows(
        add_sequential_id_from_blocks(df, "block", "index", "block"),
        [(n, n + 1) for n in range(15_000)],
    )
