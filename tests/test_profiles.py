"""Test cluster profiles and association measures against known results."""

import numpy as np
import pytest

from cohortscope.operators import profiles
from cohortscope.operators.association import correlation_matrix, cramers_v_matrix
from cohortscope.small_tables import create_local_df
from tests.support import assert_rows


def test_profiles_ignore_nulls_and_break_rank_ties_by_cluster_id(spark):
    rows = [(7, 1.0), (7, None), (7, 2.0), (4, None), (5, 3.0)]
    df = create_local_df(spark, rows, "cluster int, x double")
    profile_df = profiles.cluster_profile_numeric(
        df, {"x_mean": "x", "y_mean": "absent"}
    )
    expected = [(7, 1, 3, 1.5, None), (4, 2, 1, None, None), (5, 3, 1, 3.0, None)]
    assert profiles.rank_clusters_by_size(profile_df).collect() == expected


@pytest.mark.usefixtures("join_strategy")
def test_proportions_include_zero_counts_and_exclude_nulls(spark):
    rows = [(0, "a"), (0, "a"), (0, "b"), (0, "c"), (0, None), (1, "a"), (2, None)]
    df = create_local_df(spark, rows, "cluster int, x string")
    shares_df = profiles.cluster_level_proportions(df, ["x"])
    top = [(0, "a", 0.5), (1, "a", 1.0), (0, "b", 0.25), (1, "b", 0.0)]
    assert_rows(
        shares_df.select("cluster", "level", "prop"),
        [*top, (0, "c", 0.25), (1, "c", 0.0)],
    )
    assert_rows(
        profiles.filter_top_levels(shares_df, 2).select("cluster", "level", "prop"), top
    )


@pytest.mark.usefixtures("join_strategy")
def test_cramers_v_matches_known_value_and_is_null_for_constant_column(spark):
    counts = {("a", "x"): 30, ("a", None): 10, ("b", "x"): 10, ("b", None): 30}
    rows = [(*levels, "same") for levels, count in counts.items() for _ in range(count)]
    result_df = cramers_v_matrix(
        create_local_df(spark, rows, "q string, p string, r string"), list("qpr")
    )
    expected = [
        ("p", "q", 80, 20.0, 0.5),
        ("p", "r", 80, 0.0, None),
        ("q", "r", 80, 0.0, None),
    ]
    assert_rows(result_df, expected)


def test_correlation_uses_complete_pairs_and_is_stable_with_large_offsets(spark):
    x, noise = np.random.default_rng(1).normal(size=(2, 200))
    rows = [(1e9 + a, a + b, 0.1) for a, b in zip(x, noise, strict=True)] + [
        (None, 9.0, 7.0)
    ]
    df = create_local_df(spark, rows, "x double, y double, z double")
    actual = {
        row[:2]: row[2:] for row in correlation_matrix(df, ["x", "y", "z"]).collect()
    }
    assert len(actual) == 9
    expected = np.corrcoef(x, x + noise)[0, 1]
    assert actual["x", "y"] == actual["y", "x"] == pytest.approx((200, expected))
    assert actual["x", "z"] == (200, None)
    assert actual["z", "z"] == (201, 1.0)
