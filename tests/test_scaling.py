"""Tests for median imputation, feature scaling and PCA projection."""

import numpy as np
import pytest
from numpy.testing import assert_allclose
from pyspark.ml.feature import StandardScaler

from cohortscope.errors import FitError, InputError
from cohortscope.operators.condense import collapse_to_weighted
from cohortscope.operators.projection import (
    Projection,
    fit_projection,
    compute_principal_components,
)
from cohortscope.operators.scaling import (
    Feature,
    Standardizer,
    fit_standardizer,
    impute_median,
    vector_assemble,
)
from cohortscope.operators.statistics import compute_imputation_stats
from cohortscope.small_tables import create_local_df
from tests.support import assert_rows, column

RANDOM = np.random.default_rng(5)
FEATURES = [Feature("x", "zx"), Feature("y", "zy", 0, 10)]


@pytest.mark.parametrize(
    "values",
    [
        RANDOM.normal(size=5001),
        1e6 + RANDOM.normal(size=5000),
        np.append(RANDOM.integers(-3, 4, 2000), np.full(1000, 2.5)),
        np.exp(RANDOM.uniform(-200, 200, 1000)) * RANDOM.choice([-1, 1], 1000),
        np.array([-0.0, 0.0, 5e-324, 1e-323, 1e-300, 1e-9, 1.0]),
        np.array([0.5, 1.0, np.nextafter(1.0, 2), 1.001, 2.0]),
    ],
    ids=["normal", "far from zero", "repeated", "all magnitudes", "tiny", "adjacent"],
)
def test_imputation_stats_are_exact(spark, values):
    rows = [(value,) for value in [*values, None, None, float("nan"), float("inf")]]
    median = np.sort(values)[(len(values) - 1) // 2]
    imputed = np.append(values, [median] * 4)
    df = create_local_df(spark, rows, "x double")
    for input_df in (df, collapse_to_weighted(df, ["x"])):
        stats = compute_imputation_stats(input_df, {"x": "x"})["x"]
        assert (stats.n_rows, stats.n_values, stats.median) == (
            len(rows),
            len(values),
            median,
        )
        assert (stats.mean, stats.stddev) == pytest.approx(
            (imputed.mean(), imputed.std(ddof=1))
        )


def test_approximate_median_is_within_rank_error(spark):
    values = 100 + RANDOM.normal(size=20_000)
    df = create_local_df(spark, [(value,) for value in values], "x double")
    median = compute_imputation_stats(df, {"x": "x"}, rank_error=0.001)["x"].median
    assert median in values
    assert abs((values <= median).mean() - 0.5) <= 0.001


def test_missing_values_are_imputed_with_lower_median(spark):
    rows = [(value, None) for value in [1.0, 2.0, 3.0, 4.0, None, float("nan")]]
    imputed_df = impute_median(
        create_local_df(spark, rows, "x double, empty double"), ["x", "empty"]
    )
    assert column(imputed_df, "x_imp") == [1, 2, 3, 4, 2, 2]
    assert set(column(imputed_df, "empty_imp")) == {None}


def test_standardizer_matches_mllib(spark):
    df = create_local_df(
        spark, [(x, 0.1) for x in RANDOM.normal(size=99)], "x double, y double"
    )
    actual_df = fit_standardizer(df, FEATURES).to_vector(df)
    raw_df = vector_assemble(df, ["x", "y"], "raw")
    scaler = StandardScaler(inputCol="raw", outputCol="features", withMean=True).fit(
        raw_df
    )
    expected = [vec.toArray() for vec in column(scaler.transform(raw_df), "features")]
    assert_allclose(
        [vec.toArray() for vec in column(actual_df, "features")], expected, atol=1e-12
    )


def test_saved_standardizer_imputes_outliers_and_nulls_in_new_rows(spark, tmp_path):
    train_df = create_local_df(spark, [(1, 0), (2, 5), (3, 10)], "x int, y int")
    model = fit_standardizer(train_df, FEATURES)
    model.save(spark, str(tmp_path))
    assert Standardizer.load(spark, str(tmp_path)) == model
    new_df = create_local_df(spark, [(None, 11), (5, 0)], "x int, y int")
    assert_rows(model.transform(new_df), [(None, 11, 0.0, 0.0), (5, 0, 3.0, -1.0)])
    with pytest.raises(InputError, match="holds a Standardizer"):
        Projection.load(spark, str(tmp_path))
    with pytest.raises(InputError, match="no saved model"):
        Standardizer.load(spark, str(tmp_path / "absent"))


def test_standardizer_scales_single_row_to_zero_and_requires_two_features(spark):
    df = create_local_df(spark, [(7, 3)], "x int, y int")
    assert_rows(fit_standardizer(df, FEATURES).transform(df), [(7, 3, 0.0, 0.0)])
    with pytest.raises(FitError, match="need 2 features"):
        fit_standardizer(
            create_local_df(spark, [(7, None), (8, 11)], "x int, y int"), FEATURES
        )


def test_projection_is_identity_for_two_features(spark):
    df = create_local_df(spark, [(1.0, -2.0)], "x double, y double")
    assert_rows(fit_projection(df, ["x", "y"]).transform(df), [(1.0, -2.0, 1.0, -2.0)])
    with pytest.raises(FitError):
        fit_projection(df, ["x"])


def test_component_signs_and_explained_variance_in_degenerate_cases():
    components, variance_ratios = compute_principal_components(
        np.array([[1, -0.5, 0], [-0.5, 1, 0], [0, 0, 0]])
    )
    assert_allclose(components * np.sqrt(2), [[1, -1, 0], [1, 1, 0]])
    assert variance_ratios == pytest.approx([0.75, 0.25])
    assert compute_principal_components(np.zeros((3, 3)))[1] == [None, None]
