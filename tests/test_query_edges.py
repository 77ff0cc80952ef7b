"""Tests for query output files and edge cases not covered by the two standard test registries."""

import math
import shutil
from collections import Counter
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from cohortscope.queries import (
    categorical_segments,
    cleaning,
    features,
    features_sql,
    kmeans,
    kmodes,
    numeric_segments,
    sampling,
)
from cohortscope.queries import inputs_sql as sql
from tests.support import Registry, assert_rows, read_report


@pytest.fixture(scope="module")
def large_registry(data_dir):
    return Registry(data_dir / "sf0.1")


@pytest.mark.parametrize(
    ("query", "report"),
    [
        (numeric_segments.cluster_profile_numeric, "profile_A1"),
        (numeric_segments.deceased_cluster_profile, "profile_A2"),
        (categorical_segments.kmodes_assign, "assignments"),
        (categorical_segments.kmodes_modes, "modes"),
        (categorical_segments.cluster_level_proportions, "level_shares"),
    ],
)
def test_written_csv_matches_query_result(spark, odd_registry, tmp_path, query, report):
    result_df = query(spark, odd_registry.folder, str(tmp_path))
    written_df = spark.read.csv(str(tmp_path / report), result_df.schema, header=True)
    assert_rows(written_df.select(result_df.columns), result_df.collect())


@pytest.mark.parametrize(
    ("query", "report", "header", "n_rows"),
    [
        (kmeans.kmeans_k_sweep, "silhouette_curve", ["k", "silhouette"], 9),
        (kmodes.kmodes_k_sweep, "costs", ["k", "cost", "avg_dissim_per_feature"], 11),
        (kmodes.best_k_cost, "summary", ["k", "lowest_cost", "elbow_k"], 1),
    ],
)
def test_writes_k_selection_reports(
    spark, odd_registry, tmp_path, query, report, header, n_rows
):
    query(spark, odd_registry.folder, str(tmp_path))
    assert list(map(list, read_report(tmp_path / report))) == [header] * n_rows


def test_rejected_cases_are_quarantined(spark, odd_registry, tmp_path):
    rejected_df = cleaning.rejected_cases(spark, odd_registry.folder, str(tmp_path))
    assert (
        pq.read_table(tmp_path / "rejected_cases").num_rows == rejected_df.count() > 0
    )


def test_queries_handle_all_null_death_dates_and_ages(spark, odd_registry, tmp_path):
    source = Path(odd_registry.folder)
    shutil.copy(source / "preset_centres.parquet", tmp_path)
    records = pq.read_table(source / "case_records.parquet").drop_columns(
        ["fecha_def", "edad"]
    )
    null_col = pa.nulls(len(records), pa.string())
    records = records.append_column("fecha_def", null_col).append_column(
        "edad", null_col
    )
    pq.write_table(records, tmp_path / "case_records.parquet")
    registry = Registry(tmp_path)
    for query, reference_sql in [
        (features.column_diagnostics, features_sql.FEATURE_DIAGNOSTICS),
        (features.prep_model_fit, features_sql.SCALING_STATISTICS),
        (features.impute_median, features_sql.MEDIAN_IMPUTED),
        (features.standardize_features, features_sql.STANDARDIZED_CASES),
        (features.correlation_matrix, features_sql.FEATURE_CORRELATIONS),
    ]:
        registry.assert_matches(query(spark, registry.folder), reference_sql)
    assert numeric_segments.deceased_cluster_profile(spark, registry.folder).isEmpty()


def test_large_registry_is_sampled_uniformly_to_target_size(spark, large_registry):
    ids = large_registry.frame(
        "SELECT id_registro FROM case_records ORDER BY 1"
    ).id_registro
    for query in (sampling.sample_target_size, sampling.sample_proportional):
        sampled_ids = (
            query(spark, large_registry.folder).toArrow()["id_registro"].to_numpy()
        )
        assert len(set(sampled_ids)) == len(sampled_ids)
        for decile in np.array_split(ids.to_numpy(), 10):
            assert (
                abs(np.isin(decile, sampled_ids).sum() - 10_000)
                <= 5 * math.sqrt(10_000) + 3
            )


def test_large_registry_sample_preserves_stratum_proportions(spark, large_registry):
    sizes = Counter(
        large_registry.rows(f"SELECT {sql.CATEGORIES} FROM ({sql.RECODED_RECORDS})")
    )
    sample_df = sampling.sample_proportional(spark, large_registry.folder).drop(
        "id_registro"
    )
    expected = [
        (*labels, -(-100_000 * size // sizes.total())) for labels, size in sizes.items()
    ]
    assert_rows(sample_df.groupBy(sample_df.columns).count(), expected)
