"""Test model fitting, projection and sampling queries against brute-force results on the same data."""

import math
from collections import Counter

import numpy as np
import pandas as pd
import pytest
from numpy.testing import assert_allclose

from cohortscope.queries import (
    categorical_segments,
    embeddings,
    features,
    files_sql,
    jobs,
    kmeans,
    kmodes,
    numeric_segments,
    sampling,
    steps,
    streams,
)
from cohortscope.queries import inputs_sql as sql
from cohortscope.queries.files_sql import (
    FILE_DIALECTS,
    FILE_RECORDS,
    HEADER_NAMES,
    records_with_columns_sql,
)
from cohortscope.registry import CATEGORIES, MEASURES
from tests import brute_force
from tests.fit_checks import (
    Z,
    assert_mode_sizes,
    assert_centroids_converged,
    assert_modes_converged,
    frequency_baseline_cost,
)
from tests.support import assert_rows, column

LABELS = f"SELECT {sql.CATEGORIES} FROM ({sql.RECODED_RECORDS})"
PRESET_CENTRES = f"SELECT {sql.SCALED_COLUMNS} FROM preset_centres WHERE n_clusters = 4 ORDER BY cluster_no"
PRESET_MODES = f"SELECT {sql.CATEGORIES} FROM preset_modes WHERE n_clusters = 6 ORDER BY cluster_no"


@pytest.fixture(scope="module")
def cases(registry):
    """Return the cleaned cases with z-scores, preset cluster assignments and PCA coordinates."""
    pdf = registry.frame(f"FROM ({sql.CASES_BY_CENTRE}) ORDER BY id_registro")
    axes, _ = brute_force.principal_axes(pdf[Z].to_numpy())
    pdf[["pc1", "pc2"]] = pdf[Z].to_numpy() @ axes.T
    return pdf.set_index("id_registro")


@pytest.fixture(scope="module")
def labels(registry):
    return Counter(registry.rows(LABELS))


@pytest.fixture(scope="module")
def vectors(registry):
    valid_vectors = {
        vec_id: vector
        for vec_id, vector in registry.rows(
            "SELECT vec_id, embedding FROM embeddings ORDER BY 1"
        )
        if vector
        and len(vector) == 64
        and None not in vector
        and np.isfinite(vector).all()
    }
    return pd.DataFrame(valid_vectors.values(), index=list(valid_vectors))


def to_indexed_frame(df, index_col="id_registro"):
    pdf = df.toPandas().set_index(index_col).sort_index()
    assert pdf.index.is_unique
    return pdf


def assert_plausible_sample(sampled_ids, population_ids, fraction):
    for bucket in [population_ids, *np.array_split(np.sort(population_ids), 10)]:
        expected = fraction * len(bucket)
        assert (
            abs(np.isin(bucket, sampled_ids).sum() - expected)
            <= 5 * math.sqrt(expected) + 3
        )


def test_kmeans_fit(spark, registry, cases):
    result = kmeans.kmeans_fit(spark, registry.folder).toPandas()
    assert sorted(result.cluster) == [0, 1]
    assert_centroids_converged(result, cases)


def test_kmeans_refine(spark, registry, cases):
    result = to_indexed_frame(kmeans.kmeans_refine(spark, registry.folder), "cluster")
    points = cases[Z].to_numpy()
    centroids, iterations = brute_force.lloyd(
        points, np.array(registry.rows(PRESET_CENTRES))
    )
    distances = brute_force.squared_distances(points, centroids)
    assert_allclose(result[Z], centroids, atol=1e-9)
    assert set(result.rounds) == {iterations}
    assert list(result.n) == list(np.bincount(distances.argmin(axis=1), minlength=4))
    assert result.cost.sum() == pytest.approx(distances.min(axis=1).sum())


def test_kmeans_by_state(spark, registry, cases):
    result = kmeans.kmeans_by_state(spark, registry.folder).toPandas()
    assert result.n.sum() == len(cases)
    for state, state_cases in cases.groupby(cases.entidad_res.map(repr)):
        centroids = result[result.entidad_res.map(repr) == state]
        assert (
            sorted(centroids.cluster) == [0, 1][: len(state_cases[Z].drop_duplicates())]
        )
        assert_centroids_converged(centroids, state_cases)


def test_kmeans_k_sweep(spark, registry, cases):
    sample = cases.loc[
        column(sampling.sample_fraction(spark, registry.folder), "id_registro")
    ]
    result = kmeans.kmeans_k_sweep(spark, registry.folder).toPandas()
    scores = {}
    for k, centroids in result.groupby("k"):
        assert len(centroids) == k
        assignments = assert_centroids_converged(centroids, sample, count=None)
        scores[k] = brute_force.silhouettes(sample[Z].to_numpy(), assignments).mean()
        assert_allclose(centroids.silhouette, scores[k])
    assert list(scores) == list(range(2, 11))
    assert list(result.chosen) == list(result.k == max(scores, key=scores.get))


def test_kmeans_stability(spark, registry):
    agreement = dict(kmeans.kmeans_stability(spark, registry.folder).collect())
    assert list(agreement) == list(range(2, 11))
    assert 0 < min(agreement.values()) < max(agreement.values()) <= 1


def test_kmeans_model_save_load(spark, registry, cases):
    result = (
        kmeans.kmeans_model_save_load(spark, registry.folder)
        .toPandas()
        .sort_values("cluster")
    )
    assert_centroids_converged(result, cases, count="n_fitted")
    updates = registry.frame(sql.SCALED_UPDATES)[Z].to_numpy()
    distances = brute_force.squared_distances(updates, result[Z].to_numpy())
    assert list(result.n_scored) == list(np.bincount(distances.argmin(axis=1)))
    assert_allclose(
        result.cost_scored, np.bincount(distances.argmin(axis=1), distances.min(axis=1))
    )


def test_stream_kmeans_refresh(spark, registry):
    result = to_indexed_frame(
        streams.stream_kmeans_refresh(spark, registry.folder), "cluster"
    )
    updates = registry.frame(sql.SCALED_UPDATES)[Z].to_numpy()
    preset = np.array(registry.rows(PRESET_CENTRES))
    refreshed = result[Z].to_numpy()
    cost_before, cost_after = (
        brute_force.squared_distances(updates, c).min(axis=1).sum()
        for c in (preset, refreshed)
    )
    assert cost_after < cost_before
    assert result.n.sum() == len(updates)
    assert_allclose(result["shift"], np.linalg.norm(refreshed - preset, axis=1))


def test_kmodes_fit(spark, registry, labels):
    rows = kmodes.kmodes_fit(spark, registry.folder).collect()
    assert len(rows) == 6
    assert sum(row.cost for row in rows) == assert_modes_converged(
        rows, CATEGORIES, labels
    )


@pytest.mark.parametrize(
    ("query", "columns", "source"),
    [
        (kmodes.kmodes_fit_wide, kmodes.WIDE_VARIABLES, f"({sql.RECODED_RECORDS})"),
        (
            kmodes.order_kmodes,
            kmodes.ORDER_VARIABLES,
            "orders LEFT JOIN customer ON o_custkey = c_custkey "
            "LEFT JOIN nation ON c_nationkey = n_nationkey",
        ),
    ],
    ids=["wide", "orders"],
)
def test_kmodes_with_null_categories(spark, registry, query, columns, source):
    pattern_counts = Counter(
        registry.rows(f"SELECT {', '.join(columns)} FROM {source}")
    )
    rows = query(spark, registry.folder).collect()
    cost = assert_modes_converged(rows, columns, pattern_counts)
    global_mode = [
        brute_force.most_frequent_levels(pattern_counts, i)[0]
        for i in range(len(columns))
    ]
    assert len(rows) == 6
    assert (
        sum(row.cost for row in rows)
        == cost
        < brute_force.mode_cost(pattern_counts, [global_mode])
    )


def test_kmodes_k_sweep(spark, registry, labels):
    rows = kmodes.kmodes_k_sweep(spark, registry.folder).collect()
    assert Counter(row.k for row in rows) == {k: k for k in range(2, 13)}
    for k in range(2, 13):
        rows_for_k = [row for row in rows if row.k == k]
        cost = assert_modes_converged(rows_for_k, CATEGORIES, labels)
        metrics = {(row.cost, row.avg_dissim_per_feature) for row in rows_for_k}
        assert metrics == {(cost, cost / (4 * labels.total()))}


def test_kmodes_refine(spark, registry, labels):
    modes, iterations = brute_force.kmodes(labels, registry.rows(PRESET_MODES))
    members = brute_force.members_by_mode(labels, modes)
    expected = [
        (
            n,
            *mode,
            members[n].total(),
            brute_force.mode_cost(members[n], [mode]),
            iterations,
        )
        for n, mode in enumerate(modes)
    ]
    assert_rows(kmodes.kmodes_refine(spark, registry.folder), expected)


def test_kmodes_silhouette(spark, registry, labels):
    members = brute_force.members_by_mode(labels, registry.rows(PRESET_MODES))
    scores = brute_force.matching_silhouettes(members)
    expected = [(n, group.total(), scores[n]) for n, group in enumerate(members)]
    assert_rows(
        categorical_segments.kmodes_silhouette(spark, registry.folder), expected
    )


def test_kmodes_model_save_load(spark, registry, labels):
    modes, _ = brute_force.kmodes(labels, registry.rows(PRESET_MODES))
    updates_sql = f"SELECT update_id, id_registro, {sql.CATEGORIES} FROM ({sql.recode_sql(sql.DISTINCT_UPDATES)})"
    expected = []
    for update_id, case_id, *pattern in registry.rows(updates_sql):
        distances = [brute_force.hamming_distance(pattern, mode) for mode in modes]
        expected.append(
            (update_id, case_id, distances.index(min(distances)), min(distances))
        )
    assert_rows(kmodes.kmodes_model_save_load(spark, registry.folder), expected)


def test_median_approx(spark, registry):
    rows = features.median_approx(spark, registry.folder).collect()
    trimmed = registry.frame(sql.nullify_outliers_sql(sql.CLEAN_CASES))
    assert [row.feature for row in rows] == list(MEASURES)
    for feature, n_values, median in rows:
        values = trimmed[feature].dropna().to_numpy(float)
        assert n_values == len(values)
        assert median in values
        assert (values < median).sum() <= 0.501 * n_values + 1
        assert (values <= median).sum() >= 0.499 * n_values - 1


def test_pca_loadings(spark, registry, cases):
    axes, variance_ratios = brute_force.principal_axes(cases[Z].to_numpy())
    expected = [
        (n + 1, z, axes[n, i], variance_ratios[n])
        for n in range(2)
        for i, z in enumerate(Z)
    ]
    assert_rows(features.pca_loadings(spark, registry.folder), expected)


def test_project_2d(spark, registry, cases):
    assert_rows(
        features.project_2d(spark, registry.folder), cases[["pc1", "pc2"]].itertuples()
    )


def test_cluster_scatter_grid(spark, registry, cases):
    cell_counts = Counter(
        (case.cluster, math.floor(case.pc1 * 4), math.floor(case.pc2 * 4))
        for case in cases.itertuples()
    )
    result = numeric_segments.cluster_scatter_grid(spark, registry.folder)
    assert_rows(result, [(*cell, n) for cell, n in cell_counts.items()])


def test_cluster_scatter_sample(spark, registry, cases):
    result = to_indexed_frame(
        numeric_segments.cluster_scatter_sample(spark, registry.folder)
    )
    assert_allclose(result, cases.loc[result.index, result.columns], atol=1e-9)
    assert_plausible_sample(result.index, cases.index, 0.2)


def test_sample_fraction(spark, registry, cases):
    result = to_indexed_frame(sampling.sample_fraction(spark, registry.folder))
    assert result.equals(cases.loc[result.index, result.columns])
    assert_plausible_sample(result.index, cases.index, 0.08)


def test_sampling_returns_all_rows_for_small_registries(spark, registry):
    select_clause = f"SELECT id_registro, {sql.CATEGORIES} FROM"
    raw_sql = f"{select_clause} case_records"
    recoded_sql = f"{select_clause} ({sql.RECODED_RECORDS})"
    registry.assert_matches(
        sampling.sample_target_size(spark, registry.folder), raw_sql
    )
    registry.assert_matches(
        sampling.sample_proportional(spark, registry.folder), recoded_sql
    )


def test_drop_all_null_columns_keeps_populated_features(spark, registry):
    expected_sql = f"SELECT id_registro, {sql.FEATURES} FROM ({sql.CLEAN_CASES})"
    registry.assert_matches(
        steps.drop_all_null_columns(spark, registry.folder), expected_sql
    )


def test_embedding_kmeans(spark, registry, vectors):
    result = to_indexed_frame(
        embeddings.embedding_kmeans(spark, registry.folder), "vec_id"
    )
    assert list(result.index) == list(vectors.index)
    assert set(result.cluster) == set(range(10))
    centroids = vectors.groupby(result.cluster).mean().to_numpy()
    distances = brute_force.squared_distances(vectors.to_numpy(), centroids)
    assert list(result.cluster) == list(distances.argmin(axis=1))
    assert_allclose(result.sq_dist, distances.min(axis=1), atol=1e-9)


def test_embedding_project_2d(spark, registry, vectors):
    non_constant = vectors.loc[:, vectors.nunique() > 1]
    scaled = ((non_constant - non_constant.mean()) / non_constant.std()).to_numpy()
    result = to_indexed_frame(
        embeddings.embedding_project_2d(spark, registry.folder), "vec_id"
    )
    assert list(result.index) == list(vectors.index)
    assert_allclose(result, scaled @ brute_force.principal_axes(scaled)[0].T, atol=1e-9)


@pytest.mark.parametrize(
    ("job", "cohort"),
    [
        (jobs.numeric_segmentation_job, "true"),
        (jobs.deceased_segmentation_job, "fecha_def IS NOT NULL"),
    ],
)
def test_numeric_jobs_on_files(spark, registry, job, cohort):
    cohort_sql = (
        f"SELECT * FROM ({sql.clean_cases_sql(f'({FILE_RECORDS})')}) WHERE {cohort}"
    )
    result = job(spark, registry.folder).toPandas()
    assert_centroids_converged(
        result, registry.frame(sql.scaled(cohort_sql, cohort_sql))
    )
    scores = list(result.silhouettes[0])
    assert len(scores) == 9
    assert set(result.k) == {2 + scores.index(max(scores))} == {len(result)}


def test_numeric_segmentation_resume(spark, registry, cases):
    result = to_indexed_frame(jobs.numeric_segmentation_resume(spark, registry.folder))
    assert list(result.index) == list(cases.index)
    assert_allclose(result[["pc1", "pc2"]], cases[["pc1", "pc2"]], atol=1e-9)
    centroids = cases[Z].groupby(result.cluster).mean().to_numpy()
    assignments = brute_force.squared_distances(cases[Z].to_numpy(), centroids).argmin(
        axis=1
    )
    assert len(centroids) >= 2
    assert (assignments == result.cluster).mean() >= 0.999


def test_categorical_segmentation_job(spark, registry):
    records_sql = f"""
        SELECT {sql.CATEGORIES} FROM ({FILE_RECORDS}) WHERE file_id IN (
            SELECT file_id FROM ({HEADER_NAMES}) JOIN ({FILE_DIALECTS}) USING (file_id)
            WHERE delimiter = 'comma' AND name IN ('SEXO', 'DIABETES', 'HIPERTENSION', 'OBESIDAD')
            GROUP BY ALL HAVING count(DISTINCT name) = 4)
    """
    pattern_counts = Counter(registry.rows(records_sql))
    rows = jobs.categorical_segmentation_job(spark, registry.folder).collect()
    modes = assert_mode_sizes(rows, CATEGORIES, pattern_counts)
    costs = rows[0].costs
    assert len(costs) == 11
    assert rows[0].k == len(rows) == 2 + costs.index(min(costs))
    assert sum(row.cost for row in rows) == brute_force.mode_cost(pattern_counts, modes)
    assert_modes_converged(rows, CATEGORIES, pattern_counts)


def test_categorical_segmentation_all_rows(spark, registry, labels):
    rows = jobs.categorical_segmentation_all_rows(spark, registry.folder).collect()
    costs = rows[0].costs
    assert (
        rows[0].k
        == len(rows)
        == 2 + np.argmax(np.linspace(costs[0], costs[-1], 11) - costs)
    )
    assert sum(row.cost for row in rows) == assert_modes_converged(
        rows, CATEGORIES, labels
    )
    assert all(
        cost <= 1.5 * frequency_baseline_cost(labels, k)
        for k, cost in enumerate(costs, 2)
    )


def test_numeric_segmentation_by_spec(spark, registry):
    result = jobs.numeric_segmentation_by_spec(spark, registry.folder)
    spec = jobs.CONDITION_GROUPS
    score_exprs = [
        f"{sql.render_per_column(list(flags), 'coalesce(#, 0)', ' + ')} AS {name}"
        for name, flags in spec.scores.items()
    ]
    columns = ", ".join(["file_id", "id_registro", *spec.columns[:3], *score_exprs])
    expected_sql = f"SELECT {columns} FROM ({sql.clean_cases_sql(f'({FILE_RECORDS})')})"
    registry.assert_matches(result.drop("cluster", "k", "silhouettes"), expected_sql)

    pdf = result.toPandas()
    values = pdf[list(spec.columns)].where(lambda x: (x >= -30) & (x <= 400))
    values = values.fillna(values.quantile(0.5, interpolation="lower"))
    points = ((values - values.mean()) / values.std()).fillna(0)
    distances = brute_force.squared_distances(
        points.to_numpy(), points.groupby(pdf.cluster).mean().to_numpy()
    )
    assert (distances.argmin(axis=1) == pdf.cluster).mean() >= 0.999
    assert len(pdf.silhouettes[0]) == 4
    assert set(pdf.k) == {3 + np.argmax(pdf.silhouettes[0])} == {pdf.cluster.nunique()}


def test_categorical_segmentation_by_spec(spark, registry):
    variables = jobs.CARE_VARIABLES
    pattern_counts = Counter(
        registry.rows(records_with_columns_sql(", ".join(variables)))
    )
    result = jobs.categorical_segmentation_by_spec(spark, registry.folder)
    k, costs = result.select("k", "costs").first()
    mode_levels = {
        (row.cluster, row.variable): row.level
        for row in result.where("is_mode").collect()
    }
    modes = [
        tuple(mode_levels[cluster, variable] for variable in variables)
        for cluster in range(k)
    ]
    expected = []
    for cluster, members in enumerate(
        brute_force.members_by_mode(pattern_counts, modes)
    ):
        for i, variable in enumerate(variables):
            assert not members or modes[cluster][i] in brute_force.most_frequent_levels(
                members, i
            )
            for level in {pattern[i] for pattern in pattern_counts}:
                n = sum(
                    count for pattern, count in members.items() if pattern[i] == level
                )
                share = n / members.total() if members else None
                expected.append((cluster, variable, level, n, share))
    assert_rows(result.drop("is_mode", "k", "costs"), expected)
    assert (k, len(costs)) == (3 + costs.index(min(costs)), 6)
    assert all(
        cost <= 1.5 * frequency_baseline_cost(pattern_counts, n)
        for n, cost in enumerate(costs, 3)
    )


def test_mixed_segmentation_job(spark, registry, cases):
    result = to_indexed_frame(
        jobs.mixed_segmentation_job(spark, registry.folder), "cluster"
    )
    recoded = registry.frame(sql.RECODED_RECORDS).set_index("id_registro")
    levels = recoded.loc[cases.index, list(CATEGORIES)]
    modes = result[list(CATEGORIES)]
    distances = brute_force.squared_distances(cases[Z].to_numpy(), result[Z].to_numpy())
    distances += (levels.to_numpy()[:, None] != modes.to_numpy()).sum(axis=2)
    assignments = distances.argmin(axis=1)
    costs = np.array(result.costs[0])
    assert list(result.n) == list(np.bincount(assignments))
    assert_allclose(result.cost, np.bincount(assignments, distances.min(axis=1)))
    assert_allclose(result[Z], cases[Z].groupby(assignments).mean(), atol=0.01)
    for cluster, members in levels.groupby(assignments):
        assert all(
            modes[name][cluster] in set(members[name].mode()) for name in CATEGORIES
        )
    assert set(result.k) == {2 + np.argmax(np.linspace(costs[0], costs[-1], 9) - costs)}
    assert result.cost.sum() == pytest.approx(costs[len(result) - 2], rel=1e-9)


def test_extract_scoring_job(spark, registry, cases, labels):
    centroids, _ = brute_force.lloyd(
        cases[Z].to_numpy(), np.array(registry.rows(PRESET_CENTRES))
    )
    modes, _ = brute_force.kmodes(labels, registry.rows(PRESET_MODES))
    label_exprs = sql.render_per_column(
        sql.CATEGORIES, sql.AS_LABEL.replace(" AS #", "")
    )
    records_sql = f"(SELECT *, [{label_exprs}] AS labels FROM ({FILE_RECORDS}))"
    pdf = registry.frame(sql.scaled(sql.parse_cases_sql(records_sql), sql.CLEAN_CASES))
    loaded_files_sql = (
        f"SELECT file_id FROM ({files_sql.INGEST_REPORT}) WHERE status = 'loaded'"
    )
    expected = []
    for (file_id,) in registry.rows(loaded_files_sql):
        file_pdf = pdf[pdf.file_id == file_id]
        valid_pdf = file_pdf[~file_pdf.bad_age & ~file_pdf.bad_date_order]
        distances = brute_force.squared_distances(valid_pdf[Z].to_numpy(), centroids)
        levels = np.array(valid_pdf.labels.tolist(), object).reshape(-1, 1, 4)
        mismatches = (levels != np.array(modes, object)).sum(axis=2)
        sizes = [
            np.bincount(d.argmin(axis=1), None, d.shape[1]).tolist()
            for d in (distances, mismatches)
        ]
        mean_costs = [
            float(d.min(axis=1).mean()) if len(valid_pdf) else None
            for d in (distances, mismatches)
        ]
        expected.append(
            (
                file_id,
                len(valid_pdf),
                len(file_pdf) - len(valid_pdf),
                *sizes,
                *mean_costs,
            )
        )
    assert_rows(jobs.extract_scoring_job(spark, registry.folder), expected)
