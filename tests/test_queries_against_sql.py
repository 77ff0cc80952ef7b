"""Compare every query that can be expressed in SQL against its reference SQL."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from cohortscope.queries import (
    categorical_segments,
    categorical_segments_sql,
    cleaning,
    cleaning_sql,
    embeddings,
    embeddings_sql,
    features,
    features_sql,
    files,
    files_sql,
    jobs,
    jobs_sql,
    kmeans,
    kmeans_sql,
    kmodes,
    kmodes_sql,
    numeric_segments,
    numeric_segments_sql,
    steps,
    steps_sql,
    streams,
    streams_sql,
)

REFERENCE_SQL = {
    jobs.extract_association_job: jobs_sql.FILE_ASSOCIATIONS,
    files.csv_dialect_detect: files_sql.FILE_DIALECTS,
    files.csv_header_normalize: files_sql.HEADER_NAMES,
    files.schema_reconcile: files_sql.COLUMN_PRESENCE,
    files.csv_scan_typed: files_sql.FILE_RECORDS,
    files.csv_scan_inferred: files_sql.INFERRED_TYPES,
    files.bronze_ingest: files_sql.INGEST_REPORT,
    files.usable_features: files_sql.USABLE_FEATURES,
    cleaning.case_clean: cleaning_sql.VALIDATED_CASES,
    cleaning.rejected_cases: cleaning_sql.REJECTED_CASES,
    cleaning.cleaning_funnel: cleaning_sql.FUNNEL_BY_STATE,
    cleaning.date_parse_audit: cleaning_sql.DATE_PARSE_AUDIT,
    cleaning.age_parse_audit: cleaning_sql.AGE_PARSE_AUDIT,
    cleaning.binarize_flags: cleaning_sql.BINARY_FLAGS,
    cleaning.recode_categories: cleaning_sql.NORMALIZED_LABELS,
    cleaning.category_levels: cleaning_sql.CATEGORY_LEVELS,
    cleaning.null_outliers: cleaning_sql.PLAUSIBLE_INTERVALS,
    cleaning.cohort_join: cleaning_sql.REPORTED_DEATHS,
    cleaning.sequential_id: cleaning_sql.ROW_NUMBERS,
    cleaning.case_updates_merge: cleaning_sql.MERGED_REGISTRY,
    features.column_diagnostics: features_sql.FEATURE_DIAGNOSTICS,
    features.impute_median: features_sql.MEDIAN_IMPUTED,
    features.standardize_features: features_sql.STANDARDIZED_CASES,
    features.prep_model_fit: features_sql.SCALING_STATISTICS,
    features.prep_model_apply: features_sql.STANDARDIZED_UPDATES,
    features.correlation_matrix: features_sql.FEATURE_CORRELATIONS,
    kmeans.best_k_silhouette: kmeans_sql.PRESET_SILHOUETTES,
    numeric_segments.kmeans_assign: numeric_segments_sql.NEAREST_CENTRES,
    numeric_segments.numeric_prediction_export: numeric_segments_sql.PREDICTIONS,
    numeric_segments.kmeans_centroids: numeric_segments_sql.SEGMENT_CENTROIDS,
    numeric_segments.silhouette_by_cluster: numeric_segments_sql.SEGMENT_SILHOUETTES,
    numeric_segments.cluster_profile_numeric: numeric_segments_sql.SEGMENT_PROFILE,
    numeric_segments.deceased_cluster_profile: numeric_segments_sql.DECEASED_PROFILE,
    numeric_segments.cluster_flag_prevalence: numeric_segments_sql.FLAG_PREVALENCE,
    numeric_segments.segment_mix_by_municipality: numeric_segments_sql.SEGMENTS_BY_MUNICIPALITY,
    numeric_segments.segment_mix_by_month: numeric_segments_sql.SEGMENTS_BY_MONTH,
    numeric_segments.segment_migration: numeric_segments_sql.SEGMENT_MIGRATION,
    kmodes.best_k_cost: kmodes_sql.PRESET_COSTS,
    categorical_segments.kmodes_assign: categorical_segments_sql.NEAREST_MODES,
    categorical_segments.kmodes_modes: categorical_segments_sql.OBSERVED_MODES,
    categorical_segments.kmodes_cost: categorical_segments_sql.MODE_COSTS,
    categorical_segments.cluster_level_proportions: categorical_segments_sql.LEVEL_PROPORTIONS,
    categorical_segments.top_level_profile: categorical_segments_sql.TOP_LEVELS,
    categorical_segments.categorical_segment_outcomes: categorical_segments_sql.SEGMENT_OUTCOMES,
    categorical_segments.segment_crosstab: categorical_segments_sql.SEGMENT_CROSSTAB,
    categorical_segments.cramers_v_matrix: categorical_segments_sql.LABEL_ASSOCIATIONS,
    categorical_segments.prevalence_by_sex: categorical_segments_sql.PREVALENCE_BY_SEX,
    streams.stream_extract_ingest: files_sql.FILE_RECORDS,
    streams.stream_kmeans_scoring: streams_sql.SCORED_UPDATES,
    streams.stream_cluster_profile: streams_sql.UPDATE_PROFILE,
    streams.stream_kmodes_daily_cost: streams_sql.DAILY_COSTS,
    streams.stream_assignment_upsert: streams_sql.CURRENT_ASSIGNMENTS,
    embeddings.embedding_silhouette: embeddings_sql.LABEL_SILHOUETTES,
    embeddings.embedding_correlation: embeddings_sql.DIMENSION_CORRELATIONS,
    steps.row_count: steps_sql.CLEAN_COUNT,
    steps.preview_rows: steps_sql.FIRST_RECORDS,
    steps.select_columns: steps_sql.RAW_CATEGORIES,
    steps.parse_dates_multi: steps_sql.PARSED_DATES,
    steps.date_intervals: steps_sql.DAY_INTERVALS,
    steps.filter_date_order: steps_sql.ORDERED_DATES,
    steps.clean_numeric: steps_sql.PARSED_AGES,
    steps.filter_plausible_range: steps_sql.PLAUSIBLE_AGES,
    steps.flag_scores: steps_sql.FLAG_SCORES,
    steps.cast_columns: steps_sql.FEATURES_AS_DOUBLES,
    steps.cohort_select: steps_sql.DECEASED_COHORT,
    steps.drop_all_null_rows: steps_sql.MEASURED_CASES,
    steps.vector_assemble: steps_sql.FEATURE_VECTORS,
    steps.vector_split: steps_sql.LEADING_FEATURES,
    steps.attach_attributes: steps_sql.SEGMENTS_WITH_ATTRIBUTES,
    steps.prevalence_by_group: steps_sql.SEVERITY_BY_SECTOR,
}


@pytest.fixture(scope="module")
def comparisons(spark, registry, request):
    """Run the selected comparisons concurrently, since a single query leaves most cores idle."""
    module_tests = (
        item for item in request.session.items if item.module is request.module
    )
    selected_queries = dict.fromkeys(
        item.callspec.params["query"] for item in module_tests
    )

    def compare(query):
        registry.assert_matches(query(spark, registry.folder), REFERENCE_SQL[query])

    pool = ThreadPoolExecutor(4)
    yield {query: pool.submit(compare, query) for query in selected_queries}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("query", REFERENCE_SQL)
def test_query_matches_reference_sql(comparisons, query):
    comparisons[query].result()
