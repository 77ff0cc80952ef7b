"""Numeric feature queries: diagnostics, imputation, scaling and PCA."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when

from cohortscope import registry
from cohortscope.functions.sql import quoted
from cohortscope.operators import association, scaling, statistics
from cohortscope.operators.condense import collapse_to_weighted
from cohortscope.operators.projection import AXES, fit_projection
from cohortscope.operators.selection import cohort_select
from cohortscope.plans.cases import clean_cases, nullify_interval_outliers
from cohortscope.queries.inputs import (
    load_case_points,
    load_cases_and_points,
    distinct_clean_updates,
    standardize_points,
    fit_case_standardizer,
)
from cohortscope.registry import CASE_ID, FEATURE_COLUMNS, MEASURES, SCALED_COLUMNS
from cohortscope.small_tables import create_local_df
from cohortscope.sources.tables import Tables
from cohortscope.workspace import new_folder, stage

MEDIAN_RANK_ERROR = 0.001


def column_diagnostics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each feature's row count, non-null count and mean, for all and deceased cases."""
    all_cases_df, deceased_df = (
        statistics.column_diagnostics(
            nullify_interval_outliers(points_df), FEATURE_COLUMNS
        ).select(lit(cohort).alias("cohort"), "*")
        for cohort, points_df in _features_by_cohort(Tables(spark, tables_dir)).items()
    )
    return all_cases_df.union(deceased_df)


def impute_median(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each clean case's age and admission delay alongside median-imputed copies."""
    columns = [registry.AGE, registry.ADMISSION_DELAY]
    cases_df = nullify_interval_outliers(
        clean_cases(Tables(spark, tables_dir).records())
    )
    numeric_df = cases_df.select(
        CASE_ID, *[col(column).cast("double") for column in columns]
    )
    return scaling.impute_median(stage(numeric_df), columns)


def median_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate the median of each numeric case column within a relative rank error of 0.001."""
    points_df = nullify_interval_outliers(
        load_case_points(Tables(spark, tables_dir), MEASURES)
    )
    value_exprs = {column: quoted(column) for column in MEASURES}
    stats_by_column = statistics.compute_imputation_stats(
        points_df, value_exprs, MEDIAN_RANK_ERROR
    )
    rows = [
        (column, stats.n_values, stats.median)
        for column, stats in stats_by_column.items()
    ]
    return create_local_df(
        spark, rows, "feature string, n_values bigint, median double"
    )


def standardize_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Standardize each clean case's four features after nullifying outliers and imputing nulls."""
    cases_df, points_df = load_cases_and_points(Tables(spark, tables_dir))
    standardizer = scaling.fit_standardizer(points_df, registry.FEATURES)
    return standardizer.transform(cases_df).select(CASE_ID, *SCALED_COLUMNS)


def prep_model_fit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each feature's fitted median, mean and standard deviation for both cohorts."""
    rows = [
        (cohort, column, stats.median, stats.mean, stats.stddev)
        for cohort, points_df in _features_by_cohort(Tables(spark, tables_dir)).items()
        for column, stats in zip(
            FEATURE_COLUMNS, fit_case_standardizer(points_df).statistics, strict=True
        )
    ]
    schema = "cohort string, feature string, median double, mean double, stddev double"
    return create_local_df(spark, rows, schema)


def prep_model_apply(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit a standardizer on the registry, save and reload it, and apply it to the update feed."""
    tables = Tables(spark, tables_dir)
    model_dir = f"{output_dir or new_folder(spark, 'scaling')}/preparation"
    fit_case_standardizer(load_case_points(tables)).save(spark, model_dir)
    scaled_df = scaling.Standardizer.load(spark, model_dir).transform(
        distinct_clean_updates(tables)
    )
    return scaled_df.select(registry.UPDATE_ID, CASE_ID, *SCALED_COLUMNS)


def correlation_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute pairwise Pearson correlations to identify redundant features."""
    points_df = nullify_interval_outliers(load_case_points(Tables(spark, tables_dir)))
    return association.correlation_matrix(points_df, FEATURE_COLUMNS)


def pca_loadings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the loadings and explained variance of the first two principal components."""
    points_df = standardize_points(load_case_points(Tables(spark, tables_dir)))
    return fit_projection(points_df, SCALED_COLUMNS).loadings(spark)


def project_2d(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Project each clean case onto the first two principal components."""
    cases_df, points_df = load_cases_and_points(Tables(spark, tables_dir))
    standardizer = fit_case_standardizer(points_df)
    projection = fit_projection(standardizer.transform(points_df), SCALED_COLUMNS)
    return projection.transform(standardizer.transform(cases_df)).select(CASE_ID, *AXES)


def _features_by_cohort(tables: Tables) -> dict[str, DataFrame]:
    """Return the weighted feature points of each cohort, computed in a single pass."""
    is_deceased = when(col(registry.DEATH).isNotNull(), True)
    cases_df = clean_cases(tables.records()).withColumn(registry.DEATH, is_deceased)
    points_df = collapse_to_weighted(cases_df, [*FEATURE_COLUMNS, registry.DEATH])
    return {
        cohort: cohort_select(points_df, column)
        for cohort, column in registry.COHORT_FILTER_COLUMNS.items()
    }
