"""Individual preprocessing steps applied to the registry, for inspecting each in isolation."""

from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession

from cohortscope import registry
from cohortscope.operators import (
    cleaning,
    condense,
    joins,
    profiles,
    scaling,
    selection,
)
from cohortscope.operators.prototypes import CLUSTER
from cohortscope.plans.cases import clean_cases, parse_cases
from cohortscope.queries.inputs import load_cases_and_points, fit_case_standardizer
from cohortscope.queries.numeric_segments import kmeans_assign
from cohortscope.registry import ADMISSION, AGE, CASE_ID, DATES, ONSET, SCALED_COLUMNS
from cohortscope.sources.tables import Tables
from cohortscope.workspace import stage


def row_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the number of clean cases, used to derive sampling rates."""
    return condense.row_count(clean_cases(Tables(spark, tables_dir).records()))


def preview_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the five records with the lowest IDs, to check that the table is readable."""
    return selection.preview_rows(
        Tables(spark, tables_dir).records(), order_by=[CASE_ID]
    )


def select_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Select the raw input columns for categorical segmentation, failing if any are missing."""
    records = Tables(spark, tables_dir).records()
    return selection.select_columns(records, [CASE_ID, *registry.CATEGORIES])


def parse_dates_multi(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parse the three date columns using the accepted formats, without validation."""
    raw_dates = Tables(spark, tables_dir).records().select(CASE_ID, *DATES)
    return cleaning.parse_dates_multi(raw_dates, DATES, registry.DATE_FORMATS)


def date_intervals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute signed day intervals between onset, admission and death, without validation."""
    dates = parse_dates_multi(spark, tables_dir)
    return cleaning.date_intervals(dates, registry.INTERVALS).drop(*DATES)


def filter_date_order(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply only the date order check, dropping records whose onset is after admission."""
    dates = parse_dates_multi(spark, tables_dir).drop(registry.DEATH)
    return selection.filter_date_order(
        cleaning.add_pushdown_barrier(dates, DATES[:2]), ONSET, ADMISSION
    )


def clean_numeric(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parse each record's age as a number, without validation."""
    return cleaning.clean_numeric(
        Tables(spark, tables_dir).records().select(CASE_ID, AGE), [AGE]
    )


def filter_plausible_range(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply only the age range check and return the records that pass."""
    ages = cleaning.add_pushdown_barrier(clean_numeric(spark, tables_dir), [AGE])
    return selection.filter_plausible_range(ages, AGE, *registry.AGE_BOUNDS)


def flag_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute each record's comorbidity and severity scores, without validation."""
    return parse_cases(Tables(spark, tables_dir).records()).select(
        CASE_ID, *registry.SCORES
    )


def cast_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cast the clean cases' four features to double, for tools that expect a numeric matrix."""
    cases = clean_cases(Tables(spark, tables_dir).records())
    features = cases.select(CASE_ID, *registry.FEATURE_COLUMNS)
    return cleaning.cast_columns(features, registry.FEATURE_COLUMNS, "double")


def cohort_select(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the clean cases in the deceased cohort with their profile measures."""
    cases = clean_cases(Tables(spark, tables_dir).records())
    return selection.cohort_select(cases, registry.DEATH).select(
        CASE_ID, *registry.MEASURES
    )


def drop_all_null_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Drop clean cases whose age and admission delay are both null before imputation."""
    columns = [AGE, registry.ADMISSION_DELAY]
    cases = clean_cases(Tables(spark, tables_dir).records()).select(CASE_ID, *columns)
    return selection.drop_all_null_rows(cases, columns)


def drop_all_null_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the clean cases' features, dropping columns that are entirely null."""
    cases = clean_cases(Tables(spark, tables_dir).records())
    features = stage(cases.select(CASE_ID, *registry.FEATURE_COLUMNS))
    return selection.drop_all_null_columns(features, registry.FEATURE_COLUMNS)


def vector_assemble(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each clean case's scaled MLlib feature vector as an array."""
    vectors = _feature_vectors(Tables(spark, tables_dir))
    return vectors.withColumn("features", vector_to_array("features"))


def vector_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Extract the first two feature vector elements, for plotting age against admission delay."""
    vectors = _feature_vectors(Tables(spark, tables_dir))
    return scaling.vector_split(vectors, "features", SCALED_COLUMNS[:2]).drop(
        "features"
    )


def attach_attributes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Join each clean case's preset segment to its state, sector and patient type."""
    predictions = kmeans_assign(spark, tables_dir).select(CASE_ID, CLUSTER)
    records = Tables(spark, tables_dir).records()
    attributes = records.select(
        CASE_ID, registry.STATE, registry.SECTOR, "tipo_paciente"
    )
    return joins.join_attributes(predictions, attributes, CASE_ID)


def prevalence_by_group(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute severity flag prevalence by provider sector, excluding unknown values."""
    group = registry.SECTOR
    flags = registry.SEVERITY_FLAGS
    raw_counts = condense.count_combinations(
        Tables(spark, tables_dir).records(), [group, *flags]
    )
    return profiles.prevalence_by_group(
        cleaning.binarize_flags(raw_counts, flags), group, flags
    )


def _feature_vectors(tables: Tables) -> DataFrame:
    cases, points = load_cases_and_points(tables)
    return fit_case_standardizer(points).to_vector(cases).select(CASE_ID, "features")
