"""Queries that clean the raw registry and audit the effect of the cleaning rules."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from cohortscope import registry
from cohortscope.functions.checks import out_of_range
from cohortscope.operators import cleaning, joins, numbering, profiles
from cohortscope.operators.condense import count_combinations
from cohortscope.operators.selection import drop_all_null_rows
from cohortscope.plans import cases
from cohortscope.plans.updates import merge_case_updates
from cohortscope.registry import CASE_ID, CATEGORIES, FLAGS, INTERVALS, SCORES
from cohortscope.sources.sinks import write_table
from cohortscope.sources.tables import Tables
from cohortscope.workspace import new_folder, stage


def case_clean(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return typed cases that pass age and date validation, with day intervals and scores."""
    clean_df = cases.clean_cases(Tables(spark, tables_dir).records())
    return clean_df.select(CASE_ID, registry.AGE, *registry.DATES, *INTERVALS, *SCORES)


def rejected_cases(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write records that fail validation to a quarantine table, with the rejection reason."""
    output_dir = output_dir or new_folder(spark, "rejected")
    rejected_df = cases.rejected_cases(Tables(spark, tables_dir).records())
    return write_table(rejected_df, f"{output_dir}/rejected_cases")


def cleaning_funnel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count the records per state that are rejected, valid, deceased or need imputation."""
    return cases.cleaning_funnel(Tables(spark, tables_dir).records(), registry.STATE)


def date_parse_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report which raw values of the three date columns parse and which become null."""
    return cases.date_parse_audit(Tables(spark, tables_dir).records())


def age_parse_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report how each raw age value is parsed and whether the result is plausible."""
    return cases.age_parse_audit(Tables(spark, tables_dir).records())


def binarize_flags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Encode each record's twelve flags as 1, 0 or null, and sum them into two scores."""
    flags_df = Tables(spark, tables_dir).records().select(CASE_ID, *FLAGS)
    return cleaning.flag_scores(cleaning.binarize_flags(flags_df, FLAGS), SCORES)


def recode_categories(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Map each record's sex and flag codes to the catalog's standard labels."""
    tables = Tables(spark, tables_dir)
    codes_df = tables.records().select(CASE_ID, *registry.CODED_COLUMNS)
    return cleaning.recode_categories(
        codes_df, registry.CODED_COLUMNS, tables.catalog()
    )


def category_levels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the frequency of each distinct raw value of sex and the three conditions."""
    raw_counts_df = count_combinations(Tables(spark, tables_dir).records(), CATEGORIES)
    return profiles.category_levels(raw_counts_df, CATEGORIES)


def null_outliers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Nullify out-of-range day intervals and drop clean cases whose intervals are all null."""
    intervals_df = case_clean(spark, tables_dir).select(CASE_ID, *INTERVALS)
    outlier_exprs = (
        f"int({out_of_range(name, *registry.INTERVAL_BOUNDS)})" for name in INTERVALS
    )
    counted_df = cleaning.add_pushdown_barrier(
        intervals_df, list(INTERVALS)
    ).withColumn("n_blanked", expr(" + ".join(outlier_exprs)))
    return drop_all_null_rows(
        cases.nullify_interval_outliers(counted_df), list(INTERVALS)
    )


def cohort_join(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the features of clean cases with a death reported in any update."""
    tables = Tables(spark, tables_dir)
    features_df = cases.clean_cases(tables.records()).select(
        CASE_ID, *registry.FEATURE_COLUMNS
    )
    updates_df = cleaning.parse_dates_multi(
        tables.updates(), [registry.DEATH], registry.DATE_FORMATS
    )
    return joins.cohort_join(features_df, updates_df, CASE_ID, registry.DEATH)


def sequential_id(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Assign consecutive row numbers to the clean cases, ordered by case ID."""
    return numbering.add_sequential_id(
        stage(case_clean(spark, tables_dir).select(CASE_ID)), [CASE_ID]
    )


def case_updates_merge(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert each case's latest valid update and write the merged registry with the update IDs."""
    tables = Tables(spark, tables_dir)
    records_df = tables.records()
    merged_df = merge_case_updates(
        records_df, tables.updates(), output_dir or new_folder(spark, "merge")
    )
    return merged_df.select(
        CASE_ID, registry.UPDATE_ID, *records_df.drop(CASE_ID).columns
    )
