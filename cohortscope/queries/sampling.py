"""Deterministic samples of the registry."""

from pyspark.sql import DataFrame, SparkSession

from cohortscope.operators import sampling
from cohortscope.operators.cleaning import recode_categories
from cohortscope.plans.cases import clean_cases
from cohortscope.plans.numeric import K_SAMPLE
from cohortscope.registry import AGE, CASE_ID, CATEGORIES, STATE
from cohortscope.sources.tables import Tables


def sample_fraction(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the 8% sample of clean cases used to select the number of clusters."""
    sample = sampling.sample_fraction(
        Tables(spark, tables_dir).records(), CASE_ID, *K_SAMPLE
    )
    return clean_cases(sample).select(CASE_ID, STATE, AGE)


def sample_target_size(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sample about 100,000 records with their raw categories, regardless of registry size."""
    categories = Tables(spark, tables_dir).records().select(CASE_ID, *CATEGORIES)
    return sampling.sample_target_size(categories, CASE_ID)


def sample_proportional(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sample about 100,000 records, proportionally stratified by label combination."""
    tables = Tables(spark, tables_dir)
    categories = tables.records().select(CASE_ID, *CATEGORIES)
    recoded = recode_categories(categories, CATEGORIES, tables.catalog())
    return sampling.sample_stratified(recoded, CASE_ID, CATEGORIES)
