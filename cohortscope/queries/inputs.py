"""Input helpers shared across queries. Each parses the raw records only once."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from cohortscope import registry
from cohortscope.operators.cleaning import recode_categories
from cohortscope.operators.condense import collapse_to_weighted, count_combinations
from cohortscope.operators.scaling import Standardizer, fit_standardizer
from cohortscope.operators.segmenter import NumericSegmenter
from cohortscope.plans.cases import clean_cases
from cohortscope.registry import CASE_ID, CATEGORIES, FEATURE_COLUMNS, UPDATE_ID
from cohortscope.sources.archive import restore_files
from cohortscope.sources.tables import Tables
from cohortscope.workspace import new_folder, stage


def restore_extracts(tables: Tables) -> str:
    """Restore the archived extracts as files in the shared workspace and return their directory."""
    extracts_dir = new_folder(tables.spark, "extracts")
    restore_files(tables.read("extract_lines"), extracts_dir)
    return extracts_dir


def load_case_points(
    tables: Tables, columns: Sequence[str] = FEATURE_COLUMNS
) -> DataFrame:
    """Group clean cases by ``columns`` into weighted points, for aggregate-only queries."""
    return collapse_to_weighted(clean_cases(tables.records()), columns)


def load_cases_and_points(
    tables: Tables, columns: Sequence[str] = FEATURE_COLUMNS
) -> tuple[DataFrame, DataFrame]:
    """Return the clean cases (ID and ``columns``) and their weighted feature points."""
    cases_df = stage(clean_cases(tables.records()).select(CASE_ID, *columns))
    return cases_df, collapse_to_weighted(cases_df, FEATURE_COLUMNS)


def distinct_clean_updates(tables: Tables) -> DataFrame:
    """Return the deduplicated IDs and features of updates that pass validation."""
    return (
        clean_cases(tables.updates())
        .select(UPDATE_ID, CASE_ID, *FEATURE_COLUMNS)
        .distinct()
    )


def fit_case_standardizer(points_df: DataFrame) -> Standardizer:
    """Fit a standardizer on the four features. Empty input yields empty reports, not an error."""
    return fit_standardizer(points_df, registry.FEATURES, min_features=0)


def standardize_points(points_df: DataFrame) -> DataFrame:
    """Fit a standardizer on ``points_df`` and apply it to the same data."""
    return fit_case_standardizer(points_df).transform(points_df)


def build_preset_segmenter(tables: Tables, points_df: DataFrame) -> NumericSegmenter:
    """Build a segmenter from the four preset centroids, with scaling fitted on ``points_df``."""
    return NumericSegmenter(fit_case_standardizer(points_df), tables.centres())


def assign_preset_segments(tables: Tables, points_df: DataFrame) -> DataFrame:
    """Standardize ``points_df`` and assign each row to the nearest of the four preset centroids."""
    return build_preset_segmenter(tables, points_df).transform(points_df)


def load_label_patterns(
    tables: Tables, columns: Sequence[str] = CATEGORIES
) -> DataFrame:
    """Group all records into weighted label combinations, recoding each raw combination once."""
    raw_counts_df = count_combinations(tables.records(), columns)
    return collapse_to_weighted(
        recode_categories(raw_counts_df, columns, tables.catalog()), columns
    )
