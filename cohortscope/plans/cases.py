"""Parse and validate raw case records. The row-level transformations also support streaming."""

from pyspark.sql import DataFrame

from cohortscope import registry
from cohortscope.functions.checks import out_of_order, out_of_range
from cohortscope.functions.parsing import detect_date_format, parse_date, parse_number
from cohortscope.functions.sql import to_column_map, literal, to_aliased_columns
from cohortscope.operators import cleaning
from cohortscope.operators.condense import count_combinations
from cohortscope.operators.profiles import level_counts
from cohortscope.operators.selection import filter_date_order, filter_plausible_range
from cohortscope.registry import ADMISSION, AGE, AGE_BOUNDS, DATE_FORMATS, DEATH, ONSET

_CHECKED_COLUMNS = (AGE, ONSET, ADMISSION)
_REJECTION_RULES = {
    "bad_age": out_of_range(AGE, *AGE_BOUNDS),
    "bad_date_order": out_of_order(ONSET, ADMISSION),
}
PASSES_CHECKS = f"NOT ({' OR '.join(_REJECTION_RULES.values())})"


def parse_cases(records: DataFrame) -> DataFrame:
    """Parse age, dates and flags, and add the day intervals and scores. No rows are dropped.

    Other columns pass through, and missing input columns are treated as all null. Spark only
    parses the columns that are used downstream.
    """
    missing_cols = set(registry.NUMERIC_INPUTS).difference(records.columns)
    cases = records.withColumns(
        to_column_map(dict.fromkeys(sorted(missing_cols), "string(NULL)"))
    )
    cases = cleaning.clean_numeric(cases, [AGE])
    cases = cleaning.parse_dates_multi(cases, [ONSET, ADMISSION], DATE_FORMATS)
    cases = cleaning.add_pushdown_barrier(cases, _CHECKED_COLUMNS)
    cases = cleaning.parse_dates_multi(cases, [DEATH], DATE_FORMATS)
    cases = cleaning.binarize_flags(cases, registry.FLAGS)
    cases = cleaning.date_intervals(cases, registry.INTERVALS)
    return cleaning.flag_scores(cases, registry.SCORES)


def clean_cases(records: DataFrame) -> DataFrame:
    """Parse cases and drop those with an implausible age or an onset after admission."""
    valid_age_cases = filter_plausible_range(parse_cases(records), AGE, *AGE_BOUNDS)
    return filter_date_order(valid_age_cases, ONSET, ADMISSION)


def nullify_interval_outliers(cases: DataFrame) -> DataFrame:
    """Set out-of-range values to null in the day interval columns present in ``cases``."""
    interval_cols = [column for column in cases.columns if column in registry.INTERVALS]
    return cleaning.null_outliers(cases, interval_cols, *registry.INTERVAL_BOUNDS)


def rejected_cases(records: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Return the records that ``clean_cases`` drops, with their failed checks and raw values."""
    with_raw_values = records.selectExpr(
        "*", f"struct({', '.join(_CHECKED_COLUMNS)}) AS as_written"
    )
    rejected = parse_cases(with_raw_values).where(f"NOT {PASSES_CHECKS}")
    return rejected.select(
        *passthrough_cols,
        registry.CASE_ID,
        *to_aliased_columns(_REJECTION_RULES),
        "as_written.*",
    )


def cleaning_funnel(records: DataFrame, group_col: str) -> DataFrame:
    """Count raw, rejected, clean and deceased records, and those needing imputation, per group."""
    bad_age, bad_date_order = _REJECTION_RULES.values()
    null_checks = [
        f"{feature.trusted} IS NULL"
        for feature in registry.FEATURES
        if feature.column not in registry.SCORES
    ]
    conditions = {
        "n_raw": "true",
        "n_bad_age": bad_age,
        "n_bad_date_order": f"NOT {bad_age} AND {bad_date_order}",
        "n_clean": PASSES_CHECKS,
        "n_deceased": f"{PASSES_CHECKS} AND {DEATH} IS NOT NULL",
        "n_to_fill": f"{PASSES_CHECKS} AND ({' OR '.join(null_checks)})",
    }
    counts = {name: f"count_if({condition})" for name, condition in conditions.items()}
    return parse_cases(records).groupBy(group_col).agg(*to_aliased_columns(counts))


def date_parse_audit(records: DataFrame) -> DataFrame:
    """List distinct raw values per date column, with count, format and parsed date, if any."""
    return level_counts(records, registry.DATES).selectExpr(
        "variable AS field",
        "level AS raw_text",
        f"{detect_date_format('level', DATE_FORMATS)} AS date_format",
        f"{parse_date('level', DATE_FORMATS)} AS parsed",
        "n",
    )


def age_parse_audit(records: DataFrame) -> DataFrame:
    """List each distinct raw age with its count, parsed value and validation status."""
    checks = {
        "missing": "raw_text IS NULL",
        "unreadable": f"{AGE} IS NULL",
        "implausible": _REJECTION_RULES["bad_age"],
    }
    when_clauses = " ".join(
        f"WHEN {condition} THEN {literal(status)}"
        for status, condition in checks.items()
    )
    value_counts = count_combinations(records, [AGE], "n").withColumnRenamed(
        AGE, "raw_text"
    )
    parsed = value_counts.selectExpr("*", f"{parse_number('raw_text')} AS {AGE}")
    return parsed.selectExpr(
        "raw_text", AGE, f"CASE {when_clauses} ELSE 'ok' END AS verdict", "n"
    )
