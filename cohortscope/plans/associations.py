"""Association reports for categorical variables: Cramér's V and condition prevalence by sex."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from cohortscope.errors import InputError
from cohortscope.operators.association import cramers_v_matrix
from cohortscope.operators.cleaning import (
    Catalog,
    binarize_flags,
    recode_categories,
    recode_listed,
)
from cohortscope.operators.condense import collapse_to_weighted
from cohortscope.operators.profiles import prevalence_by_group
from cohortscope.plans.ingest import (
    select_files_with_columns,
    build_file_status_report,
    to_header_names,
    scan_case_files,
)
from cohortscope.registry import CASE_ID, CATEGORIES, FLAGS, SEX
from cohortscope.sources.headers import csv_dialect_detect
from cohortscope.sources.sinks import (
    read_csv,
    require_disjoint_dirs,
    write_csv,
    write_report,
)
from cohortscope.sources.text_files import DEFAULT_ENCODING
from cohortscope.workspace import run_concurrently


class AssociationReports(NamedTuple):
    """The association reports, read back from their CSV output."""

    cramers_v: DataFrame
    prevalence: DataFrame


def report_file_associations(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    catalog: Catalog,
    variables: Sequence[str] = CATEGORIES,
    encoding: str = DEFAULT_ENCODING,
) -> AssociationReports:
    """Write association reports for the union of all delimited files that contain every variable.

    Skipped files are listed in ``files_left_out``.
    """
    if SEX not in variables or set(variables).isdisjoint(FLAGS):
        raise InputError(f"the variables must include {SEX} and a flag")
    require_disjoint_dirs(spark, input_dir, output_dir)
    files = csv_dialect_detect(spark, input_dir, encoding)
    skipped_files = (
        build_file_status_report(files, to_header_names(variables))
        .where("n_missing > 0")
        .drop("status")
    )
    write_csv(skipped_files, f"{output_dir}/files_left_out")
    records = scan_case_files(
        select_files_with_columns(files, variables, "file"), [CASE_ID, *variables]
    )
    return write_associations(
        collapse_to_weighted(records, variables), catalog, variables, output_dir
    )


def write_associations(
    raw_patterns: DataFrame, catalog: Catalog, variables: Sequence[str], output_dir: str
) -> AssociationReports:
    """Write ``cramers_v`` for the recoded variables and ``prevalence_by_sex`` for the flags."""
    spark = raw_patterns.sparkSession

    def write_and_reload(report: DataFrame, name: str) -> DataFrame:
        write_report(report, f"{output_dir}/{name}", *report.columns[:2])
        return read_csv(spark, f"{output_dir}/{name}", report.schema)

    recoded = recode_listed(raw_patterns, variables, catalog)
    flags = [variable for variable in variables if variable in FLAGS]
    reports = run_concurrently(
        spark,
        lambda: write_and_reload(cramers_v_matrix(recoded, variables), "cramers_v"),
        lambda: write_and_reload(
            prevalence_by_sex(raw_patterns, catalog, flags), "prevalence_by_sex"
        ),
    )
    return AssociationReports(*reports)


def prevalence_by_sex(
    records: DataFrame, catalog: Catalog, flags: Sequence[str]
) -> DataFrame:
    """Compute the prevalence of each raw flag by sex label, excluding unknown flag values."""
    binarized = binarize_flags(recode_categories(records, [SEX], catalog), flags)
    return prevalence_by_group(binarized, SEX, flags)
