"""Queries that inspect and ingest delimited case files from upstream sources."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import col, count_if

from cohortscope import registry
from cohortscope.functions.sql import literal
from cohortscope.operators.scaling import MIN_FEATURES
from cohortscope.operators.statistics import column_diagnostics
from cohortscope.plans.cases import clean_cases, nullify_interval_outliers
from cohortscope.plans.ingest import (
    EXPECTED_HEADERS,
    to_header_names,
    ingest_case_files,
    scan_case_files,
)
from cohortscope.queries.inputs import restore_extracts
from cohortscope.sources import headers, inferred
from cohortscope.sources.tables import Tables
from cohortscope.workspace import new_folder


def csv_dialect_detect(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Detect each file's delimiter, its field count and whether it has a byte order mark."""
    extracts_df = _load_delimited_files(spark, tables_dir).extracts
    return extracts_df.select("file_id", "delimiter", "n_fields", "has_bom")


def csv_header_normalize(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each file's column names by position, stripped of outer whitespace and quotes."""
    return headers.csv_header_normalize(_load_delimited_files(spark, tables_dir))


def schema_reconcile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Check each file for the sixteen expected columns, to find missing ones before loading."""
    return headers.schema_reconcile(
        _load_delimited_files(spark, tables_dir), EXPECTED_HEADERS
    )


def csv_scan_typed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Read all usable files into a common schema, matching columns by name."""
    return scan_case_files(
        headers.usable_files(_load_delimited_files(spark, tables_dir), EXPECTED_HEADERS)
    )


def csv_scan_inferred(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The narrowest type that fits each column of each comma-separated file.

    ``InferredFiles.records`` reads any of the files in these types.
    """
    comma_files = _load_delimited_files(spark, tables_dir).where("delimiter = 'comma'")
    return inferred.csv_scan_inferred(comma_files).columns


def bronze_ingest(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load all files into one raw Parquet table and return a per-file ingestion report."""
    output_dir = output_dir or new_folder(spark, "ingest")
    input_dir = restore_extracts(Tables(spark, tables_dir))
    return ingest_case_files(spark, input_dir, f"{output_dir}/raw").drop(
        "path", "missing"
    )


def usable_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report each file's features with non-null values and whether it has enough for clustering.

    Scores default to zero in a file with no flag columns, so they are treated as missing.
    """
    files = _load_delimited_files(spark, tables_dir).where(
        headers.has_any_column_expr(EXPECTED_HEADERS)
    )
    cases_df = nullify_interval_outliers(clean_cases(scan_case_files(files)))
    counts_df = column_diagnostics(cases_df, registry.FEATURE_COLUMNS, by=["file_id"])
    expected_df = files.extracts.selectExpr(
        "file_id",
        f"{headers.has_any_column_expr(to_header_names(registry.FLAGS))} AS has_flags",
        f"explode({literal(registry.FEATURE_COLUMNS)}) AS feature",
    )
    is_reported = (
        f"has_flags OR NOT array_contains({literal(list(registry.SCORES))}, feature)"
    )
    features_df = expected_df.join(
        counts_df, ["file_id", "feature"], "left"
    ).selectExpr(
        "file_id",
        "feature",
        f"IF({is_reported}, coalesce(n_values, 0L), 0L) AS n_values",
    )
    n_usable = count_if("kept").over(Window.partitionBy("file_id"))
    flagged_df = features_df.withColumn("kept", col("n_values") > 0)
    return flagged_df.withColumn("can_cluster", n_usable >= MIN_FEATURES)


def _load_delimited_files(
    spark: SparkSession, tables_dir: str
) -> headers.DelimitedFiles:
    return headers.csv_dialect_detect(
        spark, restore_extracts(Tables(spark, tables_dir))
    )
