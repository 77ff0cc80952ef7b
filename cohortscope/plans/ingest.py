"""Load a directory of delimited case files into one raw table."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from cohortscope import registry
from cohortscope.errors import InputError
from cohortscope.functions.parsing import parse_identifier
from cohortscope.functions.sql import to_aliased_columns
from cohortscope.operators.selection import preview_rows
from cohortscope.sources.delimited import csv_scan_typed
from cohortscope.sources.headers import (
    DelimitedFiles,
    csv_dialect_detect,
    has_any_column_expr,
    missing_columns_expr,
    usable_files,
)
from cohortscope.sources.sinks import require_disjoint_dirs, write_table
from cohortscope.sources.text_files import DEFAULT_ENCODING

_TEXT_COLUMNS = (registry.SEX, *registry.NUMERIC_INPUTS)
_TEXT_SCHEMA = ", ".join(f"{column} string" for column in _TEXT_COLUMNS)
RAW_COLUMNS = (registry.CASE_ID, *_TEXT_COLUMNS)
RAW_SCHEMA = f"file_id bigint, {registry.CASE_ID} bigint, {_TEXT_SCHEMA}"


def to_header_names(columns: Sequence[str]) -> list[str]:
    """Convert ``columns`` to the uppercase header names used in source files."""
    return [column.upper() for column in columns]


EXPECTED_HEADERS = to_header_names(registry.NUMERIC_INPUTS)


def scan_case_files(
    files: DelimitedFiles,
    columns: Sequence[str] = RAW_COLUMNS,
    with_origin: bool = False,
) -> DataFrame:
    """Read records from the files, keeping all values as strings except the case ID."""
    header_by_column = dict(zip(columns, to_header_names(columns), strict=True))
    records = csv_scan_typed(files, header_by_column, with_origin)
    return records.withColumn(
        registry.CASE_ID, expr(parse_identifier(registry.CASE_ID))
    )


def build_file_status_report(
    files: DelimitedFiles, expected_headers: Sequence[str] = EXPECTED_HEADERS
) -> DataFrame:
    """Report each extract's ``path``, status (loaded or rejected) and missing columns."""
    return files.extracts.selectExpr(
        "file_id",
        "path",
        f"IF({has_any_column_expr(expected_headers)}, 'loaded', 'rejected') AS status",
        f"size({missing_columns_expr(expected_headers)}) AS n_missing",
        f"array_join({missing_columns_expr(expected_headers)}, ' ') AS missing",
    )


def select_files_with_columns(
    files: DelimitedFiles, columns: Sequence[str], file_kind: str
) -> DelimitedFiles:
    """Return files with all ``columns``; if none match, raise an error naming ``file_kind``."""
    headers = to_header_names(columns)
    matching_files = files.where(f"size({missing_columns_expr(headers)}) = 0")
    if matching_files.is_empty():
        raise InputError(f"no {file_kind} has all of the columns {', '.join(headers)}")
    return matching_files


def load_raw_table(
    files: DelimitedFiles,
    path: str,
    input_cols: Sequence[str] = registry.NUMERIC_INPUTS,
    with_origin: bool = False,
) -> DataFrame:
    """Overwrite the table at ``path`` with records from all files with any of ``input_cols``."""
    columns = list(dict.fromkeys([*RAW_COLUMNS, *input_cols]))
    matching_files = usable_files(files, to_header_names(input_cols))
    return write_table(scan_case_files(matching_files, columns, with_origin), path)


def ingest_case_files(
    spark: SparkSession,
    input_dir: str,
    table_path: str,
    encoding: str = DEFAULT_ENCODING,
) -> DataFrame:
    """Load ``input_dir`` into a raw table, preview five rows and return a per-extract report."""
    require_disjoint_dirs(spark, input_dir, table_path)
    files = csv_dialect_detect(spark, input_dir, encoding)
    aggs = {"n_rows": "count(*)", "n_with_edad": f"count({registry.AGE})"}
    table = load_raw_table(files, table_path)
    preview_rows(table).show()
    counts = table.groupBy("file_id").agg(*to_aliased_columns(aggs))
    return (
        build_file_status_report(files)
        .join(counts, "file_id", "left")
        .fillna(0, list(aggs))
    )
