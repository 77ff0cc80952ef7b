"""Transcode files of unknown encoding, line endings and compression to uncompressed UTF-8."""

from pyspark.sql import DataFrame, SparkSession

from cohortscope.errors import InputError
from cohortscope.functions.sql import to_aliased_columns
from cohortscope.operators.joins import lookup_join
from cohortscope.sources.archive import partition_lines
from cohortscope.sources.sinks import require_disjoint_dirs, write_partitioned_text
from cohortscope.sources.text_files import (
    TextFiles,
    decode,
    restore_bom_expr,
    strip_trailing_cr_expr,
)
from cohortscope.workspace import checkpoint

# The first two bytes of a gzip file.
_GZIP_MAGIC = "X'1F8B'"


def transcode_files(spark: SparkSession, input_dir: str, output_dir: str) -> DataFrame:
    """Transcode each extract to ``copies/file_id=N`` and report its source format and statistics.

    An extract is decoded as UTF-8 if all its bytes are valid UTF-8, otherwise as Latin-1. The
    output is uncompressed, has any leading BOM removed and CRLF converted to LF, and ends in LF.
    ``n_lines``, ``n_chars`` and the distinct ``non_ascii`` characters are computed from the output.
    Rerunning overwrites the output. Compressed files must have the matching file extension.
    """
    require_disjoint_dirs(spark, input_dir, output_dir)
    files = TextFiles(spark, [input_dir])
    parts = checkpoint(files.parts())
    if misnamed_gzip := parts.where(
        f"startswith(binary(first_line), {_GZIP_MAGIC})"
    ).first():
        raise InputError(f"{misnamed_gzip.path} is gzipped; give it the ending .gz")
    lines = lookup_join(
        files.lines, parts.select("path", "file_id", "part", "has_bom"), ["path"]
    )
    encoding_agg = {"encoding": "IF(bool_and(is_valid_utf8(raw)), 'utf-8', 'latin-1')"}
    encodings = checkpoint(
        lines.groupBy("file_id").agg(*to_aliased_columns(encoding_agg))
    )

    line_expr = strip_trailing_cr_expr(restore_bom_expr("has_bom AND part > 0"))
    transcoded = lookup_join(lines, encodings, ["file_id"]).selectExpr(
        "file_id",
        "struct(part, block_start, index) AS line_no",
        f"IF(encoding = 'utf-8', {line_expr}, {decode(line_expr, 'latin-1')}) AS line_text",
    )
    copies_dir = f"{output_dir}/copies"
    write_partitioned_text(partition_lines(transcoded), copies_dir, "file_id")

    line_end_expr = r"IF(endswith(first_line, '\r'), 'crlf', 'lf') AS line_end"
    formats = parts.where("part = 0").selectExpr(
        "file_id", "path", "compression", line_end_expr
    )
    formats = formats.join(encodings, "file_id", "left").fillna("utf-8", "encoding")
    formats = formats.select("file_id", "path", "compression", "encoding", "line_end")
    report = formats.join(
        _summarize_contents(TextFiles(spark, [copies_dir])), "file_id", "left"
    )
    return checkpoint(report.fillna({"n_lines": 0, "n_chars": 0, "non_ascii": ""}))


def _summarize_contents(files: TextFiles) -> DataFrame:
    lines = lookup_join(
        files.lines, files.parts().select("path", "file_id", "has_bom"), ["path"]
    )
    lines = lines.selectExpr("file_id", f"{restore_bom_expr('has_bom')} AS line")
    non_ascii_expr = r"array_distinct(regexp_extract_all(line, '[^\\x00-\\x7F]', 0))"
    exploded = lines.selectExpr(
        "*", f"posexplode_outer({non_ascii_expr}) AS (place, symbol)"
    )
    once_per_line = "FILTER (WHERE coalesce(place, 0) = 0)"
    symbol_aggs = {
        "n_lines": f"count(*) {once_per_line}",
        "n_chars": f"sum(length(line)) {once_per_line}",
    }
    file_aggs = {
        "n_lines": "sum(n_lines)",
        "n_chars": "sum(n_chars)",
        "non_ascii": "array_join(sort_array(collect_list(symbol)), '')",
    }
    symbol_stats = exploded.groupBy("file_id", "symbol").agg(
        *to_aliased_columns(symbol_aggs)
    )
    return symbol_stats.groupBy("file_id").agg(*to_aliased_columns(file_aggs))
