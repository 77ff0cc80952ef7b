"""Read delimited files with different delimiters and column orders into one DataFrame.

Spark's CSV reader takes one delimiter per scan and binds a schema by position, which silently reads
the wrong column from a reordered file. This module joins each line to its file's layout and uses
that to split and select fields. The plan does not grow with the number of files or layouts, large
files are split across tasks, and lines are not shuffled as long as the layouts can be broadcast.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, monotonically_increasing_id

from cohortscope.functions.sql import array, literal, to_aliased_columns
from cohortscope.operators.cleaning import add_pushdown_barrier
from cohortscope.operators.joins import lookup_join
from cohortscope.operators.numbering import add_sequential_id_from_blocks
from cohortscope.sources.headers import DELIMITERS, DelimitedFiles, column_position_expr
from cohortscope.sources.text_files import restore_bom_expr

ROW_ID = "rid"

# Matches a delimiter (placeholder #) and the next field. Enclosing quotes are stripped unless the
# field contains escaped quotes. Any text after the closing quote is also part of the field.
_FIELD_PATTERN = r'\#(?:"([^"]*+)"(?!")|("[^"]*+(?:""[^"]*+)++"))?+([^#]*+)'
# In a field that is still quoted, matches through the next quote or escaped quote pair.
_UP_TO_QUOTE_PATTERN = r'(?:(?<=\n)"|\G(?<="))([^"\n]*+)"("?)'
# The string comparison short-circuits the regex for nearly every line.
_HAS_CONTENT = r"(raw >= '!' OR raw NOT RLIKE '\\A[ \t]*+\r?\\z')"


def csv_scan_typed(
    files: DelimitedFiles, columns: Mapping[str, str], with_origin: bool = False
) -> DataFrame:
    """Read the files' records as ``file_id`` plus the requested string ``columns``.

    ``columns`` maps each output name to its header name. A value is null if the file lacks the
    column, the line has too few fields or the field is empty. ``with_origin`` adds the two source
    position columns that ``number_records`` uses to derive row IDs.
    """
    positions = array(column_position_expr(literal(name)) for name in columns.values())
    exprs = {
        name: f"nullif(get(fields, positions[{i}]), '')"
        for i, name in enumerate(columns)
    }
    if with_origin:
        exprs["source_block"] = "struct(file_id, part, block_start)"
        exprs["source_index"] = "source_index"
    return read_fields(files, positions=positions).select(
        "file_id", *to_aliased_columns(exprs)
    )


def number_records(records: DataFrame) -> DataFrame:
    """Add 1-based row IDs to a materialized scan in file and line order, regardless of splits."""
    return add_sequential_id_from_blocks(
        records, "source_block", "source_index", "source_block.file_id", ROW_ID
    )


def read_fields(files: DelimitedFiles, **dialect_exprs: str) -> DataFrame:
    """Read each record's ``fields`` and ``file_id``, plus ``dialect_exprs`` evaluated per file.

    A record is any line after the header that contains characters other than spaces and tabs.
    """
    dialect_exprs["mark"] = f"{literal(DELIMITERS)}[delimiter]"
    layouts = files.dialects.select(
        "path", "file_id", "part", "has_bom", *to_aliased_columns(dialect_exprs)
    )
    # Assign IDs after this filter and before the next so they are contiguous within a split.
    lines = files.text.lines.where(f"opens OR {_HAS_CONTENT}")
    lines = lines.withColumn("source_index", monotonically_increasing_id())
    lines = lookup_join(lines, layouts, ["path"], lookup_bytes=files.dialect_bytes)
    records = lines.where(f"NOT opens OR part > 0 AND (has_bom OR {_HAS_CONTENT})")
    records = records.withColumn(
        "line", expr(files.text.decoded(restore_bom_expr("has_bom")))
    )
    return add_pushdown_barrier(
        records.selectExpr("*", f"{_split_line()} AS fields"), ["fields"]
    )


def _split_line() -> str:
    """Build SQL to split ``line`` on ``mark``; lines with quotes become newline-delimited first."""
    simple_split = r"split(line, '\\' || mark)"
    pattern = f"replace({literal(_FIELD_PATTERN)}, '#', mark)"
    newline_delimited = rf"regexp_replace(mark || line, {pattern}, '\n$1$2$3')"
    unescaped = (
        f"regexp_replace({newline_delimited}, {literal(_UP_TO_QUOTE_PATTERN)}, '$1$2')"
    )
    unquoted = f"""IF(contains(line, '""'), {unescaped}, {newline_delimited})"""
    return rf"""IF(contains(line, '"'), split(substr({unquoted}, 2), '\n'), {simple_split})"""
