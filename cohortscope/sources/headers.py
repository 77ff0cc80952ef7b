"""Detect the delimiter and column names of delimited files from their header lines."""

from collections.abc import Sequence
from dataclasses import dataclass, replace
from typing import Self

from pyspark.sql import DataFrame, SparkSession

from cohortscope.errors import InputError
from cohortscope.functions.sql import array, to_column_map, literal, struct
from cohortscope.operators.joins import estimate_broadcast_bytes
from cohortscope.sources.text_files import DEFAULT_ENCODING, TextFiles
from cohortscope.workspace import checkpoint

# Candidate delimiters, in tie-breaking priority order.
DELIMITERS = {"comma": ",", "semicolon": ";", "pipe": "|", "tab": "\t"}


@dataclass(frozen=True)
class DelimitedFiles:
    """Text files and their CSV dialects. Only files listed in ``dialects`` are included.

    ``dialects`` has the columns ``path``, ``file_id``, ``part`` and ``has_bom``, plus
    ``delimiter``, ``n_fields`` and the normalized ``names`` parsed from the extract's header.
    """

    text: TextFiles
    dialects: DataFrame
    dialect_bytes: int

    @property
    def extracts(self) -> DataFrame:
        """One dialect row per extract, regardless of its number of part files."""
        return self.dialects.where("part = 0")

    def where(self, condition: str) -> Self:
        """Return the files whose dialect matches ``condition``."""
        return replace(self, dialects=self.dialects.where(condition))

    def is_empty(self) -> bool:
        """Return True if there are no files."""
        return self.dialects.isEmpty()


def csv_dialect_detect(
    spark: SparkSession, paths: str | Sequence[str], encoding: str = DEFAULT_ENCODING
) -> DelimitedFiles:
    """Detect the CSV dialect of each file under ``paths`` from its header line.

    Selects the delimiter that yields the most fields, ignoring delimiters inside double quotes.
    """
    text = TextFiles(
        spark, [paths] if isinstance(paths, str) else sorted(set(paths)), encoding
    )
    header = f"max(IF(part = 0, {text.decoded('first_line')}, NULL)) OVER (PARTITION BY file_id)"
    parts = text.parts().selectExpr(
        "path", "file_id", "part", "has_bom", f"{header} AS header"
    )
    dialects = checkpoint(_with_column_names(parts))
    return DelimitedFiles(text, dialects, estimate_broadcast_bytes(dialects))


def csv_header_normalize(files: DelimitedFiles) -> DataFrame:
    """Return one row per extract and header field: ``file_id``, zero-based ``pos`` and ``name``."""
    return files.extracts.selectExpr("file_id", "posexplode(names) AS (pos, name)")


def schema_reconcile(files: DelimitedFiles, expected: Sequence[str]) -> DataFrame:
    """Report each expected column's presence and position per extract; raise if none is found."""
    usable_files(files, expected)
    return files.extracts.selectExpr(
        "*", f"explode({literal(expected)}) AS wanted"
    ).selectExpr(
        "file_id",
        "wanted",
        "array_contains(names, wanted) AS present",
        f"{column_position_expr('wanted')} AS pos",
        f"{has_any_column_expr(expected)} AS file_usable",
    )


def usable_files(files: DelimitedFiles, expected: Sequence[str]) -> DelimitedFiles:
    """Return the files with at least one expected column; raise if there are none."""
    usable = files.where(has_any_column_expr(expected))
    if usable.is_empty():
        raise InputError(f"no input file has any of the columns {', '.join(expected)}")
    return usable


def has_any_column_expr(expected: Sequence[str]) -> str:
    """Build a SQL predicate for files with any expected column (case- and accent-sensitive)."""
    return f"arrays_overlap(names, {literal(expected)})"


def missing_columns_expr(expected: Sequence[str]) -> str:
    """Build a SQL expression listing the expected columns missing from a file."""
    return f"array_except({literal(expected)}, names)"


def column_position_expr(name_expr: str) -> str:
    """Build a SQL expression for the first header index of ``name_expr``, or null if absent."""
    return f"int(nullif(array_position(names, {name_expr}), 0) - 1)"


def _with_column_names(files: DataFrame) -> DataFrame:
    """Parse the header with the delimiter that yields the most fields; break ties by priority."""
    splits = {
        name: _split_outside_quotes(delimiter) for name, delimiter in DELIMITERS.items()
    }
    candidates = array(
        struct(
            n=f"size({split})",
            priority=literal(-index),
            name=literal(name),
            fields=split,
        )
        for index, (name, split) in enumerate(splits.items())
    )
    padding = literal(" \t")
    outer_quotes = literal(r'\A"|"\z')
    cleaned = f"regexp_replace(btrim(field, {padding}), {outer_quotes}, '')"
    dialect_exprs = {
        "delimiter": "best.name",
        "n_fields": "best.n",
        "names": f"transform(best.fields, field -> {cleaned})",
    }
    best_split_df = files.selectExpr("*", f"array_max({candidates}) AS best")
    return best_split_df.withColumns(to_column_map(dialect_exprs)).drop(
        "header", "best"
    )


def _split_outside_quotes(delimiter: str) -> str:
    field_pattern = rf'[{delimiter}]((?:"[^"]*+"?+|[^"{delimiter}]++)*+)'
    return (
        f"regexp_extract_all({literal(delimiter)} || header, {literal(field_pattern)})"
    )
