"""Schema inference for files without a declared schema.

Spark's built-in inference produces one schema per scan. This module infers one schema per file, in
a single pass over all files and without sampling.
"""

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame

from cohortscope.errors import InputError
from cohortscope.functions.parsing import DECIMAL_PATTERN, ISO_DATE, matches, parse_date
from cohortscope.functions.sql import literal, to_aliased_columns
from cohortscope.small_tables import collect_bounded
from cohortscope.sources.delimited import read_fields
from cohortscope.sources.headers import DelimitedFiles, csv_header_normalize
from cohortscope.sources.text_files import as_pattern
from cohortscope.workspace import checkpoint

# One bit flag per type, narrowest first. A column gets the first type that fits all its values.
_INT, _BIGINT, _DOUBLE, _DATE = 1, 2, 4, 8
_TYPE_NAMES = {_INT: "int", _BIGINT: "bigint", _DOUBLE: "double", _DATE: "date"}


@dataclass(frozen=True)
class InferredFiles:
    """Delimited files and their inferred schemas.

    ``columns`` contains ``file_id``, ``pos``, ``name``, ``data_type`` and ``n_values``.
    """

    files: DelimitedFiles
    columns: DataFrame

    def records(self, file_id: int) -> DataFrame:
        """Read one extract with its inferred schema.

        Empty or duplicate column names are suffixed with their position.
        """
        file_filter = f"file_id = {int(file_id)}"
        columns = collect_bounded(
            self.columns.where(file_filter).orderBy("pos"), "columns"
        )
        if not columns:
            raise InputError(f"there is no file with id {file_id}")
        cast_exprs, used_names = {}, {""}
        for column in columns:
            name = column.name
            while name.lower() in used_names:
                name += f"_{column.pos}"
            used_names.add(name.lower())
            cast_exprs[name] = (
                f"cast(nullif(get(fields, {column.pos}), '') AS {column.data_type})"
            )
        parts = self.files.dialects.where(file_filter)
        paths = [as_pattern(part.path) for part in collect_bounded(parts, "parts")]
        extract = replace(
            self.files, text=replace(self.files.text, paths=paths), dialects=parts
        )
        return read_fields(extract).select(*to_aliased_columns(cast_exprs))


def csv_scan_inferred(files: DelimitedFiles) -> InferredFiles:
    """Infer each column's type as int, bigint, double or date, falling back to string."""
    cells = read_fields(files).selectExpr(
        "file_id", "posexplode(fields) AS (pos, value)"
    )
    agg_exprs = {
        "n_values": "count(*)",
        "fits": f"bit_and({_type_bitmask_expr('value')})",
    }
    stats = (
        cells.where("value <> ''")
        .groupBy("file_id", "pos")
        .agg(*to_aliased_columns(agg_exprs))
    )
    when_clauses = " ".join(
        f"WHEN fits & {bit} > 0 THEN {literal(name)}"
        for bit, name in _TYPE_NAMES.items()
    )
    columns = (
        csv_header_normalize(files)
        .join(stats, ["file_id", "pos"], "left")
        .selectExpr(
            "file_id",
            "pos",
            "name",
            f"CASE {when_clauses} ELSE 'string' END AS data_type",
            "coalesce(n_values, 0L) AS n_values",
        )
    )
    return InferredFiles(files, checkpoint(columns))


def _type_bitmask_expr(column: str) -> str:
    def in_range_expr(bits: int) -> str:
        limit = 2 ** (bits - 1)
        return f"cast({column} AS decimal(19, 0)) BETWEEN {-limit} AND {limit - 1}"

    bigint_mask = _BIGINT | _DOUBLE
    int_mask = _INT | bigint_mask
    range_mask = f"IF({in_range_expr(32)}, {int_mask}, IF({in_range_expr(64)}, {bigint_mask}, {_DOUBLE}))"
    cases = {
        f"length({column}) = 1 AND {column} BETWEEN '0' AND '9'": int_mask,
        matches(column, r"[+-]?\d{1,9}"): int_mask,
        matches(column, r"[+-]?0*\d{1,19}"): range_mask,
        matches(column, rf"[+-]?{DECIMAL_PATTERN}(?:[eE][+-]?\d+)?"): _DOUBLE,
        f"{parse_date(column, [ISO_DATE])} IS NOT NULL": _DATE,
    }
    return f"CASE {' '.join(f'WHEN {cond} THEN {mask}' for cond, mask in cases.items())} ELSE 0 END"
