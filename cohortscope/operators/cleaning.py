"""Row-level cleaning transformations. All are shuffle-free and support streaming DataFrames."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from cohortscope.functions.checks import null_if_out_of_range
from cohortscope.functions.parsing import (
    FlagCodes,
    map_code_to_label,
    parse_date,
    parse_flag,
    parse_number,
)
from cohortscope.functions.sql import to_column_map, quoted

Catalog = Mapping[str, Mapping[str, str]]


def parse_dates_multi(
    df: DataFrame, columns: Sequence[str], formats: Sequence[str]
) -> DataFrame:
    """Parse strings as dates using the first matching format; unparseable values become null."""
    return df.withColumns(
        to_column_map({column: parse_date(column, formats) for column in columns})
    )


def clean_numeric(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Parse numbers from free text; unparseable values become null."""
    return df.withColumns(
        to_column_map({column: parse_number(column) for column in columns})
    )


def date_intervals(
    df: DataFrame, intervals: Mapping[str, tuple[str, str]]
) -> DataFrame:
    """Add a column with the signed difference in days for each ``name: (start, end)``."""
    datediff_exprs = {
        name: f"datediff({quoted(end)}, {quoted(start)})"
        for name, (start, end) in intervals.items()
    }
    return df.withColumns(to_column_map(datediff_exprs))


def binarize_flags(
    df: DataFrame, columns: Sequence[str], codes: FlagCodes = FlagCodes()
) -> DataFrame:
    """Map flag codes to 1.0 for yes, 0.0 for no and null for anything else."""
    return df.withColumns(
        to_column_map({column: parse_flag(column, codes) for column in columns})
    )


def flag_scores(
    df: DataFrame, flags_by_score: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Add a column per score that sums its binarized flags. Nulls and missing columns count as 0."""
    existing_columns = set(df.columns)
    sum_exprs = {
        name: " + ".join(
            f"coalesce({quoted(flag)}, 0.0D)"
            for flag in flags
            if flag in existing_columns
        )
        for name, flags in flags_by_score.items()
    }
    return df.withColumns(
        to_column_map({name: expr or "0.0D" for name, expr in sum_exprs.items()})
    )


def cast_columns(df: DataFrame, columns: Sequence[str], data_type: str) -> DataFrame:
    """Cast ``columns`` to a SQL type; values that cannot be cast become null."""
    cast_exprs = {
        column: f"try_cast({quoted(column)} AS {data_type})" for column in columns
    }
    return df.withColumns(to_column_map(cast_exprs))


def recode_categories(
    df: DataFrame,
    columns: Sequence[str],
    catalog: Catalog,
    default_label: str = "UNKNOWN",
) -> DataFrame:
    """Map codes to labels using ``catalog[column]``; null or unmapped codes get the default."""
    label_exprs = {
        column: map_code_to_label(column, catalog.get(column, {}), default_label)
        for column in columns
    }
    return df.withColumns(to_column_map(label_exprs))


def recode_listed(df: DataFrame, columns: Sequence[str], catalog: Catalog) -> DataFrame:
    """Recode the ``columns`` present in ``catalog`` and leave the rest unchanged."""
    return recode_categories(
        df, [column for column in columns if column in catalog], catalog
    )


def null_outliers(
    df: DataFrame, columns: Sequence[str], low: float = -30, high: float = 400
) -> DataFrame:
    """Set out-of-range values to null without dropping their rows."""
    return df.withColumns(
        to_column_map(
            {column: null_if_out_of_range(column, low, high) for column in columns}
        )
    )


def add_pushdown_barrier(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Block predicate pushdown through expensive ``columns``, leaving the rows unchanged.

    Spark pushes a filter below a projection by inlining the projected expressions, which would
    parse each date several times per row. A filter on a generator's output cannot be pushed below
    it. The generator also starts a new codegen method, which keeps each small enough to compile.
    """
    passthrough_columns = [
        quoted(column) for column in df.columns if column not in columns
    ]
    generator_expr = f"inline(array(struct({', '.join(map(quoted, columns))})))"
    return df.selectExpr(*passthrough_columns, generator_expr).selectExpr(
        *map(quoted, df.columns)
    )
