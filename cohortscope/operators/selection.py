"""Column selection and row filters, with input validation to fail fast before model fitting."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from cohortscope.errors import InputError
from cohortscope.functions.checks import out_of_order, out_of_range


def require_columns(
    df: DataFrame, columns: Sequence[str], source_name: str = "the table"
) -> None:
    """Raise ``InputError`` if any of ``columns`` is missing from ``df``."""
    missing_cols = [column for column in columns if column not in df.columns]
    if missing_cols:
        raise InputError(
            f"columns missing from {source_name}: {', '.join(missing_cols)}"
        )


def select_columns(
    df: DataFrame, columns: Sequence[str], strict: bool = True, min_columns: int = 0
) -> DataFrame:
    """Select ``columns`` in the given order, skipping missing ones unless ``strict`` is set."""
    if strict:
        require_columns(df, columns)
    available_cols = [column for column in columns if column in df.columns]
    if len(available_cols) < min_columns:
        raise InputError(
            f"need {min_columns} of {list(columns)}, found only {available_cols}"
        )
    return df.select(*available_cols)


def filter_plausible_range(
    df: DataFrame, column: str, low: float = 0, high: float = 120
) -> DataFrame:
    """Keep rows where ``column`` is null or within the bounds."""
    return df.where(f"NOT {out_of_range(column, low, high)}")


def filter_date_order(df: DataFrame, start_col: str, end_col: str) -> DataFrame:
    """Keep rows where either date is null or ``start_col`` is not after ``end_col``."""
    return df.where(f"NOT {out_of_order(start_col, end_col)}")


def cohort_select(df: DataFrame, require_not_null: str | None = None) -> DataFrame:
    """Keep rows where the ``require_not_null`` column is non-null, or all rows if none is given."""
    return (
        df if require_not_null is None else df.where(col(require_not_null).isNotNull())
    )


def drop_all_null_rows(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Drop rows where all of ``columns`` are null or NaN."""
    return df.dropna(how="all", subset=list(columns))


def drop_all_null_columns(
    df: DataFrame, columns: Sequence[str], min_columns: int = 2
) -> DataFrame:
    """Drop any of ``columns`` that are entirely null; fail if fewer than ``min_columns`` remain."""
    non_null_counts = df.agg(*[F.count(column) for column in columns]).first()
    all_null_cols = [
        column
        for column, count in zip(columns, non_null_counts, strict=True)
        if count == 0
    ]
    if len(columns) - len(all_null_cols) < min_columns:
        raise InputError(
            f"need {min_columns} columns with values, but these have none: {all_null_cols}"
        )
    return df.drop(*all_null_cols)


def preview_rows(df: DataFrame, n: int = 5, order_by: Sequence[str] = ()) -> DataFrame:
    """Return the first ``n`` rows. Without ``order_by``, the scan stops once it has enough rows."""
    return (df.orderBy(*order_by) if order_by else df).limit(n)
