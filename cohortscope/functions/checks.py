"""Data quality checks. Nulls never count as violations, and bounds are inclusive."""

from cohortscope.functions.sql import literal, quoted


def out_of_range(column: str, low: float, high: float) -> str:
    """Check whether the value is non-null and out of bounds. The result is never null."""
    return f"coalesce({quoted(column)} NOT BETWEEN {literal(low)} AND {literal(high)}, false)"


def out_of_order(start: str, end: str) -> str:
    """Check whether ``start`` is after ``end``. The result is false if either date is null."""
    return f"coalesce({quoted(start)} > {quoted(end)}, false)"


def is_finite(column: str) -> str:
    """Check that the value is neither NaN nor infinite. The result is null for null input."""
    return f"abs(double({quoted(column)})) < double('inf')"


def null_if_out_of_range(column: str, low: float, high: float) -> str:
    """Replace out-of-range values with null."""
    value = quoted(column)
    return (
        f"CASE WHEN {value} BETWEEN {literal(low)} AND {literal(high)} THEN {value} END"
    )
