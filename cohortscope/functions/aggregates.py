"""Weighted aggregates for tables in which each row represents ``WEIGHT`` identical rows."""

WEIGHT = "_weight"


def count_where(condition: str = "true") -> str:
    """Return the weighted count of rows matching ``condition``, or 0 if none match."""
    return f"coalesce(sum(IF({condition}, {WEIGHT}, 0L)), 0L)"


def weighted_sum(expression: str) -> str:
    """Return the sum of ``expression`` weighted by ``WEIGHT``."""
    return f"sum(({expression}) * {WEIGHT})"


def weighted_mean(expression: str) -> str:
    """Return the weighted mean of the non-null values, or null if there are none."""
    non_null_count = count_where(f"({expression}) IS NOT NULL")
    return f"try_divide({weighted_sum(f'double({expression})')}, {non_null_count})"
