"""Helpers for safely quoting identifiers and literals in SQL expressions."""

import math
from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql.functions import expr

# The dollar sign is escaped because Spark would substitute ${...} before parsing.
_STRING_ESCAPES = str.maketrans({"\\": "\\\\", "'": "\\'", "$": "\\u0024"})


def quoted(name: str) -> str:
    """Quote a column name with backticks."""
    return "`" + name.replace("`", "``") + "`"


def literal(value: object) -> str:
    """Format ``None``, a string, a number, or a list or dict of these as a SQL literal."""
    if value is None:
        return "NULL"
    if isinstance(value, str):
        return f"'{value.translate(_STRING_ESCAPES)}'"
    if isinstance(value, float):
        return f"{float(value)!r}D" if math.isfinite(value) else f"double('{value}')"
    if isinstance(value, int):
        return str(value)
    if isinstance(value, Mapping):
        entries = ", ".join(
            f"{literal(key)}, {literal(item)}" for key, item in value.items()
        )
        return f"map({entries})"
    return array(literal(item) for item in value)


def array(expressions: Iterable[str]) -> str:
    """Build a SQL array from expressions."""
    return f"array({', '.join(expressions)})"


def struct(**fields: str) -> str:
    """Build a SQL struct from named expressions."""
    return f"struct({', '.join(f'{sql} AS {quoted(name)}' for name, sql in fields.items())})"


def to_aliased_columns(expressions: Mapping[str, str]) -> list[Column]:
    """Convert ``{name: expression}`` to aliased columns for ``select`` or ``agg``."""
    return [expr(f"{sql} AS {quoted(name)}") for name, sql in expressions.items()]


def to_column_map(expressions: Mapping[str, str]) -> dict[str, Column]:
    """Convert ``{name: expression}`` to a column mapping for ``withColumns``."""
    return {name: expr(sql) for name, sql in expressions.items()}
