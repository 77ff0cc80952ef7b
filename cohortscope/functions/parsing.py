"""Lenient parsing of dates, numbers and coded values. Unparseable input becomes null.

A failed ``try_cast`` incurs a JVM exception, and placeholders such as 9999-99-99 fill most rows of
some columns, so values are validated against a regex before casting.
"""

import re
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from cohortscope.functions.sql import literal, quoted

ISO_DATE = "yyyy-MM-dd"
DECIMAL_PATTERN = r"(?:\d++\.?+\d*+|\.\d++)"

# Regex for each date format token. Year 0000 is excluded because it is not a valid calendar year.
_DATE_PART_PATTERNS = {
    "yyyy": r"(?!0000)\d{4}",
    "MM": r"[01]\d",
    "M": r"[01]?\d",
    "dd": r"[0-3]\d",
    "d": r"[0-3]?\d",
    "-": "-",
    "/": "/",
    ".": r"\.",
}


@dataclass(frozen=True)
class FlagCodes:
    """Codes used in a yes/no column.

    Words match case-insensitively, and integers in any plain notation (1, 01, 1.0). ``unknown``
    does not affect results: it lists frequent codes that can skip regex matching.
    """

    yes: Sequence[str] = ("1", "SI")
    no: Sequence[str] = ("2", "NO")
    unknown: Sequence[str] = ("97",)


def matches(column: str, pattern: str) -> str:
    """Check whether the entire value matches the regex ``pattern``."""
    anchored = rf"\A(?:{pattern})\z"
    return f"{quoted(column)} RLIKE {literal(anchored)}"


def parse_date(column: str, formats: Sequence[str]) -> str:
    """Parse a date using the first of ``formats`` that matches exactly."""
    return f"coalesce({', '.join(_parse_date_with_format(column, fmt) for fmt in formats)})"


def detect_date_format(column: str, formats: Sequence[str]) -> str:
    """Return the first of ``formats`` that parses the value as a valid date."""
    branches = (
        f"WHEN {_parse_date_with_format(column, fmt)} IS NOT NULL THEN {literal(fmt)}"
        for fmt in formats
    )
    return f"CASE {' '.join(branches)} END"


def parse_number(column: str) -> str:
    """Parse a number after stripping all but digits, '.' and '-', so '45 años' gives 45."""
    column_expr = quoted(column)
    is_digits = matches(column, r"\d+")
    number_pattern = literal(rf"\A-?{DECIMAL_PATTERN}\z")
    cleaned_expr = f"regexp_substr(regexp_replace({column_expr}, '[^0-9.-]', ''), {number_pattern})"
    return f"double(IF({is_digits}, string({column_expr}), {cleaned_expr}))"


def parse_identifier(column: str) -> str:
    """Parse a record ID of 1 to 18 digits, which always fits in a bigint."""
    is_valid_id = matches(column, r"\d{1,18}")
    return f"bigint(CASE WHEN {is_valid_id} THEN {quoted(column)} END)"


def parse_flag(column: str, codes: FlagCodes) -> str:
    """Map yes codes to 1.0 and no codes to 0.0, ignoring leading and trailing spaces."""
    flag_values = [(codes.no, "0.0D"), (codes.yes, "1.0D")]
    exact_branches = [
        f"WHEN string({quoted(column)}) = {literal(code)} THEN {value}"
        for variants, value in [*flag_values, (codes.unknown, "NULL")]
        for code in variants
    ]
    regex_branches = [
        f"WHEN {matches(column, _build_code_pattern(variants))} THEN {value}"
        for variants, value in flag_values
    ]
    return f"CASE {' '.join(exact_branches + regex_branches)} END"


def map_code_to_label(column: str, labels: Mapping[str, str], default: str) -> str:
    """Look up the label for the trimmed, uppercased code, falling back to ``default``."""
    code_expr = f"string({quoted(column)})"
    # Fast path: most values are short and already normalised, so try those first.
    shortest_first = sorted(labels, key=len)
    fast_path_labels = {
        code: labels[code] for code in shortest_first if code == code.strip(" ").upper()
    }
    lookups = [
        f"try_element_at({literal(mapping)}, {key})"
        for mapping, key in [
            (fast_path_labels, code_expr),
            (labels, f"upper(trim({code_expr}))"),
        ]
        if mapping
    ]
    return f"coalesce({', '.join([*lookups, literal(default)])})"


def _parse_date_with_format(column: str, fmt: str) -> str:
    column_expr = quoted(column)
    date_expr = (
        f"try_cast({column_expr} AS date)"
        if fmt == ISO_DATE
        else f"try_to_date({column_expr}, {literal(fmt)})"
    )
    patterns = [
        _DATE_PART_PATTERNS.get(token) for token in re.findall(r"[A-Za-z]+|.", fmt)
    ]
    if None in patterns:
        return date_expr
    return f"CASE WHEN {matches(column, ''.join(patterns))} THEN {date_expr} END"


def _build_code_pattern(codes: Sequence[str]) -> str:
    patterns = (
        rf"0*{code}(?:\.0*)?" if code.isdigit() else re.escape(code) for code in codes
    )
    return f" *(?i:{'|'.join(patterns)}) *"
