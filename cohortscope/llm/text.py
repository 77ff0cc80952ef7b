"""Column expressions for ASCII whitespace and case handling, shared by all text operators."""

import string

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    length,
    lit,
    lower,
    octet_length,
    regexp_count,
    translate,
    when,
)

# Space, plus the control characters from tab to carriage return.
WHITE_SPACE = " \t\n\v\f\r"
WORD = r"[^\x20\x09-\x0D]+"


def null_to_empty(text: Column) -> Column:
    """Replace null with an empty string."""
    return coalesce(text, lit(""))


def lower_ascii(text: Column) -> Column:
    """Lowercase A to Z only. Pure ASCII text uses the equivalent but much faster ``lower``."""
    translated = translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return when(octet_length(text) == length(text), lower(text)).otherwise(translated)


def word_count(text: Column) -> Column:
    """Count the words in ``text``, returning 0 for null."""
    return regexp_count(null_to_empty(text), lit(WORD)).cast("bigint")
