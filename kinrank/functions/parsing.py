"""Strict number parsing. Spark's casts trim whitespace and accept exponents; the file formats allow neither."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# An optional sign followed by ASCII digits; decimals may also have a fractional part.
INTEGER_PATTERN = r"\A[+-]?[0-9]+\z"
DECIMAL_PATTERN = r"\A[+-]?[0-9]+(\.[0-9]+)?\z"


def is_integer(text: Column) -> Column:
    """Return whether the text is a valid integer of any magnitude."""
    return text.rlike(INTEGER_PATTERN)


def parse_integer(text: Column) -> Column:
    """Parse the text as a signed 64-bit integer, returning null if it is invalid or out of range."""
    return F.when(is_integer(text), text.try_cast("bigint"))


def parse_decimal(text: Column) -> Column:
    """Parse the text as a double, returning null if it is invalid or its integer part overflows 64 bits."""
    integer_part = F.substring_index(text, ".", 1).try_cast("bigint")
    return F.when(
        text.rlike(DECIMAL_PATTERN) & integer_part.isNotNull(), text.try_cast("double")
    )
