"""Parsing numbers out of spreadsheet cell text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain decimal number: optional sign, digits with an optional fraction (or a
# bare fraction), optional exponent, optional surrounding white space.  Words
# such as NaN or Infinity and type suffixes such as 7d are not numbers here.
DECIMAL_NUMBER = r"^\s*([+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)\s*$"


def is_decimal_number(text: Column) -> Column:
    """True when the text is a decimal number; null for null text."""
    return text.rlike(DECIMAL_NUMBER)


def decimal_value(text: Column) -> Column:
    """The text as a double, or null when it is null or not a decimal number.

    The pattern check comes first; Spark's cast then trims the surrounding
    white space itself, so no capture group is extracted."""
    return F.when(is_decimal_number(text), text.try_cast("double"))


def without_commas(text: Column) -> Column:
    """Every comma removed (a character translation, no regex)."""
    return F.translate(text, ",", "")


def truncated(text: Column, dtype: str = "bigint", default: Column | int | None = 0) -> Column:
    """Decimal text truncated toward zero to an integer type.

    Null, non-numeric or out-of-range text gives ``default`` (None keeps null).
    """
    value = decimal_value(text).try_cast(dtype)
    if default is None:
        return value
    return F.coalesce(value, F.lit(default).cast(dtype))


def count_cell(text: Column, default: int | None = 0) -> Column:
    """A registration count: every comma removed (Indian or western digit
    grouping), then read as a decimal number and truncated toward zero."""
    return truncated(without_commas(text), "bigint", default)


def coordinate(text: Column) -> Column:
    """A latitude or longitude cell as a double, 0.0 when missing or unreadable."""
    return F.coalesce(decimal_value(text), F.lit(0.0))
