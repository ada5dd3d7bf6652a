"""Formatting for the serving console."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def title_case(c: Column) -> Column:
    """First letter of each space-separated word upper-cased, the rest lower."""
    return F.initcap(c)


def percent_text(c: Column) -> Column:
    """'12.35%': two decimals, half-up on the shortest decimal form."""
    rounded = F.round(c, 2) + F.lit(0.0)  # adding 0.0 turns -0.0 into 0.0
    return F.when(c.isNotNull(), F.format_string("%.2f%%", rounded))


def grouped_count(c: Column) -> Column:
    """An integer with ',' between groups of three digits."""
    return F.format_number(c, 0)
