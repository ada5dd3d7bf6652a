"""Ratios, growth rates, labels and rounding used by the feature tables."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

# Yearly EV-share targets (percent) that make an office row "high adoption".
ADOPTION_TARGETS = {2021: 2.0, 2022: 4.0, 2023: 6.0, 2024: 8.0, 2025: 10.0, 2026: 10.0}


def growth_pct(current: Column, previous: Column) -> Column:
    """(current - previous) / previous * 100 when previous > 0, else 0.0.

    A null current value with a positive previous value stays null."""
    return F.when(previous > 0, (current - previous) / previous * 100).otherwise(F.lit(0.0))


def share_pct(part: Column, whole: Column) -> Column:
    """part / whole * 100 when whole > 0, else 0.0."""
    return F.when(whole > 0, part / whole * 100).otherwise(F.lit(0.0))


def safe_ratio(numerator: Column, denominator: Column) -> Column:
    """numerator / denominator when denominator > 0, else 0.0 (unscaled)."""
    return F.when(denominator > 0, numerator / denominator).otherwise(F.lit(0.0))


def year_target(year: Column, targets: dict = ADOPTION_TARGETS) -> Column:
    """The adoption target of a year; null for years without one."""
    items = sorted(targets.items())
    first_year, first_value = items[0]
    expr = F.when(year == first_year, F.lit(first_value))
    return reduce(lambda acc, kv: acc.when(year == kv[0], F.lit(kv[1])), items[1:], expr)


def adoption_label(year: Column, share: Column, targets: dict = ADOPTION_TARGETS) -> Column:
    """1 when the unrounded share reaches the year's target, else 0 (also for nulls)."""
    return F.when(share >= year_target(year, targets), F.lit(1)).otherwise(F.lit(0))


def round2(c: Column) -> Column:
    """Half-up to two places on the shortest decimal form (1.005 -> 1.01)."""
    return F.round(c, 2)
