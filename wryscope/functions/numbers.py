"""Numeric expressions that handle division by zero and non-finite values."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def percent(part: Column, total: Column) -> Column:
    """Return ``part`` as a percentage of ``total``, or null if ``total`` is 0."""
    return F.try_divide(part * 100.0, total)


def format_percent(percentage: Column, decimals: int = 1) -> Column:
    """Format a percentage as a string, such as '43.8%'."""
    return F.format_string(f"%.{decimals}f%%", percentage)


def ratio_or_zero(numerator: Column, denominator: Column) -> Column:
    """Return the ratio, or 0 if the denominator is 0 or either input is null."""
    return F.coalesce(F.try_divide(numerator, denominator), F.lit(0.0))


def is_finite(value: Column) -> Column:
    """Check that a value is neither infinite nor NaN. Spark orders NaN above positive infinity."""
    return (value > float("-inf")) & (value < float("inf"))
