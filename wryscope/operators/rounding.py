"""Rounding result tables for presentation."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Precise enough for any use, while hiding floating-point noise from nondeterministic summation order.
STABLE_DECIMALS = 9


def round_float_columns(
    df: DataFrame, decimals: int = STABLE_DECIMALS, half_even: bool = False
) -> DataFrame:
    """Round every double column. Ties round away from zero, or to the even digit if ``half_even`` is set."""
    round_fn = F.bround if half_even else F.round
    return df.withColumns(
        {
            name: round_fn(name, decimals)
            for name, dtype in df.dtypes
            if dtype == "double"
        }
    )
