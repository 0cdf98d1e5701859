"""Ratios of counts, rounded half to even from the exact value.

The numerator is scaled before dividing so that a ratio whose exact value
ends in a half (23/40 = 0.575) is rounded as that half, not as the nearest
binary double. Division by zero gives NULL (``try_divide``) and the callers
decide the fill.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def share_2dp(num: Column, den: Column) -> Column:
    """num / den rounded half to even to two decimals; NULL when den is 0."""
    return F.bround(F.try_divide(num * F.lit(100), den), 0) / F.lit(100)


def whole(num: Column, den: Column) -> Column:
    """num / den rounded half to even to a whole number, as a double."""
    return F.bround(F.try_divide(num, den).cast("double"), 0)


def rate(num: Column, den: Column) -> Column:
    """Unrounded num / den as a double; NULL when den is 0."""
    return F.try_divide(num, den).cast("double")
