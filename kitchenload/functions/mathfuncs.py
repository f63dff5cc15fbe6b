"""Null-safe arithmetic.  ANSI mode raises on division by zero, so ratios use
``try_divide`` and yield null where the denominator is zero."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def round_even(x: Column, digits: int = 0) -> Column:
    """Round half to even, as pandas and NumPy do."""
    return F.bround(x.cast("double"), digits)
