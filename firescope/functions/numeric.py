"""Numeric column helpers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def round_half_even(col: Column, digits: int = 0) -> Column:
    """Round to ``digits`` decimals, ties to even, on the binary value.

    ``round`` and ``bround`` round the decimal text of a double, so 1.015 gives
    1.02; scaling then ``rint`` gives 1.01 as array libraries do."""
    if digits == 0:
        return F.rint(col)
    scale = float(10 ** digits)
    return F.rint(col * F.lit(scale)) / F.lit(scale)


def safe_ln(col: Column) -> Column:
    """Natural log, null for non-positive input."""
    return F.when(col > 0, F.log(col))
