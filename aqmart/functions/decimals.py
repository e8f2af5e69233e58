"""Exact decimal arithmetic for means and limit comparisons.

Readings are ``decimal(12,6)``. A stored mean is the exact quotient of the
sum by the count, rounded half away from zero to six places. Spark's ``avg``
first rounds to a wider scale, which can flip the sixth digit on large
groups, so the quotient is formed with integer division instead. A mean is
compared with a limit without dividing at all: ``sum > limit * count``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def exact_mean(sum_col: str, count_col: str, scale: int = 6, precision: int = 12) -> Column:
    """``sum / count`` rounded half away from zero to ``scale`` places; null if count is 0.

    ``sum_col`` must be a decimal with at most ``scale`` fractional digits.
    """
    unit = 10**scale
    step = f"0.{'0' * (scale - 1)}1" if scale > 0 else "1"
    quotient = (
        f"(2 * abs({sum_col}) * {unit} + {count_col}) div (2 * {count_col})"
    )
    signed = f"CASE WHEN {sum_col} < 0 THEN -({quotient}) ELSE {quotient} END"
    return F.expr(
        f"CASE WHEN {count_col} > 0 THEN "
        f"CAST(CAST({signed} AS DECIMAL(38,0)) * {step}BD AS DECIMAL({precision},{scale})) END"
    )


def mean_above(sum_col: Column, count_col: Column, limit_col: Column) -> Column:
    """True when the mean ``sum / count`` is strictly above ``limit``, compared exactly.

    A group without values (count 0, sum null) is never above.
    """
    return F.coalesce(sum_col > limit_col * count_col, F.lit(False))


def round_half_away(text_or_number: Column, scale: int, precision: int) -> Column:
    """Parse a JSON number (as text) and round it half away from zero.

    Returns null when the text is not a number or does not fit
    ``decimal(precision, scale)`` after rounding.
    """
    wide = text_or_number.try_cast("decimal(38,18)")
    return F.round(wide, scale).try_cast(f"decimal({precision},{scale})")
