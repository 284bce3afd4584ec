"""Numeric column expressions: parsing text measures, rounding and clamping.

All helpers return ``Column`` objects built from Spark built-ins, so they stay
inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain decimal number with optional sign, fraction and exponent.  Spark's
# cast also accepts Java literals such as ``12d`` or hex floats, which a text
# export never means as numbers, so text is checked against this first.
NUMBER_PATTERN = r"^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def finite_or_null(c: Column | str) -> Column:
    """NaN and +/-infinity become NULL; other values pass through."""
    x = _col(c)
    return F.when(~F.isnan(x) & (F.abs(x) != F.lit(float("inf"))), x)


def parse_number(c: Column | str) -> Column:
    """Parse text as a finite double; junk, NaN and infinities give NULL."""
    x = _col(c)
    return F.when(x.rlike(NUMBER_PATTERN), finite_or_null(x.try_cast("double")))


def round_half_even(c: Column | str, digits: int = 0) -> Column:
    """Round to ``digits`` decimals, halves to even, on the decimal value.

    Means of one-decimal data often land exactly on a decimal tie (5.605),
    and the last binary digit of such a mean depends on summation order, so
    binary rounding would round ties either way depending on partitioning.
    The value is first rounded to 9 decimals, which removes that noise, then
    rounded half-to-even on its decimal form (``bround``).
    """
    x = _col(c).cast("double")
    return F.bround(F.round(x, 9), digits)


def clamp(c: Column | str, low: float, high: float) -> Column:
    """Clamp to ``[low, high]``; NULL stays NULL (``greatest`` alone would not)."""
    x = _col(c)
    return F.when(x.isNotNull(), F.greatest(F.lit(low), F.least(F.lit(high), x)))


def clamp_roi(c: Column | str, limit: float = 999.0, digits: int = 1) -> Column:
    """Display form of a return on investment: finite, clamped to +/-limit, rounded."""
    return round_half_even(clamp(finite_or_null(_col(c)), -limit, limit), digits)


def millions(c: Column | str) -> Column:
    """Amount in millions."""
    return _col(c) / F.lit(1e6)


def shown_amount(c: Column | str, digits: int = 1) -> Column:
    """Display form of a money amount: millions, rounded, NULL shown as 0."""
    return F.coalesce(round_half_even(millions(c), digits), F.lit(0.0))
