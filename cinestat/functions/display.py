"""Display text of figures: grouped counts, short amounts and signed percents.

Units are chosen from the exact value, and decimal halves round away from zero.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _fixed(value: Column, digits: int) -> Column:
    """``value`` as text with exactly ``digits`` decimals."""
    return F.round(value.cast("decimal(38,12)"), digits).cast(f"decimal(38,{digits})").cast("string")


def count_text(value: Column) -> Column:
    """``12,345``."""
    return F.format_number(value.cast("long"), 0)


def money_text(value: Column) -> Column:
    """``$1.2B``, ``$3.4M``, ``$56K`` or ``$789``, with a minus before the dollar sign."""
    size = F.abs(value.cast("decimal(38,12)"))
    short = (
        F.when(size >= 1_000_000_000, F.concat(_fixed(size / 1_000_000_000, 1), F.lit("B")))
        .when(size >= 1_000_000, F.concat(_fixed(size / 1_000_000, 1), F.lit("M")))
        .when(size >= 1000, F.concat(_fixed(size / 1000, 0), F.lit("K")))
        .otherwise(_fixed(size, 0))
    )
    return F.concat(F.when(value < 0, F.lit("-$")).otherwise(F.lit("$")), short)


def millions_text(value: Column) -> Column:
    """An amount given in millions: ``345.6M``, or ``1.2B`` from a thousand on."""
    return F.when(F.abs(value) >= 1000, F.concat(_fixed(value.cast("decimal(38,12)") / 1000, 1), F.lit("B"))).otherwise(
        F.concat(_fixed(value, 1), F.lit("M")))


def percent_text(value: Column) -> Column:
    """``+12.3%``, ``-4.0%`` or ``0.0%``."""
    return F.concat(F.when(value > 0, F.lit("+")).otherwise(F.lit("")), _fixed(value, 1), F.lit("%"))
