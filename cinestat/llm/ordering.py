"""Global order of a table without sorting it in one place."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

ROWS_PER_RANGE = 2000
CUTS = 256


def range_of(rows: DataFrame, key: str) -> Column:
    """A range number that rises with the integer column ``key``; -1 for NULL.

    Ranges hold about ``ROWS_PER_RANGE`` rows: a fixed number of quantiles
    follows the keys' distribution, and each stretch between two of them is
    split evenly as the table grows.
    """
    shares = [k / CUTS for k in range(CUTS)]
    found = rows.agg(F.count(key).alias("n"), F.percentile_approx(key, shares, 10 * CUTS).alias("cuts"), F.min(key), F.max(key)).first()
    if not found.n:
        return F.lit(-1).cast("long")
    cuts = F.lit(sorted({*found.cuts, found[2], found[3] + 1}))
    splits = math.ceil(found.n / CUTS / ROWS_PER_RANGE)
    stretch = F.size(F.filter(cuts, lambda cut: cut <= F.col(key))) - 1
    low, high = F.get(cuts, stretch), F.get(cuts, stretch + 1)
    part = F.least(F.floor((F.col(key) - low) / (high - low) * splits), F.lit(splits - 1)) if splits > 1 else F.lit(0)
    return F.coalesce(stretch.cast("long") * splits + part, F.lit(-1))


def row_numbers(rows: DataFrame, key: str, *ties: str) -> DataFrame:
    """Add ``row_number``, gapless from 0, in the order of ``key`` (NULL first), then ``ties``.

    Rows that agree in all of these are numbered in any order.
    """
    ranged = rows.withColumn("_range", range_of(rows, key))
    before = F.sum("n").over(Window.orderBy("_range")) - F.col("n")
    offsets = ranged.groupBy("_range").agg(F.count("*").alias("n")).select("_range", before.alias("_before"))
    place = F.row_number().over(Window.partitionBy("_range").orderBy(F.col(key).asc_nulls_first(), *ties))
    return ranged.withColumn("_place", place).join(offsets, "_range").select(*rows.columns, (F.col("_before") + F.col("_place") - 1).alias("row_number"))
