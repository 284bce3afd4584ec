"""Column expressions over texts that stay inside the JVM."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WORD = r"[^\x20\x09-\x0D]+"
SPACES = " \t\n\x0b\x0c\r"


def word_count(text: Column) -> Column:
    """Number of words; 0 for NULL."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def word_array(text: Column) -> Column:
    """All words in order; none for NULL."""
    text = F.btrim(F.coalesce(text, F.lit("")), F.lit(SPACES))
    return F.when(text == "", F.array().cast("array<string>")).otherwise(F.split(text, r"[\x20\x09-\x0D]+"))


def bind(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once per row.

    The optimiser may copy a column's expression to each place that names it,
    also into a lambda, where it would run once per element.
    """
    return F.transform(F.array(value), use)[0]


def uniform(*values: Column) -> Column:
    """A number strictly between 0 and 1 that depends on the values alone."""
    return (F.shiftrightunsigned(F.xxhash64(*values), 12) + F.lit(0.5)) / F.lit(float(1 << 52))


def filtered(docs: DataFrame, used: tuple[str, ...], step: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """The rows that ``step`` returns, with the columns of ``docs``.

    Only the ``used`` columns keep their names inside the step, so no other
    column can clash with those that it adds.
    """
    apart = [c if c in used else f"input_{k}" for k, c in enumerate(docs.columns)]
    return step(docs.toDF(*apart)).select(*apart).toDF(*docs.columns)
