"""Scopes and per-scope ranking.

A scope is either one production country or the global rollup ``__ALL__``.
Aggregates use grouping sets, so the rollup and every country come out of one
``Expand`` with map-side partial aggregation: the rollup's size never lands on
one task.  Row-level rankings use ``row_number`` with a literal bound, which
Spark turns into a partial ``WindowGroupLimit`` before the shuffle, so even
the rollup scope only moves ``k`` rows per task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cinestat import ALL_SCOPE


def scoped_agg(
    df: DataFrame,
    keys: Sequence[str],
    aggs: Sequence[Column],
    scope_col: str = "country",
) -> DataFrame:
    """Aggregate per (country, keys) and per keys over all countries.

    Returns ``scope`` (the country, or ``__ALL__`` for the rollup), the keys
    and the aggregates.
    """
    keys = list(keys)
    grouped = df.groupingSets([[scope_col, *keys], keys], scope_col, *keys).agg(
        F.grouping(scope_col).alias("_rollup"), *aggs
    )
    scope = F.when(F.col("_rollup") == 1, F.lit(ALL_SCOPE)).otherwise(F.col(scope_col))
    names = [c for c in grouped.columns if c not in ("_rollup", scope_col)]
    return grouped.select(scope.alias("scope"), *names)


def with_scopes(df: DataFrame, scope_col: str = "country") -> DataFrame:
    """Row-level copy into each row's country scope and the rollup scope."""
    return df.withColumn("scope", F.explode(F.array(F.col(scope_col), F.lit(ALL_SCOPE))))


def top_k(
    df: DataFrame,
    partition: Sequence[str],
    order: Sequence[Column],
    k: int,
    rank_col: str = "rank",
) -> DataFrame:
    """Keep the first ``k`` rows per partition under ``order``, numbered from 1."""
    if k < 0:
        raise ValueError("k must be >= 0")
    w = Window.partitionBy(*partition).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w)).filter(F.col(rank_col) <= F.lit(int(k)))


def filter_scope(df: DataFrame, country: str | None) -> DataFrame:
    """Select one scope: empty or ``All`` means the rollup, else an exact country."""
    key = ALL_SCOPE if country in (None, "", "All") else country
    return df.filter(F.col("scope") == F.lit(key))
