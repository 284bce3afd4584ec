"""Stored market marts over the clean catalogue.

Each mart answers for the rollup and every country in one aggregation (see
``scopes.scoped_agg``).  Means skip NULLs; counts count rows with a title.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cinestat.functions.numeric import round_half_even
from cinestat.functions.text import comma_tokens
from cinestat.operators.scopes import scoped_agg

# Variables of the correlation mart, in display order.
CORRELATION_VARS = ["budget", "revenue", "vote_average", "popularity", "vote_count"]

# Release-year periods of the genre evolution chart: (label, first year, last year).
YEAR_PERIODS = [
    ("2010-14", 2010, 2014),
    ("2015-17", 2015, 2017),
    ("2018-20", 2018, 2020),
    ("2021-23", 2021, 2023),
    ("2024+", 2024, 2026),
]
OTHER_PERIOD = "other"


def genre_rows(clean: DataFrame, keep_empty: bool = False) -> DataFrame:
    """One row per clean row and trimmed genre token (repeats kept)."""
    exploded = clean.withColumn("genre", F.explode(comma_tokens("genres")))
    return exploded if keep_empty else exploded.filter(F.col("genre") != "")


def genre_stats(clean: DataFrame, min_count: int = 5) -> DataFrame:
    """Per scope and genre: count, mean ROI/rating/budget/revenue, total revenue."""
    stats = scoped_agg(
        genre_rows(clean),
        ["genre"],
        [
            F.count("title").alias("count"),
            F.avg("roi").alias("avg_roi"),
            F.avg("vote_average").alias("avg_rating"),
            F.avg("budget").alias("avg_budget"),
            F.avg("revenue").alias("avg_revenue"),
            F.sum("revenue").alias("total_revenue"),
        ],
    )
    return stats.filter(F.col("count") >= min_count)


def language_stats(clean: DataFrame) -> DataFrame:
    """Per scope and exact language value: count, mean ROI and rating."""
    return scoped_agg(
        clean,
        ["language"],
        [
            F.count("title").alias("count"),
            F.avg("roi").alias("avg_roi"),
            F.avg("vote_average").alias("avg_rating"),
        ],
    )


def yearly_trend(clean: DataFrame) -> DataFrame:
    """Per scope and release year present: count and means; gaps not filled."""
    return scoped_agg(
        clean,
        ["release_year"],
        [
            F.count("title").alias("count"),
            F.avg("budget").alias("avg_budget"),
            F.avg("revenue").alias("avg_revenue"),
            F.avg("roi").alias("avg_roi"),
            F.avg("vote_average").alias("avg_rating"),
            F.sum("revenue").alias("total_revenue"),
        ],
    )


def country_stats(clean: DataFrame, min_rows: int = 5) -> DataFrame:
    """Per country with enough rows: means plus most frequent genre and language.

    One pass: genre tokens are exploded with their position, and the per-row
    measures are only taken from the first token so means are not inflated.
    Ties of the most frequent value go to the smallest value.
    """
    tokens = clean.select(
        "country", "roi", "vote_average", "budget", "revenue", "language",
        F.posexplode(comma_tokens("genres")).alias("gpos", "genre"),
    )
    first = F.col("gpos") == 0

    def once(c: str):
        return F.when(first, F.col(c))

    stats = tokens.groupBy("country").agg(
        F.count_if(first).alias("row_count"),
        F.avg(once("roi")).alias("avg_roi"),
        F.avg(once("vote_average")).alias("avg_rating"),
        F.avg(once("budget")).alias("avg_budget"),
        F.avg(once("revenue")).alias("avg_revenue"),
        F.mode("genre", deterministic=True).alias("top_genre"),
        F.mode(once("language"), deterministic=True).alias("top_language"),
    )
    return stats.filter(F.col("row_count") >= min_rows)


def _pearson(x: str, y: str):
    sxy = F.regr_sxy(F.col(y), F.col(x))
    sxx = F.regr_sxx(F.col(y), F.col(x))
    syy = F.regr_syy(F.col(y), F.col(x))
    return F.when((sxx > 0) & (syy > 0), sxy / F.sqrt(sxx * syy))


def correlations(clean: DataFrame, min_rows: int = 30, digits: int = 4) -> DataFrame:
    """Per scope with enough rows: Pearson r for each variable pair (var1 before var2)."""
    pairs = list(combinations(CORRELATION_VARS, 2))
    cells = F.array(
        *[
            F.struct(F.lit(a).alias("var1"), F.lit(b).alias("var2"), _pearson(a, b).alias("r"))
            for a, b in pairs
        ]
    )
    per_scope = scoped_agg(clean, [], [F.count(F.lit(1)).alias("n"), cells.alias("cells")])
    return per_scope.filter(F.col("n") >= min_rows).select(
        "scope",
        F.inline("cells"),
    ).select("scope", "var1", "var2", round_half_even("r", digits).alias("pearson"))


def period_of(year) -> F.Column:
    """Period label of a release year."""
    label = None
    for name, lo, hi in YEAR_PERIODS:
        cond = year.between(lo, hi)
        label = F.when(cond, F.lit(name)) if label is None else label.when(cond, F.lit(name))
    return label.otherwise(F.lit(OTHER_PERIOD))


def top_genre_names(clean: DataFrame, k: int = 8) -> DataFrame:
    """The ``k`` genres with the most genre rows over all clean rows (ties by name)."""
    counts = genre_rows(clean).groupBy("genre").agg(F.count(F.lit(1)).alias("n"))
    return counts.orderBy(F.desc("n"), F.asc("genre")).limit(k).select("genre")


def genre_evolution(
    clean: DataFrame, top_n: int = 8, min_rows: int = 20, digits: int = 2,
    leading: DataFrame | None = None,
) -> DataFrame:
    """Per scope, period and leading genre: count and share of the period's total.

    Leading genres are chosen once over all rows; their list holds ``top_n``
    names, so it is broadcast.  A caller that passes only some films gives the
    list as ``leading``.  A scope needs ``min_rows`` kept genre rows.
    """
    rows = genre_rows(clean).withColumn("period", period_of(F.col("release_year")))
    leading = top_genre_names(clean, top_n) if leading is None else leading.limit(top_n)
    kept = rows.join(F.broadcast(leading), "genre", "left_semi")
    counts = scoped_agg(kept, ["period", "genre"], [F.count(F.lit(1)).alias("count")])
    scope_total = F.sum("count").over(Window.partitionBy("scope"))
    period_total = F.sum("count").over(Window.partitionBy("scope", "period"))
    shaped = counts.withColumns({"_scope_total": scope_total, "_period_total": period_total})
    return shaped.filter(F.col("_scope_total") >= min_rows).select(
        "scope",
        "period",
        "genre",
        "count",
        round_half_even(F.col("count") / F.col("_period_total") * 100.0, digits).alias("share"),
    )
