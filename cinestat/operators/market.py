"""Market dashboard operators over the marts and the clean catalogue.

Rankings use raw values and display rounded ones (``shown`` helpers).  Every
operator answers for all scopes at once; ``scopes.filter_scope`` narrows a
result to one country when a caller wants a single panel.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cinestat.functions.numeric import clamp_roi, round_half_even, shown_amount
from cinestat.operators.marts import CORRELATION_VARS
from cinestat.operators.scopes import scoped_agg, top_k, with_scopes

# Rating histogram bins, right-closed: (label, lower edge, upper edge).
RATING_BINS = [
    ("0-2", 0.0, 2.0),
    ("2-4", 2.0, 4.0),
    ("4-5", 4.0, 5.0),
    ("5-6", 5.0, 6.0),
    ("6-7", 6.0, 7.0),
    ("7-8", 7.0, 8.0),
    ("8-9", 8.0, 9.0),
    ("9-10", 9.0, 10.0),
]


def _shown_rating(c: str = "avg_rating") -> Column:
    return F.coalesce(round_half_even(c, 2), F.lit(0.0))


def _segment_columns(name_col: str) -> list[Column]:
    return [
        F.col(name_col),
        F.col("count"),
        clamp_roi("avg_roi").alias("avg_roi"),
        _shown_rating().alias("avg_rating"),
    ]


def top_genres(genre_stats: DataFrame, n: int = 10) -> DataFrame:
    """Per scope, the ``n`` genres with most films, with display values."""
    ranked = top_k(genre_stats, ["scope"], [F.desc("count"), F.asc("genre")], n)
    return ranked.select(
        "scope", "rank", *_segment_columns("genre"),
        shown_amount("avg_budget").alias("avg_budget_m"),
        shown_amount("avg_revenue").alias("avg_revenue_m"),
    )


def roi_by_genre(genre_stats: DataFrame, n: int = 12, min_count: int = 10) -> DataFrame:
    """Per scope, the ``n`` genres with highest mean ROI among those with enough films."""
    eligible = genre_stats.filter(F.col("count") >= min_count)
    ranked = top_k(eligible, ["scope"], [F.desc_nulls_last("avg_roi"), F.asc("genre")], n)
    return ranked.select(
        "scope", "rank", "genre",
        clamp_roi("avg_roi").alias("avg_roi"),
        "count",
        _shown_rating().alias("avg_rating"),
        shown_amount("avg_budget").alias("avg_budget_m"),
        shown_amount("avg_revenue").alias("avg_revenue_m"),
    )


def top_languages(language_stats: DataFrame, n: int = 8) -> DataFrame:
    """Per scope, the ``n`` languages with most films."""
    ranked = top_k(language_stats, ["scope"], [F.desc("count"), F.asc("language")], n)
    return ranked.select("scope", "rank", *_segment_columns("language"))


def roi_by_language(language_stats: DataFrame, n: int = 10, min_count: int = 20) -> DataFrame:
    """Per scope, the ``n`` languages with highest mean ROI among those with enough films."""
    eligible = language_stats.filter(F.col("count") >= min_count)
    ranked = top_k(eligible, ["scope"], [F.desc_nulls_last("avg_roi"), F.asc("language")], n)
    return ranked.select(
        "scope", "rank", "language",
        clamp_roi("avg_roi").alias("avg_roi"),
        "count",
        _shown_rating().alias("avg_rating"),
    )


def language_share(top_langs: DataFrame, digits: int = 1) -> DataFrame:
    """Each top language's percent of the scope's top-language total."""
    total = F.sum("count").over(Window.partitionBy("scope"))
    return top_langs.select(
        "scope", "rank", "language", "count",
        round_half_even(F.try_divide(F.col("count"), total) * 100.0, digits).alias("share"),
    )


def country_comparison(country_stats: DataFrame, n: int = 15) -> DataFrame:
    """The ``n`` countries with the most rows, with display values."""
    ranked = top_k(country_stats, [], [F.desc("row_count"), F.asc("country")], n)
    return ranked.select(
        "rank", "country", "row_count",
        clamp_roi("avg_roi").alias("avg_roi"),
        _shown_rating().alias("avg_rating"),
        shown_amount("avg_budget").alias("avg_budget_m"),
        shown_amount("avg_revenue").alias("avg_revenue_m"),
    )


def country_list(comparison: DataFrame) -> DataFrame:
    """Selectable countries: those of the comparison, sorted by name."""
    w = Window.orderBy(F.asc("country"))
    return comparison.select(F.row_number().over(w).alias("position"), "country")


def market_kpis(clean: DataFrame, language_stats: DataFrame, yearly: DataFrame) -> DataFrame:
    """Per scope headline figures.

    Money means and sums use financed rows only; ROI is pooled (ratio of sums);
    the leading language counts titles; growth compares the last two years.
    """
    fin = F.col("has_financials")
    base = scoped_agg(
        clean,
        [],
        [
            F.count(F.lit(1)).alias("total"),
            F.avg("vote_average").alias("_rating"),
            F.avg(F.when(fin, F.col("budget"))).alias("_avg_budget"),
            F.avg(F.when(fin, F.col("revenue"))).alias("_avg_revenue"),
            F.sum(F.when(fin, F.col("budget"))).alias("_total_budget"),
            F.sum(F.when(fin, F.col("revenue"))).alias("_total_revenue"),
            F.count_if(fin).alias("n_with_financials"),
        ],
    )

    def trunc(c: str) -> Column:
        return F.coalesce(F.col(c).cast("long"), F.lit(0).cast("long"))

    pooled = (F.col("_total_revenue") - F.col("_total_budget")) / F.col("_total_budget") * 100.0
    kpis = base.select(
        "scope",
        "total",
        round_half_even("_rating", 2).alias("avg_rating"),
        trunc("_avg_budget").alias("avg_budget"),
        trunc("_avg_revenue").alias("avg_revenue"),
        trunc("_total_budget").alias("total_budget"),
        trunc("_total_revenue").alias("total_revenue"),
        F.when(F.col("n_with_financials") > 0, round_half_even(pooled, 1))
        .otherwise(F.lit(0.0))
        .alias("roi"),
        "n_with_financials",
        round_half_even(F.col("n_with_financials") / F.col("total") * 100.0, 1).alias(
            "pct_with_financials"
        ),
    )
    leading = top_k(language_stats, ["scope"], [F.desc("count"), F.asc("language")], 1).select(
        "scope", F.col("language").alias("top_language")
    )
    growth = yoy_growth(yearly).select("scope", F.col("growth_pct").alias("yoy_growth"))
    return kpis.join(leading, "scope", "left").join(growth, "scope", "left")


def rating_histogram(clean: DataFrame) -> DataFrame:
    """Per scope, counts of rated films in the eight bins; empty bins give 0."""
    counts = [
        F.count_if((F.col("vote_average") > lo) & (F.col("vote_average") <= hi)).alias(f"b{i}")
        for i, (_, lo, hi) in enumerate(RATING_BINS)
    ]
    per_scope = scoped_agg(clean, [], counts)
    cells = F.array(
        *[
            F.struct(
                F.lit(label).alias("bin"),
                F.lit(i + 1).alias("bin_order"),
                F.col(f"b{i}").alias("count"),
            )
            for i, (label, _, _) in enumerate(RATING_BINS)
        ]
    )
    return per_scope.select("scope", F.inline(cells))


def correlation_matrix(corr: DataFrame) -> DataFrame:
    """Per scope, the 5x5 symmetric matrix with a unit diagonal (25 rows)."""
    per_scope = corr.groupBy("scope").agg(
        F.map_from_entries(
            F.collect_list(F.struct(F.concat_ws("|", "var1", "var2"), F.col("pearson")))
        ).alias("m")
    )
    cells = F.array(
        *[
            F.struct(
                F.lit(a).alias("row_var"),
                F.lit(b).alias("col_var"),
                F.lit(i + 1).alias("row_order"),
                F.lit(j + 1).alias("col_order"),
            )
            for i, a in enumerate(CORRELATION_VARS)
            for j, b in enumerate(CORRELATION_VARS)
        ]
    )
    grid = per_scope.select("scope", "m", F.inline(cells))
    value = F.when(F.col("row_var") == F.col("col_var"), F.lit(1.0)).otherwise(
        F.coalesce(
            F.try_element_at("m", F.concat_ws("|", "row_var", "col_var")),
            F.try_element_at("m", F.concat_ws("|", "col_var", "row_var")),
        )
    )
    return grid.select("scope", "row_var", "col_var", "row_order", "col_order", value.alias("value"))


def evolution_matrix(evolution: DataFrame) -> DataFrame:
    """Per scope, genre x period shares with 0 where a genre is absent.

    Axes hold the periods and genres seen in the scope (at most the leading
    genres and the period labels, so each scope's grid is bounded).
    """
    genres = evolution.groupBy("scope", "genre").agg(
        F.min(F.struct("period", (-F.col("share")).alias("neg_share"))).alias("_first")
    )
    genre_order = F.row_number().over(
        Window.partitionBy("scope").orderBy("_first.period", "_first.neg_share", "genre")
    )
    genres = genres.select("scope", "genre", genre_order.alias("genre_order"))
    periods = evolution.groupBy("scope").agg(F.array_sort(F.collect_set("period")).alias("periods"))
    grid = genres.join(periods, "scope").select(
        "scope", "genre", "genre_order", F.posexplode("periods").alias("_pos", "period")
    )
    cells = grid.join(evolution.select("scope", "genre", "period", "share"),
                      ["scope", "genre", "period"], "left")
    return cells.select(
        "scope", "genre", "period",
        F.coalesce("share", F.lit(0.0)).alias("share"),
        "genre_order",
        (F.col("_pos") + 1).cast("int").alias("period_order"),
    )


def growth_summary(yearly: DataFrame) -> DataFrame:
    """Per scope: total of yearly counts and the peak year (earliest on a tie)."""
    best = F.max_by(F.struct("release_year", "count"),
                    F.struct(F.col("count"), (-F.col("release_year")).alias("neg_year")))
    return yearly.groupBy("scope").agg(
        F.sum("count").alias("total_count"), best.alias("_peak")
    ).select(
        "scope", "total_count",
        F.col("_peak.release_year").alias("peak_year"),
        F.col("_peak.count").alias("peak_count"),
    )


def growth_trend(yearly: DataFrame, digits: int = 1) -> DataFrame:
    """Per scope and year: count, rating and trailing three-row mean of counts."""
    w = Window.partitionBy("scope").orderBy("release_year").rowsBetween(-2, 0)
    return yearly.select(
        "scope", "release_year", "count",
        _shown_rating().alias("avg_rating"),
        round_half_even(F.avg("count").over(w), digits).alias("rolling"),
    )


def yoy_growth(yearly: DataFrame) -> DataFrame:
    """Per scope, change in count between the last two years present."""
    by_year = Window.partitionBy("scope").orderBy("release_year")
    latest = Window.partitionBy("scope").orderBy(F.desc("release_year"))
    framed = yearly.select(
        "scope",
        F.col("release_year").alias("last_year"),
        F.lag("release_year").over(by_year).alias("prev_year"),
        F.col("count").alias("last_count"),
        F.lag("count").over(by_year).alias("prev_count"),
        F.row_number().over(latest).alias("_from_end"),
    ).filter(F.col("_from_end") == 1)
    pct = F.try_divide(F.col("last_count") - F.col("prev_count"), F.col("prev_count")) * 100.0
    return framed.select(
        "scope", "last_year", "prev_year", "last_count", "prev_count",
        round_half_even(pct, 1).alias("growth_pct"),
    )


TITLE_FIELDS = ["title", "release_year", "vote_average", "popularity", "budget", "revenue",
                "roi", "genres", "language"]


def top_title_records(clean: DataFrame, n: int = 10) -> DataFrame:
    """Per scope, distinct title records ranked by raw popularity, with raw values."""
    if n < 0:
        raise ValueError("n must be >= 0")
    records = with_scopes(clean.select("country", *TITLE_FIELDS)).drop("country").distinct()
    order = [F.desc("popularity"), *[F.asc_nulls_first(c) for c in TITLE_FIELDS if c != "popularity"]]
    return top_k(records, ["scope"], order, n)


def shown_titles(records: DataFrame) -> DataFrame:
    """Display form of ranked title records."""
    return records.select(
        "scope", "rank", "title", "release_year",
        round_half_even("vote_average", 1).alias("rating"),
        round_half_even("popularity", 1).alias("popularity"),
        shown_amount("budget").alias("budget_m"),
        shown_amount("revenue").alias("revenue_m"),
        clamp_roi("roi").alias("roi"),
        "genres", "language",
    )


def top_titles(clean: DataFrame, n: int = 10) -> DataFrame:
    """Per scope, the ``n`` most popular distinct title records."""
    return shown_titles(top_title_records(clean, n))


# Sort choices of the title table: shown column -> (raw column, display form).
RERANK_FIELDS = {
    "popularity": ("popularity", lambda c: round_half_even(c, 1)),
    "rating": ("vote_average", lambda c: round_half_even(c, 1)),
    "budget_m": ("budget", shown_amount),
    "revenue_m": ("revenue", shown_amount),
    "roi": ("roi", clamp_roi),
}


def rerank_titles(records: DataFrame, sort_by: str = "popularity") -> DataFrame:
    """Re-order chosen title records by a measure, descending with NULL last.

    ``records`` are the raw ranked rows of ``top_title_records``; the order
    uses the raw value and ties keep the earlier rank.
    """
    if sort_by not in RERANK_FIELDS:
        raise ValueError(f"sort_by must be one of {sorted(RERANK_FIELDS)}")
    raw, shown = RERANK_FIELDS[sort_by]
    w = Window.partitionBy("scope").orderBy(F.desc_nulls_last(raw), F.asc("rank"))
    return records.select(
        "scope",
        F.row_number().over(w).alias("new_rank"),
        "rank",
        "title",
        shown(F.col(raw)).alias("sort_value"),
    )
