"""Rule-based insights.

Each rule is a filter and projection over a mart giving at most one row per
scope: ``(scope, rule, type, subject, value, value2, sentiment, body)``.  The
market and viewing insight lists are unions of their rules, numbered in rule
order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cinestat.functions.numeric import clamp_roi, round_half_even
from cinestat.operators.engagement import HOME_COUNTRY
from cinestat.operators.scopes import scoped_agg, top_k

INSIGHT_COLUMNS = ["rule", "type", "subject", "value", "value2", "sentiment", "body"]


def _insight(df: DataFrame, rule: str, type_: str, subject: Column, value: Column,
             value2: Column, sentiment: Column | str, body: Column, scoped: bool = True) -> DataFrame:
    sent = F.lit(sentiment) if isinstance(sentiment, str) else sentiment
    cols = [
        F.lit(rule).alias("rule"),
        F.lit(type_).alias("type"),
        subject.cast("string").alias("subject"),
        value.cast("double").alias("value"),
        value2.cast("double").alias("value2"),
        sent.alias("sentiment"),
        body.alias("body"),
    ]
    return df.select(*(["scope"] if scoped else []), *cols)


def _fmt(c: Column, digits: int) -> Column:
    return F.format_number(c, digits)


def insight_best_roi(genre_stats: DataFrame, min_count: int = 15) -> DataFrame:
    """The genre with the best mean ROI among genres with enough films."""
    best = top_k(genre_stats.filter(F.col("count") >= min_count), ["scope"],
                 [F.desc_nulls_last("avg_roi"), F.asc("genre")], 1)
    best = best.filter(F.col("avg_roi").isNotNull() & (F.col("avg_roi") != 0))
    roi = clamp_roi("avg_roi")
    body = F.format_string("%s has the highest mean return on investment, %s%% over %d films.",
                           F.col("genre"), _fmt(roi, 1), F.col("count"))
    return _insight(best, "best_roi", "roi", F.col("genre"), roi, F.col("count"), "positive", body)


def _pair(corr: DataFrame, a: str, b: str) -> DataFrame:
    return corr.filter((F.col("var1") == a) & (F.col("var2") == b) & F.col("pearson").isNotNull())


def insight_budget_revenue(corr: DataFrame) -> DataFrame:
    """Grade the budget-revenue correlation."""
    rows = _pair(corr, "budget", "revenue")
    r = F.col("pearson")
    grade = F.when(F.abs(r) > 0.7, "strong").when(F.abs(r) > 0.4, "moderate").otherwise("weak")
    direction = F.when(r > 0, "positive").when(r < 0, "negative").otherwise("zero")
    pays = F.when(F.abs(r) > 0.5, F.lit(1.0)).otherwise(F.lit(0.0))
    body = F.format_string(
        "Budget and revenue show a %s %s correlation (r = %s); %s.",
        grade, direction, _fmt(r, 4),
        F.when(r > 0.5, "bigger budgets tend to go with bigger revenue")
        .when(r < -0.5, "bigger budgets tend to go with smaller revenue")
        .otherwise("budget alone says little about revenue"),
    )
    return _insight(rows, "budget_revenue", "correlation", grade, r, pays, "neutral", body)


def insight_volume_trend(yearly: DataFrame) -> DataFrame:
    """Change in film count between the last two release years."""
    by_year = Window.partitionBy("scope").orderBy("release_year")
    from_end = Window.partitionBy("scope").orderBy(F.desc("release_year"))
    last = yearly.select(
        "scope", "release_year", "count",
        F.lag("release_year").over(by_year).alias("prev_year"),
        F.lag("count").over(by_year).alias("prev_count"),
        F.row_number().over(from_end).alias("_from_end"),
    ).filter((F.col("_from_end") == 1) & F.col("prev_year").isNotNull())
    pct = F.when(F.col("prev_count") == 0, F.lit(0.0)).otherwise(
        round_half_even((F.col("count") - F.col("prev_count")) / F.col("prev_count") * 100.0, 1))
    last = last.withColumn("pct", pct)
    change = (F.when(F.col("count") > F.col("prev_count"), "grew")
              .when(F.col("count") < F.col("prev_count"), "fell").otherwise("was unchanged"))
    body = F.format_string("Film count %s from %d in %d to %d in %d (%s%%).", change,
                           F.col("prev_count"), F.col("prev_year"), F.col("count"),
                           F.col("release_year"), _fmt(F.col("pct"), 1))
    sentiment = F.when(F.col("pct") > 0, "positive").otherwise("warning")
    return _insight(last, "volume_trend", "growth", F.col("release_year"), F.col("pct"),
                    F.col("count"), sentiment, body)


def insight_language(clean: DataFrame, language_stats: DataFrame) -> DataFrame:
    """The leading language and its share of all rows in the scope."""
    lead = top_k(language_stats, ["scope"], [F.desc("count"), F.asc("language")], 1)
    totals = scoped_agg(clean, [], [F.count(F.lit(1)).alias("_rows")])
    rows = lead.join(totals, "scope").withColumn(
        "share", round_half_even(F.col("count") / F.col("_rows") * 100.0, 1))
    subject = F.upper("language")
    body = F.format_string("%s is the leading language with %d titles, %s%% of all rows.",
                           subject, F.col("count"), _fmt(F.col("share"), 1))
    return _insight(rows, "language", "language", subject, F.col("share"), F.col("count"),
                    "neutral", body)


def insight_best_rated(genre_stats: DataFrame, min_count: int = 20) -> DataFrame:
    """The genre with the highest mean rating among genres with enough films."""
    best = top_k(genre_stats.filter(F.col("count") >= min_count), ["scope"],
                 [F.desc_nulls_last("avg_rating"), F.asc("genre")], 1)
    rating = round_half_even("avg_rating", 2)
    body = F.format_string("%s has the highest mean rating, %s over %d films.",
                           F.col("genre"), _fmt(rating, 2), F.col("count"))
    return _insight(best, "best_rated", "rating", F.col("genre"), rating, F.col("count"),
                    "positive", body)


def insight_worst_roi(genre_stats: DataFrame, min_count: int = 15) -> DataFrame:
    """Warn about the genre with the lowest mean ROI when it is negative."""
    worst = top_k(genre_stats.filter(F.col("count") >= min_count), ["scope"],
                  [F.asc_nulls_first("avg_roi"), F.asc("genre")], 1)
    worst = worst.filter(F.col("avg_roi").isNotNull() & (F.col("avg_roi") < 0))
    roi = clamp_roi("avg_roi")
    body = F.format_string("%s loses money on average: mean return on investment %s%% over %d films.",
                           F.col("genre"), _fmt(roi, 1), F.col("count"))
    return _insight(worst, "worst_roi", "warning", F.col("genre"), roi, F.col("count"),
                    "negative", body)


def insight_popularity_gap(corr: DataFrame, threshold: float = 0.2) -> DataFrame:
    """Note when rating and popularity are nearly uncorrelated."""
    rows = _pair(corr, "vote_average", "popularity").filter(F.abs("pearson") < threshold)
    body = F.format_string("Rating and popularity are nearly uncorrelated (r = %s).",
                           _fmt(F.col("pearson"), 4))
    return _insight(rows, "popularity_gap", "insight", F.lit("rating_vs_popularity"),
                    F.col("pearson"), F.lit(None), "neutral", body)


def insight_anova(anova: DataFrame) -> DataFrame:
    """Whether ROI differs significantly across the most common genres."""
    rows = anova.filter(F.col("p_value").isNotNull())
    p = F.col("p_value")
    shown_p = F.when(p < 0.001, F.lit("p < 0.001")).otherwise(F.concat(F.lit("p = "), _fmt(p, 5)))
    verdict = F.when(F.col("significant"), "differs significantly").otherwise(
        "does not differ significantly")
    body = F.format_string(
        "Return on investment %s across the %d most common genres (chosen by film count, "
        "not by return): F = %s, %s.",
        verdict, F.col("n_tested"), _fmt(F.col("f_stat"), 2), shown_p)
    subject = F.when(F.col("significant"), "significant").otherwise("not_significant")
    return _insight(rows, "anova", "stats", subject, p, F.col("f_stat"), "neutral", body)


def ranked_union(parts: list[DataFrame], partition: list[str]) -> DataFrame:
    """Union rule outputs and number them per partition in list order."""
    tagged = [p.withColumn("_order", F.lit(i)) for i, p in enumerate(parts)]
    allrows = tagged[0]
    for p in tagged[1:]:
        allrows = allrows.unionByName(p)
    w = Window.partitionBy(*partition).orderBy("_order")
    return allrows.withColumn("rank", F.row_number().over(w)).drop("_order")


def market_insights(parts: list[DataFrame]) -> DataFrame:
    """Per scope, the fired market rules numbered in rule order."""
    return ranked_union(parts, ["scope"]).select("scope", *INSIGHT_COLUMNS, "rank")


def insight_most_watched(genre_stats: DataFrame) -> DataFrame:
    """The genre with the most views in dated reports."""
    best = top_k(genre_stats, [], [F.desc("total_views"), F.asc("primary_genre")], 1)
    views = round_half_even("total_views", 0)
    body = F.format_string("%s is the most watched genre with %s million views over %d report rows.",
                           F.col("primary_genre"), _fmt(views, 0), F.col("title_count"))
    return _insight(best, "most_watched", "engagement", F.col("primary_genre"), views,
                    F.col("title_count"), "positive", body, scoped=False)


def insight_viewing_trend(growth: DataFrame) -> DataFrame:
    """Change in total views between the last two half-year reports."""
    change = (F.when(F.col("last_views") > F.col("prev_views"), "rose")
              .when(F.col("last_views") < F.col("prev_views"), "fell").otherwise("held steady"))
    body = F.format_string("Views %s from %s million in %s to %s million in %s (%s%%).",
                           change, _fmt(F.col("prev_views"), 1), F.col("prev_period"),
                           _fmt(F.col("last_views"), 1), F.col("last_period"), _fmt(F.col("pct"), 1))
    sentiment = F.when(F.col("pct") >= 0, "positive").otherwise("warning")
    return _insight(growth, "viewing_trend", "trend", F.col("last_period"), F.col("pct"),
                    F.col("last_views"), sentiment, body, scoped=False)


def insight_international(clean_eng: DataFrame, country_stats: DataFrame,
                          home: str = HOME_COUNTRY) -> DataFrame:
    """Dated rows from outside the home country as a share of all rows.

    The denominator counts every row, cumulative ones included.
    """
    abroad = (country_stats.filter(F.col("country_origin") != F.lit(home))
              .agg(F.coalesce(F.sum("title_count"), F.lit(0)).alias("n")).scalar())
    rows = clean_eng.agg(F.count(F.lit(1)).alias("total")).filter(F.col("total") > 0).select(
        "total", abroad.alias("n"))
    share = round_half_even(F.col("n") / F.col("total") * 100.0, 1)
    body = F.format_string("%s%% of viewing rows (%d of %d) come from outside %s.",
                           _fmt(share, 1), F.col("n"), F.col("total"), F.lit(home))
    return _insight(rows, "international", "international", F.lit(home), share, F.col("n"),
                    "neutral", body, scoped=False)


def insight_content_mix(clean_eng: DataFrame) -> DataFrame:
    """Series versus movie split among all rows, when both exist."""
    counts = clean_eng.agg(
        F.count_if(F.col("content_type") == "TV Show").alias("tv"),
        F.count_if(F.col("content_type") == "Movie").alias("mv"),
    ).filter((F.col("tv") > 0) & (F.col("mv") > 0))
    both = F.col("tv") + F.col("mv")
    tv = round_half_even(F.col("tv") / both * 100.0, 0)
    mv = round_half_even(F.col("mv") / both * 100.0, 0)
    body = F.format_string("Series make up %s%% and movies %s%% of the %d series and movie rows.",
                           _fmt(tv, 0), _fmt(mv, 0), both)
    return _insight(counts, "content_mix", "mix", F.lit("tv_vs_movie"), tv, mv, "neutral", body,
                    scoped=False)


def engagement_insights(parts: list[DataFrame]) -> DataFrame:
    """The fired viewing rules numbered in rule order."""
    return ranked_union(parts, []).select(*INSIGHT_COLUMNS, "rank")
