"""Viewing-report marts, rankings and trends.

Cumulative ``All-Time`` rows repeat the half-year figures, so genre and
country totals use dated rows only (a NULL period counts as dated), while the
period mart keeps every labelled period.  Sums over only NULLs are 0; means
over only NULLs are NULL.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cinestat.functions.numeric import round_half_even
from cinestat.operators.cleaning import dated_rows
from cinestat.operators.scopes import top_k

CUMULATIVE_PERIOD = "All-Time"
HOME_COUNTRY = "United States"


def _total(c: str) -> Column:
    return F.coalesce(F.sum(c), F.lit(0.0))


def engagement_genre_stats(clean_eng: DataFrame) -> DataFrame:
    """Per genre over dated rows: row count, metric totals and means."""
    return (
        dated_rows(clean_eng)
        .filter(F.col("primary_genre").isNotNull())
        .groupBy("primary_genre")
        .agg(
            F.count("title").alias("title_count"),
            _total("hours_viewed_millions").alias("total_hours"),
            _total("views_millions").alias("total_views"),
            F.avg("hours_viewed_millions").alias("avg_hours"),
            F.avg("views_millions").alias("avg_views"),
        )
    )


def engagement_country_stats(clean_eng: DataFrame) -> DataFrame:
    """Per origin country over dated rows: row count and metric totals."""
    return (
        dated_rows(clean_eng)
        .filter(F.col("country_origin").isNotNull())
        .groupBy("country_origin")
        .agg(
            F.count("title").alias("title_count"),
            _total("hours_viewed_millions").alias("total_hours"),
            _total("views_millions").alias("total_views"),
        )
    )


def engagement_period_stats(clean_eng: DataFrame) -> DataFrame:
    """Per labelled period, cumulative included: rows, totals, movie and series rows."""
    return (
        clean_eng.filter(F.col("report_period").isNotNull())
        .groupBy("report_period")
        .agg(
            F.count(F.lit(1)).alias("title_count"),
            _total("hours_viewed_millions").alias("total_hours"),
            _total("views_millions").alias("total_views"),
            F.count_if(F.col("content_type") == "Movie").alias("movie_count"),
            F.count_if(F.col("content_type") == "TV Show").alias("tv_count"),
        )
    )


def _leader(stats: DataFrame, name: str) -> Column:
    """Scalar subquery: the name with the largest total views, ties by name."""
    best = stats.orderBy(F.desc("total_views"), F.asc(name)).limit(1).select(name)
    return best.scalar()


def engagement_kpis(clean_eng: DataFrame) -> DataFrame:
    """One row of headline viewing figures.

    The leaders and the content-type map are scalar subqueries over small
    aggregates, so the result is one row without joining single-row frames.
    """
    dated = F.col("report_period").isNotNull() & (F.col("report_period") != CUMULATIVE_PERIOD)
    hours = F.when(dated, F.col("hours_viewed_millions"))
    views = F.when(dated, F.col("views_millions"))
    types = (
        clean_eng.filter(F.col("content_type").isNotNull())
        .groupBy("content_type")
        .agg(F.count(F.lit(1)).alias("n"))
        .agg(F.map_from_entries(F.collect_list(F.struct("content_type", "n"))).alias("m"))
        .scalar()
    )
    return clean_eng.agg(
        F.count(F.lit(1)).alias("total_titles"),
        F.count(hours).alias("titles_with_hours"),
        F.count(views).alias("titles_with_views"),
        round_half_even(F.coalesce(F.sum(hours), F.lit(0.0)), 1).alias("sum_hours"),
        round_half_even(F.coalesce(F.sum(views), F.lit(0.0)), 1).alias("sum_views"),
    ).select(
        "*",
        _leader(engagement_country_stats(clean_eng), "country_origin").alias("top_country_by_views"),
        _leader(engagement_genre_stats(clean_eng), "primary_genre").alias("top_genre_by_views"),
        F.coalesce(types, F.create_map().cast("map<string,bigint>")).alias("content_types"),
    )


def engagement_top(
    clean_eng: DataFrame, metric: str = "views", content_type: str | None = None, n: int = 15
) -> DataFrame:
    """The ``n`` report rows with the largest chosen metric (cumulative rows included)."""
    if n < 0:
        raise ValueError("n must be >= 0")
    col = "hours_viewed_millions" if metric == "hours" else "views_millions"
    rows = clean_eng.filter(F.col(col).isNotNull())
    if content_type not in (None, "All"):
        rows = rows.filter(F.col("content_type") == F.lit(content_type))
    others = ["content_type", "primary_genre", "genre_detail", "country_origin", "language",
              "premiere_date", "hours_viewed_millions", "views_millions", "source"]
    order = [F.desc(col), F.asc_nulls_first("title"), F.asc_nulls_first("report_period"),
             *[F.asc_nulls_first(c) for c in others]]
    ranked = top_k(rows, [], order, n)
    return ranked.select("rank", "title", "content_type", "primary_genre", "country_origin",
                         "report_period", "hours_viewed_millions", "views_millions")


def engagement_by_genre(genre_stats: DataFrame) -> DataFrame:
    """Every viewing genre ranked by total views, totals rounded."""
    w = Window.orderBy(F.desc("total_views"), F.asc("primary_genre"))
    return genre_stats.select(
        F.row_number().over(w).alias("rank"),
        "primary_genre",
        "title_count",
        round_half_even("total_views", 1).alias("total_views"),
        round_half_even("total_hours", 1).alias("total_hours"),
    )


def engagement_by_country(country_stats: DataFrame, n: int = 15) -> DataFrame:
    """The ``n`` origin countries with the most views, totals rounded."""
    ranked = top_k(country_stats, [], [F.desc("total_views"), F.asc("country_origin")], n)
    return ranked.select(
        "rank", "country_origin", "title_count",
        round_half_even("total_views", 1).alias("total_views"),
        round_half_even("total_hours", 1).alias("total_hours"),
    )


def engagement_trend(period_stats: DataFrame, half_years: DataFrame) -> DataFrame:
    """Totals per known half-year in calendar order; absent periods omitted.

    The half-year list is a small calendar table and is broadcast.
    """
    periods = F.broadcast(half_years.select(F.col("period").alias("report_period"), "ordinal"))
    return period_stats.join(periods, "report_period").select(
        "report_period", "ordinal", "title_count",
        round_half_even("total_hours", 1).alias("total_hours"),
        round_half_even("total_views", 1).alias("total_views"),
        "movie_count", "tv_count",
    )


def period_growth(trend: DataFrame) -> DataFrame:
    """Change in rounded total views between the last two half-years present."""
    by_ord = Window.orderBy("ordinal")
    from_end = Window.orderBy(F.desc("ordinal"))
    framed = trend.select(
        F.lag("report_period").over(by_ord).alias("prev_period"),
        F.col("report_period").alias("last_period"),
        F.lag("total_views").over(by_ord).alias("prev_views"),
        F.col("total_views").alias("last_views"),
        F.row_number().over(from_end).alias("_from_end"),
    ).filter((F.col("_from_end") == 1) & F.col("prev_period").isNotNull())
    pct = F.when(
        F.col("prev_views") == 0, F.lit(0.0)
    ).otherwise((F.col("last_views") - F.col("prev_views")) / F.col("prev_views") * 100.0)
    return framed.select(
        "prev_period", "last_period", "prev_views", "last_views",
        round_half_even(pct, 1).alias("pct"),
    )


def top_viewed_genres(clean_eng: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` genres with the most views in dated rows (unrounded)."""
    totals = (
        dated_rows(clean_eng)
        .filter(F.col("primary_genre").isNotNull())
        .groupBy("primary_genre")
        .agg(_total("views_millions").alias("total_views"))
    )
    ranked = top_k(totals, [], [F.desc("total_views"), F.asc("primary_genre")], n)
    return ranked.select("rank", "primary_genre", "total_views")


def dense_period_totals(clean_eng: DataFrame, half_years: DataFrame) -> DataFrame:
    """Totals for every known half-year; a period without rows gives NULLs."""
    sums = (
        dated_rows(clean_eng)
        .filter(F.col("report_period").isNotNull())
        .groupBy("report_period")
        .agg(_total("views_millions").alias("total_views"),
             _total("hours_viewed_millions").alias("total_hours"))
    )
    periods = half_years.select(F.col("period").alias("report_period"), "ordinal")
    return periods.join(sums, "report_period", "left").select(
        "report_period", "ordinal", "total_views", "total_hours"
    )


def title_movement(clean_eng: DataFrame, half_years: DataFrame) -> DataFrame:
    """Which titles entered, left, rose or fell from one half-year report to the next.

    Reports are the known half-years with any views; others are skipped.  Each
    title's total is sent to its own report and to the one after it, where the
    two meet by title, so no report is held as a whole.
    """
    periods = F.broadcast(half_years.select(F.col("period").alias("report_period"), "ordinal"))
    seen = clean_eng.filter(F.col("title").isNotNull() & F.col("views_millions").isNotNull()).join(
        periods, "report_period")
    in_order = Window.orderBy("ordinal")
    reports = seen.select("report_period", "ordinal").distinct().select(
        "report_period", F.lag("report_period").over(in_order).alias("prev_period"),
        F.lead("report_period").over(in_order).alias("next_period"))
    totals = seen.groupBy("report_period", "title").agg(round_half_even(F.sum("views_millions"), 1).alias("total"))
    missing, total = F.lit(None).cast("double"), F.col("total")
    sides = totals.join(reports, "report_period").select("title", F.inline(F.array(
        F.struct(F.col("report_period"), total.alias("views"), missing.alias("prev_views")),
        F.struct(F.col("next_period").alias("report_period"), missing.alias("views"), total.alias("prev_views")))))
    met = sides.groupBy("report_period", "title").agg(
        F.max("views").alias("views"), F.max("prev_views").alias("prev_views"))
    change = round_half_even(F.col("views") - F.col("prev_views"), 1)
    status = (F.when(F.col("prev_views").isNull(), "new").when(F.col("views").isNull(), "gone")
              .when(change > 0, "up").when(change < 0, "down").otherwise("same"))
    return met.join(reports.filter(F.col("prev_period").isNotNull()), "report_period").select(
        "report_period", "prev_period", "title", "views", "prev_views", change.alias("change"),
        status.alias("status"))


def viewing_retention(clean_eng: DataFrame, half_years: DataFrame) -> DataFrame:
    """How well titles keep their audience after their first half-year report.

    A cohort is all titles first seen in one report.  Its views in every report
    from then on are shown beside those of the first; a report without any of its
    titles counts as 0 views.
    """
    periods = F.broadcast(half_years.select(F.col("period").alias("report_period"), "ordinal"))
    seen = clean_eng.filter(F.col("title").isNotNull() & F.col("views_millions").isNotNull()).join(periods, "report_period")
    totals = seen.groupBy("title", "ordinal").agg(F.sum("views_millions").alias("views"))
    first = F.min("ordinal").over(Window.partitionBy("title")).alias("first")
    found = totals.select("title", "ordinal", "views", first).groupBy("first", "ordinal").agg(
        F.count(F.lit(1)).alias("active_titles"), F.sum("views").alias("views"))
    reports = found.groupBy("ordinal").agg(F.count(F.lit(1))).join(periods, "ordinal").select("ordinal", "report_period")
    start = found.filter("first = ordinal").select("first", F.col("active_titles").alias("cohort_titles"), F.col("views").alias("start_views"))
    start = start.join(reports.select(F.col("ordinal").alias("first"), F.col("report_period").alias("cohort")), "first")
    every = start.join(reports, F.col("ordinal") >= F.col("first")).join(found, ["first", "ordinal"], "left")
    views = F.coalesce("views", F.lit(0.0))
    return every.select("cohort", "report_period", (F.col("ordinal") - F.col("first")).alias("age"), "cohort_titles",
                        F.coalesce("active_titles", F.lit(0)).cast("long").alias("active_titles"), views.alias("views"),
                        (views / F.nullif("start_views", F.lit(0.0)) * 100.0).alias("views_pct"))
