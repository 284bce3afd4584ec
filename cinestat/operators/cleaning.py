"""Cleaning of the raw catalogue and viewing report.

The catalogue arrives as one row per exported film record with every measure
as text.  Cleaning drops blocked content first, then parses measures, keeps
rows with a numeric release year and explodes the production-country list so
that each clean row is one (film, listed country).  The viewing report keeps
its rows as they are and only parses its two metrics and the premiere date.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cinestat.functions.numeric import parse_number
from cinestat.functions.text import comma_tokens, strip_ws, terms_pattern

# Budget at or above which a film's budget and revenue are trusted.
FINANCIAL_FLOOR = 50_000.0

ISO_DATE = r"^\d{4}-\d{2}-\d{2}$"


def blocked_pattern(blocked_terms: DataFrame) -> str | None:
    """Content filter built from the blocked-terms table, a list kept by hand."""
    rows = blocked_terms.select("term", "match").collect()
    return terms_pattern([(r["term"], r["match"]) for r in rows if r["term"]])


def matches_blocked(c: Column | str, pattern: str | None) -> Column:
    """True when the text holds a blocked term; NULL text counts as empty."""
    x = F.col(c) if isinstance(c, str) else c
    return F.lit(False) if pattern is None else F.coalesce(x.rlike(pattern), F.lit(False))


def blocked_titles(raw: DataFrame, pattern: str | None) -> DataFrame:
    """Catalogue rows removed by the content filter, with where the match was."""
    flagged = raw.select(
        "show_id",
        "title",
        matches_blocked("title", pattern).alias("in_title"),
        matches_blocked("description", pattern).alias("in_description"),
    )
    return flagged.filter(F.col("in_title") | F.col("in_description"))


def drop_blocked(raw: DataFrame, pattern: str | None) -> DataFrame:
    """Remove rows whose title or description holds a blocked term."""
    if pattern is None:
        return raw
    return raw.filter(~(matches_blocked("title", pattern) | matches_blocked("description", pattern)))


def iso_date(c: Column | str) -> Column:
    """Parse strict ISO ``yyyy-MM-dd`` text; anything else is NULL."""
    x = F.col(c) if isinstance(c, str) else c
    return F.when(x.rlike(ISO_DATE), F.try_to_date(x, "yyyy-MM-dd"))


def financial_columns(budget: Column, revenue: Column, floor: float = FINANCIAL_FLOOR) -> dict[str, Column]:
    """has_financials, profit, roi and profit_margin from cleaned amounts."""
    financed = budget >= F.lit(floor)
    profit = F.when(financed, revenue - budget)
    return {
        "has_financials": financed,
        "profit": profit,
        "roi": F.when(financed, (revenue - budget) / budget * 100.0),
        "profit_margin": F.when(financed & (revenue > 0), (revenue - budget) / revenue * 100.0),
    }


CLEAN_CATALOGUE_COLUMNS = [
    "show_id", "title", "country", "country_pos", "release_year", "genres", "primary_genre",
    "language", "director", "cast", "description", "date_added", "budget", "revenue",
    "popularity", "vote_average", "vote_count", "has_financials", "profit", "roi",
    "profit_margin", "decade",
]


def first_genre(genres: Column) -> Column:
    """The first genre of a comma-separated list, ``Unknown`` if it is blank."""
    return F.coalesce(F.nullif(strip_ws(F.get(F.split(genres, ","), 0)), F.lit("")), F.lit("Unknown"))


def clean_catalogue(raw: DataFrame, pattern: str | None, floor: float = FINANCIAL_FLOOR) -> DataFrame:
    """One row per (film, listed production country) with parsed measures.

    Order of steps: content filter; drop ``rating``/``duration``; keep rows with
    a finite numeric year (truncated); explode countries (NULL is ``Unknown``,
    tokens trimmed, empty and repeated tokens kept); parse measures (junk to 0);
    financial metrics; decade; primary genre; defaults for missing text.
    """
    kept = drop_blocked(raw, pattern).drop("rating", "duration")
    year = parse_number("release_year").try_cast("int")
    with_year = kept.withColumn("release_year", year).filter(F.col("release_year").isNotNull())

    measures = {
        m: F.coalesce(parse_number(m), F.lit(0.0))
        for m in ("popularity", "vote_average", "budget", "revenue")
    }
    vote_count = F.coalesce(parse_number("vote_count"), F.lit(0.0)).try_cast("long")
    parsed = with_year.withColumns({**measures, "vote_count": F.coalesce(vote_count, F.lit(0))})

    genres = F.coalesce(F.col("genres"), F.lit(""))
    parsed = parsed.withColumns(
        {
            "genres": genres,
            "primary_genre": first_genre(genres),
            "language": F.coalesce(F.col("language"), F.lit("unknown")),
            "director": F.coalesce(F.col("director"), F.lit("Unknown")),
            "cast": F.coalesce(F.col("cast"), F.lit("")),
            "description": F.coalesce(F.col("description"), F.lit("")),
            "date_added": iso_date("date_added"),
            "decade": (F.floor(F.col("release_year") / 10) * 10).cast("int"),
            **financial_columns(F.col("budget"), F.col("revenue"), floor),
        }
    )
    exploded = parsed.select(
        "*",
        F.posexplode(comma_tokens(F.coalesce(F.col("country"), F.lit("Unknown")))).alias(
            "_pos", "_country"
        ),
    )
    return exploded.withColumns(
        {"country": F.col("_country"), "country_pos": (F.col("_pos") + 1).cast("int")}
    ).select(*CLEAN_CATALOGUE_COLUMNS)


TITLES_TABLE_COLUMNS = [
    "show_id", "title", "country", "release_year", "genres", "primary_genre", "language",
    "director", "budget", "revenue", "roi", "profit_margin", "popularity", "vote_average",
    "vote_count", "has_financials",
]


def titles_table(clean: DataFrame) -> DataFrame:
    """Stored projection of the clean catalogue that the market marts read."""
    return clean.select(*TITLES_TABLE_COLUMNS)


CLEAN_ENGAGEMENT_COLUMNS = [
    "title", "content_type", "primary_genre", "genre_detail", "country_origin", "language",
    "report_period", "premiere_date", "hours_viewed_millions", "views_millions", "source",
    "primary_metric",
]


def clean_engagement(raw: DataFrame) -> DataFrame:
    """Parse the viewing report: metrics as finite numbers, ISO premiere date, metric tag.

    Text columns are kept exactly as given and neither metric is derived from
    the other.
    """
    hours = parse_number("hours_viewed_millions")
    views = parse_number("views_millions")
    parsed = raw.withColumns(
        {
            "hours_viewed_millions": hours,
            "views_millions": views,
            "premiere_date": iso_date("premiere_date"),
        }
    )
    tag = (
        F.when(F.col("hours_viewed_millions").isNotNull(), F.lit("hours"))
        .when(F.col("views_millions").isNotNull(), F.lit("views"))
        .otherwise(F.lit("none"))
    )
    return parsed.withColumn("primary_metric", tag).select(*CLEAN_ENGAGEMENT_COLUMNS)


ENGAGEMENT_TABLE_COLUMNS = [
    "title", "content_type", "primary_genre", "genre_detail", "country_origin", "language",
    "report_period", "premiere_date", "hours_viewed_millions", "views_millions",
    "primary_metric", "source",
]


def engagement_table(clean: DataFrame) -> DataFrame:
    """Stored form of the viewing report: premiere date as ISO text."""
    return clean.withColumn(
        "premiere_date", F.date_format("premiere_date", "yyyy-MM-dd")
    ).select(*ENGAGEMENT_TABLE_COLUMNS)


def dated_rows(clean_eng: DataFrame) -> DataFrame:
    """Rows that are not the cumulative ``All-Time`` report (NULL period kept)."""
    return clean_eng.filter(~F.col("report_period").eqNullSafe("All-Time"))
