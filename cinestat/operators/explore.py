"""Exploratory analyses of the catalogue.

These use their own grains and thresholds: one row per exact title for
distinct-film questions, and the raw export for showing how placeholder
budgets distort returns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cinestat.functions.numeric import clamp, parse_number, round_half_even
from cinestat.functions.text import comma_tokens
from cinestat.operators.scopes import top_k
from cinestat.operators.stats import SAMPLE_SEED, pearson_r


def first_per_title(clean: DataFrame, *columns: str) -> DataFrame:
    """One row per exact title (NULL titles form one group): the smallest
    show_id, then the first listed country; exact copies that differ in other
    fields are then ordered by the returned fields, so the pick is stable."""
    first = F.min(F.struct(F.col("show_id").alias("_id"), F.col("country_pos").alias("_pos"), *columns))
    return clean.groupBy("title").agg(first.alias("_r")).select("title", *(f"_r.{c}" for c in columns))


def unique_titles_per_year(clean: DataFrame, first_year: int = 2000, last_year: int = 2025) -> DataFrame:
    """Distinct titles per release year within a year range."""
    titles = first_per_title(clean, "release_year")
    return (
        titles.filter(F.col("release_year").between(first_year, last_year))
        .groupBy("release_year")
        .agg(F.count(F.lit(1)).alias("title_count"))
    )


def naive_roi_by_genre(raw: DataFrame, n: int = 10) -> DataFrame:
    """Mean ROI per genre on the raw export: any positive budget, no filters.

    Placeholder budgets such as 1 make these means explode, which is why the
    clean catalogue only trusts budgets from the financial floor up.
    """
    budget, revenue = parse_number("budget"), parse_number("revenue")
    rows = raw.select(
        F.when(budget > 0, (revenue - budget) / budget * 100.0).alias("roi_naive"),
        F.explode(comma_tokens(F.coalesce(F.col("genres"), F.lit("")))).alias("genre"),
    )
    means = rows.groupBy("genre").agg(F.avg("roi_naive").alias("mean_roi"))
    ranked = top_k(means, [], [F.desc_nulls_last("mean_roi"), F.asc("genre")], n)
    return ranked.select("rank", "genre", round_half_even("mean_roi", 0).alias("mean_roi"))


def reliable_roi_by_genre(clean: DataFrame, n: int = 10, min_rows: int = 15) -> DataFrame:
    """Mean ROI per genre over rows with a trusted budget (empty genre kept)."""
    rows = clean.filter(F.col("roi").isNotNull()).select(
        "roi", F.explode(comma_tokens("genres")).alias("genre"))
    means = rows.groupBy("genre").agg(F.count(F.lit(1)).alias("n"), F.avg("roi").alias("mean_roi"))
    ranked = top_k(means.filter(F.col("n") >= min_rows), [],
                   [F.desc("mean_roi"), F.asc("genre")], n)
    return ranked.select(
        "rank", "genre",
        round_half_even("mean_roi", 1).alias("mean_roi"),
        "n",
        round_half_even(clamp(F.col("mean_roi"), -200.0, 600.0), 1).alias("display_roi"),
    )


def financed_titles(clean: DataFrame) -> DataFrame:
    """Distinct financed films with positive revenue, one row per exact title."""
    financed = clean.filter(F.col("has_financials") & (F.col("revenue") > 0))
    return first_per_title(financed, "show_id", "budget", "revenue")


def financed_correlation(clean: DataFrame) -> DataFrame:
    """Pearson r of budget and revenue over distinct financed films."""
    titles = financed_titles(clean)
    return titles.agg(
        F.count(F.lit(1)).alias("n"),
        pearson_r(F.col("revenue"), F.col("budget")).alias("_r"),
    ).select("n", F.when(F.col("n") >= 2, round_half_even("_r", 3)).alias("pearson"))


def financed_sample(clean: DataFrame, n: int = 800, seed: int = SAMPLE_SEED) -> DataFrame:
    """A seeded simple random sample of at most ``n`` distinct financed films."""
    titles = financed_titles(clean)
    draw = F.xxhash64(F.lit(seed), "show_id", F.coalesce("title", F.lit("")))
    return titles.orderBy(draw, "show_id").limit(n).select("show_id", "title", "budget", "revenue")


def talent_stats(clean: DataFrame, min_films: int = 5) -> DataFrame:
    """Per director and per cast member with enough films: returns, rating and revenue.

    A film counts once per role and person, however often it is listed; remakes
    under the same title count apart.
    """
    film = ["title", "release_year", "vote_average", "budget", "revenue", "roi"]
    roles = [F.struct(F.lit(role).alias("role"), comma_tokens(role).alias("people")) for role in ("director", "cast")]
    listed = clean.filter(F.col("title").isNotNull()).select(*film, F.inline(F.array(*roles)))
    films = listed.select(*film, "role", F.explode("people").alias("person")).filter(
        ~F.col("person").isin("", "Unknown")).distinct()
    return films.groupBy("role", "person").agg(
        F.count(F.lit(1)).alias("films"), F.count("roi").alias("n_financed"), F.avg("roi").alias("avg_roi"),
        F.avg("vote_average").alias("avg_rating"), F.sum("revenue").alias("total_revenue"),
    ).filter(F.col("films") >= min_films)


def genre_supply_demand(clean: DataFrame, viewing_by_genre: DataFrame) -> DataFrame:
    """Each genre's share of the catalogue's films against its share of published views.

    A genre that one side lacks counts 0 there; a positive gap means that it is
    watched more than it is supplied.
    """
    supply = clean.filter(F.col("title").isNotNull()).select(F.col("primary_genre").alias("genre"), "title")
    supply = supply.distinct().groupBy("genre").agg(F.count(F.lit(1)).alias("films"))
    demand = viewing_by_genre.select(F.col("primary_genre").alias("genre"), F.col("total_views").alias("views"))
    both = supply.join(demand, "genre", "full_outer").fillna(0, ["films", "views"])
    everything = Window.partitionBy()
    shares = {f"{side}_share": F.try_divide(F.col(of) * 100.0, F.sum(of).over(everything))
              for side, of in (("film", "films"), ("view", "views"))}
    return both.withColumns(shares).withColumn("gap", F.col("view_share") - F.col("film_share"))


def coproduction_partners(clean: DataFrame, min_films: int = 5) -> DataFrame:
    """Pairs of countries that make films together, beside what each earns alone.

    A film is one record of title, year, rating, budget and revenue; its countries
    are those on any of its rows.  Pairs are formed within each film, so only
    countries that work together ever meet.
    """
    named = F.when(~F.col("country").isin("", "Unknown"), F.col("country"))
    films = clean.filter("title IS NOT NULL").groupBy("title", "release_year", "vote_average", "budget", "revenue").agg(
        F.max("roi").alias("roi"), F.sort_array(F.collect_set(named)).alias("countries"))
    solo = films.filter(F.size("countries") == 1).groupBy(F.col("countries")[0].alias("country")).agg(F.avg("roi").alias("solo_roi"))
    pairs = F.flatten(F.transform("countries", lambda a, k: F.transform(
        F.slice("countries", k + 2, F.size("countries")), lambda b: F.struct(a.alias("country_a"), b.alias("country_b")))))
    together = films.select("roi", "vote_average", F.inline(pairs)).groupBy("country_a", "country_b").agg(
        F.count(F.lit(1)).alias("films"), F.count("roi").alias("n_financed"), F.avg("roi").alias("avg_roi"),
        F.avg("vote_average").alias("avg_rating")).filter(F.col("films") >= min_films)
    alone = [solo.select(F.col("country").alias(f"country_{side}"), F.col("solo_roi").alias(f"solo_roi_{side}")) for side in "ab"]
    return together.join(alone[0], "country_a", "left").join(alone[1], "country_b", "left").select(
        "country_a", "country_b", "films", "n_financed", "avg_roi", "avg_rating", "solo_roi_a", "solo_roi_b")
