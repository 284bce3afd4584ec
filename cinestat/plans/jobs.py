"""Runnable jobs: one function per report, each taking (spark, folder).

``folder`` holds the input tables as ``<name>.parquet``.  Jobs whose result is
a stored table write it to the versioned store under the cluster's shared
``spark.checkpoint.dir`` and return it read back from storage.
"""

from __future__ import annotations

import hashlib
import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinestat.operators import cleaning, clusters, damped, drivers, engagement as eng, estimates, explore, insights
from cinestat.operators import market, marts, neighbours, quality, requests, similarity, stats, themes
from cinestat.plans.inputs import Inputs
from cinestat.sources.store import TableStore, shared_root


def store_for(spark: SparkSession, folder: str, area: str = "tables") -> TableStore:
    """The table store for outputs derived from ``folder``."""
    readable = re.sub(r"[^A-Za-z0-9]+", "_", folder).strip("_") or "root"
    slug = f"{readable}-{hashlib.sha256(folder.encode()).hexdigest()[:12]}"
    return TableStore(spark, shared_root(spark, "cinestat", area, slug))


def _written(spark: SparkSession, folder: str, name: str, df: DataFrame) -> DataFrame:
    return store_for(spark, folder).write_one(name, df)


# ---------------------------------------------------------------- cleaning


def clean_catalogue_job(spark: SparkSession, folder: str) -> DataFrame:
    return Inputs(spark, folder).clean_catalogue()


def blocked_titles_job(spark: SparkSession, folder: str) -> DataFrame:
    inp = Inputs(spark, folder)
    return _written(spark, folder, "blocked_titles", cleaning.blocked_titles(inp.catalogue, inp.blocked))


def titles_table_job(spark: SparkSession, folder: str) -> DataFrame:
    clean = Inputs(spark, folder).clean_catalogue()
    return _written(spark, folder, "titles", cleaning.titles_table(clean))


def clean_engagement_job(spark: SparkSession, folder: str) -> DataFrame:
    return Inputs(spark, folder).clean_engagement()


def engagement_table_job(spark: SparkSession, folder: str) -> DataFrame:
    clean = Inputs(spark, folder).clean_engagement()
    return _written(spark, folder, "engagement", cleaning.engagement_table(clean))


def quality_audit_job(spark: SparkSession, folder: str) -> DataFrame:
    inp = Inputs(spark, folder)
    audit = quality.quality_audit(inp.clean_catalogue(), inp.clean_engagement(), inp.half_years,
                                  inp.blocked)
    return _written(spark, folder, "quality_audit", audit)


# ---------------------------------------------------------------- market marts


def genre_stats_job(spark: SparkSession, folder: str) -> DataFrame:
    return _written(spark, folder, "genre_stats",
                    marts.genre_stats(Inputs(spark, folder).clean_catalogue()))


def language_stats_job(spark: SparkSession, folder: str) -> DataFrame:
    return _written(spark, folder, "language_stats",
                    marts.language_stats(Inputs(spark, folder).clean_catalogue()))


def yearly_trend_job(spark: SparkSession, folder: str) -> DataFrame:
    return _written(spark, folder, "yearly_trend",
                    marts.yearly_trend(Inputs(spark, folder).clean_catalogue()))


def country_stats_job(spark: SparkSession, folder: str) -> DataFrame:
    return _written(spark, folder, "country_stats",
                    marts.country_stats(Inputs(spark, folder).clean_catalogue()))


def correlations_job(spark: SparkSession, folder: str) -> DataFrame:
    return _written(spark, folder, "correlations",
                    marts.correlations(Inputs(spark, folder).clean_catalogue()))


def genre_evolution_job(spark: SparkSession, folder: str) -> DataFrame:
    return _written(spark, folder, "genre_evolution",
                    marts.genre_evolution(Inputs(spark, folder).clean_catalogue()))


# ---------------------------------------------------------------- market panels


def _clean(spark: SparkSession, folder: str) -> DataFrame:
    return Inputs(spark, folder).clean_catalogue()


def market_kpis_job(spark: SparkSession, folder: str) -> DataFrame:
    clean = _clean(spark, folder)
    return market.market_kpis(clean, marts.language_stats(clean), marts.yearly_trend(clean))


def rating_histogram_job(spark: SparkSession, folder: str) -> DataFrame:
    return market.rating_histogram(_clean(spark, folder))


def correlation_matrix_job(spark: SparkSession, folder: str) -> DataFrame:
    return market.correlation_matrix(marts.correlations(_clean(spark, folder)))


def evolution_matrix_job(spark: SparkSession, folder: str) -> DataFrame:
    return market.evolution_matrix(marts.genre_evolution(_clean(spark, folder)))


def growth_summary_job(spark: SparkSession, folder: str) -> DataFrame:
    return market.growth_summary(marts.yearly_trend(_clean(spark, folder)))


def top_genres_job(spark: SparkSession, folder: str) -> DataFrame:
    return market.top_genres(marts.genre_stats(_clean(spark, folder)))


def roi_by_genre_job(spark: SparkSession, folder: str) -> DataFrame:
    return market.roi_by_genre(marts.genre_stats(_clean(spark, folder)))


def top_languages_job(spark: SparkSession, folder: str) -> DataFrame:
    return market.top_languages(marts.language_stats(_clean(spark, folder)))


def roi_by_language_job(spark: SparkSession, folder: str) -> DataFrame:
    return market.roi_by_language(marts.language_stats(_clean(spark, folder)))


def language_share_job(spark: SparkSession, folder: str) -> DataFrame:
    return market.language_share(market.top_languages(marts.language_stats(_clean(spark, folder))))


def country_comparison_job(spark: SparkSession, folder: str) -> DataFrame:
    return market.country_comparison(marts.country_stats(_clean(spark, folder)))


def country_list_job(spark: SparkSession, folder: str) -> DataFrame:
    return market.country_list(market.country_comparison(marts.country_stats(_clean(spark, folder))))


def top_titles_job(spark: SparkSession, folder: str, n: int = 10) -> DataFrame:
    return market.top_titles(_clean(spark, folder), n)


def rerank_titles_job(spark: SparkSession, folder: str, sort_by: str = "popularity") -> DataFrame:
    return market.rerank_titles(market.top_title_records(_clean(spark, folder)), sort_by)


def growth_trend_job(spark: SparkSession, folder: str) -> DataFrame:
    return market.growth_trend(marts.yearly_trend(_clean(spark, folder)))


def yoy_growth_job(spark: SparkSession, folder: str) -> DataFrame:
    return market.yoy_growth(marts.yearly_trend(_clean(spark, folder)))


# ---------------------------------------------------------------- statistics


def revenue_trend_job(spark: SparkSession, folder: str) -> DataFrame:
    return stats.revenue_trend(marts.yearly_trend(_clean(spark, folder)))


def budget_revenue_sample_job(spark: SparkSession, folder: str, n: int = 400) -> DataFrame:
    return stats.budget_revenue_sample(stats.budget_revenue_sample_raw(_clean(spark, folder), n))


def budget_revenue_fit_job(spark: SparkSession, folder: str, n: int = 400) -> DataFrame:
    return stats.budget_revenue_fit(stats.budget_revenue_sample_raw(_clean(spark, folder), n))


def profitable_share_job(spark: SparkSession, folder: str, n: int = 400) -> DataFrame:
    raw = stats.budget_revenue_sample_raw(_clean(spark, folder), n)
    return stats.profitable_share(stats.budget_revenue_sample(raw))


def genre_roi_anova_job(spark: SparkSession, folder: str, top_n: int = 6) -> DataFrame:
    clean = _clean(spark, folder)
    return stats.genre_roi_anova(clean, marts.genre_stats(clean), top_n=top_n)


def forecast_volume_job(spark: SparkSession, folder: str, periods: int = 3) -> DataFrame:
    return stats.forecast_volume(marts.yearly_trend(_clean(spark, folder)), periods)


def forecast_revenue_job(spark: SparkSession, folder: str, periods: int = 3) -> DataFrame:
    return stats.forecast_revenue(marts.yearly_trend(_clean(spark, folder)), periods)


def forecast_backtest_job(spark: SparkSession, folder: str) -> DataFrame:
    return stats.forecast_backtest(marts.yearly_trend(_clean(spark, folder)))


# ---------------------------------------------------------------- market insights


def _market_rules(clean: DataFrame) -> dict[str, DataFrame]:
    gs = marts.genre_stats(clean)
    ls = marts.language_stats(clean)
    yt = marts.yearly_trend(clean)
    co = marts.correlations(clean)
    return {
        "best_roi": insights.insight_best_roi(gs),
        "budget_revenue": insights.insight_budget_revenue(co),
        "volume_trend": insights.insight_volume_trend(yt),
        "language": insights.insight_language(clean, ls),
        "best_rated": insights.insight_best_rated(gs),
        "worst_roi": insights.insight_worst_roi(gs),
        "popularity_gap": insights.insight_popularity_gap(co),
        "anova": insights.insight_anova(stats.genre_roi_anova(clean, gs)),
    }


def insight_best_roi_job(spark: SparkSession, folder: str) -> DataFrame:
    return insights.insight_best_roi(marts.genre_stats(_clean(spark, folder)))


def insight_budget_revenue_job(spark: SparkSession, folder: str) -> DataFrame:
    return insights.insight_budget_revenue(marts.correlations(_clean(spark, folder)))


def insight_volume_trend_job(spark: SparkSession, folder: str) -> DataFrame:
    return insights.insight_volume_trend(marts.yearly_trend(_clean(spark, folder)))


def insight_language_job(spark: SparkSession, folder: str) -> DataFrame:
    clean = _clean(spark, folder)
    return insights.insight_language(clean, marts.language_stats(clean))


def insight_best_rated_job(spark: SparkSession, folder: str) -> DataFrame:
    return insights.insight_best_rated(marts.genre_stats(_clean(spark, folder)))


def insight_worst_roi_job(spark: SparkSession, folder: str) -> DataFrame:
    return insights.insight_worst_roi(marts.genre_stats(_clean(spark, folder)))


def insight_popularity_gap_job(spark: SparkSession, folder: str) -> DataFrame:
    return insights.insight_popularity_gap(marts.correlations(_clean(spark, folder)))


def insight_anova_job(spark: SparkSession, folder: str) -> DataFrame:
    clean = _clean(spark, folder)
    return insights.insight_anova(stats.genre_roi_anova(clean, marts.genre_stats(clean)))


def market_insights_job(spark: SparkSession, folder: str) -> DataFrame:
    # The rules read the rows many times over, so these are cleaned once and stored without their long texts.
    rows = _clean(spark, folder).drop("description", "director", "cast")
    rules = _market_rules(_written(spark, folder, "market_rows", rows))
    return _written(spark, folder, "market_insights", insights.market_insights(list(rules.values())))


# ---------------------------------------------------------------- engagement


def _eng(spark: SparkSession, folder: str) -> DataFrame:
    return Inputs(spark, folder).clean_engagement()


def engagement_genre_stats_job(spark: SparkSession, folder: str) -> DataFrame:
    return _written(spark, folder, "engagement_genre_stats", eng.engagement_genre_stats(_eng(spark, folder)))


def engagement_country_stats_job(spark: SparkSession, folder: str) -> DataFrame:
    return _written(spark, folder, "engagement_country_stats",
                    eng.engagement_country_stats(_eng(spark, folder)))


def engagement_period_stats_job(spark: SparkSession, folder: str) -> DataFrame:
    return _written(spark, folder, "engagement_period_trend",
                    eng.engagement_period_stats(_eng(spark, folder)))


def engagement_kpis_job(spark: SparkSession, folder: str) -> DataFrame:
    return eng.engagement_kpis(_eng(spark, folder))


def engagement_top_job(spark: SparkSession, folder: str, metric: str = "views",
                       content_type: str | None = None, n: int = 15) -> DataFrame:
    return eng.engagement_top(_eng(spark, folder), metric, content_type, n)


def engagement_by_genre_job(spark: SparkSession, folder: str) -> DataFrame:
    return eng.engagement_by_genre(eng.engagement_genre_stats(_eng(spark, folder)))


def engagement_by_country_job(spark: SparkSession, folder: str) -> DataFrame:
    return eng.engagement_by_country(eng.engagement_country_stats(_eng(spark, folder)))


def _trend(spark: SparkSession, folder: str) -> DataFrame:
    inp = Inputs(spark, folder)
    return eng.engagement_trend(eng.engagement_period_stats(inp.clean_engagement()), inp.half_years)


def engagement_trend_job(spark: SparkSession, folder: str) -> DataFrame:
    return _trend(spark, folder)


def period_growth_job(spark: SparkSession, folder: str) -> DataFrame:
    return eng.period_growth(_trend(spark, folder))


def top_viewed_genres_job(spark: SparkSession, folder: str) -> DataFrame:
    return eng.top_viewed_genres(_eng(spark, folder))


def dense_period_totals_job(spark: SparkSession, folder: str) -> DataFrame:
    inp = Inputs(spark, folder)
    return eng.dense_period_totals(inp.clean_engagement(), inp.half_years)


def title_movement_job(spark: SparkSession, folder: str) -> DataFrame:
    inp = Inputs(spark, folder)
    return eng.title_movement(inp.clean_engagement(), inp.half_years)


def viewing_retention_job(spark: SparkSession, folder: str) -> DataFrame:
    inp = Inputs(spark, folder)
    return eng.viewing_retention(inp.clean_engagement(), inp.half_years)


def _engagement_rules(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    inp = Inputs(spark, folder)
    clean = inp.clean_engagement()
    growth = eng.period_growth(eng.engagement_trend(eng.engagement_period_stats(clean), inp.half_years))
    return {
        "most_watched": insights.insight_most_watched(eng.engagement_genre_stats(clean)),
        "viewing_trend": insights.insight_viewing_trend(growth),
        "international": insights.insight_international(clean, eng.engagement_country_stats(clean)),
        "content_mix": insights.insight_content_mix(clean),
    }


def insight_most_watched_job(spark: SparkSession, folder: str) -> DataFrame:
    return _engagement_rules(spark, folder)["most_watched"]


def insight_viewing_trend_job(spark: SparkSession, folder: str) -> DataFrame:
    return _engagement_rules(spark, folder)["viewing_trend"]


def insight_international_job(spark: SparkSession, folder: str) -> DataFrame:
    return _engagement_rules(spark, folder)["international"]


def insight_content_mix_job(spark: SparkSession, folder: str) -> DataFrame:
    return _engagement_rules(spark, folder)["content_mix"]


def engagement_insights_job(spark: SparkSession, folder: str) -> DataFrame:
    rules = list(_engagement_rules(spark, folder).values())
    return _written(spark, folder, "engagement_insights", insights.engagement_insights(rules))


# ---------------------------------------------------------------- exploration


def coproduction_partners_job(spark: SparkSession, folder: str) -> DataFrame:
    return explore.coproduction_partners(_clean(spark, folder))


def return_drivers_job(spark: SparkSession, folder: str) -> DataFrame:
    films = drivers.film_levels(_clean(spark, folder))
    return drivers.return_drivers(_written(spark, folder, "film_levels", films))


def genre_clusters_job(spark: SparkSession, folder: str) -> DataFrame:
    return clusters.genre_clusters(marts.genre_stats(_clean(spark, folder)))


def damped_forecast_job(spark: SparkSession, folder: str) -> DataFrame:
    yearly = _written(spark, folder, "yearly_trend", marts.yearly_trend(_clean(spark, folder)))
    return damped.damped_forecast(yearly)


def revenue_estimate_job(spark: SparkSession, folder: str) -> DataFrame:
    films = estimates.estimated_films(_clean(spark, folder))
    return estimates.revenue_estimate(_written(spark, folder, "estimated_films", films))


def talent_stats_job(spark: SparkSession, folder: str) -> DataFrame:
    return explore.talent_stats(_clean(spark, folder))


def genre_supply_demand_job(spark: SparkSession, folder: str) -> DataFrame:
    inp = Inputs(spark, folder)
    return explore.genre_supply_demand(
        inp.clean_catalogue(), eng.engagement_genre_stats(inp.clean_engagement()))


def unique_titles_per_year_job(spark: SparkSession, folder: str) -> DataFrame:
    return explore.unique_titles_per_year(_clean(spark, folder))


def naive_roi_by_genre_job(spark: SparkSession, folder: str) -> DataFrame:
    return explore.naive_roi_by_genre(Inputs(spark, folder).catalogue)


def reliable_roi_by_genre_job(spark: SparkSession, folder: str) -> DataFrame:
    return explore.reliable_roi_by_genre(_clean(spark, folder))


def financed_correlation_job(spark: SparkSession, folder: str) -> DataFrame:
    return explore.financed_correlation(_clean(spark, folder))


def financed_sample_job(spark: SparkSession, folder: str) -> DataFrame:
    return explore.financed_sample(_clean(spark, folder))


# ---------------------------------------------------------------- text similarity


def _docs(spark: SparkSession, folder: str) -> DataFrame:
    return similarity.title_documents(_clean(spark, folder))


def weighted_corpus_job(spark: SparkSession, folder: str) -> DataFrame:
    return similarity.weighted_corpus(_docs(spark, folder))


def _vocabulary(spark: SparkSession, folder: str, docs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Term counts, stored as they are read twice, and the vocabulary."""
    counts = _written(spark, folder, "term_counts", similarity.term_counts(docs))
    return counts, similarity.text_vocabulary(counts, Inputs(spark, folder).stop_terms)


def text_vocabulary_job(spark: SparkSession, folder: str) -> DataFrame:
    return _vocabulary(spark, folder, _docs(spark, folder))[1]


def title_index(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Title documents, their vectors and the numbered terms, rebuilt from the current inputs and stored."""
    docs = _written(spark, folder, "title_documents", _docs(spark, folder))
    counts, vocabulary = _vocabulary(spark, folder, docs)
    terms = _written(spark, folder, "index_terms", similarity.numbered_terms(vocabulary))
    return docs, _written(spark, folder, "title_vectors", similarity.title_vectors(counts, terms)), terms


def tfidf_index_job(spark: SparkSession, folder: str) -> DataFrame:
    _, vectors, terms = title_index(spark, folder)
    return _written(spark, folder, "tfidf_index", similarity.tfidf_index(vectors, terms))


def resolve_titles_job(spark: SparkSession, folder: str) -> DataFrame:
    inp = Inputs(spark, folder)
    names = _docs(spark, folder).select("show_id", "title", "release_year")
    return similarity.resolve_titles(inp.title_queries, _written(spark, folder, "title_names", names))


def similar_titles_job(spark: SparkSession, folder: str, approximate: bool = False) -> DataFrame:
    requests = Inputs(spark, folder).title_queries
    docs, vectors, _ = title_index(spark, folder)
    resolved = _written(spark, folder, "resolved_titles", similarity.resolve_titles(requests, docs))
    leaders = None
    if approximate:
        leading, followers = neighbours.leader_index(vectors)
        leaders = _written(spark, folder, "title_leaders", leading), followers
    return similarity.similar_titles(requests, resolved, docs, vectors, leaders)


def similar_titles_approx_job(spark: SparkSession, folder: str) -> DataFrame:
    return similar_titles_job(spark, folder, approximate=True)


def _searched_titles(spark: SparkSession, folder: str) -> DataFrame:
    """The clean catalogue's columns for title searches, stored as they are read several times."""
    return _written(spark, folder, "searched_titles", _clean(spark, folder).select(
        "title", "release_year", "vote_average", "genres", "language").distinct())


def search_titles_job(spark: SparkSession, folder: str) -> DataFrame:
    return similarity.search_titles(Inputs(spark, folder).title_queries, _searched_titles(spark, folder))


def popular_seed_titles_job(spark: SparkSession, folder: str, n: int = 6) -> DataFrame:
    docs = _docs(spark, folder).select("show_id", "title", "popularity")
    return similarity.popular_seed_titles(_written(spark, folder, "title_popularity", docs), n)


def popular_seed_titles_approx_job(spark: SparkSession, folder: str, n: int = 6) -> DataFrame:
    return similarity.popular_seed_titles(_docs(spark, folder), n, approx_accuracy=10_000)


def unmet_requests_job(spark: SparkSession, folder: str, title_queries: DataFrame | None = None) -> DataFrame:
    """What users ask for in vain, with the closest title; ``title_queries`` replaces the folder's table."""
    inp = Inputs(spark, folder)
    docs = _written(spark, folder, "title_names", _docs(spark, folder).select("show_id", "title", "release_year"))
    asked = inp.title_queries if title_queries is None else title_queries
    unmet = _written(spark, folder, "unmet_texts", requests.unmet_requests(asked, docs, _searched_titles(spark, folder)))
    return unmet.join(requests.closest_titles(unmet, docs), "query_text", "left")


def title_themes_job(spark: SparkSession, folder: str) -> DataFrame:
    """Each title's theme; the table ``themes`` of the store gets their sizes and typical terms."""
    docs, vectors, terms = title_index(spark, folder)
    grouped = _written(spark, folder, "grouped_titles", themes.first_grouping(vectors, docs.select("show_id", "title", cleaning.first_genre(F.col("genres")).alias("primary_genre"))))
    placed, described = themes.title_themes(grouped, terms)
    placed = _written(spark, folder, "title_themes", placed)
    _written(spark, folder, "themes", described)
    return placed
