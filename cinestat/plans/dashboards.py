"""Dashboards: every panel for every scope in one run.

The clean catalogue (or viewing report) is written once to the store and all
panels are computed from the stored copy; the panels are then written as one
store run.  The result lists each panel with its row count.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from cinestat.operators import cleaning, engagement as eng, insights, market, marts, stats
from cinestat.plans.inputs import Inputs
from cinestat.sources.store import TableStore, new_run_id


MARTS = {
    "genre_stats": marts.genre_stats, "language_stats": marts.language_stats,
    "yearly_trend": marts.yearly_trend, "correlations": marts.correlations,
    "genre_evolution": marts.genre_evolution, "country_stats": marts.country_stats,
}


def stored_marts(store: TableStore, clean: DataFrame, run_id: str,
                 makers: dict[str, Callable[[DataFrame], DataFrame]] = MARTS) -> dict[str, DataFrame]:
    """The market marts, each computed once and read back from the store."""
    return {name: store.spark.read.parquet(store.stage(name, make(clean), run_id)[2])
            for name, make in makers.items()}


def stored_panels(inputs: Inputs, store: TableStore, run_id: str) -> tuple[DataFrame, dict[str, DataFrame]]:
    """The stored clean catalogue, and all panels over it and its stored marts."""
    clean = store.spark.read.parquet(store.stage("clean_catalogue", inputs.clean_catalogue(), run_id)[2])
    return clean, market_panels(clean, stored_marts(store, clean, run_id))


def market_panels(clean: DataFrame, made: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """All market panels from a clean catalogue and its marts."""
    gs, ls, yt, co, ge, cs = (made[name] for name in MARTS)
    anova = stats.genre_roi_anova(clean, gs)
    sample_raw = stats.budget_revenue_sample_raw(clean)
    sample = stats.budget_revenue_sample(sample_raw)
    comparison = market.country_comparison(cs)
    rules = [
        insights.insight_best_roi(gs), insights.insight_budget_revenue(co),
        insights.insight_volume_trend(yt), insights.insight_language(clean, ls),
        insights.insight_best_rated(gs), insights.insight_worst_roi(gs),
        insights.insight_popularity_gap(co), insights.insight_anova(anova),
    ]
    return {
        "market_kpis": market.market_kpis(clean, ls, yt),
        "growth_trend": market.growth_trend(yt),
        "growth_summary": market.growth_summary(yt),
        "top_genres": market.top_genres(gs),
        "roi_by_genre": market.roi_by_genre(gs),
        "top_languages": market.top_languages(ls),
        "language_share": market.language_share(market.top_languages(ls)),
        "roi_by_language": market.roi_by_language(ls),
        "correlation_matrix": market.correlation_matrix(co),
        "revenue_trend": stats.revenue_trend(yt),
        "budget_revenue_sample": sample,
        "budget_revenue_fit": stats.budget_revenue_fit(sample_raw),
        "profitable_share": stats.profitable_share(sample),
        "rating_histogram": market.rating_histogram(clean),
        "country_comparison": comparison,
        "country_list": market.country_list(comparison),
        "evolution_matrix": market.evolution_matrix(ge),
        "top_titles": market.top_titles(clean),
        "genre_roi_anova": anova,
        "forecast_volume": stats.forecast_volume(yt),
        "forecast_revenue": stats.forecast_revenue(yt),
        "market_insights": insights.market_insights(rules),
    }


def engagement_panels(clean_eng: DataFrame, half_years: DataFrame) -> dict[str, DataFrame]:
    """All viewing panels from a clean viewing report."""
    gs = eng.engagement_genre_stats(clean_eng)
    cs = eng.engagement_country_stats(clean_eng)
    trend = eng.engagement_trend(eng.engagement_period_stats(clean_eng), half_years)
    growth = eng.period_growth(trend)
    rules = [
        insights.insight_most_watched(gs), insights.insight_viewing_trend(growth),
        insights.insight_international(clean_eng, cs), insights.insight_content_mix(clean_eng),
    ]
    return {
        "engagement_kpis": eng.engagement_kpis(clean_eng),
        "engagement_top": eng.engagement_top(clean_eng),
        "engagement_by_genre": eng.engagement_by_genre(gs),
        "engagement_by_country": eng.engagement_by_country(cs),
        "engagement_trend": trend,
        "engagement_insights": insights.engagement_insights(rules),
    }


def _run(store: TableStore, base_name: str, base: DataFrame, panels) -> DataFrame:
    run_id = new_run_id()
    row = store.stage(base_name, base, run_id)
    stored = store.spark.read.parquet(row[2])
    rows = [row] + [store.stage(name, df, run_id) for name, df in panels(stored, run_id).items()]
    return store.commit(rows, run_id).select("table_name", "row_count")


def market_dashboard(inputs: Inputs, store: TableStore) -> DataFrame:
    """Every market panel for every scope; returns (table_name, row_count)."""
    return _run(store, "clean_catalogue", inputs.clean_catalogue(),
                lambda clean, run_id: market_panels(clean, stored_marts(store, clean, run_id)))


def engagement_dashboard(inputs: Inputs, store: TableStore) -> DataFrame:
    """Every viewing panel; returns (table_name, row_count)."""
    half_years = inputs.half_years
    return _run(store, "clean_engagement", inputs.clean_engagement(),
                lambda stored, _: engagement_panels(stored, half_years))


def market_dashboard_job(spark: SparkSession, folder: str) -> DataFrame:
    from cinestat.plans.jobs import store_for

    return market_dashboard(Inputs(spark, folder), store_for(spark, folder, "dashboards"))


def engagement_dashboard_job(spark: SparkSession, folder: str) -> DataFrame:
    from cinestat.plans.jobs import store_for

    return engagement_dashboard(Inputs(spark, folder), store_for(spark, folder, "dashboards"))
