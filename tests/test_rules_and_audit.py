"""Insight rules at their thresholds, the quality audit and re-ranked titles, on made-up figures."""

from datetime import date

from cinestat.operators import insights, market, quality, stats

GENRES = "scope string, genre string, count long, avg_roi double, avg_rating double"


def fired(df):
    """Scope (if any), subject and values of each insight; every one has a sentence."""
    rows = df.collect()
    assert all(r.body for r in rows)
    return sorted((*([r.scope] if "scope" in df.columns else []), r.subject, r.value, r.value2, r.sentiment) for r in rows)


def test_genre_rules_respect_their_minimum(spark):
    stats = spark.createDataFrame([
        ("A", "Small", 14, 900.0, 9.9), ("A", "Good", 15, 120.04, 6.0), ("A", "Bad", 15, -3.26, 5.0), ("A", "Rated", 20, 50.0, 7.126),
        ("B", "Zero", 30, 0.0, 5.0), ("C", "Huge", 15, 5000.0, None), ("D", "None", 40, None, 4.0)], GENRES)
    assert fired(insights.insight_best_roi(stats)) == [("A", "Good", 120.0, 15.0, "positive"), ("C", "Huge", 999.0, 15.0, "positive")]
    assert fired(insights.insight_worst_roi(stats)) == [("A", "Bad", -3.3, 15.0, "negative")]
    assert fired(insights.insight_best_rated(stats)) == [
        ("A", "Rated", 7.13, 20.0, "positive"), ("B", "Zero", 5.0, 30.0, "positive"), ("D", "None", 4.0, 40.0, "positive")]


def test_language_rule_counts_all_rows(spark):
    clean = spark.createDataFrame([("A", "en")] * 2 + [("A", "fr")] + [("B", "fr")] * 5, "country string, language string")
    languages = spark.createDataFrame([("A", "en", 2), ("A", "fr", 1), ("B", "fr", 5), ("__ALL__", "fr", 6), ("__ALL__", "en", 2)], "scope string, language string, count long")
    assert fired(insights.insight_language(clean, languages)) == [
        ("A", "EN", 66.7, 2.0, "neutral"), ("B", "FR", 100.0, 5.0, "neutral"), ("__ALL__", "FR", 75.0, 6.0, "neutral")]


def test_popularity_and_anova_rules(spark):
    corr = spark.createDataFrame([("A", "vote_average", "popularity", 0.19), ("B", "vote_average", "popularity", -0.2), ("C", "vote_average", "popularity", None),
                                  ("D", "budget", "popularity", 0.0)], "scope string, var1 string, var2 string, pearson double")
    assert [r[:3] for r in fired(insights.insight_popularity_gap(corr))] == [("A", "rating_vs_popularity", 0.19)]
    anova = spark.createDataFrame([("A", 0.0004, 9.5, True, 6), ("B", 0.3, 1.1, False, 5), ("C", None, None, None, 0)],
                                  "scope string, p_value double, f_stat double, significant boolean, n_tested int")
    found = insights.insight_anova(anova)
    assert [r[:3] for r in fired(found)] == [("A", "significant", 0.0004), ("B", "not_significant", 0.3)]
    assert "p < 0.001" in found.filter("scope = 'A'").first().body


def test_viewing_rules(spark):
    genres = spark.createDataFrame([("Drama", 3, 70.0), ("Comedy", 9, 70.0), ("Crime", 9, 12.0)], "primary_genre string, title_count long, total_views double")
    assert fired(insights.insight_most_watched(genres)) == [("Comedy", 70.0, 9.0, "positive")]
    growth = spark.createDataFrame([("2024-H1", "2024-H2", 200.0, 150.0, -25.0)], "prev_period string, last_period string, prev_views double, last_views double, pct double")
    assert fired(insights.insight_viewing_trend(growth)) == [("2024-H2", -25.0, 150.0, "warning")]
    clean = spark.createDataFrame([("TV Show",)] * 5 + [("Movie",)] * 3 + [("Special",)] * 2, "content_type string")
    assert fired(insights.insight_content_mix(clean)) == [("tv_vs_movie", 62.0, 38.0, "neutral")]
    assert fired(insights.insight_content_mix(clean.filter("content_type <> 'Movie'"))) == []
    origins = spark.createDataFrame([("United States", 4), ("Japan", 2), ("Spain", 1)], "country_origin string, title_count long")
    assert fired(insights.insight_international(clean, origins)) == [("United States", 30.0, 3.0, "neutral")]


def test_quality_audit_counts_each_violation(spark):
    film = "title string, description string, roi double, budget double, revenue double, primary_genre string, release_year int"
    clean = spark.createDataFrame([
        ("fine", "", 10.0, 50_000.0, 55_000.0, "Drama", 1900), ("a grim tale", "", None, 0.0, 0.0, "Drama", 1899), ("low", "grim", 5.0, 49_999.0, 1.0, "", 2000),
        ("gap", "", None, 50_000.0, 1.0, "Drama", 2000), ("far", "", 1_000_000.0, 60_000.0, 1.0, "Drama", 2000)], film)
    viewing = spark.createDataFrame([("hours", 1.0, "2024-H1"), ("hours", None, "All-Time"), ("none", None, "2031-H1"), ("views", None, None)],
                                    "primary_metric string, hours_viewed_millions double, report_period string")
    halves = spark.createDataFrame([("2024-H1", 3, date(2024, 1, 1))], "period string, ordinal int, first_day date")
    found = {r[1]: r[2] for r in quality.quality_audit(clean, viewing, halves, "grim").collect()}
    assert found == {"blocked_text": 2, "roi_below_floor": 1, "roi_missing": 1, "roi_extreme": 1, "blank_primary_genre": 1, "year_before_1900": 1,
                     "no_metric": 1, "mislabelled_metric": 1, "unknown_period": 2}


def test_profitable_share_and_reranked_titles(spark):
    sample = spark.createDataFrame([("A", True, 1.0, 9.0), ("A", False, 4.0, 2.0), ("A", True, 2.0, 3.0), ("B", False, 7.0, 1.0)],
                                   "scope string, profitable boolean, budget_m double, revenue_m double")
    assert sorted(map(tuple, stats.profitable_share(sample).collect())) == [("A", 3, 2, 67.0, 9.0), ("B", 1, 0, 0.0, 7.0)]
    records = spark.createDataFrame([("A", 1, "x", 9.0, 5.0), ("A", 2, "y", 8.0, 7.0), ("A", 3, "z", 7.0, 7.0), ("A", 4, "w", 6.0, None)],
                                    "scope string, rank int, title string, popularity double, vote_average double")
    field = next(name for name, (raw, _) in market.RERANK_FIELDS.items() if raw == "vote_average")
    found = market.rerank_titles(records, field).orderBy("new_rank").collect()
    assert [(r.title, r["rank"]) for r in found] == [("y", 2), ("z", 3), ("x", 1), ("w", 4)]
