"""Hand-computed statistics, forecasts and per-scope rankings."""

import numpy as np
from pyspark.sql import functions as F

from cinestat import ALL_SCOPE
from cinestat.operators import market, marts, stats
from cinestat.operators.cleaning import clean_catalogue
from tests.fixtures import catalogue, film


def _yearly(spark, counts, start=2020):
    rows = [(ALL_SCOPE, start + i, c, 0.0, 1e6 * c, None, 5.0, 0.0) for i, c in enumerate(counts)]
    return spark.createDataFrame(rows, "scope string, release_year int, count bigint, avg_budget double, "
                                       "avg_revenue double, avg_roi double, avg_rating double, total_revenue double")


def test_forecast_band_and_baseline(spark):
    out = stats.forecast_volume(_yearly(spark, [10, 30, 20, 40])).orderBy("horizon").collect()
    assert out[0].slope == 8.0 and out[0].year == 2024 and out[0].forecast == 45.0
    assert (out[0].lower, out[0].upper, out[0].baseline) == (36.4, 53.6, 30.0)
    assert [r.horizon for r in out] == [1, 2, 3]


def test_partial_last_year_is_trimmed_once(spark):
    trimmed = stats.forecast_volume(_yearly(spark, [10, 10, 10, 4])).collect()
    assert len(trimmed) == 1 and trimmed[0].method == "insufficient_data" and trimmed[0].horizon == 0
    kept = stats.forecast_volume(_yearly(spark, [10, 10, 10, 5])).collect()
    assert kept[0].method == "linear_trend"


def test_rolling_mean_and_growth(spark):
    yearly = _yearly(spark, [10, 20, 60, 10])
    rolling = [r.rolling for r in market.growth_trend(yearly).orderBy("release_year").collect()]
    assert rolling == [10.0, 15.0, 30.0, 30.0]
    g = market.yoy_growth(yearly).first()
    assert (g.last_year, g.prev_year, g.growth_pct) == (2023, 2022, -83.3)


def test_anova_f_and_p(spark):
    groups = {"Alpha": [1, 2, 3, 4, 5], "Beta": [2, 3, 4, 5, 6], "Gamma": [3, 4, 5, 6, 7]}
    rows, sid = [], 0
    for genre, values in groups.items():
        for v in values:
            for _ in range(3):
                sid += 1
            # roi = (revenue - budget) / budget * 100 with budget 100000
            rows.append(film(sid, genres=genre, budget="100000", revenue=str(100000 + v * 1000)))
    clean = clean_catalogue(catalogue(spark, rows), None)
    gs = marts.genre_stats(clean)
    out = stats.genre_roi_anova(clean, gs, min_count=5).filter(F.col("scope") == ALL_SCOPE).first()
    assert out.n_tested == 3 and out.f_stat == 2.0 and out.p_value == 0.17798
    assert out.candidates == ["Alpha", "Beta", "Gamma"] and out.significant is False


def test_f_tail_matches_closed_form(spark):
    df = spark.createDataFrame([(3.3258, 5.0, 10.0), (4.0, 2.0, 9.0)], "f double, d1 double, d2 double")
    p = [r.p for r in df.select(stats.f_upper_tail(F.col("f"), F.col("d1"), F.col("d2")).alias("p")).collect()]
    assert abs(p[0] - 0.05) < 1e-4
    assert abs(p[1] - (1 + 2 * 4.0 / 9.0) ** (-9.0 / 2)) < 1e-9


def test_pooled_roi_differs_from_mean_roi(spark):
    raw = catalogue(spark, [film(1, budget="100000", revenue="300000"),
                            film(2, budget="900000", revenue="900000")])
    clean = clean_catalogue(raw, None)
    kpi = market.market_kpis(clean, marts.language_stats(clean), marts.yearly_trend(clean)).filter(
        F.col("scope") == ALL_SCOPE).first()
    assert kpi.roi == 20.0 and kpi.n_with_financials == 2
    mean_roi = marts.language_stats(clean).filter(F.col("scope") == ALL_SCOPE).first().avg_roi
    assert mean_roi == 100.0


def test_correlation_needs_rows_and_variation(spark):
    few = clean_catalogue(catalogue(spark, [film(i, budget=str(i)) for i in range(29)]), None)
    assert marts.correlations(few).count() == 0
    const = clean_catalogue(catalogue(spark, [film(i, budget="7", revenue=str(i), popularity=str(i % 3))
                                              for i in range(30)]), None)
    rows = marts.correlations(const).filter(F.col("scope") == ALL_SCOPE).collect()
    assert len(rows) == 10
    # budget, vote_average and vote_count are constant: only revenue-popularity has an r
    assert sum(r.pearson is None for r in rows) == 9


def test_rating_bins_are_right_closed(spark):
    raw = catalogue(spark, [film(i, vote_average=v) for i, v in enumerate(["0", "2", "2.1", "10", "10.5"])])
    hist = market.rating_histogram(clean_catalogue(raw, None)).filter(F.col("scope") == ALL_SCOPE)
    counts = {r.bin: r["count"] for r in hist.collect()}
    assert counts == {"0-2": 1, "2-4": 1, "4-5": 0, "5-6": 0, "6-7": 0, "7-8": 0, "8-9": 0, "9-10": 1}


def test_line_fit_constant_y(spark):
    df = spark.createDataFrame([(1.0, 5.0), (2.0, 5.0), (3.0, 5.0)], "x double, y double")
    r = df.agg(*[v.alias(k) for k, v in stats.line_fit(F.col("y"), F.col("x")).items()]).first()
    assert r.slope == 0.0 and r.intercept == 5.0 and r.r is None


def test_stratified_sample_quota(spark):
    rows = [film(i, release_year=str(2000 + i % 20), budget=str(1000 + i), revenue=str(2000 + i))
            for i in range(200)]
    clean = clean_catalogue(catalogue(spark, rows), None)
    sample = stats.budget_revenue_sample_raw(clean, n=12).filter(F.col("scope") == ALL_SCOPE)
    per = {r.stratum: r["count"] for r in sample.groupBy("stratum").count().collect()}
    # four five-year strata of 50 records, quota 12 // 4 = 3 each
    assert per == {2000: 3, 2005: 3, 2010: 3, 2015: 3}
    again = stats.budget_revenue_sample_raw(clean.repartition(7), n=12).filter(F.col("scope") == ALL_SCOPE)
    assert sorted(r.title for r in sample.collect()) == sorted(r.title for r in again.collect())
    fit = stats.budget_revenue_fit(stats.budget_revenue_sample_raw(clean, n=400)).filter(
        F.col("scope") == ALL_SCOPE).first()
    assert fit.n_points == 200 and abs(fit.slope - 1.0) < 1e-9 and fit.r_squared == 1.0


def test_revenue_trend_matches_numpy(spark):
    counts = [3, 5, 4, 8, 9]
    out = stats.revenue_trend(_yearly(spark, counts)).orderBy("release_year").collect()
    x = np.arange(2020, 2025, dtype=float)
    y = np.array(counts, dtype=float)
    slope, icpt = np.polyfit(x, y, 1)
    assert out[0].slope == round(slope, 4) and abs(out[0].intercept - icpt) < 1e-3
