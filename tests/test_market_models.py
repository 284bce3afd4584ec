"""Genre clusters, damped forecasts and revenue estimates against plain versions, on made-up figures."""

from itertools import product

import numpy as np
import pytest
from pyspark.sql import functions as F

from cinestat.operators import clusters, damped, estimates
from cinestat.operators.cleaning import clean_catalogue
from cinestat.operators.stats import forecast_backtest
from cinestat.plans import jobs
from cinestat.plans.inputs import Inputs
from tests.conftest import data_dir
from tests.fixtures import catalogue, film


def spread(points, labels):
    """Squared distances to the mean of each cluster."""
    return sum(((own - own.mean(axis=0)) ** 2).sum() for c in set(labels) if len(own := points[np.array(labels) == c]))


def test_clusters_are_near_the_best_of_all_groupings(spark):
    draw = np.random.default_rng(1)
    scopes = {f"s{n}": draw.normal(size=(n, 2)) * [300, 1] for n in (3, 4, 6, 8)}
    scopes["repeated"] = np.repeat([[1.0, 5.0], [2.0, 5.0], [9.0, 5.0]], 2, axis=0)
    scopes["constant"] = np.full((5, 2), 0.1)
    rows = [(s, f"g{k}", float(a), float(b)) for s, points in scopes.items() for k, (a, b) in enumerate(points)] + [("s3", "none", None, 5.0)]
    stats = spark.createDataFrame(rows, "scope string, genre string, avg_roi double, avg_rating double")
    found = {}
    for r in clusters.genre_clusters(stats, k=3).collect():
        found.setdefault(r.scope, {})[r.genre] = r.cluster
    assert {s: len(own) for s, own in found.items()} == {s: len(p) for s, p in scopes.items()}
    for scope, points in scopes.items():
        points = clusters.standardised(points)
        labels = [found[scope][f"g{k}"] for k in range(len(points))]
        best = min(spread(points, choice) for choice in product(range(3), repeat=len(points)))
        assert set(labels) <= {1, 2, 3} and spread(points, labels) <= 1.1 * best + 1e-9
    assert "s3" not in {r.scope for r in clusters.genre_clusters(stats, k=4).collect()}


def test_no_genre_is_nearer_to_another_cluster(spark):
    found = jobs.genre_clusters_job(spark, data_dir("sf0.01")).toPandas()
    assert found["scope"].nunique() > 5
    for _, own in found.groupby("scope"):
        points, labels = clusters.standardised(own[["avg_roi", "avg_rating"]].to_numpy()), own["cluster"].to_numpy()
        centres = {c: points[labels == c].mean(axis=0) for c in set(labels)}
        away = np.array([[((p - centres[c]) ** 2).sum() for c in sorted(centres)] for p in points])
        assert (away.min(axis=1) >= [((p - centres[c]) ** 2).sum() - 1e-9 for p, c in zip(points, labels)]).all()


def plain_smoothing(counts):
    """Best (alpha, beta, phi) by trying each in turn, with its final level and trend."""
    best = None
    for a, b, phi in product(range(1, 10), range(1, 10), (0.8, 0.9, 0.98)):
        if b > a:
            continue
        level, trend, squares = counts[0], counts[1] - counts[0], 0.0
        for count in counts[1:]:
            step = level + phi * trend
            squares += (count - step) ** 2
            level, trend = step + a / 10 * (count - step), phi * trend + b / 10 * (count - step)
        if best is None or squares < best[0] * (1 - 1e-9):
            best = squares, a / 10, b / 10, phi, level, trend
    return best[1:]


def test_damped_forecast_equals_a_plain_recursion(spark):
    draw = np.random.default_rng(2)
    series = {f"s{n}": [int(x) for x in draw.integers(20, 90, n)] for n in (3, 4, 5, 12, 30)} | {"flat": [7] * 9, "falling": [90, 60, 30, 18, 10]}
    rows = [(s, 1990 + 2 * k, c, None) for s, counts in series.items() for k, c in enumerate(counts)]
    yearly = spark.createDataFrame(rows, "scope string, release_year int, count long, avg_revenue double")
    found = {(r.scope, r.horizon): r for r in damped.damped_forecast(yearly).collect()}
    past = {r.scope: r.trend_mae for r in forecast_backtest(yearly).collect()}
    assert {s for s, _ in found} == series.keys() - {"s3"}
    for scope, counts in series.items():
        if len(counts) > 4 and counts[-1] < 0.5 * np.mean(counts[-4:-1]):
            counts = counts[:-1]
        if len(counts) < 4:
            continue
        a, b, phi, level, trend = plain_smoothing(counts)
        errors = []
        for k in range(4, len(counts)):
            _, _, p, lv, tr = plain_smoothing(counts[:k])
            errors.append(abs(counts[k] - max(0, lv + p * tr)))
        slope, base = np.polyfit(1990 + 2 * np.arange(len(counts)), counts, 1)
        for h in (1, 2, 3):
            r = found[scope, h]
            year = 1990 + 2 * (len(counts) - 1) + h
            assert (r.year, r.alpha, r.beta, r.phi) == (year, a, b, phi)
            assert r.damped == pytest.approx(max(0, level + sum(phi**i for i in range(1, h + 1)) * trend))
            assert r.linear == pytest.approx(max(0, slope * year + base), abs=1e-6)
            assert r.damped_mae == (pytest.approx(np.mean(errors)) if errors else None)
            assert r.linear_mae == past.get(scope)


def log_error(rows):
    return np.mean([(np.log(r.estimate) - np.log(r.revenue)) ** 2 for r in rows])


def line_error(rows):
    x, y = np.log([[r.budget, r.revenue] for r in rows]).T
    return np.mean((y - np.polyval(np.polyfit(x, y, 1), x)) ** 2)


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "odd"])
def test_revenue_estimates_come_close_to_a_line_through_all_films(spark, scale):
    rows = jobs.revenue_estimate_job(spark, data_dir(scale)).collect()
    assert len({r.title for r in rows}) == len(rows)
    assert len(rows) < 100 or log_error(rows) <= 1.1 * line_error(rows)


def test_estimates_learn_from_genres_but_not_from_the_film_itself(spark):
    draw = np.random.default_rng(3)
    rows = []
    for k in range(400):
        budget, genre = float(10 ** draw.uniform(5, 8)), ["Hit", "Flop"][k % 2]
        revenue = budget * float(np.exp((1 if genre == "Hit" else -1) + draw.normal(0, 0.3)))
        rows.append(film(k, title=f"T{k}", genres=genre, budget=str(budget), revenue=str(revenue)))
    estimate = lambda own: {r.title: r for r in estimates.revenue_estimate(estimates.estimated_films(clean_catalogue(catalogue(spark, own), None))).collect()}
    before = estimate(rows)
    assert log_error(before.values()) < 0.5 * line_error(before.values())
    rows[7]["revenue"] = "1e12"
    after = estimate(rows)
    assert after["T7"].revenue == 1e12 and after["T7"].estimate == pytest.approx(before["T7"].estimate, rel=1e-9)
    assert after["T8"].estimate != pytest.approx(before["T8"].estimate, rel=1e-9) or after["T9"].estimate != pytest.approx(before["T9"].estimate, rel=1e-9)
    alone = estimate(rows[:1])["T0"]
    assert alone.estimate == pytest.approx(alone.budget)


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_return_drivers_equal_a_plain_ridge_regression(spark, scale):
    films = {}
    for r in Inputs(spark, data_dir(scale)).clean_catalogue().filter("title IS NOT NULL AND has_financials AND revenue > 0").collect():
        levels = films.setdefault((r.title, r.release_year, r.vote_average, r.budget, r.revenue), set())
        levels |= {("genre", g.strip()) for g in r.genres.split(",")} | {("language", r.language), ("country", r.country), ("decade", str(r.decade))}
    y, z = np.array([[np.log(f[4] / f[3]), np.log(f[3])] for f in films]).T
    known = {level: [level in own for own in films.values()] for level in set().union(*films.values()) if level[1]}
    known = {level: np.array(has, float) for level, has in known.items() if sum(has) >= 15}
    design = np.column_stack([np.ones(len(y)), *known.values(), z])
    # Rows that ask each effect to be 0 turn the penalty into plain least squares.
    pull = np.eye(design.shape[1])[1:]
    effects = np.linalg.lstsq(np.vstack([design, pull]), np.append(y, np.zeros(len(pull))), rcond=None)[0]
    found = {(r.factor, r.level): r for r in jobs.return_drivers_job(spark, data_dir(scale)).collect()}
    assert found.keys() == known.keys() | {("budget", "log")}
    for (level, has), effect in zip(known.items(), effects[1:]):
        assert (found[level].films, found[level].effect, found[level].alone) == (has.sum(), pytest.approx(effect, abs=1e-7), pytest.approx(y[has == 1].mean() - y.mean()))
    assert found["budget", "log"].effect == pytest.approx(effects[-1], abs=1e-7) and found["budget", "log"].films == len(y)
