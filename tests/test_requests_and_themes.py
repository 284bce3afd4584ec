"""Unmet requests and title themes against plain versions, on made-up titles."""

import datetime

import numpy as np
from pyspark.sql import functions as F

from cinestat.operators import  themes
from cinestat.operators.cleaning import clean_catalogue
from tests.fixtures import catalogue


def edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        before, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            before, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, before + (x != y))
    return row[-1]


def test_themes_are_stable_and_no_worse_than_genres(spark):
    draw = np.random.default_rng(4)
    rows = []
    for n in range(300):
        terms = np.unique(np.append(draw.integers(0, 12, 3) + 12 * (n % 5), draw.integers(0, 60, 2)))
        rows.append((n, f"t{n:03d}", terms.tolist(), np.full(len(terms), len(terms) ** -0.5).tolist(), ["a", "b", None][draw.integers(0, 3)]))
    table = spark.createDataFrame(rows, "show_id long, title string, terms array<int>, weights array<double>, primary_genre string")
    numbered = spark.createDataFrame([(k, f"w{k}") for k in range(60)], "number int, term string")
    grouped = themes.first_grouping(table.drop("primary_genre"), table.select("show_id", "title", "primary_genre"), k=5).cache()
    placed, described = themes.title_themes(grouped, numbered, k=5)
    found = {r.title: r for r in placed.collect()}
    vectors = np.zeros((300, 60))
    for n, _, terms, weights, _ in rows:
        vectors[n, terms] = weights

    def similarities(theme):
        centres = np.stack([vectors[theme == k].sum(axis=0) for k in np.unique(theme)])
        return vectors @ (centres / np.linalg.norm(centres, axis=1)[:, None]).T

    theme = np.array([found[r[1]].theme for r in rows])
    assert set(theme) == set(range(1, 6)) and grouped.select("theme").distinct().count() == 5
    own = similarities(theme)
    mine = own[np.arange(300), theme - 1]
    np.testing.assert_allclose([found[r[1]].similarity for r in rows], mine, atol=1e-9)
    assert (own.max(axis=1) <= mine + 1e-6).mean() >= 0.99
    genre = np.unique([str(r[4]) for r in rows], return_inverse=True)[1]
    assert mine.mean() >= similarities(genre)[np.arange(300), genre].mean()
    assert sum(r.titles for r in described.collect()) == 300 and all(len(r.terms) == 10 for r in described.collect())


def test_no_titles_give_no_themes(spark):
    table = spark.createDataFrame([], "show_id long, title string, terms array<int>, weights array<double>")
    numbered = spark.createDataFrame([], "number int, term string")
    grouped = themes.first_grouping(table, table.select("show_id", "title", F.lit("a").alias("primary_genre")))
    assert all(made.count() == 0 for made in themes.title_themes(grouped, numbered))
