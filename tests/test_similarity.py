"""Text index and recommendation behaviour on small made-up corpora."""

import re

import numpy as np
import pytest
from cinestat.operators.cleaning import clean_catalogue
from cinestat.sources.raw import TITLE_QUERIES_SCHEMA
from cinestat.plans import jobs
from tests.conftest import data_dir
from tests.fixtures import catalogue, film


def _queries(spark, rows):
    return spark.createDataFrame([(i, k, q, n, None) for i, k, q, n in rows], TITLE_QUERIES_SCHEMA)


def test_approximate_neighbours_reach_most_of_the_exact_ones(spark):
    folder = data_dir("sf0.01")
    exact, found = jobs.similar_titles_job(spark, folder).toPandas(), jobs.similar_titles_approx_job(spark, folder).toPandas()
    assert (found.groupby("query_id").size() == exact.groupby("query_id").size()).all()
    least = exact.groupby("query_id")["similarity"].min()
    assert (found["similarity"] >= found["query_id"].map(least) - 1e-9).groupby(found["query_id"]).mean().mean() >= 0.9
    both = found.merge(exact, on=["query_id", "show_id", "title"])
    assert (both["similarity_x"] == both["similarity_y"]).all()


def _made_up_titles(spark, draw, count):
    words = ["The", "of", "Sea", "sea", "Ée", "100%", "a_b", "Red"]
    titles = {" ".join(draw.choice(words, draw.integers(1, 5))) for _ in range(count)}
    rows = [film(int(draw.integers(1, 40)), title=t, vote_average=str(draw.integers(1, 9))) for t in sorted(titles)]
    return rows, clean_catalogue(catalogue(spark, rows), None)
