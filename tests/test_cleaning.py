"""Cleaning rules on hand-made rows."""

import random
import re

from pyspark.sql import functions as F

from cinestat.functions.numeric import clamp_roi, round_half_even
from cinestat.operators.cleaning import blocked_pattern, blocked_titles, clean_catalogue, clean_engagement, matches_blocked
from cinestat.operators.marts import period_of
from tests.fixtures import blocked, catalogue, engagement, film


def test_blocked_terms_by_rule(spark):
    # Made-up terms and titles for the content filter.
    terms = blocked(spark, [("banned", "word"), ("grim", "stem"), ("禁止", "anywhere")])
    pattern = blocked_pattern(terms)
    raw = catalogue(spark, [
        film(1, title="Banned Film"), film(2, title="Unbanned"), film(3, title=None),
        film(4, title="GRIMNESS"), film(5, title="Begrimed"), film(6, title="x", description="の禁止の"),
        film(7, title="ok", description="a banned_word"), film(8, title="café banned"),
    ])
    hits = {r.show_id for r in blocked_titles(raw, pattern).collect()}
    assert hits == {1, 4, 6, 8}
    kept = {r.show_id for r in clean_catalogue(raw, pattern).collect()}
    assert kept == {2, 3, 5, 7}


def test_countries_years_and_money(spark):
    raw = catalogue(spark, [
        film(1, country="A, B", release_year="2015.0"),
        film(2, country=None, release_year="soon"),
        film(3, country="A,", release_year=None),
        film(4, country="\tA , B", release_year="2016", budget="49999", revenue="1000000"),
        film(5, country=None, budget="50000", revenue="200000"),
        film(6, budget="100000", revenue=None, genres=", Drama"),
        film(7, budget="NaN", revenue="inf", country="A,"),
    ])
    rows = clean_catalogue(raw, None).orderBy("show_id", "country_pos").collect()
    by_id = {}
    for r in rows:
        by_id.setdefault(r.show_id, []).append(r)
    assert [r.country for r in by_id[1]] == ["A", "B"] and by_id[1][0].release_year == 2015
    assert 2 not in by_id and 3 not in by_id
    assert [r.country for r in by_id[4]] == ["A", "B"]
    assert by_id[4][0].has_financials is False and by_id[4][0].roi is None
    five = by_id[5][0]
    assert five.country == "Unknown" and five.roi == 300.0 and five.profit == 150000.0
    assert five.profit_margin == 75.0
    six = by_id[6][0]
    assert six.roi == -100.0 and six.profit_margin is None and six.primary_genre == "Unknown"
    seven = by_id[7]
    assert [r.country for r in seven] == ["A", ""] and seven[0].budget == 0.0 and seven[0].revenue == 0.0


def test_engagement_metric_tag(spark):
    raw = engagement(spark, [
        {"title": "a", "hours_viewed_millions": "1.5", "views_millions": "2"},
        {"title": "b", "views_millions": "3"},
        {"title": "c", "hours_viewed_millions": "n/a", "views_millions": "NaN"},
    ])
    tags = {r.title: r.primary_metric for r in clean_engagement(raw).collect()}
    assert tags == {"a": "hours", "b": "views", "c": "none"}


def test_periods_and_display_rounding(spark):
    df = spark.createDataFrame([(y,) for y in [2009, 2010, 2014, 2015, 2026, 2027]], "y int")
    labels = [r.p for r in df.select(period_of(F.col("y")).alias("p")).collect()]
    assert labels == ["other", "2010-14", "2010-14", "2015-17", "2024+", "other"]
    vals = spark.createDataFrame([(None,), (1500.0,), (float("inf"),), (5.605,), (0.125,)], "x double")
    out = vals.select(clamp_roi("x").alias("c"), round_half_even("x", 2).alias("r")).collect()
    assert [r.c for r in out[:3]] == [None, 999.0, None]
    assert [r.r for r in out[3:]] == [5.6, 0.12]


def test_many_terms_match_like_each_alone(spark):
    """A long list finds what its terms find one by one; words and terms are random letters."""
    draw = random.Random(4)
    word = lambda: "".join(draw.choice("abcdé") for _ in range(draw.randint(1, 6)))
    terms = [(word(), draw.choice(["word", "stem", "anywhere"])) for _ in range(60)] + [("a.b", "word"), ("[x", "anywhere"), ("c-d", "stem")]
    texts = [draw.choice([" ", "_", "-", "."]).join(word() for _ in range(3)).title() for _ in range(300)] + ["xa.b", "A.B!", "axb", "[x", "c-dé"]
    edge = r"(?<!\w)"
    alone = {"word": lambda t: re.compile(edge + re.escape(t) + r"(?!\w)", re.I), "stem": lambda t: re.compile(edge + re.escape(t), re.I),
             "anywhere": lambda t: re.compile(re.escape(t))}
    rules = [alone[match](t) for t, match in terms]
    rows = spark.createDataFrame([(t,) for t in texts], "text string")
    found = [r[0] for r in rows.select(matches_blocked("text", blocked_pattern(blocked(spark, terms)))).collect()]
    assert found == [any(rule.search(t) for rule in rules) for t in texts]
