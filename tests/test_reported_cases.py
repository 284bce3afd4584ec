"""Cases at the edge of the rules, on small rows made up for these tests."""

from pyspark.sql import functions as F

from cinestat.operators import insights, market
from cinestat.operators.cleaning import blocked_pattern, matches_blocked
from cinestat.plans.jobs import store_for
from cinestat.plans.reports import EXPORT_SCHEMA, export_engagement_csv
from cinestat.sources.raw import ENGAGEMENT_COLUMNS


def test_content_filter_ignores_every_form_of_case(spark):
    terms = spark.createDataFrame([("bass", "word"), ("idol", "stem")], "term string, match string")
    texts = ["a baſs b", "BASS", "İdols", "bassoon", "idle"]
    rows = spark.createDataFrame([(t,) for t in texts], "text string")
    pattern = blocked_pattern(terms)
    assert [r[0] for r in rows.select(matches_blocked("text", pattern)).collect()] == [True, True, True, False, False]


def test_language_share_of_nothing_is_null(spark):
    rows = spark.createDataFrame([("x", 1, "en", 0), ("y", 1, "en", 3)], "scope string, rank int, language string, count long")
    assert {r.scope: r.share for r in market.language_share(rows).collect()} == {"x": None, "y": 100.0}


def test_insights_state_the_direction(spark):
    corr = spark.createDataFrame([("x", "budget", "revenue", -0.62, 9)], "scope string, var1 string, var2 string, pearson double, n long")
    assert "smaller revenue" in insights.insight_budget_revenue(corr).first().body
    yearly = spark.createDataFrame([("x", 2020, 0), ("x", 2021, 1)], "scope string, release_year int, count long")
    assert "grew from 0 in 2020 to 1 in 2021" in insights.insight_volume_trend(yearly).first().body


def test_csv_keeps_spaces_and_empty_text(spark, scratch):
    texts = [" padded ", "", None, 'a "b", c\nd']
    rows = spark.createDataFrame([(t, "Movie") for t in texts], "title string, content_type string")
    fields = [f.strip().split(" ") for f in EXPORT_SCHEMA.split(",")]
    rows = rows.select(*(F.col(n) if n in rows.columns else F.lit(None).cast("date" if n == "premiere_date" else t).alias(n) for n, t in fields))
    rows = rows.withColumns({"primary_metric": F.lit(None).cast("string")})
    found = export_engagement_csv(rows.select(*ENGAGEMENT_COLUMNS, "primary_metric"), f"{scratch}/csv")
    assert sorted(map(repr, (r.title for r in found.collect()))) == sorted(map(repr, texts))


def test_each_input_folder_has_its_own_store(spark):
    assert store_for(spark, "/d/a-b").root != store_for(spark, "/d/a_b").root
