"""CSV import, display text, the one-country report and the viewing stream."""

import math

from pyspark.sql import functions as F

from cinestat.functions.display import count_text, millions_text, money_text, percent_text
from cinestat.operators import market, marts, stats
from cinestat.operators.cleaning import clean_engagement
from cinestat.plans.country import country_report
from cinestat.plans.imports import import_csv_exports
from cinestat.plans.inputs import Inputs
from cinestat.sources.store import TableStore
from cinestat.streaming.viewing import TOTALS, viewing_by_genre, viewing_stream
from tests.conftest import data_dir
from tests.fixtures import engagement


def _shown(spark, kind, show, values):
    rows = spark.createDataFrame([(i, v) for i, v in enumerate(values)], f"i int, v {kind}")
    return [r[0] for r in rows.orderBy("i").select(show(F.col("v"))).collect()]


def test_display_text(spark):
    amounts = [1_250_000_000, 3_449_999, 999_999, 1500, 789, 0, -2_500, None]
    assert _shown(spark, "long", money_text, amounts) == ["$1.3B", "$3.4M", "$1000K", "$2K", "$789", "$0", "-$3K", None]
    assert _shown(spark, "double", millions_text, [345.65, 999.96, 1250.0, 0.0]) == ["345.7M", "1000.0M", "1.3B", "0.0M"]
    assert _shown(spark, "double", percent_text, [12.3, 0.0, -4.0]) == ["+12.3%", "0.0%", "-4.0%"]
    assert _shown(spark, "long", count_text, [12345, 0]) == ["12,345", "0"]


def test_csv_import_keeps_fields_and_finds_columns_by_name(spark, scratch):
    # Made-up exports: columns out of order, quotes, commas, line breaks, outer spaces, blanks.
    with open(f"{scratch}/catalogue.csv", "w", newline="") as f:
        names = ["title", "show_id", "type", "director", "cast", "country", "date_added", "release_year", "genres", "language",
                 "description", "popularity", "vote_average", "vote_count", "budget", "revenue", "rating", "duration"]
        f.write(",".join(names) + "\n")
        f.write('" a ""b"", c\nd ",7' + "," * 16 + "\n")
        f.write('"",7,NaN' + "," * 15 + "\n")
    with open(f"{scratch}/engagement.csv", "w") as f:
        f.write("title,content_type,primary_genre,genre_detail,country_origin,language,report_period,premiere_date,"
                "hours_viewed_millions,views_millions,source\n")
    report = import_csv_exports(spark, f"{scratch}/catalogue.csv", f"{scratch}/engagement.csv", f"{scratch}/raw")
    found = {(r.file, r.column_name): tuple(r)[2:] for r in report.collect()}
    assert len(found) == 18 + 11
    assert found["catalogue", "show_id"] == (2, 2, 1)
    assert found["catalogue", "title"] == found["catalogue", "type"] == (2, 1, 1)
    assert found["catalogue", "duration"] == (2, 0, 0)
    assert found["engagement_report", "title"] == (0, 0, 0)
    assert {r.title for r in Inputs(spark, f"{scratch}/raw").catalogue.collect()} == {' a "b", c\nd ', None}


def test_country_report_equals_the_panels_of_all_scopes(spark, scratch):
    inputs, country = Inputs(spark, data_dir("sf0.001")), "United States"
    lines = country_report(inputs, TableStore(spark, scratch), country).collect()
    clean = inputs.clean_catalogue()
    yearly = marts.yearly_trend(clean)
    evolution = market.evolution_matrix(marts.genre_evolution(clean))
    wanted = {
        "top_titles": market.top_titles(clean).select("scope", "rank", F.col("title").alias("label"), F.col("popularity").alias("value")),
        "evolution_matrix": evolution.select("scope", "genre_order", F.concat_ws("/", "genre", "period").alias("label"), F.col("share").alias("value"), "period_order"),
        "forecast_volume": stats.forecast_volume(yearly).select("scope", "horizon", F.col("year").cast("string").alias("label"), F.col("forecast").alias("value")),
    }
    for panel, rows in wanted.items():
        order = [c for c in rows.columns if c not in ("scope", "label", "value")]
        expected = [(r.label, r.value) for r in rows.where(F.col("scope") == country).orderBy(*order).collect()]
        got = [(r.label, r.value) for r in sorted((r for r in lines if r.panel == panel), key=lambda r: r["rank"])]
        assert got == expected and got
    kpis = market.market_kpis(clean, marts.language_stats(clean), yearly).where(F.col("scope") == country).first()
    got = {r.label: r.value for r in lines if r.panel == "market_kpis"}
    assert got["total"] == kpis.total and got["roi"] == kpis.roi and "top_language" not in got
    assert TableStore(spark, scratch).read("country_scatter").count() > 0


def test_viewing_stream_counts_every_delivery_once(spark, scratch):
    row = {"title": "x", "report_period": "2024-H1", "primary_genre": "Drama", "views_millions": "1.5"}
    deliveries = [
        [row, row, row | {"report_period": "All-Time"}],
        [row | {"title": None, "views_millions": None, "hours_viewed_millions": "2"}, row | {"primary_genre": None}],
        [row | {"report_period": "2023-H1"}],
    ]
    store = TableStore(spark, f"{scratch}/store")
    everything = engagement(spark, [r for rows in deliveries for r in rows])
    for i, rows in enumerate(deliveries):
        engagement(spark, rows).write.parquet(f"{scratch}/in/engagement_report_{i}.parquet")
        for _ in range(2):  # the second run finds nothing new
            viewing_stream(spark, f"{scratch}/in", store, f"{scratch}/progress").awaitTermination()
    got = {tuple(r)[:2]: tuple(r)[2:] for r in store.read(TOTALS).collect()}
    want = {tuple(r)[:2]: tuple(r)[2:] for r in viewing_by_genre(clean_engagement(everything)).collect()}
    assert got.keys() == want.keys() and got["2024-H1", "Drama"] == (2, 2.0, 3.0)
    assert all(math.isclose(a, b) for k in got for a, b in zip(got[k], want[k]))
