"""Stored tables: skip and force, CSV round trip, and the request stream."""

from cinestat.plans.build import MART_TABLES, build_marts
from cinestat.plans.inputs import Inputs
from cinestat.plans.reports import export_engagement_csv
from cinestat.sources.store import TableStore
from tests.conftest import data_dir


def test_build_skips_unless_forced(spark, scratch):
    inputs = Inputs(spark, data_dir("sf0.001"))
    store = TableStore(spark, f"{scratch}/marts")
    first = {r.table_name: r.row_count for r in build_marts(inputs, store).collect()}
    assert sorted(first) == sorted(MART_TABLES)
    runs = store.latest().select("run_id").distinct().count()
    again = {r.table_name: r.row_count for r in build_marts(inputs, store).collect()}
    assert again == first and store.latest().select("run_id").distinct().count() == runs
    forced = {r.table_name: r.row_count for r in build_marts(inputs, store, force=True).collect()}
    assert forced == first
    assert store.latest().select("run_id").distinct().collect()[0].run_id != \
        spark.read.json(f"{scratch}/marts/_manifests").agg({"run_id": "min"}).first()[0]
    assert store.read("titles").count() == first["titles"]


def test_csv_export_reads_back_unchanged(spark, scratch):
    clean = Inputs(spark, data_dir("odd")).clean_engagement()
    back = export_engagement_csv(clean, f"{scratch}/csv")
    expected = clean.selectExpr(
        "title", "content_type", "primary_genre", "genre_detail", "country_origin", "language",
        "report_period", "date_format(premiere_date, 'yyyy-MM-dd') AS premiere_date",
        "hours_viewed_millions", "views_millions", "source")
    assert back.exceptAll(expected).count() == 0 and expected.exceptAll(back).count() == 0
