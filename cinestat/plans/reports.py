"""Report exports: the data behind the printable summary, the workbook sheets,
per-scope JSON chart documents and the viewing-report CSV export.

Rendering (PDF layout, spreadsheet styling, charts) is left to the consumer;
these jobs produce the tables such a renderer reads, for every scope at once.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cinestat import ALL_SCOPE
from cinestat.functions.display import count_text, millions_text, money_text, percent_text
from cinestat.functions.text import scope_slug
from cinestat.operators import cleaning, engagement as eng, market, marts
from cinestat.plans.dashboards import stored_panels
from cinestat.plans.inputs import Inputs
from cinestat.sources.raw import ENGAGEMENT_COLUMNS
from cinestat.sources.store import new_run_id

REPORT_COLUMNS = ["scope", "section", "rank", "field", "value"]


def _long(df: DataFrame, section: str, rank: Column | int, fields: dict[str, Column]) -> DataFrame:
    """Unpivot named values into (scope, section, rank, field, value) text rows."""
    cells = F.array(*[F.struct(F.lit(k).alias("field"), v.cast("string").alias("value"))
                      for k, v in fields.items()])
    rank_col = F.lit(rank) if isinstance(rank, int) else rank
    return df.select("scope", F.lit(section).alias("section"), rank_col.cast("int").alias("rank"),
                     F.inline(cells))


def summary_report(clean: DataFrame, panels: dict[str, DataFrame], n_insights: int = 6, n_titles: int = 10) -> DataFrame:
    """Per scope: seven KPI lines, the first insights, genre ROI and leading titles."""
    kpis = panels["market_kpis"]
    kpi_rows = _long(kpis, "kpis", 0, {
        "total": F.col("total"),
        "avg_rating": F.col("avg_rating"),
        "avg_budget": F.col("avg_budget"),
        "avg_revenue": F.col("avg_revenue"),
        "roi": F.col("roi"),
        "pct_with_financials": F.col("pct_with_financials"),
        "top_language": F.col("top_language"),
    })
    ins = panels["market_insights"].filter(F.col("rank") <= n_insights)
    ins_rows = _long(ins, "insights", F.col("rank"), {
        "rule": F.col("rule"), "sentiment": F.col("sentiment"), "body": F.col("body")})
    roi = panels["roi_by_genre"]
    roi_rows = _long(roi, "roi_by_genre", F.col("rank"), {
        "genre": F.col("genre"), "avg_roi": F.col("avg_roi"), "count": F.col("count"),
        "avg_rating": F.col("avg_rating"), "avg_budget_m": F.col("avg_budget_m"),
        "avg_revenue_m": F.col("avg_revenue_m")})
    titles = market.top_titles(clean, n_titles)
    title_rows = _long(titles, "top_titles", F.col("rank"), {
        "title": F.col("title"),
        "release_year": F.col("release_year"),
        "rating": F.col("rating"),
        "popularity": F.col("popularity"),
        "revenue_m": F.col("revenue_m"),
        "roi": F.col("roi"),
    })
    return kpi_rows.unionByName(ins_rows).unionByName(roi_rows).unionByName(title_rows)


def summary_report_job(spark: SparkSession, folder: str) -> DataFrame:
    """Summary data for every scope, written partitioned by scope slug."""
    from cinestat.plans.jobs import store_for

    store, run_id = store_for(spark, folder, "reports"), new_run_id()
    report = summary_report(*stored_panels(Inputs(spark, folder), store, run_id))
    path = f"{store.root}/summary/run={run_id}"
    report.withColumn("slug", scope_slug("scope")).write.partitionBy("slug").parquet(path)
    return spark.read.parquet(path).select(*REPORT_COLUMNS)


def headline_cards(market_kpis: DataFrame, engagement_kpis: DataFrame) -> DataFrame:
    """Headline figures as display text: market cards per scope, viewing cards overall."""
    viewing = engagement_kpis.withColumn("scope", F.lit(ALL_SCOPE))
    sections = [
        (market_kpis, "market", {
            "total": count_text, "avg_budget": money_text, "avg_revenue": money_text,
            "total_budget": money_text, "total_revenue": money_text, "roi": percent_text}),
        (viewing, "viewing", {
            "total_titles": count_text, "sum_hours": millions_text, "sum_views": millions_text}),
    ]
    made = []
    for figures, section, cards in sections:
        cells = F.array(*(F.struct(F.lit(c).alias("card"), shown(F.col(c)).alias("text")) for c, shown in cards.items()))
        made.append(figures.select(F.lit(section).alias("section"), "scope", F.inline(cells)))
    return made[0].union(made[1])


def headline_cards_job(spark: SparkSession, folder: str) -> DataFrame:
    inp = Inputs(spark, folder)
    clean = inp.clean_catalogue()
    kpis = market.market_kpis(clean, marts.language_stats(clean), marts.yearly_trend(clean))
    return headline_cards(kpis, eng.engagement_kpis(inp.clean_engagement()))


def workbook_sheets(clean: DataFrame, clean_eng: DataFrame) -> dict[str, DataFrame]:
    """The four workbook sheets: KPIs, genre ROI, top 50 titles, top 50 viewing rows."""
    ls = marts.language_stats(clean)
    yt = marts.yearly_trend(clean)
    return {
        "kpis": market.market_kpis(clean, ls, yt),
        "roi_by_genre": market.roi_by_genre(marts.genre_stats(clean)),
        "top_titles": market.top_titles(clean, 50),
        "engagement_top": eng.engagement_top(clean_eng, "views", None, 50),
    }


def workbook_tables_job(spark: SparkSession, folder: str) -> DataFrame:
    """Write each sheet as a headed CSV folder; returns (sheet, row_count, path)."""
    from cinestat.plans.jobs import store_for

    inp = Inputs(spark, folder)
    store = store_for(spark, folder, "reports")
    run_id = new_run_id()
    rows = []
    for sheet, df in workbook_sheets(inp.clean_catalogue(), inp.clean_engagement()).items():
        path = f"{store.root}/workbook/run={run_id}/{sheet}"
        flat = df.select(*[F.to_json(F.col(c)).alias(c) if dict(df.dtypes)[c].startswith("map")
                           else F.col(c) for c in df.columns])
        flat.write.option("header", True).option("escape", '"').csv(path)
        rows.append((sheet, spark.read.option("header", True).option("multiLine", True).option("escape", '"').csv(path).count(), path))
    return spark.createDataFrame(rows, "sheet string, row_count bigint, path string")


# How the rows of a panel follow each other on its chart; other panels are ordered by rank or have one row.
CHART_ORDER = {
    "growth_trend": ["release_year"], "revenue_trend": ["release_year"],
    "forecast_volume": ["horizon"], "forecast_revenue": ["horizon"],
    "correlation_matrix": ["row_order", "col_order"], "evolution_matrix": ["genre_order", "period_order"],
    "rating_histogram": ["bin_order"], "budget_revenue_sample": ["budget_m", "revenue_m", "title"],
    "country_list": ["position"],
}


def _chart(panel: DataFrame, name: str) -> DataFrame:
    """(scope, chart): per scope, the panel's columns as parallel arrays in chart order, as a JSON member."""
    panel = panel if "scope" in panel.columns else panel.withColumn("scope", F.lit(ALL_SCOPE))
    fields = [c for c in panel.columns if c != "scope"]
    order = CHART_ORDER.get(name, ["rank"] if "rank" in fields else [])
    rows = F.struct(*(F.col(c).alias(f"order_{k}") for k, c in enumerate(order)), *fields)

    def values_of(field: str) -> Column:
        return F.transform("rows", lambda row: row[field]).alias(field)

    held = panel.groupBy("scope").agg(F.array_sort(F.collect_list(rows)).alias("rows"))
    return held.select("scope", F.concat(F.lit(f'"{name}":'), F.to_json(F.struct(*map(values_of, fields)))).alias("chart"))


def chart_documents(panels: dict[str, DataFrame]) -> DataFrame:
    """Per scope, one JSON document with the parallel arrays of every panel that has rows for it."""
    charts = reduce(DataFrame.union, (_chart(panel, name) for name, panel in panels.items()))
    members = F.array_join(F.array_sort(F.collect_list("chart")), ",")
    return charts.groupBy("scope").agg(F.concat(F.lit("{"), members, F.lit("}")).alias("document"))


def export_json_job(spark: SparkSession, folder: str) -> DataFrame:
    """Write one JSON chart document per scope, partitioned by scope slug."""
    from cinestat.plans.jobs import store_for

    store, run_id = store_for(spark, folder, "reports"), new_run_id()
    docs = chart_documents(stored_panels(Inputs(spark, folder), store, run_id)[1])
    path = f"{store.root}/charts/run={run_id}"
    docs.withColumn("slug", scope_slug("scope")).write.partitionBy("slug").json(path)
    return spark.read.schema("scope string, document string").json(path)


EXPORT_SCHEMA = (
    "title string, content_type string, primary_genre string, genre_detail string, "
    "country_origin string, language string, report_period string, premiere_date string, "
    "hours_viewed_millions double, views_millions double, source string"
)


def export_engagement_csv(clean_eng: DataFrame, path: str) -> DataFrame:
    """Write the viewing rows as a headed CSV folder and return them read back.

    NULL is an empty field and empty text a quoted one; fields holding commas,
    quotes or line breaks are quoted with doubled quotes, and outer spaces stay.
    """
    rows = cleaning.engagement_table(clean_eng).select(*ENGAGEMENT_COLUMNS)
    (rows.write.option("header", True).option("quote", '"').option("escape", '"')
     .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
     .option("emptyValue", '""').csv(path))
    return (rows.sparkSession.read.schema(EXPORT_SCHEMA).option("header", True)
            .option("multiLine", True).option("quote", '"').option("escape", '"')
            .option("nullValue", "\u0000").csv(path))


def export_engagement_csv_job(spark: SparkSession, folder: str) -> DataFrame:
    from cinestat.plans.jobs import store_for

    path = f"{store_for(spark, folder, 'exports').root}/engagement_csv/run={new_run_id()}"
    return export_engagement_csv(Inputs(spark, folder).clean_engagement(), path)

