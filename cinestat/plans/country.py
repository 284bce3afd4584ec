"""All market panels for one chosen country, as one long table."""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cinestat import ALL_SCOPE
from cinestat.operators import marts
from cinestat.operators.scopes import filter_scope
from cinestat.plans.dashboards import MARTS, market_panels, stored_marts
from cinestat.plans.inputs import Inputs
from cinestat.sources.store import TableStore, new_run_id

# Panel: (columns that make the label, value column, order of its rows).
PANELS = {
    "growth_trend": (["release_year"], "count", ["release_year"]),
    "top_genres": (["genre"], "count", ["rank"]),
    "roi_by_genre": (["genre"], "avg_roi", ["rank"]),
    "top_languages": (["language"], "count", ["rank"]),
    "roi_by_language": (["language"], "avg_roi", ["rank"]),
    "rating_histogram": (["bin"], "count", ["bin_order"]),
    "revenue_trend": (["release_year"], "avg_revenue_m", ["release_year"]),
    "top_titles": (["title"], "popularity", ["rank"]),
    "correlation_matrix": (["row_var", "col_var"], "value", ["row_order", "col_order"]),
    "evolution_matrix": (["genre", "period"], "share", ["genre_order", "period_order"]),
    "forecast_volume": (["year"], "forecast", ["horizon"]),
    "forecast_revenue": (["year"], "forecast", ["horizon"]),
    "market_insights": (["rule"], "value", ["rank"]),
}
# Panels of one row, shown as one line per numeric column.
FIGURES = ["market_kpis", "genre_roi_anova"]
NUMERIC = {"int", "bigint", "double"}


def _lines(panel: str, rank: Column, label: Column, value: Column) -> list[Column]:
    return [F.lit(panel).alias("panel"), rank.cast("int").alias("rank"),
            label.cast("string").alias("label"), value.cast("double").alias("value")]


def panel_lines(panels: dict[str, DataFrame], country: str | None) -> DataFrame:
    """(panel, rank, label, value) of every panel for one scope."""
    parts = []
    for panel, (label, value, order) in PANELS.items():
        rank = F.row_number().over(Window.partitionBy("scope").orderBy(*order))
        text = F.concat_ws("/", *label) if len(label) > 1 else F.col(label[0])
        parts.append(filter_scope(panels[panel], country).select(*_lines(panel, rank, text, F.col(value))))
    for panel in FIGURES:
        names = [name for name, kind in panels[panel].dtypes if kind in NUMERIC]
        cells = F.array(*(F.struct(F.lit(n).alias("name"), F.col(n).cast("double").alias("figure")) for n in names))
        rows = filter_scope(panels[panel], country).select(F.posexplode(cells).alias("position", "cell"))
        parts.append(rows.select(*_lines(panel, F.col("position") + 1, F.col("cell.name"), F.col("cell.figure"))))
    report = parts[0]
    for part in parts[1:]:
        report = report.union(part)
    return report


def country_report(inputs: Inputs, store: TableStore, country: str | None) -> DataFrame:
    """Compute, store and return the report of one country.

    NULL, empty text and ``All`` stand for all countries; other text must match
    exactly.  Only the country's films are aggregated; the others take part in
    choosing the leading genres.  The budget and revenue scatter is stored
    beside the report as ``country_scatter``.
    """
    run_id = new_run_id()
    clean = inputs.clean_catalogue()
    chosen = clean if country in (None, "", "All", ALL_SCOPE) else clean.where(F.col("country") == country)
    own = store.spark.read.parquet(store.stage("country_films", chosen, run_id)[2])
    evolution = partial(marts.genre_evolution, leading=marts.top_genre_names(clean))
    panels = market_panels(own, stored_marts(store, own, run_id, MARTS | {"genre_evolution": evolution}))
    report = store.stage("country_report", panel_lines(panels, country), run_id)
    scatter = store.stage("country_scatter", filter_scope(panels["budget_revenue_sample"], country), run_id)
    store.commit([report, scatter], run_id)
    return store.spark.read.parquet(report[2])


def country_report_job(spark: SparkSession, folder: str, country: str | None = "United States") -> DataFrame:
    from cinestat.plans.jobs import store_for

    return country_report(Inputs(spark, folder), store_for(spark, folder, "country"), country)
