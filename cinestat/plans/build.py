"""Rebuild of all stored marts in one job.

Each raw input is cleaned once and written as its stored table; the marts are
then computed from those stored tables, so lineage is cut at the clean data
and a lost executor only recomputes from storage.  All eleven tables belong
to one run of the versioned store and become visible together when the
run's manifest is committed: a stopped or repeated run never leaves a
partial, mixed or doubled table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinestat.operators import cleaning, engagement as eng, marts
from cinestat.plans.inputs import Inputs
from cinestat.sources.store import TableStore, new_run_id

MART_TABLES = [
    "titles", "genre_stats", "language_stats", "yearly_trend", "country_stats", "correlations",
    "genre_evolution", "engagement", "engagement_genre_stats", "engagement_country_stats",
    "engagement_period_trend",
]


def _counts(manifest: DataFrame) -> DataFrame:
    return manifest.select("table_name", "row_count")


def build_marts(inputs: Inputs, store: TableStore, force: bool = False) -> DataFrame:
    """Write the eleven tables unless they all exist; returns (table_name, row_count)."""
    latest = store.latest()
    if latest is not None and not force:
        present = latest.filter(F.col("table_name").isin(MART_TABLES))
        if present.count() == len(MART_TABLES):
            return _counts(present)

    spark = inputs.spark
    run_id = new_run_id()
    staged = []

    def stage(name: str, df: DataFrame) -> DataFrame:
        row = store.stage(name, df, run_id)
        staged.append(row)
        return spark.read.parquet(row[2])

    titles = stage("titles", cleaning.titles_table(inputs.clean_catalogue()))
    stage("genre_stats", marts.genre_stats(titles))
    stage("language_stats", marts.language_stats(titles))
    stage("yearly_trend", marts.yearly_trend(titles))
    stage("country_stats", marts.country_stats(titles))
    stage("correlations", marts.correlations(titles))
    stage("genre_evolution", marts.genre_evolution(titles))

    stored_eng = stage("engagement", cleaning.engagement_table(inputs.clean_engagement()))
    stage("engagement_genre_stats", eng.engagement_genre_stats(stored_eng))
    stage("engagement_country_stats", eng.engagement_country_stats(stored_eng))
    stage("engagement_period_trend", eng.engagement_period_stats(stored_eng))
    return _counts(store.commit(staged, run_id))


def build_marts_job(spark: SparkSession, folder: str, force: bool = False) -> DataFrame:
    """Mart build over the input folder, into the shared store for that folder."""
    from cinestat.plans.jobs import store_for

    return build_marts(Inputs(spark, folder), store_for(spark, folder, "marts"), force)
