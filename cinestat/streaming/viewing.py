"""Viewing totals per report period and genre, kept current as reports arrive.

The totals are the state of a streaming aggregation without watermark, so rows
of any period count whenever they arrive.  After each delivery the whole small
table of totals is written as a new version in the store; readers take the
newest one.  The checkpoint records which files are counted: a delivery that
is repeated after a stop gives the same totals again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cinestat.operators.cleaning import clean_engagement
from cinestat.sources.raw import ENGAGEMENT_SCHEMA, stream_parquet
from cinestat.sources.store import TableStore

TOTALS = "viewing_by_genre"


def viewing_by_genre(clean_eng: DataFrame) -> DataFrame:
    """Titles, hours and views per period and genre, both as given and not NULL."""
    named = clean_eng.where("report_period is not null and primary_genre is not null")
    return named.groupBy("report_period", "primary_genre").agg(
        F.count("title").alias("title_count"),
        F.coalesce(F.sum("hours_viewed_millions"), F.lit(0.0)).alias("total_hours"),
        F.coalesce(F.sum("views_millions"), F.lit(0.0)).alias("total_views"),
    )


def viewing_stream(spark: SparkSession, reports_path: str, store: TableStore, checkpoint: str,
                   available_now: bool = True, files_per_batch: int | None = None,
                   pattern: str = "engagement_report*.parquet") -> StreamingQuery:
    """Start the query over the report files, or table folders, that match ``pattern``.

    ``available_now`` counts what is there and stops; otherwise the query keeps
    running on new files.  All new files are counted together unless
    ``files_per_batch`` limits them.
    """
    reports = stream_parquet(spark, f"{reports_path.rstrip('/')}/{pattern}", ENGAGEMENT_SCHEMA, files_per_batch)
    return keep_current(viewing_by_genre(clean_engagement(reports)), TOTALS, store, checkpoint, available_now)


def keep_current(totals: DataFrame, name: str, store: TableStore, checkpoint: str, available_now: bool) -> StreamingQuery:
    """Start a streaming aggregation that stores all its totals anew after each delivery."""

    def keep(current: DataFrame, batch_id: int) -> None:
        store.write({name: current})

    writer = totals.writeStream.outputMode("complete").foreachBatch(keep).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def viewing_by_genre_stream_job(spark: SparkSession, folder: str) -> DataFrame:
    """Count the folder's new viewing reports and return the current totals."""
    from cinestat.plans.jobs import store_for

    store = store_for(spark, folder, "viewing")
    viewing_stream(spark, folder, store, f"{store.root}/_checkpoint").awaitTermination()
    return store.read(TOTALS)
