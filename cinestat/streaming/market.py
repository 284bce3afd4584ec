"""Genre, language and yearly market figures, kept current as catalogue deliveries arrive.

Each clean row adds to its genres, its language and its year, in its country's
scope and in the rollup.  The sums are the state of a streaming aggregation
without watermark, so a delivery costs its own rows and no earlier ones, rows of
any year count whenever they arrive, and order does not matter.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cinestat import ALL_SCOPE
from cinestat.functions.text import comma_tokens
from cinestat.operators.cleaning import clean_catalogue
from cinestat.sources.raw import CATALOGUE_SCHEMA, stream_parquet
from cinestat.sources.store import TableStore
from cinestat.streaming.viewing import keep_current

FIGURES = "market_figures"
MIN_GENRE_FILMS = 5


def market_figures(clean: DataFrame) -> DataFrame:
    """Films, mean return and mean rating per mart, scope and label, for genres of any size."""

    def labelled(mart: str, label: Column) -> Column:
        return F.struct(F.lit(mart).alias("mart"), label.alias("label"))

    genres = F.transform(F.filter(comma_tokens("genres"), lambda g: g != ""), lambda g: labelled("genre", g))
    others = F.array(labelled("language", F.col("language")), labelled("year", F.col("release_year").cast("string")))
    rows = clean.select("title", "roi", "vote_average", "country", F.inline(F.concat(genres, others)))
    rows = rows.withColumn("scope", F.explode(F.array("country", F.lit(ALL_SCOPE))))
    return rows.groupBy("mart", "scope", "label").agg(
        F.count("title").alias("count"), F.avg("roi").alias("avg_roi"), F.avg("vote_average").alias("avg_rating"))


def market_stream(spark: SparkSession, deliveries: str, pattern: str | None, store: TableStore, checkpoint: str,
                  available_now: bool = True, files_per_batch: int | None = None) -> StreamingQuery:
    """Start the query over the delivered catalogue files; ``pattern`` is the content filter.

    ``available_now`` counts what is there and stops; otherwise the query keeps
    running on new files.  All new files are counted together unless
    ``files_per_batch`` limits them.
    """
    raw = stream_parquet(spark, f"{deliveries.rstrip('/')}/catalogue*.parquet", CATALOGUE_SCHEMA, files_per_batch)
    clean = clean_catalogue(raw, pattern)
    return keep_current(market_figures(clean), FIGURES, store, checkpoint, available_now)


def current_figures(store: TableStore) -> DataFrame:
    """The newest stored figures; genres appear once they have enough films."""
    return store.read(FIGURES).filter((F.col("mart") != "genre") | (F.col("count") >= MIN_GENRE_FILMS))


def market_marts_stream_job(spark: SparkSession, folder: str) -> DataFrame:
    """Count the folder's new catalogue deliveries and return the current figures."""
    from cinestat.plans.inputs import Inputs
    from cinestat.plans.jobs import store_for

    store = store_for(spark, folder, "market")
    market_stream(spark, folder, Inputs(spark, folder).blocked, store, f"{store.root}/_checkpoint").awaitTermination()
    return current_figures(store)
