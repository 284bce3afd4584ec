"""Explicit schemas and readers for the raw inputs.

The catalogue and the viewing report arrive as text exports, so every measure
is read as a string and parsed by the cleaning operators; nothing is inferred.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DateType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def _text(*names: str) -> list[StructField]:
    return [StructField(n, StringType(), True) for n in names]


CATALOGUE_TEXT_COLUMNS = (
    "title", "type", "director", "cast", "country", "date_added", "release_year",
    "genres", "language", "description", "popularity", "vote_average", "vote_count",
    "budget", "revenue", "rating", "duration",
)

CATALOGUE_SCHEMA = StructType(
    [StructField("show_id", LongType(), True), *_text(*CATALOGUE_TEXT_COLUMNS)]
)

ENGAGEMENT_COLUMNS = (
    "title", "content_type", "primary_genre", "genre_detail", "country_origin",
    "language", "report_period", "premiere_date", "hours_viewed_millions",
    "views_millions", "source",
)

ENGAGEMENT_SCHEMA = StructType(_text(*ENGAGEMENT_COLUMNS))

TITLE_QUERIES_SCHEMA = StructType(
    [
        StructField("query_id", LongType(), True),
        StructField("kind", StringType(), True),
        StructField("query", StringType(), True),
        StructField("n", LongType(), True),
        StructField("asked_at", TimestampType(), True),
    ]
)

BLOCKED_TERMS_SCHEMA = StructType(_text("term", "match"))

HALF_YEARS_SCHEMA = StructType(
    [
        StructField("period", StringType(), True),
        StructField("ordinal", IntegerType(), True),
        StructField("first_day", DateType(), True),
        StructField("last_day", DateType(), True),
    ]
)

STOP_TERMS_SCHEMA = StructType(_text("term"))


def read_parquet(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a Parquet table with an explicit schema (no inference, no merging)."""
    return spark.read.schema(schema).parquet(path)


def stream_parquet(spark: SparkSession, path: str, schema: StructType, files_per_batch: int | None = None) -> DataFrame:
    """Read new Parquet files as a stream; all that have arrived form one batch unless limited.

    Each batch costs some time whatever its size, so that a delivery in many files
    is best taken at once.
    """
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(path)


def read_csv_export(
    spark: SparkSession, path: str, schema: StructType, multi_line: bool = True
) -> DataFrame:
    """Read the columns of ``schema`` from a headed CSV export.

    Columns are found by header name, in any order.  Quoted fields may hold
    commas, doubled quotes and line breaks; outer spaces stay.  An empty field
    is NULL.  ``multi_line`` keeps records with embedded line breaks whole, at
    the cost of not splitting a single file across tasks; turn it off for
    exports known to be single-line so large files are split.
    """
    text = (
        spark.read.option("header", True)
        .option("multiLine", multi_line)
        .option("quote", '"')
        .option("escape", '"')
        .csv(path)
    )
    return text.select(
        *(F.nullif(F.col(f"`{f.name}`"), F.lit("")).try_cast(f.dataType).alias(f.name) for f in schema.fields)
    )
