"""Loading the project's input tables from a folder of Parquet files."""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from cinestat.operators.cleaning import (
    blocked_pattern,
    clean_catalogue,
    clean_engagement,
)
from cinestat.sources.raw import (
    BLOCKED_TERMS_SCHEMA,
    CATALOGUE_SCHEMA,
    ENGAGEMENT_SCHEMA,
    HALF_YEARS_SCHEMA,
    STOP_TERMS_SCHEMA,
    TITLE_QUERIES_SCHEMA,
    read_parquet,
)

SCHEMAS = {
    "catalogue": CATALOGUE_SCHEMA,
    "engagement_report": ENGAGEMENT_SCHEMA,
    "title_queries": TITLE_QUERIES_SCHEMA,
    "blocked_terms": BLOCKED_TERMS_SCHEMA,
    "half_years": HALF_YEARS_SCHEMA,
    "stop_terms": STOP_TERMS_SCHEMA,
}


@dataclass
class Inputs:
    """The input tables found in ``folder`` as ``<name>.parquet``."""

    spark: SparkSession
    folder: str

    def table(self, name: str) -> DataFrame:
        return read_parquet(self.spark, f"{self.folder.rstrip('/')}/{name}.parquet", SCHEMAS[name])

    @property
    def catalogue(self) -> DataFrame:
        return self.table("catalogue")

    @property
    def engagement_report(self) -> DataFrame:
        return self.table("engagement_report")

    @property
    def title_queries(self) -> DataFrame:
        return self.table("title_queries")

    @property
    def blocked_terms(self) -> DataFrame:
        return self.table("blocked_terms")

    @property
    def half_years(self) -> DataFrame:
        return self.table("half_years")

    @property
    def stop_terms(self) -> DataFrame:
        return self.table("stop_terms")

    @cached_property
    def blocked(self) -> str | None:
        """The content-filter pattern built from the blocked terms."""
        return blocked_pattern(self.blocked_terms)

    def clean_catalogue(self) -> DataFrame:
        return clean_catalogue(self.catalogue, self.blocked)

    def clean_engagement(self) -> DataFrame:
        return clean_engagement(self.engagement_report)
