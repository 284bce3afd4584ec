"""Readers for the raw inputs and the versioned table store for outputs."""

from cinestat.sources.raw import (
    BLOCKED_TERMS_SCHEMA,
    CATALOGUE_SCHEMA,
    ENGAGEMENT_SCHEMA,
    HALF_YEARS_SCHEMA,
    STOP_TERMS_SCHEMA,
    TITLE_QUERIES_SCHEMA,
    read_parquet,
)
from cinestat.sources.store import TableStore, shared_root

__all__ = [
    "BLOCKED_TERMS_SCHEMA",
    "CATALOGUE_SCHEMA",
    "ENGAGEMENT_SCHEMA",
    "HALF_YEARS_SCHEMA",
    "STOP_TERMS_SCHEMA",
    "TITLE_QUERIES_SCHEMA",
    "TableStore",
    "read_parquet",
    "shared_root",
]
