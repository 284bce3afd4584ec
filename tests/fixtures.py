"""Builders of small raw tables for hand-computed cases (all values made up)."""

from cinestat.sources.raw import BLOCKED_TERMS_SCHEMA, CATALOGUE_SCHEMA, ENGAGEMENT_SCHEMA

CATALOGUE_FIELDS = [f.name for f in CATALOGUE_SCHEMA.fields]


def catalogue(spark, rows):
    """Raw catalogue from dicts; missing fields are NULL, measures as text."""
    full = [tuple(r.get(f) for f in CATALOGUE_FIELDS) for r in rows]
    return spark.createDataFrame(full, CATALOGUE_SCHEMA)


def film(show_id, **kw):
    base = {"show_id": show_id, "title": f"Film {show_id}", "country": "A", "release_year": "2015",
            "genres": "Drama", "language": "en", "description": "plain story", "budget": "0",
            "revenue": "0", "vote_average": "5", "popularity": "1", "vote_count": "1"}
    base.update(kw)
    return base


def blocked(spark, terms):
    return spark.createDataFrame(terms, BLOCKED_TERMS_SCHEMA)


def engagement(spark, rows):
    fields = [f.name for f in ENGAGEMENT_SCHEMA.fields]
    return spark.createDataFrame([tuple(r.get(f) for f in fields) for r in rows], ENGAGEMENT_SCHEMA)
