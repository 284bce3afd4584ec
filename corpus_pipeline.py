"""Prepare a corpus for training: filter, deduplicate, mix and pack its documents."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinestat.llm import jaccard_join, mixing, packing, quality_rules, toxicity
from cinestat.llm.native import filtered
from cinestat.llm.storage import stored


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that score below one half for toxicity."""
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet")

    def keep_clean(rows: DataFrame) -> DataFrame:
        return toxicity.learn_and_score(rows, labels, F.lit(False), keep=rows.columns).where("toxicity < 0.5")

    return filtered(docs, ("doc_id", "text"), keep_clean)


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the quality rules."""
    return filtered(docs, ("text", "lang"), lambda rows: quality_rules.judge(rows).where("kept"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each class that shares four fifths of its five-word shingles."""
    return jaccard_join.one_of_each(docs, shingle_words=5, percent=80)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The sources at their target weights, with repeated documents as repeated rows."""
    return mixing.mixed_documents(docs)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Training sequences of at most 2048 tokens."""
    return packing.pack_documents(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("quality rules", drop_low_quality),
    ("near duplicates", drop_near_duplicates),
    ("source mix", mix),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; each one's result is stored before the next reads it."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
