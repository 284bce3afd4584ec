"""Corpus jobs: each applies one operator to the whole ``documents`` table of a folder."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cinestat.llm import byte_classifier, fill_in_middle, fingerprints, jaccard_join, language_model, mixing, packing, quality_rules, secret_scan, sharding, term_audit, toxicity


def _documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/documents.parquet")


def _labels(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/labels.parquet")


def _fold(folds: int, fold: int) -> Column:
    """Whether a document belongs to a fold; folds follow from the id alone."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds == fold


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How often each document enters a mix of the sources at weights 1, 2, 3."""
    mixed = mixing.mix_sources(_documents(spark, folder).select("doc_id", "source", "text"))
    return mixed.select("doc_id", "size", "source_size", "target", "taken", "copies")


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Counts, distances to the language's usual text, and the verdict per document."""
    return quality_rules.judge(_documents(spark, folder), keep=["doc_id"])


def near_duplicate_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Classes of documents that share nine tenths of their three-word shingles."""
    return jaccard_join.near_duplicates(_documents(spark, folder), shingle_words=3, percent=90)


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity per document, learned from four fifths of the labelled rows."""
    held_out = _fold(5, 0)
    scores = toxicity.learn_and_score(_documents(spark, folder), _labels(spark, folder), held_out)
    return scores.select("doc_id", held_out.alias("held_out"), F.col("toxicity").alias("score"), (F.col("toxicity") >= 0.5).cast("int").alias("predicted"), "evidence")


def fingerprint_probe(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints of each document and of an edited version, with their likeness."""
    return fingerprints.edit_probe(_documents(spark, folder))


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Log probability per document, from a model of four fifths of the corpus."""
    return language_model.held_out_scores(_documents(spark, folder), _fold(5, 1))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of each tokenised document lies in the training sequences."""
    pieces = packing.pack_documents(_documents(spark, folder))
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset", "window", "step")


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Probability of good quality per document, learned from three quarters of the labelled rows."""
    held_out = _fold(4, 2)
    scores = byte_classifier.learn_and_score(_documents(spark, folder), _labels(spark, folder), held_out)
    score = F.col("probability")
    return scores.select("doc_id", held_out.alias("held_out"), score.alias("score"), (score >= 0.7).cast("int").alias("predicted"))


def shard_places(spark: SparkSession, folder: str) -> DataFrame:
    """Shard and slot of each document in a reproducible shuffle into 16 equal shards."""
    placed = sharding.shard_rows(_documents(spark, folder))
    return placed.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def source_divergence(spark: SparkSession, folder: str) -> DataFrame:
    """How the sources of each language differ, pair by pair and by their typical terms."""
    return term_audit.audit_sources(_documents(spark, folder))


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Number and place of the secrets in each document."""
    found = secret_scan.find_secrets(_documents(spark, folder))
    written = F.filter("spans", lambda s: s["kind"] != "random")

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def number(kind: str) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select("doc_id", *map(number, secret_scan.PATTERNS), F.sha2(listed(written), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"))


def infilling_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Form, lengths and digests of each document cut for infilling, and of the text rebuilt from it."""
    made = fill_in_middle.fill_in_middle(_documents(spark, folder))
    restored = fill_in_middle.original_text(F.col("output"), F.col("form"))
    return made.select("doc_id", F.col("units").alias("n"), "form", "prefix_chars", "middle_chars",
                       F.sha2("output", 256).alias("output_sha256"), F.sha2(restored, 256).alias("restored_sha256"))
