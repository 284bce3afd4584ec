"""Document fingerprints from closed syncmers.

A syncmer is a run of five words whose smallest pair of neighbouring words, by
hash, is its first or its last pair.  Whether a run is chosen depends on its
own words alone, so a passage has the same anchors in every text, in the same
order, whatever surrounds it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cinestat.llm.native import bind, word_array
from cinestat.llm.ordering import range_of
from cinestat.llm.storage import stored

RUN_WORDS = 5


def anchors(text: Column) -> Column:
    """32-bit hashes of the chosen runs in text order.

    A text with fewer words than a run is one anchor; one without words, but
    not empty, is too.  An empty or NULL text has none.
    """

    def chosen(pairs: Column) -> Column:
        pair = lambda k: F.get(pairs, k)

        def anchor(first: Column, k: Column) -> Column:
            last = pair(k + 3)
            closed = F.least(first, last) <= F.least(pair(k + 1), pair(k + 2))
            return F.when(last.isNotNull() & closed, F.xxhash64(first, pair(k + 2), last))

        return F.array_compact(F.transform(pairs, anchor))

    def of_words(hashes: Column) -> Column:
        pairs = F.transform(hashes, lambda word, k: F.xxhash64(word, F.get(hashes, k + 1)))
        pairs = F.slice(pairs, F.lit(1), F.greatest(F.size(hashes) - 1, F.lit(0)))
        return F.when(F.size(hashes) >= RUN_WORDS, bind(pairs, chosen)).otherwise(F.array(F.xxhash64(hashes)))

    found = bind(F.transform(word_array(text), lambda w: F.xxhash64(w)), of_words)
    return F.when(F.length(text) > 0, F.transform(found, lambda x: x.bitwiseAND(0xFFFFFFFF))).otherwise(F.array().cast("array<bigint>"))


def fingerprint(found: Column) -> Column:
    """Anchors as text, eight hexadecimal digits each."""
    return F.array_join(F.transform(found, lambda x: F.lpad(F.lower(F.hex(x)), 8, "0")), "")


def likeness(left: Column, right: Column) -> Column:
    """Share of common anchors among all anchors of two texts; 1 if neither has any."""
    shared, total = F.size(F.array_intersect(left, right)), F.size(F.array_union(left, right))
    return F.coalesce(F.try_divide(shared, total), F.lit(1.0))


def with_next(docs: DataFrame, *, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """(id, text, anchors, next_text, next_anchors), the next document having the next smaller id.

    The document after the last is the first.  NULL ids come last, equal ids in
    the order of their texts.  Each id range also receives the row that the
    following range begins with, so texts are shuffled once and never sorted as
    a whole.
    """
    texts = docs.select(F.col(id_column).alias("id"), F.coalesce(text_column, F.lit("")).alias("text"))
    place = range_of(texts, "id")
    heads = texts.select("id", place.alias("range")).groupBy("range").agg(F.max("id").alias("head"))
    in_order = Window.orderBy(F.desc("range"))
    guest_of = F.coalesce(F.lag("range").over(in_order), F.min("range").over(Window.partitionBy()))
    heads = stored(heads.select("head", guest_of.alias("guest_of")), "heads")
    rows = texts.withColumn("range", place).join(heads, F.col("id").eqNullSafe(F.col("head")), "left")
    own = F.struct("range", F.lit(False).alias("guest"))
    guest = F.struct(F.col("guest_of").alias("range"), F.lit(True).alias("guest"))
    rows = rows.select("id", "text", F.explode(F.when(F.col("guest_of").isNull(), F.array(own)).otherwise(F.array(own, guest))).alias("at"))
    rows = rows.select("id", "text", "at.*").repartition("range").withColumn("anchors", anchors(F.col("text")))
    following = Window.partitionBy("range").orderBy("guest", F.desc_nulls_last("id"), "text")
    rows = rows.withColumns({"next_text": F.lead("text").over(following), "next_anchors": F.lead("anchors").over(following)})
    return rows.where("not guest").drop("range", "guest")


def edit_probe(docs: DataFrame, *, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Fingerprint every text and an edited version of it, and compare.

    The edit replaces the last third of the characters by as many from the
    start of the next document.  ``near_edited`` and ``near_next`` are the
    likeness to the edited text and to the next document.
    """
    rows = with_next(docs, id_column=id_column, text_column=text_column)
    cut = F.floor(F.length("text") / 3).cast("int")
    edited = F.concat(F.substring("text", F.lit(1), F.length("text") - cut), F.substring("next_text", F.lit(1), cut))
    rows = rows.withColumn("edited", edited)
    rows = rows.withColumn("edited_anchors", anchors(F.col("edited")))
    return rows.select(
        F.col("id").alias(id_column),
        F.length("text").cast("long").alias("n_chars"),
        F.sha2("edited", 256).alias("edited_sha256"),
        fingerprint(F.col("anchors")).alias("fingerprint"),
        fingerprint(F.col("edited_anchors")).alias("edited_fingerprint"),
        likeness(F.col("anchors"), F.col("edited_anchors")).alias("near_edited"),
        likeness(F.col("anchors"), F.col("next_anchors")).alias("near_next"),
    )
