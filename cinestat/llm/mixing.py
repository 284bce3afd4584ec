"""Mix sources to target weights by Pareto order sampling.

A source that must supply ``r`` times its own words gives ``floor(r)`` certain
copies of every document, and one more copy of a sample.  The sample has
unequal inclusion chances: each document ranks by its random odds divided by
its inclusion odds, and the lowest ranks are taken until the source's missing
words are reached.  The sample's size is thus fixed, not random.

The cut in the ranking is found from word totals per interval of ranks, refined
twice, so no source is ever sorted as a whole.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cinestat.llm.native import filtered, uniform, word_count
from cinestat.llm.storage import stored

RANK_BITS = 48
INTERVAL_BITS = 12
GAP_SEARCHES = 3


def source_targets(totals: DataFrame, weights: tuple[int, ...] = (1, 2, 3), max_repeats: int = 3) -> DataFrame:
    """Add ``target`` to a table of (source, source_size).

    Sources in code point order, NULL last, take the weights in turn and share
    the total of all sizes by them.  A target stops at ``max_repeats`` times
    its source; the excess goes to the others by weight until none is above.
    """
    everything = Window.partitionBy()
    place = F.row_number().over(everything.orderBy(F.col("source").asc_nulls_last())) - 1
    limit = F.col("source_size") * max_repeats
    weighted = totals.select("*", F.array(*map(F.lit, weights))[place % len(weights)].alias("weight"), limit.alias("limit"))
    # Sources reach their limits in the order of limit / weight; the share still open decides where that ends.
    by_limit = everything.orderBy(F.col("limit") / F.col("weight"), F.col("source").asc_nulls_last())
    spent = F.coalesce(F.sum("limit").over(by_limit.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    weight_left = F.sum("weight").over(by_limit.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    total = F.sum("source_size").over(everything)
    full = weighted.withColumn("full", F.col("limit") * weight_left <= (total - spent) * F.col("weight"))
    rest = F.sum("source_size").over(everything) - F.sum(F.when(F.col("full"), F.col("limit")).otherwise(0)).over(everything)
    open_weight = F.sum(F.when(~F.col("full"), F.col("weight"))).over(everything)
    target = F.when(F.col("full"), F.col("limit")).otherwise(rest * F.col("weight") / open_weight)
    return full.select("source", "source_size", *(c for c in totals.columns if c not in ("source", "source_size")), target.cast("double").alias("target"))


def _cutoffs(ranked: DataFrame, missing: DataFrame, last: bool) -> DataFrame:
    """(source, cutoff, gap): the last rank taken, and the words then still missing.

    A source that has no more than its missing words is not listed.  Only the
    ``last`` search may take the document that crosses the line, if that ends
    nearer to it.
    """
    open_ = missing.select("source", F.lit(0).cast("long").alias("interval"), "missing")
    above = RANK_BITS
    for shift in (RANK_BITS - INTERVAL_BITS, RANK_BITS - 2 * INTERVAL_BITS, 0):
        same = F.col("own.source").eqNullSafe(F.col("at.source")) & (F.shiftright("own.rank", above) == F.col("at.interval"))
        sums = ranked.alias("own").join(open_.alias("at"), same)
        sums = sums.groupBy("at.source", "at.missing", F.shiftright("own.rank", shift).alias("interval")).agg(F.sum("own.size").alias("size"))
        sums = sums.withColumn("reached", F.sum("size").over(Window.partitionBy("source").orderBy("interval")))
        if shift:
            crossed = F.struct("interval", (F.col("missing") - F.col("reached") + F.col("size")).alias("missing"))
            first = sums.where("reached > missing").groupBy("source").agg(F.min_by(crossed, "interval").alias("first"))
            open_, above = stored(first.select("source", "first.*"), "open-intervals"), shift
    taken = F.col("reached") - (F.col("size") / 2 if last else 0) <= F.col("missing")
    found = sums.groupBy("source").agg(
        F.coalesce(F.max(F.when(taken, F.col("interval"))), F.min("interval") - 1).alias("cutoff"),
        (F.first("missing") - F.coalesce(F.max(F.when(taken, F.col("reached"))), F.lit(0))).alias("gap"),
    )
    return stored(found, "cutoffs")


def mix_sources(
    docs: DataFrame,
    *,
    weights: tuple[int, ...] = (1, 2, 3),
    max_repeats: int = 3,
    id_column: str = "doc_id",
    source_column: str = "source",
    text_column: str = "text",
    preference: Column | None = None,
    seed: int = 0,
) -> DataFrame:
    """Add ``size``, ``source_size``, ``target``, ``copies`` and ``taken`` to every row.

    ``size`` counts words, ``copies`` says how often the mix holds the document
    and ``taken`` is their product.  ``preference`` is a document's relative
    chance of the extra copy; by default it grows with the square root of the
    size, as long documents carry more context.  Rows with the same id and size
    share their fate.  NULL is a source of its own, NULL texts have size 0, and
    columns of the added names are replaced.
    """
    size = word_count(F.col(text_column))
    liking = F.sqrt("size") if preference is None else preference
    added = ["size", "source_size", "target", "copies", "taken"]
    narrow = docs.select(F.col(id_column).alias("id"), F.col(source_column).alias("source"), size.alias("size"), *([] if preference is None else [preference.alias("liking")]))
    narrow = stored(narrow.withColumn("liking", liking) if preference is None else narrow, "sizes")
    totals = narrow.groupBy("source").agg(F.sum("size").alias("source_size"), F.sum(F.col("size") * F.col("liking")).alias("liked"))
    ratio = F.coalesce(F.try_divide("target", "source_size"), F.lit(0.0))
    targets = source_targets(totals, weights, max_repeats).withColumn("certain", F.floor(ratio))
    targets = targets.withColumns({
        "missing": F.col("target") - F.col("certain") * F.col("source_size"),
        "chance": (ratio - F.col("certain")) * F.coalesce(F.try_divide("source_size", "liked"), F.lit(0.0)),
    })
    targets = stored(targets.drop("liked"), "targets")

    def rank(identity: Column, size: Column, chance: Column) -> Column:
        """Random odds over inclusion odds, on a scale of whole numbers."""
        chance = F.greatest(F.least(chance, F.lit(1 - 1e-9)), F.lit(1e-9))
        draw = uniform(identity, size, F.lit(seed))
        odds = draw / (1 - draw) * (1 - chance) / chance
        return F.floor(odds / (1 + odds) * F.lit(float((1 << RANK_BITS) - 1)))

    own, per = narrow.alias("own"), targets.alias("per")
    ranked = own.join(per, F.col("own.source").eqNullSafe(F.col("per.source"))).select(
        "own.source", "own.size", rank(F.col("own.id"), F.col("own.size"), F.col("chance") * F.col("liking")).alias("rank")
    )
    # What the document at the line leaves open is filled by later ranks that fit the gap.
    plan = targets.select("*", F.array().cast("array<struct<after:long,cutoff:long,fits:double>>").alias("cuts"))
    gaps = targets.select("source", "missing", F.lit(-1).cast("long").alias("after"))
    for search in range(GAP_SEARCHES):
        own, at = ranked.alias("own"), gaps.alias("at")
        left = own.join(at, F.col("own.source").eqNullSafe(F.col("at.source"))).where("rank > after and size <= missing").select("own.*")
        cutoffs = _cutoffs(left, gaps, search == GAP_SEARCHES - 1)
        reached = gaps.alias("at").join(cutoffs.alias("c"), F.col("at.source").eqNullSafe(F.col("c.source")), "left")
        cut = F.struct("after", F.coalesce("cutoff", F.lit(1 << RANK_BITS)).alias("cutoff"), F.col("missing").alias("fits"))
        reached = stored(reached.select("at.source", cut.alias("cut"), "cutoff", "gap"), "cuts")
        plan = plan.alias("p").join(reached.alias("r"), F.col("p.source").eqNullSafe(F.col("r.source")), "left")
        plan = plan.select(*(f"p.{c}" for c in targets.columns), F.concat("cuts", F.when(F.col("cut").isNull(), F.array()).otherwise(F.array("cut"))).alias("cuts"))
        gaps = reached.where("gap > 0").select("source", F.col("gap").alias("missing"), F.col("cutoff").alias("after"))

    plan = stored(plan.select(*(F.col(c).alias(f"_{c}") for c in ("source", "source_size", "target", "certain", "chance", "cuts"))), "plan")
    names = {c: f"input_{k}" for k, c in enumerate(docs.columns)}
    own = [F.col(f"`{c}`").alias(name) for c, name in names.items()]
    rows = docs.select(*own, size.alias("_size"), *([] if preference is None else [preference.alias("_liking")]))
    rows = rows.withColumn("_liking", F.sqrt("_size")) if preference is None else rows
    rows = rows.join(plan, F.col(names[source_column]).eqNullSafe(F.col("_source")))
    rows = rows.withColumn("_rank", rank(F.col(names[id_column]), F.col("_size"), F.col("_chance") * F.col("_liking")))
    extra = F.exists("_cuts", lambda cut: (F.col("_rank") > cut.after) & (F.col("_rank") <= cut.cutoff) & (F.col("_size") <= cut.fits))
    rows = rows.withColumn("_copies", F.when(F.col("_size") > 0, F.col("_certain") + extra.cast("long")).otherwise(0))
    found = {"size": F.col("_size"), "source_size": F.col("_source_size"), "target": F.col("_target"), "copies": F.col("_copies"), "taken": F.col("_size") * F.col("_copies")}
    return rows.select(*(F.col(name).alias(c) for c, name in names.items() if c not in added), *(value.alias(name) for name, value in found.items()))


def mixed_documents(docs: DataFrame, *, id_column: str = "doc_id", source_column: str = "source", text_column: str = "text", **options: object) -> DataFrame:
    """The mix itself: each document's row as many times as the mix takes it.

    The options are those of ``mix_sources``; all columns stay as they are.
    """
    used = {"id_column": id_column, "source_column": source_column, "text_column": text_column}

    def repeat(rows: DataFrame) -> DataFrame:
        mixed = mix_sources(rows, **used, **options).where("copies > 0")
        return mixed.withColumn("copies", F.explode(F.sequence(F.lit(1).cast("long"), "copies")))

    return filtered(docs, tuple(used.values()), repeat)
