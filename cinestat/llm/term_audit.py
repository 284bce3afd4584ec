"""Which terms set a source apart from its language, and how far sources differ.

Term counts come from sorting pointers to the starts of words: equal terms then
lie next to each other, and each run of them gives the term's occurrences and
its documents.  The comparison uses whole numbers only, so it is exact.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cinestat.llm.storage import stored
from cinestat.llm.words import row_blocks, text_buffers
from cinestat.operators.scopes import top_k

LEAST_DOCUMENTS = 10
TOP_TERMS = 10
SLICE_BYTES = 1 << 23
CELLS_PER_BLOCK = 1 << 21
CHARACTER = 8  # bytes that one comparison of the sort looks at

_letter = np.zeros(256, dtype=bool)
_letter[65:91] = _letter[97:123] = _letter[128:] = True
_lower = np.arange(256, dtype=np.uint8)
_lower[65:91] += 32


def term_pointers(data: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, length and text number of every run of letters in adjacent texts."""
    inside = _letter[data]
    breaks = np.zeros(len(data) + 1, dtype=bool)
    breaks[ends] = True
    first, last = inside.copy(), inside.copy()
    first[1:] &= ~inside[:-1] | breaks[1:-1]
    last[:-1] &= ~inside[1:] | breaks[1:-1]
    starts = np.flatnonzero(first)
    return starts, np.flatnonzero(last) + 1 - starts, np.searchsorted(ends, starts, "right") - 1


def sort_pointers(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Pointers in the order of their terms, and where a new term begins among them.

    A multikey quicksort whose characters are eight bytes wide: after each
    character, only runs of equal and unfinished terms are ordered further.
    """
    padded = np.append(data, np.zeros(CHARACTER, np.uint8))
    wide = np.ndarray(len(data) + 1, ">u8", padded, strides=(1,))

    def character(which: np.ndarray, depth: int) -> np.ndarray:
        left = np.clip(lengths[which] - depth, 0, CHARACTER).astype(np.uint64)
        found = wide[np.minimum(starts[which] + depth, len(data))].astype(np.uint64)
        unused = (np.uint64(CHARACTER) - left) * np.uint64(8)
        return np.where(left > 0, found >> unused % np.uint64(64) << unused % np.uint64(64), np.uint64(0))

    keys = character(np.arange(len(starts)), 0)
    order = np.argsort(keys)
    keys = keys[order]
    new = np.ones(len(starts), dtype=bool)
    new[1:] = keys[1:] != keys[:-1]
    places, depth = np.arange(len(starts)), CHARACTER
    while len(places):
        alone = new[places] & np.append(new, True)[places + 1]
        places = places[(keys & np.uint64(255) != 0) & ~alone]
        run = np.cumsum(new[places])
        keys = character(order[places], depth)
        inner = np.lexsort((keys, run))
        order[places], keys = order[places][inner], keys[inner]
        new[places[1:]] |= (keys[1:] != keys[:-1]) & (run[1:] == run[:-1])
        depth += CHARACTER
    return order, new


def counted_terms(data: np.ndarray, ends: np.ndarray, groups: np.ndarray) -> tuple[pa.Array, np.ndarray, np.ndarray, np.ndarray]:
    """(term, group, occurrences, texts with it) of adjacent texts whose group numbers never fall."""
    data, ends = _lower[data[ends[0] : ends[-1]]], ends - ends[0]
    starts, lengths, text = term_pointers(data, ends)
    order, new = sort_pointers(data, starts, lengths)
    texts = np.uint64(len(groups))
    pairs = (np.cumsum(new) - 1).astype(np.uint64) * texts + text[order].astype(np.uint64)
    pairs, occurrences = np.unique(pairs, return_counts=True)
    term, group = (pairs // texts).astype(np.int64), groups[(pairs % texts).astype(np.int64)]
    change = np.ones(len(pairs), dtype=bool)
    change[1:] = (term[1:] != term[:-1]) | (group[1:] != group[:-1])
    rows = np.flatnonzero(change)
    shown = order[new][term[rows]]
    offsets = np.append(0, np.cumsum(lengths[shown]))
    letters = data[np.repeat(starts[shown] - offsets[:-1], lengths[shown]) + np.arange(offsets[-1])]
    terms = pa.LargeStringArray.from_buffers(len(rows), pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(letters))
    totals = np.add.reduceat(occurrences, rows) if len(rows) else occurrences
    return terms.cast(pa.string()), group[rows], totals, np.diff(np.append(rows, len(pairs)))


def term_counts(docs: DataFrame, *, text_column: str = "text") -> DataFrame:
    """(lang, source, term, occurrences, docs) over whole texts; NULL lang and source are ''.

    Terms are runs of letters and of characters beyond ASCII; only A to Z are
    lower-cased.  Memory grows with the longest text, not with the table.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            names = [batch.column(k).dictionary_encode() for k in (0, 1)]
            lang, source = (np.asarray(n.indices) for n in names)
            groups = lang.astype(np.int64) * (len(names[1].dictionary) + 1) + source
            order = np.argsort(groups, kind="stable")
            data, ends = text_buffers(batch.column(2).take(pa.array(order)))
            for first, last in row_blocks(ends, SLICE_BYTES):
                terms, group, occurrences, texts = counted_terms(data, ends[first : last + 1], groups[order[first:last]])
                of = [names[0].dictionary.take(pa.array(group // (len(names[1].dictionary) + 1))),
                      names[1].dictionary.take(pa.array(group % (len(names[1].dictionary) + 1)))]
                yield pa.record_batch([*of, terms, pa.array(occurrences, pa.int64()), pa.array(texts, pa.int64())],
                                      ["lang", "source", "term", "occurrences", "docs"])

    rows = docs.select(_name("lang"), _name("source"), F.col(text_column).alias("text"))
    found = rows.mapInArrow(count, "lang string, source string, term string, occurrences long, docs long")
    return found.groupBy("lang", "source", "term").agg(F.sum("occurrences").alias("occurrences"), F.sum("docs").alias("docs"))


def _name(column: str) -> Column:
    return F.coalesce(F.col(column), F.lit("")).alias(column)


def _share(occurrences: str) -> Column:
    """Smoothed share of a term in parts per billion, never zero; columns ``total`` and ``terms`` give the rest."""
    return F.expr(f"1 + (1000000000BD * cast({occurrences} + 2 as decimal(20, 0))) div cast(total + 2 * terms as decimal(20, 0))")


def _difference(p: str, q: str) -> Column:
    return F.expr(f"({p} - {q}) * ({p} - {q}) div ({p} + {q})")


def _pair_sums(shares: DataFrame, groups: DataFrame) -> DataFrame:
    """(lang, source, item, value): differences of two sources summed over all kept terms.

    Terms are dealt into blocks of a bounded number of cells, so neither a large
    language nor one with many sources is held in one task.  ``usual`` is a
    source's share of the terms that it lacks.
    """
    cells = groups.groupBy("lang").agg((F.max("terms") * F.count("*")).alias("cells")).agg(F.max("cells")).first()[0] or 0
    blocks = cells // CELLS_PER_BLOCK + 1
    known = shares.select("lang", F.pmod(F.xxhash64("term"), F.lit(blocks)).alias("block"), "source", "term", "p")
    every = groups.where("terms > 0").select("lang", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(blocks - 1).cast("long"))).alias("block"),
                                             "source", F.lit(None).cast("string").alias("term"), F.col("usual").alias("p"))

    def add(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
        source, term = (table.column(c).combine_chunks().dictionary_encode() for c in ("source", "term"))
        column, row, p = np.asarray(source.indices), term.indices, table.column("p").to_numpy()
        missing = np.asarray(row.is_null())
        usual = np.zeros(len(source.dictionary), np.int64)
        usual[column[missing]] = p[missing]
        cells = np.tile(usual, (len(term.dictionary), 1))
        cells[np.asarray(row.drop_null()), column[~missing]] = p[~missing]
        sums = [((cells - own[:, None]) ** 2 // (cells + own[:, None])).sum(axis=0) for own in cells.T]
        n = len(usual)
        names = source.dictionary
        return pa.table({"lang": pa.array([key[0].as_py()] * n * n, pa.string()), "source": names.take(pa.array(np.repeat(np.arange(n), n))),
                         "item": names.take(pa.array(np.tile(np.arange(n), n))), "value": pa.array(np.concatenate(sums), pa.int64())})

    found = known.unionByName(every).groupBy("lang", "block").applyInArrow(add, "lang string, source string, item string, value long")
    return found.groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))


def audit_sources(docs: DataFrame, *, least_documents: int = LEAST_DOCUMENTS, top_terms: int = TOP_TERMS) -> DataFrame:
    """How each source of a language differs from the others, and by which terms.

    Rows (lang, source, part, item, value, rank).  Part ``pair`` ranks the other
    sources of the language by their difference over all terms found in at least
    ``least_documents`` of the language's documents; part ``term`` gives the
    ``top_terms`` terms that the source uses more than the language does.  A NULL
    lang, source or text counts as ''; a source without terms is compared as well;
    an empty table gives no rows.
    """
    counts = stored(term_counts(docs), "source-terms")
    kept = stored(counts.groupBy("lang", "term").agg(F.sum("docs").alias("docs"), F.sum("occurrences").alias("in_lang"))
                  .where(F.col("docs") >= least_documents).drop("docs"), "kept-terms")
    langs = kept.groupBy("lang").agg(F.count("*").alias("terms"), F.sum("in_lang").alias("total"))
    counts = counts.join(kept, ["lang", "term"]).select("lang", "source", "term", "occurrences", "in_lang")
    totals = counts.groupBy("lang", "source").agg(F.sum("occurrences").alias("total"))
    groups = docs.select(_name("lang"), _name("source")).distinct().join(langs.select("lang", "terms"), "lang", "left").join(totals, ["lang", "source"], "left")
    groups = groups.select("lang", "source", F.coalesce("terms", F.lit(0)).alias("terms"), F.coalesce("total", F.lit(0)).alias("total"))
    usual = F.when(F.col("terms") > 0, _share("0"))
    groups = stored(groups.withColumn("usual", usual), "source-totals")

    shares = counts.join(groups, ["lang", "source"]).select("lang", "source", "term", "in_lang", _share("occurrences").alias("p"))
    of_lang = shares.join(langs, "lang").withColumn("q", _share("in_lang")).where("p > q")
    terms = of_lang.select("lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"), _difference("p", "q").alias("value"))

    others = groups.select("lang", "source").join(groups.select("lang", F.col("source").alias("item")), "lang").where("source <> item")
    pairs = others.join(_pair_sums(shares, groups), ["lang", "source", "item"], "left")
    pairs = pairs.select("lang", "source", F.lit("pair").alias("part"), "item", F.coalesce("value", F.lit(0)).cast("long").alias("value"))

    order = [F.desc("value"), F.asc("item")]
    ranked = pairs.withColumn("rank", F.row_number().over(Window.partitionBy("lang", "source").orderBy(*order)))
    return ranked.unionByName(top_k(terms, ["lang", "source"], order, top_terms))
