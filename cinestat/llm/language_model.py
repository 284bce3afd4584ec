"""Interpolated modified Kneser-Ney bigram model over words.

Spark counts the word pairs; the counts are kept as sorted arrays of hashes,
split into parts by the first word's leading bits, in the folder all executors
share.  Workers map these files into memory and look tokens up by binary
search, so the model's size is bounded by disk and not by memory.

Tokens are words with A to Z lower-cased, then one end token per text.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cinestat.llm.count_tables import BUFFER_TOKENS, Tables, merged, part_bits_for, save, unpacked
from cinestat.llm.storage import new_folder, stored
from cinestat.llm.words import combine, hashed_texts

START, END = np.uint64(0x5354415254), np.uint64(0xFFFFFFFF454E4421)


@dataclass(frozen=True)
class BigramModel:
    """Where the counts lie, and the corpus-wide figures that turn them into probabilities."""

    folder: str
    part_bits: int
    tokens: int
    vocabulary: int
    pairs: int
    pair_discounts: tuple[float, float, float]
    word_discounts: tuple[float, float, float]
    word_leftover: float


def pair_keys(first: np.ndarray, second: np.ndarray, part_bits: int) -> np.ndarray:
    """Hashes of word pairs that sort by the first word's part."""
    low = np.uint64((1 << (64 - part_bits)) - 1)
    return (first & ~low) | (combine(first, second) & low)


def discounts(counts: np.ndarray) -> tuple[float, float, float]:
    """Modified Kneser-Ney discounts from how many entries occur once to four times."""
    one, two, three, four = (max(float(x), 1.0) for x in counts)
    ratio = one / (one + 2 * two)
    found = (1 - 2 * ratio * two / one, 2 - 3 * ratio * three / two, 3 - 4 * ratio * four / three)
    return tuple(min(max(x, 0.1), k) for k, x in enumerate(found, 1))


def _count_pairs(texts: DataFrame, part_bits: int) -> DataFrame:
    """Pre-aggregated word pairs, packed per task and part."""

    def packed(blocks: list[tuple[np.ndarray, np.ndarray]]) -> Iterator[pa.RecordBatch]:
        first, second = (np.concatenate(x) for x in zip(*blocks, strict=True))
        keys, (counts,), rows = merged(pair_keys(first, second, part_bits), np.ones(len(first), np.int64))
        parts = (keys >> np.uint64(64 - part_bits)).astype(np.int32)
        cuts = np.flatnonzero(np.diff(parts)) + 1
        first, second = first[rows], second[rows]
        for low, high in zip([0, *cuts], [*cuts, len(keys)], strict=True):
            order = low + np.argsort(first[low:high])
            cells = [x[order].tobytes() for x in (first, second, counts)]
            yield pa.record_batch([pa.array([parts[low]], pa.int32()), *(pa.array([x], pa.binary()) for x in cells)], ["part", "first", "second", "n"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        blocks, held = [], 0
        for batch in batches:
            for _, _, words, ends in hashed_texts(batch.column(0)):
                blocks.append((np.insert(words, ends[:-1], START), np.insert(words, ends[1:], END)))
                held += len(blocks[-1][0])
                if held >= BUFFER_TOKENS:
                    yield from packed(blocks)
                    blocks, held = [], 0
        if held:
            yield from packed(blocks)

    return texts.select("text").mapInArrow(count, "part int, first binary, second binary, n binary")


def fit(texts: DataFrame) -> BigramModel:
    """Count all of ``texts`` (column ``text``) and store the model."""
    folder = new_folder(texts.sparkSession, "bigrams")
    bits = part_bits_for(texts)

    def merge_pairs(key: tuple, table: pa.Table) -> pa.Table:
        part = key[0].as_py()
        first, second, n = unpacked(table["first"], np.uint64), unpacked(table["second"], np.uint64), unpacked(table["n"], np.int64)
        keys, (n,), rows = merged(pair_keys(first, second, bits), n)
        first, second = first[rows], second[rows]
        save(folder, f"pair-keys-{part}", keys)
        save(folder, f"pair-counts-{part}", n if len(n) and n.max() >= 2**32 else n.astype(np.uint32))
        contexts, sums, _ = merged(first, n, *((n == k).astype(np.int64) for k in (1, 2)), (n > 2).astype(np.int64))
        save(folder, f"context-keys-{part}", contexts)
        save(folder, f"context-counts-{part}", np.stack(sums, axis=1))
        words, (before, uses), _ = merged(second, np.ones(len(n), np.int64), n)
        parts = (words >> np.uint64(64 - bits)).astype(np.int32)
        rows = [
            {"part": int(p), "word": words[own].tobytes(), "before": before[own].tobytes(), "n": uses[own].tobytes()}
            for p in np.unique(parts)
            for own in [parts == p]
        ]
        occurrences = [int((n == k).sum()) for k in (1, 2, 3, 4)]
        return pa.Table.from_pylist([*rows, {"part": -1, "occurrences": occurrences}], word_schema)

    def merge_words(key: tuple, table: pa.Table) -> pa.Table:
        part = key[0].as_py()
        words, (before, uses), _ = merged(unpacked(table["word"], np.uint64), unpacked(table["before"], np.int64), unpacked(table["n"], np.int64))
        save(folder, f"word-keys-{part}", words)
        save(folder, f"word-counts-{part}", np.stack([before, uses], axis=1))
        found = [len(words), uses.sum(), before.sum(), *((before == k).sum() for k in (1, 2, 3, 4))]
        return pa.table({f"f{k}": pa.array([int(x)]) for k, x in enumerate(found)})

    word_schema = pa.schema([("part", pa.int32()), *((c, pa.binary()) for c in ("word", "before", "n")), ("occurrences", pa.list_(pa.int64()))])
    word_columns = "part int, word binary, before binary, n binary, occurrences array<long>"
    pairs = _count_pairs(texts, bits).groupBy("part").applyInArrow(merge_pairs, word_columns)
    pairs = stored(pairs, "word-counts")
    words = pairs.where("part >= 0").groupBy("part").applyInArrow(merge_words, ", ".join(f"f{k} long" for k in range(7)))
    totals = [x or 0 for x in words.agg(*(F.sum(c) for c in words.columns)).first()]
    occurrences = [x or 0 for x in pairs.agg(*(F.sum(F.col("occurrences")[k]) for k in range(4))).first()]
    word_discounts = discounts(totals[3:])
    many = totals[0] - totals[3] - totals[4]
    leftover = sum(d * n for d, n in zip(word_discounts, [*totals[3:5], many], strict=True)) / max(totals[2], 1)
    return BigramModel(folder, bits, totals[1], totals[0], totals[2], discounts(occurrences), word_discounts, leftover if totals[2] else 1.0)


def token_scores(model: BigramModel, tables: Tables, first: np.ndarray, second: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Probability of each ``second`` token after its ``first``, and its count in training."""
    pair = tables.find("pair", pair_keys(first, second, model.part_bits), 1)[:, 0]
    context = tables.find("context", first, 4)
    before, uses = tables.find("word", second, 2).T
    cut = np.array([0.0, *model.word_discounts])
    lower = (before - cut[np.minimum(before, 3)]) / max(model.pairs, 1) + model.word_leftover / (model.vocabulary + 1)
    cut = np.array([0.0, *model.pair_discounts])
    seen = np.maximum(context[:, 0], 1)
    leftover = np.where(context[:, 0] > 0, context[:, 1:] @ cut[1:] / seen, 1.0)
    return (pair - cut[np.minimum(pair, 3)]) / seen + leftover * lower, uses


def score(docs: DataFrame, model: BigramModel, *, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Per document its id, ``n_tokens``, ``n_known``, ``base_score`` and ``score``.

    ``score`` is the model's log10 probability of the whole text with its end
    token; ``base_score`` that of a smoothed unigram model.  A NULL or empty
    text is scored as the end token alone.  Perplexity is
    ``10 ** (-score / n_tokens)``.  With no training text, every token is
    unknown and has probability one.
    """

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tables = Tables(model)
        for batch in batches:
            for low, high, words, ends in hashed_texts(batch.column(1)):
                first, second = np.insert(words, ends[:-1], START), np.insert(words, ends[1:], END)
                chance, uses = token_scores(model, tables, first, second)
                base = np.log10((uses + 0.5) / (model.tokens + 0.5 * (model.vocabulary + 1)))
                starts = ends[:-1] + np.arange(high - low)
                sums = [np.add.reduceat(x, starts) for x in ((uses > 0).astype(np.int64), base, np.log10(chance))]
                n_tokens = np.diff(np.append(starts, len(second)))
                yield pa.record_batch([batch.column(0)[low:high], *map(pa.array, (n_tokens, *sums))], ["id", "n_tokens", "n_known", "base_score", "score"])

    kind = docs.schema[id_column].dataType.simpleString()
    rows = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    return rows.mapInArrow(scored, f"id {kind}, n_tokens long, n_known long, base_score double, score double").withColumnRenamed("id", id_column)


def held_out_scores(docs: DataFrame, held_out: Column, *, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Fit on the rows outside ``held_out`` and score all rows."""
    rows = docs.select(F.col(id_column), F.col(text_column).alias("text"), F.coalesce(held_out, F.lit(False)).alias("held_out"))
    model = fit(rows.where("not held_out"))
    scores = score(rows, model, id_column=id_column)
    return scores.withColumns({"held_out": F.coalesce(held_out, F.lit(False)), "train_tokens": F.lit(model.tokens).cast("long")}).select(
        id_column, "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score"
    )
