"""Toxicity scores from the nearest labelled examples.

A bounded sample of labelled texts serves as examples.  Texts are compared by
the exact cosine of their TF-IDF vectors over all their words, and the nearest
examples vote by their similarity.  Words that go with toxic labels weigh more,
but every other word counts too, so one such word in a long text says little.
The search uses an inverted index whose postings lie in blocks with a known
largest weight, so blocks that cannot hold a near example are never scored.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cinestat.llm.count_tables import Tables, document_frequencies, load_object, save_object
from cinestat.llm.storage import stored
from cinestat.llm.words import hashed_texts

MAX_EXAMPLES = 3000  # of each label
NEIGHBOURS = 25
BLOCK_EXAMPLES = 512
COMMON_SHARE = 16  # terms in one of so many examples are multiplied for many texts at once
TEXTS_AT_ONCE = 256
EMPHASIS_POWER = 0.3
PRIOR_VOTE = 0.01


def vectors(counts: np.ndarray, idf: np.ndarray) -> np.ndarray:
    """Unit TF-IDF vectors; a row without terms stays zero."""
    weights = np.log1p(counts) * idf
    return weights / np.maximum(np.linalg.norm(weights, axis=-1, keepdims=True), 1e-12)


def _ranges(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All positions of the given ranges, and the length of each range."""
    sizes = ends - starts
    at = np.repeat(starts - np.cumsum(sizes) + sizes, sizes)
    at += np.arange(len(at))
    return at, sizes


class BlockMaxIndex:
    """Sparse postings per term in blocks of examples, with each block's largest weight."""

    def __init__(self, examples: np.ndarray, terms: np.ndarray, weights: np.ndarray):
        """Index the entries (example, term, weight) of the examples' vectors."""
        self.size = int(examples.max(initial=-1)) + 1
        # Examples with the same widespread term and of like length become neighbours, which keeps the block bounds tight.
        spread = np.bincount(terms)[terms] if len(terms) else terms
        by_spread = np.lexsort((terms, spread, examples))
        lengths = np.bincount(examples, minlength=self.size)
        leading = np.full(self.size, -1)
        leading[examples[by_spread]] = terms[by_spread]
        self.order = np.lexsort((lengths, leading))
        place = np.empty(self.size, np.int64)
        place[self.order] = np.arange(self.size)
        n_terms = int(terms.max(initial=-1)) + 1
        often = np.bincount(terms, minlength=n_terms) * COMMON_SHARE >= self.size
        self.rows = np.where(often, np.cumsum(often) - 1, -1)
        self.common = np.zeros((int(often.sum()), self.size))
        self.common[self.rows[terms[often[terms]]], place[examples[often[terms]]]] = weights[often[terms]]
        examples, terms, weights = (x[~often[terms]] for x in (examples, terms, weights))
        order = np.lexsort((place[examples], terms))
        terms, self.examples, self.weights = terms[order], place[examples[order]], weights[order]
        blocks = self.examples // BLOCK_EXAMPLES
        new = np.ones(len(terms), bool)
        new[1:] = (terms[1:] != terms[:-1]) | (blocks[1:] != blocks[:-1])
        starts = np.flatnonzero(new)
        self.cuts = np.append(starts, len(terms))
        self.blocks = blocks[starts]
        self.block_max = np.maximum.reduceat(self.weights, starts) if len(starts) else self.weights
        self.term_cuts = np.searchsorted(terms[starts], np.arange(n_terms + 1))

    def common_scores(self, terms: np.ndarray, weights: np.ndarray, ends: np.ndarray) -> Iterator[np.ndarray]:
        """What the most common terms add to the cosine of each text with each example.

        Their postings would name most examples, so many texts are multiplied at once.
        """
        for first in range(0, len(ends) - 1, TEXTS_AT_ONCE):
            cuts = ends[first : first + TEXTS_AT_ONCE + 1]
            rows = self.rows[terms[cuts[0] : cuts[-1]]]
            own = np.zeros((len(cuts) - 1, len(self.common)))
            own[np.repeat(np.arange(len(own)), np.diff(cuts))[rows >= 0], rows[rows >= 0]] = weights[cuts[0] : cuts[-1]][rows >= 0]
            yield from own @ self.common

    def nearest(self, terms: np.ndarray, weights: np.ndarray, k: int, begun: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
        """The ``k`` most similar examples with a common term, and their cosines.

        ``begun`` has the text's ``common_scores`` if they are known.
        """
        if begun is None:
            begun = next(self.common_scores(terms, weights, np.array([0, len(terms)])))
        runs, sizes = _ranges(self.term_cuts[terms], self.term_cuts[terms + 1])
        held, blocks = np.repeat(weights, sizes), self.blocks[runs]
        edges = np.arange(0, self.size, BLOCK_EXAMPLES)
        bounds = np.maximum.reduceat(begun, edges) + np.bincount(blocks, held * self.block_max[runs], minlength=len(edges))

        def sums(wanted: np.ndarray) -> np.ndarray:
            own = np.flatnonzero(wanted[blocks])
            at, sizes = _ranges(self.cuts[runs[own]], self.cuts[runs[own] + 1])
            products = np.repeat(held[own], sizes)
            products *= self.weights[at]
            return np.bincount(self.examples[at], products, minlength=self.size)

        first = np.zeros(len(bounds), bool)
        first[np.argsort(-bounds, kind="stable")[: 1 + -(-k // BLOCK_EXAMPLES)]] = True
        scores = begun + sums(first)
        least = np.partition(scores, -k)[-k] if len(scores) >= k else 0.0
        scores = scores + sums(~first & (bounds * (1 + 1e-9) > least))
        near = np.flatnonzero(scores)
        near = near[np.lexsort((near, -scores[near]))[:k]]
        return self.order[near], scores[near]


@dataclass
class ToxicityModel:
    """Document frequencies of all words, the examples' words (sorted hashes), and the indexed examples."""

    folder: str
    part_bits: int
    texts: int
    terms: np.ndarray
    emphasis: np.ndarray
    base_rate: float
    index: BlockMaxIndex | None = None
    examples: list | None = None
    toxic: np.ndarray | None = None
    even_share: float = 0.5

    def weigh(self, tables: Tables, words: np.ndarray, counts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Unit vectors of adjacent texts, given by their distinct words.

        Returns the place of each word among ``terms``, whether it is one, and its weight.
        """
        at = np.minimum(np.searchsorted(self.terms, words), max(len(self.terms) - 1, 0))
        known = self.terms[at] == words if len(self.terms) else np.zeros(len(words), bool)
        weights = np.log1p(counts) * (np.log((1 + self.texts) / (1 + tables.find("word", words, 1)[:, 0])) + 1)
        weights[known] *= self.emphasis[at[known]]
        of = np.repeat(np.arange(len(ends) - 1), np.diff(ends))
        return at, known, weights / np.sqrt(np.bincount(of, weights**2, minlength=len(ends) - 1))[of]

    def share(self, near: np.ndarray, cosines: np.ndarray) -> float:
        """The toxic part of the votes, drawn to the base rate where votes are weak."""
        return float((cosines @ self.toxic[near] + PRIOR_VOTE * self.base_rate) / (cosines.sum() + PRIOR_VOTE))

    def score(self, terms: np.ndarray, weights: np.ndarray, begun: np.ndarray) -> tuple[float, list[dict]]:
        """Toxicity from the share of toxic votes, and the nearest examples as evidence."""
        if not len(terms):
            return self.base_rate, []
        near, cosines = self.index.nearest(terms, weights, NEIGHBOURS, begun)
        share = self.share(near, cosines)
        toxic, clean = share * (1 - self.even_share), (1 - share) * self.even_share
        evidence = [{"example": self.examples[e], "similarity": float(c), "toxic": int(self.toxic[e])} for e, c in zip(near[:3], cosines, strict=False)]
        return toxic / (toxic + clean), evidence


def _distinct_words(column: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Per block of texts the distinct words of each, how often it has them, and where each text's begin."""
    for first, last, words, ends in hashed_texts(column):
        own = [np.unique(words[ends[k] : ends[k + 1]], return_counts=True) for k in range(last - first)]
        yield np.concatenate([w for w, _ in own]), np.concatenate([n for _, n in own]), np.cumsum([0, *(len(w) for w, _ in own)])


def _example_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        cells = [(w[a:b].tobytes(), n[a:b].tobytes()) for w, n, ends in _distinct_words(batch.column(2)) for a, b in zip(ends[:-1], ends[1:], strict=True)]
        yield pa.record_batch([batch.column(0), batch.column(1), *(pa.array([c[k] for c in cells], pa.binary()) for k in (0, 1))], ["id", "toxic", "words", "counts"])


def emphasis(terms: np.ndarray, toxic: np.ndarray, n_terms: int, clean_texts: int, toxic_texts: int) -> np.ndarray:
    """How much more each term weighs: a root of its chi-square if it goes with toxic labels, at least 1.

    ``terms`` has each example's distinct terms, ``toxic`` the label of the example.
    """
    a, b = (np.bincount(terms[toxic == x], minlength=n_terms).astype(float) for x in (1, 0))
    clean, bad = float(clean_texts), float(toxic_texts)
    spread = (a + b) * (clean + bad - a - b) * clean * bad
    chi_square = (a * clean - b * bad) ** 2 * (clean + bad) / np.maximum(spread, 1)
    return np.where((a * clean > b * bad) & (spread > 0), np.maximum(chi_square, 1) ** EMPHASIS_POWER, 1.0)


def best_cut(shares: np.ndarray, toxic: np.ndarray, weights: np.ndarray) -> float:
    """The share that parts toxic from clean with the least weight on the wrong side; of equal ones, in the widest gap."""
    order = np.argsort(shares, kind="stable")
    shares, signed = shares[order], np.where(toxic[order] == 1, weights[order], -weights[order])
    gaps = np.diff(shares)
    if not gaps.any() or (toxic == toxic[0]).all():
        return 0.5
    wrong = np.where(gaps > 0, np.cumsum(signed)[:-1], np.inf)
    best = np.lexsort((-gaps, np.round(wrong, 6)))[0]
    return float(shares[best] + shares[best + 1]) / 2


def learn(rows: list[tuple], folder: str, part_bits: int, texts: int, totals: dict[int, int]) -> ToxicityModel:
    """The model of the examples ``rows`` (id, toxic, distinct words, their counts).

    ``totals`` has the number of labelled rows of each kind.
    """
    rows = sorted(rows, key=lambda row: (str(row[0]), row[2]))
    marks = np.array([toxic for _, toxic, _, _ in rows], np.int64)
    words, counts = (np.concatenate([np.zeros(0, t), *(np.frombuffer(row[k], t) for row in rows)]) for k, t in ((2, np.uint64), (3, np.int64)))
    ends = np.cumsum([0, *(len(row[2]) // 8 for row in rows)])
    of = np.repeat(np.arange(len(rows)), np.diff(ends))
    terms, at = np.unique(words, return_inverse=True)
    sizes = np.bincount(marks, minlength=2)
    base_rate = totals.get(1, 0) / max(sum(totals.values()), 1)
    model = ToxicityModel(folder, part_bits, texts, terms, emphasis(at, marks[of], len(terms), *sizes), base_rate)
    _, _, weights = model.weigh(Tables(model), words, counts, ends)
    model.index, model.examples, model.toxic = BlockMaxIndex(of, at, weights), [row[0] for row in rows], marks

    shares = np.full(len(rows), base_rate)
    for k, begun in enumerate(model.index.common_scores(at, weights, ends)):
        if ends[k] < ends[k + 1]:
            near, cosines = model.index.nearest(at[ends[k] : ends[k + 1]], weights[ends[k] : ends[k + 1]], NEIGHBOURS + 1, begun)
            others = near != k
            shares[k] = model.share(near[others], cosines[others])
    # An example stands for all labelled rows of its kind, so the balanced sample does not inflate the scores.
    if len(rows):
        model.even_share = best_cut(shares, marks, np.array([totals[x] / sizes[x] for x in marks]))
    return model


@dataclass(frozen=True)
class StoredModel:
    """Where a ``ToxicityModel`` lies in the folder that all executors share."""

    folder: str
    name: str
    arrays: int

    def load(self) -> ToxicityModel:
        return load_object(self.folder, self.name, self.arrays)


def fit(docs: DataFrame, labels: DataFrame) -> StoredModel:
    """Learn from ``labels`` (id, toxic) and the matching ``docs`` (id, text).

    Examples are the ``MAX_EXAMPLES`` rows of each label with the smallest id
    hash.  Document frequencies are taken over all ``docs``.  The share of toxic
    votes that counts as one half is the one that best parts the examples, each
    judged by the others.  A task builds and stores the model, so the driver
    never holds the examples.
    """
    labels = labels.where("toxic in (0, 1)")
    totals = {row.toxic: row.n for row in labels.groupBy("toxic").agg(F.count("*").alias("n")).collect()}
    chosen = [labels.where(F.col("toxic") == x).orderBy(F.xxhash64("id"), "id").limit(MAX_EXAMPLES) for x in (0, 1)]
    examples = docs.join(stored(chosen[0].union(chosen[1]), "examples"), "id").select("id", "toxic", "text")
    kind = docs.schema["id"].dataType.simpleString()
    folder, part_bits = document_frequencies(docs)
    texts = docs.count()

    def store(rows: list[tuple]) -> tuple[str, int]:
        name = f"toxicity-{uuid.uuid4().hex}"
        return name, save_object(folder, name, learn(rows, folder, part_bits, texts, totals))

    def built(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        name, arrays = store([row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns), strict=True)])
        yield pa.record_batch([pa.array([name]), pa.array([arrays], pa.int32())], ["name", "arrays"])

    words = examples.mapInArrow(_example_words, f"id {kind}, toxic int, words binary, counts binary")
    found = words.repartition(1).mapInArrow(built, "name string, arrays int").first()
    return StoredModel(folder, *(found or store([])))  # Spark may skip the task if there are no examples


def score(docs: DataFrame, model: StoredModel, *, id_column: str = "doc_id", text_column: str = "text", keep: list[str] | None = None) -> DataFrame:
    """Add ``toxicity`` (0 to 1) and its ``evidence`` to the id or the ``keep`` columns.

    The whole text counts.  A text without any word of the examples, also an
    empty or NULL one, gets the share of toxic texts among all labelled ones.
    Columns of the added names are replaced.
    """
    keep = [c for c in keep or [id_column] if c not in ("toxicity", "evidence")]
    rows = docs.select(*keep) if text_column in keep else docs.select(*keep, text_column)
    place = rows.columns.index(text_column)
    id_type = docs.schema[id_column].dataType.simpleString()

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = model.load()
        tables = Tables(own)
        for batch in batches:
            found = []
            for words, counts, ends in _distinct_words(batch.column(place)):
                at, known, weights = own.weigh(tables, words, counts, ends)
                ends, at, weights = np.append(0, np.cumsum(known))[ends], at[known], weights[known]
                begun = own.index.common_scores(at, weights, ends)
                found += [own.score(at[a:b], weights[a:b], scores) for a, b, scores in zip(ends[:-1], ends[1:], begun, strict=True)]
            evidence = pa.array([e for _, e in found], _evidence_type(own))
            yield pa.record_batch([*batch.columns[: len(keep)], pa.array([x for x, _ in found], pa.float64()), evidence], [*keep, "toxicity", "evidence"])

    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema.fields[: len(keep)])
    return rows.mapInArrow(scored, f"{columns}, toxicity double, evidence array<struct<example: {id_type}, similarity: double, toxic: int>>")


def _evidence_type(model: ToxicityModel) -> pa.DataType:
    example = pa.array(model.examples).type if model.examples else pa.int64()
    return pa.list_(pa.struct([("example", example), ("similarity", pa.float64()), ("toxic", pa.int32())]))


def learn_and_score(docs: DataFrame, labels: DataFrame, held_out: Column, *, keep: list[str] | None = None) -> DataFrame:
    """Fit on the labelled rows outside ``held_out`` (a condition on ``doc_id``) and score all ``docs``."""
    known = labels.where(F.col("doc_id").isNotNull() & ~held_out).select(F.col("doc_id").alias("id"), F.col("toxic").cast("int").alias("toxic"))
    return score(docs, fit(docs.select(F.col("doc_id").alias("id"), "text"), known), keep=keep)
