"""Text quality from a small convolutional network over bytes.

Learned filters slide over every byte of a text.  The text is cut into chunks
whose windows overlap; each filter's strongest response per chunk feeds a
hidden layer, and the mean over all chunks gives one probability.  The mean
makes the score independent of the text's length, and a chunk in which many
filters stay silent shows a text that repeats itself.

Training uses a bounded sample of labelled texts; scoring reads whole texts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cinestat.llm.storage import stored
from cinestat.llm.words import row_blocks, text_buffers

MAX_EXAMPLES = 2500  # of each label
SAMPLED_CHUNKS = 6  # of each example, spread over the text
CHUNK = 256
WIDTH = 5
EMBEDDING, FILTERS, HIDDEN = 8, 16, 16
STEPS, BATCH, RATE = 900, 64, 0.01
SLICE_BYTES = 1 << 17

Weights = dict[str, np.ndarray]


def _start(seed: int) -> Weights:
    draw = np.random.default_rng(seed)
    shapes = {"bytes": (256, EMBEDDING), "filters": (WIDTH * EMBEDDING, FILTERS), "hidden": (FILTERS, HIDDEN), "out": (HIDDEN,)}
    weights = {name: draw.normal(0, shape[0] ** -0.5 if name != "bytes" else 0.5, shape).astype(np.float32) for name, shape in shapes.items()}
    return weights | {"filter_bias": np.zeros(FILTERS, np.float32), "hidden_bias": np.zeros(HIDDEN, np.float32), "out_bias": np.zeros(1, np.float32)}


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def _step(w: Weights, chunks: np.ndarray, valid: np.ndarray, owner: np.ndarray, labels: np.ndarray, importance: np.ndarray) -> Weights:
    """Gradients of the weighted log loss for one batch of documents."""
    n = np.bincount(owner, minlength=len(labels)).astype(np.float32)
    embedded = w["bytes"][chunks]
    windows = np.concatenate([embedded[:, k : k + CHUNK] for k in range(WIDTH)], axis=2)
    responses = windows @ w["filters"]
    responses[np.arange(CHUNK)[None, :] >= valid[:, None]] = -np.inf
    best = responses.argmax(axis=1)
    rows = np.arange(len(chunks))[:, None]
    strongest = responses[rows, best, np.arange(FILTERS)] + w["filter_bias"]
    pooled = np.maximum(strongest, 0)
    raw = pooled @ w["hidden"] + w["hidden_bias"]
    hidden = np.maximum(raw, 0)
    mean = np.zeros((len(labels), HIDDEN), np.float32)
    np.add.at(mean, owner, hidden / n[owner, None])
    error = (_sigmoid(mean @ w["out"] + w["out_bias"]) - labels) * importance / importance.sum()
    down = {"out": mean.T @ error, "out_bias": error.sum(keepdims=True)}
    to_hidden = (error[owner] / n[owner])[:, None] * w["out"] * (raw > 0)
    down |= {"hidden": pooled.T @ to_hidden, "hidden_bias": to_hidden.sum(axis=0)}
    to_filter = to_hidden @ w["hidden"].T * (strongest > 0)
    down["filter_bias"] = to_filter.sum(axis=0)
    chosen = windows[rows, best]
    down["filters"] = np.einsum("cfw,cf->wf", chosen, to_filter)
    to_window = (to_filter[:, :, None] * w["filters"].T).reshape(-1, EMBEDDING)
    used = chunks[rows[:, :, None], best[:, :, None] + np.arange(WIDTH)]
    down["bytes"] = np.zeros_like(w["bytes"])
    np.add.at(down["bytes"], used.reshape(-1), to_window)
    return down


def train(examples: list[tuple[np.ndarray, np.ndarray]], labels: np.ndarray, importance: np.ndarray, seed: int = 0) -> Weights:
    """Fit the network with Adam; ``examples`` are (chunks, valid window starts)."""
    w, draw, t = _start(seed), np.random.default_rng(seed), 0
    moments = {k: (np.zeros_like(v), np.zeros_like(v)) for k, v in w.items()}
    batches = max(1, -(-len(examples) // BATCH))
    epochs = -(-STEPS // batches)
    for _ in range(epochs if len(examples) else 0):
        for own in np.array_split(draw.permutation(len(examples)), batches):
            chunks, valid = (np.concatenate([examples[k][i] for k in own]) for i in (0, 1))
            owner = np.repeat(np.arange(len(own)), [len(examples[k][1]) for k in own])
            t += 1
            rate = RATE * (1 - t / (epochs * batches + 1))
            for k, g in _step(w, chunks, valid, owner, labels[own], importance[own]).items():
                m, v = moments[k]
                m += 0.1 * (g - m)
                v += 0.01 * (g * g - v)
                w[k] = (w[k] - rate * (m / (1 - 0.9**t)) / (np.sqrt(v / (1 - 0.99**t)) + 1e-8)).astype(np.float32)
    return w


class ByteScorer:
    """The trained network with its first two layers merged into one table per window position."""

    def __init__(self, weights: Weights):
        self.w = weights
        filters = weights["filters"].reshape(WIDTH, EMBEDDING, FILTERS)
        self.tables = [weights["bytes"] @ filters[k] for k in range(WIDTH)]

    def _strongest(self, data: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Each filter's largest response from every start to the next."""
        responses = self.tables[0][data[: len(data) - WIDTH + 1]]
        for k in range(1, WIDTH):
            responses += self.tables[k][data[k : len(data) - WIDTH + 1 + k]]
        return np.maximum.reduceat(responses, starts, axis=0)

    def score(self, data: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Probabilities for adjacent texts that end at ``ends[1:]``."""
        lengths = np.maximum(np.diff(ends), 1)
        chunks = -(-lengths // CHUNK)
        owner = np.repeat(np.arange(len(lengths)), chunks)
        place = np.arange(len(owner)) - np.repeat(np.cumsum(chunks) - chunks, chunks)
        # Zero bytes after each text keep windows from reaching into the next one.
        shifts = np.concatenate([[0], np.cumsum(lengths + WIDTH - 1)])
        padded = np.zeros(shifts[-1], np.uint8)
        own = data[ends[0] : ends[-1]]
        padded[np.arange(len(own)) + np.repeat(shifts[:-1] - ends[:-1] + ends[0], np.diff(ends))] = own
        starts = shifts[owner] + place * CHUNK
        stops = np.minimum(starts + CHUNK, shifts[owner] + lengths[owner])
        pooled = np.empty((len(owner), FILTERS), np.float32)
        first = 0
        while first < len(owner):
            last = max(first + 1, int(np.searchsorted(stops, starts[first] + SLICE_BYTES, "right")))
            cuts = np.stack([starts[first:last], stops[first:last]], axis=1).ravel() - starts[first]
            part = padded[starts[first] : stops[last - 1] + WIDTH - 1]
            keep = np.concatenate([np.diff(cuts) > 0, [False]])
            pooled[first:last] = self._strongest(part, cuts[keep])[np.flatnonzero(keep).searchsorted(np.arange(0, len(cuts), 2))]
            first = last
        pooled = np.maximum(pooled + self.w["filter_bias"], 0)
        hidden = np.maximum(pooled @ self.w["hidden"] + self.w["hidden_bias"], 0)
        mean = np.add.reduceat(hidden, np.cumsum(chunks) - chunks, axis=0) / chunks[:, None]
        return _sigmoid(mean @ self.w["out"] + self.w["out_bias"]).astype(np.float64)


def _sampled_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Evenly spread chunks of each text, with the bytes that their last windows reach into."""
    for batch in batches:
        data, ends = text_buffers(batch.column(2))
        cells = []
        for low, high in zip(ends[:-1], ends[1:], strict=True):
            count = max(1, -(-(high - low) // CHUNK))
            parts = []
            for k in np.unique(np.linspace(0, count - 1, SAMPLED_CHUNKS).astype(int)):
                part = data[low + k * CHUNK : min(high, low + (k + 1) * CHUNK + WIDTH - 1)]
                parts.append(np.pad(part, (0, CHUNK + WIDTH - 1 - len(part))).tobytes() + int(max(1, min(CHUNK, high - low - k * CHUNK))).to_bytes(2, "little"))
            cells.append(b"".join(parts))
        yield pa.record_batch([batch.column(0), batch.column(1), pa.array(cells, pa.binary())], ["id", "label", "chunks"])


def fit(docs: DataFrame, labels: DataFrame) -> Weights:
    """Train on ``labels`` (id, label) and the matching ``docs`` (id, text).

    At most ``MAX_EXAMPLES`` rows of each label are used, those with the
    smallest id hash.  They are weighted back to the labels' true shares, so
    the scores are probabilities.  Without labels the scores carry no meaning.
    """
    labels = labels.where("label in (0, 1)")
    totals = {row.label: row.n for row in labels.groupBy("label").agg(F.count("*").alias("n")).collect()}
    chosen = [labels.where(F.col("label") == x).orderBy(F.xxhash64("id"), "id").limit(MAX_EXAMPLES) for x in (0, 1)]
    kind = docs.schema["id"].dataType.simpleString()
    rows = docs.join(stored(chosen[0].union(chosen[1]), "examples"), "id").select("id", "label", "text")
    rows = sorted(rows.mapInArrow(_sampled_chunks, f"id {kind}, label int, chunks binary").collect(), key=lambda row: (str(row.id), row.chunks))
    size = CHUNK + WIDTH - 1
    examples = []
    for row in rows:
        cells = np.frombuffer(bytes(row.chunks), np.uint8).reshape(-1, size + 2)
        examples.append((cells[:, :size], np.ascontiguousarray(cells[:, size:]).view("<u2")[:, 0]))
    marks = np.array([row.label for row in rows], np.float32)
    share = {x: totals[x] / max(1, (marks == x).sum()) for x in totals}
    importance = np.array([share[int(x)] for x in marks], np.float32)
    return train(examples, marks, importance)


def score(docs: DataFrame, weights: Weights, *, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Per row its id and ``probability`` (0 to 1) that the label is 1; NULL texts count as empty."""
    shared = docs.sparkSession.sparkContext.broadcast(weights)

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        network = ByteScorer(shared.value)
        for batch in batches:
            data, ends = text_buffers(batch.column(1))
            found = [network.score(data, ends[low : high + 1]) for low, high in row_blocks(ends)]
            yield pa.record_batch([batch.column(0), pa.array(np.concatenate([np.zeros(0), *found]))], ["id", "probability"])

    kind = docs.schema[id_column].dataType.simpleString()
    rows = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    return rows.mapInArrow(scored, f"id {kind}, probability double").withColumnRenamed("id", id_column)


def learn_and_score(docs: DataFrame, labels: DataFrame, held_out: Column, *, label_column: str = "quality") -> DataFrame:
    """Fit on the labelled rows outside ``held_out`` (a condition on ``doc_id``) and score all ``docs``."""
    known = labels.where(F.col("doc_id").isNotNull() & ~held_out)
    known = known.select(F.col("doc_id").alias("id"), F.col(label_column).cast("int").alias("label"))
    return score(docs, fit(docs.select(F.col("doc_id").alias("id"), "text"), known))
