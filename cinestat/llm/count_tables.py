"""Tables of counts by 64-bit hash, kept as sorted arrays in the folder all executors share.

Workers map the files into memory and look hashes up by binary search, so a
table's size is bounded by disk and not by memory.  A table is split into parts
by the leading bits of its hashes.
"""

from __future__ import annotations

import math
import pickle
import tempfile
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinestat.llm.storage import new_folder
from cinestat.llm.words import hashed_texts

BUFFER_TOKENS = 2_000_000
PART_CHARACTERS = 16_000_000


def part_bits_for(texts: DataFrame) -> int:
    """Leading bits that keep the parts of a table over ``texts`` small."""
    characters = texts.agg(F.sum(F.length("text"))).first()[0] or 0
    return max(1, math.ceil(math.log2(1 + characters / PART_CHARACTERS)))


def merged(keys: np.ndarray, *counts: np.ndarray) -> tuple[np.ndarray, list[np.ndarray], np.ndarray]:
    """Distinct sorted keys, their summed counts, and a row index for each."""
    order = np.argsort(keys, kind="stable")
    keys = keys[order]
    starts = np.flatnonzero(np.concatenate([[len(keys) > 0], keys[1:] != keys[:-1]])[: len(keys)])
    return keys[starts], [np.add.reduceat(c[order], starts) if len(starts) else c for c in counts], order[starts]


def unpacked(column: pa.ChunkedArray, kind: type) -> np.ndarray:
    return np.concatenate([np.zeros(0, kind), *(np.frombuffer(x.as_py(), kind) for x in column)])


def save(folder: str, name: str, values: np.ndarray) -> None:
    """Write one array; a repeated task replaces it by the same content."""
    store, path = fs.FileSystem.from_uri(folder) if "://" in folder or folder.startswith("file:") else (fs.LocalFileSystem(), folder)
    store.create_dir(path)
    unfinished = f"{path}/_{name}-{uuid.uuid4().hex}"
    with store.open_output_stream(unfinished) as out:
        np.save(out, values)
    store.move(unfinished, f"{path}/{name}.npy")


def load(folder: str, name: str) -> np.ndarray:
    """Map one array; from a remote store, by way of a temporary file without a name."""
    store, path = fs.FileSystem.from_uri(folder) if "://" in folder or folder.startswith("file:") else (fs.LocalFileSystem(), folder)
    path = f"{path}/{name}.npy"
    if store.get_file_info(path).type == fs.FileType.NotFound:
        return np.zeros(0, np.uint64)
    if isinstance(store, fs.LocalFileSystem):
        return np.load(path, mmap_mode="r")
    with store.open_input_stream(path) as source, tempfile.NamedTemporaryFile() as copy:
        while block := source.read(1 << 22):
            copy.write(block)
        copy.flush()
        return np.load(copy.name, mmap_mode="r")


def save_object(folder: str, name: str, value: object) -> int:
    """Write an object with each of its arrays in a file of its own; returns how many arrays there are."""
    arrays: list[pickle.PickleBuffer] = []
    rest = pickle.dumps(value, protocol=5, buffer_callback=arrays.append)
    for k, part in enumerate([rest, *(a.raw() for a in arrays)]):
        save(folder, f"{name}-{k}", np.frombuffer(part, np.uint8))
    return len(arrays)


def load_object(folder: str, name: str, arrays: int) -> object:
    """An object from ``save_object``; its arrays are mapped, so all workers of a machine share them."""
    rest, *parts = (load(folder, f"{name}-{k}") for k in range(arrays + 1))
    return pickle.loads(rest, buffers=parts)


class Tables:
    """A model's mapped arrays (its ``folder`` and ``part_bits``), opened part by part as words need them."""

    def __init__(self, model: object):
        self.model, self.parts = model, {}

    def find(self, name: str, keys: np.ndarray, width: int) -> np.ndarray:
        """The stored counts of each key, as rows of ``width``; zeros where absent."""
        wanted, back = np.unique(keys, return_inverse=True)
        out = np.zeros((len(wanted), width), np.int64)
        if not len(wanted):
            return out
        parts = wanted >> np.uint64(64 - self.model.part_bits)
        cuts = np.flatnonzero(np.diff(parts)) + 1
        for low, high in zip([0, *cuts], [*cuts, len(wanted)], strict=True):
            part = int(parts[low])
            if (name, part) not in self.parts:
                self.parts[name, part] = [load(self.model.folder, f"{name}-{x}-{part}") for x in ("keys", "counts")]
            held, counts = self.parts[name, part]
            if len(held):
                at = np.minimum(np.searchsorted(held, wanted[low:high]), len(held) - 1)
                known = held[at] == wanted[low:high]
                out[low:high][known] = counts[at[known]].reshape(-1, width)
        return out[back]


def document_frequencies(texts: DataFrame) -> tuple[str, int]:
    """Store in how many of ``texts`` (column ``text``) each word stands, as table ``word``.

    Returns the table's folder and part bits.
    """
    folder, bits = new_folder(texts.sparkSession, "document-frequencies"), part_bits_for(texts)

    def packed(blocks: list[np.ndarray]) -> Iterator[pa.RecordBatch]:
        words = np.concatenate(blocks)
        words, (n,), _ = merged(words, np.ones(len(words), np.int64))
        parts = (words >> np.uint64(64 - bits)).astype(np.int32)
        cuts = np.flatnonzero(np.diff(parts)) + 1
        for low, high in zip([0, *cuts], [*cuts, len(words)], strict=True):
            cells = [pa.array([x[low:high].tobytes()], pa.binary()) for x in (words, n)]
            yield pa.record_batch([pa.array([parts[low]], pa.int32()), *cells], ["part", "word", "n"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        blocks, held = [], 0
        for batch in batches:
            for first, last, words, ends in hashed_texts(batch.column(0)):
                blocks += [np.unique(words[ends[k] : ends[k + 1]]) for k in range(last - first)]
                held += len(words)
                if held >= BUFFER_TOKENS:
                    yield from packed(blocks)
                    blocks, held = [], 0
        if held:
            yield from packed(blocks)

    def merge(key: tuple, table: pa.Table) -> pa.Table:
        words, (n,), _ = merged(unpacked(table["word"], np.uint64), unpacked(table["n"], np.int64))
        save(folder, f"word-keys-{key[0].as_py()}", words)
        save(folder, f"word-counts-{key[0].as_py()}", n if n.max() >= 2**32 else n.astype(np.uint32))
        return pa.table({"words": pa.array([len(words)])})

    counts = texts.select("text").mapInArrow(count, "part int, word binary, n binary")
    counts.groupBy("part").applyInArrow(merge, "words long").agg(F.sum("words")).collect()
    return folder, bits
