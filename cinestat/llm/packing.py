"""Pack tokenised documents into training sequences of several lengths.

Each document fills as many of the longest windows as it can.  What is left
goes to the shortest window size that holds it, and the gap in that window is
filled from documents of the shorter sizes.  Every window ends up full, so no
padding is needed.
"""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

WINDOWS = (256, 512, 1024, 2048)
POOL_TOKENS = 1 << 20
STEP_TOKENS = 1 << 17
CACHED_WORDS = 1_000_000
ID_BYTES = 4
# Latin letters, also with accents, and then signs other than the apostrophe.
PLAIN_WORD = re.compile(rb"((?:[A-Za-z]|\xc3[\x80-\x96\x98-\xb6\xb8-\xbf])*)([!-&(-/:-@\[-`{-~]*)")
# Byte-level vocabularies write each byte as one visible character: those without one in Latin-1 follow from 256 on.
BYTE_CHARACTERS = {b: 256 + k for k, b in enumerate([*range(33), *range(127, 161), 173])}

Piece = tuple[int, int, int]  # document's place in the pool, first token, number of tokens


class WordTokenizer:
    """Token ids of texts as little-endian bytes, with each distinct word encoded once.

    The vocabulary's tokens never span white space, so a text's ids are those
    of its words in order.
    """

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_file(path)
        self.model = self.tokenizer.model
        self.known: dict[bytes, bytes] = {}

    def encode(self, texts: list[str | None]) -> Iterator[bytes]:
        words = [(text or "").encode().split() for text in texts]
        found = [list(map(self.known.get, own)) for own in words]
        new = {w for own, ids in zip(words, found, strict=True) if None in ids for w, known in zip(own, ids, strict=True) if known is None}
        if len(self.known) + len(new) > CACHED_WORDS:
            self.known = {}
            new = {w for own in words for w in own}
        self._learn(new)
        return (b"".join(map(self.known.__getitem__, own) if None in ids else ids) for own, ids in zip(words, found, strict=True))

    def _learn(self, words: set[bytes]) -> None:
        """Encode words; letters with signs after them need no splitting, so they go to the model directly."""
        others = []
        for word in words:
            if plain := PLAIN_WORD.fullmatch(word):
                letters, signs = plain.groups()
                if signs not in self.known:
                    self.known[signs] = self._piece(signs)
                self.known[word] = self._piece(letters) + self.known[signs]
            else:
                others.append(word)
        found = self.tokenizer.encode_batch_fast([w.decode() for w in others], add_special_tokens=False)
        self.known.update((w, array("I", x.ids).tobytes()) for w, x in zip(others, found, strict=True))

    def _piece(self, piece: bytes) -> bytes:
        text = piece.lower().decode() if piece.isascii() else piece.decode().lower().encode().decode("latin-1").translate(BYTE_CHARACTERS)
        return array("I", [t.id for t in self.model.tokenize(text)]).tobytes() if text else b""


_tokenizers: dict[str, WordTokenizer] = {}


def word_tokenizer(path: str) -> WordTokenizer:
    """One tokenizer per worker process, kept from task to task."""
    if path not in _tokenizers:
        _tokenizers[path] = WordTokenizer(path)
    return _tokenizers[path]


class Pool:
    """Left-over pieces by the shortest window that holds them."""

    def __init__(self) -> None:
        self.tiers: dict[int, list[Piece]] = {size: [] for size in WINDOWS}

    def add(self, piece: Piece) -> None:
        if piece[2]:
            self.tiers[next(size for size in WINDOWS if size >= piece[2])].append(piece)

    def take(self, room: int) -> Piece | None:
        """A piece of at most ``room`` tokens: whole if one surely fits, else cut."""
        fitting = [size for size in WINDOWS if size <= room and self.tiers[size]]
        tier = fitting[-1] if fitting else next((size for size in WINDOWS if self.tiers[size]), None)
        if tier is None:
            return None
        doc, start, length = self.tiers[tier].pop()
        self.add((doc, start + room, max(0, length - room)))
        return doc, start, min(length, room)

    def fill(self, size: int) -> list[Piece]:
        """Pieces for one window; fewer tokens than ``size`` only when none are left."""
        pieces, room = [], size
        while room and (piece := self.tiers[size].pop() if not pieces and self.tiers[size] else self.take(room)):
            pieces.append(piece)
            room -= piece[2]
        return pieces


def pack(lengths: list[int], last: bool) -> tuple[list[list[Piece]], list[Piece]]:
    """Full sequences of pieces for documents of these lengths, and the pieces left over.

    With ``last`` nothing is left over: the final tokens go to ever shorter
    power-of-two windows.
    """
    pool, sequences, longest = Pool(), [], WINDOWS[-1]
    for doc, length in enumerate(lengths):
        whole = length - length % longest
        sequences += [[(doc, start, longest)] for start in range(0, whole, longest)]
        pool.add((doc, whole, length - whole))
    rest: list[Piece] = []
    for size in reversed(WINDOWS):
        while pool.tiers[size]:
            pieces = pool.fill(size)
            if sum(p[2] for p in pieces) < size:
                rest = pieces
            else:
                sequences.append(pieces)
    while last and rest:
        size, pieces = 1 << (sum(p[2] for p in rest).bit_length() - 1), []
        while size:
            doc, start, length = rest.pop(0)
            pieces.append((doc, start, min(length, size)))
            if length > size:
                rest.insert(0, (doc, start + size, length - size))
            size -= pieces[-1][2]
        sequences.append(pieces)
    return sequences, rest


def pack_documents(docs: DataFrame, *, tokenizer: str | None = None, end_id: int = 1, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per piece: its document, token range, token ids and place in a sequence.

    ``ids`` holds the token ids as little-endian 32-bit numbers.  A document's
    ids end with ``end_id``; an empty or NULL text has that id alone.  Sequences
    have the length ``window``, a power of two of at most 2048.  ``step`` groups
    sequences of all lengths so that steps hold about equally many tokens.
    ``tokenizer`` is the vocabulary file, by default ``word_bpe_49k.json`` in
    the folder that TOKENIZER_DIR names.
    """
    path = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    end = end_id.to_bytes(ID_BYTES, "little")
    names = ["id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset", "window", "step"]

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_tokenizer(path)
        # Documents, or what is left of them: id, all token ids, first and end token still to pack.
        waiting: list[tuple[object, bytes, int, int]] = []
        sequence_id = step = TaskContext.get().partitionId() << 33

        def flush(last: bool) -> pa.RecordBatch:
            nonlocal waiting, sequence_id, step
            sequences, rest = pack([stop - first for _, _, first, stop in waiting], last)
            steps = max(1, round(sum(p[2] for s in sequences for p in s) / STEP_TOKENS))
            rows = []
            for k, pieces in enumerate(sorted(sequences, key=lambda s: -sum(p[2] for p in s))):
                offset, window = 0, sum(p[2] for p in pieces)
                for doc, start, length in pieces:
                    doc_id, ids, first, _ = waiting[doc]
                    start += first
                    rows.append((doc_id, start, length, ids[start * ID_BYTES : (start + length) * ID_BYTES], len(ids) // ID_BYTES, sequence_id, offset, window, step + k % steps))
                    offset += length
                sequence_id += 1
            step += steps
            left = [(*waiting[doc][:2], waiting[doc][2] + start, length) for doc, start, length in rest]
            waiting = [(doc_id, ids, first, first + length) for doc_id, ids, first, length in left]
            return pa.record_batch([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), types, strict=True)] if rows else [pa.array([], t) for t in types], names)

        types: list[pa.DataType] = []
        held = 0
        for batch in batches:
            types = [batch.schema.field(0).type, *[pa.int64()] * 2, pa.binary(), *[pa.int64()] * 5]
            for low in range(0, len(batch), 256):
                part = batch.slice(low, 256)
                for doc_id, ids in zip(part.column(0).to_pylist(), encoder.encode(part.column(1).to_pylist()), strict=True):
                    waiting.append((doc_id, ids + end, 0, len(ids) // ID_BYTES + 1))
                    held += waiting[-1][3]
                if held >= POOL_TOKENS:
                    yield flush(last=False)
                    held = 0
        if waiting:
            yield flush(last=True)

    kind = docs.schema[id_column].dataType.simpleString()
    columns = ", ".join(f"{name} {kind if name == 'id' else 'binary' if name == 'ids' else 'long'}" for name in names)
    rows = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    return rows.mapInArrow(packed, columns).withColumnRenamed("id", id_column)
