"""Cut texts into prefix, middle and suffix, and reorder them for infilling.

Texts are cut at the ends of words.  A block of texts is read as 64-bit words of
eight bytes: arithmetic marks every byte that ends a unit, bit counts per word
are summed, and the k-th unit end is found by searching the sums for its word
and then selecting the bit within it.  No unit is ever listed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cinestat.llm.words import row_blocks, text_buffers

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
BLOCK_BYTES = 1 << 22

_ONES = np.uint64(0x0101010101010101)
_HIGH = _ONES * np.uint64(0x80)
_LOW = _ONES * np.uint64(0x7F)


def _spaces(words: np.ndarray) -> np.ndarray:
    """High bit of every byte that is a space or one of U+0009 to U+000D.

    Each byte's low seven bits are added to a number that carries into its high
    bit from the sought value on, so no byte disturbs the next.
    """
    low = words & _LOW
    control = (low + _ONES * np.uint64(0x80 - 9)) & ~(low + _ONES * np.uint64(0x80 - 14))
    blank = ~((low ^ _ONES * np.uint64(0x20)) + _LOW)
    return (control | blank) & ~words & _HIGH


class Marks:
    """Marked bytes of a block, with the number of marks before each 64-bit word."""

    def __init__(self, bits: np.ndarray):
        self.bits = bits
        self.before = np.append(0, np.cumsum(np.bitwise_count(bits), dtype=np.int64))

    def rank(self, position: np.ndarray) -> np.ndarray:
        """Marks before each byte position."""
        word, shift = position >> 3, (position & 7).astype(np.uint64) * np.uint64(8)
        return self.before[word] + np.bitwise_count(self.bits[word] & ((np.uint64(1) << shift) - np.uint64(1)))

    def select(self, k: np.ndarray) -> np.ndarray:
        """Byte position of the k-th mark, counted from 1."""
        word = np.searchsorted(self.before, k) - 1
        bits, left = self.bits[word], k - self.before[word] - 1
        while (left > 0).any():
            bits = np.where(left > 0, bits & (bits - np.uint64(1)), bits)
            left = left - 1
        return word * 8 + (np.bitwise_count((bits & (~bits + np.uint64(1))) - np.uint64(1)) >> 3)


def marks_of(data: np.ndarray, ends: np.ndarray) -> tuple[Marks, Marks]:
    """Bytes that end a unit, and bytes that begin a character, of adjacent texts from byte 0 on.

    A unit is a word with the white space before it; white space that ends a text
    is a unit of its own.
    """
    padded = np.zeros((len(data) // 8 + 2) * 8, np.uint8)
    padded[: len(data)] = data
    words = padded.view("<u8").astype(np.uint64)
    spaces = _spaces(words)
    following = spaces >> np.uint64(8) | np.append(spaces[1:], np.uint64(0)) << np.uint64(56)
    unit_ends = ~spaces & following & _HIGH
    last = ends[1:][ends[1:] > ends[:-1]] - 1
    np.bitwise_or.at(unit_ends, last >> 3, np.uint64(0x80) << (last & 7).astype(np.uint64) * np.uint64(8))
    continued = words & ~(words << np.uint64(1)) & _HIGH
    return Marks(unit_ends), Marks(~continued & _HIGH)


def _arranged(texts: pa.Array, draws: list[np.ndarray], rate: int, suffix_first: int) -> pa.RecordBatch:
    """Units, form, characters of prefix and middle, and the new text of each row."""
    data, ends = text_buffers(texts)
    data, ends = data[ends[0] : ends[-1]], ends - ends[0]
    units, characters = marks_of(data, ends)
    before = units.rank(ends)
    n = np.diff(before)
    cuts = np.sort([draws[0] % (n + 1), draws[1] % (n + 1)], axis=0)
    places = [np.where(cut > 0, units.select(np.maximum(before[:-1] + cut, 1)) + 1, ends[:-1]) if len(data) else ends[:-1] for cut in cuts]
    taken = np.asarray(pc.match_substring_regex(texts, f"{PREFIX}|{SUFFIX}|{MIDDLE}").fill_null(False))
    plain = (n == 0) | taken | (draws[2] % 100 >= rate)
    form = np.where(plain, "plain", np.where(draws[3] % 100 < suffix_first, "spm", "psm"))
    lengths = np.diff(characters.rank(np.stack([ends[:-1], *places])), axis=0)
    p, s, m = PREFIX.encode(), SUFFIX.encode(), MIDDLE.encode()
    content, new = data.tobytes(), []
    for how, a, b, c, d in zip(form.tolist(), ends[:-1].tolist(), *(x.tolist() for x in places), ends[1:].tolist(), strict=True):
        if how == "plain":
            new.append(content[a:d])
        elif how == "psm":
            new.append(b"".join((p, content[a:b], s, content[c:d], m, content[b:c])))
        else:
            new.append(b"".join((s, content[c:d], p, content[a:b], m, content[b:c])))
    return pa.record_batch([pa.array(n, pa.int64()), pa.array(form.tolist(), pa.string()), *(pa.array(x, pa.int64(), mask=plain) for x in lengths),
                            pa.array(new, pa.binary()).cast(pa.string())], ["units", "form", "prefix_chars", "middle_chars", "output"])


def fill_in_middle(docs: DataFrame, *, rate: int = 50, suffix_first: int = 80, seed: int = 42,
                   id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Reorder ``rate`` percent of the texts as prefix, suffix and middle with their marks.

    Of those, ``suffix_first`` percent begin with the suffix (form ``spm``), the
    others with the prefix (``psm``).  Rows (id, units, form, prefix_chars,
    middle_chars, output).  All choices follow from ``seed`` and the id, so equal
    ids are cut alike; a NULL id counts as ''.  A text that is NULL, empty or
    holds a mark stays as it is (``plain``), with NULL lengths.
    """
    drawn = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(id_column).cast("string"), F.lit(""))), 256)
    draws = [F.conv(F.substring(drawn, 1 + 8 * k, 8), 16, 10).cast("long").alias(f"draw_{k}") for k in range(4)]
    rows = docs.select(F.col(id_column).alias("id"), F.coalesce(text_column, F.lit("")).alias("text"), *draws)

    def arrange(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, last in row_blocks(text_buffers(batch.column(1))[1], BLOCK_BYTES):
                part = batch.slice(first, last - first)
                made = _arranged(part.column(1), [c.to_numpy() for c in part.columns[2:]], rate, suffix_first)
                yield pa.record_batch([part.column(0), *made.columns], ["id", *made.schema.names])

    kind = docs.schema[id_column].dataType.simpleString()
    found = rows.mapInArrow(arrange, f"id {kind}, units long, form string, prefix_chars long, middle_chars long, output string")
    return found.withColumnRenamed("id", id_column)


def original_text(output: Column, form: Column) -> Column:
    """The text that ``fill_in_middle`` was given, from its output and form."""
    mark = len(PREFIX)
    second = F.when(form == "psm", F.lit(SUFFIX)).otherwise(F.lit(PREFIX))
    at, middle = F.instr(output, second), F.instr(output, F.lit(MIDDLE))
    head = F.substr(output, F.lit(mark + 1), at - mark - 1)
    tail = F.substr(output, at + mark, middle - at - mark)
    return F.when(form == "plain", output).when(form == "psm", F.concat(head, F.substr(output, middle + mark), tail)).otherwise(
        F.concat(tail, F.substr(output, middle + mark), head))
