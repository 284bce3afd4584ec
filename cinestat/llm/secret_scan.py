"""Find passwords, keys and tokens in texts.

Three patterns find what is written like a secret.  Beyond them, every long
string without white space is tested for randomness in the encoding that its
characters suggest.  Strings that are shown not to be random are let go, with the
share of true secrets among them held down over the whole table.
"""

from __future__ import annotations

import math
import re
import string
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cinestat.llm.storage import stored

# In the order in which spans that begin together are listed.
KINDS = ("assign", "access", "hex", "random")
PATTERNS = {
    # The value after the sign decides on the length, so it is a group.
    "assign": (re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII | re.IGNORECASE), 2, 12),
    "access": (re.compile(r"AKIA[A-Z0-9]+"), 0, 18),
    "hex": (re.compile(r"[0-9a-f]+"), 0, 16),
}
CANDIDATE = re.compile(r"[A-Za-z0-9+/_-]{16,}")

_low, _up, _digits = string.ascii_lowercase, string.ascii_uppercase, string.digits
# Alphabets from small to large, and how often two characters of an ordinary string in them agree.
ENCODINGS = [(_digits + "abcdef", 0.125), (_digits + "ABCDEF", 0.125), (_low, 0.065), (_up, 0.065), (_up + "234567", 0.065),
             (_digits + _low, 0.065), (_digits + _up, 0.065), (_up + _low, 0.065), (_digits + _up + _low, 0.065),
             (_up + _low + _digits + "+/", 0.065), (_up + _low + _digits + "-_", 0.065)]
CLEAR = 4.0  # standard deviations by which an ordinary string must stand out to be testable
LOST_SHARE = 0.05
SMALLEST_P = 1e-30
BINS_PER_DECADE = 100


def _tail(z: float) -> float:
    """Chance that a standard normal number exceeds ``z``."""
    return math.erfc(z / math.sqrt(2)) / 2


def uniformity(places: list[int], size: int) -> float:
    """Chi-squared test that all ``size`` characters are equally likely."""
    n, free = len(places), size - 1
    found = size / n * sum(c * c for c in Counter(places).values()) - n
    spread = 2 / (9 * free)
    return _tail(((found / free) ** (1 / 3) - 1 + spread) / math.sqrt(spread))


def runs(places: list[int], size: int) -> float:
    """Test of the number of runs in the upper and the lower half of the alphabet."""
    upper = [2 * p >= size for p in places]
    n, a = len(upper), sum(upper)
    pairs = 2 * a * (n - a)
    if pairs <= n:
        return SMALLEST_P
    found = 1 + sum(x != y for x, y in zip(upper, upper[1:]))
    return 2 * _tail(abs(found - 1 - pairs / n) / math.sqrt(pairs * (pairs - n) / (n * n * (n - 1))))


def serial_correlation(places: list[int]) -> float:
    """Test that each character tells nothing about the next."""
    n = len(places)
    mean = sum(places) / n
    off = [p - mean for p in places]
    spread = sum(x * x for x in off)
    if not spread:
        return SMALLEST_P
    found = sum(x * y for x, y in zip(off, off[1:])) / spread
    return 2 * _tail(abs(found + 1 / n) * math.sqrt(n))


def randomness(text: str) -> float | None:
    """Chance of a string as irregular as ``text`` if it were random; None if it is too short to tell.

    The encoding is the smallest alphabet that holds all characters.  A string is
    long enough if an ordinary one of its length would fail the first test.
    """
    own = set(text)
    alphabet, agreement = next(((a, k) for a, k in ENCODINGS if own <= set(a)), (None, 0.0))
    if alphabet is None or own <= set(_digits):
        return None
    size = len(alphabet)
    if (len(text) - 1) * (size * agreement - 1) < CLEAR * math.sqrt(2 * (size - 1)):
        return None
    places = [alphabet.index(c) for c in text]
    return max(SMALLEST_P, min(1.0, 3 * min(uniformity(places, size), runs(places, size), serial_correlation(places))))


def written_secrets(text: str) -> list[tuple[int, int, int]]:
    """(start, end, kind number) of all pattern matches that are long enough."""
    spans = []
    for number, (pattern, group, least) in enumerate(PATTERNS.values()):
        spans += [(m.start(), m.end(), number) for m in pattern.finditer(text) if m.end(group) - m.start(group) >= least]
    return sorted(spans, key=lambda s: (s[0], s[2]))


def random_strings(text: str, known: list[tuple[int, int, int]]) -> list[tuple[int, int, float]]:
    """(start, end, chance) of the testable strings outside the known spans."""
    found = [(m.start(), m.end(), randomness(m.group())) for m in CANDIDATE.finditer(text)]
    return [(a, b, p) for a, b, p in found if p is not None and all(b <= start or a >= end for start, end, _ in known)]


def _regular_limit(strings: DataFrame) -> tuple[float, float]:
    """Mean length, and the chance up to which strings count as not random.

    Benjamini and Hochberg's procedure, with chances weighted by length since long
    strings give more evidence.  It runs over a histogram of bounded size whose
    bins are rounded to the safe side.
    """
    mean = strings.agg(F.avg(F.col("end") - F.col("start"))).first()[0]
    if mean is None:
        return 1.0, 0.0
    place = F.floor(F.log10(_weighted(F.col("chance"), F.col("end") - F.col("start"), mean)) * BINS_PER_DECADE) + 1
    counts = sorted((r["bin"], r["count"]) for r in strings.groupBy(place.alias("bin")).count().collect())
    total, seen, limit = sum(n for _, n in counts), 0, 0.0
    for k, n in counts:
        seen += n
        if 10 ** (k / BINS_PER_DECADE) * total <= LOST_SHARE * seen:
            limit = 10 ** (k / BINS_PER_DECADE)
    return mean, limit


def _weighted(chance: Column, length: Column, mean: float) -> Column:
    return F.greatest(chance / (length / F.lit(mean)), F.lit(SMALLEST_P))


def find_secrets(docs: DataFrame, *, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """(id, spans): every secret as (start, end, kind), counted in characters, end exclusive.

    ``spans`` is ordered by start, then by ``KINDS``.  Kind ``random`` covers
    strings that no pattern finds.  NULL and empty texts have no spans; an empty
    table gives no rows.
    """

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        span = pa.struct([("start", pa.int32()), ("end", pa.int32()), ("kind", pa.int32())])
        unsure = pa.struct([("start", pa.int32()), ("end", pa.int32()), ("chance", pa.float64())])
        for batch in batches:
            written, strings = [], []
            for text in batch.column(1):
                text = text.as_py() or ""
                written.append(written_secrets(text))
                strings.append(random_strings(text, written[-1]))
            rows = [pa.array([[dict(zip(kind.names, s, strict=True)) for s in own] for own in found], pa.list_(kind)) for found, kind in ((written, span), (strings, unsure))]
            yield pa.record_batch([batch.column(0), *rows], ["id", "written", "strings"])

    kind = docs.schema[id_column].dataType.simpleString()
    rows = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    found = stored(rows.mapInArrow(scan, f"id {kind}, written array<struct<start int, end int, kind int>>, strings array<struct<start int, end int, chance double>>"), "secret-spans")
    mean, limit = _regular_limit(found.select(F.inline("strings")))
    is_random = lambda s: _weighted(s["chance"], s["end"] - s["start"], mean) > limit
    random = F.transform(F.filter("strings", is_random), lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"), F.lit(KINDS.index("random")).alias("kind")))
    in_order = F.sort_array(F.transform(F.concat("written", random), lambda s: F.struct(s["start"].alias("start"), s["kind"].alias("kind"), s["end"].alias("end"))))
    names = F.array(*map(F.lit, KINDS))
    spans = F.transform(in_order, lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"), F.get(names, s["kind"]).alias("kind")))
    return found.select(F.col("id").alias(id_column), spans.alias("spans"))
