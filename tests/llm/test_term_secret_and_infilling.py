"""Source audit, secret scan and infilling against plain Python versions."""

import hashlib
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from cinestat.llm import fill_in_middle, secret_scan, term_audit

COLUMNS = "doc_id long, text string, lang string, source string, term string, form string, id string, spans int, draw_0 string"
TERM = re.compile("[^\\x00-\\x40\\x5B-\\x60\\x7B-\\x7F]+")
UNIT = re.compile(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+")
A_TO_Z = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})


@pytest.fixture(scope="module")
def docs(spark):
    """Invented texts with odd characters, long and shared terms, NULLs, repeated rows and clashing columns."""
    draw = np.random.default_rng(3)
    words = ["Alpha", "alpha", "élan", "Élan", "internationalisation", "internationally", "a", "ab", "日本語", "x" * 900, "it's", "\x00nul", "tab\tbed", "7up"]
    texts = [" ".join(draw.choice(words, n)) for n in draw.integers(0, 60, 120)]
    texts += ["", None, " \n", "one", "one ", "<P> mark", "a\x0b b\x1c c\x85 d", "é" * 7, "é é", "word " * 4000, "  lead", texts[0], texts[0]]
    rows = [(k, t, ["en", "fr", None][k % 3], ["b", "a", None, ""][k % 4], "t", "f", "i", 1, "d") for k, t in enumerate(texts)]
    rows += [rows[5], (None, "no id here", "xx", "lone", "t", "f", "i", 1, "d")]
    return spark.createDataFrame(rows, COLUMNS).repartition(3).cache()


def test_source_audit_equals_plain_counts(docs):
    groups, found_in = defaultdict(Counter), defaultdict(Counter)
    for r in docs.collect():
        terms = TERM.findall((r.text or "").translate(A_TO_Z))
        groups[r.lang or "", r.source or ""].update(terms)
        found_in[r.lang or ""].update(set(terms))
    want = set()
    for lang, docs_with in found_in.items():
        kept = [t for t, n in docs_with.items() if n >= 10]
        own = {s: c for (g, s), c in groups.items() if g == lang}
        own[None] = sum(own.values(), Counter())
        share = {}
        for s, c in own.items():
            total = sum(c[t] for t in kept)
            share[s] = {t: 1 + 10**9 * (c[t] + 2) // (total + 2 * len(kept)) for t in kept}
        apart = lambda p, q: (p - q) ** 2 // (p + q)
        for s in own.keys() - {None}:
            pairs = [(-sum(apart(share[s][t], share[o][t]) for t in kept), o) for o in own.keys() - {None, s}]
            typical = [(-apart(share[s][t], share[None][t]), t) for t in kept if own[s][t] and share[s][t] > share[None][t]]
            for part, rows in (("pair", sorted(pairs)), ("term", sorted(typical, key=lambda r: (r[0], r[1].encode()))[:10])):
                want |= {(lang, s, part, item, -value, rank) for rank, (value, item) in enumerate(rows, 1)}
    found = term_audit.audit_sources(docs).select("lang", "source", "part", "item", "value", "rank").collect()
    assert len(found) == len(want) and set(map(tuple, found)) == want


def test_blocks_of_terms_do_not_change_the_audit(docs, monkeypatch):
    whole = sorted(map(tuple, term_audit.audit_sources(docs).collect()))
    monkeypatch.setattr(term_audit, "CELLS_PER_BLOCK", 5)
    assert sorted(map(tuple, term_audit.audit_sources(docs).collect())) == whole


def plain_cut(doc_id, text):
    """(units, form, prefix length, middle length, output) of one text."""
    text = text or ""
    ends = [0] + [m.end() for m in UNIT.finditer(text)]
    drawn = hashlib.sha256(f"42:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h = [int(drawn[8 * k : 8 * k + 8], 16) for k in range(4)]
    n = len(ends) - 1
    if not text or any(m in text for m in ("<P>", "<S>", "<M>")) or h[2] % 100 >= 50:
        return n, "plain", None, None, text
    a, b = sorted(ends[x % (n + 1)] for x in h[:2])
    prefix, middle, suffix = text[:a], text[a:b], text[b:]
    if h[3] % 100 < 80:
        return n, "spm", a, b - a, f"<S>{suffix}<P>{prefix}<M>{middle}"
    return n, "psm", a, b - a, f"<P>{prefix}<S>{suffix}<M>{middle}"


@pytest.mark.parametrize("block", [1, 1 << 22])
def test_infilling_equals_plain_cuts_and_can_be_undone(docs, monkeypatch, block):
    monkeypatch.setattr(fill_in_middle, "BLOCK_BYTES", block)
    made = fill_in_middle.fill_in_middle(docs)
    restored = made.select("*", fill_in_middle.original_text(F.col("output"), F.col("form")).alias("restored")).collect()
    want = [(r.doc_id, *plain_cut(r.doc_id, r.text), r.text or "") for r in docs.collect()]
    assert sorted(map(tuple, restored), key=str) == sorted(want, key=str)
    assert {r.form for r in restored} == {"plain", "spm", "psm"}


def test_secrets_written_as_such_are_found_by_place(spark):
    """The credentials are made up for this test."""
    texts = ['é PassWord = "abcdefghijkl" x', "password: short", "token=" + "ab.cd/" * 3, "AKIA" + "B" * 14 + " AKIAB", "f" * 16 + "g" + "0" * 15,
             "ſecret=abcdefghijklmn", "", None, "api_key : 0123456789abcdef0123"]
    rows = spark.createDataFrame([(k, t, 1) for k, t in enumerate(texts)], "doc_id long, text string, written int")
    found = {r.doc_id: [tuple(s) for s in r.spans] for r in secret_scan.find_secrets(rows).collect()}
    assert found == {0: [(2, 26, "assign")], 1: [], 2: [(0, 24, "assign")], 3: [(0, 18, "access")], 4: [(0, 16, "hex")], 5: [], 6: [], 7: [],
                     8: [(0, 30, "assign"), (10, 30, "hex")]}


def test_random_strings_are_told_from_long_words(spark):
    """Keys are drawn at random for this test; the ordinary strings are words joined by signs."""
    draw = np.random.default_rng(5)
    alphabet = np.array(list("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/"))
    keys = ["".join(draw.choice(alphabet, n)) for n in draw.integers(32, 64, 200)]
    words = "the people of this town have always known where their water comes from and what it costs them to keep clean".split()
    plain = ["-".join(draw.choice(words, 9)) for _ in range(200)] + ["_" * 40, "abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ", "1234567890" * 4]
    rows = spark.createDataFrame([(k, f"see {t} here") for k, t in enumerate(keys + plain)], "doc_id long, text string")
    flagged = {r.doc_id for r in secret_scan.find_secrets(rows).collect() if r.spans}
    assert len([k for k in flagged if k < 200]) >= 185
    assert len([k for k in flagged if k >= 200]) <= 10


def test_empty_tables_give_no_rows(docs):
    none = docs.limit(0)
    assert [f(none).count() for f in (term_audit.audit_sources, secret_scan.find_secrets, fill_in_middle.fill_in_middle)] == [0, 0, 0]
