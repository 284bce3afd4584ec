"""Corpus operators against plain Python versions, on small made-up rows with odd cases."""

import re
import tracemalloc
import zlib

import numpy as np
import pyarrow as pa
import pytest

from cinestat.llm import byte_classifier, count_tables, fingerprints, jaccard_join, language_model, mixing, native, packing, quality_rules, sharding, tool_calls, toxicity, words

WORD = re.compile(r"[^\x20\x09-\x0D]+")
A_TO_Z = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})
COLUMNS = "doc_id long, text string, lang string, source string, size long, kept string"


def sentence(seed: int, n: int) -> str:
    draw = np.random.default_rng(seed)
    return " ".join(f"w{x}" for x in draw.integers(0, 400, n))


@pytest.fixture(scope="module")
def docs(spark):
    """Invented texts: near copies, repeated rows, NULLs, empty and long texts, and clashing column names."""
    base = sentence(1, 120)
    texts = [base, base + " extra", base.replace("w1", "W1", 3), sentence(2, 80), "", None, "one", "ONE", " \n\t ", "a b", "a b c a b c a b c"]
    texts += ["line one\nline one\n\n" + sentence(3, 60) + " #*%", "é" * 50 + " " + sentence(4, 55), "x " * 3000, sentence(5, 6000)]
    rows = [(k, text, ["en", "fr", None][k % 3], ["b", "a", None][k % 3], -1, "old") for k, text in enumerate(texts)]
    rows += [rows[3], (None, sentence(6, 70), "en", "a", 0, None), (99, base, "xx", "", 0, None)]
    return spark.createDataFrame(rows, COLUMNS).repartition(3).cache()


def word_list(text):
    return WORD.findall((text or "").translate(A_TO_Z))


def test_word_hashes_depend_on_the_word_alone():
    texts = ["a B é", "", None, "b  \n éa\x0bÉa A", "ab"]
    for first, last, found, ends in words.hashed_texts(pa.array(texts)):
        assert (first, last) == (0, 5)
        own = [found[a:b].tolist() for a, b in zip(ends[:-1], ends[1:])]
    names = [word_list(t) for t in texts]
    assert [len(x) for x in own] == [len(x) for x in names]
    pairs = {(n, h) for ns, hs in zip(names, own) for n, h in zip(ns, hs)}
    assert len(pairs) == len({n for n, _ in pairs}) == len({h for _, h in pairs})


@pytest.mark.parametrize(("length", "percent"), [(3, 90), (5, 80)])
def test_near_duplicates_equal_all_pairs(docs, length, percent):
    rows = [(r.doc_id, r.text) for r in docs.collect()]
    sets = [{tuple(w[i : i + length]) for i in range(max(1, len(w) - length + 1))} if (w := word_list(t)) else set() for _, t in rows]
    classes = list(range(len(rows)))
    for i, left in enumerate(sets):
        for j in range(i):
            if left and 100 * len(left & sets[j]) >= percent * len(left | sets[j]):
                classes = [classes[j] if c == classes[i] else c for c in classes]
    least = {c: min((rows[i][0] for i in range(len(rows)) if classes[i] == c and rows[i][0] is not None), default=None) for c in classes}
    links = [sum(100 * len(own & x) >= percent * len(own | x) for x in sets if own) - bool(own) for own in sets]
    want = sorted(((rows[i][0], len(sets[i]), least[c], links[i]) for i, c in enumerate(classes)), key=str)
    found = jaccard_join.near_duplicates(docs, shingle_words=length, percent=percent)
    assert sorted((tuple(r) for r in found.collect()), key=str) == want


def test_links_inside_a_large_class_are_counted_over_all_blocks(spark, monkeypatch):
    """Made-up family of near copies: each text differs from the base in a few places of its own."""
    monkeypatch.setattr(jaccard_join, "BLOCK_SETS", 7)
    base, draw = sentence(8, 150).split(), np.random.default_rng(8)
    texts = [" ".join("new" if k in set(draw.integers(0, 150, n % 5)) else w for k, w in enumerate(base)) for n in range(40)]
    sets = [{tuple(w[i : i + 3]) for i in range(len(w) - 2)} for w in map(str.split, texts)]
    want = {k: sum(100 * len(own & x) >= 90 * len(own | x) for x in sets) - 1 for k, own in enumerate(sets)}
    found = jaccard_join.near_duplicates(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), shingle_words=3, percent=90)
    assert {r.doc_id: r.n_links for r in found.collect()} == want and len(set(want.values())) > 5


def test_columns_of_any_name_pass_through_the_filters(spark):
    """Made-up rows whose extra columns have the names that the operators use themselves."""
    names = ["_key", "_size", "_source", "_found", "size", "copies", "kept", "n_words", "taken", "target", "input_0"]
    rows = [(k, sentence(k, 60), "en", "a", *names) for k in range(30)]
    docs = spark.createDataFrame(rows, ["doc_id", "text", "lang", "source", *names])
    for found in (jaccard_join.one_of_each(docs), mixing.mixed_documents(docs), native.filtered(docs, ("text", "lang"), quality_rules.judge)):
        assert found.columns == docs.columns and sorted(map(tuple, found.collect())) == rows
    assert quality_rules.judge(docs).count() == mixing.mix_sources(docs).count() == 30


def test_one_document_of_each_class_stays(docs):
    kept = jaccard_join.one_of_each(docs)
    assert kept.columns == docs.columns
    ids = [r.doc_id for r in kept.collect()]
    assert 0 in ids and 1 not in ids and 99 not in ids and ids.count(3) == 1 and {4, 5} <= set(ids)


def test_reused_and_missing_ids_keep_one_document_of_each_class(spark):
    """Invented texts: two that share an id, copies without id, and rows with neither id nor words."""
    a, b, c = (sentence(k, 80) for k in (1, 2, 3))
    rows = [(1, a), (1, b), (2, a + " extra"), (None, b), (None, c), (None, c), (None, c + " extra"), (None, ""), (None, None)]
    kept = jaccard_join.one_of_each(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id, r.text) for r in kept if r.doc_id) == sorted([(1, a), (1, b)])
    unnamed = [r.text for r in kept if r.doc_id is None]
    assert len(unnamed) == 3 and {"", None} < set(unnamed) and sum((t or "").startswith(c) for t in unnamed) == 1


def test_quality_counts_equal_plain_ones(docs):
    def counts(text):
        text = text or ""
        own = WORD.findall(text)
        windows = [tuple(own[i : i + 3]) for i in range(len(own) - 2)]
        covered = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(3)} if len(own) < 500 else None
        lines = [line for line in text.split("\n") if WORD.search(line)]
        return len(own), sum(map(len, own)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), covered

    for r in quality_rules.judge(docs).collect():
        *plain, covered = counts(r.text)
        assert [r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines] == plain
        if covered is not None:
            assert r.n_repeat_words == len(covered)
        if r.n_words < 50:
            assert r.base_failed and r.kept is False and r.word_distance is None


def test_mix_meets_its_targets(docs):
    rows = mixing.mix_sources(docs).collect()
    total = sum(r.size for r in rows)
    assert sum({r.source: r.target for r in rows}.values()) == pytest.approx(total)
    for r in rows:
        assert r.size == len(WORD.findall(r.text or "")) and r.taken == r.size * r.copies <= 3 * r.size
        assert r.target <= 3 * r.source_size
    again = mixing.mix_sources(docs.repartition(5)).collect()
    key = lambda r: (str(r.doc_id), r.copies)
    assert sorted(map(key, rows)) == sorted(map(key, again))


def test_mix_targets_share_the_excess(spark):
    totals = spark.createDataFrame([("a", 10), ("b", 1000), (None, 10)], "source string, source_size long")
    found = {r.source: r.target for r in mixing.source_targets(totals).collect()}
    assert found == {"a": 30.0, "b": 960.0, None: 30.0}


def test_fingerprint_probe(docs):
    rows = sorted(((r.doc_id, r.text or "") for r in docs.collect()), key=lambda r: (r[0] is not None, r[0] or 0), reverse=True)
    found = fingerprints.edit_probe(docs).collect()
    assert len(found) == len(rows)
    prints = {}
    import hashlib

    edited = {}
    for k, (doc_id, text) in enumerate(rows):
        cut = len(text) // 3
        edited.setdefault(doc_id, set()).add(hashlib.sha256((text[: len(text) - cut] + rows[(k + 1) % len(rows)][1][:cut]).encode()).hexdigest())
    texts = dict(rows)
    for r in found:
        assert r.edited_sha256 in edited[r.doc_id] and r.n_chars == len(texts[r.doc_id])
        assert prints.setdefault(texts[r.doc_id], r.fingerprint) == r.fingerprint
        assert 0 <= r.near_edited <= 1 and 0 <= r.near_next <= 1


def test_language_model_is_a_distribution(docs):
    texts = docs.select("text")
    model = language_model.fit(texts)
    tables = count_tables.Tables(model)
    seen = {w for r in texts.collect() for w in word_list(r.text)}
    _, _, hashes, _ = next(words.hashed_texts(pa.array([" ".join(sorted(seen)) + " never-seen"])))
    following = np.append(hashes, language_model.END)
    for context in (language_model.START, hashes[3], hashes[-1]):
        chances, _ = language_model.token_scores(model, tables, np.full(len(following), context), following)
        assert chances.sum() == pytest.approx(1)
    assert model.vocabulary == len(seen) + 1


def test_packing_holds_every_token_once(docs):
    from tokenizers import Tokenizer
    import os

    encoder = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    rows = packing.pack_documents(docs.dropDuplicates(["doc_id"])).collect()
    pieces, sequences = {}, {}
    for r in rows:
        pieces.setdefault(r.doc_id, []).append((r.start, np.frombuffer(bytes(r.ids), "<u4")))
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length, r.window))
    for r in docs.dropDuplicates(["doc_id"]).collect():
        own = np.concatenate([ids for _, ids in sorted(pieces[r.doc_id], key=lambda p: p[0])])
        assert own.tolist() == [*encoder.encode(r.text or "", add_special_tokens=False).ids, 1]
    for own in sequences.values():
        at = 0
        for offset, length, window in sorted(own):
            assert offset == at
            at += length
        assert at == window <= 2048 and window & (window - 1) == 0


def test_shards_are_equal_and_gapless(docs):
    for n in (1, 2, 3, 17, 1000, 4097):
        assert sorted(sharding.permute(np.arange(n), n)) == list(range(n))
    rows = sharding.shard_rows(docs, shards=4).collect()
    by = {k: sorted(r.slot for r in rows if r.shard == k) for k in range(4)}
    assert all(own == list(range(len(own))) for own in by.values())
    assert max(map(len, by.values())) - min(map(len, by.values())) <= 1
    texts = {r.doc_id: r.text or "" for r in docs.collect()}
    assert all(r.size == len(texts[r.doc_id].encode()) + 1 and r.text_crc32 == zlib.crc32(texts[r.doc_id].encode()) for r in rows)


def test_block_max_search_equals_full_scan():
    draw = np.random.default_rng(0)
    counts = draw.poisson(0.1, (500, 40))
    idf = draw.uniform(1, 5, 40)
    weights = toxicity.vectors(counts, idf)
    index = toxicity.BlockMaxIndex(*np.nonzero(weights), weights[weights > 0])
    for query in draw.poisson(0.1, (50, 40)):
        terms = np.flatnonzero(query)
        if len(terms):
            own = toxicity.vectors(query[terms], idf[terms])
            _, found = index.nearest(terms, own, 10)
            want = np.sort(weights[:, terms] @ own)[::-1][:10]
            assert found == pytest.approx(want[: len(found)]) and (want[len(found) :] == 0).all()


def test_toxicity_and_quality_learn_marked_words(spark):
    """The insult and the junk signs are invented for this test."""
    rows = [(k, sentence(k, 60) + (" blockhead" if k % 3 == 0 else "") + (" ### $$$" * 20 if k % 4 == 0 else "")) for k in range(240)]
    docs = spark.createDataFrame([*rows, (900, None), (901, "")], "doc_id long, text string")
    labels = spark.createDataFrame([(k, int(k % 4 != 0), int(k % 3 == 0)) for k in range(240)] + [(None, 1, 1), (900, None, None)], "doc_id long, quality int, toxic int")
    held_out = docs["doc_id"] >= 180
    from pyspark.sql import functions as F

    held_out = F.col("doc_id") >= 180
    found = {r.doc_id: r.toxicity for r in toxicity.learn_and_score(docs, labels, held_out).collect()}
    assert all((found[k] >= 0.5) == (k % 3 == 0) for k in range(240)) and found[900] == found[901] < 0.5
    found = {r.doc_id: r.probability for r in byte_classifier.learn_and_score(docs, labels, held_out).collect()}
    assert all((found[k] >= 0.5) == (k % 4 != 0) for k in range(240)) and found[900] == found[901]


def test_one_insult_in_a_long_clean_text_is_not_toxic(spark):
    """The texts and the insult are invented for this test."""
    from pyspark.sql import functions as F

    rows = [(k, sentence(k, 60) + (" blockhead" * 2 if k % 3 == 0 else "")) for k in range(180)]
    rows += [(900, sentence(900, 5000) + " blockhead"), (901, sentence(901, 60) + " blockhead blockhead")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    labels = spark.createDataFrame([(k, int(k % 3 == 0)) for k in range(180)], "doc_id long, toxic int")
    found = {r.doc_id: r.toxicity for r in toxicity.learn_and_score(docs, labels, F.lit(False)).collect()}
    assert found[900] < 0.5 <= found[901]


def test_toxicity_examples_stay_out_of_the_driver(spark):
    """Made-up texts with 600,000 different words in all, which would take 30 MB and more."""
    docs = spark.range(300).selectExpr("id", "concat_ws(' ', transform(sequence(1, 2000), x -> concat('w', 2000 * id + x))) as text")
    labels = spark.range(300).selectExpr("id", "cast(id % 2 as int) as toxic")
    tracemalloc.start()
    try:
        model = toxicity.fit(docs, labels)
        assert tracemalloc.get_traced_memory()[1] < 5_000_000
    finally:
        tracemalloc.stop()
    assert len(model.load().terms) == 600_000


def test_byte_scores_do_not_depend_on_neighbours():
    scorer = byte_classifier.ByteScorer(byte_classifier._start(0))
    texts = ["abc", "", "hello world " * 100, "x" * 256, "y" * 257, None]
    alone = [scorer.score(*words.text_buffers(pa.array([t], pa.string())))[0] for t in texts]
    assert scorer.score(*words.text_buffers(pa.array(texts))) == pytest.approx(alone, abs=1e-5)


def test_tool_calls_are_linked_ordered_and_checked(spark):
    """Invented calls: sound, wrong type, unknown tool, unknown need, a circle, repeated and without identifier."""
    schema = '{"type":"object","required":["q"],"properties":{"q":{"type":"string"}},"additionalProperties":false}'
    calls = [
        (1, "a", 0, "find", '{"q": "x"}', None), (1, "b", 2, "find", '{"q": 3, "z": 1}', ["a"]), (1, "c", 4, "none", "{", ["b", "gone"]),
        (1, "d", 5, "find", '{"q":"é"}', ["e"]), (1, "e", 6, "find", '{"q":""}', ["d"]), (1, "a", 0, "find", '{"q": "x"}', None), (None, None, None, None, None, None),
    ]
    calls = spark.createDataFrame(calls, "conv_id long, call_id string, turn int, name string, arguments string, needs array<string>")
    results = spark.createDataFrame([(1, "a", 3, "late"), (1, "a", 1, "early"), (1, "x", 1, "lost")], "conv_id long, call_id string, turn int, content string")
    schemas = spark.createDataFrame([("find", schema)], "name string, schema string")
    rows = tool_calls.link_tool_calls(calls, results, schemas).collect()
    own = {r.call_id: r for r in rows}
    assert len(rows) == 8 and [own[c].level for c in "abcde"] == [0, 1, 2, None, None]
    assert own["a"].errors == [] and own["a"].message == '{"arguments":{"q":"x"},"id":"a","name":"find","result":"early"}'
    assert own["b"].errors == ["arguments.z: unknown", "arguments.q: not of type string"] and not own["b"].answered
    assert own["c"].errors == ["name: unknown tool", "arguments: not JSON", "needs: unknown call"] and own["d"].errors == ["needs: circle"]
    assert own[None].errors == ["name: unknown tool", "call_id: missing"]
    assert own["x"].errors == ["result: no such call"] and own["x"].message == '{"arguments":null,"id":"x","name":null,"result":"lost"}'
    assert own["a"].further_results == 1 and own["b"].further_results == own["x"].further_results == 0


def test_arguments_that_are_not_json_are_errors():
    """Made-up arguments; the schema names no type."""
    given = ["{", '{"a":NaN}', '{"a":1e999}', '"\\ud800"', '{"a":1}', None]
    one = lambda x: tool_calls.pd.Series([x] * len(given))
    found = tool_calls._format(one("c"), one("f"), tool_calls.pd.Series(given), one("r"), one("{}"))
    assert found["errors"].tolist() == [["arguments: not JSON"]] * 4 + [[], []]
    assert [tool_calls.json.loads(m)["arguments"] for m in found["message"]] == [None] * 4 + [{"a": 1}, None]


@pytest.mark.parametrize(
    ("value", "schema", "errors"),
    [
        (3, {"type": ["integer", "null"], "minimum": 3}, []),
        ("3", {"type": ["integer", "null"]}, ["a: not of type integer or null"]),
        (2, {"minimum": 3, "multipleOf": 2}, ["a: breaks minimum"]),
        ("abc", {"pattern": "^b", "maxLength": 3}, ["a: breaks pattern"]),
        ([1, 1], {"uniqueItems": True, "items": {"enum": [1]}}, ["a: breaks uniqueItems"]),
        (True, {"enum": [1]}, ["a: not an allowed value"]),
        ("x", {"anyOf": [{"type": "integer"}, {"const": "x"}]}, []),
        ("y", {"anyOf": [{"type": "integer"}, {"const": "x"}]}, ["a: breaks anyOf"]),
        (1, {"oneOf": [{"minimum": 0}, {"maximum": 2}]}, ["a: breaks oneOf"]),
        (1, {"not": {"type": "integer"}}, ["a: breaks not"]),
        ({"b": "c"}, {"additionalProperties": {"type": "integer"}}, ["a.b: not of type integer"]),
        (1, {"title": "n", "$ref": "#/x"}, ["a: $ref is not checked"]),
        (1, {"not": {"$ref": "#/x"}}, ["a: $ref is not checked"]),
    ],
)
def test_schema_keywords(value, schema, errors):
    assert tool_calls.schema_errors(value, schema, "a") == errors


def test_empty_tables(spark):
    docs = spark.createDataFrame([], COLUMNS)
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    from pyspark.sql import functions as F

    nothing = F.lit(False)
    for found in (
        jaccard_join.near_duplicates(docs), quality_rules.judge(docs), mixing.mixed_documents(docs), fingerprints.edit_probe(docs), sharding.shard_rows(docs),
        packing.pack_documents(docs), language_model.held_out_scores(docs, nothing), toxicity.learn_and_score(docs, labels, nothing), byte_classifier.learn_and_score(docs, labels, nothing),
    ):
        assert found.count() == 0
