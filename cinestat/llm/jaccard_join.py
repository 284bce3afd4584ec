"""Near-duplicate classes by an exact Jaccard join on word shingles.

A document is the set of its distinct word shingles; two documents link when
their sets' Jaccard similarity reaches a threshold.  The join works on groups:

1. Equal sets collapse into one node.
2. Shingles get one global order, rare ones first.  Linked sets must share a
   shingle of their prefixes (the first few of each set in that order), so only
   prefixes are compared.
3. Nodes of equal size and prefix collapse into one group, and groups meet on
   the shingles of their prefixes.  Sizes, shingle positions and the overlap of
   whole prefixes rule out most group pairs.
4. The remaining pairs expand to their members, whose full sets are compared.

For the classes, pairs inside a class that is already connected need no
comparison: a first pass links the groups on a shingle to the most central one
of them, and a second pass compares just what is still apart.  A large family
of near copies therefore costs about one comparison per member.

All links lie inside classes.  Where each document's number of links is wanted,
the sets of a class are dealt into blocks, and every two blocks are compared in
a task of their own that returns sums and no pairs.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinestat.llm.components import connected_components
from cinestat.llm.storage import stored
from cinestat.llm.words import combine, hashed_texts, mix

SLOTS = 1 << 20
SLICE = 1 << 14
BLOCK_SETS = 1024
BLOCK_SHINGLES = 1 << 20


def shingle_set(words: np.ndarray, length: int, weights: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct hashes of the runs of ``length`` words, or of all words if fewer.

    The second array has the sum of ``weights`` over each run's words.
    """
    weights = np.zeros(len(words)) if weights is None else weights
    if not len(words):
        return words, weights
    length = min(length, len(words))
    stop = len(words) - length + 1
    runs, sums = words[:stop], weights[:stop]
    for k in range(1, length):
        runs, sums = combine(runs, words[k : stop + k]), sums + weights[k : stop + k]
    runs, first = np.unique(runs, return_index=True)
    return runs, sums[first]


def node_hash(held: np.ndarray) -> np.uint64:
    """One number for a whole set; 0 for the empty set."""
    return mix(np.sum(mix(held + np.uint64(len(held))), keepdims=True))[0] if len(held) else np.uint64(0)


def _longs(values: list[np.uint64]) -> pa.Array:
    return pa.array(np.array(values, np.uint64).view(np.int64))


def _lists(arrays: list[np.ndarray]) -> pa.Array:
    ends = np.cumsum([0, *map(len, arrays)])
    values = np.concatenate([np.zeros(0, np.uint64), *arrays]).view(np.int64)
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(values))


def frequencies(texts: DataFrame, length: int) -> tuple[np.ndarray, np.ndarray]:
    """How often the corpus has each word, and how many texts have each shingle, by hash slot.

    Counted over all documents in two tables of fixed size.  Hashes that share a
    slot share a count, which only affects the order and never the result.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(2 * SLOTS, np.int64)
        for batch in batches:
            for first, last, words, ends in hashed_texts(batch.column(0)):
                sets = [shingle_set(words[ends[k] : ends[k + 1]], length)[0] for k in range(last - first)]
                for held, start in ((words, 0), (np.concatenate(sets), SLOTS)):
                    total[start : start + SLOTS] += np.bincount(held % np.uint64(SLOTS), minlength=SLOTS)
        kind = np.uint16 if total.max(initial=0) < 1 << 16 else np.int64
        parts = [zlib.compress(part.astype(kind).tobytes(), 1) for part in total.reshape(-1, SLICE)]
        yield pa.record_batch([pa.array(np.arange(len(parts))), pa.array(parts, pa.binary())], ["part", "counts"])

    def add(key: tuple, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(SLICE, np.int64)
        for batch in batches:
            for cell in batch["counts"]:
                held = zlib.decompress(cell.as_py())
                total += np.frombuffer(held, np.uint16 if len(held) == 2 * SLICE else np.int64)
        yield pa.record_batch([pa.array([key[0].as_py()]), pa.array([total.tobytes()], pa.binary())], ["part", "counts"])

    parts = texts.select("text").mapInArrow(count, "part long, counts binary").groupBy("part").applyInArrow(add, "part long, counts binary")
    total = np.zeros((2 * SLOTS // SLICE, SLICE), np.int64)
    for row in parts.collect():
        total[row.part] = np.frombuffer(bytes(row.counts), np.int64)
    return total.ravel()[:SLOTS], total.ravel()[SLOTS:]


def _prefixes(texts: DataFrame, length: int, percent: int) -> DataFrame:
    """(id, n, node, prefix): set size, hash of the set, and its rarest shingles in order.

    Shingles of rare words come first.  Those that far more texts share than
    chance puts into one slot, such as passages copied from text to text, come
    last, the most frequent at the very end.
    """
    words, shingles = frequencies(texts, length)
    usual = np.median(shingles)
    usual += 2 * np.sqrt(usual) + 2
    common = np.where(shingles > usual, np.log2(np.maximum(shingles, 1)).astype(np.int64) + 1, 0).astype(np.uint8)
    tables = texts.sparkSession.sparkContext.broadcast((np.log(words + 1.0).astype(np.float32), common))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weight, common = tables.value
        for batch in batches:
            sizes, nodes, prefixes = [], [], []
            for first, last, words, ends in hashed_texts(batch.column(1)):
                weights = np.round(weight[words % np.uint64(SLOTS)], 3)
                for k in range(last - first):
                    own = slice(ends[k], ends[k + 1])
                    held, rarity = shingle_set(words[own], length, weights[own])
                    order = np.lexsort((held, rarity, common[held % np.uint64(SLOTS)]))
                    sizes.append(len(held))
                    nodes.append(node_hash(held))
                    prefixes.append(held[order[: len(held) + (-percent * len(held) // 100) + 1]])
            yield pa.record_batch([batch.column(0), pa.array(sizes, pa.int64()), _longs(nodes), _lists(prefixes)], ["id", "n", "node", "prefix"])

    kind = texts.schema["id"].dataType.simpleString()
    return texts.select("id", "text").mapInArrow(cut, f"id {kind}, n long, node long, prefix array<long>")


def _full_sets(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for first, last, words, ends in hashed_texts(batch.column(0)):
            sets = [shingle_set(words[ends[k] : ends[k + 1]], length)[0] for k in range(last - first)]
            yield pa.record_batch([_longs([node_hash(held) for held in sets]), _lists(sets)], ["node", "held"])


def _sets_of(wanted: DataFrame, texts: DataFrame, length: int) -> DataFrame:
    """(node, held): the full sets of the nodes whose ``least_id`` is listed, and perhaps of others; rows may repeat."""
    wanted = stored(wanted.select(F.col("least_id").alias("wanted")).distinct(), "wanted")
    sets = texts.join(wanted, F.col("id").eqNullSafe(F.col("wanted")), "left_semi").select("text")
    return sets.mapInArrow(lambda batches: _full_sets(batches, length), "node long, held array<long>")


def _links(pairs: DataFrame, nodes: DataFrame, texts: DataFrame, length: int, percent: int) -> DataFrame:
    """The pairs (a, b) of nodes whose full sets reach the threshold."""
    pairs = stored(pairs.select("a", "b").distinct(), "pairs")
    wanted = pairs.select(F.explode(F.array("a", "b")).alias("node")).distinct()
    sets = stored(_sets_of(nodes.join(wanted, "node"), texts, length), "sets")
    sides = [sets.select(F.col("node").alias(c), F.col("held").alias(f"held_{c}")) for c in "ab"]
    shared = F.size(F.array_intersect("held_a", "held_b"))
    full = pairs.join(sides[0], "a").join(sides[1], "b").select("a", "b", shared.alias("shared"), (F.size("held_a") + F.size("held_b")).alias("total"))
    return stored(full.where((100 + percent) * F.col("shared") >= percent * F.col("total")).select("a", "b"), "links")


def shared_counts(left: list[np.ndarray], right: list[np.ndarray], columns: int = 4096) -> np.ndarray:
    """How many elements each set of ``left`` shares with each of ``right``."""
    sides = []
    for held in (left, right):
        sides.append((np.concatenate(held), np.repeat(np.arange(len(held)), [len(x) for x in held])))
    common = np.intersect1d(*(values for values, _ in sides))
    total = np.zeros((len(left), len(right)), np.float32)
    for low in range(0, len(common), columns):
        part = common[low : low + columns]
        tables = []
        for (values, owner), held in zip(sides, (left, right), strict=True):
            at = np.minimum(np.searchsorted(part, values), len(part) - 1)
            hit = part[at] == values
            tables.append(np.zeros((len(held), len(part)), np.float32))
            tables[-1][owner[hit], at[hit]] = 1
        total += tables[0] @ tables[1].T
    return total


def _linked_copies(members: DataFrame, texts: DataFrame, length: int, percent: int) -> DataFrame:
    """(node, linked): how many documents have another set that links with the node's.

    ``members`` are (node, least_id, class, copies).  A class is dealt into
    blocks of about ``BLOCK_SETS`` sets and ``BLOCK_SHINGLES`` shingles at most.
    """
    sizes = members.groupBy("class").agg(F.count("*").alias("nodes"), F.sum("n").alias("shingles")).where("nodes > 1")
    blocks = F.ceil(F.greatest(F.col("nodes") / BLOCK_SETS, F.col("shingles") / BLOCK_SHINGLES))
    members = stored(members.join(sizes.select("class", blocks.alias("blocks")), "class"), "linked-members")
    sets = _sets_of(members, texts, length).dropDuplicates(["node"])
    block = F.pmod(F.xxhash64("node"), "blocks")
    dealt = members.join(sets, "node").select("node", "class", "copies", "held", block.alias("block"), F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)).alias("other"))
    dealt = dealt.withColumns({"low": F.least("block", "other"), "high": F.greatest("block", "other")}).drop("other")

    def compare(key: tuple, table: pa.Table) -> pa.Table:
        table = table.combine_chunks()
        held = [np.asarray(x.values) for x in table["held"]]
        block, copies = table["block"].to_numpy(), table["copies"].to_numpy().astype(np.float64)
        rows = [np.flatnonzero(block == key[k].as_py()) for k in (1, 2)]
        linked = np.zeros(len(held))
        if all(map(len, rows)):
            shared = shared_counts(*([held[k] for k in own] for own in rows)).astype(np.int64)
            size = np.array([len(x) for x in held])
            link = (100 + percent) * shared >= percent * (size[rows[0]][:, None] + size[rows[1]][None, :])
            link &= rows[0][:, None] != rows[1][None, :]
            linked[rows[0]] = link @ copies[rows[1]]
            if key[1] != key[2]:
                linked[rows[1]] = copies[rows[0]] @ link
        return pa.table({"node": table["node"], "linked": linked.astype(np.int64)})

    return dealt.groupBy("class", "low", "high").applyInArrow(compare, "node long, linked long").groupBy("node").agg(F.sum("linked").alias("linked"))


def _close_groups(pairs: DataFrame, groups: DataFrame, percent: int) -> DataFrame:
    """The pairs (group_a, group_b) whose prefixes share enough for their members to link.

    Of two prefixes, the one that ends first in the global order holds all that
    its part of the set shares with the other set.  Two sets therefore share at
    most what their prefixes do, plus what one of them has after its prefix.
    """
    pairs = stored(pairs.distinct(), "group-pairs")
    for c in "ab":
        side = groups.select(F.col("group").alias(f"group_{c}"), F.col("n").alias(f"n_{c}"), F.col("prefix").alias(f"prefix_{c}"))
        pairs = pairs.join(side, f"group_{c}")
    rest = F.greatest(F.col("n_a") - F.size("prefix_a"), F.col("n_b") - F.size("prefix_b"))
    most_shared = F.size(F.array_intersect("prefix_a", "prefix_b")) + rest
    return pairs.where((100 + percent) * most_shared >= percent * (F.col("n_a") + F.col("n_b"))).select("group_a", "group_b")


def near_duplicates(docs: DataFrame, *, id_column: str = "doc_id", text_column: str = "text", shingle_words: int = 5, percent: int = 80, count_links: bool = True) -> DataFrame:
    """One row per document: its id, ``n_shingles``, ``component_id`` and ``n_links``.

    ``component_id`` is the smallest id that links reach from the document,
    itself included; a link needs ``100 * shared >= percent * union``.  Texts
    without words, and NULL texts, have no shingles and link with nothing.
    ``n_links`` is the number of other rows that the document links with; its
    column is left out where ``count_links`` is false, which spares that work.
    Repeated rows stay repeated rows, and rows without id take part but never
    name a class of rows that have one.  Other columns are ignored.
    """
    texts = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    rows = stored(_prefixes(texts, shingle_words, percent), "prefixes")
    keys = ["n", "prefix_hash", "rarest"]
    sets = rows.where("n > 0").select("*", F.xxhash64("prefix").alias("prefix_hash"), F.col("prefix")[0].alias("rarest"))
    nodes = sets.groupBy("node").agg(F.min("id").alias("least_id"), F.count("*").alias("copies"), *(F.max(c).alias(c) for c in keys))
    nodes = stored(nodes, "nodes")
    groups = stored(sets.groupBy(*keys).agg(F.min("node").alias("group"), F.max("node").alias("other"), F.any_value("prefix").alias("prefix")), "groups")
    postings = groups.select("group", "n", F.posexplode("prefix").alias("position", "shingle"))
    met = postings.groupBy("shingle").agg(F.count("*").alias("groups")).where("groups > 1").select("shingle")
    postings = stored(postings.join(stored(met, "met"), "shingle"), "postings")
    centre = postings.groupBy("shingle").agg(F.min(F.struct("position", "group", "n")).alias("centre"))

    # All nodes that could have a link, with their group.
    meeting = postings.select("group").union(groups.where("group <> other").select("group")).distinct()
    members = nodes.join(groups.join(meeting, "group").select("group", *keys), keys).select("node", "group")
    members = stored(members, "members")

    def may_link(n: str, position: str, other_n: str, other_position: str) -> F.Column:
        n, position, other_n, other_position = map(F.col, (n, position, other_n, other_position))
        most_shared = F.least(n - position, other_n - other_position)
        return (100 + percent) * most_shared >= percent * (n + other_n)

    # First pass: each group against the central group of each shingle, and members of a group against one of them.
    near = postings.join(centre, "shingle").where("group <> centre.group").where(may_link("n", "position", "centre.n", "centre.position"))
    near = _close_groups(near.select(F.col("group").alias("group_a"), F.col("centre.group").alias("group_b")), groups, percent)
    near = near.select(F.col("group_a").alias("group"), F.col("group_b").alias("b"))
    pairs = members.join(near, "group").select(F.col("node").alias("a"), "b")
    pairs = pairs.union(members.where("node <> group").select(F.col("node").alias("a"), F.col("group").alias("b")))
    links = _links(pairs, nodes, texts, shingle_words, percent)
    joined = stored(connected_components(links), "classes")

    # Second pass: what shares a shingle or a group but is still in different classes.
    members = members.join(joined, "node", "left").select("node", "group", F.coalesce("component", "node").alias("class"))
    members = stored(members, "members")
    spans = members.groupBy("group").agg(F.min("class").alias("low"), F.max("class").alias("high"))
    open_postings = postings.join(spans, "group")
    apart = open_postings.groupBy("shingle").agg(F.min("low").alias("least"), F.max("high").alias("most")).where("least <> most")
    open_postings = stored(open_postings.join(apart.select("shingle"), "shingle"), "postings")
    left, right = open_postings.alias("x"), open_postings.alias("y")
    met = (F.col("x.shingle") == F.col("y.shingle")) & (F.col("x.group") < F.col("y.group"))
    one_class = (F.col("x.low") == F.col("y.high")) & (F.col("x.high") == F.col("y.low"))
    group_pairs = left.join(right, met & ~one_class & may_link("x.n", "x.position", "y.n", "y.position"))
    group_pairs = group_pairs.select(F.col("x.group").alias("group_a"), F.col("y.group").alias("group_b"))
    group_pairs = _close_groups(group_pairs, groups, percent)
    within = spans.where("low <> high").select(F.col("group").alias("group_a"), F.col("group").alias("group_b"))
    a, b = (members.select(F.col("node").alias(c), F.col("group").alias(f"group_{c}"), F.col("class").alias(f"class_{c}")) for c in "ab")
    pairs = group_pairs.union(within).join(a, "group_a").join(b, "group_b").where("class_a <> class_b and (group_a <> group_b or a < b)")
    links = links.union(_links(pairs, nodes, texts, shingle_words, percent))
    classes = connected_components(links)

    named = nodes.join(classes, "node", "left").select("node", "least_id", "copies", "n", F.coalesce("component", "node").alias("class"))
    named = stored(named, "named")
    least = named.groupBy("class").agg(F.min("least_id").alias("component_id"))
    found = named.join(least, "class").select("node", "component_id", "copies")
    if count_links:
        linked = _linked_copies(named, texts, shingle_words, percent)
        found = found.join(linked, "node", "left").withColumn("n_links", F.col("copies") - 1 + F.coalesce("linked", F.lit(0)))
    found = stored(found.drop("copies", "linked"), "found")
    out = rows.select("id", "n", F.when(F.col("n") > 0, F.col("node")).alias("node")).join(found, "node", "left")
    own = F.when(F.col("n") > 0, F.col("component_id")).otherwise(F.col("id"))
    links = [F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links")] if count_links else []
    return out.select(F.col("id").alias(id_column), F.col("n").alias("n_shingles"), own.alias("component_id"), *links)


def one_of_each(docs: DataFrame, *, id_column: str = "doc_id", text_column: str = "text", **options: object) -> DataFrame:
    """The rows that stay when each class keeps only one document.

    That is the one with the smallest id, rows without id coming last; a hash
    of the text decides between equal ids, so different texts may share an id.
    Of repeated rows one stays.  Rows with neither id nor words all stay.
    """
    key = F.struct(F.col(id_column).isNull().alias("unnamed"), F.col(id_column).alias("id"), F.xxhash64(F.coalesce(text_column, F.lit(""))).alias("text_hash"))
    keyed = docs.select(*(F.col(f"`{c}`").alias(f"input_{k}") for k, c in enumerate(docs.columns)), key.alias("_key"))
    classes = near_duplicates(keyed, id_column="_key", text_column=f"input_{docs.columns.index(text_column)}", count_links=False, **options)
    chosen = classes.where(F.col("_key") == F.col("component_id")).groupBy("_key").agg(F.count("*").alias("rows"), F.max("n_shingles").alias("n"))
    chosen = stored(chosen.select("_key", ((F.col("rows") > 1) & ((F.col("n") > 0) | ~F.col("_key.unnamed"))).alias("repeated")), "representatives")
    kept = keyed.join(chosen.where("not repeated"), "_key", "left_semi")
    repeated = chosen.where("repeated")
    if not repeated.isEmpty():
        kept = kept.union(keyed.join(repeated, "_key", "left_semi").dropDuplicates(["_key"]))
    return kept.drop("_key").toDF(*docs.columns)
