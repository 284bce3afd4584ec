"""Quality rules: a text must look like its language does across the corpus.

Each text has two histograms: of its characters over classes, and of its words
over the common words of its language.  Their Jensen-Shannon distances to the
language's own histograms, taken over all documents, decide.  Plain counts
(length, symbols, repeated lines and word runs) come first.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cinestat.llm.native import SPACES, bind, word_array
from cinestat.llm.storage import stored

# The most frequent words of each language, as they stand in running text.
COMMON_WORDS = {
    "en": ("the", "of", "and", "to", "in", "a", "is", "that", "for", "on", "with", "as"),
    "fr": ("de", "la", "le", "et", "les", "des", "en", "un", "une", "du", "que", "est"),
    "de": ("der", "die", "und", "in", "den", "von", "zu", "das", "mit", "ist", "des", "nicht"),
    "es": ("de", "la", "que", "el", "en", "y", "a", "los", "del", "se", "las", "por"),
}
SYMBOLS = "[#*$%&|<>]"


def removed_length(text: Column, pattern: str) -> Column:
    """Number of characters in runs of ``pattern``."""
    return F.length(text) - F.length(F.regexp_replace(text, pattern + "+", ""))


def repeated_word_count(words: Column) -> Column:
    """Words that lie in a three-word window found twice or more in the text."""

    def windows(hashes: Column) -> Column:
        starts = F.sequence(F.lit(0), F.size(hashes) - 3)
        return F.transform(starts, lambda k: F.xxhash64(F.get(hashes, k), F.get(hashes, k + 1), F.get(hashes, k + 2)))

    def repeated_starts(in_order: Column) -> Column:
        same = lambda window, k: F.coalesce(F.get(in_order, k).key == window.key, F.lit(False))
        again = F.filter(in_order, lambda window, k: same(window, k - 1) | same(window, k + 1))
        return F.array_sort(F.transform(again, lambda window: window.start))

    def covered(keys: Column) -> Column:
        in_order = F.sort_array(F.transform(keys, lambda key, k: F.struct(key.alias("key"), k.alias("start"))))
        # Each window adds the words that the one before it has not reached.
        begin = F.struct(F.lit(0).alias("n"), F.lit(0).alias("end"))
        add = lambda a, start: F.struct((a.n + 3 - F.greatest(a.end - start, F.lit(0))).alias("n"), (start + 3).alias("end"))
        return F.aggregate(bind(in_order, repeated_starts), begin, add, lambda a: a.n)

    def count(keys: Column) -> Column:
        return F.when(F.size(F.array_distinct(keys)) < F.size(keys), covered(keys)).otherwise(0)

    hashes = F.transform(words, lambda w: F.xxhash64(w))
    return bind(hashes, lambda h: F.when(F.size(h) > 3, bind(windows(h), count)).otherwise(0)).cast("long")


def measures(text: Column, words: Column, language: Column) -> Column:
    """The plain counts of one text and its two histograms; a NULL text is empty."""
    text = F.coalesce(text, F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: F.btrim(line, F.lit(SPACES)) != "")
    word_chars = F.aggregate(words, F.lit(0), lambda n, w: n + F.length(w))
    symbols = removed_length(text, SYMBOLS)
    classes = [F.length(text) - word_chars, symbols, removed_length(text, r"\p{Lu}"), removed_length(text, "[.,;:?!]")]
    return F.struct(
        F.size(words).cast("long").alias("n_words"),
        word_chars.cast("long").alias("word_chars"),
        symbols.cast("long").alias("n_symbols"),
        bind(lines, lambda held: F.size(held) - F.size(F.array_distinct(held))).cast("long").alias("n_dup_lines"),
        repeated_word_count(words).alias("n_repeat_words"),
        shares(F.array(*classes), F.length(text)).alias("characters"),
        common_word_shares(words, language).alias("words"),
    )


def shares(counts: Column, total: Column) -> Column:
    """Counts as shares of a total, with the part they leave open last."""
    parts = F.transform(counts, lambda n: F.coalesce(F.try_divide(n, total), F.lit(0.0)))
    return bind(parts, lambda p: F.concat(p, F.array(1 - F.aggregate(p, F.lit(0.0), lambda a, x: a + x))))


def common_word_shares(words: Column, language: Column) -> Column:
    """The shares of a language's common words among all words; NULL for an unlisted language."""

    def count(common: tuple[str, ...]) -> Column:
        held = F.filter(words, lambda w: w.isin(*common))
        return bind(held, lambda h: shares(F.array(*(F.size(F.filter(h, lambda w: w == c)) for c in common)), F.size(words)))

    return F.coalesce(*(F.when(language == name, count(common)) for name, common in COMMON_WORDS.items()))


def distance(left: Column, right: Column) -> Column:
    """Jensen-Shannon distance (0 to 1) of two histograms given as shares."""

    def part(x: Column, y: Column) -> Column:
        return F.when(x > 0, x * F.log2(2 * x / (x + y))).otherwise(0.0)

    parts = F.zip_with(left, right, lambda x, y: part(x, y) + part(y, x))
    return F.aggregate(parts, F.lit(0.0), lambda a, x: a + x, lambda a: F.sqrt(F.greatest(a, F.lit(0.0)) / 2))


def language_references(measured: DataFrame, min_words: int) -> DataFrame:
    """Per language the mean histograms of all its texts that are long enough."""
    sizes = {"characters": 5, "words": 1 + max(map(len, COMMON_WORDS.values()))}
    means = [F.array(*(F.avg(F.get(F.col(f"_found.{name}"), F.lit(k))) for k in range(n))).alias(f"_{name}") for name, n in sizes.items()]
    return measured.where(F.col("_found.n_words") >= min_words).groupBy("_language").agg(*means)


def judge(
    docs: DataFrame,
    *,
    text_column: str = "text",
    language_column: str = "lang",
    keep: list[str] | None = None,
    min_words: int = 50,
    max_repeat_percent: int = 50,
    max_character_distance: float = 0.17,
    max_word_distance: float = 0.3,
) -> DataFrame:
    """Per row the ``keep`` columns (all by default), counts, distances and verdict.

    ``base_failed`` marks texts with fewer than ``min_words`` words, or with
    more than ``max_repeat_percent`` of their words in repeated three-word
    windows.  Of the others, those are ``kept`` whose distances stay within the
    limits.  Texts under ``min_words`` are too short for a histogram and have
    no distance, nor have texts of unlisted languages a word distance.  NULL
    texts count as empty, NULL is a language of its own, and columns of the
    added names are replaced.
    """
    text, language = F.col(text_column), F.col(language_column)
    found = bind(word_array(text), lambda words: measures(text, words, language))
    keep = docs.columns if keep is None else keep
    own = {c: f"input_{k}" for k, c in enumerate(keep)}
    measured = stored(docs.select(*(F.col(f"`{c}`").alias(name) for c, name in own.items()), language.alias("_language"), found.alias("_found")), "measured")
    reference = stored(language_references(measured, min_words).withColumnRenamed("_language", "_reference"), "references")
    rows = measured.join(reference, F.col("_language").eqNullSafe(F.col("_reference")), "left")
    long_enough = F.col("_found.n_words") >= min_words
    added = {name: F.col(f"_found.{name}") for name in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")}
    added |= {f"{name}_distance": F.when(long_enough, distance(F.col(f"_found.{of}"), F.col(f"_{of}"))) for name, of in (("character", "characters"), ("word", "words"))}
    added["base_failed"] = ~long_enough | (100 * added["n_repeat_words"] > max_repeat_percent * added["n_words"])
    near = (added["character_distance"] <= max_character_distance) & (F.coalesce(added["word_distance"], F.lit(0.0)) <= max_word_distance)
    added["kept"] = ~added["base_failed"] & near
    return rows.select(*(F.col(name).alias(c) for c, name in own.items() if c not in added), *(value.alias(name) for name, value in added.items()))
