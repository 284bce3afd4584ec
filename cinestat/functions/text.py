"""Text column expressions: trimming, token splitting, term matching, slugs."""

from __future__ import annotations

import os
import re
from collections.abc import Callable, Iterable
from itertools import groupby

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode white space at either end (tabs and no-break spaces included);
# Spark's trim only removes ASCII spaces.
_EDGE_WS = r"(?U)^\s+|\s+$"

# Characters that form words for term matching and tokenising.
WORD_CHAR = r"[\p{L}\p{N}_]"

# Tokens of the text index: maximal runs of two or more word characters.
TOKEN_PATTERN = WORD_CHAR + "{2,}"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once per row, however often it is used."""
    return F.transform(F.array(value), use)[0]


def strip_ws(c: Column | str) -> Column:
    """Remove leading and trailing Unicode white space."""
    return F.regexp_replace(_col(c), _EDGE_WS, "")


def comma_tokens(c: Column | str) -> Column:
    """Split a comma-separated list into trimmed tokens; empty tokens stay."""
    return F.transform(F.split(_col(c), ","), strip_ws)


def any_of(terms: Iterable[str]) -> str:
    """Pattern for any of the terms that reads a shared beginning only once.

    At each place of a text the branches differ in their first character, so the
    cost hardly grows with the number of terms.
    """
    terms = sorted(set(terms))
    shared = os.path.commonprefix(terms)
    rest = [t[len(shared):] for t in terms]
    branches = [any_of(own) for _, own in groupby(filter(None, rest), key=lambda t: t[0])]
    if not branches:
        return re.escape(shared)
    return f"{re.escape(shared)}(?:{'|'.join(branches)}){'?' if '' in rest else ''}"


def terms_pattern(terms: list[tuple[str, str]]) -> str | None:
    """One Java regex for (term, match) pairs; None when there are none.

    ``word``: the whole word, any letter case; ``stem``: a word starting with
    the term, any letter case; ``anywhere``: the literal substring.  Word edges
    are string ends or characters other than letters, digits and underscore.
    """
    by_rule: dict[str, list[str]] = {"word": [], "stem": [], "anywhere": []}
    for term, match in terms:
        if match not in by_rule:
            raise ValueError(f"unknown match rule {match!r} for term {term!r}")
        by_rule[match].append(term if match == "anywhere" else term.lower())
    edged = [any_of(by_rule[rule]) + end for rule, end in (("word", f"(?!{WORD_CHAR})"), ("stem", "")) if by_rule[rule]]
    parts = []
    if edged:
        initials = "".join(sorted({re.escape(t[0]) for t in by_rule["word"] + by_rule["stem"]}))
        parts.append(f"(?iu:(?=[{initials}])(?<!{WORD_CHAR})(?:{'|'.join(edged)}))")
    if by_rule["anywhere"]:
        parts.append(any_of(by_rule["anywhere"]))
    return "|".join(parts) or None


def scope_slug(c: Column | str, all_scope: str = "__ALL__") -> Column:
    """File-name slug of a scope: lower case, other characters as ``_``.

    The rollup and scopes that leave an empty slug are called ``global``.
    """
    x = _col(c)
    slug = F.btrim(F.regexp_replace(F.lower(x), r"[^a-z0-9]", "_"), F.lit("_"))
    return F.when((x == all_scope) | (slug == ""), F.lit("global")).otherwise(slug)


def like_escape(c: Column | str) -> Column:
    """Escape backslashes so text can be used as a LIKE pattern body."""
    return F.replace(_col(c), F.lit("\\"), F.lit("\\\\"))
