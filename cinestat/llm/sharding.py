"""Reproducible shuffle of a corpus into equal shards.

Rows are numbered in id order, and a Feistel network permutes the numbers.
Each row's place follows from its number and the row count alone: shard and
slot are the permuted number's remainder and quotient.  Nothing is drawn at
random and nothing is sorted by a random key.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinestat.llm.ordering import row_numbers
from cinestat.llm.storage import stored
from cinestat.llm.words import mix

ROUNDS = 6


def permute(numbers: np.ndarray, total: int, seed: int = 0) -> np.ndarray:
    """A permutation of 0 to ``total - 1``, applied to some of these numbers.

    The network permutes a power of four that is at least ``total``; numbers
    that leave the range go through it again until they are back inside.
    """
    half = np.uint64(max(1, (max(total - 1, 1).bit_length() + 1) // 2))
    low = (np.uint64(1) << half) - np.uint64(1)
    keys = mix(np.arange(1, ROUNDS + 1, dtype=np.uint64) + np.uint64(seed << 8))
    out = np.asarray(numbers, np.uint64).copy()
    walking = np.arange(len(out))
    while len(walking):
        left, right = out[walking] >> half, out[walking] & low
        for key in keys:
            left, right = right, left ^ (mix(right + key) & low)
        out[walking] = (left << half) | right
        walking = walking[out[walking] >= total]
    return out.astype(np.int64)


def shard_rows(docs: DataFrame, *, shards: int = 16, seed: int = 0, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Per row its id, ``size``, ``text_crc32``, ``shard`` and ``slot``.

    Row counts of the shards differ by at most one, and slots run from 0
    without gaps.  ``size`` is the text's UTF-8 bytes plus one; NULL counts as
    empty.  Repeated rows get places of their own; NULL ids are numbered first.
    """
    text = F.coalesce(text_column, F.lit(""))
    rows = docs.select(id_column, (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"))
    numbered = stored(row_numbers(rows, id_column, "text_crc32", "size"), "row-numbers")
    total = numbered.count()

    @F.pandas_udf("long")
    def place(numbers: pd.Series) -> pd.Series:
        return pd.Series(permute(numbers.to_numpy(), total, seed))

    placed = numbered.withColumn("place", place("row_number"))
    return placed.select(id_column, "size", "text_crc32", (F.col("place") % shards).cast("int").alias("shard"), F.floor(F.col("place") / shards).alias("slot"))
