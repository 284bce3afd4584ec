"""Themes of the catalogue: titles grouped by their text.

Spherical k-means over the title vectors: every title belongs to the theme whose
centre, the sum of its members' vectors, points most nearly in its direction.
The titles' leading genres are the first grouping.  No pass lowers the summed
similarity, so the themes describe the titles at least as well as genres do.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

THEMES = 20
MOVING_SHARE = 0.002
MAX_PASSES = 100


def first_grouping(vectors: DataFrame, genres: DataFrame, k: int = THEMES) -> DataFrame:
    """``vectors`` with a first ``theme`` (0 to k - 1) from ``genres`` (show_id, title, primary_genre).

    The ``k - 1`` most common genres are a group each, all others the last one.
    Where that gives fewer than ``k`` groups, each is split evenly to fill up.
    """
    rows = vectors.join(genres, ["show_id", "title"])
    place = F.row_number().over(Window.orderBy(F.desc("n"), F.asc("primary_genre"))) - 1
    ranked = rows.groupBy("primary_genre").agg(F.count("*").alias("n")).select("primary_genre", F.least(place, F.lit(k - 1)).alias("group"))
    groups = F.max("group").over(Window.partitionBy()) + 1
    ranked = ranked.withColumn("groups", groups)
    parts = F.floor((F.lit(k - 1) - F.col("group")) / F.col("groups")) + 1
    theme = F.col("group") + F.col("groups") * F.pmod(F.xxhash64("title"), parts)
    same = rows["primary_genre"].eqNullSafe(ranked["primary_genre"])
    return rows.join(ranked, same).select("title", "terms", "weights", theme.cast("int").alias("theme"))


def _cosines(batch: pa.RecordBatch, centres: np.ndarray) -> np.ndarray:
    """Similarity of each title of a batch to each centre (terms x themes, of unit length)."""
    terms, weights = batch["terms"], batch["weights"]
    starts = terms.offsets.to_numpy()[:-1] - terms.offsets[0].as_py()
    return np.add.reduceat(weights.flatten().to_numpy()[:, None] * centres[terms.flatten().to_numpy()], starts)


def _centres(members: DataFrame, size: int, k: int) -> tuple[np.ndarray, int]:
    """Unit-length sums of the members' vectors, one column per theme, and how many members changed their theme.

    At most ``size`` terms times ``k`` themes reach the driver, however many titles there are.
    """
    # The array with the change has one element, so each title counts once.
    moved = F.array((F.col("theme") != F.col("earlier")).cast("int")).alias("moved")
    sums = members.select("theme", F.inline(F.arrays_zip("terms", "weights", moved))).groupBy("theme", "terms").agg(
        F.sum("weights").alias("weight"), F.sum("moved").alias("moved")).toArrow()
    centres = np.zeros((size, k))
    centres[sums["terms"].to_numpy(), sums["theme"].to_numpy()] = sums["weight"].to_numpy()
    return centres / np.maximum(np.linalg.norm(centres, axis=0), 1e-300), pc.sum(sums["moved"]).as_py() or 0


def _placed(vectors: DataFrame, centres: np.ndarray, others: np.ndarray) -> DataFrame:
    """The titles' vectors with their nearest ``theme`` by ``centres``.

    ``earlier`` is the nearest theme by the ``others``, and ``similarity`` that
    to the chosen theme's centre among the others.
    """
    shared = vectors.sparkSession.sparkContext.broadcast((centres, others))
    names = ["title", "terms", "weights"]

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                own, other = (_cosines(batch, held) for held in shared.value)
                theme = own.argmax(axis=1)
                added = [pa.array(x.astype(np.int32)) for x in (theme, other.argmax(axis=1))]
                similarity = pa.array(other[np.arange(len(theme)), theme])
                yield pa.record_batch([*(batch[c] for c in names), *added, similarity], [*names, "theme", "earlier", "similarity"])

    columns = "title string, terms array<int>, weights array<double>, theme int, earlier int, similarity double"
    return vectors.select(*names).mapInArrow(place, columns)


def title_themes(grouped: DataFrame, numbered: DataFrame, k: int = THEMES, n_terms: int = 10) -> tuple[DataFrame, DataFrame]:
    """(title, theme, similarity), and (theme, titles, terms) with each theme's size and most typical terms.

    ``grouped`` comes from ``first_grouping``; store it first, as every pass
    reads it.  Passes end once at most ``MOVING_SHARE`` of the titles change
    their theme.  Themes are numbered from 1.  Without titles both tables are empty.
    """
    size, titles = numbered.count(), grouped.count()
    before = centres = _centres(grouped.withColumn("earlier", F.col("theme")), size, k)[0]
    for turn in range(MAX_PASSES):
        found, moved = _centres(_placed(grouped, centres, before), size, k)
        if turn and moved <= MOVING_SHARE * titles:
            break
        before, centres = centres, found
    placed = _placed(grouped, centres, found).select("title", (F.col("theme") + 1).alias("theme"), F.round("similarity", 12).alias("similarity"))

    top = np.argsort(-found, axis=0, kind="stable")[:n_terms]
    rows = [(theme + 1, rank, int(top[rank, theme])) for theme in range(k) for rank in range(len(top)) if found[top[rank, theme], theme] > 0]
    typical = grouped.sparkSession.createDataFrame(rows, "theme int, rank int, number int").join(numbered, "number")
    typical = typical.groupBy("theme").agg(F.sort_array(F.collect_list(F.struct("rank", "term"))).alias("terms"))
    sizes = placed.groupBy("theme").agg(F.count("*").alias("titles"))
    return placed, sizes.join(typical, "theme").select("theme", "titles", F.col("terms.term").alias("terms"))
