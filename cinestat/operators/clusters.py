"""Groups of similar genres within each scope."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

RESTARTS = 100
SMALL = 1e-12


def standardised(values: np.ndarray) -> np.ndarray:
    """Columns with mean 0 and standard deviation 1; a constant column becomes 0."""
    off = values - values.mean(axis=0)
    spread = off.std(axis=0)
    return np.where(spread > SMALL * np.abs(values).max(axis=0), off / np.where(spread > 0, spread, 1), 0.0)


def k_means(points: np.ndarray, k: int, restarts: int = RESTARTS) -> np.ndarray:
    """Cluster number of each point: the best of many starts, all run side by side.

    Each start draws distant points as centres (k-means++), then assigns and
    averages until no point changes its cluster.
    """
    draw = np.random.default_rng(0)

    def distances(centres: np.ndarray) -> np.ndarray:
        return ((points[None, :, None] - centres[:, None]) ** 2).sum(axis=3)

    centres = points[draw.integers(len(points), size=(restarts, 1))]
    for _ in range(k - 1):
        chance = distances(centres).min(axis=2)
        chance[chance.sum(axis=1) <= SMALL] = 1.0
        steps = chance.cumsum(axis=1)
        chosen = (steps <= draw.random((restarts, 1)) * steps[:, -1:]).sum(axis=1)
        centres = np.concatenate([centres, points[np.minimum(chosen, len(points) - 1)][:, None]], axis=1)
    labels = distances(centres).argmin(axis=2)
    while True:
        members = (labels[:, :, None] == np.arange(k)).astype(float)
        sizes = members.sum(axis=1)[:, :, None]
        means = np.einsum("rnk,nd->rkd", members, points) / np.maximum(sizes, 1)
        apart = distances(np.where(sizes > 0, means, np.inf))
        own = np.take_along_axis(apart, labels[:, :, None], axis=2)[:, :, 0]
        moves = apart.min(axis=2) < own - SMALL
        if not moves.any():
            return labels[own.sum(axis=1).argmin()]
        labels = np.where(moves, apart.argmin(axis=2), labels)


def genre_clusters(genre_stats: DataFrame, k: int = 4) -> DataFrame:
    """Per scope, genres grouped by return and rating, numbered from 1 to at most ``k``.

    A scope's genres are few, so each scope is one group of a single job.  Genres
    without a return are left out, as are scopes with fewer than ``k`` others.
    """

    def group(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("genre", ignore_index=True)
        if len(rows) < k:
            return rows.iloc[:0].assign(cluster=0)
        points = standardised(rows[["avg_roi", "avg_rating"]].to_numpy(float))
        return rows.assign(cluster=k_means(points, k) + 1)

    known = genre_stats.filter("avg_roi IS NOT NULL").select("scope", "genre", "avg_roi", "avg_rating")
    return known.groupBy("scope").applyInPandas(group, "scope string, genre string, avg_roi double, avg_rating double, cluster int")
