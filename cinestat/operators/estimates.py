"""Revenue estimates from facts known before a film's release.

A ridge regression explains the logarithm of revenue over budget.  One pass over
the films sums all products of features per fold; every model, and the choice of
its penalty, is then solved from these sums, whose size does not depend on the
number of films.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cinestat.functions.text import comma_tokens

FOLDS = 10
BUCKETS = 96
PENALTIES = (3.0, 10.0, 30.0, 100.0, 300.0, 1e3, 1e4, 1e9)
FREE = 2  # leading features without a penalty: the base and the budget
LARGEST = 700.0  # exp() stays finite below this


def _features() -> Column:
    """Numbers of the hashed name buckets that a film belongs to."""
    named = [F.transform(comma_tokens("genres"), lambda t: F.concat(F.lit("genre "), t)),
             F.array(*(F.concat(F.lit(f"{c} "), F.coalesce(F.col(c).cast("string"), F.lit(""))) for c in ("language", "country", "director", "decade")))]
    return F.array_distinct(F.transform(F.concat(*named), lambda t: F.pmod(F.xxhash64(t), F.lit(BUCKETS)).cast("int")))


def _design(films: pd.DataFrame) -> np.ndarray:
    """Feature rows: base, logarithm of the budget around a million, and name buckets."""
    rows = np.zeros((len(films), FREE + BUCKETS))
    rows[:, 0] = 1.0
    rows[:, 1] = np.log(films["budget"]) - np.log(1e6)
    lengths = films["buckets"].map(len)
    if lengths.sum():
        rows[np.repeat(np.arange(len(films)), lengths), FREE + np.concatenate(films["buckets"].to_list())] = 1.0
    return rows


def _solved(sums: np.ndarray, penalty: float) -> np.ndarray:
    """Weights from summed products, whose last row and column belong to the target."""
    ridge = np.full(len(sums) - 1, penalty)
    ridge[:FREE] = 1e-6
    return np.linalg.solve(sums[:-1, :-1] + np.diag(ridge), sums[:-1, -1])


def _squares(sums: np.ndarray, weights: np.ndarray) -> float:
    """Squared errors of a model over the rows behind the sums."""
    ends = np.append(weights, -1.0)
    return float(ends @ sums @ ends)


def fold_models(sums: np.ndarray) -> np.ndarray:
    """For each fold, weights learned from the other folds alone.

    The penalty that serves a fold best is found by leaving out each of the
    others in turn, so the fold has no say in that either.
    """
    total, models = sums.sum(axis=0), []
    for fold in range(len(sums)):
        known, others = total - sums[fold], np.delete(sums, fold, axis=0)
        errors = [sum(_squares(s, _solved(known - s, penalty)) for s in others) for penalty in PENALTIES]
        models.append(_solved(known, PENALTIES[int(np.argmin(errors))]))
    return np.array(models)


def estimated_films(clean: DataFrame) -> DataFrame:
    """One row per exact title with a trusted budget and some revenue."""
    priced = clean.filter("title IS NOT NULL AND has_financials AND revenue > 0")
    first = F.min_by(F.struct("budget", "revenue", "genres", "language", "country", "director", "decade"),
                     F.struct("show_id", "country_pos", "budget", "revenue", "genres", "language", "director", "decade"))
    return priced.groupBy("title").agg(first.alias("film")).select("title", "film.*")


def revenue_estimate(films: DataFrame) -> DataFrame:
    """Budget, revenue and estimated revenue of each of the ``estimated_films``.

    A film's fold follows from its title.  Its estimate comes from the other
    folds, so it does not depend on the film's own revenue.  Without any other
    film the estimate is the budget.
    """
    films = films.select(
        "title", "budget", "revenue", _features().alias("buckets"), F.pmod(F.xxhash64("title"), F.lit(FOLDS)).cast("int").alias("fold"))
    size = FREE + BUCKETS + 1

    def add(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sums = np.zeros((FOLDS, size, size))
        for batch in batches:
            rows = np.column_stack([_design(batch), np.log(batch["revenue"] / batch["budget"])])
            for fold in batch["fold"].unique():
                own = rows[batch["fold"] == fold]
                sums[fold] += own.T @ own
        cells = np.flatnonzero(sums)
        yield pd.DataFrame({"cell": cells, "value": sums.ravel()[cells]})

    cells = films.mapInPandas(add, "cell long, value double").groupBy("cell").agg(F.sum("value").alias("value")).toPandas()
    sums = np.zeros(FOLDS * size * size)
    sums[cells["cell"].to_numpy(int)] = cells["value"]
    models = fold_models(sums.reshape(FOLDS, size, size))

    def estimate(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            shown = (_design(batch) * models[batch["fold"].to_numpy()]).sum(axis=1) + np.log(batch["budget"])
            yield batch[["title", "budget", "revenue"]].assign(estimate=np.exp(np.clip(shown, -LARGEST, LARGEST)))

    return films.mapInPandas(estimate, "title string, budget double, revenue double, estimate double")
