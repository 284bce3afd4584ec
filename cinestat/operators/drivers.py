"""What goes with higher returns when all known facts of a film are weighed together."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cinestat.functions.text import comma_tokens

DRIVERS = "factor string, level string, films long, effect double, alone double"


def film_levels(clean: DataFrame) -> DataFrame:
    """(y, z, levels) of each priced film with revenue: log return, log budget and all its levels.

    A film is one record of title, year, rating, budget and revenue, so repeated
    rows and co-productions count once; it has the levels of any of its rows.
    """

    def of(factor: str, level: Column) -> Column:
        return F.struct(F.lit(factor).alias("factor"), level.alias("level"))

    single = F.array(of("language", F.col("language")), of("country", F.col("country")), of("decade", F.col("decade").cast("string")))
    levels = F.concat(F.transform(comma_tokens("genres"), lambda g: of("genre", g)), single)
    priced = clean.filter("title IS NOT NULL AND has_financials AND revenue > 0").withColumn("levels", levels)
    films = priced.groupBy("title", "release_year", "vote_average", "budget", "revenue").agg(
        F.array_distinct(F.flatten(F.collect_set("levels"))).alias("levels"))
    return films.select(F.log(F.col("revenue") / F.col("budget")).alias("y"), F.log("budget").alias("z"),
                        F.filter("levels", lambda x: x["level"] != "").alias("levels"))


def return_drivers(films: DataFrame, min_films: int = 15) -> DataFrame:
    """Effect of each level, and of the budget, on the log return of the ``film_levels``.

    A ridge regression with a free base.  Spark counts how often two levels meet
    in a film; the equations have one row per level that enough films share, so
    solving them does not depend on the number of films.  ``alone`` is the plain
    difference of the level's mean to that of all films.
    """
    spark = films.sparkSession
    n, y, z, yz, zz = films.agg(F.count("y"), F.sum("y"), F.sum("z"), F.sum(F.col("y") * F.col("z")), F.sum(F.col("z") ** 2)).first()
    if not n:
        return spark.createDataFrame([], DRIVERS)
    kept = films.select("y", "z", F.explode("levels").alias("a")).groupBy("a").agg(
        F.count("y").alias("films"), F.sum("y").alias("y"), F.sum("z").alias("z")).filter(F.col("films") >= min_films)
    rows = sorted(kept.collect(), key=lambda r: r.a)
    met = films.select("levels", F.explode("levels").alias("a")).select("a", F.explode("levels").alias("b")).groupBy("a", "b").count()
    names = kept.select("a")
    met = met.join(names, "a", "left_semi").join(names.withColumnRenamed("a", "b"), "b", "left_semi").collect()

    place = {tuple(r.a): k for k, r in enumerate(rows, 1)}
    sums = np.zeros((len(rows) + 2, len(rows) + 2))
    for r in met:
        sums[place[tuple(r.a)], place[tuple(r.b)]] = r["count"]
    sums[0] = sums[:, 0] = [n, *(r.films for r in rows), z]
    sums[-1] = sums[:, -1] = [z, *(r.z for r in rows), zz]
    penalty = np.diag([0.0, *np.ones(len(rows) + 1)])
    effects = np.linalg.solve(sums + penalty, [y, *(r.y for r in rows), yz]).tolist()
    found = [(*r.a, r.films, effect, r.y / r.films - y / n) for r, effect in zip(rows, effects[1:])]
    return spark.createDataFrame([*found, ("budget", "log", n, effects[-1], None)], DRIVERS)
