"""Grouped statistics: regressions, stratified samples, ANOVA and forecasts.

Each operator fits or tests every scope in one job with Spark's regression
aggregates (``regr_*``), so no series is collected to the driver.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cinestat.functions.numeric import clamp, clamp_roi, millions, round_half_even
from cinestat.operators.scopes import top_k, with_scopes

SAMPLE_SEED = 42
BAND_Z = 1.28


def pearson_r(y: Column, x: Column) -> Column:
    """Pearson r as an aggregate; NULL when either side is constant."""
    sxx, syy, sxy = F.regr_sxx(y, x), F.regr_syy(y, x), F.regr_sxy(y, x)
    return F.when((sxx > 0) & (syy > 0), sxy / F.sqrt(sxx * syy))


def line_fit(y: Column, x: Column) -> dict[str, Column]:
    """Least-squares aggregates of y on x over complete pairs."""
    return {
        "n": F.regr_count(y, x),
        "slope": F.regr_slope(y, x),
        "intercept": F.regr_intercept(y, x),
        "r": pearson_r(y, x),
        "sxx": F.regr_sxx(y, x),
        "syy": F.regr_syy(y, x),
        "sxy": F.regr_sxy(y, x),
    }


def revenue_trend(yearly: DataFrame, min_points: int = 3) -> DataFrame:
    """Per scope and year: display means plus a line of rounded revenue on year."""
    shown = yearly.select(
        "scope", "release_year",
        round_half_even(F.coalesce(millions("avg_budget"), F.lit(0.0)), 2).alias("avg_budget_m"),
        round_half_even(F.coalesce(millions("avg_revenue"), F.lit(0.0)), 2).alias("avg_revenue_m"),
        clamp_roi("avg_roi").alias("avg_roi"),
        F.coalesce(round_half_even("avg_rating", 2), F.lit(0.0)).alias("avg_rating"),
    )
    w = Window.partitionBy("scope")
    y, x = F.col("avg_revenue_m"), F.col("release_year").cast("double")
    fit = {k: v.over(w) for k, v in line_fit(y, x).items() if k not in ("r",)}
    fitted = shown.withColumns({f"_{k}": v for k, v in fit.items()})
    fitted = fitted.withColumn("_r", F.when(
        (F.col("_sxx") > 0) & (F.col("_syy") > 0),
        F.col("_sxy") / F.sqrt(F.col("_sxx") * F.col("_syy"))))
    ok = F.col("_n") >= min_points
    return fitted.select(
        "scope", "release_year", "avg_budget_m", "avg_revenue_m", "avg_roi", "avg_rating",
        F.when(ok, round_half_even(F.col("_slope") * x + F.col("_intercept"), 2)).alias("fitted"),
        F.when(ok, round_half_even("_slope", 4)).alias("slope"),
        F.when(ok, round_half_even("_intercept", 4)).alias("intercept"),
        F.when(ok, round_half_even(F.col("_r") * F.col("_r"), 3)).alias("r_squared"),
    )


SAMPLE_FIELDS = ["title", "budget", "revenue", "vote_average", "release_year", "language"]


def budget_revenue_sample_raw(clean: DataFrame, n: int = 400, seed: int = SAMPLE_SEED) -> DataFrame:
    """Per scope, a stratified sample of priced film records with raw amounts.

    Strata are five-year release buckets; each gives ``min(size, max(1, n // k))``
    records for ``k`` strata in the scope.  Records are ordered by a seeded
    hash, so the draw is uniform and repeatable.  The literal bound ``n`` lets
    Spark cut each stratum to ``n`` rows before the shuffle.
    """
    if n < 0:
        raise ValueError("n must be >= 0")
    priced = clean.filter((F.col("budget") > 0) & (F.col("revenue") > 0))
    records = with_scopes(priced.select("country", *SAMPLE_FIELDS)).drop("country").distinct()
    records = records.withColumn("stratum", (F.floor(F.col("release_year") / 5) * 5).cast("int"))
    draw = F.xxhash64(
        F.lit(seed), "title", F.col("budget").cast("string"), F.col("revenue").cast("string"),
        F.col("vote_average").cast("string"), "release_year", "language",
    )
    ranked = top_k(records.withColumn("_draw", draw), ["scope", "stratum"],
                   [F.asc("_draw"), *[F.asc_nulls_first(c) for c in SAMPLE_FIELDS]], max(n, 1), "_rn")
    strata = records.groupBy("scope").agg(F.countDistinct("stratum").alias("_k"))
    quota = F.greatest(F.lit(1), F.floor(F.lit(n) / F.col("_k")))
    return ranked.join(strata, "scope").filter(F.col("_rn") <= quota).drop("_rn", "_k", "_draw")


def budget_revenue_sample(sample_raw: DataFrame) -> DataFrame:
    """Display form of the stratified sample, flagged profitable or not."""
    return sample_raw.select(
        "scope", "stratum", "title",
        round_half_even(millions("budget"), 1).alias("budget_m"),
        round_half_even(millions("revenue"), 1).alias("revenue_m"),
        round_half_even("vote_average", 2).alias("rating"),
        "release_year", "language",
        (F.col("revenue") > F.col("budget")).alias("profitable"),
    )


def budget_revenue_fit(sample_raw: DataFrame, min_points: int = 3) -> DataFrame:
    """Per scope, a line of revenue on budget (unrounded millions) over the sample."""
    fit = line_fit(millions("revenue"), millions("budget"))
    per_scope = sample_raw.groupBy("scope").agg(
        F.count(F.lit(1)).alias("n_points"), *[v.alias(k) for k, v in fit.items()]
    )
    ok = F.col("n_points") >= min_points
    return per_scope.select(
        "scope", "n_points",
        F.when(ok, round_half_even("slope", 4)).alias("slope"),
        F.when(ok, round_half_even("intercept", 4)).alias("intercept"),
        F.when(ok, round_half_even(F.col("r") * F.col("r"), 3)).alias("r_squared"),
    )


def profitable_share(sample: DataFrame) -> DataFrame:
    """Per scope: sampled films earning more than budget, and the largest amount."""
    return sample.groupBy("scope").agg(
        F.count(F.lit(1)).alias("n_points"),
        F.count_if("profitable").alias("n_profitable"),
        F.max(F.greatest("budget_m", "revenue_m")).alias("max_amount_m"),
    ).select(
        "scope", "n_points", "n_profitable",
        round_half_even(F.col("n_profitable") / F.col("n_points") * 100.0, 0).alias("pct_profitable"),
        "max_amount_m",
    )


def f_upper_tail(f: Column, d1: Column, d2: Column) -> Column:
    """Upper-tail probability of the F distribution.

    ``P(F > f) = I_x(d2 / 2, d1 / 2)`` with ``x = d2 / (d2 + d1 f)``; the
    regularised incomplete beta comes from Commons Math, which ships with Spark.
    """
    x = d2 / (d2 + d1 * f)
    beta = F.reflect(
        F.lit("org.apache.commons.math3.special.Beta"), F.lit("regularizedBeta"),
        x.cast("double"), (d2 / 2.0).cast("double"), (d1 / 2.0).cast("double"),
    ).cast("double")
    return F.when(f <= 0, F.lit(1.0)).otherwise(F.greatest(F.lit(0.0), F.least(F.lit(1.0), beta)))


def _ascii_lower(c: Column) -> Column:
    return F.translate(c, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def genre_roi_anova(
    clean: DataFrame,
    genre_stats: DataFrame,
    top_n: int = 6,
    min_count: int = 15,
    min_sample: int = 5,
    roi_limit: float = 999.0,
) -> DataFrame:
    """Per scope, one-way ANOVA of clamped ROI across the most common genres.

    Candidates are the ``top_n`` genres by count (ties by name) with enough
    films.  A film joins the sample of every candidate its genre text contains
    (ASCII case ignored), so samples overlap.  The candidate table holds at
    most ``top_n`` rows per scope.  Films are summed per country and genre text
    first, so the join on the scope only sees these sums and no scope is large.
    """
    cands = top_k(genre_stats.filter(F.col("count") >= min_count), ["scope"],
                  [F.desc("count"), F.asc("genre")], top_n, "cand_rank")
    cand_lists = cands.groupBy("scope").agg(
        F.transform(F.array_sort(F.collect_list(F.struct("cand_rank", "genre"))),
                    lambda s: s["genre"]).alias("candidates")
    )
    films = clean.filter(F.col("roi").isNotNull()).select(
        "country", _ascii_lower(F.col("genres")).alias("_genres"),
        clamp(F.col("roi"), -roi_limit, roi_limit).alias("v"),
    )
    rows = with_scopes(films.groupBy("country", "_genres").agg(
        F.count(F.lit(1)).alias("n"), F.sum("v").alias("s"), F.sum(F.col("v") * F.col("v")).alias("q"),
        F.min("v").alias("low"), F.max("v").alias("high")))
    targets = cands.select(F.col("scope").alias("_cs"), "genre", _ascii_lower(F.col("genre")).alias("_g"))
    samples = rows.join(
        targets, (F.col("scope") == F.col("_cs")) & F.col("_genres").contains(F.col("_g"))
    )
    ni, mean = F.sum("n"), F.sum("s") / F.sum("n")
    # Equal values have no variance at all, which rounding of the sums could hide.
    variance = F.when(F.min("low") == F.max("high"), F.lit(0.0)).otherwise(
        F.greatest(F.sum("q") / ni - mean * mean, F.lit(0.0)))
    groups = samples.groupBy("scope", "genre").agg(
        ni.alias("ni"), mean.alias("mi"), variance.alias("vi")
    ).filter(F.col("ni") >= min_sample)
    tested = groups.groupBy("scope").agg(
        F.count(F.lit(1)).alias("k"),
        F.sum("ni").alias("N"),
        F.sum(F.col("ni") * F.col("mi")).alias("_sum"),
        F.collect_list(F.struct("ni", "mi")).alias("_groups"),
        F.sum(F.col("ni") * F.col("vi")).alias("ssw"),
    )
    grand = F.col("_sum") / F.col("N")
    ssb = F.aggregate(
        "_groups", F.lit(0.0),
        lambda acc, g: acc + g["ni"] * (g["mi"] - grand) * (g["mi"] - grand),
    )
    d1 = (F.col("k") - 1).cast("double")
    d2 = (F.col("N") - F.col("k")).cast("double")
    f = (ssb / d1) / (F.col("ssw") / d2)
    valid = (F.col("k") >= 2) & (F.col("ssw") > 0) & (d2 > 0)
    stats = tested.select(
        "scope", F.col("k").cast("int").alias("n_tested"),
        F.when(valid, f).alias("_f"), d1.alias("_d1"), d2.alias("_d2"),
    ).withColumn("_p", F.when(F.col("_f").isNotNull(),
                              f_upper_tail(F.col("_f"), F.col("_d1"), F.col("_d2"))))
    scopes = with_scopes(clean.select("country")).select("scope").distinct()
    out = scopes.join(cand_lists, "scope", "left").join(stats, "scope", "left")
    return out.select(
        "scope",
        F.coalesce("candidates", F.array().cast("array<string>")).alias("candidates"),
        F.coalesce("n_tested", F.lit(0)).alias("n_tested"),
        round_half_even("_f", 2).alias("f_stat"),
        round_half_even("_p", 5).alias("p_value"),
        (F.col("_p") < 0.05).alias("significant"),
    )


def _band(fit_at: Column, sd: Column) -> dict[str, Column]:
    forecast = F.greatest(F.lit(0.0), fit_at)
    return {
        "forecast": forecast,
        "lower": F.greatest(F.lit(0.0), forecast - BAND_Z * sd),
        "upper": forecast + BAND_Z * sd,
    }


def _residual_sd() -> Column:
    left = F.col("syy") - F.col("sxy") * F.col("sxy") / F.col("sxx")
    return F.sqrt(F.greatest(F.lit(0.0), left) / F.col("n"))


def _forecast(series: DataFrame, periods: int, digits: int, slope_digits: int,
              min_points: int, with_baseline: bool) -> DataFrame:
    """Linear-trend forecast per scope over a (scope, x, y, recent) series."""
    periods = max(1, min(5, int(periods)))
    y, x = F.col("y"), F.col("x").cast("double")
    fit = line_fit(y, x)
    per_scope = series.groupBy("scope").agg(
        *[v.alias(k) for k, v in fit.items()],
        F.max("x").alias("last_x"),
        F.avg(F.when(F.col("recent"), y)).alias("baseline"),
    )
    enough = F.col("n") >= min_points
    horizons = F.when(enough, F.sequence(F.lit(1), F.lit(periods))).otherwise(F.array(F.lit(0)))
    rows = per_scope.select("*", F.explode(horizons).alias("horizon"))
    year = F.col("last_x") + F.col("horizon")
    band = _band(F.col("slope") * year.cast("double") + F.col("intercept"), _residual_sd())
    cols = [
        "scope",
        F.col("horizon").cast("int").alias("horizon"),
        F.when(enough, year.cast("int")).alias("year"),
        *[F.when(enough, round_half_even(v, digits)).alias(k) for k, v in band.items()],
        F.when(enough, round_half_even("slope", slope_digits)).alias("slope"),
    ]
    if with_baseline:
        cols.append(F.when(enough, round_half_even("baseline", 1)).alias("baseline"))
    cols.append(F.when(enough, F.lit("linear_trend")).otherwise(F.lit("insufficient_data")).alias("method"))
    return rows.select(*cols)


def volume_series(yearly: DataFrame) -> DataFrame:
    """Yearly counts (scope, x, y); ``recent`` marks the last three points.

    A last point below half the mean of the three before it is treated as a
    partial year and dropped once (with at least four points).
    """
    by_year = Window.partitionBy("scope").orderBy("release_year")
    prev3 = by_year.rowsBetween(-3, -1)
    from_end = Window.partitionBy("scope").orderBy(F.desc("release_year"))
    s = yearly.select(
        "scope", F.col("release_year").alias("x"), F.col("count").cast("double").alias("y"),
        F.row_number().over(from_end).alias("_from_end"),
        F.count(F.lit(1)).over(Window.partitionBy("scope")).alias("_n"),
        F.avg("count").over(prev3).alias("_prev3"),
    )
    partial = (F.col("_from_end") == 1) & (F.col("_n") >= 4) & (F.col("y") < 0.5 * F.col("_prev3"))
    dropped = F.max(F.when(partial, 1).otherwise(0)).over(Window.partitionBy("scope"))
    s = s.withColumn("_dropped", dropped).filter(~partial)
    recent = F.col("_from_end") <= F.col("_dropped") + 3
    return s.select("scope", "x", "y", recent.alias("recent"))


def forecast_volume(yearly: DataFrame, periods: int = 3, min_points: int = 4) -> DataFrame:
    """Per scope, a linear trend of yearly counts with a residual band and baseline."""
    return _forecast(volume_series(yearly), periods, 1, 2, min_points, True)


def forecast_backtest(yearly: DataFrame, min_points: int = 4) -> DataFrame:
    """Per scope, how the volume forecast would have done on past years.

    Each year with at least ``min_points`` earlier points is forecast from those
    alone and compared with its true count, as is the mean of the last three.
    """
    by_year = Window.partitionBy("scope").orderBy("x")
    earlier = by_year.rowsBetween(Window.unboundedPreceding, -1)
    y, x = F.col("y"), F.col("x").cast("double")
    fit = {k: v.over(earlier) for k, v in line_fit(y, x).items() if k != "r"}
    targets = volume_series(yearly).select(
        "scope", "x", "y", F.avg("y").over(by_year.rowsBetween(-3, -1)).alias("naive"),
        *[v.alias(k) for k, v in fit.items()],
    ).filter(F.col("n") >= min_points)
    targets = targets.withColumns(_band(F.col("slope") * x + F.col("intercept"), _residual_sd()))
    inside = y.between(F.col("lower") - 1e-6, F.col("upper") + 1e-6)
    return targets.groupBy("scope").agg(
        F.count(F.lit(1)).alias("n_targets"),
        F.avg(F.abs(y - F.col("forecast"))).alias("trend_mae"),
        F.avg(F.abs(y - F.col("naive"))).alias("naive_mae"),
        (F.avg(inside.cast("double")) * 100.0).alias("band_pct"),
    )


def forecast_revenue(yearly: DataFrame, periods: int = 3, min_points: int = 4) -> DataFrame:
    """Per scope, a linear trend of mean revenue per film in millions."""
    s = yearly.filter(F.col("avg_revenue").isNotNull()).select(
        "scope", F.col("release_year").alias("x"), millions("avg_revenue").alias("y"),
        F.lit(False).alias("recent"),
    )
    return _forecast(s, periods, 2, 3, min_points, False)


def exact_percentile(rows: DataFrame, column: str, share: float, bins: int = 1000) -> float | None:
    """The percentile between order statistics, as a straight line between the two nearest.

    Values are counted in bins; the bin with the wanted one is then split again,
    until it holds a single value.  No task or driver ever holds all values.
    NULL values are left out; None without any other.
    """
    value = F.col(column).cast("double")
    rows = rows.select(value.alias("v")).filter("v IS NOT NULL")
    n, low, high = rows.agg(F.count("v"), F.min("v"), F.max("v")).first()
    if not n:
        return None
    place = share * (n - 1)
    below = 0
    while low < high:
        place_in = F.least(F.floor((F.col("v") - low) / ((high - low) / bins)), F.lit(bins - 1))
        counts = rows.filter(F.col("v").between(low, high)).groupBy(place_in.alias("bin")).agg(F.count("v"), F.min("v"), F.max("v"))
        for _, count, low, high in sorted(counts.collect()):
            if below + count > int(place):
                break
            below += count
    rest = rows.filter(F.col("v") <= low).count()
    following = low if rest > int(place) + 1 or place == int(place) else rows.filter(F.col("v") > low).agg(F.min("v")).first()[0]
    return low + (following - low) * (place - int(place))
