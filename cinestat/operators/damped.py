"""Forecasts of yearly film counts with a trend that levels off."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinestat.operators.stats import forecast_backtest, line_fit, volume_series

TENTHS = range(1, 10)
SETTINGS = np.array([(a / 10, b / 10, phi) for a in TENTHS for b in TENTHS if b <= a for phi in (0.8, 0.9, 0.98)])
MIN_POINTS = 4
SAME = 1e-9


def smoothed(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Level, trend and the best setting's number after each point of a series.

    All settings are smoothed side by side.  The best has the smallest sum of
    squared one-step errors so far; of equal ones the first is taken.
    """
    alpha, beta, phi = SETTINGS.T
    level, trend = np.full(len(SETTINGS), counts[0]), np.full(len(SETTINGS), counts[1] - counts[0])
    squares = np.zeros(len(SETTINGS))
    found = [(level[0], trend[0], 0)]
    for count in counts[1:]:
        step = level + phi * trend
        error = count - step
        level, trend = step + alpha * error, phi * trend + beta * error
        squares = squares + error**2
        best = int(np.argmax(squares <= squares.min() * (1 + SAME)))
        found.append((level[best], trend[best], best))
    levels, trends, best = map(np.array, zip(*found))
    return levels, trends, best


def damped_forecast(yearly: DataFrame, periods: int = 3) -> DataFrame:
    """Per scope, the damped trend beside the straight line for the coming years.

    Both come with their mean error on past years, each forecast from the years
    before it alone.  Scopes with fewer than four usable years have no rows.
    """

    def forecast(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("x")
        counts = rows["y"].to_numpy(float)
        horizons = np.arange(1, periods + 1)
        if len(counts) < MIN_POINTS:
            return pd.DataFrame(columns=["scope", "horizon", "year", "damped", "alpha", "beta", "phi", "damped_mae"], dtype=object)
        levels, trends, best = smoothed(counts)
        alpha, beta, phi = SETTINGS[best[-1]]
        targets = slice(MIN_POINTS - 1, -1)
        past = np.maximum(0, levels[targets] + SETTINGS[best[targets], 2] * trends[targets])
        errors = np.abs(counts[MIN_POINTS:] - past)
        return pd.DataFrame({
            "scope": rows["scope"].iloc[0], "horizon": horizons, "year": rows["x"].iloc[-1] + horizons,
            "damped": np.maximum(0, levels[-1] + np.cumsum(phi**horizons) * trends[-1]), "alpha": alpha, "beta": beta, "phi": phi,
            "damped_mae": errors.mean() if len(errors) else None,
        })

    series = volume_series(yearly)
    damped = series.select("scope", "x", "y").groupBy("scope").applyInPandas(
        forecast, "scope string, horizon int, year int, damped double, alpha double, beta double, phi double, damped_mae double")
    fit = line_fit(F.col("y"), F.col("x").cast("double"))
    lines = series.groupBy("scope").agg(fit["slope"].alias("slope"), fit["intercept"].alias("intercept"))
    linear = F.greatest(F.lit(0.0), F.col("slope") * F.col("year") + F.col("intercept"))
    past = forecast_backtest(yearly).select("scope", F.col("trend_mae").alias("linear_mae"))
    return damped.join(lines, "scope").join(past, "scope", "left").select(
        "scope", "horizon", "year", "damped", linear.alias("linear"), "alpha", "beta", "phi", "damped_mae", "linear_mae")
