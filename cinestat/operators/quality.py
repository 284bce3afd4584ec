"""Data-quality audit: counts of rule violations in the cleaned tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinestat.operators.cleaning import FINANCIAL_FLOOR, matches_blocked


def _checks(df: DataFrame, table: str, checks: dict) -> DataFrame:
    counts = df.agg(*[F.count_if(cond).alias(name) for name, cond in checks.items()])
    cells = F.array(*[F.struct(F.lit(table).alias("table_name"), F.lit(name).alias("check_name"),
                               F.col(name).alias("violations")) for name in checks])
    return counts.select(F.inline(cells))


def quality_audit(clean: DataFrame, clean_eng: DataFrame, half_years: DataFrame,
                  pattern: str | None, floor: float = FINANCIAL_FLOOR) -> DataFrame:
    """Nine checks, one row each, counting violating rows (repeats each time)."""
    roi, budget, revenue = F.col("roi"), F.col("budget"), F.col("revenue")
    catalogue = _checks(clean, "catalogue", {
        "blocked_text": matches_blocked("title", pattern) | matches_blocked("description", pattern),
        "roi_below_floor": roi.isNotNull() & (budget < floor),
        "roi_missing": (budget >= floor) & (revenue > 0) & roi.isNull(),
        "roi_extreme": F.abs(roi) >= 1_000_000,
        "blank_primary_genre": F.col("primary_genre") == "",
        "year_before_1900": F.col("release_year") < 1900,
    })
    known = (half_years.agg(F.collect_set("period").alias("p")).scalar())
    period = F.col("report_period")
    engagement = _checks(clean_eng, "engagement", {
        "no_metric": F.col("primary_metric") == "none",
        "mislabelled_metric": (F.col("primary_metric") == "hours")
        & F.col("hours_viewed_millions").isNull(),
        "unknown_period": period.isNull()
        | ~(F.array_contains(known, period) | (period == "All-Time")),
    })
    return catalogue.unionByName(engagement)
