"""Figures kept current over several deliveries equal those of a full build."""

import os
import tempfile

import numpy as np
import pytest
from pyspark.sql import functions as F

from cinestat.operators import marts
from cinestat.operators.stats import exact_percentile
from cinestat.plans.inputs import Inputs
from cinestat.sources.store import TableStore
from cinestat.streaming.market import current_figures, market_stream
from cinestat.streaming.viewing import TOTALS, viewing_stream
from tests.conftest import data_dir
from tests.fixtures import catalogue, engagement, film


def test_deliveries_add_up_to_a_full_build(spark, scratch):
    inp = Inputs(spark, data_dir("odd"))
    store, landing = TableStore(spark, f"{scratch}/store"), f"{scratch}/landing"
    os.makedirs(landing)
    part = F.pmod(F.xxhash64("show_id", "title"), F.lit(3))
    for k in range(3):
        inp.catalogue.filter(part == k).coalesce(1).write.parquet(f"{landing}/catalogue_{k}.parquet")
        # Stopped and started again for each delivery, and once without a new one.
        for _ in range(1 + (k == 1)):
            market_stream(spark, f"{landing}", inp.blocked, store, f"{scratch}/checkpoint").awaitTermination()
    clean = inp.clean_catalogue().cache()
    want = {}
    for mart, label, rows in (("genre", "genre", marts.genre_stats(clean)), ("language", "language", marts.language_stats(clean)),
                              ("year", "release_year", marts.yearly_trend(clean))):
        want |= {(mart, r.scope, str(r[label])): (r["count"], r.avg_roi, r.avg_rating) for r in rows.collect()}
    found = {(r.mart, r.scope, r.label): (r["count"], r.avg_roi, r.avg_rating) for r in current_figures(store).collect()}
    assert found.keys() == want.keys()
    assert all(found[k] == pytest.approx(want[k]) for k in want)


def test_files_that_arrive_together_are_counted_together(spark, scratch):
    landing = f"{scratch}/landing/catalogue.parquet"
    catalogue(spark, [film(k) for k in range(12)]).repartition(6).write.parquet(landing)
    engagement(spark, [{"title": f"T{k}", "report_period": "2024-H1", "primary_genre": "Drama"} for k in range(12)]).repartition(6).write.parquet(
        f"{scratch}/landing/engagement_report.parquet")
    store = TableStore(spark, f"{scratch}/store")
    for start in (lambda at: market_stream(spark, f"{scratch}/landing", None, store, at), lambda at: viewing_stream(spark, f"{scratch}/landing", store, at)):
        query = start(tempfile.mkdtemp(dir=scratch))
        query.awaitTermination()
        assert {p["batchId"] for p in query.recentProgress if p["numInputRows"]} == {0}
    assert {r["count"] for r in current_figures(store).collect()} == {12} and store.read(TOTALS).first()["title_count"] == 12


@pytest.mark.parametrize("share", [0.0, 0.5, 0.97, 1.0])
def test_percentile_by_repeated_counts(spark, share):
    draw = np.random.default_rng(8)
    for values in ([4.0], [1.0, 1.0, 2.0], [0.1] * 50 + [0.1 + 2e-17, 1e9], draw.lognormal(0, 3, 500).tolist()):
        rows = spark.createDataFrame([(v,) for v in [*values, None]], "v double")
        assert exact_percentile(rows, "v", share, bins=7) == pytest.approx(np.percentile(values, 100 * share))
    assert exact_percentile(rows.limit(0), "v", share) is None
