"""Chart documents: every panel as parallel arrays in chart order, on made-up panels."""

import json

from cinestat import ALL_SCOPE
from cinestat.plans.reports import chart_documents


def test_panels_become_parallel_arrays_in_chart_order(spark):
    panels = {
        "top_genres": spark.createDataFrame([("A", 2, "Drama", 1.5), ("A", 1, "War \"x\"", None), ("B", 1, "War", 2.0)], "scope string, rank int, genre string, avg_roi double"),
        "growth_trend": spark.createDataFrame([("A", 2011, 3), ("A", 2009, 9)], "scope string, release_year int, count long"),
        "correlation_matrix": spark.createDataFrame([("A", 2, 1, 0.3), ("A", 1, 2, 0.2), ("A", 1, 1, 0.1)], "scope string, row_order int, col_order int, value double"),
        "country_list": spark.createDataFrame([(2, "B"), (1, "A")], "position int, country string"),
    }
    found = {r.scope: json.loads(r.document) for r in chart_documents(panels).collect()}
    assert found["A"] == {
        "top_genres": {"rank": [1, 2], "genre": ["War \"x\"", "Drama"], "avg_roi": [None, 1.5]},
        "growth_trend": {"release_year": [2009, 2011], "count": [9, 3]},
        "correlation_matrix": {"row_order": [1, 1, 2], "col_order": [1, 2, 1], "value": [0.1, 0.2, 0.3]},
    }
    assert found["B"] == {"top_genres": {"rank": [1], "genre": ["War"], "avg_roi": [2.0]}}
    assert found[ALL_SCOPE] == {"country_list": {"position": [1, 2], "country": ["A", "B"]}}
