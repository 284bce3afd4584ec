"""cinestat: film catalogue and viewership analytics on Spark.

Every job is a lazy ``DataFrame -> DataFrame`` transformation that answers
for all scopes (the global rollup ``__ALL__`` and every production country)
in one Spark job.  Sub-packages:

* ``functions``  -- column expressions (parsing, rounding, clamping, text).
* ``sources``    -- readers for the raw tables and CSV exports, and a
  versioned table store for the marts.
* ``operators``  -- cleaning, marts, rankings, statistics, text similarity,
  insights and exploratory analyses.
* ``plans``      -- multi-table jobs: mart build, dashboards, reports.
* ``streaming``  -- recommendation requests answered as a stream.
"""

ALL_SCOPE = "__ALL__"
