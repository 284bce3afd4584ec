-- uses: clean_engagement
WITH totals AS (
  SELECT h.ordinal, e.report_period, e.title, sum(e.views_millions) AS views
  FROM clean_engagement e JOIN half_years h ON h.period = e.report_period
  WHERE e.title IS NOT NULL AND e.views_millions IS NOT NULL GROUP BY ALL
), firsts AS (SELECT title, min(ordinal) AS first FROM totals GROUP BY title),
cohorts AS (
  SELECT f.first, count(*) AS cohort_titles, sum(t.views) AS start_views
  FROM firsts f JOIN totals t ON t.title = f.title AND t.ordinal = f.first GROUP BY f.first
), reports AS (SELECT DISTINCT ordinal, report_period FROM totals)
SELECT o.report_period AS cohort, r.report_period, CAST(r.ordinal - c.first AS INTEGER) AS age, c.cohort_titles,
  count(t.title) AS active_titles, coalesce(sum(t.views), 0.0) AS views,
  CASE WHEN c.start_views <> 0 THEN coalesce(sum(t.views), 0.0) / c.start_views * 100 END AS views_pct
FROM cohorts c JOIN reports o ON o.ordinal = c.first JOIN reports r ON r.ordinal >= c.first
JOIN firsts f ON f.first = c.first LEFT JOIN totals t ON t.title = f.title AND t.ordinal = r.ordinal
GROUP BY o.report_period, r.report_period, r.ordinal, c.first, c.cohort_titles, c.start_views
