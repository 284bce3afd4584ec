-- uses: clean_engagement
WITH totals AS (
  SELECT h.ordinal, e.report_period, e.title, CAST(round_even(CAST(sum(e.views_millions) AS DECIMAL(38, 9)), 1) AS DOUBLE) AS views
  FROM clean_engagement e JOIN half_years h ON h.period = e.report_period
  WHERE e.title IS NOT NULL AND e.views_millions IS NOT NULL GROUP BY h.ordinal, e.report_period, e.title
), reports AS (
  SELECT report_period, lag(report_period) OVER (ORDER BY ordinal) AS prev_period FROM (SELECT DISTINCT ordinal, report_period FROM totals)
), listed AS (
  SELECT DISTINCT r.report_period, r.prev_period, t.title FROM reports r
  JOIN totals t ON t.report_period = r.report_period OR t.report_period = r.prev_period WHERE r.prev_period IS NOT NULL
)
SELECT l.report_period, l.prev_period, l.title, n.views, o.views AS prev_views,
  CAST(round_even(CAST(n.views - o.views AS DECIMAL(38, 9)), 1) AS DOUBLE) AS change,
  CASE WHEN o.views IS NULL THEN 'new' WHEN n.views IS NULL THEN 'gone' WHEN n.views > o.views THEN 'up'
       WHEN n.views < o.views THEN 'down' ELSE 'same' END AS status
FROM listed l LEFT JOIN totals n ON n.report_period = l.report_period AND n.title = l.title
LEFT JOIN totals o ON o.report_period = l.prev_period AND o.title = l.title
