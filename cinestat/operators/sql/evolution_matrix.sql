-- uses: clean_catalogue, _genre_rows, genre_evolution
WITH go AS (
  SELECT scope, genre, row_number() OVER (PARTITION BY scope ORDER BY min_p, neg_share, genre) AS genre_order
  FROM (SELECT scope, genre, arg_min(period, (period, -share)) AS min_p, arg_min(-share, (period, -share)) AS neg_share
        FROM genre_evolution GROUP BY scope, genre)
), po AS (
  SELECT scope, period, CAST(row_number() OVER (PARTITION BY scope ORDER BY period) AS INTEGER) AS period_order
  FROM (SELECT DISTINCT scope, period FROM genre_evolution)
)
SELECT go.scope, go.genre, po.period, coalesce(e.share, 0.0) AS share, CAST(go.genre_order AS INTEGER) AS genre_order, po.period_order
FROM go JOIN po ON go.scope = po.scope
LEFT JOIN genre_evolution e ON e.scope = go.scope AND e.genre = go.genre AND e.period = po.period
