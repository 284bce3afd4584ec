-- uses: clean_catalogue
SELECT title, arg_min(show_id, (show_id, country_pos, show_id, budget, revenue)) AS show_id, arg_min(budget, (show_id, country_pos, show_id, budget, revenue)) AS budget,
  arg_min(revenue, (show_id, country_pos, show_id, budget, revenue)) AS revenue
FROM clean_catalogue WHERE has_financials AND revenue > 0 GROUP BY title
