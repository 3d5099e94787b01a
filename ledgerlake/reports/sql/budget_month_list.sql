SELECT
    year_month,
    (row_number() OVER (ORDER BY year_month DESC))::INTEGER AS position,
    row_number() OVER (ORDER BY year_month = '2026-06' DESC, year_month DESC) = 1 AS is_default,
    string_agg(category, ', ' ORDER BY category) FILTER (over_budget) AS over_budget_categories
FROM {{budget_variance}}
WHERE year_month IS NOT NULL
GROUP BY year_month
