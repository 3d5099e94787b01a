SELECT
    year_month,
    category,
    if(over_budget, 'Over budget', 'Within budget') AS status,
    unnest(['Actual', 'Budget']) AS metric,
    unnest([actual_eur, budget_eur]) AS eur
FROM {{budget_variance}}
WHERE year_month IN (SELECT year_month FROM {{budget_month_list}} WHERE is_default)
