SELECT
    year_month, category, total_eur AS actual_eur, budget_eur,
    (total_eur - budget_eur)::DECIMAL(18, 2) AS excess_eur
FROM {{monthly_burn}}
JOIN {{effective_budgets}} USING (category)
WHERE type = 'expense' AND year_month IS NOT NULL AND total_eur > budget_eur
