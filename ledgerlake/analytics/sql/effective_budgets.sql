-- One budget per category: the greatest above 0.
SELECT category, max(monthly_budget_eur) AS budget_eur
FROM {{stg_budgets}}
WHERE monthly_budget_eur > 0
GROUP BY category
