WITH charges AS (
    SELECT
        year_month, category, budget_eur, date,
        round(sum(amount_eur) OVER (PARTITION BY year_month, category ORDER BY date), 2) AS spent,
        round(sum(amount_eur) OVER (PARTITION BY year_month, category), 2) AS total
    FROM {{ledger}}
    JOIN {{effective_budgets}} USING (category)
    WHERE type = 'expense' AND date IS NOT NULL AND amount_eur > 0
)
SELECT DISTINCT ON (year_month, category)
    year_month, category, budget_eur,
    date AS breach_date,
    spent::DECIMAL(18, 2) AS spent_by_then_eur,
    total::DECIMAL(18, 2) AS month_total_eur
FROM charges
WHERE spent > budget_eur
ORDER BY date
