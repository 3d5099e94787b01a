WITH compared AS (
    SELECT
        year_month, category, total_eur AS actual_eur, monthly_budget_eur AS budget_eur,
        ((total_eur::DECIMAL(28, 2) - monthly_budget_eur) * 1000000)::HUGEINT AS part,
        nullif((monthly_budget_eur::DECIMAL(28, 2) * 100)::HUGEINT, 0) AS whole
    FROM {{monthly_burn}}
    LEFT JOIN {{stg_budgets}} USING (category)
    WHERE type = 'expense'
)
SELECT
    year_month, category, actual_eur, budget_eur,
    (actual_eur - budget_eur)::DECIMAL(18, 2) AS variance_eur,
    try_cast(
        sign(part) * sign(whole) * ((2 * abs(part) + abs(whole)) // (2 * abs(whole))) * 0.01
        AS DECIMAL(8, 2)
    ) AS variance_pct,
    actual_eur > budget_eur AS over_budget
FROM compared
