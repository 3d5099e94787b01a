SELECT
    trim(category, ' ') AS category,
    CASE WHEN regexp_full_match(
            monthly_budget_eur, '[\s\v]*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?[\s\v]*'
        )
        THEN try_cast(monthly_budget_eur AS DECIMAL(18, 2))
    END AS monthly_budget_eur
FROM bronze_budgets
WHERE trim(category, ' ') <> '' AND monthly_budget_eur IS NOT NULL
