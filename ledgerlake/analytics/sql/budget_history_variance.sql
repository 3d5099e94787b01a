WITH spending AS (
    SELECT
        year_month, category, total_eur AS actual_eur,
        (
            SELECT max(fetched_at) FROM sheet_budgets
            WHERE strftime(timezone('UTC', fetched_at), '%Y-%m') <= year_month
        ) AS budget_fetched_at
    FROM {{monthly_burn}}
    WHERE type = 'expense' AND year_month IS NOT NULL
),
entries AS (
    SELECT
        fetched_at AS budget_fetched_at,
        category,
        arg_max(try_cast(monthly_budget_eur AS DECIMAL(18, 2)), sheet_row) AS budget_eur
    FROM {{cleaned_budget_tab}}
    WHERE try_cast(monthly_budget_eur AS DECIMAL(18, 2)) > 0 AND regexp_full_match(
        monthly_budget_eur, '[\s\v]*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?[\s\v]*'
    )
    GROUP BY ALL
)
SELECT
    spending.*,
    budget_eur,
    (actual_eur - budget_eur)::DECIMAL(18, 2) AS variance_eur,
    actual_eur > budget_eur AS over_budget
FROM spending
LEFT JOIN entries USING (budget_fetched_at, category)
