WITH spending AS (
    SELECT year_month, category, total_eur FROM {{monthly_burn}}
    WHERE type = 'expense' AND year_month IS NOT NULL
),
calendar AS (
    SELECT category, year, month, year_month, budget_eur, coalesce(total_eur, 0) AS actual_eur
    FROM (
        SELECT *, printf('%s-%02d', year, month) AS year_month
        FROM {{effective_budgets}},
            (SELECT DISTINCT year_month[:4] AS year FROM spending),
            range(1, 13) AS months (month)
    )
    LEFT JOIN spending USING (category, year_month)
),
walked AS (
    WITH RECURSIVE walk AS (
        SELECT *, 0::DECIMAL(28, 2) AS carried_in FROM calendar WHERE month = 1
        UNION ALL
        SELECT calendar.*, greatest(walk.carried_in + walk.budget_eur - walk.actual_eur, 0)
        FROM walk
        JOIN calendar ON calendar.category = walk.category AND calendar.year = walk.year
            AND calendar.month = walk.month + 1
    )
    SELECT *, carried_in + budget_eur - actual_eur AS remainder FROM walk
)
SELECT
    category, year_month, budget_eur, actual_eur,
    carried_in::DECIMAL(18, 2) AS carried_in_eur,
    greatest(remainder, 0)::DECIMAL(18, 2) AS carried_out_eur,
    greatest(-remainder, 0)::DECIMAL(18, 2) AS shortfall_eur
FROM walked
