-- Every fetch of the budget tab with its cells as Bronze stores them.
SELECT
    regexp_replace(
        regexp_replace(
            coalesce(category, ''),
            '^[\t-\r\x1c-\x1f\x{85}\pZ]+|[\t-\r\x1c-\x1f\x{85}\pZ]+$', '', 'g'
        ),
        '[\x00-\x1f\x7f]', '', 'g'
    ) AS category,
    coalesce(monthly_budget_eur, '') AS monthly_budget_eur,
    fetched_at,
    sheet_row
FROM sheet_budgets
