WITH cashflow AS (
    SELECT
        year_month,
        unnest(['income', 'expense']) AS type,
        unnest([total_income_eur, total_expense_eur]) AS cashflow_eur
    FROM {{income_vs_expense}}
    WHERE year_month IS NOT NULL
),
burn AS (SELECT year_month, type, sum(total_eur) AS filed FROM {{monthly_burn}} GROUP BY ALL),
rest AS (
    SELECT year_month, type, count(*) AS size, round(sum(amount_eur), 2) AS unfiled
    FROM {{ledger}}
    WHERE category IS NULL
    GROUP BY ALL
)
SELECT
    year_month, type, cashflow_eur,
    coalesce(filed, 0)::DECIMAL(18, 2) AS burn_eur,
    coalesce(size, 0) AS uncategorised_rows,
    coalesce(unfiled, 0)::DECIMAL(18, 2) AS uncategorised_eur,
    (cashflow_eur - burn_eur - uncategorised_eur)::DECIMAL(18, 2) AS rounding_eur
FROM cashflow
LEFT JOIN burn USING (year_month, type)
LEFT JOIN rest USING (year_month, type)
