WITH charges AS (
    SELECT
        *,
        unnest([year_month, year_month[:4] || '-Q' || quarter(date), year_month[:4], 'all'])
            AS period
    FROM {{ledger}}
    WHERE type = 'expense' AND date IS NOT NULL AND amount_eur > 0
)
SELECT
    period,
    grouping(category) = 1 AS all_categories,
    category,
    count(*) AS charges,
    count(DISTINCT merchant) AS merchants,
    round(sum(amount_eur), 2)::DECIMAL(18, 2) AS total_eur
FROM charges
GROUP BY GROUPING SETS ((period, category), (period))
