WITH totals AS (
    SELECT year_month, category, type, round(sum(amount_eur), 2)::DECIMAL(18, 2) AS total_eur
    FROM {{ledger}}
    WHERE category IS NOT NULL
    GROUP BY ALL
)
SELECT
    *,
    (sum(total_eur) OVER (PARTITION BY year_month[:4], category, type ORDER BY year_month))
        ::DECIMAL(18, 2) AS ytd_total_eur
FROM totals
