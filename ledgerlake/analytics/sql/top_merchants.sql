WITH spending AS (
    SELECT
        year(date)::INTEGER AS year, category, merchant, count(*) AS charges, sum(amount_eur) AS eur
    FROM {{ledger}}
    WHERE type = 'expense' AND amount_eur > 0
        AND date IS NOT NULL AND category IS NOT NULL AND merchant IS NOT NULL
    GROUP BY ALL
)
SELECT
    year,
    category,
    (row_number() OVER (PARTITION BY year, category ORDER BY round(eur, 2) DESC, merchant))::INTEGER
        AS position,
    merchant,
    charges,
    round(eur, 2)::DECIMAL(18, 2) AS total_eur,
    eur::DOUBLE / (sum(eur) OVER (PARTITION BY year, category))::DOUBLE AS share
FROM spending
QUALIFY position <= 10
