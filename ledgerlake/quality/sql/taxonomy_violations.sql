WITH in_use AS (
    SELECT
        category, type, count(*) AS transactions,
        coalesce(round(sum(amount_eur), 2), 0)::DECIMAL(18, 2) AS total_eur
    FROM {{ledger}}
    ANTI JOIN category_taxonomy USING (category, type)
    WHERE category IS NOT NULL AND type IN ('income', 'expense')
    GROUP BY category, type
),
matched AS (
    SELECT
        *,
        (SELECT min(category) FROM category_taxonomy WHERE category = in_use.category) AS exactly,
        (
            SELECT min(category) FROM category_taxonomy
            WHERE lower(category) = lower(in_use.category)
        ) AS loosely
    FROM in_use
)
SELECT
    category, type,
    CASE WHEN exactly IS NOT NULL THEN 'wrong_type' WHEN loosely IS NOT NULL THEN 'wrong_case'
        ELSE 'unknown'
    END AS reason,
    coalesce(exactly, loosely) AS listed_as,
    transactions, total_eur
FROM matched
