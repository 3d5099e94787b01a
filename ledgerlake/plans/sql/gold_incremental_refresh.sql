WITH was AS (
    WITH bronze_transactions AS (
        SELECT * FROM bronze_transactions WHERE _ingested_at < TIMESTAMPTZ '2026-06-01 00:00:00+00'
    )
    SELECT * FROM {{monthly_burn}}
),
now AS {{monthly_burn}}
SELECT
    coalesce(was.year_month, now.year_month) AS year_month,
    coalesce(was.category, now.category) AS category,
    coalesce(was.type, now.type) AS type,
    CASE
        WHEN was.category IS NULL THEN 'added'
        WHEN now.category IS NULL THEN 'removed'
        WHEN was.total_eur IS DISTINCT FROM now.total_eur
            OR was.ytd_total_eur IS DISTINCT FROM now.ytd_total_eur THEN 'changed'
        ELSE 'same'
    END AS change,
    was.total_eur AS old_total_eur,
    was.ytd_total_eur AS old_ytd_total_eur,
    now.total_eur,
    now.ytd_total_eur
FROM was
FULL JOIN now
    ON was.category = now.category
    AND was.year_month IS NOT DISTINCT FROM now.year_month
    AND was.type IS NOT DISTINCT FROM now.type
