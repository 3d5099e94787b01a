-- Every Silver row under every check of its table.
SELECT table_name, outcome[1] AS column_name, outcome[2] AS check_name, outcome[3] AS fails, row_key
FROM (
    SELECT 'stg_transactions' AS table_name, transaction_id AS row_key, unnest([
        ('transaction_id', 'not_null', transaction_id IS NULL),
        ('date', 'not_null', date IS NULL),
        ('merchant', 'not_null', merchant IS NULL),
        ('amount', 'not_null', amount IS NULL),
        ('currency', 'not_null', currency IS NULL),
        ('amount_eur', 'not_null', amount_eur IS NULL),
        ('type', 'not_null', type IS NULL),
        ('_source', 'not_null', _source IS NULL),
        ('_ingested_at', 'not_null', _ingested_at IS NULL),
        ('transaction_id', 'unique', copies > 1),
        ('amount', 'positive', amount <= 0),
        ('amount_eur', 'positive', amount_eur <= 0),
        ('currency', 'accepted_values', currency NOT IN ('EUR', 'USD', 'INR')),
        ('type', 'accepted_values', type NOT IN ('income', 'expense')),
        ('_source', 'accepted_values', _source NOT IN ('google_sheets', 'csv_upload'))
    ]) AS outcome
    -- The added row, which has no key, lists the checks even if the table is empty.
    FROM (
        SELECT *, count(*) OVER (PARTITION BY transaction_id) AS copies FROM {{stg_transactions}}
        UNION ALL BY NAME SELECT 1 AS copies
    )
    UNION ALL
    SELECT 'stg_budgets', category, unnest([
        ('category', 'not_null', category IS NULL),
        ('monthly_budget_eur', 'not_null', monthly_budget_eur IS NULL),
        ('category', 'unique', copies > 1),
        ('monthly_budget_eur', 'positive', monthly_budget_eur <= 0)
    ])
    FROM (
        SELECT *, count(*) OVER (PARTITION BY category) AS copies FROM {{stg_budgets}}
        UNION ALL BY NAME SELECT 1 AS copies
    )
)
