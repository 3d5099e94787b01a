WITH early AS (
    WITH bronze_transactions AS (
        SELECT * FROM bronze_transactions WHERE _ingested_at < TIMESTAMPTZ '2026-06-01 00:00:00+00'
    )
    SELECT * FROM {{first_refresh}}
),
late AS {{first_refresh}}
SELECT 1 AS run, * FROM early
UNION ALL
SELECT
    2,
    table_name,
    CASE WHEN late.status = 'absent' AND early.status = 'written' THEN 'kept' ELSE late.status END,
    coalesce(late.row_count, early.row_count),
    coalesce(late.control_total, early.control_total),
    late.failed_checks
FROM late
JOIN early USING (table_name)
