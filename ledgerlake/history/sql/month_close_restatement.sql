WITH versions AS (
    WITH bronze_transactions AS {{sendings}}
    SELECT
        type, amount_eur,
        strftime(date, '%Y-%m') AS year_month,
        timezone('UTC', (last_day(date) + 1)::TIMESTAMP) AS closed_at,
        lead(_ingested_at) OVER (PARTITION BY raw_id ORDER BY _ingested_at) AS replaced_at,
        _ingested_at
    FROM {{typed_log}}
),
views AS (
    SELECT
        *,
        replaced_at IS NULL AS is_current,
        _ingested_at < closed_at AND (is_current OR replaced_at >= closed_at) AS is_closed
    FROM versions
    WHERE year_month IS NOT NULL
)
SELECT
    year_month,
    count(*) FILTER (is_closed) AS closed_rows,
    count(*) FILTER (is_current) AS current_rows,
    (
        coalesce(round(sum(amount_eur) FILTER (is_closed AND type = 'income'), 2), 0)
        - coalesce(round(sum(amount_eur) FILTER (is_closed AND type = 'expense'), 2), 0)
    )::DECIMAL(18, 2) AS closed_net_eur,
    (
        coalesce(round(sum(amount_eur) FILTER (is_current AND type = 'income'), 2), 0)
        - coalesce(round(sum(amount_eur) FILTER (is_current AND type = 'expense'), 2), 0)
    )::DECIMAL(18, 2) AS current_net_eur,
    (current_net_eur - closed_net_eur)::DECIMAL(18, 2) AS restated_eur
FROM views
WHERE is_closed OR is_current
GROUP BY year_month
