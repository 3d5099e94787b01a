SELECT
    timezone('UTC', first_day::TIMESTAMP) AS window_start,
    timezone('UTC', (first_day + 3)::TIMESTAMP) AS window_end,
    _source,
    count(*) AS total_rows,
    count(*) FILTER (coalesce(transaction_id, '') = '') AS blank_id_rows,
    count(*) FILTER (transaction_id <> '' AND faulty) AS faulty_rows
FROM (
    SELECT *, timezone('UTC', _ingested_at)::DATE - unnest([0, 1, 2]) AS first_day
    FROM {{checked_log}}
)
GROUP BY first_day, _source
