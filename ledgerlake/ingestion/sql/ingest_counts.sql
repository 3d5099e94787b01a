SELECT
    fetched_at,
    count(*) AS total_rows,
    count(*) - count(reason) AS valid_rows,
    count(reason) AS skipped_rows,
    count(*) FILTER (reason = 'empty_id') AS empty_id,
    count(*) FILTER (reason = 'invalid_currency') AS invalid_currency,
    count(*) FILTER (reason = 'invalid_type') AS invalid_type,
    count(*) FILTER (reason = 'invalid_amount') AS invalid_amount,
    count(*) FILTER (reason = 'invalid_date') AS invalid_date
FROM {{validated_rows}}
GROUP BY fetched_at
