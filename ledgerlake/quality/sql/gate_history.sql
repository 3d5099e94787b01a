WITH days AS (
    SELECT DISTINCT timezone('UTC', _ingested_at)::DATE AS load_date FROM bronze_transactions
),
versions AS (
    WITH bronze_transactions AS {{sendings}}
    SELECT
        transaction_id, faulty,
        timezone('UTC', _ingested_at)::DATE AS loaded_on,
        lead(loaded_on, 1, DATE 'infinity') OVER (PARTITION BY raw_id ORDER BY _ingested_at)
            AS replaced_on
    FROM {{checked_log}}
),
known AS (
    SELECT load_date, count(transaction_id) AS copies, count(*) FILTER (faulty) AS faults
    FROM days
    LEFT JOIN versions ON loaded_on <= load_date AND load_date < replaced_on
    GROUP BY load_date, transaction_id
)
SELECT
    load_date,
    sum(copies)::BIGINT AS staged_rows,
    sum(faults)::BIGINT AS faulty_rows,
    count(*) FILTER (copies > 1) AS repeated_ids,
    faulty_rows + repeated_ids > 0 AS blocked
FROM known
GROUP BY load_date
