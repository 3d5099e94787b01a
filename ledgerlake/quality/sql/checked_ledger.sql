-- The Silver ledger, and whether each row is faulty or shares its id with another.
WITH bronze_transactions AS {{winning_versions}}
SELECT
    *,
    strftime(date, '%Y-%m') AS year_month,
    count(*) OVER (PARTITION BY transaction_id) > 1 AS repeated
FROM {{checked_log}}
