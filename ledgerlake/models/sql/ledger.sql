-- The Silver ledger with each row's untrimmed id and month.
WITH bronze_transactions AS {{winning_versions}}
SELECT *, strftime(date, '%Y-%m') AS year_month
FROM {{typed_log}}
