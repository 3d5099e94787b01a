WITH arrivals AS (
    SELECT transaction_id AS raw_id, timezone('UTC', min(_ingested_at))::DATE AS arrival
    FROM bronze_transactions
    GROUP BY transaction_id
),
months AS (
    SELECT
        year_month,
        count(*) AS transactions,
        list_sort(list((arrival - date)::INTEGER)) AS lags,
        count(*) FILTER (arrival > last_day(date)) AS after_month_end
    FROM {{ledger}}
    JOIN arrivals USING (raw_id)
    WHERE date IS NOT NULL
    GROUP BY year_month
)
SELECT
    year_month,
    transactions,
    lags[(transactions + 1) // 2] AS median_lag_days,
    lags[(95 * transactions + 99) // 100] AS p95_lag_days,
    lags[-1] AS max_lag_days,
    after_month_end
FROM months
