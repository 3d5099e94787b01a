WITH loads AS (
    SELECT trim(account, ' ') AS account, _ingested_at, count(*) AS size
    FROM bronze_transactions
    WHERE trim(account, ' ') <> ''
    GROUP BY 1, 2
),
spaced AS (
    SELECT
        *,
        epoch_us(_ingested_at)
            - epoch_us(lag(_ingested_at) OVER (PARTITION BY account ORDER BY _ingested_at))
            AS silence
    FROM loads
),
sessions AS (
    SELECT
        *,
        count(*) FILTER (silence > 720 * 3600000000)
            OVER (PARTITION BY account ORDER BY _ingested_at) AS session
    FROM spaced
)
SELECT
    account, min(_ingested_at) AS first_load, max(_ingested_at) AS last_load,
    sum(size)::BIGINT AS total_rows
FROM sessions
GROUP BY account, session
