WITH accounts AS (
    SELECT
        account,
        sum(CASE type WHEN 'income' THEN amount_eur WHEN 'expense' THEN -amount_eur END) AS net
    FROM {{ledger}}
    WHERE account IS NOT NULL
    GROUP BY account
),
links AS MATERIALIZED (
    SELECT DISTINCT unnest([from_account, to_account]) AS a, unnest([to_account, from_account]) AS b
    FROM {{transfer_matching}}
),
reachable AS (
    WITH RECURSIVE reach AS (
        SELECT account, account AS other FROM accounts
        UNION
        SELECT account, b FROM reach JOIN links ON other = a
    )
    SELECT * FROM reach
)
SELECT
    reachable.account,
    min(other) AS group_account,
    count(*) AS group_size,
    coalesce(sum(net), 0)::DECIMAL(28, 4) AS group_net_eur
FROM reachable
JOIN accounts ON other = accounts.account
GROUP BY reachable.account
