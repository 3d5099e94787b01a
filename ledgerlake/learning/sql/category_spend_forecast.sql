WITH spending AS (
    SELECT category, year_month, total_eur::DOUBLE AS eur FROM {{monthly_burn}}
    WHERE type = 'expense' AND year_month BETWEEN '2023-07' AND '2026-06'
),
series AS (
    SELECT category, t, coalesce(eur, 0) AS eur
    FROM (
        SELECT category, t, strftime(DATE '2023-07-01' + to_months(t), '%Y-%m') AS year_month
        FROM (SELECT DISTINCT category FROM spending), range(36) AS times (t)
    )
    LEFT JOIN spending USING (category, year_month)
),
-- With a level per month number, the trend is the slope of what is left around those levels.
centred AS (
    SELECT *, avg(t) OVER season AS mean_t, avg(eur) OVER season AS mean_eur
    FROM series
    WINDOW season AS (PARTITION BY category, t % 12)
),
fitted AS (
    SELECT *, regr_slope(eur - mean_eur, t - mean_t) OVER (PARTITION BY category) AS trend_eur
    FROM centred
)
SELECT
    category,
    strftime(DATE '2023-07-01' + to_months(t + 12), '%Y-%m') AS year_month,
    greatest(mean_eur + trend_eur * (t + 12 - mean_t), 0) AS forecast_eur,
    trend_eur
FROM fitted
WHERE t >= 24
