SELECT merchant, count(*) AS charges, median_eur
FROM {{merchant_charges}}
GROUP BY ALL
