-- uses: silver/typed_sales
WITH active AS (
    SELECT DISTINCT customer_key, year(order_date)::INT AS year
    FROM typed_sales
    WHERE customer_key IS NOT NULL AND order_date IS NOT NULL
)
SELECT active.year, count(*) AS buyers, count(*) - count(later.year) AS churned,
       churned / buyers AS churn_rate
FROM active
LEFT JOIN active AS later ON later.customer_key = active.customer_key
                         AND later.year = active.year + 1
WHERE active.year < (SELECT max(year) FROM active)
GROUP BY active.year
